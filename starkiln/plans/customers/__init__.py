"""Customer dimension pipelines: SCD merges, history audits and point-in-time queries."""
