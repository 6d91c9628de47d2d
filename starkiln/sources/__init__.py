"""Sources and sinks: Parquet folders, versioned tables, catalog tables, CSV and SQL databases."""
