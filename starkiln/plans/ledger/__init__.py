"""The trip ledger: a narrow, keyed trip table that supports updates, appends and versioning."""
