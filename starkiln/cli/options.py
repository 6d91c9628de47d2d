"""Command-line option definitions, keyed by command parameter name."""

from starkiln.sources.monthly import Month


def delivery(text: str) -> tuple[Month, str]:
    """Parse a YYYY-MM=PATH argument into a month and a path."""
    month, path = text.split("=", 1)
    return Month.parse(month), path


OPTIONS = {
    # Storage.
    "lake": {"help": "the folder that holds bronze, silver and gold"},
    "layer": {
        "choices": ("silver", "gold"),
        "help": "the silver table or the gold fact",
    },
    "star": {
        "choices": ("taxi", "delivery"),
        "help": "which star (default %(default)s)",
    },
    "table": {"help": "the folder of a versioned table"},
    "database": {"help": "the name of a database in the session's catalog"},
    "location": {"help": "the folder of that database"},
    "target": {"help": "the folder to write to"},
    # Input.
    "source": {"help": "a Parquet file or folder to read"},
    "feeds": {"help": "a folder that holds each raw feed as NAME.parquet"},
    "first_load": {"help": "the ledger's first load, as Parquet"},
    "zones": {"help": "the zone lookup, as Parquet or as a file that ends in .csv"},
    "zone_file": {"help": "the zone lookup as a UTF-8 CSV file with a header"},
    "deliveries": {"type": delivery, "nargs": "+", "metavar": "YYYY-MM=PATH"},
    "month": {"type": Month.parse, "metavar": "YYYY-MM"},
    "months": {"type": Month.parse, "nargs": "+", "metavar": "YYYY-MM"},
    # Quality gates.
    "min_bytes": {
        "type": int,
        "help": "refuse a smaller delivery (default %(default)s)",
    },
    "row_floor": {"type": int, "help": "a month needs more rows (default %(default)s)"},
    "vendors": {
        "type": int,
        "nargs": "+",
        "help": "the accepted vendors (default %(default)s)",
    },
    "enforcing": {"action": "store_true", "help": "fail with the first failed check"},
    # Tables.
    "version": {"type": int, "help": "a version number"},
    "since": {"type": int, "help": "the earlier version to compare with"},
    "key": {"help": "the column that identifies a row"},
    "columns": {"nargs": "+", "help": "column names"},
    "partition_by": {"nargs": "+", "help": "the columns to make folders of"},
    "order_by": {
        "nargs": "+",
        "help": "the row that is highest in these columns stays",
    },
    "where": {"help": "an SQL condition"},
    "assign": {"nargs": "+", "metavar": "COLUMN=SQL"},
    "widen": {"action": "store_true", "help": "add columns that the table lacks"},
    "files": {"type": int, "help": "the number of files to write (default: by size)"},
    "file_mib": {"type": int, "help": "the file size to aim at (default %(default)s)"},
    "retain_days": {
        "type": int,
        "help": "how long old versions are kept (default %(default)s)",
    },
    "scd_type": {
        "type": int,
        "choices": (1, 2, 3),
        "help": "the kind of dimension (default 2)",
    },
    # Reports and streams.
    "query": {"help": "a Spark SQL statement"},
    "top": {"type": int, "help": "how many to list (default %(default)s)"},
    "skip": {"type": int, "help": "how many to pass over first"},
    "lateness_hours": {
        "type": int,
        "help": "how long an hour stays open (default %(default)s)",
    },
    "months_behind": {
        "type": int,
        "help": "older pickups are wrong clocks (default %(default)s)",
    },
    "interval": {
        "help": "keep running, and look for files this often, such as '1 minute'"
    },
}
