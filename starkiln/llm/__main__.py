"""Entry point for ``python -m starkiln.llm`` and ``spark-submit``."""

import argparse
import sys
from collections.abc import Sequence

from starkiln.cli import add_commands, run_command
from starkiln.llm import commands
from starkiln.llm.mixing import Level


def level(text: str) -> Level:
    """Parse a mixing level in the format COLUMN or COLUMN:NAME=WEIGHT,NAME=WEIGHT."""
    column, _, weights = text.partition(":")
    pairs = (pair.rsplit("=", 1) for pair in weights.split(",") if pair)
    return Level(column, {name: float(weight) for name, weight in pairs})


OPTIONS = {
    # Input tables in Parquet format.
    "docs": {"help": "the documents, with doc_id and text"},
    "labels": {"help": "doc_id and quality (1 good, 0 bad) of some documents"},
    "benchmark": {"help": "the test items, with item_id and text"},
    "pages": {"help": "the web pages, with page_id, url and html"},
    "findings": {"help": "rows of secrets-find, with a column is_secret"},
    # Artifacts written by one command and read by another.
    "model": {"help": "the model's JSON file"},
    "index": {"help": "the folder of the index"},
    "archive": {"help": "the folder of the archives"},
    # Job parameters.
    "lenient": {
        "action": "store_true",
        "help": "pass over damaged records instead of failing",
    },
    "threshold": {
        "type": float,
        "help": "the least that counts, 0 to 1 (default %(default)s)",
    },
    "length": {
        "type": int,
        "help": "the bytes of a repeated string (default %(default)s)",
    },
    "min_lines": {
        "type": int,
        "help": "the lines that make a run (default %(default)s)",
    },
    "min_chars": {
        "type": int,
        "help": "the characters that make a run (default %(default)s)",
    },
    "window": {
        "type": int,
        "help": "the words that make a quotation (default %(default)s)",
    },
    "slop": {"type": int, "help": "how many other words may stand in between"},
    "levels": {
        "type": level,
        "nargs": "+",
        "metavar": "COLUMN[:NAME=WEIGHT,...]",
        "help": "the levels of the tree from the top; unlisted names weigh 1",
    },
    "total_words": {
        "type": int,
        "help": "the size of the mix (default: that of the corpus)",
    },
    "max_epochs": {
        "type": float,
        "help": "how often a leaf may be read (default %(default)s)",
    },
    "seed": {"type": int, "help": "decides the order within each epoch"},
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run the CLI. Return 0 on success, or 1 if the job rejected its input."""
    parser = argparse.ArgumentParser(
        "python -m starkiln.llm", description="Run one corpus job."
    )
    add_commands(parser, commands, OPTIONS)
    return run_command(parser, argv)


if __name__ == "__main__":
    sys.exit(main())
