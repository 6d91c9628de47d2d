"""Reference SQL implementations of the jobs.

Each job package has a ``sql`` folder with one DuckDB statement per result. They are written for
clarity, not for scale, and the tests compare the Spark jobs against them. A ``${name}`` placeholder
expands to the statement of that name, as a subquery.
"""

import re
from functools import cache
from pathlib import Path


@cache
def statement_files() -> dict[str, Path]:
    """Map each statement name in the library to its SQL file."""
    return {path.stem: path for path in sorted(Path(__file__).parent.rglob("*.sql"))}


def expand_statement(sql: str) -> str:
    """Replace each ``${name}`` placeholder with the named statement as a subquery."""
    return re.sub(r"\$\{(\w+)\}", lambda match: f"(\n{load_statement(match[1])})", sql)


def load_statement(name: str) -> str:
    """Load a fully expanded statement that references the input tables by name."""
    return expand_statement(statement_files()[name].read_text(encoding="utf-8"))
