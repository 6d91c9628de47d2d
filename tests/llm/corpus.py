"""Small corpora for tests. All text is synthetic."""

import random

from pyspark.sql import functions as F

from starkiln.sources.literal import literal_table

# Column names the operators use internally, plus some that require quoting.
CLASHING_NAMES = (
    "row id variant block draw salt score lines words size kind leaf epoch n_tokens found kept "
    "removed path values a.b x`y"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\v\f",
    "\n\n\n",
    "\0",
    "x",
    "Ünï çödé 😀 İ ß",
    "12 34 ?!",
]


def documents(spark, rows, partitions=3):
    """Build a documents DataFrame from (id, text) pairs or from texts, numbered from 0."""
    pairs = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(rows)
    ]
    return literal_table(spark, pairs, "doc_id long, text string").repartition(
        partitions
    )


def with_clashing_columns(df):
    """Add a column for each of ``CLASHING_NAMES``, with the column name as its value."""
    return df.select("*", *(F.lit(name).alias(name) for name in CLASHING_NAMES))


def assert_columns_preserved(row, replaced=()):
    """Assert that each clashing column appears once and only those in ``replaced`` changed."""
    assert len(set(row.__fields__)) == len(row)
    assert [name for name in CLASHING_NAMES if row[name] != name] == [
        name for name in CLASHING_NAMES if name in replaced
    ]


def words(count, seed, alphabet="etaoinshrdlu"):
    """Generate a list of random words."""
    rng = random.Random(seed)
    return ["".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(count)]


def prose(count, seed):
    """Generate random text with ten words per sentence and three sentences per line."""
    tokens = words(count, seed)
    sentences = [
        " ".join(tokens[i : i + 10]).capitalize() + "." for i in range(0, count, 10)
    ]
    return "\n".join(
        " ".join(sentences[i : i + 3]) for i in range(0, len(sentences), 3)
    )
