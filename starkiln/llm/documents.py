"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starkiln.session import shuffle_partitions

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Names of the columns returned by ``document_key_columns``.
DOCUMENT_KEY = ["id", "variant"]

_MAX_ID = 2**63 - 1


def document_key_columns() -> list[Column]:
    """Return key columns that identify and order documents, even with null or duplicate IDs.

    Documents are ordered by ID, nulls last. Different texts with the same ID are distinct
    documents, ordered by text hash. Rows with the same ID and text are the same document.
    """
    return [
        F.coalesce(F.col("doc_id").cast("long"), F.lit(_MAX_ID)).alias("id"),
        F.xxhash64("text", F.isnull("text")).alias("variant"),
    ]


def pack_row() -> Column:
    """Pack all input columns into a ``row`` struct to avoid collisions with temporary columns."""
    return F.struct("*").alias("row")


def unpack_row(df: DataFrame, **extra_columns: Column) -> DataFrame:
    """Expand the ``pack_row`` struct and add extra columns, replacing any with the same name."""
    fields = df.schema["row"].dataType.names
    columns = {name.lower(): F.col("row").getField(name).alias(name) for name in fields}
    columns |= {name: column.alias(name) for name, column in extra_columns.items()}
    return df.select(*columns.values())


def pushdown_barrier(*columns: Column) -> Column:
    """Wrap named columns for a ``select`` so that downstream filters are not pushed through them.

    Spark would otherwise inline their expressions, and all upstream ones, into the filter.
    """
    return F.inline(F.array(F.struct(*columns)))


def block_count(docs_df: DataFrame, block_bytes: int) -> int:
    """Measure the total text size and return how many blocks of about ``block_bytes`` it needs."""
    total_bytes = docs_df.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return total_bytes // block_bytes + 1


def with_duplicate_group_totals(
    df: DataFrame,
    keys: Sequence[str],
    salt_columns: Sequence[str],
    **aggregations: tuple[Callable[[Column], Column], Column],
) -> DataFrame:
    """Return rows with duplicate keys, adding their group's size (``members``) and aggregates.

    Each aggregation is a pair such as ``(F.min, column)``, whose function must also be able to
    merge its own partial results. Groups are salted by ``salt_columns`` to avoid skew, so each
    task processes only part of a large group.
    """
    aggregations = {"members": (F.sum, F.lit(1)), **aggregations}
    salt = F.pmod(F.xxhash64(*salt_columns), F.lit(shuffle_partitions(df.sparkSession)))
    salted_df = df.withColumn("salt", salt)
    key_window = Window.partitionBy(*keys)
    partials_df = salted_df.groupBy(*keys, "salt").agg(
        *(agg_fn(column).alias(name) for name, (agg_fn, column) in aggregations.items())
    )
    totals_df = partials_df.withColumns(
        {
            name: agg_fn(F.col(name)).over(key_window)
            for name, (agg_fn, _) in aggregations.items()
        }
    )
    return salted_df.join(totals_df.filter(F.col("members") > 1), [*keys, "salt"]).drop(
        "salt"
    )


def bottom_k_sample(df: DataFrame, sample_hash: Column, sample_size: int) -> DataFrame:
    """Return up to ``sample_size`` rows with the lowest ``sample_hash``, a 64-bit hash.

    Prefilters to about twice the sample size. Otherwise every task would send ``sample_size`` rows.
    """
    fraction = (2 * sample_size + 100) / max(df.count(), 1)
    return (
        df.filter(sample_hash / 2.0**64 + 0.5 <= fraction)
        .orderBy(sample_hash)
        .limit(sample_size)
    )


def labelled_sample(
    docs_df: DataFrame, labels_df: DataFrame, label_col: str, sample_size: int
) -> DataFrame:
    """Sample documents for up to ``sample_size`` IDs, as ``text``, ``label`` and a ``draw`` hash.

    Only labels 0 and 1 are used. IDs with conflicting labels and texts without words are excluded.
    """
    valid_labels_df = (
        labels_df.filter(F.col(label_col).isin(0, 1) & F.isnotnull("doc_id"))
        .groupBy("doc_id")
        .agg(
            F.min(label_col).cast("int").alias("label"),
            F.max(label_col).alias("highest"),
        )
        .filter(F.col("label") == F.col("highest"))
    )
    sampled_labels_df = bottom_k_sample(
        valid_labels_df, F.xxhash64("doc_id"), sample_size
    )
    labelled_df = docs_df.select("doc_id", "text").join(
        F.broadcast(sampled_labels_df), "doc_id"
    )
    sample_hash = F.xxhash64("doc_id", "text").alias("draw")
    return labelled_df.filter(F.col("text").rlike(WORD_PATTERN)).select(
        "text", "label", sample_hash
    )
