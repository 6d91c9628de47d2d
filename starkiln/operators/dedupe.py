"""Deduplicate by key or by full row, and expand duplicate counts back into rows."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starkiln.operators.joins import MAX_HOT_KEYS, union_by_name
from starkiln.operators.ranking import top_per_group
from starkiln.session import shuffle_partitions

COPIES_PER_TASK = 50_000
MAX_BROADCAST_DIGESTS = 500_000
GROUPS_PER_TASK = 250_000
_SAMPLES_PER_TASK = 100


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key, ranked by ``order_by`` descending with nulls last.

    Each task emits only one row per key, regardless of how many it reads.
    """
    sort_order = [F.desc_nulls_last(name) for name in order_by]
    return top_per_group(rows, keys, sort_order, 1, "_place").drop("_place")


def group_duplicates(
    rows: DataFrame, columns: Sequence[str], *aggs: Column
) -> DataFrame:
    """Group by ``columns``, returning the row count as ``copies`` plus any extra aggregates.

    Intended for mostly unique data, where a plain ``groupBy`` would hold nearly all of a task's
    input in memory. Rows are first hash-partitioned to a fixed target size. Only hot values,
    detected by sampling, are pre-aggregated before the shuffle, so that no single task receives
    all their duplicates.
    """
    min_partitions = math.ceil(rows.count() / GROUPS_PER_TASK)
    num_partitions = max(
        min_partitions, rows.sparkSession.sparkContext.defaultParallelism
    )
    hashed = rows.withColumn("_digest", F.hash(*columns))
    splits = [hashed.repartition(num_partitions, "_digest")]
    if min_partitions > 1 and (hot_digests := _find_hot_digests(hashed)):
        is_hot = F.col("_digest").isin(hot_digests)
        splits = [
            hashed.filter(is_hot),
            hashed.filter(~is_hot).repartition(num_partitions, "_digest"),
        ]
    grouped = (split.groupBy("_digest", *columns) for split in splits)
    return union_by_name(
        split.agg(F.count("*").alias("copies"), *aggs).drop("_digest")
        for split in grouped
    )


def unseen_rows(
    rows: DataFrame, existing: DataFrame, digest_col: str | None = None
) -> DataFrame:
    """Return the distinct rows missing from ``existing``, each with its count as ``copies``.

    Existing rows are prefiltered by row hash, or ``digest_col`` if given, before the full-row
    comparison. The distinct incoming hashes are broadcast if there are few enough. Otherwise the
    two sides' hashes are intersected first, and full existing rows are shuffled only if that
    intersection is also too large to broadcast. Both sides are counted in one aggregation, so no
    single task receives all duplicates of a row. Null equals null, and NaN equals NaN.
    """
    row_hash = F.col(digest_col) if digest_col else F.xxhash64(*rows.columns)
    new_hashes, old_hashes = (
        df.select(row_hash.alias("_digest")).distinct() for df in (rows, existing)
    )
    for candidate_hashes in (new_hashes, new_hashes.join(old_hashes, "_digest")):
        if candidate_hashes.count() <= MAX_BROADCAST_DIGESTS:
            candidate_hashes = F.broadcast(candidate_hashes)
            break
    existing = existing.join(
        candidate_hashes, row_hash == F.col("_digest"), "left_semi"
    )
    return (
        union_by_name(
            [rows.withColumn("_new", F.lit(True)), existing.select(*rows.columns)]
        )
        .groupBy(*rows.columns)
        .agg(F.count("_new").alias("copies"), F.count("*").alias("_sightings"))
        .filter(F.col("copies") == F.col("_sightings"))
        .drop("_sightings")
    )


def expand_copies(
    rows: DataFrame, copies: str, copy_no_col: str = "copy_no"
) -> DataFrame:
    """Replicate each row by the count in its ``copies`` column, numbering the copies from 1.

    Rows with very large counts are expanded across multiple tasks to avoid skew.
    """
    count = F.col(copies)
    small = rows.filter(count.between(1, COPIES_PER_TASK)).withColumn(
        "_first", F.lit(1)
    )
    large = (
        rows.filter(count > COPIES_PER_TASK)
        .withColumn(
            "_first", F.explode(F.sequence(F.lit(1), count, F.lit(COPIES_PER_TASK)))
        )
        .repartition(shuffle_partitions(rows.sparkSession), "_first", *rows.columns)
    )
    chunk_end = F.least(F.col("_first") + (COPIES_PER_TASK - 1), count)
    copy_numbers = F.explode(F.sequence("_first", chunk_end))
    return (
        small.unionByName(large)
        .withColumn(copy_no_col, copy_numbers)
        .drop("_first", copies)
    )


def _find_hot_digests(hashed: DataFrame) -> list[int]:
    """Estimate which digests would each fill over half a task. Affects only partitioning."""
    fraction = min(_SAMPLES_PER_TASK / GROUPS_PER_TASK, 1.0)
    counts = hashed.sample(fraction, seed=0).groupBy("_digest").count()
    hot_digests = counts.filter(F.col("count") > fraction * GROUPS_PER_TASK / 2)
    return [
        digest for digest, _ in hot_digests.orderBy(F.desc("count")).take(MAX_HOT_KEYS)
    ]
