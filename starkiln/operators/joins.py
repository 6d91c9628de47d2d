"""Lookup joins that adapt to table size and join key skew."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starkiln.functions.predicates import all_of
from starkiln.session import shuffle_partitions
from starkiln.sources.sizes import fits_broadcast

# The most frequent keys are salted across several tasks. Any key beyond this limit accounts for
# less than 0.1% of the rows and is joined without salting.
MAX_HOT_KEYS = 1000
ROWS_PER_SALT = 20_000
_SAMPLES_PER_SALT = 200


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Join a lookup table that has one row per join key. ``how`` is "left" or "inner".

    A lookup known to be small is broadcast to avoid a shuffle. A larger one uses a shuffle join
    in which hot keys, including null, are salted. Hot keys are sampled from ``keys_like`` if
    given, which avoids recomputing earlier joins in a chain of lookups.
    """
    if how not in ("left", "inner"):
        raise ValueError(f"a lookup join is 'left' or 'inner', not {how!r}")
    keys = [on] if isinstance(on, str) else list(on)
    if fits_broadcast(lookup):
        joined = df.join(F.broadcast(lookup), keys, how)
    elif not df.isStreaming and (hot_keys := _find_hot_keys(keys_like or df, keys)):
        joined = _salted_join(df, lookup, keys, how, hot_keys)
    else:
        joined = df.join(lookup, keys, how)
    return joined.select(
        *df.columns, *(name for name in lookup.columns if name not in keys)
    )


def role_playing_join(
    fact: DataFrame, dimension: DataFrame, key: str, roles: Mapping[str, str]
) -> DataFrame:
    """Join a dimension once per role, adding its columns as ``<role>_<column>``.

    ``roles`` maps each role to its foreign key in the fact table.
    """
    joined = fact
    for role, foreign_key in roles.items():
        aliases = [
            foreign_key if name == key else f"{role}_{name}"
            for name in dimension.columns
        ]
        joined = lookup_join(
            joined, dimension.toDF(*aliases), foreign_key, keys_like=fact
        )
    return joined


def filter_by_keys(df: DataFrame, keys: DataFrame, how: str = "left_semi") -> DataFrame:
    """Keep the rows matching ``keys``, or exclude them with "left_anti". The join is null-safe.

    Keys are not salted, so reduce the input to a few rows per key first.
    """
    renamed_keys = keys.toDF(*(f"_key_{name}" for name in keys.columns))
    condition = all_of(
        F.col(name).eqNullSafe(F.col(f"_key_{name}")) for name in keys.columns
    )
    return df.join(renamed_keys, condition, how)


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def _find_hot_keys(df: DataFrame, keys: list[str]) -> DataFrame | None:
    """Return the hot keys with their salt counts, or None if there are no hot keys.

    They are estimated from a sample, which affects partitioning but never the join result. They
    are collected to the driver so that both sides of the join see the same set.
    """
    spark = df.sparkSession
    fraction = min(_SAMPLES_PER_SALT / ROWS_PER_SALT, 1.0)
    required_salts = F.ceil(F.col("count") / fraction / ROWS_PER_SALT)
    num_salts = F.least(required_salts, F.lit(shuffle_partitions(spark)))
    hot_keys = (
        df.select(F.struct(*keys).alias("_hot_key"))
        .sample(fraction, seed=0)
        .groupBy("_hot_key")
        .count()
        .filter(num_salts > 1)
        .orderBy(F.desc("count"))
        .limit(MAX_HOT_KEYS)
        .select("_hot_key", num_salts.cast("int").alias("_salts"))
    )
    collected = hot_keys.toArrow()
    return (
        spark.createDataFrame(collected, hot_keys.schema)
        if collected.num_rows
        else None
    )


def _salted_join(
    df: DataFrame, lookup: DataFrame, keys: list[str], how: str, hot_keys: DataFrame
) -> DataFrame:
    def with_salt_counts(side: DataFrame) -> DataFrame:
        return side.join(
            F.broadcast(hot_keys), F.struct(*keys) == F.col("_hot_key"), "left"
        )

    # Derive the salt from the row's values and partition ID so it is stable across task retries.
    hashable_cols = [name for name, dtype in df.dtypes if "map<" not in dtype]
    num_salts = F.coalesce("_salts", F.lit(1))
    row_salt = F.pmod(
        F.xxhash64(F.spark_partition_id(), *hashable_cols), num_salts
    ).alias("_salt")
    all_salts = F.explode(F.sequence(F.lit(0), num_salts - 1)).alias("_salt")
    salted = with_salt_counts(df).select(*df.columns, row_salt)
    replicated_lookup = with_salt_counts(lookup).select(*lookup.columns, all_salts)
    return salted.join(replicated_lookup, [*keys, "_salt"], how)
