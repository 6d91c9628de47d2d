"""Deterministic stratified sampling with exact sample sizes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starkiln.operators.joins import lookup_join
from starkiln.operators.keys import number_rows
from starkiln.sources.scratch import materialize

# Initial oversampling margin, in standard deviations above a stratum's quota.
FIRST_MARGIN = 6.0


def file_row_hash() -> Column:
    """Hash each row's source file name and row index. The rows must be read from Parquet."""
    return F.xxhash64("_metadata.file_name", "_metadata.row_index")


def stratified_sample(
    df: DataFrame, strata: Sequence[str], one_in: int, seed: int
) -> DataFrame:
    """Uniformly sample ceil(n / ``one_in``) rows from each stratum of n rows.

    Adds ``stratum_rows`` and ``weight``, the number of rows each sampled row represents.

    Each row's values are hashed with the seed, and the rows with the lowest hashes are selected.
    To sample duplicate rows independently, add a column that distinguishes them, such as
    ``file_row_hash``. Only a candidate set slightly larger than the quota is shuffled and sorted;
    if it is too small, sampling is retried with a wider margin.
    """
    stratum = F.struct(*strata).alias("_stratum")
    quotas = materialize(
        df.groupBy(stratum).agg(
            F.count("*").alias("stratum_rows"),
            F.ceil(F.count("*") / one_in).alias("_quota"),
        )
    )
    expected_count = quotas.agg(F.sum("_quota")).first()[0] or 0

    row_hash = F.xxhash64(F.lit(seed), *df.columns, *map(F.isnull, df.columns))
    hashed = df.select(*df.columns, stratum, row_hash.alias("_ticket"))
    with_quotas = lookup_join(hashed, quotas, "_stratum")

    quota = F.col("_quota")
    stratum_size = F.col("stratum_rows")
    margin = FIRST_MARGIN
    while True:
        fraction = (quota + margin * (F.sqrt(quota) + margin)) / stratum_size
        candidates = with_quotas.filter(F.col("_ticket") / 2.0**64 + 0.5 <= fraction)
        ranked = number_rows(
            candidates, ["_ticket", *df.columns], "_place", within=strata
        )
        sampled = ranked.filter(F.col("_place") <= quota)
        if sampled.count() == expected_count:
            return sampled.select(
                *df.columns, stratum_size, (stratum_size / quota).alias("weight")
            )
        margin = 2 * margin + 1
