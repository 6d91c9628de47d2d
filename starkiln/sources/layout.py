"""Table partitioning by column value and by key range."""

from bisect import bisect_right
from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starkiln.functions.columns import constant_array

# Partition column for range partitioning. Holds the inclusive lower bound of the key range.
KEY_FROM = "key_from"

ROWS_PER_RANGE = 20_000_000

_LOWEST_KEY = -(2**63)


@dataclass(frozen=True)
class PartitionLayout:
    """Partitioning by the ``partition_by`` columns and by ranges of an integer ``key``.

    With range partitioning, a batch of nearby keys reads and overwrites only a few partitions.
    Boundaries follow the key distribution, so gaps between keys do not cause skew. Null keys
    belong to the first range.
    """

    partition_by: Sequence[str] = ()
    key: str | None = None
    rows_per_range: int = ROWS_PER_RANGE
    range_starts: Sequence[int] = (_LOWEST_KEY,)

    @property
    def folder_columns(self) -> list[str]:
        """The partition columns, in directory nesting order."""
        return [*self.partition_by, KEY_FROM] if self.key else list(self.partition_by)

    def range_start(self) -> Column:
        """Return the lower bound of the range containing each row's key, using binary search."""
        if len(self.range_starts) == 1:
            return F.lit(_LOWEST_KEY).alias(KEY_FROM)
        starts = constant_array(self.range_starts, "bigint")
        steps = [
            1 << bit for bit in reversed(range(len(self.range_starts).bit_length()))
        ]

        def advance(idx: Column, step: Column) -> Column:
            return F.when(
                F.get(starts, idx + step) <= F.col(self.key), idx + step
            ).otherwise(idx)

        return F.get(starts, F.aggregate(F.lit(steps), F.lit(0), advance)).alias(
            KEY_FROM
        )

    def placed(self, df: DataFrame) -> DataFrame:
        """Add the range partition column if the layout has a ``key``."""
        return df.withColumn(KEY_FROM, self.range_start()) if self.key else df

    def gathered(self, df: DataFrame) -> DataFrame:
        """Add the range partition column and rebalance on it to avoid writing many small files."""
        df = self.placed(df)
        return df.hint("rebalance", KEY_FROM) if len(self.range_starts) > 1 else df

    def split_for(self, df: DataFrame) -> Self:
        """Return a layout with oversized ranges split to about half of ``rows_per_range`` each.

        ``df`` must include all existing rows in the ranges it touches, as they must be rewritten.
        """
        keys_df = df.select(self.key, self.range_start())
        counts_df = (
            keys_df.groupBy(KEY_FROM)
            .count()
            .filter(F.col("count") > self.rows_per_range)
        )
        if not (oversized := dict(counts_df.collect())):
            return self
        num_ranges = 2 * sum(oversized.values()) // self.rows_per_range
        fractions = [i / num_ranges for i in range(1, num_ranges)]
        quantiles = F.percentile_approx(
            self.key, fractions, max(10_000, 10 * num_ranges)
        )
        bounds = (
            keys_df.filter(F.col(KEY_FROM).isin(list(oversized)))
            .agg(quantiles)
            .first()[0]
            or []
        )
        starts = self.range_starts
        new_starts = {
            key for key in bounds if starts[bisect_right(starts, key) - 1] in oversized
        }
        return replace(self, range_starts=sorted(new_starts.union(starts)))
