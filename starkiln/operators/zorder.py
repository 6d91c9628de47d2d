"""Z-order clustering: colocate rows with similar values across several columns in the same file.

Each column is mapped to its rank among sampled quantiles, which works for any orderable type and
any distribution. Interleaving the bits of the ranks gives the Z-value used as the sort key.
"""

import math
from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from starkiln.functions.columns import constant_array
from starkiln.operators.joins import union_by_name
from starkiln.session import run_concurrently, split_codegen
from starkiln.sources.files import (
    make_temporary_folder,
    move,
    list_part_files,
    write_parquet,
)

ROWS_PER_SORT = 250_000

_MIN_RANK_BITS, _MAX_RANK_BITS = 8, 14
_CURVE_BITS = 62
_SAMPLES_PER_RANK = 8


def cluster_zorder(
    df: DataFrame,
    columns: Sequence[str],
    files: int,
    max_files_per_value: int | None = None,
    within: Sequence[str] = (),
) -> DataFrame:
    """Z-order rows read from Parquet into at most ``files`` sorted partitions of similar size.

    Rows with equal values in all ``columns`` are salted so they can span several partitions if
    they would overfill one. ``max_files_per_value`` caps that spread, and therefore the number of
    files a lookup must open. Rows are Z-ordered separately for each value of the ``within``
    columns, such as a table's partition columns.
    """
    target_bits = min(
        max(math.ceil(math.log2(files)) + 4, _MIN_RANK_BITS), _MAX_RANK_BITS
    )
    bits = min(target_bits, _CURVE_BITS // len(columns))

    # Salt by source file and row index, which distinguishes duplicates and is stable across retries.
    position_hash = F.xxhash64("_metadata.file_path", "_metadata.row_index")
    ranked = df.withColumn(
        "_salt", F.pmod(position_hash, F.lit(max_files_per_value or 16 * files))
    )
    rank_cols = [f"_rank_{name}" for name in columns]
    for name, rank_col, boundaries in zip(
        columns, rank_cols, _quantile_boundaries(df, columns, bits), strict=True
    ):
        ranked = _with_rank(ranked, name, rank_col, boundaries, bits)

    sort_cols = [*within, "_curve", *columns]
    return (
        ranked.select(
            *df.columns, "_salt", interleave_bits(rank_cols, bits).alias("_curve")
        )
        .repartitionByRange(files, *sort_cols, "_salt")
        .sortWithinPartitions(*sort_cols)
        .select(*df.columns)
    )


def write_zordered(
    df: DataFrame, columns: Sequence[str], files: int, path: str
) -> None:
    """Write rows read from Parquet to a new folder, as at most ``files`` files in Z-order.

    Sorting a file's rows takes many times its on-disk size in memory. The data is therefore sorted
    and staged in small chunks, and adjacent chunks are then concatenated into each output file.
    """
    spark = df.sparkSession
    num_chunks = files * math.ceil(df.count() / files / ROWS_PER_SORT)
    if num_chunks <= files:
        write_parquet(cluster_zorder(df, columns, files), path)
        return
    staging_dir = make_temporary_folder(spark, path.rpartition("/")[0], "_stretches")
    cluster_zorder(df, columns, num_chunks).write.parquet(
        f"{staging_dir}/sorted", compression="zstd"
    )
    chunk_files = list_part_files(spark, f"{staging_dir}/sorted")
    files = min(files, len(chunk_files))

    def compact_chunks(file_index: int) -> None:
        input_files = chunk_files[
            file_index
            * len(chunk_files)
            // files : (file_index + 1)
            * len(chunk_files)
            // files
        ]
        chunk_dfs = (
            spark.read.schema(df.schema).parquet(f"{staging_dir}/sorted/{name}")
            for name in input_files
        )
        write_parquet(
            union_by_name(chunk_dfs).coalesce(1), f"{staging_dir}/{file_index}"
        )
        for name in list_part_files(spark, f"{staging_dir}/{file_index}"):
            output_name = name.replace("part-00000", f"part-{file_index:05d}")
            move(spark, f"{staging_dir}/{file_index}/{name}", f"{path}/{output_name}")

    run_concurrently(
        spark, (partial(compact_chunks, file_index) for file_index in range(files))
    )


def interleave_bits(columns: Sequence[str], bits: int) -> Column:
    """Interleave the low bits of integer columns. The first column supplies the highest bit."""
    padding = "0" * (len(columns) - 1)
    morton_table = constant_array(
        [int(padding.join(f"{n:b}"), 2) for n in range(1 << bits)], "bigint"
    )
    return sum(
        F.shiftleft(F.get(morton_table, name), offset)
        for offset, name in enumerate(reversed(columns))
    )


def _quantile_boundaries(
    df: DataFrame, columns: Sequence[str], bits: int
) -> list[Column]:
    """Return a constant array of quantile boundaries per column, based on a fixed-size sample."""
    num_buckets = 1 << bits
    fraction = min(1.0, num_buckets * _SAMPLES_PER_RANK / max(df.count(), 1))
    sample = df.select(*columns).sample(fraction, seed=0)
    sorted_values = sample.agg(
        *(F.sort_array(F.collect_list(name)).alias(name) for name in columns)
    )

    def get_boundary_strings(name: str) -> Column:
        return F.transform(
            F.sequence(F.lit(1), F.lit(num_buckets - 1)),
            lambda bucket: F.get(
                name, (bucket / num_buckets * F.size(name)).cast("int")
            ).cast("string"),
        )

    boundaries_row = sorted_values.select(*map(get_boundary_strings, columns)).first()
    return [
        constant_array(boundaries, "string").cast(ArrayType(field.dataType))
        for boundaries, field in zip(boundaries_row, sample.schema, strict=True)
    ]


def _with_rank(
    df: DataFrame, column: str, rank_col: str, boundaries: Column, bits: int
) -> DataFrame:
    """Rank each value by the number of boundaries below it, using binary search. Nulls rank 0."""
    df = split_codegen(df).withColumn(rank_col, F.lit(0))
    for step in (1 << bit for bit in reversed(range(bits))):
        exceeds_boundary = F.get(boundaries, F.col(rank_col) + (step - 1)) < F.col(
            column
        )
        df = df.withColumn(
            rank_col, F.col(rank_col) + F.when(exceeds_boundary, step).otherwise(0)
        )
    return df
