"""Utilities for Parquet directories and small files on any Hadoop-compatible file system."""

from collections.abc import Sequence
from urllib.parse import unquote, urlsplit
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starkiln.session import enable_concurrent_writers

MIB = 1024 * 1024


def write_parquet(
    rows: DataFrame, path: str, mode: str = "error", partition_by: Sequence[str] = ()
) -> None:
    """Write Parquet without a shuffle. Overwrites are dynamic, keeping untouched partitions."""
    if mode == "overwrite" and not partition_by and _reads_from(rows, path):
        raise ValueError(f"{path} would be emptied before the rows are read from it")
    if partition_by:
        enable_concurrent_writers(rows.sparkSession)
    writer = rows.write.partitionBy(*partition_by).option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.parquet(path, mode=mode)


def list_data_files(spark: SparkSession, *paths: str) -> DataFrame:
    """Return the ``path``, ``bytes`` and ``modified_at`` of each data file under ``paths``.

    Spark lists the files without opening them. Markers, checksums and logs are excluded.
    """
    files_df = spark.read.load(
        list(paths), format="binaryFile", recursiveFileLookup=True
    )
    # Spark partitions the scan by file size, which creates far too many tasks for a listing.
    return files_df.coalesce(spark.sparkContext.defaultParallelism).select(
        "path",
        F.col("length").alias("bytes"),
        F.col("modificationTime").alias("modified_at"),
    )


def partition_value(column: str) -> Column:
    """Extract a partition column's string value from the ``path`` in ``list_data_files`` output."""
    return F.regexp_extract("path", f".*/{column}=([^/]*)/", 1)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether the path is an existing directory."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory()


def list_entry_names(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted names of a directory's entries, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def list_part_files(spark: SparkSession, path: str) -> list[str]:
    """Return the part file names in the output directory of a single write, in task order."""
    names = (name for name in list_entry_names(spark, path) if name.startswith("part-"))
    return sorted(names, key=lambda name: int(name.split("-")[1]))


def list_partition_folders(
    spark: SparkSession, root: str, name: str, depth: int
) -> list[str]:
    """List leaf partition directories ``depth`` levels below ``name``, relative to ``root``."""
    dirs = [name]
    for _ in range(depth):
        entries = (
            (path, entry)
            for path in dirs
            for entry in list_entry_names(spark, f"{root}/{path}")
        )
        dirs = [f"{path}/{entry}" for path, entry in entries if "=" in entry]
    return dirs


def find_any_entry(spark: SparkSession, path: str) -> str | None:
    """Return the path of any one entry in a directory, or None, without listing the rest."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if (
        fs.exists(hadoop_path)
        and (entries := fs.listStatusIterator(hadoop_path)).hasNext()
    ):
        return entries.next().getPath().toString()
    return None


def read_text_file(spark: SparkSession, path: str) -> str:
    """Read a small text file into a string."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file atomically. Fail if it already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid4().hex}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(f"{path} was written by someone else")


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.mkdirs(hadoop_path):
        raise OSError(f"cannot create {path}")


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory. Fail if the target already exists."""
    fs, target_path = _resolve_hadoop_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(
        _resolve_hadoop_path(spark, source)[1], target_path
    ):
        raise OSError(f"cannot move {source} to {target}")


def make_temporary_folder(spark: SparkSession, parent: str, prefix: str) -> str:
    """Create a uniquely named directory that is deleted when the application exits."""
    path = f"{parent.rstrip('/')}/{prefix}-{uuid4().hex}"
    make_folder(spark, path)
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.deleteOnExit(hadoop_path)
    return fs.makeQualified(hadoop_path).toString()


def _reads_from(rows: DataFrame, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(rows.sparkSession, path)
    prefix = fs.makeQualified(hadoop_path).toUri().getPath() + "/"
    return any(
        unquote(urlsplit(file).path).startswith(prefix) for file in rows.inputFiles()
    )


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )
