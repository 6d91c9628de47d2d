"""Replace published directories with staged ones by renaming, without copying data.

A staged directory first moves to ``_incoming`` under the root, which marks it as complete. The
directory it replaces moves to ``_replaced``, where it stays until cleaned up separately. Spark
readers ignore both. If a job fails between steps, ``complete_pending_swaps`` finishes the swap.
"""

from threading import RLock
from urllib.parse import quote, unquote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from starkiln.sources.files import (
    list_data_files,
    list_entry_names,
    exists,
    make_temporary_folder,
    move,
)

_INCOMING, _REPLACED = "_incoming", "_replaced"

# Prevents concurrent jobs from mistaking another job's in-progress swap for an interrupted one.
_SWAP_LOCK = RLock()


def staging_folder(spark: SparkSession, root: str) -> str:
    """Create a staging directory, hidden from readers of the root and deleted on application exit."""
    return make_temporary_folder(spark, f"{root}/_staging", "run")


def swap_in(spark: SparkSession, staged: str, root: str, name: str) -> None:
    """Publish a staged directory as ``root/name``. Both must be on the same file system."""
    with _SWAP_LOCK:
        complete_pending_swaps(spark, root)
        move(spark, staged, f"{root}/{_INCOMING}/{quote(name, safe='')}")
        complete_pending_swaps(spark, root)


def complete_pending_swaps(spark: SparkSession, root: str) -> None:
    """Complete any pending swaps under ``root``."""
    with _SWAP_LOCK:
        for entry in list_entry_names(spark, f"{root}/{_INCOMING}"):
            target = f"{root}/{unquote(entry)}"
            if exists(spark, target):
                move(spark, target, f"{root}/{_REPLACED}/{entry}-{uuid4().hex[:12]}")
            move(spark, f"{root}/{_INCOMING}/{entry}", target)


def replaced_folders(spark: SparkSession, root: str, name: str) -> list[str]:
    """Return the paths that hold the previous contents of ``root/name``."""
    entries = list_entry_names(spark, f"{root}/{_REPLACED}")
    return [
        f"{root}/{_REPLACED}/{entry}"
        for entry in entries
        if unquote(entry.rpartition("-")[0]) == name
    ]


def replaced_files(spark: SparkSession, *roots: str) -> DataFrame:
    """List the data files made obsolete by swaps under the given roots."""
    replaced_dirs = (f"{root}/{_REPLACED}" for root in roots)
    return list_data_files(
        spark,
        *(
            f"{path}/{name}"
            for path in replaced_dirs
            for name in list_entry_names(spark, path)
        ),
    )
