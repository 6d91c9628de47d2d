"""Sparse matrix of documents by word shingles, compressed for efficient multiplication.

Two reductions preserve the dot products of distinct rows: columns with a single entry are dropped,
and columns with the same set of documents are merged into one, weighted by the number merged. This
reduces the overlap between two near-duplicates from thousands of entries to a few.

Shingles and document sets are identified by 64-bit hashes.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from starkiln.llm import arrays
from starkiln.llm.documents import block_count
from starkiln.session import shuffle_partitions

# To avoid skew, hot shingles are not shuffled to a single task and remain separate columns.
# Shingles beyond this limit are less frequent and are partitioned normally.
MAX_HOT_SHINGLES = 1 << 18
_SAMPLES_PER_HOT_SHINGLE = 50


def build_shingle_matrix(
    docs: DataFrame, shingle_size: int, block_bytes: int, hot_threshold: int
) -> DataFrame:
    """Return one row per ``doc_id`` with its distinct shingle count ``size`` and shared ``columns``.

    Each matrix column has a ``spread`` (document frequency), a ``name`` (hash), a ``leader``
    (minimum document id) and a ``weight``. Columns are sorted by ascending document frequency.

    The matrix is transposed in column blocks, one per ``block_bytes`` of text. Hot shingles, which
    occur in more than about ``hot_threshold`` documents, are detected by sampling and excluded from
    the transpose, so their ``spread`` and ``leader`` are sample estimates. This affects only how
    work is partitioned, not the result.
    """
    sc = docs.sparkSession.sparkContext
    texts_df = docs.filter(F.isnotnull("doc_id")).select(
        F.col("doc_id").cast("long"), "text"
    )
    num_blocks = max(block_count(texts_df, block_bytes), sc.defaultParallelism)
    hot_shingles = sc.broadcast(
        _find_hot_shingles(texts_df, shingle_size, hot_threshold)
    )
    transposer = _Transposer(shingle_size, num_blocks, block_bytes, hot_shingles)

    matrix_column = F.when(
        F.isnotnull("name"), F.struct("spread", "name", "leader", "weight")
    )
    return (
        texts_df.mapInArrow(
            transposer.deal, "block int, sizes boolean, ids binary, values binary"
        )
        .repartitionById(
            min(num_blocks, shuffle_partitions(docs.sparkSession)), "block"
        )
        .groupBy("block")
        .applyInArrow(
            lambda block: transposer.merge_columns(block),
            "doc_id long, weight long, spread long, name long, leader long",
        )
        .repartition("doc_id")
        .groupBy("doc_id", "spread", "name", "leader")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("doc_id")
        .agg(
            F.sum(F.when(F.isnull("name"), F.col("weight"))).alias("size"),
            F.sort_array(F.collect_list(matrix_column)).alias("columns"),
        )
    )


def _find_hot_shingles(
    texts_df: DataFrame, shingle_size: int, hot_threshold: int
) -> pa.Table:
    def explode_shingles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in arrays.chunk_texts(batch["text"]):
                shingles, sizes = _shingle_sets(batch["text"][chunk], shingle_size)
                doc_ids = np.repeat(batch["doc_id"][chunk].to_numpy(), sizes)
                yield pa.RecordBatch.from_pydict({"doc_id": doc_ids, "name": shingles})

    fraction = min(_SAMPLES_PER_HOT_SHINGLE / hot_threshold, 1.0)
    return (
        texts_df.sample(fraction, seed=0)
        .mapInArrow(explode_shingles, "doc_id long, name long")
        .groupBy("name")
        .agg(
            F.ceil(F.count("*") / fraction).alias("spread"),
            F.min("doc_id").alias("leader"),
        )
        .filter(F.col("spread") > hot_threshold)
        .orderBy(F.desc("spread"))
        .limit(MAX_HOT_SHINGLES)
        .toArrow()
    )


def _shingle_sets(texts: pa.Array, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes, concatenated, and the count per text."""
    hash_sets = []
    for chunk in arrays.chunk_texts(texts):
        words = arrays.split_words(pc.ascii_lower(texts[chunk]))
        word_hashes = np.fromiter(
            map(xxh3_64_intdigest, words.vocabulary.to_numpy(False)), np.uint64
        )
        word_counts = np.diff(words.offsets)
        # Zero-pad each text so that one with too few words still produces a single shingle.
        starts = arrays.sizes_to_offsets(word_counts + shingle_size)
        padded = np.zeros(starts[-1] + shingle_size, np.uint64)
        padded[arrays.concat_ranges(starts[:-1], word_counts)] = word_hashes[words.ids]
        factors = arrays.mix64(np.arange(shingle_size)) | 1
        shingles = sum(
            padded[i : i - shingle_size] * factor for i, factor in enumerate(factors)
        )
        for start, count in zip(
            starts, np.maximum(word_counts - shingle_size + 1, word_counts > 0)
        ):
            sorted_hashes = np.sort(shingles[start : start + count])
            hash_sets.append(sorted_hashes[arrays.run_starts(sorted_hashes)])
    return np.concatenate(hash_sets).view(np.int64), np.array(
        [len(hashes) for hashes in hash_sets]
    )


@dataclass(frozen=True)
class _Transposer:
    """Map and reduce steps of the shuffle that transposes the matrix."""

    words: int
    blocks: int
    block_bytes: int
    crowded: Broadcast

    def deal(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield matrix entries and row sizes, packed by destination block."""
        for batch in batches:
            for chunk in arrays.chunk_texts(batch["text"], self.block_bytes):
                shingles, sizes = _shingle_sets(batch["text"][chunk], self.words)
                doc_ids = batch["doc_id"][chunk].to_numpy()
                id_hashes = arrays.mix64(doc_ids).view(np.int64)
                yield self._pack(id_hashes, doc_ids, sizes, are_sizes=True)
                partition_keys = np.where(
                    self._listed(shingles) < 0, shingles, np.repeat(id_hashes, sizes)
                )
                yield self._pack(
                    partition_keys, np.repeat(doc_ids, sizes), shingles, are_sizes=False
                )

    def merge_columns(self, block: pa.Table) -> pa.Table:
        """Return a block's weighted entries. Those with a null ``name`` sum to the row sizes."""
        tables = [_build_entries_table(*_unpack_shingles(block.filter(block["sizes"])))]
        doc_ids, shingles = _unpack_shingles(block.filter(pc.invert(block["sizes"])))

        hot_indices = self._listed(shingles)
        hot_entries = self.crowded.value.take(hot_indices[hot_indices >= 0])
        column_fields = (hot_entries[name] for name in ("spread", "name", "leader"))
        tables.append(
            _build_entries_table(
                doc_ids[hot_indices >= 0],
                np.ones(len(hot_entries), np.int64),
                *column_fields
            )
        )

        order = np.argsort(shingles)
        is_run_start = arrays.run_starts(shingles[order])
        order = order[
            ~(is_run_start & np.append(is_run_start[1:], True))
            & (hot_indices[order] < 0)
        ]
        order = order[np.lexsort((doc_ids[order], shingles[order]))]
        doc_ids = doc_ids[order]
        shingles = shingles[order]
        # Correct the size for shingles counted in multiple input rows with the same doc_id.
        is_first = arrays.run_starts(shingles, doc_ids)
        duplicate_ids, duplicate_counts = np.unique(
            doc_ids[~is_first], return_counts=True
        )
        tables += [
            _build_entries_table(duplicate_ids, -duplicate_counts),
            _merge_duplicate_columns(doc_ids[is_first], shingles[is_first]),
        ]
        return pa.concat_tables(tables)

    def _listed(self, shingles: np.ndarray) -> np.ndarray:
        return (
            pc.index_in(shingles, self.crowded.value["name"]).fill_null(-1).to_numpy()
        )

    def _pack(
        self,
        partition_keys: np.ndarray,
        doc_ids: np.ndarray,
        values: np.ndarray,
        are_sizes: bool,
    ) -> pa.RecordBatch:
        block_ids = ((partition_keys >> 16) % self.blocks).astype(
            np.min_scalar_type(self.blocks)
        )
        order = np.argsort(block_ids, kind="stable")
        block_ids = block_ids[order]
        doc_ids = doc_ids[order]
        block_starts = np.flatnonzero(arrays.run_starts(block_ids))
        # Delta-encode the ids so they compress well in the shuffle.
        deltas = np.diff(doc_ids, prepend=0)
        deltas[block_starts] = doc_ids[block_starts]
        byte_offsets = 8 * np.append(block_starts, len(block_ids))
        return pa.RecordBatch.from_pydict(
            {
                "block": block_ids[block_starts].astype(np.int32),
                "sizes": np.full(len(block_starts), are_sizes),
                "ids": arrays.binary_array(deltas, byte_offsets),
                "values": arrays.binary_array(values[order], byte_offsets),
            }
        )


def _unpack_shingles(packed: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    deltas, offsets = arrays.flatten_bytes(packed["ids"])
    prefix_sums = arrays.sizes_to_offsets(deltas.view(np.int64))
    doc_ids = prefix_sums[1:] - np.repeat(
        prefix_sums[offsets[:-1] // 8], np.diff(offsets) // 8
    )
    return doc_ids, arrays.flatten_bytes(packed["values"])[0].view(np.int64)


def _merge_duplicate_columns(doc_ids: np.ndarray, shingles: np.ndarray) -> pa.Table:
    column_starts = np.flatnonzero(arrays.run_starts(shingles))
    column_hashes = np.add.reduceat(arrays.mix64(doc_ids), column_starts).view(np.int64)
    column_hashes, first_indices, weights = np.unique(
        column_hashes, return_index=True, return_counts=True
    )
    starts = column_starts[first_indices]
    doc_freqs = np.diff(column_starts, append=len(doc_ids))[first_indices]
    entry_fields = (
        np.repeat(values, doc_freqs)
        for values in (weights, doc_freqs, column_hashes, doc_ids[starts])
    )
    return _build_entries_table(
        doc_ids[arrays.concat_ranges(starts, doc_freqs)], *entry_fields
    )


def _build_entries_table(
    doc_ids: np.ndarray, weights: np.ndarray, *column_fields: np.ndarray | pa.Array
) -> pa.Table:
    column_fields = column_fields or [pa.nulls(len(doc_ids), pa.int64())] * 3
    return pa.table(
        [doc_ids, weights, *column_fields],
        ["doc_id", "weight", "spread", "name", "leader"],
    )
