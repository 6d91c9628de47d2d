"""Benchmark contamination detection using a positional inverted index.

The index is partitioned by document. Each row is a *segment* that covers a few megabytes of text
and stores a sorted posting list for every term. Frequent terms are therefore spread across all
segments, and neither indexing nor searching shuffles postings.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starkiln.llm import arrays
from starkiln.llm.documents import (
    DOCUMENT_KEY,
    block_count,
    document_key_columns,
    unpack_row,
    pack_row,
)
from starkiln.operators.joins import union_by_name
from starkiln.sources.scratch import materialize, scratch_folder

_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())

# ``terms`` is space-delimited. ``counts`` and ``gaps`` are packed 32-bit integers: the number of
# positions per term, and the delta-encoded positions.
_DOCUMENT_SCHEMA = "doc_id long, id long, variant long, n_words long"
_SEGMENT_SCHEMA = f"documents array<struct<{_DOCUMENT_SCHEMA}>>, terms binary, counts binary, gaps binary"
_MATCH_SCHEMA = "start long, end long, item_id string, exact boolean"

# A posting packs the term ID into the high bits and the position into the low bits.
# ``_NOWHERE`` is a sentinel larger than any valid position.
_TERM_SHIFT, _NOWHERE = 32, 1 << 31

_CANDIDATE_BATCH_SIZE = 1 << 19


@dataclass(frozen=True)
class PositionalIndex:
    """A persisted corpus index that is built once and reused across benchmarks."""

    spark: SparkSession
    path: str

    @classmethod
    def build(
        cls, docs_df: DataFrame, path: str, segment_bytes: int = 2 << 20
    ) -> "PositionalIndex":
        """Index every word in the ``text`` column and write the index to a new directory.

        Null texts have no words, and a very long text fills a whole segment. A null ``doc_id``
        is preserved. Other columns are ignored.
        """
        texts_df = docs_df.select(
            F.col("doc_id").cast("long"), *document_key_columns(), "text"
        )
        segments_df = texts_df.mapInArrow(
            partial(_index_segments, segment_bytes), _SEGMENT_SCHEMA
        )
        writer = segments_df.write.option("parquet.page.size.row.check.min", 1)
        writer.parquet(path, compression="zstd")
        return cls(docs_df.sparkSession, path)

    @classmethod
    def scratch(cls, docs_df: DataFrame) -> "PositionalIndex":
        """Build a temporary index that lasts for the lifetime of the Spark application."""
        return cls.build(
            docs_df, f"{scratch_folder(docs_df.sparkSession, 'index')}/segments"
        )

    def search(
        self,
        benchmark_df: DataFrame,
        window: int = 10,
        slop: int = 0,
        block_bytes: int = 2 << 20,
    ) -> DataFrame:
        """Return every document with the spans that match benchmark n-grams.

        An n-gram is ``window`` consecutive words of an item's ``text``, or the whole text if it is
        shorter. It matches as an exact phrase or by proximity: in order, with up to ``slop``
        intervening words. ``matches`` lists half-open word spans with their ``item_id`` as a string
        and an ``exact`` flag. Adjacent or overlapping spans with the same item and match type are
        merged. ``n_hit`` counts how many of the ``n_words`` words are covered by an exact match.

        Items without words match nothing, items without an ID match under a null ID, and duplicate
        items count once. Corpus rows with the same ID and text produce one row. An empty corpus
        returns no rows, and an empty benchmark no matches. The benchmark is broadcast in blocks of
        about ``block_bytes``, with one index scan per block.
        """
        if window < 1 or slop < 0:
            raise ValueError(
                "a window has at least one word, and slop cannot be negative"
            )
        items_df = benchmark_df.select(
            F.col("item_id").cast("string"), "text"
        ).distinct()
        num_blocks = block_count(items_df, block_bytes)
        segments_df = self.spark.read.schema(_SEGMENT_SCHEMA).parquet(self.path)

        def search_block(block_id: int) -> DataFrame:
            block_df = items_df.filter(
                F.pmod(F.xxhash64("item_id", "text"), F.lit(num_blocks)) == block_id
            )
            phrases = self.spark.sparkContext.broadcast(
                tuple(_build_phrases(block_df.toArrow(), window))
            )
            results_df = segments_df.mapInArrow(
                partial(_search_segments, phrases, slop),
                f"{_DOCUMENT_SCHEMA}, matches array<struct<{_MATCH_SCHEMA}>>",
            )
            materialized_df = materialize(
                results_df.filter(F.size("matches") > 0) if block_id else results_df
            )
            phrases.destroy()
            return materialized_df

        return (
            union_by_name(map(search_block, range(num_blocks)))
            .groupBy("doc_id", *DOCUMENT_KEY, "n_words")
            .agg(F.sort_array(F.flatten(F.collect_set("matches"))).alias("matches"))
            .withColumn(
                "n_hit",
                _count_covered_words(F.filter("matches", lambda match: match.exact)),
            )
        )


def drop_contaminated(
    docs_df: DataFrame, benchmark_df: DataFrame, window: int = 10
) -> DataFrame:
    """Drop rows whose text contains an exact match for any benchmark n-gram.

    Null and empty texts are kept. Each row is evaluated on its own full text regardless of its ID,
    so duplicate rows get the same result. All columns are preserved unchanged, and empty input
    returns an empty DataFrame.
    """
    results_df = PositionalIndex.scratch(docs_df).search(benchmark_df, window)
    contaminated_df = materialize(
        results_df.filter(F.col("n_hit") > 0).select(*DOCUMENT_KEY)
    )
    return unpack_row(
        docs_df.select(pack_row(), *document_key_columns()).join(
            contaminated_df, DOCUMENT_KEY, "anti"
        )
    )


def _count_covered_words(matches: Column) -> Column:
    def build_state(covered: Column, max_end: Column) -> Column:
        return F.struct(
            covered.cast("long").alias("covered"), max_end.cast("long").alias("reach")
        )

    def add_match(acc: Column, match: Column) -> Column:
        max_end = F.greatest(acc.reach, match.end)
        return build_state(
            acc.covered + max_end - F.greatest(acc.reach, match.start), max_end
        )

    return F.aggregate(matches, build_state(F.lit(0), F.lit(0)), add_match).covered


def _index_segments(
    limit: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in arrays.chunk_texts(batch["text"], limit):
            docs = batch[chunk]
            words = arrays.split_words(pc.ascii_lower(docs["text"]), _SEPARATORS)
            postings = np.sort(words.ids << _TERM_SHIFT | np.arange(len(words.ids)))
            gaps = np.diff(postings, prepend=0).astype("<u4")
            docs = docs.drop_columns("text").append_column(
                "n_words", np.diff(words.offsets)
            )
            terms = pa.ListArray.from_arrays(
                [0, len(words.vocabulary)], words.vocabulary
            )
            yield pa.RecordBatch.from_pydict(
                {
                    "documents": pa.ListArray.from_arrays(
                        [0, len(docs)], docs.to_struct_array()
                    ),
                    "terms": pc.binary_join(terms, b" "),
                    "counts": [np.bincount(words.ids).astype("<u4").tobytes()],
                    "gaps": [gaps.tobytes()],
                }
            )


class _Phrases(NamedTuple):
    """The distinct n-grams of each benchmark item, one per row of ``words``, padded with -1."""

    words: np.ndarray
    items: np.ndarray
    vocabulary: pa.Array
    item_ids: pa.Array


def _build_phrases(items: pa.Table, window: int) -> _Phrases:
    words = arrays.split_words(pc.ascii_lower(items["text"]), _SEPARATORS)
    word_counts = np.diff(words.offsets)
    phrase_counts = np.maximum(word_counts - window + 1, word_counts > 0)
    item_idx = np.repeat(np.arange(len(word_counts)), phrase_counts)
    positions = arrays.concat_ranges(words.offsets[:-1], phrase_counts)[
        :, None
    ] + np.arange(window)
    positions[positions >= words.offsets[item_idx + 1, None]] = -1
    rows = np.unique(
        np.column_stack([item_idx, np.append(words.ids, -1)[positions]]), axis=0
    )
    item_ids = items["item_id"].combine_chunks()
    return _Phrases(
        rows[:, 1:].astype(np.int32), rows[:, 0], words.vocabulary, item_ids
    )


def _search_segments(
    phrases: Broadcast, slop: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_struct_array():
            yield _Segment(row).search(_Phrases(*phrases.value), slop)


class _Segment:
    """One index row, decoded for searching."""

    def __init__(self, row: pa.StructScalar):
        self.documents = pa.RecordBatch.from_struct_array(row["documents"].values)
        self.offsets = arrays.sizes_to_offsets(self.documents["n_words"].to_numpy())
        self.terms = pc.split_pattern(row["terms"], b" ").values
        self.lists = arrays.sizes_to_offsets(
            np.frombuffer(row["counts"].as_py(), "<u4")
        )
        self.positions = np.cumsum(
            np.frombuffer(row["gaps"].as_py(), "<u4"), dtype=np.uint32
        )
        postings = (
            arrays.offsets_to_parent_indices(self.lists) << _TERM_SHIFT | self.positions
        )
        self.postings = np.concatenate([[-(1 << 62)], postings, [1 << 62]])

    def search(self, phrases: _Phrases, slop: int) -> pa.RecordBatch:
        """Return each document in the segment with its matches."""
        key_shape = (len(self.documents), max(len(phrases.item_ids), 1), 2)
        spans = [np.empty((3, 0), np.int64)]
        for phrase_idx, start, end, is_exact in self._occurrences(phrases, slop):
            doc_idx = np.searchsorted(self.offsets, start, side="right") - 1
            group_key = np.ravel_multi_index(
                (doc_idx, phrases.items[phrase_idx], is_exact), key_shape
            )
            in_doc = end <= self.offsets[doc_idx + 1]
            spans.append(
                np.stack(
                    arrays.merge_spans(group_key[in_doc], start[in_doc], end[in_doc])
                )
            )

        group_key, start, end = arrays.merge_spans(*np.concatenate(spans, axis=1))
        doc_idx, item_idx, is_exact = np.unravel_index(group_key, key_shape)
        doc_start = self.offsets[doc_idx]
        matches = pa.StructArray.from_arrays(
            [
                start - doc_start,
                end - doc_start,
                phrases.item_ids.take(item_idx),
                is_exact == 1,
            ],
            ["start", "end", "item_id", "exact"],
        )
        match_offsets = np.searchsorted(doc_idx, np.arange(len(self.offsets)))
        return self.documents.append_column(
            "matches", arrays.list_array(matches, match_offsets)
        )

    def _occurrences(
        self, phrases: _Phrases, slop: int
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Find phrase occurrences by intersecting posting lists, rarest term first."""
        vocab_to_term = (
            pc.index_in(phrases.vocabulary, self.terms).fill_null(-1).to_numpy()
        )
        terms = np.append(vocab_to_term, 0).astype(np.int64)[phrases.words]
        candidates = np.flatnonzero((terms >= 0).all(axis=1))
        terms = terms[candidates]
        is_word = phrases.words[candidates] >= 0
        term_counts = np.where(is_word, np.diff(self.lists)[terms], _NOWHERE)
        slot_order = np.argsort(term_counts, axis=1)
        lengths = is_word.sum(axis=1)
        anchor_slots = slot_order[:, 0]
        anchor_counts = term_counts.min(axis=1)
        posting_starts = self.lists[terms[np.arange(len(terms)), anchor_slots]]

        for chunk in arrays.chunk_by_size(anchor_counts, _CANDIDATE_BATCH_SIZE):
            phrase_idx = np.repeat(
                np.arange(chunk.start, chunk.stop), anchor_counts[chunk]
            )
            anchor_pos = self.positions[
                arrays.concat_ranges(posting_starts[chunk], anchor_counts[chunk])
            ].astype(np.int64)
            for next_slots in slot_order.T[1:]:
                slot = next_slots[phrase_idx]
                expected_pos = anchor_pos + slot - anchor_slots[phrase_idx]
                is_near = (
                    self._next(terms[phrase_idx, slot], expected_pos - slop)
                    <= expected_pos + slop
                )
                keep_mask = is_near | (slot >= lengths[phrase_idx])
                phrase_idx = phrase_idx[keep_mask]
                anchor_pos = anchor_pos[keep_mask]
            start, end = self._tightest(
                terms[phrase_idx],
                lengths[phrase_idx],
                anchor_slots[phrase_idx],
                anchor_pos,
            )
            extra_words = end - start - lengths[phrase_idx]
            is_match = extra_words <= slop
            yield candidates[phrase_idx[is_match]], start[is_match], end[
                is_match
            ], extra_words[is_match] == 0

    def _tightest(
        self,
        terms: np.ndarray,
        lengths: np.ndarray,
        anchor_slots: np.ndarray,
        anchor_pos: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the shortest spans with the terms in order and the anchor at ``anchor_pos``."""
        start, end = anchor_pos.copy(), anchor_pos + 1
        for step in range(1, terms.shape[1]):
            rows = np.flatnonzero(anchor_slots + step < lengths)
            end[rows] = (
                self._next(terms[rows, anchor_slots[rows] + step], end[rows]) + 1
            )
            rows = np.flatnonzero(anchor_slots >= step)
            start[rows] = self._previous(
                terms[rows, anchor_slots[rows] - step], start[rows]
            )
        return start, end

    def _next(self, terms: np.ndarray, min_pos: np.ndarray) -> np.ndarray:
        base = terms << _TERM_SHIFT
        next_postings = self.postings[np.searchsorted(self.postings, base + min_pos)]
        return np.minimum(next_postings - base, _NOWHERE)

    def _previous(self, terms: np.ndarray, before_pos: np.ndarray) -> np.ndarray:
        base = terms << _TERM_SHIFT
        prev_postings = self.postings[
            np.searchsorted(self.postings, base + before_pos) - 1
        ]
        return np.maximum(prev_postings - base, -_NOWHERE)
