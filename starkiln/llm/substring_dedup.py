"""Exact substring deduplication with a sparse, distributed suffix array.

A *window* is any ``length`` consecutive bytes of a text. Its *anchor* is the position of its
minimizer: the n-gram with the lowest hash, where n is a third of the window length. Equal windows
have equal anchors, so only suffixes that start at anchors need sorting, and each n-gram's suffixes
can be sorted independently.

1. Hash-partition the documents into blocks of a few megabytes, co-locating identical texts, and
   count the anchor n-grams.
2. For each anchor whose n-gram repeats, extract the *fragment* of text that covers its windows.
3. Sort each n-gram's fragments by the suffix at the anchor, and by the reversed text before it.
   Two windows are equal when their fragments share a long enough prefix in both orders.
4. Shuffle the duplicate windows (all but the first occurrence) to their blocks and remove them.

Step 3 runs within each block before any fragment is shuffled, which eliminates most duplicates.
An n-gram that is still frequent is a hot key, flagged as ``crowded``, and is never sent to a single
task: its fragments are deduplicated by exact content first, and the rest window by window.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from starkiln.llm import arrays
from starkiln.llm.documents import DOCUMENT_KEY, document_key_columns
from starkiln.llm.suffix_sort import HASH_BASES, suffix_array
from starkiln.operators.joins import lookup_join
from starkiln.session import shuffle_partitions
from starkiln.sources.scratch import materialize

_HASH_BATCH_SIZE = 1 << 15
_SORT_BATCH_SIZE = 1 << 13
_BYTES_PER_ROW = 64

# A fragment is bytes ``start`` to ``end`` of a document, with the anchor ``lead`` bytes in.
# ``crowded`` flags a hot n-gram and is null if the n-gram occurs in no other block. A row with
# null ``gram`` and ``bytes`` is a confirmed duplicate span.
_FRAGMENT_SCHEMA = pa.schema(
    {
        "id": pa.int64(),
        "variant": pa.int64(),
        "start": pa.int64(),
        "end": pa.int64(),
        "gram": pa.int64(),
        "crowded": pa.bool_(),
        "lead": pa.int64(),
        "bytes": pa.binary(),
    }
)
_RESULT_SCHEMA = "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"


def remove_repeated_substrings(
    docs: DataFrame, length: int = 100, block_bytes: int = 4 << 20, crowd: int = 2048
) -> DataFrame:
    """Remove every byte covered by a ``length``-byte substring that also occurs earlier.

    Earlier means in a document with a smaller id, or at a smaller offset in the same document.
    Texts are treated as UTF-8, and duplicates are detected on the original input. The result has
    ``doc_id``, ``n_bytes``, the removed half-open byte ``spans`` and the ``kept`` bytes, which may
    contain partial characters at span boundaries.

    Null text is treated as empty, texts are never truncated, and empty input returns no rows.
    Documents with a null id sort last, and different texts with the same id are ordered by hash.
    Rows with the same id and text are deduplicated into one output row. Other columns are
    ignored. ``block_bytes`` and ``crowd``, the maximum number of fragments of one n-gram that are
    sorted together, limit the work per task and do not affect the result.
    """
    if length < 1:
        raise ValueError("a repeated string has at least one byte")
    matcher = _WindowMatcher(length)
    fragment_schema = from_arrow_schema(_FRAGMENT_SCHEMA)
    texts_df = docs.select(
        F.col("doc_id").cast("long"), "text", *document_key_columns()
    )
    group_by_block = _plan_blocks(texts_df, block_bytes)

    gram_window = Window.partitionBy("gram")
    gram_count = F.sum("uses").over(gram_window)
    block_count = F.count("*").over(gram_window)
    repeated_grams_df = (
        group_by_block(texts_df)
        .applyInArrow(
            lambda block: matcher.count_grams(block), "block int, gram long, uses long"
        )
        .withColumns(
            {"uses": gram_count, "crowded": F.when(block_count > 1, gram_count > crowd)}
        )
        .where(F.col("uses") > 1)
        .drop("uses")
    )
    fragments_df = (
        group_by_block(texts_df)
        .cogroup(group_by_block(repeated_grams_df))
        .applyInArrow(
            lambda block, grams: matcher.sort_within_block(block, grams),
            fragment_schema,
        )
    )
    fragments_df = _shuffle_fragments(fragments_df).mapInArrow(
        matcher.sort_across_blocks, fragment_schema
    )
    spans = _shuffle_fragments(fragments_df).mapInArrow(
        matcher.sort_single_windows, fragment_schema
    )
    spans = spans.select(*DOCUMENT_KEY, "start", "end")
    return (
        group_by_block(texts_df)
        .cogroup(group_by_block(spans))
        .applyInArrow(_remove_spans, _RESULT_SCHEMA)
    )


def _plan_blocks(
    texts_df: DataFrame, block_bytes: int
) -> Callable[[DataFrame], GroupedData]:
    """Return a function that groups rows by ``block``, derived from the document key if missing.

    A text whose copies would fill over half a block is salted across several blocks. Every
    grouping of the texts reuses the same exchange, so they are shuffled only once.
    """
    size = F.sum(F.zeroifnull(F.octet_length("text")) + _BYTES_PER_ROW).alias("size")
    stats_df = materialize(
        texts_df.groupBy("variant").agg(size, F.count("*").alias("copies"))
    )
    num_salts = F.least(F.ceil(2 * F.col("size") / block_bytes), "copies").alias(
        "spread"
    )
    hot_keys_df = materialize(
        stats_df.select("variant", num_salts).where(F.col("spread") > 1)
    )
    spark = texts_df.sparkSession
    total_bytes = stats_df.agg(F.sum("size")).first()[0] or 0
    num_blocks = max(
        total_bytes // block_bytes + 1, spark.sparkContext.defaultParallelism
    )
    salt = F.pmod(F.xxhash64("id"), F.coalesce("spread", F.lit(1)))
    block = (
        F.pmod(F.xxhash64("variant", salt), F.lit(num_blocks))
        .cast("int")
        .alias("block")
    )

    def group_by_block(df: DataFrame) -> GroupedData:
        if "block" not in df.columns:
            joined_df = lookup_join(df, hot_keys_df, "variant", keys_like=texts_df)
            df = joined_df.select(*df.columns, block)
        return df.repartitionById(
            min(num_blocks, shuffle_partitions(spark)), "block"
        ).groupBy("block")

    return group_by_block


def _shuffle_fragments(fragments_df: DataFrame) -> DataFrame:
    """Co-locate the fragments to be compared, earliest first. Span rows pass through unchanged."""
    shuffle_key = F.when(F.col("crowded"), F.xxhash64("bytes")).otherwise(F.col("gram"))
    return (
        fragments_df.withColumn("gram", shuffle_key)
        .repartition(F.coalesce("gram", F.xxhash64(*DOCUMENT_KEY)))
        .sortWithinPartitions("gram", *DOCUMENT_KEY, "start")
    )


@dataclass(frozen=True)
class _WindowMatcher:
    """Executor-side logic for finding duplicate windows of a fixed length."""

    length: int

    def count_grams(self, block: pa.Table) -> pa.Table:
        """Count the anchors in a block by n-gram."""
        anchors = self._anchors(
            *arrays.flatten_bytes(_sorted_distinct_documents(block)["text"])
        )
        grams, counts = np.unique(anchors["gram"], return_counts=True)
        block_ids = np.full(len(grams), block["block"][0].as_py(), np.int32)
        return pa.table({"block": block_ids, "gram": grams, "uses": counts})

    def sort_within_block(self, block: pa.Table, repeated_grams: pa.Table) -> pa.Table:
        """Return duplicate spans within a block, plus fragments that may match another block."""
        batches = []
        for fragments, is_first, is_duplicate in self._sift(
            self._cut_pieces(block, repeated_grams)
        ):
            needs_shuffle = pc.and_(
                fragments["crowded"].is_valid(), is_first.any(axis=0)
            )
            batches += [
                self._spans(fragments, is_duplicate),
                fragments.filter(needs_shuffle),
            ]
        return pa.Table.from_batches(batches, _FRAGMENT_SCHEMA)

    def sort_across_blocks(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield the duplicate spans found so far, plus the unresolved windows of hot n-grams."""
        for fragments, is_first, is_duplicate in self._sift(batches):
            yield self._spans(fragments, is_duplicate)
            is_hot = (
                fragments["crowded"].fill_null(False).to_numpy(zero_copy_only=False)
            )
            yield from self._single_windows(
                fragments.filter(is_hot), is_first[:, is_hot]
            )

    def sort_single_windows(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Compare the remaining single-window fragments and yield all duplicate spans."""
        for fragments, _, is_duplicate in self._sift(batches):
            yield self._spans(fragments, is_duplicate)

    def _anchors(self, data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
        """Return each anchor's ``gram``, ``doc``, offset ``at`` and fragment ``start``/``end``."""
        gram_size = max(self.length // 3, 1)
        chunk_size = _HASH_BATCH_SIZE + self.length - 1
        powers = np.cumprod(np.full(chunk_size, HASH_BASES[0], np.uint64))
        inverses = np.cumprod(
            np.full(chunk_size, pow(HASH_BASES[0], -1, 1 << 64), np.uint64)
        )
        chunk_anchors = [np.empty((4, 0), np.int64)]
        for chunk_start in range(0, len(data) - self.length + 1, _HASH_BATCH_SIZE):
            chunk = data[chunk_start : chunk_start + chunk_size]
            sums = np.zeros(len(chunk) + 1, np.uint64)
            np.cumsum(chunk * powers[: len(chunk)], out=sums[1:])
            grams = (sums[gram_size:] - sums[:-gram_size]) * inverses[
                : len(sums) - gram_size
            ]
            ranks = grams * np.uint64(HASH_BASES[1]) >> 32 << 32 | np.arange(
                len(grams), dtype=np.uint64
            )
            minimizers = _sliding_minimum(ranks, self.length - gram_size + 1)
            start = np.flatnonzero(arrays.run_starts(minimizers))
            end = np.append(start[1:], len(minimizers)) + self.length - 1
            pos = (minimizers[start] & 0xFFFFFFFF).view(np.int64)
            chunk_anchors.append(
                np.stack(
                    [
                        grams[pos].view(np.int64),
                        chunk_start + pos,
                        chunk_start + start,
                        chunk_start + end,
                    ]
                )
            )

        gram, pos, start, end = np.concatenate(chunk_anchors, axis=1)
        doc_idx = np.searchsorted(offsets, pos, side="right") - 1
        start, end = np.maximum(start, offsets[doc_idx]), np.minimum(
            end, offsets[doc_idx + 1]
        )
        anchors = {"gram": gram, "doc": doc_idx, "at": pos, "start": start, "end": end}
        return {
            name: values[end - start >= self.length] for name, values in anchors.items()
        }

    def _cut_pieces(
        self, block: pa.Table, repeated_grams: pa.Table
    ) -> Iterator[pa.RecordBatch]:
        docs = _sorted_distinct_documents(block)
        data, offsets = arrays.flatten_bytes(docs["text"])
        anchors = self._anchors(data, offsets)
        gram_idx = (
            pc.index_in(anchors["gram"], repeated_grams["gram"])
            .fill_null(-1)
            .to_numpy()
        )
        candidates = np.flatnonzero(gram_idx >= 0)
        candidates = candidates[np.argsort(anchors["gram"][candidates], kind="stable")]
        for batch_start in range(0, len(candidates), _SORT_BATCH_SIZE):
            row_idx = candidates[batch_start : batch_start + _SORT_BATCH_SIZE]
            doc_idx, start, end = (
                anchors[name][row_idx] for name in ("doc", "start", "end")
            )
            yield _build_fragment_batch(
                **{name: docs[name].to_numpy()[doc_idx] for name in DOCUMENT_KEY},
                start=start - offsets[doc_idx],
                end=end - offsets[doc_idx],
                gram=anchors["gram"][row_idx],
                crowded=repeated_grams["crowded"]
                .combine_chunks()
                .take(gram_idx[row_idx]),
                lead=anchors["at"][row_idx] - start,
                bytes=_extract_substrings(data, start, end - start),
            )

    def _sift(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
        """Yield each batch with masks of its first-occurrence windows and its duplicate windows.

        Entry [d, i] of either mask is the window that starts d bytes before fragment i's anchor.
        Fragments arrive sorted by n-gram, earliest first, so only those of the last n-gram are
        carried over between batches.
        """
        carryover = pa.RecordBatch.from_pylist([], _FRAGMENT_SCHEMA)
        for batch in batches:
            fragments = pa.concat_batches([carryover, batch.cast(_FRAGMENT_SCHEMA)])
            is_first, is_duplicate = self._compare(fragments)
            yield batch, is_first[:, len(carryover) :], is_duplicate[
                :, len(carryover) :
            ]
            is_last_gram = pc.equal(fragments["gram"], fragments["gram"][-1])
            carryover = fragments.filter(pc.and_(is_last_gram, is_first.any(axis=0)))

    def _compare(self, fragments: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = arrays.flatten_bytes(fragments["bytes"])
        anchor_offsets = fragments["lead"].fill_null(0).to_numpy()
        sizes = np.diff(offsets)
        shifts = np.arange(anchor_offsets.max() + 1)[:, None]
        in_bounds = (shifts <= anchor_offsets) & (
            shifts >= anchor_offsets + self.length - sizes
        )
        is_duplicate = np.zeros_like(in_bounds)

        buckets = np.cumsum(
            arrays.run_starts(fragments["gram"].fill_null(0).to_numpy())
        )
        row_idx = np.flatnonzero((np.bincount(buckets)[buckets] > 1) & (sizes > 0))
        if row_idx.size:
            pos = offsets[row_idx] + anchor_offsets[row_idx]
            buckets = buckets[row_idx]
            rank_forward = _build_prefix_ranker(
                data, pos, offsets[row_idx + 1] - pos, buckets
            )
            rank_backward = _build_prefix_ranker(
                data[::-1], len(data) - pos, anchor_offsets[row_idx], buckets
            )
            for shift, mask in enumerate(in_bounds[:, row_idx]):
                window_keys = (
                    rank_forward(self.length - shift)[mask] << 32
                    | rank_backward(shift)[mask]
                )
                _, first_idx = np.unique(window_keys, return_index=True)
                is_duplicate[shift, np.delete(row_idx[mask], first_idx)] = True
        return in_bounds & ~is_duplicate, is_duplicate

    def _spans(
        self, fragments: pa.RecordBatch, is_duplicate: np.ndarray
    ) -> pa.RecordBatch:
        """Return the existing span rows, plus merged spans covering the duplicate windows."""
        has_duplicate = is_duplicate.any(axis=0)
        matches = fragments.drop_columns("bytes").filter(has_duplicate)
        is_duplicate = is_duplicate[:, has_duplicate]
        anchor_pos = matches["start"].to_numpy() + matches["lead"].to_numpy()
        first_idx, doc_idx = _rank_documents(matches)
        doc_idx, start, end = arrays.merge_spans(
            doc_idx,
            anchor_pos - (len(is_duplicate) - 1 - is_duplicate[::-1].argmax(axis=0)),
            anchor_pos - is_duplicate.argmax(axis=0) + self.length,
        )
        doc_keys = {
            name: matches[name].take(first_idx[doc_idx]) for name in DOCUMENT_KEY
        }
        existing_spans = fragments.filter(fragments["bytes"].is_null()).cast(
            _FRAGMENT_SCHEMA
        )
        return pa.concat_batches(
            [existing_spans, _build_fragment_batch(**doc_keys, start=start, end=end)]
        )

    def _single_windows(
        self, fragments: pa.RecordBatch, window_mask: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        data, offsets = arrays.flatten_bytes(fragments["bytes"])
        windows = np.argwhere(window_mask)
        for batch_start in range(0, len(windows), _SORT_BATCH_SIZE):
            shifts, row_idx = windows[batch_start : batch_start + _SORT_BATCH_SIZE].T
            window_offsets = fragments["lead"].to_numpy()[row_idx] - shifts
            start = fragments["start"].to_numpy()[row_idx] + window_offsets
            yield _build_fragment_batch(
                **{
                    name: fragments[name].take(row_idx)
                    for name in (*DOCUMENT_KEY, "gram", "crowded")
                },
                start=start,
                end=start + self.length,
                lead=np.zeros_like(row_idx),
                bytes=_extract_substrings(
                    data,
                    offsets[row_idx] + window_offsets,
                    np.full_like(row_idx, self.length),
                ),
            )


def _remove_spans(block: pa.Table, spans: pa.Table) -> pa.Table:
    docs = _sorted_distinct_documents(block)
    data, offsets = arrays.flatten_bytes(docs["text"])
    all_keys = {
        name: np.append(docs[name].to_numpy(), spans[name].to_numpy())
        for name in DOCUMENT_KEY
    }
    doc_idx = _rank_documents(pa.table(all_keys))[1][len(docs) :]
    doc_idx, start, end = arrays.merge_spans(
        doc_idx, spans["start"].to_numpy(), spans["end"].to_numpy()
    )

    coverage_deltas = np.zeros(len(data) + 1, np.int8)
    coverage_deltas[offsets[doc_idx] + start] += 1
    coverage_deltas[offsets[doc_idx] + end] -= 1
    retained_bytes = data[np.cumsum(coverage_deltas[:-1], dtype=np.int8) == 0]
    span_offsets = np.searchsorted(doc_idx, np.arange(len(offsets)))
    removed_before = arrays.sizes_to_offsets(end - start)[span_offsets]
    span_structs = pa.StructArray.from_arrays([start, end], ["start", "end"])
    return pa.table(
        {
            "doc_id": docs["doc_id"],
            "n_bytes": np.diff(offsets),
            "spans": arrays.list_array(span_structs, span_offsets),
            "kept": arrays.binary_array(retained_bytes, offsets - removed_before),
        }
    )


def _rank_documents(rows: pa.Table | pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return one row index per document in key order, and each row's dense rank by that key."""
    ids, variants = (rows[name].to_numpy() for name in DOCUMENT_KEY)
    order = np.lexsort((variants, ids))
    is_first = arrays.run_starts(ids[order], variants[order])
    ranks = np.empty_like(order)
    ranks[order] = np.cumsum(is_first) - 1
    return order[is_first], ranks


def _sorted_distinct_documents(block: pa.Table) -> pa.Table:
    return block.take(_rank_documents(block)[0])


def _build_fragment_batch(**columns: np.ndarray | pa.Array) -> pa.RecordBatch:
    null_columns = {
        field.name: pa.nulls(len(columns["id"]), field.type)
        for field in _FRAGMENT_SCHEMA
    }
    return pa.RecordBatch.from_pydict(null_columns | columns, _FRAGMENT_SCHEMA)


def _extract_substrings(
    data: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> pa.Array:
    return arrays.binary_array(
        data[arrays.concat_ranges(starts, sizes)], arrays.sizes_to_offsets(sizes)
    )


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def _build_prefix_ranker(
    data: np.ndarray, starts: np.ndarray, sizes: np.ndarray, buckets: np.ndarray
):
    """Sort suffixes and return a function that dense-ranks them by bucket and first n bytes."""
    width = max(sizes.max(), 1)
    symbols = np.append(data, np.zeros(width, np.uint8)).astype(np.uint16) + 1
    suffixes = sliding_window_view(symbols, width)[starts] * (
        np.arange(width) < sizes[:, None]
    )
    order, lcp = suffix_array(suffixes, buckets)
    ranks = np.argsort(order)
    return lambda prefix_length: np.cumsum(lcp < prefix_length)[ranks]
