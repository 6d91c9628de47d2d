"""Array helpers for the steps that work on Arrow batches inside tasks."""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITESPACE = b" \t\n\v\f\r"

# A task works on this much text at a time, whatever the size of the batches it is handed.
WORKING_BYTES = 1 << 20


class TokenizedTexts(NamedTuple):
    """The words of several texts. Those of text i are ``ids[offsets[i]:offsets[i + 1]]``."""

    ids: np.ndarray
    offsets: np.ndarray
    vocabulary: pa.Array


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Whether each row is the first or differs from the row before it in any column."""
    starts = np.zeros(len(columns[0]), bool)
    starts[:1] = True
    for values in columns:
        starts[1:] |= values[1:] != values[:-1]
    return starts


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where items of these sizes begin when laid end to end, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """For each element of items that are laid end to end, the number of its item."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers of several ranges, one range after the other."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def chunk_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Consecutive runs of items, each of a size below the limit plus that of its last item."""
    cuts = np.flatnonzero(run_starts(sizes_to_offsets(sizes)[:-1] // limit)).tolist()
    return (slice(low, high) for low, high in pairwise([*cuts, len(sizes)]))


def chunk_texts(texts: pa.Array, limit: int = WORKING_BYTES) -> Iterator[slice]:
    """Consecutive runs of whole texts, each of about ``limit`` bytes."""
    return chunk_by_size(pc.binary_length(texts).fill_null(0).to_numpy() + 1, limit)


def flatten_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts end to end, and their offsets. Null is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.cast(pa.large_binary()).combine_chunks()
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The inverse of ``flat_bytes``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Values that lie end to end, as one list per item."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def translate(data: np.ndarray, table: bytes) -> np.ndarray:
    """Each byte replaced by its entry in a table of 256."""
    return np.frombuffer(data.tobytes().translate(table), np.uint8)


def split_words(texts: pa.Array, separators: bytes = WHITESPACE) -> TokenizedTexts:
    """The maximal runs of other bytes than the separators, numbered by their spelling."""
    data, offsets = flatten_bytes(texts)
    inside = translate(data, bytes(byte not in separators for byte in range(256))).view(
        bool
    )
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    firsts = offsets[offsets < len(data)]
    begins[firsts] = inside[firsts]

    letters = data[inside]
    bounds = np.append(np.flatnonzero(begins[inside]), len(letters))
    words = binary_array(letters, bounds).dictionary_encode()
    word_offsets = np.searchsorted(np.flatnonzero(begins), offsets)
    return TokenizedTexts(
        words.indices.to_numpy().astype(np.int64), word_offsets, words.dictionary
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one mix of 64-bit numbers, with the shifts and multipliers of SplitMix64."""
    mixed = values.view(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ (mixed >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> 27)) * np.uint64(0x94D049BB133111EB)
    return mixed ^ (mixed >> 31)


def merge_spans(
    owners: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Join each owner's half-open spans where they touch or overlap, and put them in order."""
    order = np.lexsort((starts, owners))
    owners = owners[order]
    starts = starts[order]
    ends = ends[order]
    apart = np.cumsum(run_starts(owners)) * (ends.max(initial=0) + 1)
    reach = np.maximum.accumulate(ends + apart)
    firsts = np.flatnonzero(starts + apart > np.append(-1, reach)[:-1])
    return owners[firsts], starts[firsts], np.maximum.reduceat(ends, firsts)
