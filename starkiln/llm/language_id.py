"""Language identification by cross-parsing (Ziv and Merhav, 1993).

Each language is modelled as a suffix automaton built from labelled text. Input text is parsed into
phrases: the longest substring the automaton matches, plus the following byte. A phrase costs the
bits needed to encode an offset in the training text and one byte, which corrects for differences
in training data size. The language with the lowest total cost is predicted.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starkiln.errors import JobError
from starkiln.llm import arrays
from starkiln.llm.documents import pushdown_barrier, unpack_row, pack_row

UNDETERMINED = "und"
PASSAGE_CHARS = 200

# Parsing is vectorized over chunks of this many bytes. Phrases never cross a chunk boundary.
CHUNK_BYTES = 512

_LETTER_PATTERN = r"\p{L}"
_SPACE = ord(" ")
_LETTERS_ONLY = bytes(
    byte if byte > 127 or chr(byte).isalpha() else _SPACE for byte in range(256)
)
_PARSE_BATCH_SIZE = 4 << 20


class Automaton(NamedTuple):
    """A suffix automaton built from ``size`` bytes. The rows of ``edges`` are source, byte, target."""

    language: str
    size: int
    edges: np.ndarray


def train_languages(
    docs: DataFrame, label: str = "lang", passages: int = 400, max_languages: int = 256
) -> list[Automaton]:
    """Train one automaton per value of the ``label`` column, each in its own task.

    Samples at most ``passages`` documents per language and takes ``PASSAGE_CHARS`` characters at a
    random offset in each. Rows with a null label or no letters are ignored, and duplicate rows
    count once. To bound the model size, raises ``JobError`` if there are more than
    ``max_languages`` labels.
    """
    sample_key = F.xxhash64("doc_id", "text") / 2.0**64 + 0.5
    labelled = docs.filter(
        F.isnotnull(label) & F.col("text").rlike(_LETTER_PATTERN)
    ).select(
        F.col(label).cast("string").alias("language"), "text", sample_key.alias("draw")
    )
    # Pre-sample twice the target count so that no task loads every row of a frequent language.
    cutoff = F.min("draw") + 2 * passages / F.approx_count_distinct("draw")
    cutoffs = (
        labelled.groupBy("language").agg(cutoff.alias("share")).limit(max_languages + 1)
    )
    cutoffs = cutoffs.toArrow()
    if cutoffs.num_rows > max_languages:
        raise JobError(f"{label} has more than {max_languages} values")

    def train_automaton(examples: pa.Table) -> pa.Table:
        sample = examples.sort_by([("draw", "ascending"), ("passage", "ascending")])[
            :passages
        ]
        text = _normalise(sample["passage"])[0].tobytes()
        edges = build_suffix_automaton(text).tobytes()
        return pa.table(
            {"language": sample["language"][:1], "size": [len(text)], "edges": [edges]}
        )

    start = F.pmod(
        F.xxhash64("draw"), F.greatest(F.length("text") - PASSAGE_CHARS + 1, F.lit(1))
    )
    passage = F.make_valid_utf8(
        F.substring("text", start.cast("int") + 1, PASSAGE_CHARS)
    )
    automata = (
        labelled.join(
            F.broadcast(docs.sparkSession.createDataFrame(cutoffs)), "language"
        )
        .filter(F.col("draw") <= F.col("share"))
        .select("language", "draw", passage.alias("passage"))
        .distinct()
        .groupBy("language")
        .applyInArrow(train_automaton, "language string, size long, edges binary")
    )
    return [
        Automaton(language, size, np.frombuffer(edges, np.int32).reshape(3, -1))
        for language, size, edges in sorted(automata.collect())
    ]


def identify_languages(docs: DataFrame, automata: Sequence[Automaton]) -> DataFrame:
    """Add each text's predicted language, ``lang_pred``, and a confidence ``score`` from 0 to 1.

    Null texts and texts without letters get ``und`` with a score of 0, as do all texts if
    ``automata`` is empty. Ties resolve to the first language. Each row is scored independently on
    its full text without a shuffle, so duplicates get identical results and empty input returns no
    rows. Existing ``lang_pred`` and ``score`` columns are overwritten; all others are preserved.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        [tuple(automaton) for automaton in automata]
    )

    @F.arrow_udf("language string, score double")
    def identify(texts: pa.Array) -> pa.Array:
        local_automata = [Automaton(*fields) for fields in broadcast_model.value]
        batches = arrays.chunk_texts(texts, _PARSE_BATCH_SIZE)
        return pa.concat_arrays(
            [_identify_batch(local_automata, texts[batch]) for batch in batches]
        )

    prediction = identify(F.make_valid_utf8("text")).alias("found")
    scored = docs.select(pack_row(), pushdown_barrier(prediction))
    return unpack_row(
        scored, lang_pred=F.col("found.language"), score=F.col("found.score")
    )


def build_suffix_automaton(text: bytes) -> np.ndarray:
    """Return the edges of a suffix automaton whose paths from state 0 are the text's substrings."""
    transitions = [{}]
    max_lengths = [0]
    suffix_links = [-1]
    last = 0
    for byte in text:
        state, last = last, len(transitions)
        transitions.append({})
        max_lengths.append(max_lengths[state] + 1)
        suffix_links.append(0)
        while state >= 0 and byte not in transitions[state]:
            transitions[state][byte], state = last, suffix_links[state]
        if state < 0:
            continue
        target = suffix_links[last] = transitions[state][byte]
        if max_lengths[target] > max_lengths[state] + 1:
            clone = len(transitions)
            transitions.append(dict(transitions[target]))
            max_lengths.append(max_lengths[state] + 1)
            suffix_links.append(suffix_links[target])
            suffix_links[target] = suffix_links[last] = clone
            while state >= 0 and transitions[state][byte] == target:
                transitions[state][byte], state = clone, suffix_links[state]
    edges = [
        (state, *edge)
        for state, outgoing in enumerate(transitions)
        for edge in outgoing.items()
    ]
    return np.array(edges, np.int32).reshape(-1, 3).T


def count_phrases(automata: Sequence[Automaton], texts: pa.Array) -> np.ndarray:
    """Return cross-parsing phrase counts, with one row per automaton and one column per text."""
    data, offsets = _normalise(texts)
    chunk_counts = -(-np.diff(offsets) // CHUNK_BYTES)
    doc_indices = np.repeat(np.arange(len(texts)), chunk_counts)
    starts = offsets[doc_indices] + CHUNK_BYTES * arrays.concat_ranges(
        np.zeros_like(chunk_counts), chunk_counts
    )
    sizes = np.minimum(offsets[doc_indices + 1] - starts, CHUNK_BYTES)

    # Sort longest first so that the active chunks at each step form a prefix of the array.
    order = np.argsort(-sizes)
    doc_indices, starts, sizes = doc_indices[order], starts[order], sizes[order]
    active_counts = np.searchsorted(-sizes, -np.arange(sizes.max(initial=0)))
    bytes_by_step = [
        data[starts[:count] + step] for step, count in enumerate(active_counts)
    ]

    phrase_counts = np.zeros((len(automata), len(texts)))
    for index, automaton in enumerate(automata):
        table, byte_to_column = _transition_table(automaton.edges)
        states = np.zeros(len(doc_indices), np.int32)
        n_completed = np.zeros(len(doc_indices), np.int32)
        for step_bytes in bytes_by_step:
            next_states = table.take(
                states[: len(step_bytes)] + byte_to_column.take(step_bytes)
            )
            states[: len(step_bytes)] = next_states
            n_completed[: len(step_bytes)] += next_states == 0
        phrase_counts[index] = np.bincount(
            doc_indices, n_completed + (states > 0), len(texts)
        )
    return phrase_counts


def _identify_batch(automata: Sequence[Automaton], texts: pa.Array) -> pa.Array:
    labels = pa.array([UNDETERMINED, *(automaton.language for automaton in automata)])
    label_indices = np.zeros(len(texts), np.int64)
    scores = np.zeros(len(texts))
    if automata:
        bits_per_phrase = np.array(
            [[np.log2(automaton.size + 1) + 8] for automaton in automata]
        )
        costs = (
            count_phrases(automata, texts) * bits_per_phrase / bits_per_phrase.mean()
        )
        has_letters = (
            pc.match_substring_regex(texts, _LETTER_PATTERN)
            .fill_null(False)
            .to_numpy(False)
        )
        label_indices = has_letters * (costs.argmin(axis=0) + 1)
        scores = has_letters / np.exp(costs.min(axis=0) - costs).sum(axis=0)
    return pa.StructArray.from_arrays(
        [labels.take(label_indices), scores], ["language", "score"]
    )


def _normalise(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return lowercased words surrounded by single spaces, in ``flatten_bytes`` format."""
    padded = pc.binary_join_element_wise(
        " ", pc.utf8_lower(texts.cast(pa.string())), " ", ""
    )
    data, offsets = arrays.flatten_bytes(padded)
    data = arrays.translate(data, _LETTERS_ONLY)
    is_extra_space = (data == _SPACE) & ~arrays.run_starts(data)
    is_extra_space[offsets[offsets < len(data)]] = False
    return data[~is_extra_space], offsets - np.searchsorted(
        np.flatnonzero(is_extra_space), offsets
    )


def _transition_table(edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build a flat table with a row per state, and a byte-to-column map. Missing edges go to state 0."""
    source, byte, target = edges
    in_alphabet = np.bincount(byte, minlength=256) > 0
    byte_to_column = (np.cumsum(in_alphabet) * in_alphabet).astype(np.int32)
    width = in_alphabet.sum() + 1
    table = np.zeros((target.max(initial=0) + 1) * width, np.int32)
    table[source * width + byte_to_column[byte]] = target * width
    return table, byte_to_column
