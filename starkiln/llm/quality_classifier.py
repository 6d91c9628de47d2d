"""Line-level document quality scoring with a conditional random field (CRF).

Each non-blank line is classified as good or bad from its own features and those of adjacent lines.
A document's score is the expected fraction of its text in good lines. The features measure byte
classes and repetition and use no vocabulary, so one model works across many languages.
"""

from collections.abc import Iterable, Iterator
from string import ascii_lowercase, ascii_uppercase, digits
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starkiln.llm import arrays
from starkiln.llm.crf import ChainModel, fit_chain_model
from starkiln.llm.documents import (
    pushdown_barrier,
    labelled_sample,
    unpack_row,
    pack_row,
)

# Byte classes whose frequencies are used as features. The remaining bytes, such as lowercase
# letters and all non-ASCII bytes, are treated as ordinary prose.
_BYTE_CLASSES = (
    ascii_uppercase,
    digits,
    " \t\v\f\r",
    ".,;:",
    "!?",
    "#*$%&",
    "|<>{}[]\\^~=_/@+",
)
_BYTE_TO_CLASS = bytes(
    next(
        (
            class_id
            for class_id, members in enumerate(_BYTE_CLASSES, 1)
            if chr(byte) in members
        ),
        0,
    )
    for byte in range(256)
)
_LINE_FEATURES = len(_BYTE_CLASSES) + 9

# For training, documents are split into chains of at most this many lines.
CHAIN_LINES = 32


def train_line_model(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    max_examples: int = 4000,
    penalty: float = 3.0,
) -> ChainModel:
    """Train the CRF on documents labelled good (1) or bad (0) in ``labels``, keyed by ``doc_id``.

    Samples up to ``max_examples`` labelled documents, splits them into chains of ``CHAIN_LINES``
    lines and fits on up to ``max_examples`` chains. Lines inherit their document's label. Chains
    are concatenated in pairs so the model also sees transitions between good and bad text. Null and
    conflicting labels are ignored. With no examples, every line is good with probability 0.5.
    """
    chains = (
        labelled_sample(docs, labels, label, max_examples)
        .mapInArrow(
            _build_training_chains, "draw long, label int, features array<float>"
        )
        .orderBy("draw")
        .limit(max_examples)
        .toArrow()
    )
    if not chains.num_rows:
        return ChainModel(np.zeros(3 * _LINE_FEATURES), 0.0, np.zeros((2, 2)))
    sizes = pc.list_value_length(chains["features"]).to_numpy() // (3 * _LINE_FEATURES)
    features = (
        pc.list_flatten(chains["features"]).to_numpy().reshape(-1, 3 * _LINE_FEATURES)
    )
    offsets = arrays.sizes_to_offsets(sizes)
    pair_offsets = np.append(offsets[:-1:2], offsets[-1])
    return fit_chain_model(
        features, np.repeat(chains["label"].to_numpy(), sizes), pair_offsets, penalty
    )


def score_quality(docs: DataFrame, model: ChainModel) -> DataFrame:
    """Add ``line_scores`` and their length-weighted mean, ``score`` (0 to 1), to each document.

    A line's score is its probability of being good. Blank lines have a null score, and null or
    blank texts score 0. Each row is scored independently on its full text, without a shuffle, so
    duplicate rows get the same score and empty input yields empty output. Existing columns with
    these two names are overwritten; all others are preserved.
    """

    @F.arrow_udf("score double, line_scores array<double>")
    def score_udf(texts: pa.Array) -> pa.Array:
        chunks = arrays.chunk_texts(texts)
        return pa.concat_arrays([_score_texts(model, texts[chunk]) for chunk in chunks])

    scored_df = docs.select(
        pack_row(), pushdown_barrier(score_udf("text").alias("found"))
    )
    return unpack_row(
        scored_df, score=F.col("found.score"), line_scores=F.col("found.line_scores")
    )


class _LineFeatures(NamedTuple):
    """Features of the non-blank lines in a batch of texts, and their positions among all lines."""

    features: np.ndarray
    sizes: np.ndarray
    offsets: np.ndarray
    filled: np.ndarray
    all_offsets: np.ndarray


def _score_texts(model: ChainModel, texts: pa.Array) -> pa.Array:
    lines = _featurize_lines(texts)
    good_probs = model.marginals(lines.features, lines.offsets)
    doc_indices = arrays.offsets_to_parent_indices(lines.offsets)
    doc_sizes = np.bincount(doc_indices, lines.sizes, len(texts))
    scores = np.bincount(
        doc_indices, good_probs * lines.sizes, len(texts)
    ) / np.maximum(doc_sizes, 1)
    flat_scores = np.zeros(len(lines.filled))
    flat_scores[lines.filled] = good_probs
    line_scores = arrays.list_array(
        pa.array(flat_scores, mask=~lines.filled), lines.all_offsets
    )
    return pa.StructArray.from_arrays([scores, line_scores], ["score", "line_scores"])


def _build_training_chains(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in arrays.chunk_texts(batch["text"]):
            docs = batch[chunk]
            lines = _featurize_lines(docs["text"])
            doc_indices = arrays.offsets_to_parent_indices(lines.offsets)
            positions = np.arange(len(doc_indices)) - lines.offsets[doc_indices]
            chain_starts = np.flatnonzero(positions % CHAIN_LINES == 0)
            sample_keys = arrays.mix64(
                docs["draw"].to_numpy()[doc_indices[chain_starts]]
                + positions[chain_starts]
            )
            feature_offsets = (
                np.append(chain_starts, len(doc_indices)) * lines.features.shape[1]
            )
            yield pa.RecordBatch.from_pydict(
                {
                    "draw": sample_keys.view(np.int64),
                    "label": docs["label"].take(doc_indices[chain_starts]),
                    "features": arrays.list_array(
                        lines.features.ravel(), feature_offsets
                    ),
                }
            )


def _featurize_lines(texts: pa.Array) -> _LineFeatures:
    lines_by_doc = pc.split_pattern(texts.fill_null(""), "\n")
    all_offsets = arrays.sizes_to_offsets(lines_by_doc.value_lengths().to_numpy())
    lines = pc.ascii_trim_whitespace(lines_by_doc.flatten())
    sizes = pc.binary_length(lines).to_numpy()
    non_blank = sizes > 0
    offsets = arrays.sizes_to_offsets(non_blank)[all_offsets]
    doc_indices = arrays.offsets_to_parent_indices(offsets)

    features = _line_features(lines.filter(non_blank), doc_indices)
    # A document's first and last lines use their own features for the missing neighbour.
    line_indices = np.arange(len(doc_indices))
    prev_features = features[np.maximum(line_indices - 1, offsets[doc_indices])]
    next_features = features[np.minimum(line_indices + 1, offsets[doc_indices + 1] - 1)]
    return _LineFeatures(
        np.hstack([features, prev_features, next_features]),
        sizes[non_blank],
        offsets,
        non_blank,
        all_offsets,
    )


def _line_features(lines: pa.Array, doc_indices: np.ndarray) -> np.ndarray:
    data, offsets = arrays.flatten_bytes(lines)
    sizes = np.diff(offsets)
    byte_classes = arrays.translate(data, _BYTE_TO_CLASS)
    words = arrays.split_words(lines)
    word_counts = np.diff(words.offsets)
    line_indices = arrays.offsets_to_parent_indices(words.offsets)
    word_sizes = pc.binary_length(words.vocabulary).to_numpy()[words.ids]

    def byte_fraction(class_id: int) -> np.ndarray:
        return (
            np.add.reduceat(byte_classes == class_id, offsets[:-1], dtype=np.int32)
            / sizes
        )

    def word_fraction(match_line_indices: np.ndarray) -> np.ndarray:
        return np.bincount(match_line_indices, minlength=len(sizes)) / word_counts

    trigrams = (
        arrays.mix64(words.ids[:-2] << 42 ^ words.ids[1:-1] << 21 ^ words.ids[2:]) >> 32
    )
    trigrams = np.sort(
        (line_indices[2:] << 32 | trigrams.view(np.int64))[
            line_indices[2:] == line_indices[:-2]
        ]
    )
    line_keys = doc_indices << 32 | lines.dictionary_encode().indices.to_numpy()
    _, key_indices, key_counts = np.unique(
        line_keys, return_inverse=True, return_counts=True
    )
    features = [
        *(
            np.sqrt(byte_fraction(class_index + 1))
            for class_index in range(len(_BYTE_CLASSES))
        ),
        1 / np.sqrt(word_counts),
        np.log(sizes / word_counts).clip(max=4) / 4,
        word_fraction(line_indices[word_sizes <= 3]),
        word_fraction(line_indices[word_sizes > 12]),
        word_fraction(line_indices[~arrays.run_starts(line_indices, words.ids)]),
        word_fraction(trigrams[~arrays.run_starts(trigrams)] >> 32),
        1 - 1 / np.sqrt(key_counts[key_indices]),
        np.isin(data[offsets[:-1]], list(ascii_lowercase.encode())),
        np.isin(data[offsets[1:] - 1], list(b'.!?"')),
    ]
    return np.column_stack(features).astype(np.float32)
