from itertools import pairwise, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starkiln.llm.crf import fit_chain_model, forward_backward
from starkiln.llm.quality_classifier import score_quality, train_line_model
from starkiln.llm.queries import quality_scores
from starkiln.sources.inputs import read_input
from starkiln.sources.literal import literal_table
from tests.helpers import get_physical_plan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    documents,
    prose,
    with_clashing_columns,
)

numbers = st.floats(-4, 4)


def junk(count, seed):
    """Generate low-quality text by uppercasing prose and inserting exclamation marks."""
    return prose(count, seed).upper().replace(" ", "!! ")


def make_labels_df(spark, rows):
    return literal_table(spark, rows, "doc_id long, quality int")


@pytest.fixture(scope="module")
def model(spark):
    texts = [(junk, prose)[n % 2](20 + 7 * n % 150, n) for n in range(200)]
    invalid_labels = [(0, 1), (1, None), (None, 0), (3, 1), (5, 7), (200, 1), (999, 0)]
    labels_df = make_labels_df(spark, [(n, n % 2) for n in range(200)] + invalid_labels)
    docs_df = documents(spark, texts + EDGE_CASE_TEXTS)
    return train_line_model(
        with_clashing_columns(docs_df), with_clashing_columns(labels_df)
    )


@settings(max_examples=100, deadline=None)
@given(
    st.lists(st.lists(numbers, max_size=6), min_size=1, max_size=4),
    st.tuples(*[numbers] * 4),
)
def test_marginals_match_brute_force(chains, transitions):
    transitions, expected, expected_log_z = np.reshape(transitions, (2, 2)), [], 0
    for scores in filter(None, chains):
        paths = np.array(list(product((0, 1), repeat=len(scores))))
        weights = np.exp(
            [p @ scores + sum(transitions[step] for step in pairwise(p)) for p in paths]
        )
        expected += list(weights @ paths / weights.sum())
        expected_log_z += np.log(weights.sum())

    offsets = np.cumsum([0, *map(len, chains)])
    pair_marginals, log_z = forward_backward(
        np.array(sum(chains, []), float), transitions, offsets
    )
    assert list(pair_marginals[:, 1].sum(axis=0)) == pytest.approx(expected)
    assert log_z == pytest.approx(expected_log_z)


def test_item_with_neutral_features_is_predicted_from_neighbours():
    labels = np.arange(400) // 10 % 2
    crf = fit_chain_model(
        2.0 * labels[:, None] - 1, labels, np.arange(0, 401, 20), penalty=5
    )
    marginals = crf.marginals(
        np.array([[1.0], [0], [1], [-1], [0], [-1]]), np.array([0, 3, 6])
    )
    assert marginals[1] > 0.8 and marginals[4] < 0.2


def test_score_is_length_weighted_mean_of_line_scores(spark, model):
    lines = [*prose(180, 1).split("\n"), "", *junk(90, 2).split("\n")]
    row = score_quality(documents(spark, ["\n".join(lines)]), model).first()
    assert [score and score > 0.5 for score in row.line_scores] == [True] * 6 + [
        None
    ] + [False] * 3
    weighted_sum = sum(
        len(line) * (score or 0) for line, score in zip(lines, row.line_scores)
    )
    assert row.score == pytest.approx(weighted_sum / sum(map(len, lines)))


def test_long_text_is_scored_without_truncation(spark, model):
    texts = [
        prose(3000, 1) + "\n" + junk(300_000, 2),
        junk(3000, 1) + "\n" + prose(300_000, 2),
    ]
    scores = dict(
        score_quality(documents(spark, texts), model)
        .select("doc_id", "score")
        .collect()
    )
    assert scores[0] < 0.1 < 0.9 < scores[1]


def test_scores_all_edge_case_rows_in_single_pass(spark, model):
    text = prose(60, 1)
    docs_df = documents(
        spark, [*EDGE_CASE_TEXTS, (None, text), (50, text), (50, text)], partitions=5
    )
    scored_df = score_quality(with_clashing_columns(docs_df), model)
    rows = scored_df.collect()
    assert len(rows) == len(EDGE_CASE_TEXTS) + 3 and all(
        0 <= row.score <= 1 for row in rows
    )
    assert {row.score for row in rows if not (row.text or "").strip()} == {0}
    assert [row.score > 0.9 for row in rows if row.text == text] == [True] * 3
    assert_columns_preserved(rows[0], replaced=["score"])
    assert (
        get_physical_plan(scored_df.filter("score > 0.5")).count("ArrowEvalPython") == 1
    )


def test_handles_empty_input_and_single_class_labels(spark, model):
    docs_df = documents(spark, [prose(40, seed) for seed in range(20)])
    assert score_quality(documents(spark, []), model).count() == 0
    assert (
        score_quality(docs_df, train_line_model(docs_df, make_labels_df(spark, [])))
        .first()
        .score
        == 0.5
    )
    positive_only_model = train_line_model(
        docs_df, make_labels_df(spark, [(n, 1) for n in range(20)])
    )
    assert score_quality(docs_df, positive_only_model).first().score > 0.5


def test_classifies_held_out_documents_accurately(spark, medium_dir):
    held_out_df = quality_scores(spark, medium_dir).filter("held_out")
    labelled_df = held_out_df.join(read_input(spark, medium_dir, "labels"), "doc_id")
    acceptance_rates = dict(
        labelled_df.groupBy("quality").agg(F.avg("predicted")).collect()
    )
    assert acceptance_rates[1] > 0.97 and acceptance_rates[0] < 0.25
