import random
from fractions import Fraction
from itertools import combinations

import pytest

from starkiln.llm import jaccard_join
from starkiln.llm.jaccard_join import drop_near_duplicates, jaccard_components
from starkiln.llm.queries import near_duplicate_components
from starkiln.sources.inputs import read_input
from tests.helpers import row_multiset
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    documents,
    prose,
    with_clashing_columns,
    words,
)


def brute_force_jaccard_join(texts, width=5, threshold=0.8):
    """Return (ID, shingle count, component ID, link count) for each text, numbered from 0."""
    shingle_sets = []
    for text in texts:
        tokens = (text or "").encode().lower().split()
        starts = range(max(len(tokens) - width + 1, bool(tokens)))
        shingle_sets.append({tuple(tokens[start : start + width]) for start in starts})

    components, link_counts, min_similarity = (
        list(range(len(shingle_sets))),
        [0] * len(shingle_sets),
        Fraction(str(threshold)),
    )
    for (left_id, left), (right_id, right) in combinations(enumerate(shingle_sets), 2):
        if (overlap := len(left & right)) and overlap >= min_similarity * (
            len(left) + len(right) - overlap
        ):
            link_counts[left_id] += 1
            link_counts[right_id] += 1
            low, high = sorted((components[left_id], components[right_id]))
            components = [
                low if component == high else component for component in components
            ]
    return list(
        zip(range(len(shingle_sets)), map(len, shingle_sets), components, link_counts)
    )


def apply_random_edits(text, rng, num_edits):
    tokens = text.split()
    for _ in range(num_edits):
        position = rng.randrange(len(tokens) + 1)
        tokens[position : position + rng.randrange(3)] = rng.choices(
            "uvwxyz", k=rng.randrange(3)
        )
    return " ".join(tokens)


def test_threshold_is_inclusive_and_components_are_transitive(spark):
    tokens = [f"w{n}" for n in range(200)]
    texts = [
        " ".join(tokens[: num_shingles + 4]) for num_shingles in (125, 100, 80, 63)
    ]
    assert sorted(jaccard_components(documents(spark, texts)).collect()) == [
        (0, 125, 0, 1),
        (1, 100, 0, 2),
        (2, 80, 0, 1),
        (3, 63, 3, 0),
    ]


@pytest.mark.parametrize(
    "width, threshold, options",
    [
        (5, 0.8, {}),
        (5, 0.8, {"tile_rows": 4, "crowd": 6, "block_bytes": 2000}),
        (2, 0.5, {"tile_rows": 16, "crowd": 60}),
        (1, 1.0, {}),
        (5, 0.8, {"tile_rows": 3, "count_links": False}),
        (3, 0.9, {"tile_rows": 8, "count_links": False}),
    ],
)
def test_randomly_edited_texts_match_brute_force(spark, width, threshold, options):
    rng = random.Random(width)
    texts = [" ".join(words(rng.randrange(1, 120), seed, "ab")) for seed in range(12)]
    for _ in range(200):
        texts.append(apply_random_edits(rng.choice(texts), rng, rng.randrange(3)))
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "A b\tc",
        "a  B c\n",
        "a b",
        "É",
        "é",
        "a " * 5,
        "a " * 9,
    ]
    rng.shuffle(texts)
    result_df = jaccard_components(documents(spark, texts), width, threshold, **options)
    expected = [
        row[: len(result_df.columns)]
        for row in brute_force_jaccard_join(texts, width, threshold)
    ]
    assert sorted(result_df.collect()) == expected


def test_large_clusters_of_exact_and_near_duplicates(spark, as_if_large):
    rng, base_text = random.Random(1), prose(100, 1)
    texts = [prose(50, 2)] * 200 + [f"{base_text} serial{n}" for n in range(150)]
    texts += [apply_random_edits(base_text, rng, 2) for _ in range(250)]
    result_df = jaccard_components(documents(spark, texts), tile_rows=64, crowd=100)
    assert sorted(result_df.collect()) == brute_force_jaccard_join(texts)


@pytest.mark.parametrize("count_links", [False, True])
def test_dense_cluster_produces_bounded_tile_output(spark, monkeypatch, count_links):
    rng = random.Random(1)
    base_text = prose(400, 1)
    forest_dfs = []
    texts = [apply_random_edits(base_text, rng, 3) for _ in range(600)]
    original_multiply_tiles = jaccard_join._multiply_tiles

    def spy_multiply_tiles(*args):
        forest_dfs.append(original_multiply_tiles(*args))
        return forest_dfs[-1]

    monkeypatch.setattr(jaccard_join, "_multiply_tiles", spy_multiply_tiles)
    result_df = jaccard_components(
        documents(spark, texts), count_links=count_links, tile_rows=20
    )

    assert [row[2:] for row in result_df.collect()] == [
        (0, 599) if count_links else (0,)
    ] * 600
    assert sum(forest_df.count() for forest_df in forest_dfs) < 5 * 600


@pytest.mark.parametrize("shingles", [89, 90])
def test_matches_brute_force_on_both_sides_of_clique_bound(spark, shingles):
    tokens = [f"w{n}" for n in range(shingles + 4)]
    texts = [
        " ".join([*tokens[:n], f"new{n}", *tokens[n + 1 :]]) for n in range(len(tokens))
    ] * 2
    result_df = jaccard_components(documents(spark, texts), tile_rows=10)
    assert sorted(result_df.collect()) == brute_force_jaccard_join(texts)


def test_long_texts_are_compared_without_truncation(spark):
    prefix = prose(60_000, 1)
    suffix = prose(200_000, 2)
    texts = [
        f"{prefix} {suffix}",
        f"{prefix} {prose(200_000, 3)}",
        f"{prose(9000, 4)} {prefix} {suffix}",
    ]
    assert sorted(
        jaccard_components(documents(spark, texts)).collect()
    ) == brute_force_jaccard_join(texts)


def test_rows_with_same_id_are_treated_as_one_document(spark):
    rows = [
        (1, "a b"),
        (1, "a b"),
        (1, "b c"),
        (-(2**63), "c b a"),
        (2**63 - 1, "d"),
        (None, "d"),
    ]
    result_df = jaccard_components(
        with_clashing_columns(documents(spark, rows)), words=1
    )
    assert sorted(result_df.collect()) == [
        (-(2**63), 3, -(2**63), 1),
        (1, 3, -(2**63), 1),
        (2**63 - 1, 1, 2**63 - 1, 0),
    ]


def test_drop_near_duplicates_keeps_one_row_per_component(spark):
    text = prose(100, 1)
    expected = [
        (2, text),
        (None, text),
        (4, None),
        (5, None),
        (6, ""),
        (7, prose(100, 2)),
    ]
    docs_df = documents(
        spark, [*expected, (2, text), (3, text.upper()), (9, f"{text} more")]
    )
    rows = drop_near_duplicates(with_clashing_columns(docs_df)).collect()
    assert row_multiset([row[:2] for row in rows]) == row_multiset(expected)
    assert_columns_preserved(rows[0])


@pytest.mark.parametrize("texts", [[], [None, ""], ["alone"]])
def test_inputs_without_candidate_pairs(spark, texts):
    assert sorted(
        jaccard_components(documents(spark, texts)).collect()
    ) == brute_force_jaccard_join(texts)


def test_near_duplicate_components_query_matches_brute_force(spark, medium_dir):
    texts = [
        row.text for row in sorted(read_input(spark, medium_dir, "documents").collect())
    ]
    assert sorted(
        near_duplicate_components(spark, medium_dir).collect()
    ) == brute_force_jaccard_join(texts)
