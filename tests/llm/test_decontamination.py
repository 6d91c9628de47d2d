import random
import re

import pytest

from starkiln.llm.decontamination import PositionalIndex, drop_contaminated
from starkiln.sources.literal import literal_table
from tests.helpers import row_multiset
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    documents,
    prose,
    with_clashing_columns,
)


def items(spark, rows):
    return literal_table(spark, rows, "item_id long, text string")


def split(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force_contamination(text, benchmark, window, slop):
    """Return the word count, matched word count, and item IDs of exact and proximity matches."""
    tokens = split(text)
    hit_positions = set()
    exact_ids = set()
    proximity_ids = set()
    for item_id, item in benchmark:
        item = split(item)
        for phrase in (
            item[i : i + window] for i in range(max(len(item) - window + 1, 1))
        ):
            for start in range(len(tokens) if phrase else 0):
                if tokens[start : start + len(phrase)] == phrase:
                    hit_positions.update(range(start, start + len(phrase)))
                    exact_ids.add(str(item_id))
                span = iter(tokens[start : start + len(phrase) + slop])
                if all(token in span for token in phrase):
                    proximity_ids.add(str(item_id))
    return len(tokens), len(hit_positions), exact_ids, proximity_ids


@pytest.mark.parametrize("window, slop", [(1, 0), (4, 0), (5, 2)])
def test_search_matches_brute_force_across_segments_and_blocks(
    spark, tmp_path, window, slop
):
    rng = random.Random(window)

    def generate_text(num_words):
        return "".join(
            rng.choice("abCcdÉé") + rng.choice(" ,\n_") for _ in range(num_words)
        )

    texts = [*EDGE_CASE_TEXTS, *(generate_text(rng.randrange(50)) for _ in range(80))]
    benchmark = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *(generate_text(rng.randrange(2, 12)) for _ in range(12)),
            ]
        )
    )
    index = PositionalIndex.build(documents(spark, texts), str(tmp_path / "index"), 300)
    result_df = index.search(items(spark, benchmark), window, slop, block_bytes=150)
    assert [
        (
            row.n_words,
            row.n_hit,
            {match.item_id for match in row.matches if match.exact},
            {match.item_id for match in row.matches},
        )
        for row in sorted(result_df.collect())
    ] == [brute_force_contamination(text, benchmark, window, slop) for text in texts]


def test_saved_index_reports_phrase_and_proximity_spans(spark, tmp_path):
    texts = [
        "So: ONE two three four!",
        "one two and three",
        "three two one",
        "one two",
        "three",
    ]
    index_path = PositionalIndex.build(
        documents(spark, texts, 1), str(tmp_path / "index")
    ).path
    result_df = PositionalIndex(spark, index_path).search(
        items(spark, [(8, "one two three four")]), 3, 1
    )
    assert [row.matches for row in sorted(result_df.collect())] == [
        [(1, 5, "8", True)],
        [(0, 4, "8", False)],
        [],
        [],
        [],
    ]


def test_search_handles_match_at_end_of_long_text_and_high_frequency_term(spark):
    quote = prose(12, 1)
    texts = [f"{prose(400_000, 2)} {quote}", "q " * 200_000]
    index = PositionalIndex.scratch(documents(spark, texts))
    rows = sorted(index.search(items(spark, [(1, quote), (2, "q " * 500)])).collect())
    assert [(row.n_words, row.n_hit) for row in rows] == [
        (400_012, 12),
        (200_000, 200_000),
    ]


def test_drop_contaminated_evaluates_rows_independently_of_doc_id(spark):
    quote = prose(10, 1)
    null_id_quote = prose(4, 2)
    clean_text = prose(30, 3)
    clean_rows = [
        (1, clean_text),
        (1, clean_text),
        (None, clean_text),
        (2, None),
        (3, ""),
        (4, quote[:-9]),
    ]
    contaminated_rows = [
        (1, quote),
        (None, quote.upper()),
        *[(5, f"{clean_text} {null_id_quote}")] * 2,
    ]
    benchmark_df = items(
        spark, [(1, quote), (1, quote), (None, null_id_quote), (2, None), (3, "")]
    )
    docs_df = with_clashing_columns(documents(spark, clean_rows + contaminated_rows))
    rows = drop_contaminated(docs_df, with_clashing_columns(benchmark_df)).collect()
    assert row_multiset([row[:2] for row in rows]) == row_multiset(clean_rows)
    assert_columns_preserved(rows[0])


@pytest.mark.parametrize(
    "texts, benchmark", [([], [(1, "a")]), (["a"], []), ([None], [(1, "a")])]
)
def test_empty_inputs_and_null_text_produce_no_matches(spark, texts, benchmark):
    result_df = PositionalIndex.scratch(documents(spark, texts)).search(
        items(spark, benchmark)
    )
    assert [(row.n_hit, row.matches) for row in result_df.collect()] == [(0, [])] * len(
        texts
    )
