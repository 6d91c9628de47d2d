import hashlib
import os
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starkiln.llm.queries import repeated_substrings
from starkiln.llm.substring_dedup import remove_repeated_substrings
from starkiln.llm.suffix_sort import HASH_BASES, suffix_array
from starkiln.sources.inputs import read_input
from tests.helpers import get_physical_plan
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, with_clashing_columns


def brute_force_substring_dedup(texts, length):
    """Return the removed spans and retained bytes for each text, processed in input order."""
    seen, results = set(), []
    for text in texts:
        data, spans = (text or "").encode(), []
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen:
                span_start = (
                    spans.pop()[0] if spans and spans[-1][1] >= start else start
                )
                spans.append((span_start, start + length))
            seen.add(data[start : start + length])
        offsets = [0, *(offset for span in spans for offset in span), len(data)]
        results.append(
            (spans, b"".join(data[a:b] for a, b in zip(offsets[::2], offsets[1::2])))
        )
    return results


def assert_matches_brute_force(spark, texts, length, **options):
    rows = sorted(
        remove_repeated_substrings(documents(spark, texts), length, **options).collect()
    )
    assert [row.n_bytes for row in rows] == [
        len((text or "").encode()) for text in texts
    ]
    assert [(row.spans, row.kept) for row in rows] == brute_force_substring_dedup(
        texts, length
    )


@settings(max_examples=200, deadline=None)
@given(
    st.lists(
        st.tuples(st.integers(0, 2), st.lists(st.integers(1, 2), max_size=6)),
        min_size=1,
    )
)
def test_suffixes_are_sorted_within_their_buckets(rows):
    rows = [(bucket, (symbols + [0] * 6)[:6]) for bucket, symbols in rows]
    rows.sort(key=lambda row: row[0])
    buckets, suffixes = map(np.array, zip(*rows))
    order, lcp = suffix_array(suffixes.astype(np.uint16), buckets)

    assert list(order) == sorted(range(len(rows)), key=rows.__getitem__)
    ordered = [[bucket, *symbols] for bucket, symbols in sorted(rows)]
    assert list(lcp[1:]) == [
        len(os.path.commonprefix(p)) - 1 for p in zip(ordered, ordered[1:])
    ]


def test_detects_hash_collision_and_retries_with_next_base():
    # With a base of 1 the hash is the sum of the symbols, so these two rows collide.
    suffixes = np.array([[2, 1, 5, 5], [1, 2, 5, 5]], np.uint16)
    buckets = np.zeros(2)
    with pytest.raises(ArithmeticError):
        suffix_array(suffixes, buckets, [1])
    order, lcp = suffix_array(suffixes, buckets, [1, *HASH_BASES])
    assert (list(order), list(lcp)) == ([1, 0], [-1, 0])


def test_matches_require_min_length_and_do_not_cross_document_boundaries(spark):
    passage = prose(40, 1)[:100]
    texts = [
        passage[:50],
        passage[50:],
        f"<{passage}>",
        f"({passage[:99]})",
        f"[{passage}]",
    ]
    rows = sorted(remove_repeated_substrings(documents(spark, texts)).collect())
    assert [row.spans for row in rows] == [[], [], [], [], [(1, 101)]]
    assert rows[-1].kept == b"[]"


@pytest.mark.parametrize(
    "length, crowd", [(1, 4), (5, 1000), (12, 3), (12, 1000), (100, 5)]
)
def test_spliced_texts_match_brute_force(spark, length, crowd):
    rng = random.Random(length)
    texts = [*EDGE_CASE_TEXTS, "ab" * 300, "a" * 300]
    for _ in range(60):
        source = rng.choice(texts[1:])
        start = rng.randrange(len(source) + 1)
        padding = [
            "".join(rng.choices("abé", k=rng.randrange(2 * length + 9)))
            for _ in range(2)
        ]
        texts.append(source[start : start + rng.randrange(4 * length)].join(padding))
    rng.shuffle(texts)
    assert_matches_brute_force(spark, texts, length, crowd=crowd, block_bytes=500)


def test_handles_boilerplate_and_heavily_duplicated_documents(spark):
    boilerplate = prose(15, 0)
    texts = [f"{prose(12, n % 7)}{boilerplate}{prose(12, n % 31)}" for n in range(400)]
    assert_matches_brute_force(
        spark, [*texts, *[prose(90, 1)] * 200], 100, crowd=20, block_bytes=5000
    )


def test_handles_long_and_periodic_texts(spark):
    long_text = prose(60_000, 1)
    assert_matches_brute_force(
        spark,
        [long_text, "be " * 30_000, long_text[1000:] + "!" + long_text, "x" * 40_000],
        100,
    )


def test_handles_invalid_ids_and_column_name_collisions(spark):
    text, other_text = prose(40, 1), prose(40, 2)
    rows = [
        (None, text),
        (7, text),
        (7, text),
        (-3, other_text),
        (9, other_text + "?"),
        (9, other_text + "!"),
    ]
    deduped_rows = remove_repeated_substrings(
        with_clashing_columns(documents(spark, rows))
    ).collect()
    assert len(deduped_rows) == 5
    assert {(row.doc_id, row.kept.decode()) for row in deduped_rows} == {
        (None, ""),
        (7, text),
        (-3, other_text),
        (9, "?"),
        (9, "!"),
    }


def test_handles_empty_input(spark):
    assert remove_repeated_substrings(documents(spark, [])).count() == 0


def test_report_matches_brute_force_and_shuffles_texts_once(spark, medium_dir):
    texts = [
        row.text for row in sorted(read_input(spark, medium_dir, "documents").collect())
    ]
    expected = [
        (
            sum(end - start for start, end in spans),
            len(spans),
            hashlib.sha256(retained).hexdigest(),
        )
        for spans, retained in brute_force_substring_dedup(texts, 100)
    ]
    report_df = repeated_substrings(spark, medium_dir)
    assert [row[2:] for row in sorted(report_df.collect())] == expected
    assert (
        get_physical_plan(report_df)
        .split("Initial Plan")[0]
        .count("FileScan parquet [doc_id")
        == 1
    )
