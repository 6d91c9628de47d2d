import random

import pytest

from starkiln.llm.line_dedup import drop_repeated_lines, remove_repeated_lines
from starkiln.llm.queries import deduplicated_lines
from starkiln.sources.inputs import read_input
from tests.helpers import row_multiset, get_physical_plan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    documents,
    prose,
    with_clashing_columns,
)


def brute_force_line_dedup(texts, min_lines=3, min_chars=200):
    """Return the deduplicated text and removed line numbers for each text, processed in order."""
    seen, results = set(), []
    for text in texts:
        lines, removed = (text or "").split("\n"), set()
        non_blank_indices = [
            i for i, line in enumerate(lines) if line.strip(" \t\v\f\r")
        ]
        bounds = [*non_blank_indices, len(lines)]
        for start in range(len(non_blank_indices)):
            for end in range(
                start + 1, min(start + 2 * min_lines, len(non_blank_indices)) + 1
            ):
                run = tuple(lines[i] for i in non_blank_indices[start:end])
                if run in seen and (
                    len(run) >= min_lines or len("".join(run)) >= min_chars
                ):
                    removed.update(range(bounds[start], bounds[end]))
                seen.add(run)
        cleaned_text = "\n".join(
            line for i, line in enumerate(lines) if i not in removed
        )
        results.append((text and cleaned_text, sorted(removed)))
    return results


def collect_cleaned_docs(df):
    return [
        row[1:]
        for row in sorted(df.select("doc_id", "text", "removed_lines").collect())
    ]


def test_removes_maximal_duplicate_runs_and_keeps_short_runs(spark):
    paragraph = "p" * 200
    texts = [
        "a\nb\nc\nd\ne",
        "x\na\nb\ny",
        "x\nb\n\nc\nd\ne\nz",
        f"title\n{paragraph}\nend",
        f"new\ntitle\n{paragraph}\nother",
    ]
    assert [
        text
        for text, _ in collect_cleaned_docs(
            remove_repeated_lines(documents(spark, texts))
        )
    ] == [
        *texts[:2],
        "x\nz",
        texts[3],
        "new\nother",
    ]


@pytest.mark.parametrize("min_lines, min_chars", [(1, 200), (3, 200), (3, 6), (5, 9)])
def test_random_lines_match_brute_force(spark, as_if_large, min_lines, min_chars):
    rng = random.Random(min_lines)
    lines = ["a", "b", "c", "dé", "a\r", "long", "longer", "", " "]
    texts = ["\n".join(rng.choices(lines, k=rng.randrange(25))) for _ in range(100)]
    texts += [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, *[texts[1]] * 60]
    result_df = remove_repeated_lines(documents(spark, texts), min_lines, min_chars)
    assert collect_cleaned_docs(result_df) == brute_force_line_dedup(
        texts, min_lines, min_chars
    )


def test_long_texts_match_brute_force(spark):
    numbered_lines = "\n".join(map(str, range(60_000)))
    texts = [
        numbered_lines,
        f"top\n{numbered_lines}\nend",
        "same\n" * 60_000,
        "w " * 10**6,
        "w " * 10**6,
    ]
    assert collect_cleaned_docs(
        remove_repeated_lines(documents(spark, texts))
    ) == brute_force_line_dedup(texts)


def test_handles_null_or_duplicate_ids_clashing_columns_and_emptied_texts(spark):
    text = prose(120, 1)
    unchanged_rows = [(1, text), (1, text), (2, None), (3, ""), (4, "short")]
    docs_df = documents(
        spark,
        [*unchanged_rows, (None, f"{text}\nlast"), (4, f"first\n{text}"), (5, text)],
    )
    docs_df = with_clashing_columns(docs_df)
    result_df = drop_repeated_lines(docs_df)
    rows = result_df.collect()
    assert result_df.dtypes == docs_df.dtypes
    assert row_multiset([row[:2] for row in rows]) == row_multiset(
        [*unchanged_rows, (None, "last"), (4, "first")]
    )
    assert_columns_preserved(rows[0])


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_lines(documents(spark, [])).count() == 0


def test_deduplicated_lines_query_matches_brute_force_without_python_udfs(
    spark, medium_dir
):
    texts = [
        row.text for row in sorted(read_input(spark, medium_dir, "documents").collect())
    ]
    result_df = deduplicated_lines(spark, medium_dir)
    assert collect_cleaned_docs(result_df) == brute_force_line_dedup(texts)
    assert "Python" not in get_physical_plan(result_df)
