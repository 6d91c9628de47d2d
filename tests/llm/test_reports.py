"""Check that reports with a SQL equivalent exactly match the reference query results."""

import pytest

from starkiln.llm import queries
from starkiln.sources.literal import literal_table
from starkiln.statements import load_statement
from tests.comparison import assert_same_table, run_sql
from tests.llm.corpus import EDGE_CASE_TEXTS, prose


@pytest.fixture(scope="module")
def odd_corpus_dir(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    quote = prose(30, 1)
    texts = [
        *EDGE_CASE_TEXTS,
        quote,
        quote.upper(),
        f"{quote}\n{quote}",
        f"<{prose(40, 2)}>{quote[:90]}",
    ]
    tables = {
        "documents": (list(enumerate(texts * 2)), "doc_id long, text string"),
        "labels": ([(0, None), (8, 1), (9, 0)], "doc_id long, quality int"),
        "benchmark": (
            [(9, quote), (10, quote), (1, "x"), (2, None)],
            "item_id long, text string",
        ),
        "pages": (
            [(n, None, text) for n, text in enumerate(texts * 2)],
            "page_id long, url string, html string",
        ),
    }
    for name, (rows, schema) in tables.items():
        literal_table(spark, rows, schema).write.parquet(
            str(data_dir / f"{name}.parquet")
        )
    return str(data_dir)


@pytest.mark.parametrize("folder", ["medium_dir", "odd_corpus_dir"])
@pytest.mark.parametrize(
    "report, statement, open_columns",
    [
        (queries.archived_pages, "archived_pages", []),
        (queries.benchmark_overlap, "exact_benchmark_overlap", ["n_near_items"]),
        (queries.quality_verdicts, "text_statistics", ["kept", "rejected_by"]),
    ],
)
def test_report_matches_reference_sql(
    request, spark, report, statement, open_columns, folder
):
    data_dir = request.getfixturevalue(folder)
    actual = report(spark, data_dir).drop(*open_columns).toArrow()
    assert_same_table(actual, run_sql(data_dir, load_statement(statement)))
