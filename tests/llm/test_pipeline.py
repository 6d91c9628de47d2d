import shutil

import pytest

import corpus_pipeline
from starkiln.errors import JobError
from starkiln.sources.literal import literal_table
from starkiln.sources.scratch import materialize
from tests.helpers import inject_task_failure, list_parquet_files
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    prose,
    with_clashing_columns,
)

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"

QUOTE = prose(20, 1)
PAGE = prose(150, 2)
ONE_LINE = prose(200, 3).replace("\n", " ")

# Synthetic documents that exercise each pipeline stage.
JUNK = 101
COPY = 103
EXTENDED = 104
NEAR_COPY = 106
LEAK = 107
PLANTED_DOCS = {
    JUNK: prose(80, 4).upper().replace(" ", "!! "),
    102: PAGE,
    COPY: PAGE,
    EXTENDED: f"{PAGE}\n{prose(60, 5)}",
    105: ONE_LINE,
    NEAR_COPY: f"{ONE_LINE} One more.",
    LEAK: f"{prose(60, 6)} {QUOTE}",
}


def table(spark, texts):
    rows = [
        (doc_id, text, "en", "src0", text and len(text) or 0) for doc_id, text in texts
    ]
    return literal_table(spark, rows, COLUMNS)


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("pipeline")
    texts = {n: prose(70, 1000 + n) for n in range(100)}
    texts |= {n: texts[n].upper().replace(" ", "!! ") for n in range(0, 100, 2)}
    tables = {
        "documents": table(spark, (texts | PLANTED_DOCS).items()),
        "labels": literal_table(
            spark, [(n, n % 2) for n in texts], "doc_id long, quality int"
        ),
        "benchmark": literal_table(spark, [(1, QUOTE)], "item_id long, text string"),
    }
    for name, df in tables.items():
        df.write.parquet(str(data_dir / f"{name}.parquet"))
    return str(data_dir)


def test_pipeline_keeps_only_clean_documents(spark, corpus_dir):
    texts = {
        row.doc_id: row.text for row in corpus_pipeline.run(spark, corpus_dir).collect()
    }
    assert texts.keys() == {*range(1, 100, 2), 102, EXTENDED, 105}
    assert texts[EXTENDED] == prose(60, 5)


def test_failed_run_resumes_unless_input_changed(
    spark, corpus_dir, tmp_path, monkeypatch
):
    data_dir = str(shutil.copytree(corpus_dir, tmp_path / "data"))
    output_dir = tmp_path / "stages"
    first_stage, second_stage, (third_name, _), *_ = corpus_pipeline.STAGES
    failing_stages = [
        first_stage,
        second_stage,
        (third_name, lambda spark, docs, sf_dir: inject_task_failure(docs)),
    ]
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="stopped for the test"
    ):
        patch.setattr(corpus_pipeline, "STAGES", failing_stages)
        corpus_pipeline.run_pipeline(spark, data_dir, str(output_dir))
    completed_files = list_parquet_files(
        output_dir / first_stage[0]
    ) | list_parquet_files(output_dir / second_stage[0])
    assert completed_files and not (output_dir / third_name).exists()

    report = corpus_pipeline.run_pipeline(spark, data_dir, str(output_dir)).collect()
    assert [row[1:] for row in report] == [
        (107, 56),
        (56, 55),
        (55, 54),
        (54, 53),
        (53, 53),
    ]
    assert completed_files < list_parquet_files(output_dir)

    table(spark, [(200, PAGE)]).write.parquet(
        f"{data_dir}/documents.parquet", mode="append"
    )
    with pytest.raises(JobError, match="other input files"):
        corpus_pipeline.run_pipeline(spark, data_dir, str(output_dir))


def test_each_stage_drops_expected_document_and_preserves_schema(spark, corpus_dir):
    docs_df, dropped_ids = table(spark, PLANTED_DOCS.items()), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        output_df = materialize(stage(spark, docs_df, corpus_dir))
        assert output_df.dtypes == docs_df.dtypes
        assert all(row.n_chars == len(row.text) for row in output_df.collect())
        dropped_ids += [
            row.doc_id for row in docs_df.join(output_df, "doc_id", "anti").collect()
        ]
        docs_df = output_df
    assert dropped_ids == [JUNK, COPY, NEAR_COPY, LEAK]


@pytest.mark.parametrize(
    "number, blank_rows, repeated_rows",
    [(0, 0, 2), (1, 4, 2), (2, 4, 1), (3, 4, 2), (4, 0, 2)],
)
def test_stage_handles_edge_case_rows_and_empty_input(
    spark, corpus_dir, number, blank_rows, repeated_rows
):
    _, stage = corpus_pipeline.STAGES[number]
    rows = [(n, text, None, None, None) for n, text in enumerate(EDGE_CASE_TEXTS[:4])]
    rows += [
        (None, prose(60, 7), None, None, None),
        (10, prose(200_000, 2), None, None, None),
    ]
    rows += [(11, prose(60, 3), None, None, None)] * 2
    docs_df = with_clashing_columns(literal_table(spark, rows, COLUMNS))

    output_rows = materialize(stage(spark, docs_df, corpus_dir)).collect()
    ids = [row.doc_id for row in output_rows]
    assert (ids.count(None), ids.count(10), ids.count(11)) == (1, 1, repeated_rows)
    assert len(ids) == 2 + repeated_rows + blank_rows
    assert_columns_preserved(
        output_rows[0], replaced=["leaf", "epoch", "n_tokens"] if number == 4 else []
    )
    assert stage(spark, docs_df.limit(0), corpus_dir).count() == 0
