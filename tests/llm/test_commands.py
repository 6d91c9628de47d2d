"""End-to-end CLI tests. All text and credentials are synthetic."""

import pytest
from pyspark.sql import functions as F

from starkiln.llm.__main__ import main
from starkiln.llm.language_id import identify_languages, train_languages
from starkiln.llm.quality_classifier import score_quality, train_line_model
from starkiln.llm.quality_rules import apply_quality_rules, learn_quality_rules
from starkiln.sources.literal import literal_table
from tests.helpers import row_multiset
from tests.llm.corpus import documents, prose, words


@pytest.fixture
def job(spark, tmp_path_factory):
    """Return a CLI runner that stages DataFrame options as Parquet and reads back ``output``."""

    def run(command, output=False, **options):
        job_dir = tmp_path_factory.mktemp("job")
        argv = command.split()
        for name, value in options.items():
            if hasattr(value, "schema"):
                value.write.parquet(str(job_dir / name))
                value = job_dir / name
            argv += [f"--{name}", str(value)]
        if not output:
            return main(argv)
        assert main([*argv, "--output", str(job_dir / "output")]) == 0
        return spark.read.parquet(str(job_dir / "output"))

    return run


@pytest.mark.parametrize(
    "train, use, fit, apply",
    [
        ("quality-train", "quality-score", train_line_model, score_quality),
        ("rules-train", "rules-apply", learn_quality_rules, apply_quality_rules),
    ],
)
def test_saved_quality_model_matches_in_memory_model(
    spark, job, tmp_path, train, use, fit, apply
):
    docs_df = documents(
        spark, [prose(50, n) if n % 2 else prose(50, n).upper() for n in range(40)], 1
    )
    labels_df = docs_df.select("doc_id", (F.col("doc_id") % 2).alias("quality"))
    assert (
        job(train, docs=docs_df, labels=labels_df, model=tmp_path / "model.json") == 0
    )
    scored_df = job(use, output=True, docs=docs_df, model=tmp_path / "model.json")
    assert sorted(scored_df.collect()) == sorted(
        apply(docs_df, fit(docs_df, labels_df)).collect()
    )


def test_saved_language_model_cannot_be_overwritten_or_loaded_as_another_type(
    spark, job, tmp_path
):
    texts = [" ".join(words(40, n, "etaoin" if n % 2 else "äzschü")) for n in range(10)]
    docs_df = documents(spark, texts).withColumn(
        "lang", F.lit(["de", "en"])[F.col("doc_id") % 2]
    )
    model_path = tmp_path / "model.json"
    assert job("language-identify", docs=docs_df, model=model_path) == 1
    assert [
        job("language-train", docs=docs_df, model=model_path) for _ in range(2)
    ] == [0, 1]
    assert job("quality-score", docs=docs_df, model=model_path) == 1
    predictions_df = job(
        "language-identify", output=True, docs=docs_df, model=model_path
    )
    assert row_multiset(predictions_df) == row_multiset(
        identify_languages(docs_df, train_languages(docs_df))
    )


def test_secrets_find_train_and_redact_workflow(spark, job, tmp_path):
    texts = [f"order {n:020}" if n % 2 else f"token=MadeUp{n}x7Qz" for n in range(40)]
    docs_df = documents(spark, texts).withColumn("source", F.lit("notes"))
    findings_df = job("secrets-find", output=True, docs=docs_df)
    labelled_df = findings_df.withColumn("is_secret", F.col("doc_id") % 2 == 0)
    assert (
        job("secrets-train", findings=labelled_df, model=tmp_path / "model.json") == 0
    )
    redacted_df = job(
        "secrets-redact", output=True, docs=docs_df, model=tmp_path / "model.json"
    )
    expected = [text if n % 2 else "token=<SECRET>" for n, text in enumerate(texts)]
    assert [row.text for row in sorted(redacted_df.collect())] == expected


def test_archive_round_trip_preserves_pages(spark, job, tmp_path):
    rows = [(n, f"http://example.com/{n}", prose(40, n % 2)) for n in range(4)]
    pages_df = literal_table(spark, rows, "page_id long, url string, html string")
    assert job("archive-write", pages=pages_df, archive=tmp_path) == 0
    assert row_multiset(
        job("archive-read", output=True, archive=tmp_path)
    ) == row_multiset(rows)


@pytest.mark.parametrize(
    "command, column, expected",
    [
        ("dedup-substrings --length 50", "size(spans)", [0, 1, 0]),
        ("dedup-lines --min-lines 1", "doc_id", [0, 2]),
        ("copies-find", "component_id", [0, 0, 2]),
        ("copies-drop --threshold 0.9", "doc_id", [0, 2]),
        ("mix --levels doc_id:0=0,1=2", "doc_id", [1, 1, 2]),
    ],
)
def test_commands_on_corpus_with_one_duplicate(spark, job, command, column, expected):
    docs_df = documents(spark, [prose(20, 1), prose(20, 1), prose(20, 2)])
    result_df = (
        job(command, output=True, docs=docs_df).orderBy("doc_id").selectExpr(column)
    )
    assert [value for (value,) in result_df.collect()] == expected


def test_searches_saved_index_and_drops_contaminated_documents(spark, job, tmp_path):
    docs_df = documents(spark, [prose(30, 1), prose(30, 2)])
    index_path = tmp_path / "index"
    benchmark_df = literal_table(
        spark, [(1, prose(10, 1))], "item_id long, text string"
    )
    assert job("index-build", docs=docs_df, index=index_path) == 0
    result_df = job(
        "index-search", output=True, index=index_path, benchmark=benchmark_df
    )
    assert dict(result_df.select("doc_id", "n_hit").collect()) == {0: 10, 1: 0}
    assert row_multiset(
        job("decontaminate", output=True, docs=docs_df, benchmark=benchmark_df)
    ) == row_multiset([(1, prose(30, 2))])
