from datetime import date

import pytest

from starkiln.sources import scratch
from starkiln.sources.csv_files import (
    export_csv,
    parse_line,
    read_csv,
    read_export,
    read_lines,
)
from starkiln.sources.files import (
    list_data_files,
    read_text_file,
    write_text_atomically,
    write_parquet,
)
from starkiln.sources.literal import literal_table
from tests.helpers import row_multiset, list_parquet_files


def test_csv_export_round_trips(spark, tmp_path):
    texts = [
        None,
        "",
        " a ",
        '"',
        '""',
        "a,b",
        "\\",
        '\\"',
        "x\ny",
        "x\r\ny",
        "\r",
        "#",
        "null",
    ]
    rows = [(text, date.max) for text in [*texts, "𝒳" * 50_000]]
    schema = "text string, day date"

    export_csv(literal_table(spark, rows, schema), f"{tmp_path}/out")

    assert row_multiset(read_export(spark, f"{tmp_path}/out", schema)) == row_multiset(
        rows
    )


def test_read_csv_applies_explicit_schema(spark, tmp_path):
    (tmp_path / "codes.csv").write_text(
        'id,name\n1,"a, ""b"""\n2,\n3,N/A\n', encoding="utf-8"
    )
    df = read_csv(spark, f"{tmp_path}/codes.csv", "id int, name string")
    assert row_multiset(df) == row_multiset([(1, 'a, "b"'), (2, None), (3, "N/A")])


def test_parse_line_returns_null_for_invalid_quoting_or_missing_fields(spark):
    # The malformed lines are synthetic test data.
    cases = {
        'a,"b,""c"""': ("a", 'b,"c"'),
        ' a\\,"",surplus': (" a\\", None),
        "a,b" + ",more" * 30_000: ("a", "b"),
        'a\rb,"c\r\nd"': ("a\rb", "c\r\nd"),
        ",": (None, None),
        "alone": None,
        'a,b,sur"plus': None,
        'a"b,c': None,
        '"a"b,c': None,
        'a,"open': None,
    }
    lines_df = literal_table(spark, [(line,) for line in cases], "line string")
    assert (
        dict(
            lines_df.select("line", parse_line("line", "x string, y string")).collect()
        )
        == cases
    )


def test_read_lines_preserves_order_across_input_splits(spark, tmp_path, configure):
    lines = [f"line {number}" for number in range(300)]
    (tmp_path / "lines.txt").write_text("\r\n".join(lines), encoding="utf-8")
    configure("spark.sql.files.maxPartitionBytes", "500")

    lines_df = read_lines(spark, f"{tmp_path}/lines.txt").orderBy("place")

    assert [row.line_text for row in lines_df.collect()] == lines


def test_list_data_files_excludes_markers_and_checksums(spark, tmp_path):
    write_parquet(spark.range(0, 10, numPartitions=3), f"{tmp_path}/rows")
    sizes = [(file.stat().st_size,) for file in list_parquet_files(tmp_path)]
    assert row_multiset(
        list_data_files(spark, str(tmp_path)).select("bytes")
    ) == row_multiset(sizes)


def test_write_parquet_rejects_overwriting_its_input(spark, tmp_path):
    folder = f"{tmp_path}/some rows"
    write_parquet(spark.range(3), folder)
    with pytest.raises(ValueError, match="would be emptied"):
        write_parquet(spark.read.parquet(folder), folder, "overwrite")
    assert spark.read.parquet(folder).count() == 3


def test_atomic_text_write_does_not_overwrite_existing_file(spark, tmp_path):
    write_text_atomically(spark, f"{tmp_path}/note", "first é")
    with pytest.raises(FileExistsError):
        write_text_atomically(spark, f"{tmp_path}/note", "second")
    assert read_text_file(spark, f"{tmp_path}/note") == "first é"


def test_materialize_writes_to_configured_shared_folder(spark):
    materialized_df = scratch.materialize(spark.range(3))
    shared_folder = spark.conf.get(scratch.SHARED_FOLDER_SETTING)
    assert materialized_df.count() == 3
    assert all(shared_folder in file for file in materialized_df.inputFiles())


def test_checkpointing_on_a_cluster_requires_shared_folder(spark, monkeypatch):
    monkeypatch.setattr(scratch, "SHARED_FOLDER_SETTING", "spark.starkiln.never.set")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="all executors share"):
        scratch.get_checkpoint_folder(spark)
