import gzip
import random
import tracemalloc
from datetime import UTC, datetime

import pyarrow as pa
import pytest
from pyspark.errors import PythonException

from starkiln.llm.warc import _ArchiveReader, read_warc, restore_pages, write_warc
from starkiln.sources.literal import literal_table
from tests.helpers import row_multiset
from tests.llm.corpus import prose, with_clashing_columns


def make_pages_df(spark, rows):
    return literal_table(
        spark, rows, "page_id long, url string, html string"
    ).repartition(3)


def make_gzip_member(block, level=6):
    header = f"WARC/1.0\r\nwarc-type: resource\r\nNote: a\r\n b\r\nContent-Length: {len(block)}"
    return gzip.compress(b"\r\n\r\n".join([header.encode(), block, b""]), level)


def test_edge_case_pages_round_trip(spark, tmp_path):
    rows = [
        (
            1,
            "http://example.com/a b\r\nWARC-Type: fake",
            "Ünï 😀\0\r\n\r\nWARC/1.1\r\n\r\n",
        ),
        (2, None, None),
        (3, "http://example.com/", ""),
        (None, "http://example.com/none", "no id"),
        (4, "http://example.com/long", prose(600_000, 1)),
    ]
    output_dir = str(tmp_path / "a 100% new folder")
    warc_date = datetime(2024, 5, 6, 12, tzinfo=UTC)
    assert (
        write_warc(
            with_clashing_columns(make_pages_df(spark, rows)), output_dir, warc_date
        )
        == 5
    )

    warc_rows = read_warc(spark, output_dir, 300_000).collect()
    records = {record.headers.get("warc-page-id"): record for record in warc_rows}
    assert {key: record.payload.decode() for key, record in records.items()} == {
        page_id and str(page_id): html or "" for page_id, _, html in rows
    }
    assert {(r.record_type, r.headers["warc-date"]) for r in records.values()} == {
        ("response", "2024-05-06T12:00:00Z")
    }
    assert (
        records["1"].headers["warc-target-uri"].endswith("a%20b%0D%0AWARC-Type:%20fake")
    )
    assert records["2"].headers["warc-target-uri"] == "about:blank"
    for file in (tmp_path / "a 100% new folder").glob("*.warc.gz"):
        assert gzip.decompress(file.read_bytes()).startswith(b"WARC/1.1\r\n")


def test_duplicates_become_revisit_records_referencing_lowest_page_id(
    spark, tmp_path, as_if_large
):
    large_html, small_html = "é" * 50, "x" * 99
    duplicates = [
        (page_id, None, large_html) for page_id in (None, 5, 5, *range(6, 60))
    ]
    write_warc(
        make_pages_df(
            spark, [*duplicates, (1, None, small_html), (2, None, small_html)]
        ),
        str(tmp_path),
    )

    records = read_warc(spark, str(tmp_path)).collect()
    responses = [
        record.headers for record in records if record.record_type == "response"
    ]
    revisits = [record for record in records if record.record_type == "revisit"]
    assert sorted(headers["warc-page-id"] for headers in responses) == [
        "1",
        "2",
        "5",
        "5",
    ]
    assert len(revisits) == 55
    assert {
        (record.headers["warc-refers-to"], record.payload) for record in revisits
    } == {
        (headers["warc-record-id"], b"")
        for headers in responses
        if headers["warc-page-id"] == "5"
    }


def test_restores_revisit_payloads_unless_response_is_missing(
    spark, tmp_path, as_if_large
):
    rows = [
        (page_id, "http://example.com/", prose(40, 1))
        for page_id in (None, 1, *range(1, 40))
    ]
    rows += [
        (50, "http://example.com/long", prose(200_000, 2)),
        (51, "http://example.com/", ""),
    ]
    write_warc(make_pages_df(spark, rows), str(tmp_path))
    (tmp_path / "other.warc.gz").write_bytes(make_gzip_member(b"no page"))
    records_df = with_clashing_columns(read_warc(spark, str(tmp_path)))

    assert row_multiset(restore_pages(records_df)) == row_multiset(rows)
    orphans_df = restore_pages(records_df.filter("record_type = 'revisit'"))
    assert row_multiset(orphans_df.select("html")) == row_multiset([(None,)] * 39)
    assert restore_pages(records_df.limit(0)).count() == 0


@pytest.mark.parametrize(
    "split_bytes", [len(make_gzip_member(b"first")), 1000, 1 << 20]
)
def test_reads_each_record_once_regardless_of_split_size(spark, tmp_path, split_bytes):
    # At compression level 0, gzip magic bytes and nested records appear verbatim in the file.
    blocks = [
        b"\x1f\x8b\x08" * 99,
        make_gzip_member(b"inner") * 9,
        b"",
        random.Random(1).randbytes(1500),
    ]
    members = [
        make_gzip_member(b"first"),
        *(make_gzip_member(block, level=0) for block in blocks),
    ]
    (tmp_path / "a.warc.gz").write_bytes(b"".join(members))
    (tmp_path / "empty.warc.gz").touch()

    records = sorted(read_warc(spark, str(tmp_path), split_bytes).collect())
    assert [record.payload for record in records] == [b"first", *blocks]
    assert [record.stored_bytes for record in records] == [
        len(member) for member in members
    ]
    assert records[0].headers["note"] == "a b"


def test_large_nested_archive_is_not_parsed_as_records(spark, tmp_path):
    nested_archive = b"".join(
        make_gzip_member(random.Random(seed).randbytes(500)) for seed in range(400)
    )
    (tmp_path / "a.warc.gz").write_bytes(
        make_gzip_member(nested_archive, level=0) + make_gzip_member(b"last")
    )
    payloads_df = read_warc(spark, str(tmp_path), 30_000).select("payload")
    assert row_multiset(payloads_df) == row_multiset([(nested_archive,), (b"last",)])


@pytest.mark.parametrize("split_bytes", [50, 1 << 20])
def test_corrupt_record_raises_in_strict_mode_and_is_flagged_otherwise(
    spark, tmp_path, split_bytes
):
    # The third record is deliberately truncated.
    archive = (
        make_gzip_member(b"one")
        + make_gzip_member(b"two")
        + make_gzip_member(b"three")[:40]
        + make_gzip_member(b"four")
    )
    (tmp_path / "a.warc.gz").write_bytes(archive)

    records = sorted(
        read_warc(spark, str(tmp_path), split_bytes, strict=False).collect()
    )
    assert [record.payload for record in records] == [b"one", b"two", None, b"four"]
    assert (records[2].record_type, records[2].stored_bytes) == ("damaged", 40)
    with pytest.raises(PythonException, match="damaged at byte"):
        read_warc(spark, str(tmp_path), split_bytes).collect()


@pytest.mark.parametrize("split_bytes", [20_000, 1 << 20])
def test_recovers_valid_records_between_corrupt_records(spark, tmp_path, split_bytes):
    # Deliberately truncate these records: some close together, and one at each end of the file.
    corrupt_indices = {0, 10, 12, 40, 300, 399}
    blocks = [random.Random(seed).randbytes(500) for seed in range(400)]
    members = [
        make_gzip_member(block)[: 40 if n in corrupt_indices else None]
        for n, block in enumerate(blocks)
    ]
    (tmp_path / "a.warc.gz").write_bytes(b"".join(members))

    records = sorted(
        read_warc(spark, str(tmp_path), split_bytes, strict=False).collect()
    )
    assert [record.stored_bytes for record in records] == [
        len(member) for member in members
    ]
    assert [record.payload for record in records] == [
        None if n in corrupt_indices else block for n, block in enumerate(blocks)
    ]


def read_record_blocks(archive):
    return [
        record.block
        for record in _ArchiveReader(pa.BufferReader(archive)).owned(0, len(archive))
    ]


def test_rejects_multi_record_gzip_member_with_bounded_memory():
    record = gzip.decompress(make_gzip_member(random.Random(0).randbytes(5000)))
    archive = gzip.compress(record * 20_000, 1) + make_gzip_member(b"intact")

    tracemalloc.start()
    blocks = read_record_blocks(archive)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert blocks == [b"", b"intact"]
    assert peak_bytes < 10 << 20


@pytest.mark.parametrize(
    "length", ["", "-1", "2", "4", "9" * 5000], ids=lambda text: text[:5]
)
def test_invalid_content_length_marks_record_as_corrupt(length):
    # Overwrite the record's Content-Length header with an incorrect value.
    content = gzip.decompress(make_gzip_member(b"one")).replace(
        b"Length: 3", b"Length: " + length.encode()
    )
    assert read_record_blocks(gzip.compress(content) + make_gzip_member(b"two")) == [
        b"",
        b"two",
    ]


def test_empty_input_writes_empty_archive_that_is_not_overwritten(spark, tmp_path):
    assert write_warc(make_pages_df(spark, []), str(tmp_path)) == 0
    assert read_warc(spark, str(tmp_path)).count() == 0
    with pytest.raises(FileExistsError):
        write_warc(make_pages_df(spark, []), str(tmp_path))
