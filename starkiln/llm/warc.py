"""Parallel reader and writer for web archives (WARC 1.1, one gzip member per record).

Tasks open the files through Arrow, so they can be stored on any shared file system that both Spark
and Arrow can access: a mounted directory, HDFS or an object store.
"""

import re
import zlib
from collections.abc import Callable, Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from typing import NamedTuple
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid4, uuid5

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from starkiln.operators.joins import lookup_join
from starkiln.sources.files import (
    find_any_entry,
    list_data_files,
    qualify_path,
    make_folder,
    write_text_atomically,
)
from starkiln.sources.scratch import materialize

# Constants defined by the WARC and gzip specifications.
_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_WINDOW = 31
_LARGEST_STORED_BLOCK = 65_535
_VERSION_PATTERN = re.compile(r"WARC/\d+\.\d+")
_LENGTH_PATTERN = re.compile("[0-9]{1,20}")
_BLANK_LINE = b"\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_READ_BYTES = 1 << 20
_INFLATE_BYTES = 1 << 13
_BATCH_BYTES = 4 << 20

_RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "stored_bytes": pa.int64(),
        "record_type": pa.string(),
        "headers": pa.map_(pa.string(), pa.string()),
        "http_headers": pa.string(),
        "payload": pa.binary(),
    }
)


def write_warc(
    pages_df: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 100,
) -> int:
    """Write each row's ``page_id``, ``url`` and ``html`` as WARC and return the record count.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id is
    stored as a response and the others as revisits of it. Every row produces a record: rows that
    tie for the smallest id are all responses, and a row with a null id is never a revisit target.
    Null html becomes an empty payload, a null URL becomes ``about:blank``, and other columns are
    ignored. Payloads are never truncated, and empty input produces a folder with no archives.

    The folder must be new or empty. Each task writes a temporary file and renames it when complete,
    so task retries are idempotent. ``_SUCCESS`` marks the finished archive.
    """
    spark = pages_df.sparkSession
    if find_any_entry(spark, folder):
        raise FileExistsError(f"{folder} is not empty")
    make_folder(spark, folder)
    payload = F.coalesce("html", F.lit("")).cast("binary")
    payloads_df = pages_df.select(
        F.col("page_id").cast("long"), "url", payload.alias("payload")
    )
    payloads_df = payloads_df.withColumn("digest", F.sha2("payload", 256))
    originals_df = (
        payloads_df.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.min("page_id").alias("original"), F.count("*").alias("pages"))
        .where(F.col("pages") > 1)
        .drop("pages")
    )
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    counts_df = lookup_join(
        payloads_df, materialize(originals_df), "digest"
    ).mapInArrow(
        partial(_write_file, qualify_path(spark, folder), date), "records long"
    )
    record_count = counts_df.agg(F.sum("records")).first()[0] or 0
    write_text_atomically(spark, f"{folder}/_SUCCESS", "")
    return record_count


def read_warc(
    spark: SparkSession, path: str, split_bytes: int = 16 << 20, strict: bool = True
) -> DataFrame:
    """Read the compressed archives under a path, returning one row per record.

    Files are divided into splits of ``split_bytes``. Each task scans its split for the gzip magic
    bytes, starts at the first candidate that decodes as a record, and reads the records that start
    inside the split.

    Rows have the ``file``, ``offset``, ``stored_bytes``, ``record_type``, ``headers`` keyed by
    lowercase name, any ``http_headers`` and the ``payload``. Corrupt bytes fail the job if
    ``strict``; otherwise they are returned as a ``damaged`` row that extends to the next decodable
    gzip member. No intact record is lost, but a corrupt record that embeds an archive without
    recompressing it may yield that archive's records. Empty files produce no rows.
    """
    files_df = list_data_files(spark, path).where(F.col("bytes") > 0)
    num_splits = (
        files_df.agg(F.sum(F.ceil(F.col("bytes") / split_bytes))).first()[0] or 1
    )
    split_starts = F.sequence(
        F.lit(0).cast("long"), F.col("bytes") - 1, F.lit(split_bytes)
    )
    splits_df = files_df.select(
        "path", F.explode(split_starts).alias("start")
    ).repartition(num_splits)
    return splits_df.mapInArrow(
        partial(_read_ranges, split_bytes, strict), from_arrow_schema(_RECORD_SCHEMA)
    )


def restore_pages(records_df: DataFrame) -> DataFrame:
    """Return ``page_id``, ``url`` and ``html`` for each response and revisit from ``read_warc``.

    A revisit gets the html of the response it refers to, or null if that response is missing from
    the input. Payloads of any size are decoded as UTF-8, with a replacement character for invalid
    bytes. Archives from other writers have null ids. Duplicate records produce duplicate rows,
    other record types and columns are ignored, and empty input returns no rows. Frequently
    revisited responses are salted to avoid join skew.
    """
    headers = F.col("headers")
    is_response = F.col("record_type") == "response"
    response_id = F.when(is_response, headers["warc-record-id"]).otherwise(
        headers["warc-refers-to"]
    )
    pages_df = materialize(
        records_df.where(F.col("record_type").isin("response", "revisit")).select(
            headers["warc-page-id"].try_cast("long").alias("page_id"),
            headers["warc-target-uri"].alias("url"),
            F.make_valid_utf8(F.col("payload").cast("string")).alias("html"),
            "record_type",
            response_id.alias("response"),
        )
    )
    responses_df = pages_df.where(is_response)
    revisits_df = pages_df.where(~is_response).drop("html")
    target_ids_df = materialize(revisits_df.select("response").distinct())
    targets_df = lookup_join(
        responses_df.select("response", "html"), target_ids_df, "response", "inner"
    )
    resolved_df = lookup_join(
        revisits_df, materialize(targets_df.dropDuplicates(["response"])), "response"
    )
    return responses_df.unionByName(resolved_df).select("page_id", "url", "html")


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    if path.startswith("file:"):
        return fs.LocalFileSystem(), re.sub("^file:/+", "/", path)
    return fs.FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", path), safe="/:@"))


def _write_file(
    folder: str, date: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    pages = (page.as_py() for batch in batches for page in batch.to_struct_array())
    if (first_page := next(pages, None)) is None:
        return
    filesystem, folder = _resolve_filesystem(folder)
    temp_path = f"{folder}/_draft-{uuid4().hex}"
    record_count = 0
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=_READ_BYTES
    ) as file:
        for page in chain([first_page], pages):
            file.write(zlib.compress(_encode_record(date, **page), wbits=_GZIP_WINDOW))
            record_count += 1
    filesystem.move(
        temp_path, f"{folder}/part-{TaskContext.get().partitionId():05d}.warc.gz"
    )
    yield pa.RecordBatch.from_pydict({"records": [record_count]})


def _encode_record(
    date: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    digest: str,
    original: int | None,
) -> bytes:
    is_revisit = original not in (None, page_id)
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    block += b"Content-Length: %d\r\n\r\n" % len(payload) + (
        b"" if is_revisit else payload
    )
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page_id, digest),
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(
            r"[\x00-\x20\x7f]", lambda m: quote(m[0]), url or "about:blank"
        ),
        "WARC-Page-ID": page_id,
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": _record_id(original, digest) if is_revisit else None,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    return (
        "\r\n".join(["WARC/1.1", *lines]).encode() + _BLANK_LINE + block + _BLANK_LINE
    )


def _record_id(page_id: int | None, digest: str) -> str:
    return f"<{uuid5(NAMESPACE_URL, f'{page_id}/{digest}').urn}>"


def _read_ranges(
    split_bytes: int, strict: bool, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for split in chain.from_iterable(batch.to_pylist() for batch in batches):
        filesystem, path = _resolve_filesystem(split["path"])
        rows, buffered_bytes = [], 0
        with filesystem.open_input_file(path) as file:
            for record in _ArchiveReader(file).owned(
                split["start"], split["start"] + split_bytes
            ):
                if strict and record.headers is None:
                    raise OSError(f"{split['path']} is damaged at byte {record.start}")
                rows.append(record.as_row(split["path"]))
                buffered_bytes += len(record.block) + record.end - record.start
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                    rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


def _parse_headers(raw_headers: bytes) -> dict[str, str] | None:
    """Parse headers by lowercase name. Return None without a valid version, type and length."""
    version, *lines = re.sub(
        r"\r\n[ \t]+", " ", raw_headers.decode(errors="replace")
    ).split("\r\n")
    fields = (line.partition(":") for line in lines)
    headers = {name.lower(): value.strip(" \t") for name, _, value in fields}
    is_valid = _VERSION_PATTERN.fullmatch(version) and _LENGTH_PATTERN.fullmatch(
        headers.get("content-length", "")
    )
    return headers if is_valid and "warc-type" in headers else None


class _Record(NamedTuple):
    """A gzip member and its content, or a corrupt byte range if ``headers`` is None."""

    start: int
    end: int
    headers: dict[str, str] | None = None
    block: bytes = b""

    def as_row(self, path: str) -> dict:
        """Convert the record to a row in the ``read_warc`` output schema."""
        row = {
            "file": path,
            "offset": self.start,
            "stored_bytes": self.end - self.start,
        }
        if self.headers is None:
            return row | {"record_type": "damaged"}
        row |= {
            "record_type": self.headers["warc-type"],
            "headers": list(self.headers.items()),
        }
        if not self.headers.get("content-type", "").startswith("application/http"):
            return row | {"payload": self.block}
        http_headers, _, payload = self.block.partition(_BLANK_LINE)
        return row | {
            "http_headers": http_headers.decode("latin-1"),
            "payload": payload,
        }


class _ArchiveReader:
    """A buffered reader for an open WARC file."""

    def __init__(self, file: pa.NativeFile):
        self.file, self.size = file, file.size()
        self.buffer, self.buffer_start = b"", 0

    def owned(self, start: int, end: int) -> Iterator[_Record]:
        """Yield the records from the first boundary in a split up to the first one beyond it."""
        offset = self._find(self._is_boundary, start, end) if start else 0
        if offset >= end:
            return
        while offset < self.size and not (offset >= end and self._is_boundary(offset)):
            if not (record := self._decode(offset)):
                record = _Record(offset, self._find(self._decode, offset, self.size))
            yield record
            offset = record.end

    def _find(self, predicate: Callable[[int], object], offset: int, end: int) -> int:
        """Return the first gzip magic offset satisfying ``predicate``, or an offset >= ``end``."""
        while offset < min(end, self.size):
            magic_pos = self._read(offset).find(_GZIP_MAGIC)
            if magic_pos < 0:
                offset += _INFLATE_BYTES - len(_GZIP_MAGIC) + 1
            elif offset + magic_pos >= end or predicate(offset + magic_pos):
                return offset + magic_pos
            else:
                offset += magic_pos + 1
        return end

    def _is_boundary(self, start: int) -> bool:
        """Check that enough consecutive records decode from ``start`` to rule out a false positive.

        A payload that is itself an archive can appear verbatim in the gzip stream, but only for
        the length of one stored block.
        """
        offset = start
        while offset < self.size and offset - start <= _LARGEST_STORED_BLOCK:
            if not (record := self._decode(offset)):
                return False
            offset = record.end
        return True

    def _decode(self, start: int) -> _Record | None:
        """Decode the gzip member at ``start``, or return None if it is not exactly one record.

        Decompression stops at invalid headers or once the declared length is exceeded, so an
        archive compressed as a single member is rejected without being loaded into memory.
        """
        decompressor = zlib.decompressobj(_GZIP_WINDOW)
        content = bytearray()
        offset = start
        headers, content_length = None, 0
        while not decompressor.eof:
            chunk = self._read(offset)
            try:
                content += decompressor.decompress(chunk)
            except zlib.error:
                return None
            if not chunk or not (headers or b"WARC/".startswith(content[:5])):
                return None
            offset += len(chunk) - len(decompressor.unused_data)

            if not headers and _BLANK_LINE in content:
                raw_headers, _, content = content.partition(_BLANK_LINE)
                if not (headers := _parse_headers(raw_headers)):
                    return None
                content_length = int(headers["content-length"])
            if headers and not _BLANK_LINE.startswith(content[content_length:]):
                return None

        is_complete = headers and content[content_length:] == _BLANK_LINE
        return (
            _Record(start, offset, headers, bytes(content[:content_length]))
            if is_complete
            else None
        )

    def _read(self, offset: int) -> bytes:
        buffer_pos = offset - self.buffer_start
        if buffer_pos < 0 or buffer_pos + min(_INFLATE_BYTES, self.size - offset) > len(
            self.buffer
        ):
            self.buffer, self.buffer_start = (
                self.file.read_at(_READ_BYTES, offset),
                offset,
            )
            buffer_pos = 0
        return self.buffer[buffer_pos : buffer_pos + _INFLATE_BYTES]
