"""Read and write web archives (WARC 1.1), deduplicating payloads with revisit records.

A *capture* is a row of page_id, url, date, http_head and payload. To find duplicates, only headers
are shuffled, keyed by payload digest. The gzipped files go through Spark's text data source, so
any Spark-supported file system works, failed tasks leave no partial archives, and files of any
size are streamed on read. Each record is a separate gzip member, so archive tools can index it
and read it by offset.
"""

import gzip
from collections.abc import Iterable, Iterator, Sequence
from datetime import datetime
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    explode,
    format_string,
    isnotnull,
    isnull,
    least,
    length,
    lit,
    md5,
    raise_error,
    regexp_replace,
    sequence,
    sha2,
    struct,
    to_json,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from dwellmap import filesystem
from dwellmap.functions.times import as_utc
from dwellmap.llm.batches import (
    ROW_BYTES,
    SLICE_BYTES,
    apply_arrow_udf,
    prepare_workers,
    whole_text,
)
from dwellmap.llm.joins import broadcast_if_small
from dwellmap.operators.keyed import join_key_aggregates
from dwellmap.runtime import materialize

# Replacing a payload below this size with a revisit record would not save space.
MIN_REVISIT_BYTES = 100

CAPTURE_COLUMNS = ["page_id", "url", "date", "http_head", "payload"]
RECORD_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "record_type": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "date": pa.string(),
        "digest": pa.string(),
        "original_id": pa.string(),
        "http_head": pa.binary(),
        "payload": pa.binary(),
    }
)

_LINE_END = "\r\n"
_BLANK_LINE = b"\r\n\r\n"
_SUFFIX = ".warc.gz"
_MEMBER_END = b"\0"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_COPIES_PER_BATCH = 65_536


def page_captures(pages: DataFrame, captured_at: datetime) -> DataFrame:
    """Convert pages to UTF-8 captures. Null html becomes empty; a null url becomes about:blank."""
    payload = whole_text("html").cast("binary")
    http_head = format_string(
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n",
        length(payload),
    )
    return pages.select(
        col("page_id").cast("long"),
        coalesce("url", lit("about:blank")).alias("url"),
        lit(f"{as_utc(captured_at):%Y-%m-%dT%H:%M:%SZ}").alias("date"),
        http_head.cast("binary").alias("http_head"),
        payload.alias("payload"),
    )


def write_archives(
    captures: DataFrame, path: str, min_bytes: int = MIN_REVISIT_BYTES
) -> None:
    """Write one record per capture, with newly generated headers, to archives in a new directory.

    Among captures with identical payloads of at least ``min_bytes``, exactly one is written as a
    response: the one with the smallest page_id (nulls last). The rest, including exact duplicates
    of that row, become revisit records. Line breaks in URLs are percent-encoded.
    """
    keyed = captures.select(
        *CAPTURE_COLUMNS, concat(lit("sha256:"), sha2("payload", 256)).alias("digest")
    )
    capture_key = to_json(struct("page_id", "url", "date", "http_head", "digest"))
    keyed = keyed.withColumn("capture", md5(capture_key))
    duplicates = materialize(_find_duplicate_captures(keyed, min_bytes), "repeats")

    unique = keyed.join(
        broadcast_if_small(duplicates.select("capture")), "capture", "left_anti"
    )
    responses = duplicates.where("original IS NULL")
    revisits = duplicates.where("original IS NOT NULL")
    payloads = keyed.join(
        broadcast_if_small(responses.select("capture")), "capture", "left_semi"
    )
    payloads = payloads.select("capture", "payload").dropDuplicates(["capture"])
    records = (
        unique.withColumn("copy", lit(0))
        .unionByName(
            join_key_aggregates(responses, payloads, "capture"),
            allowMissingColumns=True,
        )
        .unionByName(revisits.withColumn("payload", lit(b"")))
    )
    members = apply_arrow_udf(_gzip_members, pa.binary(), _serialize_record())
    records.select(members.cast("string")).write.text(
        path, "none", _MEMBER_END.decode()
    )
    _rename_archives(captures.sparkSession, path)


def _find_duplicate_captures(captures: DataFrame, min_bytes: int) -> DataFrame:
    """Return a header row per capture in a duplicate group, with ``original`` set for revisits."""
    is_large = (length("payload") >= min_bytes).alias("large")
    headers = captures.groupBy(
        "capture", "digest", "page_id", "url", "date", "http_head", is_large
    )
    headers = materialize(headers.agg(count("*").alias("copies")), "headers")
    page_id_is_null = isnull("page_id").alias("unnumbered")
    first_capture = F.min(struct(page_id_is_null, "page_id", "capture", "url", "date"))
    originals = headers.where("large").groupBy("digest")
    originals = originals.agg(
        first_capture.alias("original"), F.sum("copies").alias("total")
    )
    joined = join_key_aggregates(
        headers, originals.where("total > 1"), "digest", "left"
    )
    last_copy = col("copies") - 1
    batch_end = least(col("batch") + _COPIES_PER_BATCH - 1, last_copy)
    is_revisit = (col("capture") != col("original.capture")) | (col("copy") > 0)
    return (
        joined.where("total > 1 OR copies > 1")
        .withColumn(
            "batch", explode(sequence(lit(0), last_copy, lit(_COPIES_PER_BATCH)))
        )
        .withColumn("copy", explode(sequence("batch", batch_end)))
        .withColumn("original", when(is_revisit, col("original")))
        .drop("large", "copies", "total", "batch")
    )


def _record_id(capture_id: Column, copy_index: Column) -> Column:
    """Build a deterministic, name-based UUID so that task retries write the same ID."""
    digest = md5(concat(capture_id, copy_index.cast("string")))
    uuid_pattern = "^(.{8})(.{4}).(.{3}).(.{3})(.{12})$"
    return regexp_replace(digest, uuid_pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")


def _serialize_record() -> Column:
    """Serialize a record to bytes, excluding its trailing blank lines."""

    def escape_newlines(url_col: str) -> Column:
        return regexp_replace(regexp_replace(url_col, "\r", "%0D"), "\n", "%0A")

    is_revisit = isnotnull("original")
    fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id(col("capture"), col("copy")),
        "WARC-Date": col("date"),
        "WARC-Target-URI": escape_newlines("url"),
        "WARC-Payload-Digest": col("digest"),
        "WARC-Profile": when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": _record_id(col("original.capture"), lit(0)),
        "WARC-Refers-To-Target-URI": escape_newlines("original.url"),
        "WARC-Refers-To-Date": col("original.date"),
        "Page-ID": col("page_id"),
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": length("http_head") + length("payload"),
    }
    lines = [
        concat(lit(f"{name}: "), value.cast("string")) for name, value in fields.items()
    ]
    header = concat_ws(_LINE_END, lit("WARC/1.1"), *lines).cast("binary")
    return concat(header, lit(_BLANK_LINE), "http_head", "payload")


def _gzip_members(records: pa.Array) -> pa.Array:
    """Compress each record into a gzip member, omitting the final zero byte.

    Spark writes that byte as the line separator. It is the most significant byte of the record
    size, so it is zero for records under 16 MB. If it is nonzero, an empty member is appended.
    """

    def compress_record(record: bytes) -> bytes:
        compressed = gzip.compress(record + _BLANK_LINE, compresslevel=1, mtime=0)
        if not compressed.endswith(_MEMBER_END):
            compressed += gzip.compress(b"", mtime=0)
        return compressed.removesuffix(_MEMBER_END)

    return pa.array(map(compress_record, records.to_pylist()), pa.binary())


def _rename_archives(spark: SparkSession, path: str) -> None:
    """Rename Spark's ``.txt`` output files to ``.warc.gz`` so that archive tools recognise them."""
    file_system, output_dir = filesystem.get_filesystem_and_path(spark, path)
    for status in file_system.listStatus(output_dir):
        if (name := status.getPath().toString()).endswith(".txt"):
            _, target = filesystem.get_filesystem_and_path(
                spark, name.removesuffix(".txt") + _SUFFIX
            )
            if not file_system.rename(status.getPath(), target):
                raise OSError(f"Could not rename {name}")


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read responses and revisits from a directory's ``.warc.gz`` files as ``RECORD_SCHEMA`` rows.

    Revisits have a null payload. Other record types are skipped. Corrupt or truncated files raise
    an error.
    """
    prepare_workers(spark)
    chunks = spark.read.text(
        path, lineSep=_BLANK_LINE.decode(), pathGlobFilter=f"*{_SUFFIX}"
    )
    chunks = chunks.select(col("_metadata.file_path"), col("value").cast("binary"))
    return chunks.mapInArrow(_parse_files, from_arrow_schema(RECORD_SCHEMA))


def _parse_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    chunks = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    rows, batch_bytes = [], 0
    for file_path, file_chunks in groupby(chunks, itemgetter(0)):
        try:
            for fields, block in split_records(
                chunk + _BLANK_LINE for _, chunk in file_chunks
            ):
                if fields.get("warc-type") in ("response", "revisit"):
                    rows.append(_row(fields, block))
                    batch_bytes += len(block) + ROW_BYTES
                if batch_bytes > SLICE_BYTES:
                    yield pa.record_batch(list(zip(*rows)), RECORD_SCHEMA)
                    rows, batch_bytes = [], 0
        except ValueError as error:
            raise ValueError(f"{file_path} is damaged: {error}") from error
    if rows:
        yield pa.record_batch(list(zip(*rows)), RECORD_SCHEMA)


def split_records(stream: Iterable[bytes]) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's header fields (lowercased names) and content block from a byte stream."""
    buffer = bytearray()
    fields = None
    content_length = 0
    for chunk in stream:
        buffer += chunk
        while True:
            if fields is None and (end := buffer.find(_BLANK_LINE)) >= 0:
                if header := buffer[:end].strip():
                    fields = _parse_header_fields(header)
                    content_length = int(fields.get("content-length", ""))
            elif fields is not None and len(buffer) >= content_length + len(
                _BLANK_LINE
            ):
                if content_length < 0 or not buffer.startswith(
                    _BLANK_LINE, content_length
                ):
                    raise ValueError("a record does not have its stated length")
                yield fields, bytes(buffer[:content_length])
                fields, end = None, content_length
            else:
                break
            del buffer[: end + len(_BLANK_LINE)]
    if fields is not None or buffer.strip():
        raise ValueError("the last record is cut short")


def _parse_header_fields(header: bytearray) -> dict[str, str]:
    unfolded = (
        header.decode(errors="replace").replace("\r\n ", " ").replace("\r\n\t", " ")
    )
    version, *lines = unfolded.split(_LINE_END)
    if not version.startswith("WARC/"):
        raise ValueError("a record does not begin with its version")
    return {
        name.lower(): value.strip()
        for name, _, value in (s.partition(":") for s in lines)
    }


def _row(fields: dict[str, str], block: bytes) -> tuple:
    is_http = block.startswith(b"HTTP/") and _BLANK_LINE in block
    head_size = block.index(_BLANK_LINE) + len(_BLANK_LINE) if is_http else 0
    return (
        fields.get("warc-record-id"),
        fields["warc-type"],
        int(fields["page-id"]) if "page-id" in fields else None,
        fields.get("warc-target-uri"),
        fields.get("warc-date"),
        fields.get("warc-payload-digest"),
        fields.get("warc-refers-to"),
        block[:head_size],
        block[head_size:] if fields["warc-type"] == "response" else None,
    )


def resolve_revisits(
    records: DataFrame, inherited_cols: Sequence[str] = ("payload",)
) -> DataFrame:
    """Copy ``inherited_cols`` and the page ID (as ``refers_to``) to each revisit from its original.

    The original is the response with the same payload digest, with ties broken by smallest page
    ID. These columns are null for revisits whose original is not in ``records``.
    """
    responses = records.where("record_type = 'response'")
    revisits = materialize(
        records.where("record_type = 'revisit'").drop(*inherited_cols), "revisits"
    )
    matched = responses.join(
        broadcast_if_small(revisits.select("digest")), "digest", "left_semi"
    )
    first = F.min(
        struct(isnull("page_id"), col("page_id").alias("refers_to"), *inherited_cols)
    )
    originals = matched.groupBy("digest").agg(first.alias("first"))
    originals = originals.select(
        "digest", *(f"first.{name}" for name in ("refers_to", *inherited_cols))
    )
    resolved = join_key_aggregates(revisits, originals, "digest", "left")
    return responses.unionByName(resolved, allowMissingColumns=True)


def deduplicate_archives(spark: SparkSession, source: str, target: str) -> None:
    """Rewrite archives, deduplicating payloads across all files.

    A revisit with a missing original raises an error, since its payload cannot be preserved.
    """
    records = resolve_revisits(read_archives(spark, source))
    missing_error = raise_error(
        concat(lit("No original for the revisit "), "record_id")
    )
    write_archives(
        records.withColumn("payload", coalesce("payload", missing_error)), target
    )
