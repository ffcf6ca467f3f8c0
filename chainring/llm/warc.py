"""Read and write web pages as ``.warc.zst`` archives.

File I/O uses Spark's built-in reader and writer, so any storage accessible to the cluster is
supported, and task retries leave no partial or duplicate archives.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    length,
    lit,
    sha2,
    struct,
    unhex,
    when,
)

from chainring.llm.batches import CHUNK_BYTES, arrow_schema, text_slices
from chainring.llm.warc_format import (
    EMPTY_SKIPPABLE_FRAME,
    FRAME_MAGIC,
    MAX_RECORD_BYTES,
    Record,
    serialize_archive,
    parse_stream,
    serialize_record,
    sha1_base32,
)
from chainring.operators.joins import lookup_join
from chainring.sources.folders import change_suffix
from chainring.sources.scratch import materialize

FILE_BYTES = 32 << 20
_SUFFIX = ".warc.zst"
# Make the text reader return a file's raw bytes, split at frame boundaries. The pass-through codec
# stops Hadoop from decompressing the file and ensures that a single task reads it in order.
_FRAME_READ_OPTIONS = {
    "pathGlobFilter": f"*{_SUFFIX}",
    "lineSep": FRAME_MAGIC.decode("iso-8859-1"),
    "encoding": "iso-8859-1",
    "io.compression.codecs": "org.apache.hadoop.io.compress.PassthroughCodec",
    "io.compress.passthrough.extension": ".zst",
    # The equivalent config key for the shaded Hadoop client bundled with Spark.
    "org.apache.hadoop.shaded.io.compress.passthrough.extension": ".zst",
}
_RECORD_SCHEMA = """
    archive string, offset long, error string, record_type string, url string,
    fields map<string, string>, http_head binary, payload binary,
    payload_bytes long, payload_digest string
"""
# The standard WARC profile URI for revisit records with an identical payload.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_HTTP_LENGTH = re.compile(
    rb"^content-length: *(\d{1,18})\s*$", re.IGNORECASE | re.MULTILINE
)
_SHA1_IN_BASE32 = re.compile("SHA1:([A-Z2-7]{32})")


def _batch_by_size(
    items: Iterable, size_fn: Callable, target_size: int
) -> Iterator[list]:
    """Group consecutive items into batches, yielding each once it reaches ``target_size``."""
    batch, size = [], 0
    for item in items:
        batch.append(item)
        size += size_fn(item)
        if size >= target_size:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch


def _with_original_page(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add the ``original`` page for each duplicate payload. Groups digests rather than payloads."""
    join_key = struct("page_id", unhex(sha2("payload", 256)).alias("digest"))
    pages = pages.withColumn("identity", join_key)
    eligible_pages = pages.filter(length("payload") >= min_revisit_bytes)
    digests = materialize(eligible_pages.select("identity.*", "url"))
    page_ref = when(col("page_id").isNotNull(), struct("page_id", "url"))
    originals = (
        digests.groupBy("digest")
        .agg(F.min(page_ref).alias("original"), count("*").alias("copies"))
        .filter((col("copies") > 1) & col("original").isNotNull())
    )
    revisits = (
        lookup_join(digests.drop("url"), originals, "digest", spread_by="page_id")
        .filter(~col("page_id").eqNullSafe(col("original.page_id")))
        .select(struct("page_id", "digest").alias("identity"), "original")
    )
    return pages.join(materialize(revisits.distinct()), "identity", "left").drop(
        "identity"
    )


def _record_id(page: dict, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr((page['page_id'], page['url'], digest))).urn}>"


def _build_page_record(page: dict, date: str) -> bytes:
    payload = page["payload"]
    original = page["original"]
    digest = sha1_base32(payload)
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page, digest),
        "WARC-Date": date,
        "WARC-Target-URI": page["url"] or "about:blank",
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    if not original:
        return serialize_record(fields, _HTTP_HEAD % len(payload) + payload)
    revisit_fields = {
        "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
        "WARC-Refers-To": _record_id(original, digest),
        "WARC-Refers-To-Target-URI": original["url"] or "about:blank",
        "WARC-Refers-To-Date": date,
        "Refers-To-Page-ID": original["page_id"],
    }
    return serialize_record(fields | revisit_fields, _HTTP_HEAD % len(payload))


def _build_archives(
    batches: Iterator[pa.RecordBatch], date: str, file_bytes: int, level: int
) -> Iterator[pa.RecordBatch]:
    records = (
        _build_page_record(page, date)
        for batch in batches
        for chunk in text_slices(batch["payload"])
        for page in batch[chunk].to_pylist()
    )
    for file_records in _batch_by_size(records, len, file_bytes):
        yield pa.record_batch({"content": [serialize_archive(file_records, level)]})


def write_archives(
    pages: DataFrame,
    output_dir: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 0,
    file_bytes: int = FILE_BYTES,
    level: int = 3,
) -> None:
    """Write one record per row of ``pages`` (``page_id``, ``url``, ``html``) to a new directory.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id is
    written as a response, and the rest as revisit records that refer to it and omit the payload.
    Ids are stored in the ``Page-ID`` and ``Refers-To-Page-ID`` fields. Each file holds about
    ``file_bytes`` of records and has its own compression dictionary. ``captured_at`` defaults to
    the current time.

    Null html is written as an empty payload, and a null url as ``about:blank``. Rows tied for the
    smallest id are all responses. A page with a null id is never the target of a revisit. Other
    columns are ignored. Empty input produces an archive with no records.
    """
    date = f"{(captured_at or datetime.now()).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    payload = coalesce("html", lit("")).cast("binary").alias("payload")
    payloads = pages.select(col("page_id").cast("long"), "url", payload)
    archives = _with_original_page(payloads, min_revisit_bytes).mapInArrow(
        partial(_build_archives, date=date, file_bytes=file_bytes, level=level),
        "content binary",
    )
    # The text writer passes bytes through unchanged, but requires a separator after each row.
    (
        archives.select(col("content").cast("string"))
        .write.option("maxRecordsPerFile", 1)
        .text(output_dir, compression="none", lineSep=EMPTY_SKIPPABLE_FRAME.decode())
    )
    change_suffix(pages.sparkSession, output_dir, ".txt", _SUFFIX)


def _record_to_row(archive_path: str, record: Record) -> dict:
    row = {"archive": archive_path, "offset": record.offset, "error": record.error}
    if record.error:
        return row
    row |= {
        "record_type": record.fields["warc-type"],
        "url": record.fields.get("warc-target-uri"),
        "fields": record.fields,
        "http_head": record.http_head,
    }
    if row["record_type"] == "revisit":
        length_match = _HTTP_LENGTH.search(record.http_head or b"")
        digest_match = _SHA1_IN_BASE32.fullmatch(
            record.fields.get("warc-payload-digest", "").upper()
        )
        return row | {
            "payload_bytes": int(length_match[1]) if length_match else None,
            "payload_digest": digest_match[1] if digest_match else None,
        }
    return row | {
        "payload": record.payload,
        "payload_bytes": len(record.payload),
        "payload_digest": sha1_base32(record.payload),
    }


def _records(
    batches: Iterator[pa.RecordBatch], schema: pa.Schema, max_record_bytes: int
) -> Iterator[pa.RecordBatch]:
    segments = (
        segment
        for batch in batches
        for chunk in text_slices(batch["value"])
        for segment in batch[chunk].to_pylist()
    )
    rows = (
        _record_to_row(path, record)
        for (path, file_size), file_segments in groupby(
            segments, itemgetter("file_path", "file_size")
        )
        for record in parse_stream(
            (segment["value"] + FRAME_MAGIC for segment in file_segments),
            file_size,
            max_record_bytes,
        )
    )
    for row_batch in _batch_by_size(
        rows, lambda row: 1024 + len(row.get("payload", b"")), 4 * CHUNK_BYTES
    ):
        yield pa.RecordBatch.from_pylist(row_batch, schema)


def read_archives(
    spark: SparkSession, input_dir: str, max_record_bytes: int = MAX_RECORD_BYTES
) -> DataFrame:
    """Read the ``.warc.zst`` files in ``input_dir``, returning one row per record.

    ``archive`` and ``offset`` locate the record's frame. ``fields`` holds the WARC headers with
    lowercase names. ``payload_bytes`` and ``payload_digest`` (base32 SHA-1) are computed from the
    full payload. For revisit records, whose ``payload`` is null, they are read from the headers.

    Frame checksums, the WARC version, mandatory fields, lengths and digests are validated. A record
    that is invalid or exceeds ``max_record_bytes`` produces a row with only its location and an
    ``error`` instead of failing the job. Each file is streamed by one task, so it can be any size.
    """
    segments = spark.read.options(**_FRAME_READ_OPTIONS).text(input_dir)
    columns = [
        "_metadata.file_path",
        "_metadata.file_size",
        col("value").cast("binary"),
    ]
    parse_records = partial(
        _records, schema=arrow_schema(_RECORD_SCHEMA), max_record_bytes=max_record_bytes
    )
    return segments.select(*columns).mapInArrow(parse_records, _RECORD_SCHEMA)
