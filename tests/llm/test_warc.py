import random
import tracemalloc
from datetime import UTC, datetime
from itertools import repeat

import pytest
import zstandard

from chainring.llm.warc import read_archives, write_archives
from chainring.llm.warc_format import (
    FRAME_MAGIC,
    serialize_archive,
    parse_archive,
    parse_stream,
    serialize_record,
)
from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_DOCS, generate_prose, with_clashing_columns
from tests.support import assert_same_rows, create_df

FIELDS = {
    "WARC-Type": "resource",
    "WARC-Record-ID": "<urn:test>",
    "WARC-Date": "2025-01-01",
}
RECORDS = [
    serialize_record(FIELDS, generate_prose(seed, 60).encode()) for seed in range(40)
]
LISTING_COLUMNS = (
    "bigint(fields['page-id'])",
    "payload_bytes",
    "payload_digest",
    "record_type",
    "bigint(fields['refers-to-page-id'])",
)


def _make_pages_df(spark, rows, url="http://example.com/"):
    rows = [(page_id, url, html) for page_id, html in rows]
    return with_clashing_columns(
        create_df(spark, "page_id long, url string, html string", rows)
    )


def _collect_parse_errors(data: bytes, **limits) -> list:
    return [record.error for record in parse_archive(data, **limits)]


def test_edge_case_pages_round_trip(spark, many_tasks, tmp_path):
    rows = [
        *EDGE_CASE_DOCS,
        (7, "same"),
        (3, "same"),
        (None, "same"),
        (5, "\r\n\r\nWARC/1.1\r\n\r\n"),
    ]
    archive_dir = tmp_path / "archive"
    write_archives(
        _make_pages_df(spark, rows, url=None), str(archive_dir), file_bytes=2000
    )
    records_df = read_archives(spark, str(archive_dir))
    assert_same_rows(
        records_df.selectExpr(*LISTING_COLUMNS), brute_force.archive_listing(rows)
    )
    payloads = {
        bytes(row.payload)
        for row in records_df.filter("record_type = 'response'").collect()
    }
    assert payloads == {(html or "").encode() for _, html in rows}
    assert len(list(archive_dir.glob("*.warc.zst"))) > 1


def test_skips_revisit_records_for_small_payloads_and_prevents_header_injection(
    spark, tmp_path
):
    pages_df = _make_pages_df(
        spark, [(1, "ab"), (2, "ab"), (3, "abc"), (4, "abc")], url="u\r\nWARC-Type: x"
    )
    archive_dir = str(tmp_path / "archive")
    write_archives(
        pages_df, archive_dir, datetime(2025, 3, 4, tzinfo=UTC), min_revisit_bytes=3
    )
    rows = sorted(
        read_archives(spark, archive_dir).collect(),
        key=lambda row: row.fields["page-id"],
    )
    assert [row.record_type for row in rows] == ["response"] * 3 + ["revisit"]
    assert rows[3].fields["warc-refers-to"] == rows[2].fields["warc-record-id"]
    assert rows[0].url == "u%0D%0AWARC-Type: x"
    assert rows[0].fields["warc-date"] == "2025-03-04T00:00:00Z"


def test_empty_input_yields_no_records_and_corrupt_file_yields_error_row(
    spark, tmp_path
):
    write_archives(_make_pages_df(spark, []), str(tmp_path / "a"))
    assert read_archives(spark, str(tmp_path / "a")).count() == 0
    (tmp_path / "a" / "broken.warc.zst").write_bytes(b"not an archive")
    (row,) = read_archives(spark, str(tmp_path / "a")).collect()
    assert row.error and row.offset == 0 and row.payload is None


def test_first_frame_contains_standard_zstd_dictionary():
    data = serialize_archive(RECORDS, level=3)
    assert data[:4] == (0x184D2A5D).to_bytes(4, "little")
    dictionary_end = 8 + int.from_bytes(data[4:8], "little")
    dictionary = zstandard.decompress(data[8:dictionary_end])
    frames = data[dictionary_end:]
    decoder = zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dictionary))
    assert decoder.decompressobj(read_across_frames=True).decompress(
        frames
    ) == b"".join(RECORDS)
    uncompressed_dictionary_frame = (
        data[:4] + len(dictionary).to_bytes(4, "little") + dictionary
    )
    assert _collect_parse_errors(uncompressed_dictionary_frame + frames) == [None] * 40
    assert all(_collect_parse_errors(frames))


def test_corruption_is_isolated_to_affected_records():
    # These synthetic archives are deliberately corrupted.
    data = bytearray(serialize_archive(RECORDS, level=3))
    data[list(parse_archive(bytes(data)))[5].offset + 16] ^= 0xFF
    errors = _collect_parse_errors(bytes(data[:-3]))
    assert [index for index, error in enumerate(errors) if error] == [5, 39]
    assert "dictionary" in _collect_parse_errors(bytes(data[:50]))[0]
    assert (
        "more than"
        in _collect_parse_errors(
            zstandard.compress(bytes(10**6)), max_record_bytes=1000
        )[0]
    )


@pytest.mark.parametrize("chunk_bytes", [1, 3, 1000])
def test_stream_parsing_is_independent_of_chunk_size(chunk_bytes):
    # This synthetic archive is deliberately corrupted.
    data = serialize_archive(RECORDS, level=3)
    offset = list(parse_archive(data))[5].offset
    data = data[:offset] + bytes(4095) + data[offset:-3]
    chunks = [
        data[start : start + chunk_bytes] for start in range(0, len(data), chunk_bytes)
    ]
    records = list(parse_stream(chunks, len(data)))
    assert records == list(parse_archive(data))
    assert [index for index, record in enumerate(records) if record.error] == [5, 40]


def test_stream_parsing_uses_bounded_memory():
    frame = zstandard.compress(
        serialize_record(FIELDS, random.Random(1).randbytes(100_000))
    )
    tracemalloc.start()
    valid_count = sum(
        not record.error for record in parse_stream(repeat(frame), 500 * len(frame))
    )
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert valid_count == 500 and peak_bytes < 20 * len(frame)


def test_reads_files_larger_than_a_split_with_frame_magic_in_payloads(
    spark, configure, tmp_path
):
    configure({"spark.sql.files.maxPartitionBytes": "10000"})
    random_bytes = random.Random(2).randbytes
    payloads = [
        random_bytes(3000) + 2 * FRAME_MAGIC + random_bytes(size)
        for size in range(3000, 9000, 100)
    ]
    data = b"".join(
        zstandard.compress(serialize_record(FIELDS, payload)) for payload in payloads
    )
    assert data.count(FRAME_MAGIC) > len(payloads)
    for name in ("a", "b"):
        (tmp_path / f"{name}.warc.zst").write_bytes(data)
    rows = read_archives(spark, str(tmp_path)).select("offset", "payload").collect()
    expected = zip((record.offset for record in parse_archive(data)), payloads)
    assert sorted(map(tuple, rows)) == sorted(2 * list(expected))


@pytest.mark.parametrize(
    ("old", "new", "complaint"),
    [
        (b"WARC/1.1", b"WARC/2.0", "version"),
        (b"WARC-Date", b"Other-Date", "lacks warc-date"),
        (b"WARC-Type:", b"WARC Type", "named field"),
        (b"Content-Length: 5", b"Content-Length: 4", "content-length is 4"),
        (b"hello", b"jello", "block-digest"),
        (b"hello\r\n\r\n", b"hello", "two line breaks"),
        (b"WARC-Type: resource", b"warc-type:\r\n\tresource", None),
    ],
)
def test_headers_lengths_and_digests_are_validated(old, new, complaint):
    (error,) = _collect_parse_errors(
        zstandard.compress(serialize_record(FIELDS, b"hello").replace(old, new))
    )
    assert complaint in error if complaint else error is None
