"""Tests for WARC round trips and corrupt record handling."""

import io
from collections import Counter
from datetime import UTC, datetime

import pytest
import zstandard

from tests.llm.corpus import generate_text, with_conflicting_columns
from tillhouse.llm import warc, warc_format

NOON = datetime(2026, 1, 1, 12, tzinfo=UTC)
FIELDS = {
    "WARC-Type": "resource",
    "WARC-Record-ID": "<urn:test:1>",
    "WARC-Date": "2026-01-01T12:00:00Z",
    "WARC-Target-URI": "http://example.com/",
}
VALID_RECORD = warc_format.format_record(FIELDS, b"hello")


def create_pages_df(spark, rows):
    return spark.createDataFrame(
        rows, "page_id long, url string, html string"
    ).coalesce(1)


def compress_record(record: bytes) -> bytes:
    return zstandard.ZstdCompressor(write_checksum=True).compress(record)


def entries(
    archive: bytes, max_record_bytes: int = 1 << 20
) -> list[warc_format.ArchiveEntry]:
    parsed = list(warc_format.read_entries(io.BytesIO(archive), max_record_bytes))
    assert parsed[-1].offset + parsed[-1].length == len(archive)
    return parsed


def test_round_trip_preserves_pages_and_deduplicates_payloads(spark, tmp_path):
    rows = [
        (n, f"http://example.com/{n}", f"<p>é {generate_text(n % 150, 200)}</p>")
        for n in range(200)
    ]
    rows += [
        (200, None, None),
        (201, "", ""),
        (202, "a b\r\nWARC-Type: x", "\r\n\r\nWARC/1.1\0"),
    ]
    rows += [
        rows[0],
        (None, "http://example.com/", "no id"),
        (203, "long", generate_text(1, 400_000)),
    ]
    archive_dir = str(tmp_path / "with space")
    manifest_df = warc.write_warc_archives(
        with_conflicting_columns(create_pages_df(spark, rows)), archive_dir, NOON
    )
    assert sum(row.n_records for row in manifest_df.collect()) == len(rows)
    (archive,) = (tmp_path / "with space").glob("*.warc.zst")
    assert archive.read_bytes()[:4] == b"\x5d\x2a\x4d\x18"

    records = warc.read_warc_archives(spark, archive_dir)
    records = warc.resolve_revisits(records, "page_id", "payload").collect()
    assert {record.problem for record in records} == {None}
    restored = Counter((r.page_id, (r.original or r).payload.decode()) for r in records)
    assert restored == Counter((page_id, html or "") for page_id, _, html in rows)
    revisits = {
        r.page_id: r.original.page_id for r in records if r.record_type == "revisit"
    }
    assert revisits == {**{n: n - 150 for n in range(150, 200)}, 201: 200}
    urls = {record.page_id: record.url for record in records}
    assert (urls[200], urls[202]) == ("about:blank", "a%20b%0D%0AWARC-Type:%20x")
    with pytest.raises(FileExistsError):
        warc.write_warc_archives(create_pages_df(spark, rows), archive_dir, NOON)


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(
    spark, many_partitions, tmp_path
):
    rows = [(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abc"), (4, "u", "abc")]
    warc.write_warc_archives(
        create_pages_df(spark, rows), str(tmp_path), NOON, min_revisit_bytes=3
    )
    records = warc.read_warc_archives(spark, str(tmp_path))
    record_types = dict(records.select("page_id", "record_type").collect())
    assert record_types == {1: "response", 2: "response", 3: "response", 4: "revisit"}


def test_empty_input_writes_no_records(spark, tmp_path):
    assert (
        warc.write_warc_archives(
            create_pages_df(spark, []), str(tmp_path), NOON
        ).collect()
        == []
    )
    assert warc.read_warc_archives(spark, str(tmp_path)).collect() == []


# The records below are corrupted on purpose.
@pytest.mark.parametrize(
    ("damaged", "problem"),
    [
        (
            compress_record(VALID_RECORD.replace(b"Length: 5", b"Length: 4")),
            "content-length does not match",
        ),
        (
            compress_record(VALID_RECORD.replace(b"Length: 5", b"Length: -5")),
            "content-length is missing or invalid",
        ),
        (
            compress_record(VALID_RECORD.replace(b"hello", b"jello")),
            "warc-block-digest does not match",
        ),
        (
            compress_record(VALID_RECORD.replace(b"WARC/1.1", b"WARC/9.9")),
            "version is unknown",
        ),
        (
            compress_record(VALID_RECORD.replace(b"WARC-Date:", b"WARC-Date")),
            "is no field",
        ),
        (
            compress_record(VALID_RECORD.replace(b"Target-URI", b"Other")),
            "warc-target-uri is missing",
        ),
        (compress_record(VALID_RECORD + VALID_RECORD), "content-length does not match"),
        (compress_record(b"WARC/1.1"), "header has no end"),
        (compress_record(bytes(3 << 20)), "too large"),
        (compress_record(VALID_RECORD)[:-1] + b"\0", "checksum"),
        (compress_record(VALID_RECORD)[:40], ""),
        (b"stray bytes", "no frame begins here"),
    ],
    ids=lambda value: value if isinstance(value, str) else "bytes",
)
def test_corruption_is_reported_without_affecting_adjacent_records(damaged, problem):
    before, corrupt_entry, after = entries(
        compress_record(VALID_RECORD) + damaged + compress_record(VALID_RECORD)
    )
    assert problem in corrupt_entry.problem and corrupt_entry.length == len(damaged)
    assert before.payload == after.payload == b"hello"


def test_reads_raw_dictionaries_extension_frames_and_folded_headers():
    samples = [generate_text(n, 50).encode() + VALID_RECORD for n in range(99)]
    dictionary = zstandard.train_dictionary(2048, samples)
    record = VALID_RECORD.replace(b"WARC-Date", b"Note: one\r\n\ttwo\r\nwarc-date")
    compressed = zstandard.ZstdCompressor(dict_data=dictionary).compress(record)
    dictionary_frame = (
        b"\x5d\x2a\x4d\x18"
        + len(dictionary).to_bytes(4, "little")
        + dictionary.as_bytes()
    )
    (entry,) = entries(dictionary_frame + b"\x50\x2a\x4d\x18\x01\0\0\0x" + compressed)
    assert (entry.fields["note"], entry.payload) == ("one two", b"hello")
    assert "Dictionary mismatch" in entries(compressed)[0].problem
