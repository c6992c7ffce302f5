"""Write web pages to Zstandard-compressed WARC archives and read them with validation.

Each task streams its own files, so memory use does not depend on file size. Payloads are
deduplicated: each is stored once, and other pages with the same payload become revisit records.
"""

import io
import re
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, length, sha2, struct
from pyspark.sql.pandas.types import from_arrow_schema

from tillhouse.llm import warc_format
from tillhouse.llm.storage import create_file, create_empty_folder, open_file
from tillhouse.llm.tasks import prepare_session, encode_utf8
from tillhouse.scratch import materialize

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_DICTIONARY_BYTES = 32 << 10
_TRAINING_BYTES = 1 << 20
_BATCH_BYTES = 4 << 20

_ENTRY_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "fields": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
        "problem": pa.string(),
    }
)


def write_warc_archives(
    pages: DataFrame,
    location: str,
    captured_at: datetime,
    min_revisit_bytes: int = 0,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
) -> DataFrame:
    """Write one WARC record per row to a new folder and return each `archive` and its `n_records`.

    Among identical payloads of at least `min_revisit_bytes`, the row with the smallest id is written
    as a response and the rest as revisits. Rows that share the response's id are also written as
    responses, as are null-id rows whose payload matches no row with an id. Null HTML is treated as
    empty, a null or empty URL becomes `about:blank`, and an empty input writes no files.
    """
    spark = pages.sparkSession
    prepare_session(spark)
    folder = create_empty_folder(spark, location).location
    hashed_pages = pages.select(
        col(id_column).alias("id"),
        col(url_column).alias("url"),
        encode_utf8(html_column).alias("payload"),
    ).withColumn("content", sha2("payload", 256))
    originals = materialize(
        hashed_pages.where(length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(F.min("id").alias("original"), count("*").alias("copies"))
        .where("copies > 1")
        .drop("copies")
    )
    date = captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    manifest_df = hashed_pages.join(originals, "content", "left").mapInArrow(
        partial(_write_partition, folder, date), "archive string, n_records long"
    )
    return materialize(manifest_df)


def _write_partition(
    folder: str, date: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    records = (
        _build_page_record(date, **row)
        for batch in batches
        for row in batch.to_pylist()
    )
    if not (sample := next(_batch_by_size(records, len, _TRAINING_BYTES), None)):
        return
    dictionary = _train_dictionary(sample)
    compressor = zstandard.ZstdCompressor(dict_data=dictionary, write_checksum=True)
    file_name = f"part-{TaskContext.get().partitionId():06}.warc.zst"
    num_records = 0
    with create_file(folder, file_name) as archive:
        if dictionary:
            archive.write(warc_format.build_dictionary_frame(dictionary))
        for record in chain(sample, records):
            archive.write(compressor.compress(record))
            num_records += 1
    yield pa.record_batch(
        {"archive": [f"{folder}/{file_name}"], "n_records": [num_records]}
    )


def _train_dictionary(records: list[bytes]) -> zstandard.ZstdCompressionDict | None:
    """Train the format's optional Zstandard dictionary; return None if there are too few records."""
    try:
        return zstandard.train_dictionary(_DICTIONARY_BYTES, records, k=512, d=8)
    except zstandard.ZstdError:
        return None


def _build_page_record(date: str, **page) -> bytes:
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": _make_record_id(date, page["id"], page["content"]),
        "WARC-Date": date,
        "WARC-Target-URI": _escape_target_uri(page["url"]),
        "WARC-Payload-Digest": warc_format.compute_labelled_digest(page["payload"]),
        "Content-Type": "application/http; msgtype=response",
    }
    if page["id"] is not None:
        fields["Page-ID"] = str(page["id"])
    http_headers = _HTTP_HEAD % len(page["payload"])
    if page["original"] in (None, page["id"]):
        return warc_format.format_record(fields, http_headers + page["payload"])
    fields["WARC-Type"] = "revisit"
    fields["WARC-Profile"] = _REVISIT_PROFILE
    fields["WARC-Refers-To"] = _make_record_id(date, page["original"], page["content"])
    return warc_format.format_record(fields, http_headers)


def _make_record_id(date: str, page_id: int | None, content_hash: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{date}/{page_id}/{content_hash}').urn}>"


def _escape_target_uri(url: str | None) -> str:
    """Percent-encode control characters and spaces to prevent header injection."""
    return re.sub(
        r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url or "about:blank"
    )


def read_warc_archives(
    spark: SparkSession, location: str, max_record_bytes: int = 1 << 30
) -> DataFrame:
    """Read the `*.warc.zst` files under `location`, returning one row per record.

    Files are not split across tasks. `archive`, `offset` and `length` locate the record's frame, and
    `fields` holds all its header fields, keyed by lowercase name. Corrupt byte ranges and records
    with an invalid header, length, digest or checksum produce a row with `problem` set, and reading
    continues with the next record. The same applies to frames that decompress to more than
    `max_record_bytes`, which guards against decompression bombs.
    """
    prepare_session(spark)
    files = spark.read.format("binaryFile").load(
        location, pathGlobFilter="*.warc.zst", recursiveFileLookup=True
    )
    entries = files.select("path").mapInArrow(
        partial(_read_partition, max_record_bytes), from_arrow_schema(_ENTRY_SCHEMA)
    )
    fields = col("fields")
    return entries.withColumns(
        {
            "record_type": fields["warc-type"],
            "record_id": fields["warc-record-id"],
            "url": fields["warc-target-uri"],
            "payload_digest": fields["warc-payload-digest"],
            "refers_to": fields["warc-refers-to"],
            "page_id": fields["page-id"].try_cast("long"),
        }
    )


def _read_partition(
    max_record_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for path in (path for batch in batches for path in batch["path"].to_pylist()):
        with io.BufferedReader(open_file(path), 1 << 20) as stream:
            entries = warc_format.read_entries(stream, max_record_bytes)
            for entry_batch in _batch_by_size(
                entries, _estimate_entry_size, _BATCH_BYTES
            ):
                rows = [{"archive": path, **vars(entry)} for entry in entry_batch]
                yield pa.RecordBatch.from_pylist(rows, _ENTRY_SCHEMA)


def _estimate_entry_size(entry: warc_format.ArchiveEntry) -> int:
    return 1024 + len(entry.payload or b"")


def _batch_by_size(items: Iterable, size_fn, target_size: int) -> Iterator[list]:
    """Group consecutive items into batches, yielding each once it reaches or exceeds `target_size`."""
    batch, batch_size = [], 0
    for item in items:
        batch.append(item)
        batch_size += size_fn(item)
        if batch_size >= target_size:
            yield batch
            batch, batch_size = [], 0
    if batch:
        yield batch


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Add `original`, a struct of `columns` from the response that each revisit refers to.

    It is null for non-revisit records and when the response is missing from `records`. The input is
    scanned three times, so materialize the columns you need first.
    """
    is_revisit = col("record_type").eqNullSafe("revisit")
    originals = (
        records.where(col("record_type") == "response")
        .groupBy(col("record_id").alias("original_id"))
        .agg(F.min(struct(*columns)).alias("original"))
    )
    join_condition = col("refers_to").eqNullSafe(col("original_id"))
    records = records.drop("original")
    revisits = (
        records.where(is_revisit)
        .join(originals, join_condition, "left")
        .drop("original_id")
    )
    return records.where(~is_revisit).unionByName(revisits, allowMissingColumns=True)
