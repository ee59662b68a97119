"""Write web pages to WARC archives and read archives with corruption recovery."""

import base64
import re
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from costweave.llm.files import create_output_folder, open_file, publish_file
from costweave.llm.frames import join_totals, nulls_last
from costweave.llm.warc_records import (
    GZIP_FORMAT,
    MAX_RECORD_BYTES,
    Gap,
    Record,
    WarcRecoveryReader,
    record_bytes,
    sha1_base32,
)

ENTRY_SCHEMA = (
    "file string, offset long, length long, damage string, record_type string, record_id string, "
    "url string, refers_to string, page_id long, payload_bytes long, payload_digest string"
)
CONTENT_SCHEMA = "fields map<string, string>, payload binary"
# Standard WARC profile for a revisit record whose payload matches an earlier record's.
IDENTICAL_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEADER = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
MISSING_URL = "about:blank"

_UNSAFE_IN_URL = re.compile(r"[\x00-\x20\x7f]")
_BATCH_BYTES = 8 << 20
_ROW_BYTES = 1 << 10


def write_warc(
    pages: DataFrame,
    folder: str,
    captured_at: datetime,
    min_revisit_bytes: int = 0,
    file_bytes: int = 1 << 30,
    gzip_level: int | None = 1,
) -> int:
    """Write rows of `page_id`, `url` and `html` to WARC files and return the record count.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the lowest ID
    becomes a response record and the rest become revisit records. Only digests are aggregated;
    payloads are shuffled by page, so heavily duplicated content does not cause skew. Each record is
    a separate gzip member unless `gzip_level` is None. Files roll over at about `file_bytes`, and
    the folder must be new or empty.

    Null HTML becomes an empty payload and a null URL becomes `about:blank`. Spaces and control
    characters in URLs are percent-encoded. Null IDs sort last. Duplicate rows each get a record
    with a unique ID. Other columns are ignored, and empty input produces no files.
    """
    folder = create_output_folder(pages.sparkSession, folder)
    warc_date = captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    extension = "warc" if gzip_level is None else "warc.gz"

    def encode_records(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[bytes, int]]:
        for batch in batches:
            for start in range(0, len(batch), 256):
                for page in batch[start : start + 256].to_pylist():
                    data = _serialize_page(page, warc_date)
                    if gzip_level is not None:
                        data = zlib.compress(data, gzip_level, GZIP_FORMAT)
                    yield data, len(data)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        record_count = 0
        for file_index, records in enumerate(
            _chunk_by_size(encode_records(batches), file_bytes)
        ):
            file_name = f"pages-{TaskContext.get().partitionId():06d}-{file_index:04d}.{extension}"
            with publish_file(folder, file_name) as output:
                for record in records:
                    output.write(record)
                    record_count += 1
        yield pa.record_batch({"records": [record_count]})

    counts = _plan_records(pages, min_revisit_bytes).mapInArrow(
        write_partition, "records long"
    )
    return counts.agg(F.sum("records")).first()[0] or 0


def _plan_records(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    payload = F.coalesce("html", F.lit("")).cast("binary")
    df = pages.select(
        F.col("page_id").cast("long").alias("page_id"),
        nulls_last("page_id").alias("place"),
        F.coalesce("url", F.lit(MISSING_URL)).alias("url"),
        payload.alias("payload"),
        F.unhex(F.sha1(payload)).alias("digest"),
    )
    dedup_candidates = df.where(F.length("payload") >= min_revisit_bytes)
    page_counts = dedup_candidates.groupBy("place", "digest").agg(
        F.count("*").alias("rows")
    )
    digest_stats = page_counts.groupBy("digest").agg(
        F.min("place").alias("first"), F.sum("rows").alias("n")
    )
    duplicates = join_totals(page_counts, digest_stats.where("n > 1"), "digest")
    duplicates = duplicates.where("place > first OR rows > 1")

    row_number = F.row_number().over(
        Window.partitionBy("place", "digest").orderBy("url")
    )
    df = df.withColumn("repeat", row_number).join(
        duplicates, ["place", "digest"], "left"
    )
    record_id = _record_id(F.col("place"), F.col("repeat"))
    refers_to = F.nullif(_record_id(F.col("first"), F.lit(1)), record_id)
    return df.select(
        "page_id",
        "url",
        "payload",
        "digest",
        record_id.alias("id"),
        refers_to.alias("refers_to"),
    )


def _record_id(sort_key: Column, row_number: Column) -> Column:
    """Build a deterministic, name-based UUID so that task retries write identical records."""
    name = F.concat(
        F.hex("digest"), sort_key.cast("string"), F.lit("/"), row_number.cast("string")
    )
    uuid_pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    return F.regexp_replace(F.md5(name), uuid_pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")


def _serialize_page(page: dict, warc_date: str) -> bytes:
    is_revisit = page["refers_to"] is not None
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": page["id"],
        "WARC-Date": warc_date,
        "WARC-Target-URI": _UNSAFE_IN_URL.sub(
            lambda match: f"%{ord(match[0]):02X}", page["url"]
        ),
        "WARC-Page-ID": page["page_id"],
        "WARC-Refers-To": page["refers_to"],
        "WARC-Profile": IDENTICAL_PAYLOAD if is_revisit else None,
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(page['digest']).decode()}",
        "Content-Type": "application/http; msgtype=response",
    }
    header = HTTP_HEADER.format(len(page["payload"])).encode()
    return record_bytes(fields, header if is_revisit else header + page["payload"])


def read_warc(
    spark: SparkSession,
    path: str,
    with_content: bool = True,
    max_record_bytes: int = MAX_RECORD_BYTES,
) -> DataFrame:
    """Read the WARC files at `path`, with one row per record or gap (unreadable byte range).

    On corrupt data, the reader resumes at the next valid gzip member or version line. Gap rows
    contain only `file`, `offset`, `length` and the failure reason in `damage`. Records larger than
    `max_record_bytes` are also reported as gaps. `payload_bytes` and `payload_digest` (base32
    SHA-1) are computed from the data read; both are null for revisits, which have no payload.
    `with_content` adds all header `fields` and the `payload`.

    Each file is streamed by one task.
    """
    schema = f"{ENTRY_SCHEMA}, {CONTENT_SCHEMA}" if with_content else ENTRY_SCHEMA
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def read_entries(file: str) -> Iterator[tuple[dict, int]]:
        with open_file(file) as source:
            for entry in WarcRecoveryReader(
                source.read_at, source.size(), max_record_bytes
            ).entries():
                row = {"file": file, "offset": entry.offset, "length": entry.length}
                if isinstance(entry, Gap):
                    yield row | {"damage": entry.reason}, _ROW_BYTES
                else:
                    size = (
                        _ROW_BYTES
                        + sum(map(len, entry.fields.values()))
                        + len(entry.block)
                    )
                    yield row | _record_to_row(entry), size

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file in batch["path"].to_pylist():
                for rows in _chunk_by_size(read_entries(file), _BATCH_BYTES):
                    yield pa.RecordBatch.from_pylist(list(rows), arrow_schema)

    return (
        spark.read.format("binaryFile")
        .load(path)
        .select("path")
        .mapInArrow(read_partition, schema)
    )


def _record_to_row(record: Record) -> dict:
    fields = record.fields
    page_id = fields.get("warc-page-id", "")
    is_int64 = (
        re.fullmatch(r"-?[0-9]{1,19}", page_id) and -(2**63) <= int(page_id) < 2**63
    )
    row = {
        "record_type": fields["warc-type"],
        "record_id": fields["warc-record-id"],
        "url": fields.get("warc-target-uri"),
        "refers_to": fields.get("warc-refers-to"),
        "page_id": int(page_id) if is_int64 else None,
        "fields": fields,
    }
    if fields["warc-type"] != "revisit":
        payload = record.payload
        row.update(
            payload=payload,
            payload_bytes=len(payload),
            payload_digest=sha1_base32(payload),
        )
    return row


def _chunk_by_size(
    sized_items: Iterable[tuple[object, int]], target_size: int
) -> Iterator[Iterator]:
    """Split `(item, size)` pairs into consecutive chunks of items totalling about `target_size`."""

    def assign_chunk_ids() -> Iterator[tuple[int, object]]:
        total_size = 0
        for item, size in sized_items:
            yield total_size // target_size, item
            total_size += size

    return (
        map(itemgetter(1), chunk)
        for _, chunk in groupby(assign_chunk_ids(), itemgetter(0))
    )


def quarantined_gaps(entries: DataFrame) -> DataFrame:
    """Return `file`, `offset`, `length` and `damage` for ranges `read_warc` could not recover."""
    return entries.where("damage IS NOT NULL").select(
        "file", "offset", "length", "damage"
    )


def resolve_revisits(entries: DataFrame) -> DataFrame:
    """Return the valid records, with each revisit joined to the response it refers to.

    Revisits get that response's payload size, digest and page ID (as `original_page_id`), or nulls
    if the response is missing. `entries` is scanned twice, so persist it first.
    """
    records = entries.where("damage IS NULL").drop("damage")
    payload_columns = ("payload_bytes", "payload_digest")
    responses = (
        records.where("record_type = 'response'")
        .groupBy(F.col("record_id").alias("wanted"))
        .agg(F.min(F.struct("page_id", *payload_columns)).alias("original"))
    )
    # Non-revisit records join on their own ID to avoid skew from null join keys.
    is_revisit = F.col("record_type") == "revisit"
    join_key = F.coalesce(F.when(is_revisit, F.col("refers_to")), "record_id")
    resolved = {name: F.coalesce(name, f"original.{name}") for name in payload_columns}
    resolved["original_page_id"] = F.when(is_revisit, F.col("original.page_id"))
    joined = join_totals(
        records.withColumn("wanted", join_key), responses, "wanted", "left"
    )
    return joined.withColumns(resolved).drop("wanted", "original")
