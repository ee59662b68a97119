"""Tests for WARC round trips and record recovery from archives with simulated corruption."""

import gzip
from datetime import UTC, datetime
from itertools import accumulate
from pathlib import Path

import pytest
from hypothesis import given
from hypothesis import strategies as st

from costweave.llm.warc import quarantined_gaps, read_warc, resolve_revisits, write_warc
from costweave.llm.warc_records import (
    Gap,
    Record,
    WarcRecoveryReader,
    record_bytes,
    sha1_base32,
)
from tests.llm.corpora import to_multiset, generate_text, with_conflicting_columns

SCHEMA = "page_id long, url string, html string"
CAPTURED_AT = datetime(2024, 3, 1, tzinfo=UTC)
BLOCKS = [generate_text(i, 30).encode() for i in range(5)]
RECORDS = [
    record_bytes({"WARC-Type": "resource", "WARC-Record-ID": f"<urn:test:{i}>"}, block)
    for i, block in enumerate(BLOCKS)
]


def salvage(data, **options):
    reader = WarcRecoveryReader(
        lambda size, offset: data[offset : offset + size], len(data), **options
    )
    return list(reader.entries())


def summary(data, **options):
    return [
        e.reason if isinstance(e, Gap) else e.block for e in salvage(data, **options)
    ]


@given(
    st.lists(st.booleans(), min_size=5, max_size=5), st.data(), st.binary(max_size=20)
)
def test_recovers_all_records_outside_corrupt_range(compress_flags, data, noise):
    parts = [
        gzip.compress(record) if flag else record
        for record, flag in zip(RECORDS, compress_flags)
    ]
    archive = b"".join(parts)
    end_offsets = list(accumulate(map(len, parts)))
    start = data.draw(st.integers(0, len(archive)))
    stop = data.draw(st.integers(start, min(start + 300, len(archive))))
    corrupt_archive = archive[:start] + noise + archive[stop:]

    entries = salvage(corrupt_archive)
    extents = zip(BLOCKS, [0, *end_offsets], end_offsets)
    intact_blocks = {
        block for block, begin, end in extents if end <= start or begin >= stop
    }
    assert intact_blocks <= {
        entry.block for entry in entries if isinstance(entry, Record)
    }
    offsets = list(accumulate((entry.length for entry in entries), initial=0))
    assert [entry.offset for entry in entries] + [len(corrupt_archive)] == offsets


@pytest.mark.parametrize(
    ("broken", "reason"),
    [
        (b"noise " * 5000, "no version line"),
        (RECORDS[0][:40], "truncated header"),
        (RECORDS[0].replace(b"WARC-Type", b"Other"), "missing header field"),
        (RECORDS[0].replace(b"Length: ", b"Length: -"), "bad content length"),
        (RECORDS[0].replace(b"Length: ", b"Length: 99"), "truncated record"),
        (RECORDS[0][:-30], "wrong content length"),
        (RECORDS[0].replace(BLOCKS[0], BLOCKS[0][::-1]), "wrong block digest"),
        (gzip.compress(RECORDS[0])[:-8] + bytes(8), "corrupt gzip member"),
        (gzip.compress(b"no record"), "no version line"),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_reports_validation_failure_and_resumes_at_next_record(broken, reason):
    assert summary(RECORDS[1] + broken + RECORDS[2]) == [BLOCKS[1], reason, BLOCKS[2]]


def test_whole_file_gzip_nested_archives_and_size_limits():
    assert summary(gzip.compress(b"".join(RECORDS))) == BLOCKS
    nested = record_bytes(
        {"WARC-Type": "resource", "WARC-Record-ID": "<urn:test:9>"}, RECORDS[0]
    )
    assert summary(nested) == [RECORDS[0]]
    gzip_bomb = gzip.compress(bytes(10**6))
    assert summary(gzip_bomb + RECORDS[0], max_bytes=1000) == [
        "gzip member too large",
        BLOCKS[0],
    ]
    assert summary(b"") == []


def generate_records(count, repeats=1):
    blocks = [generate_text(i, 100).encode() * repeats for i in range(count)]
    fields = (
        {"WARC-Type": "resource", "WARC-Record-ID": f"<urn:n:{i}>"}
        for i in range(count)
    )
    return blocks, list(map(record_bytes, fields, blocks))


def test_streams_gzip_member_exceeding_record_size_limit():
    blocks, records = generate_records(500, repeats=25)
    records[300] = records[300][:-30]
    actual = summary(gzip.compress(b"".join(records), 1) + RECORDS[0], max_bytes=50_000)
    assert actual == [*blocks[:300], "wrong content length", *blocks[301:], BLOCKS[0]]


@pytest.mark.parametrize("level", [0, 6])
def test_recovers_records_before_gzip_truncation_exactly_once(level):
    blocks, records = generate_records(200)
    archive = gzip.compress(b"".join(records), level)
    *recovered, gap = salvage(archive[: len(archive) // 2])
    assert (
        len(recovered) > 90
        and [record.block for record in recovered] == blocks[: len(recovered)]
    )
    assert gap == Gap(0, len(archive) // 2, "truncated gzip member")


def test_resumes_reading_after_partially_recovered_gzip_member():
    blocks, records = generate_records(200)
    corrupt_member = gzip.compress(b"".join(records))[:-8] + bytes(8)
    *recovered, reason, last_block = summary(corrupt_member + gzip.compress(RECORDS[0]))
    assert len(recovered) > 100 and recovered == blocks[: len(recovered)]
    assert (reason, last_block) == ("corrupt gzip member", BLOCKS[0])


def test_records_without_digest_are_not_recovered():
    records_without_digest = b"".join(generate_records(200)[1]).replace(
        b"WARC-Block-Digest", b"Other"
    )
    assert summary(gzip.compress(records_without_digest)[:-100]) == [
        "truncated gzip member"
    ]


@pytest.mark.parametrize("gzip_level", [1, None])
def test_edge_case_pages_round_trip(spark, tmp_path, gzip_level):
    long_text = generate_text("long", 800_000)
    warc_like_text = "é\r\n\r\nWARC/1.1\r\n"
    rows = [
        (5, "http://a.example/x y\r\nWARC-Type: z", warc_like_text),
        (3, None, warc_like_text),
        (3, None, warc_like_text),
        (None, "http://b.example/", warc_like_text),
        (6, "http://c.example/", None),
        (7, "http://d.example/", ""),
        (8, "http://e.example/", long_text),
    ]
    pages_df = with_conflicting_columns(
        spark.createDataFrame(rows, SCHEMA), "digest", "payload", "first"
    )
    folder = str(tmp_path / "crawl 1")
    assert (
        write_warc(pages_df, folder, CAPTURED_AT, file_bytes=700, gzip_level=gzip_level)
        == 7
    )

    entries_df = read_warc(spark, folder)
    assert quarantined_gaps(entries_df).count() == 0
    records = resolve_revisits(entries_df).collect()
    assert to_multiset(
        (row.page_id, row.record_type, row.original_page_id) for row in records
    ) == to_multiset(
        [(page_id, "response", None) for page_id in (3, 6, 8)]
        + [
            (3, "revisit", 3),
            (5, "revisit", 3),
            (None, "revisit", 3),
            (7, "revisit", 6),
        ]
    )
    payloads = {page_id: (html or "").encode() for page_id, _, html in rows}
    for row in records:
        payload = payloads[row.page_id]
        assert (row.payload_bytes, row.payload_digest) == (
            len(payload),
            sha1_base32(payload),
        )
        assert row.payload == (payload if row.record_type == "response" else None)
        assert row.fields["warc-date"] == "2024-03-01T00:00:00Z"
    assert (
        len({row.record_id for row in records}) == 7
        and len({row.file for row in records}) > 2
    )
    assert "http://a.example/x%20y%0D%0AWARC-Type:%20z" in {row.url for row in records}


def test_small_payloads_are_not_deduplicated_and_corrupt_response_is_quarantined(
    spark, tmp_path
):
    rows = [
        (page_id, "u", "tiny" if page_id < 3 else "a longer page")
        for page_id in (1, 2, 3, 4)
    ]
    pages_df = spark.createDataFrame(rows, SCHEMA)
    write_warc(
        pages_df, str(tmp_path), CAPTURED_AT, min_revisit_bytes=5, gzip_level=None
    )
    for file in tmp_path.glob("*.warc"):
        file.write_bytes(file.read_bytes().replace(b"a longer", b"a lunger"))

    entries_df = read_warc(spark, str(tmp_path))
    actual_df = resolve_revisits(entries_df).select(
        "page_id", "record_type", "payload_bytes"
    )
    assert to_multiset(actual_df) == to_multiset(
        [(1, "response", 4), (2, "response", 4), (4, "revisit", None)]
    )
    (gap,) = quarantined_gaps(entries_df).collect()
    gap_bytes = Path(gap.file.removeprefix("file:")).read_bytes()[gap.offset :][
        : gap.length
    ]
    assert gap.damage == "wrong block digest"
    assert gap_bytes.startswith(b"WARC/1.1") and gap_bytes.endswith(
        b"a lunger page\r\n\r\n"
    )


def test_empty_input_produces_no_records(spark, tmp_path):
    assert (
        write_warc(spark.createDataFrame([], SCHEMA), str(tmp_path), CAPTURED_AT) == 0
    )
    assert resolve_revisits(read_warc(spark, str(tmp_path))).count() == 0
