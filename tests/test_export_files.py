"""Tests for parsing, loading and writing JSON Lines. All malformed input is synthetic."""

import gzip
from datetime import UTC, datetime

import pyarrow.parquet as pq
import pytest

from costweave.operators.validation import export_schema_drift, parse_export_lines
from costweave.plans import loading
from costweave.schema import BILLING_COLUMNS
from costweave.sources import jsonl
from costweave.sources.tables import read_table
from tests.support import (
    at,
    billing,
    line,
    on,
    records,
    rows,
    records_match,
    table,
    write_jsonl,
)

VALID_LINES = [
    "{}",
    ' \t{"cost": 1e2} ',
    '{"cost": null, "labels": [null], "project": null, "export_time": null}',
    '{"unknown": {"cost": "x"}, "Cost": "x", "error": 1, "values": 2}',
    '{"currency": 5, "cost_type": {"a": [1]}, "labels": [{"key": true, "value": []}]}',
    '{"\\u0063ost": 3, "currency": "\\ud83d\\ude00"}',
]
NON_OBJECT_LINES = [
    "plain text",
    "503",
    "null",
    '"text"',
    "[]",
    '[{"cost": 1}]',
    '{"cost": 1',
    '{"labels": [{"key": "a"}',
    '{"labels": [{"key": "a',
    '{"cost": "x", "labels": [',
    '{"cost": 1}}',
    '{"cost": 1}]}',
    '{"cost": 1},',
    '{"cost": 1} trailing',
    '{"cost": 1}{"cost": 2}',
    '{"cost": 1},{"cost": 2}',
    '{"cost": 1,}',
    "{'cost': 1}",
    '{"cost": NaN}',
    '{"cost": 01}',
    '{"cost":1}],"values":[{"cost":2}',
    '{"cost":1},{"cost_type":"end of line"}]} junk',
    '{"cost":1},"end of line"] junk',
]
INVALID_VALUE_LINES = [
    '{"cost": "12.5"}',
    '{"cost": ""}',
    '{"cost": "NaN"}',
    '{"cost": true}',
    '{"cost": 1e999}',
    '{"credits": [{"amount": 1}, {"amount": -1e18}]}',
    '{"usage": {"amount": -1e999}}',
    '{"cost": [1]}',
    '{"usage": {"amount": "many"}}',
    '{"credits": [{"amount": 1}, {"amount": "pending"}]}',
    '{"credits": {"amount": 1}}',
    '{"labels": "env=dev"}',
    '{"labels": ["env"]}',
    '{"project": ""}',
    '{"project": []}',
    '{"project": {"labels": {}}}',
    '{"export_time": 1704067200}',
    '{"export_time": 20240101}',
    '{"export_time": 2024001}',
    '{"export_time": "2024-0101T10:0000"}',
    '{"export_time": "20240101T10:00"}',
    '{"export_time": "2023-366"}',
    '{"export_time": "2024-W53-1"}',
    '{"export_time": ""}',
    '{"export_time": "now"}',
    '{"export_time": "2024"}',
    '{"export_time": "2024-1-1"}',
    '{"usage_end_time": "31/01/2024 10h05"}',
    '{"usage_start_time": "2023-02-29T00:00:00Z"}',
    '{"usage_start_time": "2024-01-01T25:00:00Z"}',
    '{"usage_start_time": "2024-01-01T00:00:00 Europe/Paris"}',
]


def create_raw_lines_df(spark, texts):
    numbered_lines = [
        {"file_name": "f", "line_no": line_no, "arrived_at": at(0), "raw_line": text}
        for line_no, text in enumerate(texts)
    ]
    return table(spark, "export_files", numbered_lines)


@pytest.mark.parametrize(
    ("texts", "reason"),
    [
        (VALID_LINES, None),
        (NON_OBJECT_LINES, "not_an_object"),
        (INVALID_VALUE_LINES, "wrong_value"),
    ],
)
def test_validates_lines_strictly(spark, texts, reason):
    parsed_df = parse_export_lines(create_raw_lines_df(spark, ["", " \t ", *texts]))
    assert dict(rows(parsed_df, "raw_line", "reason")) == dict.fromkeys(texts, reason)


def test_parses_iso_8601_timestamp_formats(spark):
    texts = [
        "2024-03-10T02:30:00",
        "2024-03-10T02:30:00.123456Z",
        "2024-03-10T02:30:00,5-03:00",
        "2024-03-10 02:30+0530",
        "2024-03-10T02+01",
        "20240310T023000Z",
        "2024-03-10",
        "20240101",
        "2024-W01-1T00:00:00Z",
        "2020W537T23",
    ]
    parsed_df = parse_export_lines(
        create_raw_lines_df(spark, [f'{{"export_time": "{t}"}}' for t in texts])
    )
    expected = [
        t.replace(tzinfo=t.tzinfo or UTC) for t in map(datetime.fromisoformat, texts)
    ]
    assert [
        timestamp for _, timestamp in rows(parsed_df, "line_no", "export_time")
    ] == expected


def test_parses_ordinal_dates_and_fractional_time_units(spark):
    texts = [
        "2024-001T00:00:00Z",
        "2024366",
        "2024-01-01T10:30.5Z",
        "2024-01-01T10,25+01",
    ]
    parsed_df = parse_export_lines(
        create_raw_lines_df(spark, [f'{{"export_time": "{t}"}}' for t in texts])
    )
    assert rows(parsed_df, "line_no", "export_time", "reason") == [
        (0, at(0), None),
        (1, at(365), None),
        (2, at(0, hours=10, minutes=30.5), None),
        (3, at(0, hours=9.25), None),
    ]


def test_detects_schema_drift_only_in_json_objects(spark):
    texts = [
        '{"new": null, "Cost": 1, "usage": {"x": {"deep": 1}}, "labels": [{"extra": 1}]}',
        '{"project": "{\\"fake\\": 1}", "sku": [{"fake": 1}], "service": {"x": 1}, "new": 1}',
        '{"cut": 1, "usage": {"cut": 1}',
        '{"first": 1} {"second": 2}',
    ]
    assert rows(
        export_schema_drift(create_raw_lines_df(spark, texts)),
        "field_path",
        "line_count",
    ) == [
        ("Cost", 1),
        ("new", 2),
        ("service.x", 1),
        ("usage.x", 1),
    ]


def test_export_round_trip_is_lossless(spark, awkward_folder, tmp_path):
    export_dir = str(tmp_path / "files")
    table_path = str(tmp_path / "table")
    jsonl.export_billing_jsonl(
        read_table(spark, awkward_folder, "billing_export"), export_dir
    )
    assert loading.load_billing_jsonl(spark, export_dir, table_path).count() == 0

    original = pq.read_table(f"{awkward_folder}/billing_export.parquet").to_pylist()
    loaded_df = loading.billing_table(spark, table_path).read().select(*BILLING_COLUMNS)
    assert records_match(records(loaded_df), original)
    assert records_match(records(jsonl.read_billing_jsonl(spark, export_dir)), original)


def test_gzip_export_matches_uncompressed_and_limits_lines_per_file(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(jsonl, "MAX_FILE_LINES", 200)
    billing_df = billing(spark, [line(i / 24, i) for i in range(500)]).coalesce(1)
    jsonl.export_billing_jsonl(billing_df, str(tmp_path / "packed"))
    jsonl.export_billing_jsonl(billing_df, str(tmp_path / "plain"), "none")

    compressed = [
        path.read_bytes() for path in sorted(tmp_path.glob("packed/part-*.json.gz"))
    ]
    uncompressed = [
        path.read_bytes() for path in sorted(tmp_path.glob("plain/part-*.json"))
    ]
    assert [text.count(b"\n") for text in uncompressed] == [200, 200, 100]
    assert list(map(gzip.decompress, compressed)) == uncompressed
    assert 5 * sum(map(len, compressed)) < sum(map(len, uncompressed))


def test_file_load_is_atomic_and_idempotent(spark, tmp_path):
    inbox = tmp_path / "inbox"
    table_path = str(tmp_path / "table")
    write_jsonl(inbox, "a b+ü%20.jsonl", [line(0), "", line(None)])
    write_jsonl(inbox, "damaged.jsonl", [line(1), "{cut off"])

    def read_stored_rows():
        return rows(spark.read.parquet(table_path), "file_name", "usage_date")

    rejected_df = loading.load_billing_jsonl(spark, str(inbox), table_path)
    assert rows(rejected_df, "file_name", "line_count", "bad_lines") == [
        ("damaged.jsonl", 2, 1)
    ]
    first_load = [("a b+ü%20.jsonl", None), ("a b+ü%20.jsonl", on(0))]
    assert read_stored_rows() == first_load

    write_jsonl(inbox, "damaged.jsonl", [line(1)])
    assert loading.load_billing_jsonl(spark, str(inbox), table_path).count() == 0
    assert read_stored_rows() == [*first_load, ("damaged.jsonl", on(1))]
    assert rows(loading.read_load_history(spark, table_path), "loaded") == [
        (False,),
        (True,),
        (True,),
    ]


def test_incremental_load_does_not_reopen_loaded_files(spark, tmp_path):
    inbox = tmp_path / "inbox"
    table_path = str(tmp_path / "table")
    write_jsonl(inbox, "[odd] {name}.jsonl", [line(0)])
    (inbox / "packed.jsonl.gz").write_bytes(gzip.compress(b'{"cost": 1}'))
    loading.load_billing_jsonl(spark, str(inbox), table_path)

    (inbox / "packed.jsonl.gz").write_bytes(b"opening this would fail")
    write_jsonl(inbox, "new.jsonl", [line(1, 2)])
    loading.load_billing_jsonl(spark, str(inbox), table_path)
    assert rows(loading.billing_table(spark, table_path).read(), "cost") == [
        (1,),
        (2,),
        (10,),
    ]


@pytest.fixture
def small_splits(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "8k")
    return session


def test_salvage_processes_only_rejected_files_across_input_splits(
    small_splits, tmp_path
):
    inbox = tmp_path / "inbox"
    table_path = str(tmp_path / "table")
    quarantine_path = str(tmp_path / "aside")
    write_jsonl(
        inbox, "large.jsonl", [*[line(1)] * 150, "", "oops", line(1), '{"cost": "x"}']
    )
    write_jsonl(inbox, "sound.jsonl", [line(0)])
    target_table = loading.billing_table(small_splits, table_path)

    loading.load_billing_jsonl(small_splits, str(inbox), table_path)
    assert target_table.read().count() == 1
    for _ in range(2):
        raw_df = jsonl.read_numbered_export_text(small_splits, str(inbox))
        loading.quarantine_billing_lines(raw_df, table_path, quarantine_path, "monday")
    assert rows(target_table.read().groupBy("usage_date").count()) == [
        (on(0), 1),
        (on(1), 151),
    ]
    assert rows(loading.quarantine_table(small_splits, quarantine_path).read()) == [
        ("large.jsonl", 152, "not_an_object", "oops"),
        ("large.jsonl", 154, "wrong_value", '{"cost": "x"}'),
    ]
