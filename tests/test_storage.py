"""Tests for partitioned tables, export scans by prefix and batch commits."""

from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.types import StructType

from costweave.schema import BILLING_COLUMNS
from costweave.sources import batch_tables
from costweave.sources.batch_tables import BatchTable, open_table
from costweave.sources.billing_table import (
    read_billing_partitioned,
    write_billing_partitioned,
)
from costweave.sources.tables import read_table, scan_billing_exports
from costweave.sources.workspace import get_checkpoint_folder
from tests.support import billing, line, on, records, rows, records_match, write_table

SCHEMA = "value int, day date"


def values(spark, *pairs):
    return spark.createDataFrame(
        [(v, None if d is None else on(d)) for v, d in pairs], SCHEMA
    )


def test_partitioned_round_trip_preserves_all_lines(spark, awkward_folder, tmp_path):
    write_billing_partitioned(
        read_table(spark, awkward_folder, "billing_export"), str(tmp_path)
    )
    stored_df = read_billing_partitioned(spark, str(tmp_path)).select(*BILLING_COLUMNS)
    expected = pq.read_table(f"{awkward_folder}/billing_export.parquet").to_pylist()
    assert records_match(records(stored_df), expected)


def test_export_scan_matches_prefix_regardless_of_layout(spark, tmp_path):
    write_table(tmp_path, "export_file", [line(0, 1)])
    write_billing_partitioned(
        billing(spark, [line(1, 2)]), str(tmp_path / "export_days")
    )
    write_billing_partitioned(
        billing(spark, [line(None, 3)]), str(tmp_path / "export_undated")
    )
    reordered_df = billing(spark, [line(2, 4)]).selectExpr(
        "1 AS extra", "cost", "usage_start_time"
    )
    reordered_df.write.parquet(str(tmp_path / "export_narrow"))
    write_table(tmp_path, "other", [line(0, 99)])

    exports_df = scan_billing_exports(spark, str(tmp_path / "export_"))
    assert rows(exports_df, "cost", "usage_date", "export_table") == [
        (1, on(0), "export_file.parquet"),
        (2, on(1), "export_days"),
        (3, None, "export_undated"),
        (4, on(2), "export_narrow"),
    ]


def test_uncommitted_batch_is_not_visible_and_can_be_retried(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), StructType.fromDDL(SCHEMA), "day")
    table.append("first", values(spark, (1, 0)))
    with pytest.raises(KeyboardInterrupt), table.new_batch("a/b c*") as folder:
        table.write(values(spark, (2, 0)), folder)
        raise KeyboardInterrupt
    assert rows(table.read(), "value") == [(1,)]

    for _ in range(2):
        table.append("a/b c*", values(spark, (2, 0)))
    assert rows(table.read(), "value") == [(1,), (2,)]
    assert rows(spark.read.parquet(str(tmp_path)), "value") == [(1,), (2,)]


def test_concurrent_write_conflict_is_detected(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), StructType.fromDDL(SCHEMA))
    with pytest.raises(RuntimeError, match="Another job"), table.new_batch(
        "slow"
    ) as folder:
        table.write(values(spark, (1, 0)), folder)
        table.append("quick", values(spark, (2, 0)))
    assert rows(table.read(), "value") == [(2,)]


def test_upsert_rewrites_only_affected_partitions(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), StructType.fromDDL(SCHEMA), "day")
    table.replace("start", values(spark, (1, 0), (2, 1), (3, None)))
    for _ in range(2):
        table.upsert(
            "more",
            values(spark, (4, 1), (5, None)),
            lambda existing_df, updates_df: existing_df.union(updates_df),
        )
    assert rows(table.read(), "value") == [(1,), (2,), (3,), (4,), (5,)]
    assert [Path(folder).name for folder in table.superseded_folders()] == [
        "day=2024-01-02",
        "day=__HIVE_DEFAULT_PARTITION__",
    ]

    table.replace("move", values(spark, (6, 2)), partitions=[on(1)])
    assert rows(table.read(), "value") == [(1,), (3,), (5,), (6,)]


def test_published_table_reflects_upserts_and_direct_parquet_read_fails(
    spark, tmp_path
):
    table = BatchTable(
        spark, str(tmp_path / "it's {odd}"), StructType.fromDDL(SCHEMA), "day"
    )
    table_name = table.publish("stored", "current_values")
    assert spark.table(table_name).count() == 0
    for batch_key, pairs in {
        "first": [(10, 0), (1, None)],
        "second": [(15, 0)],
    }.items():
        table.upsert(
            batch_key, values(spark, *pairs), lambda existing_df, updates_df: updates_df
        )
    assert rows(spark.table(table_name)) == [(1, None), (15, on(0))]
    assert rows(open_table(spark, table.path).read([None])) == [(1, None)]
    with pytest.raises(AnalysisException, match="UNABLE_TO_INFER_SCHEMA"):
        spark.read.parquet(f"{tmp_path}/it*")


def test_directory_listings_per_read_do_not_grow_with_batch_count(
    spark, tmp_path, monkeypatch
):
    table = BatchTable(spark, str(tmp_path), StructType.fromDDL(SCHEMA), "day")
    original_child_names = batch_tables.child_names
    listed_folders = []

    def spy_child_names(session, folder):
        listed_folders.append(folder)
        return original_child_names(session, folder)

    def count_listings_after(batch_ids: range) -> int:
        for batch_id in batch_ids:
            with table.new_batch(str(batch_id)) as folder:
                Path(f"{folder}/day={on(batch_id)}").mkdir(parents=True)
        listed_folders.clear()
        table.read([on(1)])
        table.read()
        return len(listed_folders)

    monkeypatch.setattr(batch_tables, "child_names", spy_child_names)
    assert count_listings_after(range(3)) == count_listings_after(range(3, 300)) == 2


def make_stub_session(master: str, checkpoint_dir: str | None) -> SimpleNamespace:
    context = SimpleNamespace(
        master=master, getCheckpointDir=lambda: None, setCheckpointDir=id
    )
    conf = {
        "spark.checkpoint.dir": checkpoint_dir,
        "spark.sql.warehouse.dir": "file:/warehouse",
    }
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_checkpoint_dir_defaults_to_warehouse_in_local_mode():
    assert (
        get_checkpoint_folder(make_stub_session("local[2]", None))
        == "file:/warehouse/checkpoints"
    )


def test_checkpoint_dir_never_defaults_to_local_path_on_cluster():
    assert (
        get_checkpoint_folder(make_stub_session("yarn", "hdfs:///shared"))
        == "hdfs:///shared"
    )
    for master in ("yarn", "local-cluster[2,1,1024]"):
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            get_checkpoint_folder(make_stub_session(master, None))
