"""Tests for billing table compaction and duplicate file retraction."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from costweave.plans import anomaly_scores, loading, maintenance, views
from costweave.schema import BILLING_COLUMNS
from costweave.sources.billing_table import write_billing_partitioned
from costweave.sources.jsonl import read_numbered_export_text
from costweave.sources.tables import read_billing
from tests.support import (
    billing,
    line,
    count_billing_line_shuffles,
    on,
    records,
    rows,
    records_match,
    make_daily_lines,
    write_jsonl,
    written_plans,
)


def stop(*_):
    raise OSError("stopped by the test")


def test_compaction_rewrites_only_fragmented_partitions_and_preserves_data(
    spark, awkward_folder, tmp_path, monkeypatch
):
    path = str(tmp_path)
    table = loading.billing_table(spark, str(tmp_path))
    edge_case_lines = pq.read_table(
        f"{awkward_folder}/billing_export.parquet"
    ).to_pylist()[:20]
    batches = {
        "a": [*edge_case_lines, line(None), line(500)],
        "b": [*edge_case_lines, line(None)],
    }
    for batch_key, lines in batches.items():
        loading.append_export(billing(spark, lines), path, batch_key)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr("costweave.sources.batch_tables.rename", stop)
        maintenance.compact_billing_table(spark, path)

    untouched_files = table.read([on(500)]).inputFiles()
    assert maintenance.compact_billing_table(spark, path) == len(table.partitions()) - 1
    assert maintenance.compact_billing_table(spark, path) == 0
    assert len(table.read().inputFiles()) == len(table.partitions())
    assert table.read([on(500)]).inputFiles() == untouched_files

    loading.append_export(billing(spark, [line(None, 7)]), path, "c")
    expected = records(billing(spark, [*batches["a"], *batches["b"], line(None, 7)]))
    for df in (
        table.read(),
        spark.read.parquet(path),
        spark.table(table.publish("c", "all")),
    ):
        assert records_match(records(df.select(*BILLING_COLUMNS)), expected)


def test_compaction_writes_multiple_files_for_large_partition(spark, tmp_path):
    table = loading.billing_table(spark, str(tmp_path))
    for i in range(8):
        lines = [line(0, i + j / 7919) for j in range(1500)]
        loading.append_export(billing(spark, lines), table.path, str(i))
    maintenance.compact_billing_table(spark, table.path, 50_000)
    ((_, file_count, total_bytes),) = rows(maintenance.file_stats_by_day(table))
    assert (
        1 < file_count <= -(-2 * total_bytes // 50_000)
        and table.read().count() == 12_000
    )


def test_compaction_does_not_shuffle_billing_lines(spark, tmp_path):
    table = loading.billing_table(spark, str(tmp_path))
    for batch_key in "ab":
        loading.append_export(
            billing(spark, [*make_daily_lines(1, 2), line(None)]), table.path, batch_key
        )
    before = records(table.read().withColumn("usage_date", F.unix_date("usage_date")))
    with written_plans() as plans:
        assert maintenance.compact_billing_table(spark, table.path) == 3
    assert plans and count_billing_line_shuffles(plans) == 0
    after = records(table.read().withColumn("usage_date", F.unix_date("usage_date")))
    assert records_match(after, before)


def test_compaction_rejects_table_without_commits(spark, tmp_path):
    write_billing_partitioned(billing(spark, make_daily_lines(1)), str(tmp_path))
    with pytest.raises(ValueError, match="append_export"):
        maintenance.compact_billing_table(spark, str(tmp_path))


def test_retraction_corrects_lines_scores_and_views_after_failed_run(
    spark, tmp_path, monkeypatch
):
    inbox = tmp_path / "inbox"
    billing_path = str(tmp_path / "export")
    scores_path = str(tmp_path / "scores")
    first_line, second_line = line(1, 15), line(9, 1)
    write_jsonl(inbox, "a", [first_line, second_line])
    write_jsonl(inbox, "b copy", [first_line, second_line])
    write_jsonl(inbox, "c", make_daily_lines(10))
    write_jsonl(inbox, "d", [line(20, 1), line(21, 1)])
    write_jsonl(inbox, "e reordered", [line(21, 1), line(20, 1)])
    write_jsonl(inbox, "f padded", [line(20, 1), line(21, 1), ""])
    loading.load_billing_jsonl(spark, str(inbox), billing_path)
    anomaly_scores.upsert_anomaly_scores(
        read_billing(spark, billing_path), scores_path, "start"
    )
    view = views.register_cost_views(spark, billing_path, "retracted")[
        views.ANOMALY_VIEW
    ]
    assert rows(spark.table(view).filter("is_anomaly"), "usage_date") == [(on(1),)]

    text_df = read_numbered_export_text(spark, str(inbox))
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(maintenance, "add_daily_totals", stop)
        maintenance.retract_duplicate_files(text_df, billing_path, scores_path)
    for _ in range(2):
        assert rows(
            maintenance.retract_duplicate_files(text_df, billing_path, scores_path)
        ) == [("b copy", "a")]
    loading.load_billing_jsonl(spark, str(inbox), billing_path)

    scores_df = anomaly_scores.read_anomaly_scores(spark, scores_path)
    assert [cost for _, cost in rows(scores_df, "usage_date", "net_cost")] == [
        10,
        15,
        1,
        3,
        3,
    ]
    assert rows(scores_df, *spark.table(view).columns) == rows(spark.table(view))
    assert ("b copy",) not in rows(
        loading.billing_table(spark, billing_path).read(), "file_name"
    )
