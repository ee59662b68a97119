"""Tests that deduplication shuffles each billing line once, into partitions of bounded size."""

from pyspark.sql import functions as F

from costweave.operators import partitioning, quality
from costweave.plans.consolidation import consolidate_exports
from costweave.streaming.ingest import append_new_lines, distinct_lines_table
from tests.support import (
    at,
    billing,
    line,
    count_billing_line_shuffles,
    on,
    rows,
    make_daily_lines,
    written_plans,
)


def test_consolidation_shuffles_once_and_writes_one_file_per_small_partition(
    spark, tmp_path
):
    lines = [
        *make_daily_lines(0.0, 2),
        line(None, 3),
        line(0, -0.0, export_time=at(9)),
        line(None, 3),
    ]
    with written_plans() as plans:
        report_df = consolidate_exports(billing(spark, lines), str(tmp_path))
    assert count_billing_line_shuffles(plans) == 1
    assert len(list(tmp_path.rglob("*.parquet"))) == 3
    assert rows(
        report_df, "usage_date", "kept_lines", "dropped_lines", "last_export_time"
    ) == [
        (None, 1, 1, None),
        (on(0), 1, 1, at(0, hours=2)),
        (on(1), 1, 0, at(1, hours=2)),
    ]


def test_high_volume_days_and_duplicates_do_not_skew_partitions(spark, monkeypatch):
    partition_sizes = []
    original_arrange = quality.DayPartitioner.arrange

    def arrange_spy(*args):
        partitioned_df = original_arrange(*args)
        partition_sizes.extend(
            rows(partitioned_df.groupBy(F.spark_partition_id()).count(), "count")
        )
        return partitioned_df

    monkeypatch.setattr(partitioning, "MAX_TASK_ROWS", 50)
    monkeypatch.setattr(quality.DayPartitioner, "arrange", arrange_spy)
    duplicates = [line(0, 0, export_time=at(0, seconds=i)) for i in range(300)]
    billing_df = billing(
        spark, [*duplicates, *[line(0, cost) for cost in range(1, 200)]]
    )
    actual = rows(
        quality.dedupe_billing_lines(billing_df), "cost", "copy_count", "export_time"
    )
    assert actual == [
        (0, 300, at(0)),
        *[(cost, 1, at(0, hours=2)) for cost in range(1, 200)],
    ]
    assert len(partition_sizes) == 4 and max(partition_sizes) < (75,)


def test_deduplicates_batch_against_stored_lines_in_one_shuffle(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(partitioning, "MAX_TASK_ROWS", 20)
    for batch_key, costs in {
        "first": range(40),
        "empty": [],
        "second": range(20, 60),
    }.items():
        batch_df = billing(
            spark, [line(day, cost) for day in (None, 0) for cost in costs]
        )
        with written_plans() as plans:
            append_new_lines(batch_df, str(tmp_path), batch_key)
        assert count_billing_line_shuffles(plans) == bool(costs)
    stored_rows = rows(
        distinct_lines_table(spark, str(tmp_path)).read(), "usage_date", "cost"
    )
    assert stored_rows == [(day, cost) for day in (None, on(0)) for cost in range(60)]
