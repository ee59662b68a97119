"""Tests for the physical plan properties that let jobs scale to large and skewed input."""

import re

import pytest
from pyspark.sql import functions as F

from costweave.cli import available_reports
from costweave.operators.anomalies import cost_anomalies
from costweave.operators.costs import daily_cost_by_service
from costweave.operators.dashboard import filter_costs
from costweave.operators.joins import join_lookup
from costweave.operators.ranking import with_position
from costweave.operators.validation import parse_export_lines
from costweave.operators.waste import select_session_lines, build_partial_sessions
from costweave.sources.billing_table import write_billing_partitioned
from costweave.sources.tables import read_billing, read_table
from tests.support import billing, line, on, get_physical_plan, rows, make_daily_lines

REPORTS = available_reports()


def count_plan_operators(plan: str, name: str) -> int:
    return len(re.findall(rf"^\(\d+\) {name}\b", plan, re.MULTILINE))


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("flatten_billing", 0),
        ("daily_cost_by_service", 1),
        ("cost_by_project_and_env", 1),
        ("apply_credit_rule", 1),
        ("cost_anomalies", 2),
        ("latest_anomalies", 2),
        ("scale_costs", 2),
        ("calendar_day_anomalies", 2),
        ("weekday_robust_anomalies", 2),
        ("morning_run_replay", 2),
        ("cost_growth_fit", 2),
        ("cost_forecast", 2),
    ],
)
def test_plan_has_single_scan_expected_shuffles_and_no_python_udfs(
    spark, sample_folder, name, shuffles
):
    plan = get_physical_plan(REPORTS[name](spark, sample_folder))
    assert (
        count_plan_operators(plan, "Scan parquet"),
        count_plan_operators(plan, "Exchange"),
    ) == (1, shuffles)
    assert not re.search(
        "Python|Pandas|Arrow|Join|SinglePartition|rangepartitioning", plan
    )


@pytest.mark.parametrize(
    "name", ["cost_anomalies", "cost_by_project_and_env", "cost_by_label"]
)
def test_unused_nested_fields_are_pruned(spark, sample_folder, name):
    (read_schema,) = re.findall(
        "ReadSchema: (.*)", get_physical_plan(REPORTS[name](spark, sample_folder))
    )
    assert (
        "credits:array<struct<amount:double>>" in read_schema
        and "sku" not in read_schema
    )
    assert re.search("project:struct<id:string(,name:string)?>", read_schema)


def test_detector_uses_partial_aggregation_and_single_sort(spark, sample_folder):
    plan = get_physical_plan(REPORTS["cost_anomalies"](spark, sample_folder))
    assert (
        count_plan_operators(plan, "Window"),
        count_plan_operators(plan, "Sort"),
    ) == (1, 1) and "partial_sum" in plan


def test_service_filter_is_pushed_down_through_detector(spark, sample_folder):
    plan = get_physical_plan(REPORTS["filter_costs"](spark, sample_folder))
    assert re.search(r"PushedFilters: .*In\(service.description", plan)


def test_date_filter_on_view_prunes_partitions(spark, tmp_path):
    write_billing_partitioned(billing(spark, make_daily_lines(1, 2, 3)), str(tmp_path))
    filtered_df = filter_costs(
        daily_cost_by_service(read_billing(spark, str(tmp_path))), on(1), on(1)
    )
    assert re.search(
        r"PartitionFilters: .*usage_date#\d+ >= 2024-01-02",
        get_physical_plan(filtered_df),
    )
    assert rows(filtered_df, "net_cost") == [(2,)]


def test_export_lines_are_parsed_against_schema_once(spark, sample_folder):
    plan = get_physical_plan(
        parse_export_lines(read_table(spark, sample_folder, "export_files"))
    )
    assert plan.count("from_json(StructField(values") == 1


def test_positions_are_consecutive_across_range_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    # A third of the rows tie on the first sort key.
    skewed_df = session.range(3000, numPartitions=5).withColumn(
        "key", F.least("id", F.lit(2000))
    )
    ranked_df = with_position(skewed_df, [F.desc("key"), F.desc("id")])
    partition_sizes = rows(ranked_df.groupBy(F.spark_partition_id()).count(), "count")
    assert len(partition_sizes) == 8 and partition_sizes[-1] < (1000,)
    assert rows(ranked_df, "position", "id") == [(i + 1, 2999 - i) for i in range(3000)]


@pytest.mark.parametrize("how", ["left", "inner"])
def test_lookup_join_above_broadcast_limit_matches_broadcast_join(spark, how):
    facts_df = spark.range(500).withColumn(
        "key", F.nullif(F.least("id", F.lit(4)), F.lit(0))
    )
    lookup_df = spark.range(2, 6).selectExpr("id AS key", "id * 10 AS value")
    broadcast_df, shuffled_df = (
        join_lookup(facts_df, lookup_df, ["key"], how, limit) for limit in (4, 3)
    )
    assert "BroadcastHashJoin" in get_physical_plan(
        broadcast_df
    ) and "Broadcast" not in get_physical_plan(shuffled_df)
    assert rows(shuffled_df) == rows(broadcast_df)


@pytest.mark.parametrize("by_currency", [False, True])
def test_splitting_skewed_series_by_day_preserves_scores(
    spark, awkward_folder, by_currency
):
    skewed_lines = [
        line(day, i * 37 % 101, project={"id": None, "name": f"name-{i}"})
        for day, row_count in zip(
            [None, *range(8)], [20, 1, 3, 7, 8, 14, 15, 2, 60], strict=True
        )
        for i in range(row_count)
    ]
    lines_df = read_table(spark, awkward_folder, "billing_export").union(
        billing(spark, skewed_lines)
    )
    daily_df = daily_cost_by_service(lines_df)
    split_df = cost_anomalies(daily_df, by_currency=by_currency, split_days=True)
    assert rows(split_df) == rows(cost_anomalies(daily_df, by_currency=by_currency))


def test_hot_resource_is_preaggregated_by_hour_before_sorting(spark):
    lines_df = billing(spark, [line(minute / 1440) for minute in range(1440)])
    assert build_partial_sessions(select_session_lines(lines_df)).count() == 24
