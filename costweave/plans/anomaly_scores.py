"""An anomaly score table, updated incrementally from new and late-arriving lines.

Baselines use a row-based window, so they can span any length of time. Each batch therefore commits
a calendar: one row per series, listing the days that have data. The next batch uses it to read only
the stored days around each change, however long the history or sparse the series.
"""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from costweave.functions.money import net_cost
from costweave.functions.spikes import DEFAULT_RULE, SpikeRule
from costweave.operators.anomalies import SCORE_COLUMNS, score_series
from costweave.operators.joins import join_null_safe
from costweave.operators.lines import line_totals, merge_totals
from costweave.operators.partitioning import spread
from costweave.plans.daily_costs import DAILY_TOTALS_SCHEMA
from costweave.schema import ALERT_KEYS, DAILY_KEYS, SERIES_KEYS
from costweave.sources.batch_tables import BatchTable
from costweave.sources.workspace import checkpoint_rows

# `changed_in` is the number of the last batch that changed the scores, and `was_anomaly` is the
# anomaly flag before that batch.
_SCHEMA = f"""{DAILY_TOTALS_SCHEMA}, net_cost decimal(27,4), avg_cost_past_7_days decimal(27,4),
    cost_difference decimal(27,4), percentage_increase decimal(30,2), is_anomaly boolean,
    was_anomaly boolean, changed_in int"""
_CALENDAR_FOLDER = "_calendar/series"
_CALENDAR_SCHEMA = "project_id string, service_description string, days array<date>"


def score_table(spark: SparkSession, path: str) -> BatchTable:
    """Return the anomaly score table, partitioned by usage date."""
    return BatchTable(spark, path, StructType.fromDDL(_SCHEMA), "usage_date")


def _build_calendar(totals: DataFrame) -> DataFrame:
    """Collect each series' distinct `days`, sorted with nulls first to match the series order."""
    days = F.sort_array(F.collect_set(F.struct("usage_date"))["usage_date"])
    return totals.groupBy(*SERIES_KEYS).agg(days.alias("days"))


def _merge_calendars(stored: DataFrame, added: DataFrame) -> DataFrame:
    """Merge the added dates into each series' `days`, and list them in `changed`."""
    changed = _build_calendar(added).withColumn("changed", F.col("days"))
    agg_exprs = [
        F.sort_array(F.array_distinct(F.flatten(F.collect_list(name)))).alias(name)
        for name in ("days", "changed")
    ]
    return (
        stored.unionByName(changed, allowMissingColumns=True)
        .groupBy(*SERIES_KEYS)
        .agg(*agg_exprs)
    )


def _get_days_near_changes(calendar: DataFrame, lookback: int) -> DataFrame:
    """Return the days of each series within `lookback` positions of a changed day.

    Each day has at least one row, so these cover every row that `may_change` and its full baseline.
    """

    def position_of(day: Column) -> Column:
        return F.coalesce(F.array_position("days", day).cast("int"), F.lit(1))

    def get_nearby_days(preceding: int) -> Column:
        def slice_around(position: Column) -> Column:
            start = F.greatest(position - preceding, F.lit(1))
            return F.slice("days", start, position + lookback + 1 - start)

        return F.array_distinct(
            F.flatten(F.transform(F.transform("changed", position_of), slice_around))
        )

    def flag_days(days: Column, may_change: bool) -> Column:
        flag = F.lit(may_change).alias("may_change")
        return F.transform(days, lambda day: F.struct(day.alias("usage_date"), flag))

    baseline_only_days = F.array_except(get_nearby_days(lookback), "later")
    entries = F.concat(
        flag_days(baseline_only_days, False), flag_days(F.col("later"), True)
    )
    return calendar.withColumn("later", get_nearby_days(0)).select(
        *SERIES_KEYS, F.inline(entries)
    )


def _rescore_changed_rows(
    history: DataFrame,
    max_history_rows: int,
    added: DataFrame,
    batch_no: int,
    rule: SpikeRule,
) -> DataFrame:
    """Merge `added` into the history, rescore, and return rows whose totals or scores changed.

    `max_history_rows` is an upper bound on the row count of `history`.
    """
    combined = history.unionByName(added, allowMissingColumns=True)
    state_cols = (*SCORE_COLUMNS, "was_anomaly", "changed_in", "may_change")
    totals = merge_totals(
        spread(combined, max_history_rows + added.count(), *SERIES_KEYS),
        *DAILY_KEYS,
        has_new_lines=F.bool_or(F.isnull("changed_in")),
        old=F.struct(*[F.max(name).alias(name) for name in state_cols]),
    ).withColumn("net_cost", net_cost("exact_gross", "exact_credits"))

    old, is_same = F.col("old"), F.col("is_same")
    return (
        score_series(totals, rule)
        .withColumn(
            "is_same",
            reduce(and_, [old[c].eqNullSafe(F.col(c)) for c in SCORE_COLUMNS]),
        )
        .filter((old.may_change & ~is_same) | F.col("has_new_lines"))
        .withColumn(
            "was_anomaly", F.when(is_same, old.was_anomaly).otherwise(old.is_anomaly)
        )
        .withColumn("changed_in", F.when(is_same, old.changed_in).otherwise(batch_no))
        .select(*history.drop("may_change").columns)
    )


def add_daily_totals(
    totals: DataFrame, path: str, delivery_id: str, rule: SpikeRule = DEFAULT_RULE
) -> None:
    """Merge `line_totals` rows into the table, reading and rewriting only nearby date partitions.

    Idempotent per `delivery_id`.
    """
    spark = totals.sparkSession
    table = score_table(spark, path)
    if table.is_done(delivery_id):
        return
    added = checkpoint_rows(totals)
    batch_no = len(table.batches())
    if batch_no == 0:
        calendar = _build_calendar(added)
        changed_partitions = set()
        rows = _rescore_changed_rows(
            table.read().withColumn("may_change", F.lit(True)), 0, added, 0, rule
        )
    else:
        stored = spark.read.schema(_CALENDAR_SCHEMA).parquet(
            f"{table.latest()}/{_CALENDAR_FOLDER}"
        )
        calendar = checkpoint_rows(_merge_calendars(stored, added))
        nearby_days = _get_days_near_changes(calendar, rule.lookback)
        nearby_rows = table.read(table.partitions_of(nearby_days))
        history = join_null_safe(nearby_rows, nearby_days, ALERT_KEYS)
        changes = checkpoint_rows(
            _rescore_changed_rows(history, nearby_rows.count(), added, batch_no, rule)
        )
        changed_partitions = table.partitions_of(changes)
        changed_keys = changes.select(*DAILY_KEYS)
        unchanged = join_null_safe(
            table.read(changed_partitions), changed_keys, DAILY_KEYS, "left_anti"
        )
        rows = unchanged.unionByName(changes)
    with table.replacing(delivery_id, rows, changed_partitions) as folder:
        calendar.select(*SERIES_KEYS, "days").write.parquet(
            f"{folder}/{_CALENDAR_FOLDER}"
        )


def upsert_anomaly_scores(
    billing: DataFrame, path: str, delivery_id: str, rule: SpikeRule = DEFAULT_RULE
) -> None:
    """Merge in billing lines, rewriting only changed partitions. Idempotent per `delivery_id`."""
    add_daily_totals(line_totals(billing, *DAILY_KEYS), path, delivery_id, rule)


def read_anomaly_scores(spark: SparkSession, path: str) -> DataFrame:
    """Read the current scores of all daily rows."""
    return score_table(spark, path).read().select(*DAILY_KEYS, *SCORE_COLUMNS)


def latest_score_changes(spark: SparkSession, path: str) -> DataFrame:
    """Return rows the latest delivery `inserted` or `updated`, with their previous anomaly flag."""
    table = score_table(spark, path)
    delivery_ids = list(table.folders_by_key())
    latest_batch = table.read_batch(delivery_ids[-1]) if delivery_ids else table.read()
    change_type = F.when(F.isnull("was_anomaly"), "inserted").otherwise("updated")
    return latest_batch.filter(F.col("changed_in") == len(delivery_ids) - 1).select(
        *DAILY_KEYS, *SCORE_COLUMNS, change_type.alias("change"), "was_anomaly"
    )
