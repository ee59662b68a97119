"""Data quality for the billing export: missing values, duplicates, export lag and renames."""

from collections.abc import Callable, Collection, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from costweave.functions.columns import sum_where
from costweave.functions.dates import (
    MICROS_PER_SECOND,
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
)
from costweave.operators import partitioning
from costweave.operators.day_layout import TASK, DayPartitioner
from costweave.operators.joins import join_lookup, join_null_safe
from costweave.operators.lines import net_totals, with_dimensions
from costweave.schema import BILLING_COLUMNS

# A re-exported line differs from the original only in its export time.
CONTENT_COLUMNS = tuple(name for name in BILLING_COLUMNS if name != "export_time")
# Number of hash buckets per day, used to detect heavily duplicated lines.
_HASH_BUCKETS = 256
# For task sizing, about this many stored fingerprints are equivalent to one full line.
_FINGERPRINTS_PER_LINE = 4


def billing_quality_report(
    billing: DataFrame, projects: DataFrame, skus: DataFrame
) -> DataFrame:
    """Count, per billing account, the lines with each defect that distorts the cost views."""
    defects = {
        "no_start_time": F.isnull("usage_start_time"),
        "no_cost": F.isnull("cost"),
        "no_currency": F.isnull("currency"),
        "no_project": F.isnull("project.id"),
        "no_service": F.isnull("service.description"),
        "bad_period": F.col("usage_end_time") <= F.col("usage_start_time"),
        "negative_cost": F.col("cost") < 0,
        "odd_credit": F.exists(
            "credits.amount", lambda amount: amount.isNull() | (amount > 0)
        ),
    }
    defect_counts = (
        with_dimensions(billing, "project_id", "sku_id")
        .groupBy("billing_account_id", "project_id", "sku_id")
        .agg(
            F.count("*").alias("line_count"),
            *[F.count_if(condition).alias(name) for name, condition in defects.items()],
        )
    )

    def build_lookup(registry: DataFrame, entity: str) -> DataFrame:
        return registry.select(f"{entity}_id", F.lit(True).alias(f"{entity}_listed"))

    def count_unmatched(entity: str) -> Column:
        is_unknown = F.isnotnull(f"{entity}_id") & F.isnull(f"{entity}_listed")
        return sum_where(is_unknown, "line_count").alias(f"unknown_{entity}")

    return (
        join_lookup(defect_counts, build_lookup(skus, "sku"), ["sku_id"])
        .join(build_lookup(projects, "project"), "project_id", "left")
        .groupBy("billing_account_id")
        .agg(
            *[F.sum(name).alias(name) for name in ("line_count", *defects)],
            count_unmatched("project"),
            count_unmatched("sku"),
        )
    )


def _dedup_partition_hash() -> Column:
    """Hash lines to co-locate duplicates. Partitioning only needs the most selective fields."""
    resource_columns = ("billing_account_id", "project.id", "sku.id", "labels.value")
    return F.xxhash64(*resource_columns, "usage_start_time", "cost", "usage.amount")


def _merge_duplicates(lines: DataFrame, key: str) -> DataFrame:
    return lines.groupBy(key, *CONTENT_COLUMNS).agg(
        F.min("export_time").alias("export_time"),
        F.sum("copy_count").alias("copy_count"),
    )


def _count_rows_by_day(df: DataFrame) -> dict[date | None, int]:
    return dict(df.groupBy("usage_date").count().collect())


def _preaggregate_hot_keys(
    lines: DataFrame,
) -> tuple[DataFrame, dict[date | None, int]]:
    """Merge duplicates in oversized hash buckets and return the lines and their counts by day."""
    bucket = F.pmod(F.hash(_dedup_partition_hash()), _HASH_BUCKETS)
    bucket_if_hot = F.when(F.col("count") > partitioning.MAX_TASK_ROWS, F.col("cell"))
    daily_stats = (
        lines.groupBy("usage_date", bucket.alias("cell"))
        .count()
        .groupBy("usage_date")
        .agg(
            F.sum("count").alias("lines"),
            F.collect_list(bucket_if_hot).alias("crowded"),
        )
        .collect()
    )
    hot_buckets = sorted(
        {bucket_id for row in daily_stats for bucket_id in row.crowded}
    )
    if not hot_buckets:
        return lines, {row.usage_date: row.lines for row in daily_stats}
    merged = _merge_duplicates(lines.filter(bucket.isin(hot_buckets)), "usage_date")
    preaggregated = lines.filter(~bucket.isin(hot_buckets)).unionByName(merged)
    return preaggregated, _count_rows_by_day(preaggregated)


def dedupe_billing_lines(
    billing: DataFrame,
    read_stored: Callable[[Collection[date | None]], DataFrame] | None = None,
) -> DataFrame:
    """Deduplicate lines, keeping the earliest export and counting occurrences in `copy_count`.

    Lines are counted first, then shuffled once into bounded partitions of a few usage days each,
    so the result can be written by day without another shuffle. Heavily duplicated lines are
    pre-aggregated before that shuffle to avoid hot keys.

    `read_stored` returns a table's existing lines for the given days, with `usage_date` and
    `fingerprint`. If provided, already stored lines are dropped and `fingerprint` is added.
    """
    lines = billing.select(*BILLING_COLUMNS, F.lit(1).alias("copy_count"))
    lines, counts_by_day = _preaggregate_hot_keys(with_dimensions(lines, "usage_date"))
    if read_stored:
        stored = read_stored(set(counts_by_day))
        for day, stored_count in _count_rows_by_day(stored).items():
            counts_by_day[day] += stored_count // _FINGERPRINTS_PER_LINE
    partitioner = DayPartitioner(billing.sparkSession, counts_by_day)
    deduped = _merge_duplicates(
        partitioner.arrange(lines, _dedup_partition_hash()), TASK
    )
    if not read_stored:
        return deduped.select(*BILLING_COLUMNS, "copy_count")
    stored_keys = partitioner.arrange(stored, _dedup_partition_hash()).select(
        TASK, "fingerprint"
    )
    # Without the explode, Spark would inline the digest in the join condition and compute it twice.
    return (
        deduped.withColumn("fingerprint", F.explode_outer(F.array(line_fingerprint())))
        .join(stored_keys.hint("shuffle_hash"), [TASK, "fingerprint"], "left_anti")
        .select(*BILLING_COLUMNS, "copy_count", "fingerprint")
    )


def line_fingerprint() -> Column:
    """Return a SHA-256 digest that two lines share if and only if they are duplicates."""

    def normalize_negative_zero(record: Column) -> Column:
        return record.withField("amount", record["amount"] + 0.0)

    # JSON would truncate timestamps to milliseconds and distinguish -0.0 from 0.0.
    canonical = {
        "usage_start_time": F.unix_micros("usage_start_time"),
        "usage_end_time": F.unix_micros("usage_end_time"),
        "cost": F.col("cost") + 0.0,
        "usage": normalize_negative_zero(F.col("usage")),
        "credits": F.transform("credits", normalize_negative_zero),
    }
    content = F.struct(
        *[canonical.get(name, F.col(name)).alias(name) for name in CONTENT_COLUMNS]
    )
    return F.unhex(F.sha2(F.to_json(content), 256))


def duplicate_overstatement(deduped: DataFrame) -> DataFrame:
    """Report the lines and cost that `dedupe_billing_lines` kept and dropped by day and project."""
    keys = ("usage_date", "project_id", "currency")
    duplicate_count = F.col("copy_count") - 1
    return (
        net_totals(deduped, *keys, "copy_count", last_export_time=F.max("export_time"))
        .groupBy(*keys)
        .agg(
            F.sum("line_count").alias("kept_lines"),
            F.sum(F.col("line_count") * duplicate_count).alias("dropped_lines"),
            F.sum("net_cost").alias("kept_net"),
            F.sum(F.col("net_cost") * duplicate_count).alias("dropped_net"),
            F.max("last_export_time").alias("last_export_time"),
        )
    )


def export_lag_profile(
    billing: DataFrame,
    percentiles: Sequence[int] = (50, 95, 99),
    late_after: int = SECONDS_PER_DAY,
) -> DataFrame:
    """Compute exact percentiles of export lag (seconds from usage end to export) per service.

    Spark's exact percentile would collect a service's lags in one task. Instead, an hourly
    histogram locates each percentile's bucket, and only those buckets are resolved to the second.
    """
    service = "service_description"
    lag_micros = F.unix_micros("export_time") - F.unix_micros("usage_end_time")
    lag_counts = (
        with_dimensions(billing, service)
        .filter(F.isnotnull("export_time") & F.isnotnull("usage_end_time"))
        .groupBy(service, F.floor(lag_micros / MICROS_PER_SECOND).alias("lag"))
        .agg(F.count("*").alias("lines"))
        .withColumn("hour", F.floor(F.col("lag") / SECONDS_PER_HOUR))
    )
    service_window = Window.partitionBy(service)
    hourly_histogram = (
        lag_counts.groupBy(service, "hour")
        .agg(
            F.sum("lines").alias("in_hour"),
            F.max("lag").alias("longest"),
            sum_where(F.col("lag") > late_after, "lines").alias("late"),
        )
        .withColumns(
            {
                "before": F.sum("in_hour").over(service_window.orderBy("hour"))
                - F.col("in_hour"),
                "line_count": F.sum("in_hour").over(service_window),
                "max_seconds": F.max("longest").over(service_window),
                "late_lines": F.sum("late").over(service_window),
            }
        )
    )

    def reaches_percentile(
        cumulative_count: Column, percentile: int | Column
    ) -> Column:
        return cumulative_count * 100 >= F.col("line_count") * percentile

    before = F.col("before")
    after = F.col("before") + F.col("in_hour")
    percentile_buckets = hourly_histogram.filter(
        F.exists(
            F.lit(list(percentiles)),
            lambda p: ~reaches_percentile(before, p) & reaches_percentile(after, p),
        )
    )
    hour_window = Window.partitionBy(service, "hour").orderBy("lag")
    return (
        join_null_safe(lag_counts, percentile_buckets, [service, "hour"])
        .withColumn("so_far", before + F.sum("lines").over(hour_window))
        .groupBy(service, "line_count")
        .agg(
            *[
                F.min(
                    F.when(reaches_percentile(F.col("so_far"), p), F.col("lag"))
                ).alias(f"p{p}_seconds")
                for p in percentiles
            ],
            F.max("max_seconds").alias("max_seconds"),
            F.max("late_lines").alias("late_lines"),
        )
    )


def project_name_history(billing: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each project's names and their validity dates.

    Each day uses the name on its latest line. `valid_to` is null for the current name.
    """
    keys = ["project_id", "usage_date", "project_name"]
    day = F.col("usage_date")
    name = F.col("project_name")
    project_window = Window.partitionBy("project_id").orderBy(day, "last_start", name)
    return (
        with_dimensions(billing, *keys)
        .dropna(subset=keys)
        .groupBy(*keys)
        .agg(F.max("usage_start_time").alias("last_start"))
        .withColumn("ends_day", ~F.lead(day).over(project_window).eqNullSafe(day))
        .filter("ends_day")
        .withColumn("is_rename", ~F.lag(name).over(project_window).eqNullSafe(name))
        .filter("is_rename")
        .select(
            "project_id",
            F.row_number().over(project_window).alias("version"),
            name,
            day.alias("valid_from"),
            F.lead(day).over(project_window).alias("valid_to"),
        )
    )
