"""Sketch-based profiles that trade a little accuracy for a fixed shuffle size per group."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from costweave.functions.labels import label_value
from costweave.operators.lines import filter_dated_lines, with_dimensions

# 2**14 registers give a distinct count a standard error of 0.8% in at most 16 KB.
HLL_LG_REGISTERS = 14
# A quantile's relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def _distinct_estimate(value: Column) -> Column:
    # Hash the values first because the sketch ignores empty strings.
    hashed = F.when(value.isNotNull(), F.xxhash64(value))
    return F.hll_sketch_estimate(F.hll_sketch_agg(hashed, HLL_LG_REGISTERS))


def approx_line_cost_quantiles(billing: DataFrame) -> DataFrame:
    """Estimate line cost quantiles per SKU and currency, as a guide for alert thresholds."""
    estimates = F.percentile_approx(
        "cost", list(_QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        with_dimensions(billing.filter(F.isnotnull("cost")), "sku_id")
        .groupBy("sku_id", "currency")
        .agg(
            F.count("*").alias("line_count"),
            F.min("cost").alias("min_cost"),
            *[estimates[index].alias(name) for index, name in enumerate(_QUANTILES)],
            F.max("cost").alias("max_cost"),
        )
    )


def approx_label_cardinality(billing: DataFrame) -> DataFrame:
    """Estimate distinct values and projects per label key, to find high-cardinality labels."""
    return (
        with_dimensions(billing, "project_id")
        .select("project_id", F.inline("labels"))
        .filter(F.isnotnull("key"))
        .groupBy(F.col("key").alias("label_key"))
        .agg(
            F.count("*").alias("entry_count"),
            _distinct_estimate(F.col("value")).alias("distinct_values"),
            _distinct_estimate(F.col("project_id")).alias("distinct_projects"),
        )
    )


def approx_active_resources(billing: DataFrame, days: int = 30) -> DataFrame:
    """Estimate each service's distinct billed resources per day and over a trailing window.

    A resource is identified by its project, SKU and `instance` label. The window covers `days`
    days and is a union of daily sketches, so no line is rescanned or duplicated.
    """
    key_columns = [
        F.col("project.id"),
        F.col("sku.id"),
        label_value("labels", ["instance"]),
    ]
    # xxhash64 skips nulls, so include null indicators to distinguish which fields are missing.
    resource_hash = F.xxhash64(
        *key_columns, *[column.isNull() for column in key_columns]
    )
    trailing_window = (
        Window.partitionBy("service_description")
        .orderBy(F.unix_date("usage_date"))
        .rangeBetween(1 - days, 0)
    )
    trailing_sketch = F.hll_union_agg("sketch").over(trailing_window)
    return (
        with_dimensions(
            filter_dated_lines(billing), "usage_date", "service_description"
        )
        .withColumn("resource", resource_hash)
        .groupBy("usage_date", "service_description")
        .agg(
            F.count("*").alias("line_count"),
            F.hll_sketch_agg("resource", HLL_LG_REGISTERS).alias("sketch"),
        )
        .withColumn("resources_1d", F.hll_sketch_estimate("sketch"))
        .withColumn(f"resources_{days}d", F.hll_sketch_estimate(trailing_sketch))
        .drop("sketch")
    )
