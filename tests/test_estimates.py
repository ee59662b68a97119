"""Tests that approximate reports match exact results within their error bounds."""

from bisect import bisect_left, bisect_right

from pyspark.sql import functions as F

from costweave.functions.labels import pack_labels
from costweave.operators import sketches
from costweave.queries import allocation, quality, trends
from tests.support import billing, line, rows, run_sql


def is_near(estimate: int, exact: int) -> bool:
    return abs(estimate - exact) <= max(2, 0.05 * exact)


def test_cost_quantiles(spark, folder):
    sql = """SELECT sku.id, currency, list(cost ORDER BY cost) FROM billing_export
             WHERE cost IS NOT NULL GROUP BY ALL"""
    actual = rows(quality.approx_line_cost_quantiles(spark, folder))
    for (*keys, costs), row in zip(rows(run_sql(folder, sql)), actual, strict=True):
        assert (*row[:4], row[7]) == (*keys, len(costs), costs[0], costs[-1])
        for quantile, estimate in zip((0.5, 0.9, 0.99), row[4:7], strict=True):
            assert estimate in costs
            assert bisect_left(costs, estimate) <= (quantile + 0.01) * len(costs) + 1
            assert bisect_right(costs, estimate) >= (quantile - 0.01) * len(costs) - 1


def test_label_cardinality(spark, folder):
    sql = """SELECT tag.key, count(*), count(DISTINCT tag.value), count(DISTINCT project.id)
             FROM (SELECT project, unnest(labels) AS tag FROM billing_export)
             WHERE tag.key IS NOT NULL GROUP BY ALL"""
    actual = rows(allocation.approx_label_cardinality(spark, folder))
    for row, exact in zip(actual, rows(run_sql(folder, sql)), strict=True):
        assert row[:2] == exact[:2] and all(map(is_near, row[2:], exact[2:]))


def test_high_cardinality_label_estimate_is_within_tolerance(spark):
    df = billing(spark, [line()]).withColumn(
        "no", F.explode(F.sequence(F.lit(1), F.lit(10**5)))
    )
    df = df.withColumn(
        "labels", pack_labels(run=F.col("no").cast("string"), blank=F.lit(""))
    )
    blank_row, run_row = rows(
        sketches.approx_label_cardinality(df.repartition(4)), "distinct_values"
    )
    assert blank_row == (1,) and is_near(*run_row, 10**5)


def test_active_resources(spark, folder):
    sql = """
        WITH billed AS (
            SELECT make_timestamp(epoch_us(usage_start_time))::DATE AS day,
                service.description AS service,
                [project.id, sku.id, [l.value FOR l IN labels IF l.key = 'instance'][1]] AS resource
            FROM billing_export WHERE day IS NOT NULL)
        SELECT day, service, count(*), count(DISTINCT resource),
            (SELECT count(DISTINCT resource) FROM billed AS past
             WHERE past.service IS NOT DISTINCT FROM billed.service
                AND billed.day - past.day BETWEEN 0 AND 29)
        FROM billed GROUP BY day, service"""
    actual = rows(trends.approx_active_resources(spark, folder))
    for row, exact in zip(actual, rows(run_sql(folder, sql)), strict=True):
        assert (
            row[:3] == exact[:3]
            and all(map(is_near, row[3:], exact[3:]))
            and min(row[3:]) >= 1
        )
