"""Tests for rate-card planning, nesting and what-if transformations, individually and chained."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from costweave.functions.labels import resolve_environment
from costweave.operators.anomalies import cost_anomalies, flagged_anomalies
from costweave.operators.costs import daily_cost_by_service
from costweave.operators.dashboard import cost_kpis
from costweave.operators.nesting import nest_billing
from costweave.operators.planning import expand_rate_card, planned_billing
from costweave.operators.scenarios import (
    apply_credit_rule,
    scale_costs,
    matches_service_day,
)
from costweave.schema import BILLING_SCHEMA
from tests.support import (
    billing,
    make_credits,
    line,
    on,
    records,
    rows,
    table,
    make_tags,
)

RATES = {
    "compute": (45, 15),
    "warehouse": (25, 8),
    "storage": (12, 5),
    "serverless": (18, 7),
    "network": (9,),
}


def create_project_and_rate_dfs(spark):
    environments = ["production", "production", "staging", "development"]
    projects = [
        {"project_id": f"p{i}", "environment": env}
        for i, env in enumerate(environments)
    ]
    skus = [
        {
            "sku_id": f"{service}-{cost}",
            "service_description": service,
            "base_cost": cost,
        }
        for service, costs in RATES.items()
        for cost in costs
    ]
    return table(spark, "projects", projects), table(spark, "sku_rates", skus)


def test_injected_spike_is_only_anomaly_in_planned_quarter(spark):
    lines_df = planned_billing(
        *create_project_and_rate_dfs(spark), date(2024, 1, 1), date(2024, 3, 31)
    )
    is_development = resolve_environment() == "development"
    lines_df = scale_costs(
        lines_df, is_development & matches_service_day("compute", date(2024, 3, 26)), 12
    )
    lines_df = apply_credit_rule(lines_df, resolve_environment() == "production", 0.1)
    daily_df = daily_cost_by_service(lines_df)

    assert (lines_df.count(), daily_df.count()) == (3276, 1820)
    assert rows(cost_kpis(daily_df), "total_gross_cost", "total_credits") == [
        (33079.2, -1274)
    ]
    assert [row[:-1] for row in rows(flagged_anomalies(cost_anomalies(daily_df)))] == [
        (date(2024, 3, 26), "p3", None, "compute", 144, 10.2857, 1300, "red")
    ]


def test_transformations_preserve_export_schema_and_existing_credits(spark):
    lines_df = billing(
        spark,
        [
            line(0, 20),
            line(1, 20.0005, credits=None),
            line(2, 30, credits=make_credits(-1)),
        ],
    )
    credited_df = apply_credit_rule(lines_df, F.lit(True), 0.1)
    assert rows(credited_df.select("credits.amount")) == [
        ([],),
        ([-2.0001],),
        ([-1, -3],),
    ]
    scaled_df = scale_costs(lines_df, F.lit(True), 2)
    nested_df = nest_billing(lines_df.select("cost"))
    for df in (credited_df, scaled_df, nested_df):
        assert df.schema.simpleString() == BILLING_SCHEMA.simpleString()


def test_nesting_preserves_existing_export_columns(spark):
    labels = make_tags(("team", "blue"))
    flat_df = billing(spark, [line(labels=labels, cost_type="tax")]).select(
        "labels", "cost_type"
    )
    (record,) = records(nest_billing(flat_df))
    assert (record["labels"], record["cost_type"], record["credits"]) == (
        labels,
        "tax",
        [],
    )


def test_expand_rate_card_rejects_end_date_before_start_date(spark):
    with pytest.raises(ValueError):
        expand_rate_card(*create_project_and_rate_dfs(spark), on(5), on(4))
