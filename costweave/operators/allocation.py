"""Cost allocation: untagged spend, label quality checks, fallback allocation and chargeback."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costweave.functions.columns import coalesce_zero, sum_where
from costweave.functions.labels import (
    COST_CENTER_KEYS,
    ENVIRONMENT_KEYS,
    MANUAL,
    UNALLOCATED,
    label_value,
)
from costweave.functions.money import (
    net_micros,
    percentage,
    sum_micros,
    integer_quotient,
)
from costweave.operators.joins import join_null_safe
from costweave.operators.lines import net_totals, with_dimensions
from costweave.operators.ranking import with_position
from costweave.sources.workspace import checkpoint_rows

_AUDITED_LABELS = {"environment": ENVIRONMENT_KEYS, "cost_center": COST_CENTER_KEYS}


def untagged_spend(
    allocation: DataFrame, by: Sequence[str] = ("project_id",)
) -> DataFrame:
    """Aggregate spend that is missing an environment, cost centre or managed-by label."""
    no_environment = F.col("environment") == UNALLOCATED
    no_cost_center = F.col("cost_center") == UNALLOCATED
    is_manual = F.col("managed_by") == MANUAL
    return (
        allocation.groupBy(*by)
        .agg(
            coalesce_zero(F.sum("net_cost")).alias("net_cost"),
            sum_where(no_environment, "net_cost").alias("no_environment_cost"),
            sum_where(no_cost_center, "net_cost").alias("no_cost_center_cost"),
            sum_where(is_manual, "net_cost").alias("manual_cost"),
            sum_where(no_environment | no_cost_center | is_manual, "net_cost").alias(
                "untagged_cost"
            ),
        )
        .withColumn("untagged_pct", percentage("untagged_cost", "net_cost"))
    )


def cost_by_label(billing: DataFrame) -> DataFrame:
    """Aggregate spend by label and currency, counting each line item once per distinct label."""
    line_items = with_dimensions(billing, "project_id").withColumn("net", net_micros())
    return (
        line_items.select(
            "*", F.inline(F.array_distinct("labels")).alias("label_key", "label_value")
        )
        .filter(F.isnotnull("label_key"))
        .groupBy("label_key", "label_value", "currency")
        .agg(
            F.count("*").alias("line_count"),
            F.count_distinct("project_id").alias("project_count"),
            sum_micros("net").alias("net_cost"),
        )
    )


def _label_audit_struct(keys: Sequence[str]) -> Column:
    """Build a struct of line item values, misspelling flag and project value for the alias keys."""
    # A case or whitespace variant only counts as misspelt when no key matches exactly.
    is_missing = ~F.coalesce(
        F.arrays_overlap("labels.key", F.lit(list(keys))), F.lit(False)
    )
    has_variant = F.exists("labels.key", lambda key: F.lower(F.trim(key)).isin(*keys))
    return F.struct(
        F.filter("labels", lambda label: label.key.isin(*keys))["value"].alias(
            "values"
        ),
        (is_missing & has_variant).alias("misspelt"),
        label_value("project.labels", keys).alias("of_project"),
    )


def _label_issue_counts(dimension: str) -> Column:
    values = F.col(f"{dimension}.values")
    first_value = F.get(values, 0)
    return F.struct(
        F.lit(dimension).alias("dimension"),
        F.count("*").alias("line_count"),
        F.count_if(F.array_min(values) != F.array_max(values)).alias("conflicting"),
        F.count_if(first_value.isNull() & F.array_max(values).isNotNull()).alias(
            "masked"
        ),
        F.count_if(f"{dimension}.misspelt").alias("misspelt"),
        F.count_if(first_value != F.col(f"{dimension}.of_project")).alias(
            "against_project"
        ),
    )


def label_conflicts(billing: DataFrame) -> DataFrame:
    """Count line items with label quality issues per project and allocation dimension.

    `conflicting` items have multiple distinct values, `masked` items have a null first value and a
    later non-null one, `misspelt` items have only a case or whitespace variant of the key, and
    `against_project` items have a value that differs from the project label.
    """
    audit_columns = {
        name: _label_audit_struct(keys) for name, keys in _AUDITED_LABELS.items()
    }
    return (
        with_dimensions(billing, "project_id")
        .withColumns(audit_columns)
        .groupBy("project_id")
        .agg(F.array(*map(_label_issue_counts, audit_columns)).alias("counts"))
        .select("project_id", F.inline("counts"))
    )


def allocation_with_fallback(billing: DataFrame, projects: DataFrame) -> DataFrame:
    """Allocate monthly cost to cost centres by line label, then project label, then registry."""

    def null_if_unallocated(cost_center: Column) -> Column:
        return F.when(cost_center != UNALLOCATED, cost_center)

    labelled = billing.withColumns(
        {
            "by_line": null_if_unallocated(label_value("labels", COST_CENTER_KEYS)),
            "by_project": null_if_unallocated(
                label_value("project.labels", COST_CENTER_KEYS)
            ),
        }
    )
    # Aggregate before joining the registry so that large projects do not skew the join.
    totals = net_totals(
        labelled, "usage_month", "currency", "project_id", "by_line", "by_project"
    )
    registry = projects.select(
        "project_id", null_if_unallocated(F.col("cost_center")).alias("by_registry")
    )
    cost_center = F.coalesce("by_line", "by_project", "by_registry", F.lit(UNALLOCATED))
    source = (
        F.when(F.col("by_line").isNotNull(), "line")
        .when(F.col("by_project").isNotNull(), "project")
        .when(F.col("by_registry").isNotNull(), "registry")
        .otherwise("none")
    )
    return (
        totals.join(registry, "project_id", "left")
        .groupBy(
            "usage_month",
            "currency",
            cost_center.alias("cost_center"),
            source.alias("source"),
        )
        .agg(
            F.sum("line_count").alias("line_count"), F.sum("net_cost").alias("net_cost")
        )
    )


def chargeback_unallocated(billing: DataFrame) -> DataFrame:
    """Distribute each month's unallocated spend across cost centres, exact to the cent.

    Cost centres with positive direct spend receive a pro rata share by the largest remainder
    method: shares are truncated to whole cents, and leftover cents go to the largest remainders.
    """
    group_keys = ("usage_month", "currency")
    direct_cents = F.col("direct_cents")
    is_unallocated = F.col("cost_center") == UNALLOCATED
    weight = F.when(~is_unallocated & (direct_cents > 0), direct_cents).otherwise(0)

    net_cents = F.round(F.col("net_cost") * 100).cast("long").alias("direct_cents")
    center_totals = net_totals(billing, *group_keys, "cost_center")
    direct_costs = checkpoint_rows(
        center_totals.select(*group_keys, "cost_center", net_cents)
    )
    cost_pools = direct_costs.groupBy(*group_keys).agg(
        sum_where(is_unallocated, direct_cents).alias("pool"),
        F.sum(weight).alias("total_weight"),
    )
    share_numerator = F.abs("pool").cast("decimal(19,0)") * weight
    quotas = join_null_safe(direct_costs, cost_pools, group_keys).withColumns(
        {
            "whole": integer_quotient(share_numerator, F.col("total_weight")).cast(
                "long"
            ),
            "cut_off": F.try_mod(share_numerator, "total_weight"),
        }
    )

    # Rank with a range sort: a window would be skewed when most cost centres share a currency.
    ranked = with_position(
        quotas, [*map(F.asc, group_keys), F.desc("cut_off"), F.asc("cost_center")]
    )
    leftover_cents = F.abs(F.max("pool")) - F.sum("whole")
    rank_cutoffs = ranked.groupBy(*group_keys).agg(
        (F.min("position") + leftover_cents).alias("first_without")
    )
    abs_share = F.col("whole") + (F.col("position") < F.col("first_without")).cast(
        "long"
    )
    shared_cents = (
        F.when(F.col("total_weight") == 0, 0)
        .when(is_unallocated, -direct_cents)
        .when(F.col("pool") < 0, -abs_share)
        .otherwise(abs_share)
    )
    return join_null_safe(ranked, rank_cutoffs, group_keys).select(
        *direct_costs.columns,
        shared_cents.alias("shared_cents"),
        (direct_cents + shared_cents).alias("charged_cents"),
    )
