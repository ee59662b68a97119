"""Conform flat cost feeds to the export schema so that every cost view works on them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costweave.functions.dates import SECONDS_PER_DAY, shift_timestamp
from costweave.functions.labels import pack_labels
from costweave.schema import BILLING_SCHEMA


def credit_entry(name: str, credit_type: str, amount: Column) -> Column:
    """Build a struct for a line's `credits` array."""
    return F.struct(
        F.lit(name).alias("name"),
        F.lit(credit_type).alias("type"),
        amount.cast("double").alias("amount"),
        F.lit(name).alias("full_name"),
    )


def nest_billing(feed: DataFrame) -> DataFrame:
    """Convert each flat row to a billing line that covers one day from `usage_start_time`.

    `environment`, `cost_center` and `managed_by` become labels and `credit_amount` a credit.
    Missing columns are null, and columns whose names match the export schema pass through.
    """

    def column_or_null(name: str, data_type: str = "string") -> Column:
        return (F.col(name) if name in feed.columns else F.lit(None)).cast(data_type)

    def build_entity_struct(entity: str) -> Column:
        return F.struct(
            *[
                column_or_null(f"{entity}_{field}").alias(field)
                for field in ("id", "description")
            ]
        )

    credit = column_or_null("credit_amount", "double")
    end_time = shift_timestamp(
        column_or_null("usage_start_time", "timestamp"), SECONDS_PER_DAY - 1
    )
    derived = {
        "service": build_entity_struct("service"),
        "sku": build_entity_struct("sku"),
        "usage_end_time": end_time,
        "project": F.struct(
            column_or_null("project_id").alias("id"),
            column_or_null("project_name").alias("name"),
            pack_labels(environment=column_or_null("environment")).alias("labels"),
        ),
        "labels": pack_labels(
            env=column_or_null("environment"),
            cost_center=column_or_null("cost_center"),
            managed_by=column_or_null("managed_by"),
        ),
        "usage": F.struct(
            column_or_null("usage_amount", "double").alias("amount"),
            column_or_null("unit").alias("unit"),
            column_or_null("unit").alias("pricing_unit"),
        ),
        "credits": F.array_compact(
            F.array(
                F.when(credit.isNotNull(), credit_entry("Feed credit", "OTHER", credit))
            )
        ),
        "export_time": end_time,
        "cost_type": F.lit("regular"),
    }
    missing = {
        name: value for name, value in derived.items() if name not in feed.columns
    }
    return feed.withColumns(missing).to(BILLING_SCHEMA)
