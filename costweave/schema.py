"""Input table schemas and the key columns shared by the cost views."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_TEXT = StringType()
_NUMBER = DoubleType()
_TIME = TimestampType()


def _record(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


_LABELS = ArrayType(_record(key=_TEXT, value=_TEXT))

# Schema of a billing export line item. All fields are nullable and there is no primary key.
# Labels are an array rather than a map because their keys can be null or duplicated.
BILLING_SCHEMA = _record(
    billing_account_id=_TEXT,
    service=_record(id=_TEXT, description=_TEXT),
    sku=_record(id=_TEXT, description=_TEXT),
    usage_start_time=_TIME,
    usage_end_time=_TIME,
    project=_record(id=_TEXT, name=_TEXT, labels=_LABELS),
    labels=_LABELS,
    cost=_NUMBER,
    currency=_TEXT,
    usage=_record(amount=_NUMBER, unit=_TEXT, pricing_unit=_TEXT),
    credits=ArrayType(_record(name=_TEXT, type=_TEXT, amount=_NUMBER, full_name=_TEXT)),
    export_time=_TIME,
    cost_type=_TEXT,
)
BILLING_COLUMNS = tuple(BILLING_SCHEMA.fieldNames())

TABLE_SCHEMAS: dict[str, StructType | str] = {
    "billing_export": BILLING_SCHEMA,
    "export_files": "file_name string, line_no bigint, arrived_at timestamp, raw_line string",
    "flat_costs": """
        billing_account_id string, usage_start_time timestamp, project_id string,
        project_name string, service_id string, service_description string, sku_id string,
        sku_description string, cost double, currency string, credit_amount double, unit string,
        environment string, cost_center string, managed_by string""",
    "projects": "project_id string, project_name string, environment string, cost_center string",
    "sku_rates": """
        sku_id string, sku_description string, service_id string, service_description string,
        unit string, base_cost double""",
    "alert_log": """
        delivery_id bigint, run_ts timestamp, usage_date date, project_id string,
        service_description string, http_status int""",
    "budgets": """
        budget_id bigint, project_id string, budget_month date, currency string, amount double,
        set_at timestamp""",
    "cost_centers": "cost_center string, parent_cost_center string",
    "exchange_rates": """
        currency string, rate_date date, usd_per_unit double, published_at timestamp""",
    "commitments": """
        commitment_id bigint, billing_account_id string, sku_id string, currency string,
        start_date date, end_date date, daily_amount double, discount double""",
}

# Grain of the daily cost view.
DAILY_KEYS = (
    "usage_date",
    "service_description",
    "project_id",
    "project_name",
    "currency",
)
# Spike detection tracks a series per project and service. Name and currency break same-day ties.
SERIES_KEYS = ("project_id", "service_description")
SERIES_ORDER = ("usage_date", "project_name", "currency")
# Keys of a series with at most one row per day: split by currency, aggregated over project names.
POOLED_SERIES_KEYS = (*SERIES_KEYS, "currency")
# Columns that identify an alert.
ALERT_KEYS = ("usage_date", *SERIES_KEYS)
