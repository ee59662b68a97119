"""Build chat alerts from flagged anomalies and track their delivery."""

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from costweave.functions.dates import as_utc, usage_date
from costweave.operators.anomalies import (
    ALERT_COLUMNS,
    BASELINE,
    anomaly_sort_order,
    with_severity,
)
from costweave.operators.joins import join_null_safe
from costweave.operators.ranking import with_position
from costweave.schema import ALERT_KEYS

# HTTP status codes that indicate successful delivery to the chat service.
DELIVERED_STATUSES = (200, 204)
RETRY_AFTER = timedelta(hours=24)
DISPLAY_COLUMNS = (
    "date_text",
    "project_text",
    "service_text",
    "cost_text",
    "baseline_text",
    "increase_text",
)
_KEEP_NULLS = {"ignoreNullFields": "false"}


@dataclass(frozen=True)
class MessageTemplate:
    """Static content of an alert message. `captions` label the six `DISPLAY_COLUMNS`, in order."""

    username: str = "Costweave"
    avatar_url: str = ""
    title: str = "Cost spike"
    description: str = "A service cost much more than its recent daily average."
    footer: str = "Daily cost check"
    captions: tuple[str, ...] = (
        "Day",
        "Project",
        "Service",
        "Net cost",
        "Usual cost",
        "Rise",
    )


DEFAULT_TEMPLATE = MessageTemplate()


def _format_text(name: str) -> Column:
    return F.coalesce(F.col(name).cast("string"), F.lit("None"))


def _format_fixed_point(name: str, scale: int) -> Column:
    return F.col(name).cast(f"decimal(30,{scale})").cast("string")


def alert_fields(alerts: DataFrame) -> DataFrame:
    """Add the six `DISPLAY_COLUMNS`, formatted with chat markup."""
    values = (
        _format_text("usage_date"),
        F.format_string("`%s`", _format_text("project_id")),
        F.col("service_description"),
        F.format_string("**$%s USD**", _format_fixed_point("net_cost", 2)),
        F.format_string("$%s USD", _format_fixed_point(BASELINE, 2)),
        F.format_string("**+%s%%**", _format_fixed_point("percentage_increase", 1)),
    )
    return alerts.withColumns(dict(zip(DISPLAY_COLUMNS, values, strict=True)))


def _json_object(**fields: Column | str | bool) -> Column:
    return F.struct(*[F.lit(value).alias(name) for name, value in fields.items()])


def alert_payloads(
    alerts: DataFrame, run_ts: datetime, template: MessageTemplate = DEFAULT_TEMPLATE
) -> DataFrame:
    """Add the display columns, `run_ts` and `payload`, the JSON body of a chat webhook request.

    `alerts` must have a `color` column. The run timestamp is passed in so that task and job
    retries produce identical payloads.
    """
    run_ts = as_utc(run_ts)
    fields = [
        _json_object(name=caption, value=F.col(column), inline=True)
        for caption, column in zip(template.captions, DISPLAY_COLUMNS, strict=True)
    ]
    embed = _json_object(
        title=template.title,
        description=template.description,
        color=F.col("color"),
        fields=F.array(*fields),
        footer=_json_object(text=template.footer),
        timestamp=run_ts.isoformat().replace("+00:00", "Z"),
    )
    body = _json_object(
        username=template.username,
        avatar_url=template.avatar_url,
        embeds=F.array(embed),
    )
    return alert_fields(alerts).withColumns(
        {"run_ts": F.lit(run_ts), "payload": F.to_json(body, _KEEP_NULLS)}
    )


def alert_run_summary(ranked_alerts: DataFrame) -> DataFrame:
    """Aggregate a run's alerts into one row of `status`, `anomalies_count` and JSON `details`.

    The input is expected to be small.
    """
    sorted_alerts = F.sort_array(
        F.collect_list(F.struct("position", F.struct(*ALERT_COLUMNS).alias("alert")))
    )
    return ranked_alerts.agg(
        F.when(F.count("*") == 0, "ok").otherwise("alert_triggered").alias("status"),
        F.count("*").alias("anomalies_count"),
        F.to_json(sorted_alerts.getField("alert"), _KEEP_NULLS).alias("details"),
    )


def _was_delivered() -> Column:
    return F.col("http_status").isin(*DELIVERED_STATUSES)


def filter_delivered(alert_log: DataFrame) -> DataFrame:
    """Filter the alert log to successful delivery attempts."""
    return alert_log.filter(_was_delivered())


def new_alerts(alerts: DataFrame, reported: DataFrame) -> DataFrame:
    """Return alerts whose (date, project, service) key has not already been reported."""
    reported_keys = reported.select(*ALERT_KEYS).distinct()
    return join_null_safe(alerts, reported_keys, ALERT_KEYS, "left_anti")


def deduplicate_alerts(alerts: DataFrame) -> DataFrame:
    """Keep the largest percentage increase per alert key, ignoring project name and currency."""
    dedup_window = Window.partitionBy(*ALERT_KEYS).orderBy(
        F.desc("percentage_increase"), F.desc("net_cost"), "project_name", BASELINE
    )
    return (
        alerts.withColumn("_no", F.row_number().over(dedup_window))
        .filter("_no = 1")
        .drop("_no")
    )


def alert_delivery_audit(alert_log: DataFrame, scored: DataFrame) -> DataFrame:
    """Report each logged alert's attempts, deliveries, delay and whether it is still flagged."""
    delivery_stats = alert_log.groupBy(*ALERT_KEYS).agg(
        F.count("*").alias("attempts"),
        F.count_if(_was_delivered()).alias("deliveries"),
        F.min(F.when(_was_delivered(), F.col("run_ts"))).alias("first_delivered_at"),
    )
    flagged = scored.filter("is_anomaly").select(*ALERT_KEYS, "is_anomaly").distinct()
    return join_null_safe(delivery_stats, flagged, ALERT_KEYS, "left").select(
        *delivery_stats.columns,
        F.datediff(usage_date("first_delivered_at"), "usage_date").alias("delay_days"),
        F.col("is_anomaly").isNotNull().alias("flagged_now"),
    )


def get_due_retries(
    alert_log: DataFrame,
    scored: DataFrame,
    run_ts: datetime,
    retry_delay: timedelta = RETRY_AFTER,
) -> DataFrame:
    """Return undelivered, still-flagged alerts last attempted at least `retry_delay` ago.

    Rows are ranked in anomaly report order and include the attempt count and the latest result.
    """
    last_attempt = F.max(F.struct("run_ts", "delivery_id", "http_status"))
    attempt_aggs = {
        "attempts": F.count("*"),
        "last_attempt_at": last_attempt["run_ts"],
        "last_status": last_attempt["http_status"],
    }
    is_due = (F.count_if(_was_delivered()) == 0) & (
        last_attempt["run_ts"] <= as_utc(run_ts) - retry_delay
    )
    attempt_stats = alert_log.groupBy(*ALERT_KEYS).agg(
        is_due.alias("is_due"),
        *[value.alias(name) for name, value in attempt_aggs.items()],
    )
    row_number = F.row_number().over(
        Window.partitionBy(*ALERT_KEYS).orderBy(*anomaly_sort_order())
    )
    flagged = (
        scored.filter("is_anomaly").withColumn("place", row_number).filter("place = 1")
    )
    due_alerts = join_null_safe(flagged, attempt_stats.filter("is_due"), ALERT_KEYS)
    retry_queue = with_position(due_alerts, anomaly_sort_order())
    return with_severity(retry_queue).select(
        "position", *ALERT_COLUMNS, "severity", "color", *attempt_aggs
    )
