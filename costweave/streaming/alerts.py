"""Streaming job that alerts once per anomaly, as soon as the lines causing it arrive."""

from collections.abc import Callable
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from costweave.functions.spikes import DEFAULT_RULE, SpikeRule
from costweave.operators.alerts import (
    DEFAULT_TEMPLATE,
    MessageTemplate,
    alert_payloads,
    new_alerts,
    deduplicate_alerts,
)
from costweave.operators.anomalies import flagged_anomalies
from costweave.operators.lines import select_dimensions_and_amounts
from costweave.plans.anomaly_scores import (
    latest_score_changes,
    read_anomaly_scores,
    upsert_anomaly_scores,
)
from costweave.schema import DAILY_KEYS
from costweave.sources.outbox import outbox_table
from costweave.streaming.runner import for_each_batch


def incremental_alerts(
    billing: DataFrame,
    path: str,
    rule: SpikeRule = DEFAULT_RULE,
    template: MessageTemplate = DEFAULT_TEMPLATE,
    clock: Callable[[], datetime] = lambda: datetime.now(UTC),
) -> DataStreamWriter:
    """Upsert anomaly scores into `path/scores` and append new alerts to `path/outbox`.

    Each micro-batch reads the stored days around its lines and the alerts for the days it flags.
    The outbox is append-only: an alert remains even if late data clears its anomaly.
    """

    def process_batch(batch_df: DataFrame, batch_key: str) -> None:
        spark = batch_df.sparkSession
        upsert_anomaly_scores(batch_df, f"{path}/scores", batch_key, rule)
        flagged = flagged_anomalies(latest_score_changes(spark, f"{path}/scores"))
        outbox = outbox_table(spark, f"{path}/outbox", by_day=True)
        if days := outbox.partitions_of(flagged):
            unsent_alerts = new_alerts(deduplicate_alerts(flagged), outbox.read(days))
            outbox.append(batch_key, alert_payloads(unsent_alerts, clock(), template))

    return for_each_batch(
        select_dimensions_and_amounts(billing, *DAILY_KEYS), path, process_batch
    )


def read_sent_alerts(spark: SparkSession, path: str) -> DataFrame:
    """Read all alerts written to the stream's outbox."""
    return outbox_table(spark, f"{path}/outbox", by_day=True).read()


def read_current_anomalies(spark: SparkSession, path: str) -> DataFrame:
    """Read the currently flagged anomalies, based on all lines processed so far."""
    return flagged_anomalies(read_anomaly_scores(spark, f"{path}/scores"))
