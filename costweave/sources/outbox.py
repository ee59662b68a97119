"""Outbox table that stores alert messages for delivery by a separate sender.

Sending from inside a Spark task would duplicate the message on every task retry.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from costweave.sources.batch_tables import BatchTable
from costweave.sources.workspace import cached

MESSAGE_SCHEMA = """
    usage_date date, project_id string, project_name string, service_description string,
    net_cost decimal(27,4), avg_cost_past_7_days decimal(27,4), percentage_increase decimal(30,2),
    severity string, color bigint, run_ts timestamp, payload string"""


def outbox_table(spark: SparkSession, path: str, by_day: bool = False) -> BatchTable:
    """Return the outbox table at `path`. Each run that produces alerts appends one batch.

    Messages from batch runs have a `position` column. Streaming jobs set `by_day`, which omits it
    and partitions by `usage_date`, so they can look up previously sent alerts for specific dates.
    """
    if by_day:
        return BatchTable(spark, path, StructType.fromDDL(MESSAGE_SCHEMA), "usage_date")
    return BatchTable(
        spark, path, StructType.fromDDL(f"position int, {MESSAGE_SCHEMA}")
    )


def write_alert_outbox(messages: DataFrame, path: str, run_key: str) -> None:
    """Append a run's messages atomically and idempotently. The `position` column is optional."""
    outbox = outbox_table(messages.sparkSession, path)
    if outbox.has(run_key):
        return
    if "position" not in messages.columns:
        messages = messages.withColumn("position", F.lit(None))
    with cached(messages):
        if messages.count():
            outbox.append(run_key, messages)
