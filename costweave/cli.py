"""Command-line interface for scheduled jobs.

Each command prints one line of JSON on success. Exceptions propagate, so a failed command exits
with an error and never reports a status of `ok`.
"""

import argparse
import inspect
import json
import pkgutil
from collections.abc import Callable, Sequence
from datetime import date, datetime
from functools import partial
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from costweave import queries
from costweave.operators.nesting import nest_billing
from costweave.operators.planning import planned_billing
from costweave.plans import alert_run, anomaly_scores, daily_costs, loading, maintenance
from costweave.plans.consolidation import consolidate_exports
from costweave.plans.dashboard_refresh import refresh_dashboard
from costweave.plans.files_to_alerts import files_to_alerts
from costweave.plans.views import register_cost_views
from costweave.schema import TABLE_SCHEMAS
from costweave.session import start_session
from costweave.sources import jsonl
from costweave.sources.batch_tables import open_table
from costweave.sources.billing_table import write_billing_partitioned
from costweave.sources.catalog import DEFAULT_NAMESPACE
from costweave.sources.tables import read_billing, read_table, scan_billing_exports
from costweave.streaming import alerts, budgets, ingest, sessions, totals
from costweave.streaming.runner import run_available_now, read_billing_stream

_COMMANDS: dict[str, Callable[..., dict | None]] = {}
_STREAMS = {
    "daily-costs": totals.refresh_daily_costs,
    "showback": totals.stream_showback,
    "sliding-spend": totals.stream_sliding_spend,
    "alerts": alerts.incremental_alerts,
    "dedup": ingest.stream_dedup_lines,
    "sessions": sessions.stream_usage_sessions,
}


def _register_command(name: str) -> Callable:
    """Register a command. Required parameters become positional arguments, the rest options."""
    return partial(_COMMANDS.setdefault, name)


def available_reports() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all built-in reports, keyed by name."""
    topics = [
        topic.name for topic in pkgutil.iter_modules(queries.__path__) if topic.ispkg
    ]
    modules = [import_module(f"{queries.__name__}.{topic}") for topic in topics]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _get_option(options: dict, name: str):
    if name not in options:
        raise SystemExit(
            f"Unknown name {name!r}. Choose from: {', '.join(sorted(options))}"
        )
    return options[name]


def _collect_run_summary(result: alert_run.AlertRun) -> dict:
    summary = result.summary().first().asDict()
    return summary | {"details": json.loads(summary["details"])}


def _summarize_rejected_files(spark: SparkSession, table: str) -> dict:
    return {"rejected_files": loading.get_pending_rejected_files(spark, table).count()}


def _get_argument_converter(parameter: inspect.Parameter) -> Callable[[str], object]:
    """Return a converter: `str` for strings, ISO-8601 for dates and times, otherwise JSON."""
    param_type = parameter.annotation
    return (
        str if param_type is str else getattr(param_type, "fromisoformat", json.loads)
    )


@_register_command("report")
def _report(
    spark: SparkSession, name: str, folder: str, output: str, settings: Sequence[str]
) -> None:
    """Write a built-in report to a new Parquet folder. Pass report parameters as NAME=VALUE."""
    report_fn = _get_option(available_reports(), name)
    parameters = dict(list(inspect.signature(report_fn).parameters.items())[2:])
    assignments = (setting.partition("=") for setting in settings)
    kwargs = {
        key: _get_argument_converter(_get_option(parameters, key))(value)
        for key, _, value in assignments
    }
    report_fn(spark, folder, **kwargs).write.parquet(output)


@_register_command("load")
def _load(spark: SparkSession, source: str, table: str) -> dict:
    """Load a folder of JSON Lines files into the billing table, all-or-nothing per file."""
    return {"rejected_files": loading.load_billing_jsonl(spark, source, table).count()}


@_register_command("ingest")
def _ingest(spark: SparkSession, source: str, table: str) -> dict:
    """Ingest files added since the last run and retry previously rejected files."""
    has_retries = not loading.get_pending_rejected_files(spark, table).isEmpty()
    run_available_now(ingest.stream_ingest_billing(spark, source, table))
    if has_retries:
        loading.load_billing_jsonl(spark, source, table)
    return _summarize_rejected_files(spark, table)


@_register_command("salvage")
def _salvage(
    spark: SparkSession, source: str, table: str, quarantine: str, delivery: str
) -> None:
    """Load valid lines from malformed files and quarantine the invalid lines."""
    raw_lines = jsonl.read_numbered_export_text(spark, source)
    loading.quarantine_billing_lines(raw_lines, table, quarantine, delivery)


@_register_command("append")
def _append(spark: SparkSession, export: str, table: str, delivery: str) -> None:
    """Append a Parquet export to the billing table as a single delivery."""
    loading.append_export(read_billing(spark, export), table, delivery)


@_register_command("compact")
def _compact(
    spark: SparkSession, table: str, size: int = maintenance.TARGET_FILE_BYTES
) -> dict:
    """Compact small files in the billing table to an approximate target size in bytes."""
    return {"rewritten_days": maintenance.compact_billing_table(spark, table, size)}


@_register_command("retract")
def _retract(spark: SparkSession, source: str, table: str, scores: str) -> dict:
    """Retract duplicate files, reloaded under a new name, from the billing and score tables."""
    raw_lines = jsonl.read_numbered_export_text(spark, source)
    return {
        "retracted_files": maintenance.retract_duplicate_files(
            raw_lines, table, scores
        ).count()
    }


@_register_command("partition")
def _partition(spark: SparkSession, export: str, table: str) -> None:
    """Append an export to a table partitioned by usage date."""
    write_billing_partitioned(read_billing(spark, export), table)


@_register_command("nest")
def _nest(spark: SparkSession, feed: str, table: str) -> None:
    """Append a flat cost feed to a billing table."""
    write_billing_partitioned(nest_billing(spark.read.parquet(feed)), table)


@_register_command("plan")
def _plan(spark: SparkSession, folder: str, start: date, end: date, table: str) -> None:
    """Append planned billing lines generated from a data folder's projects and rate card."""
    projects = read_table(spark, folder, "projects")
    skus = read_table(spark, folder, "sku_rates")
    write_billing_partitioned(planned_billing(projects, skus, start, end), table)


@_register_command("export")
def _export(
    spark: SparkSession, table: str, output: str, compression: str = "gzip"
) -> None:
    """Write a billing table to a new folder of JSON Lines files."""
    jsonl.export_billing_jsonl(read_billing(spark, table), output, compression)


@_register_command("consolidate")
def _consolidate(spark: SparkSession, export_prefix: str, table: str) -> dict:
    """Deduplicate lines across all exports matching a prefix and write them to a new table."""
    dedup_stats = consolidate_exports(scan_billing_exports(spark, export_prefix), table)
    kept_count, dropped_count = (
        dedup_stats.groupBy().sum("kept_lines", "dropped_lines").first()
    )
    return {"kept_lines": kept_count or 0, "dropped_lines": dropped_count or 0}


@_register_command("publish-views")
def _publish(
    spark: SparkSession, export_prefix: str, namespace: str = DEFAULT_NAMESPACE
) -> dict:
    """Publish the three cost views over all exports matching a prefix."""
    return {
        "views": list(register_cost_views(spark, export_prefix, namespace).values())
    }


@_register_command("publish-table")
def _publish_table(
    spark: SparkSession, table: str, view: str, namespace: str = DEFAULT_NAMESPACE
) -> dict:
    """Publish a catalog view that always reflects the current rows of a job's output table."""
    if (stored_table := open_table(spark, table)) is None:
        raise SystemExit(f"No job has committed a table to {table}")
    return {"view": stored_table.publish(namespace, view)}


@_register_command("dashboard")
def _dashboard(
    spark: SparkSession, table: str, target: str, namespace: str = DEFAULT_NAMESPACE
) -> None:
    """Rebuild all dashboard panel tables and register them in the catalog."""
    refresh_dashboard(spark, table, target, namespace)


@_register_command("alert-run")
def _alert_run(
    spark: SparkSession, export_prefix: str, outbox: str, run_time: datetime
) -> dict:
    """Write an alert message to the outbox for each of the latest anomalies."""
    return _collect_run_summary(
        alert_run.run_daily_alerts(spark, export_prefix, outbox, run_time)
    )


@_register_command("alert-from-scores")
def _alert_from_scores(
    spark: SparkSession, scores: str, outbox: str, run_time: datetime
) -> dict:
    """Run the alert-run check on a stored score table, without reading billing lines."""
    return _collect_run_summary(
        alert_run.run_alerts_from_stored_scores(spark, scores, outbox, run_time)
    )


@_register_command("retry-alerts")
def _retry(
    spark: SparkSession, table: str, log: str, outbox: str, run_time: datetime
) -> dict:
    """Requeue failed alerts from the delivery log that are still valid and due for retry."""
    attempts = spark.read.schema(TABLE_SCHEMAS["alert_log"]).parquet(log)
    retry_queue = alert_run.queue_alert_retries(
        read_billing(spark, table), attempts, outbox, run_time
    )
    return {"queued": retry_queue.count()}


@_register_command("files-to-alerts")
def _files_to_alerts(
    spark: SparkSession,
    source: str,
    target: str,
    run_time: datetime,
    namespace: str = DEFAULT_NAMESPACE,
) -> dict:
    """Ingest new files, publish the views and run the alert check."""
    result = files_to_alerts(spark, source, target, run_time, namespace)
    return _collect_run_summary(result) | _summarize_rejected_files(
        spark, f"{target}/billing"
    )


@_register_command("add-daily-costs")
def _add_daily_costs(
    spark: SparkSession, export: str, table: str, delivery: str
) -> None:
    """Add an export's costs to a daily cost table, creating the table if needed."""
    daily_costs.upsert_daily_costs(read_billing(spark, export), table, delivery)


@_register_command("merge-daily-costs")
def _merge_daily_costs(
    spark: SparkSession, source: str, table: str, delivery: str
) -> dict:
    """Merge a folder of JSON Lines files into a stored daily cost table."""
    rejected_files = daily_costs.merge_daily_costs(
        jsonl.read_export_text(spark, source), table, delivery
    )
    return {"rejected_files": rejected_files.count()}


@_register_command("upsert-scores")
def _upsert_scores(spark: SparkSession, export: str, table: str, delivery: str) -> None:
    """Upsert anomaly scores into a stored table from an export's billing lines."""
    anomaly_scores.upsert_anomaly_scores(read_billing(spark, export), table, delivery)


@_register_command("stream")
def _stream(spark: SparkSession, name: str, source: str, target: str) -> None:
    """Process a stream's backlog: daily-costs, showback, sliding-spend, alerts, dedup or sessions."""
    run_available_now(
        _get_option(_STREAMS, name)(read_billing_stream(spark, source), target)
    )


@_register_command("stream-budgets")
def _stream_budgets(
    spark: SparkSession, source: str, budget_table: str, target: str
) -> None:
    """Update the budget status table with newly arrived billing lines."""

    def read_budgets(session: SparkSession) -> DataFrame:
        return session.read.schema(TABLE_SCHEMAS["budgets"]).parquet(budget_table)

    run_available_now(
        budgets.stream_budget_status(
            read_billing_stream(spark, source), target, read_budgets
        )
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="costweave", description="Cloud-billing jobs on Spark."
    )
    parser.add_argument(
        "--master", help="such as local[8]; leave it out under spark-submit"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, handler in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        _, *parameters = inspect.signature(handler).parameters.values()
        for parameter in parameters:
            converter = _get_argument_converter(parameter)
            if parameter.annotation == Sequence[str]:
                subparser.add_argument(parameter.name, nargs="*")
            elif parameter.default is parameter.empty:
                subparser.add_argument(parameter.name, type=converter)
            else:
                subparser.add_argument(
                    f"--{parameter.name}", type=converter, default=parameter.default
                )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    args = vars(_build_parser().parse_args(argv))
    name = args.pop("command")
    master = args.pop("master")
    spark = SparkSession.getActiveSession() or start_session(
        f"costweave {name}", master
    )
    print(json.dumps({"status": "ok"} | (_COMMANDS[name](spark, **args) or {})))
