"""Billing table maintenance: small-file compaction and retraction of duplicate files."""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costweave.functions.spikes import DEFAULT_RULE, SpikeRule
from costweave.operators.lines import line_totals
from costweave.operators.validation import find_duplicate_files
from costweave.plans.anomaly_scores import add_daily_totals
from costweave.plans.loading import billing_table, read_load_history
from costweave.schema import BILLING_COLUMNS, DAILY_KEYS
from costweave.sources.batch_tables import BatchTable, open_table
from costweave.sources.filesystem import child_names
from costweave.sources.workspace import checkpoint_rows

TARGET_FILE_BYTES = 128 << 20
_RETRACTION = "retract-"
_RETRACTED_SCHEMA = "file_name string, copy_of string"


def file_stats_by_day(table: BatchTable) -> DataFrame:
    """Return the count (`files`) and total size (`bytes`) of active data files per usage date."""
    aggregations = [F.count("*").alias("files"), F.sum("length").alias("bytes")]
    return table.files().groupBy("usage_date").agg(*aggregations)


def compact_billing_table(
    spark: SparkSession, path: str, target_bytes: int = TARGET_FILE_BYTES
) -> int:
    """Compact partitions whose files average under half the target size, and return their count.

    Files are replaced in one atomic commit, so an interruption leaves the data unchanged. This
    requires a billing table written through batch commits, such as those produced by the loaders
    and the deduplicating stream.
    """
    if not child_names(spark, path):
        return 0
    table = open_table(spark, path)
    compacted_days = set()
    if table is None or not set(BILLING_COLUMNS) <= set(table.schema.names):
        raise ValueError(
            f"{path} is not a committed billing table; fill one with append_export"
        )
    max_files = F.ceil(2 * F.col("bytes") / target_bytes)
    target_file_count = F.greatest(
        F.round(F.col("bytes") / target_bytes).cast("long"), F.lit(1)
    )
    # Compacted files are smaller than their combined inputs, so another pass may be needed.
    while True:
        fragmented_partitions = file_stats_by_day(table).filter(
            F.col("files") > max_files
        )
        target_counts_by_day = dict(
            fragmented_partitions.select("usage_date", target_file_count).collect()
        )
        if not target_counts_by_day:
            return len(compacted_days)
        table.merge_files(f"compact-{uuid4().hex}", target_counts_by_day)
        compacted_days.update(target_counts_by_day)


def _get_retraction_paths(table: BatchTable) -> dict[str, str]:
    batches = table.folders_by_key().items()
    return {
        key: f"{batch_dir}/_retracted"
        for key, batch_dir in batches
        if key.startswith(_RETRACTION)
    }


def retracted_files(spark: SparkSession, table_path: str) -> DataFrame:
    """Return each retracted file and the original it duplicates (`copy_of`)."""
    paths = _get_retraction_paths(billing_table(spark, table_path)).values()
    return spark.read.schema(_RETRACTED_SCHEMA).parquet(
        *[f"{path}/files" for path in paths]
    )


def retract_duplicate_files(
    text: DataFrame, table_path: str, scores_path: str, rule: SpikeRule = DEFAULT_RULE
) -> DataFrame:
    """Delete the lines of files reloaded under a new name, and correct the anomaly scores.

    `text` holds the raw lines with line numbers and arrival times. The score table must cover all
    loaded lines. Reversal totals are committed atomically with the deletion, so a rerun recovers
    from a failure between the two table updates. Returns `retracted_files`.
    """
    spark = text.sparkSession
    table = billing_table(spark, table_path)
    loaded_files = read_load_history(spark, table_path).filter("loaded")
    active_files = loaded_files.join(
        retracted_files(spark, table_path), "file_name", "left_anti"
    )
    duplicates = checkpoint_rows(
        find_duplicate_files(text.join(active_files, "file_name", "left_semi"))
    )
    if not duplicates.isEmpty():
        duplicate_totals = line_totals(
            table.read().join(duplicates, "file_name", "left_semi"), *DAILY_KEYS
        )
        measure_columns = [
            name for name in duplicate_totals.columns if name not in DAILY_KEYS
        ]
        reversals = checkpoint_rows(
            duplicate_totals.withColumns(
                {name: -F.col(name) for name in measure_columns}
            )
        )
        affected_days = table.partitions_of(reversals)
        remaining_lines = table.read(affected_days).join(
            duplicates, "file_name", "left_anti"
        )
        with table.replacing(
            f"{_RETRACTION}{uuid4().hex}", remaining_lines, affected_days
        ) as path:
            duplicates.write.parquet(f"{path}/_retracted/files")
            reversals.write.parquet(f"{path}/_retracted/totals")
    for batch_key, path in _get_retraction_paths(table).items():
        add_daily_totals(
            spark.read.parquet(f"{path}/totals"), scores_path, batch_key, rule
        )
    return retracted_files(spark, table_path)
