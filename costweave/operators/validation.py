"""Validation of raw export files. Input has one row per line, with `file_name` and `raw_line`."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from costweave.functions.json_lines import (
    STRICT_JSON,
    TIME_COLUMNS,
    is_blank,
    is_json_object,
    is_number,
    unwrap_envelope,
    parse_envelope,
    parse_iso_timestamp,
)
from costweave.functions.money import AMOUNT_LIMIT
from costweave.operators.ranking import with_position
from costweave.schema import BILLING_COLUMNS, BILLING_SCHEMA

NOT_AN_OBJECT = "not_an_object"
WRONG_VALUE = "wrong_value"


def parse_export_lines(raw_lines: DataFrame) -> DataFrame:
    """Parse non-blank lines into the billing columns, adding a `reason` for invalid lines.

    Valid lines are parsed once. Only failures are reparsed, to distinguish malformed JSON from
    invalid field values. Amounts of `AMOUNT_LIMIT` or more and infinite usage are also invalid.
    """
    fields = {name: F.col("_line")[name] for name in BILLING_COLUMNS}
    timestamps = {name: parse_iso_timestamp(fields[name]) for name in TIME_COLUMNS}
    invalid_timestamps = [
        F.when(F.length(fields[name]) <= len("YYYYMMDD"), is_number("raw_line", name))
        | (fields[name].isNotNull() & F.isnull(name))
        for name in TIME_COLUMNS
    ]
    credits = fields["credits"]["amount"]
    max_abs_amount = F.greatest(
        F.abs(fields["cost"]), F.array_max(credits), -F.array_min(credits)
    )
    out_of_range = (max_abs_amount >= AMOUNT_LIMIT) | (
        F.abs(fields["usage"]["amount"]) == float("inf")
    )
    reason = (
        F.when(
            F.isnotnull("_line"),
            F.when(reduce(or_, invalid_timestamps, out_of_range), WRONG_VALUE),
        )
        .when(is_json_object("raw_line"), WRONG_VALUE)
        .otherwise(NOT_AN_OBJECT)
    )
    return (
        raw_lines.filter(~is_blank("raw_line"))
        .withColumn("_envelope", parse_envelope("raw_line"))
        .withColumn("_line", unwrap_envelope("_envelope"))
        .withColumns(fields | timestamps)
        .select(*raw_lines.columns, *BILLING_COLUMNS, reason.alias("reason"))
    )


def build_file_report(parsed: DataFrame) -> DataFrame:
    """Count the total lines (`line_count`) and invalid lines (`bad_lines`) in each file."""
    return parsed.groupBy("file_name").agg(
        F.count("*").alias("line_count"), F.count("reason").alias("bad_lines")
    )


def rejected_files(report: DataFrame) -> DataFrame:
    """Filter the report to files with at least one invalid line."""
    return report.filter(F.col("bad_lines") > 0)


def parse_accepted_lines(raw_lines: DataFrame, report: DataFrame) -> DataFrame:
    """Parse the lines of non-rejected files, without collecting any file into a single task."""
    accepted_lines = raw_lines.join(rejected_files(report), "file_name", "left_anti")
    return parse_export_lines(accepted_lines).drop("raw_line", "reason")


def find_duplicate_files(raw_lines: DataFrame) -> DataFrame:
    """Find files whose lines, in `line_no` order, are identical to those of another file.

    `copy_of` names the original: the earliest by `arrived_at`, with ties broken by name. A file's
    digest combines the hashes of its numbered lines, so no file is collected into a single task.
    """
    lines = raw_lines.select(
        "file_name", "line_no", "arrived_at", F.sha2("raw_line", 256).alias("line")
    )
    lines = with_position(lines, [F.col("file_name"), F.col("line_no")])
    file_offsets = lines.groupBy("file_name").agg(F.min("position").alias("start"))
    line_hash = F.sha2(
        F.concat_ws(":", F.col("position") - F.col("start"), "line"), 256
    )
    hash_parts = [
        F.conv(F.substring(line_hash, pos, 15), 16, 10).cast("long")
        for pos in (1, 16, 31)
    ]
    arrival = F.min("arrived_at")
    files = lines.join(file_offsets, "file_name").groupBy("file_name")
    files = files.agg(
        F.array(F.count("*"), *map(F.bit_xor, hash_parts)).alias("digest"),
        F.struct(arrival.isNull(), arrival, "file_name").alias("arrival"),
    )
    originals = files.groupBy("digest").agg(
        F.min("arrival")["file_name"].alias("copy_of")
    )
    return (
        files.join(originals, "digest")
        .filter("file_name <> copy_of")
        .select("file_name", "copy_of")
    )


def _unknown_fields(names: Column, schema: StructType, prefix: str = "") -> Column:
    unknown = F.array_except(F.coalesce(names, F.array()), F.lit(schema.fieldNames()))
    return F.transform(unknown, lambda name: F.concat(F.lit(prefix), name))


def export_schema_drift(raw_lines: DataFrame) -> DataFrame:
    """Report unknown fields that loading would drop, with their first and last arrival times."""
    struct_schemas = {
        f.name: f.dataType for f in BILLING_SCHEMA if isinstance(f.dataType, StructType)
    }
    map_schema = ", ".join(f"{name} map<string, string>" for name in struct_schemas)
    paths = F.concat(
        _unknown_fields(F.json_object_keys("raw_line"), BILLING_SCHEMA),
        *[
            _unknown_fields(F.map_keys(f"records.{name}"), schema, f"{name}.")
            for name, schema in struct_schemas.items()
        ],
    )
    drifted_paths = F.when(
        (F.array_size("paths") > 0) & is_json_object("raw_line"), F.col("paths")
    )
    return (
        raw_lines.withColumn(
            "records", F.from_json("raw_line", map_schema, STRICT_JSON)
        )
        .withColumn("paths", F.array_distinct(paths))
        .select("file_name", "arrived_at", F.explode(drifted_paths).alias("field_path"))
        .groupBy("field_path")
        .agg(
            F.count("*").alias("line_count"),
            F.count_distinct("file_name").alias("file_count"),
            F.min("arrived_at").alias("first_arrived_at"),
            F.max("arrived_at").alias("last_arrived_at"),
        )
    )
