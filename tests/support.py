"""Test data builders and result comparison helpers."""

import json
import math
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import UTC, date, datetime, timedelta
from fractions import Fraction
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from costweave.schema import BILLING_SCHEMA, TABLE_SCHEMAS

# Day 0 of the tests is a Monday.
START = datetime(2024, 1, 1, tzinfo=UTC)


def at(day: float, **offset: float) -> datetime:
    return START + timedelta(days=day, **offset)


def on(day: int) -> date:
    return at(day).date()


def make_tags(*pairs: tuple) -> list[dict]:
    return [{"key": key, "value": value} for key, value in pairs]


def make_credits(*amounts: float | None, kind: str | None = "PROMO") -> list[dict]:
    return [
        {"name": "c", "type": kind, "amount": amount, "full_name": None}
        for amount in amounts
    ]


def line(
    day=0, cost=10.0, project_id="p", service_name="s", sku_id="k", **columns
) -> dict:
    """Build a one-hour billing line. Keyword arguments override any column by name."""
    start = None if day is None else at(day)
    return {
        "billing_account_id": "account",
        "service": {"id": f"id-{service_name}", "description": service_name},
        "sku": {"id": sku_id, "description": "item"},
        "usage_start_time": start,
        "usage_end_time": start and start + timedelta(hours=1),
        "project": {"id": project_id, "name": "Project", "labels": []},
        "labels": [],
        "cost": cost,
        "currency": "USD",
        "usage": {"amount": 1.0, "unit": "hours", "pricing_unit": "hours"},
        "credits": [],
        "export_time": start and start + timedelta(hours=2),
        "cost_type": "regular",
    } | columns


def make_daily_lines(*costs: float | None, **columns) -> list[dict]:
    """Build one billing line per day, starting at day 0."""
    return [line(day, cost, **columns) for day, cost in enumerate(costs)]


def to_arrow_table(name: str, records: list[dict]) -> pa.Table:
    schema = TABLE_SCHEMAS.get(name, BILLING_SCHEMA)
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def table(spark: SparkSession, name: str, records: list[dict]) -> DataFrame:
    return spark.createDataFrame(to_arrow_table(name, records))


def billing(spark: SparkSession, lines: list[dict]) -> DataFrame:
    return table(spark, "billing_export", lines)


def write_table(folder: Path, name: str, records: list[dict]) -> str:
    """Write `<name>.parquet`. Unknown table names default to the billing schema."""
    folder.mkdir(parents=True, exist_ok=True)
    pq.write_table(to_arrow_table(name, records), folder / f"{name}.parquet")
    return str(folder / f"{name}.parquet")


def as_json(record: dict | str) -> str:
    return (
        record
        if isinstance(record, str)
        else json.dumps(record, default=datetime.isoformat)
    )


def write_jsonl(folder: Path, name: str, records: list[dict | str]) -> None:
    folder.mkdir(parents=True, exist_ok=True)
    (folder / name).write_text(
        "".join(f"{as_json(r)}\n" for r in records), encoding="utf-8"
    )


def sort_rows(values: Iterable[tuple]) -> list[tuple]:
    """Sort rows with nulls first."""
    return sorted(values, key=lambda row: [(value is not None, value) for value in row])


def rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect all or the given columns as sorted row tuples, converting decimals to floats."""
    arrow_table = result if isinstance(result, pa.Table) else result.toArrow()
    values = []
    for column in arrow_table.select(columns or arrow_table.column_names).columns:
        convert = float if pa.types.is_decimal(column.type) else lambda value: value
        values.append(
            [None if value is None else convert(value) for value in column.to_pylist()]
        )
    return sort_rows(zip(*values, strict=True))


def records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def records_match(actual: list[dict], expected: list[dict]) -> bool:
    """Return whether two lists contain the same nested records, ignoring record order."""
    return sorted(map(as_json, actual)) == sorted(map(as_json, expected))


def run_sql(folder: str, sql: str) -> pa.Table:
    with duckdb.connect() as conn:
        for path in Path(folder).glob("*.parquet"):
            conn.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        return conn.sql(sql).to_arrow_table()


def assert_tables_equal(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, within floating-point tolerance."""
    assert [(f.name, f.type.id) for f in actual.schema] == [
        (f.name, f.type.id) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    for row, expected_row in zip(rows(actual), rows(expected), strict=True):
        assert row == expected_row or all(map(_is_close, row, expected_row)), (
            row,
            expected_row,
        )


def _is_close(value, wanted) -> bool:
    if isinstance(value, float) and isinstance(wanted, float):
        return math.isclose(value, wanted, rel_tol=1e-13)
    return value == wanted


def round_half_up(value: Fraction, scale: int) -> Fraction:
    """Round exactly to `scale` decimal places, with ties rounded away from zero."""
    magnitude = Fraction(math.floor(abs(value) * 10**scale + Fraction(1, 2)), 10**scale)
    return magnitude if value >= 0 else -magnitude


def get_physical_plan(df: DataFrame) -> str:
    return df._sc._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


@contextmanager
def written_plans() -> Iterator[list[str]]:
    """Capture the physical plan of every DataFrame written as Parquet within the block."""
    plans = []
    original_write = DataFrameWriter.parquet

    def write_spy(writer: DataFrameWriter, *args, **kwargs) -> None:
        plans.append(get_physical_plan(writer._df))
        original_write(writer, *args, **kwargs)

    with patch.object(DataFrameWriter, "parquet", write_spy):
        yield plans


def count_billing_line_shuffles(plans: list[str]) -> int:
    """Count the Exchange nodes in the plans that shuffle full billing lines."""
    nodes = [node for plan in plans for node in plan.split("\n\n")]
    return sum(") Exchange\n" in node and "cost_type#" in node for node in nodes)
