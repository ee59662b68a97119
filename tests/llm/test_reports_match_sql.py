"""Tests for corpus reports that have a SQL specification, compared with DuckDB results."""

import duckdb
import pytest

from costweave.llm import queries
from costweave.llm.tables import read_corpus_table
from costweave.queries.specification import (
    load_specification_sql,
    list_reports_with_sql,
)
from tests.llm.corpora import to_multiset

EDGE_CASE_ROWS = {
    "pages": [
        (900, None, None),
        (901, "u", ""),
        (None, "u", "é"),
        *[(902, "u", "é")] * 2,
    ],
    "embeddings": [
        (900, None, 1),
        (950, [0.0] * 64, None),
        (1000, [float("nan")] * 64, 1),
        (1001, [None] * 64, 1),
        (None, [1.0] * 64, 1),
    ],
}


@pytest.fixture(scope="module")
def odd_folder(spark, sample_folder, tmp_path_factory):
    folder = tmp_path_factory.mktemp("corpus")
    for name, rows in EDGE_CASE_ROWS.items():
        df = read_corpus_table(spark, sample_folder, name)
        df = df.union(spark.createDataFrame(rows, df.schema))
        df.write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


@pytest.mark.parametrize("name", list_reports_with_sql(queries.__name__))
def test_report_matches_sql_specification(spark, odd_folder, name):
    connection = duckdb.connect()
    for table in EDGE_CASE_ROWS:
        connection.read_parquet(f"{odd_folder}/{table}.parquet/*.parquet").create_view(
            table
        )
    expected = connection.sql(load_specification_sql(queries.__name__, name))
    actual_df = getattr(queries, name)(spark, odd_folder)
    assert actual_df.columns == expected.columns
    assert to_multiset(actual_df) == to_multiset(expected.fetchall())
