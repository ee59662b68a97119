"""Tests for every corpus query on empty tables and tables of all-null or identical values."""

import json

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from costweave.llm import queries
from costweave.llm.__main__ import main
from tests.llm.corpora import generate_text

TEXT = generate_text("alike", 80)
N_ROWS = 60
# Table name -> (ID column, constant value for each remaining column).
TABLES = {
    "documents": (
        "doc_id",
        {"text": TEXT, "lang": "xx", "source": "s", "n_chars": len(TEXT)},
    ),
    "labels": ("doc_id", {"quality": 1, "toxic": 1}),
    "pages": ("page_id", {"url": "http://a.example/", "html": f"<p>{TEXT}</p>"}),
    "embeddings": ("vec_id", {"embedding": [0.5, -0.25]}),
}
CLASHING_COLUMNS = (
    "kept",
    "score",
    "n_tokens",
    "digest",
    "key",
    "row",
    "start",
    "vector",
    "rank",
)
# Query -> expected row counts for (all-null values, identical values).
ROW_COUNTS = {
    queries.packed_sequences: (N_ROWS, N_ROWS),
    queries.repeated_passages: (N_ROWS, N_ROWS),
    queries.quality_verdicts: (N_ROWS, N_ROWS),
    queries.similar_documents: (N_ROWS, N_ROWS),
    queries.toxicity_scores: (N_ROWS, N_ROWS),
    queries.stored_token_ids: (N_ROWS, N_ROWS),
    queries.nearest_vectors: (0, 2 * queries.NUM_NEIGHBOURS),
    queries.corpus_languages: (2 * N_ROWS, 2 * N_ROWS),
    queries.source_mix: (0, N_ROWS),
    queries.archived_pages: (N_ROWS, N_ROWS),
}
parametrize_queries = pytest.mark.parametrize(
    "query", ROW_COUNTS, ids=lambda query: query.__name__
)


def write_tables(folder, n_rows, with_values):
    for name, (id_column, values) in TABLES.items():
        columns = {id_column: pa.array(range(n_rows), pa.int64())}
        for column, value in values.items():
            constant_array = pa.array([value] * n_rows, pa.scalar(value).type)
            columns[column] = (
                constant_array if with_values else pa.nulls(n_rows, constant_array.type)
            )
        columns |= dict.fromkeys(CLASHING_COLUMNS, pa.repeat("other", n_rows))
        pq.write_table(pa.table(columns), folder / f"{name}.parquet")
    return str(folder)


@parametrize_queries
def test_query_returns_no_rows_for_empty_tables(spark, tmp_path, query):
    assert query(spark, write_tables(tmp_path, 0, with_values=False)).collect() == []


@parametrize_queries
def test_query_handles_all_null_values(spark, tmp_path, query):
    rows = query(spark, write_tables(tmp_path, N_ROWS, with_values=False)).collect()
    assert len(rows) == ROW_COUNTS[query][0]
    assert not any("other" in tuple(row) for row in rows)


@parametrize_queries
def test_query_handles_identical_values(spark, tmp_path, query):
    rows = query(spark, write_tables(tmp_path, N_ROWS, with_values=True)).collect()
    assert len(rows) == ROW_COUNTS[query][1]
    assert not any("other" in tuple(row) for row in rows)


def test_cli_writes_report_and_fails_if_output_exists(spark, tmp_path, capsys):
    argv = [
        "repeated_passages",
        write_tables(tmp_path, 3, with_values=True),
        f"{tmp_path}/cut",
    ]
    main(argv)
    assert json.loads(capsys.readouterr().out) == {"status": "ok", "rows": 3}
    assert spark.read.parquet(argv[-1]).filter("n_removed = n_bytes").count() == 2
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        main(argv)
