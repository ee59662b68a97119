"""Tests for the pipeline stages, using a synthetic corpus with one test case per stage."""

from collections import Counter

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

import corpus_pipeline
from costweave.llm.stages import DOCUMENT_COLUMNS
from tests.llm.corpora import generate_text, with_conflicting_columns

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def run_pipeline_stages(spark, docs_df, folder):
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        docs_df = with_conflicting_columns(docs_df, "key", "kept", "n_tokens", "digest")
        stage(spark, docs_df, str(folder)).write.parquet(f"{folder}/{name}")
        docs_df = spark.read.parquet(f"{folder}/{name}")
        assert name == "packing" or tuple(docs_df.columns) == DOCUMENT_COLUMNS
        results[name] = docs_df.collect()
    return results


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    texts = {doc_id: generate_text(doc_id, 200) for doc_id in range(60)}
    passage = " ".join(texts[2].split()[50:110])
    prefix = generate_text("before", 200)
    texts |= {100: None, 101: "", 102: "123 456", 103: texts[0], 104: f"{texts[1]} ka"}
    texts |= {105: f"{prefix}[{passage}]", 106: passage}
    texts |= {107: generate_text("long", 9000), None: generate_text(-1, 9)}
    rows = [
        (
            doc_id,
            text,
            None if doc_id == 5 else "xx",
            None if doc_id in range(6) else "large",
            None,
        )
        for doc_id, text in [*texts.items(), (7, texts[7])]
    ]
    results = run_pipeline_stages(spark, spark.createDataFrame(rows, SCHEMA), tmp_path)
    id_counts = {
        name: Counter(row.doc_id for row in output) for name, output in results.items()
    }

    assert set(texts) - set(id_counts["language_id"]) == {100, 101, 102}
    assert {row.lang for row in results["language_id"]} == {"xx"}
    assert id_counts["language_id"] - id_counts["near_duplicates"] == {
        7: 1,
        103: 1,
        104: 1,
    }
    assert id_counts["near_duplicates"] - id_counts["repeated_passages"] == {106: 1}
    changed = [
        row for row in results["repeated_passages"] if row.text != texts[row.doc_id]
    ]
    assert [(row.text, row.n_chars) for row in changed] == [
        (f"{prefix}[]", len(prefix) + 2)
    ]
    assert all(id_counts["source_mix"][doc_id] == 2 for doc_id in range(6))
    assert len(id_counts["source_mix"]) < len(id_counts["repeated_passages"])
    first_pieces = [row for row in results["packing"] if row.token_start == 0]
    assert Counter(row.doc_id for row in first_pieces) == id_counts["source_mix"]
    assert len({(row.doc_id, row.sequence_id) for row in first_pieces}) == len(
        first_pieces
    )


def test_empty_input_produces_no_sequences(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    packed_df = corpus_pipeline.run(spark, str(tmp_path))
    assert packed_df.count() == 0 and "sequence_id" in packed_df.columns


def test_failed_run_resumes_after_last_completed_stage(spark, tmp_path, monkeypatch):
    calls = []

    def double(spark, docs, folder):
        calls.append("double")
        return docs.union(docs)

    def fail_once(spark, docs, folder):
        calls.append("fail_once")
        should_succeed = (F.col("id") < 0) | F.lit(calls.count("fail_once") > 1)
        return docs.filter(F.assert_true(should_succeed).isNull())

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("first", double), ("second", fail_once)]
    )
    spark.range(3).write.parquet(f"{tmp_path}/documents.parquet")
    with pytest.raises(PySparkException):
        corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/work")
    assert corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/work").count() == 6
    assert calls == ["double", "fail_once", "fail_once"]
