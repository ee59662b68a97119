"""Pipeline from raw documents to packed training sequences, persisting each stage as Parquet."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from costweave.llm import stages
from costweave.llm.tables import read_corpus_table, read_or_build_table
from costweave.sources.workspace import new_workspace

STAGES = [
    ("language_id", stages.keep_known_languages),
    ("near_duplicates", stages.keep_one_of_each_class),
    ("repeated_passages", stages.cut_repeated_passages),
    ("source_mix", stages.even_out_sources),
    ("packing", stages.pack_documents),
]


def run(spark: SparkSession, sf_dir: str, workspace: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the packed sequences.

    Each stage reads the previous stage's output from shared storage, so losing an executor only
    affects the current stage. Pass the `workspace` of an interrupted run over the same documents
    to resume after its last completed stage.
    """
    workspace = workspace or new_workspace(spark, "corpus-pipeline")
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = read_or_build_table(
            spark, f"{workspace}/{name}", partial(stage, spark, docs, sf_dir)
        )
    return docs
