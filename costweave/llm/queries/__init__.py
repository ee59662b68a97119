"""Queries that run each corpus operator on a full table in a data folder, with default settings."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costweave.llm.language import (
    PREDICTION_COLUMNS,
    LanguageHints,
    fit_language_model,
    identify_languages,
)
from costweave.llm.mixing import mix_sources
from costweave.llm.near_duplicates import near_duplicate_classes
from costweave.llm.quality import evaluate_quality
from costweave.llm.repeats import remove_repeats
from costweave.llm.search import build_block_index, quantize, top_k
from costweave.llm.stages import pack_documents
from costweave.llm.tables import read_corpus_table
from costweave.llm.token_shards import read_token_shards, write_token_shards
from costweave.llm.tokenizer import with_token_counts
from costweave.llm.toxicity import fit_toxicity, score_toxicity
from costweave.llm.warc import read_warc, resolve_revisits, write_warc
from costweave.llm.web import declared_language, page_language_hints, visible_text
from costweave.sources.workspace import checkpoint_rows, new_workspace

END_ID = 2
TOXICITY_THRESHOLD = 0.7
VECTOR_SCALE = 256
QUERY_STRIDE = 50
NUM_NEIGHBOURS = 5


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's placement in 4,096-token sequences, keeping duplicates separate."""
    return pack_documents(spark, read_corpus_table(spark, folder, "documents"), folder)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's repeated-text counts and the SHA-256 of its deduplicated text."""
    docs = read_corpus_table(spark, folder, "documents").select("doc_id", "text")
    return remove_repeats(docs).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's statistics and whether it is typical of its language and source."""
    quality_df = evaluate_quality(read_corpus_table(spark, folder, "documents"))
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    distance = F.round("distance", 4).alias("distance")
    return quality_df.select("doc_id", *count_columns, "base_failed", "kept", distance)


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate cluster and its number of linked documents."""
    return near_duplicate_classes(read_corpus_table(spark, folder, "documents"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity and count toxic passages, holding out a third of the labels."""
    docs = read_corpus_table(spark, folder, "documents").select("doc_id", "text")
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)
    model = fit_toxicity(
        docs, read_corpus_table(spark, folder, "labels").filter(~is_held_out)
    )
    return score_toxicity(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        F.size("passages").alias("n_passages"),
    )


def stored_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Write token shards and read back each document's offset, token count and CRC-32."""
    shards_path = new_workspace(spark, "token-shards")
    write_token_shards(
        read_corpus_table(spark, folder, "documents"), shards_path, END_ID
    )
    tokens_df = read_token_shards(spark, shards_path)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top five other embeddings by inner product for every fiftieth embedding."""
    embeddings = read_corpus_table(spark, folder, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantize("embedding", VECTOR_SCALE).alias("vector")
    )
    queries = vectors.filter(F.col("vec_id") % QUERY_STRIDE == 0).toDF(
        "query_id", "vector"
    )
    return top_k(build_block_index(vectors), queries, NUM_NEIGHBOURS)


def corpus_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Identify the language of every document and page. Each row has a `doc_id` or a `page_id`.

    Pages use their markup and URL as hints, and documents use their source. A document's `lang`
    is used only to train the text model.
    """
    docs = read_corpus_table(spark, folder, "documents")
    pages = read_corpus_table(spark, folder, "pages").select(
        "page_id",
        "url",
        declared_language("html").alias("declared_language"),
        visible_text("html").alias("text"),
    )
    model = fit_language_model(docs)
    doc_predictions = identify_languages(
        docs.select("doc_id", "source", "text"), model, LanguageHints([F.col("source")])
    )
    page_predictions = identify_languages(
        pages, model, page_language_hints("url", F.col("declared_language"))
    )
    predictions = doc_predictions.unionByName(
        page_predictions, allowMissingColumns=True
    )
    predictions = predictions.withColumn("confidence", F.round("confidence", 6))
    return predictions.select(
        "doc_id", "page_id", *PREDICTION_COLUMNS, "declared_language"
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Sample a corpus-sized data mixture with rebalanced sources."""
    docs = read_corpus_table(spark, folder, "documents").select(
        "doc_id", "source", "text"
    )
    return mix_sources(checkpoint_rows(with_token_counts(docs).drop("text")))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write the pages as WARC archives and read back each page's record metadata."""
    warc_path = new_workspace(spark, "warc")
    write_warc(read_corpus_table(spark, folder, "pages"), warc_path, datetime.now(UTC))
    records = resolve_revisits(
        checkpoint_rows(read_warc(spark, warc_path, with_content=False))
    )
    refers_to = F.col("original_page_id").alias("refers_to")
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", refers_to
    )
