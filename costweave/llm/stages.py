"""Corpus pipeline stages. Each maps documents to documents, except the last, which packs sequences.

Documents have the columns `doc_id`, `text`, `lang`, `source` and `n_chars`. Every stage takes the
session, the documents and the data folder, so all share one interface. Nulls in any column and
duplicate rows are allowed. Extra columns are dropped, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costweave.llm.frames import group_key, text_digest
from costweave.llm.language import LanguageHints, fit_language_model, identify_languages
from costweave.llm.mixing import mix_sources
from costweave.llm.near_duplicates import drop_near_duplicates
from costweave.llm.packing import pack_sequences
from costweave.llm.repeats import remove_repeats
from costweave.llm.tokenizer import with_token_counts
from costweave.sources.workspace import checkpoint_rows

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, folder: str
) -> DataFrame:
    """Keep documents whose language is confidently identified, and set `lang` to the prediction.

    The model is trained on the labels in `lang`, with `source` as a proxy for the host. Texts with
    no letters or in an unknown language are dropped; a missing label alone does not drop a row.
    """
    docs = docs.select(*DOCUMENT_COLUMNS)
    id_source_key = group_key(F.col("doc_id").cast("string"), "source").cast("binary")
    keyed_df = docs.withColumn("key", F.concat(text_digest(), id_source_key))
    predictions_df = identify_languages(
        keyed_df.select("key", "source", "text"),
        fit_language_model(docs),
        LanguageHints([F.col("source")]),
    )
    accepted_df = (
        predictions_df.filter("kept")
        .groupBy("key")
        .agg(F.min("language").alias("lang"))
    )
    return keyed_df.drop("lang").join(accepted_df, "key").select(*DOCUMENT_COLUMNS)


def keep_one_of_each_class(
    spark: SparkSession, docs: DataFrame, folder: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the smallest id. Texts with no words are all kept."""
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, folder: str
) -> DataFrame:
    """Remove repeat occurrences of passages of 100 bytes or more, and update `n_chars`.

    Documents reduced to whitespace are dropped. Documents with nothing to remove are unchanged.
    """
    deduped_df = remove_repeats(docs.select(*DOCUMENT_COLUMNS), whole_characters=True)
    is_unchanged = F.col("n_removed") == 0
    remaining_text = F.col("kept").cast("string")
    updates = {
        "text": F.when(is_unchanged, F.col("text")).otherwise(remaining_text),
        "n_chars": F.when(is_unchanged, F.col("n_chars")).otherwise(
            F.length(remaining_text)
        ),
    }
    return (
        deduped_df.filter(is_unchanged | remaining_text.rlike(r"\S"))
        .withColumns(updates)
        .select(*DOCUMENT_COLUMNS)
    )


def even_out_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Resample to a more balanced source mix, using the input's token count as the budget.

    A document sampled twice yields two rows. Null and empty texts have no tokens and are skipped.
    """
    counted_df = checkpoint_rows(with_token_counts(docs.select(*DOCUMENT_COLUMNS)))
    return mix_sources(counted_df).select(*DOCUMENT_COLUMNS)


def pack_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack every document, plus an end token, into sequences that contain no duplicate texts.

    A null or empty text contributes only its end token.
    """
    counted_df = with_token_counts(docs.select("doc_id", "source", "text"))
    lengths_df = counted_df.select(
        "doc_id",
        "source",
        (F.col("n_tokens") + 1).alias("n_tokens"),
        F.when(F.col("n_tokens") > 0, F.xxhash64("text")).alias("cluster_id"),
    )
    return pack_sequences(checkpoint_rows(lengths_df))
