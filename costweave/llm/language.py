"""Bayesian language identification from document text and origin metadata.

The posterior P(L | all) is proportional to:

    P(L | host) * P(text | L) * P(declared language | L) * P(suffix | L)

Only the text model needs labels. The other three factors are estimated from the corpus by summing
the text posteriors per host, domain, declared language and suffix. This downweights unreliable
hints, such as a site template that declares English on pages in every language.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from costweave.llm.arrays import matrix_to_list_array, lengths_to_offsets, run_sums
from costweave.llm.frames import group_key
from costweave.llm.text import (
    LETTER_BYTES,
    flatten_bytes,
    text_chunks,
    with_text_columns,
)
from costweave.sources.workspace import checkpoint_rows

UNDETERMINED = "und"
MAX_LANGUAGES = 256
TRIGRAM_BITS = 16
# Fraction of a language's trigrams assumed to be foreign (names, quotations, code).
FOREIGN_SHARE = 0.05
# Prior weights for the declared language and country suffix; corpus evidence can override them.
DECLARED_LANGUAGE_WEIGHT = 0.8
SUFFIX_WEIGHT = 0.5
# Country-code domain suffixes, grouped by the majority language of their pages.
COUNTRY_SUFFIXES = {
    "de": ("at", "de"),
    "en": ("au", "ie", "nz", "uk", "us"),
    "es": ("ar", "cl", "es", "mx", "pe"),
    "fr": ("fr",),
    "it": ("it",),
    "ja": ("jp",),
    "ko": ("kr",),
    "nl": ("nl",),
    "pl": ("pl",),
    "pt": ("br", "pt"),
    "ru": ("ru",),
    "zh": ("cn", "tw"),
}
PREDICTION_COLUMNS = ("language", "confidence", "text_language", "kept")

_BUCKETS = 1 << TRIGRAM_BITS
_LETTERS = np.where(LETTER_BYTES, np.arange(256), 0).astype(np.uint32)
_SALT_BUCKETS = 128


@dataclass(frozen=True)
class LanguageModel:
    """Per-language log-probabilities of hashed byte trigrams.

    The last language is `UNDETERMINED`, which has a uniform trigram distribution. It scores
    highest on texts that match no other language.
    """

    languages: tuple[str, ...]
    log_probabilities: np.ndarray

    def likelihoods(self, texts: pa.Array) -> np.ndarray:
        """Return normalized language likelihoods for each text, or zeros if it has no letters."""
        trigrams, offsets = _hash_trigrams(texts)
        sums = [
            run_sums(row.take(trigrams), offsets, np.float64)
            for row in self.log_probabilities
        ]
        # Each byte appears in three trigrams and would otherwise be counted three times.
        log_likelihoods = np.column_stack(sums) / 3
        scores = np.exp(log_likelihoods - log_likelihoods.max(axis=1, keepdims=True))
        return (
            scores / scores.sum(axis=1, keepdims=True) * (np.diff(offsets) > 0)[:, None]
        )


@dataclass(frozen=True)
class LanguageHints:
    """Optional, nullable metadata columns that hint at a row's language.

    `hosts` is ordered from coarse to fine, such as a domain followed by a host within it.
    """

    hosts: Sequence[Column] = ()
    declared: Column | None = None
    suffix: Column | None = None


def _hash_trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket of the trigram around each letter byte, and the per-text offsets."""
    data, offsets = flatten_bytes(pc.utf8_lower(texts))
    letters = _LETTERS.take(data)
    before, after = np.zeros((2, len(data) + 1), np.uint32)
    before[1:], after[:-1] = letters, letters
    before[offsets] = after[offsets] = 0
    is_letter = letters != 0
    codes = (before[:-1] << 16 | letters << 8 | after[1:])[is_letter]
    buckets = codes * np.uint32(0x9E3779B1) >> (32 - TRIGRAM_BITS)
    return buckets.astype(np.intp), lengths_to_offsets(run_sums(is_letter, offsets))


def fit_language_model(
    docs: DataFrame, docs_per_language: int = 10_000
) -> LanguageModel:
    """Fit a model on `text` and `lang`, hash-sampling about `docs_per_language` rows per language.

    The sample is deduplicated, and rows missing either value are ignored. If no rows remain, the
    model classifies every text as undetermined. More than `MAX_LANGUAGES` distinct labels is
    treated as invalid input and raises `ValueError`.
    """
    labelled = docs.select("lang", "text").filter(F.col("lang") != UNDETERMINED)
    doc_counts = labelled.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect()
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"Found more than {MAX_LANGUAGES} languages")
    trigram_counts = {}
    if doc_counts:
        n_docs = F.create_map(*map(F.lit, chain.from_iterable(doc_counts)))[
            F.col("lang")
        ]
        sample = labelled.filter(
            F.pmod(F.xxhash64("text"), n_docs) < docs_per_language
        ).distinct()
        counts = sample.mapInArrow(
            _count_trigrams, "lang string, bucket long, count long"
        )
        counts = (
            counts.groupBy("lang", "bucket")
            .agg(F.sum("count").alias("count"))
            .toArrow()
        )
        for language in sorted(counts["lang"].unique().to_pylist()):
            lang_rows = counts.filter(pc.equal(counts["lang"], language))
            trigram_counts[language] = np.bincount(
                lang_rows["bucket"], lang_rows["count"], _BUCKETS
            )
    trigram_counts[UNDETERMINED] = np.ones(_BUCKETS)
    frequencies = np.array([row / row.sum() for row in trigram_counts.values()])
    probabilities = (1 - FOREIGN_SHARE) * frequencies + FOREIGN_SHARE / _BUCKETS
    return LanguageModel(
        tuple(trigram_counts), np.log(probabilities).astype(np.float32)
    )


def _count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for labels, all_texts in (batch.columns for batch in batches):
        for language in labels.unique():
            texts = all_texts.filter(pc.equal(labels, language))
            counts = sum(
                np.bincount(_hash_trigrams(texts[chunk])[0], minlength=_BUCKETS)
                for chunk in text_chunks(texts)
            )
            buckets = np.flatnonzero(counts)
            yield pa.record_batch(
                {
                    "lang": pa.repeat(language, len(buckets)),
                    "bucket": buckets,
                    "count": counts[buckets],
                }
            )


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    hints: LanguageHints = LanguageHints(),
    min_confidence: float = 0.8,
    accepted: Sequence[str] | None = None,
    smoothing: float = 10.0,
) -> DataFrame:
    """Replace `text` with the predicted `language`, its `confidence`, `text_language` and `kept`.

    `text_language` is the prediction from the text alone. `kept` is true if the confidence is at
    least `min_confidence` and the language is in `accepted` (by default, all trained languages).
    Each host level is smoothed towards its parent level, and the top level towards the corpus,
    using a pseudocount of `smoothing` documents. Hint priors are leave-one-out estimates.

    Texts that are null, empty or contain no letters are undetermined with confidence 0. Long texts
    are not truncated. Null hints are ignored, and ties go to the language that sorts first. Other
    columns are preserved, duplicate rows get the same prediction, and empty input returns no rows.
    """
    hint_cols = {f"host_{i}": host for i, host in enumerate(hints.hosts)}
    hint_cols |= {"declared": hints.declared, "suffix": hints.suffix}
    hint_cols = {name: hint for name, hint in hint_cols.items() if hint is not None}
    df = docs.select(
        F.struct("*")
        .withField("language", F.lit(UNDETERMINED))
        .dropFields("text")
        .alias("row"),
        *(hint.cast("string").alias(name) for name, hint in hint_cols.items()),
        F.pmod(F.xxhash64(F.monotonically_increasing_id()), _SALT_BUCKETS).alias(
            "lane"
        ),
        "text",
    )
    df = with_text_columns(
        df,
        "text",
        "own array<double>",
        lambda texts: [matrix_to_list_array(model.likelihoods(texts))],
    )
    scored = checkpoint_rows(df.drop("text"))

    n_languages = len(model.languages)
    counts = np.array(scored.agg(_array_sum("own", n_languages)).first()[0], float)
    counts = np.nan_to_num(counts) + smoothing / n_languages
    corpus_prior = F.lit((counts / counts.sum()).tolist())
    languages = F.lit(list(model.languages))
    df = scored.withColumn("belief", corpus_prior)
    for name in hint_cols:
        df = _with_hint_totals(df, scored, name, n_languages)
        if name.startswith("host"):
            posterior = _smooth_shares(F.col("belief"), smoothing)
        else:
            hint_probs = _smooth_shares(
                _hint_prior(name, languages, corpus_prior), smoothing
            )
            posterior = F.zip_with(
                "belief", F.zip_with(hint_probs, corpus_prior, _divide), _multiply
            )
        posterior = F.when(F.col(name).isNull(), F.col("belief")).otherwise(posterior)
        df = df.withColumn("belief", posterior).drop("totals", "others")
    df = df.withColumn("belief", F.zip_with("belief", "own", _multiply))

    language = _most_likely_language("belief", languages)
    confidence = F.coalesce(
        F.try_divide(F.array_max("belief"), _sum_elements("belief")), F.lit(0.0)
    )
    accepted_languages = model.languages[:-1] if accepted is None else accepted
    is_accepted = language.isin(*accepted_languages) & (confidence >= min_confidence)
    prediction = (
        language,
        confidence,
        _most_likely_language("own", languages),
        is_accepted,
    )
    row = F.col("row")
    for name, value in zip(PREDICTION_COLUMNS, prediction, strict=True):
        row = row.withField(name, value)
    return df.select(row.alias("row")).select("row.*")


def _with_hint_totals(
    df: DataFrame, scored: DataFrame, hint: str, n_languages: int
) -> DataFrame:
    """Add `totals` (summed text posteriors per hint value) and `others` (count of other rows).

    The aggregation and join are salted on `lane`, and only partial sums are combined per key. This
    handles skew where a single host or suffix accounts for most of the corpus.
    """
    salted = scored.groupBy(group_key(hint).alias("key"), "lane")
    salted = salted.agg(_array_sum("own", n_languages).alias("sums"))
    key_window = Window.partitionBy("key")
    totals = F.array(
        *(F.sum(F.col("sums")[i]).over(key_window) for i in range(n_languages))
    )
    salted = salted.select("key", "lane", totals.alias("totals"))
    salted = salted.withColumn(
        "others", F.greatest(_sum_elements("totals") - 1, F.lit(0.0))
    )
    return (
        df.withColumn("key", group_key(hint)).join(salted, ["key", "lane"]).drop("key")
    )


def _smooth_shares(prior: Column, weight: float) -> Column:
    """Return the hint value's leave-one-out language distribution, smoothed towards `prior`."""
    counts = F.zip_with(
        "totals", "own", lambda total, prob: F.greatest(total - prob, F.lit(0.0))
    )
    return F.zip_with(
        counts,
        prior,
        lambda count, prob: (count + weight * prob) / (F.col("others") + weight),
    )


def _hint_prior(hint: str, languages: Column, corpus_prior: Column) -> Column:
    """Return the prior language distribution implied by a declared language or suffix."""
    if hint == "declared":
        hinted_lang, weight = F.col(hint), DECLARED_LANGUAGE_WEIGHT
    else:
        pairs = [
            (suffix, code)
            for code, group in COUNTRY_SUFFIXES.items()
            for suffix in group
        ]
        lang_by_suffix = F.create_map(*map(F.lit, chain.from_iterable(pairs)))
        hinted_lang, weight = (
            F.try_element_at(lang_by_suffix, F.col(hint)),
            SUFFIX_WEIGHT,
        )
    weighted_prior = F.zip_with(
        languages,
        corpus_prior,
        lambda code, prob: (1 - weight) * prob
        + F.when(code == hinted_lang, weight).otherwise(0.0),
    )
    return F.when(F.array_contains(languages, hinted_lang), weighted_prior).otherwise(
        corpus_prior
    )


def _most_likely_language(scores: str, languages: Column) -> Column:
    best = F.element_at(
        languages, F.array_position(scores, F.array_max(scores)).cast("int")
    )
    return F.when(F.array_max(scores) > 0, best).otherwise(UNDETERMINED)


def _array_sum(name: str, size: int) -> Column:
    return F.array(*(F.sum(F.col(name)[i]) for i in range(size)))


def _sum_elements(name: str) -> Column:
    return F.aggregate(name, F.lit(0.0), lambda total, value: total + value)


def _multiply(one: Column, other: Column) -> Column:
    return one * other


def _divide(one: Column, other: Column) -> Column:
    return one / other
