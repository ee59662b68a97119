"""Toxic passage detection and document scoring using high-scoring segments of word log-odds.

Averaging over a long text dilutes a few abusive sentences. Segments detect them at any position,
and an extreme-value distribution corrects for the extra chance matches in longer texts.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costweave.llm.arrays import (
    to_list_array,
    flatten_list_array,
    lengths_to_offsets,
    offsets_to_run_ids,
    run_start_mask,
)
from costweave.llm.near_duplicates import band_hashes
from costweave.llm.segments import ExtremeValueLaw, Segment, maximal_segments
from costweave.llm.text import (
    LETTER_BYTES,
    Words,
    flatten_bytes,
    remap_vocabulary,
    split_words,
    text_chunks,
    with_text_columns,
)
from costweave.sources.workspace import checkpoint_rows

MAX_LABELLED = 50_000
MAX_WORDS = 50_000
# Words that are too rare to score individually back off to prefixes of these lengths.
STEM_LENGTHS = (5, 4)
# Limits on data collected during fitting: (toxic text, candidate word) pairs, and segments per text.
MAX_OCCURRENCES = 5_000_000
CALIBRATION_SEGMENTS = 16
# Words overrepresented in toxic texts are selected as candidates at this false discovery rate.
# Each must then be the best explanation for at least this many toxic texts.
FALSE_DISCOVERY_RATE = 0.05
MIN_EXPLAINED_TEXTS = 0.75

PASSAGE_TYPE = pa.struct(
    {
        "start": pa.int64(),
        "end": pa.int64(),
        "log_odds": pa.float64(),
        "p_value": pa.float64(),
    }
)
SCORE_SCHEMA = (
    "score double, surprise double, "
    "passages array<struct<start: long, end: long, log_odds: double, p_value: double>>"
)
# Non-ASCII punctuation to trim from both ends of a word.
_PUNCTUATION = "¡¿«»‘’“”„…–— "
_COUNT_BYTES = 4 << 20
_EM_ITERATIONS = 3
_PRIOR_SEGMENTS = 10
# Isolated matches of one word have identical scores, which would fit an infinitely steep tail.
_MAX_DECAY = 2.0


@dataclass(frozen=True)
class ToxicityModel:
    """Log-odds for lexicon words, a default for all other words, and segment calibration parameters.

    A document's score is `sigmoid(intercept + slope * log1p(surprise))`.
    """

    words: pa.Array
    log_odds: np.ndarray
    other_log_odds: float
    law: ExtremeValueLaw = ExtremeValueLaw(1.0, 1.0)
    intercept: float = 0.0
    slope: float = 0.0

    def segments(self, words: Words) -> dict[int, list[Segment]]:
        """Return the maximal segments, as word positions, of each text with a lexicon match."""
        lexicon_ids = _look_up(words, self.words)
        hits = np.flatnonzero(lexicon_ids >= 0)
        # Words between two hits all have the same score, so collapse each gap into one scan step.
        gap_scores = (np.diff(hits, prepend=-1) - 1) * self.other_log_odds
        step_scores = np.column_stack([gap_scores, self.log_odds[lexicon_ids[hits]]])
        hit_offsets = hits.searchsorted(words.offsets)
        segments_by_text = {}
        for text_id in np.flatnonzero(np.diff(hit_offsets)).tolist():
            hit_slice = slice(hit_offsets[text_id], hit_offsets[text_id + 1])
            segments_by_text[text_id] = [
                Segment(hits[hit_slice][first // 2], hits[hit_slice][last // 2], score)
                for first, last, score in maximal_segments(
                    step_scores[hit_slice].ravel().tolist()
                )
            ]
        return segments_by_text


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, significance: float = 0.05
) -> DataFrame:
    """Add a `score` from 0 to 1, the underlying `surprise`, and all significant `passages`.

    Each passage holds its UTF-8 byte range in `text`, its log-odds and its p-value. Texts are scored
    independently and in full, with no shuffle; other columns pass through unread. A null or empty
    text has no passages and scores the same as a text with no lexicon matches.
    """

    def score_texts(texts: pa.Array) -> list:
        data, offsets = flatten_bytes(texts)
        words = _extract_normalized_words(data, offsets)
        surprise = np.zeros(len(texts))
        passages = [[] for _ in range(len(texts))]
        for text_id, segments in model.segments(words).items():
            n_words = words.offsets[text_id + 1] - words.offsets[text_id]
            surprise[text_id] = model.law.surprise(
                [segment.score for segment in segments], n_words
            )
            for first, last, log_odds in segments:
                if (p_value := model.law.p_value(log_odds, n_words)) <= significance:
                    byte_range = (
                        words.starts[first] - offsets[text_id],
                        words.ends[last] - offsets[text_id],
                    )
                    passages[text_id].append((*byte_range, log_odds, p_value))
        scores = _sigmoid(model.intercept + model.slope * np.log1p(surprise))
        return [scores, surprise, pa.array(passages, pa.list_(PASSAGE_TYPE))]

    return with_text_columns(docs, "text", SCORE_SCHEMA, score_texts)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    prior: float = 1.0,
    max_labelled: int = MAX_LABELLED,
) -> ToxicityModel:
    """Fit a model on a hash-based sample of up to `max_labelled` `labels` (`doc_id`, `toxic`).

    The Dirichlet prior adds a pseudocount of `prior` to each word, split between the two classes in
    proportion to their sizes, which shrinks the log-odds of rare words towards zero.

    Null ids and labels are ignored. Conflicting labels are resolved by majority vote, with ties
    treated as toxic. Exact duplicates count once, as do near duplicates with the same MinHash. If
    either class has no examples, the model gives every text the same score.
    """
    is_toxic = (F.avg(F.col("toxic").cast("int")) >= 0.5).alias("toxic")
    train_labels_df = (
        labels.select("doc_id", "toxic").dropna().groupBy("doc_id").agg(is_toxic)
    )
    train_labels_df = train_labels_df.orderBy(F.xxhash64("doc_id")).limit(max_labelled)
    train_df = docs.select("doc_id", "text").join(
        F.broadcast(train_labels_df), "doc_id"
    )
    train_df = with_text_columns(
        train_df,
        "text",
        "sketch array<long>",
        lambda texts: [band_hashes(texts, 5, 1, 2)],
    )
    train_df = train_df.groupBy("sketch", "toxic").agg(F.min("text").alias("text"))
    train_df = checkpoint_rows(train_df.drop("sketch"))
    return _calibrate_model(_fit_word_model(train_df, prior), train_df)


def _extract_normalized_words(data: np.ndarray, offsets: np.ndarray) -> Words:
    words = split_words(data, offsets, LETTER_BYTES)
    return remap_vocabulary(
        words, pc.utf8_trim(pc.utf8_lower(words.vocabulary), _PUNCTUATION)
    )


def _expand_word_forms(vocabulary: pa.Array) -> list[pa.Array]:
    """Return the full words, followed by progressively shorter stems ending in an asterisk."""
    stems = [
        pc.utf8_replace_slice(vocabulary, length, 1 << 40, "*")
        for length in STEM_LENGTHS
    ]
    return [vocabulary, *stems]


def _look_up(words: Words, lexicon: pa.Array) -> np.ndarray:
    """Return the lexicon index of each word's longest matching form, or -1 if none matches."""
    lexicon_ids = pc.coalesce(
        *(pc.index_in(form, lexicon) for form in _expand_word_forms(words.vocabulary))
    )
    return lexicon_ids.fill_null(-1).to_numpy()[words.codes]


def _distinct_text_word_pairs(
    text_ids: np.ndarray, codes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (text index, word code) pairs in sorted order."""
    pairs = np.sort(text_ids << 32 | codes)
    return np.divmod(pairs[run_start_mask(pairs)], 1 << 32)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each form's term and document frequencies by class, with totals under a null word."""
    for batch in batches:
        for chunk in (batch[part] for part in text_chunks(batch["text"], _COUNT_BYTES)):
            words = _extract_normalized_words(*flatten_bytes(chunk["text"]))
            is_toxic = chunk["toxic"].to_numpy(zero_copy_only=False)
            forms = [
                remap_vocabulary(words, form)
                for form in _expand_word_forms(words.vocabulary)
            ]
            word_counts, *stem_counts = (
                _class_counts(form, is_toxic) for form in forms
            )
            totals = {
                name: word_counts[name].to_numpy().sum()
                for name in word_counts.column_names[1:]
            }
            yield from (
                word_counts,
                *stem_counts,
                pa.RecordBatch.from_pylist([totals], word_counts.schema),
            )


def _class_counts(words: Words, is_toxic: np.ndarray) -> pa.RecordBatch:
    occurrences = (offsets_to_run_ids(words.offsets), words.codes)
    columns = {"word": words.vocabulary.cast(pa.string())}
    for unit, (text_ids, codes) in (
        ("uses", occurrences),
        ("texts", _distinct_text_word_pairs(*occurrences)),
    ):
        for label, in_class in (("toxic", is_toxic), ("clean", ~is_toxic)):
            counts = np.bincount(
                codes[in_class[text_ids]], minlength=len(words.vocabulary)
            )
            columns[f"{label}_{unit}"] = counts
    return pa.record_batch(columns)


def _fit_word_model(train_df: DataFrame, prior: float) -> ToxicityModel:
    count_cols = ("toxic_uses", "clean_uses", "toxic_texts", "clean_texts")
    counts_df = train_df.mapInArrow(
        _count_words, f"word string, {' long, '.join(count_cols)} long"
    )
    counts_df = counts_df.groupBy("word").agg(
        *(F.sum(name).alias(name) for name in count_cols)
    )
    counts_df = checkpoint_rows(counts_df.filter("toxic_texts > 1 OR word IS NULL"))
    totals = next(iter(counts_df.filter("word IS NULL").collect()), None)
    if totals is None or not (totals.toxic_uses and totals.clean_uses):
        return ToxicityModel(pa.array([], pa.large_string()), np.zeros(0), -1.0)

    base_rate = totals.toxic_texts / (totals.toxic_texts + totals.clean_texts)
    scored_df = counts_df.withColumn(
        "evidence", _log_likelihood_ratio(base_rate)
    ).dropna()
    candidates = (
        scored_df.orderBy(F.desc("evidence"), "word").limit(MAX_WORDS).toArrow()
    )
    # Apply the Benjamini-Hochberg procedure, using exp(-evidence) as a bound on each p-value.
    thresholds = np.log(
        counts_df.count() / FALSE_DISCOVERY_RATE / np.arange(1, len(candidates) + 1)
    )
    candidates = candidates[
        : np.flatnonzero(candidates["evidence"].to_numpy() >= thresholds).max(
            initial=-1
        )
        + 1
    ]
    candidates = candidates.filter(
        candidates["toxic_texts"].to_numpy().cumsum() <= MAX_OCCURRENCES
    )
    candidates = candidates.filter(
        _estimate_explained_texts(train_df, candidates) >= MIN_EXPLAINED_TEXTS
    )

    pseudo_rate = prior / (totals.toxic_uses + totals.clean_uses)
    toxic_rates = candidates["toxic_uses"].to_numpy() / totals.toxic_uses + pseudo_rate
    clean_rates = candidates["clean_uses"].to_numpy() / totals.clean_uses + pseudo_rate
    other_toxic_rate, other_clean_rate = np.maximum(
        1 - np.sum([toxic_rates, clean_rates], axis=1), pseudo_rate
    )
    other_log_odds = math.log(other_toxic_rate / other_clean_rate)
    lexicon = candidates["word"].combine_chunks().cast(pa.large_string())
    return ToxicityModel(
        lexicon, np.log(toxic_rates / clean_rates), min(other_log_odds, -pseudo_rate)
    )


def _log_likelihood_ratio(base_rate: float) -> Column:
    """Return the binomial log-likelihood ratio for a word being overrepresented in toxic texts."""
    n_toxic = F.col("toxic_texts")
    n_clean = F.col("clean_texts")
    toxic_rate = n_toxic / (n_toxic + n_clean)
    clean_term = F.coalesce(
        n_clean * F.log((1 - toxic_rate) / (1 - base_rate)), F.lit(0.0)
    )
    return F.when(
        toxic_rate > base_rate, n_toxic * F.log(toxic_rate / base_rate) + clean_term
    )


def _estimate_explained_texts(train_df: DataFrame, candidates: pa.Table) -> np.ndarray:
    """Estimate how many toxic texts each candidate explains, splitting credit among a text's words.

    Uses expectation-maximization (EM) on a noisy-OR model. This discounts harmless words in
    near-duplicate toxic texts, which would otherwise look as predictive as the abusive ones.
    """
    lexicon = candidates["word"].combine_chunks().cast(pa.large_string())

    def find_lexicon_matches(texts: pa.Array) -> list:
        words = _extract_normalized_words(*flatten_bytes(texts))
        lexicon_ids = _look_up(words, lexicon)
        is_hit = lexicon_ids >= 0
        hit_text_ids, lexicon_ids = _distinct_text_word_pairs(
            offsets_to_run_ids(words.offsets)[is_hit], lexicon_ids[is_hit]
        )
        return [
            to_list_array(
                lexicon_ids, hit_text_ids.searchsorted(np.arange(len(texts) + 1))
            )
        ]

    matches = with_text_columns(
        train_df.filter("toxic"), "text", "entries array<long>", find_lexicon_matches
    )
    matches = matches.select("entries").toArrow()["entries"]
    lexicon_ids = flatten_list_array(matches)
    text_ids = offsets_to_run_ids(
        lengths_to_offsets(pc.list_value_length(matches).to_numpy())
    )
    n_toxic, n_clean = (
        candidates[name].to_numpy() for name in ("toxic_texts", "clean_texts")
    )
    n_examples = train_df.count()
    explained = n_toxic.astype(float)
    unexplained = len(matches) / 2
    for _ in range(_EM_ITERATIONS):
        word_probs = explained / (n_toxic + n_clean + 1)
        leak_prob = unexplained / n_examples
        normalizers = (
            np.bincount(text_ids, word_probs[lexicon_ids], len(matches)) + leak_prob
        )
        explained = np.bincount(
            lexicon_ids, word_probs[lexicon_ids] / normalizers[text_ids], len(lexicon)
        )
        unexplained = (leak_prob / normalizers).sum()
    return explained


def _calibrate_model(model: ToxicityModel, train_df: DataFrame) -> ToxicityModel:
    def get_top_segment_scores(texts: pa.Array) -> list:
        words = _extract_normalized_words(*flatten_bytes(texts))
        top_scores = [[] for _ in range(len(texts))]
        for text_id, segments in model.segments(words).items():
            top_scores[text_id] = sorted(segment.score for segment in segments)[
                -CALIBRATION_SEGMENTS:
            ]
        return [np.diff(words.offsets), pa.array(top_scores, pa.list_(pa.float64()))]

    scored = with_text_columns(
        train_df, "text", "length long, best array<double>", get_top_segment_scores
    )
    scored = scored.drop("text").toArrow()
    clean_examples = scored.filter(pc.invert(scored["toxic"]))
    law = _fit_extreme_value_law(
        model,
        flatten_list_array(clean_examples["best"]),
        clean_examples["length"].to_numpy().sum(),
    )
    surprises = list(
        map(law.surprise, scored["best"].to_pylist(), scored["length"].to_pylist())
    )
    intercept, slope = _fit_sigmoid(np.log1p(surprises), scored["toxic"].to_numpy())
    return replace(model, law=law, intercept=intercept, slope=slope)


def _fit_extreme_value_law(
    model: ToxicityModel, scores: np.ndarray, n_words: int
) -> ExtremeValueLaw:
    """Fit an exponential tail to clean-text segment scores at or above the median word log-odds.

    With few segments, the theoretical prior dominates: true log-odds have a decay of 1 and a rate
    close to their per-word drift.
    """
    threshold = float(np.median(model.log_odds)) if len(model.log_odds) else 0.0
    excess = scores[scores >= threshold] - threshold
    decay = min(
        (len(excess) + _PRIOR_SEGMENTS) / (excess.sum() + _PRIOR_SEGMENTS), _MAX_DECAY
    )
    words_per_segment = math.exp(threshold) / -model.other_log_odds
    exceedance_rate = (len(excess) + 1) / (n_words + words_per_segment)
    return ExtremeValueLaw(
        float(exceedance_rate * math.exp(decay * threshold)), float(decay)
    )


def _fit_sigmoid(values: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit a univariate logistic regression by Newton's method, with a small L2 penalty."""
    features = np.column_stack([np.ones(len(values)), values])
    weights = np.zeros(2)
    l2_penalty = 0.05
    for _ in range(100):
        predicted = _sigmoid(features @ weights)
        hessian = (
            features.T * (predicted * (1 - predicted))
        ) @ features + l2_penalty * np.eye(2)
        step = np.linalg.solve(
            hessian, features.T @ (labels - predicted) - l2_penalty * weights
        )
        weights += step / max(1, np.abs(step).max())
    return float(weights[0]), max(float(weights[1]), 0.0)


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)
