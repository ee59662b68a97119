"""Quality filtering of documents that are statistical outliers for their language and source."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costweave.llm.arrays import (
    duplicate_mask,
    offsets_to_run_ids,
    pair_codes,
    concat_ranges,
    run_start_mask,
    run_sums,
)
from costweave.llm.frames import group_key
from costweave.llm.robust_covariance import (
    chi_square_quantile,
    fit_groups,
    with_squared_distance,
)
from costweave.llm.text import Words, flatten_bytes, split_words, with_text_columns
from costweave.operators.joins import join_lookup
from costweave.sources.workspace import checkpoint_rows

STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_capitals",
    "n_digits",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
)
SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 3
# Each entry is (numerator, denominator, minimum meaningful deviation on the arcsine scale). Clean
# text has no symbols or repeats at all, and a single occurrence should not make it an outlier.
RATIO_FEATURES = (
    ("n_symbols", "word_chars", 0.04),
    ("n_capitals", "word_chars", 0.06),
    ("n_digits", "word_chars", 0.10),
    ("n_dup_lines", "n_lines", 0.18),
    ("n_repeat_words", "n_words", 0.14),
)
MIN_WORD_LENGTH_DEVIATION = 0.06

_BYTES = np.arange(256)
_LINE_BYTES = _BYTES != ord("\n")
_COUNTED_BYTES = (
    _BYTES & 0xC0 != 0x80,
    np.isin(_BYTES, list(SYMBOLS)),
    (_BYTES >= ord("A")) & (_BYTES <= ord("Z")),
    (_BYTES >= ord("0")) & (_BYTES <= ord("9")),
)


@dataclass(frozen=True)
class QualityRules:
    """Fixed quality thresholds and outlier detection settings.

    `support` is the most tightly clustered fraction of a group, used for the robust fit.
    `false_alarms` is the false positive rate for normally distributed documents. A group needs at
    least `min_group` documents for its fit to be used.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    support: float = 0.75
    false_alarms: float = 1e-6
    min_group: int = 50


def with_text_statistics(docs: DataFrame) -> DataFrame:
    """Add the count columns in `STATISTICS`; all are 0 for a null or empty `text`.

    Words are split on ASCII whitespace, and `word_chars` counts their code points. Only ASCII
    capitals and digits are counted. Lines count if they contain a word, and are duplicates if they
    equal an earlier line. `n_repeat_words` counts the words in any repeated three-word window.
    """
    schema = ", ".join(f"{name} long" for name in STATISTICS)
    return with_text_columns(docs, "text", schema, _compute_statistics)


def _compute_statistics(texts: pa.Array) -> list[np.ndarray]:
    data, offsets = flatten_bytes(texts)
    words = split_words(data, offsets)
    vocab_bytes, vocab_offsets = flatten_bytes(words.vocabulary)
    char_counts = [
        run_sums(
            run_sums(byte_mask.take(vocab_bytes), vocab_offsets)[words.codes],
            words.offsets,
        )
        for byte_mask in _COUNTED_BYTES
    ]

    lines = split_words(data, offsets, _LINE_BYTES)
    has_word = words.starts.searchsorted(lines.ends) > words.starts.searchsorted(
        lines.starts
    )
    text_ids = offsets_to_run_ids(lines.offsets)[has_word]
    first_indices = np.unique(
        pair_codes(lines.codes[has_word], text_ids), return_index=True
    )[1]
    n_lines = np.bincount(text_ids, minlength=len(texts))
    n_dup_lines = n_lines - np.bincount(text_ids[first_indices], minlength=len(texts))
    return [
        np.diff(words.offsets),
        *char_counts,
        n_lines,
        n_dup_lines,
        _count_repeated_words(words),
    ]


def _count_repeated_words(words: Words) -> np.ndarray:
    window_counts = np.maximum(np.diff(words.offsets) - REPEAT_WINDOW + 1, 0)
    starts = concat_ranges(words.offsets[:-1], window_counts)
    window_codes = np.repeat(np.arange(len(window_counts)), window_counts)
    for shift in range(REPEAT_WINDOW):
        window_codes = pair_codes(window_codes, words.codes[starts + shift])
    order = np.argsort(window_codes)
    repeat_starts = starts[order[duplicate_mask(run_start_mask(window_codes[order]))]]
    is_repeated = np.zeros(len(words.codes), bool)
    is_repeated[repeat_starts[:, None] + np.arange(REPEAT_WINDOW)] = True
    return run_sums(is_repeated, words.offsets)


def statistic_vector() -> Column:
    """Return approximately normal features: log mean word length and arcsine-transformed ratios."""
    word_length = (
        F.log(F.try_divide("word_chars", "n_words")) / MIN_WORD_LENGTH_DEVIATION
    )
    ratios = [
        F.asin(F.sqrt(F.try_divide(num, denom))) / scale
        for num, denom, scale in RATIO_FEATURES
    ]
    return F.array(word_length, *ratios)


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return `doc_id`, `lang`, `source`, statistics, `base_failed`, `distance` and `kept` per row.

    A document fails the base checks if it is too short or too repetitive. Others are rejected if
    their Mahalanobis `distance` from the robust fit for their language and source is too large.
    A source with too few documents in a language falls back to the language-level fit. If that
    group is also too small, `distance` is null and the document is kept. Duplicate texts count
    once per fit.

    Null and empty texts fail as too short, and long texts are not truncated. A null language or
    source forms its own group. IDs are only passed through, so they may be null or duplicated.
    Other columns are ignored, and empty input returns no rows.
    """
    is_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col(
        "n_words"
    )
    stats = with_text_statistics(docs.select("doc_id", "lang", "source", "text"))
    stats = stats.withColumn(
        "base_failed", (F.col("n_words") < rules.min_words) | is_repetitive
    )
    stats = checkpoint_rows(
        stats.withColumn("identity", F.xxhash64("text")).drop("text")
    )
    features = stats.withColumns(
        {
            "own_group": group_key("lang", "source"),
            "language_group": group_key("lang"),
            "vector": statistic_vector(),
        }
    )

    groups = F.explode(F.array("own_group", "language_group")).alias("group")
    dimensions = len(RATIO_FEATURES) + 1
    points = features.filter("NOT base_failed").select(groups, "identity", "vector")
    fits = fit_groups(points, dimensions, rules.support).filter(
        F.col("n_points") >= rules.min_group
    )

    fitted_groups = fits.select(F.col("group").alias("own_group"), "group")
    features = join_lookup(features, fitted_groups, ["own_group"])
    features = features.withColumn("group", F.coalesce("group", "language_group"))
    squared_distance = F.when(~F.col("base_failed"), F.col("squared_distance"))
    threshold = chi_square_quantile(1 - rules.false_alarms, dimensions)
    return with_squared_distance(features, fits, dimensions).select(
        *stats.drop("identity").columns,
        F.sqrt(squared_distance).alias("distance"),
        F.coalesce(squared_distance <= threshold, ~F.col("base_failed")).alias("kept"),
    )
