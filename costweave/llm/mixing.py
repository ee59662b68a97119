"""Temperature-based source mixing and sampling within a token budget."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from costweave.llm.frames import group_key, join_totals, with_cumulative_offset
from costweave.operators.joins import join_lookup
from costweave.sources.workspace import checkpoint_rows

_BISECTION_STEPS = 50
_TOLERANCE = 1e-12


@dataclass(frozen=True)
class MixTarget:
    """Target entropy, epoch limit and token budget for a source mix.

    A source's weight is its token share raised to an exponent between 0 (uniform) and 1
    (proportional to size). The largest exponent whose weights reach `entropy`, expressed as a
    fraction of a uniform mix's entropy, is used. The `max_epochs` limit on passes over any source
    takes precedence. `budget` is the number of tokens to sample and defaults to the corpus total.
    """

    entropy: float = 0.999
    max_epochs: float = 2.0
    budget: int | None = None

    def __post_init__(self):
        if not 0 <= self.entropy <= 1 or (self.budget or 0) < 0:
            raise ValueError(
                "entropy must be between 0 and 1, and the budget not negative"
            )


def solve_exponent(
    sizes: np.ndarray, counts: np.ndarray, budget: float, target: MixTarget
) -> float:
    """Find the mixing exponent by bisection, for `counts[i]` sources of `sizes[i]` tokens each."""

    def get_weights(exponent: float) -> np.ndarray:
        return sizes**exponent / (counts @ sizes**exponent)

    def meets_entropy_target(exponent: float) -> bool:
        entropy = -counts @ (get_weights(exponent) * np.log(get_weights(exponent)))
        return entropy >= target.entropy * np.log(counts.sum()) - _TOLERANCE

    def within_epoch_limit(exponent: float) -> bool:
        return (
            budget * get_weights(exponent) / sizes
        ).max() <= target.max_epochs + _TOLERANCE

    if not within_epoch_limit(1.0):
        raise ValueError(
            f"A budget of {budget} tokens needs over {target.max_epochs} epochs"
        )
    return max(
        _bisect(meets_entropy_target, 0.0, 1.0), _bisect(within_epoch_limit, 1.0, 0.0)
    )


def _bisect(
    predicate: Callable[[float], bool], feasible: float, target: float
) -> float:
    """Return the value nearest `target` that satisfies `predicate`, assuming `feasible` does."""
    if predicate(target):
        return target
    for _ in range(_BISECTION_STEPS):
        midpoint = (feasible + target) / 2
        feasible, target = (
            (midpoint, target) if predicate(midpoint) else (feasible, midpoint)
        )
    return feasible


def source_weights(docs: DataFrame, target: MixTarget = MixTarget()) -> DataFrame:
    """Return `n_docs`, `n_tokens`, `exponent`, `weight` and `budget` for each `source` with tokens.

    Only distinct source sizes are collected to the driver: fewer than sqrt(2T) for T tokens.
    """
    totals = docs.filter(F.col("n_tokens") > 0).groupBy("source")
    totals = totals.agg(
        F.count("*").alias("n_docs"), F.sum("n_tokens").alias("n_tokens")
    )
    totals = checkpoint_rows(totals)
    histogram = totals.groupBy("n_tokens").count().toArrow().sort_by("n_tokens")
    sizes, counts = (column.to_numpy().astype(float) for column in histogram.columns)
    budget = float(counts @ sizes if target.budget is None else target.budget)
    exponent = solve_exponent(sizes, counts, budget, target) if len(sizes) else 1.0
    weight = F.pow("n_tokens", F.lit(exponent)) / float(counts @ sizes**exponent)
    source_budget = F.least(
        F.round(weight * budget), F.col("n_tokens") * float(target.max_epochs)
    )
    return totals.withColumns(
        {
            "exponent": F.lit(exponent),
            "weight": weight,
            "budget": source_budget.cast("long"),
        }
    )


def mix_sources(
    docs: DataFrame,
    target: MixTarget = MixTarget(),
    block_docs: int = 128,
    seed: int = 0,
) -> DataFrame:
    """Sample rows with `doc_id`, `source` and `n_tokens` up to each source's token budget.

    Each source is hash-partitioned into blocks of about `block_docs` documents to avoid task skew.
    Each epoch reads the blocks in a new permutation, and sampling stops before the first document
    that would exceed the budget. No document is truncated, or repeated before its whole source has
    been sampled once. The input is scanned three times, so checkpoint it if it is expensive.

    Each output row has all input columns, a zero-based `epoch`, its source's `weight`, the
    `exponent`, and a `position` in [0, 1). Any range of positions follows the target mix.

    A null source is treated as a separate source. Rows with null or non-positive `n_tokens` are
    excluded. Null IDs and duplicate rows are sampled normally, and empty input returns no rows.
    """
    key = group_key("source").alias("key")
    sources = source_weights(docs, target).select(
        key,
        F.ceil(F.col("n_docs") / block_docs).alias("blocks"),
        F.ceil(F.col("budget") / F.col("n_tokens")).cast("int").alias("epochs"),
        "budget",
        "weight",
        "exponent",
    )
    df = docs.filter(F.col("n_tokens") > 0).select(
        key,
        F.xxhash64(F.lit(seed), "doc_id", "n_tokens").alias("ticket"),
        F.col("n_tokens").cast("long").alias("size"),
        F.struct("*").alias("row"),
    )
    df = join_lookup(df, sources.filter("budget > 0"), ["key"], "inner")
    df = df.withColumn("block", F.pmod("ticket", "blocks"))

    blocks = df.groupBy("key", "block", "epochs").agg(F.sum("size").alias("size"))
    block_epochs = blocks.withColumn(
        "epoch", F.explode(F.sequence(F.lit(0), F.col("epochs") - 1))
    )
    block_epochs = block_epochs.withColumn(
        "turn", F.xxhash64(F.lit(seed), "key", "epoch", "block")
    )
    block_epochs = with_cumulative_offset(
        block_epochs, ["key", "epoch", "turn", "block"], "size", "start"
    )
    source_offsets = block_epochs.groupBy("key").agg(F.min("start").alias("origin"))
    block_offset = F.struct(
        "epoch", (F.col("start") - F.col("origin")).alias("block_start")
    )
    schedule = join_totals(block_epochs, source_offsets, "key").groupBy("key", "block")
    schedule = schedule.agg(F.collect_list(block_offset).alias("visits"))

    block_window = Window.partitionBy("key", "block").orderBy("ticket")
    end_in_block = F.sum("size").over(
        block_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    samples = df.withColumn("end_in_block", end_in_block).join(
        schedule, ["key", "block"]
    )
    end_offset = F.col("block_start") + F.col("end_in_block")
    samples = samples.select("*", F.inline("visits")).filter(
        end_offset <= F.col("budget")
    )
    row = F.col("row")
    for name in ("epoch", "weight", "exponent"):
        row = row.withField(name, F.col(name))
    row = row.withField("position", (end_offset - F.col("size")) / F.col("budget"))
    return samples.select(row.alias("row")).select("row.*")
