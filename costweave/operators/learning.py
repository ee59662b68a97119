"""Models fitted on billing lines: cost centre suggestions, spend clusters and anomaly scores."""

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from costweave.functions.columns import median_of_sorted, coalesce_zero, sum_where
from costweave.functions.dates import is_weekend
from costweave.functions.labels import UNALLOCATED
from costweave.functions.money import sum_money
from costweave.operators.joins import join_null_safe
from costweave.operators.lines import (
    filter_dated_lines,
    line_totals,
    once_per_line,
    with_dimensions,
)
from costweave.schema import SERIES_KEYS
from costweave.sources.workspace import checkpoint_rows

WEEKDAY_SHARES = tuple(
    f"share_{day}" for day in ("mon", "tue", "wed", "thu", "fri", "sat", "sun")
)
_PROJECT_DAY_KEYS = ("project_id", "currency", "usage_date")
_FEATURES = ("cost_share", "credit_rate", "log_usage", "log_unit_price")
# 90% of a normal distribution lies within 1.645 standard deviations. Estimating the spread at
# that percentile ignores rare outliers but treats roughly weekly events as normal variation.
_USUAL_SHARE, _USUAL_DEVIATIONS = 0.9, 1.645
# Features are ratios or logarithms, so this floor treats a change of about 3% as noise in each.
_MIN_SPREAD = 0.03


def _filter_project_lines(billing: DataFrame) -> DataFrame:
    return filter_dated_lines(billing).filter(F.isnotnull("project.id"))


def _plurality_vote(votes: DataFrame, *keys: str, name: str) -> DataFrame:
    """Return a struct of the top-voted cost centre and its vote share for each group.

    The denominator adds one vote for an unseen cost centre, so small samples get low confidence.
    """
    vote_totals = votes.groupBy(*keys, "cost_center").agg(F.sum("votes").alias("votes"))
    winner = F.min(F.struct(-F.col("votes"), "cost_center"))["cost_center"]
    confidence = F.max("votes").cast("double") / (F.sum("votes") + 1)
    prediction = F.struct(winner.alias("suggestion"), confidence.alias("confidence"))
    return (
        vote_totals.filter(F.isnotnull("votes"))
        .groupBy(*keys)
        .agg(prediction.alias(name))
    )


def suggest_cost_centers(
    billing: DataFrame, cutoff_date: date, half_life: int = 14
) -> DataFrame:
    """Suggest a cost centre for each project and service with lines on or after `cutoff_date`.

    Tagged lines before the cutoff count as votes. Ownership changes over time, so their weight
    halves every `half_life` days. Votes for the same project and service take precedence, falling
    back to the project and then to all projects. Tags from the cutoff onwards are held out and
    only used to measure accuracy through `correct_lines`.
    """
    age = F.datediff(F.lit(cutoff_date), "usage_date")
    is_tagged = F.col("cost_center") != UNALLOCATED
    # Votes are summed as exact decimals so that ties do not depend on row order.
    weight = F.greatest(F.pow(0.5, age / half_life), F.lit(1e-6))
    counts = checkpoint_rows(
        with_dimensions(
            _filter_project_lines(billing), *SERIES_KEYS, "usage_date", "cost_center"
        )
        .withColumn("vote", F.when(is_tagged & (age > 0), weight))
        .groupBy(*SERIES_KEYS, "cost_center")
        .agg(
            sum_money("vote").alias("votes"), F.count_if(age <= 0).alias("recent_lines")
        )
    )
    recent = counts.filter(F.col("recent_lines") > 0).drop("votes")
    by_service = _plurality_vote(counts, *SERIES_KEYS, name="by_service")
    prediction = F.coalesce(
        "by_service", "by_project", _plurality_vote(counts, name="overall").scalar()
    )
    is_correct = F.col("cost_center") == F.col("choice.suggestion")
    return (
        join_null_safe(recent, by_service, SERIES_KEYS, "left")
        .join(
            _plurality_vote(counts, "project_id", name="by_project"),
            "project_id",
            "left",
        )
        .withColumn("choice", prediction)
        .groupBy(*SERIES_KEYS, "choice")
        .agg(
            sum_where(is_tagged, "recent_lines").alias("tagged_lines"),
            sum_where(~is_tagged, "recent_lines").alias("untagged_lines"),
            sum_where(is_correct, "recent_lines").alias("correct_lines"),
        )
        .select(
            *SERIES_KEYS,
            "tagged_lines",
            "untagged_lines",
            "choice.suggestion",
            coalesce_zero("choice.confidence").alias("confidence"),
            "correct_lines",
        )
    )


def weekday_shares(billing: DataFrame) -> DataFrame:
    """Return each project's share of positive cost by the weekday on which usage started."""
    lines = with_dimensions(_filter_project_lines(billing), "project_id", "usage_date")
    weekday = F.col("weekday")
    return (
        lines.filter(F.col("cost") > 0)
        .groupBy("project_id", F.weekday("usage_date").alias("weekday"))
        .agg(sum_money("cost").alias("cost"))
        .groupBy("project_id")
        .agg(
            *[
                (
                    sum_where(weekday == index, "cost").cast("double") / F.sum("cost")
                ).alias(name)
                for index, name in enumerate(WEEKDAY_SHARES)
            ]
        )
    )


def project_spend_clusters(
    billing: DataFrame, num_clusters: int = 5, seed: int = 7
) -> DataFrame:
    """Cluster projects by weekly spend pattern (e.g. always on or weekend batch) with k-means."""
    shares = checkpoint_rows(weekday_shares(billing))
    # Spark's k-means fails unless there are at least two distinct points.
    if shares.select(*WEEKDAY_SHARES).distinct().limit(2).count() < 2:
        return shares.withColumn("cluster", F.lit(0))
    points = shares.withColumn("features", array_to_vector(F.array(*WEEKDAY_SHARES)))
    model = KMeans(k=num_clusters, seed=seed, maxIter=50, predictionCol="cluster").fit(
        points
    )
    return model.transform(points).drop("features")


def _build_daily_features(billing: DataFrame) -> DataFrame:
    """Compute daily features per project and SKU, with the project's count of comparable days.

    Weekdays and weekend days are counted separately. `weight` is the SKU's share of the day's
    absolute gross cost plus absolute credits, so refunds and credits also contribute.
    """
    total_usage = F.sum(once_per_line("usage.amount"))
    gross = coalesce_zero("exact_gross").cast("double")
    credits = F.col("exact_credits").cast("double")
    # Lines without a SKU may be in any unit, so their usage cannot be compared between days.
    usage = F.when(F.isnotnull("sku_id") & (F.col("used") > 0), F.col("used"))
    day_type_keys = ("project_id", "currency", "weekend")

    def daily_share(amount: Column) -> Column:
        abs_total = F.sum(F.abs(amount)).over(Window.partitionBy(*_PROJECT_DAY_KEYS))
        return coalesce_zero(F.try_divide(amount, abs_total))

    feature_columns = {
        "cost_share": daily_share(gross),
        "credit_rate": F.try_divide(-credits, F.greatest(F.abs(gross), F.abs(credits))),
        "log_usage": F.log(usage),
        "log_unit_price": F.when(gross > 0, F.log(gross) - F.log(usage)),
    }
    keys = (*_PROJECT_DAY_KEYS, "service_description", "sku_id")
    totals = line_totals(_filter_project_lines(billing), *keys, used=total_usage)
    totals = checkpoint_rows(totals.withColumn("weekend", is_weekend("usage_date")))
    day_counts = totals.groupBy(*day_type_keys).agg(
        F.count_distinct("usage_date").alias("like_days")
    )
    features = totals.withColumns(
        feature_columns | {"weight": daily_share(F.abs(gross) + F.abs(credits))}
    )
    return join_null_safe(features, day_counts, day_type_keys)


def _with_baseline_stats(features: DataFrame) -> DataFrame:
    """Add `normals`, the SKU's baseline median (`expected`) and `spread` for each feature."""
    sku_keys = ("project_id", "currency", "service_description", "sku_id")
    # Impute a cost share of 0 for days without the SKU, so that rare SKUs score as anomalous.
    zero_padding = F.array_repeat(
        F.lit(0.0), F.col("like_days").cast("int") - F.size("readings")
    )
    shares, *other_features = [
        F.array_compact(f"readings.{name}") for name in _FEATURES
    ]
    samples = F.array(
        *map(F.sort_array, [F.concat(shares, zero_padding), *other_features])
    )

    def sorted_abs_deviations(sample: Column, median: Column) -> Column:
        return F.sort_array(F.transform(sample, lambda value: F.abs(value - median)))

    def build_baseline(median: Column, sorted_deviations: Column) -> Column:
        quantile = F.get(
            sorted_deviations,
            ((F.size(sorted_deviations) - 1) * _USUAL_SHARE).cast("int"),
        )
        spread = F.greatest(quantile / _USUAL_DEVIATIONS, F.lit(_MIN_SPREAD))
        return F.struct(median.alias("expected"), spread.alias("spread"))

    return (
        features.groupBy(*sku_keys, "weekend", "like_days")
        .agg(
            F.collect_list(F.struct("usage_date", "weight", *_FEATURES)).alias(
                "readings"
            )
        )
        .withColumn("samples", samples)
        .withColumn(
            "medians", F.transform("samples", lambda sample: median_of_sorted(sample))
        )
        .withColumn(
            "distances", F.zip_with("samples", "medians", sorted_abs_deviations)
        )
        .withColumn("normals", F.zip_with("medians", "distances", build_baseline))
        .select(*sku_keys, "normals", F.inline("readings"))
    )


def _feature_deviation(feature: str) -> Column:
    """Build a struct of a feature's weighted squared z-score and the fields that explain it."""
    baseline = F.col("normals")[_FEATURES.index(feature)]
    z_score = (F.col(feature) - baseline["expected"]) / baseline["spread"]
    return F.struct(
        (F.col("weight") * z_score * z_score).alias("surprise"),
        F.lit(feature).alias("signal"),
        "service_description",
        "sku_id",
        F.col(feature).alias("observed"),
        baseline["expected"].alias("expected"),
    )


def learned_anomaly_scores(billing: DataFrame, rule_scores: DataFrame) -> DataFrame:
    """Score each project's days by their deviation from that project's baseline.

    The baseline is the median and spread of each SKU's daily cost share, credit rate, usage and
    unit price, computed separately for weekdays and weekends. This detects expired discounts,
    price changes and shifts between services even when the total barely changes. `score` is the
    cost-weighted distance in standard deviations, and `signal` is the top contributing feature.
    `position` ranks, within each project, the days not already flagged in `rule_scores`.
    """
    deviations = [_feature_deviation(feature) for feature in _FEATURES]
    squared_distance = sum(
        coalesce_zero(deviation["surprise"]) for deviation in deviations
    )
    daily_scores = (
        _with_baseline_stats(_build_daily_features(billing))
        .groupBy(*_PROJECT_DAY_KEYS)
        .agg(
            F.round(F.sqrt(F.sum(squared_distance)), 4).alias("score"),
            F.max(F.greatest(*deviations)).alias("top"),
        )
    )
    flagged = (
        rule_scores.filter("is_anomaly")
        .select("project_id", "usage_date", "is_anomaly")
        .distinct()
    )
    rank_window = Window.partitionBy("project_id", "rule_flagged").orderBy(
        F.desc("score"), "usage_date", "currency"
    )
    return (
        daily_scores.join(flagged, ["project_id", "usage_date"], "left")
        .withColumn("rule_flagged", F.isnotnull("is_anomaly"))
        .withColumn(
            "position", F.when(~F.col("rule_flagged"), F.row_number().over(rank_window))
        )
        .select(*_PROJECT_DAY_KEYS, "score", "rule_flagged", "position", "top.*")
        .withColumns({name: F.round(name, 6) for name in ("observed", "expected")})
        .drop("surprise")
    )
