"""Minimum-covariance-determinant (MCD) estimates for many groups of vectors, of any size.

Based on FAST-MCD (Rousseeuw and Van Driessen, 1999). A *concentration step* (C-step) refits the
mean and covariance on the points nearest to the current fit, and never increases the determinant.
Several initial fits are tried on a sample that fits in one task; the best is then refined on the
whole group by aggregation. Every covariance is regularized by adding the identity, which keeps the
fit defined when most points are identical. Vectors must therefore be given in units of the
smallest meaningful deviation.
"""

import math
from functools import reduce
from itertools import combinations_with_replacement
from operator import add
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costweave.llm.arrays import flatten_list_array
from costweave.operators.joins import join_lookup
from costweave.sources.workspace import checkpoint_rows

FIT_SCHEMA = (
    "group string, n_points long, center array<double>, whitening array<double>, "
    "log_determinant double, radius double, settled boolean"
)
MAX_BROADCAST_FITS = 50_000
MAX_STEPS = 30
TOLERANCE = 1e-3
_NUM_RANDOM_STARTS = 10
_NUM_SHELLS = 256


class CovarianceFit(NamedTuple):
    """A center and the whitening matrix that decorrelates and standardizes deviations from it."""

    center: np.ndarray
    whitening: np.ndarray
    log_determinant: float

    def squared_distances(self, points: np.ndarray) -> np.ndarray:
        return np.square((points - self.center) @ self.whitening.T).sum(axis=1)


def chi_square_cdf(value: float, degrees_of_freedom: int) -> float:
    """Evaluate the chi-square CDF at `value` using the incomplete gamma series."""
    shape = degrees_of_freedom / 2
    half_value = value / 2
    terms = np.cumprod(half_value / (shape + np.arange(1, 100 + 2 * math.ceil(value))))
    return math.exp(
        shape * math.log(half_value) - half_value - math.lgamma(shape + 1)
    ) * (1 + terms.sum())


def chi_square_quantile(probability: float, degrees_of_freedom: int) -> float:
    """Invert `chi_square_cdf` by bisection."""
    low, high = 0.0, 100.0 + 4 * degrees_of_freedom
    while high - low > 1e-9:
        middle = (low + high) / 2
        is_below = chi_square_cdf(middle, degrees_of_freedom) < probability
        low, high = (middle, high) if is_below else (low, middle)
    return high


def with_squared_distance(
    points: DataFrame, fits: DataFrame, dimensions: int
) -> DataFrame:
    """Join the fits on `group` and add each `vector`'s Mahalanobis `squared_distance`."""
    deviations = [f"(vector[{i}] - center[{i}])" for i in range(dimensions)]
    whitened = [
        " + ".join(
            f"whitening[{index}] * {deviation}"
            for index, deviation in enumerate(deviations, row_start)
        )
        for row_start in range(0, dimensions**2, dimensions)
    ]
    distance = reduce(add, (F.pow(F.expr(component), 2) for component in whitened))
    joined_df = join_lookup(
        points, fits, ["group"], max_broadcast_rows=MAX_BROADCAST_FITS
    )
    return joined_df.withColumn("squared_distance", distance)


def fit_groups(
    points: DataFrame,
    dimensions: int,
    support_fraction: float = 0.75,
    start_points: int = 1024,
) -> DataFrame:
    """Fit an MCD estimate per `group`, using the most central `support_fraction` of its `vector`s.

    Rows are deduplicated on `identity` and vector within each group, so duplicates cannot bias the
    fit. No task receives more than about `start_points` points of a group.
    """
    if not 0.5 <= support_fraction < 1:
        raise ValueError("support must be at least 0.5 and below 1")
    # Ratio of a normal distribution's variance to that of its central `support_fraction`.
    consistency_factor = support_fraction / chi_square_cdf(
        chi_square_quantile(support_fraction, dimensions), dimensions + 2
    )
    points = checkpoint_rows(points.select("group", "identity", "vector").distinct())
    group_sizes = points.groupBy("group").agg(F.count("*").alias("n_points"))
    samples = join_lookup(points, group_sizes, ["group"], "inner")
    samples = samples.filter(
        F.pmod(F.xxhash64("identity", "vector"), "n_points") < start_points
    )
    fits = samples.groupBy("group").applyInArrow(
        lambda sample: _select_initial_fit(
            sample, support_fraction, consistency_factor
        ),
        FIT_SCHEMA,
    )
    fits, converged_fits = checkpoint_rows(fits), []
    for _ in range(MAX_STEPS):
        unconverged_fits = fits.filter("NOT settled")
        if unconverged_fits.count() == 0:
            break
        converged_fits.append(fits.filter("settled"))
        shells = _aggregate_shells(
            with_squared_distance(points, unconverged_fits, dimensions), dimensions
        )
        fits = shells.groupBy("group").applyInArrow(
            lambda group: _concentrate_shells(
                group, dimensions, support_fraction, consistency_factor
            ),
            FIT_SCHEMA,
        )
        fits = checkpoint_rows(fits)
    return reduce(DataFrame.unionByName, converged_fits, fits)


def _aggregate_shells(distances_df: DataFrame, dimensions: int) -> DataFrame:
    """Aggregate sums and cross-products per group and shell (a narrow bin of distance to the fit)."""
    distance = F.col("squared_distance")
    shell = F.floor(_NUM_SHELLS * distance / (distance + F.col("radius") + 1e-9))
    values: list[Column] = [
        F.lit(1.0),
        *(F.col("vector")[i] for i in range(dimensions)),
    ]
    moments = [F.sum(x * y) for x, y in combinations_with_replacement(values, 2)]
    grouped = distances_df.filter(distance.isNotNull())
    grouped = grouped.groupBy("group", "log_determinant", shell.alias("shell"))
    return grouped.agg(
        F.array(*moments).alias("moments"), F.max(distance).alias("radius")
    )


def _concentrate_shells(
    shells: pa.Table,
    dimensions: int,
    support_fraction: float,
    consistency_factor: float,
) -> pa.Table:
    """Run one C-step on a whole group, weighting the boundary shell by its share in the support."""
    shells = shells.sort_by("shell")
    moments = flatten_list_array(shells["moments"]).reshape(len(shells), -1)
    counts = moments[:, 0]
    support_size = math.ceil(support_fraction * counts.sum())
    weights = np.clip((support_size - counts.cumsum()) / counts + 1, 0, 1)
    means = np.zeros((dimensions + 1, dimensions + 1))
    means[np.triu_indices(dimensions + 1)] = weights @ moments / support_size
    means += np.triu(means, 1).T
    center = means[0, 1:]
    fit = _build_fit(
        center, means[1:, 1:] - np.outer(center, center), consistency_factor
    )
    radius = shells["radius"].to_numpy()[weights > 0][-1]
    converged = (
        abs(shells["log_determinant"][0].as_py() - fit.log_determinant) < TOLERANCE
    )
    return _fit_to_row(
        shells["group"][0].as_py(), int(counts.sum()), fit, radius, converged
    )


def _select_initial_fit(
    sample: pa.Table, support_fraction: float, consistency_factor: float
) -> pa.Table:
    points = flatten_list_array(sample["vector"]).reshape(len(sample), -1)
    points = points[np.lexsort(points.T)]
    support_size = math.ceil(support_fraction * len(points))
    dimensions = points.shape[1]

    def fit_subset(subset: np.ndarray) -> CovarianceFit:
        deviations = subset - subset.mean(axis=0)
        return _build_fit(
            subset.mean(axis=0),
            deviations.T @ deviations / len(subset),
            consistency_factor,
        )

    def run_c_step(fit: CovarianceFit) -> CovarianceFit:
        return fit_subset(
            points[
                np.argsort(fit.squared_distances(points), kind="stable")[:support_size]
            ]
        )

    rng = np.random.default_rng(0)
    initial_fits = [CovarianceFit(np.median(points, axis=0), np.eye(dimensions), 0.0)]
    initial_fits += [
        fit_subset(rng.choice(points, dimensions + 1))
        for _ in range(_NUM_RANDOM_STARTS)
    ]
    fit = min(
        (run_c_step(run_c_step(initial_fit)) for initial_fit in initial_fits),
        key=lambda fit: fit.log_determinant,
    )
    while (next_fit := run_c_step(fit)).log_determinant < fit.log_determinant - 1e-9:
        fit = next_fit
    radius = np.sort(fit.squared_distances(points))[support_size - 1]
    n_points = sample["n_points"][0].as_py()
    return _fit_to_row(
        sample["group"][0].as_py(), n_points, fit, radius, n_points == len(points)
    )


def _build_fit(
    center: np.ndarray, covariance: np.ndarray, consistency_factor: float
) -> CovarianceFit:
    cholesky_factor = np.linalg.cholesky(
        consistency_factor * covariance + np.eye(len(center))
    )
    return CovarianceFit(
        center,
        np.linalg.inv(cholesky_factor),
        2 * float(np.log(np.diag(cholesky_factor)).sum()),
    )


def _fit_to_row(
    group: str, n_points: int, fit: CovarianceFit, radius: float, converged: bool
) -> pa.Table:
    row = {
        "group": group,
        "n_points": n_points,
        "center": fit.center.tolist(),
        "whitening": fit.whitening.ravel().tolist(),
        "log_determinant": fit.log_determinant,
        "radius": float(radius),
        "settled": converged,
    }
    return pa.Table.from_pylist([row])
