"""K-means clustering of instruments into tiers by liquidity and price movement.

MLlib's k-means is initialised from a random sample, so its labels depend on the input partitioning. This
implementation initialises from a coarse histogram of all points and uses exact sums, so labels are deterministic.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chandlery.analytics.prices import (
    close,
    log_volume,
    filter_priced_daily_candles,
    with_log_return,
)
from chandlery.runtime import checkpointed

_FEATURES = ("liquidity", "movement")
# The histogram has at most (2 * _GRID_RADIUS * _CELLS_PER_STDDEV + 1)^2 cells; outliers are clipped to the edge cells.
_CELLS_PER_STDDEV = 8
_GRID_RADIUS = 6
_NUM_RESTARTS = 16
_MAX_PASSES = 1000
# K-means has converged when no centre moves by more than this many standard deviations.
_CONVERGENCE_TOLERANCE = 1e-3


def compute_instrument_features(candles: DataFrame, min_days: int = 21) -> DataFrame:
    """Compute ``liquidity`` (mean log volume) and ``movement`` (mean absolute return) per figi with enough history."""
    daily_candles = filter_priced_daily_candles(candles).select(
        "figi", "candle_time", close(), log_volume().alias("log_volume")
    )
    features = (
        with_log_return(daily_candles)
        .groupBy("figi")
        .agg(
            _exact_mean(F.col("log_volume")).alias("liquidity"),
            _exact_mean(F.abs("log_return")).alias("movement"),
            F.count("*").alias("days"),
        )
    )
    return features.where(F.col("days") >= min_days).drop("days")


def cluster_instruments(
    candles: DataFrame, tiers: int = 4, min_days: int = 21
) -> DataFrame:
    """Return each figi's features and ``cluster`` label. Labels start at 0 and increase with mean liquidity.

    All ``tiers`` labels are used unless there are fewer distinct points. Raises if k-means does not converge.
    """
    points = _standardise_features(
        checkpointed(compute_instrument_features(candles, min_days))
    )
    centres = _fit_kmeans(points, _initialise_centres(points, tiers), tiers)
    return points.select(
        "figi", *_FEATURES, _nearest_centre(centres)["cluster"].alias("cluster")
    )


def _exact_mean(value: Column) -> Column:
    """Compute the mean in decimal arithmetic so it does not depend on summation order."""
    return F.avg(value.cast("decimal(24,18)")).cast("double")


def _standardise_features(features: DataFrame) -> DataFrame:
    """Add ``x`` and ``y``: the features scaled to zero mean and unit variance, or 0 for a constant feature."""
    moments = features.agg(
        *[F.array(_exact_mean(F.col(name)), F.stddev_pop(name)) for name in _FEATURES]
    ).first()
    return features.withColumns(
        {
            axis: (
                (F.col(name) - mean) / float(f"{stddev:.9e}") if stddev else F.lit(0.0)
            )
            for axis, name, (mean, stddev) in zip("xy", _FEATURES, moments)
        }
    )


def _initialise_centres(points: DataFrame, tiers: int) -> list[tuple[float, float]]:
    """Return the centres from the best of several k-means restarts on a bounded-size histogram of the points."""
    radius = F.lit(_GRID_RADIUS)
    cell_key = [
        F.floor(F.greatest(F.least(axis, radius), -radius) * _CELLS_PER_STDDEV)
        for axis in "xy"
    ]
    histogram = points.groupBy(*cell_key).agg(
        _exact_mean(F.col("x")), _exact_mean(F.col("y")), F.count("*")
    )
    cells = np.array(sorted(row[2:] for row in histogram.collect()) or [(0.0, 0.0, 1)])
    coords, weights = cells[:, :2], cells[:, 2]

    def squared_distances(centres: np.ndarray) -> np.ndarray:
        return ((coords[:, None] - centres[None]) ** 2).sum(axis=2)

    def run_kmeans(seed: int) -> np.ndarray:
        rng = np.random.default_rng(seed)
        centres = np.empty((0, 2))
        sampling_weights = weights
        while len(centres) < tiers and sampling_weights.any():
            centres = np.vstack(
                [
                    centres,
                    rng.choice(coords, p=sampling_weights / sampling_weights.sum()),
                ]
            )
            sampling_weights = weights * squared_distances(centres).min(axis=1)
        for _ in range(_MAX_PASSES):
            labels, prev_centres = squared_distances(centres).argmin(axis=1), centres
            centres = np.array(
                [
                    np.average(coords, 0, weights * (labels == label))
                    for label in np.unique(labels)
                ]
            )
            if np.array_equal(centres, prev_centres):
                break
        return centres

    best_centres = min(
        map(run_kmeans, range(_NUM_RESTARTS)),
        key=lambda centres: weights @ squared_distances(centres).min(axis=1),
    )
    return sorted(map(tuple, best_centres.tolist()))


def _fit_kmeans(
    points: DataFrame, centres: list[tuple[float, float]], tiers: int
) -> list[tuple[float, float]]:
    """Run Lloyd's algorithm with one aggregation per iteration, reseeding empty clusters at the farthest point."""
    for _ in range(_MAX_PASSES):
        clusters = (
            points.withColumn("nearest", _nearest_centre(centres))
            .groupBy("nearest.cluster")
            .agg(
                F.array(_exact_mean(F.col("x")), _exact_mean(F.col("y"))).alias("mean"),
                F.max(F.array("nearest.distance", "x", "y")).alias("farthest"),
                ((F.min("x") < F.max("x")) | (F.min("y") < F.max("y"))).alias(
                    "divisible"
                ),
            )
            .collect()
        )
        if not clusters:
            return centres
        means = [tuple(cluster.mean) for cluster in sorted(clusters)]
        outliers = [cluster.farthest for cluster in clusters if cluster.divisible]
        if len(means) < tiers and outliers:
            means.append(tuple(max(outliers)[1:]))
        elif (
            len(means) == len(centres)
            and means == sorted(means)
            and np.allclose(means, centres, 0, _CONVERGENCE_TOLERANCE)
        ):
            return centres
        centres = sorted(means)
    raise RuntimeError(f"the tiers did not settle within {_MAX_PASSES} passes")


def _nearest_centre(centres: list[tuple[float, float]]) -> Column:
    """Return a struct with the nearest centre's squared ``distance`` and ``cluster`` label."""
    candidates = [
        F.struct(
            ((F.col("x") - x) ** 2 + (F.col("y") - y) ** 2).alias("distance"),
            F.lit(label).alias("cluster"),
        )
        for label, (x, y) in enumerate(centres)
    ]
    return F.array_min(F.array(*candidates))
