"""Anomaly detection for candles that pass the validation rules.

Each series' baseline is the median and spread of three metrics: close-to-close move, high-low range and
volume. Quantiles are used because they are robust to outliers. A short series' spread is shrunk towards
the median spread for its interval, and price spreads are floored at the tick size.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from chandlery.analytics.prices import close, log_volume
from chandlery.functions.times import periods_between, weekdays_between
from chandlery.intervals import MINUTE, interval_property
from chandlery.operators.audits import with_sanity_flags
from chandlery.operators.joins import skew_safe_join
from chandlery.operators.timeline import candle_timeline
from chandlery.runtime import checkpointed
from chandlery.schemas import CANDLE_KEY, SERIES_KEY

_METRICS = ("move", "range", "volume")
# The median and the quantiles one standard deviation to either side of it in a normal distribution.
_QUANTILES = [0.16, 0.5, 0.84]
_QUANTILE_ACCURACY = 1000
# Weight of the prior, in candles, when shrinking a series' spread towards the median spread for its interval.
_PRIOR_CANDLES = 10
_MIN_PRICE_SPREAD = 1e-4
_MIN_VOLUME_SPREAD = 0.5
# A move counts as reversed if less than this fraction of it remains after the next move.
_REVERSAL_TOLERANCE = 0.25
# Prices move about as much between consecutive trading days as over this much continuous trading.
_TRADING_DAY = timedelta(hours=8)


def score_anomalies(
    candles: DataFrame, instruments: DataFrame, threshold: float = 8.0
) -> DataFrame:
    """Return one row per valid candle, with robust z-scores relative to its series' baseline.

    ``score`` is the maximum of the price, range and volume scores. At or above ``threshold``, ``anomaly`` is
    one of ``'price_spike'`` (reversed by the next candle), ``'level_shift'`` (persistent, e.g. an unadjusted
    split), ``'price_jump'`` (in the last candle), ``'wide_range'`` or ``'volume_spike'``.
    ``price_ratio`` is the close divided by the previous close, so a two-for-one split shows as about 0.5.
    """
    metrics = checkpointed(
        _compute_metrics(with_sanity_flags(candles, instruments).where("NOT damaged"))
    )
    with_baselines = skew_safe_join(
        metrics, checkpointed(_compute_baselines(metrics)), SERIES_KEY
    )

    min_price_spread = F.greatest("tick", F.lit(_MIN_PRICE_SPREAD))
    is_spike = _is_reversal(F.col("change_after"), F.col("change"))
    # The candle after a spike moves just as far, but only reverts to the previous price level.
    is_recovery = _is_reversal(F.col("change"), F.col("change_before"))
    scores = {
        "price_score": F.when(
            ~is_recovery, F.abs(_robust_z_score("move", min_price_spread))
        ),
        "range_score": _robust_z_score(
            "range", F.greatest(min_price_spread, "move_spread")
        ),
        "volume_score": _robust_z_score("volume", F.lit(_MIN_VOLUME_SPREAD)),
    }
    price_anomaly = F.when(is_spike, "price_spike").when(
        F.col("change_after").isNull(), "price_jump"
    )
    anomaly = (
        F.when(
            F.col("price_score") >= threshold, price_anomaly.otherwise("level_shift")
        )
        .when(F.col("range_score") >= threshold, "wide_range")
        .when(F.col("volume_score") >= threshold, "volume_spike")
    )
    return with_baselines.withColumns(
        {name: F.greatest(score, F.lit(0.0)) for name, score in scores.items()}
    ).select(
        "figi",
        "candle_time",
        "interval_type",
        F.exp("change").alias("price_ratio"),
        *scores,
        F.greatest(*scores).alias("score"),
        anomaly.alias("anomaly"),
    )


def _compute_metrics(candles: DataFrame) -> DataFrame:
    """Compute each candle's three metrics and its previous, current and next log returns."""

    def return_columns(window: WindowSpec) -> dict[str, Column]:
        log_close = {lag: F.lag("level", lag).over(window) for lag in (2, 1, 0, -1)}
        slots = _count_trading_slots(
            F.lag("candle_time").over(window), F.col("candle_time")
        )
        return {
            "change_before": log_close[1] - log_close[2],
            "change": log_close[0] - log_close[1],
            "change_after": log_close[-1] - log_close[0],
            # Volatility grows with the square root of trading time, so scale down moves overnight or across gaps.
            "move": (log_close[0] - log_close[1]) / F.sqrt(F.greatest(slots, F.lit(1))),
        }

    metrics = candles.select(
        *CANDLE_KEY,
        F.ln(close()).alias("level"),
        F.ln(
            F.col("high_price").cast("double") / F.col("low_price").cast("double")
        ).alias("range"),
        log_volume().alias("volume"),
        (F.col("price_step").cast("double") / close()).alias("tick"),
    )
    return (
        candle_timeline()
        .with_neighbours(checkpointed(metrics), return_columns, before=2, after=1)
        .drop("level")
    )


def _count_trading_slots(start: Column, end: Column) -> Column:
    """Estimate the trading periods between two times. Counting closed hours would mask a split between sessions."""
    length = interval_property(lambda interval: interval.length, MINUTE.length)
    slots_per_day = interval_property(
        lambda interval: _TRADING_DAY / interval.length if interval.is_intraday else 1.0
    )
    days = F.greatest(weekdays_between(start, end), F.lit(1))
    return F.least(periods_between(start, end, length), days * slots_per_day)


def _compute_baselines(metrics: DataFrame) -> DataFrame:
    """Compute each metric's median and spread per series, shrinking the spread towards the interval's prior."""
    agg_exprs = []
    for name in _METRICS:
        quantiles = F.percentile_approx(name, _QUANTILES, _QUANTILE_ACCURACY)
        agg_exprs += [
            quantiles[1].alias(f"{name}_median"),
            ((quantiles[2] - quantiles[0]) / 2).alias(f"{name}_spread"),
        ]
    series_stats = checkpointed(
        metrics.groupBy(*SERIES_KEY).agg(F.count("*").alias("candles"), *agg_exprs)
    )

    spread_cols = [f"{name}_spread" for name in _METRICS]
    has_history = F.col("candles") >= _PRIOR_CANDLES
    priors = series_stats.groupBy("interval_type").agg(
        *[
            F.percentile_approx(F.when(has_history, F.col(name)), 0.5).alias(
                f"usual_{name}"
            )
            for name in spread_cols
        ]
    )
    weight = F.col("candles") / (F.col("candles") + _PRIOR_CANDLES)
    blended = {
        name: weight * F.col(name) + (1 - weight) * F.coalesce(f"usual_{name}", name)
        for name in spread_cols
    }
    return (
        skew_safe_join(series_stats, priors, ["interval_type"])
        .withColumns(blended)
        .select(*series_stats.columns)
    )


def _robust_z_score(metric: str, min_spread: Column) -> Column:
    return (F.col(metric) - F.col(f"{metric}_median")) / F.greatest(
        f"{metric}_spread", min_spread
    )


def _is_reversal(change: Column, prev_change: Column) -> Column:
    return F.coalesce(
        F.abs(change + prev_change) < _REVERSAL_TOLERANCE * F.abs(prev_change),
        F.lit(False),
    )
