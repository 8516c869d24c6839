"""Next-day volume forecasts per instrument, expressed as ln(1 + volume).

All instruments share one linear model. It predicts the deviation from the instrument's rolling median, which
puts high- and low-volume instruments on the same scale and keeps the level robust to zero or extreme volumes.
"""

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from chandlery.analytics.prices import log_volume
from chandlery.functions.times import at
from chandlery.intervals import DAY, has_interval
from chandlery.operators.timeline import daily_timeline
from chandlery.runtime import checkpointed

log = logging.getLogger(__name__)

HISTORY_DAYS = 20

_RIDGE_PENALTY = 1e-3
# Round weights to this many decimals so that task completion order does not affect the forecast.
_WEIGHT_DECIMALS = 6


@dataclass(frozen=True)
class VolumeForecast:
    """Held-out ``predictions``, with the mean squared errors of the model and of a naive previous-day baseline."""

    predictions: DataFrame
    weights: dict[str, float]
    model_error: float | None
    baseline_error: float | None


def forecast_daily_volume(
    candles: DataFrame, cutoff: datetime, max_deviation: float = 3.0
) -> VolumeForecast:
    """Train on daily candles before ``cutoff`` and predict each remaining candle's volume from the previous twenty.

    Deviations from the median are clipped to ``max_deviation`` (by default a factor of about twenty), since
    larger ones are more likely bad data than signal. If the training labels are missing or constant, a warning
    is logged, ``weights`` is empty, and the forecast falls back to the rolling median.
    """
    examples = checkpointed(_build_features(candles, max_deviation))
    feature_cols = [name for name in examples.columns if name.startswith("by_")]
    is_train = F.col("candle_time") < at(cutoff)

    weights = _fit_weights(examples.where(is_train), feature_cols)
    predicted = sum(
        (F.col(name) * weight for name, weight in weights.items()), F.col("level")
    )
    held_out = examples.where(~is_train)
    predictions = held_out.select(
        "figi", "candle_time", "actual", "baseline", predicted.alias("predicted")
    )

    squared_errors = [
        (F.col(name) - F.col("actual")) ** 2 for name in ("predicted", "baseline")
    ]
    errors = predictions.agg(*map(F.avg, squared_errors)).first()
    log.info("held-out mean squared error: model %s, previous day %s", *errors)
    return VolumeForecast(predictions, weights, *errors)


def _build_features(candles: DataFrame, max_deviation: float) -> DataFrame:
    """Build ``actual``, the rolling median ``level`` and the ``by_*`` features per daily candle with a full history."""

    def history_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            "history": F.collect_list("actual").over(
                window.rowsBetween(-HISTORY_DAYS, -1)
            )
        }

    def mean_deviation(days: int) -> Column:
        deviations = [
            _clipped_deviation(F.element_at("history", -lag), max_deviation)
            for lag in range(1, days + 1)
        ]
        return sum(deviations[1:], deviations[0]) / days

    daily_volumes = candles.where(has_interval(DAY)).select(
        "figi", "candle_time", log_volume().alias("actual")
    )
    middle_values = F.slice(F.sort_array("history"), HISTORY_DAYS // 2, 2)
    weekday = F.weekday("candle_time")
    return (
        daily_timeline()
        .with_neighbours(daily_volumes, history_columns, before=HISTORY_DAYS)
        .where(F.size("history") == HISTORY_DAYS)
        .withColumn("level", (middle_values[0] + middle_values[1]) / 2)
        .withColumns(
            {
                "label": _clipped_deviation(F.col("actual"), max_deviation),
                "baseline": F.element_at("history", -1),
                **{
                    f"by_last_{span}": mean_deviation(span)
                    for span in (1, 2, 5, HISTORY_DAYS)
                },
                **{
                    f"by_weekday_{day}": (weekday == day).cast("double")
                    for day in range(7)
                },
            }
        )
        .drop("history")
    )


def _fit_weights(training: DataFrame, feature_cols: list[str]) -> dict[str, float]:
    if not training.agg(F.stddev("label")).first()[0]:
        log.warning(
            "there is nothing to learn from before the cutoff; the forecast is the recent median"
        )
        return {}
    assembled = VectorAssembler(inputCols=feature_cols, outputCol="features").transform(
        training
    )
    model = LinearRegression(
        solver="normal", regParam=_RIDGE_PENALTY, fitIntercept=False
    ).fit(assembled)
    return {
        name: round(float(weight), _WEIGHT_DECIMALS)
        for name, weight in zip(feature_cols, model.coefficients)
    }


def _clipped_deviation(value: Column, max_deviation: float) -> Column:
    return F.greatest(
        F.least(value - F.col("level"), F.lit(max_deviation)), F.lit(-max_deviation)
    )
