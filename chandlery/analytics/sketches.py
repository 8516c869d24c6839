"""Approximate profiles of the store and the feed. Tasks exchange small mergeable sketches instead of rows."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chandlery.functions.times import month_label, periods_between
from chandlery.operators.joins import skew_safe_join
from chandlery.schemas import CANDLE_KEY, DATE

# A quantile's rank error is at most about 1/_QUANTILE_ACCURACY of the group size.
_QUANTILE_ACCURACY = 2000
# Theta sketches with 2^14 entries are exact up to that cardinality and have a 0.8% standard error above it.
_SKETCH_BITS = 14


def volume_quantiles(candles: DataFrame, instruments: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of volume per instrument type, interval and year."""
    with_type = skew_safe_join(
        candles, instruments.select("figi", "instrument_type"), ["figi"]
    )
    quantiles = F.percentile_approx("volume", [0.5, 0.9, 0.99], _QUANTILE_ACCURACY)
    return with_type.groupBy(
        "instrument_type", "interval_type", F.year("candle_time").alias("candle_year")
    ).agg(
        F.count("*").alias("candles"),
        *[
            quantiles[index].alias(name)
            for index, name in enumerate(("volume_p50", "volume_p90", "volume_p99"))
        ],
    )


def estimate_feed_cardinality(feed: DataFrame) -> DataFrame:
    """Count feed rows and estimate distinct candles and figis, per month of candle_time and overall (``'all'``).

    The feed is read once: the overall figures come from merging the monthly sketches.
    """
    monthly = (
        feed.where(F.col("candle_time").isNotNull())
        .groupBy(F.trunc(F.col("candle_time").cast(DATE), "month").alias("month"))
        .agg(
            F.count("*").alias("feed_rows"),
            F.theta_sketch_agg(F.xxhash64(*CANDLE_KEY), _SKETCH_BITS).alias(
                "distinct_candles"
            ),
            F.theta_sketch_agg(F.xxhash64("figi"), _SKETCH_BITS).alias(
                "distinct_figis"
            ),
        )
    )
    sketch_cols = ("distinct_candles", "distinct_figis")
    overall = monthly.agg(
        F.lit("all"),
        F.coalesce(F.sum("feed_rows"), F.lit(0)),
        *[F.theta_union_agg(name, _SKETCH_BITS) for name in sketch_cols],
    )
    periods = monthly.select(
        month_label(F.col("month")).alias("period"), "feed_rows", *sketch_cols
    ).union(overall)
    return periods.withColumns(
        {name: F.theta_sketch_estimate(name) for name in sketch_cols}
    )


def feed_delay(feed: DataFrame) -> DataFrame:
    """Compute the maximum, median and 95th percentile of feed latency in seconds, per arrival date and interval."""
    deliveries = (
        feed.where(F.col("candle_time").isNotNull())
        .select(
            "feed_id",
            F.col("received_at").cast(DATE).alias("received_date"),
            "interval_type",
            periods_between(
                F.col("candle_time"), F.col("received_at"), timedelta(seconds=1)
            ).alias("delay"),
        )
        .distinct()
    )
    quantiles = F.percentile_approx("delay", [0.5, 0.95], _QUANTILE_ACCURACY)
    return deliveries.groupBy("received_date", "interval_type").agg(
        F.count("*").alias("deliveries"),
        F.max("delay").alias("max_delay"),
        quantiles[0].alias("delay_p50"),
        quantiles[1].alias("delay_p95"),
    )
