"""Validation and transformation of the candle feed, and reports on the feed and the stored candles."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chandlery.functions.money import cast_quotation, format_quotation, quotation_value
from chandlery.functions.times import at
from chandlery.intervals import INTERVALS, Interval, has_interval, interval_property
from chandlery.operators import rules
from chandlery.operators.keys import last_per_key, reorder_sort_keys
from chandlery.operators.tasks import repartition_by_row_count
from chandlery.schemas import (
    CANDLE_KEY,
    CANDLE_VALUES,
    DELIVERY,
    PRICE,
    PRICE_COLUMNS,
    SERIES_KEY,
)

FEED_ORDER = ("received_at", "feed_id")


def feed_delivery() -> Column:
    """Build the ``delivery`` struct for a feed row. The archive position fields do not apply and are set to 0."""
    return F.struct(*FEED_ORDER, F.lit(0), F.lit(0)).cast(DELIVERY).alias("delivery")


def validate_candles(
    feed: DataFrame, instruments: DataFrame | None = None, read_once: bool = False
) -> rules.ValidationResult:
    """Split the feed into accepted and rejected rows. Figis are checked only if ``instruments`` is given."""
    validation_rules = [
        rules.ValidationRule("interval_type", "unknown", ~has_interval(*INTERVALS)),
        *rules.not_null_rules(*CANDLE_KEY),
        *rules.candle_rules(),
    ]
    return rules.validate_rows(feed, validation_rules, instruments, read_once)


def to_candles(
    accepted: DataFrame, now: datetime, row_count: int | None = None
) -> DataFrame:
    """Convert the latest feed row per key to a candle row with its ``delivery``. Missing values default to 0.

    The input is counted, unless ``row_count`` is given, and sorted in partitions of bounded size.
    An upsert reuses that partitioning to compare it with the stored candles.
    """
    repartitioned = repartition_by_row_count(
        accepted, *reorder_sort_keys(CANDLE_KEY, accepted.schema), count=row_count
    )
    return last_per_key(repartitioned, CANDLE_KEY, FEED_ORDER).select(
        *CANDLE_KEY,
        *[cast_quotation(F.col(name), PRICE).alias(name) for name in PRICE_COLUMNS],
        _volume_or_zero(),
        at(now).alias("created_at"),
        feed_delivery(),
    )


def format_feed_prices(feed: DataFrame) -> DataFrame:
    """Deduplicate feed rows and format their prices as exact decimal strings for export."""
    deliveries = repartition_by_row_count(
        feed.select("feed_id", *CANDLE_KEY, *CANDLE_VALUES), "feed_id"
    ).distinct()
    return deliveries.select(
        "feed_id",
        *CANDLE_KEY,
        *[
            format_quotation(F.col(name)).alias(name.replace("price", "text"))
            for name in PRICE_COLUMNS
        ],
        _volume_or_zero(),
    )


def revisions(feed: DataFrame) -> DataFrame:
    """Return the keys that were delivered more than once. ``versions`` is 1 if the candle never changed."""
    values = F.struct(
        *[quotation_value(F.col(name)).alias(name) for name in PRICE_COLUMNS],
        _volume_or_zero(),
    )
    timestamped = feed.where(F.col("candle_time").isNotNull())
    repartitioned = repartition_by_row_count(
        timestamped.select(*CANDLE_KEY, *FEED_ORDER, *CANDLE_VALUES), "feed_id"
    )
    deliveries = repartitioned.select(
        *CANDLE_KEY, *FEED_ORDER, values.alias("version")
    ).distinct()
    key_stats = deliveries.groupBy("figi", "candle_time", "interval_type").agg(
        F.count("*").alias("deliveries"),
        F.size(F.collect_set("version")).cast("long").alias("versions"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
    )
    return key_stats.where(F.col("deliveries") > 1)


def get_series_between(
    candles: DataFrame, figi: str, interval: Interval, start: datetime, end: datetime
) -> DataFrame:
    """Return one series from ``start`` to ``end`` inclusive, ordered by time."""
    predicate = (
        (F.col("figi") == figi)
        & has_interval(interval)
        & F.col("candle_time").between(at(start), at(end))
    )
    return (
        candles.where(predicate)
        .select("figi", "candle_time", *CANDLE_VALUES)
        .orderBy("candle_time")
    )


def get_time_bounds(candles: DataFrame) -> DataFrame:
    """Return the ``first_time``, ``last_time`` (the high-water mark) and number of ``candles`` of each series."""
    return candles.groupBy(*SERIES_KEY).agg(
        F.min("candle_time").alias("first_time"),
        F.max("candle_time").alias("last_time"),
        F.count("*").alias("candles"),
    )


def coverage(candles: DataFrame) -> DataFrame:
    """Compute the candle count per series and year as a fraction of the time slots in 365 days."""
    return (
        candles.groupBy(*SERIES_KEY, F.year("candle_time").alias("candle_year"))
        .agg(F.count("*").alias("candles"))
        .withColumn(
            "slots", interval_property(lambda interval: interval.slots_per_year)
        )
        .withColumn("coverage", F.col("candles") / F.col("slots"))
    )


def most_traded(
    candles: DataFrame, now: datetime, days: int = 30, limit: int = 20
) -> DataFrame:
    """Return the top ``limit`` figis by volume since ``days`` days before ``now``, summed across all intervals."""
    return (
        candles.where(F.col("candle_time") >= at(now - timedelta(days=days)))
        .groupBy("figi")
        .agg(F.sum("volume").alias("total_volume"))
        .orderBy(F.desc("total_volume"), "figi")
        .limit(limit)
    )


def _volume_or_zero() -> Column:
    return F.coalesce("volume", F.lit(0)).alias("volume")
