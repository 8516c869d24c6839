"""Gap detection and backfill planning for daily candles. Incremental loads never fill gaps before the watermark."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chandlery.intervals import DAY, has_interval
from chandlery.operators.joins import skew_safe_join
from chandlery.operators.tasks import repartition_by_row_count
from chandlery.runtime import checkpointed
from chandlery.schemas import DATE


def find_missing_days(candles: DataFrame) -> DataFrame:
    """Return each figi's missing trading days (``day``) between its first and last daily candles.

    A trading day is a date on which any figi has a daily candle. Consecutive missing days
    share ``gap_after``, the index of the last trading day before the gap.
    """
    stored_dates = _get_daily_candle_dates(candles)
    calendar = checkpointed(_build_trading_calendar(stored_dates))
    # Dates are deduplicated, so a figi's window partition is bounded by the calendar size, not its candle count.
    next_day_no = F.lead("day_no").over(Window.partitionBy("figi").orderBy("day_no"))
    gaps = (
        skew_safe_join(
            repartition_by_row_count(stored_dates, "figi").distinct(), calendar, ["day"]
        )
        .select(
            "figi", F.col("day_no").alias("gap_after"), next_day_no.alias("gap_before")
        )
        .where(F.col("gap_before") > F.col("gap_after") + 1)
    )
    missing_days = gaps.withColumn(
        "day_no", F.explode(F.sequence(F.col("gap_after") + 1, F.col("gap_before") - 1))
    )
    return missing_days.join(calendar, "day_no").select("figi", "day", "gap_after")


def build_backfill_plan(candles: DataFrame, feed: DataFrame) -> DataFrame:
    """Return one row per figi and gap, with the number of missing trading days that the feed can backfill."""
    feed_dates = (
        _get_daily_candle_dates(feed).distinct().withColumn("offered", F.lit(True))
    )
    return (
        find_missing_days(candles)
        .join(feed_dates, ["figi", "day"], "left")
        .groupBy("figi", "gap_after")
        .agg(
            F.min("day").alias("gap_from"),
            F.max("day").alias("gap_to"),
            F.count("*").alias("missing_days"),
            F.count("offered").alias("days_in_feed"),
        )
        .drop("gap_after")
    )


def _get_daily_candle_dates(candles: DataFrame) -> DataFrame:
    return candles.where(has_interval(DAY)).select(
        "figi", F.col("candle_time").cast(DATE).alias("day")
    )


def _build_trading_calendar(dates: DataFrame) -> DataFrame:
    """Index the distinct trading days in date order. With at most 366 per year, a single task is enough."""
    days = dates.agg(F.sort_array(F.collect_set("day")).alias("days"))
    return days.select(F.posexplode("days").alias("day_no", "day"))
