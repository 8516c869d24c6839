"""Incremental load planning for candles. Watermarks come from the stored candles, never from a state table."""

from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chandlery.functions.times import at, minute_label, periods_between
from chandlery.intervals import (
    MINUTE,
    Interval,
    has_interval,
    parse_interval,
    interval_property,
)
from chandlery.operators.candles import get_time_bounds
from chandlery.operators.joins import skew_safe_join
from chandlery.operators.universe import is_active
from chandlery.plans.window import LoadWindow
from chandlery.runtime import checkpointed
from chandlery.schemas import CANDLE_KEY, DATE, INT, SERIES_KEY, TEXT, TIMESTAMP

# Maximum number of interval units per request, for intervals with no configured limit.
DEFAULT_REQUEST_LIMIT = 1440


def is_stale(last_time: Column, now: datetime) -> Column:
    """True if ``last_time`` lags ``now`` by more than one unit of the row's interval (a minute if it is unknown)."""
    return last_time < at(now) - interval_property(
        lambda interval: interval.unit, MINUTE.unit
    )


def load_plan(
    instruments: DataFrame,
    candles: DataFrame,
    intervals: Sequence[Interval],
    window: LoadWindow,
) -> DataFrame:
    """Return the load ``action`` and request range for each instrument and interval.

    ``'full'``: no candles are stored, so load from the window's start or the IPO date, whichever is later.
    ``'update'``: load from the last stored candle inclusive, since it may have been incomplete.
    ``'skip'``: the series is up to date, so its range is null.
    """
    structs = [
        F.struct(
            F.lit(i.code).alias("interval_type"), F.lit(i.text).alias("interval_text")
        )
        for i in intervals
    ]
    series = instruments.select("figi", "ipo_date", F.inline(F.array(*structs)))
    watermarks = get_time_bounds(candles.where(has_interval(*intervals)))

    last_time = F.col("last_time")
    action = (
        F.when(last_time.isNull(), "full")
        .when(is_stale(last_time, window.now), "update")
        .otherwise("skip")
    )
    full_load_start = F.greatest(at(window.start), F.col("ipo_date").cast(TIMESTAMP))
    return (
        series.join(watermarks, list(SERIES_KEY), "left")
        .select(
            *SERIES_KEY,
            "interval_text",
            "last_time",
            "ipo_date",
            action.alias("action"),
        )
        .withColumn(
            "range_from", F.when(_is_pending(), F.coalesce(last_time, full_load_start))
        )
        .withColumn("range_to", F.when(_is_pending(), at(window.now)))
        .drop("ipo_date")
    )


def filter_requested_candles(feed: DataFrame, plan: DataFrame) -> DataFrame:
    """Filter ``feed`` to the ranges in ``plan`` and add each series' range columns.

    Rows of a requested series with a null ``candle_time`` are kept so that they can be reported.
    """
    ranges = plan.where(_is_pending()).select(*SERIES_KEY, "range_from", "range_to")
    candle_time = F.col("candle_time")
    return skew_safe_join(feed, ranges, SERIES_KEY).where(
        candle_time.isNull()
        | candle_time.between(F.col("range_from"), F.col("range_to"))
    )


def plan_time_predicate(plan: DataFrame) -> Column:
    """Build a ``candle_time`` predicate with literal bounds covering ``plan``, so that scans can skip older files."""
    min_time, max_time = plan.agg(F.min("range_from"), F.max("range_to")).first()
    candle_time = F.col("candle_time")
    return (
        candle_time.isNull() | candle_time.between(at(min_time), at(max_time))
        if min_time
        else F.lit(False)
    )


def chunk_plan(plan: DataFrame, limits: Mapping[str, int] | None = None) -> DataFrame:
    """Split each range of a load plan into contiguous request chunks, capping the last at the range end.

    ``limits`` maps interval names to the maximum number of units per request.
    """
    ranges = plan.where(F.col("range_from") < F.col("range_to")).withColumn(
        "width", _chunk_width(limits)
    )
    # Each range explodes into thousands of rows, which Spark cannot anticipate when it coalesces small partitions.
    repartitioned = ranges.repartition(
        plan.sparkSession.sparkContext.defaultParallelism, *SERIES_KEY
    )
    chunks = repartitioned.withColumn(
        "chunk_no", F.explode(F.sequence(F.lit(1), _chunk_count()))
    )
    start = F.col("chunk_from")
    label = F.when(
        interval_property(lambda interval: interval.is_intraday), minute_label(start)
    )
    return chunks.withColumn("chunk_from", _chunk_start()).select(
        *SERIES_KEY,
        "chunk_no",
        "chunk_from",
        F.least(start + F.col("width"), "range_to").alias("chunk_to"),
        F.call_function("div", F.col("width"), F.lit(timedelta(hours=1)))
        .cast(INT)
        .alias("width_hours"),
        label.otherwise(start.cast(DATE).cast(TEXT)).alias("from_label"),
    )


def compute_chunk_progress(
    plan: DataFrame, feed: DataFrame, limits: Mapping[str, int] | None = None
) -> DataFrame:
    """Count distinct feed candles per request chunk, with a running total per series.

    Chunks are start-inclusive and end-exclusive, except that the last includes its end. Empty chunks are omitted.
    """
    ranges = checkpointed(plan.where(F.col("range_from") < F.col("range_to")))
    candle_keys = feed.where(F.col("candle_time").isNotNull()).select(*CANDLE_KEY)
    received = (
        filter_requested_candles(candle_keys, ranges)
        .distinct()
        .withColumn("width", _chunk_width(limits))
    )
    chunk_no = F.least(
        periods_between(F.col("range_from"), F.col("candle_time"), F.col("width")) + 1,
        _chunk_count(),
    )
    # Each window partition has at most one row per chunk, regardless of the series' candle count.
    running_window = Window.partitionBy(*SERIES_KEY).orderBy("chunk_no")
    return (
        received.withColumn("chunk_no", chunk_no.cast(INT))
        .groupBy(*SERIES_KEY, "chunk_no", _chunk_start().alias("chunk_from"))
        .agg(F.count("*").alias("candles"))
        .withColumn("running_total", F.sum("candles").over(running_window))
    )


def find_stale_series(
    instruments: DataFrame, candles: DataFrame, now: datetime
) -> DataFrame:
    """Return the stale stored series of enabled, trading instruments, with their lag in seconds."""
    last_time = F.col("last_time")
    lag = periods_between(last_time, at(now), timedelta(seconds=1))
    stale_series = (
        get_time_bounds(candles)
        .where(is_stale(last_time, now))
        .join(instruments.where(is_active()), "figi")
    )
    return stale_series.select(
        *SERIES_KEY, "ticker", "last_time", lag.alias("lag_seconds")
    )


def with_last_loaded(
    instruments: DataFrame, watermarks: DataFrame, intervals: Sequence[Interval]
) -> DataFrame:
    """Update each instrument's ``last_loaded_time`` from ``watermarks`` (figi, interval_type, last_time).

    The last of the ``intervals`` with a watermark takes precedence. Instruments without one keep their value.
    """
    precedence = F.array_position(
        F.lit([interval.code for interval in intervals]), F.col("interval_type")
    )
    figi_watermarks = (
        watermarks.where(has_interval(*intervals) & F.col("last_time").isNotNull())
        .groupBy("figi")
        .agg(F.max_by("last_time", F.struct(precedence, "last_time")).alias("mark"))
    )
    joined = instruments.join(figi_watermarks, "figi", "left")
    return joined.withColumn(
        "last_loaded_time", F.coalesce("mark", "last_loaded_time")
    ).select(*instruments.columns)


def _is_pending() -> Column:
    return F.col("action") != "skip"


def _chunk_width(limits: Mapping[str, int] | None) -> Column:
    overrides = {parse_interval(name): limit for name, limit in (limits or {}).items()}
    if any(limit <= 0 for limit in overrides.values()):
        raise ValueError("request limits must be positive")
    return interval_property(
        lambda interval: interval.unit * overrides.get(interval, DEFAULT_REQUEST_LIMIT)
    )


def _chunk_count() -> Column:
    return (
        -periods_between(F.col("range_to"), F.col("range_from"), F.col("width"))
    ).cast(INT)


def _chunk_start() -> Column:
    return F.col("range_from") + F.col("width") * (F.col("chunk_no") - 1)
