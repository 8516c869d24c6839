"""Resampling of candles into bars of longer intervals."""

import math
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chandlery.functions.times import (
    calendar_start,
    period_number,
    period_start,
    periods_between,
)
from chandlery.intervals import MINUTE, MONTH, WEEK, Interval, has_interval
from chandlery.operators.joins import is_broadcastable, split_by_bloom_filter
from chandlery.operators.keys import last_per_key
from chandlery.operators.tasks import repartition_by_row_count
from chandlery.schemas import BARS, CANDLE_VALUES, DATE, INT, PRICE_COLUMNS

_CALENDAR_UNITS = {WEEK: "week", MONTH: "month"}


def bar_start(time: Column, interval: Interval) -> Column:
    """Return the start of the bar containing ``time``. Weeks start on Monday and months are calendar months."""
    if interval in _CALENDAR_UNITS:
        return calendar_start(time, _CALENDAR_UNITS[interval])
    return period_start(time, interval.length)


def resample(
    candles: DataFrame, source: Interval, targets: Sequence[Interval]
) -> DataFrame:
    """Resample candles of the ``source`` interval to each of the ``targets`` in a single shuffle.

    A bar has the first open, maximum high, minimum low, last close and total volume of its
    ``source_candles``. Incomplete bars are included; empty ones are not.
    """
    for target in targets:
        if not _can_resample(source, target):
            raise ValueError(
                f"{target.text} bars cannot be built from {source.text} candles"
            )
    time = F.col("candle_time")
    df = candles.where(has_interval(source)).select(
        "figi", "candle_time", *CANDLE_VALUES
    )
    group_keys = ["figi"]

    if len(targets) > 1 and not _CALENDAR_UNITS.keys() & set(targets):
        # Many short target intervals together yield more bars than there are candles, so shuffle the
        # candles instead of the bars, partitioned into time buckets that no bar crosses.
        bucket_size = timedelta(
            minutes=math.lcm(
                *(target.length // timedelta(minutes=1) for target in targets)
            )
        )
        group_keys.append("stretch")
        df = repartition_by_row_count(
            df.withColumn("stretch", period_number(time, bucket_size)),
            *group_keys,
            growth=len(targets),
        )

    bar_keys = [
        F.struct(
            F.lit(t.code).alias("interval_type"), bar_start(time, t).alias("bar_start")
        )
        for t in targets
    ]
    return (
        df.select("*", F.inline(F.array(*bar_keys)))
        .groupBy(*group_keys, "interval_type", "bar_start")
        .agg(
            F.min_by("open_price", time).alias("open_price"),
            F.max("high_price").alias("high_price"),
            F.min("low_price").alias("low_price"),
            F.max_by("close_price", time).alias("close_price"),
            F.sum("volume").alias("volume"),
            F.count("*").alias("source_candles"),
        )
        .withColumnRenamed("bar_start", "candle_time")
        .select(*BARS.names)
    )


def resample_selected_bars(
    minute_candles: DataFrame, bars: DataFrame, interval: Interval
) -> DataFrame:
    """Build only the ``bars`` identified by figi and ``candle_time``.

    Minute candles are scanned once, and only aggregated bars are shuffled.
    """
    bucketed = minute_candles.withColumn(
        "bar", bar_start(F.col("candle_time"), interval)
    )
    bar_keys = bars.select("figi", F.col("candle_time").alias("bar"))
    if is_broadcastable(bar_keys):
        return resample(
            bucketed.join(F.broadcast(bar_keys), bar_keys.columns, "semi"),
            MINUTE,
            [interval],
        )
    candidates, _ = split_by_bloom_filter(bucketed, bar_keys, bar_keys.count())
    return resample(candidates, MINUTE, [interval]).join(
        bars.hint("merge"), ["figi", "candle_time"], "semi"
    )


def minute_grid(candles: DataFrame) -> DataFrame:
    """Align series by returning a row for every minute from each figi's first to last minute candle of a day.

    A minute without trades has zero volume and all prices forward-filled from the last close; ``age_minutes`` is the
    age of that close. If a minute has several candles, the latest is used. Overnight gaps are not filled.
    """
    time = F.col("candle_time")
    minute = F.col("minute")
    age = F.col("age_minutes")
    df = candles.where(has_interval(MINUTE)).select("figi", time, *CANDLE_VALUES)
    deduped = last_per_key(
        df.withColumn("minute", bar_start(time, MINUTE)),
        ["figi", "minute"],
        ["candle_time"],
    )
    next_minute = F.lead(minute).over(
        Window.partitionBy("figi", minute.cast(DATE)).orderBy(minute)
    )
    spans = deduped.withColumn(
        "span",
        F.coalesce(
            periods_between(minute, next_minute, MINUTE.length).cast(INT), F.lit(1)
        ),
    )
    return spans.withColumn(
        "age_minutes", F.explode(F.sequence(F.lit(0), F.col("span") - 1))
    ).select(
        "figi",
        (minute + F.lit(MINUTE.length) * age).alias("candle_time"),
        *[
            F.when(age == 0, F.col(name)).otherwise(F.col("close_price")).alias(name)
            for name in PRICE_COLUMNS
        ],
        F.when(age == 0, F.col("volume")).otherwise(0).alias("volume"),
        age,
    )


def _can_resample(source: Interval, target: Interval) -> bool:
    """Return whether every ``source`` candle falls within a single ``target`` bar."""
    if source in _CALENDAR_UNITS:
        return source == target
    return not target.length % source.length
