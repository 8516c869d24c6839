"""Build and incrementally refresh bar tables resampled from minute candles."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chandlery.intervals import DAY, MINUTE, Interval, has_interval
from chandlery.jobs.candles import upsert_candles
from chandlery.operators.bars import resample, resample_selected_bars
from chandlery.runtime import checkpointed
from chandlery.store import Store, layout
from chandlery.store.history import REFRESHABLE_INTERVALS
from chandlery.store.upsert import replace_rows


def rebuild_bars(store: Store, interval: Interval) -> None:
    """Fully rebuild the ``interval`` bar table from all live and archived minute candles."""
    store.recover()
    bars_table = store.table(layout.derived_bars(interval))
    bars_table.replace(
        bars_table.partitions(),
        checkpointed(resample(store.read_candles([MINUTE]), MINUTE, [interval])),
    )
    for stale_table in store.existing(layout.stale_bars(interval)):
        stale_table.drop(stale_table.partitions())


def initialise_bars(store: Store, interval: Interval) -> None:
    """Build the ``interval`` bar table if it is empty. Subsequent loads mark the bars they affect as stale."""
    if interval not in REFRESHABLE_INTERVALS:
        raise ValueError(
            f"{interval.text} bars span several partitions of minutes; rebuild them instead"
        )
    store.recover()
    if not store.table(layout.derived_bars(interval)).partitions():
        rebuild_bars(store, interval)


def refresh_stale_bars(store: Store, interval: Interval = DAY) -> DataFrame:
    """Rebuild only bars whose minute candles any job has changed, and return them with a ``changed_minutes`` count."""
    initialise_bars(store, interval)
    bars_table = store.table(layout.derived_bars(interval))
    stale_table = store.table(layout.stale_bars(interval))
    changed_minutes = F.size("minutes").cast("long").alias("changed_minutes")
    stale_bars = checkpointed(
        stale_table.read().select("figi", "candle_time", changed_minutes)
    )
    minute_partitions = store.candles.sizes_of(
        stale_bars.withColumn("interval_type", F.lit(MINUTE.code))
    )
    rebuilt_bars = resample_selected_bars(
        store.read_candle_partitions(minute_partitions), stale_bars, interval
    )
    bars = checkpointed(rebuilt_bars.join(stale_bars, ["figi", "candle_time"]))
    replace_rows(bars_table, bars.drop("changed_minutes"), bars_table.sizes_of(bars))
    stale_table.drop(stale_table.partitions())
    return bars


def refresh_bars(
    store: Store, feed: DataFrame, now: datetime, interval: Interval = DAY
) -> DataFrame:
    """Upsert the feed's minute candles into the store, then run ``refresh_stale_bars``."""
    initialise_bars(store, interval)
    upsert_candles(store, feed.where(has_interval(MINUTE)), now)
    return refresh_stale_bars(store, interval)
