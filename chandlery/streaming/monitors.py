"""Live views of the incoming candle feed: hourly bars, high-water marks and trading sessions.

They monitor the feed itself, so they include every figi, known or not, and do not modify the store's candles.
"""

from dataclasses import replace
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import ArrayType

from chandlery.functions.times import at, period_start, to_utc
from chandlery.intervals import HOUR, MINUTE, has_interval
from chandlery.operators.bars import resample_selected_bars
from chandlery.operators.candles import validate_candles, to_candles
from chandlery.operators.timeline import INTRADAY_BLOCK, Timeline
from chandlery.plans.candles import is_stale
from chandlery.plans.window import utc_now
from chandlery.runtime import checkpointed, session_setting
from chandlery.schemas import LONG, SERIES_KEY, TEXT, TIMESTAMP, record
from chandlery.store import Store, layout
from chandlery.store.history import find_changed_bars
from chandlery.store.upsert import merge_into_partitions, prepare_upsert, replace_rows
from chandlery.streaming import batches

# Consecutive candles belong to the same trading session if they are less than this far apart.
SESSION_GAP = timedelta(minutes=30)

FEED_MINUTES = layout.CANDLES.named("feed_minutes")
FEED_HOURS = layout.derived_bars(HOUR).named("feed_hours")
FEED_HIGH_WATER_MARKS = layout.TableSpec(
    "feed_marks",
    record(
        figi=TEXT,
        interval_type=TEXT,
        rows_seen=LONG,
        last_time=TIMESTAMP,
        last_received=TIMESTAMP,
    ),
    SERIES_KEY,
)
FEED_SLOTS = layout.TableSpec(
    "feed_slots",
    record(figi=TEXT, slot=TIMESTAMP, times=ArrayType(TIMESTAMP)),
    ("figi", "slot"),
    (layout.by_day("slot"),),
)


def stream_hourly_bars(
    store: Store, feed: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain ``feed_hours``. A revised minute candle replaces the earlier one, and its hourly bar is recomputed."""
    minute_table = store.table(FEED_MINUTES)
    hour_table = store.table(FEED_HOURS)

    def process_batch(batch_df: DataFrame, _: str) -> None:
        minutes_df = to_candles(
            validate_candles(batch_df).accepted, utc_now(), batch_df.count()
        )
        pending = prepare_upsert(
            minute_table, minutes_df, ["created_at"], by_delivery=True, keys=batch_df
        )
        if not pending.occupied:
            pending = replace(pending, compared=checkpointed(pending.compared))
        changed_df = checkpointed(
            find_changed_bars(pending.outcomes, HOUR).drop("minutes")
        )
        # Write the bars first. After a failure between the writes, the replayed batch detects the same changed
        # minutes and rewrites the same bars; in the reverse order it would detect no changes and leave them stale.
        replace_rows(
            hour_table,
            resample_selected_bars(pending.preview(), changed_df, HOUR),
            hour_table.sizes_of(changed_df),
        )
        pending.commit()

    return batches.start(
        store, "hourly_bars", feed.where(has_interval(MINUTE)), process_batch, every
    )


def hourly_bars(store: Store) -> DataFrame:
    """Return the hourly bars computed from the feed so far."""
    return (
        store.table(FEED_HOURS)
        .read()
        .drop("interval_type")
        .withColumnRenamed("candle_time", "hour_start")
    )


def stream_marks(
    store: Store, feed: DataFrame, now: datetime | None = None, every: str | None = None
) -> StreamingQuery:
    """Track each series' high-water mark in ``feed_marks``, ignoring candles after ``now`` (default: the batch time).

    State is one row per series, so this uses a standard streaming aggregation.
    """
    table = store.table(FEED_HIGH_WATER_MARKS)
    high_water_marks_df = (
        feed.where(
            F.col("candle_time") <= (at(now) if now else to_utc(F.current_timestamp()))
        )
        .groupBy(*SERIES_KEY)
        .agg(
            F.count("*").alias("rows_seen"),
            F.max("candle_time").alias("last_time"),
            F.max("received_at").alias("last_received"),
        )
    )
    # Each state partition writes files on every batch, and state this small needs at most one partition per core.
    with session_setting(
        store.spark,
        "spark.sql.shuffle.partitions",
        store.spark.sparkContext.defaultParallelism,
    ):
        return batches.start(
            store,
            "marks",
            high_water_marks_df,
            lambda updates_df, _: replace_rows(
                table, updates_df, [layout.SINGLE_PARTITION]
            ),
            every,
        )


def freshness(store: Store, now: datetime) -> DataFrame:
    """Return the current high-water marks, flagging each series that is ``stale`` as of ``now``."""
    return (
        store.table(FEED_HIGH_WATER_MARKS)
        .read()
        .withColumn("stale", is_stale(F.col("last_time"), now))
    )


def stream_sessions(
    store: Store, feed: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Record each figi's traded minutes in ``feed_slots``, as one set per time slot of length ``SESSION_GAP``."""
    table = store.table(FEED_SLOTS)

    def merge_slots(slots_df: DataFrame) -> DataFrame:
        return slots_df.groupBy("figi", "slot").agg(
            F.array_distinct(F.flatten(F.collect_list("times"))).alias("times")
        )

    def process_batch(batch_df: DataFrame, _: str) -> None:
        slot = period_start(F.col("candle_time"), SESSION_GAP).alias("slot")
        slots_df = batch_df.groupBy("figi", slot).agg(
            F.collect_set("candle_time").alias("times")
        )
        merge_into_partitions(table, slots_df, table.sizes_of(slots_df), merge_slots)

    minutes_df = feed.where(
        has_interval(MINUTE) & F.col("candle_time").isNotNull()
    ).select("figi", "candle_time")
    return batches.start(store, "sessions", minutes_df, process_batch, every)


def get_trading_sessions(store: Store) -> DataFrame:
    """Return the sessions of continuous trading seen so far, including those still open.

    A session gap cannot fit inside a slot, so sessions consist of whole slots. Sessionization runs in
    parallel over blocks of a few days, and sessions are merged across block boundaries.
    """
    timeline = Timeline(["figi"], "first_time", INTRADAY_BLOCK)
    first_time = F.col("first_time")
    slots_df = store.table(FEED_SLOTS).read()
    bounds_df = slots_df.selectExpr(
        "figi",
        "array_min(times) first_time",
        "array_max(times) last_time",
        "size(times) minutes",
    )
    lagged_df = timeline.with_neighbours(
        bounds_df,
        lambda window: {"previous": F.lag("last_time").over(window)},
        before=1,
    )
    session_start = F.when(
        F.isnull("previous") | (first_time >= F.col("previous") + SESSION_GAP),
        first_time,
    )
    return (
        timeline.with_running(
            checkpointed(lagged_df), {"opened": (F.max, session_start)}
        )
        .groupBy("figi", F.col("opened").alias("first_time"))
        .agg(F.max("last_time").alias("last_time"), F.sum("minutes").alias("minutes"))
    )
