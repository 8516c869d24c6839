"""Look up and upsert candles across the live and archive tables, and track stale derived bars."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chandlery.functions.literals import is_one_of
from chandlery.intervals import DAY, INTERVALS, MINUTE, Interval, has_interval
from chandlery.operators.bars import bar_start
from chandlery.operators.keys import union_all
from chandlery.runtime import checkpointed
from chandlery.schemas import SERIES_KEY, TIMESTAMP
from chandlery.store import layout
from chandlery.store.database import Store
from chandlery.store.table import Partition
from chandlery.store.upsert import (
    INSERTED,
    MAX_LISTED_FIGIS,
    UPDATED,
    Upsert,
    merge_into_partitions,
    prepare_upsert,
)

# Intervals of at most one day, whose bars can be refreshed from a single partition of minute candles.
REFRESHABLE_INTERVALS = [
    interval for interval in INTERVALS if interval.length <= DAY.length
]


def last_candles(
    store: Store, instruments: DataFrame, intervals: Sequence[Interval]
) -> DataFrame:
    """Return the latest stored ``candle_time`` (high watermark) per instrument and interval, or null if none.

    Partitions are scanned newest first, in batches of increasing size, until every series is found or no
    partitions remain. Later batches are filtered to the missing figis if there are at most ``MAX_LISTED_FIGIS``.
    """
    interval_codes = F.explode(F.lit([interval.code for interval in intervals])).alias(
        "interval_type"
    )
    watermarks = instruments.select(
        "figi", interval_codes, F.lit(None).cast(TIMESTAMP).alias("candle_time")
    )
    for batch_index, partitions in enumerate(
        _iter_partitions_newest_first(store, intervals)
    ):
        stored_df = store.read_candle_partitions(partitions).where(
            has_interval(*intervals)
        )
        if batch_index:
            missing_figis = (
                watermarks.where("candle_time IS NULL")
                .select("figi")
                .distinct()
                .take(MAX_LISTED_FIGIS + 1)
            )
            if not missing_figis:
                break
            if len(missing_figis) <= MAX_LISTED_FIGIS:
                stored_df = stored_df.where(
                    is_one_of("figi", [row.figi for row in missing_figis])
                )
        max_times = stored_df.groupBy(*SERIES_KEY).agg(
            F.max("candle_time").alias("found")
        )
        latest_time = F.coalesce("candle_time", "found").alias("candle_time")
        watermarks = checkpointed(
            watermarks.join(max_times, list(SERIES_KEY), "left").select(
                *SERIES_KEY, latest_time
            )
        )
    return watermarks


@dataclass(frozen=True)
class CandleUpsert:
    """A prepared but uncommitted candle upsert, with one part per target table (archive and live)."""

    store: Store
    parts: Sequence[Upsert]

    def commit(self) -> DataFrame:
        """Write the candles, and return the ``outcome`` of each.

        Affected derived bars are marked stale first, then the archive is written before the live table. An
        interruption therefore cannot leave an untracked stale bar or a gap before the latest candle of a series.
        """
        outcomes = union_all(part.outcomes for part in self.parts)
        minute_grain = layout.grain_of(MINUTE)
        months = {
            (month,)
            for part in self.parts
            for month, grain in part.written
            if grain.startswith(minute_grain)
        }
        for interval in REFRESHABLE_INTERVALS:
            if self.store.existing(layout.derived_bars(interval)):
                table = self.store.table(layout.stale_bars(interval))
                stale = find_changed_bars(outcomes, interval)
                merge_into_partitions(table, stale, months, _merge_changed_minutes)
        for part in self.parts:
            part.commit()
        return outcomes


def prepare_candle_upsert(
    store: Store,
    incoming_df: DataFrame,
    by_delivery: bool = False,
    keys: DataFrame | None = None,
    replaceable: DataFrame | None = None,
) -> CandleUpsert:
    """Prepare a candle upsert that preserves ``created_at`` and routes archived months to the archive table."""
    keys = incoming_df if keys is None else keys
    parts = []
    for table, predicate in store.candle_homes():
        routed_df = incoming_df.where(predicate)
        routed_replaceable = (
            None if replaceable is None else replaceable.where(predicate)
        )
        parts.append(
            prepare_upsert(
                table,
                routed_df,
                ["created_at"],
                by_delivery,
                keys.where(predicate),
                routed_replaceable,
            )
        )
    return CandleUpsert(store, parts)


def find_changed_bars(outcomes: DataFrame, interval: Interval) -> DataFrame:
    """Return the figi and ``candle_time`` of each bar an upsert affects, with its inserted or updated ``minutes``."""
    changes = outcomes.where(
        has_interval(MINUTE) & F.col("outcome").isin(INSERTED, UPDATED)
    )
    bar_time = bar_start(F.col("candle_time"), interval).alias("candle_time")
    return changes.groupBy("figi", bar_time).agg(
        F.collect_set("candle_time").alias("minutes")
    )


def _merge_changed_minutes(stale: DataFrame) -> DataFrame:
    minutes = F.array_distinct(F.flatten(F.collect_list("minutes")))
    return stale.groupBy("figi", "candle_time").agg(minutes.alias("minutes"))


def _iter_partitions_newest_first(
    store: Store, intervals: Sequence[Interval]
) -> Iterator[list[Partition]]:
    partitions = sorted(
        {
            partition
            for table in store.candle_tables()
            for partition in table.partitions()
        }
    )[::-1]
    grains = {layout.grain_of(interval) for interval in intervals}
    partitions_by_grain = [
        [partition for partition in partitions if partition[1].startswith(grain)]
        for grain in grains
    ]
    start, stop = 0, 2
    while batch := [
        partition for group in partitions_by_grain for partition in group[start:stop]
    ]:
        yield batch
        start, stop = stop, 32 * stop
