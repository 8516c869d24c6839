"""Jobs that load candles from the feed. All instruments and intervals are processed in a single batch."""

import logging
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chandlery.functions.times import at
from chandlery.intervals import DAY, Interval, has_interval, parse_intervals
from chandlery.jobs.instruments import load_instruments
from chandlery.operators.candles import validate_candles, get_time_bounds, to_candles
from chandlery.operators.joins import skew_safe_join
from chandlery.operators.universe import is_active, is_trading
from chandlery.plans.candles import (
    load_plan,
    filter_requested_candles,
    with_last_loaded,
    plan_time_predicate,
)
from chandlery.plans.gaps import find_missing_days
from chandlery.plans.window import LoadWindow
from chandlery.runtime import checkpointed, run_concurrently
from chandlery.schemas import DATE, SERIES_KEY
from chandlery.store import Store, layout
from chandlery.store.history import last_candles, prepare_candle_upsert
from chandlery.store.upsert import INSERTED, replace_rows

log = logging.getLogger(__name__)


class InstrumentNotFound(LookupError):
    """Neither the store nor the catalogue has the figi as a normally trading instrument."""


@dataclass(frozen=True)
class CandleLoadResult:
    """The result of an incremental load: its ``plan`` and the upsert ``outcomes`` of the loaded candles."""

    store: Store
    intervals: Sequence[Interval]
    plan: DataFrame
    outcomes: DataFrame

    def progress(self) -> DataFrame:
        """Return each planned series' ``action`` and ``inserted``/``overwritten`` counts without reading a table."""
        is_inserted = F.col("outcome") == INSERTED
        upsert_counts = self.outcomes.groupBy(*SERIES_KEY).agg(
            F.count_if(is_inserted).alias("inserted"),
            F.count_if(~is_inserted).alias("overwritten"),
        )
        return (
            self.plan.select(*SERIES_KEY, "action")
            .join(upsert_counts, list(SERIES_KEY), "left")
            .fillna(0)
        )

    def series_report(self) -> DataFrame:
        """Return each planned series' ``skipped`` flag, upsert counts and stored candle statistics."""
        report = self._with_holdings(self.progress())
        return report.withColumn("action", F.col("action") == "skip").withColumnRenamed(
            "action", "skipped"
        )

    def add_to_log(self, run_time: datetime) -> None:
        """Write per-series load counts and statistics to ``load_log``. Computing total volume scans the history."""
        table = self.store.table(layout.LOAD_LOG)
        tickers = self.store.instruments.read().select("figi", "ticker")
        entries = self._with_holdings(self.progress()).join(tickers, "figi")
        entries = entries.withColumns(
            {
                "run_time": at(run_time),
                "loaded": F.col("inserted") + F.col("overwritten"),
            }
        )
        replace_rows(
            table,
            entries.select(*table.spec.schema.names),
            [(int(f"{run_time:%Y%m%d}"),)],
        )

    def _with_holdings(self, series: DataFrame) -> DataFrame:
        stored_stats = (
            self.store.read_candles(self.intervals)
            .groupBy(*SERIES_KEY)
            .agg(
                F.max("candle_time").alias("last_time"),
                F.max_by("close_price", "candle_time").alias("last_close"),
                F.sum("volume").alias("total_volume"),
            )
        )
        return series.join(stored_stats, list(SERIES_KEY), "left").fillna(
            0, ["total_volume"]
        )


def load_candles(
    store: Store,
    feed: DataFrame,
    intervals: Iterable[Interval | str],
    window: LoadWindow,
    figi: str | None = None,
    stop_before: datetime | None = None,
) -> CandleLoadResult:
    """Incrementally load candles from the feed for all enabled, trading instruments, or for a single ``figi``.

    Each series resumes at its last stored candle. If ``stop_before`` is set, only earlier candles are saved,
    so a long backfill can run in stages. ``last_loaded_time`` is updated even if saving fails.
    """
    intervals = parse_intervals(intervals)
    store.recover()
    instrument_filter = is_active() if figi is None else F.col("figi") == figi
    instruments = store.instruments.read(instrument_filter)
    plan = checkpointed(
        load_plan(
            instruments, last_candles(store, instruments, intervals), intervals, window
        )
    )

    feed_filter = has_interval(*intervals) & plan_time_predicate(plan)
    if figi is not None:
        feed_filter &= instrument_filter
    if stop_before:
        feed_filter &= F.col("candle_time").isNull() | (
            F.col("candle_time") < at(stop_before)
        )
    requested = filter_requested_candles(feed.where(feed_filter), plan).select(
        *feed.columns
    )
    # Nothing before a series' last stored candle is requested, so only that candle can be overwritten.
    resume_keys = plan.where(F.col("action") == "update").select(
        *SERIES_KEY, F.col("last_time").alias("candle_time")
    )

    try:
        outcomes = _save_candles(store, requested, window.now, replaceable=resume_keys)
    except BaseException:
        store.recover()
        last_stored = last_candles(
            store, store.instruments.read(instrument_filter), intervals
        )
        _write_last_loaded(
            store, last_stored.withColumnRenamed("candle_time", "last_time"), intervals
        )
        raise
    watermarks = plan.select(*SERIES_KEY, "last_time").union(
        outcomes.select(*SERIES_KEY, "candle_time")
    )
    _write_last_loaded(store, watermarks, intervals)
    return CandleLoadResult(store, intervals, plan, outcomes)


def load_on_request(
    store: Store,
    read_catalogue: Callable[[], DataFrame],
    feed: DataFrame,
    intervals: Iterable[Interval | str],
    window: LoadWindow,
    figi: str | None = None,
) -> CandleLoadResult:
    """Load candles for ``figi``, even if it is disabled, or for all enabled instruments if it is omitted.

    If the FIGI is not among the enabled instruments, the catalogue is refreshed first, since it may be a
    new listing. Raises ``InstrumentNotFound`` if it still matches no normally trading instrument.
    """
    intervals = parse_intervals(intervals)
    store.recover()
    matches_figi = F.col("figi") == figi
    if (
        figi is not None
        and store.instruments.read(matches_figi & is_active()).isEmpty()
    ):
        log.info("%s is not among the enabled instruments; loading the catalogue", figi)
        load_instruments(store, read_catalogue(), window.now)
        if store.instruments.read(matches_figi & is_trading()).isEmpty():
            raise InstrumentNotFound(
                f"no normally trading instrument has the figi {figi!r}"
            )
    return load_candles(store, feed, intervals, window, figi)


def upsert_candles(
    store: Store, feed: DataFrame, now: datetime, by_delivery: bool = False
) -> DataFrame:
    """Upsert the entire feed, including late-arriving bars and corrections of any age, and return the outcomes.

    If ``by_delivery`` is set, a stored candle is overwritten only by a more recent delivery.
    """
    store.recover()
    return _save_candles(store, feed, now, store.instruments.read(), by_delivery)


def retry_rejected(store: Store, now: datetime) -> DataFrame:
    """Upsert quarantined rows that now pass validation (e.g. after a catalogue refresh) and return the outcomes.

    Retried rows never overwrite a more recent delivery, and are removed from quarantine only after the commit.
    Rows that are still invalid remain quarantined with an up-to-date rejection reason.
    """
    store.recover()
    table = store.table(layout.REJECTED_CANDLES)
    validation = validate_candles(
        table.read().drop("reason"), store.instruments.read(), read_once=True
    )
    outcomes = prepare_candle_upsert(
        store, to_candles(validation.accepted, now), True, validation.offered
    ).commit()
    join_keys = ["feed_id", "received_at", "reason"]
    if months := table.sizes_of(
        table.read().select(*join_keys).join(validation.rejected, join_keys, "anti")
    ):
        table.replace(
            months,
            table.with_partition_columns(validation.rejected).where(
                table.within(months)
            ),
        )
    return outcomes


def backfill_gaps(store: Store, feed: DataFrame, now: datetime) -> DataFrame:
    """Backfill daily candles for missing trading days and return the outcomes. Stored candles are not modified."""
    store.recover()
    missing_days = checkpointed(
        find_missing_days(store.read_candles([DAY])).select("figi", "day")
    )
    daily_feed = feed.where(has_interval(DAY)).withColumn(
        "day", F.col("candle_time").cast(DATE)
    )
    backfill_rows = skew_safe_join(
        daily_feed, missing_days, ["figi", "day"], "semi"
    ).select(*feed.columns)
    return upsert_candles(store, backfill_rows, now)


def refresh_last_loaded(
    store: Store, candles: DataFrame, intervals: Iterable[Interval | str]
) -> None:
    """Set ``last_loaded_time`` of enabled, trading instruments from ``candles``. The last interval takes precedence."""
    intervals = parse_intervals(intervals)
    store.recover()
    watermarks = get_time_bounds(candles).join(
        store.instruments.read(is_active()), "figi", "semi"
    )
    _write_last_loaded(store, watermarks, intervals)


def _save_candles(
    store: Store,
    feed: DataFrame,
    now: datetime,
    instruments: DataFrame | None = None,
    by_delivery: bool = False,
    replaceable: DataFrame | None = None,
) -> DataFrame:
    """Read the feed once, quarantine invalid rows in ``rejected_candles``, and upsert the valid ones."""
    validation = validate_candles(feed, instruments, read_once=True)
    pending_upsert, _ = run_concurrently(
        store.spark,
        lambda: prepare_candle_upsert(
            store,
            to_candles(validation.accepted, now),
            by_delivery,
            validation.offered,
            replaceable,
        ),
        lambda: store.quarantine(layout.REJECTED_CANDLES, validation.rejected),
    )
    return pending_upsert.commit()


def _write_last_loaded(
    store: Store, watermarks: DataFrame, intervals: Sequence[Interval]
) -> None:
    store.instruments.overwrite(
        with_last_loaded(store.instruments.read(), watermarks, intervals)
    )
