"""End-to-end workflows composed of several jobs. Every stage is idempotent, so interrupted runs are safe to retry."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chandlery.functions.times import at
from chandlery.intervals import DAY, INTERVALS, MINUTE, Interval
from chandlery.jobs.archives import load_archives
from chandlery.jobs.bars import refresh_stale_bars, initialise_bars
from chandlery.jobs.candles import load_candles
from chandlery.jobs.dividends import load_dividends
from chandlery.jobs.instruments import enable, load_instruments
from chandlery.jobs.maintenance import archive_months, migrate, drop_expired_months
from chandlery.operators.universe import Selection
from chandlery.plans.window import LoadWindow, years_before
from chandlery.schemas import TOTAL_AMOUNT
from chandlery.sources.landing import LandingZone
from chandlery.store import Store


def bootstrap(
    store: Store,
    landing: LandingZone,
    window: LoadWindow,
    universe: Sequence[Selection],
) -> None:
    """Set up a store: load the catalogue, enable ``universe``, backfill from archives, load candles and dividends."""
    migrate(store)
    load_instruments(store, landing.catalogue(), window.now)
    enable(store, *universe)
    load_archives(store, landing.read("candle_archives"), window.start.year, window.now)
    load_candles(store, landing.read("candle_feed"), [MINUTE], window)
    load_dividends(store, landing.read("dividend_feed"), window)


def run_daily_refresh(store: Store, landing: LandingZone, window: LoadWindow) -> None:
    """Refresh the catalogue first, since it determines what to load, then load daily candles and dividends."""
    migrate(store)
    load_instruments(store, landing.catalogue(), window.now)
    load_candles(store, landing.read("candle_feed"), [DAY], window)
    load_dividends(store, landing.read("dividend_feed"), window)


def run_scheduled_load(
    store: Store, feed: DataFrame, intervals: Sequence[Interval], window: LoadWindow
) -> None:
    """Incrementally load the feed rows received by ``window.now`` and record the run in ``load_log``."""
    received = feed.where(F.col("received_at") <= at(window.now))
    load_candles(store, received, intervals, window).add_to_log(window.now)


def run_year_end(
    store: Store, feed: DataFrame, window: LoadWindow, years: int = 5
) -> None:
    """Drop months older than ``years``, archive previous years, load all intervals and refresh the daily bars.

    The load starts no earlier than the first retained month, so dropped months are not reloaded.
    """
    year_start = datetime(window.now.year, 1, 1)
    cutoff = years_before(window.now, years)
    initialise_bars(store, DAY)
    drop_expired_months(store, window.now, years)
    archive_months(store, year_start)
    retained_window = LoadWindow(
        max(window.start, datetime(cutoff.year, cutoff.month, 1)), window.now
    )
    load_candles(store, feed, INTERVALS, retained_window)
    # Archive again: the load may have created a live partition for a prior-year month newer than any archived one.
    archive_months(store, year_start)
    refresh_stale_bars(store, DAY)


def summarise_stored_data(store: Store, interval: Interval) -> DataFrame:
    """Return every instrument with summary statistics for its stored ``interval`` candles and its dividends."""
    candle_stats = (
        store.read_candles([interval])
        .groupBy("figi")
        .agg(
            F.count("*").alias("candles"),
            F.sum("volume").alias("total_volume"),
            F.min("candle_time").alias("first_time"),
            F.max_by("close_price", "candle_time").alias("last_close"),
        )
    )
    dividend_stats = (
        store.read_dividends()
        .groupBy("figi")
        .agg(
            F.count("*").alias("payments"),
            F.sum("amount").cast(TOTAL_AMOUNT).alias("total_amount"),
            F.max("payment_date").alias("last_payment_date"),
        )
    )
    summary = (
        store.instruments.read()
        .join(candle_stats, "figi", "left")
        .join(dividend_stats, "figi", "left")
    )
    return summary.fillna(0, ["candles", "total_volume", "payments", "total_amount"])
