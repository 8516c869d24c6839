"""Registry of the reports, load plans and analyses available through ``chandlery report``."""

from collections.abc import Callable
from datetime import datetime, timedelta

from pyspark.sql import DataFrame

from chandlery.analytics import (
    anomalies,
    backtest,
    forecast,
    income,
    peers,
    prices,
    sketches,
    smoothing,
    tiers,
)
from chandlery.cli.context import Context
from chandlery.intervals import DAY, INTERVALS, MINUTE, MONTH
from chandlery.jobs import maintenance
from chandlery.operators import audits, bars, candles, catalogue, edits, universe
from chandlery.plans import archives as archive_plans
from chandlery.plans import candles as candle_plans
from chandlery.plans import dividends as dividend_plans
from chandlery.plans import gaps
from chandlery.sources import archives
from chandlery.store.history import last_candles
from chandlery.store.layout import CORE_TABLES
from chandlery.streaming import monitors


def _build_load_plan(c: Context) -> DataFrame:
    active_instruments = c.instruments.where(universe.is_active())
    return candle_plans.load_plan(
        active_instruments,
        last_candles(c.store, active_instruments, INTERVALS),
        INTERVALS,
        c.window,
    )


def _read_core_tables(c: Context) -> dict[str, DataFrame]:
    return {name: c.store.table(spec).read() for name, spec in CORE_TABLES.items()}


def _read_daily_candles(c: Context) -> DataFrame:
    return c.store.read_candles([DAY])


def _days_ago(c: Context, days: int) -> datetime:
    return c.now - timedelta(days=days)


def _read_archives(c: Context) -> DataFrame:
    return c.landing.read("candle_archives")


REPORTS: dict[str, Callable[[Context], DataFrame]] = {
    # Instrument universe
    "instruments": lambda c: universe.list_instruments(c.instruments),
    "universe": lambda c: universe.counts_by_type_and_currency(c.instruments),
    "types": lambda c: universe.counts_by_type(c.instruments),
    "enabled": lambda c: universe.enabled_instruments(c.instruments),
    "disabled": lambda c: universe.disabled_instruments(c.instruments),
    "sectors": lambda c: universe.sector_stats(c.instruments),
    "shortable": lambda c: universe.shortable_instruments(c.instruments),
    "largest-issues": lambda c: universe.largest_issues(c.instruments),
    "most-traded": lambda c: candles.most_traded(
        c.store.read_candles(since=_days_ago(c, 30)), c.now
    ),
    # Load planning
    "load-plan": _build_load_plan,
    "chunk-plan": lambda c: candle_plans.chunk_plan(
        _build_load_plan(c), c.config.limits
    ),
    "dividend-plan": lambda c: dividend_plans.load_plan(
        c.instruments, c.store.read_dividends(), c.window
    ),
    "archive-plan": lambda c: archive_plans.build_year_plan(
        c.instruments, _read_archives(c), c.window.start.year, c.now.year
    ),
    "gaps": lambda c: gaps.build_backfill_plan(_read_daily_candles(c), c.candle_feed),
    "stale": lambda c: candle_plans.find_stale_series(
        c.instruments, c.store.read_candles(), c.now
    ),
    # Store contents and data quality
    "series": lambda c: candles.get_time_bounds(c.store.read_candles()),
    "coverage": lambda c: candles.coverage(c.store.read_candles()),
    "months": lambda c: maintenance.summarise_months(c.store.read_candles()),
    "files": lambda c: maintenance.summarise_files(c.store.candles),
    "constraints": lambda c: audits.check_tables(_read_core_tables(c)),
    "damaged-candles": lambda c: audits.damaged_candles(
        c.store.read_candles(), c.instruments
    ),
    "reconcile-days": lambda c: audits.reconcile_days(
        c.store.read_candles([MINUTE, DAY])
    ),
    # Landing zone feeds
    "downloads": lambda c: catalogue.summarise_downloads(c.landing.catalogue()),
    "details": lambda c: catalogue.get_latest_details(c.landing.catalogue()),
    "history": lambda c: catalogue.build_version_history(c.landing.catalogue()),
    "drift": lambda c: catalogue.detect_status_drift(
        c.instruments, c.landing.catalogue()
    ),
    "violations": lambda c: audits.find_feed_violations(
        {name: c.landing.read(name) for name in audits.AUDITED_FEEDS}
    ),
    "revisions": lambda c: candles.revisions(c.candle_feed),
    "feed-size": lambda c: sketches.estimate_feed_cardinality(c.candle_feed),
    "feed-delay": lambda c: sketches.feed_delay(c.candle_feed),
    "archives": lambda c: archives.build_inventory(_read_archives(c)),
    "archive-files": lambda c: archives.read_archives(_read_archives(c)).member_stats(),
    "reconcile-archives": lambda c: audits.reconcile_minutes(
        archives.read_archives(_read_archives(c)).latest_candles(),
        c.store.read_candles([MINUTE]),
    ),
    "rename-chains": lambda c: edits.resolve_chains(c.landing.read("instrument_edits")),
    # Streaming monitors
    "freshness": lambda c: monitors.freshness(c.store, c.now),
    "hourly-bars": lambda c: monitors.hourly_bars(c.store),
    "sessions": lambda c: monitors.get_trading_sessions(c.store),
    # Analytics
    "rolling": lambda c: prices.compute_rolling_stats(_read_daily_candles(c)),
    "smoothed": lambda c: smoothing.compute_emas(c.store.read_candles()),
    "split-adjusted": lambda c: prices.split_adjusted(
        _read_daily_candles(c), c.instruments
    ),
    "minute-grid": lambda c: bars.minute_grid(c.store.read_candles([MINUTE])),
    "backtest": lambda c: backtest.crossover_backtest(c.store.read_candles()),
    "sparklines": lambda c: prices.sparklines(
        c.store.read_candles([DAY, MONTH]), c.instruments, c.now.year - 1
    ),
    "turnover": lambda c: prices.compute_sector_turnover(
        _read_daily_candles(c), c.instruments
    ),
    "yields": lambda c: income.compute_dividend_yields(
        c.store.read_dividends(), _read_daily_candles(c)
    ),
    "total-return": lambda c: income.compute_total_return_index(
        _read_daily_candles(c), c.store.read_dividends(), c.instruments
    ),
    "peers": lambda c: peers.find_correlated_peers(
        _read_daily_candles(c), c.instruments, _days_ago(c, 92), c.now
    ),
    "volume-quantiles": lambda c: sketches.volume_quantiles(
        c.store.read_candles(), c.instruments
    ),
    "tiers": lambda c: tiers.cluster_instruments(_read_daily_candles(c)),
    "forecast": lambda c: forecast.forecast_daily_volume(
        _read_daily_candles(c), _days_ago(c, 45)
    ).predictions,
    "anomalies": lambda c: anomalies.score_anomalies(
        c.store.read_candles(), c.instruments
    ).dropna(subset="anomaly"),
}
