"""Test reports and analytics on small datasets with hand-calculated expected results."""

import math
from datetime import date, timedelta
from decimal import Decimal

import pytest

from chandlery.analytics import backtest, prices
from chandlery.intervals import DAY, MONTH
from chandlery.operators import audits, bars, candles, catalogue, universe
from tests.compare import assert_rows_equal
from tests.rows import EARLIER, NOW, candle, dividend, instrument, make_listing, t


def days(figi, close_prices, **overrides):
    return [
        candle(figi, EARLIER + timedelta(100 * n), close, DAY, **overrides)
        for n, close in enumerate(close_prices)
    ]


@pytest.fixture
def market(frames):
    return frames.instruments(
        instrument(
            "A", sector="oil", issue_size=10, isin="RU01", short_enabled_flag=True
        ),
        instrument(
            "B", sector="oil", issue_size=30, isin="US01", enabled=False, currency="usd"
        ),
        instrument(
            "C", sector="", issue_size=30, enabled=False, instrument_type="bond"
        ),
        instrument("D", isin="ru02"),
        instrument(
            "HALTED",
            sector="oil",
            issue_size=99,
            isin="RU03",
            short_enabled_flag=True,
            trading_status="halt",
        ),
    )


def test_counts_exclude_non_trading_instruments(market):
    expected_by_currency = [
        ("bond", "rub", 1, 0, 1),
        ("share", "rub", 2, 2, 0),
        ("share", "usd", 1, 0, 1),
    ]
    assert_rows_equal(
        universe.counts_by_type_and_currency(market), expected_by_currency, ordered=True
    )
    assert_rows_equal(
        universe.counts_by_type(market), [("bond", 1, 0), ("share", 3, 2)]
    )
    assert_rows_equal(
        universe.sector_stats(market),
        [("oil", 2, 1, 20.0), ("", 1, 0, 30.0)],
        ordered=True,
    )


def test_reports_filter_and_sort_instruments(market):
    def collect_figis(report_df):
        return [row.figi for row in report_df.collect()]

    assert collect_figis(universe.largest_issues(market, 2)) == ["B", "C"]
    assert (
        collect_figis(universe.search_isin(market, "RU")) == ["A"]
        and collect_figis(universe.search_isin(market, "%")) == []
    )
    assert collect_figis(universe.disabled_instruments(market)) == ["C", "B"]
    assert collect_figis(universe.shortable_instruments(market)) == ["A"]
    assert collect_figis(
        universe.with_disabled(
            market, [universe.Selection(isins=["RU01", "RU03"])]
        ).where("enabled")
    ) == ["D"]


def test_audit_counts_violations_per_constraint(frames):
    duplicate_instruments = [
        instrument("A", name=None),
        instrument("A", currency="euro"),
        instrument("A"),
    ]
    tables = {
        "instruments": frames.instruments(*duplicate_instruments),
        "dividends": frames.dividends(
            dividend(1, "A", NOW), dividend(2, "A", NOW), dividend(2, "B", NOW)
        ),
    }
    assert_rows_equal(
        audits.check_tables(tables).where("violations > 0"),
        [
            ("instruments", "name", "null", 1),
            ("instruments", "currency", "length", 1),
            ("instruments", "figi", "unique", 2),
            ("dividends", "id", "unique", 1),
            ("dividends", "figi, payment_date", "unique", 1),
        ],
    )


def test_catalogue_reports_download_counts_and_latest_details(frames):
    preferred = make_listing(
        2, "A", share_type="SHARE_TYPE_PREFERRED", issue_size_plan=0
    )
    halted = make_listing(
        3,
        "B",
        trading_status="SECURITY_TRADING_STATUS_BREAK_IN_TRADING",
        issue_size_plan=5,
    )
    shares = [
        make_listing(1, "A", share_type="SHARE_TYPE_COMMON", received_at=EARLIER),
        preferred,
        preferred,
        halted,
    ]
    raw_catalogue = frames.catalogue([*shares, make_listing(4, None)])

    assert_rows_equal(
        catalogue.summarise_downloads(raw_catalogue),
        [("share", EARLIER, 1, 0, 0, 1), ("share", NOW, 3, 1, 1, 1)],
    )
    details_df = catalogue.get_latest_details(raw_catalogue).select(
        "figi", "status_label", "share_type", "issue_size_plan"
    )
    assert_rows_equal(
        details_df,
        [("A", "normal_trading", "preferred", None), ("B", "break_in_trading", "", 5)],
    )


def test_rolling_stats_require_full_window_and_skip_zero_closes(frames):
    stats_df = prices.compute_rolling_stats(
        frames.candles(*days("A", [1, 2, 0, 8])), days=2
    ).drop("figi", "candle_time")
    assert_rows_equal(
        stats_df,
        [(None, None, None), (2.0, 1.5, None), (4.0, 5.0, math.log(2) / math.sqrt(2))],
    )


def test_turnover_is_close_times_volume_times_lot_size(frames):
    instruments_df = frames.instruments(
        instrument("A", sector="oil", lot_size=10), instrument("B")
    )
    candles_df = frames.candles(
        *days("A", [3]),
        *days("B", [10]),
        *days("UNKNOWN", [9]),
        candle("B", EARLIER, 9),
    )
    month = date(2020, 1, 1)
    expected = [
        (month, "rub", "oil", 1, 300.0, 0.75),
        (month, "rub", "", 1, 100.0, 0.25),
    ]
    assert_rows_equal(
        prices.compute_sector_turnover(candles_df, instruments_df), expected
    )


def test_sparklines_prefer_monthly_candle_and_coverage_counts_periods(frames):
    daily_candles = [
        candle("A", f"2024-{day}", close, DAY)
        for day, close in (("01-31", 2), ("03-01", 3), ("03-29", 4))
    ]
    candles_df = frames.candles(candle("A", "2024-01-01", 1, MONTH), *daily_candles)
    sparklines_df = prices.sparklines(
        candles_df, frames.instruments(instrument("A")), 2024
    )
    assert_rows_equal(sparklines_df, [("A", "A", [1, None, 4, *[None] * 9], 2)])
    expected = [
        ("A", DAY.code, 2024, 3, 365, 3 / 365),
        ("A", MONTH.code, 2024, 1, 12, 1 / 12),
    ]
    assert_rows_equal(candles.coverage(candles_df), expected)


def test_reconciles_daily_candle_with_minute_candles(frames):
    minute_candles = [
        candle("A", "2024-03-01 10:00", 2),
        candle("A", "2024-03-01 10:01", 3),
    ]
    daily_candle = candle(
        "A", "2024-03-01 07:00", 2, DAY, high_price=Decimal(3), volume=25
    )
    reconciliation_df = audits.reconcile_days(
        frames.candles(*minute_candles, daily_candle, candle("A", "2024-03-02", 1, DAY))
    )
    assert_rows_equal(
        reconciliation_df, [("A", t("2024-03-01 07:00"), 2, True, True, True, False, 5)]
    )


def test_minute_grid_forward_fills_halts_but_not_overnight_gaps(frames):
    prices_by_time = {
        "03-10 01:59:10": 1,
        "03-10 01:59:50": 2,
        "03-10 02:02": 3,
        "03-11 10:00": 4,
    }
    grid_df = bars.minute_grid(
        frames.candles(
            *[
                candle("A", f"2024-{time}", price)
                for time, price in prices_by_time.items()
            ]
        )
    )
    expected = [
        ("03-10 01:59", 2, 10, 0),
        ("03-10 02:00", 2, 0, 1),
        ("03-10 02:01", 2, 0, 2),
    ]
    expected += [("03-10 02:02", 3, 10, 0), ("03-11 10:00", 4, 10, 0)]
    assert_rows_equal(
        grid_df.select("candle_time", "open_price", "volume", "age_minutes"),
        [(t(f"2024-{time}"), *values) for time, *values in expected],
    )


def test_split_detection_tolerance_is_inclusive(frames):
    candles_df = frames.candles(*days("A", ["210", "100", "300", "630.000000001"]))
    adjusted_df = prices.split_adjusted(
        candles_df, frames.instruments(instrument("A"))
    ).orderBy("candle_time")
    expected = [
        (1.0, 2 / 3, 315.0),
        (2.0, 1 / 3, 300.0),
        (1 / 3, 1.0, 300.0),
        (1.0, 1.0, 630.000000001),
    ]
    assert_rows_equal(
        adjusted_df.select("split_ratio", "factor", "adjusted_close"),
        expected,
        ordered=True,
    )


def test_backtest_fills_orders_on_next_candle(frames):
    candles_df = frames.candles(
        *days("A", [1, 2, 4, 8, 4, 2, 2, 3, 6, 3, 1]), *days("LONE", [5])
    )
    result_df = backtest.crossover_backtest(candles_df, fast=1, slow=2).drop(
        "interval_type"
    )
    # Bought at 4 and sold at 2, with a peak at 8; then bought at 6 and sold at 1.
    assert_rows_equal(
        result_df, [("A", 11, 2, 1 / 12, 1.0, 1 / 24), ("LONE", 1, 0, 1.0, 1.0, 1.0)]
    )
