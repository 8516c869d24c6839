from datetime import date, timedelta
from decimal import Decimal

import pytest

from chandlery.jobs.instruments import (
    enable,
    enable_most_traded,
    ensure_data_source,
    load_instruments,
)
from chandlery.operators import catalogue, universe
from chandlery.operators.universe import Selection
from tests.compare import assert_rows_equal, collect_rows
from tests.rows import (
    EARLIER,
    NOW,
    candle,
    list_data_files,
    instrument,
    make_listing,
    make_quotation,
    t,
)

HALTED = "SECURITY_TRADING_STATUS_BREAK_IN_TRADING"


def get_instruments_by_figi(store):
    return {row.figi: row for row in store.instruments.read().collect()}


def test_reload_updates_attributes_and_preserves_user_settings(store, frames):
    frames.fill(
        store,
        instruments=[
            instrument("A", sector="it", isin="OLD", last_loaded_time=EARLIER),
            instrument("B"),
        ],
    )
    shares = [
        make_listing(
            1,
            "A",
            name="Two\tlines\r\n",
            isin="",
            issue_size=-1,
            ipo_date=t("2020-05-01 23:59"),
        ),
        make_listing(
            2,
            "NEW",
            ticker=None,
            lot=None,
            min_price_increment={"units": None, "nano": 5},
        ),
    ]

    assert load_instruments(
        store, frames.catalogue(shares, [make_listing(1, "BOND")]), NOW
    ) == {"bond": 1, "share": 2}

    a, b, new = (get_instruments_by_figi(store)[figi] for figi in ("A", "B", "NEW"))
    assert (a.enabled, a.created_at, a.last_loaded_time, a.updated_at) == (
        True,
        EARLIER,
        EARLIER,
        NOW,
    )
    assert (a.name, a.isin, a.sector, a.issue_size, a.ipo_date) == (
        "Two lines  ",
        None,
        None,
        None,
        date(2020, 5, 1),
    )
    assert (new.enabled, new.created_at, new.ticker, new.lot_size) == (
        False,
        NOW,
        "",
        0,
    )
    assert (new.min_price_increment, new.data_source_id) == (Decimal("0.000000005"), 1)
    assert b.updated_at == EARLIER


def test_load_keeps_last_valid_row_and_quarantines_invalid_rows(spark, store, frames):
    later = NOW + timedelta(days=1)
    feeds = frames.catalogue(
        shares=[
            make_listing(9, "A"),
            make_listing(10, "A", ticker="T" * 31, received_at=later),
            make_listing(11, "A", trading_status=HALTED, received_at=later),
            make_listing(12, ""),
            make_listing(13, None),
        ],
        etfs=[
            make_listing(1, "A"),
            make_listing(2, "HUGE", min_price_increment=make_quotation(10**11)),
        ],
    )
    load_instruments(store, feeds, NOW)
    files_before = list_data_files(store.instruments)
    load_instruments(store, feeds, NOW)

    assert_rows_equal(
        store.instruments.read().select("figi", "instrument_type"), [("A", "etf")]
    )
    assert list_data_files(store.instruments) == files_before
    assert_rows_equal(
        spark.table(f"{store.database}.rejected_instruments").select(
            "feed_id", "reason"
        ),
        [
            (10, "ticker: length"),
            (12, "figi: empty"),
            (13, "figi: null"),
            (2, "min_price_increment: range"),
        ],
    )


def test_load_can_include_halted_and_enable_tradable_instruments(store, frames):
    feeds = frames.catalogue(
        [
            make_listing(1, "A", trading_status=HALTED),
            make_listing(2, "B", api_trade_available_flag=True),
        ]
    )
    load_instruments(store, feeds, NOW, include_halted=True, enable_tradable=True)
    stored_df = store.instruments.read().select("figi", "trading_status", "enabled")
    assert_rows_equal(
        stored_df, [("A", "break_in_trading", False), ("B", "normal_trading", True)]
    )


def test_data_source_is_inserted_once_with_next_id(store, frames):
    frames.fill(store, data_sources=[{"id": 6, "name": "broker api"}])
    assert [ensure_data_source(store, "Broker API", NOW) for _ in range(2)] == [7, 7]
    assert_rows_equal(
        store.data_sources.read().select("id", "name"),
        [(6, "broker api"), (7, "Broker API")],
    )


@pytest.mark.parametrize(
    ("selection", "expected"),
    [
        (Selection(ticker_range=("A", "M")), {"A", "LZZ", "M"}),
        (Selection(isins=["X1"]), {"A"}),
        (Selection(tickers=[]), set()),
        (Selection(instrument_type="share", currency="RUB"), {"MA"}),
        (Selection(name_contains="5%_"), {"M"}),
        (Selection(ipo_since=date(2020, 1, 1)), {"LZZ"}),
        (Selection(shortable=True), {"b"}),
    ],
)
def test_selections_match_exactly_and_exclude_halted_instruments(
    frames, selection, expected
):
    attrs_by_figi = {
        "A": {"isin": "X1"},
        "LZZ": {"ipo_date": date(2020, 1, 1), "name": "5 notes"},
        "M": {"name": "a 5%_note"},
        "MA": {"currency": "RUB"},
        "b": {"short_enabled_flag": True},
        "HALTED": {
            "trading_status": "dealer_break",
            "isin": "X1",
            "short_enabled_flag": True,
        },
    }
    instruments_df = frames.instruments(
        *[
            instrument(figi, enabled=False, **attrs)
            for figi, attrs in attrs_by_figi.items()
        ]
    )
    result_df = universe.with_enabled(instruments_df, [selection])
    assert_rows_equal(
        result_df.select("figi", "enabled"),
        [(figi, figi in expected) for figi in attrs_by_figi],
    )


def test_enable_preserves_other_columns_and_already_enabled_instruments(store, frames):
    frames.fill(
        store,
        instruments=[
            instrument("A", enabled=False),
            instrument("B"),
            instrument("C", enabled=False),
        ],
    )
    rows_before = collect_rows(store.instruments.read().drop("enabled"))
    enable(store, Selection(figis=["A"]))

    assert_rows_equal(store.instruments.read().drop("enabled"), rows_before)
    assert {
        figi for figi, row in get_instruments_by_figi(store).items() if row.enabled
    } == {"A", "B"}


def test_unknown_figi_counts_towards_most_traded_limit(store, frames):
    frames.fill(
        store,
        instruments=[
            instrument(figi, enabled=False, trading_status="unknown") for figi in "ABC"
        ],
    )
    candle_rows = [candle(figi, "2024-12-16 12:00") for figi in ("A", "B", "0")]
    candle_rows.append(candle("C", "2024-12-16 11:59", volume=99))
    enable_most_traded(store, frames.candles(*candle_rows), NOW, count=2)
    assert {
        figi for figi, row in get_instruments_by_figi(store).items() if row.enabled
    } == {"A"}


def test_history_creates_one_version_per_change_across_long_gaps(frames):
    lots = {
        "2018-01-01": 1,
        "2019-06-01": 1,
        "2021-01-01": None,
        "2021-01-02": None,
        "2024-01-01": 1,
    }
    shares = [
        make_listing(n, "A", lot=lot, received_at=t(day))
        for n, (day, lot) in enumerate(lots.items())
    ]
    history_df = catalogue.build_version_history(
        frames.catalogue(shares + shares[:2] + [make_listing(9, "")])
    )
    assert_rows_equal(
        history_df.select("version_no", "lot", "valid_from", "valid_to"),
        [
            (1, 1, t("2018-01-01"), t("2021-01-01")),
            (2, None, t("2021-01-01"), t("2024-01-01")),
            (3, 1, t("2024-01-01"), None),
        ],
    )


def test_status_drift_distinguishes_halted_from_unlisted(frames):
    instruments_df = frames.instruments(
        *map(instrument, ("FINE", "HALTED", "BLANK", "GONE"))
    )
    shares = [
        make_listing(1, "FINE"),
        make_listing(2, "HALTED"),
        make_listing(3, "BLANK", trading_status=None),
    ]
    drift_df = catalogue.detect_status_drift(
        instruments_df,
        frames.catalogue(shares, [make_listing(1, "HALTED", trading_status=HALTED)]),
    )
    assert_rows_equal(
        drift_df.select("figi", "drift"),
        [("HALTED", "halted"), ("BLANK", "halted"), ("GONE", "unlisted")],
    )
