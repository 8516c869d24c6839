from datetime import date, timedelta

import pytest

from chandlery.intervals import DAY, HOUR, MINUTE, MONTH, WEEK, parse_interval
from chandlery.jobs import bars, candles
from chandlery.operators.bars import resample
from chandlery.store import layout
from tests.compare import assert_rows_equal, collect_rows
from tests.rows import (
    EARLIER,
    NOW,
    WINDOW,
    SimulatedJobFailure,
    candle,
    closes,
    list_data_files,
    make_feed_candle,
    instrument,
    make_listing,
    fail_next_write,
    t,
)


def get_last_loaded_times(store):
    return dict(store.instruments.read().select("figi", "last_loaded_time").collect())


def test_incremental_load_resumes_from_last_candle(spark, store, frames):
    frames.fill(
        store,
        instruments=[
            instrument("A"),
            instrument("FRESH"),
            instrument("NEW", ipo_date=date(2024, 6, 1)),
            instrument("OFF", enabled=False, last_loaded_time=EARLIER),
        ],
        candles=[
            candle("A", "2024-12-31 10:00"),
            candle("A", "2024-12-31 10:01"),
            candle("FRESH", "2025-01-15 11:59"),
        ],
    )
    feed_df = frames.candle_feed(
        make_feed_candle(1, "A", "2024-12-31 10:00", 9),
        make_feed_candle(2, "A", "2024-12-31 10:01", 2),
        make_feed_candle(
            3, "A", "2024-12-31 10:01", 9, received_at=NOW - timedelta(hours=1)
        ),
        make_feed_candle(4, "A", "2024-12-31 10:01", 10**11),
        make_feed_candle(5, "A", NOW, None, volume=None),
        make_feed_candle(6, "A", "2025-01-15 12:01", 9),
        make_feed_candle(7, "A", None),
        make_feed_candle(8, "A", "2025-01-10", 9, DAY),
        make_feed_candle(9, "FRESH", NOW, 9),
        make_feed_candle(10, "NEW", "2024-05-31 23:59", 9),
        make_feed_candle(11, "NEW", "2024-06-01", 3),
        make_feed_candle(12, "OFF", "2025-01-10", 9),
    )

    report_df = candles.load_candles(store, feed_df, ["1min"], WINDOW).series_report()

    assert closes(store) == {
        ("A", t("2024-12-31 10:00")): 1,
        ("A", t("2024-12-31 10:01")): 2,
        ("A", NOW): 0,
        ("FRESH", t("2025-01-15 11:59")): 1,
        ("NEW", t("2024-06-01")): 3,
    }
    assert_rows_equal(
        report_df.select("figi", "skipped", "inserted", "overwritten", "total_volume"),
        [("A", False, 1, 1, 20), ("FRESH", True, 0, 0, 10), ("NEW", False, 1, 0, 10)],
    )
    assert get_last_loaded_times(store) == {
        "A": NOW,
        "FRESH": t("2025-01-15 11:59"),
        "NEW": t("2024-06-01"),
        "OFF": EARLIER,
    }

    files_before_rerun = list_data_files(store.candles)
    candles.load_candles(store, feed_df, ["1min"], WINDOW)

    assert list_data_files(store.candles) == files_before_rerun
    rejected_df = spark.table(f"{store.database}.rejected_candles").select(
        "feed_id", "reason"
    )
    assert_rows_equal(rejected_df, [(4, "open_price: range"), (7, "candle_time: null")])


def test_last_listed_interval_with_candles_sets_last_loaded_time(store, frames):
    frames.fill(store, instruments=[instrument("A"), instrument("B")])
    feed_df = frames.candle_feed(
        make_feed_candle(1, "A", "2025-01-15 10:00"),
        make_feed_candle(2, "A", "2025-01-10", 1, DAY),
        make_feed_candle(3, "B", "2025-01-15 09:00"),
    )
    candles.load_candles(store, feed_df, [MINUTE, DAY, WEEK], WINDOW)
    assert get_last_loaded_times(store) == {
        "A": t("2025-01-10"),
        "B": t("2025-01-15 09:00"),
    }


def test_last_loaded_time_is_updated_after_failed_write_and_retry_succeeds(
    store, frames, monkeypatch
):
    frames.fill(
        store,
        instruments=[instrument("A", last_loaded_time=NOW)],
        candles=[candle("A", "2024-12-30", 1, DAY)],
    )
    feed_df = frames.candle_feed(
        make_feed_candle(1, "A", "2024-12-30", 2, DAY),
        make_feed_candle(2, "A", "2025-01-03", 3, DAY),
    )

    fail_next_write(monkeypatch, "candles")
    with pytest.raises(SimulatedJobFailure):
        candles.load_candles(store, feed_df, [DAY], WINDOW)
    assert get_last_loaded_times(store) == {"A": t("2024-12-30")}

    candles.load_candles(store, feed_df, [DAY], WINDOW)
    assert sorted(closes(store).values()) == [2, 3]
    assert get_last_loaded_times(store) == {"A": t("2025-01-03")}


def test_load_rejects_unknown_interval(store, frames):
    with pytest.raises(ValueError, match="unknown interval"):
        candles.load_candles(store, frames.candle_feed(), ["1min", "7min"], WINDOW)


def test_requested_instrument_is_looked_up_in_catalogue_only_if_not_enabled(
    store, frames
):
    frames.fill(store, instruments=[instrument("A"), instrument("B")])
    feed_df = frames.candle_feed(
        *[
            make_feed_candle(n, figi, "2025-01-10", n, HOUR)
            for n, figi in enumerate(("A", "B", "NEW"))
        ]
    )

    candles.load_on_request(
        store,
        lambda: pytest.fail("the catalogue was read"),
        feed_df,
        [HOUR],
        WINDOW,
        "A",
    )
    candles.load_on_request(
        store,
        lambda: frames.catalogue([make_listing(1, "NEW")]),
        feed_df,
        [HOUR],
        WINDOW,
        "NEW",
    )

    instruments_df = store.instruments.read().select(
        "figi", "enabled", "last_loaded_time"
    )
    assert_rows_equal(
        instruments_df,
        [
            ("A", True, t("2025-01-10")),
            ("B", True, None),
            ("NEW", False, t("2025-01-10")),
        ],
    )
    with pytest.raises(candles.InstrumentNotFound):
        candles.load_on_request(
            store, frames.catalogue, feed_df, [HOUR], WINDOW, "NOWHERE"
        )


def test_upsert_rejects_unknown_figis_and_intervals(spark, store, frames):
    frames.fill(
        store,
        instruments=[instrument("A", enabled=False)],
        candles=[candle("A", "2016-03-01"), candle("A", NOW)],
    )
    feed_df = frames.candle_feed(
        make_feed_candle(1, "A", "2016-03-01", -2),
        make_feed_candle(2, "a", NOW),
        make_feed_candle(3, "A ", NOW),
        make_feed_candle(4, "A", NOW, interval_type="1min"),
    )
    candles.upsert_candles(store, feed_df, NOW)

    assert closes(store) == {("A", t("2016-03-01")): -2, ("A", NOW): 1}
    rejected_df = spark.table(f"{store.database}.rejected_candles").select(
        "feed_id", "reason"
    )
    assert_rows_equal(
        rejected_df,
        [(2, "figi: unknown"), (3, "figi: unknown"), (4, "interval_type: unknown")],
    )


def test_backfill_inserts_missing_days_without_updating_existing_rows(store, frames):
    existing_rows = [candle("BUSY", f"2024-01-0{day}", 1, DAY) for day in (1, 2, 3, 4)]
    existing_rows += [candle("A", f"2024-01-0{day}", 1, DAY) for day in (1, 3)]
    frames.fill(store, instruments=[instrument("A")], candles=existing_rows)
    candles.backfill_gaps(
        store,
        frames.candle_feed(
            *[
                make_feed_candle(day, "A", f"2024-01-0{day}", 5, DAY)
                for day in (1, 2, 4)
            ]
        ),
        NOW,
    )
    assert {
        time.day: close for (figi, time), close in closes(store).items() if figi == "A"
    } == {1: 1, 2: 5, 3: 1}


def test_weekly_bars_start_on_monday_and_can_span_year_boundary(frames):
    prices = {"2024-12-29": 5, "2024-12-31": 3, "2025-01-02": 9, "2025-01-05": 4}
    daily_df = frames.candles(
        *[candle("A", day, price, DAY) for day, price in prices.items()]
    )
    assert_rows_equal(
        resample(daily_df, DAY, [WEEK, MONTH]).drop("figi"),
        [
            (t("2024-12-23"), WEEK.code, 5, 5, 5, 5, 10, 1),
            (t("2024-12-30"), WEEK.code, 3, 9, 3, 4, 30, 3),
            (t("2024-12-01"), MONTH.code, 5, 5, 3, 3, 20, 2),
            (t("2025-01-01"), MONTH.code, 9, 9, 4, 4, 20, 2),
        ],
    )


def test_daily_bars_resampled_via_hourly_match_direct_resampling(frames):
    start = t("2024-03-09 22:00")
    minute_df = frames.candles(
        *[
            candle("A", start + timedelta(minutes=7 * n), n * 37 % 11)
            for n in range(100)
        ]
    )
    via_hourly_df = resample(resample(minute_df, MINUTE, [HOUR]), HOUR, [DAY])
    assert_rows_equal(
        via_hourly_df.drop("source_candles"),
        collect_rows(resample(minute_df, MINUTE, [DAY]).drop("source_candles")),
    )


@pytest.mark.parametrize(
    ("source", "target"), [("2min", "5min"), ("1day", "1hour"), ("1week", "1month")]
)
def test_resample_rejects_misaligned_intervals(frames, source, target):
    with pytest.raises(ValueError, match="cannot be built"):
        resample(frames.candles(), parse_interval(source), [parse_interval(target)])


@pytest.mark.parametrize("stop_at", [None, "bars_1day", "candles"])
def test_refreshed_bars_match_full_rebuild_even_after_failure(
    store, frames, monkeypatch, stop_at
):
    timestamps = [
        "2024-11-05 10:00",
        "2024-12-05 10:00",
        "2024-12-06 10:00",
        "2024-12-06 10:01",
    ]
    frames.fill(
        store,
        instruments=[instrument("A")],
        candles=[candle("A", time) for time in timestamps],
    )
    bars.rebuild_bars(store, DAY)
    table = store.table(layout.derived_bars(DAY))
    november_files = list_data_files(table, "month=202411")
    feed_df = frames.candle_feed(
        make_feed_candle(1, "A", timestamps[0]),
        make_feed_candle(2, "A", timestamps[3], 7),
        make_feed_candle(3, "A", "2025-01-02 10:00", 8),
    )
    if stop_at:
        fail_next_write(monkeypatch, stop_at)
        with pytest.raises(SimulatedJobFailure):
            bars.refresh_bars(store, feed_df, NOW)

    changed_df = bars.refresh_bars(store, feed_df, NOW).select(
        "candle_time", "close_price", "source_candles", "changed_minutes"
    )

    assert_rows_equal(
        changed_df, [(t("2024-12-06"), 7, 2, 1), (t("2025-01-02"), 8, 1, 1)]
    )
    assert_rows_equal(
        table.read(), collect_rows(resample(store.read_candles(), MINUTE, [DAY]))
    )
    assert list_data_files(table, "month=202411") == november_files
