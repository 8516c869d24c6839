from datetime import date

import pytest

from chandlery.intervals import DAY, MINUTE
from chandlery.plans import archives, candles, dividends, gaps
from tests.compare import assert_rows_equal
from tests.rows import (
    NOW,
    WINDOW,
    archive,
    candle,
    dividend,
    make_feed_candle,
    instrument,
    t,
)


def build_load_plan(frames, interval, last_time=None, **instrument_attrs):
    stored_df = frames.candles(
        *[candle("A", last_time, interval=interval)] if last_time else []
    )
    return candles.load_plan(
        frames.instruments(instrument("A", **instrument_attrs)),
        stored_df,
        [interval],
        WINDOW,
    )


@pytest.mark.parametrize(
    ("last_time", "ipo_date", "expected"),
    [
        ("2025-01-15 11:59", None, ("skip", None, None)),
        (
            "2025-01-15 11:58:59.999999",
            None,
            ("update", t("2025-01-15 11:58:59.999999"), NOW),
        ),
        ("2030-01-01", None, ("skip", None, None)),
        (None, None, ("full", t("2017-01-01"), NOW)),
        (None, date(2010, 1, 1), ("full", t("2017-01-01"), NOW)),
        (None, date(2026, 1, 1), ("full", t("2026-01-01"), NOW)),
    ],
)
def test_load_action_depends_on_latest_stored_candle(
    frames, last_time, ipo_date, expected
):
    plan_df = build_load_plan(
        frames, MINUTE, last_time, ipo_date=ipo_date, last_loaded_time=NOW
    )
    assert_rows_equal(plan_df.select("action", "range_from", "range_to"), [expected])


def test_chunks_cover_range_and_last_chunk_is_truncated(frames):
    chunks_df = candles.chunk_plan(build_load_plan(frames, MINUTE, "2025-01-13 09:30"))
    assert_rows_equal(
        chunks_df.select("chunk_no", "from_label", "chunk_to", "width_hours"),
        [
            (1, "2025-01-13 09:30", t("2025-01-14 09:30"), 24),
            (2, "2025-01-14 09:30", t("2025-01-15 09:30"), 24),
            (3, "2025-01-15 09:30", NOW, 24),
        ],
    )


def test_limits_set_chunk_width_and_empty_ranges_have_no_chunks(frames):
    chunks_df = candles.chunk_plan(
        build_load_plan(frames, DAY, "2024-12-26 12:00"), {"1day": 10, "1min": 5}
    )
    assert_rows_equal(
        chunks_df.select("from_label", "width_hours"),
        [("2024-12-26", 240), ("2025-01-05", 240)],
    )
    assert candles.chunk_plan(
        build_load_plan(frames, DAY, ipo_date=date(2026, 1, 1))
    ).isEmpty()
    with pytest.raises(ValueError, match="positive"):
        candles.chunk_plan(build_load_plan(frames, DAY), {"1day": 0})


def test_last_chunk_includes_candle_at_window_end(frames):
    times = [
        "2025-01-12 11:59",
        "2025-01-12 12:00",
        "2025-01-12 12:00",
        "2025-01-14 12:00",
        NOW,
        "2025-01-15 12:01",
        None,
    ]
    feed_df = frames.candle_feed(
        *[make_feed_candle(n, "A", time) for n, time in enumerate(times)]
    )
    progress_df = candles.compute_chunk_progress(
        build_load_plan(frames, MINUTE, "2025-01-12 12:00"), feed_df
    )
    assert_rows_equal(
        progress_df.select("chunk_no", "candles", "running_total"),
        [(1, 1, 1), (3, 2, 3)],
    )


def test_series_with_unknown_interval_is_stale_after_one_minute(frames):
    stored_df = frames.candles(
        candle("A", "2025-01-15 11:58:29.5", interval_type="fortnight"),
        candle("A", "2025-01-14 12:00", interval=DAY),
    )
    stale_df = candles.find_stale_series(
        frames.instruments(instrument("A")), stored_df, NOW
    )
    assert_rows_equal(
        stale_df.select("interval_type", "lag_seconds"), [("fortnight", 90)]
    )


def test_dividend_plan_skips_share_with_stored_future_payment(frames):
    instruments_df = frames.instruments(
        *map(instrument, "ABC"), instrument("BOND", instrument_type="bond")
    )
    stored_df = frames.dividends(
        dividend(1, "A", "2025-01-14 12:00"), dividend(2, "B", "2025-02-01")
    )
    assert_rows_equal(
        dividends.load_plan(instruments_df, stored_df, WINDOW).select(
            "figi", "range_from", "action"
        ),
        [
            ("A", NOW, "load"),
            ("B", t("2025-02-02"), "skip"),
            ("C", t("2017-01-01"), "load"),
        ],
    )


def test_archive_plan_starts_at_ipo_year(frames):
    instruments_df = frames.instruments(
        instrument("A", ipo_date=date(2024, 5, 1)),
        instrument("B", ipo_date=date(2027, 1, 1)),
    )
    archives_df = frames.candle_archives(
        archive(1, "A_2024.zip", None),
        archive(2, "A_2024.zip", b""),
        archive(3, "a_2025.zip", b""),
    )
    assert_rows_equal(
        archives.build_year_plan(instruments_df, archives_df, 2017, 2025),
        [("A", 2024, "A_2024.zip", 2), ("A", 2025, "A_2025.zip", 0)],
    )


def test_non_trading_days_do_not_split_gaps(frames):
    days_by_figi = {"BUSY": (3, 4, 5, 8, 9, 10, 11, 12), "A": (4, 9, 11)}
    stored_df = frames.candles(
        *[
            candle(figi, f"2024-01-{day:02}", interval=DAY)
            for figi in days_by_figi
            for day in days_by_figi[figi]
        ]
    )
    feed_df = frames.candle_feed(
        make_feed_candle(1, "A", "2024-01-05 07:00", None, DAY),
        make_feed_candle(2, "A", "2024-01-05", 1, DAY),
        make_feed_candle(3, "A", "2024-01-10"),
    )
    assert_rows_equal(
        gaps.build_backfill_plan(stored_df, feed_df),
        [
            ("A", date(2024, 1, 5), date(2024, 1, 8), 2, 1),
            ("A", date(2024, 1, 10), date(2024, 1, 10), 1, 0),
        ],
    )
