"""Test streaming jobs with files arriving between runs. Each run reopens the store to simulate a process restart."""

from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from chandlery.sources.landing import LandingZone
from chandlery.store import Store
from chandlery.streaming import batches, ingest, monitors
from tests.compare import assert_rows_equal
from tests.rows import (
    EARLIER,
    NOW,
    archive,
    candle,
    closes,
    dividend,
    make_feed_candle,
    make_feed_dividend,
    instrument,
    line,
    reopen_store,
    fail_next_write,
    t,
    make_zip_archive,
)

HOUR_AGO = NOW - timedelta(hours=1)


@pytest.fixture
def run(spark, store, frames, tmp_path):
    """Provide a helper that lands any given rows, runs a stream to completion and returns the reopened store."""
    landing = LandingZone(spark, tmp_path / "landing")

    def land_and_run(start_stream, feed_name, *rows, **options) -> Store:
        if rows:
            getattr(frames, feed_name)(*rows).coalesce(1).write.mode("append").parquet(
                landing.path(feed_name)
            )
        reopened = reopen_store(store)
        query = start_stream(reopened, landing.stream(feed_name), **options)
        query.awaitTermination()
        return reopened

    return land_and_run


def test_stale_delivery_in_later_batch_is_ignored(spark, store, frames, run):
    frames.fill(store, instruments=[instrument("A")], candles=[candle("A", EARLIER)])
    latest_delivery = make_feed_candle(1, "A", EARLIER, 5)
    run(
        ingest.stream_candles,
        "candle_feed",
        latest_delivery,
        make_feed_candle(2, "A", NOW, 6),
        make_feed_candle(3, "?", NOW),
        now=NOW,
    )
    second_batch = [
        latest_delivery,
        make_feed_candle(4, "A", EARLIER, 9, received_at=HOUR_AGO),
        make_feed_candle(5, "A", NOW, 7),
    ]
    result = run(ingest.stream_candles, "candle_feed", *second_batch)

    assert_rows_equal(
        result.read_candles().select("candle_time", "close_price", "created_at"),
        [(EARLIER, 5, EARLIER), (NOW, 7, NOW)],
    )
    assert_rows_equal(
        spark.table(f"{result.database}.rejected_candles").select("feed_id", "reason"),
        [(3, "figi: unknown")],
    )


def test_partially_written_batch_is_retried_without_duplicates(
    spark, store, frames, run, monkeypatch
):
    frames.fill(
        store,
        instruments=[instrument("A")],
        candles=[candle("A", EARLIER), candle("A", NOW)],
    )
    rows = [
        make_feed_candle(1, "A", "2020-01-02", 2),
        make_feed_candle(2, "A", NOW, 3),
        make_feed_candle(3, "A", None),
    ]
    fail_next_write(monkeypatch, "candles")
    with pytest.raises(StreamingQueryException):
        run(ingest.stream_candles, "candle_feed", *rows)

    result = run(ingest.stream_candles, "candle_feed")

    assert_rows_equal(result.read_candles().select("close_price"), [(1,), (2,), (3,)])
    assert spark.table(f"{result.database}.rejected_candles").count() == 1


def test_revised_dividends_keep_their_ids(store, frames, run):
    frames.fill(
        store,
        instruments=[instrument("A")],
        dividends=[dividend(2, "A", EARLIER), dividend(1, "A", EARLIER)],
    )
    first_result = run(
        ingest.stream_dividends,
        "dividend_feed",
        make_feed_dividend(1, "A", EARLIER, 2),
        make_feed_dividend(2, "A", NOW, 3),
    )
    ids_by_date = dict(
        first_result.read_dividends().select("payment_date", "id").collect()
    )
    second_batch = [
        make_feed_dividend(3, "A", EARLIER, 9, received_at=HOUR_AGO),
        make_feed_dividend(4, "A", NOW, 4),
    ]
    result = run(ingest.stream_dividends, "dividend_feed", *second_batch)
    assert_rows_equal(
        result.read_dividends().select("id", "amount"), [(1, 2), (ids_by_date[NOW], 4)]
    )


def test_older_archive_only_inserts_missing_candles(store, frames, run):
    frames.fill(store, instruments=[instrument("A", enabled=False)])
    run(
        ingest.stream_archives,
        "candle_archives",
        archive(1, "A_2001.zip", line(NOW, 2)),
        archive(2, "A_2002.zip", b"PK"),
    )
    older_archive = archive(
        3, "A_2001.zip", line(NOW, 9) + line(HOUR_AGO, 3), received_at=HOUR_AGO
    )
    result = run(
        ingest.stream_archives,
        "candle_archives",
        older_archive,
        archive(4, "UNKNOWN_2001.zip", line(NOW)),
    )
    assert_rows_equal(
        result.candles.read().select("close_price", "delivery.id"), [(2, 1), (3, 3)]
    )


def test_streams_zip_files_from_directory(store, frames, tmp_path):
    frames.fill(store, instruments=[instrument("A")])
    for day, price in (("monday", 1), ("tuesday", 2)):
        (tmp_path / "zips" / day).mkdir(parents=True)
        (tmp_path / "zips" / day / "A_2025.zip").write_bytes(
            make_zip_archive({"a.csv": line(NOW, price)})
        )
        ingest.stream_zip_files(store, str(tmp_path / "zips")).awaitTermination()
        assert closes(store) == {("A", NOW): price}


def test_revised_minute_candle_updates_hourly_bar(run, monkeypatch):
    first_batch = [
        make_feed_candle(1, "A", "2025-01-15 10:00", 9),
        make_feed_candle(2, "A", "2025-01-15 10:59", 4),
    ]
    run(monitors.stream_hourly_bars, "candle_feed", *first_batch)
    second_batch = [
        make_feed_candle(3, "A", "2025-01-15 10:00", 5, volume=1),
        make_feed_candle(4, "A", "2025-01-15 10:59", 1, received_at=HOUR_AGO),
    ]
    fail_next_write(monkeypatch, "feed_minutes")
    with pytest.raises(StreamingQueryException):
        run(monitors.stream_hourly_bars, "candle_feed", *second_batch)

    result = run(monitors.stream_hourly_bars, "candle_feed")

    assert_rows_equal(
        monitors.hourly_bars(result), [("A", t("2025-01-15 10:00"), 5, 5, 4, 4, 11, 2)]
    )


def test_high_water_marks_are_monotonic_and_retried_batch_counts_once(run, monkeypatch):
    first_batch = [
        make_feed_candle(1, "A", "2025-01-15 11:59"),
        make_feed_candle(2, "B", HOUR_AGO),
        make_feed_candle(3, "B", "2025-01-16"),
    ]
    run(monitors.stream_marks, "candle_feed", *first_batch, now=NOW)
    fail_next_write(monkeypatch, "feed_marks")
    with pytest.raises(StreamingQueryException):
        run(
            monitors.stream_marks,
            "candle_feed",
            first_batch[0],
            make_feed_candle(4, "A", EARLIER),
            now=NOW,
        )

    result = run(monitors.stream_marks, "candle_feed", now=NOW)

    freshness_df = monitors.freshness(result, NOW).select(
        "figi", "rows_seen", "last_time", "stale"
    )
    assert_rows_equal(
        freshness_df, [("A", 3, t("2025-01-15 11:59"), False), ("B", 1, HOUR_AGO, True)]
    )


def test_high_water_marks_use_current_time_when_now_is_omitted(run):
    result = run(
        monitors.stream_marks,
        "candle_feed",
        make_feed_candle(1, "A", NOW),
        make_feed_candle(2, "A", "2999-01-01"),
    )
    assert_rows_equal(monitors.freshness(result, NOW).select("last_time"), [(NOW,)])


def test_late_candle_merges_sessions_across_month_boundary(run):
    times = [t("2024-12-31 23:40"), t("2025-01-01 00:10"), t("2025-01-01 00:39")]
    before_merge = run(
        monitors.stream_sessions,
        "candle_feed",
        *[make_feed_candle(n, "A", time) for n, time in enumerate(times)],
    )
    assert_rows_equal(
        monitors.get_trading_sessions(before_merge),
        [("A", times[0], times[0], 1), ("A", times[1], times[2], 2)],
    )

    after_merge = run(
        monitors.stream_sessions,
        "candle_feed",
        make_feed_candle(5, "A", "2024-12-31 23:41", None),
        make_feed_candle(6, "A", times[1]),
    )
    assert_rows_equal(
        monitors.get_trading_sessions(after_merge), [("A", times[0], times[2], 4)]
    )


def test_replay_emits_each_row_once_across_batches(spark, store, tiny_data_dir):
    landing = LandingZone(spark, tiny_data_dir)
    batch_sizes = []
    stream_df = batches.replay(landing, "candle_feed", batches=3)
    batches.start(
        store,
        "count",
        stream_df,
        lambda batch_df, _: batch_sizes.append(batch_df.count()),
        None,
    ).awaitTermination()
    assert (
        len(batch_sizes) == 3
        and sum(batch_sizes) == landing.read("candle_feed").count()
    )
