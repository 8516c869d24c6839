"""Test that jobs avoid unnecessary scans of stored data."""

from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from chandlery.intervals import MINUTE
from chandlery.jobs import candles
from chandlery.jobs.candles import load_candles
from chandlery.operators import joins
from chandlery.operators.candles import to_candles
from chandlery.runtime import unique_name
from chandlery.store import Store, layout
from chandlery.store.history import CandleUpsert
from chandlery.store.upsert import upsert
from tests.compare import assert_rows_equal
from tests.rows import (
    EARLIER,
    NOW,
    WINDOW,
    candle,
    list_data_files,
    make_feed_candle,
    instrument,
    reopen_store,
)

ROW_COUNT = 10_000


@pytest.fixture
def collected_plans(spark, monkeypatch):
    """Capture the physical plan of every collected DataFrame."""
    plans, dataframe_cls = [], type(spark.range(0))
    original_collect = dataframe_cls.collect

    def collect_and_record_plan(df):
        rows = original_collect(df)
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return rows

    monkeypatch.setattr(dataframe_cls, "collect", collect_and_record_plan)
    return plans


@pytest.fixture
def busy_day(spark, store, frames):
    """Return a store with FIGI A's latest candle on January 13 and many candles for another FIGI on January 14."""
    filler_df = spark.range(ROW_COUNT).crossJoin(
        frames.candles(candle("FILLER", "2025-01-14"))
    )
    filler_df = filler_df.withColumn(
        "candle_time", F.col("candle_time") + F.lit(timedelta(seconds=1)) * F.col("id")
    )
    frames.fill(
        store, instruments=[instrument("A")], candles=[candle("A", "2025-01-13")]
    )
    store.import_tables({"candles": filler_df.drop("id")})
    return store


def test_upsert_estimates_write_size_from_parquet_footers(
    busy_day, frames, collected_plans
):
    incoming_df = to_candles(
        frames.candle_feed(make_feed_candle(1, "FILLER", "2025-01-14", 2)), NOW
    )
    upsert(busy_day.candles, incoming_df)

    assert not any("FileScan" in plan for plan in collected_plans)
    assert any("PushedAggregation: [COUNT(*)]" in plan for plan in collected_plans)
    assert_rows_equal(
        busy_day.read_candles().groupBy("close_price").count(), [(1, ROW_COUNT), (2, 1)]
    )


def test_load_compares_only_partitions_with_latest_candle_per_series(
    busy_day, frames, monkeypatch
):
    monkeypatch.setattr(
        CandleUpsert, "commit", lambda pending_upsert: pending_upsert.parts[0].outcomes
    )
    # Deliberately corrupt this day's partition so that any read of it fails.
    for file in list_data_files(busy_day.candles, "month=202501/grain=minute-14"):
        file.write_bytes(b"made unreadable for the test")
    latest_candles_df = frames.candles(candle("A", "2025-01-13"))
    monkeypatch.setattr(candles, "last_candles", lambda *_: latest_candles_df)

    feed_df = frames.candle_feed(
        make_feed_candle(1, "A", "2025-01-13", 2),
        make_feed_candle(2, "A", "2025-01-14", 3),
    )
    outcomes_df = load_candles(
        reopen_store(busy_day), feed_df, [MINUTE], WINDOW
    ).outcomes
    assert_rows_equal(
        outcomes_df.select("close_price", "outcome"), [(2, "updated"), (3, "inserted")]
    )


def test_load_preserves_bloom_filter_false_positives_in_unsearched_partitions(
    busy_day, frames, monkeypatch
):
    monkeypatch.setattr(joins, "_MOST_BLOCKS", 1)
    figis = [f"F{number}" for number in range(600)]
    frames.fill(
        busy_day,
        instruments=map(instrument, figis),
        candles=[candle(figi, "2025-01-13") for figi in figis],
    )
    load_candles(
        busy_day,
        frames.candle_feed(make_feed_candle(1, "F0", "2025-01-14", 2)),
        [MINUTE],
        WINDOW,
    )
    assert_rows_equal(
        busy_day.read_candles().groupBy("close_price").count(),
        [(1, ROW_COUNT + 600), (2, 1)],
    )


def test_load_preserves_stored_duplicates_and_null_figis_and_quarantines_null_timestamps(
    store, frames
):
    stored_rows = [
        *[candle("A", "2025-01-13 09:00"), candle("A", "2025-01-13 10:00")] * 2,
        candle(None, "2025-01-13 10:00"),
    ]
    frames.fill(
        store, instruments=[instrument("A"), instrument("NEW")], candles=stored_rows
    )
    feed_rows = [
        make_feed_candle(1, "A", "2025-01-13 10:00", 2),
        make_feed_candle(2, "NEW", "2025-01-13", 3),
    ] * 2
    load_candles(
        store,
        frames.candle_feed(*feed_rows, make_feed_candle(3, "A", None)),
        [MINUTE],
        WINDOW,
    )

    assert_rows_equal(
        store.read_candles().select("figi", "close_price", "created_at"),
        [
            *[("A", 1, EARLIER), ("A", 2, EARLIER)] * 2,
            (None, 1, EARLIER),
            ("NEW", 3, NOW),
        ],
    )
    assert_rows_equal(
        store.table(layout.REJECTED_CANDLES).read().select("feed_id"), [(3,)]
    )


def test_partition_stats_handle_special_characters_in_path(spark, frames, tmp_path):
    store = Store.open(spark, tmp_path / "store [50%] {a+b}", unique_name("test"))
    frames.fill(
        store, candles=[candle("A", NOW), candle("B", NOW), candle("A", EARLIER)]
    )
    assert store.candles.rows_and_files({(202501, "minute-15"), (202501, "daily")}) == {
        (202501, "minute-15"): (2, 1)
    }
    assert store.candles.rows_and_files(set()) == {}
