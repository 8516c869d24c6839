"""Queries that run the streaming jobs by replaying a landed feed in micro-batches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chandlery.queries.candle_loads import UPSERT_CANDLES_SQL
from chandlery.queries.common import (
    NOW_LITERAL,
    BAR_AGGREGATES,
    INTERVAL_TABLE,
    IS_MINUTE,
    QUALIFY_LATEST_CANDLE,
    NOW,
    VALID_CANDLES,
    create_scratch_store,
)
from chandlery.queries.dividends import MERGED_DIVIDENDS_WITHOUT_NEW_IDS_SQL
from chandlery.runtime import run_concurrently
from chandlery.schemas import CANDLE_VALUES
from chandlery.sources.landing import LandingZone
from chandlery.store import Store
from chandlery.streaming import ingest, monitors
from chandlery.streaming.batches import replay


def _create_store_and_stream(
    spark: SparkSession, data_dir: str, tables: list[str], feed: str
) -> list:
    """Return a scratch store seeded with copies of ``tables`` and a stream that replays ``feed``."""
    return run_concurrently(
        spark,
        lambda: create_scratch_store(spark, data_dir, *tables),
        lambda: replay(LandingZone(spark, data_dir), feed),
    )


def stream_candle_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the full candle feed as a stream and return the resulting candle table."""
    store, stream = _create_store_and_stream(
        spark, data_dir, ["instruments", "candles"], "candle_feed"
    )
    ingest.stream_candles(store, stream, NOW).awaitTermination()
    return store.read_candles()


STREAM_CANDLE_UPSERT_SQL = UPSERT_CANDLES_SQL


def stream_dividend_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the full dividend feed as a stream and return the stored dividends."""
    store, stream = _create_store_and_stream(
        spark, data_dir, ["instruments", "dividends"], "dividend_feed"
    )
    ingest.stream_dividends(store, stream, NOW).awaitTermination()
    return store.read_dividends().drop("id", "created_at")


STREAM_DIVIDEND_UPSERT_SQL = (
    f"SELECT * EXCLUDE (id, created_at) FROM ({MERGED_DIVIDENDS_WITHOUT_NEW_IDS_SQL})"
)


def stream_archive_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all archives into an empty candle table and return each candle with its source archive ID."""
    store, stream = _create_store_and_stream(
        spark, data_dir, ["instruments"], "candle_archives"
    )
    ingest.stream_archives(store, stream, NOW).awaitTermination()
    return store.candles.read().select(
        "figi", "candle_time", *CANDLE_VALUES, F.col("delivery.id").alias("archive_id")
    )


def stream_hourly_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the stream of minute candles into hourly bars."""
    store = Store.scratch(spark)
    monitors.stream_hourly_bars(
        store, replay(LandingZone(spark, data_dir), "candle_feed")
    ).awaitTermination()
    return monitors.hourly_bars(store)


STREAM_HOURLY_BARS_SQL = f"""
SELECT figi, date_trunc('hour', candle_time) AS hour_start, {BAR_AGGREGATES}
FROM (FROM {VALID_CANDLES} WHERE {IS_MINUTE} {QUALIFY_LATEST_CANDLE}) c GROUP BY ALL
"""


def stream_feed_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the high-water mark of each series in the feed and whether the series is stale."""
    store = Store.scratch(spark)
    monitors.stream_marks(
        store, replay(LandingZone(spark, data_dir), "candle_feed"), NOW
    ).awaitTermination()
    return monitors.freshness(store, NOW)


STREAM_FEED_FRESHNESS_SQL = f"""
SELECT figi, interval_type, count(*) AS rows_seen, max(candle_time) AS last_time, max(received_at) AS last_received,
       last_time + to_minutes(coalesce(any_value(unit_minutes), 1)) < {NOW_LITERAL} AS stale
FROM candle_feed LEFT JOIN {INTERVAL_TABLE} USING (interval_type)
WHERE candle_time <= {NOW_LITERAL} GROUP BY figi, interval_type
"""


def stream_trading_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the stream of minute candles into trading sessions separated by inactivity gaps."""
    store = Store.scratch(spark)
    monitors.stream_sessions(
        store, replay(LandingZone(spark, data_dir), "candle_feed")
    ).awaitTermination()
    return monitors.get_trading_sessions(store)


STREAM_TRADING_SESSIONS_SQL = f"""
WITH minutes AS (
    SELECT *, candle_time >= lag(candle_time) OVER w + INTERVAL 30 MINUTES AS follows_break
    FROM (SELECT DISTINCT figi, candle_time FROM candle_feed WHERE {IS_MINUTE} AND candle_time IS NOT NULL)
    WINDOW w AS (PARTITION BY figi ORDER BY candle_time)
)
SELECT figi, min(candle_time) AS first_time, max(candle_time) AS last_time, count(*) AS minutes
FROM (SELECT *, count(*) FILTER (follows_break) OVER (PARTITION BY figi ORDER BY candle_time) AS session FROM minutes)
GROUP BY figi, session
"""
