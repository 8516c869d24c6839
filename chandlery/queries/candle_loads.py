"""Candle load queries, each run against a scratch copy of the store."""

import logging
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chandlery.intervals import DAY, HOUR, INTERVALS, MINUTE
from chandlery.jobs import candles
from chandlery.plans.window import LoadWindow
from chandlery.queries.catalogue import LOAD_INSTRUMENTS_SQL
from chandlery.queries.common import (
    ACTIVE_INSTRUMENTS,
    NOW_LITERAL,
    START_LITERAL,
    INTERVAL_TABLE,
    IS_DAY,
    IS_MINUTE,
    IS_TRADING,
    NOW,
    VALID_CANDLES,
    WINDOW,
    load_plan_sql,
    merged_candles_sql,
    read,
    requested_candles_sql,
    create_scratch_store,
)
from chandlery.queries.plans import CANDLE_LOAD_PLAN_SQL, MISSING_DAYS
from chandlery.sources.landing import LandingZone

log = logging.getLogger(__name__)

_REQUESTED_CANDLES = requested_candles_sql(f"({CANDLE_LOAD_PLAN_SQL})")


def load_minute_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the scheduled incremental load and return all stored minute candles."""
    store = create_scratch_store(spark, data_dir, "instruments", "candles")
    candles.load_candles(store, read(spark, data_dir, "candle_feed"), [MINUTE], WINDOW)
    return store.read_candles([MINUTE])


LOAD_MINUTE_CANDLES_SQL = f"""
WITH requested AS ({_REQUESTED_CANDLES}) FROM ({merged_candles_sql("candles", "requested", NOW_LITERAL)}) WHERE {IS_MINUTE}
"""


def load_all_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the incremental load for all thirteen intervals at once and return a per-series load report."""
    store = create_scratch_store(spark, data_dir, "instruments", "candles")
    return candles.load_candles(
        store, read(spark, data_dir, "candle_feed"), INTERVALS, WINDOW
    ).series_report()


LOAD_ALL_INTERVALS_SQL = f"""
WITH requested AS ({_REQUESTED_CANDLES}), taken AS (
    SELECT figi, interval_type, count(*) - count(volume) AS inserted, count(volume) AS overwritten
    FROM (SELECT DISTINCT figi, interval_type, candle_time FROM requested)
    LEFT JOIN candles USING (figi, interval_type, candle_time) GROUP BY ALL
), held AS (
    SELECT figi, interval_type, max(candle_time) AS last_time, arg_max(close_price, candle_time) AS last_close,
           sum(volume) AS total_volume
    FROM ({merged_candles_sql("candles", "requested", NOW_LITERAL)}) GROUP BY ALL
)
SELECT figi, interval_type, action = 'skip' AS skipped, coalesce(inserted, 0) AS inserted,
       coalesce(overwritten, 0) AS overwritten, held.last_time, last_close,
       coalesce(total_volume, 0)::BIGINT AS total_volume
FROM ({CANDLE_LOAD_PLAN_SQL}) LEFT JOIN taken USING (figi, interval_type) LEFT JOIN held USING (figi, interval_type)
"""


def load_one_instrument(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load hourly candles from 2024 onward for one instrument, enabled or not, and return its hourly series."""
    figi = "ZZG000000005"
    landing = LandingZone(spark, data_dir)
    store = create_scratch_store(
        spark, data_dir, "instruments", "data_sources", "candles"
    )
    window = LoadWindow.since("2024-01-01", NOW)
    try:
        candles.load_on_request(
            store,
            landing.catalogue,
            landing.read("candle_feed"),
            ["1hour"],
            window,
            figi,
        )
    except candles.InstrumentNotFound as exc:
        log.warning("%s", exc)
        return store.read_candles().where(F.lit(False))
    return store.read_candles([HOUR]).where(F.col("figi") == figi)


_TARGET_INSTRUMENT = (
    f"(FROM ({LOAD_INSTRUMENTS_SQL}) WHERE figi = 'ZZG000000005' AND {IS_TRADING})"
)

LOAD_ONE_INSTRUMENT_SQL = f"""
WITH named AS (
    FROM {ACTIVE_INSTRUMENTS} WHERE figi = 'ZZG000000005' UNION ALL BY NAME FROM {_TARGET_INSTRUMENT} ANTI JOIN {ACTIVE_INSTRUMENTS} USING (figi)
), plan AS (
    {load_plan_sql("named", "candles", "TIMESTAMP '2024-01-01 00:00:00'", NOW_LITERAL)}
), requested AS ({requested_candles_sql("plan")})
FROM ({merged_candles_sql("candles", "requested", NOW_LITERAL)}) SEMI JOIN named USING (figi)
WHERE interval_type = 'CANDLE_INTERVAL_HOUR'
"""


def resume_candle_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a partial load that stops before 2025, resume it an hour later and return the daily candles."""
    store = create_scratch_store(spark, data_dir, "instruments", "candles")
    feed = read(spark, data_dir, "candle_feed")
    candles.load_candles(store, feed, [DAY], WINDOW, stop_before=datetime(2025, 1, 1))
    candles.load_candles(
        store, feed, [DAY], LoadWindow(WINDOW.start, NOW + timedelta(hours=1))
    )
    return store.read_candles([DAY])


_RESUME_TIMESTAMP = "TIMESTAMP '2025-01-15 13:00:00'"

RESUME_CANDLE_LOAD_SQL = f"""
WITH first_part AS (FROM ({_REQUESTED_CANDLES}) WHERE candle_time < TIMESTAMP '2025-01-01 00:00:00'),
     stopped AS ({merged_candles_sql("candles", "first_part", NOW_LITERAL)}),
     plan AS ({load_plan_sql(ACTIVE_INSTRUMENTS, "stopped", START_LITERAL, _RESUME_TIMESTAMP)}),
     second_part AS ({requested_candles_sql("plan")})
FROM ({merged_candles_sql("stopped", "second_part", _RESUME_TIMESTAMP)}) WHERE {IS_DAY}
"""


def upsert_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the full feed, including late-arriving bars and corrections, and return the candle table."""
    store = create_scratch_store(spark, data_dir, "instruments", "candles")
    candles.upsert_candles(store, read(spark, data_dir, "candle_feed"), NOW)
    return store.read_candles()


UPSERT_CANDLES_SQL = f"""
WITH usable AS (
    FROM {VALID_CANDLES} SEMI JOIN instruments USING (figi) SEMI JOIN {INTERVAL_TABLE} USING (interval_type)
)
{merged_candles_sql("candles", "usable", NOW_LITERAL)}
"""


def backfill_daily_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill gaps within each daily series from the feed and return the daily candles."""
    store = create_scratch_store(spark, data_dir, "instruments", "candles")
    candles.backfill_gaps(store, read(spark, data_dir, "candle_feed"), NOW)
    return store.read_candles([DAY])


BACKFILL_DAILY_GAPS_SQL = f"""
WITH wanted AS (
    FROM {VALID_CANDLES} f SEMI JOIN instruments USING (figi)
    SEMI JOIN {MISSING_DAYS} m ON m.figi = f.figi AND m.day = f.candle_time::DATE
)
FROM ({merged_candles_sql("candles", "wanted", NOW_LITERAL)}) WHERE {IS_DAY}
"""
