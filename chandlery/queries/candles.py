"""Queries for reading, exporting and resampling candles."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chandlery.intervals import DAY, INTERVALS, MINUTE, MONTH, WEEK
from chandlery.jobs.bars import refresh_bars
from chandlery.operators import candles
from chandlery.operators.bars import minute_grid, resample
from chandlery.queries.common import (
    NOW_LITERAL,
    BAR_AGGREGATES,
    INTERVAL_TABLE,
    IS_DAY,
    IS_MINUTE,
    NOW,
    PRICES,
    VALID_CANDLES,
    merged_candles_sql,
    read,
    quotation_to_decimal_sql,
    create_scratch_store,
)
from chandlery.schemas import CANDLE_VALUES, DATE


def candle_range_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one instrument's minute candles over a time range, for charting or backtesting."""
    start = datetime(2024, 1, 1)
    end = datetime(2025, 1, 15, 10, 0)
    return candles.get_series_between(
        read(spark, data_dir, "candles"), "ZZG000000001", MINUTE, start, end
    )


CANDLE_RANGE_SCAN_SQL = f"""
SELECT figi, candle_time, open_price, high_price, low_price, close_price, volume FROM candles
WHERE figi = 'ZZG000000001' AND {IS_MINUTE}
  AND candle_time BETWEEN TIMESTAMP '2024-01-01 00:00:00' AND TIMESTAMP '2025-01-15 10:00:00'
ORDER BY candle_time
"""


def candle_time_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest and latest stored candle timestamps for each series."""
    return candles.get_time_bounds(read(spark, data_dir, "candles"))


CANDLE_TIME_BOUNDS_SQL = """
SELECT figi, interval_type, min(candle_time) AS first_time, max(candle_time) AS last_time, count(*) AS candles
FROM candles GROUP BY ALL
"""


def candle_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare stored candle counts per series and year with the number of time slots in a year."""
    return candles.coverage(read(spark, data_dir, "candles"))


CANDLE_COVERAGE_SQL = f"""
SELECT figi, interval_type, candle_year, candles, 525600 // minutes AS slots, candles / slots AS coverage
FROM (SELECT figi, interval_type, year(candle_time)::INT AS candle_year, count(*) AS candles FROM candles GROUP BY ALL)
LEFT JOIN {INTERVAL_TABLE} USING (interval_type)
"""


def feed_prices_as_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return feed candles with prices formatted as exact decimal strings for export."""
    return candles.format_feed_prices(read(spark, data_dir, "candle_feed"))


FEED_PRICES_AS_TEXT_SQL = f"""
SELECT DISTINCT feed_id, figi, interval_type, candle_time,
       {", ".join(f"rtrim(rtrim({quotation_to_decimal_sql(p)}::VARCHAR, '0'), '.') AS {p.replace('price', 'text')}" for p in PRICES)},
       coalesce(volume, 0) AS volume
FROM candle_feed
"""


def resample_intraday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample stored minute candles to the nine intervals from 2 minutes to 4 hours."""
    target_intervals = [
        interval
        for interval in INTERVALS
        if interval.is_intraday and interval != MINUTE
    ]
    return resample(read(spark, data_dir, "candles"), MINUTE, target_intervals)


RESAMPLE_INTRADAY_SQL = f"""
SELECT figi, time_bucket(to_minutes(minutes), c.candle_time) AS candle_time, target.interval_type, {BAR_AGGREGATES}
FROM (FROM candles WHERE {IS_MINUTE}) c, (FROM {INTERVAL_TABLE} WHERE minutes BETWEEN 2 AND 240) target GROUP BY ALL
"""


def resample_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample stored minute candles to daily bars."""
    return resample(read(spark, data_dir, "candles"), MINUTE, [DAY])


RESAMPLE_DAILY_SQL = f"""
SELECT figi, c.candle_time::DATE::TIMESTAMP AS candle_time, 'CANDLE_INTERVAL_DAY' AS interval_type, {BAR_AGGREGATES}
FROM (FROM candles WHERE {IS_MINUTE}) c GROUP BY ALL
"""


def resample_week_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample stored daily candles to weekly and monthly bars."""
    return resample(read(spark, data_dir, "candles"), DAY, [WEEK, MONTH])


RESAMPLE_WEEK_MONTH_SQL = f"""
SELECT figi, date_trunc(unit, c.candle_time)::TIMESTAMP AS candle_time,
       'CANDLE_INTERVAL_' || upper(unit) AS interval_type, {BAR_AGGREGATES}
FROM (SELECT *, unnest(['week', 'month']) AS unit FROM candles WHERE {IS_DAY}) c GROUP BY ALL
"""


def refresh_daily_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute and return the daily bars affected by new or corrected minute candles in the feed."""
    store = create_scratch_store(spark, data_dir, "instruments", "candles")
    bars = refresh_bars(store, read(spark, data_dir, "candle_feed"), NOW, DAY)
    trade_date = F.col("candle_time").cast(DATE).alias("trade_date")
    return bars.select(
        "figi", trade_date, *CANDLE_VALUES, "source_candles", "changed_minutes"
    )


REFRESH_DAILY_BARS_SQL = f"""
WITH usable AS (FROM {VALID_CANDLES} SEMI JOIN instruments USING (figi)),
     minutes AS (FROM ({merged_candles_sql("candles", "usable", NOW_LITERAL)}) WHERE {IS_MINUTE})
FROM (SELECT figi, candle_time::DATE AS trade_date, {BAR_AGGREGATES} FROM minutes c GROUP BY ALL)
JOIN (
    SELECT figi, candle_time::DATE AS trade_date, count(*) AS changed_minutes
    FROM (FROM minutes EXCEPT FROM candles) GROUP BY ALL
) USING (figi, trade_date)
"""


def fill_minute_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return evenly spaced minute series, forward-filling the close for minutes without trades within each day."""
    return minute_grid(read(spark, data_dir, "candles"))


FILL_MINUTE_GRID_SQL = f"""
WITH traded AS (
    SELECT *, date_trunc('minute', candle_time) AS traded_at FROM candles WHERE {IS_MINUTE}
    QUALIFY row_number() OVER (PARTITION BY figi, traded_at ORDER BY candle_time DESC) = 1
), grid AS (
    SELECT figi, unnest(generate_series(min(traded_at), max(traded_at), INTERVAL 1 MINUTE)) AS slot
    FROM traded GROUP BY figi, traded_at::DATE
)
SELECT grid.figi, slot AS candle_time, {", ".join(f"if(slot = traded_at, {p}, close_price) AS {p}" for p in PRICES)},
       if(slot = traded_at, volume, 0) AS volume, date_diff('minute', traded_at, slot)::INT AS age_minutes
FROM grid ASOF JOIN traded ON grid.figi = traded.figi AND slot >= traded_at
"""
