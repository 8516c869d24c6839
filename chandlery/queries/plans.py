"""Queries for load planning and progress tracking."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chandlery.intervals import DAY, INTERVALS, MINUTE, parse_intervals
from chandlery.jobs import candles as candle_jobs
from chandlery.operators.universe import is_active
from chandlery.plans import archives, candles, dividends, gaps
from chandlery.queries.common import (
    ACTIVE_INSTRUMENTS,
    NOW_LITERAL,
    START_LITERAL,
    INTERVAL_TABLE,
    IS_DAY,
    IS_MINUTE,
    IS_TRADING,
    NOW,
    WINDOW,
    load_plan_sql,
    read,
    read_tables,
    create_scratch_store,
)


def _build_load_plan(spark: SparkSession, data_dir: str, intervals: list) -> DataFrame:
    instruments, stored_candles = read_tables(spark, data_dir, "instruments", "candles")
    return candles.load_plan(
        instruments.where(is_active()),
        stored_candles,
        parse_intervals(intervals),
        WINDOW,
    )


def candle_load_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the load action (full, update or skip) and time range for each enabled instrument and interval."""
    return _build_load_plan(spark, data_dir, list(INTERVALS))


CANDLE_LOAD_PLAN_SQL = load_plan_sql(
    ACTIVE_INSTRUMENTS, "candles", START_LITERAL, NOW_LITERAL
)


def candle_chunk_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the pending ranges for five intervals into request chunks within the broker's limits."""
    return candles.chunk_plan(
        _build_load_plan(spark, data_dir, ["1min", "4hour", "1day", "1week", "1month"])
    )


CANDLE_CHUNK_PLAN_SQL = f"""
WITH chunks AS (
    SELECT figi, interval_type, unit_minutes, unnest(range(range_from, range_to, to_days(unit_minutes))) AS chunk_from
    FROM ({CANDLE_LOAD_PLAN_SQL}) JOIN {INTERVAL_TABLE} USING (interval_type, interval_text)
    WHERE interval_text IN ('1min', '4hour', '1day', '1week', '1month') AND range_from < range_to
)
SELECT figi, interval_type, (row_number() OVER (PARTITION BY figi, interval_type ORDER BY chunk_from))::INT AS chunk_no,
       chunk_from, least(chunk_from + to_days(unit_minutes), {NOW_LITERAL}) AS chunk_to, unit_minutes * 24 AS width_hours,
       CASE WHEN unit_minutes < 1440 THEN strftime(chunk_from, '%Y-%m-%d %H:%M')
            ELSE strftime(chunk_from, '%Y-%m-%d') END AS from_label
FROM chunks
"""


def chunk_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the minute candles received per request chunk, with a running total per instrument."""
    progress = candles.compute_chunk_progress(
        _build_load_plan(spark, data_dir, [MINUTE]),
        read(spark, data_dir, "candle_feed"),
    )
    return progress.drop("interval_type")


CHUNK_TOTALS_SQL = f"""
SELECT *, (sum(candles) OVER (PARTITION BY figi ORDER BY chunk_no))::BIGINT AS running_total
FROM (
    SELECT figi, chunk_no, chunk_from, count(DISTINCT candle_time) AS candles
    FROM ({CANDLE_CHUNK_PLAN_SQL}) JOIN candle_feed USING (figi, interval_type)
    WHERE {IS_MINUTE} AND candle_time >= chunk_from
      AND (candle_time < chunk_to OR candle_time = chunk_to AND chunk_to = {NOW_LITERAL})
    GROUP BY ALL
)
"""


def archive_year_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the yearly archives required for each enabled instrument and how many times each was received."""
    return archives.build_year_plan(
        *read_tables(spark, data_dir, "instruments", "candle_archives"),
        WINDOW.start.year,
        NOW.year,
    )


ARCHIVE_YEAR_PLAN_SQL = f"""
SELECT figi, archive_year, figi || '_' || archive_year || '.zip' AS file_name, count(a.archive_id) AS landed
FROM (SELECT figi, unnest(range(greatest(2017, year(ipo_date)), 2026))::INT AS archive_year FROM {ACTIVE_INSTRUMENTS})
LEFT JOIN candle_archives a ON a.file_name = figi || '_' || archive_year || '.zip'
GROUP BY figi, archive_year
"""


def dividend_load_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dividend date range to request for each enabled share."""
    return dividends.load_plan(
        *read_tables(spark, data_dir, "instruments", "dividends"), WINDOW
    )


DIVIDEND_LOAD_PLAN_SQL = f"""
SELECT figi, last_payment_date, coalesce(last_payment_date + INTERVAL 24 HOURS, {START_LITERAL}) AS range_from,
       {NOW_LITERAL} AS range_to, CASE WHEN range_from > range_to THEN 'skip' ELSE 'load' END AS action
FROM {ACTIVE_INSTRUMENTS} LEFT JOIN (SELECT figi, max(payment_date) AS last_payment_date FROM dividends GROUP BY figi) USING (figi)
WHERE instrument_type = 'share'
"""


def stale_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stale candle series of enabled instruments, with their lag in seconds."""
    return candles.find_stale_series(
        *read_tables(spark, data_dir, "instruments", "candles"), NOW
    )


STALE_SERIES_SQL = f"""
SELECT figi, interval_type, ticker, last_time, (epoch_us({NOW_LITERAL}) - epoch_us(last_time)) // 1000000 AS lag_seconds
FROM (SELECT figi, interval_type, max(candle_time) AS last_time FROM candles GROUP BY ALL)
JOIN {ACTIVE_INSTRUMENTS} USING (figi) LEFT JOIN {INTERVAL_TABLE} USING (interval_type)
WHERE last_time + to_minutes(coalesce(unit_minutes, 1)) < {NOW_LITERAL}
"""


def refresh_last_loaded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update load watermarks from the stored daily candles, then minute candles, and flag those that changed."""
    store = create_scratch_store(spark, data_dir, "instruments")
    candle_jobs.refresh_last_loaded(
        store, read(spark, data_dir, "candles"), [DAY, MINUTE]
    )
    old_watermarks = read(spark, data_dir, "instruments").select(
        "figi", F.col("last_loaded_time").alias("before")
    )
    is_changed = ~F.col("last_loaded_time").eqNullSafe(F.col("before"))
    return (
        store.instruments.read()
        .join(old_watermarks, "figi")
        .select("figi", "last_loaded_time", is_changed.alias("changed"))
    )


REFRESH_LAST_LOADED_SQL = f"""
SELECT figi, coalesce(mark, i.last_loaded_time) AS last_loaded_time,
       coalesce(mark, i.last_loaded_time) IS DISTINCT FROM i.last_loaded_time AS changed
FROM instruments i LEFT JOIN (
    SELECT figi, coalesce(max(candle_time) FILTER ({IS_MINUTE}), max(candle_time) FILTER ({IS_DAY})) AS mark
    FROM candles JOIN instruments USING (figi) WHERE enabled AND {IS_TRADING} GROUP BY figi
) USING (figi)
"""


def gap_backfill_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps within each daily series and count the missing days available in the feed."""
    return gaps.build_backfill_plan(
        *read_tables(spark, data_dir, "candles", "candle_feed")
    )


MISSING_DAYS = f"""(
    WITH stored AS (SELECT DISTINCT figi, candle_time::DATE AS day FROM candles WHERE {IS_DAY}),
         calendar AS (SELECT day, row_number() OVER (ORDER BY day) AS day_no FROM stored GROUP BY day)
    SELECT figi, day, day_no
    FROM (SELECT figi, min(day) AS first_day, max(day) AS last_day FROM stored GROUP BY figi)
    JOIN calendar ON day BETWEEN first_day AND last_day ANTI JOIN stored USING (figi, day)
)"""

GAP_BACKFILL_PLAN_SQL = f"""
SELECT figi, min(day) AS gap_from, max(day) AS gap_to, count(*) AS missing_days, count(offered) AS days_in_feed
FROM (SELECT *, day_no - row_number() OVER (PARTITION BY figi ORDER BY day) AS gap FROM {MISSING_DAYS})
LEFT JOIN (SELECT DISTINCT figi, candle_time::DATE AS day, true AS offered FROM candle_feed WHERE {IS_DAY})
    USING (figi, day)
GROUP BY figi, gap
"""
