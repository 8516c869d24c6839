"""End-to-end workflows: bootstrap, daily refresh, scheduled loads and year-end maintenance."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chandlery.intervals import DAY, MINUTE
from chandlery.jobs import workflows
from chandlery.operators.keys import union_all
from chandlery.operators.universe import Selection, is_active
from chandlery.plans.window import LoadWindow
from chandlery.queries.catalogue import LOAD_INSTRUMENTS_SQL
from chandlery.queries.common import (
    ACTIVE_INSTRUMENTS,
    NOW_LITERAL,
    START_LITERAL,
    BAR_AGGREGATES,
    IS_DAY,
    IS_MINUTE,
    NOW,
    WINDOW,
    load_plan_sql,
    merged_candles_sql,
    read,
    requested_candles_sql,
    create_scratch_store,
)
from chandlery.queries.dividends import LOADED_DIVIDENDS_WITHOUT_NEW_IDS_SQL
from chandlery.queries.plans import CANDLE_LOAD_PLAN_SQL
from chandlery.sources.landing import LandingZone
from chandlery.store import Store, layout


def bootstrap_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap a store of RUB shares from the landed feeds and return a summary per instrument."""
    store = Store.scratch(spark)
    workflows.bootstrap(
        store,
        LandingZone(spark, data_dir),
        WINDOW,
        [Selection(instrument_type="share", currency="rub")],
    )
    return workflows.summarise_stored_data(store, MINUTE).select(
        "figi",
        "ticker",
        "enabled",
        F.col("candles").alias("minute_candles"),
        "total_volume",
        "first_time",
        "last_loaded_time",
        "payments",
        "total_amount",
    )


def daily_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily refresh on a copy of the store and return a summary per active instrument."""
    store = create_scratch_store(
        spark, data_dir, "instruments", "data_sources", "candles", "dividends"
    )
    workflows.run_daily_refresh(store, LandingZone(spark, data_dir), WINDOW)
    active_summary = workflows.summarise_stored_data(store, DAY).where(is_active())
    return active_summary.select(
        "figi",
        "ticker",
        F.col("candles").alias("daily_candles"),
        "last_close",
        "last_loaded_time",
        "payments",
        "last_payment_date",
    )


DAILY_REFRESH_SQL = f"""
WITH refreshed AS ({LOAD_INSTRUMENTS_SQL})
FROM (
    WITH instruments AS (FROM refreshed), requested AS ({requested_candles_sql(f"({CANDLE_LOAD_PLAN_SQL})")}),
    days AS (
        SELECT figi, count(*) AS days, arg_max(close_price, candle_time) AS last_close, max(candle_time) AS last_time
        FROM ({merged_candles_sql("candles", "requested", NOW_LITERAL)}) WHERE {IS_DAY} GROUP BY figi
    ), paid AS (
        SELECT figi, count(*) AS payments, max(payment_date) AS last_payment_date
        FROM ({LOADED_DIVIDENDS_WITHOUT_NEW_IDS_SQL}) GROUP BY figi
    )
    SELECT figi, ticker, coalesce(days, 0) AS daily_candles, last_close,
           coalesce(last_time, last_loaded_time) AS last_loaded_time, coalesce(payments, 0) AS payments,
           last_payment_date
    FROM {ACTIVE_INSTRUMENTS} LEFT JOIN days USING (figi) LEFT JOIN paid USING (figi)
)
"""


_SCHEDULE = [
    (datetime(2025, 1, 14, 20), DAY),
    *[(NOW - timedelta(minutes=offset), MINUTE) for offset in (4, 2, 0)],
]


def run_load_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an evening load of daily candles and three minute-candle loads two minutes apart; return the load log."""
    store = create_scratch_store(spark, data_dir, "instruments", "candles")
    for run_time, interval in _SCHEDULE:
        feed = read(spark, data_dir, "candle_feed")
        workflows.run_scheduled_load(
            store, feed, [interval], LoadWindow(WINDOW.start, run_time)
        )
    return store.table(layout.LOAD_LOG).read()


def _scheduled_run_sql(number: int) -> str:
    """Build the CTEs that derive ``log_N`` and ``stored_N+1`` from ``stored_N`` for one scheduled run."""
    run_time, interval = _SCHEDULE[number]
    now = f"TIMESTAMP '{run_time}'"
    stored_cte = f"stored_{number}"
    plan_cte = f"plan_{number}"
    batch_cte = f"taken_{number}"
    return f"""
    {plan_cte} AS (FROM ({load_plan_sql(ACTIVE_INSTRUMENTS, stored_cte, START_LITERAL, now)}) WHERE interval_type = '{interval.code}'),
    {batch_cte} AS ({requested_candles_sql(plan_cte)} AND received_at <= {now}),
    stored_{number + 1} AS MATERIALIZED ({merged_candles_sql(stored_cte, batch_cte, now)}),
    log_{number} AS (
        SELECT {now} AS run_time, figi, ticker, interval_type, action,
               (SELECT count(DISTINCT t.candle_time) FROM {batch_cte} t WHERE t.figi = p.figi) AS loaded,
               max(candle_time) AS last_time, arg_max(close_price, candle_time) AS last_close,
               coalesce(sum(volume), 0)::BIGINT AS total_volume
        FROM {plan_cte} p JOIN instruments USING (figi) LEFT JOIN stored_{number + 1} USING (figi, interval_type)
        GROUP BY p.figi, ticker, p.interval_type, action
    )"""


RUN_LOAD_SCHEDULE_SQL = f"""
WITH stored_0 AS (FROM candles), {", ".join(map(_scheduled_run_sql, range(len(_SCHEDULE))))}
{" UNION ALL ".join(f"FROM log_{number}" for number in range(len(_SCHEDULE)))}
"""


def maintain_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run year-end maintenance and summarise the live, archive and derived daily bar tables per series."""
    store = create_scratch_store(spark, data_dir, "instruments", "candles")
    workflows.run_year_end(
        store, read(spark, data_dir, "candle_feed"), LoadWindow.since("2020-01-01", NOW)
    )
    tables = {
        "live": layout.CANDLES,
        "archive": layout.CANDLES_ARCHIVE,
        "derived": layout.derived_bars(DAY),
    }
    candles = union_all(
        store.table(spec).read().withColumn("location", F.lit(name))
        for name, spec in tables.items()
    )
    return candles.groupBy("location", "figi", "interval_type").agg(
        F.count("*").alias("candles"),
        F.min("candle_time").alias("first_time"),
        F.max("candle_time").alias("last_time"),
        F.sum("volume").alias("total_volume"),
        F.sum("close_price").alias("total_close"),
    )


MAINTAIN_STORE_SQL = f"""
WITH kept AS (FROM candles WHERE year(candle_time) >= 2020),
     plan AS ({load_plan_sql(ACTIVE_INSTRUMENTS, "kept", "TIMESTAMP '2020-01-01 00:00:00'", NOW_LITERAL)}),
     requested AS ({requested_candles_sql("plan")}),
     loaded AS ({merged_candles_sql("kept", "requested", NOW_LITERAL)})
SELECT location, figi, interval_type, count(*) AS candles, min(start) AS first_time, max(start) AS last_time,
       sum(volume)::BIGINT AS total_volume, sum(close_price)::DECIMAL(30, 9) AS total_close
FROM (
    SELECT if(year(candle_time) < 2025, 'archive', 'live') AS location, candle_time AS start, * FROM loaded
    UNION ALL BY NAME
    SELECT 'derived' AS location, figi, 'CANDLE_INTERVAL_DAY' AS interval_type, candle_time::DATE::TIMESTAMP AS start,
           {BAR_AGGREGATES}
    FROM (FROM loaded WHERE {IS_MINUTE}) c GROUP BY ALL
) GROUP BY ALL
"""
