"""Shared helpers for the built-in queries: a fixed reference time, input readers and DuckDB SQL fragments."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from chandlery.plans.window import LoadWindow
from chandlery.sources.landing import LandingZone
from chandlery.store import Store

NOW = datetime(2025, 1, 15, 12, 0)
WINDOW = LoadWindow.configured("2017-01-01", NOW)


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table or feed from ``data_dir`` with its declared schema."""
    return LandingZone(spark, data_dir).read(name)


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read the named tables or feeds from ``data_dir`` in the order given."""
    return [read(spark, data_dir, name) for name in names]


def create_scratch_store(spark: SparkSession, data_dir: str, *names: str) -> Store:
    """Create a scratch store seeded with copies of the named tables."""
    store = Store.scratch(spark)
    store.import_tables({name: read(spark, data_dir, name) for name in names})
    return store


def nanos_sql(quotation: str) -> str:
    """Build a SQL expression that converts a quotation to nanos (billionths of a unit)."""
    return f"(coalesce({quotation}.units, 0)::HUGEINT * 1000000000 + coalesce({quotation}.nano, 0))"


def quotation_to_decimal_sql(quotation: str) -> str:
    """Build a SQL expression that converts a quotation to an exact decimal."""
    return f"({nanos_sql(quotation)}::DECIMAL(28, 0) * 0.000000001)"


def merged_candles_sql(target: str, source: str, now: str) -> str:
    """Build a query for the result of upserting the latest row per key from ``source`` into ``target``."""
    return f"""
    SELECT figi, candle_time,
           coalesce(n.open_price, s.open_price) AS open_price, coalesce(n.high_price, s.high_price) AS high_price,
           coalesce(n.low_price, s.low_price) AS low_price, coalesce(n.close_price, s.close_price) AS close_price,
           coalesce(n.volume, s.volume) AS volume, interval_type,
           CASE WHEN s.volume IS NULL THEN {now} ELSE s.created_at END AS created_at
    FROM {target} s FULL JOIN (FROM {source} {QUALIFY_LATEST_CANDLE}) n USING (figi, candle_time, interval_type)
    """


def load_plan_sql(instruments: str, stored_candles: str, start: str, now: str) -> str:
    """Build the load plan query for the ``instruments`` relation across all intervals."""
    return f"""
    SELECT figi, interval_type, interval_text, last_time,
           CASE WHEN last_time IS NULL THEN 'full'
                WHEN last_time + to_minutes(unit_minutes) < {now} THEN 'update' ELSE 'skip' END AS action,
           CASE action WHEN 'full' THEN greatest({start}, ipo_date::TIMESTAMP) WHEN 'update' THEN last_time
           END AS range_from,
           CASE WHEN action <> 'skip' THEN {now} END AS range_to
    FROM (FROM {instruments}, {INTERVAL_TABLE})
    LEFT JOIN (SELECT figi, interval_type, max(candle_time) AS last_time FROM {stored_candles} GROUP BY ALL)
        USING (figi, interval_type)
    """


def requested_candles_sql(plan: str) -> str:
    """Build a query for the valid feed rows within the time ranges of the ``plan`` relation."""
    return f"""
    SELECT f.* FROM {VALID_CANDLES} f JOIN {plan} p USING (figi, interval_type)
    WHERE f.candle_time BETWEEN p.range_from AND p.range_to
    """


NOW_LITERAL = "TIMESTAMP '2025-01-15 12:00:00'"
START_LITERAL = "TIMESTAMP '2017-01-01 00:00:00'"

IS_MINUTE = "interval_type = 'CANDLE_INTERVAL_1_MIN'"
IS_DAY = "interval_type = 'CANDLE_INTERVAL_DAY'"
IS_TRADING = "trading_status = 'normal_trading'"
ACTIVE_INSTRUMENTS = f"(FROM instruments WHERE enabled AND {IS_TRADING})"

INTERVAL_TABLE = """(
    SELECT 'CANDLE_INTERVAL_' || name AS interval_type, interval_text, minutes, unit_minutes
    FROM (VALUES ('1_MIN', '1min', 1, 1), ('2_MIN', '2min', 2, 1), ('3_MIN', '3min', 3, 1), ('5_MIN', '5min', 5, 1),
                 ('10_MIN', '10min', 10, 1), ('15_MIN', '15min', 15, 1), ('30_MIN', '30min', 30, 1),
                 ('HOUR', '1hour', 60, 1), ('2_HOUR', '2hour', 120, 60), ('4_HOUR', '4hour', 240, 60),
                 ('DAY', '1day', 1440, 1440), ('WEEK', '1week', 10080, 10080), ('MONTH', '1month', 43200, 43200)
         ) AS known(name, interval_text, minutes, unit_minutes)
)"""

PRICES = ("open_price", "high_price", "low_price", "close_price")

VALID_CANDLES = f"""(
    SELECT figi, candle_time, interval_type, received_at, feed_id, coalesce(volume, 0) AS volume,
           {", ".join(f"try_cast({quotation_to_decimal_sql(price)} AS DECIMAL(20, 9)) AS {price}" for price in PRICES)}
    FROM candle_feed
    WHERE candle_time IS NOT NULL
      AND {" AND ".join(f"abs({nanos_sql(price)}) < 100000000000000000000" for price in PRICES)}
)"""

QUALIFY_LATEST_CANDLE = """
QUALIFY row_number() OVER (PARTITION BY figi, candle_time, interval_type ORDER BY received_at DESC, feed_id DESC) = 1
"""

BAR_AGGREGATES = """
    arg_min(open_price, c.candle_time) AS open_price, max(high_price) AS high_price, min(low_price) AS low_price,
    arg_max(close_price, c.candle_time) AS close_price, sum(volume)::BIGINT AS volume, count(*) AS source_candles
"""

UNIQUE_DIVIDENDS = "(FROM dividends QUALIFY row_number() OVER (PARTITION BY figi, payment_date ORDER BY id) = 1)"

CATALOGUE = """(
    SELECT *, 'share' AS instrument_type, 1 AS feed_rank FROM share_feed
    UNION ALL BY NAME SELECT *, 'bond' AS instrument_type, 2 AS feed_rank FROM bond_feed
    UNION ALL BY NAME SELECT *, 'etf' AS instrument_type, 3 AS feed_rank FROM etf_feed
)"""
