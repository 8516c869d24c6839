"""Queries for loading the broker's catalogue and reporting on its downloads."""

from pyspark.sql import DataFrame, SparkSession

from chandlery.jobs import instruments
from chandlery.operators import catalogue
from chandlery.queries.common import (
    NOW_LITERAL,
    CATALOGUE,
    NOW,
    nanos_sql,
    read,
    quotation_to_decimal_sql,
    create_scratch_store,
)
from chandlery.sources.landing import LandingZone

_IS_NORMAL_TRADING = (
    "trading_status IS NOT DISTINCT FROM 'SECURITY_TRADING_STATUS_NORMAL_TRADING'"
)
_IS_REJECTED = f"""coalesce(
    figi IS NULL OR figi = '' OR length(figi) > 50 OR length(ticker) > 30 OR length(currency) > 3
    OR length(isin) > 12 OR length(real_exchange) > 50
    OR abs({nanos_sql("min_price_increment")}) >= 100000000000000000000, false)"""
_LATEST_FIRST = "ORDER BY received_at DESC, feed_rank DESC, feed_id DESC"


def load_instruments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the share, bond and ETF catalogues and return the instrument table."""
    store = create_scratch_store(spark, data_dir, "instruments", "data_sources")
    instruments.load_instruments(store, LandingZone(spark, data_dir).catalogue(), NOW)
    return store.instruments.read()


LOAD_INSTRUMENTS_SQL = f"""
WITH listed AS (
    FROM {CATALOGUE} WHERE {_IS_NORMAL_TRADING} AND NOT {_IS_REJECTED}
    QUALIFY row_number() OVER (PARTITION BY figi {_LATEST_FIRST}) = 1
)
FROM instruments ANTI JOIN listed USING (figi)
UNION ALL BY NAME
SELECT figi, coalesce(n.ticker, '') AS ticker, regexp_replace(coalesce(n.name, ''), '[\\t\\r\\n]', ' ', 'g') AS name,
       n.instrument_type, coalesce(n.currency, '') AS currency, coalesce(n.lot, 0) AS lot_size,
       {quotation_to_decimal_sql("n.min_price_increment")}::DECIMAL(20, 9) AS min_price_increment,
       'normal_trading' AS trading_status, nullif(n.isin, '') AS isin,
       coalesce(n.short_enabled_flag, false) AS short_enabled_flag, n.ipo_date::DATE AS ipo_date,
       CASE WHEN n.issue_size > 0 THEN n.issue_size END AS issue_size, n.real_exchange,
       (SELECT coalesce(min(id) FILTER (d.name = 'Broker API'), max(id) + 1, 1) FROM data_sources d) AS data_source_id,
       coalesce(s.created_at, {NOW_LITERAL}) AS created_at, {NOW_LITERAL} AS updated_at, s.last_loaded_time,
       coalesce(s.enabled, false) AS enabled
FROM listed n LEFT JOIN instruments s USING (figi)
"""


def instrument_feed_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count delivered, skipped, rejected and saved rows per download and instrument type."""
    return catalogue.summarise_downloads(LandingZone(spark, data_dir).catalogue())


INSTRUMENT_FEED_COUNTS_SQL = f"""
SELECT instrument_type, received_at, count(*) AS delivered, count(*) FILTER (NOT {_IS_NORMAL_TRADING}) AS skipped,
       count(*) FILTER ({_IS_NORMAL_TRADING} AND {_IS_REJECTED}) AS rejected,
       count(*) FILTER ({_IS_NORMAL_TRADING} AND NOT {_IS_REJECTED}) AS saved
FROM (SELECT DISTINCT * FROM {CATALOGUE}) GROUP BY ALL
"""


def instrument_feed_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest catalogue attributes that are not persisted in the store, with readable labels."""
    return catalogue.get_latest_details(LandingZone(spark, data_dir).catalogue())


INSTRUMENT_FEED_DETAILS_SQL = f"""
SELECT instrument_type, figi,
       CASE WHEN status = 'NOT_AVAILABLE_FOR_TRADING' THEN 'not_available'
            WHEN status = 'TRADING_AT_CLOSING_AUCTION_PRICE' THEN 'trading_at_close_price'
            WHEN status = 'DEALER_BREAK_IN_TRADING' THEN 'dealer_break'
            WHEN status = 'DEALER_NOT_AVAILABLE_FOR_TRADING' THEN 'dealer_not_available'
            WHEN status IN ('UNSPECIFIED', 'OPENING_PERIOD', 'CLOSING_PERIOD', 'BREAK_IN_TRADING', 'NORMAL_TRADING',
                            'CLOSING_AUCTION', 'DARK_POOL_AUCTION', 'DISCRETE_AUCTION', 'OPENING_AUCTION_PERIOD',
                            'SESSION_ASSIGNED', 'SESSION_CLOSE', 'SESSION_OPEN', 'DEALER_NORMAL_TRADING')
            THEN lower(status) ELSE 'unknown' END AS status_label,
       coalesce(for_qual_investor_flag, false) AS for_qual_investor_flag,
       CASE WHEN instrument_type <> 'share' THEN NULL WHEN share_type = 'SHARE_TYPE_COMMON' THEN 'common'
            WHEN share_type = 'SHARE_TYPE_PREFERRED' THEN 'preferred' ELSE '' END AS share_type,
       CASE WHEN instrument_type = 'share' THEN coalesce(div_yield_flag, false) END AS div_yield_flag,
       CASE WHEN issue_size_plan > 0 THEN issue_size_plan END AS issue_size_plan,
       state_reg_date::DATE AS state_reg_date, placement_date::DATE AS placement_date,
       CASE WHEN instrument_type = 'bond' THEN {quotation_to_decimal_sql("placement_price")}::DECIMAL(29, 9) END AS placement_price
FROM (SELECT *, regexp_extract(trading_status, '^SECURITY_TRADING_STATUS_(.*)$', 1) AS status FROM {CATALOGUE})
WHERE figi <> '' QUALIFY row_number() OVER (PARTITION BY instrument_type, figi {_LATEST_FIRST}) = 1
"""


def instrument_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD Type 2 history of each instrument's ticker, lot and status across downloads."""
    return catalogue.build_version_history(LandingZone(spark, data_dir).catalogue())


INSTRUMENT_HISTORY_SQL = f"""
WITH downloads AS (
    FROM {CATALOGUE} WHERE figi <> '' QUALIFY row_number() OVER (PARTITION BY figi, received_at {_LATEST_FIRST}) = 1
), changes AS (
    FROM downloads WINDOW w AS (PARTITION BY figi ORDER BY received_at)
    QUALIFY row_number() OVER w = 1 OR ticker IS DISTINCT FROM lag(ticker) OVER w
         OR lot IS DISTINCT FROM lag(lot) OVER w OR trading_status IS DISTINCT FROM lag(trading_status) OVER w
)
SELECT figi, (row_number() OVER w)::INT AS version_no, ticker, lot, trading_status,
       received_at AS valid_from, lead(received_at) OVER w AS valid_to
FROM changes WINDOW w AS (PARTITION BY figi ORDER BY received_at)
"""


def instrument_status_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return instruments stored as trading that the broker has since halted or has never listed."""
    return catalogue.detect_status_drift(
        read(spark, data_dir, "instruments"), LandingZone(spark, data_dir).catalogue()
    )


INSTRUMENT_STATUS_DRIFT_SQL = f"""
SELECT figi, i.ticker, i.enabled, CASE WHEN f.feed_id IS NULL THEN 'unlisted' ELSE 'halted' END AS drift,
       f.trading_status AS feed_status, f.received_at AS last_seen
FROM instruments i
LEFT JOIN (FROM {CATALOGUE} QUALIFY row_number() OVER (PARTITION BY figi {_LATEST_FIRST}) = 1) f USING (figi)
WHERE i.trading_status = 'normal_trading' AND NOT f.{_IS_NORMAL_TRADING}
"""
