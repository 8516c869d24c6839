"""Queries for loading and deduplicating dividends."""

from pyspark.sql import DataFrame, SparkSession

from chandlery.jobs import dividends
from chandlery.operators.dividends import find_duplicate_payments
from chandlery.queries.common import (
    NOW_LITERAL,
    NOW,
    UNIQUE_DIVIDENDS,
    WINDOW,
    nanos_sql,
    read,
    quotation_to_decimal_sql,
    create_scratch_store,
)
from chandlery.queries.plans import DIVIDEND_LOAD_PLAN_SQL


def _merged_dividends_sql(feed: str) -> str:
    """Build a query for the dividends after upserting ``feed``. New ids are null here, as any unused id is valid."""
    return f"""
    WITH incoming AS (
        SELECT figi, payment_date, declared_date, {quotation_to_decimal_sql("dividend_net")}::DECIMAL(20, 10) AS amount,
               dividend_net.currency AS currency,
               CASE WHEN yield_value IS NOT NULL THEN round({quotation_to_decimal_sql("yield_value")}, 2)::DECIMAL(5, 2)
               END AS yield_percent
        FROM {feed} SEMI JOIN instruments USING (figi)
        WHERE payment_date IS NOT NULL AND abs({nanos_sql("dividend_net")}) < 10000000000000000000
          AND abs({nanos_sql("yield_value")}) < 999995000000 AND coalesce(length(dividend_net.currency), 0) <= 3
        QUALIFY row_number() OVER (PARTITION BY figi, payment_date ORDER BY received_at DESC, feed_id DESC) = 1
    )
    FROM {UNIQUE_DIVIDENDS} ANTI JOIN incoming USING (figi, payment_date)
    UNION ALL
    SELECT s.id, n.*, CASE WHEN s.id IS NULL THEN {NOW_LITERAL} ELSE s.created_at END
    FROM incoming n LEFT JOIN {UNIQUE_DIVIDENDS} s USING (figi, payment_date)
    """


def load_dividends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load payments made since each enabled share's last stored payment and return the dividend table."""
    store = create_scratch_store(spark, data_dir, "instruments", "dividends")
    dividends.load_dividends(store, read(spark, data_dir, "dividend_feed"), WINDOW)
    return store.read_dividends()


LOADED_DIVIDENDS_WITHOUT_NEW_IDS_SQL = _merged_dividends_sql(f"""(
    FROM dividend_feed JOIN ({DIVIDEND_LOAD_PLAN_SQL}) USING (figi) WHERE payment_date BETWEEN range_from AND range_to
)""")


def upsert_dividends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the full feed, including revised and announced payments, and return the dividend table."""
    store = create_scratch_store(spark, data_dir, "instruments", "dividends")
    dividends.upsert_dividends(store, read(spark, data_dir, "dividend_feed"), NOW)
    return store.read_dividends()


MERGED_DIVIDENDS_WITHOUT_NEW_IDS_SQL = _merged_dividends_sql("dividend_feed")


def duplicate_dividends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate payments in the dividend table."""
    return find_duplicate_payments(read(spark, data_dir, "dividends"))


DUPLICATE_DIVIDENDS_SQL = """
SELECT figi, payment_date, count(*) AS copies, min(id) AS kept_id, count(DISTINCT amount) AS distinct_amounts
FROM dividends GROUP BY ALL HAVING copies > 1
"""


def dedupe_dividends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate payments and return the dividend table."""
    store = create_scratch_store(spark, data_dir, "dividends")
    dividends.dedupe_dividends(store)
    return store.read_dividends()


DEDUPE_DIVIDENDS_SQL = f"SELECT * FROM {UNIQUE_DIVIDENDS}"
