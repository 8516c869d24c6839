"""Reports on the instrument table and common queries for enabling and disabling instruments."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chandlery.jobs.instruments import disable, enable, enable_most_traded
from chandlery.operators import universe
from chandlery.operators.candles import most_traded
from chandlery.operators.universe import Selection
from chandlery.queries.common import (
    IS_TRADING,
    NOW,
    read,
    read_tables,
    create_scratch_store,
)
from chandlery.store import Store

_LOADER_COLUMNS = (
    "figi, ticker, name, instrument_type, data_source_id, last_loaded_time, ipo_date"
)


def list_instruments(spark: SparkSession, data_dir: str) -> DataFrame:
    """All normally trading instruments with the fields that the loaders need."""
    return universe.list_instruments(read(spark, data_dir, "instruments"))


LIST_INSTRUMENTS_SQL = f"""
SELECT {_LOADER_COLUMNS} FROM instruments WHERE {IS_TRADING} ORDER BY instrument_type, ticker, figi
"""


def list_enabled_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the enabled shares, which the dividend loader processes."""
    return universe.list_instruments(
        read(spark, data_dir, "instruments"), "share", enabled_only=True
    )


LIST_ENABLED_SHARES_SQL = f"""
SELECT {_LOADER_COLUMNS} FROM instruments
WHERE {IS_TRADING} AND enabled AND instrument_type = 'share' ORDER BY ticker, figi
"""


def instrument_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return instruments with their data source names and register the result as the temp view ``instrument_view``."""
    view = universe.instrument_view(
        *read_tables(spark, data_dir, "instruments", "data_sources")
    )
    view.createOrReplaceTempView("instrument_view")
    return view


INSTRUMENT_VIEW_SQL = """
SELECT ticker, figi, name, instrument_type, currency, lot_size, isin, short_enabled_flag, ipo_date, issue_size,
       sector, real_exchange, first_1min_candle_date, first_1day_candle_date,
       (SELECT s.name FROM data_sources s WHERE s.id = data_source_id) AS data_source_name,
       enabled, last_loaded_time, created_at, updated_at
FROM instruments
"""


def universe_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count enabled and disabled instruments by type and currency."""
    return universe.counts_by_type_and_currency(read(spark, data_dir, "instruments"))


UNIVERSE_STATS_SQL = f"""
SELECT instrument_type, currency, count(*) AS total,
       count(*) FILTER (enabled) AS enabled_count, count(*) FILTER (NOT enabled) AS disabled_count
FROM instruments WHERE {IS_TRADING} GROUP BY ALL ORDER BY instrument_type, currency
"""


def universe_stats_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total and enabled instrument counts by type."""
    return universe.counts_by_type(read(spark, data_dir, "instruments"))


UNIVERSE_STATS_BY_TYPE_SQL = f"""
SELECT instrument_type, count(*) AS total, count(*) FILTER (enabled) AS enabled_count
FROM instruments WHERE {IS_TRADING} GROUP BY ALL
"""


def report_enabled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the enabled instruments, which the candle loaders process."""
    return universe.enabled_instruments(read(spark, data_dir, "instruments"))


REPORT_ENABLED_SQL = f"""
SELECT figi, ticker, name, instrument_type, currency, enabled FROM instruments
WHERE {IS_TRADING} AND enabled ORDER BY instrument_type, ticker, figi
"""


def report_disabled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 100 disabled instruments in normal trading status."""
    return universe.disabled_instruments(read(spark, data_dir, "instruments"))


REPORT_DISABLED_SQL = f"""
SELECT figi, ticker, name, instrument_type, currency, enabled FROM instruments
WHERE {IS_TRADING} AND NOT enabled ORDER BY instrument_type, ticker, figi LIMIT 100
"""


def sector_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return instrument counts and average issue size by sector."""
    return universe.sector_stats(read(spark, data_dir, "instruments"))


SECTOR_STATS_SQL = f"""
SELECT sector, count(*) AS total_instruments, count(*) FILTER (enabled) AS enabled_instruments,
       avg(issue_size) AS avg_issue_size
FROM instruments WHERE {IS_TRADING} AND sector IS NOT NULL GROUP BY ALL ORDER BY total_instruments DESC, sector
"""


def report_shortable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the instruments that can be sold short."""
    return universe.shortable_instruments(read(spark, data_dir, "instruments"))


REPORT_SHORTABLE_SQL = f"""
SELECT figi, ticker, name, instrument_type, sector, short_enabled_flag, enabled FROM instruments
WHERE {IS_TRADING} AND short_enabled_flag ORDER BY instrument_type, ticker, figi
"""


def search_isin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the instruments whose ISIN contains ``0001``."""
    return universe.search_isin(read(spark, data_dir, "instruments"), "0001")


SEARCH_ISIN_SQL = f"""
SELECT figi, ticker, name, isin, instrument_type, sector, enabled FROM instruments
WHERE {IS_TRADING} AND isin LIKE '%0001%'
"""


def top_issue_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 instruments by issue size."""
    return universe.largest_issues(read(spark, data_dir, "instruments"))


TOP_ISSUE_SIZE_SQL = f"""
SELECT figi, ticker, name, issue_size, instrument_type, enabled FROM instruments
WHERE {IS_TRADING} AND issue_size IS NOT NULL ORDER BY issue_size DESC, figi LIMIT 20
"""


def top_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 instruments by trading volume over the last 30 days."""
    return most_traded(read(spark, data_dir, "candles"), NOW)


TOP_VOLUME_SQL = """
SELECT figi, sum(volume)::BIGINT AS total_volume FROM candles
WHERE candle_time >= TIMESTAMP '2024-12-16 12:00:00' GROUP BY figi ORDER BY total_volume DESC, figi LIMIT 20
"""


def _enable_selections(
    spark: SparkSession, data_dir: str, *selections: Selection
) -> DataFrame:
    store = create_scratch_store(spark, data_dir, "instruments")
    enable(store, *selections)
    return _diff_enabled_flags(read(spark, data_dir, "instruments"), store)


def _diff_enabled_flags(original: DataFrame, store: Store) -> DataFrame:
    """Return each stored instrument's ``enabled`` flag and whether it has ``changed`` from ``original``."""
    joined = store.instruments.read().join(
        original.select("figi", F.col("enabled").alias("was_enabled")), "figi"
    )
    return joined.select(
        "figi", "enabled", (F.col("enabled") != F.col("was_enabled")).alias("changed")
    )


def _enable_sql(predicate: str) -> str:
    return f"""
    SELECT figi, i.enabled OR selected AS enabled, selected AND NOT i.enabled AS changed
    FROM (SELECT *, coalesce({predicate}, false) AS selected FROM instruments) i
    """


def enable_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enable the instruments listed by ticker, FIGI or ISIN."""
    return _enable_selections(
        spark,
        data_dir,
        Selection(tickers=["QVORA", "DWELM", "KWEX"]),
        Selection(figis=["ZZG000000012", "ZZG000000013", "ZZG999999999"]),
        Selection(isins=["XZ0000000011", "XZ0000000012"]),
    )


ENABLE_WATCHLIST_SQL = _enable_sql(f"""
{IS_TRADING} AND (ticker IN ('QVORA', 'DWELM', 'KWEX') OR figi IN ('ZZG000000012', 'ZZG000000013', 'ZZG999999999')
                  OR isin IN ('XZ0000000011', 'XZ0000000012'))
""")


def enable_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enable RUB shares, all ETFs and all USD instruments."""
    rouble_shares = Selection(instrument_type="share", currency="rub")
    return _enable_selections(
        spark,
        data_dir,
        rouble_shares,
        Selection(instrument_type="etf"),
        Selection(currency="usd"),
    )


ENABLE_BY_CLASS_SQL = _enable_sql(f"""
{IS_TRADING} AND (instrument_type = 'share' AND currency = 'rub' OR instrument_type = 'etf' OR currency = 'usd')
""")


def enable_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enable government bonds, identified by the Cyrillic abbreviation OFZ in their name."""
    return _enable_selections(
        spark, data_dir, Selection(instrument_type="bond", name_contains="ОФЗ")
    )


ENABLE_BY_NAME_SQL = _enable_sql(
    f"{IS_TRADING} AND instrument_type = 'bond' AND name LIKE '%ОФЗ%'"
)


def enable_by_ticker_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enable the tickers from ``A`` to ``M``, to load a large universe in stages."""
    return _enable_selections(spark, data_dir, Selection(ticker_range=("A", "M")))


ENABLE_BY_TICKER_RANGE_SQL = _enable_sql(
    f"{IS_TRADING} AND ticker >= 'A' AND ticker <= 'M'"
)


def enable_shortable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enable every instrument that can be sold short."""
    return _enable_selections(spark, data_dir, Selection(shortable=True))


ENABLE_SHORTABLE_SQL = _enable_sql(f"{IS_TRADING} AND short_enabled_flag")


def enable_by_ipo_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enable the instruments with an IPO date in 2020 or later."""
    return _enable_selections(spark, data_dir, Selection(ipo_since=date(2020, 1, 1)))


ENABLE_BY_IPO_DATE_SQL = _enable_sql(f"{IS_TRADING} AND ipo_date >= DATE '2020-01-01'")


def enable_top_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enable the top 20 instruments by trading volume over the last 30 days."""
    store = create_scratch_store(spark, data_dir, "instruments")
    enable_most_traded(store, read(spark, data_dir, "candles"), NOW)
    return _diff_enabled_flags(read(spark, data_dir, "instruments"), store)


ENABLE_TOP_VOLUME_SQL = _enable_sql(f"figi IN (SELECT figi FROM ({TOP_VOLUME_SQL}))")


def disable_instruments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Disable loading for the instruments listed by ticker, FIGI or ISIN, and for all USD bonds."""
    store = create_scratch_store(spark, data_dir, "instruments")
    disable(
        store,
        Selection(tickers=["BRELQ", "DWELM", "KWEX"]),
        Selection(figis=["ZZG000000008", "ZZG999999999"]),
        Selection(isins=["XZ0000000003"]),
        Selection(instrument_type="bond", currency="usd"),
    )
    return _diff_enabled_flags(read(spark, data_dir, "instruments"), store)


DISABLE_INSTRUMENTS_SQL = """
SELECT figi, i.enabled AND selected IS NOT true AS enabled, i.enabled AND selected IS true AS changed
FROM (
    SELECT *, ticker IN ('BRELQ', 'DWELM', 'KWEX') OR figi IN ('ZZG000000008', 'ZZG999999999')
              OR isin = 'XZ0000000003' OR instrument_type = 'bond' AND currency = 'usd' AS selected
    FROM instruments
) i
"""
