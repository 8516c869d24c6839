"""Instrument universe selection and reports on the instrument table."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chandlery.functions.labels import NORMAL_TRADING

INSTRUMENT_VIEW = """
SELECT i.ticker, i.figi, i.name, i.instrument_type, i.currency, i.lot_size, i.isin, i.short_enabled_flag,
       i.ipo_date, i.issue_size, i.sector, i.real_exchange, i.first_1min_candle_date, i.first_1day_candle_date,
       s.name AS data_source_name, i.enabled, i.last_loaded_time, i.created_at, i.updated_at
FROM {instruments} i LEFT JOIN {data_sources} s ON s.id = i.data_source_id
"""

_LOADER_COLUMNS = (
    "figi",
    "ticker",
    "name",
    "instrument_type",
    "data_source_id",
    "last_loaded_time",
    "ipo_date",
)
_REPORT_COLUMNS = ("figi", "ticker", "name", "instrument_type", "currency", "enabled")


def is_trading() -> Column:
    """True for instruments whose stored status is normal trading."""
    return F.col("trading_status") == NORMAL_TRADING


def is_active() -> Column:
    """True for instruments that the loaders process: enabled and trading normally."""
    return F.col("enabled") & is_trading()


def is_share() -> Column:
    """True for shares, the only instruments that pay dividends."""
    return F.col("instrument_type") == "share"


@dataclass(frozen=True)
class Selection:
    """An instrument filter that combines the given criteria with AND. String comparisons are exact."""

    tickers: Sequence[str] | None = None
    figis: Sequence[str] | None = None
    isins: Sequence[str] | None = None
    instrument_type: str | None = None
    currency: str | None = None
    name_contains: str | None = None
    ticker_range: tuple[str, str] | None = None
    shortable: bool | None = None
    ipo_since: date | None = None

    def matches(self) -> Column:
        """True for instruments that match the filter; false or null otherwise."""
        criteria = [
            (self.tickers, lambda tickers: F.col("ticker").isin(list(tickers))),
            (self.figis, lambda figis: F.col("figi").isin(list(figis))),
            (self.isins, lambda isins: F.col("isin").isin(list(isins))),
            (
                self.instrument_type,
                lambda instrument_type: F.col("instrument_type") == instrument_type,
            ),
            (self.currency, lambda currency: F.col("currency") == currency),
            (self.name_contains, lambda substring: F.col("name").contains(substring)),
            (self.ticker_range, lambda bounds: F.col("ticker").between(*bounds)),
            (self.shortable, lambda flag: F.col("short_enabled_flag") == flag),
            (self.ipo_since, lambda min_date: F.col("ipo_date") >= min_date),
        ]
        return reduce(
            and_,
            (predicate(value) for value, predicate in criteria if value is not None),
            F.lit(True),
        )


def with_enabled(instruments: DataFrame, selections: Sequence[Selection]) -> DataFrame:
    """Enable the normally trading instruments that match any of the ``selections``."""
    should_enable = _matches_any_selection(selections) & is_trading()
    return instruments.withColumn(
        "enabled", F.when(should_enable, True).otherwise(F.col("enabled"))
    )


def with_disabled(instruments: DataFrame, selections: Sequence[Selection]) -> DataFrame:
    """Disable the instruments that match any of the ``selections``, regardless of trading status."""
    return instruments.withColumn(
        "enabled",
        F.when(_matches_any_selection(selections), False).otherwise(F.col("enabled")),
    )


def with_enabled_figis(instruments: DataFrame, selected_figis: DataFrame) -> DataFrame:
    """Enable the instruments whose figi is in ``selected_figis``, regardless of trading status."""
    flags = selected_figis.select("figi", F.lit(True).alias("chosen")).distinct()
    joined = instruments.join(flags, "figi", "left")
    return joined.withColumn("enabled", F.coalesce("chosen", "enabled")).select(
        *instruments.columns
    )


def list_instruments(
    instruments: DataFrame, instrument_type: str = "", enabled_only: bool = False
) -> DataFrame:
    """Normally trading instruments with the fields that loaders need. An empty type means all types."""
    filtered = instruments.where(is_active() if enabled_only else is_trading())
    if instrument_type:
        filtered = filtered.where(F.col("instrument_type") == instrument_type)
    return _sort_instruments(filtered.select(*_LOADER_COLUMNS))


def instrument_view(instruments: DataFrame, data_sources: DataFrame) -> DataFrame:
    """Return every instrument with the name of its data source."""
    return instruments.sparkSession.sql(
        INSTRUMENT_VIEW, instruments=instruments, data_sources=data_sources
    )


def counts_by_type_and_currency(instruments: DataFrame) -> DataFrame:
    """How many trading instruments of each type and currency are enabled and disabled."""
    return (
        instruments.where(is_trading())
        .groupBy("instrument_type", "currency")
        .agg(F.count("*").alias("total"), F.count_if("enabled").alias("enabled_count"))
        .withColumn("disabled_count", F.col("total") - F.col("enabled_count"))
        .orderBy("instrument_type", "currency")
    )


def counts_by_type(instruments: DataFrame) -> DataFrame:
    """How many trading instruments of each type there are, and how many of them are enabled."""
    return (
        instruments.where(is_trading())
        .groupBy("instrument_type")
        .agg(F.count("*").alias("total"), F.count_if("enabled").alias("enabled_count"))
    )


def sector_stats(instruments: DataFrame) -> DataFrame:
    """Return trading instrument counts and mean issue size per sector, sorted by descending count."""
    return (
        instruments.where(is_trading() & F.col("sector").isNotNull())
        .groupBy("sector")
        .agg(
            F.count("*").alias("total_instruments"),
            F.count_if("enabled").alias("enabled_instruments"),
            F.avg("issue_size").alias("avg_issue_size"),
        )
        .orderBy(F.desc("total_instruments"), "sector")
    )


def enabled_instruments(instruments: DataFrame) -> DataFrame:
    """Return the enabled, trading instruments that the candle loaders process."""
    return _sort_instruments(instruments.where(is_active()).select(*_REPORT_COLUMNS))


def disabled_instruments(instruments: DataFrame, limit: int = 100) -> DataFrame:
    """Return the first ``limit`` trading instruments that are disabled."""
    return _sort_instruments(
        instruments.where(is_trading() & ~F.col("enabled")).select(*_REPORT_COLUMNS)
    ).limit(limit)


def shortable_instruments(instruments: DataFrame) -> DataFrame:
    """Return the trading instruments that can be sold short."""
    shortable = instruments.where(is_trading() & F.col("short_enabled_flag"))
    return _sort_instruments(
        shortable.select(
            "figi",
            "ticker",
            "name",
            "instrument_type",
            "sector",
            "short_enabled_flag",
            "enabled",
        )
    )


def search_isin(instruments: DataFrame, substring: str) -> DataFrame:
    """Return the trading instruments whose isin contains the literal ``substring``."""
    matched = instruments.where(is_trading() & F.col("isin").contains(substring))
    return matched.select(
        "figi", "ticker", "name", "isin", "instrument_type", "sector", "enabled"
    )


def largest_issues(instruments: DataFrame, limit: int = 20) -> DataFrame:
    """Return the top ``limit`` trading instruments by issue size, breaking ties by ascending figi."""
    return (
        instruments.where(is_trading() & F.col("issue_size").isNotNull())
        .select("figi", "ticker", "name", "issue_size", "instrument_type", "enabled")
        .orderBy(F.desc("issue_size"), "figi")
        .limit(limit)
    )


def _sort_instruments(instruments: DataFrame) -> DataFrame:
    return instruments.orderBy("instrument_type", "ticker", "figi")


def _matches_any_selection(selections: Sequence[Selection]) -> Column:
    return reduce(or_, (selection.matches() for selection in selections), F.lit(False))
