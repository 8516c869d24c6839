"""Read-only data-quality checks on the store and the landed feeds."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chandlery.functions.money import is_multiple
from chandlery.intervals import DAY, MINUTE, has_interval
from chandlery.operators import rules
from chandlery.operators.bars import bar_start, resample
from chandlery.operators.joins import skew_safe_join
from chandlery.operators.keys import find_duplicate_keys, union_all
from chandlery.runtime import checkpointed
from chandlery.schemas import (
    CANDLE_VALUES,
    DATE,
    PRICE_COLUMNS,
    REQUIRED_COLUMNS,
    TEXT,
    MAX_TEXT_LENGTHS,
    UNIQUE_KEYS,
)

AUDITED_FEEDS = ("share_feed", "bond_feed", "etf_feed", "candle_feed", "dividend_feed")
SANITY_FLAGS = ("nonpositive_price", "bad_range", "negative_volume", "off_step")

_CATALOGUE_REQUIRED_COLUMNS = (
    "figi",
    "ticker",
    "name",
    "currency",
    "lot",
    "min_price_increment",
    "trading_status",
    "short_enabled_flag",
)


def find_feed_violations(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Return every ``'null'``, ``'length'`` and ``'range'`` violation in the feeds, before defaults are applied.

    ``feeds`` maps feed names such as ``'share_feed'`` to their DataFrames.
    """
    catalogue_rules = [
        *rules.not_null_rules(*_CATALOGUE_REQUIRED_COLUMNS),
        *rules.catalogue_rules(),
    ]
    rules_by_feed = {
        "share_feed": catalogue_rules,
        "bond_feed": catalogue_rules,
        "etf_feed": catalogue_rules,
        "candle_feed": [
            *rules.not_null_rules("candle_time", *CANDLE_VALUES),
            *rules.max_length_rules("figi", "interval_type"),
            *rules.candle_rules(),
        ],
        "dividend_feed": [
            *rules.not_null_rules("payment_date", "dividend_net"),
            *rules.max_length_rules("figi"),
            *rules.dividend_rules(),
        ],
    }
    return union_all(
        rules.violations(
            feed.withColumn("table_name", F.lit(name)),
            ["table_name", "feed_id"],
            rules_by_feed[name],
        )
        for name, feed in feeds.items()
    )


def check_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per stored table and rule with the number of ``violations``, or 0 if the rule passes.

    ``tables`` maps table names to DataFrames. Parquet does not enforce not-null, length or uniqueness constraints.
    For a unique key, every row after the first with the same value counts as a violation.
    """
    results = []
    for name, df in tables.items():
        bounded_columns = [
            column for column in df.columns if column in MAX_TEXT_LENGTHS
        ]
        checks = [
            rules.count_violations(
                df,
                [
                    *rules.not_null_rules(*REQUIRED_COLUMNS[name]),
                    *rules.max_length_rules(*bounded_columns),
                ],
            )
        ]
        for key in UNIQUE_KEYS[name]:
            duplicate_count = F.coalesce(F.sum(F.col("copies") - 1), F.lit(0)).alias(
                "violations"
            )
            labels = F.lit(", ".join(key)).alias("column_name"), F.lit("unique").alias(
                "rule"
            )
            checks.append(find_duplicate_keys(df, key).agg(*labels, duplicate_count))
        results += [
            check.select(F.lit(name).alias("table_name"), "*") for check in checks
        ]
    return union_all(results)


def find_rows_without_instrument(df: DataFrame, instruments: DataFrame) -> DataFrame:
    """Return the rows whose figi is not in ``instruments``, with that figi as ``missing_key``."""
    orphans = skew_safe_join(df, instruments.select("figi"), ["figi"], "anti")
    return orphans.select(*df.columns, F.col("figi").alias("missing_key"))


def find_rows_without_data_source(
    instruments: DataFrame, data_sources: DataFrame
) -> DataFrame:
    """Return the instruments that reference a nonexistent data source, with its id as ``missing_key``."""
    source_id = F.col("data_source_id")
    known_ids = data_sources.select(F.col("id").alias("data_source_id"))
    orphans = skew_safe_join(
        instruments.where(source_id.isNotNull()), known_ids, ["data_source_id"], "anti"
    )
    return orphans.select(
        *instruments.columns, source_id.cast(TEXT).alias("missing_key")
    )


def with_sanity_flags(candles: DataFrame, instruments: DataFrame) -> DataFrame:
    """Add the ``SANITY_FLAGS``, ``damaged`` (any flag is set) and the instrument's ``price_step``, if positive."""
    increment = F.col("min_price_increment")
    price_steps = instruments.where(increment > 0).select(
        "figi", increment.alias("price_step")
    )
    min_price = F.least(*PRICE_COLUMNS)
    max_price = F.greatest(*PRICE_COLUMNS)
    off_step = F.greatest(
        *[~is_multiple(F.col(name), F.col("price_step")) for name in PRICE_COLUMNS]
    )
    flags = {
        "nonpositive_price": min_price <= 0,
        "bad_range": (F.col("low_price") > min_price)
        | (F.col("high_price") < max_price),
        "negative_volume": F.col("volume") < 0,
        "off_step": F.coalesce(off_step, F.lit(False)),
    }
    flagged = skew_safe_join(candles, price_steps, ["figi"], "left").withColumns(flags)
    return flagged.withColumn("damaged", F.greatest(*SANITY_FLAGS))


def damaged_candles(candles: DataFrame, instruments: DataFrame) -> DataFrame:
    """Return candles with non-positive prices, an inconsistent high/low range, negative volume or off-tick prices."""
    damaged = with_sanity_flags(candles, instruments).where("damaged")
    return damaged.select("figi", "candle_time", "interval_type", *SANITY_FLAGS)


def reconcile_minutes(archived: DataFrame, candles: DataFrame) -> DataFrame:
    """Compare ``archived`` candles with the stored minute candles, for each figi and date in the archive.

    Minute candles of other days are filtered out map-side, before any shuffle.
    """

    def pack_values(df: DataFrame, alias: str) -> DataFrame:
        trade_date = F.col("candle_time").cast(DATE).alias("trade_date")
        return df.select(
            "figi", trade_date, "candle_time", F.struct(*CANDLE_VALUES).alias(alias)
        )

    day_key = ["figi", "trade_date"]
    archived_values = F.col("archived")
    stored_values = F.col("stored")
    archived = checkpointed(pack_values(archived, "archived"))
    minute_candles = pack_values(candles.where(has_interval(MINUTE)), "stored")
    comparable = skew_safe_join(
        minute_candles, archived.select(*day_key).distinct(), day_key, "semi"
    )
    return (
        archived.join(comparable, [*day_key, "candle_time"], "full")
        .groupBy(*day_key)
        .agg(
            F.count_if(archived_values == stored_values).alias("same"),
            F.count_if(archived_values != stored_values).alias("differing"),
            F.count_if(stored_values.isNull()).alias("archive_only"),
            F.count_if(archived_values.isNull()).alias("store_only"),
        )
    )


def reconcile_days(candles: DataFrame) -> DataFrame:
    """Compare each of the broker's daily candles with the bar resampled from that day's stored minute candles."""
    derived = resample(candles, MINUTE, [DAY]).select(
        "figi",
        F.col("candle_time").alias("day"),
        F.struct(*CANDLE_VALUES, "source_candles").alias("derived"),
    )
    daily = candles.where(has_interval(DAY)).withColumn(
        "day", bar_start(F.col("candle_time"), DAY)
    )

    def compare_price(column: str) -> Column:
        return (F.col(column) == F.col("derived")[column]).alias(
            column.replace("price", "matches")
        )

    return daily.join(derived, ["figi", "day"]).select(
        "figi",
        "candle_time",
        F.col("derived.source_candles").alias("minutes"),
        *map(compare_price, PRICE_COLUMNS),
        (F.col("volume") - F.col("derived.volume")).alias("volume_gap"),
    )
