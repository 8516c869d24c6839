"""Mapping of the broker's share, bond and ETF catalogue to instruments, and reports on catalogue downloads."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chandlery.functions.labels import (
    NORMAL_TRADING_CODE,
    positive_or_null,
    share_type_label,
    single_line,
    status_label,
)
from chandlery.functions.money import cast_quotation, quotation_value
from chandlery.functions.times import at
from chandlery.operators import rules
from chandlery.operators.keys import last_per_key, union_all
from chandlery.operators.timeline import daily_timeline
from chandlery.operators.universe import is_trading
from chandlery.runtime import checkpointed
from chandlery.schemas import DATE, INT, LONG, PRICE, TEXT, TIMESTAMP

# Deduplication keeps the latest download of a figi. Within a download, ETFs override bonds and bonds override shares.
_DELIVERY_ORDER = ("received_at", "feed_rank", "feed_id")


def combine_feeds(shares: DataFrame, bonds: DataFrame, etfs: DataFrame) -> DataFrame:
    """Union the three feeds into one catalogue, adding ``instrument_type`` and ``feed_rank`` (the load order)."""
    feeds = {"share": shares, "bond": bonds, "etf": etfs}
    return union_all(
        feed.withColumns(
            {"instrument_type": F.lit(instrument_type), "feed_rank": F.lit(rank)}
        )
        for rank, (instrument_type, feed) in enumerate(feeds.items())
    )


def validate_catalogue(
    catalogue: DataFrame, include_halted: bool = False
) -> rules.ValidationResult:
    """Split the normally trading rows, or all rows if ``include_halted`` is set, into accepted and rejected rows."""
    return rules.validate_rows(
        catalogue if include_halted else catalogue.where(_trades_normally()),
        _validation_rules(),
    )


def to_instruments(
    accepted: DataFrame,
    data_source_id: int,
    now: datetime,
    enable_tradable: bool = False,
) -> DataFrame:
    """Convert the latest catalogue row per figi to a new instrument row.

    Instruments are disabled by default; ``enable_tradable`` enables those tradable through the broker's API.
    """
    return last_per_key(accepted, ["figi"], _DELIVERY_ORDER).select(
        "figi",
        _with_default("ticker", "").alias("ticker"),
        single_line(_with_default("name", "")).alias("name"),
        "instrument_type",
        _with_default("currency", "").alias("currency"),
        _with_default("lot", 0).alias("lot_size"),
        cast_quotation(F.col("min_price_increment"), PRICE).alias(
            "min_price_increment"
        ),
        status_label(F.col("trading_status")).alias("trading_status"),
        F.when(F.col("isin") != "", F.col("isin")).alias("isin"),
        _with_default("short_enabled_flag", False).alias("short_enabled_flag"),
        F.col("ipo_date").cast(DATE).alias("ipo_date"),
        positive_or_null(F.col("issue_size")).alias("issue_size"),
        F.lit(None).cast(TEXT).alias("sector"),
        "real_exchange",
        F.lit(None).cast(TIMESTAMP).alias("first_1min_candle_date"),
        F.lit(None).cast(TIMESTAMP).alias("first_1day_candle_date"),
        F.lit(data_source_id).cast(LONG).alias("data_source_id"),
        at(now).alias("created_at"),
        at(now).alias("updated_at"),
        F.lit(None).cast(TIMESTAMP).alias("last_loaded_time"),
        (
            F.lit(enable_tradable) & _with_default("api_trade_available_flag", False)
        ).alias("enabled"),
    )


def summarise_downloads(catalogue: DataFrame) -> DataFrame:
    """Count the delivered, skipped (not trading), rejected and saved rows per instrument type and download."""
    outcome = (
        F.when(~_trades_normally(), "skipped")
        .when(rules.first_violation(_validation_rules()).isNotNull(), "rejected")
        .otherwise("saved")
    )
    deliveries = catalogue.select(
        "instrument_type", "received_at", "feed_id", outcome.alias("fate")
    ).distinct()
    return deliveries.groupBy("instrument_type", "received_at").agg(
        F.count("*").alias("delivered"),
        *[
            F.count_if(F.col("fate") == name).alias(name)
            for name in ("skipped", "rejected", "saved")
        ],
    )


def get_latest_details(catalogue: DataFrame) -> DataFrame:
    """Return the latest attributes that the instrument table does not store, per instrument type and figi."""
    is_share = F.col("instrument_type") == "share"
    is_bond = F.col("instrument_type") == "bond"
    details = catalogue.where(_has_figi()).select(
        "instrument_type",
        "figi",
        status_label(F.col("trading_status")).alias("status_label"),
        _with_default("for_qual_investor_flag", False).alias("for_qual_investor_flag"),
        F.when(is_share, share_type_label(F.col("share_type"))).alias("share_type"),
        F.when(is_share, _with_default("div_yield_flag", False)).alias(
            "div_yield_flag"
        ),
        positive_or_null(F.col("issue_size_plan")).alias("issue_size_plan"),
        F.col("state_reg_date").cast(DATE).alias("state_reg_date"),
        F.col("placement_date").cast(DATE).alias("placement_date"),
        F.when(is_bond, quotation_value(F.col("placement_price"))).alias(
            "placement_price"
        ),
        *_DELIVERY_ORDER,
    )
    return last_per_key(details, ["instrument_type", "figi"], _DELIVERY_ORDER).drop(
        *_DELIVERY_ORDER
    )


def build_version_history(catalogue: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each figi's ticker, lot and trading status across downloads.

    ``valid_to`` is the start of the next version, or null for the current one.
    """
    tracked_columns = ("ticker", "lot", "trading_status")
    df = catalogue.where(_has_figi()).select("figi", *tracked_columns, *_DELIVERY_ORDER)
    snapshots = last_per_key(df, ["figi", "received_at"], _DELIVERY_ORDER)
    states = snapshots.select(
        "figi",
        F.col("received_at").alias("valid_from"),
        F.struct(*tracked_columns).alias("state"),
    )

    timeline = daily_timeline("valid_from")
    lagged = timeline.with_neighbours(
        states, lambda window: {"previous": F.lag("state").over(window)}, before=1
    )
    changes = checkpointed(
        lagged.where(~F.col("state").eqNullSafe(F.col("previous"))).drop("previous")
    )
    versions = timeline.with_neighbours(
        changes, lambda window: {"valid_to": F.lead("valid_from").over(window)}, after=1
    )
    numbered = timeline.with_running(versions, {"version_no": (F.sum, F.lit(1))})
    return numbered.select(
        "figi", F.col("version_no").cast(INT), "state.*", "valid_from", "valid_to"
    )


def detect_status_drift(instruments: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Return instruments stored as trading that are ``'halted'`` in the catalogue or missing from it (``'unlisted'``).

    The catalogue loader skips rows that are not trading, so it never corrects these.
    """
    statuses = catalogue.select(
        "figi", F.col("trading_status").alias("feed_status"), *_DELIVERY_ORDER
    )
    return (
        instruments.where(is_trading())
        .join(last_per_key(statuses, ["figi"], _DELIVERY_ORDER), "figi", "left")
        .where(~F.col("feed_status").eqNullSafe(NORMAL_TRADING_CODE))
        .select(
            "figi",
            "ticker",
            "enabled",
            F.when(F.col("received_at").isNull(), "unlisted")
            .otherwise("halted")
            .alias("drift"),
            "feed_status",
            F.col("received_at").alias("last_seen"),
        )
    )


def _validation_rules() -> list[rules.ValidationRule]:
    return [
        *rules.not_null_rules("figi"),
        rules.ValidationRule("figi", "empty", F.col("figi") == ""),
        *rules.catalogue_rules(),
    ]


def _trades_normally() -> Column:
    return F.col("trading_status").eqNullSafe(NORMAL_TRADING_CODE)


def _has_figi() -> Column:
    return F.col("figi") != ""


def _with_default(column: str, default: str | int | bool) -> Column:
    return F.coalesce(column, F.lit(default))
