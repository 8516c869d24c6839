"""Validation and transformation of the dividend feed, and deduplication of payments in older stores."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chandlery.functions.money import cast_quotation
from chandlery.functions.times import at
from chandlery.operators import rules
from chandlery.operators.candles import FEED_ORDER, feed_delivery
from chandlery.operators.keys import first_per_key, last_per_key, with_surrogate_ids
from chandlery.schemas import AMOUNT, DIVIDEND_KEY, PERCENT


def validate_dividends(
    feed: DataFrame, instruments: DataFrame | None = None
) -> rules.ValidationResult:
    """Split the feed into accepted and rejected rows. Figis are checked only if ``instruments`` is given."""
    validation_rules = [*rules.not_null_rules(*DIVIDEND_KEY), *rules.dividend_rules()]
    return rules.validate_rows(feed, validation_rules, instruments)


def to_dividends(accepted: DataFrame, now: datetime, id_offset: int) -> DataFrame:
    """Convert the latest feed row per payment to a dividend row. A null amount becomes 0; a null yield stays null."""
    yield_value = F.col("yield_value")
    payments = last_per_key(accepted, DIVIDEND_KEY, FEED_ORDER).select(
        *DIVIDEND_KEY,
        "declared_date",
        cast_quotation(F.col("dividend_net"), AMOUNT).alias("amount"),
        F.col("dividend_net.currency").alias("currency"),
        F.when(yield_value.isNotNull(), cast_quotation(yield_value, PERCENT)).alias(
            "yield_percent"
        ),
        at(now).alias("created_at"),
        feed_delivery(),
    )
    return with_surrogate_ids(payments, DIVIDEND_KEY, id_offset)


def drop_duplicate_payments(dividends: DataFrame) -> DataFrame:
    """Deduplicate by figi and payment date, keeping the row with the smallest id."""
    return first_per_key(dividends, DIVIDEND_KEY, ["id"])


def find_duplicate_payments(dividends: DataFrame) -> DataFrame:
    """Return each duplicated payment with its row count, the id that would be kept and its distinct amount count."""
    return (
        dividends.groupBy(*DIVIDEND_KEY)
        .agg(
            F.count("*").alias("copies"),
            F.min("id").alias("kept_id"),
            F.count_distinct("amount").alias("distinct_amounts"),
        )
        .where(F.col("copies") > 1)
    )
