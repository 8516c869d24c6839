"""Dividend yields and total return indexes based on daily closes.

Payments are matched to closes with an as-of join, implemented as a union followed by a forward or backward fill.
This avoids a range join between payments and candles.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chandlery.analytics.prices import close, filter_priced_daily_candles
from chandlery.operators.dividends import drop_duplicate_payments
from chandlery.operators.joins import skew_safe_join
from chandlery.operators.keys import union_all
from chandlery.operators.timeline import daily_timeline
from chandlery.operators.universe import is_share
from chandlery.runtime import checkpointed
from chandlery.schemas import DIVIDEND_KEY, TOTAL_AMOUNT


def compute_dividend_yields(
    dividends: DataFrame, candles: DataFrame, trailing: timedelta = timedelta(days=365)
) -> DataFrame:
    """Compute each payment's own yield and ``trailing`` yield, as percentages of the last close at or before it."""
    payments = drop_duplicate_payments(dividends.select("id", *DIVIDEND_KEY, "amount"))
    closes = skew_safe_join(
        filter_priced_daily_candles(candles),
        dividends.select("figi").distinct(),
        ["figi"],
        "semi",
    )
    paid_at = F.col("payment_date")
    amount = F.col("amount")
    quote = F.struct(F.col("candle_time").alias("close_time"), "close_price")
    # Add each payment to the trailing sum on its payment date and subtract it exactly one period later.
    payment_event = F.struct(
        paid_at.alias("time"), amount.alias("change"), F.lit(True).alias("is_payment")
    )
    expiry_event = F.struct(
        (paid_at + trailing).alias("time"),
        (-amount).alias("change"),
        F.lit(False).alias("is_payment"),
    )
    events = union_all(
        [
            payments.select("figi", F.inline(F.array(payment_event, expiry_event))),
            closes.select(
                "figi", F.col("candle_time").alias("time"), quote.alias("quote")
            ),
        ]
    )
    running_aggs = {
        "trailing_amount": (F.sum, F.col("change")),
        "last_quote": (F.max, F.col("quote")),
    }
    priced_payments = (
        daily_timeline("time")
        .with_running(events, running_aggs)
        .where("is_payment")
        .select(
            "figi",
            F.col("time").alias("payment_date"),
            F.col("change").alias("amount"),
            F.col("trailing_amount").cast(TOTAL_AMOUNT),
            "last_quote.*",
        )
    )
    return priced_payments.withColumns(
        {
            "payment_yield": 100 * amount.cast("double") / close(),
            "trailing_yield": 100 * F.col("trailing_amount").cast("double") / close(),
        }
    )


def compute_total_return_index(
    candles: DataFrame, dividends: DataFrame, instruments: DataFrame
) -> DataFrame:
    """Compute ``price_index`` and ``return_index`` (dividends reinvested) for each share and daily candle.

    A positive payment in the share's own currency is reinvested at the first close at or after it. Both
    indexes are 1 at the share's first close, so payments up to then are ignored.
    """
    shares = instruments.where(is_share()).select("figi", "currency")
    closes = skew_safe_join(
        filter_priced_daily_candles(candles).select("figi", "candle_time", close()),
        shares,
        ["figi"],
        "semi",
    )
    deduplicated = drop_duplicate_payments(
        dividends.select("id", *DIVIDEND_KEY, "amount", "currency")
    )
    payments = skew_safe_join(
        deduplicated.where(F.col("amount") > 0), shares, ["figi", "currency"], "semi"
    )
    closes_with_dividends = closes.join(
        checkpointed(_sum_dividends_by_next_close(payments, closes)),
        ["figi", "candle_time"],
        "left",
    )

    # Reinvesting multiplies the holding by 1 + dividend / close; compute the cumulative product as a sum of logs.
    dividend = F.coalesce("dividend", F.lit(0))
    log_growth = F.log1p(dividend.cast("double") / F.col("close"))
    running_aggs = {
        "grown": (F.sum, log_growth),
        "first": (F.min, F.struct("candle_time", "close", log_growth.alias("growth"))),
    }
    price_index = F.col("close") / F.col("first.close")
    is_first = F.col("candle_time") == F.col("first.candle_time")
    return (
        daily_timeline()
        .with_running(closes_with_dividends, running_aggs)
        .select(
            "figi",
            "candle_time",
            F.when(is_first, 0)
            .otherwise(dividend)
            .cast(TOTAL_AMOUNT)
            .alias("dividend"),
            price_index.alias("price_index"),
            (price_index * F.exp(F.col("grown") - F.col("first.growth"))).alias(
                "return_index"
            ),
        )
    )


def _sum_dividends_by_next_close(payments: DataFrame, closes: DataFrame) -> DataFrame:
    """Sum payments into ``dividend``, grouped by figi and the time of the first close at or after each payment."""
    events = union_all(
        [
            payments.select("figi", F.col("payment_date").alias("time"), "amount"),
            closes.select("figi", F.col("candle_time").alias("time")),
        ]
    )
    is_close = F.col("amount").isNull()
    return (
        daily_timeline("time")
        .with_running(
            events,
            {"candle_time": (F.min, F.when(is_close, F.col("time")))},
            backwards=True,
        )
        .where(~is_close)
        .groupBy("figi", "candle_time")
        .agg(F.sum("amount").alias("dividend"))
    )
