"""Incremental load planning for dividends."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chandlery.functions.times import at
from chandlery.operators.joins import skew_safe_join
from chandlery.operators.universe import is_active, is_share
from chandlery.plans.window import LoadWindow


def load_plan(
    instruments: DataFrame, dividends: DataFrame, window: LoadWindow
) -> DataFrame:
    """Return the request range for each enabled, trading share, from the day after its last stored payment to now.

    The ``action`` is ``'skip'`` if that range is empty, for example when a future payment is already stored.
    """
    last_payments = dividends.groupBy("figi").agg(
        F.max("payment_date").alias("last_payment_date")
    )
    shares = instruments.where(is_active() & is_share()).select("figi")
    return (
        shares.join(last_payments, "figi", "left")
        .withColumn(
            "range_from",
            F.coalesce(
                F.col("last_payment_date") + timedelta(days=1), at(window.start)
            ),
        )
        .withColumn("range_to", at(window.now))
        .withColumn(
            "action",
            F.when(F.col("range_from") > F.col("range_to"), "skip").otherwise("load"),
        )
    )


def filter_requested_dividends(feed: DataFrame, plan: DataFrame) -> DataFrame:
    """Filter ``feed`` to the ranges in ``plan``. Rows with a null payment date are kept so they can be reported."""
    ranges = plan.where(F.col("action") == "load").select(
        "figi", "range_from", "range_to"
    )
    payment_date = F.col("payment_date")
    in_range = payment_date.isNull() | payment_date.between(
        F.col("range_from"), F.col("range_to")
    )
    return skew_safe_join(feed, ranges, ["figi"]).where(in_range).select(*feed.columns)
