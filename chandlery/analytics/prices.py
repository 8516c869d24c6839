"""Returns, rolling statistics and summaries of stored prices. Only ``split_adjusted`` accounts for splits."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from chandlery.functions.times import at
from chandlery.intervals import DAY, MONTH, has_interval
from chandlery.operators.joins import skew_safe_join
from chandlery.operators.timeline import daily_timeline
from chandlery.operators.universe import is_share
from chandlery.runtime import checkpointed
from chandlery.schemas import CANDLE_VALUES, DATE, PRICE_COLUMNS


def filter_priced_daily_candles(candles: DataFrame) -> DataFrame:
    """Keep daily candles with a positive close, which is required to compute returns."""
    return candles.where(has_interval(DAY) & (F.col("close_price") > 0))


def close() -> Column:
    """Return the close price cast to double and aliased as ``close``."""
    return F.col("close_price").cast("double").alias("close")


def log_volume() -> Column:
    """Return ln(1 + volume), treating negative volume as 0."""
    return F.log1p(F.greatest("volume", F.lit(0)))


def with_log_return(closes: DataFrame) -> DataFrame:
    """Add ``log_return`` relative to the figi's previous row. Requires figi, candle_time and ``close`` columns."""
    return daily_timeline().with_neighbours(
        closes,
        lambda window: {
            "log_return": F.ln(F.col("close") / F.lag("close").over(window))
        },
        before=1,
    )


def compute_rolling_stats(candles: DataFrame, days: int = 20) -> DataFrame:
    """Compute each daily candle's gross return, and the mean close and volatility over the last ``days`` candles.

    Volatility is the sample standard deviation of log returns, not annualised. Both rolling statistics are null
    until the window has ``days`` values.
    """

    def rolling_columns(window: WindowSpec) -> dict[str, Column]:
        rolling_window = window.rowsBetween(1 - days, 0)
        gross_return = F.col("close") / F.lag("close").over(window)
        has_closes, has_returns = (
            F.lag("close", lag).over(window).isNotNull() for lag in (days - 1, days)
        )
        return {
            "gross_return": gross_return,
            f"mean_close_{days}": F.when(
                has_closes, F.avg("close").over(rolling_window)
            ),
            f"volatility_{days}": F.when(
                has_returns, F.stddev_samp(F.ln(gross_return)).over(rolling_window)
            ),
        }

    closes = filter_priced_daily_candles(candles).select("figi", "candle_time", close())
    return (
        daily_timeline()
        .with_neighbours(closes, rolling_columns, before=days)
        .drop("close")
    )


def split_adjusted(candles: DataFrame, instruments: DataFrame) -> DataFrame:
    """Back-adjust the daily candles of shares so that charts and returns are continuous across splits.

    A split is inferred when the open is within 5% of an integer multiple or unit fraction of the previous close.
    ``split_ratio`` is new shares per old share, and a candle's ``factor`` is the product of all later ratios.
    """
    daily_candles = (
        filter_priced_daily_candles(candles)
        .where(F.col("open_price") > 0)
        .select("figi", "candle_time", *CANDLE_VALUES)
    )
    share_candles = skew_safe_join(
        daily_candles, instruments.where(is_share()).select("figi"), ["figi"], "semi"
    )
    timeline = daily_timeline()
    with_prev_close = timeline.with_neighbours(
        share_candles,
        lambda window: {"before": F.lag("close_price").over(window)},
        before=1,
    )

    # Round the higher price to the nearest multiple of the lower one, doubled to avoid division and stay exact.
    higher = F.greatest("open_price", "before")
    lower = F.least("open_price", "before")
    twice_nearest = (2 * higher + lower) - (2 * higher + lower) % (2 * lower)
    is_split = (twice_nearest >= 4 * lower) & (
        20 * F.abs(2 * higher - twice_nearest) <= twice_nearest
    )
    multiple = (twice_nearest / (2 * lower)).cast("double")
    ratio = F.when(
        is_split,
        F.when(F.col("open_price") < F.col("before"), multiple).otherwise(1 / multiple),
    )

    with_ratios = checkpointed(
        with_prev_close.withColumn("split_ratio", ratio.otherwise(1.0))
    )
    with_factors = timeline.with_running(
        with_ratios, {"factor": (F.product, F.col("split_ratio"))}, backwards=True
    )
    factor = F.col("factor") / F.col("split_ratio")
    return with_factors.select(
        "figi",
        "candle_time",
        "split_ratio",
        factor.alias("factor"),
        *[
            (F.col(name) / factor).alias(f"adjusted_{name.removesuffix('_price')}")
            for name in PRICE_COLUMNS
        ],
        (F.col("volume") * factor).alias("adjusted_volume"),
    )


def sparklines(candles: DataFrame, instruments: DataFrame, year: int) -> DataFrame:
    """Return twelve month-end ``closes`` per instrument: the monthly close, else the last daily close, else null."""
    time = F.col("candle_time")
    in_year = (time >= at(datetime(year, 1, 1))) & (time < at(datetime(year + 1, 1, 1)))
    last_closes = [
        F.max_by("close_price", F.when(has_interval(interval), time))
        for interval in (MONTH, DAY)
    ]
    monthly_closes = (
        candles.where(has_interval(MONTH, DAY) & in_year)
        .groupBy("figi", F.month(time).alias("month"))
        .agg(F.coalesce(*last_closes).alias("close"))
    )
    closes = F.array(
        *[
            F.max(F.when(F.col("month") == month, F.col("close")))
            for month in range(1, 13)
        ]
    )
    closes_by_figi = monthly_closes.groupBy("figi").agg(
        closes.alias("closes"), F.count("*").cast("int").alias("points")
    )
    return closes_by_figi.join(instruments, "figi").select(
        "figi", "ticker", "closes", "points"
    )


def compute_sector_turnover(candles: DataFrame, instruments: DataFrame) -> DataFrame:
    """Compute turnover per month, currency and sector, with each sector's share. Currencies are not converted."""
    monthly = (
        filter_priced_daily_candles(candles)
        .where(F.col("volume") > 0)
        .groupBy(
            "figi",
            F.trunc(F.col("candle_time").cast(DATE), "month").alias("month_start"),
        )
        .agg(F.sum(close() * F.col("volume")).alias("per_piece"))
    )
    market_turnover = F.sum("turnover").over(
        Window.partitionBy("month_start", "currency")
    )
    return (
        monthly.join(instruments.where(F.col("lot_size") > 0), "figi")
        .groupBy(
            "month_start", "currency", F.coalesce("sector", F.lit("")).alias("sector")
        )
        .agg(
            F.count("*").alias("instruments"),
            F.sum(F.col("per_piece") * F.col("lot_size")).alias("turnover"),
        )
        .withColumn("turnover_share", F.col("turnover") / market_turnover)
    )
