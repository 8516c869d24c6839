"""Moving-average crossover backtest over full series. Costs, dividends and splits are ignored.

Equity is tracked in log space, so each calendar block can be aggregated independently into its return, peak,
trough and maximum drawdown. One row per block is then enough to compute the maximum drawdown of the full series.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from chandlery.analytics.prices import close
from chandlery.intervals import MINUTE
from chandlery.operators.timeline import INTRADAY_BLOCK, candle_timeline
from chandlery.schemas import CANDLE_KEY, SERIES_KEY

# The slow average's lookback rows are replicated into each block, so blocks should be much larger than the lookback.
# Every interval therefore uses as many slots per block as the minute interval.
BLOCK_SLOTS = INTRADAY_BLOCK // MINUTE.length


def crossover_backtest(candles: DataFrame, fast: int = 20, slow: int = 50) -> DataFrame:
    """Backtest each series, staying long while the ``fast``-candle mean close exceeds the ``slow``-candle one.

    Orders fill one candle after their signal, and only positive closes are used. Equity starts at 1. Returns
    ``purchases``, ``final_equity``, ``hold_equity`` (the buy-and-hold benchmark) and ``worst_ratio`` (the minimum
    ratio of equity to its running peak).
    """
    if not 0 < fast < slow:
        raise ValueError("the fast average must be shorter than the slow one")

    def trade_columns(window: WindowSpec) -> dict[str, Column]:
        def cumulative_sum(lag: int) -> Column:
            return F.coalesce(
                F.sum("close_price").over(
                    window.rowsBetween(Window.unboundedPreceding, -lag)
                ),
                F.lit(0),
            )

        def has_long_signal(lag: int) -> Column:
            # Spark recomputes a sliding frame for every row. Subtracting cumulative decimal sums is just as exact.
            fast_sum, slow_sum = (
                cumulative_sum(lag) - cumulative_sum(lag + n) for n in (fast, slow)
            )
            return F.lag("close_price", lag + slow - 1).over(window).isNotNull() & (
                fast_sum * slow > slow_sum * fast
            )

        log_return = F.ln(close() / F.lag("close_price").over(window).cast("double"))
        return {
            "buys": has_long_signal(1) & ~has_long_signal(2),
            "gain": F.when(has_long_signal(2), log_return).otherwise(0.0),
        }

    timeline = candle_timeline(BLOCK_SLOTS)
    closes = candles.where(F.col("close_price") > 0).select(*CANDLE_KEY, "close_price")
    block_window = Window.partitionBy(*SERIES_KEY, "block").orderBy("candle_time")
    block_stats = (
        timeline.with_neighbours(
            closes, trade_columns, before=slow + 1, block_as="block"
        )
        .withColumn("level", F.sum("gain").over(block_window))
        .withColumn("fall", F.col("level") - F.max("level").over(block_window))
        .groupBy(*SERIES_KEY, "block")
        .agg(
            F.count("*").alias("candles"),
            F.count_if("buys").alias("purchases"),
            F.max_by("level", "candle_time").alias("gain"),
            F.max("level").alias("highest"),
            F.min("level").alias("lowest"),
            F.min("fall").alias("fall"),
            F.min_by("close_price", "candle_time").cast("double").alias("first_close"),
            F.max_by("close_price", "candle_time").cast("double").alias("last_close"),
        )
    )

    preceding = (
        Window.partitionBy(*SERIES_KEY)
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    start = F.col("start")
    return (
        block_stats.withColumn(
            "start", F.coalesce(F.sum("gain").over(preceding), F.lit(0.0))
        )
        .withColumn(
            "fall",
            F.least(
                "fall",
                start
                + F.col("lowest")
                - F.max(start + F.col("highest")).over(preceding),
            ),
        )
        .groupBy(*SERIES_KEY)
        .agg(
            F.sum("candles").alias("candles"),
            F.sum("purchases").alias("purchases"),
            F.exp(F.sum("gain")).alias("final_equity"),
            (F.max_by("last_close", "block") / F.min_by("first_close", "block")).alias(
                "hold_equity"
            ),
            F.exp(F.min("fall")).alias("worst_ratio"),
        )
    )
