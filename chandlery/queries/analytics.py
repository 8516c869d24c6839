"""Statistics and models over the stored history."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from chandlery.analytics import (
    anomalies,
    backtest,
    forecast,
    income,
    peers,
    prices,
    sketches,
    smoothing,
    tiers,
)
from chandlery.queries.common import IS_DAY, UNIQUE_DIVIDENDS, read, read_tables

_DAILY_CLOSES = f"(SELECT *, close_price::DOUBLE AS close FROM candles WHERE {IS_DAY} AND close_price > 0)"
_FIGI_WINDOW = "WINDOW w AS (PARTITION BY figi ORDER BY candle_time)"


def rolling_daily_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily returns, the 20-day moving average of the close and 20-day volatility."""
    return prices.compute_rolling_stats(read(spark, data_dir, "candles"))


ROLLING_DAILY_STATS_SQL = f"""
SELECT figi, candle_time, gross_return,
       CASE WHEN count(*) OVER recent = 20 THEN avg(close) OVER recent END AS mean_close_20,
       CASE WHEN count(gross_return) OVER recent = 20 THEN stddev_samp(ln(gross_return)) OVER recent
       END AS volatility_20
FROM (SELECT *, close / lag(close) OVER w AS gross_return FROM {_DAILY_CLOSES} {_FIGI_WINDOW})
WINDOW recent AS (PARTITION BY figi ORDER BY candle_time ROWS 19 PRECEDING)
"""


def smoothed_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 12- and 26-candle exponential moving averages over the full history of each series."""
    return smoothing.compute_emas(read(spark, data_dir, "candles"))


def monthly_sparklines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each instrument's twelve month-end prices for 2024."""
    return prices.sparklines(
        *read_tables(spark, data_dir, "candles", "instruments"), 2024
    )


MONTHLY_SPARKLINES_SQL = f"""
WITH months AS (
    SELECT figi, month(candle_time) AS month, close_price FROM candles
    WHERE year(candle_time) = 2024 AND ({IS_DAY} OR interval_type = 'CANDLE_INTERVAL_MONTH')
    QUALIFY row_number() OVER (PARTITION BY figi, month ORDER BY {IS_DAY}, candle_time DESC) = 1
)
SELECT figi, ticker, list(close_price ORDER BY month) AS closes, count(close_price)::INT AS points
FROM (SELECT figi, ticker, unnest(range(1, 13)) AS month FROM instruments SEMI JOIN months USING (figi))
LEFT JOIN months USING (figi, month) GROUP BY ALL
"""


def sector_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute turnover by month, currency and sector, with each sector's share of the total."""
    return prices.compute_sector_turnover(
        *read_tables(spark, data_dir, "candles", "instruments")
    )


SECTOR_TURNOVER_SQL = f"""
SELECT *, turnover / sum(turnover) OVER (PARTITION BY month_start, currency) AS turnover_share
FROM (
    SELECT date_trunc('month', candle_time)::DATE AS month_start, currency, coalesce(sector, '') AS sector,
           count(DISTINCT figi) AS instruments, sum(close * volume * lot_size) AS turnover
    FROM {_DAILY_CLOSES} JOIN instruments USING (figi) WHERE volume > 0 AND lot_size > 0 GROUP BY ALL
)
"""


def dividend_yields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-payment and trailing-year dividend yields using the latest close as of each payment."""
    return income.compute_dividend_yields(
        *read_tables(spark, data_dir, "dividends", "candles")
    )


DIVIDEND_YIELDS_SQL = f"""
WITH payments AS (
    SELECT p.figi, p.payment_date, p.amount, sum(t.amount)::DECIMAL(30, 10) AS trailing_amount
    FROM {UNIQUE_DIVIDENDS} p JOIN {UNIQUE_DIVIDENDS} t
        ON t.figi = p.figi AND t.payment_date <= p.payment_date AND t.payment_date > p.payment_date - INTERVAL 365 DAYS
    GROUP BY ALL
)
SELECT p.*, c.candle_time AS close_time, c.close_price,
       100 * amount::DOUBLE / close AS payment_yield, 100 * trailing_amount::DOUBLE / close AS trailing_yield
FROM payments p ASOF LEFT JOIN {_DAILY_CLOSES} c ON c.figi = p.figi AND p.payment_date >= c.candle_time
"""


def total_return_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each share's total return index (dividends reinvested) and price index."""
    return income.compute_total_return_index(
        *read_tables(spark, data_dir, "candles", "dividends", "instruments")
    )


TOTAL_RETURN_INDEX_SQL = f"""
WITH days AS (
    SELECT figi, currency, candle_time, close, lag(close) OVER w AS last_close, lag(candle_time) OVER w AS last_time
    FROM {_DAILY_CLOSES} JOIN instruments USING (figi) WHERE instrument_type = 'share' {_FIGI_WINDOW}
), paid AS (
    SELECT c.figi, candle_time, close, last_close, coalesce(sum(amount), 0)::DECIMAL(30, 10) AS dividend
    FROM days c LEFT JOIN {UNIQUE_DIVIDENDS} d ON d.figi = c.figi AND d.currency = c.currency AND amount > 0
        AND payment_date > last_time AND payment_date <= candle_time
    GROUP BY ALL
)
SELECT figi, candle_time, dividend, close / first(close) OVER w AS price_index,
       product(coalesce((close + dividend::DOUBLE) / last_close, 1)) OVER w AS return_index
FROM paid {_FIGI_WINDOW}
"""


def correlated_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each share's top three peers by daily return correlation in Q4 2024."""
    candles, instruments = read_tables(spark, data_dir, "candles", "instruments")
    return peers.find_correlated_peers(
        candles, instruments, datetime(2024, 10, 1), datetime(2025, 1, 1)
    )


CORRELATED_PEERS_SQL = f"""
WITH returns AS (
    SELECT figi, currency, sector, candle_time, ln(close / lag(close) OVER w) AS r
    FROM {_DAILY_CLOSES} JOIN instruments USING (figi) WHERE instrument_type = 'share' AND sector <> '' {_FIGI_WINDOW}
    QUALIFY r IS NOT NULL AND year(candle_time) = 2024 AND quarter(candle_time) = 4
), pairs AS (
    SELECT a.figi, b.figi AS peer_figi, count(*) AS common_days, corr(a.r, b.r) AS correlation
    FROM returns a JOIN returns b USING (currency, sector, candle_time) WHERE a.figi <> b.figi
    GROUP BY a.figi, b.figi HAVING common_days >= 40 AND min(a.r) < max(a.r) AND min(b.r) < max(b.r)
)
SELECT figi, peer_figi,
       (row_number() OVER (PARTITION BY figi ORDER BY round(correlation, 12) DESC, peer_figi))::INT AS peer_rank,
       common_days, correlation
FROM pairs QUALIFY peer_rank <= 3
"""


def approx_volume_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate candle volume quantiles by instrument type, interval and year."""
    return sketches.volume_quantiles(
        *read_tables(spark, data_dir, "candles", "instruments")
    )


def approx_feed_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct candles and instruments in the feed, per month and overall."""
    return sketches.estimate_feed_cardinality(read(spark, data_dir, "candle_feed"))


def approx_feed_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate candle arrival latency per day and interval."""
    return sketches.feed_delay(read(spark, data_dir, "candle_feed"))


def cluster_instruments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster instruments into four tiers by liquidity and price movement."""
    return tiers.cluster_instruments(read(spark, data_dir, "candles"))


def forecast_daily_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict daily volumes from December 2024 onward using a model trained on earlier data."""
    return forecast.forecast_daily_volume(
        read(spark, data_dir, "candles"), datetime(2024, 12, 1)
    ).predictions


def score_candle_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each valid candle's anomaly score within its series and label the top outliers by anomaly type."""
    return anomalies.score_anomalies(
        *read_tables(spark, data_dir, "candles", "instruments")
    )


def backtest_crossover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest a long-only 20/50-candle moving average crossover strategy against buy-and-hold."""
    return backtest.crossover_backtest(read(spark, data_dir, "candles"))


BACKTEST_CROSSOVER_SQL = """
WITH signals AS (
    SELECT *, close_price::DOUBLE AS close,
           row_number() OVER w >= 50
           AND 5 * sum(close_price) OVER (w ROWS 19 PRECEDING) > 2 * sum(close_price) OVER (w ROWS 49 PRECEDING) AS up
    FROM candles WHERE close_price > 0 WINDOW w AS (PARTITION BY figi, interval_type ORDER BY candle_time)
), positions AS (
    SELECT *, lag(up, 1, false) OVER w AS holds, lag(up, 2, false) OVER w AS held, close / lag(close) OVER w AS step
    FROM signals WINDOW w AS (PARTITION BY figi, interval_type ORDER BY candle_time)
), equities AS (
    SELECT *, product(if(held, step, 1)) OVER (PARTITION BY figi, interval_type ORDER BY candle_time) AS equity
    FROM positions
)
SELECT figi, interval_type, count(*) AS candles, count(*) FILTER (holds AND NOT held) AS purchases,
       arg_max(equity, candle_time) AS final_equity,
       arg_max(close, candle_time) / arg_min(close, candle_time) AS hold_equity, min(equity / peak) AS worst_ratio
FROM (SELECT *, max(equity) OVER (PARTITION BY figi, interval_type ORDER BY candle_time) AS peak FROM equities)
GROUP BY figi, interval_type
"""


def split_adjusted_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily candles for all shares, with prices and volumes back-adjusted for stock splits."""
    return prices.split_adjusted(
        *read_tables(spark, data_dir, "candles", "instruments")
    )


SPLIT_ADJUSTED_CANDLES_SQL = f"""
WITH paired AS (
    SELECT *, (open_price * 1000000000)::HUGEINT AS opened, (lag(close_price) OVER w * 1000000000)::HUGEINT AS closed
    FROM {_DAILY_CLOSES} SEMI JOIN (FROM instruments WHERE instrument_type = 'share') USING (figi)
    WHERE open_price > 0 {_FIGI_WINDOW}
), ratios AS (
    SELECT *, greatest(opened, closed) AS hi, least(opened, closed) AS lo, (2 * hi + lo) // (2 * lo) AS n,
           if(n >= 2 AND 20 * abs(hi - n * lo) <= n * lo, if(opened < closed, n, 1 / n), 1)::DOUBLE AS split_ratio
    FROM paired
)
SELECT figi, candle_time, split_ratio,
       coalesce(product(split_ratio) OVER (w ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING), 1) AS factor,
       open_price / factor AS adjusted_open, high_price / factor AS adjusted_high, low_price / factor AS adjusted_low,
       close_price / factor AS adjusted_close, volume * factor AS adjusted_volume
FROM ratios {_FIGI_WINDOW}
"""
