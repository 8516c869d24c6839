"""Top peers of each share by daily return correlation, within the same sector and currency.

All pairs are compared without materialising them as rows. Each peer group is hash-partitioned into panels of
a few hundred shares. A task correlates one pair of panels (a tile) with a few matrix products and emits only
each share's top peers. A group of any size can therefore be spread over as many tasks as it has tiles.
"""

from datetime import datetime

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chandlery.analytics.prices import (
    close,
    filter_priced_daily_candles,
    with_log_return,
)
from chandlery.functions.times import at
from chandlery.operators.joins import skew_safe_join
from chandlery.operators.universe import is_share
from chandlery.runtime import checkpointed

_PEER_GROUP_COLUMNS = ("currency", "sector")

# Correlations equal to this many decimals are tied; smaller differences come from summation order.
_TIE_DECIMALS = 12
# Treat returns as constant when their variance is within floating-point error, relative or absolute per day.
_RELATIVE_TOLERANCE = 1e-12
_TOLERANCE_PER_DAY = 1e-30


def find_correlated_peers(
    candles: DataFrame,
    instruments: DataFrame,
    start: datetime,
    end: datetime,
    num_peers: int = 3,
    min_common_days: int = 40,
    panel_size: int = 512,
) -> DataFrame:
    """Return each share's top ``num_peers`` peers by Pearson correlation of log returns over ``[start, end)``.

    Each pair is compared at the timestamps where both shares have a return. At least ``min_common_days`` are
    required, and neither share's returns may be constant over them. Ties are broken by ascending figi.
    """
    shares = instruments.where(is_share() & (F.col("sector") != "")).select(
        "figi", *_PEER_GROUP_COLUMNS
    )
    returns = skew_safe_join(
        _compute_log_returns(candles, start, end), shares, ["figi"]
    )
    # A share is replicated to each of its tiles as a single row, holding at most one return per day of the period.
    history = F.collect_list(F.struct("candle_time", "log_return")).alias("history")
    histories = checkpointed(returns.groupBy("figi", *_PEER_GROUP_COLUMNS).agg(history))

    panel_counts = histories.groupBy(*_PEER_GROUP_COLUMNS).agg(
        F.ceil(F.count("*") / panel_size).alias("panels")
    )
    tiled = (
        skew_safe_join(histories, checkpointed(panel_counts), _PEER_GROUP_COLUMNS)
        .withColumn("panel", F.pmod(F.xxhash64("figi"), "panels"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("panels") - 1)))
        .withColumns(
            {"low": F.least("panel", "other"), "high": F.greatest("panel", "other")}
        )
        .select(*_PEER_GROUP_COLUMNS, "low", "high", "panel", "figi", "history")
    )
    candidates = _find_top_peers_per_tile(tiled, num_peers, min_common_days)

    rank_window = Window.partitionBy("figi").orderBy(
        F.round("correlation", _TIE_DECIMALS).desc(), "peer_figi"
    )
    ranked = candidates.withColumn("peer_rank", F.row_number().over(rank_window)).where(
        F.col("peer_rank") <= num_peers
    )
    return ranked.select("figi", "peer_figi", "peer_rank", "common_days", "correlation")


def _compute_log_returns(
    candles: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Compute log returns over ``[start, end)``. Of the earlier history, only each figi's last close is shuffled."""
    time = F.col("candle_time")
    closes = (
        filter_priced_daily_candles(candles)
        .where(time < at(end))
        .select("figi", "candle_time", close())
    )
    prior_closes = (
        closes.where(time < at(start))
        .groupBy("figi")
        .agg(F.max(time), F.max_by("close", time))
    )
    returns = with_log_return(closes.where(time >= at(start)).union(prior_closes))
    return returns.where(F.col("log_return").isNotNull()).drop("close")


def _find_top_peers_per_tile(
    tiled: DataFrame, num_peers: int, min_common_days: int
) -> DataFrame:
    # These functions are nested so they are serialised with the task and executors don't need the package installed.
    def get_timestamps(panel):
        return pc.struct_field(
            pc.list_flatten(panel["history"]), "candle_time"
        ).to_numpy()

    def to_matrix(panel, times):
        """Return a panel's figis, a presence mask over ``times``, and mean-centred returns (0 where missing)."""
        returns = pc.struct_field(
            pc.list_flatten(panel["history"]), "log_return"
        ).to_numpy()
        row_indices = np.repeat(
            np.arange(len(panel)), pc.list_value_length(panel["history"]).to_numpy()
        )
        panel_times = get_timestamps(panel)
        is_common = np.isin(panel_times, times)
        indices = row_indices[is_common], np.searchsorted(times, panel_times[is_common])
        mask, values = np.zeros((2, len(panel), len(times)))
        mask[indices], values[indices] = 1, returns[is_common]
        means = values.sum(axis=1, keepdims=True) / np.maximum(
            mask.sum(axis=1, keepdims=True), 1
        )
        return panel["figi"], mask, (values - means) * mask

    def correlate(mask_x, x, mask_y, y):
        """Return each pair's common day count and correlation, which is -inf if the pair cannot be compared."""
        days = mask_x @ mask_y.T
        sum_x = x @ mask_y.T
        sum_y = mask_x @ y.T
        sum_sq_x = x**2 @ mask_y.T
        sum_sq_y = mask_x @ y.T**2
        with np.errstate(divide="ignore", invalid="ignore"):
            sum_sq_dev_x = sum_sq_x - sum_x**2 / days
            sum_sq_dev_y = sum_sq_y - sum_y**2 / days
            correlation = (x @ y.T - sum_x * sum_y / days) / np.sqrt(
                sum_sq_dev_x * sum_sq_dev_y
            )
        is_comparable = (
            (days >= min_common_days)
            & (
                sum_sq_dev_x
                > _RELATIVE_TOLERANCE * sum_sq_x + _TOLERANCE_PER_DAY * days
            )
            & (
                sum_sq_dev_y
                > _RELATIVE_TOLERANCE * sum_sq_y + _TOLERANCE_PER_DAY * days
            )
        )
        return days.astype("int64"), np.where(
            is_comparable, np.clip(correlation, -1.0, 1.0), -np.inf
        )

    def select_top_peers(figis, peer_figis, days, correlation):
        columns = np.argsort(-correlation.round(_TIE_DECIMALS), axis=1, kind="stable")[
            :, :num_peers
        ]
        rows = np.repeat(np.arange(len(figis)), columns.shape[1])
        columns = columns.ravel()
        figi = figis.take(rows)
        peer = peer_figis.take(columns)
        scores = correlation[rows, columns]
        pairs = pa.table(
            {
                "figi": figi,
                "peer_figi": peer,
                "common_days": days[rows, columns],
                "correlation": scores,
            }
        )
        return pairs.filter(np.isfinite(scores))

    def compare_panels(tile):
        panels = [
            tile.filter(pc.field("panel") == pc.field(side)).sort_by("figi")
            for side in ("low", "high")
        ]
        times = np.intersect1d(*map(get_timestamps, panels))
        (left, mask_x, x), (right, mask_y, y) = (
            to_matrix(panel, times) for panel in panels
        )
        days, correlation = correlate(mask_x, x, mask_y, y)
        if tile["low"][0] == tile["high"][0]:
            np.fill_diagonal(correlation, -np.inf)
            return select_top_peers(left, right, days, correlation)
        return pa.concat_tables(
            [
                select_top_peers(left, right, days, correlation),
                select_top_peers(right, left, days.T, correlation.T),
            ]
        )

    schema = "figi string, peer_figi string, common_days bigint, correlation double"
    return tiled.groupBy(*_PEER_GROUP_COLUMNS, "low", "high").applyInArrow(
        compare_panels, schema
    )
