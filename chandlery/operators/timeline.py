"""Skew-safe window functions over time series of any length.

A window partitioned by series processes even the largest series in a single task. This module splits each
series into calendar blocks that are processed in parallel. The context a block needs from the rest of its
series (neighbouring rows or a running total) is computed from one summary row per block and unioned in
as extra rows. The results are identical to those of a single window over the series.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from chandlery.functions.times import period_number
from chandlery.intervals import MINUTE, Interval, interval_property
from chandlery.operators.keys import union_all
from chandlery.schemas import SERIES_KEY

INTRADAY_BLOCK = timedelta(days=4)
DAILY_BLOCK = timedelta(days=256)


@dataclass(frozen=True)
class Timeline:
    """Time series identified by ``keys``, ordered by ``time`` and partitioned into blocks of width ``block``."""

    keys: Sequence[str]
    time: str
    block: timedelta | Column

    def block_number(self) -> Column:
        """Return each row's block number, which increases with time."""
        return period_number(F.col(self.time), self.block)

    def with_neighbours(
        self,
        rows: DataFrame,
        build_columns: Callable[[WindowSpec], Mapping[str, Column]],
        before: int = 0,
        after: int = 0,
        block_as: str | None = None,
    ) -> DataFrame:
        """Add window columns that read at most ``before`` preceding and ``after`` following rows.

        ``build_columns`` receives the time-ordered window spec. Timestamps must be unique within a series.
        ``block_as`` keeps the block number under that name, so later operations by series and block avoid a shuffle.
        """
        blocked = rows.withColumn("_block", self.block_number())
        parts = [blocked.withColumn("_own", F.lit(True))]
        if before:
            parts.append(self._borrowed(blocked, before, from_earlier=True))
        if after:
            parts.append(self._borrowed(blocked, after, from_earlier=False))
        block_window = Window.partitionBy(*self.keys, "_block").orderBy(self.time)
        result = (
            union_all(parts)
            .withColumns(dict(build_columns(block_window)))
            .where("_own")
            .drop("_own")
        )
        return (
            result.withColumnRenamed("_block", block_as)
            if block_as
            else result.drop("_block")
        )

    def with_running(
        self,
        rows: DataFrame,
        aggregates: Mapping[str, tuple[Callable[[str], Column], Column]],
        backwards: bool = False,
    ) -> DataFrame:
        """Add cumulative aggregates over each series, up to and including each row's timestamp.

        ``aggregates`` maps each output column to a function that can merge its own partial results (``F.sum``,
        ``F.min``, ``F.max``) and its input expression. ``backwards`` accumulates from the end of the series.
        """
        order = F.desc if backwards else F.asc
        inputs = {name: value for name, (_, value) in aggregates.items()}
        agg_exprs = {name: agg_func(name) for name, (agg_func, _) in aggregates.items()}
        blocked = rows.withColumns(
            {**inputs, "_block": self.block_number(), "_own": F.lit(True)}
        )

        preceding = (
            Window.partitionBy(*self.keys)
            .orderBy(order("_block"))
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        prefix_aggregates = (
            blocked.groupBy(*self.keys, "_block")
            .agg(*[expr.alias(name) for name, expr in agg_exprs.items()])
            .withColumns(
                {name: expr.over(preceding) for name, expr in agg_exprs.items()}
            )
        )

        running_window = Window.partitionBy(*self.keys, "_block").orderBy(
            F.asc_nulls_first("_own"), order(self.time)
        )
        return (
            union_all([blocked, prefix_aggregates])
            .withColumns(
                {name: expr.over(running_window) for name, expr in agg_exprs.items()}
            )
            .where("_own")
            .drop("_block", "_own")
        )

    def _borrowed(
        self, blocked: DataFrame, count: int, from_earlier: bool
    ) -> DataFrame:
        """Return each block's overlap: copies of the ``count`` nearest rows before or after it, across any time gap."""
        nearest_first = F.desc if from_earlier else F.asc
        value_columns = [
            name
            for name in blocked.columns
            if name not in (*self.keys, self.time, "_block")
        ]
        block_window = Window.partitionBy(*self.keys, "_block").orderBy(
            nearest_first(self.time)
        )
        edges = (
            blocked.withColumn("_distance", F.row_number().over(block_window))
            .where(F.col("_distance") <= count)
            .groupBy(*self.keys, "_block")
            .agg(F.collect_list(F.struct(self.time, *value_columns)).alias("_edge"))
        )
        # Blocks are never empty, so the nearest `count` blocks always contain enough rows.
        neighbour_window = (
            Window.partitionBy(*self.keys)
            .orderBy(nearest_first("_block"))
            .rowsBetween(1, count)
        )
        candidates = F.sort_array(
            F.flatten(F.collect_list("_edge").over(neighbour_window)),
            asc=not from_earlier,
        )
        return edges.withColumn("_edge", F.slice(candidates, 1, count)).select(
            *self.keys, "_block", F.inline("_edge")
        )


def daily_timeline(time_column: str = "candle_time") -> Timeline:
    """Return a timeline keyed by figi, for series with at most about one row per day."""
    return Timeline(["figi"], time_column, DAILY_BLOCK)


def candle_timeline(block_size: int | None = None) -> Timeline:
    """Return a timeline keyed by figi and interval.

    Each block spans ``block_size`` candles, or at most a few thousand by default.
    """

    def get_block_width(interval: Interval) -> timedelta:
        if block_size:
            return block_size * interval.length
        return INTRADAY_BLOCK if interval.is_intraday else DAILY_BLOCK

    return Timeline(
        SERIES_KEY,
        "candle_time",
        interval_property(get_block_width, get_block_width(MINUTE)),
    )
