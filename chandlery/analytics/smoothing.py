"""Exponential moving averages (EMAs) over full series, computed in parallel.

Each series is split into runs of consecutive candles. The EMA is a linear recurrence: after k candles it equals
the run's initial EMA times decay^k, plus a weighted sum of those k closes. Runs are therefore aggregated independently,
and one streaming pass over the run summaries gives each run's initial EMA. Only those summaries leave the JVM.
"""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chandlery.analytics.prices import close
from chandlery.operators.timeline import candle_timeline
from chandlery.schemas import CANDLE_KEY, SERIES_KEY

# Weights within a run grow to decay^-length. At this length they do not overflow a double for any span >= 2.
_RUN_LENGTH = 512


def compute_emas(candles: DataFrame, spans: Sequence[int] = (12, 26)) -> DataFrame:
    """Compute ``ema_N`` for each span N and candle with a positive close, seeded with the series' first close."""
    if min(spans) < 2:
        raise ValueError("a span must be at least 2")
    decays = {f"ema_{span}": (span - 1) / (span + 1) for span in spans}
    block_key = [*SERIES_KEY, "block"]

    row_index = (
        F.row_number().over(Window.partitionBy(*block_key).orderBy("candle_time")) - 1
    )
    # Filter nulls explicitly: Spark would infer the filters for only one join side and shuffle the candles twice.
    closes = (
        candles.where(F.col("close_price") > 0)
        .select(*CANDLE_KEY, close(), candle_timeline().block_number().alias("block"))
        .where(" AND ".join(f"{name} IS NOT NULL" for name in block_key))
        .withColumns(
            {
                "run": F.floor(row_index / _RUN_LENGTH).cast("int"),
                "step": row_index % _RUN_LENGTH + 1,
            }
        )
    )

    run_summaries = closes.groupBy(*block_key, "run").agg(
        F.max("step").alias("length"),
        F.min_by("close", "step").alias("first_close"),
        *[F.sum(_weighted_close(decay)).alias(name) for name, decay in decays.items()],
    )

    run_window = (
        Window.partitionBy(*block_key, "run")
        .orderBy("step")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    initial_emas = F.col("starts")[F.col("run")]
    emas = [
        (
            (initial_emas[name] + F.sum(_weighted_close(decay)).over(run_window))
            * F.pow(decay, "step")
        ).alias(name)
        for name, decay in decays.items()
    ]
    with_initial_emas = closes.join(
        _compute_initial_emas(run_summaries, decays), block_key
    )
    return with_initial_emas.select("figi", "candle_time", "interval_type", *emas)


def _weighted_close(decay: float) -> Column:
    return F.col("close") * (1 - decay) / F.pow(decay, "step")


def _compute_initial_emas(
    run_summaries: DataFrame, decays: dict[str, float]
) -> DataFrame:
    """Compute ``starts`` for each block: a map from run number to the EMAs just before that run."""

    # This function is nested so it is serialised with the task and executors don't need the package installed.
    def propagate_emas(batches):
        current_key = emas = None
        for batch in batches:
            output_rows = []
            for run in batch.to_pylist():
                if current_key != (key := [run[name] for name in SERIES_KEY]):
                    current_key, emas = key, dict.fromkeys(decays, run["first_close"])
                output_rows.append(run | emas)
                emas = {
                    name: (emas[name] + run[name]) * decays[name] ** run["length"]
                    for name in decays
                }
            yield pa.RecordBatch.from_pylist(output_rows, batch.schema)

    sorted_runs = run_summaries.repartition(*SERIES_KEY).sortWithinPartitions(
        *SERIES_KEY, "block", "run"
    )
    initial_emas = F.map_from_entries(
        F.collect_list(F.struct("run", F.struct(*decays)))
    )
    return (
        sorted_runs.mapInArrow(propagate_emas, run_summaries.schema)
        .groupBy(*SERIES_KEY, "block")
        .agg(initial_emas.alias("starts"))
    )
