"""Repartitioning that scales the number of partitions with the row count."""

import math

from pyspark.sql import DataFrame

ROWS_PER_TASK = 250_000


def repartition_by_row_count(
    rows: DataFrame, *key: str, growth: int = 1, count: int | None = None
) -> DataFrame:
    """Count ``rows`` and repartition them by ``key`` so that partition size stays stable as the data grows.

    Spark sizes partitions by compressed bytes, a poor estimate of memory use for an aggregation with about
    as many groups as rows. ``growth`` is the expected number of groups per input row.
    If ``rows`` is expensive to compute, pass its ``count`` or a slight overestimate.
    """
    num_partitions = math.ceil(
        (rows.count() if count is None else count) * growth / ROWS_PER_TASK
    )
    return rows.repartition(
        max(num_partitions, rows.sparkSession.sparkContext.defaultParallelism), *key
    )
