"""Deduplication by key and surrogate id generation. Partial aggregation combines duplicates before the shuffle."""

from collections.abc import Iterable, Sequence
from functools import reduce
from itertools import pairwise

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chandlery.schemas import TIMESTAMP

_ID_BUCKETS = 4096


def last_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row per key by the ``order_by`` columns. The whole row is kept, including its nulls."""
    return _select_row_per_key(df, key, order_by, "max_by")


def first_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row per key by the ``order_by`` columns. The whole row is kept, including its nulls."""
    return _select_row_per_key(df, key, order_by, "min_by")


def find_duplicate_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the keys that occur more than once, with their row count as ``copies``."""
    return df.groupBy(*key).agg(F.count("*").alias("copies")).where(F.col("copies") > 1)


def find_id_offset(df: DataFrame) -> int:
    """Return the ``id`` just before the largest range of unused positive ids: normally the maximum id, or 0."""
    # There are at most 32,768 id ranges to collect, and all ids usually fall in the first.
    id_ranges = (
        df.where("id > 0").groupBy(F.shiftright("id", 48)).agg(F.min("id"), F.max("id"))
    )
    used_ranges = [
        (0, 0),
        *sorted(row[1:] for row in id_ranges.collect()),
        (2**63, 2**63),
    ]
    return max(
        (next_min - prev_max, prev_max)
        for (_, prev_max), (next_min, _) in pairwise(used_ranges)
    )[1]


def with_surrogate_ids(df: DataFrame, key: Sequence[str], above: int) -> DataFrame:
    """Add a unique ``id`` greater than ``above`` to each row. Rows must be unique by ``key``.

    Rows are hashed into buckets that are numbered in parallel with interleaved ids. The ids have gaps,
    but they depend only on the keys, so a retried task assigns the same ones.
    """
    row_index = (
        F.row_number().over(Window.partitionBy("_lane").orderBy(*key)).cast("long") - 1
    )
    bucketed = df.withColumn("_lane", F.pmod(F.xxhash64(*key), F.lit(_ID_BUCKETS)))
    return bucketed.withColumn(
        "id", F.lit(above + 1) + row_index * _ID_BUCKETS + F.col("_lane")
    ).drop("_lane")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union all ``dfs`` by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def reorder_sort_keys(key: Sequence[str], schema: StructType) -> list[str]:
    """Return the key columns with timestamps first.

    Spark sorts by an eight-byte prefix of the first column and compares whole rows only on a tie.
    Timestamps tie far less often than figis, so this order makes sort-based joins and aggregations cheaper.
    """
    return sorted(key, key=lambda name: schema[name].dataType != TIMESTAMP)


def _select_row_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str], agg_func: str
) -> DataFrame:
    value_columns = [name for name in df.columns if name not in key]
    agg_expr = F.expr(
        f"{agg_func}(struct({', '.join(value_columns)}), struct({', '.join(order_by)}))"
    ).alias("_chosen")
    deduped = df.groupBy(*reorder_sort_keys(key, df.schema)).agg(agg_expr)
    return deduped.selectExpr(
        *[name if name in key else f"_chosen.{name}" for name in df.columns]
    )
