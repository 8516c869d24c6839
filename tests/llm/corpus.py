"""Synthetic text and small document DataFrames for tests."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

# Column names that the operators use internally.
COLLIDING_COLUMN_NAMES = "row label size key kept score words lines ids length offset count place weight _salt _word _bits".split()


def words(seed: int, count: int) -> list[str]:
    """Generate random words, with practically no overlap between different seeds."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=7)) for _ in range(count)
    ]


def generate_text(seed: int, count: int) -> str:
    return " ".join(words(seed, count))


def documents(
    spark: SparkSession, rows: list[tuple], **extra_columns: pa.Array
) -> DataFrame:
    """Build a multi-partition DataFrame of (doc_id, text) ``rows``, with ``extra_columns`` and all colliding columns."""
    data = {
        "doc_id": pa.array([row[0] for row in rows], pa.int64()),
        "text": pa.array([row[1] for row in rows], pa.string()),
        **extra_columns,
        **{
            name: pa.array(["mine"] * len(rows), pa.string())
            for name in COLLIDING_COLUMN_NAMES
        },
    }
    return spark.createDataFrame(pa.table(data)).repartition(3)


def read_sample_rows(data_dir: str, name: str = "documents") -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def read_sample_texts(data_dir: str) -> list[tuple]:
    return [(row["doc_id"], row["text"]) for row in read_sample_rows(data_dir)]


def find_connected_components(
    nodes: list[int], edges: list[tuple[int, int]]
) -> dict[int, int]:
    """Find connected components by running label propagation to convergence."""
    labels = {node: node for node in nodes}
    while any(labels[a] != labels[b] for a, b in edges):
        for a, b in edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def get_executed_plan(df: DataFrame) -> str:
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )
