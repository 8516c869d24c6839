"""Near-duplicate detection for embeddings, using an exact tiled comparison in principal-component order.

Identical vectors are deduplicated first. The rest are partitioned into tiles along the first principal component,
and only tiles close enough to contain a match are compared. Each task multiplies two tiles a few dimensions at a
time, leading dimensions first. The remainder of a dot product is bounded by the product of the residual norms, so
the task stops early once few pairs can reach the threshold and verifies those in double precision. Tasks emit
match counts and spanning edges rather than all matching pairs.

There are no false negatives. The trade-off is that without dominant directions every tile pair is compared, so
compute is quadratic in the number of distinct vectors, although memory per task stays constant.
"""

import math
from collections.abc import Iterator
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chandlery.llm.batches import column_to_numpy
from chandlery.llm.components import EDGE_SCHEMA, connected_components, union_sets
from chandlery.llm.skew import salted_join
from chandlery.runtime import checkpointed

_MATCH_SCHEMA = f"{EDGE_SCHEMA}, links long"
_BLOCK_ROWS = 512
_STAGES = 4
# Per-dimension tolerance for rounding error, since bounds are computed in single precision.
_ROUNDING_TOLERANCE = 5e-7
# Once at most this fraction of a block's pairs are still candidates, they are verified individually.
_SPARSE_PAIR_FRACTION = 1 / 256


def find_embedding_duplicates(
    embeddings: DataFrame, threshold: float = 0.9, tile_values: int = 1 << 20
) -> DataFrame:
    """Cluster (``vec_id``, ``embedding``) rows whose cosine similarity is at least ``threshold``.

    ``tile_values`` is the tile size, measured in vector elements.

    Returns one row per input row with ``vec_id``, ``n_links`` (the number of other rows matched directly),
    ``component_id`` (the minimum id in its connected component) and ``kept``. Null, empty and zero vectors, vectors
    with null or non-finite elements, and rows with a null id match nothing. Vectors of different lengths never
    match. Duplicate input rows match each other and get the same result. Empty input produces empty output.
    """
    if not 0 < threshold <= 1:
        raise ValueError(f"the threshold must lie in (0, 1], unlike {threshold}")
    vector = F.col("embedding").cast("array<double>")
    is_valid = F.forall(vector, lambda x: F.abs(x) < math.inf) & F.exists(
        vector, lambda x: x != 0
    )
    rows = embeddings.select(
        F.col("vec_id").cast("long"),
        F.when(is_valid & F.isnotnull("vec_id"), vector).alias("vector"),
    )
    distinct = rows.groupBy("vector").agg(
        F.min("vec_id").alias("node"), F.count("vector").alias("size")
    )
    distinct = checkpointed(distinct.where("size > 0"))

    counts_by_dim = (
        distinct.groupBy(F.size("vector")).count().where("count > 1").collect()
    )
    matches = [
        _compare_tiles(
            distinct.where(F.size("vector") == dim), dim, count, threshold, tile_values
        )
        for dim, count in counts_by_dim
    ]
    empty_matches = distinct.selectExpr(
        "node", "node AS parent", "size AS links"
    ).limit(0)
    matches = checkpointed(reduce(DataFrame.union, matches, empty_matches))

    degrees = matches.groupBy("node").agg(F.sum("links").alias("links"))
    results = distinct.join(
        degrees.join(connected_components(matches), "node", "left"), "node", "left"
    )
    component = F.coalesce("parent", "node", "vec_id")
    return salted_join(rows, results, "vector", "left", sizes=distinct).select(
        "vec_id",
        (F.coalesce("links", F.lit(0)) + F.coalesce("size", F.lit(1)) - 1).alias(
            "n_links"
        ),
        component.alias("component_id"),
        component.eqNullSafe(F.col("vec_id")).alias("kept"),
    )


def _compare_tiles(
    vectors: DataFrame, dim: int, n_vectors: int, threshold: float, tile_values: int
) -> DataFrame:
    """Compare nearby tiles and return, per tile pair, each matched node with its match count and local root."""
    axes = vectors.sparkSession.sparkContext.broadcast(
        _compute_principal_axes(vectors, dim)
    )

    @F.arrow_udf("double")
    def project(column: pa.Array) -> pa.Array:
        return pa.array(_l2_normalise(_to_scaled_matrix(column)) @ axes.value[:, 0])

    # Add jitter to break ties between equal projections, which could otherwise produce oversized tiles.
    projected = vectors.withColumn(
        "leading",
        project("vector") + F.xxhash64("node") / 2.0**64 * _ROUNDING_TOLERANCE,
    )
    n_tiles = math.ceil(n_vectors / max(tile_values // dim, 1))
    boundaries = np.array(
        projected.approxQuantile(
            "leading", [i / n_tiles for i in range(n_tiles)], 0.05 / n_tiles
        )[1:]
    )
    radius = math.sqrt(2 - 2 * threshold) + 2 * _ROUNDING_TOLERANCE

    @F.arrow_udf("array<int>")
    def find_nearby_tiles(column: pa.Array) -> pa.Array:
        tile_ids = np.searchsorted(
            boundaries, column.to_numpy()[:, None] + [-radius, 0, radius], side="right"
        )
        return pa.FixedSizeListArray.from_arrays(tile_ids.ravel(), 3).cast(
            pa.list_(pa.int32())
        )

    def compare_tile_pair(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("tile")
        split = (
            None
            if key[0] == key[1]
            else np.count_nonzero(column_to_numpy(rows, "tile") == key[0].as_py())
        )
        ids = column_to_numpy(rows, "node")
        sizes = column_to_numpy(rows, "size")
        roots = np.arange(len(rows))
        match_counts = np.zeros(len(rows), np.int64)
        for left, right in find_similar_pairs(
            _to_scaled_matrix(rows["vector"].combine_chunks()),
            axes.value,
            threshold,
            split,
        ):
            np.add.at(match_counts, left, sizes[right])
            np.add.at(match_counts, right, sizes[left])
            roots = union_sets(roots, left, right)
        return pa.table(
            {"node": ids, "parent": ids[roots], "links": match_counts}
        ).filter(match_counts > 0)

    tiled = projected.withColumn("near", find_nearby_tiles("leading"))
    exploded = tiled.selectExpr(
        "node",
        "size",
        "vector",
        "near[1] AS tile",
        "explode(sequence(near[0], near[2])) AS other",
    )
    exploded = exploded.withColumns(
        {"lower": F.least("tile", "other"), "upper": F.greatest("tile", "other")}
    )
    return exploded.groupBy("lower", "upper").applyInArrow(
        compare_tile_pair, _MATCH_SCHEMA
    )


def _compute_principal_axes(vectors: DataFrame, dim: int) -> np.ndarray:
    """Return a cosine-preserving rotation that orders dimensions by decreasing share of the unit vectors' energy."""

    def sum_second_moments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros((dim, dim))
        for batch in batches:
            unit_vectors = _l2_normalise(_to_scaled_matrix(batch["vector"]))
            total += unit_vectors.T @ unit_vectors
        flat_indices = np.flatnonzero(np.tril(total))
        yield pa.record_batch(
            [flat_indices, total.ravel()[flat_indices]], ["cell", "moment"]
        )

    partial_moments = vectors.select("vector").mapInArrow(
        sum_second_moments, "cell long, moment double"
    )
    moments = (
        partial_moments.groupBy("cell").agg(F.sum("moment").alias("moment")).toArrow()
    )
    lower_triangle = np.zeros((dim, dim))
    lower_triangle.put(
        column_to_numpy(moments, "cell"), column_to_numpy(moments, "moment")
    )
    return np.linalg.eigh(lower_triangle).eigenvectors[:, ::-1].copy()


def find_similar_pairs(
    vectors: np.ndarray, axes: np.ndarray, threshold: float, split: int | None = None
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield, one block at a time, the row indices i < j whose cosine similarity is at least ``threshold``.

    If ``split`` is given, only pairs with i < split <= j are considered.
    """
    rotated = (_l2_normalise(vectors) @ axes).astype(np.float32)
    n_vectors, dim = rotated.shape
    offsets = sorted({dim * stage // _STAGES for stage in range(_STAGES + 1)})
    stages = [
        (rotated[:, a:b].copy(), np.linalg.norm(rotated[:, b:], axis=1))
        for a, b in pairwise(offsets)
    ]
    norms = np.linalg.norm(vectors, axis=1)
    prune_threshold = np.float32(threshold - _ROUNDING_TOLERANCE * dim)

    def find_pairs_in_block(
        rows: slice, columns: slice
    ) -> tuple[np.ndarray, np.ndarray]:
        partial_products = np.zeros(
            (rows.stop - rows.start, columns.stop - columns.start), np.float32
        )
        for subvectors, residual_norms in stages:
            partial_products += subvectors[rows] @ subvectors[columns].T
            upper_bound = np.multiply.outer(
                residual_norms[rows], residual_norms[columns]
            )
            upper_bound += partial_products
            is_candidate = upper_bound >= prune_threshold
            if (
                np.count_nonzero(is_candidate)
                <= _SPARSE_PAIR_FRACTION * is_candidate.size
            ):
                i, j = np.divmod(np.flatnonzero(is_candidate), is_candidate.shape[1])
                products = np.einsum("ij,ij->i", vectors[rows][i], vectors[columns][j])
                break
        else:
            i, j = np.nonzero(is_candidate)
            products = (vectors[rows] @ vectors[columns].T)[i, j]
        i, j = i + rows.start, j + columns.start
        is_match = (i < j) & (products / (norms[i] * norms[j]) >= threshold)
        return i[is_match], j[is_match]

    for rows in _block_slices(0, n_vectors if split is None else split):
        for columns in _block_slices(rows.start if split is None else split, n_vectors):
            yield find_pairs_in_block(rows, columns)


def _block_slices(start: int, stop: int) -> list[slice]:
    return [
        slice(offset, min(offset + _BLOCK_ROWS, stop))
        for offset in range(start, stop, _BLOCK_ROWS)
    ]


def _to_scaled_matrix(vectors: pa.Array) -> np.ndarray:
    """Stack equal-length vectors as rows, scaling each by a power of two to avoid over- or underflow when squared."""
    matrix = vectors.flatten().to_numpy().reshape(len(vectors), -1)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _l2_normalise(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
