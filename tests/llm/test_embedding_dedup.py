import math

import numpy as np

from chandlery.llm import queries
from chandlery.llm.embedding_dedup import find_embedding_duplicates, find_similar_pairs
from tests.compare import assert_rows_equal
from tests.llm.corpus import read_sample_rows, find_connected_components


def embeddings(spark, rows):
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    return df.selectExpr("*", "1 AS vector", "2 AS size", "3 AS node", "4 AS kept")


def build_adjacency_matrix(vectors, threshold):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return (unit_vectors @ unit_vectors.T >= threshold) & ~np.eye(
        len(unit_vectors), dtype=bool
    )


def brute_force(ids, vectors):
    adjacency = build_adjacency_matrix(np.array(vectors), 0.9)
    groups = find_connected_components(
        ids, [(ids[i], ids[j]) for i, j in np.argwhere(np.triu(adjacency))]
    )
    return [
        (vec_id, degree, groups[vec_id], groups[vec_id] == vec_id)
        for vec_id, degree in zip(ids, adjacency.sum(axis=1))
    ]


def test_sample_embedding_groups_match_brute_force(spark, data_dir):
    rows = read_sample_rows(data_dir, "embeddings")
    expected = brute_force(
        [row["vec_id"] for row in rows], [row["embedding"] for row in rows]
    )
    assert_rows_equal(queries.embedding_groups(spark, data_dir), expected)


def test_counts_each_edge_once_when_large_groups_span_tiles(spark):
    rng = np.random.default_rng(0)
    base = rng.normal(size=(500, 10)) * [3, 2, 1, 1, 1, 1, 1, 1, 1, 1]
    vectors = np.vstack(
        [base, base[0] + rng.normal(0, 0.3, (200, 10)), [base[1]] * 300]
    ).tolist()
    ids = rng.permutation(len(vectors)).tolist()
    result_df = find_embedding_duplicates(
        embeddings(spark, list(zip(ids, vectors))), tile_values=400
    )
    assert_rows_equal(result_df, brute_force(ids, vectors))


def test_handles_edge_cases(spark):
    def make_unit_vector(cosine):
        return [0.0, 0.0, cosine, math.copysign(math.sqrt(1 - cosine**2), cosine - 0.9)]

    singletons = [
        None,
        [],
        [0.0, 0.0],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.nan],
        [math.inf, 1.0],
        [1.0],
    ]
    cases = [
        *[(n, vector, 0, n) for n, vector in enumerate(singletons)],
        *[
            (10, [1e300, 1e300], 2, 10),
            (11, [1e-320, 1e-320], 2, 10),
            (12, [1.0, 1.0], 2, 10),
        ],
        *[(13, [-1.0, -1.0], 1, 13)] * 2,
        (None, [1.0, 1.0], 0, None),
        *[
            (20, make_unit_vector(1.0), 1, 20),
            (21, make_unit_vector(0.9 + 1e-12), 1, 20),
            (22, make_unit_vector(0.9 - 1e-12), 0, 22),
        ],
    ]
    result_df = find_embedding_duplicates(
        embeddings(spark, [case[:2] for case in cases])
    )
    assert_rows_equal(
        result_df,
        [
            (vec_id, degree, group, vec_id == group)
            for vec_id, _, degree, group in cases
        ],
    )


def test_empty_input_returns_no_rows(spark):
    assert find_embedding_duplicates(embeddings(spark, [])).collect() == []


def test_early_termination_finds_all_pairs_near_threshold():
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(600, 64))
    vectors = np.vstack([centres, centres + rng.normal(0, 0.48, centres.shape)])
    expected = np.argwhere(np.triu(build_adjacency_matrix(vectors, 0.9))).tolist()
    axes = np.linalg.qr(rng.normal(size=(64, 64))).Q
    assert 100 < len(expected) < 500
    assert (
        sorted(np.hstack(list(find_similar_pairs(vectors, axes, 0.9))).T.tolist())
        == expected
    )
