import hashlib

import pytest
from pyspark.sql import functions as F

from chandlery.llm import queries
from chandlery.llm.exact_dedup import find_exact_duplicates, remove_whitespace
from tests.compare import assert_matches_sql, assert_rows_equal
from tests.llm.corpus import documents, generate_text


def test_query_matches_reference_sql(spark, data_dir):
    reference_sql = f"WITH documents AS (FROM '{data_dir}/documents.parquet') {queries.EXACT_DUPLICATE_GROUPS_SQL}"
    assert_matches_sql(
        queries.exact_duplicate_groups(spark, data_dir), data_dir, reference_sql
    )


def test_handles_edge_cases_and_ties(spark):
    long_text = generate_text(1, 200_000)
    cases = [
        (1, "a b", 2, 3),
        (2, "a\t\x0bb", 2, 3),
        (3, "\rab\x0c", 2, 3),
        (4, "a b", 4, 1),
        (5, None, 7, 3),
        (6, "", 7, 3),
        (7, "\n", 7, 3),
        (8, f"{long_text}x", 8, 2),
        (9, f"{long_text}y", 9, 1),
        (10, f"{long_text}x", 8, 2),
        (11, "twice", 11, 2),
        (11, "twice", 11, 2),
        (None, "twice", None, 1),
        (None, "twice", None, 1),
    ]
    result_df = find_exact_duplicates(
        documents(spark, cases), remove_whitespace(F.col("text")), F.length("text")
    )
    assert_rows_equal(
        result_df.drop("sha256"),
        [
            (doc_id, keep_id, size, doc_id == keep_id)
            for doc_id, _, keep_id, size in cases
        ],
    )


@pytest.mark.parametrize("hash_bytes", [1, 16])
def test_resolves_hash_collisions_in_large_groups(spark, hash_bytes):
    rows = [(n, f"text {n % 300}") for n in range(500)] + [
        (n, "text 7") for n in range(1000, 2000)
    ]
    ids = {
        text: [doc_id for doc_id, doc_text in rows if doc_text == text]
        for text in dict(rows).values()
    }
    expected = [
        (
            doc_id,
            ids[text][0],
            len(ids[text]),
            doc_id == ids[text][0],
            hashlib.sha256(text.encode()).digest(),
        )
        for doc_id, text in rows
    ]
    assert_rows_equal(
        find_exact_duplicates(documents(spark, rows), hash_bytes=hash_bytes), expected
    )


def test_empty_input_returns_no_rows(spark):
    assert find_exact_duplicates(documents(spark, [])).collect() == []
