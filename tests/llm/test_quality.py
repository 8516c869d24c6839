import zlib
from collections import Counter

import numpy as np
import pytest

from chandlery.llm import queries
from chandlery.llm.quality import fit_quality_model
from tests.llm.corpus import (
    documents,
    get_executed_plan,
    generate_text,
    read_sample_rows,
    read_sample_texts,
)

LABELS_SCHEMA = "doc_id long, label int"
# Synthetic examples of prose and spam.
GOOD, BAD = (
    "The committee met on Tuesday and agreed on the budget. ",
    "BUY$$$ NOW!!! ###CHEAP### >>>click<<< ",
)


def test_held_out_scores_are_accurate_and_calibrated(spark, data_dir):
    ground_truth = {
        row["doc_id"]: row["quality"] for row in read_sample_rows(data_dir, "labels")
    }
    result_df = queries.quality_scores(spark, data_dir)
    rows = result_df.collect()
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows
    )
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )

    held_out = [
        (row.score, row.predicted, ground_truth[row.doc_id])
        for row in rows
        if row.held_out and row.doc_id in ground_truth
    ]
    scores, predicted, labels = np.array(held_out).T
    assert (predicted == labels).mean() > 0.95
    assert ((scores - labels) ** 2).mean() < labels.var() / 3
    assert "Exchange" not in get_executed_plan(result_df)


def test_text_repeating_one_common_word_scores_low(spark, data_dir):
    labels_df = queries.read(spark, data_dir, "labels").selectExpr(
        "doc_id", "quality AS label"
    )
    model = fit_quality_model(queries.read(spark, data_dir, "documents"), labels_df)
    top_words = Counter(
        word for _, text in read_sample_texts(data_dir) for word in text.split()
    ).most_common(20)
    repetitive_df = documents(
        spark, [(n, f"{word} " * 500) for n, (word, _) in enumerate(top_words)]
    )
    assert (
        max(score for (score,) in repetitive_df.select(model.score("text")).collect())
        < 0.3
    )


def test_handles_edge_cases_and_scores_full_text(spark):
    rows = [
        (n, (GOOD if n % 2 else BAD) * 3 + generate_text(n, 3)) for n in range(60)
    ] + [(60, None), (61, ""), (None, BAD)]
    labels = [(n, n % 2) for n in range(62)] + [
        (1, 1),
        (2, None),
        (3, 7),
        (None, 1),
        (99, 0),
    ]
    model = fit_quality_model(
        documents(spark, rows * 2), spark.createDataFrame(labels, LABELS_SCHEMA)
    )

    texts = [
        GOOD * 3,
        BAD * 3,
        None,
        "",
        GOOD * 100 + BAD * 20_000,
        BAD * 100 + GOOD * 20_000,
    ]
    scores = dict(
        documents(spark, list(enumerate(texts)))
        .select("doc_id", model.score("text"))
        .collect()
    )
    assert scores[0] > 0.9 and scores[1] < 0.1
    assert scores[4] < scores[2] == scores[3] < scores[5]


@pytest.mark.parametrize("rows", [[], [(1, "x")]])
def test_score_defaults_to_one_half_without_calibration_data(spark, rows):
    model = fit_quality_model(
        documents(spark, rows), spark.createDataFrame([(1, 1)], LABELS_SCHEMA)
    )
    assert documents(spark, [(1, GOOD)]).select(model.score("text")).first()[0] == 0.5
    assert documents(spark, []).select(model.score("text")).collect() == []
