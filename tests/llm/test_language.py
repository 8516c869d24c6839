import zlib

import numpy as np
import pyarrow as pa
import pytest

from chandlery.llm import queries
from chandlery.llm.byte_cnn import ByteCnn, split_into_windows
from chandlery.llm.language import fit_language_model
from tests.llm.corpus import documents, get_executed_plan, read_sample_rows

# Sample text for two synthetic languages.
LATIN = "lorem ipsum dolor sit amet "
GREEK = "άλφα βήτα γάμμα δέλτα "


def test_identifies_language_of_held_out_documents(spark, data_dir):
    ground_truth = {row["doc_id"]: row["lang"] for row in read_sample_rows(data_dir)}
    result_df = queries.languages(spark, data_dir)
    rows = result_df.collect()
    assert len(rows) == len(ground_truth) and all(0 <= row.score <= 1 for row in rows)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in rows
    )
    assert (
        np.mean(
            [row.lang_pred == ground_truth[row.doc_id] for row in rows if row.held_out]
        )
        > 0.97
    )
    assert "Exchange" not in get_executed_plan(result_df)


def test_handles_edge_cases_and_scores_full_text(spark):
    rows = [
        (1, LATIN * 9),
        (2, GREEK * 9),
        (2, GREEK * 9),
        (3, None),
        (4, "123"),
        (5, "other"),
        (None, "other"),
    ]
    langs = pa.array(["la", "el", "el", "la", "digits", None, "nameless"])
    model = fit_language_model(documents(spark, rows, lang=langs), steps=40)
    assert model.languages == ("el", "la")

    texts = [
        None,
        "",
        "12 € !?",
        "DOLOR SIT",
        LATIN * 2000 + GREEK * 8000,
        GREEK,
        GREEK,
    ]
    preds = dict(
        documents(spark, list(enumerate(texts)))
        .select("doc_id", model.predict("text"))
        .collect()
    )
    assert [preds[n].lang for n in range(len(texts))] == [
        "und",
        "und",
        "und",
        "la",
        "el",
        "el",
        "el",
    ]
    assert (
        preds[0].score == 0
        and 0.8 < preds[4].score < 0.9
        and preds[5].score == pytest.approx(preds[6].score)
    )


def test_model_fit_on_empty_input_predicts_undetermined(spark):
    empty_df = documents(spark, [], lang=pa.array([], pa.string()))
    model = fit_language_model(empty_df)
    assert empty_df.select(model.predict("text")).collect() == []
    assert tuple(
        documents(spark, [(1, LATIN)]).select(model.predict("text")).first()[0]
    ) == ("und", 0)


def test_gradients_agree_with_finite_differences():
    rng = np.random.default_rng(0)
    kernels = tuple(rng.normal(0, 0.3, (width, 256, 2)) for width in (2, 3))
    network = ByteCnn(kernels, rng.normal(size=(4, 2)), np.zeros(2))
    windows = split_into_windows([LATIN.encode(), GREEK.encode()])[0]
    classes = np.array([0, 1])

    def compute_loss():
        return -np.log(network.probabilities(windows)[[0, 1], classes]).mean()

    for param, gradient in zip(
        [*kernels, network.weights, network.bias], network.gradients(windows, classes)
    ):
        max_grad_index = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        losses = []
        for delta in (1e-3, -2e-3, 1e-3):
            param[max_grad_index] += delta
            losses.append(compute_loss())
        assert (losses[0] - losses[1]) / 2e-3 == pytest.approx(
            gradient[max_grad_index], rel=0.01
        )
