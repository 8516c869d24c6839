import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from chandlery.llm.queries import get_tokenizer_path
from tests.compare import assert_rows_equal
from tests.llm.corpus import documents, generate_text, read_sample_texts


def test_stages_handle_edge_cases_and_preserve_columns(spark):
    passage = generate_text(1, 60)
    base_text = generate_text(2, 200)
    long_text = generate_text(5, 30_000)
    # The email address is synthetic.
    rows = [
        *[
            (1, f"{generate_text(3, 20)}\n{passage}"),
            (2, f"{generate_text(4, 20)}\n{passage}"),
            (3, passage),
        ],
        *[
            (4, base_text),
            (5, f"{base_text} appended"),
            (6, "write to me@example.org"),
            (6, "write to me@example.org"),
        ],
        *[(7, None), (8, ""), (9, "12 34"), (None, "without id"), (10, long_text)],
    ]
    langs = pa.array([None, *["xx"] * (len(rows) - 1)])
    char_counts = pa.array([None] * len(rows), pa.int64())
    docs_df = input_df = documents(
        spark, rows, lang=langs, n_chars=char_counts, removed_lines=langs
    )

    doc_ids_by_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = spark.createDataFrame(stage(spark, docs_df, "unused").toArrow())
        assert docs_df.dtypes == input_df.dtypes
        doc_ids_by_stage.append(sorted(row.doc_id or 0 for row in docs_df.collect()))
    assert doc_ids_by_stage == [
        [0, 1, 2, 3, 4, 5, 6, 6, 10],
        [0, 1, 2, 4, 5, 6, 6, 10],
        *[[0, 1, 2, 4, 6, 10]] * 2,
    ]

    texts = {
        1: rows[0][1],
        2: generate_text(4, 20),
        4: base_text,
        6: "write to <EMAIL>",
        None: "without id",
        10: long_text,
    }
    expected = [(doc_id, text, len(text), "mine") for doc_id, text in texts.items()]
    assert_rows_equal(docs_df.select("doc_id", "text", "n_chars", "row"), expected)

    tokenizer = Tokenizer.from_file(str(get_tokenizer_path("word_bpe_49k.json")))
    pieces = sorted(
        corpus_pipeline.pack_sequences(spark, docs_df, "unused").collect(),
        key=lambda row: row.piece,
    )
    for doc_id, text in texts.items():
        ids = np.frombuffer(
            b"".join(row.ids for row in pieces if row.doc_id == doc_id), "<u4"
        )
        assert ids.tolist() == [
            *tokenizer.encode(text, add_special_tokens=False).ids,
            1,
        ]


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_empty_input_returns_no_rows(spark, name, stage):
    assert (
        stage(
            spark, documents(spark, [], lang=pa.array([], pa.string())), "unused"
        ).collect()
        == []
    )


def test_end_to_end_run_retains_most_documents_and_removes_duplicates(
    spark, tiny_data_dir
):
    texts = dict(read_sample_texts(tiny_data_dir))
    retained = [
        texts[row.doc_id]
        for row in corpus_pipeline.run(spark, tiny_data_dir)
        .where("piece = 0")
        .collect()
    ]
    assert 0.85 * len(texts) < len(retained) == len(set(retained))
