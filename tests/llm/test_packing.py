import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from chandlery.llm import queries
from chandlery.llm.packing import (
    assemble_sequences,
    best_two_fit,
    split_into_pieces,
    pack_pieces,
    estimate_shard_count,
    encode_text,
)
from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    documents,
    get_executed_plan,
    generate_text,
    read_sample_texts,
)


def build_reference_pieces(rows, vocabulary, capacity):
    tokenizer = Tokenizer.from_file(str(queries.get_tokenizer_path(vocabulary)))
    tokenizer.encode_special_tokens = True
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for piece_index, start in enumerate(range(0, len(ids), capacity)):
            yield doc_id, piece_index, start, min(capacity, len(ids) - start), ids[
                start : start + capacity
            ].tobytes()


def assemble_contiguous_sequences(rows, capacity):
    sequences = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.offset):
        assert (
            row.offset
            == sum(previous.length for previous in sequences[row.sequence_id])
            <= capacity - row.length
        )
        sequences[row.sequence_id].append(row)
    return sequences


def test_packs_sample_documents_into_near_minimum_sequence_count(spark, data_dir):
    result_df = queries.packed_pieces(spark, data_dir)
    rows = result_df.collect()
    expected = build_reference_pieces(
        read_sample_texts(data_dir), "word_bpe_49k.json", 4096
    )
    assert_rows_equal(
        [row[:5] for row in rows],
        [(*piece, zlib.crc32(ids)) for *piece, ids in expected],
    )
    assert (
        len(assemble_contiguous_sequences(rows, 4096))
        < sum(row.length for row in rows) / 4096 + 2
    )
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "int",
        *["bigint"] * 5,
    ]
    assert (
        get_executed_plan(result_df).count("Exchange") == 1
        and get_executed_plan(result_df).count("run(") == 1
    )


@pytest.mark.parametrize(
    ("vocabulary", "by_word"),
    [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)],
)
def test_packs_and_assembles_edge_cases_without_token_loss(spark, vocabulary, by_word):
    special_text = "It's  ΟΔΟΣ İ ́é\x1c\x0b12 <|endoftext|>\n😀\x00 ' s   "
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, special_text),
        (4, special_text),
        (None, "no id"),
        (5, generate_text(0, 5000)),
        (6, "a " * 63),
    ]
    rows += [(10 + n, generate_text(n, n % 17)) for n in range(100)]
    docs_df = documents(spark, rows)
    ids = encode_text(spark, "text", queries.get_tokenizer_path(vocabulary), 1, by_word)
    packed_df = pack_pieces(
        split_into_pieces(docs_df, ids, 64), 64, estimate_shard_count(docs_df, 20_000)
    )

    packed_rows = packed_df.collect()
    assert_rows_equal(
        [row[:5] for row in packed_rows], build_reference_pieces(rows, vocabulary, 64)
    )
    assert_rows_equal(
        assemble_sequences(packed_df),
        [
            (
                sequence_id,
                b"".join(p.ids for p in pieces),
                [p.doc_id for p in pieces],
                [p.offset for p in pieces],
            )
            for sequence_id, pieces in assemble_contiguous_sequences(
                packed_rows, 64
            ).items()
        ],
    )


def test_empty_input_returns_no_rows(spark):
    docs_df = documents(spark, [])
    assert (
        pack_pieces(
            queries.build_training_pieces(docs_df),
            4096,
            estimate_shard_count(docs_df, 1000),
        ).collect()
        == []
    )


def test_best_two_fit_swaps_smallest_item_for_a_pair_to_save_a_bin():
    lengths = np.array([5, 4, 3, 3, 3, 2])
    assert [lengths[items].tolist() for items in best_two_fit(lengths, 10)] == [
        [5, 3, 2],
        [4, 3, 3],
    ]


@settings(deadline=None)
@given(st.lists(st.integers(1, 30), max_size=60))
def test_every_item_is_packed_once_and_no_bin_overflows(sizes):
    lengths = np.array(sizes, int)
    bins = list(best_two_fit(lengths, 30))
    assert sorted(item for items in bins for item in items) == list(range(len(sizes)))
    assert all(0 < lengths[items].sum() <= 30 for items in bins)


def test_rejects_item_exceeding_bin_capacity():
    with pytest.raises(ValueError):
        list(best_two_fit(np.array([11]), 10))
