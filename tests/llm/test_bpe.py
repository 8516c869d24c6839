import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from chandlery.llm import queries, token_cache
from chandlery.llm.bpe import (
    SPLIT_PATTERN,
    BytePairCodec,
    RankQueue,
    Vocabulary,
    read_ranks,
)
from tests.compare import assert_rows_equal
from tests.llm.corpus import documents, get_executed_plan, read_sample_texts, words


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(queries.get_tokenizer_path("byte_bpe_multi_50k.tiktoken"))


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding(
        "sample", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def encode_pieces(ranks, pieces):
    ids, counts = Vocabulary(ranks).encode(pieces)
    return [piece_ids.tolist() for piece_ids in np.split(ids, np.cumsum(counts))[:-1]]


def test_sample_document_digests_match_tiktoken(spark, data_dir, library):
    expected = []
    for doc_id, text in read_sample_texts(data_dir):
        ids = library.encode_ordinary(text)
        digests = [
            hashlib.sha256(value.encode()).hexdigest()
            for value in (",".join(map(str, ids)), text)
        ]
        expected.append((doc_id, len(ids), *digests))
    result_df = queries.token_round_trip(spark, data_dir)
    assert_rows_equal(result_df, expected)
    assert (
        "Exchange" not in get_executed_plan(result_df)
        and get_executed_plan(result_df).count("run(") == 1
    )


def test_edge_case_texts_round_trip_and_match_tiktoken_ids(spark, ranks, library):
    rng = random.Random(0)
    alphabet = [*map(chr, range(0x250)), *"  \n  　﻿​٣Ⅷ漢字😀́", "'s", "'LL"]
    texts = [
        None,
        "",
        " ",
        "a  \n\n b  ",
        "<|endoftext|>",
        "a" * 5001,
        "".join(words(1, 3000)),
        "same",
        "same",
    ]
    texts += ["".join(rng.choices(alphabet, k=60)) for _ in range(300)]
    codec = BytePairCodec(spark, ranks)
    encoded_df = documents(spark, list(enumerate(texts))).select(
        "doc_id", codec.encode("text").alias("ids")
    )
    assert_rows_equal(
        encoded_df.select("*", codec.decode("ids")),
        [
            (n, library.encode_ordinary(text or ""), (text or "").encode())
            for n, text in enumerate(texts)
        ],
    )


def test_unknown_ids_decode_to_null_and_empty_input_returns_no_rows(spark, ranks):
    codec = BytePairCodec(spark, ranks)
    a = ranks[b"a"]
    cases = [
        ([a], b"a"),
        (None, None),
        ([], b""),
        ([a, -1], None),
        ([10**6], None),
        ([None], None),
        ([a, a], b"aa"),
    ]
    ids_df = spark.createDataFrame(
        [case[:1] for case in cases], "ids array<int>"
    ).coalesce(1)
    assert_rows_equal(ids_df.select("ids", codec.decode("ids")), cases)
    assert (
        documents(spark, []).select(codec.decode(codec.encode("text"))).collect() == []
    )


def test_very_long_pre_token_round_trips(ranks, library):
    piece = "".join(words(2, 30_000)).encode()
    assert library.decode_bytes(encode_pieces(ranks, [piece])[0]) == piece


def test_pre_tokens_sharing_a_queue_are_merged_independently(ranks, library):
    pieces = [
        piece
        for word in words(3, 20_000)
        for piece in regex.findall(SPLIT_PATTERN, f" {word}'s the")
    ]
    expected = [library.encode_ordinary(piece) for piece in ["", *pieces, ""]]
    assert (
        encode_pieces(ranks, [piece.encode() for piece in ["", *pieces, ""]])
        == expected
    )
    assert encode_pieces(ranks, []) == []


def test_rank_queue_pops_ranks_below_limit_in_order():
    queue = RankQueue()
    for rank, position in [(70_000, 1), (256, 9), (0, 4), (256, 2), (255, 3)]:
        queue[rank].append(position)
    popped = [
        (rank, list(positions))
        for rank, positions in iter(lambda: queue.take_below(70_000), None)
    ]
    assert popped == [(0, [4]), (255, [3]), (256, [2, 9])]
    assert queue == {70_000: [1]}


@settings(deadline=None)
@given(
    st.lists(st.text("ab", min_size=2, max_size=4), unique=True),
    st.text("ab", min_size=5, max_size=40),
)
def test_merges_lowest_rank_first_and_breaks_ties_leftmost(tokens, text):
    ranks = {
        token.encode(): 100 * rank for rank, token in enumerate([*tokens, "a", "b"])
    }
    parts = [char.encode() for char in text]
    while pairs := [
        (ranks[a + b], n)
        for n, (a, b) in enumerate(zip(parts, parts[1:]))
        if a + b in ranks
    ]:
        _, n = min(pairs)
        parts[n : n + 2] = [parts[n] + parts[n + 1]]
    assert (
        encode_pieces(ranks, [text.encode()] * 3)
        == [[ranks[part] for part in parts]] * 3
    )


def test_undersized_cache_stays_bounded_and_preserves_results(spark):
    def encode_as_byte_ids(cache_misses):
        return np.array(list(b"".join(cache_misses)), int), np.array(
            [len(word) for word in cache_misses], int
        )

    cache = token_cache.create_worker_cache(spark, words=256).value
    for seed in (1, 2, 1, 1, 3, 3):
        input_words = [
            *words(seed, 50),
            "",
            "a",
            "a\0",
            *("x" * size + str(seed) for size in range(21, 27)),
        ] * 2
        encoded = token_cache.encode_words(
            pa.array([[], input_words]), encode_as_byte_ids, cache
        )
        assert [bytes(ids.tolist()) for ids in encoded] == [
            b"",
            "".join(input_words).encode(),
        ]
        assert len(cache["pool"]) < 9000
    for empty_batch in ([], [[]]):
        encoded = token_cache.encode_words(
            pa.array(empty_batch, pa.list_(pa.string())), encode_as_byte_ids, cache
        )
        assert [ids.tolist() for ids in encoded] == empty_batch
