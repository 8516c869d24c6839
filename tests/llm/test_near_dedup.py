import random
import re
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from chandlery.llm import queries
from chandlery.llm.near_dedup import (
    NearDedupSettings,
    _assign_tile_pairs,
    drop_near_duplicates,
    find_near_duplicates,
    find_spanning_edges,
)
from chandlery.llm.superminhash import compute_signatures
from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    documents,
    generate_text,
    read_sample_texts,
    find_connected_components,
    words,
)


def brute_force(rows, shingle_size):
    def get_shingles(text):
        tokens = re.findall(
            r"[^\x20\x09-\x0D]+",
            re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
        )
        return (
            {
                tuple(tokens[i : i + shingle_size])
                for i in range(max(len(tokens) - shingle_size + 1, 1))
            }
            if tokens
            else set()
        )

    shingle_sets = {
        doc_id: get_shingles(text) for doc_id, text in rows if doc_id is not None
    }
    edges = []
    for (a, left), (b, right) in combinations(shingle_sets.items(), 2):
        overlap = len(left & right)
        if overlap and 100 * overlap >= 80 * (len(left) + len(right) - overlap):
            edges.append((a, b))
    groups = find_connected_components(list(shingle_sets), edges)
    return [
        (
            doc_id,
            len(get_shingles(text)),
            groups.get(doc_id),
            groups.get(doc_id) == doc_id,
        )
        for doc_id, text in rows
    ]


def mutate_text(base_words, seed, num_changes):
    mutated_words = list(base_words)
    for index, word in zip(
        random.Random(seed).sample(range(len(base_words)), num_changes),
        words(10_000 + seed, num_changes),
    ):
        mutated_words[index] = word
    return " ".join(mutated_words)


def test_sample_document_groups_match_brute_force(spark, tiny_data_dir):
    assert_rows_equal(
        queries.near_duplicate_groups(spark, tiny_data_dir),
        brute_force(read_sample_texts(tiny_data_dir), 4),
    )


def test_handles_edge_cases_thresholds_and_transitive_matches(spark):
    base_words = words(1, 200)
    long_doc = words(2, 150_000)
    rows = [
        (1, " ".join(base_words[:104])),
        (2, " ".join(base_words[:84]).upper()),
        (3, generate_text(3, 104)),
        (4, generate_text(3, 83)),
        *[
            (10 + step, " ".join(words(4, 200)[8 * step : 8 * step + 100]))
            for step in range(6)
        ],
        *[(20, None), (21, ""), (22, " \t\n"), (23, None)],
        *[
            (30, "two words"),
            (31, "Two\x0b\nWORDS "),
            (32, "two words"),
            (33, "É"),
            (34, "é"),
        ],
        *[
            (-(2**63), " ".join(long_doc)),
            (41, mutate_text(long_doc, 1, 500)),
            (42, " ".join(long_doc[:75_000] + words(5, 75_000))),
        ],
        *[
            (50, generate_text(6, 30)),
            (50, generate_text(6, 30)),
            (None, generate_text(6, 30)),
            (None, None),
        ],
    ]
    expected = brute_force(rows, 5)
    assert {
        (2, 80, 1, False),
        (4, 79, 4, True),
        (15, 96, 10, False),
        (31, 1, 30, False),
    } <= set(expected)
    assert_rows_equal(find_near_duplicates(documents(spark, rows)), expected)


def test_finds_all_duplicates_when_candidate_groups_span_tiles(spark):
    base_words = words(1, 120)
    boilerplate = words(2, 100)
    rows = [(n, mutate_text(base_words, n, 1 + n % 4)) for n in range(150)]
    rows += [
        (1000 + n, " ".join(boilerplate + words(100 + n // 2, 25) + words(500 + n, 2)))
        for n in range(80)
    ]
    rows += [(2000 + n, " ".join(base_words)) for n in range(300)]
    assert_rows_equal(
        find_near_duplicates(
            documents(spark, rows), NearDedupSettings(tile_shingles=1000)
        ),
        brute_force(rows, 5),
    )


def test_tiling_many_short_texts_covers_candidate_pairs_with_bounded_task_size(spark):
    num_docs, num_singletons = 3000, 1000
    members_df = spark.range(num_docs).selectExpr(
        "0L AS anchor",
        "id AS doc_id",
        "20L AS n_shingles",
        f"least(id, {num_singletons}) AS label",
    )
    tiles = (
        _assign_tile_pairs(members_df, NearDedupSettings())
        .groupBy("tile")
        .agg({"doc_id": "collect_list"})
        .collect()
    )
    pair_covered = np.zeros((num_docs, num_docs), bool)
    for _, doc_ids in tiles:
        assert len(doc_ids) < num_docs / 4
        pair_covered[np.ix_(doc_ids, doc_ids)] = True
    assert pair_covered[:num_singletons].all()


def test_drop_near_duplicates_keeps_one_row_per_group_and_preserves_columns(spark):
    text = generate_text(1, 50)
    rows = [
        (2, text),
        (1, f"{text} more"),
        (1, f"{text} more"),
        (3, None),
        (4, None),
        (None, text),
        (None, text),
    ]
    docs_df = documents(spark, rows)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert_rows_equal(
        deduplicated_df.select("doc_id", "text", "kept"),
        [(*row, "mine") for row in rows[2:]],
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(documents(spark, [])).collect() == []


@pytest.mark.parametrize("wrong", [{"threshold": 0}, {"threshold": 1.1}, {"bands": 0}])
def test_rejects_invalid_settings(wrong):
    with pytest.raises(ValueError):
        NearDedupSettings(**wrong)


def test_element_ranks_form_a_permutation_and_early_termination_preserves_signatures():
    elements = np.random.default_rng(0).integers(2**63, size=1500).astype(np.uint64)
    element_signatures = compute_signatures(list(elements[:, None]), 64)
    assert (np.sort(element_signatures >> np.uint64(32), axis=1) == np.arange(64)).all()
    sizes = [1, 2, 10, 100, 1500]
    set_signatures = compute_signatures([elements[:size] for size in sizes], 64)
    assert (
        set_signatures == [element_signatures[:size].min(axis=0) for size in sizes]
    ).all()


def test_jaccard_estimates_are_unbiased_with_lower_variance_than_minhash():
    elements = (
        np.random.default_rng(0).integers(2**63, size=(1000, 40)).astype(np.uint64)
    )
    estimates = (
        compute_signatures(list(elements[:, :30]), 160)
        == compute_signatures(list(elements[:, 10:]), 160)
    ).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.5, abs=0.005)
    assert estimates.var() < 0.7 * 0.5 * 0.5 / 160


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(st.sets(st.integers(0, 7), min_size=1), st.integers(0, 15)),
        min_size=1,
        max_size=15,
    )
)
def test_spanning_edges_yield_same_components_as_all_similar_pairs(labelled):
    sets = [np.array(sorted(members), np.uint64) for members, _ in labelled]
    labels = [label for _, label in labelled]
    similar_pairs = [
        (a, b)
        for (x, a), (y, b) in combinations(labelled, 2)
        if 3 * len(x & y) >= 2 * len(x | y)
    ]
    spanning_edges = list(find_spanning_edges(sets, np.array(labels), Fraction(2, 3)))
    assert find_connected_components(
        labels, spanning_edges
    ) == find_connected_components(labels, similar_pairs)
