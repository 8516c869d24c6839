import random
import re
import textwrap

import pytest

from chandlery.llm import queries
from chandlery.llm.licenses import (
    PHRASES,
    TEMPLATES,
    find_matching_blocks,
    scan_licenses,
)
from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    documents,
    get_executed_plan,
    generate_text,
    read_sample_texts,
)


def tokenize(text):
    return re.findall(
        "[0-9a-z\x80-\U0010ffff]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text),
    )


def brute_force(rows, templates, percent):
    template_tokens = {template: set(tokenize(template)) for template in templates}
    return [
        (
            doc_id,
            block_index,
            template,
            templates[template],
            len(block & tokens) / len(tokens),
        )
        for doc_id, text in rows
        for block_index, block in enumerate(
            set(tokenize(line)) for line in text.split("\n")
        )
        for template, tokens in template_tokens.items()
        if 100 * len(block & tokens) >= percent * len(tokens)
    ]


def test_sample_license_summaries_match_python_reference(spark, data_dir):
    expected = []
    for doc_id, text in read_sample_texts(data_dir):
        words, template_matches = tokenize(text), brute_force(
            [(doc_id, text)], TEMPLATES, 90
        )
        phrase_matches = {
            start: label
            for phrase, label in PHRASES.items()
            for start in range(len(words))
            if words[start : start + phrase.count(" ") + 1] == phrase.split()
        }
        phrase_labels = set(phrase_matches.values())
        labels = [
            ",".join(sorted(label_set))
            for label_set in (
                phrase_labels,
                phrase_labels | {match[3] for match in template_matches},
            )
        ]
        score = (
            1.0
            if phrase_matches
            else max((match[4] for match in template_matches), default=0.0)
        )
        bounds = min(phrase_matches, default=None), max(phrase_matches, default=None)
        expected.append(
            (doc_id, len(words), len(phrase_matches), *bounds, *labels, score)
        )

    result_df = queries.license_notices(spark, data_dir)
    assert_rows_equal(result_df, expected)
    assert {"mit", "apache-2.0", "gpl,gpl-3.0", "cc-by,cc-by-nc", "reserved", ""} <= {
        row[6] for row in expected
    }
    assert not re.search("Python|Arrow|NestedLoop", get_executed_plan(result_df))
    assert get_executed_plan(result_df).count("regexp_extract_all") == 2


@pytest.mark.parametrize("percent", [30, 70, 100])
def test_candidate_filters_keep_all_matching_blocks(spark, percent):
    rng = random.Random(percent)
    vocabulary = [f"w{n}" for n in range(30)]
    weights = [1 / (n + 2) for n in range(30)]
    templates = {
        " ".join(rng.sample(vocabulary[:25], size)): f"label{size}"
        for size in (3, 5, 10, 10, 14)
    }
    lines = [
        " ".join(rng.choices(vocabulary, weights, k=rng.randrange(60)))
        for _ in range(600)
    ]
    rows = [(n, "\n".join(lines[3 * n : 3 * n + 3])) for n in range(200)]
    expected = brute_force(rows, templates, percent)
    assert expected
    assert_rows_equal(
        find_matching_blocks(documents(spark, rows), templates, percent / 100), expected
    )


def test_detects_notice_regardless_of_line_wrapping(spark):
    cases = [
        (
            line_end.join(
                textwrap.wrap(
                    f"{generate_text(1, padding)} {template} {generate_text(2, padding)}",
                    width,
                )
            ),
            label,
        )
        for template, label in TEMPLATES.items()
        for width in (14, 25, 40, 70)
        for padding, line_end in ((0, "\n"), (30, "\r\n * "), (3, "\n\n"))
    ]
    results = scan_licenses(
        documents(spark, [(n, text) for n, (text, _) in enumerate(cases)]), phrases={}
    ).collect()
    assert len(results) == len(cases)
    assert [
        cases[row.doc_id]
        for row in results
        if cases[row.doc_id][1] not in row.labels or row.score < 1
    ] == []


def test_fuzzy_matches_wrapped_notices_but_not_scattered_words(spark):
    # These texts are synthetic.
    cases = [
        (
            1,
            "This is free and\nunencumbered code released\ninto the public domain",
            ["unlicense"],
            10 / 11,
        ),
        (
            2,
            "It is licensed under a Creative\nCommons Attribution 4.0 International\nLicense.",
            ["cc-by"],
            1.0,
        ),
        (
            3,
            "Komm mit.\nLicensed under the Apache License, Version 2.0.\nMit Dank.",
            ["apache-2.0"],
            1.0,
        ),
        (
            4,
            "GNU General Public License, version 3\nThe story goes on in part 2.",
            ["gpl", "gpl-3.0"],
            1.0,
        ),
        (5, "Permission is hereby granted,\nfree of charge, to nobody", [], 0.0),
    ]
    result_df = scan_licenses(documents(spark, cases)).select(
        "doc_id", "labels", "score"
    )
    assert_rows_equal(
        result_df, [(doc_id, *expected) for doc_id, _, *expected in cases]
    )


def test_handles_edge_cases(spark):
    cases = [
        (1, None, 0, [], [], 0.0),
        (2, "", 0, [], [], 0.0),
        (3, "cc CC-BY_cc\nby", 5, [(1, "cc-by"), (3, "cc-by")], ["cc-by"], 1.0),
        (4, "écc by all rights", 4, [], [], 0.0),
        (
            5,
            f"{generate_text(1, 100_000)} All rights reserved",
            100_003,
            [(100_000, "reserved")],
            ["reserved"],
            1.0,
        ),
        *[(6, "Under the MIT license, this is released.", 7, [], ["mit"], 1.0)] * 2,
        (
            7,
            "This is free and unencumbered code released into the public domain",
            11,
            [],
            ["unlicense"],
            10 / 11,
        ),
        (None, "cc by", 2, [(0, "cc-by")], ["cc-by"], 1.0),
    ]
    assert_rows_equal(
        scan_licenses(documents(spark, cases)),
        [(doc_id, *expected) for doc_id, _, *expected in cases],
    )


def test_handles_empty_input_and_empty_license_catalogue(spark):
    assert scan_licenses(documents(spark, [])).collect() == []
    assert_rows_equal(
        scan_licenses(documents(spark, [(1, "cc by")]), {}, {}), [(1, 2, [], [], 0.0)]
    )
