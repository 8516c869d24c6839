import math
import random
import re
from collections import Counter

import corpus_pipeline
from chandlery.llm import queries
from chandlery.llm.line_dedup import LineDedupSettings, remove_repeated_lines
from tests.compare import assert_rows_equal
from tests.llm.corpus import documents, generate_text, read_sample_texts


def tokenize(text):
    return re.sub(
        r"[!-/:-@\[-`{-~]", "", re.sub("[A-Z]", lambda match: match[0].lower(), text)
    ).split()


def find_boilerplate_lines(rows, min_words, min_documents):
    """Return short lines with at least 10x the document frequency a unigram model predicts, as single-line runs."""
    word_counts = Counter(word for _, text in rows for word in tokenize(text))
    total_words = sum(len(text.split()) for _, text in rows)
    lines = {
        (doc_id, line.strip()) for doc_id, text in rows for line in text.split("\n")
    }
    short_lines = [line for _, line in lines if 0 < len(line.split()) < min_words]
    length_counts = Counter(len(tokenize(line)) for line in short_lines)
    return {
        (line,)
        for line, doc_freq in Counter(short_lines).items()
        if doc_freq >= min_documents
        and doc_freq
        >= 10
        * length_counts[len(tokenize(line))]
        * math.prod(word_counts[word] / total_words for word in tokenize(line))
    }


def brute_force(rows, min_lines=2, min_words=5, min_documents=5):
    """Deduplicate lines by comparing every run of non-blank lines against all runs that start earlier."""
    seen = set()
    results = []
    boilerplate = find_boilerplate_lines(rows, min_words, min_documents)
    for doc_id, text in sorted(rows):
        lines, removed = text.split("\n"), set()
        non_blank_indices = [index for index, line in enumerate(lines) if line.strip()]
        for start in range(len(non_blank_indices)):
            run, word_count = (), 0
            for last in non_blank_indices[start:]:
                run = (*run, lines[last].strip())
                word_count = word_count + len(lines[last].split())
                if (
                    len(run) >= min_lines
                    or word_count >= min_words
                    or run in boilerplate
                ) and run in seen:
                    removed.update(range(non_blank_indices[start], last + 1))
                seen.add(run)
        cleaned_text = "\n".join(
            line for index, line in enumerate(lines) if index not in removed
        )
        results.append((doc_id, cleaned_text, sorted(removed)))
    return results


def test_sample_line_deduplication_matches_brute_force(spark, data_dir):
    rows = read_sample_texts(data_dir)
    expected = brute_force(rows)
    long_runs = brute_force(rows, 3, 50, math.inf)
    assert 50 < sum(bool(removed) for *_, removed in long_runs) < 300
    assert expected != long_runs and all(
        set(strict[2]) <= set(default[2])
        for strict, default in zip(long_runs, expected)
    )
    assert_rows_equal(
        queries.deduplicated_lines(spark, data_dir),
        [(*row, len(row[2])) for row in expected],
    )


def test_finds_all_repeated_runs_among_high_frequency_lines(spark):
    rng = random.Random(0)
    lines = ["", "  ", *(generate_text(seed, 1 + seed % 5) for seed in range(9))]
    rows = [(n, "\n".join(rng.choices(lines, k=rng.randrange(14)))) for n in range(600)]
    result_df = remove_repeated_lines(
        documents(spark, rows), LineDedupSettings(min_lines=4, min_words=10)
    )
    assert_rows_equal(
        result_df.select("doc_id", "text", "removed_lines"), brute_force(rows, 4, 10)
    )
    # With boilerplate detection disabled, winnowing alone must find every repeated run.
    result_df = remove_repeated_lines(
        documents(spark, rows), LineDedupSettings(4, 10, min_documents=len(rows) + 1)
    )
    assert_rows_equal(
        result_df.select("doc_id", "text", "removed_lines"),
        brute_force(rows, 4, 10, math.inf),
    )


def test_removes_short_footers_and_keeps_coincidental_duplicates(spark):
    # These footers are synthetic.
    footers = [
        *["Sign up for our weekly letter", "Back home\nContact"] * 2,
        *["Share this page now", "Read more", "Advertisement"] * 5,
    ]
    bodies = [
        f"{generate_text(n, 20)} and {generate_text(100 + n, 20)}\nAnd.\n{generate_text(200 + n, 3)} and and\n}}"
        for n in range(8)
    ]
    bodies += [
        " and ".join(generate_text(300 + n, 20).split())
        for n in range(len(footers) - 8)
    ]
    bodies = [f"{body}\n{generate_text(400 + n, 6)}" for n, body in enumerate(bodies)]
    bodies[:2] = [f"Well then.\n{body}" for body in bodies[:2]]
    rows = [
        (n, f"{body}\n{footer}")
        for n, (body, footer) in enumerate(zip(bodies, footers))
    ]
    expected = [
        (n, bodies[n] if footers[n] in footers[:n] else text) for n, text in rows
    ]
    result_df = corpus_pipeline.drop_repeated_lines(
        spark, documents(spark, rows), "unused"
    )
    assert_rows_equal(result_df.select("doc_id", "text"), expected)


def test_handles_edge_cases(spark):
    passage = generate_text(1, 50)
    long_text = "\n".join(f"line {n}" for n in range(20_000))
    cases = [
        (1, f"a\nb\nc\n{passage}\n{generate_text(2, 49)}", None, []),
        (2, "x\n\n a\n\nb\r\nc\n\ny", "x\n\n\ny", [2, 3, 4, 5]),
        (3, f"a\nb\nother\n{generate_text(2, 49)}", "other", [0, 1, 3]),
        (4, f"mine\n{passage}", "mine", [1]),
        (4, f"mine\n{passage}", "mine", [1]),
        (5, "p\nq\nr\np\nq\nr", "p\nq\nr", [3, 4, 5]),
        (6, "a\nb\nc", "", [0, 1, 2]),
        *[
            (7, None, None, []),
            (8, "", None, []),
            (9, "\n\n\n\n", None, []),
            (10, "\n\n\n\n", None, []),
        ],
        (None, "a\nb\nc", None, []),
        *[(11, "u\nv\nw", None, [])] * 2,
        (12, long_text, None, []),
        (13, f"{long_text}\nend", "end", list(range(20_000))),
    ]
    docs_df = documents(spark, cases)
    result_df = remove_repeated_lines(docs_df)
    assert result_df.columns == [*docs_df.columns, "removed_lines"]
    assert_rows_equal(
        result_df.select("doc_id", "text", "removed_lines", "lines"),
        [
            (doc_id, cleaned if removed else text, removed, "mine")
            for doc_id, text, cleaned, removed in cases
        ],
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_lines(documents(spark, [])).collect() == []
