"""Tests for the repetition rules against brute-force n-gram counts."""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from panelmend.llm.repetition import (
    RepetitionRules,
    drop_repetitive_documents,
    with_repetition_report,
)
from panelmend.llm.suffix_arrays import (
    build_lcp_array,
    find_maximal_repeats,
    build_suffix_array,
)
from tests.llm.corpus import (
    many_examples,
    random_prose,
    make_documents_df,
    count_rows,
    with_edge_case_rows,
)
from tests.support import get_physical_plan

sequences = st.lists(st.integers(0, 2), max_size=40)


def repeated_window_positions(items: list, width: int) -> set[int]:
    windows = [
        tuple(items[start : start + width]) for start in range(len(items) - width + 1)
    ]
    counts = Counter(windows)
    return {
        start + offset
        for start, window in enumerate(windows)
        if counts[window] > 1
        for offset in range(width)
    }


def all_maximal_repeats(items: list, min_length: int) -> list[tuple]:
    padded = ["start", *items, "end"]
    contexts = defaultdict(list)
    for start in range(len(items)):
        for end in range(start + min_length, len(items) + 1):
            contexts[tuple(items[start:end])].append((padded[start], padded[end + 1]))
    return sorted(
        repeat
        for repeat, neighbours in contexts.items()
        if all(len(set(side)) > 1 for side in zip(*neighbours))
    )


@many_examples
@given(sequences)
def test_suffix_and_lcp_arrays_match_brute_force(items):
    symbols = np.array(items, np.int64)
    suffix_array = build_suffix_array(symbols)
    assert suffix_array.tolist() == sorted(
        range(len(items)), key=lambda start: items[start:]
    )
    for prev_start, start, length in zip(
        suffix_array, suffix_array[1:], build_lcp_array(symbols, suffix_array)[1:]
    ):
        assert items[prev_start : prev_start + length] == items[start : start + length]
        assert (
            items[prev_start : prev_start + length + 1]
            != items[start : start + length + 1]
        )


@many_examples
@given(sequences, st.integers(1, 4))
def test_maximal_repeats_match_brute_force(items, min_length):
    repeats = find_maximal_repeats(np.array(items, np.int64), min_length)
    actual = [
        tuple(items[start : start + length])
        for start, length in zip(repeats.starts, repeats.lengths)
    ]
    assert sorted(actual) == all_maximal_repeats(items, min_length)
    for width in (min_length, min_length + 2):
        assert set(np.flatnonzero(repeats.covered(width))) == repeated_window_positions(
            items, width
        )


def test_report_matches_brute_force_on_edge_case_rows(spark):
    repeated_line = random_prose(1, 12)
    texts = [
        random_prose(2, 80),
        f"{repeated_line}\n{random_prose(3, 90)}\n \n \n{repeated_line}\n{repeated_line} ",
        "ha " * 400_000,
        "a b a b a",
    ]
    documents = with_edge_case_rows(texts)

    def build_expected_row(doc_id, text):
        content = (text or "").encode()
        words = content.split()
        lines = [line for line in content.split(b"\n") if line.split()]
        n_repeated = len(repeated_window_positions(words, 3))
        char_counts = len(b"".join(words).decode()), sum(
            byte in b"#*$%&|<>" for byte in content
        )
        failed = len(words) < 50 or 2 * n_repeated > len(words)
        return (
            doc_id,
            len(words),
            *char_counts,
            len(lines) - len(set(lines)),
            n_repeated,
            failed,
        )

    report = with_repetition_report(
        make_documents_df(spark, documents, extra=["n_words", "KEPT"])
    )
    columns = "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
    assert count_rows(report, *columns) == Counter(
        build_expected_row(*document) for document in documents
    )


def test_documents_pass_at_threshold_and_fail_beyond_it(spark):
    def make_text_with_repeat(repeat_words, total_words):
        return f"{random_prose(1, repeat_words)} {random_prose(2, total_words - 2 * repeat_words)} {random_prose(1, repeat_words)}"

    texts = [
        random_prose(0, 50),
        random_prose(0, 49),
        make_text_with_repeat(15, 100),
        make_text_with_repeat(16, 100),
    ]
    docs = make_documents_df(
        spark,
        list(
            enumerate(
                [
                    *texts,
                    make_text_with_repeat(200, 2000),
                    make_text_with_repeat(201, 2000),
                    None,
                ]
            )
        ),
    )
    assert sorted(
        count_rows(
            with_repetition_report(docs),
            "doc_id",
            "kept",
            "longest_repeat",
            "n_passages",
        )
    ) == [
        (0, True, 0, 0),
        (1, False, 0, 0),
        (2, True, 15, 1),
        (3, False, 16, 1),
        (4, True, 200, 1),
        (5, False, 201, 1),
        (6, False, 0, 0),
    ]
    filtered_df = drop_repetitive_documents(docs)
    assert filtered_df.columns == docs.columns
    assert get_physical_plan(filtered_df).count("ArrowEvalPython") == 1
    assert sorted(count_rows(filtered_df, "doc_id")) == [(0,), (2,), (4,)]


def test_empty_input_returns_no_rows(spark):
    assert with_repetition_report(make_documents_df(spark, [])).collect() == []


def test_rejects_phrase_words_greater_than_passage_words():
    with pytest.raises(ValueError, match="phrase"):
        RepetitionRules(phrase_words=9, passage_words=8)
