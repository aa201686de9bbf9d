"""Tests for repeated span detection and removal against brute-force counts of every byte window in the corpus."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from panelmend.llm.arrays import RaggedArray
from panelmend.llm.multikey import sort_strings
from panelmend.llm.sparse_suffixes import PENALTY_SLOTS, SuffixScheme
from panelmend.llm.suffix_dedup import (
    remove_span_bytes,
    remove_span_chars,
    with_repeated_spans,
)
from panelmend.llm.tasks import FINGERPRINT_BYTES
from tests.llm.corpus import (
    many_examples,
    random_prose,
    make_documents_df,
    count_rows,
    with_edge_case_rows,
)

PENALTIES = np.random.default_rng(0).integers(3, size=PENALTY_SLOTS, dtype=np.uint8)


def repeated_byte_masks(contents: list[bytes], width: int) -> list[bytearray]:
    """Return a mask per text, with 1 at each byte covered by a window that occurs more than once in the corpus."""
    starts = [range(len(content) - width + 1) for content in contents]
    counts = Counter(
        content[start : start + width]
        for content, doc_starts in zip(contents, starts)
        for start in doc_starts
    )
    masks = [bytearray(len(content)) for content in contents]
    for content, doc_starts, mask in zip(contents, starts, masks):
        for start in doc_starts:
            if counts[content[start : start + width]] > 1:
                mask[start : start + width] = b"\1" * width
    return masks


def expected_rows(documents, width):
    contents = [(text or "").encode() for _, text in documents]
    for (doc_id, _), content, mask in zip(
        documents, contents, repeated_byte_masks(contents, width)
    ):
        spans = tuple(run.span() for run in re.finditer(b"\1+", mask))
        yield doc_id, spans, bytes(
            byte for byte, is_repeated in zip(content, mask) if not is_repeated
        )


def actual_rows(spark, documents, width, **options):
    docs = with_repeated_spans(
        make_documents_df(spark, documents, ["repeated_spans"]), width, **options
    )
    docs = docs.withColumn(
        "kept", remove_span_bytes(col("text"), col("repeated_spans"))
    )
    return count_rows(docs, "doc_id", "repeated_spans", "kept")


def collect_suffixes(scheme, contents, split_offset):
    texts = RaggedArray.of_bytes(pa.array(contents, pa.binary()))
    fingerprints = np.repeat(
        np.arange(len(contents), dtype=np.uint8), FINGERPRINT_BYTES
    ).reshape(-1, FINGERPRINT_BYTES)
    return np.concatenate(
        [
            scheme.suffixes(texts, fingerprints, PENALTIES, *bounds)
            for bounds in [(0, split_offset), (split_offset, 10**9)]
        ]
    )


@many_examples
@given(st.lists(st.text("\0ab", max_size=19).map(str.encode), max_size=30))
def test_sort_strings_returns_sorted_order_and_lcp_lengths(strings):
    matrix = np.frombuffer(
        b"".join(string.ljust(19, b"\0") for string in strings), np.uint8
    ).reshape(-1, 19)
    order, lcp_lengths = sort_strings(
        matrix, np.array([len(string) for string in strings], np.int64)
    )
    sorted_strings = [strings[row] for row in order]
    assert sorted_strings == sorted(strings)
    assert lcp_lengths.tolist() == [
        len(os.path.commonprefix(pair))
        for pair in zip([b"", *sorted_strings], sorted_strings)
    ]


@many_examples
@given(
    st.lists(
        st.lists(
            st.sampled_from([b"a", b"b", b"\0", b"abcdefgh", b"a" * 30]), max_size=25
        ).map(b"".join)
    ),
    st.sampled_from([8, 13, 40]),
    st.integers(0, 90),
)
def test_sparse_suffixes_find_all_repeated_windows(contents, width, split_offset):
    scheme = SuffixScheme(width)
    masks = [bytearray(len(content)) for content in contents]
    records = collect_suffixes(scheme, contents, split_offset)
    for row, start, end in zip(*scheme.repeated_windows(records)):
        masks[records["owner"][row, 0]][start:end] = b"\1" * (end - start)
    assert masks == repeated_byte_masks(contents, width)


@pytest.mark.parametrize(
    "content",
    [random_prose(1, 20_000).encode(), b"-" * 150_000, b"abc" * 50_000],
    ids=range(3),
)
def test_suffix_sampling_stays_sparse_even_for_periodic_text(content):
    assert (
        len(collect_suffixes(SuffixScheme(200), [content], 70_000)) < len(content) / 70
    )


def test_removes_repeated_spans_from_edge_case_rows(either_spark):
    at_threshold = "x" + "0123456789" * 19 + "abcdefghi"
    below_threshold = random_prose(2, 60).replace("é", "e")[:199]
    shared_passage = random_prose(3, 45)
    texts = [
        random_prose(4, 50),
        random_prose(5, 60),
        f"A{at_threshold}B",
        f"C{at_threshold}D",
        f"A{below_threshold}B",
        f"C{below_threshold}D",
    ]
    texts += [
        shared_passage[:150],
        shared_passage[150:],
        "z" * 200,
        "y" * 201,
        f"{random_prose(6, 40)} and {random_prose(6, 40)}",
    ]
    texts += [
        f"{random_prose(seed, 20)} {shared_passage} {random_prose(-seed, 9)[::-1]}"
        for seed in range(100, 220)
    ]
    documents = (
        with_edge_case_rows([*texts, random_prose(7, 25_000) + shared_passage])
        + [(7, random_prose(8, 40))] * 30
    )
    assert actual_rows(either_spark, documents, 200) == Counter(
        expected_rows(documents, 200)
    )


def test_finds_repeats_across_bucket_boundaries(spark):
    # A two-letter alphabet yields only 16 distinct prefixes, so nearly all of them span a bucket boundary.
    rng = random.Random(9)
    documents = [
        (doc_id, "".join(rng.choices("ab", k=rng.randint(5, 120))))
        for doc_id in range(60)
    ]
    assert actual_rows(spark, documents, 15, bucket_bytes=100) == Counter(
        expected_rows(documents, 15)
    )


@pytest.mark.parametrize(
    "doc_id, windows_before_edge",
    [(7, 1), (None, 400)],
    ids=["first_window", "last_window"],
)
def test_span_covers_entire_duplicate_row_across_block_boundary(
    spark, doc_id, windows_before_edge
):
    rng = random.Random(3)
    filler, text = (
        "".join(rng.choices("abcdefgh", k=size))
        for size in (65_536 - windows_before_edge, 600)
    )
    docs = spark.createDataFrame(
        [(1, filler), *[(doc_id, text)] * 3], "doc_id long, text string"
    ).coalesce(1)
    actual = Counter(
        (row.doc_id, *map(tuple, row.repeated_spans))
        for row in with_repeated_spans(docs).collect()
    )
    assert actual == {(1,): 1, (doc_id, (0, 600)): 3}


def test_removes_entire_multibyte_character_split_by_span(spark):
    docs = with_repeated_spans(
        make_documents_df(spark, [(1, "xé0123456789èy"), (2, "zĩ0123456789êw")]),
        min_bytes=10,
    )
    deduped_df = docs.select(
        "doc_id", remove_span_chars(col("text"), col("repeated_spans"))
    )
    assert sorted(map(tuple, deduped_df.collect())) == [(1, "xy"), (2, "zw")]


def test_empty_input_returns_no_rows(spark):
    assert with_repeated_spans(make_documents_df(spark, [])).collect() == []
