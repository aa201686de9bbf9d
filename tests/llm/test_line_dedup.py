"""Tests for line deduplication against an in-memory reference, with both broadcast and sharded indexes."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from panelmend.llm import line_dedup
from panelmend.llm.line_dedup import build_line_index, with_shared_lines_dropped
from panelmend.llm.perfect_hash import CountTable, build_shard
from tests.llm.corpus import (
    random_prose,
    make_documents_df,
    count_rows,
    with_edge_case_rows,
)
from tests.support import get_physical_plan


def reference_line_dedup(documents, min_documents):
    def normalise(line):
        return "".join(
            char.lower() if char.isascii() else char
            for char in line.strip(" \t\n\x0b\x0c\r")
        )

    doc_lines = [(doc_id, (text or "").split("\n")) for doc_id, text in documents]
    doc_frequencies = Counter(
        key for _, lines in doc_lines for key in set(map(normalise, lines)) if key
    )
    for doc_id, lines in doc_lines:
        kept_lines = [
            line for line in lines if doc_frequencies[normalise(line)] < min_documents
        ]
        yield doc_id, len(lines), len(lines) - len(kept_lines), "\n".join(kept_lines)


@pytest.mark.parametrize("n_keys", [1, 64, 20_000])
def test_hash_is_minimal_perfect_and_rejects_unknown_keys(n_keys):
    rng = np.random.default_rng(n_keys)
    keys, unknown_keys = rng.integers(2**64, size=(2, n_keys, 2), dtype=np.uint64)
    counts = rng.integers(1, 1000, n_keys)
    shard_ids = keys[:, 0].view(np.int64) % 7
    shards = [
        build_shard(
            shard_id, keys[shard_ids == shard_id], counts[shard_ids == shard_id]
        )
        for shard_id in np.unique(shard_ids)[::-1]
    ]
    table = CountTable(pa.concat_tables(map(pa.table, shards)), 7)
    assert sorted(table.slots(keys)) == list(range(n_keys))
    assert (table.counts(keys) == counts).all()
    assert not table.counts(unknown_keys).any()
    assert sum(8 * len(shard["bits"][0]) for shard in shards) < 3.6 * n_keys + 2000


def test_shared_line_removal_matches_reference_on_edge_cases(either_spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "PROBES_PER_TASK", 2000)
    texts = [
        f"{random_prose(seed, 9)}\n  Accept ALL cookies\r\n\n{random_prose(seed + 50, 9)}"
        for seed in range(3)
    ]
    texts += [
        "accept all cookies\nthree only",
        "three only\n" * 9,
        "THREE ONLY",
        "É\né",
        "É\né",
        "É",
        "é ",
    ]
    texts += ["many copies\nof one text"] * 40 + [
        "\n".join(map(str, range(30_000))) + "\nmany copies"
    ]
    documents = with_edge_case_rows(texts)
    result = with_shared_lines_dropped(
        make_documents_df(either_spark, documents, extra=["n_lines"]), min_documents=4
    )
    assert count_rows(result, "doc_id", "n_lines", "n_dropped", "kept_text") == Counter(
        reference_line_dedup(documents, 4)
    )


def test_index_is_reusable_across_documents_and_thresholds_without_join(spark):
    index = build_line_index(
        make_documents_df(spark, [(1, "a\nb\nc"), (2, "a\nb"), (3, "a")]), min_count=2
    )
    new_docs = make_documents_df(spark, [(9, "c\nb\nA\nd")])
    for min_documents, expected_text in [(2, "c\nd"), (3, "c\nb\nd")]:
        result = with_shared_lines_dropped(new_docs, min_documents, index=index)
        assert "Join" not in get_physical_plan(result)
        assert result.first().kept_text == expected_text
    with pytest.raises(ValueError, match="at least 2"):
        with_shared_lines_dropped(new_docs, 1, index=index)


def test_input_is_unchanged_when_empty_or_without_shared_lines(spark):
    assert (
        with_shared_lines_dropped(make_documents_df(spark, [(1, "a\nb")]))
        .first()
        .kept_text
        == "a\nb"
    )
    assert with_shared_lines_dropped(make_documents_df(spark, [])).collect() == []
