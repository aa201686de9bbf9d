"""Tests for the Jaccard join against a brute-force all-pairs comparison."""

from __future__ import annotations

import itertools
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from panelmend.llm import jaccard_join
from panelmend.llm.arrays import RaggedArray
from panelmend.llm.jaccard_join import drop_near_duplicates, jaccard_groups
from panelmend.llm.rare_prefixes import JaccardThreshold
from panelmend.llm.shingles import count_overlaps, build_shingle_sets
from panelmend.llm.tasks import map_groups
from tests.llm.corpus import (
    many_examples,
    random_prose,
    make_documents_df,
    count_rows,
    tricky_text,
    with_edge_case_rows,
)


def shingles(text: str | None, n_words: int) -> set[tuple]:
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + n_words])
        for start in range(max(len(words) - n_words + 1, bool(words)))
    }


def brute_force_groups(documents, similarity):
    sets = [shingles(text, similarity.n_words) for _, text in documents]
    labels, n_links = list(range(len(sets))), Counter()
    for i, j in itertools.combinations(range(len(sets)), 2):
        if sets[i] and 100 * len(sets[i] & sets[j]) >= similarity.percent * len(
            sets[i] | sets[j]
        ):
            n_links.update([i, j])
            labels = [labels[i] if label == labels[j] else label for label in labels]
    for row, (doc_id, _) in enumerate(documents):
        ids = [
            member_id
            for (member_id, _), label in zip(documents, labels)
            if label == labels[row] and member_id is not None
        ]
        yield doc_id, len(sets[row]), min(ids, default=None), n_links[row]


def make_edit_chains(seed: int) -> list[str]:
    """Generate clusters in which each text is a small edit of an earlier one, so many pairs lie near the threshold."""
    rng, texts = random.Random(seed), []
    for cluster_id, (n_words, n_members) in enumerate(
        [(4, 6), (12, 10), (40, 25), (90, 40), (300, 12)]
    ):
        members = [random_prose(cluster_id, n_words).split()]
        for edit in range(n_members):
            words = list(rng.choice(members[-4:]))
            position = rng.randrange(n_words)
            words[position : position + rng.randint(0, 2)] = [
                f"edit{edit}"
            ] * rng.randint(0, 1)
            members.append(words)
        texts += map(" ".join, members)
    rng.shuffle(texts)
    return texts


def make_near_duplicates(n_copies: int) -> list[str]:
    """Generate `n_copies` variants of one text, each with a single word replaced."""
    words = random_prose(80, 200).split()
    return [
        " ".join([*words[: i % 200], f"edit{i}", *words[i % 200 + 1 :]])
        for i in range(n_copies)
    ]


@pytest.fixture
def rows_in_tiles(monkeypatch) -> list[int]:
    """Record the number of rows that each pass of the join shuffles to tile pairs."""
    counts = []

    def spy_map_groups(df, *args):
        counts.append(df.count())
        return map_groups(df, *args)

    monkeypatch.setattr(jaccard_join, "map_groups", spy_map_groups)
    return counts


@many_examples
@given(
    st.lists(tricky_text | st.text("aA b\n", max_size=40), max_size=5),
    st.integers(1, 5),
)
def test_hashing_shingles_preserves_intersection_sizes(texts, n_words):
    hashed = [
        set(hashes.tolist())
        for hashes in build_shingle_sets(pa.array(texts, pa.string()), n_words)
    ]
    unhashed = [shingles(text, n_words) for text in texts]
    assert [len(a & b) for a in hashed for b in hashed] == [
        len(a & b) for a in unhashed for b in unhashed
    ]


@pytest.mark.parametrize(("n_left", "first_right"), [(120, 0), (50, 50)])
def test_overlap_counts_match_matrix_product_with_sparse_and_dense_columns(
    n_left, first_right
):
    matrix = np.random.default_rng(1).random((120, 400)) < np.geomspace(0.002, 0.9, 400)
    sets = RaggedArray.of_lengths(
        np.nonzero(matrix)[1].astype(np.uint64), matrix.sum(axis=1)
    )
    actual = count_overlaps(sets, n_left, first_right)
    expected = matrix[:n_left].astype(int) @ matrix[first_right:].T
    is_distinct_pair = np.arange(n_left)[:, None] != np.arange(first_right, 120)
    assert (actual == expected)[is_distinct_pair].all()


@pytest.mark.parametrize(
    ("session", "similarity", "tile_rows"),
    [
        ("spark", JaccardThreshold(3, 90), 1024),
        ("large_spark", JaccardThreshold(5, 80), 4),
        ("spark", JaccardThreshold(1, 50, 0), 7),
    ],
)
def test_groups_and_links_match_brute_force_on_edge_cases(
    request, session, similarity, tile_rows
):
    long_text = random_prose(50, 30_000)
    shared_prefix_texts = [
        f"{random_prose(60, 80)} {random_prose(seed, seed - 60)}"
        for seed in range(61, 90)
    ]
    documents = with_edge_case_rows(
        [
            *make_edit_chains(tile_rows),
            *shared_prefix_texts,
            long_text,
            long_text[9000:],
            *["same text"] * 30,
        ]
    )
    groups = jaccard_groups(
        make_documents_df(request.getfixturevalue(session), documents),
        similarity,
        tile_rows=tile_rows,
    )
    assert Counter(map(tuple, groups.collect())) == Counter(
        brute_force_groups(documents, similarity)
    )


def test_deduplication_keeps_one_row_per_group(spark):
    def make_range_text(start, stop):
        return " ".join(map(str, range(start, stop)))

    chain = [
        (5, make_range_text(0, 9)),
        (3, make_range_text(0, 10)),
        (4, make_range_text(1, 10)),
    ]
    below_threshold = [(6, make_range_text(20, 28)), (7, make_range_text(20, 29))]
    edge_cases = [
        (8, "twice"),
        (8, "twice"),
        (8, "Twice"),
        (None, "twice"),
        (None, "no id"),
        (None, "no id"),
    ]
    docs = make_documents_df(
        spark, [*chain, *below_threshold, *edge_cases, (9, None), (9, None), (10, " ")]
    )
    deduplicated = drop_near_duplicates(docs, JaccardThreshold(n_words=1, percent=90))
    assert deduplicated.columns == docs.columns
    assert count_rows(deduplicated, "doc_id") == Counter(
        [(3,), (6,), (7,), (8,), (None,), (9,), (9,), (10,)]
    )


def test_skipping_links_in_dense_cluster_preserves_components(spark):
    cluster = [
        f"{random_prose(70, 200)} {random_prose(seed, seed % 23)}"
        for seed in range(100, 160)
    ]
    near_duplicates = [f"{text} again" for text in cluster[::3]]
    documents = list(enumerate([*make_edit_chains(1), *cluster, *near_duplicates]))
    deduplicated = drop_near_duplicates(
        make_documents_df(spark, documents), JaccardThreshold(3, 90), tile_rows=2
    )
    components = {
        component
        for _, _, component, _ in brute_force_groups(documents, JaccardThreshold(3, 90))
    }
    assert count_rows(deduplicated, "doc_id") == Counter(
        (component,) for component in components
    )


def test_deduplicating_large_cluster_limits_row_replication(spark, rows_in_tiles):
    deduplicated = drop_near_duplicates(
        make_documents_df(spark, list(enumerate(make_near_duplicates(800)))),
        tile_rows=20,
    )
    assert count_rows(deduplicated, "doc_id") == Counter([(0,)])
    assert sum(rows_in_tiles) < 4 * 800


def test_counting_links_in_large_cluster_limits_row_replication(spark, rows_in_tiles):
    groups = jaccard_groups(
        make_documents_df(spark, list(enumerate(make_near_duplicates(800)))),
        JaccardThreshold(3, 90),
        tile_rows=20,
    )
    assert Counter((row.component_id, row.n_links) for row in groups.collect()) == {
        (0, 799): 800
    }
    assert sum(rows_in_tiles) < 4 * 800


def test_templated_texts_below_threshold_skip_all_pairs_comparison(
    spark, rows_in_tiles
):
    documents = [
        (doc_id, f"{random_prose(80, 200)} {random_prose(1000 + doc_id, 20)}")
        for doc_id in range(800)
    ]
    groups = jaccard_groups(
        make_documents_df(spark, documents), JaccardThreshold(3, 90), tile_rows=20
    )
    assert sorted((row.component_id, row.n_links) for row in groups.collect()) == [
        (n, 0) for n in range(800)
    ]
    assert 800 < sum(rows_in_tiles) < 4 * 800


@pytest.mark.parametrize(
    "similarity", [JaccardThreshold(1, 80), JaccardThreshold(3, 70)]
)
def test_dense_cluster_with_outliers_and_duplicates_matches_brute_force(
    spark, similarity
):
    rng, texts = random.Random(5), []
    for i in range(150):
        words = [f"word{position}" for position in range(90)]
        for position in rng.sample(range(80), i % 13):
            words[position] = rng.choice(
                ["", f"own{i}at{position}", f"shared{position}"]
            )
        tail = f"joint{i // 3}" if i > 100 else f"lone{i}"
        words += [
            f"{tail}at{position}" for position in range(rng.choice([0, 0, 9, 14, 20]))
        ]
        texts += [" ".join(words)] * (1 + (i % 7 == 0))
    documents = list(enumerate(texts))
    groups = jaccard_groups(
        make_documents_df(spark, documents), similarity, tile_rows=8
    )
    assert Counter(map(tuple, groups.collect())) == Counter(
        brute_force_groups(documents, similarity)
    )


def test_empty_input_returns_no_groups(spark):
    assert jaccard_groups(make_documents_df(spark, [])).collect() == []
