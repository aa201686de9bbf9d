"""Tests for panel operators against Python reference implementations, with and without hot-key slicing."""

from __future__ import annotations

import random
import statistics
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, desc, stddev, struct

from panelmend.operators import impute, tables
from panelmend.operators.components import link_clusters
from panelmend.operators.joins import join_dimension
from panelmend.operators.panel import Panel, group_transform
from panelmend.operators.statistics import group_median, group_mode
from tests.made_up import make_df
from tests.support import assert_same_rows, to_rows

PANEL_SCHEMA = "key string, time long, value double"
KEYS = st.sampled_from(["hot", "hot", "hot", "a", "b", None])
VALUES = st.none() | st.integers(-3, 6).map(lambda number: number / 2)
# Generate runs of repeated values so that null gaps can span multiple slices.
PANELS = st.lists(
    st.tuples(KEYS, VALUES, st.integers(1, 9)), min_size=15, max_size=30
).map(
    lambda runs: [
        (key, time, value)
        for time, (key, value) in enumerate(
            run[:2] for run in runs for _ in range(run[2])
        )
    ]
)


def make_shuffled_df(spark, rows, schema=PANEL_SCHEMA):
    return make_df(spark, random.Random(0).sample(rows, len(rows)), schema)


def histories(rows):
    grouped = defaultdict(list)
    for key, time, value in rows:
        grouped[time if key is None else key].append((time, value))
    return [tuple(zip(*history)) for history in grouped.values()]


def drop_nulls(values):
    return [value for value in values if value is not None]


def first_non_null(*values):
    return next(iter(drop_nulls(values)), None)


def mode(values):
    return min(statistics.multimode(drop_nulls(values)), default=None)


def median(values):
    return statistics.median(drop_nulls(values)) if drop_nulls(values) else None


def interpolate(values, index):
    non_null_indices = [i for i, value in enumerate(values) if value is not None]
    return (
        float(np.interp(index, non_null_indices, drop_nulls(values)))
        if non_null_indices
        else None
    )


@given(rows=PANELS)
def test_imputation_matches_brute_force(any_spark, rows):
    operators = {
        "forward": (
            impute.forward_fill,
            lambda values, i: first_non_null(*values[i::-1]),
        ),
        "backward": (
            impute.backward_fill,
            lambda values, i: first_non_null(*values[i:]),
        ),
        "carried": (
            impute.carry_fill,
            lambda values, i: first_non_null(*values[i::-1], *values[i:]),
        ),
        "linear": (impute.interpolate_linear, interpolate),
        "median": (
            impute.median_fill,
            lambda values, i: first_non_null(values[i], median(values)),
        ),
        "mode": (
            impute.mode_fill,
            lambda values, i: first_non_null(values[i], mode(values)),
        ),
        "overwritten": (impute.mode_overwrite, lambda values, i: mode(values)),
    }
    panel = Panel.of(make_shuffled_df(any_spark, rows), "key", "time").with_columns(
        dict.fromkeys(operators, col("value"))
    )
    panel = panel.transform({column: rule for column, (rule, _) in operators.items()})
    expected = [
        (time, *[brute_force(values, index) for _, brute_force in operators.values()])
        for times, values in histories(rows)
        for index, time in enumerate(times)
    ]
    assert panel.to_df().columns == ["key", "time", "value", *operators]
    assert_same_rows(panel.to_df().drop("key", "value"), expected)


@given(rows=PANELS)
def test_modes_and_medians_per_key_match_brute_force(any_spark, rows):
    groups = {
        key: [value for row_key, _, value in rows if row_key == key]
        for key, _, _ in rows
    }
    df = make_shuffled_df(any_spark, rows)
    modes = [
        (key, len(values), mode(values), drop_nulls(values).count(mode(values)))
        for key, values in groups.items()
    ]
    assert_same_rows(group_mode(df, "key", "value"), modes)
    assert_same_rows(
        group_median(df, "key", "value"),
        [(key, median(values)) for key, values in groups.items()],
    )


@pytest.mark.parametrize("size", [40, 41])
def test_group_median_handles_hot_key_with_many_distinct_values(skewed_spark, size):
    rows = [
        (key, time, float(time**2)) for key in ("hot", None) for time in range(size)
    ]
    expected = statistics.median(float(time**2) for time in range(size))
    assert_same_rows(
        group_median(make_shuffled_df(skewed_spark, rows), "key", "value"),
        [("hot", expected), (None, expected)],
    )


def test_group_median_is_exact_for_narrow_and_wide_value_ranges(skewed_spark):
    rng = random.Random(9)
    groups = {
        "neighbouring doubles": [1 + step * 2.0**-52 for step in range(31)],
        "narrow": [-1e6 - rng.random() for _ in range(200)],
        "wide": [
            sign * 10.0**power for sign in (1, 1, -1) for power in range(-300, 300, 25)
        ]
        + [0.0, float("inf")],
        "two heaps": [-5.0] * 20 + [1e-9] * 20,
    }
    rows = [(key, 0, value) for key, values in groups.items() for value in values]
    medians = group_median(
        make_shuffled_df(skewed_spark, rows), "key", "value"
    ).collect()
    assert dict(medians) == {
        key: statistics.median(values) for key, values in groups.items()
    }


@given(rows=PANELS)
def test_table_wide_operators_match_brute_force(any_spark, rows):
    values = [value for _, _, value in rows]
    df = make_shuffled_df(any_spark, rows)
    filled_rows = [(key, time, first_non_null(*values[time:])) for key, time, _ in rows]
    assert_same_rows(impute.table_backward_fill(df, "time", "value"), filled_rows)
    sorted_rows = sorted(rows, key=lambda row: (row[2] is None, row[2] or 0, row[1]))
    assert_same_rows(
        tables.number_rows(df, ["value", "time"], "n"),
        [(*row, n) for n, row in enumerate(sorted_rows, 1)],
    )


@pytest.mark.parametrize("key", ["key", ()])
def test_custom_transform_can_combine_group_and_running_aggregates(any_spark, key):
    rows = [
        (["hot", "hot", "a", None][time % 4], time, float(time % 7))
        for time in range(60)
    ]

    def compute_stats(value, history):
        return struct(
            value - history.whole(avg(value)),
            history.so_far(value, F.sum),
            history.position(),
            history.previous(value),
            history.median(value) + history.mode(value),
        )

    result_df = group_transform(
        make_shuffled_df(any_spark, rows), key, "time", {"value": compute_stats}
    )
    expected = [
        (
            time,
            value - statistics.mean(values),
            total,
            position,
            previous,
            median(values) + mode(values),
        )
        for times, values in histories(
            rows if key else [("all", *row[1:]) for row in rows]
        )
        for position, (time, value, total, previous) in enumerate(
            zip(times, values, accumulate(values), (None, *values)), 1
        )
    ]
    assert_same_rows(result_df.select("time", "value.*"), expected)


def test_running_aggregates_are_independent_of_slicing(any_spark):
    values = [
        None if time % 5 == 0 or 20 < time < 30 else float(time % 7)
        for time in range(60)
    ]
    panel = Panel.of(
        make_shuffled_df(any_spark, [("hot", *row) for row in enumerate(values)]),
        "key",
        "time",
    )
    aggregates = {"count": count, "mean": avg, "least": F.min}
    result = panel.derive(
        lambda history: {
            name: history.so_far(col("value"), f) for name, f in aggregates.items()
        }
    )
    prefixes = [drop_nulls(values[: time + 1]) for time in range(60)]
    expected = [
        (n, len(prefix), np.mean(prefix) if prefix else None, min(prefix, default=None))
        for n, prefix in enumerate(prefixes)
    ]
    assert_same_rows(result.to_df().select("time", *aggregates), expected)
    with pytest.raises(ValueError, match="running figure"):
        panel.transform({"value": lambda value, history: history.so_far(value, stddev)})


def test_group_level_rules_do_not_require_ordering(any_spark):
    rows = (
        [("hot", 0, 2.0)] * 30
        + [("hot", 0, None), ("a", 0, None)]
        + [(None, 0, 1.0), (None, 0, None)] * 15
    )
    df = make_shuffled_df(any_spark, rows)
    assert_same_rows(
        group_transform(df, "key", None, {"value": impute.median_fill}),
        [rows[0], *rows[:30], *rows[31:]],
    )
    with pytest.raises(ValueError, match="need an order"):
        group_transform(df, "key", None, {"value": impute.forward_fill})


def test_repair_spikes_replaces_only_values_above_threshold(any_spark):
    inlier_rows = (
        [("a", 2, 0.5)] * 8
        + [("a", 3, 0.25)] * 7
        + [("a", 30, 10.0), ("a", None, None), (None, 99, 99.0)]
    )
    df = make_shuffled_df(any_spark, [*inlier_rows, ("a", 31, 10.5)])
    repaired_df = impute.repair_spikes(
        df, "key", ["time", "value"], impute.times_usual_level
    )
    assert_same_rows(
        repaired_df, [("a", 2, 0.5, 2), *[(*row, 0) for row in inlier_rows]]
    )


def test_top_n_per_group_supports_large_n(spark):
    df = spark.range(30_000, numPartitions=3).withColumn("key", col("id") % 2)
    top_df = tables.top_n_per_group(df, "key", [desc("id")], 5_000)
    assert_same_rows(
        top_df,
        [
            (row_id, row_id % 2, 15_000 - row_id // 2)
            for row_id in range(20_000, 30_000)
        ],
    )


def test_rows_with_partially_null_composite_key_are_not_grouped(any_spark):
    rows = [
        ("x", part, time, float(time) if time == 0 else None)
        for part in (1, None)
        for time in range(20)
    ]
    panel = Panel.of(
        make_shuffled_df(
            any_spark, rows, "key string, part int, time long, value double"
        ),
        ["key", "part"],
        "time",
    )
    expected = [
        (key, part, time, 0.0 if part else value) for key, part, time, value in rows
    ]
    assert_same_rows(panel.transform({"value": impute.forward_fill}).to_df(), expected)


def test_duplicate_rows_get_distinct_positions(any_spark):
    panel = Panel.of(
        make_df(any_spark, [("hot", 1, 1.0)] * 50, PANEL_SCHEMA), "key", "time"
    )
    panel = panel.derive(lambda history: {"n": history.position()})
    assert sorted(row.n for row in panel.to_df().collect()) == list(range(1, 51))


def test_latest_per_key_returns_entire_row_and_defaults_to_nulls_last(spark):
    df = make_df(
        spark,
        [("a", 1, 1.0), ("a", 2, None), ("b", None, 3.0), ("b", 9, 4.0)],
        PANEL_SCHEMA,
    )
    assert_same_rows(
        tables.latest_per_key(df, "key", "time"), [("a", 2, None), ("b", None, 3.0)]
    )
    assert_same_rows(
        tables.latest_per_key(df, "key", "time", nulls_last=False),
        [("a", 2, None), ("b", 9, 4.0)],
    )


@pytest.mark.parametrize(
    "numbers", [(-1, 0, 1), (2, 7, 2**40)], ids=["without gaps", "with gaps"]
)
def test_row_numbers_are_consecutive_across_sources(spark, numbers):
    rows = [("test", 5), ("test", 6), *(("train", row_no) for row_no in numbers)]
    numbered_df = tables.number_stacked_rows(
        make_shuffled_df(spark, rows, "src string, row_no long"), "src", "row_no", "n"
    )
    assert_same_rows(
        numbered_df, [(*row, position) for position, row in enumerate(rows, 1)]
    )


def test_sorting_puts_nulls_last(spark):
    rows = [("a", 1, 0.0), ("a", None, 0.0), ("b", 0, 0.0), (None, 0, 0.0)]
    assert (
        to_rows(tables.sort_panel(make_shuffled_df(spark, rows), "key", "time")) == rows
    )


def test_rename_columns_allows_swaps_and_rejects_duplicates(spark):
    df = make_df(spark, [], PANEL_SCHEMA)
    assert tables.rename_columns(df, {"key": "time", "time": "key"}).columns == [
        "time",
        "key",
        "value",
    ]
    with pytest.raises(ValueError, match="repeat"):
        tables.rename_columns(df, {"key": "Value"})


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_join_dimension_matches_plain_join(any_spark, how):
    fact_df = make_df(
        any_spark,
        [(key,) for key in [1] * 40 + [7] * 30 + [None] * 20 + [2, 3]],
        "key long",
    )
    dimension_df = make_df(
        any_spark, [(1, "one"), (2, "two"), (4, "four")], "key int, name string"
    )
    assert_same_rows(
        join_dimension(fact_df, dimension_df, "key", how),
        fact_df.join(dimension_df, "key", how),
    )


def test_connected_components_match_brute_force_on_chain_hub_and_isolated_nodes(
    any_spark,
):
    rng = random.Random(3)
    chain = rng.sample(range(60), 60)
    edges = [
        (entity, f"link {position + offset}")
        for position, entity in enumerate(chain)
        for offset in (0, 1)
    ]
    edges += [(entity, "hub") for entity in range(100, 140)] + [
        (200, None),
        (201, None),
        (None, "hub"),
        (None, "link 1"),
    ]
    edges += [(rng.randrange(300, 340), str(rng.randrange(40))) for _ in range(50)]

    labels = {entity: entity for entity, _ in edges if entity is not None}
    pairs = [
        (a, b) for a, x in edges for b, y in edges if None not in (a, b, x) and x == y
    ]
    while unconverged_pairs := [(a, b) for a, b in pairs if labels[a] > labels[b]]:
        labels |= {a: labels[b] for a, b in unconverged_pairs}
    sizes = Counter(labels.values())

    clusters_df = link_clusters(
        make_df(any_spark, edges, "entity long, shared string"), "entity", "shared"
    )
    assert_same_rows(
        clusters_df,
        [(entity, cluster, sizes[cluster]) for entity, cluster in labels.items()],
    )
