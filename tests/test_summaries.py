"""Tests comparing summaries with hand-computed values and sketches with exact results."""

from __future__ import annotations

import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql.functions import col

from panelmend.operators import profiling, sketches, summaries
from panelmend.operators.backtest import backtest_fills
from panelmend.operators.panel import Panel
from tests.made_up import make_df
from tests.support import assert_same_rows


def test_totals_count_each_entity_once(spark):
    df = make_df(
        spark,
        [("Good", "x", 100.0)] * 3 + [("Good", "y", 200.0), (None, None, None)],
        "class string, key string, income double",
    )
    assert_same_rows(summaries.count_distinct_entities(df, "key"), [(5, 2)])
    assert_same_rows(
        summaries.mean_by_category(df, "class", "income"),
        [("Good", 125.0), (None, None)],
    )
    expected = [
        ("Good", 125.0, 500.0, 2, 150.0, 300.0),
        (None, None, None, 0, None, None),
    ]
    assert_same_rows(
        summaries.entity_grain_totals(df, "class", "income", "key"), expected
    )


def test_histogram_keeps_empty_bins_and_includes_upper_bound(spark):
    df = make_df(
        spark, [(value,) for value in (19, 20, 24, 30, 35, 36, None)], "x long"
    )
    assert_same_rows(
        summaries.histogram(df, col("x"), 20, 35, 5),
        [(20, 25, 2), (25, 30, 0), (30, 35, 2)],
    )


def test_backtest_scores_interpolation_best_on_linear_trend(any_spark):
    rows = [("rising", month, 10 * month) for month in range(1, 21)] + [
        ("alone", 1, 5),
        (None, 1, 5),
        (None, 2, 6),
    ]
    panel = Panel.of(
        make_df(any_spark, rows, "key string, month int, x long"), "key", "month"
    )
    expected = [
        ("x", "carry_fill", 20, 10.0, 0.0),
        ("x", "interpolate_linear", 20, 1.0, 0.9),
    ]
    assert_same_rows(backtest_fills(panel, ["x"]), expected)


def test_correlation_with_constant_column_is_null(spark):
    df = make_df(
        spark,
        [(1.0, 6.0, 0.1), (2.0, 4.0, 0.1), (3.0, 2.0, 0.1), (9.0, None, 0.1)] * 7,
        "a double, b double, c double",
    )
    expected = [("a", "b", 21, -1.0), ("a", "c", 28, None), ("b", "c", 21, None)]
    assert_same_rows(summaries.pairwise_correlations(df, df.columns), expected)


def test_sigma_clipping_matches_brute_force_with_extreme_outliers(spark):
    rng = random.Random(2)
    values = (
        [rng.gauss(1e6, 1) for _ in range(500)]
        + [1e6 + 5**power for power in range(1, 9)]
        + [1e40]
    )
    inliers, passes = np.array(values), 0
    while not (
        in_bounds := np.abs(inliers - inliers.mean()) <= 3 * inliers.std()
    ).all():
        inliers, passes = inliers[in_bounds], passes + 1
    df = make_df(
        spark,
        [(value, 0.1, None) for value in values],
        "spiky double, constant double, unknown double",
    )
    expected = [
        (
            "spiky",
            passes,
            len(inliers),
            len(values) - len(inliers),
            float(inliers.min()),
            float(inliers.max()),
            float(inliers.mean()),
        ),
        ("constant", 0, len(values), 0, 0.1, 0.1, 0.1),
    ]
    assert_same_rows(
        profiling.compute_sigma_clipped_bounds(
            df, {name: col(name) for name in df.columns}
        ),
        expected,
    )


def test_approx_distinct_is_within_tolerance_at_every_rollup_level(spark):
    rng = random.Random(4)
    rows = [
        (
            rng.choice(["x", "y", None]),
            rng.choice(["May", None]),
            str(rng.randrange(20_000)),
        )
        for _ in range(60_000)
    ]
    rows += [("rare", "May", ""), ("rare", "May", None)]
    keys_by_group = defaultdict(list)
    for group, month, key in rows[:-1]:
        for rollup_group in ((group, month, 0), (group, None, 1), (None, None, 2)):
            keys_by_group[rollup_group].append(key)
    estimates = sketches.approx_distinct_rollup(
        make_df(spark, rows, "g string, m string, key string"), ["g", "m"], "key"
    ).collect()
    assert Counter(row[:3] for row in estimates) == Counter(list(keys_by_group))
    for row in estimates:
        assert row.n_rows == len(keys_by_group[row[:3]])
        assert abs(row.approx_entities / len(set(keys_by_group[row[:3]])) - 1) < 0.03


def test_approx_percentiles_have_bounded_rank_error(spark):
    rng = random.Random(5)
    values = [
        rng.choice([7.0, rng.lognormvariate(0, 3), rng.gauss(0, 1)])
        for _ in range(50_000)
    ]
    df = make_df(
        spark, [(value, None) for value in values + [None]], "x double, unknown double"
    )
    estimates = sketches.approx_percentiles(
        df, {name: col(name) for name in df.columns}, [1, 50, 75, 99]
    ).collect()
    assert [row[2:] for row in estimates if row.column_name == "unknown"] == [
        (0, None)
    ] * 4
    values.sort()
    for row in (row for row in estimates if row.column_name == "x"):
        assert row.n_values == len(values) and row.estimate in values
        assert (
            bisect_left(values, row.estimate) - 50
            <= row.pct * 500
            <= bisect_right(values, row.estimate) + 50
        )


def test_approx_frequent_values_finds_heavy_hitters_in_high_cardinality_column(spark):
    true_counts = {
        "pool": 30_000,
        "just enough": 500,
        "": 700,
        "too rare": 249,
        None: 9_000,
    }
    values = list(Counter(true_counts).elements())
    values += map(str, range(100_000 - len(values)))
    random.Random(6).shuffle(values)
    estimates = sketches.approx_frequent_values(
        make_df(spark, [(value,) for value in values], "key string"), ["key"], 0.005
    ).collect()
    assert {row.value for row in estimates} == {"pool", "just enough", ""}
    assert all(
        row.total_rows == 100_000
        and abs(row.approx_rows - true_counts[row.value]) < 125
        for row in estimates
    )
