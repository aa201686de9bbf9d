"""Hand-computed examples for reports and checks, covering ties, nulls and boundary values. All rows are synthetic."""

from __future__ import annotations

import math
from datetime import date, datetime
from functools import partial

import pytest
from pyspark.sql.functions import coalesce, col, lit

from panelmend.catalog import get_all_queries
from panelmend.operators import impute, summaries
from panelmend.operators.panel import group_transform
from panelmend.plans import schema
from panelmend.plans.inputs import TABLE_SCHEMAS
from panelmend.plans.schema import (
    CARDS,
    CUSTOMER,
    DEBT,
    DELAY,
    INCOME,
    LATE_PAYMENTS,
    LOAN_TYPE,
    SCORE,
)
from tests.made_up import HEADER, make_df, write_tables
from tests.support import assert_same_rows


@pytest.fixture
def run(spark, tmp_path):
    def run_query(name, **tables):
        return get_all_queries()[name](
            spark, write_tables(tmp_path, dict.fromkeys(TABLE_SCHEMAS, []) | tables)
        )

    return run_query


def rows(columns: str, *values: tuple) -> list[dict]:
    """Build row dicts for the space-separated columns, with sequential `row_no` and `line_id` values."""
    return [
        {"row_no": n, "line_id": n} | dict(zip(columns.split(), row, strict=True))
        for n, row in enumerate(values)
    ]


LABELS = rows(
    "customer_id month_name credit_score",
    ("a", "January", "Good"),
    ("a", "February", "Standard"),
    ("a", "February", "Good"),
    ("a", "March", "Poor"),
    ("b", "December", "Good"),
    ("b", "January", "Standard"),
    ("b", "February", None),
    ("b", "March", "Good"),
    (None, "January", "Good"),
    (None, "February", "Poor"),
)


def test_dashboard_breaks_ties_and_weights_customers_by_row_count(run):
    columns = "customer_id annual_income credit_score"
    train = rows(
        columns,
        ("a", "100_", "Poor"),
        ("a", "90", "Good"),
        ("b", "10.125", "Good"),
        (None, "7", "Poor"),
    )
    result = run(
        "score_dashboard",
        credit_train=train,
        credit_test=rows("customer_id", ("a",), ("c",)),
    )
    expected_good = ("Good", 4, 2, 3, 2 / 3, (3 * 90 + 10.12) / 4)
    assert_same_rows(
        result,
        [expected_good, ("Poor", 1, 0, 3, 0.0, 7.0), (None, 1, 1, 3, 1 / 3, None)],
    )


def test_transitions_use_last_label_per_month_and_require_consecutive_months(run):
    expected = [("Good", "Good", 1, 1, 0.5), ("Good", "Poor", 1, 1, 0.5)]
    assert_same_rows(run("score_transitions", credit_train=LABELS), expected)


def test_projected_share_halves_each_month_at_fifty_percent_retention(run):
    shares = [
        {"Good": 0.5 ** (step + 1), "Standard": 0.0, "Poor": 1 - 0.5 ** (step + 1)}
        for step in range(13)
    ]
    expected = [
        (step, *item)
        for step, month_shares in enumerate(shares)
        for item in month_shares.items()
    ]
    assert_same_rows(run("score_share_projection", credit_train=LABELS), expected)


def test_deciles_break_ties_by_customer_and_exclude_invalid_incomes(run):
    included = [
        ("b", 1.0, 2.0, "Poor"),
        ("a", 5.0, None, "Good"),
        ("a", 2.0, 10.0, None),
        ("c", 0.0, 1.0, "poor"),
    ]
    excluded = [
        ("d", 1.0, 0.0, "Poor"),
        ("e", None, 5.0, "Poor"),
        (None, 1.0, 1.0, "Poor"),
    ]
    banking = rows(f"{CUSTOMER} {DEBT} {INCOME} {SCORE}", *included, *excluded)
    result = run("debt_to_income_deciles", prior_banking=banking)
    assert_same_rows(
        result,
        [
            (1, 1, 0.0, 0.0, 0.0, 0.0),
            (4, 1, 0.5, 0.5, 0.5, 0.0),
            (7, 1, 0.5, 0.5, 0.5, 1.0),
        ],
    )


def test_streaks_start_at_thirty_days_and_end_at_a_gap(run):
    delays = {
        "January": 30,
        "February": 45,
        "March": 29,
        "April": 31,
        "May": None,
        "June": 60,
        "December": 30,
    }
    records = [("a", *month_delay) for month_delay in delays.items()]
    records += [("a", "February", 45), ("a", "February", 0), (None, "May", 99)]
    result = run(
        "delinquency_streaks", prior_banking=rows(f"{CUSTOMER} mes {DELAY}", *records)
    )
    assert_same_rows(
        result,
        [
            ("a", 1, 2, 2, 45),
            ("a", 4, 4, 1, 31),
            ("a", 6, 6, 1, 60),
            ("a", 12, 12, 1, 30),
        ],
    )


def test_loan_type_mix_counts_occurrences_rows_and_customers_separately(run):
    records = [("a", "Car, Car, and Boat", "Good")] * 2 + [
        (None, " and  and Car,,No Loan", None),
        ("b", None, "Good"),
    ]
    result = run(
        "loan_type_mix", prior_banking=rows(f"{CUSTOMER} {LOAN_TYPE} {SCORE}", *records)
    )
    assert_same_rows(
        result,
        [
            ("Car", "Good", 4, 2, 1),
            ("Boat", "Good", 2, 2, 1),
            ("and Car", None, 1, 1, 0),
        ],
    )


def test_header_drift_expects_no_score_in_test_files(run):
    day = date(2026, 1, 5)
    headers = {
        "test": [*HEADER, "ID"],
        "train": HEADER[:-1],
        "other": [HEADER[1], HEADER[0], *HEADER[2:], " Age", ""],
    }
    lines = rows(
        "download_date file_name line_text",
        *[(day, name, ",".join(cols)) for name, cols in headers.items()],
    )
    expected = [
        (day, "test", 29, [], ["credit_score"], False),
        (day, "train", 27, ["credit_score"], [], False),
        (day, "other", 30, [], ["", " age"], True),
    ]
    assert_same_rows(run("header_drift_report", landing_lines=lines), expected)


def test_score_history_orders_by_change_time_and_allows_zero_length_periods(run):
    day1 = datetime(2026, 1, 1)
    day2 = datetime(2026, 1, 2)
    updates = [
        (4, day2, "Good"),
        (3, day2, "Poor"),
        (1, day1, "Good"),
        (1, day1, "Good"),
        (2, day1, "Good"),
    ]
    updates += [(5, None, "Poor"), (6, day2, None)]
    feed = rows(
        "update_id changed_at credit_score customer_id",
        *[(*update, "a") for update in updates],
    )
    expected = [
        (1, "Good", day1, day2, False, 2),
        (2, "Poor", day2, day2, False, 1),
        (3, "Good", day2, None, True, 1),
    ]
    assert_same_rows(
        run("customer_score_history", credit_updates=feed),
        [("a", *period) for period in expected],
    )


def test_release_checks_pass_at_the_bounds_and_fail_on_nulls(run):
    columns = f"{CUSTOMER} mes {CARDS} {LATE_PAYMENTS} {DELAY} {schema.LOANS} {LOAN_TYPE} {schema.INSTALMENT}"
    valid = ("a", "May", 10, 28, 0, 0, "No Loan", 0.0)
    invalid = (None, None, 11, None, None, 0, "No Loan", None)
    customers = rows(f"{CUSTOMER} {schema.AGE}", ("a", 56), ("b", 57), ("c", None))
    result = run(
        "silver_release_checks",
        prior_personal=customers,
        prior_banking=rows(columns, valid, valid, invalid),
    )
    failed_once = (
        "known_customer",
        "known_month",
        "card_range",
        "late_range",
        "no_loan_rule",
        "one_row_per_month",
    )
    expected = [
        ("age_range", 3, 2, False),
        ("has_records", 3, 2, False),
        ("delay_not_negative", 3, 0, True),
    ]
    assert_same_rows(result, expected + [(name, 3, 1, False) for name in failed_once])


def test_drift_is_zero_within_a_bucket_and_buckets_nulls_separately(run):
    columns = "credit_mix credit_utilization_ratio num_credit_inquiries"
    tables = {
        "credit_train": rows(columns, ("Good", "4.9", "95")),
        "credit_test": rows(columns, (None, "5", "1e3")),
    }
    drifted = [
        (name, 2, math.log(3), 0.5)
        for name in ("credit_mix", "credit_utilization_ratio")
    ]
    stable = [
        (name, 1, 0.0, 0.0)
        for name in (
            "payment_behaviour",
            "payment_of_min_amount",
            "num_credit_inquiries",
        )
    ]
    assert_same_rows(run("train_test_drift", **tables), drifted + stable)


def test_conflicts_distinguish_ties_from_majorities(run):
    records = [
        ("a", "1-2", "4"),
        ("a", "12", "5"),
        ("a", "#", None),
        ("b", None, "4.0"),
        ("b", None, "+4"),
    ]
    result = run(
        "stable_field_conflicts",
        credit_train=rows("customer_id ssn interest_rate", *records, (None, "7", "9")),
    )
    all_null_fields = [
        (name, 0, 0, 2, 0, 0)
        for name in ("annual_income", "num_bank_accounts", "credit_score")
    ]
    assert_same_rows(
        result,
        [("ssn", 1, 0, 1, 1, 0), ("interest_rate", 1, 1, 0, 1, 1), *all_null_fields],
    )


def test_masked_median_fill_uses_only_donors_and_imputes_only_targets(any_spark):
    records = [
        ("a", 10.0, False),
        ("a", 20.0, True),
        ("a", 0.0, True),
        ("a", None, True),
        ("a", 0.0, None),
    ]
    df = make_df(
        any_spark,
        [*records * 3, ("b", 0.0, True), (None, None, True)],
        "key string, paid double, owes boolean",
    )
    is_paid = coalesce("paid", lit(0)) != 0
    rule = partial(
        impute.masked_median_fill,
        target=col("owes") & ~is_paid,
        donors=is_paid,
        default=-1,
    )
    expected = [*records[:2], *[("a", 15.0, True)] * 2, records[4]] * 3 + [
        ("b", -1.0, True),
        (None, -1.0, True),
    ]
    assert_same_rows(group_transform(df, "key", None, {"paid": rule}), expected)


def test_distribution_counts_entity_in_each_of_its_categories(spark):
    df = make_df(
        spark,
        [("x", "a"), ("x", "a"), ("x", "b"), ("y", "a"), (None, "c"), ("z", None)],
        "c string, k string",
    )
    expected = [
        ("x", 3, 2, 0.5),
        ("y", 1, 1, 0.25),
        (None, 1, 1, 0.25),
        ("z", 1, 0, 0.0),
    ]
    assert_same_rows(summaries.category_distribution(df, "c", "k"), expected)


def test_range_bounds_are_inclusive(spark):
    records = [
        ("a", 1, 20),
        ("a", 1, 20),
        ("a", None, 28),
        ("a", 2, 29),
        ("b", 1, 19),
        ("b", 2, None),
        (None, 1, 28),
    ]
    df = make_df(spark, records, "key string, month int, late int")
    profile = summaries.range_profile(
        df, "key", {"late": col("late")}, {"late": (20, 28)}
    )
    assert_same_rows(profile, [("late", 20, 2, 1, 28), ("late", 28, 2, 1, 28)])
    assert_same_rows(
        summaries.range_persistence(df, "key", col("late"), col("month"), 20, 28),
        [("a", 4, 3, 1)],
    )
