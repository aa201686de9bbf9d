"""Tests for customer history cleaning, with hand-computed expected values. All records are synthetic."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import col

from panelmend.functions.calendar import MONTHS
from panelmend.plans.cleaning import audit
from panelmend.plans.cleaning.repair import Profile, clean_records
from panelmend.plans.cleaning.snapshots import build_month_end_snapshots
from panelmend.plans.inputs import read_records
from panelmend.plans.refresh.silver import derive_silver_tables
from panelmend.plans.schema import (
    AGE,
    BALANCE,
    BANKING_COLUMNS,
    CREDIT_HISTORY,
    CUSTOMER,
    INSTALMENT,
    LATE_PAYMENTS,
    PANEL_NAMES,
    PANEL_SCHEMA,
    PERSONAL_TABLE,
    RAW_COLUMNS,
    SALARY,
    SCORE_CLASSES,
)
from panelmend.plans.statements import prepend_shared_ctes
from tests import made_up
from tests.made_up import make_df
from tests.support import assert_same_rows, get_physical_plan, run_sql

RECORD_COLUMNS = "src string, row_no long, " + ", ".join(
    f"{column} string" for column in RAW_COLUMNS
)

# Each case is (raw column, one customer's raw values in month order, expected cleaned values).
HISTORIES = [
    ("credit_score", ["b", "a", None], ["a", "a", "a"]),
    ("interest_rate", ["10", "9"], [9, 9]),
    ("interest_rate", [None, None], [None, None]),
    ("credit_mix", ["_", "Good"], ["Not Specific"] * 2),
    ("num_of_loan", [None, None, "2"], [0, 0, 0]),
    ("payment_behaviour", ["A", "B", "B", None], ["A", "B", "B", "B"]),
    ("payment_behaviour", [None], ["Low_spent_Small_value_payments"]),
    (
        "monthly_balance",
        ["10.01", "10.02", None],
        [10.01, 10.02, pytest.approx(10.015)],
    ),
    ("monthly_balance", [None, None], [0, 0]),
    ("num_credit_inquiries", [None, "5", None, "7", None], [5, 5, 5, 7, 7]),
    (
        "credit_history_age",
        [None, "0 Years 10 Months", None, None, "1 Year 4 Months", None],
        [10, 10, 12, 14, 16, 16],
    ),
    ("num_credit_card", ["2", "3", "920"], [2, 3, 2]),
    ("num_credit_card", ["3", "4", "-1"], [3, 4, 4]),
    ("num_credit_card", ["10", "11"], [10, 10]),
    ("age", ["1800", "30", "500", "31"], [30, 30, 30, 31]),
    ("age", ["56", "57"], [56, 56]),
    ("age", ["57", "57"], [0, 0]),
    ("num_of_delayed_payment", ["4", "3000", None, "7"], [4, 6, 6, 7]),
    ("num_of_delayed_payment", ["2", None, "8", "99"], [2, 2, 8, 2]),
    ("delay_from_due_date", ["-3", "4", None], [0, 4, None]),
]


def records(spark, rows):
    return make_df(
        spark,
        [{"src": "train", "row_no": row_no} | row for row_no, row in enumerate(rows)],
        RECORD_COLUMNS,
    )


def history(customer_id, column, values, **constant_columns):
    return [
        {
            "customer_id": customer_id,
            "month_name": month,
            "src": "test" if index >= 8 else "train",
            column: value,
        }
        | constant_columns
        for index, (month, value) in enumerate(zip(MONTHS, values))
    ]


def collect_cleaned_values(spark, rows, column, profile):
    return [
        row[column]
        for row in clean_records(records(spark, rows), profile, [column])
        .orderBy("row_no")
        .collect()
    ]


@pytest.fixture(scope="module")
def worked_records(spark):
    return records(
        spark,
        [
            row
            for case, (column, values, _) in enumerate(HISTORIES)
            for row in history(str(case), column, values)
        ],
    )


@pytest.fixture(scope="module")
def worked_panel(worked_records):
    return clean_records(worked_records).orderBy("row_no").collect()


@pytest.fixture(scope="module")
def odd_panel(spark, odd_folder):
    return clean_records(read_records(spark, odd_folder)).collect()


@pytest.mark.parametrize("case", range(len(HISTORIES)))
def test_cleaned_histories_match_expected_values(worked_panel, case):
    column, _, expected = HISTORIES[case]
    assert [
        row[PANEL_NAMES[column]] for row in worked_panel if row[CUSTOMER] == str(case)
    ] == expected


@pytest.mark.parametrize("profile", list(Profile))
def test_cleaned_panel_matches_declared_schema(worked_records, profile):
    assert clean_records(worked_records, profile).dtypes == [
        (f.name, f.dataType.simpleString()) for f in PANEL_SCHEMA
    ]


@pytest.mark.parametrize(
    ("profile", "january"), [(Profile.CALENDAR, 101), (Profile.LITERAL, 106)]
)
def test_literal_profile_orders_december_before_january(spark, profile, january):
    rows = history(
        "a",
        "credit_history_age",
        [None, *(f"0 Years and {months} Months" for months in range(101, 112))],
    )
    assert collect_cleaned_values(spark, rows, CREDIT_HISTORY, profile)[0] == january


@pytest.mark.parametrize(
    ("profile", "salary"), [(Profile.CALENDAR, 100), (Profile.LITERAL, 900)]
)
def test_only_literal_profile_fills_across_customers(spark, profile, salary):
    data = [
        ("test", "a", "September", None),
        ("test", "b", "September", "900"),
        ("train", "a", "January", "100"),
    ]
    rows = [
        dict(zip(("src", "customer_id", "month_name", "monthly_inhand_salary"), values))
        for values in data
    ]
    assert collect_cleaned_values(spark, rows, SALARY, profile)[0] == salary


@pytest.mark.parametrize(
    ("profile", "loans", "expected"),
    [
        (Profile.CALENDAR, "2", [100, 110, 110, 120]),
        (Profile.LITERAL, "2", [100, 0, 0, 120]),
        (Profile.CALENDAR, "0", [0] * 4),
    ],
)
def test_instalment_cleaning_depends_on_loan_count(spark, profile, loans, expected):
    rows = history(
        "a", "total_emi_per_month", ["100", "0", None, "120"], num_of_loan=loans
    )
    assert collect_cleaned_values(spark, rows, INSTALMENT, profile) == expected


def test_null_customer_rows_are_not_imputed_from_each_other(spark):
    assert collect_cleaned_values(
        spark, history(None, "age", ["30", None, "40"]), AGE, Profile.CALENDAR
    ) == [30, 0, 40]


def test_cleaning_is_independent_of_other_customers_and_partitioning(
    spark, odd_folder, odd_panel
):
    subset_df = (
        read_records(spark, odd_folder)
        .where(col("customer_id") != "pool")
        .repartition(5)
    )
    assert_same_rows(
        clean_records(subset_df),
        [row for row in odd_panel if row[CUSTOMER] not in ("pool", None)],
    )


def test_personal_table_treats_unknown_month_as_latest(spark):
    rows = [
        {"customer_id": "a", "month_name": "Marzo", "age": "30"},
        {"customer_id": "a", "month_name": "December", "age": "31"},
    ]
    assert_same_rows(
        derive_silver_tables(clean_records(records(spark, rows)))[PERSONAL_TABLE],
        [("a", None, 30, None, None)],
    )


def test_replaying_change_log_reproduces_cleaned_panel(spark, odd_folder, odd_panel):
    raw_df = read_records(spark, odd_folder)
    entries = audit.build_change_log(raw_df).collect()
    entries_by_key = {
        (entry.src, entry.row_no, entry.column_name): entry for entry in entries
    }
    assert len(entries_by_key) == len(entries)
    panel = {(row.src, row.row_no): row for row in odd_panel}
    for record in raw_df.collect():
        for column, name in PANEL_NAMES.items():
            entry, cleaned = (
                entries_by_key.get((record.src, record.row_no, name)),
                panel[record.src, record.row_no][name],
            )
            replayed = entry.new_value if entry else record[column]
            assert (
                float(replayed) if isinstance(cleaned, int | float) else replayed
            ) == cleaned
            assert entry is None or record[column] == entry.old_value != entry.new_value


def test_change_log_records_problem_and_rule(spark):
    cases = {
        "age": [
            (None, "missing", "carried_backward"),
            ("30_", "format", "scrubbed"),
            ("500", "out_of_range", "carried_forward"),
        ],
        "num_credit_card": [
            ("2.0", None, None),
            ("4.5", "format", "rounded"),
            ("?", "unreadable", "customer_median"),
        ],
        "interest_rate": [
            ("9", None, None),
            ("9", None, None),
            ("5000", "inconsistent", "customer_mode"),
        ],
        "credit_history_age": [
            ("1 Year 0 Month", "format", "converted_to_months"),
            (None, "missing", "interpolated"),
        ],
        "type_of_loan": [("Boat Loan", "inconsistent", "no_loan")],
        "delay_from_due_date": [
            ("-2", "out_of_range", "raised_to_zero"),
            ("soon", "unreadable", "set_to_null"),
        ],
        "monthly_balance": [(None, "missing", "default")],
        "credit_mix": [("_", "unreadable", "default")],
        "payment_of_min_amount": [("Yes", "format", "encoded")],
    }
    rows = [
        row
        for column, column_cases in cases.items()
        for row in history(
            PANEL_NAMES[column], column, [case[0] for case in column_cases]
        )
    ]
    log_df = (
        audit.build_change_log(records(spark, rows))
        .where(col(CUSTOMER) == col("column_name"))
        .checkpoint()
    )
    expected = [
        (PANEL_NAMES[column], *case)
        for column, column_cases in cases.items()
        for case in column_cases
        if case[1]
    ]
    assert_same_rows(
        log_df.select("column_name", "old_value", "problem", "rule"), expected
    )
    assert_same_rows(
        audit.summarise_changes(log_df),
        [(name, problem, rule, 1, 1) for name, _, problem, rule in expected],
    )


def test_snapshots_match_point_in_time_cleaning(any_spark, odd_folder, tmp_path):
    tables = made_up.generate_edge_case_tables()
    expected = []

    def filter_by_months(table, months):
        return [
            row
            for row in tables[table]
            if row["customer_id"] is not None and row["month_name"] in months
        ]

    for month_no, month in enumerate(MONTHS, start=1):
        as_of_tables = {
            table: filter_by_months(table, MONTHS[:month_no])
            for table in ("credit_test", "credit_train")
        }
        folder = made_up.write_tables(
            tmp_path / month, as_of_tables | {"credit_updates": []}
        )
        panel = run_sql(
            prepend_shared_ctes("FROM calendar_panel ORDER BY src, row_no"), folder
        ).to_pylist()
        next_month_rows = sorted(
            filter_by_months("credit_train", MONTHS[month_no : month_no + 1]),
            key=lambda row: row["row_no"],
        )
        scores = {
            row["customer_id"]: row["credit_score"]
            for row in next_month_rows
            if row["credit_score"] in SCORE_CLASSES
        }
        for customer_id, row in {
            row[CUSTOMER]: row for row in panel if row["mes"] == month
        }.items():
            n_rows_known = sum(other[CUSTOMER] == customer_id for other in panel)
            values = map(row.get, BANKING_COLUMNS)
            expected.append(
                (
                    row["src"],
                    row["row_no"],
                    month_no,
                    *values,
                    n_rows_known,
                    scores.get(customer_id),
                )
            )
    assert_same_rows(
        build_month_end_snapshots(read_records(any_spark, odd_folder)), expected
    )


def test_snapshot_plan_without_skew_has_one_sort_one_shuffle_and_no_explode(
    spark, odd_folder
):
    plan = get_physical_plan(build_month_end_snapshots(read_records(spark, odd_folder)))
    assert "Generate" not in plan
    assert plan.count("- Sort ") == plan.count("- Exchange ") == 1


def test_snapshots_with_gaps_and_duplicates_do_not_leak_future_data(spark):
    value_columns = (
        "num_of_delayed_payment",
        "monthly_inhand_salary",
        "credit_history_age",
        "monthly_balance",
    )
    rows = [
        (1, "a", "January", None, None, None, None),
        (1, "a", "January", None, None, None, None),
        (2, "a", "February", "4", "100", "1 Years and 0 Months", "10"),
        (3, "a", "April", "20", None, None, "30"),
        (4, "a", "April", "20", None, "", None),
        (5, "a", "May", "99", "200", "2 Years and 0 Months", "90"),
        (6, "a", None, "1", "1", None, "1"),
        (7, None, "May", "1", "1", None, "1"),
        (8, "", "May", None, None, None, None),
    ]
    row_dicts = [
        dict(zip(("row_no", "customer_id", "month_name", *value_columns), row))
        for row in rows
    ]
    raw_df = make_df(
        spark,
        [("train", row["row_no"], *map(row.get, RAW_COLUMNS)) for row in row_dicts],
        RECORD_COLUMNS,
    )
    expected = [
        ("a", 1, 2, 0, None, None, 0.0),
        ("a", 2, 3, 4, 100.0, 12, 10.0),
        ("a", 4, 5, 20, 100.0, 12, 20.0),
        ("a", 5, 6, 4, 200.0, 24, 90.0),
        ("", 5, 1, 0, None, None, 0.0),
    ]
    columns = (
        CUSTOMER,
        "month_no",
        "n_rows_known",
        LATE_PAYMENTS,
        SALARY,
        CREDIT_HISTORY,
        BALANCE,
    )
    assert_same_rows(build_month_end_snapshots(raw_df).select(*columns), expected)
