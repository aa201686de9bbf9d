"""Tests for cell-level parsing and cleaning functions. All names, numbers and malformed strings are synthetic."""

from __future__ import annotations

import csv
import random

import numpy as np
import pytest
from pyspark.sql.functions import col

from panelmend.functions import calendar, numbers, rules, text
from panelmend.plans.cleaning.cells import parse_cell
from tests.made_up import make_df
from tests.support import settings


def apply(spark, expression, inputs, schema="cell string"):
    return [
        row[0]
        for row in make_df(spark, [(value,) for value in inputs], schema)
        .select(expression)
        .collect()
    ]


def random_texts(alphabet: str, count: int = 2_000) -> list[str]:
    rng = random.Random(1)
    return [
        "".join(rng.choices(alphabet, k=rng.randrange(1, 12))) for _ in range(count)
    ]


RAW_CELLS = {
    "full_name": {
        "ann j.r.mcDONALD-7": "Ann J.R.Mcdonald",
        "o'neil": "Oneil",
        "José": "Jos",
        "99": "",
        " a\xa0b": " A\xa0B",
    },
    "ssn": {"007-00-1234": "007001234", "#x%8": "8", "xx": ""},
    "occupation": {
        "Data__Analyst": "Data  Analyst",
        "_____": None,
        "Valor ausente": None,
        "\tBaker\xa0": "Baker",
    },
    "age": {"28_": 28, "-500": 500, "3.0": 30, "_": None, "9" * 30: None},
    "amount_invested_monthly": {"__10000__": 10000.0, "1.2.3": None, "9" * 400: None},
    "changed_credit_limit": {"-6.5": 6, "7.5": 8, ".": None},
    "monthly_balance": {
        "__-333__": None,
        "-12.5": -12.5,
        "1.005": 1.0,
        "1.015": 1.01,
        "2.675": 2.68,
    },
    "delay_from_due_date": {
        "-2.5": -2,
        "4 days": None,
        "9223372036854775808": None,
        "-1e30": None,
    },
    "credit_history_age": {
        "22 Years and 1 Months": 265,
        "1 Year 0 Month": 12,
        "5 Years": None,
        "1 years 2 months": None,
    },
    "payment_behaviour": {"!@9#": None, "Valor ausente": "Valorausente"},
    "payment_of_min_amount": {"No": 0, "Yes": 1, "NM": 2, "yes": None},
    "credit_mix": {"_": "", " Bad*\xa0": "Bad"},
    "month_name": {"May": "May", "Marzo": None, "JUNE": None},
}


@pytest.mark.parametrize("ansi", [True, False])
@pytest.mark.parametrize("column", RAW_CELLS)
def test_parse_cell_applies_column_specific_rule(spark, column, ansi):
    cases = RAW_CELLS[column] | {None: None}
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert apply(spark, parse_cell(column), cases, f"{column} string") == list(
            cases.values()
        )


def test_coerce_numeric_accepts_only_finite_decimal_strings(spark):
    valid = {" +4\n": 4.0, "-.5": -0.5, "3.": 3.0, "1E2": 100.0, "007": 7.0}
    invalid = [
        "",
        "7d",
        "1f",
        "NaN",
        "inf",
        "-Infinity",
        "1e999",
        "-1e999",
        "0x1p3",
        "1_0",
        "4\x85",
        "4\x00",
        "٤٢",
    ]
    cases = valid | dict.fromkeys(invalid)
    assert apply(spark, numbers.coerce_numeric(col("cell")), cases) == list(
        cases.values()
    )


def test_rounding_matches_numpy(spark):
    values = (np.arange(-5_000, 5_000) / 200).tolist()
    assert (
        apply(spark, numbers.round_decimals(col("cell")), values, "cell double")
        == np.round(values, 2).tolist()
    )
    assert apply(
        spark, numbers.round_to_long(col("cell")), values, "cell double"
    ) == list(map(round, values))


def test_title_case_and_strip_whitespace_match_python(spark):
    texts = random_texts("aaaBBB.-7$ " + text.WHITE_SPACE_CHARACTERS)
    assert apply(spark, text.title_case(col("cell")), texts) == [
        value.title() for value in texts
    ]
    assert apply(spark, text.strip_whitespace(col("cell")), texts) == [
        value.strip() for value in texts
    ]


@pytest.mark.parametrize(
    ("rule", "expected"),
    [
        (lambda cell: rules.clip_lower(cell, 0), [0, 0, 4, 11, None]),
        (lambda cell: rules.clip(cell, 0, 10), [0, 0, 4, 10, None]),
        (lambda cell: rules.range_to_null(cell, 0, 4), [None, 0, 4, None, None]),
        (lambda cell: rules.fill_constant(cell, 9), [-3, 0, 4, 11, 9]),
        (lambda cell: rules.zero_when(cell, cell > 4), [-3, 0, 4, 0, None]),
        (lambda cell: rules.label_when(cell, cell.isNull(), 7), [-3, 0, 4, 11, 7]),
        (lambda cell: rules.sentinel_to_null(cell, [-3, 11]), [None, 0, 4, None, None]),
    ],
)
def test_cell_rules(spark, rule, expected):
    assert (
        apply(spark, rule(col("cell")), [-3, 0, 4, 11, None], "cell long") == expected
    )


def test_month_number_maps_names_to_calendar_numbers(spark):
    assert apply(
        spark,
        calendar.month_number(col("cell")),
        ["January", "December", "Marzo", None],
    ) == [1, 12, None, None]
