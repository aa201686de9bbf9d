"""Cell-level parsing of raw columns, applied before any imputation from the customer's history."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import col

from panelmend.functions.calendar import known_month
from panelmend.functions.numbers import (
    coerce_numeric,
    parse_decimal_chars,
    digits_as_long,
    parse_digits,
    duration_to_months,
    round_decimals,
    round_to_long,
)
from panelmend.functions.rules import encode_values, range_to_null, sentinel_to_null
from panelmend.functions.text import (
    LETTERS,
    WHITE_SPACE,
    keep_digits,
    remove_disallowed_chars,
    strip_whitespace,
    symbols_to_spaces,
    title_case,
)
from panelmend.plans.schema import VALID_RANGES

# Sentinel values the source system uses for an unknown category.
PLACEHOLDERS = ("Valor ausente", "", " ")

# Allowed characters per text column; all others are removed.
ALLOWED_CHARACTERS = {
    "full_name": LETTERS + WHITE_SPACE + ".",
    "credit_mix": LETTERS + WHITE_SPACE,
    "payment_behaviour": LETTERS + ",_",
}

# Codes for whether the minimum amount was paid; `NM` means that it was not stated.
MINIMUM_PAYMENT_CODES = {"No": 0, "Yes": 1, "NM": 2}

# Numeric columns stripped of non-numeric characters, including signs, before parsing.
DIGIT_COLUMNS = ("age", "num_of_loan", "num_of_delayed_payment")
DECIMAL_COLUMNS = (
    "annual_income",
    "changed_credit_limit",
    "outstanding_debt",
    "amount_invested_monthly",
)

# Numeric columns grouped by rounding after parsing. Other columns are used as is.
TWO_DECIMAL_COLUMNS = (
    "annual_income",
    "monthly_inhand_salary",
    "outstanding_debt",
    "credit_utilization_ratio",
    "total_emi_per_month",
    "amount_invested_monthly",
    "monthly_balance",
)
INTEGER_COLUMNS = (
    "num_bank_accounts",
    "delay_from_due_date",
    "changed_credit_limit",
    "num_credit_inquiries",
)
UNROUNDED_COLUMNS = ("num_credit_card", "interest_rate", "num_of_delayed_payment")

_PARSERS: dict[str, Callable[[Column], Column]] = {
    "month_name": known_month,
    "full_name": title_case,
    "age": digits_as_long,
    "ssn": keep_digits,
    "occupation": lambda text: sentinel_to_null(
        strip_whitespace(symbols_to_spaces(text)), PLACEHOLDERS
    ),
    "num_of_loan": digits_as_long,
    "credit_mix": strip_whitespace,
    "credit_history_age": duration_to_months,
    "payment_of_min_amount": lambda text: encode_values(
        text, MINIMUM_PAYMENT_CODES
    ).cast("long"),
    "payment_behaviour": lambda text: sentinel_to_null(text, [""]),
}


def scrub_cell(column: str) -> Column:
    """Remove disallowed characters from a raw text column."""
    text = col(column)
    return (
        remove_disallowed_chars(text, ALLOWED_CHARACTERS[column])
        if column in ALLOWED_CHARACTERS
        else text
    )


def parse_raw_number(column: str) -> Column:
    """Parse a raw numeric column without rounding, after any column-specific scrubbing."""
    text = col(column)
    if column in DIGIT_COLUMNS:
        return parse_digits(text)
    if column in DECIMAL_COLUMNS:
        return parse_decimal_chars(text)
    return coerce_numeric(text)


def parse_cell(column: str) -> Column:
    """Scrub, cast and round a raw column, without imputation or range validation."""
    if column in _PARSERS:
        return _PARSERS[column](scrub_cell(column))
    if column in TWO_DECIMAL_COLUMNS:
        return round_decimals(parse_raw_number(column))
    if column in INTEGER_COLUMNS:
        return round_to_long(parse_raw_number(column))
    if column in UNROUNDED_COLUMNS:
        return parse_raw_number(column)
    return col(column)


def parse_cell_in_range(column: str) -> Column:
    """Parse a raw column and set values outside its `VALID_RANGES` entry to null."""
    return range_to_null(parse_cell(column), *VALID_RANGES[column])
