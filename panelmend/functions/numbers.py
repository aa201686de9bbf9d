"""Parse numbers from dirty text. Invalid input returns null regardless of ANSI mode."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql.functions import (
    get,
    lit,
    nanvl,
    regexp_extract_all,
    rint,
    try_add,
    try_multiply,
    when,
)

from panelmend.functions.text import DIGITS, WHITE_SPACE, remove_disallowed_chars

# Stricter than Spark's cast, which also accepts `7d`, `1f`, `NaN`, `inf` and hexadecimal strings.
DECIMAL_PATTERN = (
    r"\A\s*+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\s*+\z"
)


def coerce_numeric(text: Column) -> Column:
    """Parse a finite decimal string as a double, allowing a sign, an exponent and surrounding whitespace."""
    # Adding zero normalises -0.0 to 0.0, so the two are never treated as distinct values.
    return (
        _infinity_to_null(when(text.rlike(DECIMAL_PATTERN), text).try_cast("double"))
        + 0.0
    )


def parse_digits(text: Column) -> Column:
    """Strip non-digits and parse as a double: `28_` becomes 28, `-5` becomes 5 and `3.0` becomes 30."""
    return _infinity_to_null(_clean_numeric_text(text, DIGITS).try_cast("double"))


def digits_as_long(text: Column) -> Column:
    """Strip non-digits and parse as a long without losing precision. Return null on overflow."""
    return _clean_numeric_text(text, DIGITS).try_cast("long")


def parse_decimal_chars(text: Column) -> Column:
    """Keep only digits and dots and parse as a double: `__7500__` becomes 7500 and `1.2.3` becomes null."""
    return _infinity_to_null(_clean_numeric_text(text, DIGITS + ".").try_cast("double"))


def round_decimals(number: Column, decimals: int = 2) -> Column:
    """Scale, round half to even and scale back. This matches NumPy, unlike Spark's `round` and `bround`."""
    scale = 10.0**decimals
    return rint(number * scale) / scale


def round_to_long(number: Column) -> Column:
    """Round half to even and cast to long. Return null on overflow."""
    return when((number >= -(2.0**63)) & (number < 2.0**63), rint(number)).try_cast(
        "long"
    )


def extract_number(text: Column, pattern: str, data_type: str = "double") -> Column:
    """Parse the first capture group of `pattern` as a number. Return null if there is no match."""
    return get(regexp_extract_all(text, lit(pattern), 1), 0).try_cast(data_type)


def extract_unit_count(text: Column, unit: str) -> Column:
    """Extract the first integer followed by whitespace and `unit`, as in `22 Years`."""
    return extract_number(
        text, rf"(?<![0-9])([0-9]++){WHITE_SPACE}++\Q{unit}\E", "long"
    )


def duration_to_months(text: Column) -> Column:
    """Turn `22 Years and 1 Months` into 265; null if either part is missing."""
    return try_add(
        try_multiply(extract_unit_count(text, "Year"), lit(12)),
        extract_unit_count(text, "Month"),
    )


def _infinity_to_null(number: Column) -> Column:
    """Replace infinity with null via its NaN remainder. Unlike a comparison, this evaluates `number` only once."""
    return nanvl(number % math.inf, lit(None))


def _clean_numeric_text(text: Column, allowed_chars: str) -> Column:
    """Remove disallowed characters if needed. Text with no digits becomes null to avoid a costly cast exception."""
    return when(text.rlike(rf"\A[0-9][{allowed_chars}]*+\z"), text).when(
        text.rlike("[0-9]"), remove_disallowed_chars(text, allowed_chars)
    )
