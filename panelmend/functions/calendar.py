"""Validation and calendar ordering of English month names without a year."""

from __future__ import annotations

from pyspark.sql import Column

from panelmend.functions.rules import category_ordinal, ordered_category

MONTHS = (
    "January",
    "February",
    "March",
    "April",
    "May",
    "June",
    "July",
    "August",
    "September",
    "October",
    "November",
    "December",
)


def known_month(name: Column) -> Column:
    """Return `name` if it exactly matches a month name, otherwise null."""
    return ordered_category(name, MONTHS)


def month_number(name: Column) -> Column:
    """Return the month number, from 1 for `January` to 12 for `December`, or null for any other value."""
    return category_ordinal(name, MONTHS)
