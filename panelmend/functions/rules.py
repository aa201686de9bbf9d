"""Value-level cleaning rules for sentinels, ranges, labels and categorical encoding."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, map_from_arrays, try_element_at, when


def sentinel_to_null(value: Column, sentinels: Sequence[Any]) -> Column:
    """Replace values that exactly match a sentinel with null."""
    # Referencing the value twice in the condition makes Spark evaluate it once and reuse it for the result.
    return when(value.isNotNull() & ~value.isin(list(sentinels)), value)


def range_to_null(value: Column, low: float, high: float) -> Column:
    """Replace NaN and values outside the inclusive bounds with null."""
    return when(value.between(low, high), value)


def fill_constant(value: Column, default: Any) -> Column:
    """Fill nulls with `default`."""
    return coalesce(value, lit(default))


def label_when(value: Column, condition: Column, label: Any) -> Column:
    """Replace values, including nulls, with `label` where `condition` is true."""
    return when(condition, label).otherwise(value)


def zero_when(value: Column, condition: Column) -> Column:
    """Replace values with 0 where `condition` is true."""
    return label_when(value, condition, 0)


def label_blank(text: Column, label: str) -> Column:
    """Replace empty strings with `label`, preserving nulls."""
    return label_when(text, text == "", label)


def clip_lower(value: Column, low: float) -> Column:
    """Clip values to a minimum of `low`. Unlike `greatest`, this preserves nulls."""
    return label_when(value, value < low, low)


def clip(value: Column, low: float, high: float) -> Column:
    """Clip values to the range `[low, high]`, preserving nulls."""
    return when(value < low, low).when(value > high, high).otherwise(value)


def encode_values(value: Column, codes: Mapping[Any, Any]) -> Column:
    """Encode values by exact lookup in `codes`. Unmapped values become null."""
    return try_element_at(
        map_from_arrays(lit(list(codes)), lit(list(codes.values()))), value
    )


def ordered_category(value: Column, levels: Sequence[str]) -> Column:
    """Return the value if it exactly matches one of `levels`, otherwise null. Use `category_ordinal` to sort."""
    return when(value.isin(list(levels)), value)


def category_ordinal(value: Column, levels: Sequence[str]) -> Column:
    """Return the 1-based position of the value in `levels`, or null if it is not found."""
    return encode_values(
        value, {level: ordinal for ordinal, level in enumerate(levels, start=1)}
    )
