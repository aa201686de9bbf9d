"""Imputation and outlier repair rules based on each entity's history, for `Panel.transform` and `group_transform`.

A rule takes a column and its history and returns the repaired column, so rules compose like ordinary functions. Bind
additional arguments with `functools.partial`.
"""

from __future__ import annotations

from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, greatest, lit, struct, try_divide, when
from pyspark.sql.types import IntegralType

from panelmend.functions.numbers import round_to_long
from panelmend.functions.rules import fill_constant, range_to_null
from panelmend.operators.history import History
from panelmend.operators.names import ColumnNames, as_column_names, quoted
from panelmend.operators.panel import Panel, group_transform


def mode_overwrite(value: Column, history: History) -> Column:
    """Replace every value, valid or not, with the history's mode, breaking ties by the smallest value."""
    return history.mode(value)


def mode_fill(value: Column, history: History, default: Any = None) -> Column:
    """Fill nulls with the history's mode, falling back to `default`."""
    return coalesce(value, history.mode(value), lit(default))


def median_fill(
    value: Column, history: History, default: float | None = None
) -> Column:
    """Fill nulls with the history's exact median, falling back to `default`. The result is a double."""
    return coalesce(value, history.median(value), lit(default))


def masked_median_fill(
    value: Column,
    history: History,
    target: Column,
    donors: Column,
    default: float | None = None,
) -> Column:
    """Replace values in `target` rows with the median of the history's `donors` rows, falling back to `default`."""
    return when(
        target, fill_constant(history.median(when(donors, value)), default)
    ).otherwise(value)


def forward_fill(value: Column, history: History) -> Column:
    """Fill nulls with the previous non-null value, with no limit on distance."""
    return coalesce(value, history.previous(value))


def backward_fill(value: Column, history: History) -> Column:
    """Fill nulls with the next non-null value, with no limit on distance."""
    return coalesce(value, history.next(value))


def carry_fill(value: Column, history: History) -> Column:
    """Forward-fill nulls, then backward-fill any leading nulls."""
    return coalesce(value, history.previous(value), history.next(value))


def interpolate_linear(
    value: Column, history: History, whole_numbers: bool = False
) -> Column:
    """Linearly interpolate nulls by row position, filling leading and trailing nulls with the nearest value.

    If `whole_numbers` is set, interpolated values are rounded half to even.
    """
    prev_value, interpolated, next_value = interpolate_between_neighbours(
        value, history
    )
    return coalesce(
        value,
        round_to_long(interpolated) if whole_numbers else interpolated,
        prev_value,
        next_value,
    )


def interpolate_between_neighbours(
    value: Column, history: History
) -> tuple[Column, Column, Column]:
    """Return the previous non-null value, the linear interpolation at the current row, and the next non-null value."""
    position = history.position()
    point = when(value.isNotNull(), struct(position.alias("x"), value.alias("y")))
    start = history.previous(point)
    end = history.next(point)
    slope = try_divide(end["y"].cast("double") - start["y"], end["x"] - start["x"])
    return start["y"], slope * (position - start["x"]) + start["y"], end["y"]


def repair_outliers_median(
    value: Column,
    history: History,
    low: float,
    high: float,
    default: float | None = None,
) -> Column:
    """Replace nulls and values outside the inclusive bounds with the median of the history's valid values."""
    return median_fill(range_to_null(value, low, high), history, default)


def repair_outliers_carry(
    value: Column,
    history: History,
    low: float,
    high: float,
    default: float | None = None,
) -> Column:
    """Fill nulls and values outside the inclusive bounds from neighbouring rows, preserving real step changes."""
    return fill_constant(carry_fill(range_to_null(value, low, high), history), default)


def table_backward_fill(
    df: DataFrame, order: ColumnNames, columns: ColumnNames
) -> DataFrame:
    """Backward-fill nulls across the whole table, ignoring entity boundaries."""
    return group_transform(
        df, (), order, dict.fromkeys(as_column_names(columns), backward_fill)
    )


def repair_spikes(
    df: DataFrame, key: ColumnNames, columns: ColumnNames, threshold: Rule
) -> DataFrame:
    """Replace values above their history's `threshold` with its non-spike median, and count them in `n_repaired`.

    No sort order is required. For integer columns, the median is rounded half to even.
    """
    flags = {
        column: f"__is_spike_{index}"
        for index, column in enumerate(as_column_names(columns))
    }

    def flag_spikes(history: History) -> dict[str, Column]:
        values = {flag: col(quoted(column)) for column, flag in flags.items()}
        return {
            flag: (value > threshold(value, history)).eqNullSafe(True)
            for flag, value in values.items()
        }

    def repair_column(column: str, value: Column, history: History) -> Column:
        is_spike = col(flags[column])
        data_type = df.schema[column].dataType
        median = history.median(when(~is_spike, value))
        return when(
            is_spike,
            round_to_long(median) if isinstance(data_type, IntegralType) else median,
        ).otherwise(value)

    repaired_df = (
        Panel.of(df, key)
        .derive(flag_spikes)
        .transform({column: partial(repair_column, column) for column in flags})
        .to_df()
    )
    n_repaired = sum(col(flag).cast("int") for flag in flags.values())
    return repaired_df.withColumn("n_repaired", n_repaired).drop(*flags.values())


def times_usual_level(
    value: Column, history: History, factor: float = 10, least_level: float = 1
) -> Column:
    """Return a threshold for `repair_spikes`: `factor` times the greater of the history's median and `least_level`."""
    return factor * greatest(history.median(value), lit(least_level))


def compare_repairs(
    df: DataFrame,
    key: ColumnNames,
    order: ColumnNames,
    column: str,
    low: float,
    high: float,
) -> DataFrame:
    """Add the range-checked `valid_value` and its imputed variants `carried`, `interpolated` and `median_filled`."""
    panel = Panel.of(df, key, order).with_columns(
        {"valid_value": range_to_null(col(column), low, high)}
    )
    rules = {
        "carried": carry_fill,
        "interpolated": interpolate_linear,
        "median_filled": median_fill,
    }
    return panel.apply("valid_value", **rules).to_df()
