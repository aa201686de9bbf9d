"""Skew-aware window computations over panel data, with one ordered history per entity."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    lit,
    median,
    mode,
    monotonically_increasing_id,
    row_number,
    when,
)

from panelmend.operators.history import POSITION_COLUMN, History, Rule
from panelmend.operators.names import ColumnNames, as_column_names, quoted
from panelmend.operators.skew import (
    HotKeys,
    compute_num_shuffle_partitions,
    find_hot_keys,
    has_key,
    collect_split_stats,
)
from panelmend.operators.slices import evaluate_across_slices
from panelmend.sources.storage import materialise

_NULL_KEY_ID_COLUMN = "__loner"


@dataclass(frozen=True)
class Panel:
    """Rows grouped into per-entity histories. Build one with `Panel.of`, chain steps, and finish with `to_df`.

    Non-hot keys use windows partitioned by key, and any number of steps share one shuffle and one sort.
    A hot key's history is split into ordered slices processed by separate tasks; see `slices`. Rows with a null key
    belong to no history and are each evaluated in isolation.
    """

    key: tuple[str, ...]
    order: tuple[str, ...]
    hot_keys: HotKeys | None

    n_tasks: int | None = None
    """Partition count for the initial repartition, set when the input splits are skewed."""

    n_window_tasks: int | None = None
    """Partition count for the shuffle before the first windows, set when the session default is too low."""

    ordinary: DataFrame | None = None
    sliced: DataFrame | None = None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        key: ColumnNames,
        order: ColumnNames | None = None,
        fan_out: int = 1,
    ) -> Panel:
        """Group by `key` and sort by `order`, ascending with nulls last. With no key the table is one history.

        Ties in `order` are broken arbitrarily. Without `order`, only aggregates over the whole history are supported.
        With a key this counts the rows and samples the key columns, so pass an input that is cheap to read and add
        expensive columns with `with_columns`. If a later step expands each row into about `fan_out` rows, the input
        rows per task are reduced by that factor.
        """
        key = as_column_names(key)
        order = as_column_names(order or ())
        if not key:
            return cls(key, order, None).with_rows(df)
        split_stats = collect_split_stats(df, key, fan_out)
        panel = cls(
            key,
            order,
            find_hot_keys(df, key, split_stats.n_rows, fan_out, split_stats.large_keys),
        )
        n_partitions = compute_num_shuffle_partitions(df, split_stats.n_rows * fan_out)
        if split_stats.are_lopsided:
            return replace(
                panel, n_tasks=max(split_stats.n_tasks, n_partitions or 0)
            ).with_rows(df)
        return replace(panel, n_window_tasks=n_partitions).with_rows(df)

    def with_rows(self, df: DataFrame) -> Panel:
        """Build a panel from another version of the same rows, reusing the detected hot keys."""
        if not self.key:
            return replace(self, sliced=df)
        hot_keys = self.hot_keys
        key_not_null = has_key(self.key)
        ordinary = df
        sliced = None
        if hot_keys and not hot_keys.only_null:
            ordinary = df.where(~(hot_keys.is_hot & key_not_null))
            sliced = df.where(hot_keys.is_hot & key_not_null)
        if hot_keys and hot_keys.include_null:
            null_key_df = materialise(
                df.where(~key_not_null).withColumn(
                    _NULL_KEY_ID_COLUMN, monotonically_increasing_id()
                )
            )
            ordinary = (
                ordinary.where(key_not_null)
                .withColumn(_NULL_KEY_ID_COLUMN, lit(0))
                .union(null_key_df)
            )
        if self.n_tasks:
            # The windows need this shuffle anyway. Doing it first spreads row-level work across all cores.
            ordinary = ordinary.repartition(self.n_tasks, *self._partition)
            sliced = None if sliced is None else sliced.repartition(self.n_tasks)
        return replace(self, ordinary=ordinary, sliced=sliced)

    def ordered_by(self, order: ColumnNames) -> Panel:
        """Change the sort order within each history. Requires a sort but no shuffle."""
        return replace(self, order=as_column_names(order))

    def split_by(self, column: str) -> Panel:
        """Add a column, which must not contain nulls, to the grouping key. Requires a sort but no shuffle."""
        return replace(self, key=(*self.key, column))

    def with_columns(self, columns: Mapping[str, Column]) -> Panel:
        """Add or replace columns using row-level expressions. Key and order columns must not be replaced."""
        return self.map_rows(lambda df: df.withColumns(dict(columns)))

    def map_rows(self, func: Callable[[DataFrame], DataFrame]) -> Panel:
        """Apply a row-level projection or filter. `func` must preserve key, order and any unrecognised columns."""
        ordinary, sliced = (
            None if df is None else func(df) for df in (self.ordinary, self.sliced)
        )
        return replace(self, ordinary=ordinary, sliced=sliced)

    def transform(self, rules: Mapping[str, Rule]) -> Panel:
        """Transform each named column with its rule. All rules see the original values and share the same passes."""
        return self.derive(
            lambda history: {
                name: rule(col(quoted(name)), history) for name, rule in rules.items()
            }
        )

    def apply(self, column: str, **rules: Rule) -> Panel:
        """Apply several rules to one column, and add each result under the rule's name."""
        return self.derive(
            lambda history: {
                name: rule(col(quoted(column)), history) for name, rule in rules.items()
            }
        )

    def derive(self, build_columns: Callable[[History], Mapping[str, Column]]) -> Panel:
        """Add or replace the columns returned by `build_columns`, evaluating its window requests over each history."""
        history = History()
        columns = {
            name: column.alias(name) for name, column in build_columns(history).items()
        }
        if history.needs_order and not self.order:
            raise ValueError("Positions, neighbours and running figures need an order.")

        def select_output(input_df: DataFrame, evaluated_df: DataFrame) -> DataFrame:
            return evaluated_df.select(
                *({name: quoted(name) for name in input_df.columns} | columns).values()
            )

        ordinary, sliced = self.ordinary, self.sliced
        if ordinary is not None:
            if self.n_window_tasks:
                ordinary = ordinary.repartition(self.n_window_tasks, *self._partition)
            ordinary = select_output(
                ordinary, self._answer_in_windows(ordinary, history)
            )
        if sliced is not None:
            sliced = select_output(
                sliced, evaluate_across_slices(sliced, self.key, self.order, history)
            )
        return replace(self, ordinary=ordinary, sliced=sliced, n_window_tasks=None)

    def to_df(self) -> DataFrame:
        """Return all rows as a single DataFrame, in no particular order."""
        dfs = [
            df.drop(_NULL_KEY_ID_COLUMN)
            for df in (self.ordinary, self.sliced)
            if df is not None
        ]
        return reduce(lambda acc, df: acc.union(df), dfs)

    @property
    def _partition(self) -> tuple[str, ...]:
        """The window partition columns. If the null key is hot, its rows are salted with a unique ID to avoid skew."""
        return (
            (*self.key, _NULL_KEY_ID_COLUMN)
            if self.hot_keys and self.hot_keys.include_null
            else self.key
        )

    def _answer_in_windows(self, df: DataFrame, history: History) -> DataFrame:
        key_not_null = has_key(self.key)
        full_window = Window.partitionBy(*self._partition)
        ordered_window = full_window.orderBy(*map(asc_nulls_last, self.order))
        running_window = ordered_window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        current_row_window = ordered_window.rowsBetween(
            Window.currentRow, Window.currentRow
        )

        position_cols = {}
        ordered_cols = {}
        group_cols = {}
        if history.asks_position:
            position_cols[POSITION_COLUMN] = (
                when(key_not_null, row_number().over(ordered_window))
                .otherwise(1)
                .cast("long")
            )
        for name, neighbour in history.neighbours.items():
            ordered_cols[name] = when(
                key_not_null, neighbour.function().over(ordered_window)
            )
        for name, running in history.running.items():
            agg = running.aggregate(running.value)
            ordered_cols[name] = when(key_not_null, agg.over(running_window)).otherwise(
                agg.over(current_row_window)
            )
        for name, agg in history.aggregates.items():
            group_cols[name] = when(key_not_null, agg.over(full_window)).otherwise(
                agg.over(current_row_window)
            )
        for name, value in history.medians.items():
            group_cols[name] = when(
                key_not_null, median(value).over(full_window)
            ).otherwise(value)
        for name, value in history.modes.items():
            group_cols[name] = when(
                key_not_null, mode(value, deterministic=True).over(full_window)
            ).otherwise(value)
        for window_cols in (position_cols, ordered_cols, group_cols):
            if window_cols:
                df = df.withColumns(window_cols)
        return df


def group_transform(
    df: DataFrame,
    key: ColumnNames,
    order: ColumnNames | None,
    rules: Mapping[str, Rule],
) -> DataFrame:
    """Transform columns over each entity's history, using the rules in `impute` or custom rules::

        group_transform(df, "customer", "month", {
            "salary": impute.carry_fill,
            "debt": lambda debt, history: debt - history.median(debt),
        })

    `order` may be None if no rule depends on it.
    """
    return Panel.of(df, key, order).transform(rules).to_df()
