"""Window computations that a rule can request over an entity's history."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field
from operator import add
from typing import Any, NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    call_function,
    col,
    count,
    greatest,
    least,
    lit,
    mean,
    try_divide,
)

POSITION_COLUMN = "__position"

_MERGE_FUNCTIONS = {F.sum: add, F.min: least, F.max: greatest}


class NeighbourLookup(NamedTuple):
    """A lookup of the nearest non-null `value` before (`lag`) or after (`lead`) the current row."""

    direction: str
    value: Column

    def function(self) -> Column:
        """Build the window function. Both directions take linear time in one sort order, unlike an unbounded frame."""
        return call_function(self.direction, self.value, lit(1), lit(None), lit(True))


class RunningAggregate(NamedTuple):
    """A cumulative aggregate of `value`, with a function to merge two partial results."""

    value: Column
    aggregate: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]


@dataclass
class History:
    """Records window requests and returns placeholder columns that `Panel` later populates.

    Results are exact for histories of any length. They are computed in three passes: row position, order-dependent
    windows, then aggregates over the whole history. A request may reference the results of earlier passes.
    """

    asks_position: bool = False
    neighbours: dict[str, NeighbourLookup] = field(default_factory=dict)
    running: dict[str, RunningAggregate] = field(default_factory=dict)
    aggregates: dict[str, Column] = field(default_factory=dict)
    medians: dict[str, Column] = field(default_factory=dict)
    modes: dict[str, Column] = field(default_factory=dict)

    @property
    def needs_order(self) -> bool:
        """Whether any registered request depends on row order."""
        return bool(self.asks_position or self.neighbours or self.running)

    def position(self) -> Column:
        """Return the 1-based row number within the history."""
        self.asks_position = True
        return col(POSITION_COLUMN)

    def previous(self, value: Column) -> Column:
        """Return the nearest non-null value before the current row."""
        return _register_window_request(
            self.neighbours, "previous", NeighbourLookup("lag", value)
        )

    def next(self, value: Column) -> Column:
        """Return the nearest non-null value after the current row."""
        return _register_window_request(
            self.neighbours, "next", NeighbourLookup("lead", value)
        )

    def so_far(self, value: Column, aggregate: Callable[[Column], Column]) -> Column:
        """Return a running aggregate up to and including the current row, such as `so_far(debt, F.max)`.

        `aggregate` must be `F.sum`, `F.min`, `F.max`, `F.count` or `F.avg`, whose partial results can be merged across
        slices of a long history. Any other function raises `ValueError`, regardless of history length.
        """
        if aggregate is count:
            return self.so_far(value.isNotNull().cast("long"), F.sum)
        if aggregate in (avg, mean):
            return try_divide(
                self.so_far(value.cast("double"), F.sum), self.so_far(value, count)
            )
        if aggregate not in _MERGE_FUNCTIONS:
            raise ValueError(
                "A running figure must be F.sum, F.min, F.max, F.count or F.avg."
            )
        return _register_window_request(
            self.running,
            "running",
            RunningAggregate(value, aggregate, _MERGE_FUNCTIONS[aggregate]),
        )

    def whole(self, aggregate: Column) -> Column:
        """Evaluate a single aggregate function with fixed-size state, such as `F.avg(debt)`, over the whole history."""
        return _register_window_request(self.aggregates, "whole", aggregate)

    def median(self, value: Column) -> Column:
        """Return the exact median of the non-null values, averaging the middle two for an even count."""
        return _register_window_request(self.medians, "median", value.cast("double"))

    def mode(self, value: Column) -> Column:
        """Return the most frequent non-null value, breaking ties by the smallest value."""
        return _register_window_request(self.modes, "mode", value)


Rule = Callable[[Column, History], Column]
"""A function that computes a column's new value from its current value and the entity's history."""


def _register_window_request(
    requests: dict[str, Any], prefix: str, request: Any
) -> Column:
    name = f"__{prefix}_{len(requests)}"
    requests[name] = request
    return col(name)
