"""Window functions and aggregates for histories that are too large for a single task.

Histories are range-partitioned into ordered slices, which are materialised so that task retries see the same slices.
Order-dependent results are computed within each slice, then merged with the other slices' row counts, totals, and
first and last non-null values. Whole-history results use regular aggregations. Both kinds of summary table have at
most one row per slice and hot key, so `skew.MAX_SLICES` and `skew.MAX_HOT_KEYS` bound the broadcast size.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    count,
    first,
    max_by,
    min_by,
    monotonically_increasing_id,
    spark_partition_id,
    when,
)

from panelmend.operators.history import POSITION_COLUMN, History, NeighbourLookup
from panelmend.operators.skew import compute_num_slices, compute_num_shuffle_partitions
from panelmend.operators.statistics import group_mode, medians_by_histogram_refinement
from panelmend.sources.storage import checkpoint, materialise

SLICE, PLACE = "__slice", "__place"

# Up to this many slices, a column has no more distinct values than a histogram refinement pass may have to sort anyway.
_SLICES_PER_SORT = 16


def evaluate_across_slices(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str], history: History
) -> DataFrame:
    """Add a result column for every expression registered on `history`. The input is computed only once."""
    df = materialise(with_slice_positions(df))
    n_rows = df.count()
    n_slices = compute_num_slices(df, n_rows)
    if history.needs_order:
        # `PLACE` from the first materialisation breaks ties between rows with the same key and sort values.
        sort_exprs = [asc_nulls_last(name) for name in (*key, *order_by, PLACE)]
        range_partitioned = df.repartitionByRange(
            n_slices, *sort_exprs
        ).sortWithinPartitions(*sort_exprs)
        df = materialise(with_slice_positions(range_partitioned))
    if history.asks_position:
        df = with_row_numbers(df, key, POSITION_COLUMN)
    if history.neighbours or history.running:
        df = _with_ordered_window_results(
            df, key, history, compute_num_shuffle_partitions(df, n_rows)
        )
    if history.aggregates or history.modes or history.medians:
        if history.neighbours or history.running:
            df = materialise(df)
        df = _broadcast_left_join(
            df,
            checkpoint(
                _aggregate_per_key(df, key, history, n_slices > _SLICES_PER_SORT)
            ),
            key,
        )
    return df


def with_slice_positions(df: DataFrame) -> DataFrame:
    """Add each row's partition ID (`SLICE`) and increasing row ID (`PLACE`). Materialise before relying on them."""
    return df.withColumns(
        {SLICE: spark_partition_id(), PLACE: monotonically_increasing_id()}
    )


def with_row_numbers(
    sliced_df: DataFrame, key: Sequence[str], output_col: str
) -> DataFrame:
    """Number each key's materialised, sorted rows from 1. Only the per-slice row counts are shuffled."""
    sizes = sliced_df.groupBy(*key, SLICE).agg(
        count("*").alias("__rows"), F.max(PLACE).alias("__last")
    )
    offset = F.sum("__rows").over(_cross_slice_window(key)) - col("__last")
    with_offsets = _broadcast_left_join(
        sliced_df, sizes.select(*key, SLICE, offset.alias("__shift")), (*key, SLICE)
    )
    return with_offsets.withColumn(output_col, col(PLACE) + col("__shift")).drop(
        "__shift"
    )


def _with_ordered_window_results(
    df: DataFrame, key: Sequence[str], history: History, n_partitions: int | None
) -> DataFrame:
    slice_window = Window.partitionBy(*key, SLICE).orderBy(PLACE)
    slice_aggs, carry_exprs, result_exprs = {}, {}, {}
    for name, neighbour in history.neighbours.items():
        boundary_agg = max_by if neighbour.direction == "lag" else min_by
        slice_aggs[name] = boundary_agg(
            neighbour.value, when(neighbour.value.isNotNull(), col(PLACE))
        )
        carry_exprs[name] = (
            NeighbourLookup(neighbour.direction, col(name))
            .function()
            .over(_cross_slice_window(key))
        )
        result_exprs[name] = coalesce(
            neighbour.function().over(slice_window), _outside(name)
        )
    for name, (value, aggregate, merge) in history.running.items():
        slice_aggs[name] = aggregate(value)
        carry_exprs[name] = aggregate(name).over(
            _cross_slice_window(key).rowsBetween(Window.unboundedPreceding, -1)
        )
        local_agg = aggregate(value).over(
            slice_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        result_exprs[name] = coalesce(
            merge(col(_outside(name)), local_agg), local_agg, _outside(name)
        )

    slice_stats = df.groupBy(*key, SLICE).agg(*_alias_columns(slice_aggs))
    carry_df = slice_stats.select(
        *key, SLICE, *[expr.alias(_outside(name)) for name, expr in carry_exprs.items()]
    )
    cast_exprs = {
        name: result_exprs[name].cast(slice_stats.schema[name].dataType)
        for name in history.running
    }
    if n_partitions:
        df = df.repartition(n_partitions, *key, SLICE)
    return _broadcast_left_join(df, carry_df, (*key, SLICE)).withColumns(
        result_exprs | cast_exprs
    )


def _aggregate_per_key(
    df: DataFrame, key: Sequence[str], history: History, refine: bool
) -> DataFrame:
    """Return one row per key with its aggregates, modes and medians. A single plan lets Spark run them concurrently."""
    agg_dfs = []
    if history.aggregates:
        agg_dfs.append(df.groupBy(*key).agg(*_alias_columns(history.aggregates)))
    if history.modes:
        modes = group_mode(
            df.select(*key, *_alias_columns(history.modes)), key, list(history.modes)
        )
        agg_dfs.append(modes.select(*key, *history.modes))
    if history.medians:
        values = df.select(*key, *_alias_columns(history.medians))
        agg_dfs.append(
            medians_by_histogram_refinement(values, key, list(history.medians), refine)
        )
    if len(agg_dfs) == 1:
        return agg_dfs[0]
    unioned = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), agg_dfs
    )
    agg_exprs = {
        name: first(name, ignorenulls=True)
        for name in unioned.columns
        if name not in key
    }
    return unioned.groupBy(*key).agg(*_alias_columns(agg_exprs))


def _broadcast_left_join(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str]
) -> DataFrame:
    if not on:
        return df.withColumns(
            {name: lookup_df.select(name).scalar() for name in lookup_df.columns}
        )
    return df.join(broadcast(lookup_df), list(on), "left")


def _cross_slice_window(key: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*key).orderBy(SLICE)


def _outside(name: str) -> str:
    return f"{name}_outside"


def _alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]
