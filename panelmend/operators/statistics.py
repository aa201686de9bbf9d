"""Exact modes and medians per entity, for entities of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    lit,
    log2,
    posexplode,
    rint,
    signum,
    struct,
    when,
)

from panelmend.operators.names import ColumnNames, as_column_names
from panelmend.operators.skew import find_hot_keys
from panelmend.sources.storage import checkpoint, materialise

# Buckets per power of two in the two refinement passes. A double has 2^12 sign and exponent combinations of 2^52 values
# each, so no pass of `medians_by_histogram_refinement` produces more than a few million buckets per key.
_BUCKETS_PER_DOUBLING = (2.0**10, 2.0**31)
_SMALLEST_EXPONENT = -1075


def group_mode(df: DataFrame, key: ColumnNames, columns: ColumnNames) -> DataFrame:
    """Return one row per key with `n_rows`, each column's non-null mode, and its frequency in `<column>_votes`.

    Ties resolve to the smallest value. Rows are counted per key and value, which distributes a hot key across tasks.
    """
    key, columns = as_column_names(key), as_column_names(columns)
    counts = df.groupingSets(
        [[*key, column] for column in columns], *key, *columns
    ).agg(F.count("*").alias("_votes"))
    modes = counts.groupBy(*key).agg(
        (F.sum("_votes") / len(columns)).cast("long").alias("n_rows"),
        *[
            mode_from_counts(col(column), col("_votes")).alias(column)
            for column in columns
        ],
    )
    return modes.select(
        *key,
        "n_rows",
        *[col(column)["value"].alias(column) for column in columns],
        *[
            coalesce(-col(column)["against"], lit(0)).alias(f"{column}_votes")
            for column in columns
        ],
    )


def mode_from_counts(value: Column, count: Column) -> Column:
    """Aggregate value counts to a struct of the mode's negated count (`against`) and its `value`."""
    candidate = struct((-count).alias("against"), value.alias("value"))
    return F.min(when(value.isNotNull() & (count > 0), candidate))


def group_median(
    df: DataFrame, key: ColumnNames, columns: ColumnNames, *extra_aggs: Column
) -> DataFrame:
    """Return one row per key with the exact median of each column and any `extra_aggs`, computed in the same pass.

    An even number of values gives the mean of the middle two, and no values gives null. Spark's built-in median
    buffers a key's values in memory, so hot keys use `medians_by_histogram_refinement` instead.
    """
    key, columns = as_column_names(key), as_column_names(columns)
    hot_keys = find_hot_keys(df, key)
    if hot_keys is None:
        return df.groupBy(*key).agg(
            *extra_aggs, *[F.median(column).alias(column) for column in columns]
        )

    per_key = df.groupBy(*key).agg(
        *extra_aggs,
        *[
            F.median(when(~hot_keys.is_hot, col(column))).alias(column)
            for column in columns
        ],
    )
    # One row per hot key, so at most `skew.MAX_SLICES` rows.
    hot_medians = medians_by_histogram_refinement(
        materialise(df.where(hot_keys.is_hot).select(*key, *columns)), key, columns
    )
    hot_medians = checkpoint(
        hot_medians.select(
            struct(*key).alias("_key"), struct(*columns).alias("_medians")
        )
    )
    return (
        per_key.join(broadcast(hot_medians), struct(*key) == col("_key"), "left")
        .withColumns(
            {column: coalesce(column, col("_medians")[column]) for column in columns}
        )
        .drop("_key", "_medians")
    )


def medians_by_histogram_refinement(
    df: DataFrame, key: Sequence[str], columns: Sequence[str], refine: bool = True
) -> DataFrame:
    """Compute exact medians for a few very large groups, shuffling and sorting only bucket counts.

    Each of three passes builds a histogram and finds the range of the buckets that contain the middle ranks, which
    the next pass divides into finer buckets. That range, one row per key and column, is broadcast. If `refine` is
    false, only the last pass runs, with one bucket per distinct value.
    """
    value = col("value")
    value_array = array(*[col(column).cast("double") for column in columns])
    values = df.select(
        struct(*key).alias("key"), posexplode(value_array).alias("index", "value")
    )
    candidates = values.where(value.isNotNull()).withColumns(
        {"n_below": lit(0), "n_above": lit(0)}
    )
    for resolution in _BUCKETS_PER_DOUBLING if refine else ():
        magnitude = rint((log2(F.abs(value)) - _SMALLEST_EXPONENT) * resolution)
        median_range = _find_median_range(
            candidates, coalesce(signum(value) * magnitude, lit(0.0))
        )
        candidates = values.join(broadcast(median_range), ["key", "index"]).where(
            value.between(col("low"), col("high"))
        )

    median = col("low") / 2 + col("high") / 2
    median_exprs = [
        F.max(when(col("index") == index, median)).alias(name)
        for index, name in enumerate(columns)
    ]
    return (
        _find_median_range(candidates, value)
        .groupBy("key")
        .agg(*median_exprs)
        .select("key.*", *columns)
    )


def _find_median_range(values: DataFrame, bucket: Column) -> DataFrame:
    """Return the `low` and `high` bounds of the buckets containing the middle ranks, and the counts below and above."""
    buckets = values.groupBy("key", "index", "n_below", "n_above", bucket).agg(
        F.count("*").alias("size"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    )
    column_window = Window.partitionBy("key", "index")
    cumulative_count = F.sum("size").over(column_window.orderBy("low"))
    ranked_buckets = buckets.withColumns(
        {
            "n_below": col("n_below") + cumulative_count - col("size"),
            "n_above": col("n_above")
            + F.sum("size").over(column_window)
            - cumulative_count,
        }
    )
    return (
        ranked_buckets.where(F.abs(col("n_below") - col("n_above")) <= col("size"))
        .groupBy("key", "index")
        .agg(
            *[F.min(name).alias(name) for name in ("low", "n_below", "n_above")],
            F.max("high").alias("high"),
        )
    )
