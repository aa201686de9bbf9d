"""Approximate aggregations using mergeable sketches. Each scans once and shuffles only fixed-size sketches."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    call_function,
    col,
    count,
    get,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    posexplode,
    xxhash64,
)

from panelmend.operators.tables import add_missing_groups, melt

# 2^14 HyperLogLog registers give a standard error of 0.8%.
DISTINCT_SKETCH_BITS = 14


def approx_distinct_rollup(
    df: DataFrame, group_cols: Sequence[str], key: str
) -> DataFrame:
    """Return `n_rows` and `approx_entities` per group and subtotal; `level` is the number of rolled-up columns.

    Subtotals merge the finest-grained sketches, which avoids double-counting entities and rescanning the input.
    """
    group_sketches = (
        df.where(col(key).isNotNull())
        .groupBy(*group_cols)
        .agg(
            count("*").alias("n_rows"),
            hll_sketch_agg(xxhash64(key), DISTINCT_SKETCH_BITS).alias("sketch"),
        )
    )
    return group_sketches.rollup(*group_cols).agg(
        bit_count(grouping_id()).alias("level"),
        F.sum("n_rows").alias("n_rows"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_entities"),
    )


def approx_percentiles(
    df: DataFrame,
    values: Mapping[str, Column],
    percentiles: Sequence[int],
    rank_error: float = 0.0002,
) -> DataFrame:
    """Return an `estimate` per `column_name` and `pct`, with a rank error of at most `rank_error * n_values`."""
    estimates = percentile_approx(
        "value", [pct / 100 for pct in percentiles], math.ceil(1 / rank_error)
    )
    agg_exprs = [count("value").alias("n_values"), estimates.alias("all")]
    per_column = melt(df, (), values).groupBy("column_name").agg(*agg_exprs)
    return (
        add_missing_groups(per_column, "column_name", values, ["n_values"])
        .select("*", posexplode(lit(list(percentiles))).alias("index", "pct"))
        .select("column_name", "pct", "n_values", get("all", "index").alias("estimate"))
    )


def approx_frequent_values(
    df: DataFrame, columns: Sequence[str], share: float
) -> DataFrame:
    """Return the non-null values of string columns that occur in at least `share` of the rows, with `approx_rows`.

    There are no false negatives, no value below `share / 2` is reported, and the frequency error is under `share / 4`.
    """
    # A frequent-items sketch that tracks n values has a count error of at most 2.7 / n of the rows.
    max_items_tracked = math.ceil(16 / share)
    k = math.ceil(2 / share)
    top_k = call_function("approx_top_k", col("value"), lit(k), lit(max_items_tracked))
    return (
        melt(df, (), {column: col(column) for column in columns})
        .groupBy("column_name")
        .agg(count("*").alias("total_rows"), top_k.alias("frequent"))
        .select("column_name", "total_rows", inline("frequent"))
        .where(
            col("item").isNotNull() & (col("count") >= 0.75 * share * col("total_rows"))
        )
        .select(
            "column_name",
            col("item").alias("value"),
            "total_rows",
            col("count").alias("approx_rows"),
        )
    )
