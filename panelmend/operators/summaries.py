"""Aggregations for dashboards and for choosing outlier bounds."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    count_distinct,
    count_if,
    floor,
    least,
    lit,
    map_from_arrays,
    regr_sxx,
    regr_sxy,
    regr_syy,
    sqrt,
    stack,
    try_divide,
    when,
)

from panelmend.operators.tables import add_missing_groups, melt, union_by_name

Bounds = tuple[float, float]


def count_rows_per_table(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per table with `table_name` and `n_rows`."""
    return union_by_name(
        table.agg(lit(name).alias("table_name"), count("*").alias("n_rows"))
        for name, table in tables.items()
    )


def count_distinct_entities(df: DataFrame, key: str) -> DataFrame:
    """Return a single row with `n_rows` and the exact number of distinct non-null keys, `n_entities`."""
    return df.agg(count("*").alias("n_rows"), count_distinct(key).alias("n_entities"))


def category_distribution(df: DataFrame, category: str, key: str) -> DataFrame:
    """Return `n_rows`, `n_entities` and `entity_share` (of the summed `n_entities`) per category, including null."""
    counts = df.groupBy(category).agg(
        count("*").alias("n_rows"), count_distinct(key).alias("n_entities")
    )
    return counts.withColumn(
        "entity_share", try_divide("n_entities", grand_total("n_entities"))
    )


def grand_total(column: str) -> Column:
    """Sum a column over all rows. The unpartitioned window runs in a single task, so aggregate to a few rows first."""
    return F.sum(column).over(Window.partitionBy())


def mean_by_category(df: DataFrame, category: str, value: str) -> DataFrame:
    """Return the `row_mean` of `value` per category. Entities are weighted by their row count."""
    return df.groupBy(category).agg(avg(value).alias("row_mean"))


def entity_grain_totals(
    df: DataFrame, category: str, value: str, key: str
) -> DataFrame:
    """Return a repeated value's mean and sum per category, at row grain and at entity grain (each entity once)."""
    per_entity = df.groupBy(category, key).agg(
        F.sum(value).alias("_sum"), count(value).alias("_count")
    )
    entity_value = when(col(key).isNotNull(), try_divide("_sum", "_count"))
    return per_entity.groupBy(category).agg(
        try_divide(F.sum("_sum"), F.sum("_count")).alias("row_mean"),
        F.sum("_sum").alias("row_sum"),
        count(entity_value).alias("n_entities"),
        avg(entity_value).alias("entity_mean"),
        F.sum(entity_value).alias("entity_sum"),
    )


def histogram(
    df: DataFrame, value: Column, low: float, high: float, bin_width: float
) -> DataFrame:
    """Return `n_rows` per bin [`bin_low`, `bin_high`), including empty bins. The last bin also includes `high`."""
    n_bins = math.ceil((high - low) / bin_width)
    in_range_df = df.select(value.alias("value")).where(col("value").between(low, high))
    binned = in_range_df.select(
        least(floor((col("value") - low) / bin_width), lit(n_bins - 1)).alias("bin"),
        "value",
    )
    grouped = union_by_name(
        [df.sparkSession.range(n_bins, numPartitions=1).toDF("bin"), binned]
    ).groupBy("bin")
    bin_low = col("bin").cast("int") * bin_width + low
    return grouped.agg(count("value").alias("n_rows")).select(
        bin_low.alias("bin_low"),
        least(bin_low + bin_width, lit(high)).alias("bin_high"),
        "n_rows",
    )


def range_profile(
    df: DataFrame, key: str, values: Mapping[str, Column], ranges: Mapping[str, Bounds]
) -> DataFrame:
    """Return `n_rows`, `n_entities` and the column's `range_max` per `column_name` and in-range `value`."""
    low, high = get_range_bounds(ranges)
    in_range_df = melt(df, key, values).where(col("value").between(low, high))
    counts = in_range_df.groupBy("column_name", "value").agg(
        count("*").alias("n_rows"), count_distinct(key).alias("n_entities")
    )
    # One row per column, which makes it safe to broadcast.
    max_values = in_range_df.groupBy("column_name").agg(
        F.max("value").alias("range_max")
    )
    return counts.join(broadcast(max_values), "column_name")


def get_range_bounds(ranges: Mapping[str, Bounds]) -> tuple[Column, Column]:
    """Return expressions that look up the lower and upper bound for a melted row's `column_name`."""
    names = lit(list(ranges))
    lows, highs = zip(*ranges.values())
    low, high = (
        map_from_arrays(names, lit(list(bounds)))[col("column_name")]
        for bounds in (lows, highs)
    )
    return low, high


def range_persistence(
    df: DataFrame, key: str, value: Column, period: Column, low: float, high: float
) -> DataFrame:
    """Return `n_rows`, `rows_in_range` and distinct `periods_in_range` for each entity with a value in the range."""
    in_range = col("value").between(low, high)
    return (
        df.where(col(key).isNotNull())
        .select(key, value.alias("value"), period.alias("period"))
        .groupBy(key)
        .agg(
            count("*").alias("n_rows"),
            count_if(in_range).alias("rows_in_range"),
            count_distinct(when(in_range, col("period"))).alias("periods_in_range"),
        )
        .where(col("rows_in_range") > 0)
    )


def has_multiple_values(value: Column) -> Column:
    """Check whether a group's values differ. Variance is unreliable here, as rounding may leave it just above zero."""
    return F.min(value) < F.max(value)


def pairwise_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation of every column pair in one pass, over the `n_rows` that have both values.

    The coefficient is null when either column is constant over those rows.
    """
    pairs = list(combinations(sorted(columns), 2))
    stack_args = [
        arg for index, pair in enumerate(pairs) for arg in (lit(index), *pair)
    ]
    numeric_df = df.select(*[col(column).cast("double") for column in columns])
    points = numeric_df.select(
        stack(lit(len(pairs)), *stack_args).alias("pair", "a", "b")
    )
    # Spark's `corr` divides by zero for a constant column, which ANSI mode turns into an error.
    pearson = try_divide(
        regr_sxy("b", "a"), sqrt(regr_sxx("b", "a")) * sqrt(regr_syy("b", "a"))
    )
    correlation = when(
        has_multiple_values(col("a")) & has_multiple_values(col("b")), pearson
    )
    pair_stats = (
        points.dropna()
        .groupBy("pair")
        .agg(count("*").alias("n_rows"), correlation.alias("correlation"))
    )
    name_a, name_b = (lit(list(names))[col("pair")] for names in zip(*pairs))
    return add_missing_groups(pair_stats, "pair", range(len(pairs)), ["n_rows"]).select(
        name_a.alias("measure_a"), name_b.alias("measure_b"), "n_rows", "correlation"
    )
