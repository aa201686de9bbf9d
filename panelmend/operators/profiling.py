"""Data quality profiling of tables before they are cleaned."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    col,
    count,
    count_if,
    desc,
    length,
    lit,
    log,
    struct,
    try_divide,
    when,
)
from pyspark.sql.types import FractionalType, StringType

from panelmend.functions.numbers import coerce_numeric
from panelmend.functions.rules import category_ordinal, encode_values
from panelmend.functions.text import digit_shape, strip_whitespace
from panelmend.operators.summaries import Bounds, get_range_bounds
from panelmend.operators.tables import (
    add_missing_groups,
    melt,
    top_n_per_group,
    union_by_name,
    with_column_evaluated_once,
)
from panelmend.sources.storage import checkpoint

# A variance below this fraction of the mean square has lost too much precision to catastrophic cancellation.
_MIN_SAFE_VARIANCE = 1e-4


def value_counts(df: DataFrame, values: Mapping[str, Column]) -> DataFrame:
    """Return `n_rows` per `column_name` and distinct `value`, including null."""
    return (
        melt(df, (), values)
        .groupBy("column_name", "value")
        .agg(count("*").alias("n_rows"))
    )


def text_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Profile each string column: null, blank, numeric and distinct counts, maximum length, and numeric min and max."""
    text = col("value")
    counts = value_counts(df, {column: col(column) for column in columns}).withColumn(
        "number", coerce_numeric(text)
    )
    profile = counts.groupBy("column_name").agg(
        F.sum("n_rows").alias("n_rows"),
        _count_rows_where(text.isNull()).alias("n_null"),
        _count_rows_where(strip_whitespace(text) == "").alias("n_blank"),
        _count_rows_where(col("number").isNotNull()).alias("n_numeric"),
        count(text).alias("n_distinct"),
        F.max(length(text)).alias("max_length"),
        F.min("number").alias("min_number"),
        F.max("number").alias("max_number"),
    )
    return add_missing_groups(
        profile,
        "column_name",
        columns,
        ["n_rows", "n_null", "n_blank", "n_numeric", "n_distinct"],
    )


def content_summary(df: DataFrame) -> DataFrame:
    """Return row, null, distinct and character counts per column of any type, for reconciling copies of a table."""
    # Adding zero normalises -0.0 to 0.0, so the two are not counted as distinct after the cast to string.
    fractional_cols = {
        field.name: df[field.name] + 0
        for field in df.schema
        if isinstance(field.dataType, FractionalType)
    }
    values = {
        name: fractional_cols.get(name, df[name]).cast("string") for name in df.columns
    }
    summary = (
        value_counts(df, values)
        .groupBy("column_name")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            _count_rows_where(col("value").isNull()).alias("n_missing"),
            count("value").alias("n_distinct"),
            F.sum(length("value") * col("n_rows")).alias("n_chars"),
        )
    )
    name = col("column_name")
    is_text = name.isin(
        [field.name for field in df.schema if field.dataType == StringType()]
    )
    return add_missing_groups(
        summary, "column_name", df.columns, summary.columns[1:]
    ).select(
        name,
        category_ordinal(name, df.columns).alias("column_no"),
        "n_rows",
        "n_missing",
        "n_distinct",
        when(is_text, col("n_chars")).alias("n_chars"),
    )


def dirty_patterns(df: DataFrame, columns: Sequence[str], top_n: int = 10) -> DataFrame:
    """Return the most frequent non-numeric text patterns per column, each with its minimum value as an example."""
    cells = melt(df, (), {column: col(column) for column in columns}).where(
        col("value").isNotNull()
    )
    patterns = (
        with_column_evaluated_once(cells, "number", coerce_numeric(col("value")))
        .where(col("number").isNull())
        .groupBy("column_name", digit_shape(col("value")).alias("pattern"))
        .agg(count("*").alias("n_cells"), F.min("value").alias("example"))
    )
    top_patterns = top_n_per_group(
        patterns, "column_name", [desc("n_cells"), asc("pattern")], top_n
    )
    return top_patterns.select("column_name", "place", "pattern", "n_cells", "example")


def range_violations(
    df: DataFrame, key: str, values: Mapping[str, Column], ranges: Mapping[str, Bounds]
) -> DataFrame:
    """Count each column's null, below-range, valid and above-range values, and the entities affected."""
    low, high = get_range_bounds(ranges)
    value = col("value")
    conditions = {
        "n_missing": value.isNull(),
        "n_below": value < low,
        "n_valid": value.between(low, high),
        "n_above": value > high,
    }
    count_exprs = [
        count_if(condition).alias(name) for name, condition in conditions.items()
    ]
    per_entity = melt(df, key, values).groupBy("column_name", key).agg(*count_exprs)
    has_key = col(key).isNotNull()
    report = per_entity.groupBy("column_name").agg(
        *[F.sum(name).alias(name) for name in conditions],
        count_if(has_key & (col("n_below") + col("n_above") > 0)).alias(
            "entities_affected"
        ),
        count_if(has_key & (col("n_valid") == 0)).alias("entities_without_valid"),
    )
    return add_missing_groups(report, "column_name", values, report.columns[1:])


def value_conflicts(df: DataFrame, key: str, values: Mapping[str, Column]) -> DataFrame:
    """Count conflicts in columns that should be constant per entity, and the cells that using the mode would change."""
    value, n_rows = col("value"), col("n_rows")
    counts = (
        melt(
            df.where(col(key).isNotNull()),
            key,
            {name: column.cast("string") for name, column in values.items()},
        )
        .groupBy("column_name", key, "value")
        .agg(count("*").alias("n_rows"))
    )
    has_value = value.isNotNull()
    per_entity = counts.groupBy("column_name", key).agg(
        count(value).alias("n_values"),
        _count_rows_where(has_value).alias("n_known"),
        _count_rows_where(~has_value).alias("n_gaps"),
        F.max(when(has_value, struct(n_rows, value))).alias("last_winner"),
        F.min(when(has_value, struct(-n_rows, value))).alias("first_winner"),
    )
    report = per_entity.groupBy("column_name").agg(
        count_if(col("n_values") > 1).alias("n_conflicted"),
        count_if(col("first_winner.value") != col("last_winner.value")).alias("n_tied"),
        count_if(col("n_values") == 0).alias("n_unknown"),
        F.sum(col("n_known") - col("last_winner.n_rows")).alias("cells_overwritten"),
        F.sum(when(col("n_values") > 0, col("n_gaps"))).alias("cells_filled"),
    )
    return add_missing_groups(report, "column_name", values, report.columns[1:])


def compute_distribution_drift(
    before_df: DataFrame, after_df: DataFrame, buckets: Mapping[str, Column]
) -> DataFrame:
    """Compute the population stability index (`psi`) and largest change in bucket share (`max_shift`) per column.

    Bucket counts on both sides get additive smoothing of 0.5, so the PSI stays finite when one side lacks a bucket.
    """
    string_buckets = {name: bucket.cast("string") for name, bucket in buckets.items()}
    is_after = col("is_after")
    combined = union_by_name(
        [
            before_df.withColumn("is_after", lit(False)),
            after_df.withColumn("is_after", lit(True)),
        ]
    )
    counts = checkpoint(
        melt(combined, "is_after", string_buckets)
        .groupBy("column_name", "value")
        .agg(
            (count_if(~is_after) + 0.5).alias("before"),
            (count_if(is_after) + 0.5).alias("after"),
        )
    )
    # Bucket cardinality is unbounded for raw text, so broadcast only the totals (one row per column).
    total_exprs = [
        F.sum("before").alias("all_before"),
        F.sum("after").alias("all_after"),
    ]
    column_totals = counts.groupBy("column_name").agg(*total_exprs)
    p = col("before") / col("all_before")
    q = col("after") / col("all_after")
    drift = (
        counts.join(broadcast(column_totals), "column_name")
        .groupBy("column_name")
        .agg(
            count("*").alias("n_buckets"),
            F.sum((q - p) * log(q / p)).alias("psi"),
            F.max(F.abs(q - p)).alias("max_shift"),
        )
    )
    return add_missing_groups(drift, "column_name", buckets, drift.columns[1:])


def compute_sigma_clipped_bounds(
    df: DataFrame, values: Mapping[str, Column], sigmas: float = 3.0
) -> DataFrame:
    """Compute bounds per column by iteratively removing values more than `sigmas` standard deviations from the mean.

    The table is scanned once to build value counts. Each iteration aggregates those to one row per column.
    """
    value = col("value")
    counts = checkpoint(value_counts(df, values)).where(value.isNotNull())
    ranges = dict.fromkeys(values, (-math.inf, math.inf))
    centres = dict.fromkeys(values, 0.0)
    iterations = dict.fromkeys(values, 0)
    agg_exprs = _retained_stats_exprs()
    converged = False
    while not converged:
        offset = value - encode_values(col("column_name"), centres)
        flagged = counts.withColumns(
            {"kept": value.between(*get_range_bounds(ranges)), "offset": offset}
        )
        summary = flagged.groupBy("column_name").agg(*agg_exprs)
        converged = True
        for stats in summary.collect():
            name = stats.column_name
            bounds = (stats.lower_bound, stats.upper_bound)
            variance = stats.mean_square - stats.mean_offset * stats.mean_offset
            if stats.lower_bound == stats.upper_bound or not math.isfinite(variance):
                continue
            if (
                variance < stats.mean_square * _MIN_SAFE_VARIANCE
                and centres[name] != stats.kept_mean
            ):
                # The centre is too far from the retained values for a precise variance; recentre and recompute.
                centres[name], converged = stats.kept_mean, False
                continue
            margin = sigmas * math.sqrt(max(variance, 0.0))
            clipped = max(stats.lower_bound, stats.kept_mean - margin), min(
                stats.upper_bound, stats.kept_mean + margin
            )
            if clipped != bounds:
                ranges[name], iterations[name], converged = (
                    clipped,
                    iterations[name] + 1,
                    False,
                )
    n_iterations = encode_values(col("column_name"), iterations).alias("n_rounds")
    return summary.select(
        "column_name",
        n_iterations,
        "n_kept",
        "n_removed",
        "lower_bound",
        "upper_bound",
        "kept_mean",
    )


def _retained_stats_exprs() -> list[Column]:
    """Build the aggregate expressions for the value counts flagged as `kept`."""
    is_retained = col("kept")
    value = col("value")
    offset = col("offset")

    def weighted_mean(column: Column) -> Column:
        return try_divide(
            F.sum(when(is_retained, column * col("n_rows"))),
            _count_rows_where(is_retained),
        )

    return [
        _count_rows_where(is_retained).alias("n_kept"),
        _count_rows_where(~is_retained).alias("n_removed"),
        F.min(when(is_retained, value)).alias("lower_bound"),
        F.max(when(is_retained, value)).alias("upper_bound"),
        weighted_mean(value).alias("kept_mean"),
        weighted_mean(offset).alias("mean_offset"),
        weighted_mean(offset * offset).alias("mean_square"),
    ]


def _count_rows_where(condition: Column) -> Column:
    """Sum `n_rows` over the value counts that match `condition`."""
    return F.sum(when(condition, col("n_rows")).otherwise(0))
