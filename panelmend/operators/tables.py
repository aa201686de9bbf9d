"""Operators for reshaping, sorting, numbering and deduplicating rows."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    bit_count,
    bit_or,
    bitwise_not,
    call_function,
    col,
    count,
    desc_nulls_first,
    desc_nulls_last,
    explode,
    lit,
    shiftright,
    spark_partition_id,
    when,
)

from panelmend.functions.rules import encode_values
from panelmend.operators.joins import join_dimension
from panelmend.operators.names import ColumnNames, as_column_names, quoted
from panelmend.operators.panel import Panel
from panelmend.operators.slices import (
    PLACE,
    SLICE,
    with_slice_positions,
    with_row_numbers,
)
from panelmend.sources.storage import checkpoint, materialise

# For rank limits up to this threshold, Spark applies the limit within each partition before the shuffle.
_GROUP_LIMIT_CONF_KEY = "spark.sql.optimizer.windowGroupLimitThreshold"

# Spark pads part-file numbers to five digits, so more files than this would not sort by name.
MAX_ORDERED_PARTS = 100_000


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null and keeping duplicate rows."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns simultaneously, so names can be swapped. Raise ValueError if a name would be duplicated."""
    renamed = [mapping.get(column, column) for column in df.columns]
    if len({name.lower() for name in renamed}) < len(renamed):
        raise ValueError(f"Renaming would repeat a column name: {renamed}")
    return df.toDF(*renamed)


def split_domains(
    df: DataFrame, domains: Mapping[str, Sequence[str]]
) -> dict[str, DataFrame]:
    """Return one DataFrame per domain, projected to that domain's columns."""
    return {name: df.select(*columns) for name, columns in domains.items()}


def sort_panel(df: DataFrame, key: ColumnNames, order_by: ColumnNames) -> DataFrame:
    """Sort globally by `key`, then `order_by`, ascending with nulls last."""
    return sort_for_write(
        df,
        [
            asc_nulls_last(name)
            for name in (*as_column_names(key), *as_column_names(order_by))
        ],
    )


def sort_for_write(df: DataFrame, order_by: Sequence[Column]) -> DataFrame:
    """Sort globally so that the written part files are in order when listed by name."""
    if (
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        <= MAX_ORDERED_PARTS
    ):
        return df.orderBy(*order_by)
    return df.repartitionByRange(MAX_ORDERED_PARTS, *order_by).sortWithinPartitions(
        *order_by
    )


def number_rows(df: DataFrame, order_by: ColumnNames, output_col: str) -> DataFrame:
    """Add consecutive row numbers from 1, ascending with nulls last, without moving all rows to one partition."""
    return (
        Panel.of(df, (), order_by)
        .derive(lambda history: {output_col: history.position()})
        .to_df()
    )


def sort_and_number(
    df: DataFrame, key: ColumnNames, order_by: ColumnNames, output_col: str
) -> DataFrame:
    """Sort like `sort_panel` and number the rows from 1. The sort is checkpointed, so it runs only once."""
    return with_row_numbers(
        checkpoint(with_slice_positions(sort_panel(df, key, order_by))), (), output_col
    ).drop(SLICE, PLACE)


def number_stacked_rows(
    df: DataFrame, source_col: str, row_number_col: str, output_col: str
) -> DataFrame:
    """Number rows like `number_rows`, for a union of a few sources that each have their own unique row numbers.

    If those numbers are contiguous, adding a per-source offset is enough. Otherwise they are ranked using a bitmap,
    which also avoids sorting the rows.
    """
    source_stats = sorted(
        df.groupBy(source_col)
        .agg(count("*"), F.min(row_number_col), F.max(row_number_col))
        .collect()
    )
    if not source_stats or any(
        last - first + 1 != n_rows for _, n_rows, first, last in source_stats
    ):
        return _number_rows_by_bitmap(df, source_col, row_number_col, output_col)
    cumulative_counts = accumulate(n_rows for _, n_rows, _, _ in source_stats)
    offsets = {
        source: end - last
        for (source, _, _, last), end in zip(source_stats, cumulative_counts)
    }
    return df.withColumn(
        output_col, col(row_number_col) + encode_values(col(source_col), offsets)
    )


def latest_per_key(
    df: DataFrame, key: ColumnNames, order_by: ColumnNames, nulls_last: bool = True
) -> DataFrame:
    """Return the latest row for each key. Each partition is deduplicated locally before the shuffle."""
    descending = desc_nulls_first if nulls_last else desc_nulls_last
    return top_n_per_group(
        df, key, [descending(name) for name in as_column_names(order_by)], 1, "_place"
    ).drop("_place")


def top_n_per_group(
    df: DataFrame,
    group_cols: ColumnNames,
    order_by: Sequence[Column],
    n: int,
    rank_col: str = "place",
) -> DataFrame:
    """Return the top `n` rows per group, ranked from 1. Only each partition's local top `n` rows are shuffled."""

    def filter_top_n(input_df: DataFrame, *extra_keys: str) -> DataFrame:
        rank = F.row_number().over(
            Window.partitionBy(*as_column_names(group_cols), *extra_keys).orderBy(
                *order_by
            )
        )
        return input_df.withColumn(rank_col, rank).where(col(rank_col) <= n)

    if n > int(df.sparkSession.conf.get(_GROUP_LIMIT_CONF_KEY)):
        df = filter_top_n(df.withColumn("__task", spark_partition_id()), "__task").drop(
            "__task"
        )
    return filter_top_n(df)


def with_column_evaluated_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column that is evaluated once per row. A plain `withColumn` is inlined into every later filter on it."""
    return df.select("*", explode(array(value)).alias(name))


def melt(
    df: DataFrame, id_cols: ColumnNames, values: Mapping[str, Column]
) -> DataFrame:
    """Unpivot `values` into `column_name` and `value`, one row per input row and value. The values share one type."""
    wide = df.select(
        *as_column_names(id_cols),
        *[value.alias(f"_{name}") for name, value in values.items()],
    )
    value_cols = [col(f"_{name}").alias(name) for name in values]
    return wide.unpivot(
        list(as_column_names(id_cols)), value_cols, "column_name", "value"
    )


def add_missing_groups(
    df: DataFrame,
    group_col: str,
    labels: Iterable[str | int],
    count_cols: Sequence[str],
) -> DataFrame:
    """Return a row for each of a small set of `labels`. Missing groups get 0 in `count_cols` and null elsewhere."""
    expected = df.sparkSession.range(1, numPartitions=1).select(
        explode(lit(list(labels))).alias(group_col)
    )
    return expected.join(df, group_col, "left").fillna(0, list(count_cols))


def _number_rows_by_bitmap(
    df: DataFrame, source_col: str, row_number_col: str, output_col: str
) -> DataFrame:
    """Build a bitmap of the row numbers in blocks of eight 64-bit words, and rank each row by its prefix popcount."""
    row_number = col(row_number_col).cast("long")
    words = [f"_word_{index}" for index in range(8)]
    word_index = shiftright(row_number, 6).bitwiseAND(7)
    bit_index = row_number.bitwiseAND(63).cast("int")

    def shift_to_bit_index(pattern: int) -> Column:
        return call_function("shiftleft", lit(pattern).cast("long"), bit_index)

    rows = df.withColumn("_block", shiftright(row_number, 9))
    bit_mask = shift_to_bit_index(1)
    higher_bits = shift_to_bit_index(-2)
    bitmap_aggs = [
        bit_or(when(word_index == index, bit_mask).otherwise(0)).alias(word)
        for index, word in enumerate(words)
    ]
    blocks = materialise(
        rows.groupBy(source_col, "_block").agg(count("*").alias("_rows"), *bitmap_aggs)
    )
    n_rows = col("_rows")
    if not blocks.where(
        col(source_col).isNull() | (sum(map(bit_count, words)) != n_rows)
    ).isEmpty():
        # A bitmap cannot represent null or duplicate row numbers, so fall back to sorting.
        return number_rows(df, (source_col, row_number_col), output_col)

    block_panel = Panel.of(blocks, (), (source_col, "_block"))
    blocks = (
        block_panel.derive(
            lambda history: {"_before": history.so_far(n_rows, F.sum) - n_rows}
        )
        .to_df()
        .drop("_rows")
    )
    position = col("_before")
    for index, word in enumerate(words):
        prefix_mask = (
            when(word_index > index, -1)
            .when(word_index == index, bitwise_not(higher_bits))
            .otherwise(0)
        )
        position += bit_count(col(word).bitwiseAND(prefix_mask))
    numbered = join_dimension(
        rows, materialise(blocks), (source_col, "_block")
    ).withColumn(output_col, position)
    return numbered.select(*map(quoted, dict.fromkeys([*df.columns, output_col])))
