"""Recover the row order of input files, which Spark does not preserve when it packs file splits into tasks."""

from __future__ import annotations

import re
from collections.abc import Callable
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, monotonically_increasing_id, struct

from panelmend.operators.joins import join_dimension
from panelmend.operators.tables import sort_for_write
from panelmend.sources.storage import checkpoint, materialise

SPLIT_COLUMNS = ("_path", "_split_start")
INDEX_COLUMN = "_index"

# Each separate file scan grows the query plan, so fall back to a sort above this many files.
MAX_SEPARATE_SCANS = 400


def with_file_position(scan: DataFrame) -> DataFrame:
    """Add the file path, split offset and row index used by `file_position` to an untransformed file scan."""
    return scan.select(
        "*",
        col("_metadata.file_path").alias("_path"),
        col("_metadata.file_block_start").alias("_split_start"),
        monotonically_increasing_id().alias(INDEX_COLUMN),
    )


def file_position() -> Column:
    """Return a sort key that orders `with_file_position` output by file path, then by position in the file."""
    return struct(*SPLIT_COLUMNS, INDEX_COLUMN)


def sort_by_file_position(df: DataFrame) -> DataFrame:
    """Sort `with_file_position` output so that a write preserves file order, and drop the position columns."""
    return sort_for_write(
        df, [col(name) for name in (*SPLIT_COLUMNS, INDEX_COLUMN)]
    ).drop(*SPLIT_COLUMNS, INDEX_COLUMN)


def rescan_in_order(
    scan: DataFrame, read_file: Callable[[str], DataFrame]
) -> DataFrame:
    """Re-read an untransformed file scan so that a write preserves file order. `read_file` reads a single file.

    The files are unioned in name order to avoid a shuffle.
    """

    def union_files(files: list[str]) -> DataFrame:
        if len(files) == 1:
            return read_file(re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(files[0])))
        return union_files(files[: len(files) // 2]).union(
            union_files(files[len(files) // 2 :])
        )

    files = sorted(scan.inputFiles())
    return (
        union_files(files)
        if 0 < len(files) <= MAX_SEPARATE_SCANS
        else sort_by_file_position(with_file_position(scan))
    )


def number_in_file_order(scan: DataFrame, output_col: str) -> DataFrame:
    """Number the rows of an untransformed file scan from 1, by file path and position in the file, without a sort.

    Splits can differ between reads, so the input is read once and materialised as Parquet.
    """
    return number_by_file_position(
        materialise(with_file_position(scan)), output_col, lit(1)
    )


def number_by_file_position(
    df: DataFrame, output_col: str, n_rows: Column
) -> DataFrame:
    """Add row numbers to materialised `with_file_position` output.

    Each input row represents `n_rows` consecutive rows and gets the number of the first.
    """
    splits = df.groupBy(*SPLIT_COLUMNS).agg(
        F.sum(n_rows).alias("rows"), F.min(INDEX_COLUMN).alias("first_index")
    )
    preceding_rows = F.sum("rows").over(Window.orderBy(*SPLIT_COLUMNS)) - col("rows")
    offsets = checkpoint(
        splits.select(
            *SPLIT_COLUMNS, (preceding_rows + 1 - col("first_index")).alias("_shift")
        )
    )
    numbered = join_dimension(df, offsets, SPLIT_COLUMNS).withColumn(
        output_col, col(INDEX_COLUMN) + col("_shift")
    )
    return numbered.drop(*SPLIT_COLUMNS, INDEX_COLUMN, "_shift")
