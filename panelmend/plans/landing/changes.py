"""Schema drift detection and record-level change detection for downloads."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_except,
    array_remove,
    broadcast,
    col,
    concat,
    inline,
    lag,
    lead,
    lit,
    map_filter,
    map_keys,
    size,
    sort_array,
    struct,
    try_element_at,
    when,
)

from panelmend.operators.tables import latest_per_key, with_column_evaluated_once
from panelmend.plans.landing.downloads import FILE
from panelmend.plans.schema import HEADER_NAMES
from panelmend.sources.csv_lines import (
    OPEN_QUOTE,
    TOO_FEW_FIELDS,
    TOO_MANY_FIELDS,
    CsvLines,
    file_headers,
)

EXPECTED_HEADER_NAMES = list(HEADER_NAMES.values())


def detect_header_drift(lines: DataFrame) -> DataFrame:
    """Report the missing and extra columns in each file's header, and whether the expected columns are reordered."""
    headers = file_headers(lines, FILE)
    known_columns = lit(EXPECTED_HEADER_NAMES)
    is_unlabelled = col("file_name").startswith("test")
    expected = when(
        is_unlabelled, array_remove(known_columns, "credit_score")
    ).otherwise(known_columns)
    actual = col("names")
    in_file_order = F.filter(
        array_distinct(actual), lambda name: array_contains(expected, name)
    )
    in_expected_order = F.filter(expected, lambda name: array_contains(actual, name))
    return headers.select(
        *FILE,
        size(actual).alias("n_columns"),
        sort_array(array_except(expected, actual)).alias("missing_columns"),
        sort_array(array_except(actual, expected)).alias("extra_columns"),
        (in_file_order != in_expected_order).alias("reordered"),
    )


def diff_downloads(files: CsvLines) -> DataFrame:
    """Return the records added, removed or changed in each download relative to the previous one.

    Malformed lines are skipped, and each download is deduplicated by record id, keeping the last line. Values are
    compared by column name, and only for columns present in both versions.
    """
    # Each record has at most one row per day here, and the one-row-per-day date table is small enough to broadcast.
    record_window = Window.partitionBy("record_id").orderBy("download_date")
    versions = _latest_records_per_download(files).join(
        broadcast(_download_dates(files)), "download_date"
    )
    versions = versions.withColumns(
        {
            "is_new": ~lag("download_date")
            .over(record_window)
            .eqNullSafe(col("day_before")),
            "is_last": ~lead("download_date")
            .over(record_window)
            .eqNullSafe(col("day_after")),
            "earlier": lag("record").over(record_window),
        }
    ).withColumn("differing", _changed_column_names(col("record"), col("earlier")))

    empty_array = array().cast("array<string>")
    added = _change_struct("added", "download_date", "day_before", empty_array)
    changed = _change_struct("changed", "download_date", "day_before", col("differing"))
    removed = _change_struct("removed", "day_after", "download_date", empty_array)
    added_or_changed = when(col("is_new"), added).when(size("differing") > 0, changed)
    return versions.select(
        inline(array_compact(array(added_or_changed, when(col("is_last"), removed))))
    )


def _latest_records_per_download(files: CsvLines) -> DataFrame:
    lines = files.aligned(
        EXPECTED_HEADER_NAMES, skip=(OPEN_QUOTE, TOO_MANY_FIELDS, TOO_FEW_FIELDS)
    )
    record_id = col("record.values")[EXPECTED_HEADER_NAMES.index("id")]
    records = with_column_evaluated_once(
        lines, "record", struct("values", "others")
    ).where(record_id != "")
    records = records.select(
        "download_date", record_id.alias("record_id"), "line_id", "record"
    )
    return latest_per_key(records, ("download_date", "record_id"), "line_id")


def _download_dates(files: CsvLines) -> DataFrame:
    window = Window.orderBy("download_date")
    adjacent_dates = {
        "day_before": lag("download_date").over(window),
        "day_after": lead("download_date").over(window),
    }
    return files.headers.select("download_date").distinct().withColumns(adjacent_dates)


def _changed_column_names(new: Column, old: Column) -> Column:
    """Return the sorted names of the columns that differ between two record versions.

    A column missing from either version compares as null and is excluded.
    """
    changed_known = F.filter(
        lit(EXPECTED_HEADER_NAMES),
        lambda _, index: new["values"][index] != old["values"][index],
    )
    changed_extra = map_filter(
        new["others"], lambda name, value: value != try_element_at(old["others"], name)
    )
    return sort_array(concat(changed_known, map_keys(changed_extra)))


def _change_struct(
    change_kind: str,
    date_column: str,
    previous_date_column: str,
    changed_columns: Column,
) -> Column:
    return struct(
        col(date_column).alias("download_date"),
        "record_id",
        col(previous_date_column).alias("previous_date"),
        lit(change_kind).alias("change_kind"),
        changed_columns.alias("changed_columns"),
    )
