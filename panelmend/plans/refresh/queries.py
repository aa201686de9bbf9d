"""Entry points that run the refresh steps on a data directory. Each writes to a new directory in shared storage."""

from __future__ import annotations

from collections.abc import Iterable
from contextlib import suppress
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from panelmend.functions.calendar import known_month
from panelmend.operators.profiling import content_summary
from panelmend.operators.summaries import count_rows_per_table
from panelmend.operators.tables import rename_columns, sort_and_number, union_by_name
from panelmend.plans import schema
from panelmend.plans.cleaning.repair import Profile
from panelmend.plans.inputs import (
    read_banking,
    read_extracts,
    read_personal,
    read_records,
    read_table,
    with_month_no,
)
from panelmend.plans.refresh import silver
from panelmend.plans.refresh.erasure import erase_customers
from panelmend.plans.schema import (
    BANKING_TABLE,
    CALENDAR_ORDER,
    CUSTOMER,
    PERSONAL_TABLE,
    ROW_ID,
    SILVER_SCHEMAS,
)
from panelmend.sources import layers
from panelmend.sources.csv_files import write_csv, tokens_to_null
from panelmend.sources.storage import join_path, materialise, new_work_folder

_LAYERS = (layers.RAW, layers.BRONZE, layers.SILVER, "published")


def personal_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the silver personal table, which holds all personal fields with one row per customer.

    It is derived from the stored bronze panel and uses the age from each customer's latest month.
    """
    base = new_work_folder(spark, "personal_table")
    panel = silver.build_bronze(read_records(spark, data_dir), base)
    return layers.store(
        silver.derive_silver_tables(panel)[PERSONAL_TABLE],
        base,
        layers.SILVER,
        PERSONAL_TABLE,
    )


def banking_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the silver table of monthly records without personal fields, and return its rows with source row IDs."""
    base = new_work_folder(spark, "banking_table")
    panel = silver.build_bronze(read_records(spark, data_dir), base)
    layers.write_layer_table(
        silver.derive_silver_tables(panel)[BANKING_TABLE],
        base,
        layers.SILVER,
        BANKING_TABLE,
    )
    return panel.select(*ROW_ID, *schema.BANKING_COLUMNS)


def banking_month_lookup(
    spark: SparkSession, data_dir: str, month: str = "December"
) -> DataFrame:
    """Write the banking table partitioned by month, and read back one month's partition."""
    base = new_work_folder(spark, "banking_month_lookup")
    silver.write_banking_by_month(read_banking(spark, data_dir), base)
    return silver.read_banking_month(spark, base, month)


def sorted_panel_export(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Export the unioned records as CSV sorted by customer and calendar month, and return each row's position.

    Reading the part files in filename order preserves the sort order.
    """
    records = rename_columns(
        with_month_no(read_records(spark, data_dir)), schema.PANEL_NAMES
    )
    records = records.withColumn("mes", known_month(col("mes")))
    sorted_df = sort_and_number(records, CUSTOMER, CALENDAR_ORDER, "row_position")
    write_csv(
        sorted_df.select(*schema.PANEL_COLUMNS),
        path or new_work_folder(spark, "sorted_panel_export"),
    )
    return sorted_df.select(*ROW_ID, "row_position", CUSTOMER, "mes", "month_no")


def _new_output_paths(spark: SparkSession, job_name: str) -> tuple[str, str]:
    work_dir = new_work_folder(spark, job_name)
    return join_path(work_dir, "layers"), join_path(work_dir, "published")
