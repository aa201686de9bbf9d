"""Build the bronze panel and split it into the silver personal and banking tables.

The split lets analysts query monthly banking data without access to PII (names, ages and social security numbers).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from panelmend.functions.calendar import month_number
from panelmend.operators.tables import latest_per_key, sort_panel, split_domains
from panelmend.plans import schema
from panelmend.plans.cleaning.repair import Profile, clean_records
from panelmend.plans.schema import (
    BANKING_TABLE,
    CALENDAR_ORDER,
    CUSTOMER,
    PERSONAL_TABLE,
)
from panelmend.sources.layers import BRONZE, SILVER, read_layer_table, write_layer_table
from panelmend.sources.storage import materialised

PANEL_TABLE = "panel"


def build_bronze(
    records: DataFrame,
    base: str,
    profile: Profile = Profile.CALENDAR,
    sort_output: bool = False,
) -> DataFrame:
    """Clean raw records, overwrite the bronze panel under `base`, and return the stored panel."""
    panel = clean_records(records, profile)
    if sort_output:
        # A sort reads its input twice, first to sample it, and materialising is cheaper than rerunning the cleaning.
        with materialised(panel) as cleaned_df:
            write_layer_table(
                _sort_by_customer_and_month(cleaned_df), base, BRONZE, PANEL_TABLE
            )
    else:
        write_layer_table(panel, base, BRONZE, PANEL_TABLE)
    return read_bronze(records.sparkSession, base)


def read_bronze(spark: SparkSession, base: str) -> DataFrame:
    """Read the bronze panel with its declared schema, dropping any undeclared columns."""
    return read_layer_table(spark, base, BRONZE, PANEL_TABLE, schema.PANEL_SCHEMA)


def derive_silver_tables(panel: DataFrame) -> dict[str, DataFrame]:
    """Split the panel into the personal table (latest record per customer) and the banking table (all records)."""
    columns_by_table = {
        PERSONAL_TABLE: (*schema.PERSONAL_COLUMNS, *CALENDAR_ORDER),
        BANKING_TABLE: schema.BANKING_COLUMNS,
    }
    tables = split_domains(
        panel.withColumn("month_no", month_number(col("mes"))), columns_by_table
    )
    latest_df = latest_per_key(
        tables[PERSONAL_TABLE].where(col(CUSTOMER).isNotNull()),
        CUSTOMER,
        CALENDAR_ORDER,
    )
    return tables | {PERSONAL_TABLE: latest_df.select(*schema.PERSONAL_COLUMNS)}


def build_silver(
    panel: DataFrame, base: str, sort_output: bool = False
) -> dict[str, int]:
    """Overwrite both silver tables under `base` and return their row counts."""
    tables = derive_silver_tables(panel)
    if sort_output:
        tables[PERSONAL_TABLE] = sort_panel(tables[PERSONAL_TABLE], CUSTOMER, ())
        tables[BANKING_TABLE] = _sort_by_customer_and_month(panel).select(
            *schema.BANKING_COLUMNS
        )
    return {
        name: write_layer_table(table, base, SILVER, name)
        for name, table in tables.items()
    }


def read_silver(spark: SparkSession, base: str) -> dict[str, DataFrame]:
    """Read both silver tables, keyed by table name."""
    return {
        name: read_layer_table(spark, base, SILVER, name, table_schema)
        for name, table_schema in schema.SILVER_SCHEMAS.items()
    }


def write_banking_by_month(banking: DataFrame, base: str) -> int:
    """Overwrite the silver banking table, partitioned by month."""
    return write_layer_table(banking, base, SILVER, BANKING_TABLE, partition_by=["mes"])


def read_banking_month(spark: SparkSession, base: str, month: str) -> DataFrame:
    """Read one month of the silver banking table, with partition pruning if it is partitioned by month."""
    return read_layer_table(
        spark, base, SILVER, BANKING_TABLE, schema.BANKING_SCHEMA
    ).where(col("mes") == month)


def _sort_by_customer_and_month(panel: DataFrame) -> DataFrame:
    panel_with_month_no = panel.withColumn("month_no", month_number(col("mes")))
    return sort_panel(panel_with_month_no, CUSTOMER, CALENDAR_ORDER).drop("month_no")
