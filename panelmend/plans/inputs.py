"""Read the Parquet tables in a data directory using their declared schemas."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from panelmend.functions.calendar import month_number
from panelmend.operators.panel import Panel
from panelmend.operators.tables import union_by_name
from panelmend.plans import schema
from panelmend.sources.storage import join_path

TABLE_SCHEMAS = {
    "credit_test": schema.TEST_SCHEMA,
    "credit_train": schema.TRAIN_SCHEMA,
    "credit_updates": schema.UPDATES_SCHEMA,
    "landing_lines": schema.LINES_SCHEMA,
    "prior_personal": schema.PERSONAL_SCHEMA,
    "prior_banking": schema.BANKING_SCHEMA,
    "events": schema.EVENTS_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path to a table, which may be a single Parquet file or a directory."""
    return join_path(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table using its schema from `TABLE_SCHEMAS`."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_personal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the published personal table, which has one row per customer."""
    return read_table(spark, data_dir, "prior_personal")


def read_banking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the published banking table of cleaned monthly records."""
    return read_table(spark, data_dir, "prior_banking")


def read_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the feed of late-arriving and corrected raw records."""
    return read_table(spark, data_dir, "credit_updates")


def read_extracts(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read the two raw extracts: `test` (September to December) and `train` (January to August, with scores)."""
    return {
        src: read_table(spark, data_dir, f"credit_{src}") for src in ("test", "train")
    }


def stack_extracts(extracts: Mapping[str, DataFrame]) -> DataFrame:
    """Union extracts into raw records with `src`, `row_no` and the 28 string columns."""
    return union_by_name(
        extract.select(lit(src).alias("src"), "*") for src, extract in extracts.items()
    )


def read_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and union the raw records of both extracts."""
    return stack_extracts(read_extracts(spark, data_dir))


def with_month_no(records: DataFrame) -> DataFrame:
    """Derive `month_no` from `month_name`, for sorting by `schema.CALENDAR_ORDER`."""
    return records.withColumn("month_no", month_number(col("month_name")))


def build_customer_histories(records: DataFrame, **expressions: Column) -> Panel:
    """Build a panel of the named expressions over raw records, keyed by customer and in calendar order."""
    keyed_records = with_month_no(records).withColumnRenamed(
        "customer_id", schema.CUSTOMER
    )
    unused_columns = [
        column for column in schema.RAW_COLUMNS if column not in expressions
    ]
    panel = Panel.of(keyed_records, schema.CUSTOMER, schema.CALENDAR_ORDER)
    return panel.map_rows(lambda df: df.withColumns(expressions).drop(*unused_columns))
