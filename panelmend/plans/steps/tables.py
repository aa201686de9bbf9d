"""Run individual table operators and summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from panelmend.functions.calendar import month_number
from panelmend.operators import summaries, tables
from panelmend.operators.joins import join_dimension
from panelmend.plans import schema
from panelmend.plans.cleaning.cells import parse_raw_number
from panelmend.plans.inputs import (
    read_banking,
    read_extracts,
    read_personal,
    read_records,
    read_updates,
    with_month_no,
)
from panelmend.plans.schema import (
    CALENDAR_ORDER,
    CREDIT_MIX,
    CUSTOMER,
    DEBT,
    DELAY,
    INCOME,
    ROW_ID,
    SCORE,
)
from panelmend.plans.updates.merges import UPDATE_ORDER
from panelmend.sources.csv_files import write_csv, read_csv
from panelmend.sources.layers import SILVER, store
from panelmend.sources.storage import new_work_folder


def latest_record_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest raw record for each customer. Unknown months sort after December."""
    records_df = with_month_no(read_records(spark, data_dir)).where(
        col("customer_id").isNotNull()
    )
    value_columns = [column for column in schema.RAW_COLUMNS if column != "customer_id"]
    return tables.latest_per_key(records_df, "customer_id", CALENDAR_ORDER).select(
        "customer_id", *ROW_ID, *value_columns
    )


def latest_update_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's latest message in the update feed, with all its columns."""
    updates_df = read_updates(spark, data_dir).where(col("customer_id").isNotNull())
    return tables.latest_per_key(
        updates_df, "customer_id", UPDATE_ORDER, nulls_last=False
    )


def stacked_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union both extracts by column name; the score is null for rows from the extract without that column."""
    return tables.union_by_name(read_extracts(spark, data_dir).values())


def renamed_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename the update feed's columns to the panel's Portuguese names."""
    return tables.rename_columns(read_updates(spark, data_dir), schema.PANEL_NAMES)


def updates_without_personal_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the update feed's banking columns, for consumers without access to personal data (PII)."""
    domains = {
        name: ("update_id", *table_schema.names)
        for name, table_schema in schema.SILVER_SCHEMAS.items()
    }
    return tables.split_domains(renamed_updates(spark, data_dir), domains)[
        schema.BANKING_TABLE
    ]


def sorted_banking_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the banking table by customer, then calendar month."""
    banking_df = read_banking(spark, data_dir).withColumn(
        "month_no", month_number(col("mes"))
    )
    return tables.sort_panel(banking_df, CUSTOMER, ("month_no", "id"))


def updates_with_occupation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each update's reported score to the customer's age and occupation from the personal table."""
    updates_df = read_updates(spark, data_dir).select(
        "update_id", col("customer_id").alias(CUSTOMER), "credit_score"
    )
    return join_dimension(
        updates_df,
        read_personal(spark, data_dir).select(CUSTOMER, "idade", "profissao"),
        CUSTOMER,
    )


def exported_personal_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the personal table as CSV and read it back."""
    path = new_work_folder(spark, "exported_personal_table")
    write_csv(read_personal(spark, data_dir), path)
    return read_csv(spark, path, schema.PERSONAL_SCHEMA)


def stored_banking_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the banking table to a silver layer and return the stored table."""
    base_path = new_work_folder(spark, "stored_banking_table")
    return store(read_banking(spark, data_dir), base_path, SILVER, schema.BANKING_TABLE)


def input_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each extract and each silver table."""
    personal_df = read_personal(spark, data_dir)
    banking_df = read_banking(spark, data_dir)
    silver_tables = {
        schema.PERSONAL_TABLE: personal_df,
        schema.BANKING_TABLE: banking_df,
    }
    return summaries.count_rows_per_table(
        read_extracts(spark, data_dir) | silver_tables
    )


def extract_customer_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the record count and exact distinct customer count across both extracts."""
    return summaries.count_distinct_entities(
        read_records(spark, data_dir), "customer_id"
    )


def credit_mix_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count, customer count and customer share per credit mix."""
    return summaries.category_distribution(
        read_banking(spark, data_dir), CREDIT_MIX, CUSTOMER
    )


def mean_income_by_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean annual income by score class at monthly grain, for the dashboard's bar chart."""
    return summaries.mean_by_category(read_banking(spark, data_dir), SCORE, INCOME)


def debt_by_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate debt by score class at both monthly and customer grain."""
    return summaries.entity_grain_totals(
        read_banking(spark, data_dir), SCORE, DEBT, CUSTOMER
    )


def age_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a histogram of raw ages from 0 to 120 in 4-year bins, to find the upper bound of valid ages."""
    return summaries.histogram(
        read_records(spark, data_dir), parse_raw_number("age"), 0, 120, 4
    )


def interest_rate_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences of each raw interest rate from 25 to 100, to help choose an outlier threshold."""
    exprs = {"interest_rate": parse_raw_number("interest_rate")}
    return summaries.range_profile(
        read_records(spark, data_dir),
        "customer_id",
        exprs,
        {"interest_rate": (25, 100)},
    )


def long_delay_persistence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows and months with a delay of 30 to 90 days, for customers with any such delay."""
    month = month_number(col("mes"))
    return summaries.range_persistence(
        read_banking(spark, data_dir), CUSTOMER, col(DELAY), month, 30, 90
    )
