"""Queries that merge a data directory's `credit_updates`. Each writes to a new directory in shared storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if

from panelmend.plans.inputs import read_personal, read_records, read_updates
from panelmend.plans.refresh.silver import PANEL_TABLE
from panelmend.plans.schema import CUSTOMER, INCOME, PERSONAL_TABLE, RAW_COLUMNS, SCORE
from panelmend.plans.updates import merges, reclean
from panelmend.plans.updates.score_history import build_score_periods
from panelmend.sources.layers import BRONZE, RAW, SILVER, store
from panelmend.sources.storage import join_path, new_work_folder


def upsert_monthly_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert late-arriving and corrected records by record id and return all raw records with their origin."""
    table = merges.get_record_table(
        spark,
        join_path(new_work_folder(spark, "upsert_monthly_records"), RAW, "records"),
    )
    merges.overwrite_records(table, read_records(spark, data_dir))
    merges.merge_records(table, read_updates(spark, data_dir))
    return table.read().select(
        col("src").alias("origin"), col("row_no").alias("origin_no"), *RAW_COLUMNS
    )


def upsert_personal_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert new and existing customers and return the personal table with each row's merge action."""
    table = merges.personal_table(
        spark,
        join_path(
            new_work_folder(spark, "upsert_personal_table"), SILVER, PERSONAL_TABLE
        ),
    )
    table.overwrite(read_personal(spark, data_dir))
    actions_df = merges.upsert_customers(table, read_updates(spark, data_dir)).select(
        CUSTOMER, "action"
    )
    return table.read().join(actions_df, CUSTOMER, "left").fillna("unchanged", "action")


def incremental_customer_reclean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update a stored panel by recleaning only the affected customers, then summarise them."""
    base_path = new_work_folder(spark, "incremental_customer_reclean")
    table = reclean.get_panel_table(spark, join_path(base_path, BRONZE, PANEL_TABLE))
    records_df = read_records(spark, data_dir)
    reclean.rebuild_panel(table, records_df)
    return (
        reclean.reclean_affected(table, records_df, read_updates(spark, data_dir))
        .where(col(CUSTOMER).isNotNull())
        .groupBy(CUSTOMER, SCORE, INCOME)
        .agg(
            count("*").alias("n_rows"),
            count_if(col("src") == merges.UPDATE_SRC).alias("n_from_updates"),
        )
        .select(CUSTOMER, "n_rows", "n_from_updates", SCORE, INCOME)
    )


def customer_score_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an effective-dated score history from the feed and write it to silver for point-in-time lookups."""
    periods_df = build_score_periods(read_updates(spark, data_dir))
    return store(
        periods_df,
        new_work_folder(spark, "customer_score_history"),
        SILVER,
        "score_history",
    )
