"""Upserts into the raw records table and the personal table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    max_by,
    nullif,
    struct,
    when,
    xxhash64,
)

from panelmend.operators.joins import split_by_bloom_filter
from panelmend.operators.tables import latest_per_key
from panelmend.plans.cleaning.cells import parse_cell, parse_cell_in_range
from panelmend.plans.schema import CUSTOMER, PERSONAL_COLUMNS, RAW_COLUMNS, ROW_ID
from panelmend.sources.keyed_table import KeyedTable
from panelmend.sources.storage import materialise, materialised

UPDATE_ORDER = ("changed_at", "update_id")

# The `src` value for feed records, which use `update_id` as their `row_no`. It sorts after both extracts.
UPDATE_SRC = "update"
_RECORD_VERSION_ORDER = ("src", "changed_at", "row_no")


def latest_non_null(value: Column) -> Column:
    """Aggregate updates to the latest non-null value."""
    return max_by(value, when(value.isNotNull(), struct(*UPDATE_ORDER)))


def updates_to_records(updates_df: DataFrame) -> DataFrame:
    """Convert updates to the raw record schema, keeping `changed_at`."""
    row_id = [lit(UPDATE_SRC).alias("src"), col("update_id").alias("row_no")]
    return updates_df.select(*row_id, "changed_at", *RAW_COLUMNS)


def get_latest_versions(records_df: DataFrame) -> DataFrame:
    """Deduplicate by record id, keeping the latest update or, if there is none, the last extract row.

    Rows with a null id are deduplicated by `src` and `row_no` instead.
    """
    keyed_df = records_df.withColumn("record", _record_key())
    return latest_per_key(
        keyed_df, "record", _RECORD_VERSION_ORDER, nulls_last=False
    ).drop("record")


def get_record_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the raw records table maintained by `overwrite_records` and `merge_records`."""
    return KeyedTable(spark, path, [_record_key()], _RECORD_VERSION_ORDER)


def overwrite_records(table: KeyedTable, records_df: DataFrame) -> None:
    """Overwrite the table with the extract records, deduplicated by record id.

    Key hashes identify candidate duplicates, so all other rows are written without a shuffle.
    """
    versioned_df = records_df.withColumn("changed_at", lit(None).cast("timestamp_ntz"))
    hashed_df = versioned_df.withColumn("_hash", xxhash64(_record_key()))
    with materialised(
        hashed_df.groupBy("_hash").count().where(col("count") > 1)
    ) as duplicate_hashes_df:
        candidates_df, unique_df = split_by_bloom_filter(
            hashed_df, duplicate_hashes_df, "_hash"
        )
        table.overwrite(
            get_latest_versions(candidates_df).unionByName(unique_df).drop("_hash")
        )


def merge_records(table: KeyedTable, updates_df: DataFrame) -> None:
    """Upsert updates by record id. The merge is idempotent and independent of batching and arrival order."""
    table.upsert(get_latest_versions(updates_to_records(updates_df)))


def personal_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the personal table maintained by `upsert_customers`."""
    return KeyedTable(spark, path, [CUSTOMER])


def upsert_customers(table: KeyedTable, updates_df: DataFrame) -> DataFrame:
    """Upsert each customer's latest valid name, age, SSN and occupation, resolving each column independently.

    Returns the written rows, with an `action` of `inserted` or `updated`. Replaying the same updates writes nothing.
    """
    attributes = {
        "nome": nullif(parse_cell("full_name"), lit("")),
        "idade": parse_cell_in_range("age"),
        "ssn": nullif(parse_cell("ssn"), lit("")),
        "profissao": parse_cell("occupation"),
    }
    source_df = materialise(
        updates_df.where(col("customer_id").isNotNull())
        .withColumns(attributes)
        .groupBy(col("customer_id").alias(CUSTOMER))
        .agg(*[latest_non_null(col(column)).alias(column) for column in attributes])
    )
    target_df = table.rows_like(source_df).select(
        CUSTOMER, struct(*attributes).alias("stored")
    )
    is_new = col("stored").isNull()
    merged_attributes = {
        column: coalesce(column, f"stored.{column}") for column in attributes
    }
    merged_attributes["idade"] = coalesce(merged_attributes["idade"], when(is_new, 0))
    changes_df = materialise(
        source_df.join(target_df, CUSTOMER, "left")
        .withColumns(merged_attributes)
        .where(~struct(*attributes).eqNullSafe(col("stored")))
        .select(
            *PERSONAL_COLUMNS,
            when(is_new, "inserted").otherwise("updated").alias("action"),
        )
    )
    table.upsert(changes_df.drop("action"))
    return changes_df


def _record_key() -> Column:
    """Build the merge key from the record id, falling back to `src` and `row_no` when the id is null."""
    return coalesce(concat(lit("id "), "id"), concat_ws(" ", *ROW_ID))
