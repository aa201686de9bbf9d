"""Incremental panel updates that match a full rebuild while cleaning only the affected customers.

This works because the calendar cleaning processes each customer's rows independently of other customers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat, lit

from panelmend.operators.joins import join_dimension, join_sparse
from panelmend.plans.cleaning.repair import clean_records
from panelmend.plans.schema import CUSTOMER, ROW_ID
from panelmend.plans.updates.merges import (
    UPDATE_SRC,
    updates_to_records,
    get_latest_versions,
)
from panelmend.session import limit_codegen_method_size
from panelmend.sources.keyed_table import KeyedTable
from panelmend.sources.storage import materialise


def get_panel_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the bronze panel table, keyed so that an upsert replaces entire customer histories."""
    return KeyedTable(spark, path, [_history_key(CUSTOMER)])


def rebuild_panel(table: KeyedTable, records: DataFrame) -> None:
    """Clean all raw records and overwrite the panel with the result."""
    with limit_codegen_method_size(table.spark):
        table.overwrite(clean_records(records))


def get_latest_updates(updates: DataFrame) -> DataFrame:
    """Return the latest update for each record id, in the raw record schema."""
    return get_latest_versions(
        updates_to_records(updates.where(col("id").isNotNull()))
    ).drop("changed_at")


def apply_updates(
    records: DataFrame, latest_updates: DataFrame, added: DataFrame | None = None
) -> DataFrame:
    """Upsert the latest updates into the raw records, replacing all rows with a matching id.

    If `records` covers only a subset of the histories, pass the latest updates for that subset as `added`.
    """
    unchanged = join_dimension(records, latest_updates.select("id"), "id", "left_anti")
    return unchanged.unionByName(latest_updates if added is None else added)


def reclean_affected(
    table: KeyedTable, records: DataFrame, updates: DataFrame
) -> DataFrame:
    """Reclean the histories affected by new updates, upsert them into the panel and return the upserted rows.

    `records` holds the extracts that the panel was first built from, and `updates` the full feed since then.
    Updates that are already in the panel are skipped, so the job can be run after every delivery.
    """
    latest_updates = materialise(get_latest_updates(updates))
    stored = table.read()
    pending = latest_updates.join(
        stored.where(col("src") == UPDATE_SRC), list(ROW_ID), "left_anti"
    )
    pending = materialise(pending.select("id", col("customer_id").alias(CUSTOMER)))
    replaced = join_sparse(
        stored.select("id", CUSTOMER), pending.select("id"), "id", "left_semi"
    )
    changed_keys = pending.unionByName(replaced).withColumn(
        "history", _history_key(CUSTOMER)
    )
    affected = materialise(changed_keys.dropDuplicates(["history"]))

    keyed = records.unionByName(latest_updates).withColumn(
        "history", _history_key("customer_id")
    )
    rows = materialise(
        join_sparse(keyed, affected.select("history"), "history", "left_semi").drop(
            "history"
        )
    )
    is_update = col("src") == UPDATE_SRC
    merged = apply_updates(
        rows.where(~is_update), latest_updates, added=rows.where(is_update)
    )
    with limit_codegen_method_size(table.spark):
        cleaned = materialise(clean_records(materialise(merged)))
    table.upsert(cleaned, cleared=affected.drop("history"))
    return cleaned


def _history_key(customer_col: str) -> Column:
    """Build the grouping key for rows that are cleaned together: the customer id, or the record id if that is null."""
    return coalesce(
        concat(lit("customer "), customer_col), concat(lit("record "), "id")
    )
