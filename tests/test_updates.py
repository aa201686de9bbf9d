"""Tests that single-batch, incremental and replayed merges of the update feed produce the same tables."""

from __future__ import annotations

from pyspark.sql.functions import col

from panelmend.operators.joins import BROADCAST_BYTES_SETTING
from panelmend.plans.cleaning.repair import clean_records
from panelmend.plans.inputs import read_personal, read_records, read_updates
from panelmend.plans.statements import get_query_sql
from panelmend.plans.updates import merges, queries, reclean
from tests.made_up import make_df
from tests.support import assert_matches_sql, assert_same_rows, settings


def test_merge_records_is_independent_of_batching(spark, odd_folder, tmp_path):
    table = merges.get_record_table(spark, str(tmp_path))
    updates = read_updates(spark, odd_folder)
    merges.overwrite_records(table, read_records(spark, odd_folder))
    for remainder in (2, 0, 1, 0):
        merges.merge_records(table, updates.where(col("update_id") % 3 == remainder))
    merged_df = (
        table.read()
        .withColumnsRenamed({"src": "origin", "row_no": "origin_no"})
        .drop("changed_at")
    )
    assert_matches_sql(
        merged_df, get_query_sql(queries.upsert_monthly_records), odd_folder
    )


def test_upsert_matches_sql_when_changed_keys_exceed_broadcast_limit(spark, odd_folder):
    with settings(spark, {BROADCAST_BYTES_SETTING: 0}):
        merged_df = queries.upsert_monthly_records(spark, odd_folder)
    assert_matches_sql(
        merged_df, get_query_sql(queries.upsert_monthly_records), odd_folder
    )


def test_upsert_customers_is_idempotent(spark, odd_folder, tmp_path):
    table = merges.personal_table(spark, str(tmp_path))
    updates = read_updates(spark, odd_folder)
    table.overwrite(read_personal(spark, odd_folder))
    assert {
        row.action for row in merges.upsert_customers(table, updates).collect()
    } == {"inserted", "updated"}
    rows_after_first_upsert = table.read().collect()
    assert merges.upsert_customers(table, updates).isEmpty()
    assert_same_rows(table.read(), rows_after_first_upsert)


def test_incremental_reclean_matches_full_rebuild(spark, odd_folder, tmp_path):
    records = read_records(spark, odd_folder)
    updates = read_updates(spark, odd_folder)
    table = reclean.get_panel_table(spark, str(tmp_path))
    reclean.rebuild_panel(table, records)
    assert (
        0
        < reclean.reclean_affected(
            table, records, updates.where(col("update_id") < 4)
        ).count()
        < records.count()
    )
    reclean.reclean_affected(table, records, updates)
    assert reclean.reclean_affected(table, records, updates).isEmpty()

    oldest_first = sorted(
        updates.collect(),
        key=lambda row: (row.changed_at is not None, row.changed_at, row.update_id),
    )
    latest_by_id = {
        row.id: row.asDict() | {"src": "update", "row_no": row.update_id}
        for row in oldest_first
        if row.id is not None
    }
    merged_rows = [
        row.asDict() for row in records.collect() if row.id not in latest_by_id
    ] + list(latest_by_id.values())
    assert_same_rows(
        table.read(), clean_records(make_df(spark, merged_rows, records.schema))
    )
