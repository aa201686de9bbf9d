"""Tests that streaming jobs match their batch results regardless of batching, restarts and failures."""

from __future__ import annotations

from unittest import mock

import pytest

from panelmend.catalog import get_all_queries
from panelmend.operators import joins
from panelmend.plans.inputs import TABLE_SCHEMAS, read_personal
from panelmend.plans.schema import UPDATES_SCHEMA
from panelmend.plans.statements import get_query_sql
from panelmend.streaming import updates
from panelmend.streaming.runner import read_parquet_stream
from tests import made_up
from tests.support import assert_matches_sql

STREAMING_QUERIES = {
    name: query
    for name, query in get_all_queries().items()
    if name.startswith("stream_")
}


def delete_batch_commit(job_dir, batch_id):
    """Delete a batch's checkpoint commit to simulate a crash between writing the output and committing."""
    for name in (str(batch_id), f".{batch_id}.crc"):
        (job_dir / "checkpoint" / "commits" / name).unlink(missing_ok=True)


@pytest.mark.parametrize("name", STREAMING_QUERIES)
def test_restarts_replays_and_late_duplicates_do_not_change_result(
    spark, tmp_path, name
):
    tables = made_up.generate_edge_case_tables()
    source = "landing_lines" if name == "stream_landing_ingest" else "credit_updates"
    rows = tables.pop(source)
    duplicates = rows[:10] if source == "credit_updates" else []
    data_dir = made_up.write_tables(tmp_path / "data", tables)
    job_dir = tmp_path / "job"

    def ingest(file_name, batch_rows):
        made_up.write_rows(
            tmp_path / "data" / f"{source}.parquet" / file_name,
            batch_rows,
            TABLE_SCHEMAS[source],
        )
        return STREAMING_QUERIES[name](spark, data_dir, str(job_dir))

    assert_matches_sql(
        ingest("a.parquet", rows[0::3]),
        get_query_sql(STREAMING_QUERIES[name]),
        data_dir,
    )
    ingest("b.parquet", rows[1::3])
    delete_batch_commit(job_dir, 1)
    assert_matches_sql(
        ingest("c.parquet", rows[2::3] + duplicates),
        get_query_sql(STREAMING_QUERIES[name]),
        data_dir,
    )
    if source == "landing_lines":
        raw_lines = (
            spark.read.parquet(str(job_dir / "raw"))
            .drop("batch")
            .orderBy("line_id")
            .collect()
        )
        assert [line.asDict() for line in raw_lines] == sorted(
            rows, key=lambda line: line["line_id"]
        )


@pytest.mark.parametrize("store", ["RocksDB", "HDFSBacked"])
def test_running_query_processes_new_files_with_either_state_store(
    spark, tmp_path, store
):
    session = spark.newSession()
    session.conf.set(
        "spark.sql.streaming.stateStore.providerClass",
        f"org.apache.spark.sql.execution.streaming.state.{store}StateStoreProvider",
    )
    rows = made_up.generate_edge_case_tables()["credit_updates"]
    source_dir = tmp_path / "arrivals [1]"
    source_dir.mkdir()
    job = updates.clean_updates(
        read_parquet_stream(session, str(source_dir), UPDATES_SCHEMA),
        str(tmp_path / "job"),
    )
    query = job.start("100 milliseconds")
    try:
        for file_name, batch_rows in (
            ("a.parquet", rows[:60]),
            ("b.parquet", rows[40:]),
        ):
            made_up.write_rows(tmp_path / file_name, batch_rows, UPDATES_SCHEMA)
            (source_dir / file_name).hardlink_to(tmp_path / file_name)
            query.processAllAvailable()
    finally:
        query.stop()
    assert sorted(row.update_id for row in job.result().collect()) == sorted(
        {row["update_id"] for row in rows}
    )


def test_personal_table_size_is_checked_once_across_batches(
    spark, odd_folder, tmp_path
):
    rows = made_up.generate_edge_case_tables()["credit_updates"]
    for file_name, batch_rows in (("a.parquet", rows[:50]), ("b.parquet", rows[50:])):
        made_up.write_rows(tmp_path / "feed" / file_name, batch_rows, UPDATES_SCHEMA)
    stream_df = read_parquet_stream(
        spark, str(tmp_path / "feed"), UPDATES_SCHEMA, files_per_batch=1
    )
    with mock.patch.object(
        joins, "broadcast_limit", wraps=joins.broadcast_limit
    ) as broadcast_limit_spy:
        updates.emit_identity_alerts(
            stream_df, read_personal(spark, odd_folder), str(tmp_path / "job")
        ).catch_up()
    assert len(list((tmp_path / "job" / "alerts").iterdir())) == 2
    assert broadcast_limit_spy.call_count == 1
