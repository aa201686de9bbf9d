"""Entry points that run each streaming job until it has processed all available input in a data folder.

Each job starts from scratch in a new folder in shared storage. Pass the `folder` of an earlier run to resume it instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelmend.plans.inputs import TABLE_SCHEMAS, read_personal, read_table, table_path
from panelmend.sources.storage import new_work_folder
from panelmend.streaming import landing, updates
from panelmend.streaming.runner import read_parquet_stream


def stream_landing_ingest(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Stream downloaded lines into the raw layer and return the size and header of each file."""
    folder = folder or new_work_folder(spark, "stream_landing_ingest")
    return landing.ingest_lines(
        _read_table_stream(spark, data_dir, "landing_lines"), folder
    ).catch_up()


def stream_clean_updates(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Return the feed as typed rows, one per message, with out-of-range values set to null."""
    folder = folder or new_work_folder(spark, "stream_clean_updates")
    return updates.clean_updates(_read_table_stream(spark, data_dir), folder).catch_up()


def stream_latest_records(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Return the latest version of each record id, regardless of message arrival order."""
    folder = folder or new_work_folder(spark, "stream_latest_records")
    return updates.latest_records(
        _read_table_stream(spark, data_dir), folder
    ).catch_up()


def stream_daily_quality(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Return daily data quality metrics for the feed: counts of total, late and invalid updates."""
    folder = folder or new_work_folder(spark, "stream_daily_quality")
    return updates.daily_quality(_read_table_stream(spark, data_dir), folder).catch_up()


def stream_customer_state(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Return imputation values for each customer's next record: latest salary, latest plausible age and typical rate."""
    folder = folder or new_work_folder(spark, "stream_customer_state")
    return updates.customer_state(
        _read_table_stream(spark, data_dir), folder
    ).catch_up()


def stream_score_dashboard(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Return live counts per score class, with the customers added or reclassified since the labelled extract."""
    folder = folder or new_work_folder(spark, "stream_score_dashboard")
    return updates.maintain_score_counts(
        _read_table_stream(spark, data_dir),
        read_table(spark, data_dir, "credit_train"),
        folder,
    ).catch_up()


def stream_identity_alerts(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Return updates with a suspected customer identity mismatch, each with the reason for the alert."""
    folder = folder or new_work_folder(spark, "stream_identity_alerts")
    return updates.emit_identity_alerts(
        _read_table_stream(spark, data_dir), read_personal(spark, data_dir), folder
    ).catch_up()


def _read_table_stream(
    spark: SparkSession, data_dir: str, table: str = "credit_updates"
) -> DataFrame:
    return read_parquet_stream(spark, table_path(data_dir, table), TABLE_SCHEMAS[table])
