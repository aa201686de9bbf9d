"""Streaming ingestion of downloaded CSV lines into the raw layer."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lit, min_by, octet_length, replace

from panelmend.plans.landing.downloads import FILE
from panelmend.sources.keyed_table import KeyedTable
from panelmend.sources.layers import RAW
from panelmend.sources.storage import join_path
from panelmend.streaming.runner import StreamJob, for_each_batch

_COUNT_COLUMNS = ("n_lines", "n_empty", "n_odd_quotes", "n_chars")


def ingest_lines(lines: DataFrame, folder: str) -> StreamJob:
    """Append incoming lines to `raw/`, partitioned by download date. The job's result is the per-file manifest."""
    manifest = KeyedTable(lines.sparkSession, join_path(folder, "manifest"), FILE)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        # Each batch writes to its own partitions, so a replay overwrites its earlier output.
        (
            batch.withColumn("batch", lit(batch_id))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("download_date", "batch")
            .parquet(join_path(folder, RAW))
        )
        manifest_updates = _merge_manifests(_build_line_manifests(batch))
        if manifest.exists():
            manifest_updates = _merge_manifests(
                manifest.rows_like(batch).unionByName(manifest_updates)
            )
        manifest.upsert(manifest_updates, batch_id)

    return StreamJob(
        for_each_batch(lines, write_batch),
        folder,
        lambda: manifest.read().drop("header_id"),
    )


def _build_line_manifests(lines: DataFrame) -> DataFrame:
    """Build a partial manifest for each line, as if it were the only line in its file."""
    text = col("line_text")
    n_quotes = octet_length(text) - octet_length(replace(text, lit('"')))
    return lines.select(
        *FILE,
        lit(1).alias("n_lines"),
        (text == "").cast("int").alias("n_empty"),
        (n_quotes % 2).alias("n_odd_quotes"),
        length(text).alias("n_chars"),
        text.alias("header"),
        col("line_id").alias("header_id"),
    )


def _merge_manifests(manifests: DataFrame) -> DataFrame:
    """Merge partial manifests. Lines may arrive out of order, so the header is the line with the lowest id so far."""
    return manifests.groupBy(*FILE).agg(
        *[F.sum(count_col).alias(count_col) for count_col in _COUNT_COLUMNS],
        min_by("header", "header_id").alias("header"),
        F.min("header_id").alias("header_id"),
    )
