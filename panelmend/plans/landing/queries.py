"""Queries that ingest, validate and compare the downloads in a data directory's `landing_lines` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelmend.plans.inputs import read_table
from panelmend.plans.landing import changes
from panelmend.sources.layers import QUARANTINE, RAW, store
from panelmend.sources.storage import join_path, new_work_folder


def header_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report dropped, added or reordered columns per file, as an early warning of schema drift."""
    return changes.detect_header_drift(read_table(spark, data_dir, "landing_lines"))
