"""Read and write named tables in the data layers under a base path."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.types import StructType

from panelmend.sources.csv_files import write_csv, read_csv
from panelmend.sources.storage import join_path, overwrite_writer

log = logging.getLogger(__name__)

Format = Literal["parquet", "orc", "csv"]

RAW = "raw"
QUARANTINE = "quarantine"
BRONZE = "bronze"
SILVER = "silver"


def write_layer_table(
    df: DataFrame,
    base: str,
    layer: str,
    name: str,
    file_format: Format = "parquet",
    partition_by: Sequence[str] = (),
) -> int:
    """Overwrite the table `base/layer/name`, then log and return the row count observed during the write."""
    if file_format == "csv" and partition_by:
        raise ValueError(
            "CSV tables are stored with all their columns and cannot be partitioned."
        )
    path = join_path(base, layer, name)
    observation = Observation()
    df = df.observe(observation, count("*").alias("n_rows"))
    if file_format == "csv":
        write_csv(df, path)
    else:
        overwrite_writer(df, path).save(
            path, file_format, partitionBy=list(partition_by)
        )
    n_rows = observation.get["n_rows"]
    log.info("Stored %d rows in %s", n_rows, path)
    return n_rows


def read_layer_table(
    spark: SparkSession,
    base: str,
    layer: str,
    name: str,
    schema: StructType,
    file_format: Format = "parquet",
) -> DataFrame:
    """Read a table with the columns, column order and types of `schema`, without schema inference."""
    path = join_path(base, layer, name)
    if file_format == "csv":
        return read_csv(spark, path, schema)
    return spark.read.load(path, file_format, schema).select(*schema.names)


def store(
    df: DataFrame, base: str, layer: str, name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite a Parquet table and read it back, so that downstream steps do not recompute it."""
    write_layer_table(df, base, layer, name, partition_by=partition_by)
    return read_layer_table(df.sparkSession, base, layer, name, df.schema)
