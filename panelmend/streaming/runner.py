"""Helpers for reading file streams and running streaming jobs."""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from panelmend.sources.storage import join_path


def read_parquet_stream(
    spark: SparkSession, path: str, schema: StructType, files_per_batch: int = 1_000
) -> DataFrame:
    """Read a folder of Parquet files, or a single file, as a stream. Any backlog is processed in micro-batches."""
    # The file source accepts only a folder or a glob, so wrap the name in a glob that matches it literally.
    folder, separator, name = str(path).rstrip("/").rpartition("/")
    pattern = "{" + re.sub(r"[\\{}\[\]*?,]", r"\\\g<0>", name) + "}"
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(folder + separator + pattern)


@dataclass(frozen=True)
class StreamJob:
    """A stream and its sink. `folder` holds the checkpoint and tables; restarting with the same one resumes the job."""

    writer: DataStreamWriter
    folder: str
    result: Callable[[], DataFrame]
    """Reads the output that the job has written so far."""

    def start(self, interval: str = "1 minute") -> StreamingQuery:
        """Start the query in the background with a processing-time trigger of `interval`."""
        return self._checkpointed().trigger(processingTime=interval).start()

    def catch_up(self) -> DataFrame:
        """Process all available input, stop, and return the result."""
        self._checkpointed().trigger(availableNow=True).start().awaitTermination()
        return self.result()

    def _checkpointed(self) -> DataStreamWriter:
        return self.writer.option(
            "checkpointLocation", join_path(self.folder, "checkpoint")
        )


def for_each_batch(
    stream: DataFrame, process_batch: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Return a `foreachBatch` writer that calls `process_batch(batch, batch_id)`.

    The batch is cached, so that multiple actions on it update streaming state only once.
    """

    def process_cached_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            process_batch(batch, batch_id)
        finally:
            batch.unpersist()

    return stream.writeStream.foreachBatch(process_cached_batch)
