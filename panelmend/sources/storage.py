"""Shared scratch storage and the metadata files stored alongside tables."""

from __future__ import annotations

import json
import logging
import re
import tempfile
import uuid
from bisect import bisect_left
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager, nullcontext
from contextvars import ContextVar
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from panelmend.session import setting

log = logging.getLogger(__name__)

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Entries Spark creates in a table folder: part files, partitions, markers and staging folders of interrupted writes.
_TABLE_ENTRY_PATTERN = re.compile(r"part-|\w+=|_|\.spark-staging-")

# Folders created by `materialise` in the innermost `scratch_space`.
_scratch_folders: ContextVar[list[str] | None] = ContextVar("own_folders", default=None)


def join_path(base: str, *parts: str) -> str:
    """Append segments to a path or URI."""
    return "/".join([str(base).rstrip("/"), *parts])


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by `spark.checkpoint.dir`.

    Only a local session may go without the setting; it gets a temporary folder, which ends with the application.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if folder is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
            )
        folder = tempfile.mkdtemp(prefix="panelmend-")
        _delete_on_exit(spark, folder)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def new_work_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique, unused path in the shared folder."""
    return join_path(
        get_shared_folder(spark), "panelmend", f"{prefix}-{uuid.uuid4().hex}"
    )


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint `df` to shared storage so that it survives executor loss, preserving partitioning and row order."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def materialise(df: DataFrame, release_shuffles: bool = False) -> DataFrame:
    """Materialise a large DataFrame as Parquet, so that later passes read only the columns they need.

    The scratch folder is deleted when the enclosing `scratch_space` exits, or otherwise on application exit. With
    `release_shuffles`, Spark deletes the query's shuffle files as soon as the write finishes, instead of waiting for
    garbage collection.
    """
    folder = new_work_folder(df.sparkSession, "scratch")
    if (tracked_folders := _scratch_folders.get()) is not None:
        tracked_folders.append(folder)
    stored = _write_and_read(df, folder, release_shuffles)
    _delete_on_exit(df.sparkSession, folder)
    return stored


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[None]:
    """Clean up the temporary files created in this context. Intended for steps that write their own output.

    Shuffle files are deleted as soon as their query ends. Output of `materialise` is deleted when the context exits.
    """
    tracked_folders: list[str] = []
    token = _scratch_folders.set(tracked_folders)
    try:
        with _shuffle_cleanup_enabled(spark):
            yield
    finally:
        _scratch_folders.reset(token)
        for folder in tracked_folders:
            file_system, path = _resolve_hadoop_path(spark, folder)
            file_system.delete(path, True)


def write_shared_file(spark: SparkSession, name: str, content: bytes) -> str:
    """Write a file to a new folder shared by all executors and return its URI. It is deleted on application exit."""
    folder = new_work_folder(spark, "scratch")
    _write_file(spark, join_path(folder, name), content)
    _delete_on_exit(spark, folder)
    file_system, path = _resolve_hadoop_path(spark, join_path(folder, name))
    return file_system.makeQualified(path).toUri().toString()


@contextmanager
def materialised(
    df: DataFrame, keep_on_error: bool = False, release_shuffles: bool = False
) -> Iterator[DataFrame]:
    """Like `materialise`, but delete the folder on context exit, so that long-running jobs do not accumulate files.

    With `keep_on_error` the folder is retained if the block raises, for when it may be the only remaining copy.
    """
    folder = new_work_folder(df.sparkSession, "scratch")
    keep_folder = False
    try:
        stored = _write_and_read(df, folder, release_shuffles)
        keep_folder = keep_on_error
        yield stored
        keep_folder = False
    finally:
        if keep_folder:
            log.error("The rows that were being written are kept in %s", folder)
        else:
            file_system, path = _resolve_hadoop_path(df.sparkSession, folder)
            file_system.delete(path, True)


def overwrite_writer(df: DataFrame, folder: str) -> DataFrameWriter:
    """Return a writer that overwrites the table in `folder`. Raise if the folder holds something other than a table."""
    if not has_entry(df.sparkSession, folder, "_SUCCESS"):
        unexpected = [
            name
            for name in list_names(df.sparkSession, folder)
            if not _TABLE_ENTRY_PATTERN.match(name)
        ]
        if unexpected:
            raise FileExistsError(
                f"{folder} holds {unexpected[0]}, which is not part of a table, so it is not replaced."
            )
    return df.write.mode("overwrite").option("partitionOverwriteMode", "static")


def has_entry(spark: SparkSession, folder: str, pattern: str) -> bool:
    """Return whether a folder contains an entry that matches a glob pattern."""
    file_system, path = _resolve_hadoop_path(spark, join_path(folder, pattern))
    return bool(file_system.globStatus(path))


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    file_system, path = _resolve_hadoop_path(spark, folder)
    if not file_system.exists(path):
        return []
    return sorted(status.getPath().getName() for status in file_system.listStatus(path))


def get_input_file_sizes(df: DataFrame) -> list[int]:
    """Return input file sizes in bytes from Spark's cached file index, or an empty list if not a plain file scan."""
    plan = df._jdf.queryExecution().sparkPlan()
    if plan.getClass().getSimpleName() != "FileSourceScanExec":
        return []
    file_index = plan.relation().location()
    if file_index.getClass().getSimpleName() != "InMemoryFileIndex":
        return []
    files = df.sparkSession._jvm.scala.jdk.javaapi.CollectionConverters.asJava(
        file_index.allFiles()
    )
    return [file.getLen() for file in files.iterator()]


@dataclass(frozen=True)
class Journal:
    """A single-writer commit log of numbered JSON entries. Appends are atomic; the last entry is the current state."""

    spark: SparkSession
    folder: str

    def latest(self) -> dict[str, Any] | None:
        """Return the latest entry, or None if the journal is empty."""
        seq_no = self._last_number()
        if not seq_no:
            return None
        file_system, path = _resolve_hadoop_path(self.spark, self._note_path(seq_no))
        stream = file_system.open(path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def append(self, entry: dict[str, Any]) -> None:
        """Append an entry, which becomes the current state."""
        temp_location = join_path(self.folder, f"draft-{uuid.uuid4().hex}")
        _write_file(self.spark, temp_location, json.dumps(entry).encode())
        file_system, temp_path = _resolve_hadoop_path(self.spark, temp_location)
        _, final_path = _resolve_hadoop_path(
            self.spark, self._note_path(self._last_number() + 1)
        )
        if not file_system.rename(temp_path, final_path):
            raise OSError(
                f"Could not add a note to {self.folder}; is another job writing there?"
            )

    def _last_number(self) -> int:
        """Return the last sequence number. There are no gaps, so an exponential search avoids listing the journal."""

        def is_unused(seq_no: int) -> bool:
            file_system, path = _resolve_hadoop_path(
                self.spark, self._note_path(seq_no)
            )
            return not file_system.exists(path)

        upper_bound = 1
        while not is_unused(upper_bound):
            upper_bound *= 2
        return bisect_left(range(1, upper_bound), True, key=is_unused)

    def _note_path(self, seq_no: int) -> str:
        return join_path(self.folder, f"{seq_no:09d}.json")


def _write_and_read(df: DataFrame, folder: str, release_shuffles: bool) -> DataFrame:
    with (
        _shuffle_cleanup_enabled(df.sparkSession) if release_shuffles else nullcontext()
    ):
        df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def _shuffle_cleanup_enabled(spark: SparkSession) -> AbstractContextManager[None]:
    return setting(spark, SHUFFLE_CLEANUP_SETTING, "true")


def _write_file(spark: SparkSession, location: str, content: bytes) -> None:
    file_system, path = _resolve_hadoop_path(spark, location)
    stream = file_system.create(path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


def _delete_on_exit(spark: SparkSession, temp_folder: str) -> None:
    file_system, path = _resolve_hadoop_path(spark, temp_folder)
    file_system.deleteOnExit(path)


def _resolve_hadoop_path(spark: SparkSession, location: str) -> tuple[Any, Any]:
    """Return the Hadoop FileSystem and Path for a location."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
