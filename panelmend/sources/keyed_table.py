"""A merge-on-read Parquet table in which an upsert writes only the changed rows.

Each upsert adds one delta folder of plain Parquet, and reads return the latest rows for each key. After many upserts
the table is compacted into a second folder. Writes are committed by a journal entry, so a job that fails midway leaves
the table unchanged. Only one writer at a time is supported.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.types import StructType

from panelmend.operators.joins import (
    fits_broadcast,
    join_dimension,
    split_by_bloom_filter,
)
from panelmend.sources.storage import Journal, join_path, overwrite_writer


@dataclass(frozen=True)
class KeyedTable:
    """A table at `path` that supports upserts by key. Key matching is null-safe, and a key may have several rows.

    Writes may carry an increasing `batch_id`. Batches that are already committed are skipped, so replays are idempotent.
    """

    spark: SparkSession
    path: str
    key: Sequence[str | Column]

    version: Sequence[str] = ()
    """Columns that order the versions of a key, with null as oldest. If unset or tied, the later upsert is newer."""

    merges_before_compaction: int = 32

    def exists(self) -> bool:
        """Return whether any write has been committed, even an empty one."""
        return self._journal.latest() is not None

    def read(self) -> DataFrame:
        """Read the table as of the last commit. Shuffles are limited almost entirely to rows of changed keys."""
        state = self._journal.latest()
        if state is None:
            raise FileNotFoundError(f"There is no table at {self.path}.")
        reader = self.spark.read.schema(
            StructType.fromJson(state["schema"]).add("_merge", "integer")
        )
        df = reader.parquet(self._side(state["side"])).where(
            col("_merge") <= state["n_merges"]
        )
        if state["n_merges"]:
            keyed = df.withColumns(
                {"_key": struct(*self.key), "_age": struct(*self.version, "_merge")}
            )
            df = self._without_replaced(keyed)
        return df.where(~col("_is_removal")).drop(
            "_key", "_age", "_newest", "_merge", "_is_removal"
        )

    def rows_like(self, df: DataFrame) -> DataFrame:
        """Return the stored rows whose key appears in `df`."""
        keys = df.select(struct(*self.key).alias("_key")).distinct()
        return join_dimension(
            self.read().withColumn("_key", struct(*self.key)), keys, "_key", "left_semi"
        ).drop("_key")

    def overwrite(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Overwrite the whole table. The previous version's files are retained until the next overwrite."""
        state = self._journal.latest()
        if not _is_replay(state, batch_id):
            side = 1 - state["side"] if state else 0
            df = df.withColumn("_is_removal", lit(False))
            base = df.withColumn("_merge", lit(0))
            overwrite_writer(base, self._side(side)).partitionBy("_merge").parquet(
                self._side(side)
            )
            self._commit(
                state, batch_id, side=side, n_merges=0, schema=df.schema.jsonValue()
            )

    def upsert(
        self,
        df: DataFrame,
        batch_id: int | None = None,
        cleared: DataFrame | None = None,
    ) -> None:
        """Upsert `df`, replacing all older rows with the same keys, without reading the table.

        Keys in `cleared` get tombstones, which delete their older rows even if `df` has no rows for them.
        """
        state = self._journal.latest()
        if state is None:
            self.overwrite(df, batch_id)
        elif not _is_replay(state, batch_id):
            changes = df.withColumn("_is_removal", lit(False))
            merge_id = state["n_merges"] + 1
            if cleared is not None:
                changes = changes.unionByName(
                    cleared.withColumn("_is_removal", lit(True)),
                    allowMissingColumns=True,
                )
            folder = join_path(self._side(state["side"]), f"_merge={merge_id}")
            overwrite_writer(
                changes.to(StructType.fromJson(state["schema"]).toNullable()), folder
            ).parquet(folder)
            self._commit(state, batch_id, n_merges=merge_id)
            if merge_id >= self.merges_before_compaction:
                self.overwrite(self.read())

    def _without_replaced(self, df: DataFrame) -> DataFrame:
        deltas = df.where(col("_merge") > 0)
        unchanged = None
        latest = deltas.groupBy("_key").agg(F.max("_age").alias("_newest"))
        can_broadcast = fits_broadcast(latest)
        if not can_broadcast:
            df, unchanged = split_by_bloom_filter(df, deltas, "_key")
        if self.version:
            candidates = (
                join_dimension(df, latest.select("_key"), "_key", "left_semi", True)
                if can_broadcast
                else df
            )
            versions = candidates.groupBy("_key").agg(
                F.max("_age").alias("_newest"), F.max("_merge").alias("_last_merge")
            )
            latest = versions.where(col("_last_merge") > 0).drop("_last_merge")
        df = join_dimension(df, latest, "_key", is_small=can_broadcast)
        df = df.where(col("_newest").isNull() | (col("_age") == col("_newest")))
        return (
            df
            if unchanged is None
            else df.unionByName(unchanged, allowMissingColumns=True)
        )

    @property
    def _journal(self) -> Journal:
        return Journal(self.spark, join_path(self.path, "journal"))

    def _side(self, side: int) -> str:
        return join_path(self.path, f"side-{side}")

    def _commit(
        self, state: dict[str, Any] | None, batch_id: int | None, **changes: Any
    ) -> None:
        self._journal.append(
            (state or {})
            | changes
            | ({} if batch_id is None else {"batch_id": batch_id})
        )


def _is_replay(state: dict[str, Any] | None, batch_id: int | None) -> bool:
    return batch_id is not None and batch_id <= (state or {}).get(
        "batch_id", batch_id - 1
    )
