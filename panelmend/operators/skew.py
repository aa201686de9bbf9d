"""Data skew detection: finds hot keys, which have too many rows for a single task.

Adaptive query execution can split a skewed join, but not a skewed window or an exact median. Operators that
need those use this module to detect hot keys. Sampling only affects how work is partitioned, never the result.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    monotonically_increasing_id,
    rand,
    spark_partition_id,
    when,
    xxhash64,
)
from pyspark.sql.types import IntegralType, StringType

from panelmend.sources.storage import get_input_file_sizes

SLICE_ROWS_CONF_KEY = "spark.panelmend.sliceRows"

# Target rows per task for windows over histories, applied even if the session has too few shuffle partitions.
TASK_ROWS_CONF_KEY = "spark.panelmend.taskRows"
DEFAULT_TASK_ROWS = 250_000

# A key is hot when it spans more slices than one core would get with evenly distributed rows. The threshold is capped
# at one million rows regardless of table size.
SLICES_PER_CORE = 4
MIN_SLICE_ROWS = 5_000
MAX_SLICE_ROWS = 250_000
SAMPLES_PER_SLICE = 25

# Size limits for the broadcast key lists and per-slice tables. At MAX_SLICES, slices grow instead. Beyond MAX_HOT_KEYS,
# the smaller hot keys already distribute evenly across a cluster, so they use regular windows.
MAX_SLICES = 200_000
MAX_HOT_KEYS = 50_000

# `monotonically_increasing_id` starts each split's IDs at a multiple of this.
_IDS_PER_SPLIT = 2**33


@dataclass(frozen=True)
class HotKeys:
    """The hot keys of a table."""

    is_hot: Column
    """True on every row of a hot key, and never null."""

    include_null: bool
    """Whether the hot keys include a null key."""

    only_null: bool


class HotKeyCandidate(NamedTuple):
    """A potential hot key, with its row count estimated from a sample."""

    label: str | int | None
    has_key: bool
    n_rows: float


def find_hot_keys(
    df: DataFrame,
    key: Sequence[str],
    n_rows: int | None = None,
    fan_out: int = 1,
    candidates: Sequence[HotKeyCandidate] | None = None,
) -> HotKeys | None:
    """Detect hot keys by sampling the key columns. Each row is expected to expand to `fan_out` rows in its task.

    No scan is needed if `n_rows` and `candidates` are supplied from `collect_split_stats` (`n_rows` and `large_keys`).
    """
    n_rows = df.count() if n_rows is None else n_rows
    slice_rows = _target_rows_per_slice(df, n_rows, MAX_SLICE_ROWS // fan_out)
    if n_rows <= slice_rows * SLICES_PER_CORE:
        return None

    candidates = (
        _sample_hot_keys(df, key, slice_rows) if candidates is None else candidates
    )
    hot_keys = [row for row in candidates if row.n_rows > slice_rows * SLICES_PER_CORE]
    if not hot_keys:
        return None
    label = _key_value_or_hash(df, key)
    hot_labels = {row.label for row in hot_keys}
    is_listed = label.isin(sorted(hot_labels - {None}))
    is_hot = (
        label.isNull() | is_listed
        if None in hot_labels
        else label.isNotNull() & is_listed
    )
    return HotKeys(
        is_hot,
        not all(row.has_key for row in hot_keys),
        not any(row.has_key for row in hot_keys),
    )


def compute_num_slices(df: DataFrame, n_rows: int) -> int:
    """Return the number of slices for hot-key rows, or for a table treated as a single history."""
    return min(n_rows // _target_rows_per_slice(df, n_rows) + 1, MAX_SLICES)


def compute_num_shuffle_partitions(df: DataFrame, n_rows: int) -> int | None:
    """Return the number of shuffle partitions needed for `n_rows`, or None if the session's setting is enough."""
    conf = df.sparkSession.conf
    n_partitions = min(
        n_rows // int(conf.get(TASK_ROWS_CONF_KEY, str(DEFAULT_TASK_ROWS))) + 1,
        MAX_SLICES,
    )
    return (
        n_partitions
        if n_partitions > int(conf.get("spark.sql.shuffle.partitions"))
        else None
    )


def has_key(key: Sequence[str]) -> Column:
    """Return a predicate that is true when all key columns are non-null."""
    return reduce(and_, [col(name).isNotNull() for name in key])


@dataclass(frozen=True)
class SplitStats:
    """The distribution of a table's rows across its input splits."""

    n_rows: int

    are_lopsided: bool
    """Whether the splits are skewed: one far exceeds the average rows per core, as with a large unsplittable file."""

    n_tasks: int
    """The number of partitions to use when rebalancing."""

    large_keys: Sequence[HotKeyCandidate]
    """The candidates for `find_hot_keys`, if a key was given."""


def collect_split_stats(
    df: DataFrame, key: Sequence[str] = (), fan_out: int = 1
) -> SplitStats:
    """Count the rows of each input split. The same pass samples the `key`, if any, and reads no other column."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    if key:
        # The row count is not known yet, so the sample fraction must be high enough for the smallest slice size.
        n_rows, max_split_rows, candidates = _count_and_sample(
            df, key, _target_rows_per_slice(df, 0, MAX_SLICE_ROWS // fan_out)
        )
    else:
        split_sizes = df.groupBy(spark_partition_id()).count()
        candidates = []
        n_rows, max_split_rows = (
            split_sizes.agg(F.sum("count").alias("all"), F.max("count").alias("most"))
            .fillna(0)
            .first()
        )
    rows_per_core = max(n_rows // n_cores, MIN_SLICE_ROWS)
    n_tasks = max(n_cores, n_rows // (MAX_SLICE_ROWS * SLICES_PER_CORE))
    return SplitStats(n_rows, max_split_rows > 2 * rows_per_core, n_tasks, candidates)


def spread(df: DataFrame, row_id: str) -> DataFrame:
    """Repartition skewed input by `row_id` before expensive per-row work. Balanced input is returned unchanged."""
    if _has_balanced_files(df):
        return df
    split_stats = collect_split_stats(df)
    return (
        df.repartition(split_stats.n_tasks, row_id) if split_stats.are_lopsided else df
    )


def _has_balanced_files(df: DataFrame) -> bool:
    """Check for at least one file per core, all under twice the mean size, in which case no row count is needed."""
    sizes = get_input_file_sizes(df)
    return len(sizes) >= df.sparkSession.sparkContext.defaultParallelism and max(
        sizes
    ) * len(sizes) < 2 * sum(sizes)


def _sample_hot_keys(
    df: DataFrame, key: Sequence[str], slice_rows: int
) -> list[HotKeyCandidate]:
    """Estimate from a sample which keys are hot at the given slice size, and return them largest first."""
    fraction = _sample_fraction(slice_rows)
    sample = df.select(*key).sample(fraction, seed=1)
    counts = sample.groupBy(
        _key_value_or_hash(df, key).alias("label"), has_key(key).alias("has_key")
    ).count()
    hot_keys = counts.where(
        col("count") > fraction * slice_rows * SLICES_PER_CORE
    ).orderBy(desc("count"))
    return [
        HotKeyCandidate(row.label, row.has_key, row["count"] / fraction)
        for row in hot_keys.take(MAX_HOT_KEYS)
    ]


def _count_and_sample(
    df: DataFrame, key: Sequence[str], slice_rows: int
) -> tuple[int, int, list[HotKeyCandidate]]:
    """Return the row count, the largest split's row count and the hot keys (see `_sample_hot_keys`) in one scan."""
    fraction = _sample_fraction(slice_rows)
    keys = df.select(
        _key_value_or_hash(df, key).alias("label"), has_key(key).alias("has_key")
    )
    split_position = monotonically_increasing_id() % _IDS_PER_SPLIT + 1
    flagged = keys.withColumns(
        {"place": split_position, "is_drawn": rand(seed=1) < fraction}
    )
    masked = flagged.select(
        "place",
        *[when(col("is_drawn"), col(name)).alias(name) for name in keys.columns],
    )
    grouped = masked.groupingSets([[], keys.columns], *keys.columns)
    counts = grouped.agg(count("*").alias("size"), F.max("place").alias("last_place"))

    # Two groups do not represent a key: the grand total, which is the largest group, and the unsampled rows.
    large_groups = counts.where(
        col("has_key").isNull()
        | (col("size") > fraction * slice_rows * SLICES_PER_CORE)
    )
    groups = large_groups.orderBy(desc("size")).take(MAX_HOT_KEYS + 2)
    if not groups:
        return 0, 0, []
    candidates = [
        HotKeyCandidate(row.label, row.has_key, row.size / fraction)
        for row in groups
        if row.has_key is not None
    ]
    return groups[0].size, groups[0].last_place, candidates[:MAX_HOT_KEYS]


def _key_value_or_hash(df: DataFrame, key: Sequence[str]) -> Column:
    """Return a single string or integer key column as is, to allow predicate pushdown. Hash any other key."""
    is_simple_key = len(key) == 1 and isinstance(
        df.select(*key).schema[0].dataType, StringType | IntegralType
    )
    return col(key[0]) if is_simple_key else xxhash64(*key)


def _sample_fraction(slice_rows: int) -> float:
    return min(1.0, SAMPLES_PER_SLICE / slice_rows)


def _target_rows_per_slice(
    df: DataFrame, n_rows: int, max_rows: int = MAX_SLICE_ROWS
) -> int:
    spark = df.sparkSession
    avg_slice_rows = n_rows // (spark.sparkContext.defaultParallelism * SLICES_PER_CORE)
    return int(
        spark.conf.get(SLICE_ROWS_CONF_KEY, None)
        or min(max(avg_slice_rows, MIN_SLICE_ROWS), max_rows)
    )
