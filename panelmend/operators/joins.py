"""Skew-aware many-to-one joins."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    lit,
    octet_length,
    pmod,
    shiftright,
    xxhash64,
)
from pyspark.sql.types import AtomicType, BinaryType, DataType, StringType, StructType

from panelmend.operators.names import ColumnNames, as_column_names, quoted
from panelmend.operators.skew import find_hot_keys

BROADCAST_BYTES_SETTING = "spark.panelmend.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 << 20
_BYTES_PER_FIELD = 16

# Maximum 64-bit words that `split_by_bloom_filter` broadcasts, and the hash shifts that select each key's four bits.
_BLOOM_FILTER_WORDS = 1 << 20
_BLOOM_FILTER_SHIFTS = (40, 46, 52, 58)


def join_dimension(
    fact: DataFrame,
    dimension: DataFrame,
    key: ColumnNames,
    how: str = "left",
    is_small: bool | None = None,
) -> DataFrame:
    """Join a fact table to a dimension with one row per key. `how` is `left`, `inner`, `left_semi` or `left_anti`.

    The dimension is broadcast if `fits_broadcast` is true; pass that result as `is_small` to skip the check on repeated
    joins. Otherwise non-hot keys use a shuffle join, while hot-key rows avoid the shuffle by joining to a broadcast
    of just their matching dimension rows.
    """
    key = list(as_column_names(key))
    if fits_broadcast(dimension) if is_small is None else is_small:
        return fact.join(broadcast(dimension), key, how)
    hot_keys = find_hot_keys(fact, key)
    if hot_keys is None:
        return fact.join(dimension, key, how)
    # Align the join key types, since hot keys are identified by a type-dependent hash.
    dimension = dimension.withColumns(
        {name: col(name).try_cast(fact.schema[name].dataType) for name in key}
    )
    non_hot_df = fact.where(~hot_keys.is_hot).join(dimension, key, how)
    return non_hot_df.unionByName(
        fact.where(hot_keys.is_hot).join(
            broadcast(dimension.where(hot_keys.is_hot)), key, how
        )
    )


def join_sparse(
    fact: DataFrame, dimension: DataFrame, key: ColumnNames, how: str = "left"
) -> DataFrame:
    """Join like `join_dimension` when few fact rows match, pre-filtering to avoid shuffling unmatched rows."""
    if fits_broadcast(dimension):
        return join_dimension(fact, dimension, key, how, is_small=True)
    candidates_df, unmatched_df = split_by_bloom_filter(fact, dimension, key)
    joined_df = join_dimension(candidates_df, dimension, key, how, is_small=False)
    return (
        joined_df.unionByName(unmatched_df, allowMissingColumns=True)
        if how in ("left", "left_anti")
        else joined_df
    )


def split_by_bloom_filter(
    rows: DataFrame, lookup_df: DataFrame, key: ColumnNames
) -> tuple[DataFrame, DataFrame]:
    """Split `rows`, without shuffling them, into possible key matches in `lookup_df` and definite non-matches.

    The lookup keys are broadcast as a Bloom filter of bounded size, so the false positive rate grows with the number
    of keys. Keys are compared by hash, so the key columns must have the same types in both tables.
    """
    key_hash = xxhash64(*as_column_names(key))
    one = lit(1).cast("long")
    word_idx = pmod(key_hash, lit(_BLOOM_FILTER_WORDS))
    bit_positions = [
        shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        for shift in _BLOOM_FILTER_SHIFTS
    ]
    bitmask = reduce(
        Column.bitwiseOR,
        [call_function("shiftleft", one, position) for position in bit_positions],
    )
    bloom_df = lookup_df.groupBy(word_idx.alias("_word")).agg(
        bit_or(bitmask).alias("_bits")
    )
    probed_df = rows.withColumn("_own_bits", bitmask).join(
        broadcast(bloom_df), word_idx == col("_word"), "left"
    )
    may_match = col("_bits").bitwiseAND(col("_own_bits")).eqNullSafe(col("_own_bits"))
    input_columns = [quoted(name) for name in rows.columns]
    return probed_df.where(may_match).select(*input_columns), probed_df.where(
        ~may_match
    ).select(*input_columns)


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the uncompressed size of `df` is within `spark.panelmend.broadcastBytes`.

    If Spark's size estimate exceeds the limit, read only as many rows as needed to confirm that it is too large.
    """
    max_bytes = broadcast_limit(df.sparkSession)
    max_rows = min(max_bytes // (_BYTES_PER_FIELD * len(df.columns)), 2**30)
    estimated_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    if estimated_bytes > max_bytes and not df.offset(max_rows).isEmpty():
        return False
    row_bytes = sum(
        _estimate_size_bytes(col(quoted(field.name)), field.dataType)
        for field in df.schema
    )
    return (df.agg(F.sum(row_bytes)).first()[0] or 0) <= max_bytes


def broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum broadcast size in bytes."""
    return int(spark.conf.get(BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES)))


def _estimate_size_bytes(value: Column, kind: DataType) -> Column:
    """Estimate the size of a value in bytes. Fixed-width values are not read."""
    base_size = lit(_BYTES_PER_FIELD).cast("long")
    if isinstance(kind, StructType):
        return sum(
            (_estimate_size_bytes(value[field.name], field.dataType) for field in kind),
            base_size,
        )
    if isinstance(kind, StringType | BinaryType):
        return base_size + coalesce(octet_length(value), lit(0))
    return (
        base_size
        if isinstance(kind, AtomicType)
        else _estimate_size_bytes(value.cast("string"), StringType())
    )
