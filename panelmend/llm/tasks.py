"""Helpers for running Arrow functions on executors and adding their results to the input DataFrame."""

from __future__ import annotations

import io
import threading
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterator, Mapping
from pathlib import Path
from typing import Any

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, md5, substring, unhex
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from panelmend.llm.arrays import ensure_single_chunk, row_sizes, iter_slices_by_size
from panelmend.operators.joins import join_dimension
from panelmend.operators.names import quoted
from panelmend.sources.storage import write_shared_file

Columns = Mapping[str, Any]

# Default amount of text a task processes at a time, which bounds its array sizes. Operators that benefit from larger
# slices override it.
SLICE_BYTES = 1 << 20

# By default Spark sends Python batches of up to 64 MiB, and each task holds several off-heap copies of a batch.
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 7 << 20

# With a 96-bit digest, the probability of any collision among a trillion texts is below one in 100,000.
FINGERPRINT_BYTES = 12

_package_lock = threading.Lock()
_contexts_with_package: weakref.WeakSet[SparkContext] = weakref.WeakSet()


def make_arrow_udf(
    func: Callable[..., Any], return_type: str, slice_size: int = SLICE_BYTES
) -> Callable[..., Column]:
    """Create a UDF that applies `func` to slices of Arrow arrays, with slices sized by the first array.

    `func` must return one value per row: an array, or a mapping of named arrays if `return_type` has several fields.
    """
    _prepare_session(SparkSession.active())
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def process_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            arrays = batch if isinstance(batch, tuple) else (batch,)
            for rows in iter_slices_by_size(row_sizes(arrays[0]), slice_size):
                yield _as_arrow(func(*[array[rows] for array in arrays]), arrow_type)
        _release_memory()

    # Marked nondeterministic only to stop Spark from re-evaluating the UDF for every filter on its result.
    return arrow_udf(process_slices, spark_type).asNondeterministic()


def map_slices(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    slice_size: int = SLICE_BYTES,
) -> DataFrame:
    """Apply `func` to slices of rows sized by the first column. Each slice may produce any number of rows."""

    def process_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return map(func, sliced(batches, slice_size))

    return map_partitions(df, process_slices, schema)


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[Columns]],
    schema: str,
) -> DataFrame:
    """Apply `func` to each partition's record batches and build output rows from the named arrays it yields."""
    build_table = _make_table_builder(df.sparkSession, schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield from build_table(columns).to_batches()
        _release_memory()

    return df.mapInArrow(process_partition, schema)


def map_groups(
    df: DataFrame, key_cols: list[str], func: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Apply `func` to each group to produce output rows as named arrays. The caller must bound the group size."""
    build_table = _make_table_builder(df.sparkSession, schema)
    return df.groupBy(*key_cols).applyInArrow(
        lambda group: build_table(func(group)), schema
    )


def map_cogroups(
    left: DataFrame,
    right: DataFrame,
    key_cols: list[str],
    func: Callable[[pa.Table, pa.Table], Columns],
    schema: str,
) -> DataFrame:
    """Cogroup two DataFrames by key and apply `func` as in `map_groups`. Either side of a cogroup may be empty."""
    build_table = _make_table_builder(left.sparkSession, schema)
    # Re-alias the columns to avoid ambiguous references when both sides come from the same DataFrame.
    left, right = (
        df.select(*[col(name).alias(name) for name in df.columns])
        for df in (left, right)
    )
    cogrouped = left.groupBy(*key_cols).cogroup(right.groupBy(*key_cols))
    return cogrouped.applyInArrow(
        lambda left_group, right_group: build_table(func(left_group, right_group)),
        schema,
    )


def sliced(
    batches: Iterator[pa.RecordBatch], slice_size: int
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each has at most `slice_size` bytes or items in its first column, or is a single row."""
    return (
        batch[rows]
        for batch in batches
        for rows in iter_slices_by_size(row_sizes(batch.column(0)), slice_size)
    )


def text_or_empty(name: str) -> Column:
    """Cast the named column to string and replace nulls with the empty string."""
    return coalesce(col(quoted(name)).cast("string"), lit(""))


def fingerprint(text: Column) -> Column:
    """Hash text to a short binary join key, so results can be joined back even if ids are null or duplicated."""
    return unhex(substring(md5(text), 1, 2 * FINGERPRINT_BYTES))


def temp_column_name() -> str:
    """Generate a unique column name that will not collide with input columns."""
    return f"_{uuid.uuid4().hex}"


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of a struct as top-level columns, replacing existing columns with the same names."""
    temp_col = temp_column_name()
    df = df.withColumn(temp_col, struct)
    return df.withColumns(
        {field: col(temp_col)[field] for field in df.schema[temp_col].dataType.names}
    ).drop(temp_col)


def join_lookup(
    df: DataFrame, key: Column, lookup: DataFrame, output_col: str
) -> DataFrame:
    """Left join a key-value lookup table with unique keys, adding the value as `output_col` (null if unmatched).

    The lookup table is broadcast only if its measured size is small. Otherwise hot keys are kept out of the shuffle.
    """
    key_col = temp_column_name()
    return join_dimension(
        df.withColumn(key_col, key).drop(output_col),
        lookup.toDF(key_col, output_col),
        key_col,
    ).drop(key_col)


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _make_table_builder(
    spark: SparkSession, schema_ddl: str
) -> Callable[[Columns], pa.Table]:
    _prepare_session(spark)
    schema = to_arrow_schema(DataType.fromDDL(schema_ddl))
    return lambda columns: pa.table(
        [_as_arrow(columns[field.name], field.type) for field in schema], schema=schema
    )


def _as_arrow(values: Any, dtype: pa.DataType) -> pa.Array:
    if isinstance(values, Mapping):
        return pa.StructArray.from_arrays(
            [_as_arrow(values[field.name], field.type) for field in dtype], fields=dtype
        )
    if isinstance(values, pa.Array | pa.ChunkedArray):
        return ensure_single_chunk(values.cast(dtype))
    return pa.array(values, dtype)


def _release_memory() -> None:
    """Release unused Arrow memory. Python workers are reused and would otherwise retain their peak allocation."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def _prepare_session(spark: SparkSession) -> None:
    """Set the Arrow batch size unless it is already configured, and ship this package to the executors."""
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)
    _ship_package(spark)


def _ship_package(spark: SparkSession) -> None:
    """Distribute this package as a zip once per SparkContext, so executors can import it without installing it."""
    with _package_lock:
        if spark.sparkContext in _contexts_with_package:
            return
        package = Path(__file__).parents[1]
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for source in package.rglob("*.py"):
                archive.writestr(
                    source.relative_to(package.parent).as_posix(), source.read_bytes()
                )
        spark.sparkContext.addPyFile(
            write_shared_file(
                spark, f"{package.name}{temp_column_name()}.zip", buffer.getvalue()
            )
        )
        _contexts_with_package.add(spark.sparkContext)
