"""Shared test helpers."""

from __future__ import annotations

import math
import os
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager, suppress
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession


def get_scale_folder(scale: str) -> str:
    """Return the directory of Parquet tables for a scale factor under `TEST_DATA_DIR`."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


@contextmanager
def settings(spark: SparkSession, values: dict[str, object]) -> Iterator[None]:
    """Temporarily override Spark session configuration, restoring it on exit."""
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, str(value))
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a DuckDB statement with the Parquet tables in `data_dir` registered as views."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return connection.sql(statement).to_arrow_table()


def assert_matches_sql(result: DataFrame, statement: str, data_dir: str) -> None:
    """Assert that `result` has the same column names, order, types and rows as the DuckDB result, ignoring row order."""
    actual = result.toArrow()
    expected = run_sql(statement, data_dir)
    assert _column_types(actual) == _column_types(expected)
    assert_same_rows(_to_tuples(actual), _to_tuples(expected))


def assert_same_rows(actual: DataFrame | list, expected: DataFrame | list) -> None:
    """Assert that the rows match in any order, with a float tolerance for differences in summation order."""
    actual, expected = (
        sorted(to_rows(table), key=_sort_key) for table in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for left, right in zip(actual, expected):
        assert left == right or (
            len(left) == len(right) and all(map(_is_close, left, right))
        ), f"{left} is not {right}"


def to_rows(table: DataFrame | list) -> list[tuple]:
    """Return the rows of a DataFrame or list as plain tuples."""
    return [
        tuple(row)
        for row in (table.collect() if isinstance(table, DataFrame) else table)
    ]


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def count_jobs(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run `action` and return the number of Spark jobs it triggers."""
    context = spark.sparkContext
    group_id = uuid.uuid4().hex
    context.setJobGroup(group_id, group_id)
    try:
        action()
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    context._jsc.sc().listenerBus().waitUntilEmpty()
    return len(context.statusTracker().getJobIdsForGroup(group_id))


def shuffle_file_sizes(spark: SparkSession) -> dict[str, int]:
    """Return the size in bytes of each current shuffle file in the local session, keyed by file name."""
    local_dirs = (
        spark.sparkContext._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )
    sizes = {}
    for file in (
        file
        for local_dir in local_dirs
        for file in Path(local_dir).glob("*/shuffle_*.data")
    ):
        with suppress(FileNotFoundError):
            sizes[file.name] = file.stat().st_size
    return sizes


def bytes_shuffled_since(spark: SparkSession, baseline: dict[str, int]) -> int:
    """Return the total bytes in shuffle files created since the `baseline` snapshot from `shuffle_file_sizes`."""
    return sum(
        size for name, size in shuffle_file_sizes(spark).items() if name not in baseline
    )


def simulate_executor_loss(spark: SparkSession) -> None:
    """Discard all shuffle output and cached blocks to simulate losing every executor."""
    context = spark.sparkContext._jsc
    spark_env = context.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for cached_rdd in context.getPersistentRDDs().values():
        cached_rdd.unpersist(True)


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (
            field.name,
            (
                f"list of {field.type.value_type}"
                if pa.types.is_list(field.type)
                else str(field.type)
            ),
        )
        for field in table.schema
    ]


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*[column.to_pylist() for column in table.columns]))


def _sort_key(row: tuple) -> tuple:
    non_float_values = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_values, [
        f"{value + 0.0:.7e}" for value in row if isinstance(value, float)
    ]


def _is_close(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-10, abs_tol=1e-11)
    return left == right
