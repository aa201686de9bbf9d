"""Erase customers, for data protection, from every table written by a refresh from `Extracts`."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from panelmend.functions.rules import sentinel_to_null
from panelmend.operators.joins import fits_broadcast, join_dimension
from panelmend.operators.names import quoted
from panelmend.plans.refresh.silver import PANEL_TABLE
from panelmend.plans.schema import CUSTOMER, SILVER_SCHEMAS
from panelmend.session import setting
from panelmend.sources.csv_files import MISSING_TOKENS, csv_scan
from panelmend.sources.file_order import (
    MAX_SEPARATE_SCANS,
    sort_by_file_position,
    rescan_in_order,
    with_file_position,
)
from panelmend.sources.layers import (
    BRONZE,
    QUARANTINE,
    RAW,
    SILVER,
    Format,
    write_layer_table,
)
from panelmend.sources.publishing import RELEASES, current_release, publish_tables
from panelmend.sources.storage import (
    has_entry,
    join_path,
    list_names,
    materialised,
    scratch_space,
)


def erase_customers(customers: DataFrame, base: str, publish_uri: str) -> list[str]:
    """Delete all rows for `customers`, a single-column DataFrame of any size, and return the rewritten paths.

    Remaining rows keep their values and order, and tables with no matching rows are left untouched. Other customers'
    cleaned values do not change, because the calendar profile never imputes across customers. Readers of the published
    tables always see a complete release, and both release directories are rewritten.
    """
    spark = customers.sparkSession
    if list_names(spark, join_path(base, QUARANTINE)):
        raise ValueError(
            f"{base} was built from text files, whose unreadable lines belong to no known customer."
        )
    tables: list[tuple[str, str, Format]] = [
        (RAW, name, "csv") for name in list_names(spark, join_path(base, RAW))
    ]
    tables += [
        (BRONZE, PANEL_TABLE, "parquet"),
        *[(SILVER, name, "parquet") for name in SILVER_SCHEMAS],
    ]

    # By default Spark splits each separately scanned file into a partition per core, multiplying files on each rewrite.
    min_partitions_override = setting(spark, "spark.sql.files.minPartitionNum", "1")
    with min_partitions_override, scratch_space(spark), materialised(
        customers.toDF(CUSTOMER).dropna().distinct()
    ) as customer_ids:
        erasure = _CustomerEraser(customer_ids)
        rewritten_paths = []
        for layer, name, file_format in tables:
            table = _scan(spark, join_path(base, layer, name), file_format)
            if erasure.concerns(table):
                with erasure.copy_of_others(table, file_format) as retained_df:
                    write_layer_table(retained_df, base, layer, name, file_format)
                rewritten_paths.append(join_path(base, layer, name))
        return rewritten_paths + _erase_from_releases(spark, erasure, publish_uri)


class _CustomerEraser:
    def __init__(self, customer_ids: DataFrame) -> None:
        self._listed = customer_ids
        self._is_small = fits_broadcast(customer_ids)

    def concerns(self, table: DataFrame) -> bool:
        return not self._join(table, "left_semi").isEmpty()

    def others_in(self, scan: DataFrame, file_format: Format) -> DataFrame:
        """Return the retained rows in file order. A sort is only needed if the ID list is too large to broadcast."""
        if self._is_small:
            return self._unlisted(_rescan_in_file_order(scan, file_format))
        return sort_by_file_position(self._unlisted(with_file_position(scan)))

    @contextmanager
    def copy_of_others(
        self, scan: DataFrame, file_format: Format
    ) -> Iterator[DataFrame]:
        """Yield the same rows as `others_in` from a materialised copy, so that the source table can be overwritten."""
        if len(scan.inputFiles()) <= MAX_SEPARATE_SCANS:
            with materialised(
                self.others_in(scan, file_format), keep_on_error=True
            ) as retained_df:
                yield _rescan_in_file_order(retained_df, "parquet")
        else:
            # With this many files the copy must be sorted on read anyway, so skip the sort before writing it.
            with materialised(
                self._unlisted(with_file_position(scan)), keep_on_error=True
            ) as unsorted_df:
                yield sort_by_file_position(unsorted_df)

    def _unlisted(self, table: DataFrame) -> DataFrame:
        """Drop erased customers with one left join, as Spark would plan and compile an anti join per unioned file."""
        return (
            self._join(table, "left")
            .where(col("_is_listed").isNull())
            .select(*map(quoted, table.columns))
        )

    def _join(self, table: DataFrame, how: str) -> DataFrame:
        keyed_df = table.withColumn(CUSTOMER, _customer_id_column(table))
        return join_dimension(
            keyed_df,
            self._listed.withColumn("_is_listed", lit(True)),
            CUSTOMER,
            how,
            self._is_small,
        )


def _customer_id_column(table: DataFrame) -> Column:
    return (
        col(CUSTOMER)
        if CUSTOMER in table.columns
        else sentinel_to_null(col("customer_id"), MISSING_TOKENS)
    )


def _scan(
    spark: SparkSession,
    path: str,
    file_format: Format,
    schema: StructType | None = None,
) -> DataFrame:
    """Read a table with all of its columns. CSV values are read as strings so that they round-trip unchanged."""
    if file_format == "csv":
        return csv_scan(spark, path, schema, na_values=(), multi_line=True)
    return spark.read.load(path, file_format, schema)


def _rescan_in_file_order(scan: DataFrame, file_format: Format) -> DataFrame:
    return rescan_in_order(
        scan, lambda file: _scan(scan.sparkSession, file, file_format, scan.schema)
    )


def _erase_from_releases(
    spark: SparkSession, erasure: _CustomerEraser, publish_uri: str
) -> list[str]:
    """Republish affected releases. Publishing overwrites the inactive one, so the current one needs a second pass."""
    active_release = current_release(spark, publish_uri)
    if active_release and _needs_new_release(
        spark, erasure, publish_uri, [active_release]
    ):
        rewrites = [erasure.others_in, _rescan_in_file_order]
    elif _needs_new_release(
        spark,
        erasure,
        publish_uri,
        [release for release in RELEASES if release != active_release],
    ):
        rewrites = [_rescan_in_file_order]
    else:
        return []
    release_dir, schemas, rewritten_paths = (
        join_path(publish_uri, SILVER, active_release),
        dict.fromkeys(SILVER_SCHEMAS),
        [],
    )
    for rewrite in rewrites:
        published_tables = {
            name: _scan(spark, join_path(release_dir, name), "csv", schema)
            for name, schema in schemas.items()
        }
        publish_tables(
            {name: rewrite(table, "csv") for name, table in published_tables.items()},
            publish_uri,
        )
        schemas = {name: table.schema for name, table in published_tables.items()}
        release_dir = join_path(
            publish_uri, SILVER, current_release(spark, publish_uri)
        )
        rewritten_paths.append(release_dir)
    return rewritten_paths


def _needs_new_release(
    spark: SparkSession,
    erasure: _CustomerEraser,
    publish_uri: str,
    releases: Sequence[str],
) -> bool:
    """Return whether any of `releases` contains a customer to erase, or a partially written table that might."""
    table_dirs = [
        join_path(publish_uri, SILVER, release, name)
        for release in releases
        for name in SILVER_SCHEMAS
    ]
    return any(
        not has_entry(spark, table_dir, "_SUCCESS")
        or erasure.concerns(_scan(spark, table_dir, "csv"))
        for table_dir in table_dirs
        if list_names(spark, table_dir)
    )
