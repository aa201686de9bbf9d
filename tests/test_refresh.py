"""End-to-end refresh tests covering erasure, exports, partition pruning and the CLI. All test files are synthetic."""

from __future__ import annotations

import csv
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from panelmend.cli import main
from panelmend.plans import schema
from panelmend.plans.inputs import read_banking
from panelmend.plans.refresh import erasure, silver
from panelmend.plans.refresh.erasure import erase_customers
from panelmend.plans.refresh.queries import sorted_panel_export
from panelmend.plans.schema import BANKING_TABLE, PERSONAL_TABLE
from panelmend.sources import file_order
from panelmend.sources.csv_files import write_csv
from tests.made_up import make_df
from tests.support import get_physical_plan, get_scale_folder, settings


def read_csv_rows(folder: Path) -> list[dict]:
    rows = []
    for part_file in sorted(folder.glob("*.csv")):
        with part_file.open(newline="", encoding="utf-8") as file:
            rows += csv.DictReader(file)
    return rows


def test_erasure_preserves_part_file_layout_and_row_order(spark, tmp_path):
    ids_df = spark.range(300, numPartitions=3)
    df = ids_df.select(
        (col("id") % 7).cast("string").alias(schema.CUSTOMER),
        (col("id") ** 3).alias("value"),
    )
    folders = [
        tmp_path / "bronze" / "panel",
        *[tmp_path / "silver" / name for name in schema.SILVER_SCHEMAS],
    ]
    for folder in folders:
        df.write.parquet(str(folder))

    def read_part_files(folder):
        return [
            pq.read_table(part_file).to_pylist()
            for part_file in sorted(folder.glob("part-*"))
        ]

    expected_parts = [
        [row for row in part if row[schema.CUSTOMER] != "3"]
        for part in read_part_files(folders[0])
    ]
    erase_customers(
        make_df(spark, [("3",)], "customer string"),
        str(tmp_path),
        str(tmp_path / "out"),
    )
    assert [read_part_files(folder) for folder in folders] == [expected_parts] * len(
        folders
    )


@pytest.fixture
def written_plans(spark, monkeypatch) -> list[str]:
    """Capture the physical plan of every DataFrame written during the test."""
    plans, df_class = [], type(spark.range(0))
    original_write = df_class.write.fget

    def write(df):
        plans.append(get_physical_plan(df))
        return original_write(df)

    monkeypatch.setattr(df_class, "write", property(write))
    return plans


def write_parquet_layers(df, base_path: Path) -> None:
    for folder in (
        base_path / "bronze" / "panel",
        *[base_path / "silver" / name for name in schema.SILVER_SCHEMAS],
    ):
        df.write.parquet(str(folder))


@pytest.mark.parametrize("most_scans", [1, 400], ids=["many files", "few files"])
def test_erasure_preserves_edge_case_row_order_with_at_most_one_sort_per_table(
    any_spark, tmp_path, monkeypatch, written_plans, most_scans
):
    for module in (erasure, file_order):
        monkeypatch.setattr(module, "MAX_SEPARATE_SCANS", most_scans, raising=False)
    customer_ids = ["b", "gone", None, "NA", "gone ", "b", "gone", "a", "GONE"]
    rows = [
        (customer_id, text)
        for customer_id in customer_ids
        for text in (None, 'x,"y"\nz', 'x,"y"\nz')
    ]
    train_path = tmp_path / "raw" / "train"
    test_path = tmp_path / "raw" / "test"
    df = make_df(any_spark, rows, "customer_id string, text string")
    write_csv(df.repartition(3), str(train_path))
    write_csv(df.where("customer_id = 'gone'").repartition(3), str(test_path))
    write_parquet_layers(make_df(any_spark, [], f"{schema.CUSTOMER} string"), tmp_path)
    expected_rows = [
        row for row in read_csv_rows(train_path) if row["customer_id"] != "gone"
    ]

    erasure_requests_df = make_df(
        any_spark, [("gone",), ("gone",), ("NA",), ("",), (None,)], "customer string"
    )
    with settings(any_spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        rewritten_paths = erase_customers(
            erasure_requests_df, str(tmp_path), str(tmp_path / "out")
        )
    assert rewritten_paths == [str(test_path), str(train_path)]
    assert (read_csv_rows(train_path), read_csv_rows(test_path)) == (expected_rows, [])
    assert sum(
        plan.count("Exchange rangepartitioning") for plan in written_plans
    ) <= len(rewritten_paths)


def test_cli_lists_and_runs_queries(spark, tmp_path, capsys):
    assert main(["list"]) == 0
    assert "score_dashboard" in capsys.readouterr().out
    assert (
        main(
            [
                "run",
                "distinct_customers",
                get_scale_folder("sf0.001"),
                "--output",
                str(tmp_path / "result"),
            ]
        )
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "result")).count() == 1


def test_export_files_sorted_by_name_match_reported_row_positions(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    positions = (
        sorted_panel_export(session, get_scale_folder("sf0.001"), str(tmp_path))
        .orderBy("row_position")
        .collect()
    )
    exported_rows = read_csv_rows(tmp_path)
    assert len(list(tmp_path.glob("*.csv"))) > 1
    assert tuple(exported_rows[0]) == schema.PANEL_COLUMNS
    assert [(row["id_do_cliente"], row["mes"]) for row in exported_rows] == [
        (row.id_do_cliente or "", row.mes or "") for row in positions
    ]


def test_read_banking_month_uses_partition_pruning(spark, odd_folder, tmp_path):
    banking_df = read_banking(spark, odd_folder)
    assert [
        silver.write_banking_by_month(banking_df, str(tmp_path)) for _ in range(2)
    ] == [banking_df.count()] * 2
    may_df = silver.read_banking_month(spark, str(tmp_path), "May")
    assert may_df.count() == banking_df.where("mes = 'May'").count()
    assert "PartitionFilters: [isnotnull(mes" in get_physical_plan(may_df)
