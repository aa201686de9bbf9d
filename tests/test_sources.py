"""Round-trip tests for files and stored tables. The edge-case strings are synthetic."""

from __future__ import annotations

import csv
import io
import random
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, count, count_if, raise_error, when

from panelmend.sources import layers, storage
from panelmend.sources.csv_files import MISSING_TOKENS, csv_scan, write_csv, read_csv
from panelmend.sources.keyed_table import KeyedTable
from tests.made_up import EMOJI, make_df
from tests.support import assert_same_rows, get_physical_plan, to_rows

EDGE_CASE_STRINGS = [
    "a,b",
    '"',
    'a""b',
    "\\",
    '\\",',
    " x ",
    "\t",
    "a\nb",
    "a\r\nb",
    "\r",
    "#a",
    "007",
    "NA",
    "\x00",
    EMOJI,
    "x" * 50_000,
]
SMALL_SPLIT_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": 700,
    "spark.sql.files.openCostInBytes": 1,
}


def test_csv_round_trip_preserves_strings_and_numbers(spark, tmp_path):
    rows = [
        (text, 10.0**power / 3, 2**62 + power)
        for power, text in enumerate(EDGE_CASE_STRINGS, -8)
    ] + [(None, None, None)]
    df = make_df(spark, rows, "text string, real double, whole long")
    write_csv(df, str(tmp_path))
    assert set(to_rows(read_csv(spark, str(tmp_path), df.schema))) == set(rows)

    texts = []
    for part_file in tmp_path.glob("*.csv"):
        with part_file.open(newline="", encoding="utf-8") as file:
            texts += [row["text"] for row in csv.DictReader(file)]
    assert sorted(texts) == sorted([*EDGE_CASE_STRINGS, ""])


@pytest.mark.parametrize("multi_line", [False, True])
def test_csv_scan_reads_missing_tokens_as_null_and_other_values_as_strings(
    spark, tmp_path, multi_line
):
    fields = [*MISSING_TOKENS, '"NA"', "007", " NA", '"a, ""b"""']
    (tmp_path / "raw.csv").write_text(
        "No.,Value\r\n" + "".join(f"x,{field}\r\n" for field in fields)
    )
    df = csv_scan(spark, str(tmp_path / "raw.csv"), multi_line=multi_line)
    assert df.dtypes == [("No.", "string"), ("Value", "string")]
    assert [row.Value for row in df.collect()] == [None] * (len(MISSING_TOKENS) + 1) + [
        "007",
        " NA",
        'a, "b"',
    ]


@pytest.mark.parametrize("file_format", ["parquet", "orc", "csv"])
def test_write_layer_table_overwrites_and_returns_row_count(
    spark, tmp_path, file_format
):
    old, new = (
        make_df(spark, rows, "ssn string, age long")
        for rows in ([("1", 1)] * 9, [("007", 30), (None, None)])
    )
    assert (
        layers.write_layer_table(
            old, tmp_path.as_uri(), layers.SILVER, "people", file_format
        )
        == 9
    )
    assert (
        layers.write_layer_table(
            new, tmp_path.as_uri(), layers.SILVER, "people", file_format
        )
        == 2
    )
    assert_same_rows(
        layers.read_layer_table(
            spark, str(tmp_path), layers.SILVER, "people", new.schema, file_format
        ),
        new,
    )


def test_write_csv_refuses_to_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    with pytest.raises(FileExistsError, match="notes.txt"):
        write_csv(spark.range(3), str(tmp_path))
    assert (tmp_path / "notes.txt").read_text() == "keep me"


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    fake_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.get_shared_folder(SimpleNamespace(sparkContext=fake_context, conf={}))


def test_materialised_writes_to_shared_folder_and_cleans_up_on_exit(spark):
    with storage.materialised(spark.range(5)) as materialised_df:
        table_dir = Path(urlparse(materialised_df.inputFiles()[0]).path).parent
        assert materialised_df.count() == 5
        assert table_dir.is_relative_to(urlparse(storage.get_shared_folder(spark)).path)
    assert not table_dir.exists()


def test_scratch_space_deletes_only_tables_created_in_scope(spark):
    existing_df = storage.materialise(spark.range(3))
    with storage.scratch_space(spark):
        table_dir = Path(
            urlparse(storage.materialise(existing_df).inputFiles()[0]).path
        ).parent
        assert table_dir.exists()
    assert not table_dir.exists()
    assert existing_df.count() == 3


def test_journal_returns_latest_complete_entry(spark, tmp_path):
    journal = storage.Journal(spark, str(tmp_path / "journal"))
    assert journal.latest() is None
    for number in range(11):
        journal.append({"number": number})
    (tmp_path / "journal" / "draft-of-a-dead-job").write_text('{"num')
    assert journal.latest() == {"number": 10}


def make_key_value_df(spark, *rows):
    return make_df(spark, list(rows), "key long, value long")


@pytest.fixture
def table(any_spark, tmp_path):
    keyed_table = KeyedTable(
        any_spark, str(tmp_path), ["key"], merges_before_compaction=3
    )
    keyed_table.overwrite(
        make_key_value_df(any_spark, *[(key, 0) for key in range(20)])
    )
    return keyed_table


def test_small_upsert_writes_only_changed_rows_and_read_avoids_sort_merge_join(
    spark, tmp_path
):
    table = KeyedTable(spark, str(tmp_path), ["key"])
    table.overwrite(
        spark.range(200_000).select(col("id").alias("key"), col("id").alias("value"))
    )
    files_before = set(tmp_path.rglob("*.parquet"))
    table.upsert(
        make_key_value_df(spark, *[(key, -1) for key in range(0, 200_000, 10_000)])
    )
    assert (
        sum(
            pq.read_metadata(file).num_rows
            for file in set(tmp_path.rglob("*.parquet")) - files_before
        )
        == 20
    )
    assert to_rows(table.read().agg(count("*"), count_if(col("value") < 0))) == [
        (200_000, 20)
    ]
    assert "SortMergeJoin" not in get_physical_plan(table.read())


def test_read_returns_latest_upsert_before_and_after_compaction(table):
    for value in range(1, 8):
        table.upsert(make_key_value_df(table.spark, (5, value), (None, value)))
        if value in (2, 3, 7):
            assert_same_rows(
                table.read(),
                [(None, value), *[(key, value * (key == 5)) for key in range(20)]],
            )
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 2


def test_older_version_does_not_overwrite_newer_version(any_spark, tmp_path):
    table = KeyedTable(any_spark, str(tmp_path), ["key"], ["value"])
    for rows in (
        [(1, 5), (2, None), (3, 1)],
        [(1, 4), (2, 2), (3, 1)],
        [(2, None), (4, None)],
    ):
        table.upsert(make_key_value_df(any_spark, *rows))
    assert_same_rows(table.read(), [(1, 5), (2, 2), (3, 1), (4, None)])


def test_failed_write_leaves_table_unchanged(table):
    failing_df = table.read().withColumn(
        "value", when(col("key") == 7, raise_error("lost")).otherwise(col("key"))
    )
    for write in (table.upsert, table.overwrite):
        with pytest.raises(PySparkException, match="lost"):
            write(failing_df)
    assert_same_rows(table.read(), [(key, 0) for key in range(20)])


def test_upsert_is_idempotent_per_batch_id(table):
    for batch_id in (0, 0, 1, 1, 2, 2):
        table.upsert(table.read().withColumn("value", col("value") + 1), batch_id)
    assert_same_rows(table.read(), [(key, 3) for key in range(20)])


def test_upsert_allows_multiple_rows_per_key_and_deletes_cleared_keys(table):
    table.upsert(
        make_key_value_df(table.spark, (3, 1), (3, 2)),
        cleared=table.spark.range(19).toDF("key"),
    )
    assert_same_rows(table.read(), [(3, 1), (3, 2), (19, 0)])
