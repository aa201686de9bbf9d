"""Scalability tests for query plans: skew handling, shuffles, job counts and fault tolerance."""

from __future__ import annotations

import re
import time
from contextlib import ExitStack

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    floor,
    get,
    lit,
    sequence,
    sha2,
    spark_partition_id,
    transform,
    when,
)

from panelmend.catalog import get_all_queries
from panelmend.functions.calendar import MONTHS
from panelmend.operators import impute, tables
from panelmend.operators.joins import (
    BROADCAST_BYTES_SETTING,
    join_dimension,
    join_sparse,
    split_by_bloom_filter,
)
from panelmend.operators.panel import Panel
from panelmend.operators.skew import (
    SLICE_ROWS_CONF_KEY,
    TASK_ROWS_CONF_KEY,
    find_hot_keys,
    collect_split_stats,
    spread,
)
from panelmend.plans.cleaning import queries as cleaning
from panelmend.plans.cleaning.audit import build_change_log
from panelmend.plans.cleaning.repair import clean_records
from panelmend.plans.cleaning.snapshots import build_month_end_snapshots
from panelmend.plans.inputs import read_records, read_table
from panelmend.plans.refresh.silver import derive_silver_tables
from panelmend.plans.reports import queries as reports
from panelmend.plans.schema import PANEL_SCHEMA, PERSONAL_TABLE, RAW_COLUMNS
from panelmend.plans.updates import merges, reclean
from panelmend.session import setting
from panelmend.sources.storage import SHUFFLE_CLEANUP_SETTING, materialise
from tests.made_up import make_df
from tests.support import (
    assert_same_rows,
    bytes_shuffled_since,
    count_jobs,
    simulate_executor_loss,
    get_physical_plan,
    settings,
    shuffle_file_sizes,
)

N_ROWS = 240_000


@pytest.fixture(scope="module")
def wide_spark(spark):
    """Return a session with many small shuffle and scan partitions, so that skew is measurable."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "64")
    session.conf.set("spark.sql.files.minPartitionNum", "64")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.panelmend.sliceRows", "5000")
    session.conf.set(BROADCAST_BYTES_SETTING, "0")
    return session


def make_skewed_df(spark, hot_key=0, copies=False):
    is_hot = col("id") % 3 == 0
    return spark.range(N_ROWS, numPartitions=8).select(
        when(is_hot, lit(hot_key)).otherwise(floor(col("id") / 12) + 1).alias("key"),
        when(is_hot & lit(copies), 0).otherwise(col("id")).alias("time"),
        when(col("id") % 5 > 0, col("id")).alias("value"),
    )


def make_yearly_records(spark, n_customers):
    """Build synthetic raw records, one per customer and month."""
    row_no = col("row_no")
    column_exprs = dict.fromkeys(RAW_COLUMNS, row_no.cast("string")) | {
        "customer_id": floor(row_no / 12).cast("string"),
        "month_name": get(lit(list(MONTHS)), (row_no % 12).cast("int")),
    }
    return (
        spark.range(12 * n_customers)
        .toDF("row_no")
        .withColumns({"src": lit("train"), **column_exprs})
    )


def shuffle_partition_counts(df):
    return [
        int(count)
        for count in re.findall(
            r"- Exchange hashpartitioning\(.*, (\d+)\), ", get_physical_plan(df)
        )
    ]


def largest_task_share(df, column):
    partition_counts = (
        df.groupBy(spark_partition_id())
        .agg(F.count("*").alias("rows"), F.count(column))
        .collect()
    )
    return max(partition.rows for partition in partition_counts) / N_ROWS


@pytest.mark.parametrize(
    "skew",
    [{}, {"hot_key": None}, {"copies": True}],
    ids=["hot key", "null key", "copies"],
)
def test_panel_transform_splits_hot_key_across_partitions(wide_spark, skew):
    panel = Panel.of(make_skewed_df(wide_spark, **skew), "key", "time")
    assert (
        largest_task_share(
            panel.transform({"value": impute.forward_fill}).to_df(), "value"
        )
        < 0.1
    )


def test_global_row_numbering_avoids_single_partition(wide_spark):
    assert (
        largest_task_share(
            tables.number_rows(make_skewed_df(wide_spark), ["key", "time"], "n"), "n"
        )
        < 0.1
    )


def test_large_dimension_join_splits_hot_key_across_partitions(wide_spark):
    dimension_df = wide_spark.range(N_ROWS).select(
        col("id").alias("key"), col("id").alias("name")
    )
    assert (
        largest_task_share(
            join_dimension(make_skewed_df(wide_spark), dimension_df, "key"), "name"
        )
        < 0.1
    )


@pytest.mark.parametrize(
    "name", ["repair_late_payments", "repair_event_histories", "identity_clusters"]
)
def test_results_are_recomputed_after_executor_loss(skewed_spark, odd_folder, name):
    result = get_all_queries()[name](skewed_spark, odd_folder)
    expected = result.collect()
    simulate_executor_loss(skewed_spark)
    assert_same_rows(result, expected)


def test_materialise_can_release_shuffle_files_eagerly(spark):
    def list_shuffle_files() -> set[str]:
        blocks = (
            spark.sparkContext._jsc.sc()
            .env()
            .blockManager()
            .diskBlockManager()
            .getAllBlocks()
        )
        return set(re.findall(r"shuffle_\w+", blocks.mkString(" ")))

    files_before = list_shuffle_files()
    materialised_df = materialise(
        spark.range(N_ROWS).repartition(5, "id"), release_shuffles=True
    )
    deadline = time.monotonic() + 5
    while list_shuffle_files() - files_before and time.monotonic() < deadline:
        time.sleep(0.05)
    assert list_shuffle_files() <= files_before
    assert materialised_df.count() == N_ROWS
    assert spark.conf.get(SHUFFLE_CLEANUP_SETTING) == "false"


def test_balanced_input_is_not_repartitioned(spark):
    balanced_df = spark.range(
        N_ROWS, numPartitions=spark.sparkContext.defaultParallelism
    )
    assert find_hot_keys(balanced_df, ["id"]) is None
    assert spread(balanced_df, "id") is balanced_df


def test_spread_skips_row_count_for_full_scan_of_evenly_sized_files(spark, tmp_path):
    path = str(tmp_path / "rows")
    spark.range(
        N_ROWS, numPartitions=2 * spark.sparkContext.defaultParallelism
    ).write.parquet(path)
    balanced_df = spark.read.parquet(path)
    assert count_jobs(spark, lambda: spread(balanced_df, "id")) == 0
    assert spread(balanced_df, "id") is balanced_df
    assert count_jobs(spark, lambda: spread(balanced_df.where("id < 100"), "id")) > 0

    spark.range(4 * N_ROWS, numPartitions=1).write.mode("append").parquet(path)
    skewed_df = spark.read.parquet(path)
    assert count_jobs(spark, lambda: spread(skewed_df, "id")) > 0


@pytest.mark.parametrize("key", [["key"], ["key", "time"]], ids=["plain", "hashed"])
@pytest.mark.parametrize("hot_key", [0, None])
def test_panel_counts_rows_and_finds_hot_keys_in_one_pass(wide_spark, key, hot_key):
    df = make_skewed_df(wide_spark, hot_key, copies=True)
    aggregation_jobs = 2
    null_key_write_jobs = int(hot_key is None)
    assert (
        count_jobs(wide_spark, lambda: Panel.of(df, key))
        == aggregation_jobs + null_key_write_jobs
    )
    assert collect_split_stats(df, key).n_rows == N_ROWS
    hot_keys = Panel.of(df, key).hot_keys
    assert df.where(hot_keys.is_hot).count() == N_ROWS // 3
    assert hot_keys.include_null == hot_keys.only_null == (hot_key is None)


@pytest.mark.parametrize(
    "keys", [[], [None], ["a", "a", "", None]], ids=["empty", "null", "repeated"]
)
def test_key_sampling_keeps_row_count_exact_for_edge_cases(any_spark, keys):
    df = make_df(any_spark, [(key,) for key in keys], "split string")
    assert collect_split_stats(df, ["split"]) == collect_split_stats(df)
    assert collect_split_stats(df).n_rows == len(keys)


def test_clean_records_shuffles_and_sorts_non_skewed_rows_once(any_spark, odd_folder):
    plan = get_physical_plan(clean_records(read_records(any_spark, odd_folder)))
    assert re.findall(r"- Exchange (\w+)", plan) == ["hashpartitioning"]
    assert plan.count("- Sort ") == 1


@pytest.mark.parametrize(
    ("slice_rows", "most_jobs"),
    [(1_000, 6), (20, 32)],
    ids=["no hot key", "one hot key"],
)
def test_clean_records_job_count_is_bounded_including_materialisation(
    spark, odd_folder, slice_rows, most_jobs
):
    sc = spark.sparkContext
    job_group = f"cleaning in slices of {slice_rows}"
    sc.setJobGroup(job_group, job_group)
    with settings(spark, {SLICE_ROWS_CONF_KEY: slice_rows}):
        clean_records(read_records(spark, odd_folder)).write.format("noop").mode(
            "overwrite"
        ).save()
    sc.setLocalProperty("spark.jobGroup.id", None)
    assert 0 < len(sc.statusTracker().getJobIdsForGroup(job_group)) <= most_jobs


def test_hot_key_filter_is_pushed_down(skewed_spark, odd_folder):
    records = read_records(skewed_spark, odd_folder)
    with settings(skewed_spark, {"spark.sql.maxMetadataStringLength": 1_000}):
        plan = get_physical_plan(
            records.where(find_hot_keys(records, ["customer_id"]).is_hot)
        )
    assert re.search(r"PushedFilters: .*In\(customer_id, .*pool", plan)


def test_key_with_two_million_rows_is_hot_regardless_of_table_size(spark):
    df = spark.range(2_000_000).select(lit(7).alias("key"))
    assert find_hot_keys(df, ["key"], n_rows=2 * 10**12) is not None


def test_unbalanced_input_is_repartitioned_without_extra_shuffle(spark):
    single_partition_df = spark.range(N_ROWS, numPartitions=1).select(
        floor(col("id") / 12).alias("key"), "id"
    )
    panel = Panel.of(single_partition_df, "key", "id").with_columns(
        {"value": col("id") * 2}
    )
    assert (
        get_physical_plan(panel.transform({"value": impute.median_fill}).to_df()).count(
            "- Exchange "
        )
        == 1
    )


def test_repair_ages_prunes_unused_columns(spark, odd_folder):
    schemas = set(
        re.findall(
            r"ReadSchema: (\S+)",
            get_physical_plan(cleaning.repair_ages(spark, odd_folder)),
        )
    )
    assert schemas == {
        "struct<row_no:bigint,customer_id:string,month_name:string,age:string>"
    }


def test_row_level_cleaning_does_not_shuffle(spark, odd_folder):
    assert "Exchange" not in get_physical_plan(
        cleaning.clean_row_fields(spark, odd_folder)
    )


def test_reports_apply_top_n_before_shuffle_and_push_down_filters(spark, odd_folder):
    assert re.search(
        r"WindowGroupLimit .* 100, Partial",
        get_physical_plan(reports.top_debtors_per_score(spark, odd_folder)),
    )
    with settings(spark, {"spark.sql.maxMetadataStringLength": 1_000}):
        pushed_filters = get_physical_plan(
            reports.delinquency_streaks(spark, odd_folder)
        ).partition("PushedFilters")[2]
    assert "IsNotNull(id_do_cliente)" in pushed_filters
    assert "GreaterThanOrEqual(atraso_na_data_de_vencimento,30)" in pushed_filters


@pytest.mark.parametrize(("n_customers", "n_tasks"), [(10, 8), (100, 13), (1_000, 121)])
def test_change_log_shuffles_once_and_scales_partitions_with_row_count(
    spark, n_customers, n_tasks
):
    with settings(spark, {TASK_ROWS_CONF_KEY: 100}):
        assert shuffle_partition_counts(
            build_change_log(make_yearly_records(spark, n_customers))
        ) == [n_tasks]


def test_sliced_windows_scale_partitions_with_row_count(spark):
    with settings(spark, {TASK_ROWS_CONF_KEY: 100}):
        assert 13 in shuffle_partition_counts(
            impute.table_backward_fill(make_yearly_records(spark, 100), "row_no", "age")
        )


def test_numbering_sources_with_gaps_avoids_materialisation_and_shuffle(
    spark, tmp_path
):
    row_numbers = sorted(
        {-(2**63), *range(-700, 700, 3), *range(1_000, 1_600), 2**40, 2**63 - 1}
    )
    rows = [
        (src, row_no, f"row {row_no}")
        for src in ("test", "train")
        for row_no in row_numbers
    ]
    make_df(spark, rows[::-1], "src string, row_no long, text string").write.parquet(
        str(tmp_path / "rows")
    )
    stacked_df = spark.read.parquet(str(tmp_path / "rows"))
    numbered_df = tables.number_stacked_rows(stacked_df, "src", "row_no", "n")
    assert set(stacked_df.inputFiles()) <= set(
        numbered_df.inputFiles()
    ) and not shuffle_partition_counts(numbered_df)
    assert_same_rows(
        numbered_df, [(*row, position) for position, row in enumerate(rows, 1)]
    )


@pytest.mark.parametrize("last", [9, None], ids=["repeated", "missing"])
def test_numbering_handles_duplicate_and_null_row_numbers(spark, last):
    stacked_df = make_df(
        spark, [("test", 1), ("test", 9), ("test", last)], "src string, row_no long"
    )
    numbered_df = tables.number_stacked_rows(stacked_df, "src", "row_no", "n")
    assert_same_rows(numbered_df, [("test", 1, 1), ("test", 9, 2), ("test", last, 3)])


def test_snapshots_shuffle_once_with_partitions_sized_for_fan_out(spark):
    with settings(spark, {TASK_ROWS_CONF_KEY: 100}):
        assert shuffle_partition_counts(
            build_month_end_snapshots(make_yearly_records(spark, 100))
        ) == [73]


def test_fan_out_lowers_hot_key_threshold(spark):
    df = spark.range(500_000).select(lit(7).alias("key"))
    assert find_hot_keys(df, ["key"], n_rows=10**9) is None
    assert find_hot_keys(df, ["key"], n_rows=10**9, fan_out=6) is not None


def test_bloom_filter_keeps_all_matches_with_few_false_positives(spark):
    keys_df = spark.range(0, N_ROWS, 10)
    candidates_df, unmatched_df = split_by_bloom_filter(
        spark.range(N_ROWS), keys_df, "id"
    )
    candidate_ids = {row.id for row in candidates_df.collect()}
    assert (
        candidate_ids >= set(range(0, N_ROWS, 10))
        and len(candidate_ids) < 0.101 * N_ROWS
    )
    assert unmatched_df.count() == N_ROWS - len(candidate_ids)


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_sparse_join_with_large_dimension_matches_regular_join(wide_spark, how):
    fact_df = make_df(
        wide_spark,
        [(None, 0), (None, 1), *[(i % 40, i) for i in range(80)]],
        "key long, row long",
    )
    dimension_df = make_df(
        wide_spark,
        [(None, "a"), (3, "b"), (7, None), (99, "c")],
        "key long, name string",
    )
    assert_same_rows(
        join_sparse(fact_df, dimension_df, "key", how),
        fact_df.join(dimension_df, "key", how),
    )


def make_large_records(spark):
    """Return synthetic records with 5 MB of incompressible loan types, and updates to three of the records."""
    digests = transform(
        sequence(lit(1), lit(64)), lambda i: sha2(concat_ws(" ", "id", i), 256)
    )
    records = materialise(
        make_yearly_records(spark, 100).withColumn(
            "type_of_loan", array_join(digests, "")
        )
    )
    update_columns = {
        "update_id": col("row_no"),
        "changed_at": lit(None).cast("timestamp_ntz"),
    }
    return records, records.where(col("row_no") % 400 == 0).withColumns(update_columns)


def test_merge_without_broadcast_shuffles_only_updated_records(spark, tmp_path):
    records, updates = make_large_records(spark)
    table = merges.get_record_table(spark, str(tmp_path))
    sizes_before = shuffle_file_sizes(spark)
    with settings(
        spark, {BROADCAST_BYTES_SETTING: 0, "spark.sql.autoBroadcastJoinThreshold": -1}
    ):
        merges.overwrite_records(table, records)
        merges.merge_records(table, updates)
        merged_df = table.read()
        assert (
            sorted(row.src for row in merged_df.collect())
            == ["train"] * 1_197 + ["update"] * 3
        )
    assert bytes_shuffled_since(spark, sizes_before) < 1_000_000


def test_reclean_without_broadcast_shuffles_only_affected_customers(spark, tmp_path):
    records, updates = make_large_records(spark)
    table = reclean.get_panel_table(spark, str(tmp_path))
    reclean.rebuild_panel(table, records)
    sizes_before = shuffle_file_sizes(spark)
    with settings(
        spark, {BROADCAST_BYTES_SETTING: 0, "spark.sql.autoBroadcastJoinThreshold": -1}
    ):
        cleaned_rows = reclean.reclean_affected(table, records, updates).collect()
    assert bytes_shuffled_since(spark, sizes_before) < 1_000_000
    assert_same_rows(
        cleaned_rows, table.read().where(col("id_do_cliente").isin("0", "33", "66"))
    )


def test_overlapping_overrides_restore_setting_after_last_exit(spark):
    with ExitStack() as first, ExitStack() as second:
        for stack in (first, second):
            stack.enter_context(setting(spark, SHUFFLE_CLEANUP_SETTING, "true"))
        first.close()
        assert spark.conf.get(SHUFFLE_CLEANUP_SETTING) == "true"
    assert spark.conf.get(SHUFFLE_CLEANUP_SETTING) == "false"
