"""Entry points that run the data-quality reports on the tables in a data directory."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, floor, lit, when

from panelmend.functions.calendar import month_number
from panelmend.functions.rules import clip
from panelmend.operators import profiling, sketches, summaries
from panelmend.operators.backtest import backtest_fills
from panelmend.operators.tables import union_by_name
from panelmend.plans.cleaning.cells import (
    DECIMAL_COLUMNS,
    DIGIT_COLUMNS,
    parse_raw_number,
    parse_cell,
)
from panelmend.plans.inputs import (
    build_customer_histories,
    read_banking,
    read_extracts,
    read_personal,
    read_records,
)
from panelmend.plans.quality import histories
from panelmend.plans.quality.release import run_release_checks
from panelmend.plans.schema import CUSTOMER, RAW_COLUMNS, VALID_RANGES

# The range around each upper bound where a value could be either genuine or a data entry error.
BORDERLINE_RANGES = {
    "age": (50, 100),
    "num_credit_card": (8, 20),
    "num_of_delayed_payment": (25, 30),
}

# Minimum number of distinct months for a high count to be classified as steady rather than a spike.
MIN_STEADY_MONTHS = 3


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every raw column of both extracts: nulls, blanks, well-formed numbers, distinct values and lengths."""
    return union_by_name(
        profiling.text_profile(
            extract, [name for name in extract.columns if name in RAW_COLUMNS]
        ).select(lit(src).alias("src"), "*")
        for src, extract in read_extracts(spark, data_dir).items()
    )


def dirty_value_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten patterns of malformed values per numeric column, with digits masked as `9`.

    A new pattern near the top means that the cleaning rules need review.
    """
    columns = (*DIGIT_COLUMNS, *DECIMAL_COLUMNS, "monthly_balance")
    return profiling.dirty_patterns(read_records(spark, data_dir), columns)


def range_violation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations of the three range rules, and the customers with no valid value to impute from."""
    records = read_records(spark, data_dir)
    report = profiling.range_violations(
        records, "customer_id", _parse_raw_numbers(VALID_RANGES), VALID_RANGES
    )
    return report.withColumnsRenamed(
        {
            "entities_affected": "customers_affected",
            "entities_without_valid": "customers_without_valid",
        }
    )


def late_payment_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of late-payment counts from 20 to 100 in bins of 5, to locate the outlier threshold."""
    return summaries.histogram(
        read_records(spark, data_dir),
        parse_raw_number("num_of_delayed_payment"),
        20,
        100,
        5,
    )


def outlier_range_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the values around each upper bound to check whether the bound excludes genuine values."""
    records = read_records(spark, data_dir)
    profile = summaries.range_profile(
        records, "customer_id", _parse_raw_numbers(BORDERLINE_RANGES), BORDERLINE_RANGES
    )
    return profile.withColumnRenamed("n_entities", "n_customers")


def late_payment_persistence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify customers with a late-payment count between 25 and 30 as `steady` or `spike`."""
    records = read_records(spark, data_dir).withColumnRenamed("customer_id", CUSTOMER)
    late_payments = parse_raw_number("num_of_delayed_payment")
    month = month_number(col("month_name"))
    customers = summaries.range_persistence(
        records,
        CUSTOMER,
        late_payments,
        month,
        *BORDERLINE_RANGES["num_of_delayed_payment"],
    )
    pattern = when(col("periods_in_range") >= MIN_STEADY_MONTHS, "steady").otherwise(
        "spike"
    )
    return customers.withColumn("pattern", pattern).withColumnRenamed(
        "periods_in_range", "months_in_range"
    )


def isolated_card_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find out-of-range card counts between two equal, valid counts, which indicate data entry errors."""
    return histories.find_card_spikes(read_records(spark, data_dir))


def duplicate_customer_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report customer-months with more than one record, and whether those records conflict."""
    return histories.find_duplicate_months(read_records(spark, data_dir))


def month_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers without full twelve-month coverage across the two extracts."""
    return histories.find_coverage_gaps(read_records(spark, data_dir))


def stable_field_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per field, the customers with conflicting values and the cells that a majority vote would change."""
    values = _parse_raw_numbers(("annual_income", "num_bank_accounts", "interest_rate"))
    values |= {column: parse_cell(column) for column in ("ssn", "credit_score")}
    return profiling.value_conflicts(
        read_records(spark, data_dir), "customer_id", values
    )


def history_sequence_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find records whose credit history age is inconsistent with the customer's other months."""
    return histories.find_sequence_breaks(read_records(spark, data_dir))


def gap_fill_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest forward/backward fill and interpolation against known values in the columns imputed that way."""
    columns = (
        "monthly_inhand_salary",
        "changed_credit_limit",
        "num_credit_inquiries",
        "credit_history_age",
    )
    panel = build_customer_histories(
        read_records(spark, data_dir),
        **{column: parse_cell(column) for column in columns},
    )
    return backtest_fills(panel, columns)


def train_test_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure distribution drift in five features between the train (January to August) and test extracts."""
    extracts = read_extracts(spark, data_dir)
    numeric_exprs = _parse_raw_numbers(
        ("credit_utilization_ratio", "num_credit_inquiries")
    )
    buckets = {
        column: col(column)
        for column in ("credit_mix", "payment_behaviour", "payment_of_min_amount")
    }
    buckets |= {column: floor(clip(col(column) / 5, 0, 19)) for column in numeric_exprs}
    train_df, test_df = (
        extracts[src].withColumns(numeric_exprs) for src in ("train", "test")
    )
    return profiling.compute_distribution_drift(train_df, test_df, buckets)


def sigma_clipped_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute bounds for five columns by three-sigma clipping, as a data-driven cross-check of the valid ranges."""
    columns = (*VALID_RANGES, "num_bank_accounts", "interest_rate")
    return profiling.compute_sigma_clipped_bounds(
        read_records(spark, data_dir), _parse_raw_numbers(columns)
    )


def approx_outlier_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of six numeric columns in a single scan, to locate their tails."""
    columns = (*VALID_RANGES, "annual_income", "total_emi_per_month", "monthly_balance")
    return sketches.approx_percentiles(
        read_records(spark, data_dir),
        _parse_raw_numbers(columns),
        (1, 25, 50, 75, 95, 99),
    )


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customer IDs and SSNs too frequent to belong to one person: an estimated 0.5% of all records or more."""
    return sketches.approx_frequent_values(
        read_records(spark, data_dir), ("customer_id", "ssn"), share=0.005
    )


def identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customer IDs that may be the same person, linked transitively by shared social security numbers."""
    return histories.cluster_customers_by_ssn(read_records(spark, data_dir))


def silver_release_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the keys, value ranges and loan rules of the two silver tables."""
    return run_release_checks(
        read_personal(spark, data_dir), read_banking(spark, data_dir)
    )


def _parse_raw_numbers(columns: Iterable[str]) -> dict[str, Column]:
    return {column: parse_raw_number(column) for column in columns}
