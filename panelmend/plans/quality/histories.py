"""Completeness and consistency checks on raw customer histories."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_get,
    bit_or,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    lit,
    sequence,
    sha2,
    to_json,
    try_add,
    unhex,
    when,
)

from panelmend.functions.calendar import MONTHS
from panelmend.functions.text import keep_digits
from panelmend.operators.components import link_clusters
from panelmend.plans.cleaning.cells import parse_raw_number, parse_cell
from panelmend.plans.inputs import build_customer_histories, with_month_no
from panelmend.plans.schema import CUSTOMER, ROW_ID, TEST_SCHEMA, VALID_RANGES

# Nine digits that are not all the same, which rules out placeholders such as 000-00-0000.
VALID_SSN_PATTERN = r"\A(?!(.)\1{8})[0-9]{9}\z"


def find_duplicate_months(records: DataFrame) -> DataFrame:
    """Find customer-months with multiple records. `n_versions` is 1 for exact duplicates and higher for conflicts."""
    key_columns = ("customer_id", "month_name")
    shared_columns = [
        name for name in TEST_SCHEMA.names if name not in ("row_no", "id", *key_columns)
    ]
    # Grouping on a 32-byte hash instead of the whole record cuts the shuffle size to about a tenth.
    row_hash = unhex(sha2(to_json(array(*shared_columns)), 256))
    versions = (
        records.dropna(subset=key_columns)
        .groupBy(*key_columns, "id", row_hash)
        .agg(count("*").alias("n_rows"), count_if(col("src") == "test").alias("n_test"))
    )
    return (
        versions.groupBy(*key_columns)
        .agg(
            F.sum("n_rows").alias("n_rows"),
            count_distinct("id").alias("n_record_ids"),
            count("*").alias("n_versions"),
            F.sum("n_test").between(1, F.sum("n_rows") - 1).alias("in_both_extracts"),
        )
        .where(col("n_rows") > 1)
    )


def find_coverage_gaps(records: DataFrame) -> DataFrame:
    """Find customers who have missing months or are absent from one of the extracts."""
    # Bit n represents month n, so a customer's months aggregate into a single bitmask.
    month_bit = expr("shiftleft(1, month_no)")
    customers = (
        with_month_no(records)
        .where(col("customer_id").isNotNull())
        .groupBy(col("customer_id").alias(CUSTOMER))
        .agg(
            bool_or(col("src") == "train").alias("in_train"),
            bool_or(col("src") == "test").alias("in_test"),
            F.min("month_no").alias("first_month"),
            F.max("month_no").alias("last_month"),
            coalesce(bit_or(month_bit), lit(0)).alias("months"),
        )
    )
    missing_months = F.filter(
        sequence(lit(1), lit(len(MONTHS))), lambda month: bit_get("months", month) == 0
    )
    n_inner_gaps = col("last_month") - col("first_month") + 1 - bit_count("months")
    is_complete = (
        col("in_train") & col("in_test") & (bit_count("months") == len(MONTHS))
    )
    return (
        customers.where(~is_complete)
        .withColumns(
            {
                "missing_months": missing_months,
                "n_inner_gaps": coalesce(n_inner_gaps, lit(0)),
            }
        )
        .drop("months")
    )


def find_sequence_breaks(records: DataFrame) -> DataFrame:
    """Find records whose credit history age breaks the +1 per month sequence of most of the customer's records."""
    panel = build_customer_histories(
        records, history_months=parse_cell("credit_history_age")
    )
    offset = col("history_months") - col("month_no")
    history_df = panel.derive(
        lambda history: {"usual_offset": history.mode(offset)}
    ).to_df()
    expected_months = try_add("usual_offset", "month_no")
    return history_df.where(offset != col("usual_offset")).select(
        *ROW_ID,
        CUSTOMER,
        "month_no",
        "history_months",
        expected_months.alias("expected_months"),
    )


def find_card_spikes(records: DataFrame) -> DataFrame:
    """Find out-of-range card counts whose previous and next values are equal and in range."""
    card_count = col("spike_value")
    previous_count = col("usual_value")
    valid_range = VALID_RANGES["num_credit_card"]
    panel = build_customer_histories(
        records, spike_value=parse_raw_number("num_credit_card")
    )
    history_df = panel.derive(
        lambda history: {
            "usual_value": history.previous(card_count),
            "after": history.next(card_count),
        }
    ).to_df()
    is_spike = (
        ~card_count.between(*valid_range)
        & previous_count.between(*valid_range)
        & (previous_count == col("after"))
    )
    return history_df.where(is_spike).select(
        *ROW_ID, CUSTOMER, card_count, previous_count
    )


def cluster_customers_by_ssn(records: DataFrame) -> DataFrame:
    """Assign each customer ID to a connected component of IDs linked by shared social security numbers."""
    customer_ssns = records.select(
        col("customer_id").alias(CUSTOMER), keep_digits(col("ssn")).alias("ssn")
    )
    valid_ssn = when(col("ssn").rlike(VALID_SSN_PATTERN), col("ssn"))
    return link_clusters(customer_ssns.withColumn("ssn", valid_ssn), CUSTOMER, "ssn")
