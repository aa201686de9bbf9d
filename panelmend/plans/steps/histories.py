"""Apply individual history operators to each customer's records."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, lit, struct, when

from panelmend.operators import impute
from panelmend.operators.history import History, Rule
from panelmend.operators.panel import Panel
from panelmend.operators.statistics import group_median, group_mode
from panelmend.plans.cleaning.cells import parse_raw_number, parse_cell
from panelmend.plans.cleaning.repair import UNSPECIFIED_MIX
from panelmend.plans.inputs import (
    build_customer_histories,
    read_banking,
    read_records,
    read_table,
)
from panelmend.plans.schema import (
    BEHAVIOUR,
    CUSTOMER,
    INSTALMENT,
    INVESTMENT,
    ROW_ID,
    VALID_RANGES,
)

# Inclusive bounds of a plausible event value.
EVENT_RANGE = (0, 100)


def customer_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mode and its frequency for each customer's raw occupation, score and interest rate."""
    exprs = {
        "occupation": col("occupation"),
        "score": col("credit_score"),
        "rate": parse_raw_number("interest_rate"),
    }
    modes_df = group_mode(
        _customer_records(spark, data_dir).withColumns(exprs), CUSTOMER, list(exprs)
    )
    renamed_df = modes_df.withColumnsRenamed({name: f"{name}_mode" for name in exprs})
    return renamed_df.select(
        CUSTOMER,
        *[f"{name}_{suffix}" for name in exprs for suffix in ("mode", "votes")],
    )


def customer_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's median salary, balance and utilisation from the raw records."""
    exprs = {
        "median_salary": parse_raw_number("monthly_inhand_salary"),
        "median_balance": parse_raw_number("monthly_balance"),
        "median_utilisation": parse_raw_number("credit_utilization_ratio"),
    }
    records_df = _customer_records(spark, data_dir).withColumns(exprs)
    return group_median(records_df, CUSTOMER, list(exprs), count("*").alias("n_rows"))


def payment_behaviour_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's most frequent payment behaviour in the banking table."""
    return group_mode(
        read_banking(spark, data_dir).dropna(subset=CUSTOMER), CUSTOMER, BEHAVIOUR
    )


def median_investments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's median investment and instalment in the banking table; outliers would skew a mean."""
    columns = (INVESTMENT, INSTALMENT)
    return group_median(
        read_banking(spark, data_dir).dropna(subset=CUSTOMER), CUSTOMER, columns
    )


def mode_replaced_interest_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite every month's interest rate with the customer's mode."""
    return _repair_column(spark, data_dir, "interest_rate", impute.mode_overwrite)


def filled_credit_mixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill null credit mixes with the customer's mode, leaving other values unchanged."""
    return _repair_column(
        spark,
        data_dir,
        "credit_mix",
        partial(impute.mode_fill, default=UNSPECIFIED_MIX),
    )


def median_filled_debts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing debts with the customer's median."""
    return _repair_column(spark, data_dir, "outstanding_debt", impute.median_fill)


def forward_filled_salaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill missing salaries for each customer, with no lookahead."""
    return _repair_column(spark, data_dir, "monthly_inhand_salary", impute.forward_fill)


def backward_filled_salaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backward-fill missing salaries from the customer's next non-null value."""
    return _repair_column(
        spark, data_dir, "monthly_inhand_salary", impute.backward_fill
    )


def interpolated_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linearly interpolate missing monthly balances for each customer."""
    return _repair_column(spark, data_dir, "monthly_balance", impute.interpolate_linear)


def repaired_instalments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute null or zero instalments on records with loans, using the customer's median non-zero instalment."""
    panel = _read_histories(spark, data_dir, "num_of_loan", "total_emi_per_month")
    has_instalment = coalesce("total_emi_per_month", lit(0)) != 0
    is_missing = (col("num_of_loan") > 0) & ~has_instalment
    rule = partial(
        impute.masked_median_fill, target=is_missing, donors=has_instalment, default=0
    )
    return _rows(panel.transform({"total_emi_per_month": rule}))


def median_repaired_late_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace null and out-of-range late payment counts with the customer's unrounded median."""
    low, high = VALID_RANGES["num_of_delayed_payment"]
    rule = partial(impute.repair_outliers_median, low=low, high=high, default=0)
    return _repair_column(spark, data_dir, "num_of_delayed_payment", rule)


def neighbour_filled_card_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill null and out-of-range card counts from neighbouring months, so a new card appears as a step change."""
    low, high = VALID_RANGES["num_credit_card"]
    rule = partial(impute.repair_outliers_carry, low=low, high=high, default=0)
    return _repair_column(spark, data_dir, "num_credit_card", rule)


def debt_spreads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's debt with the customer's debt range (max minus min)."""

    def debt_range(debt: Column, history: History) -> Column:
        return history.whole(F.max(debt)) - history.whole(F.min(debt))

    panel = _read_histories(spark, data_dir, "outstanding_debt")
    return _rows(panel.apply("outstanding_debt", debt_spread=debt_range))


def customer_group_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's utilisation with the customer's mean and running maximum."""

    def running_max(value: Column, history: History) -> Column:
        return history.so_far(value, F.max)

    def group_mean(value: Column, history: History) -> Column:
        return history.whole(avg(value))

    panel = build_customer_histories(
        read_records(spark, data_dir),
        utilisation=parse_raw_number("credit_utilization_ratio"),
    )
    return _rows(
        panel.apply("utilisation", customer_mean=group_mean, running_peak=running_max)
    )


def table_backward_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each salary's source under the literal profile; an `origin` of `borrowed` means another customer."""
    records_df = read_records(spark, data_dir).select(
        *ROW_ID, "customer_id", "monthly_inhand_salary"
    )
    panel = Panel.of(records_df, "customer_id", ROW_ID)
    forward_filled = panel.with_columns(
        {"own": parse_raw_number("monthly_inhand_salary")}
    ).apply("own", salary=impute.forward_fill)
    donor = when(col("salary").isNotNull(), struct("salary", "customer_id"))
    filled_df = impute.table_backward_fill(
        forward_filled.to_df().withColumn("donor", donor), ROW_ID, "donor"
    )
    origin = (
        when(col("own").isNotNull(), "own")
        .when(col("salary").isNotNull(), "forward")
        .when(col("donor").isNull(), "none")
        .when(col("donor.customer_id") == col("customer_id"), "backward")
        .otherwise("borrowed")
    )
    return filled_df.select(*ROW_ID, "donor.salary", origin.alias("origin"))


def repair_event_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the three imputation methods on a separate panel of timestamped user events."""
    events_df = read_table(spark, data_dir, "events")
    imputed_df = impute.compare_repairs(
        events_df, "user_id", ("ts", "event_id", "value"), "value", *EVENT_RANGE
    )
    return imputed_df.select(
        "event_id", "user_id", "valid_value", "carried", "interpolated", "median_filled"
    )


def _customer_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        read_records(spark, data_dir)
        .withColumnRenamed("customer_id", CUSTOMER)
        .where(col(CUSTOMER).isNotNull())
    )


def _read_histories(spark: SparkSession, data_dir: str, *columns: str) -> Panel:
    return build_customer_histories(
        read_records(spark, data_dir),
        **{column: parse_cell(column) for column in columns},
    )


def _repair_column(
    spark: SparkSession, data_dir: str, column: str, rule: Rule
) -> DataFrame:
    return _rows(_read_histories(spark, data_dir, column).transform({column: rule}))


def _rows(panel: Panel) -> DataFrame:
    return panel.to_df().drop(CUSTOMER, "month_no")
