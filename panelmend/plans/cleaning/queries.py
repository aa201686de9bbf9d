"""Queries that clean all columns, or a subset, of the extracts in a data directory."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from panelmend.functions.numbers import round_to_long
from panelmend.operators.impute import repair_spikes, times_usual_level
from panelmend.operators.tables import number_stacked_rows, rename_columns
from panelmend.plans.cleaning import audit
from panelmend.plans.cleaning.cells import parse_cell, parse_cell_in_range
from panelmend.plans.cleaning.repair import Profile, clean_records
from panelmend.plans.cleaning.snapshots import build_month_end_snapshots
from panelmend.plans.inputs import read_banking, read_records
from panelmend.plans.refresh.silver import build_bronze
from panelmend.plans.schema import (
    ACCOUNTS,
    AGE,
    BALANCE,
    BEHAVIOUR,
    CARDS,
    CREDIT_HISTORY,
    CREDIT_MIX,
    CUSTOMER,
    DEBT,
    DELAY,
    INCOME,
    INQUIRIES,
    INSTALMENT,
    INVESTMENT,
    LATE_PAYMENTS,
    LIMIT_CHANGE,
    LOAN_TYPE,
    LOANS,
    MINIMUM_PAID,
    PANEL_COLUMNS,
    PANEL_NAMES,
    RATE,
    ROW_ID,
    SALARY,
    SCORE,
    UTILISATION,
)
from panelmend.sources.storage import new_work_folder

DIRTY_TEXT_COLUMNS = (
    "full_name",
    "ssn",
    "occupation",
    "credit_mix",
    "payment_behaviour",
)
NUMERIC_TEXT_COLUMNS = (
    "age",
    "annual_income",
    "monthly_inhand_salary",
    "num_credit_card",
    "num_of_loan",
    "delay_from_due_date",
    "num_of_delayed_payment",
    "changed_credit_limit",
    "num_credit_inquiries",
    "outstanding_debt",
    "credit_utilization_ratio",
    "total_emi_per_month",
    "amount_invested_monthly",
    "monthly_balance",
)


def stack_and_rename(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union both raw extracts, apply the Portuguese column names and number the rows in file order."""
    records = rename_columns(read_records(spark, data_dir), PANEL_NAMES)
    return number_stacked_rows(records, *ROW_ID, "row_position").select(
        *ROW_ID, "row_position", *PANEL_COLUMNS
    )


def clean_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the 28-column bronze panel, repairing values from each customer's history in calendar order."""
    return build_bronze(
        read_records(spark, data_dir),
        new_work_folder(spark, "clean_panel"),
        Profile.CALENDAR,
    )


def clean_panel_literal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the bronze panel with file-order fills, for compatibility with output produced that way."""
    return build_bronze(
        read_records(spark, data_dir),
        new_work_folder(spark, "clean_panel_literal"),
        Profile.LITERAL,
    )


def clean_row_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the columns that need only row-level rules and therefore no shuffle."""
    financial_columns = (DEBT, UTILISATION, MINIMUM_PAID)
    return clean_records(
        read_records(spark, data_dir),
        columns=("id", CUSTOMER, "mes", DELAY, *financial_columns),
    )


def clean_identity_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set name, SSN and occupation to the per-customer mode of the scrubbed values."""
    return clean_records(
        read_records(spark, data_dir), columns=("nome", "ssn", "profissao")
    )


def clean_stable_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set the five financial fields that should be constant within a year to the per-customer mode.

    They are income, accounts, interest rate, credit mix and score. Valid minority values are overwritten too.
    """
    columns = (INCOME, ACCOUNTS, RATE, CREDIT_MIX, SCORE)
    return clean_records(read_records(spark, data_dir), columns=columns)


def fill_monthly_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill, then backward-fill, salary, limit change and inquiries for each customer."""
    return clean_records(
        read_records(spark, data_dir), columns=(SALARY, LIMIT_CHANGE, INQUIRIES)
    )


def interpolate_credit_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the credit history length in months, before and after linear interpolation of missing values."""
    records = read_records(spark, data_dir).withColumn(
        "parsed_months", parse_cell("credit_history_age")
    )
    cleaned = clean_records(records, columns=[CREDIT_HISTORY])
    return cleaned.select(*ROW_ID, "parsed_months", CREDIT_HISTORY)


def fill_payment_behaviour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing payment behaviour with the customer's mode; `was_filled` flags the imputed rows."""
    records = read_records(spark, data_dir).withColumn(
        "was_filled", parse_cell("payment_behaviour").isNull()
    )
    return clean_records(records, columns=[BEHAVIOUR])


def fill_money_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing investment and balance with the customer's median, since both are volatile."""
    return clean_records(read_records(spark, data_dir), columns=(INVESTMENT, BALANCE))


def apply_loan_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enforce consistent loan fields: a customer without loans has no loan type and no instalment.

    For customers with loans, missing or zero instalments are imputed with the customer's median.
    """
    return clean_records(
        read_records(spark, data_dir), columns=(LOANS, LOAN_TYPE, INSTALMENT)
    )


def repair_card_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace missing or out-of-range card counts with the customer's median; `was_repaired` flags those rows."""
    records = read_records(spark, data_dir).withColumn(
        "was_repaired", parse_cell_in_range("num_credit_card").isNull()
    )
    return clean_records(records, columns=[CARDS])


def repair_ages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing or out-of-range ages from an adjacent month; `was_repaired` flags those rows.

    Unlike median imputation, this preserves the age increment at the customer's birthday.
    """
    records = read_records(spark, data_dir).withColumn(
        "was_repaired", parse_cell_in_range("age").isNull()
    )
    return clean_records(records, columns=[AGE])


def repair_late_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing late-payment counts, then replace out-of-range counts with the customer's median."""
    return clean_records(read_records(spark, data_dir), columns=[LATE_PAYMENTS])


def repair_residual_spikes(
    spark: SparkSession, data_dir: str, factor: float = 10
) -> DataFrame:
    """Replace inquiries, instalments and investments above `factor` times their baseline in the banking table."""
    columns = (INQUIRIES, INSTALMENT, INVESTMENT)
    banking = read_banking(spark, data_dir).select(CUSTOMER, "id", "mes", *columns)
    return repair_spikes(
        banking, CUSTOMER, columns, partial(times_usual_level, factor=factor)
    )


def month_end_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build point-in-time banking snapshots per customer and month end, with the next month's score."""
    return build_month_end_snapshots(read_records(spark, data_dir))


def scrub_text_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove invalid characters from name, SSN, occupation, credit mix and payment behaviour."""
    cells = [
        parse_cell(column).alias(PANEL_NAMES[column]) for column in DIRTY_TEXT_COLUMNS
    ]
    return read_records(spark, data_dir).select(*ROW_ID, *cells)


def parse_numeric_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse and round the fourteen numeric text columns, without imputation or range validation."""
    cells = {column: parse_cell(column) for column in NUMERIC_TEXT_COLUMNS}
    cells |= {
        column: round_to_long(cells[column])
        for column in ("num_credit_card", "num_of_delayed_payment")
    }
    return read_records(spark, data_dir).select(
        *ROW_ID, *[cell.alias(column) for column, cell in cells.items()]
    )


def literal_profile_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the cells and customers that differ between the cleaning profiles, per affected column."""
    return audit.compare_profiles(read_records(spark, data_dir))


def cleaning_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an audit log with one row per cell that differs between the raw records and the panel."""
    return audit.build_change_log(read_records(spark, data_dir))


def cleaning_change_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the cells and customers affected by each cleaning rule, per column and problem type."""
    return audit.summarise_changes(cleaning_change_log(spark, data_dir))
