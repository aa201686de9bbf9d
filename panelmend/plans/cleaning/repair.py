"""Clean credit records by parsing each cell and then repairing it from the customer's history."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from enum import StrEnum
from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, when

from panelmend.functions.numbers import round_to_long
from panelmend.functions.rules import (
    clip_lower,
    fill_constant,
    label_blank,
    label_when,
    zero_when,
)
from panelmend.operators import impute
from panelmend.operators.history import History, Rule
from panelmend.operators.joins import join_sparse
from panelmend.operators.names import quoted
from panelmend.operators.panel import Panel
from panelmend.plans.cleaning.cells import parse_cell
from panelmend.plans.inputs import with_month_no
from panelmend.plans.schema import (
    ACCOUNTS,
    AGE,
    BALANCE,
    BEHAVIOUR,
    CALENDAR_ORDER,
    CARDS,
    CREDIT_HISTORY,
    CREDIT_MIX,
    CUSTOMER,
    DELAY,
    INCOME,
    INQUIRIES,
    INSTALMENT,
    INVESTMENT,
    LATE_PAYMENTS,
    LIMIT_CHANGE,
    LOAN_TYPE,
    LOANS,
    PANEL_COLUMNS,
    PANEL_NAMES,
    RATE,
    ROW_ID,
    SALARY,
    SCORE,
    VALID_RANGES,
)
from panelmend.sources.storage import materialise

# Default labels for missing categories.
NO_LOAN = "No Loan"
UNSPECIFIED_MIX = "Not Specific"
DEFAULT_BEHAVIOUR = "Low_spent_Small_value_payments"


class Profile(StrEnum):
    """The two cleaning profiles. They differ only in `PROFILE_COLUMNS`."""

    CALENDAR = "calendar"
    """Fill in month order, only ever from the same customer, and repair instalments of zero."""

    LITERAL = "literal"
    """Fill in file order, leading gaps from the next row of any customer, and leave instalments of zero."""


def _repair_count(raw_column: str, count: Column, history: History) -> Column:
    return round_to_long(
        impute.repair_outliers_median(
            count, history, *VALID_RANGES[raw_column], default=0
        )
    )


def _repair_late_payments(late: Column, history: History) -> Column:
    """Fill nulls before the range check, so outliers propagated by the fill are repaired too."""
    return _repair_count(
        "num_of_delayed_payment", impute.carry_fill(late, history), history
    )


CALENDAR_ORDER_RULES: dict[str, Rule] = {
    # These should be constant per customer, so any variation is treated as a data entry error.
    **dict.fromkeys(
        ("nome", "ssn", "profissao", INCOME, ACCOUNTS, RATE, SCORE),
        impute.mode_overwrite,
    ),
    LOANS: lambda loans, history: history.mode(fill_constant(loans, 0)),
    CREDIT_MIX: lambda mix, history: label_blank(history.mode(mix), UNSPECIFIED_MIX),
    # These change slowly, so impute from neighbouring months.
    **dict.fromkeys((SALARY, LIMIT_CHANGE, INQUIRIES), impute.carry_fill),
    AGE: lambda age, history: impute.repair_outliers_carry(
        age, history, *VALID_RANGES["age"], default=0
    ),
    CREDIT_HISTORY: partial(impute.interpolate_linear, whole_numbers=True),
    LATE_PAYMENTS: _repair_late_payments,
    # These fluctuate from month to month, so impute with the customer's median or mode.
    **dict.fromkeys((INVESTMENT, BALANCE), partial(impute.median_fill, default=0)),
    INSTALMENT: lambda amount, history: impute.median_fill(
        when(amount != 0, amount), history, default=0
    ),
    CARDS: partial(_repair_count, "num_credit_card"),
    BEHAVIOUR: partial(impute.mode_fill, default=DEFAULT_BEHAVIOUR),
}

# The literal profile applies these rules per customer in file order, then backward-fills across the table.
GLOBAL_BACKFILL_COLUMNS = (SALARY, LATE_PAYMENTS, LIMIT_CHANGE, INQUIRIES)
FILE_ORDER_RULES: dict[str, Rule] = {
    **dict.fromkeys(GLOBAL_BACKFILL_COLUMNS, impute.forward_fill),
    CREDIT_HISTORY: CALENDAR_ORDER_RULES[CREDIT_HISTORY],
}
PROFILE_COLUMNS = (*FILE_ORDER_RULES, INSTALMENT)


def clean_records(
    records: DataFrame,
    profile: Profile = Profile.CALENDAR,
    columns: Sequence[str] = PANEL_COLUMNS,
) -> DataFrame:
    """Clean raw records into the panel: one row per record, with `src`, `row_no` and the requested `columns`.

    `src` and `row_no` must form a unique key. Columns outside the raw schema pass through unchanged.
    The score is copied into a customer's unlabelled months, so a model must not be trained on the cleaned score.
    """
    if Profile(profile) is Profile.CALENDAR:
        cleaned = apply_rules(records, columns, CALENDAR_ORDER_RULES)
    else:
        required = _include_loan_dependency(columns)
        rules = {
            name: rule
            for name, rule in CALENDAR_ORDER_RULES.items()
            if name in required and name not in PROFILE_COLUMNS
        }
        panel = with_file_order_fills(records, required).transform(
            rules | get_literal_profile_rules(required)
        )
        cleaned = apply_row_rules(panel.to_df(), required)
    passthrough_columns = [
        quoted(column)
        for column in records.columns
        if column not in (*ROW_ID, *PANEL_NAMES)
    ]
    return cleaned.select(*ROW_ID, *columns, *passthrough_columns)


def apply_rules(
    records: DataFrame,
    columns: Collection[str],
    rules: Mapping[str, Rule],
    **extra_rules: Rule,
) -> DataFrame:
    """Parse and repair the panel's `columns` in calendar order. `extra_rules` adds columns in the same passes."""
    columns = _include_loan_dependency(columns)
    rules = {
        column: rule for column, rule in rules.items() if column in columns
    } | extra_rules
    if not rules:
        return apply_row_rules(read_cells(columns, records), columns)
    panel = Panel.of(with_month_no(records), "customer_id", CALENDAR_ORDER)
    return apply_row_rules(
        panel.map_rows(partial(read_cells, columns)).transform(rules).to_df(), columns
    )


def apply_row_rules(repaired: DataFrame, columns: Collection[str]) -> DataFrame:
    """Apply the final row-level cleaning rules, which do not need the customer's history."""
    has_no_loans = col(LOANS) == 0
    row_rules = {
        DELAY: clip_lower(col(DELAY), 0),
        LOAN_TYPE: label_when(col(LOAN_TYPE), has_no_loans, NO_LOAN),
        INSTALMENT: zero_when(col(INSTALMENT), has_no_loans),
        CUSTOMER: col("customer_id"),
    }
    return repaired.withColumns(
        {column: value for column, value in row_rules.items() if column in columns}
    )


def read_cells(columns: Collection[str], records: DataFrame) -> DataFrame:
    """Replace the raw columns, except the customer id, with the parsed values of the requested panel columns."""
    return records.select(
        *[
            quoted(column)
            for column in records.columns
            if column not in PANEL_NAMES or column == "customer_id"
        ],
        *[
            parse_cell(raw).alias(name)
            for raw, name in PANEL_NAMES.items()
            if name in columns and name != CUSTOMER
        ],
    )


def with_file_order_fills(records: DataFrame, columns: Collection[str]) -> Panel:
    """Return a parsed panel in calendar order, with the file-order fill columns used by `get_literal_profile_rules`.

    Both sort orders share one shuffle. Only a customer's leading nulls are filled across the table and joined back.
    """
    records = with_month_no(records)
    panel = Panel.of(records, "customer_id", ROW_ID)
    if backfill_columns := [
        column for column in GLOBAL_BACKFILL_COLUMNS if column in columns
    ]:
        panel = panel.with_rows(
            join_sparse(
                records, _global_backfill_values(panel, backfill_columns), ROW_ID
            )
        )

    def build_fill_columns(history: History) -> dict[str, Column]:
        filled = {
            name: rule(col(name), history)
            for name, rule in FILE_ORDER_RULES.items()
            if name in columns
        }
        filled |= {
            name: coalesce(filled[name], f"_borrowed_{name}")
            for name in backfill_columns
        }
        return {f"_filled_{name}": value for name, value in filled.items()}

    return (
        panel.map_rows(partial(read_cells, columns))
        .derive(build_fill_columns)
        .ordered_by(CALENDAR_ORDER)
    )


def get_literal_profile_rules(columns: Collection[str]) -> dict[str, Rule]:
    """Return the literal profile's rules for the requested columns that are in `PROFILE_COLUMNS`."""

    def finalise_column(name: str, _: Column, history: History) -> Column:
        if name == INSTALMENT:
            return fill_constant(col(name), 0)
        filled = col(f"_filled_{name}")
        return (
            _repair_count("num_of_delayed_payment", filled, history)
            if name == LATE_PAYMENTS
            else filled
        )

    return {
        name: partial(finalise_column, name)
        for name in PROFILE_COLUMNS
        if name in columns
    }


def _global_backfill_values(panel: Panel, columns: Sequence[str]) -> DataFrame:
    """Return table-wide backward-fill values for rows that still have nulls after the per-customer forward fill."""
    forward_filled = panel.map_rows(partial(read_cells, columns)).transform(
        dict.fromkeys(columns, impute.forward_fill)
    )
    has_gap = reduce(or_, [col(name).isNull() for name in columns])
    flagged_rows = forward_filled.to_df().select(
        *ROW_ID, *columns, has_gap.alias("has_gap")
    )
    backfilled = impute.table_backward_fill(flagged_rows, ROW_ID, columns).where(
        "has_gap"
    )
    return materialise(
        backfilled.select(
            *ROW_ID, *[col(name).alias(f"_borrowed_{name}") for name in columns]
        )
    )


def _include_loan_dependency(columns: Collection[str]) -> set[str]:
    """Return `columns`, plus the loan count column if their rules depend on it."""
    return (
        {*columns, LOANS}
        if LOAN_TYPE in columns or INSTALMENT in columns
        else set(columns)
    )
