"""Audit reports for the cleaning step: a cell-level change log and a comparison of the two profiles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    struct,
    when,
)

from panelmend.functions.numbers import coerce_numeric
from panelmend.functions.rules import encode_values, range_to_null, zero_when
from panelmend.operators.history import History
from panelmend.operators.tables import add_missing_groups, melt
from panelmend.plans import schema
from panelmend.plans.cleaning.repair import (
    CALENDAR_ORDER_RULES,
    PROFILE_COLUMNS,
    UNSPECIFIED_MIX,
    apply_row_rules,
    apply_rules,
    get_literal_profile_rules,
    with_file_order_fills,
)
from panelmend.plans.schema import CUSTOMER, PANEL_NAMES, ROW_ID, VALID_RANGES

# Maps each panel column that cleaning can modify to its raw source column.
AUDITED_COLUMNS = {
    name: raw for raw, name in PANEL_NAMES.items() if raw not in ("id", "customer_id")
}

# Rule names for converted values, overriding the default `scrubbed` or `rounded`.
CONVERSION_RULE_NAMES = {
    schema.CREDIT_HISTORY: "converted_to_months",
    schema.MINIMUM_PAID: "encoded",
}

# Rule names for replaced values, overriding the default `customer_mode`.
REPLACEMENT_RULE_NAMES = {
    **dict.fromkeys((schema.CARDS, schema.LATE_PAYMENTS), "customer_median"),
    **dict.fromkeys(
        (schema.INSTALMENT, schema.INVESTMENT, schema.BALANCE), "customer_median"
    ),
    schema.CREDIT_HISTORY: "interpolated",
    schema.DELAY: "raised_to_zero",
    schema.LOAN_TYPE: "no_loan",
}

# Columns where forward and backward fill are tried first.
NEIGHBOUR_FILLED_COLUMNS = (
    schema.AGE,
    schema.SALARY,
    schema.LATE_PAYMENTS,
    schema.LIMIT_CHANGE,
    schema.INQUIRIES,
)

# Columns that fall back to a default when the customer has no valid value.
DEFAULTED_COLUMNS = (
    *[PANEL_NAMES[raw] for raw in VALID_RANGES],
    schema.LOANS,
    schema.INSTALMENT,
    schema.INVESTMENT,
    schema.BALANCE,
    schema.BEHAVIOUR,
)


def build_change_log(records: DataFrame) -> DataFrame:
    """Return one row per cell changed by the calendar profile, with `old_value` and `new_value` as strings.

    `rule` is the step that produced the final value, and `problem` is the data quality issue. Differences in
    numeric formatting alone, such as `4.0` to 4, are ignored. The log contains PII (names and social security
    numbers), so it needs the same protection as the personal table.
    """
    raw_values = struct(
        *[col(raw).alias(name) for name, raw in AUDITED_COLUMNS.items()]
    )
    cleaned = apply_rules(
        records.withColumn("old", raw_values),
        schema.PANEL_COLUMNS,
        CALENDAR_ORDER_RULES,
        own=lambda *_: struct(*AUDITED_COLUMNS),
        n_usable=lambda _, history: _count_valid_values(history),
        carried=lambda _, history: struct(
            *[
                _neighbour_fill_rule(name, history).alias(name)
                for name in NEIGHBOUR_FILLED_COLUMNS
            ]
        ),
    )
    cells = melt(
        cleaned,
        (*ROW_ID, CUSTOMER),
        {name: _cell_change_struct(name) for name in AUDITED_COLUMNS},
    )
    cells = cells.where(col("value").isNotNull()).select(
        *ROW_ID, CUSTOMER, "column_name", "value.*"
    )

    name = col("column_name")
    keeps_original = col("keeps_own")
    has_range = name.isin(*[PANEL_NAMES[raw] for raw in VALID_RANGES], schema.DELAY)
    problem = (
        when(col("old_value").isNull(), "missing")
        .when(~col("is_readable"), "unreadable")
        .when(keeps_original, "format")
        .when(has_range, "out_of_range")
        .otherwise("inconsistent")
    )
    is_rounding = F.abs(coerce_numeric(col("old_value")) - col("new_number")) <= 0.5
    conversion_rule = coalesce(
        encode_values(name, CONVERSION_RULE_NAMES),
        when(is_rounding, "rounded"),
        lit("scrubbed"),
    )
    replacement_rule = coalesce(
        "special_rule",
        encode_values(name, REPLACEMENT_RULE_NAMES),
        lit("customer_mode"),
    )
    rule = (
        when(col("new_value").isNull(), "set_to_null")
        .when(keeps_original, conversion_rule)
        .otherwise(replacement_rule)
    )
    return cells.select(
        *ROW_ID,
        CUSTOMER,
        name,
        "old_value",
        "new_value",
        rule.alias("rule"),
        problem.alias("problem"),
    )


def summarise_changes(change_log: DataFrame) -> DataFrame:
    """Count changed cells and distinct customers by column, problem and rule. The result contains no PII."""
    return change_log.groupBy("column_name", "problem", "rule").agg(
        count("*").alias("n_cells"), count_distinct(CUSTOMER).alias("n_customers")
    )


def compare_profiles(records: DataFrame) -> DataFrame:
    """Count the rows and customers that differ between the two profiles, per profile-dependent column."""
    columns = (CUSTOMER, schema.LOANS, *PROFILE_COLUMNS)
    rules = {
        name: rule for name, rule in CALENDAR_ORDER_RULES.items() if name in columns
    }
    rules |= {
        f"literal_{name}": rule
        for name, rule in get_literal_profile_rules(columns).items()
    }
    both_profiles = apply_row_rules(
        with_file_order_fills(records, columns).transform(rules).to_df(), columns
    )
    literal_values = {name: col(f"literal_{name}") for name in PROFILE_COLUMNS}
    literal_values[schema.INSTALMENT] = zero_when(
        literal_values[schema.INSTALMENT], col(schema.LOANS) == 0
    )
    diff_counts = [
        count_if(~col(name).eqNullSafe(value)).alias(name)
        for name, value in literal_values.items()
    ]
    per_customer = both_profiles.groupBy(CUSTOMER).agg(
        count("*").alias("n_rows"), *diff_counts
    )
    report = (
        melt(
            per_customer,
            (CUSTOMER, "n_rows"),
            {name: col(name) for name in PROFILE_COLUMNS},
        )
        .groupBy("column_name")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.sum("value").alias("n_different"),
            count_if(col(CUSTOMER).isNotNull() & (col("value") > 0)).alias(
                "n_customers"
            ),
        )
    )
    return add_missing_groups(
        report, "column_name", PROFILE_COLUMNS, report.columns[1:]
    )


def _valid_or_null(name: str, value: Column) -> Column:
    """Return the value if it is valid to keep or to use for imputation, otherwise null."""
    if AUDITED_COLUMNS[name] in VALID_RANGES:
        return range_to_null(value, *VALID_RANGES[AUDITED_COLUMNS[name]])
    return when(value != 0, value) if name == schema.INSTALMENT else value


def _count_valid_values(history: History) -> Column:
    return struct(
        *[
            history.whole(count(_valid_or_null(name, col(name)))).alias(name)
            for name in DEFAULTED_COLUMNS
        ]
    )


def _neighbour_fill_rule(name: str, history: History) -> Column:
    """Return the rule name of the forward or backward fill that would repair the cell, or null if neither would."""
    value = _valid_or_null(name, col(name)) if name == schema.AGE else col(name)
    prev_value = history.previous(value)
    next_value = history.next(value)
    is_filled = (
        value.isNull()
        & _valid_or_null(name, coalesce(prev_value, next_value)).isNotNull()
    )
    return when(
        is_filled,
        when(prev_value.isNull(), "carried_backward").otherwise("carried_forward"),
    )


def _cell_change_struct(name: str) -> Column:
    """Build a struct describing the change to a cell, or null if the cell is unchanged."""
    old = col(f"old.{name}")
    parsed = col(f"own.{name}")
    new = col(name)
    is_text = schema.PANEL_SCHEMA[name].dataType == schema.TEXT
    unchanged = (
        new.eqNullSafe(old)
        if is_text
        else coalesce(new == coerce_numeric(old), new.isNull() & old.isNull())
    )
    keeps_original = (
        _valid_or_null(name, parsed).isNotNull()
        if AUDITED_COLUMNS[name] in VALID_RANGES
        else parsed == new
    )
    change = struct(
        old.alias("old_value"),
        new.cast("string").alias("new_value"),
        (lit(None) if is_text else new).cast("double").alias("new_number"),
        (parsed.isNotNull() & (parsed != "") if is_text else parsed.isNotNull()).alias(
            "is_readable"
        ),
        keeps_original.alias("keeps_own"),
        _override_rule(name).alias("special_rule"),
    )
    return when(~unchanged, change)


def _override_rule(name: str) -> Column:
    """Return the name of the rule that replaced a cell, or null if the column's standard rule applies."""
    rules = []
    if name == schema.INSTALMENT:
        rules.append(when(col(schema.LOANS) == 0, "no_loan"))
    if name in NEIGHBOUR_FILLED_COLUMNS:
        rules.append(col(f"carried.{name}"))
    if name == schema.CREDIT_MIX:
        rules.append(when(col(name) == UNSPECIFIED_MIX, "default"))
    if name in DEFAULTED_COLUMNS:
        rules.append(when(col(f"n_usable.{name}") == 0, "default"))
    return coalesce(*rules, lit(None).cast("string"))
