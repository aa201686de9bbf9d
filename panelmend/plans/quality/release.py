"""Data-quality checks that the two silver tables should pass before release to analysts and models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_distinct,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from panelmend.functions.calendar import MONTHS
from panelmend.plans.cleaning import repair
from panelmend.plans.schema import (
    AGE,
    CARDS,
    CUSTOMER,
    DELAY,
    INSTALMENT,
    LATE_PAYMENTS,
    LOAN_TYPE,
    LOANS,
    VALID_RANGES,
)


def run_release_checks(personal: DataFrame, banking: DataFrame) -> DataFrame:
    """Run the release checks and return one row per check with `n_checked`, `n_failed` and `passed`.

    Each table is read once and reduced to one row per customer, however many checks fail. Failing rows are not dropped.
    """
    has_no_loan_values = (col(LOAN_TYPE) == repair.NO_LOAN) & (col(INSTALMENT) == 0)
    failure_conditions = {
        "known_month": _is_false_or_null(col("mes").isin(*MONTHS)),
        "card_range": _is_false_or_null(
            col(CARDS).between(*VALID_RANGES["num_credit_card"])
        ),
        "late_range": _is_false_or_null(
            col(LATE_PAYMENTS).between(*VALID_RANGES["num_of_delayed_payment"])
        ),
        "delay_not_negative": col(DELAY) < 0,
        "no_loan_rule": (col(LOANS) == 0) & _is_false_or_null(has_no_loan_values),
    }
    banking_stats = banking.groupBy(CUSTOMER).agg(
        F.count("*").alias("n_records"),
        (F.count("mes") - count_distinct("mes")).alias("repeated_months"),
        *[
            count_if(condition).alias(check)
            for check, condition in failure_conditions.items()
        ],
    )
    customers = banking_stats.join(
        personal.select(CUSTOMER, AGE, lit(1).alias("n_people")), CUSTOMER, "full"
    )

    n_people = col("n_people")
    n_records = col("n_records")
    counts_by_check = {
        "age_range": (
            n_people,
            when(_is_false_or_null(col(AGE).between(*VALID_RANGES["age"])), n_people),
        ),
        "has_records": (n_people, when(n_records.isNull(), n_people)),
        "known_customer": (n_records, when(n_people.isNull(), n_records)),
        **{check: (n_records, col(check)) for check in failure_conditions},
        "one_row_per_month": (
            n_records,
            when(col(CUSTOMER).isNotNull(), col("repeated_months")),
        ),
    }
    totals = [
        struct(
            lit(check).alias("check_name"),
            _sum_or_zero(n_checked).alias("n_checked"),
            _sum_or_zero(n_failed).alias("n_failed"),
        )
        for check, (n_checked, n_failed) in counts_by_check.items()
    ]
    report = customers.agg(array(*totals).alias("checks")).select(inline("checks"))
    return report.withColumn("passed", col("n_failed") == 0)


def _is_false_or_null(condition: Column) -> Column:
    """Return the null-safe negation of `condition`, so that a null result also fails the check."""
    return ~condition.eqNullSafe(True)


def _sum_or_zero(count: Column) -> Column:
    return coalesce(F.sum(count), lit(0))
