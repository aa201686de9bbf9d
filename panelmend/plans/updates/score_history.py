"""Validity periods of each customer's reported score (a type 2 slowly changing dimension)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, lit

from panelmend.operators.history import History
from panelmend.operators.panel import Panel
from panelmend.plans.schema import CUSTOMER
from panelmend.plans.updates.merges import UPDATE_ORDER
from panelmend.sources.storage import materialise


def build_score_periods(updates: DataFrame) -> DataFrame:
    """Collapse consecutive updates with the same score into one `version`. The current one has a null `valid_to`."""
    reports = updates.select(
        col("customer_id").alias(CUSTOMER), "credit_score", *UPDATE_ORDER
    ).dropna()
    periods = (
        Panel.of(materialise(reports.distinct()), CUSTOMER, UPDATE_ORDER)
        .derive(_flag_score_changes)
        .map_rows(lambda df: df.where("is_change"))
        .derive(_period_columns)
    )
    return periods.to_df().select(
        CUSTOMER,
        "version",
        "credit_score",
        col("changed_at").alias("valid_from"),
        "valid_to",
        col("valid_to").isNull().alias("is_current"),
        "n_updates",
    )


def _flag_score_changes(reports: History) -> dict[str, Column]:
    score = col("credit_score")
    return {
        "is_change": ~score.eqNullSafe(reports.previous(score)),
        "reports_left": reports.whole(count("*")) - reports.position() + 1,
    }


def _period_columns(changes: History) -> dict[str, Column]:
    remaining_reports = col("reports_left")
    return {
        "version": changes.position(),
        "valid_to": changes.next(col("changed_at")),
        "n_updates": remaining_reports
        - coalesce(changes.next(remaining_reports), lit(0)),
    }
