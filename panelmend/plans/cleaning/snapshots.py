"""Point-in-time customer snapshots at each month end, for models that must avoid lookahead bias."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    bit_get,
    bit_or,
    col,
    count,
    explode,
    expr,
    get,
    lit,
    max_by,
    percentile,
    sequence,
    when,
)

from panelmend.functions.calendar import MONTHS
from panelmend.functions.rules import ordered_category
from panelmend.operators.history import History, Rule
from panelmend.operators.impute import forward_fill
from panelmend.operators.panel import Panel
from panelmend.operators.tables import union_by_name
from panelmend.plans.cleaning.repair import (
    CALENDAR_ORDER_RULES,
    apply_row_rules,
    read_cells,
)
from panelmend.plans.inputs import with_month_no
from panelmend.plans.schema import (
    BANKING_COLUMNS,
    CALENDAR_ORDER,
    LATE_PAYMENTS,
    ROW_ID,
    SCORE_CLASSES,
)


def build_month_end_snapshots(records: DataFrame) -> DataFrame:
    """Return each customer's last record per month, cleaned using only data up to and including that month.

    `n_rows_known` is the running row count, and `next_score` is the next month's last non-null score class. Rows
    without a customer id or a valid month are dropped. Non-skewed keys are cleaned once, using running aggregates.
    Running medians and modes cannot span the slices of a hot key, so its rows are replicated for each later month.
    """
    valid_records = with_month_no(
        records.where(col("customer_id").isNotNull() & col("month_name").isin(*MONTHS))
    )
    rules = {
        column: _month_end_rule(column)
        for column in CALENDAR_ORDER_RULES
        if column in BANKING_COLUMNS
    }
    rules |= {
        "n_rows_known": lambda _, history: history.position(),
        "n_rows": lambda _, history: history.whole(count("*")),
    }
    panel = (
        Panel.of(valid_records, "customer_id", CALENDAR_ORDER, fan_out=len(MONTHS) // 2)
        .with_columns({"label": ordered_category(col("credit_score"), SCORE_CLASSES)})
        .map_rows(partial(read_cells, BANKING_COLUMNS))
    )
    running_rules = {
        column: _AsOfMonthHistory.applied_to(rule) for column, rule in rules.items()
    }
    parts = [replace(panel, sliced=None).transform(running_rules).derive(_next_score)]
    if panel.sliced is not None:
        hot_key_panel = replace(panel, ordinary=None).derive(
            lambda history: _month_bitmask(history) | _next_score(history)
        )
        parts.append(
            hot_key_panel.map_rows(_explode_as_of_months)
            .split_by("as_of")
            .transform(rules)
        )
    combined = union_by_name(part.to_df() for part in parts)
    month_end_rows = apply_row_rules(
        combined.where(col("n_rows_known") == col("n_rows")), BANKING_COLUMNS
    )
    return month_end_rows.select(
        *ROW_ID, "month_no", *BANKING_COLUMNS, "n_rows_known", "next_score"
    )


@dataclass(frozen=True)
class _HistoryProxy:
    """Base class for proxies that override some `History` methods and delegate the rest."""

    history: History

    def __getattr__(self, name: str) -> Callable[..., Column]:
        return getattr(self.history, name)

    @classmethod
    def applied_to(cls, rule: Rule) -> Rule:
        return lambda value, history: rule(value, cls(history))


class _AsOfMonthHistory(_HistoryProxy):
    """History whose aggregates end at the row's month. Spark computes them once for all rows of a month."""

    def whole(self, aggregate: Column) -> Column:
        month_window = Window.partitionBy("customer_id").orderBy(
            asc_nulls_last("month_no")
        )
        return aggregate.over(
            month_window.rangeBetween(Window.unboundedPreceding, Window.currentRow)
        )

    def median(self, value: Column) -> Column:
        # Equivalent to `F.median`, which Spark does not support over an ordered window.
        return self.whole(percentile(value.cast("double"), 0.5))

    def mode(self, value: Column) -> Column:
        return self.whole(F.mode(value, deterministic=True))


class _NoLookaheadHistory(_HistoryProxy):
    """History whose `next` always returns null, to prevent lookahead."""

    def next(self, value: Column) -> Column:
        return when(lit(False), value)


def _month_end_rule(column: str) -> Rule:
    """Return the column's cleaning rule, adapted for the last row of a month."""
    return (
        _repair_late_payments_as_of
        if column == LATE_PAYMENTS
        else _NoLookaheadHistory.applied_to(CALENDAR_ORDER_RULES[column])
    )


def _repair_late_payments_as_of(late: Column, history: History) -> Column:
    """Repair late-payment counts, returning 0 until the first non-null count.

    This rule needs lookahead because leading nulls are backward-filled with that count and included in the median.
    """
    return when(
        forward_fill(late, history).isNotNull(),
        CALENDAR_ORDER_RULES[LATE_PAYMENTS](late, history),
    ).otherwise(0)


def _month_bitmask(history: History) -> dict[str, Column]:
    return {"months": history.whole(bit_or(expr("shiftleft(1, month_no)")))}


def _next_score(history: History) -> dict[str, Column]:
    labelled_month = when(col("label").isNotNull(), col("month_no"))
    last_labels = [
        history.whole(max_by("label", when(labelled_month == month_no, col("row_no"))))
        for month_no in range(2, len(MONTHS) + 1)
    ]
    return {"next_score": get(array(*last_labels), col("month_no") - 1)}


def _explode_as_of_months(rows: DataFrame) -> DataFrame:
    exploded = rows.withColumn("as_of", explode(sequence("month_no", lit(len(MONTHS)))))
    return exploded.where(bit_get("months", "as_of") == 1)
