"""Compare imputation methods by backtesting them against observed values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, struct

from panelmend.operators.history import History
from panelmend.operators.impute import interpolate_between_neighbours
from panelmend.operators.panel import Panel
from panelmend.operators.tables import melt


def backtest_fills(
    panel: Panel, columns: Sequence[str], tolerance: float = 0.01
) -> DataFrame:
    """Run a leave-one-out backtest, predicting each non-null value from the rest of its history.

    Return one row per `column_name` and `method`, with the number of predictions (`n_cells`), their mean absolute
    error (`mean_error`), and the fraction within a relative `tolerance` of the actual value (`hit_share`).
    """
    wide_df = panel.transform(dict.fromkeys(columns, _with_fill_predictions)).to_df()
    predictions_df = (
        melt(wide_df, (), {column: col(column) for column in columns})
        .select("column_name", "value.*")
        .unpivot(["column_name", "truth"], None, "method", "guess")
        .dropna()
    )
    abs_error = F.abs(col("guess") - col("truth"))
    return predictions_df.groupBy("column_name", "method").agg(
        count("*").alias("n_cells"),
        avg(abs_error).alias("mean_error"),
        avg((abs_error <= tolerance * F.abs("truth")).cast("int")).alias("hit_share"),
    )


def _with_fill_predictions(value: Column, history: History) -> Column:
    actual = value.cast("double")
    prev_value, interpolated, next_value = interpolate_between_neighbours(
        actual, history
    )
    return struct(
        actual.alias("truth"),
        coalesce(prev_value, next_value).alias("carry_fill"),
        coalesce(interpolated, prev_value, next_value).alias("interpolate_linear"),
    )
