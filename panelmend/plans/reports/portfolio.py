"""Portfolio debt and delinquency reports. Each report first aggregates the banking table by customer or month."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    asc,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    posexplode,
    regexp_replace,
    row_number,
    split,
    transform,
    trim,
    try_divide,
    when,
)

from panelmend.functions.calendar import MONTHS, month_number
from panelmend.operators.tables import number_rows, top_n_per_group
from panelmend.plans.cleaning.repair import NO_LOAN
from panelmend.plans.schema import (
    CUSTOMER,
    DEBT,
    DELAY,
    INCOME,
    LOAN_TYPE,
    SCORE,
    UTILISATION,
)
from panelmend.sources.storage import materialise


def monthly_trend(banking_df: DataFrame) -> DataFrame:
    """Aggregate debt, utilisation and delay by score class and month; `debt_ratio` is month over month."""
    monthly_df = (
        _filter_valid_months(banking_df)
        .groupBy(SCORE, "month_no")
        .agg(
            count("*").alias("n_rows"),
            count_distinct(CUSTOMER).alias("n_customers"),
            F.sum(DEBT).alias("total_debt"),
            avg(UTILISATION).alias("mean_utilisation"),
            avg(DELAY).alias("mean_delay"),
        )
    )
    prev_month_window = (
        Window.partitionBy(SCORE).orderBy("month_no").rangeBetween(-1, -1)
    )
    return monthly_df.withColumn(
        "debt_ratio",
        try_divide("total_debt", F.sum("total_debt").over(prev_month_window)),
    )


def loan_type_breakdown(banking_df: DataFrame) -> DataFrame:
    """Explode lists like `A, B, and C` and count occurrences, rows and customers by loan type and score class."""
    # A customer's list repeats every month, so aggregate first to split each distinct list only once.
    loan_lists_df = (
        banking_df.where(col(LOAN_TYPE).isNotNull())
        .groupBy(CUSTOMER, SCORE, LOAN_TYPE)
        .count()
    )
    items = transform(
        split(LOAN_TYPE, ","),
        lambda item: trim(regexp_replace(trim(item), r"\Aand ", "")),
    )
    exploded_df = (
        loan_lists_df.withColumn("items", items)
        .select("*", posexplode("items").alias("index", "loan_type"))
        .where(~col("loan_type").isin("", NO_LOAN))
    )
    is_first_occurrence = array_position("items", col("loan_type")) == col("index") + 1
    return exploded_df.groupBy("loan_type", SCORE).agg(
        F.sum("count").alias("n_mentions"),
        F.sum(when(is_first_occurrence, col("count"))).alias("n_rows"),
        count_distinct(CUSTOMER).alias("n_customers"),
    )


def debt_to_income_deciles(banking_df: DataFrame) -> DataFrame:
    """Rank customers by the ratio of peak debt to peak income and summarise each exact decile."""
    peaks_df = (
        banking_df.where(col(CUSTOMER).isNotNull())
        .groupBy(CUSTOMER)
        .agg(
            F.max(DEBT).alias("debt"),
            F.max(INCOME).alias("income"),
            (count_if(col(SCORE) == "Poor") > 0).alias("was_poor"),
        )
        .where(col("debt").isNotNull() & (col("income") > 0))
    )
    ratios_df = materialise(
        peaks_df.select(
            CUSTOMER, try_divide("debt", "income").alias("ratio"), "was_poor"
        )
    )
    decile = expr(f"10 * (place - 1) DIV {max(ratios_df.count(), 1)} + 1").cast("int")
    return (
        number_rows(ratios_df, ("ratio", CUSTOMER), "place")
        .groupBy(decile.alias("decile"))
        .agg(
            count("*").alias("n_customers"),
            F.min("ratio").alias("min_ratio"),
            F.max("ratio").alias("max_ratio"),
            avg("ratio").alias("mean_ratio"),
            avg(col("was_poor").cast("int")).alias("poor_share"),
        )
    )


def top_debtors(
    banking_df: DataFrame, personal_df: DataFrame, top_n: int = 100
) -> DataFrame:
    """Return the `top_n` customers by peak debt in each score class, with their occupation."""
    peaks_df = (
        banking_df.where(col(CUSTOMER).isNotNull() & col(DEBT).isNotNull())
        .groupBy(SCORE, CUSTOMER)
        .agg(F.max(DEBT).alias("peak_debt"))
    )
    top_df = top_n_per_group(peaks_df, SCORE, [desc("peak_debt"), asc(CUSTOMER)], top_n)
    return top_df.join(personal_df, CUSTOMER, "left").select(
        SCORE, "place", CUSTOMER, "peak_debt", "profissao"
    )


def late_streaks(banking_df: DataFrame, min_days_late: int = 30) -> DataFrame:
    """Find each customer's streaks of consecutive months with a payment at least `min_days_late` days late."""
    late_months_df = (
        _filter_valid_months(banking_df)
        .where(col(CUSTOMER).isNotNull() & (col(DELAY) >= min_days_late))
        .groupBy(CUSTOMER, "month_no")
        .agg(F.max(DELAY).alias("delay"))
    )
    # Gaps and islands: month minus row number is constant within a streak. Each customer has at most 12 rows here.
    streak_id = col("month_no") - row_number().over(
        Window.partitionBy(CUSTOMER).orderBy("month_no")
    )
    return (
        late_months_df.withColumn("run", streak_id)
        .groupBy(CUSTOMER, "run")
        .agg(
            F.min("month_no").alias("first_month"),
            F.max("month_no").alias("last_month"),
            count("*").cast("int").alias("n_months"),
            F.max("delay").alias("worst_delay"),
        )
        .drop("run")
    )


def _filter_valid_months(banking_df: DataFrame) -> DataFrame:
    return banking_df.where(col("mes").isin(*MONTHS)).withColumn(
        "month_no", month_number(col("mes"))
    )
