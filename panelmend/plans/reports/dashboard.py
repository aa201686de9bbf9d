"""Metrics for the credit-score dashboard."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    get,
    grouping_id,
    lit,
    try_divide,
    when,
)

from panelmend.operators.joins import join_dimension
from panelmend.operators.sketches import approx_distinct_rollup
from panelmend.operators.statistics import group_mode
from panelmend.operators.summaries import grand_total
from panelmend.operators.tables import union_by_name
from panelmend.plans.cleaning.cells import parse_cell
from panelmend.plans.schema import (
    BEHAVIOUR,
    CUSTOMER,
    INCOME,
    MINIMUM_PAID,
    SCORE,
    SCORE_CLASSES,
)


def score_overview(records: DataFrame) -> DataFrame:
    """Compute customer counts and mean income per score class directly from raw records.

    Income and score are constant per customer once cleaned, so this aggregates their modes instead of cleaning each row.
    """
    parsed_df = records.select(
        "customer_id",
        parse_cell("annual_income").alias(INCOME),
        col("credit_score").alias(SCORE),
    )
    has_customer = col("customer_id").isNotNull()
    customer_modes = group_mode(
        parsed_df.where(has_customer), "customer_id", (INCOME, SCORE)
    )
    null_key_df = parsed_df.where(~has_customer).withColumn("n_rows", lit(1))
    class_stats = (
        union_by_name([customer_modes, null_key_df])
        .groupBy(SCORE)
        .agg(
            F.sum("n_rows").alias("n_rows"),
            count("customer_id").alias("n_customers"),
            _weighted_mean(col(INCOME), col("n_rows")).alias("mean_income"),
        )
        .withColumn("total_customers", grand_total("n_customers"))
    )
    share = try_divide("n_customers", "total_customers").alias("customer_share")
    return class_stats.select(
        SCORE, "n_rows", "n_customers", "total_customers", share, "mean_income"
    )


def with_profile(banking: DataFrame, personal: DataFrame) -> DataFrame:
    """Left join the personal columns onto the banking rows, flagging matches with `has_profile`."""
    joined_df = join_dimension(
        banking, personal.withColumn("has_profile", lit(True)), CUSTOMER
    )
    return joined_df.fillna(False, "has_profile")


def reconcile_customer_counts(personal: DataFrame, banking: DataFrame) -> DataFrame:
    """Return a single row reconciling the distinct customer counts of the two tables."""
    personal_ids = personal.select(CUSTOMER, lit(True).alias("is_personal"))
    all_ids = personal_ids.union(banking.select(CUSTOMER, lit(False)))
    customers = (
        all_ids.where(col(CUSTOMER).isNotNull())
        .groupBy(CUSTOMER)
        .agg(
            bool_or("is_personal").alias("registered"),
            bool_or(~col("is_personal")).alias("has_records"),
        )
    )
    return customers.agg(
        count_if("registered").alias("n_registered"),
        count_if("has_records").alias("n_with_records"),
        count_if(col("registered") & col("has_records")).alias("n_in_both"),
        count("*").alias("n_in_either"),
    )


def occupation_and_age_breakdown(banking: DataFrame, personal: DataFrame) -> DataFrame:
    """Aggregate registered customers, income and poor scores by occupation and ten-year age band, with subtotals."""
    banking_stats = banking.groupBy(CUSTOMER).agg(
        count("*").alias("n_rows"),
        bool_or(col(SCORE) == "Poor").alias("was_poor"),
        F.sum(INCOME).alias("income"),
        count(INCOME).alias("n_incomes"),
    )
    age = col("idade")
    demographics = personal.select(
        CUSTOMER, "profissao", when(age > 0, age - age % 10).alias("age_band")
    )
    cube = (
        banking_stats.join(demographics, CUSTOMER)
        .cube("profissao", "age_band")
        .agg(
            get(
                lit(["both", "occupation", "age", "total"]), grouping_id().cast("int")
            ).alias("grain"),
            F.sum("n_rows").alias("n_rows"),
            count("*").alias("n_customers"),
            count_if("was_poor").alias("n_poor_customers"),
            try_divide(F.sum("income"), F.sum("n_incomes")).alias("mean_income"),
        )
    )
    return cube.select(
        "grain",
        "profissao",
        "age_band",
        "n_rows",
        "n_customers",
        "n_poor_customers",
        "mean_income",
    )


def behaviour_crosstab(banking: DataFrame) -> DataFrame:
    """Count rows by payment behaviour and score class, with the share that pays the minimum where that is known."""
    minimum_paid = col(MINIMUM_PAID)
    return banking.groupBy(BEHAVIOUR).agg(
        *[
            count_if(col(SCORE) == score).alias(f"n_{score.lower()}")
            for score in SCORE_CLASSES
        ],
        (count("*") - count_if(col(SCORE).isin(*SCORE_CLASSES))).alias("n_other"),
        try_divide(
            count_if(minimum_paid == 1), count_if(minimum_paid.isin(0, 1))
        ).alias("minimum_share"),
    )


def approx_customer_counts(banking: DataFrame) -> DataFrame:
    """Return approximate distinct customer counts per score class and month, per class, and in total."""
    counts = approx_distinct_rollup(banking, (SCORE, "mes"), CUSTOMER)
    grain = get(lit(["score_month", "score", "total"]), col("level")).alias("grain")
    return counts.select(
        grain, SCORE, "mes", "n_rows", col("approx_entities").alias("approx_customers")
    )


def _weighted_mean(value: Column, weight: Column) -> Column:
    return try_divide(F.sum(value * weight), F.sum(when(value.isNotNull(), weight)))
