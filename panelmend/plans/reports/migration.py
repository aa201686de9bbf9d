"""Credit score migration reports. These need the raw monthly labels, as cleaning leaves one score per customer."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lead,
    lit,
    map_from_arrays,
    max_by,
    sequence,
    transform,
    try_divide,
    when,
)

from panelmend.functions.calendar import MONTHS
from panelmend.plans.inputs import with_month_no
from panelmend.plans.schema import SCORE_CLASSES


def compute_score_transitions(labelled_df: DataFrame) -> DataFrame:
    """Compute score transition counts and probabilities between consecutive months, including self-transitions."""
    counts = (
        _monthly_transitions(labelled_df)
        .where(col("to_score").isNotNull())
        .groupBy("from_score", "to_score")
        .agg(
            count("*").alias("n_transitions"),
            count_distinct("customer_id").alias("n_customers"),
        )
    )
    n_outgoing = F.sum("n_transitions").over(Window.partitionBy("from_score"))
    return counts.withColumn("probability", col("n_transitions") / n_outgoing)


def project_shares(labelled_df: DataFrame, months: int = 12) -> DataFrame:
    """Project the share of each class up to `months` ahead, using a Markov chain of the observed transitions."""
    from_score = col("from_score")
    to_score = col("to_score")

    def transition_probability(source: str, target: str) -> Column:
        is_outgoing = (from_score == source) & to_score.isNotNull()
        observed_probability = try_divide(
            count_if(is_outgoing & (to_score == target)), count_if(is_outgoing)
        )
        return coalesce(observed_probability, lit(float(source == target)))

    def initial_share(score: str) -> Column:
        return try_divide(
            count_if(col("is_last") & (from_score == score)), count_if("is_last")
        )

    markov_chain = _monthly_transitions(labelled_df).agg(
        array(*[initial_share(score) for score in SCORE_CLASSES]).alias("today"),
        array(
            *[
                array(*[transition_probability(a, b) for a in SCORE_CLASSES])
                for b in SCORE_CLASSES
            ]
        ).alias("chances_into"),
    )

    def apply_transition_matrix(shares: Column, _: Column) -> Column:
        return transform(
            "chances_into",
            lambda probs: sum(shares[i] * probs[i] for i in range(len(SCORE_CLASSES))),
        )

    projected_shares = aggregate(
        array_repeat(lit(0), col("months_ahead")), "today", apply_transition_matrix
    )
    shares_by_class = map_from_arrays(lit(list(SCORE_CLASSES)), projected_shares)
    return (
        markov_chain.where(col("today")[0].isNotNull())
        .withColumn("months_ahead", explode(sequence(lit(0), lit(months))))
        .select("months_ahead", explode(shares_by_class).alias("credit_score", "share"))
    )


def _monthly_transitions(labelled_df: DataFrame) -> DataFrame:
    """Return one row per labelled customer-month with its score, the next month's if known, and an `is_last` flag."""
    has_label = col("month_name").isin(*MONTHS) & col("credit_score").isin(
        *SCORE_CLASSES
    )
    is_valid = col("customer_id").isNotNull() & has_label
    monthly_scores = (
        with_month_no(labelled_df.where(is_valid))
        .groupBy("customer_id", "month_no")
        .agg(max_by("credit_score", "row_no").alias("from_score"))
    )
    # Each window partition has at most twelve rows, one per month.
    customer_window = Window.partitionBy("customer_id").orderBy("month_no")
    next_month = lead("month_no").over(customer_window)
    to_score = when(
        next_month == col("month_no") + 1, lead("from_score").over(customer_window)
    )
    return monthly_scores.withColumns(
        {"to_score": to_score, "is_last": next_month.isNull()}
    )
