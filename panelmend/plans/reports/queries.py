"""Dashboard and portfolio report queries over the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelmend.operators import summaries
from panelmend.plans.inputs import read_banking, read_personal, read_records, read_table
from panelmend.plans.reports import dashboard, migration, portfolio
from panelmend.plans.schema import CUSTOMER, INCOME, SCORE


def score_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer count, customer share and mean income for each score class.

    The results match those from the cleaned panel but require only three raw columns.
    """
    return dashboard.score_overview(read_records(spark, data_dir))


def join_customer_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each monthly banking record to its customer's row in the personal table."""
    return dashboard.with_profile(
        read_banking(spark, data_dir), read_personal(spark, data_dir)
    )


def distinct_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct customers in the personal and banking tables and report their overlap."""
    return dashboard.reconcile_customer_counts(
        read_personal(spark, data_dir), read_banking(spark, data_dir)
    )


def score_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count, customer count and customer share per score class in the banking table."""
    distribution_df = summaries.category_distribution(
        read_banking(spark, data_dir), SCORE, CUSTOMER
    )
    return distribution_df.toDF(SCORE, "n_rows", "n_customers", "customer_share")


def income_by_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate annual income by score class at monthly grain, which inflates the sum, and at customer grain."""
    totals_df = summaries.entity_grain_totals(
        read_banking(spark, data_dir), SCORE, INCOME, CUSTOMER
    )
    return totals_df.toDF(
        SCORE,
        "monthly_mean",
        "monthly_sum",
        "n_customers",
        "customer_mean",
        "customer_sum",
    )


def score_by_occupation_and_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down poor scores by occupation and 10-year age band; `grain` distinguishes detail rows from subtotals."""
    return dashboard.occupation_and_age_breakdown(
        read_banking(spark, data_dir), read_personal(spark, data_dir)
    )


def payment_behaviour_by_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a crosstab with one row per payment behaviour and one count column per score class."""
    return dashboard.behaviour_crosstab(read_banking(spark, data_dir))


def approx_customers_by_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customers by score class and month, with totals that avoid double counting."""
    return dashboard.approx_customer_counts(read_banking(spark, data_dir))


def monthly_portfolio_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a monthly time series of debt, utilisation and payment delay for each score class."""
    return portfolio.monthly_trend(read_banking(spark, data_dir))


def loan_type_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences, rows and customers by individual loan type and score class."""
    return portfolio.loan_type_breakdown(read_banking(spark, data_dir))


def debt_to_income_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of customers with a poor score in each debt-to-income decile."""
    return portfolio.debt_to_income_deciles(read_banking(spark, data_dir))


def top_debtors_per_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 customers by peak debt in each score class, with their occupation."""
    return portfolio.top_debtors(
        read_banking(spark, data_dir), read_personal(spark, data_dir)
    )


def delinquency_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of consecutive months in which a customer was at least 30 days past due."""
    return portfolio.late_streaks(read_banking(spark, data_dir))


def score_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-to-month transitions between score classes."""
    return migration.compute_score_transitions(
        read_table(spark, data_dir, "credit_train")
    )


def score_share_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project score class shares over the next year, assuming historical transition rates hold."""
    return migration.project_shares(read_table(spark, data_dir, "credit_train"))
