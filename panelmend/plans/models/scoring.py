"""A classifier for the monthly credit score.

Features are the financial columns, cleaned and aggregated per customer within the input table so that they are robust
to nulls and outliers. Labels are the raw monthly scores: the cleaned panel is unsuitable because it assigns one score
to all of a customer's months. IDs, names and social security numbers are never used as features.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_max,
    array_position,
    avg,
    col,
    count,
    element_at,
    lit,
    pmod,
    xxhash64,
)

from panelmend.functions.rules import category_ordinal
from panelmend.operators.panel import Panel
from panelmend.operators.tables import union_by_name
from panelmend.plans.cleaning.cells import parse_cell
from panelmend.plans.models.features import signed_log, usual_ranges
from panelmend.plans.schema import SCORE_CLASSES
from panelmend.sources.storage import materialise

log = logging.getLogger(__name__)

MONETARY_FEATURES = (
    "annual_income",
    "monthly_inhand_salary",
    "outstanding_debt",
    "total_emi_per_month",
    "amount_invested_monthly",
    "monthly_balance",
)
NUMERIC_FEATURES = (
    "num_bank_accounts",
    "num_credit_card",
    "interest_rate",
    "num_of_loan",
    "delay_from_due_date",
    "num_of_delayed_payment",
    "changed_credit_limit",
    "num_credit_inquiries",
    "credit_utilization_ratio",
    "credit_history_age",
)
# Binary features: feature name -> (raw column, parsed value to match).
FLAG_FEATURES = {
    "mix_is_good": ("credit_mix", "Good"),
    "mix_is_standard": ("credit_mix", "Standard"),
    "mix_is_bad": ("credit_mix", "Bad"),
    "minimum_is_no": ("payment_of_min_amount", 0),
    "minimum_is_yes": ("payment_of_min_amount", 1),
}

# Tells Spark ML that there are three classes, even if one is missing from the training data.
_LABEL_METADATA = {"ml_attr": {"type": "nominal", "vals": list(SCORE_CLASSES)}}


def train(records: DataFrame, model_path: str) -> None:
    """Fit the classifier on the labelled records and save it to a new directory."""
    _fit(_build_training_data(records, keep=())).save(model_path)


def predict(
    records: DataFrame, model_path: str, keep: Sequence[str] = ("row_no", "customer_id")
) -> DataFrame:
    """Return `predicted_score` and class probabilities from a saved model for every record, including dirty ones."""
    return _score(PipelineModel.load(model_path), _build_features(records, keep), keep)


def cross_validate(records: DataFrame, n_folds: int = 5) -> DataFrame:
    """Return out-of-fold predictions for labelled records, with folds grouped by customer to prevent leakage."""
    keep = ("row_no", "customer_id", "credit_score", "fold")
    fold = pmod(xxhash64("customer_id"), n_folds).cast("int")
    training_df = _build_training_data(
        records.where(col("customer_id").isNotNull()).withColumn("fold", fold), keep
    )

    @inheritable_thread_target(records.sparkSession)
    def predict_fold(fold_index: int) -> DataFrame:
        is_holdout = col("fold") == fold_index
        return _score(
            _fit(training_df.where(~is_holdout)), training_df.where(is_holdout), keep
        ).select(*keep, "predicted_score")

    with ThreadPoolExecutor(n_folds) as pool:
        return union_by_name(pool.map(predict_fold, range(n_folds)))


def confusion_counts(predictions: DataFrame) -> DataFrame:
    """Return the confusion matrix as `n_rows` per actual and predicted score."""
    return predictions.groupBy("credit_score", "predicted_score").agg(
        count("*").alias("n_rows")
    )


def report_accuracy(predictions: DataFrame) -> float | None:
    """Log the accuracy and the confusion matrix, and return the accuracy."""
    counts = {
        (actual, predicted): n_rows
        for actual, predicted, n_rows in confusion_counts(predictions).collect()
    }
    n_correct = sum(
        n_rows for (actual, predicted), n_rows in counts.items() if actual == predicted
    )
    accuracy = n_correct / sum(counts.values()) if counts else None
    log.info(
        "Accuracy %s; rows by true and predicted score: %s",
        accuracy,
        sorted(counts.items()),
    )
    return accuracy


def _build_features(records: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Build each record's features: the per-customer median of each numeric column and mean of each binary flag."""
    numeric_exprs = {
        column: signed_log(parse_cell(column)) for column in MONETARY_FEATURES
    }
    numeric_exprs |= {column: parse_cell(column) for column in NUMERIC_FEATURES}
    flag_exprs = {
        name: parse_cell(column).eqNullSafe(value).cast("double")
        for name, (column, value) in FLAG_FEATURES.items()
    }
    rules = dict.fromkeys(numeric_exprs, lambda value, history: history.median(value))
    rules |= dict.fromkeys(flag_exprs, lambda flag, history: history.whole(avg(flag)))
    required_columns = dict.fromkeys(
        [
            "customer_id",
            *keep,
            *numeric_exprs,
            *[column for column, _ in FLAG_FEATURES.values()],
        ]
    )
    panel = Panel.of(records.select(*required_columns), "customer_id").with_columns(
        numeric_exprs | flag_exprs
    )
    return panel.transform(rules).to_df().select(*keep, *rules)


def _build_training_data(records: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Return the features and `label` of labelled records, materialised because fitting makes many passes."""
    label = (category_ordinal(col("credit_score"), SCORE_CLASSES) - 1).cast("double")
    return materialise(
        _build_features(records.withColumn("label", label), (*keep, "label")).dropna(
            subset="label"
        )
    )


def _fit(training_df: DataFrame) -> PipelineModel:
    """Fit a pipeline of median imputation for nulls and outliers, followed by multinomial logistic regression."""
    ranges = usual_ranges(training_df, (*MONETARY_FEATURES, *NUMERIC_FEATURES))
    impute_exprs = [
        f"IF({column} BETWEEN {stats.low!r}D AND {stats.high!r}D, {column}, {stats.median!r}D) AS usable_{column}"
        for column, stats in ranges.items()
    ]
    imputer = SQLTransformer(
        statement=f"SELECT {', '.join(['*', *impute_exprs])} FROM __THIS__"
    )
    imputed_columns = [f"usable_{column}" for column in ranges]
    assembler = VectorAssembler(
        inputCols=[*imputed_columns, *FLAG_FEATURES], outputCol="features"
    )
    assembled_df = assembler.transform(
        imputer.transform(_add_smoothing_rows(training_df))
    ).withMetadata("label", _LABEL_METADATA)
    classifier = LogisticRegression(family="multinomial", regParam=0.001).fit(
        assembled_df
    )
    return PipelineModel([imputer, assembler, classifier])


def _add_smoothing_rows(training_df: DataFrame) -> DataFrame:
    """Add one blank example per class (Laplace smoothing) so that no class has zero probability."""
    labels = training_df.sparkSession.range(len(SCORE_CLASSES), numPartitions=1)
    zero_flags = [lit(0.0).alias(name) for name in FLAG_FEATURES]
    smoothing_df = labels.select(col("id").cast("double").alias("label"), *zero_flags)
    return union_by_name([training_df, smoothing_df])


def _score(
    model: PipelineModel, features_df: DataFrame, keep: Sequence[str]
) -> DataFrame:
    scored_df = model.transform(features_df).withColumn(
        "chances", vector_to_array("probability")
    )
    argmax_position = array_position("chances", array_max("chances")).cast("int")
    return scored_df.select(
        *keep,
        element_at(lit(list(SCORE_CLASSES)), argmax_position).alias("predicted_score"),
        *[
            col("chances")[index].alias(f"p_{score.lower()}")
            for index, score in enumerate(SCORE_CLASSES)
        ],
    )
