"""Feature and model queries over the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelmend.plans.inputs import read_banking, read_personal, read_records, read_table
from panelmend.plans.models import scoring
from panelmend.plans.models.segments import segment_customers
from panelmend.sources.storage import materialise, new_work_folder


def predict_credit_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the credit score and class probabilities for each record from September to December.

    The classifier is trained on January to August and saved, and predictions use the saved model.
    """
    model_path = new_work_folder(spark, "score_model")
    scoring.train(read_table(spark, data_dir, "credit_train"), model_path)
    return scoring.predict(read_table(spark, data_dir, "credit_test"), model_path)


def cross_validate_score_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return five-fold cross-validation predictions for held-out customers, logging accuracy and confusion counts."""
    predictions = materialise(
        scoring.cross_validate(read_table(spark, data_dir, "credit_train"))
    )
    scoring.report_accuracy(predictions)
    return predictions


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into five segments with k-means, including each customer's distance to their centroid."""
    return segment_customers(read_banking(spark, data_dir))
