"""Tests for the scoring and segmentation models, using held-out rows or synthetic data with known structure."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, pmod, when, xxhash64

from panelmend.plans import schema
from panelmend.plans.inputs import read_banking, read_table
from panelmend.plans.models import queries, scoring, segments
from tests.made_up import make_df
from tests.support import get_scale_folder


def accuracy_gain_over_baseline(spark, folder):
    label_counts = defaultdict(Counter)
    labelled_df = (
        read_table(spark, folder, "credit_train")
        .select("customer_id", "credit_score")
        .dropna()
    )
    for customer_id, score in labelled_df.collect():
        label_counts[customer_id][score] += score in schema.SCORE_CLASSES
    modal_labels = {
        customer_id: max(sorted(counts), key=counts.get)
        for customer_id, counts in label_counts.items()
        if counts.total()
    }
    outcomes = [
        (row.predicted_score, modal_labels[row.customer_id])
        for row in queries.predict_credit_score(spark, folder).collect()
        if row.customer_id in modal_labels
    ]
    majority_class_count = max(Counter(actual for _, actual in outcomes).values())
    return (
        sum(predicted == actual for predicted, actual in outcomes)
        - majority_class_count
    ) / len(outcomes)


def test_saved_model_beats_majority_class_baseline_on_later_months(spark):
    assert accuracy_gain_over_baseline(spark, get_scale_folder("sf0.01")) > 0.12


def test_model_beats_baseline_with_skewed_customer_ids(spark, tmp_path):
    skewed_id = when(pmod(xxhash64("customer_id"), 100) < 26, "CU0").otherwise(
        col("customer_id")
    )
    for name in ("credit_train", "credit_test"):
        skewed_df = read_table(spark, get_scale_folder("sf0.01"), name).withColumn(
            "customer_id", skewed_id
        )
        assert skewed_df.where("customer_id = 'CU0'").count() > 0.3 * skewed_df.count()
        skewed_df.write.parquet(str(tmp_path / f"{name}.parquet"))
    assert accuracy_gain_over_baseline(spark, str(tmp_path)) > 0.08


def test_every_edge_case_record_gets_class_probabilities(spark, odd_folder):
    predictions = queries.predict_credit_score(spark, odd_folder).collect()
    assert sorted(row.row_no for row in predictions) == sorted(
        row.row_no for row in read_table(spark, odd_folder, "credit_test").collect()
    )
    for row in predictions:
        probs = dict(
            zip(schema.SCORE_CLASSES, (row.p_good, row.p_standard, row.p_poor))
        )
        assert sum(probs.values()) == pytest.approx(1) and probs[
            row.predicted_score
        ] == max(probs.values())


def test_cross_validation_groups_folds_by_customer(spark):
    predictions_df = queries.cross_validate_score_model(
        spark, get_scale_folder("sf0.01")
    )
    rows = predictions_df.collect()
    folds = {row.customer_id: row.fold for row in rows}
    assert all(row.fold == folds[row.customer_id] for row in rows)
    assert all(
        0.1 < list(folds.values()).count(fold) / len(folds) < 0.3 for fold in range(5)
    )
    assert (
        scoring.report_accuracy(predictions_df)
        > max(Counter(row.credit_score for row in rows).values()) / len(rows) + 0.2
    )


def test_cross_validation_does_not_leak_customer_labels_across_folds(spark):
    rng = random.Random(1)
    feature_columns = (*scoring.MONETARY_FEATURES, *scoring.NUMERIC_FEATURES)
    customers = [
        {column: str(rng.randrange(100)) for column in feature_columns}
        | {
            "customer_id": str(n),
            "credit_score": schema.SCORE_CLASSES[n % 3],
        }
        for n in range(30)
    ]
    train_df = make_df(
        spark,
        [row | {"row_no": n} for n, row in enumerate(customers * 8)],
        schema.TRAIN_SCHEMA,
    )
    assert scoring.report_accuracy(scoring.cross_validate(train_df)) < 0.6


def test_segments_are_compact_and_centroid_distances_match_numpy(spark):
    banking_df = read_banking(spark, get_scale_folder("sf0.01"))
    means = (
        banking_df.toPandas()
        .groupby(schema.CUSTOMER)[list(segments.SEGMENT_FEATURES)]
        .mean()
        .dropna()
    )
    assignments = (
        segments.segment_customers(banking_df)
        .toPandas()
        .set_index(schema.CUSTOMER)
        .sort_index()
    )
    assert list(assignments.index) == list(means.index)
    points = ((means - means.mean()) / means.std(ddof=0)).to_numpy()
    centroids = np.array(
        [points[assignments.segment == segment].mean(axis=0) for segment in range(5)]
    )
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assert assignments.distance.to_numpy() == pytest.approx(
        distances[np.arange(len(points)), assignments.segment]
    )
    assert (distances.argmin(axis=1) == assignments.segment).mean() > 0.97
    assert (assignments.distance**2).sum() < 0.5 * (points**2).sum()


def test_identical_customers_share_one_segment(spark):
    rows = [
        dict.fromkeys(segments.SEGMENT_FEATURES, 1) | {schema.CUSTOMER: customer_id}
        for customer_id in ("a", "b", None)
    ] + [{schema.CUSTOMER: "c"}]
    assignments_df = segments.segment_customers(
        make_df(spark, rows, schema.BANKING_SCHEMA)
    )
    assert sorted(map(tuple, assignments_df.collect())) == [
        ("a", 1, 0, 0.0),
        ("b", 1, 0, 0.0),
    ]
