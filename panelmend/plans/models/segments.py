"""Customer segmentation by income, debt and payment behaviour."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_max,
    avg,
    broadcast,
    col,
    count,
    lit,
    sqrt,
    stddev_pop,
    when,
)

from panelmend.operators.summaries import has_multiple_values
from panelmend.plans.schema import CUSTOMER, DEBT, DELAY, INCOME, LATE_PAYMENTS, RATE
from panelmend.sources.storage import checkpoint

SEGMENT_FEATURES = (INCOME, DEBT, RATE, DELAY, LATE_PAYMENTS)


def segment_customers(
    banking: DataFrame, n_segments: int = 5, seed: int = 1
) -> DataFrame:
    """Cluster customers with k-means on their standardised yearly means, excluding those with a missing feature.

    `distance` is the Euclidean distance from the customer to their segment's centroid, in standard deviations.
    """
    mean_exprs = [avg(name).alias(name) for name in SEGMENT_FEATURES]
    customer_means = checkpoint(
        banking.groupBy(CUSTOMER).agg(count("*").alias("n_rows"), *mean_exprs).dropna()
    )
    customers = customer_means.select(
        CUSTOMER, "n_rows", _standardise_features(customer_means).alias("point")
    )
    customers = customers.withColumn("features", array_to_vector("point"))
    if customers.where(array_max("point") > 0).isEmpty():
        # All feature vectors are identical, which k-means cannot handle.
        clustered_df = customers.withColumn("segment", lit(0))
    else:
        k_means = KMeans(k=n_segments, seed=seed, maxIter=100, predictionCol="segment")
        clustered_df = k_means.fit(customers).transform(customers)

    features = [col("point")[index] for index in range(len(SEGMENT_FEATURES))]
    # One row per segment, which makes it safe to broadcast.
    centroids = clustered_df.groupBy("segment").agg(
        array(*map(avg, features)).alias("centre")
    )
    distance = sqrt(
        sum(
            (feature - col("centre")[index]) ** 2
            for index, feature in enumerate(features)
        )
    )
    joined_df = clustered_df.join(broadcast(centroids), "segment")
    return joined_df.select(CUSTOMER, "n_rows", "segment", distance.alias("distance"))


def _standardise_features(customer_means: DataFrame) -> Column:
    """Return the features as an array of z-scores across all customers, with 0 for constant features."""
    columns = [col(name) for name in SEGMENT_FEATURES]
    feature_stats = customer_means.agg(
        *[
            array(avg(column), when(has_multiple_values(column), stddev_pop(column)))
            for column in columns
        ]
    )
    z_scores = [
        (column - mean) / stddev if stddev else lit(0.0)
        for column, (mean, stddev) in zip(columns, feature_stats.first())
    ]
    return array(*z_scores)
