"""Inverted file (IVF) index: vectors are assigned to their nearest centroid's list and packed into balanced shards."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    broadcast,
    coalesce,
    col,
    count,
    exists,
    floor,
    greatest,
    lit,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)

from panelmend.llm.arrays import RaggedArray, lengths_to_offsets
from panelmend.llm.tasks import make_arrow_udf, get_shuffle_partitions
from panelmend.operators.names import quoted
from panelmend.sources.storage import materialise

# Shard size bounds. The cap on vector components (16 MiB) takes precedence over the minimum row count.
MAX_SHARD_VALUES = 1 << 21
MIN_SHARD_ROWS = 1 << 11

_TRAINING_ROWS_PER_LIST = 32
_TRAINING_PASSES = 10
_MAX_DISTANCES_PER_BATCH = 1 << 21


@dataclass(frozen=True)
class InvertedLists:
    """Centroids and shard layout of the inverted lists, which are concatenated and split every `shard_rows` rows."""

    centroids: np.ndarray
    sizes: np.ndarray
    shard_rows: int

    @property
    def n_dimensions(self) -> int:
        return self.centroids.shape[1]

    @property
    def n_shards(self) -> int:
        return -(-int(self.sizes.sum()) // self.shard_rows)

    def shard_ranges(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the first shard of each list and the number of shards it spans."""
        offsets = lengths_to_offsets(self.sizes)
        first = offsets[:-1] // self.shard_rows
        last = (offsets[1:] - 1) // self.shard_rows
        return first, np.where(self.sizes > 0, last - first + 1, 0)


@dataclass(frozen=True)
class VectorIndex:
    lists: InvertedLists
    rows: DataFrame
    """One row per valid vector, with columns `vec_id`, `vector`, `list` and `shard`."""


def select_valid_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Select `vec_id` and `vector` for rows with a non-null ID and a nonzero vector whose components are all finite."""
    vectors_df = df.select(
        col(quoted(id_col)).cast("long").alias("vec_id"),
        col(quoted(vector_col)).alias("vector"),
    )
    # Spark orders NaN above infinity.
    max_abs = greatest(
        array_max("vector").cast("double"), -array_min("vector").cast("double")
    )
    has_no_nulls = ~exists("vector", lambda component: component.isNull())
    return vectors_df.where(
        col("vec_id").isNotNull() & (max_abs > 0) & (max_abs < math.inf) & has_no_nulls
    )


def build_vector_index(
    df: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    max_training_values: int = 1 << 23,
    seed: int = 0,
) -> VectorIndex:
    """Build an IVF index with about sqrt(n) lists over the n vectors returned by `select_valid_vectors`.

    Centroids are fitted by k-means on a random sample of at most `max_training_values` components (64 MiB by default),
    which also bounds the broadcast size. Large lists, such as those of heavily duplicated vectors, span multiple shards.
    """
    spark = df.sparkSession
    vectors_df = select_valid_vectors(df, id_col, vector_col)
    n_rows, n_dimensions = vectors_df.agg(
        count("*"), coalesce(F.max(F.size("vector")), lit(1))
    ).first()
    n_training = max(
        1,
        min(
            n_rows,
            _TRAINING_ROWS_PER_LIST * math.isqrt(n_rows),
            max_training_values // n_dimensions,
        ),
    )
    sample = as_matrix(
        sample_rows(vectors_df, n_training, n_rows, seed).toArrow()["vector"],
        n_dimensions,
    )
    centroids = _fit_kmeans(sample) if len(sample) else np.zeros((1, n_dimensions))

    centroids_bc = spark.sparkContext.broadcast(centroids)
    assign_list = make_arrow_udf(
        lambda vectors: _find_nearest_centroids(
            as_matrix(vectors, n_dimensions), centroids_bc.value
        ),
        "int",
    )
    vectors_df = materialise(
        vectors_df.withColumns(
            {"list": assign_list("vector"), "row": monotonically_increasing_id()}
        )
    )
    sizes = np.zeros(len(centroids), np.int64)
    for list_id, size in vectors_df.groupBy("list").count().collect():
        sizes[list_id] = size
    target_shard_rows = max(n_rows // get_shuffle_partitions(spark) + 1, MIN_SHARD_ROWS)
    lists = InvertedLists(
        centroids, sizes, min(target_shard_rows, MAX_SHARD_VALUES // n_dimensions + 1)
    )

    layout = pa.table(
        {
            "list": np.arange(len(sizes)),
            "first": lengths_to_offsets(sizes)[:-1],
            "size": sizes,
        }
    )
    position = col("first") + pmod(xxhash64("row"), "size")
    joined_df = vectors_df.join(broadcast(spark.createDataFrame(layout)), "list")
    shard = floor(position / lists.shard_rows).alias("shard")
    return VectorIndex(lists, joined_df.select("vec_id", "vector", "list", shard))


def sample_rows(rows: DataFrame, sample_size: int, n_rows: int, seed: int) -> DataFrame:
    """Sample up to `sample_size` of the `n_rows` input rows across all partitions, in pseudorandom order."""
    fraction = min(1.0, (1.1 * sample_size + 16) / max(n_rows, 1))
    return (
        rows.sample(fraction, seed=seed)
        .orderBy(xxhash64("vec_id", "vector"))
        .limit(sample_size)
    )


def as_matrix(vectors: pa.Array | pa.ChunkedArray, n_dimensions: int) -> np.ndarray:
    """Convert vectors to a float64 matrix, zero-padding or truncating each to `n_dimensions`.

    Missing dimensions count as zero, so the truncated ones would not contribute to any dot product.
    """
    ragged = RaggedArray.of_lists(vectors)
    if (ragged.lengths == n_dimensions).all():
        return ragged.values.astype(np.float64).reshape(-1, n_dimensions)
    ragged, matrix = ragged.where(ragged.places < n_dimensions), np.zeros(
        (len(ragged), n_dimensions)
    )
    matrix[ragged.owners, ragged.places] = ragged.values
    return matrix


def _fit_kmeans(sample: np.ndarray) -> np.ndarray:
    centroids = np.unique(sample[::_TRAINING_ROWS_PER_LIST], axis=0)
    for _ in range(_TRAINING_PASSES):
        labels = _find_nearest_centroids(sample, centroids)
        sums = np.zeros_like(centroids)
        np.add.at(sums, labels, sample)
        sizes = np.bincount(labels, minlength=len(centroids))
        centroids = sums[sizes > 0] / sizes[sizes > 0, None]
    return centroids


def _find_nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    half_squared_norms = (centroids * centroids).sum(axis=1) / 2
    batches = np.array_split(
        vectors, len(vectors) * len(centroids) // _MAX_DISTANCES_PER_BATCH + 1
    )
    return np.concatenate(
        [(batch @ centroids.T - half_squared_norms).argmax(axis=1) for batch in batches]
    )
