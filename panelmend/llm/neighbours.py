"""Approximate nearest neighbour search by inner product, with an adaptive dimension scan of each probed inverted list.

Each query probes the lists whose centroids have the highest inner product with it. Queries are routed to the shards
holding those lists, where `dimension_scan` prunes most candidates early. Shards and query batches are both bounded in
size, so neither side is broadcast. Hot shards are replicated across as many tasks as their queries require.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    flatten,
    floor,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    sort_array,
    xxhash64,
)

from panelmend.llm import dimension_scan
from panelmend.llm.arrays import RaggedArray, group_by, concat_ranges, run_start_mask
from panelmend.llm.dimension_scan import ColumnBlocks, TopKCandidates
from panelmend.llm.tasks import (
    Columns,
    map_cogroups,
    make_arrow_udf,
    with_struct_fields,
)
from panelmend.llm.vector_index import (
    InvertedLists,
    VectorIndex,
    as_matrix,
    build_vector_index,
    sample_rows,
    select_valid_vectors,
)
from panelmend.operators.joins import join_dimension
from panelmend.sources.storage import materialise

QUERIES_PER_TASK = 2048

_MAX_CANDIDATES_PER_BATCH = 512
_SHARDS_PER_MERGE = 1024
_ROUTING_SLICE_VALUES = 1 << 15


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    target_recall: float = 0.97,
    vec_id: str = "vec_id",
    vector: str = "embedding",
) -> DataFrame:
    """Index `vectors` and return each query's `k` nearest neighbours as `query_id`, `rank`, `vec_id` and `score`.

    The score is the double-precision inner product of the original vectors, with ties broken by ascending id. The
    search probes the fewest lists that reach `target_recall` against brute force on a sample of the queries.

    A row is skipped if its id is null, or its vector is null, empty, all zeros or has a null or non-finite component.
    Shorter vectors are zero-padded. Rows with the query's own id are excluded from its candidates. All other rows are
    candidates and every query row is searched, including duplicates. A query with fewer than `k` candidates returns
    all of them, so an empty table produces no rows. Other columns are ignored.
    """
    index = build_vector_index(vectors, vec_id, vector)
    queries = select_valid_vectors(queries, vec_id, vector)
    return search(
        index, queries, k, estimate_probes_for_recall(index, queries, k, target_recall)
    ).drop("list")


def search(
    index: VectorIndex, queries: DataFrame, k: int, n_probes: int, sigmas: float = 3.5
) -> DataFrame:
    """Return each query's nearest neighbours and their `list`, probing at least `n_probes` lists per query.

    `queries` must come from `select_valid_vectors`. A candidate is pruned once its partial distance exceeds the
    threshold by `sigmas` standard deviations. At 3.5, each check wrongly prunes about 0.1% of borderline candidates,
    and a smaller fraction of closer ones.
    """
    if k < 1 or n_probes < 1:
        raise ValueError("k and n_probes must be at least 1.")
    scanner = _ShardScanner(
        queries.sparkSession.sparkContext.broadcast(index.lists), k, n_probes, sigmas
    )
    route_udf = make_arrow_udf(
        scanner.route, "cutoff double, shards array<long>", _ROUTING_SLICE_VALUES
    )
    queries = materialise(
        with_struct_fields(queries, route_udf("vector")).withColumn(
            "query", monotonically_increasing_id()
        )
    )

    shard_queries = queries.withColumn("shard", explode("shards")).drop("shards")
    replica_counts = materialise(
        shard_queries.groupBy("shard").agg(
            ceil(count("*") / QUERIES_PER_TASK).alias("lanes")
        )
    )
    shard_queries = join_dimension(shard_queries, replica_counts, "shard").withColumn(
        "lane", pmod(xxhash64("query"), "lanes")
    )
    index_rows = join_dimension(index.rows, replica_counts, "shard", "inner")
    index_rows = index_rows.withColumn(
        "lane", explode(sequence(lit(0), col("lanes") - 1))
    )
    output_schema = "query long, query_id long, shard long, best array<struct<loss: double, vec_id: long, list: int>>"
    results = _merge_shards(
        map_cogroups(
            shard_queries, index_rows, ["shard", "lane"], scanner.search, output_schema
        ),
        k,
        index.lists.n_shards,
    )
    return results.select("query_id", posexplode("best").alias("place", "best")).select(
        "query_id",
        (col("place") + 1).alias("rank"),
        "best.vec_id",
        (-col("best.loss")).alias("score"),
        "best.list",
    )


def exact_search(index: VectorIndex, queries: DataFrame, k: int) -> DataFrame:
    """Run a brute-force search that probes every list and never prunes a candidate that could be in the top `k`."""
    return search(index, queries, k, len(index.lists.sizes), sigmas=math.inf)


def estimate_probes_for_recall(
    index: VectorIndex, queries: DataFrame, k: int, target: float, n_trials: int = 256
) -> int:
    """Return the minimum number of lists to probe per query to reach `target` recall on `n_trials` sampled queries."""
    sample = sample_rows(queries, n_trials, queries.count(), seed=1).toArrow()
    ground_truth = exact_search(
        index, queries.sparkSession.createDataFrame(sample, queries.schema), k
    ).toArrow()
    if not ground_truth.num_rows:
        return 1
    centroid_scores = (
        as_matrix(sample["vector"], index.lists.n_dimensions) @ index.lists.centroids.T
    )
    list_ranks = np.argsort(np.argsort(-centroid_scores, axis=1), axis=1) + 1
    row_by_id = {vec_id: row for row, vec_id in enumerate(sample["vec_id"].to_pylist())}
    required_probes = list_ranks[
        [row_by_id[vec_id] for vec_id in ground_truth["query_id"].to_pylist()],
        ground_truth["list"].to_numpy(),
    ]
    return int(np.quantile(required_probes, target, method="higher"))


def compute_recall(results: DataFrame, ground_truth: DataFrame) -> float:
    """Return the fraction of ground-truth neighbours present in `results`, or 1 if the ground truth is empty."""
    hits = results.select("query_id", "vec_id", lit(1.0).alias("hit")).distinct()
    recall = (
        ground_truth.join(hits, ["query_id", "vec_id"], "left")
        .agg(avg(coalesce("hit", lit(0.0))))
        .first()[0]
    )
    return 1.0 if recall is None else recall


def _merge_shards(results: DataFrame, k: int, n_shards: int) -> DataFrame:
    """Merge each query's results by tree aggregation, so group size stays bounded as the number of shards grows."""
    top_k = F.slice(sort_array(flatten(collect_list("best"))), 1, k).alias("best")
    while n_shards > 1:
        results = results.groupBy(
            "query", "query_id", floor(col("shard") / _SHARDS_PER_MERGE).alias("shard")
        ).agg(top_k)
        n_shards = math.ceil(n_shards / _SHARDS_PER_MERGE)
    return results


@dataclass(frozen=True)
class _ShardScanner:
    lists: Broadcast[InvertedLists]
    k: int
    n_probes: int
    sigmas: float

    def route(self, vectors: pa.Array) -> Columns:
        """Return each query's centroid score cutoff for probing a list, and the shards that hold the probed lists.

        A query probes additional lists until they contain at least `k` rows besides its own.
        """
        lists = self.lists.value
        centroid_scores = (
            _normalise_vectors(as_matrix(vectors, lists.n_dimensions))[0]
            @ lists.centroids.T
        )
        ranking = np.argsort(-centroid_scores, axis=1)
        min_last_rank = (lists.sizes[ranking].cumsum(axis=1) <= self.k).sum(axis=1)
        last_rank = np.minimum(
            np.maximum(min_last_rank, self.n_probes - 1), len(lists.sizes) - 1
        )
        rows = np.arange(len(vectors))
        # Lower the cutoff slightly, so a shard that rounds the inner product differently still probes the last list.
        cutoffs = (
            centroid_scores[rows, ranking[rows, last_rank]]
            - 1e-9 * np.abs(lists.centroids).max()
        )
        query_indices, list_ids = np.nonzero(centroid_scores >= cutoffs[:, None])
        shard_starts, shard_counts = lists.shard_ranges()
        n_shards = np.bincount(query_indices, shard_counts[list_ids], len(vectors))
        shards = RaggedArray.of_lengths(
            concat_ranges(shard_starts[list_ids], shard_counts[list_ids]), n_shards
        )
        is_run_start = run_start_mask(shards.values) | run_start_mask(shards.owners)
        return {"cutoff": cutoffs, "shards": shards.where(is_run_start).to_lists()}

    def search(self, shard_queries: pa.Table, shard: pa.Table) -> Columns:
        if not shard_queries.num_rows or not shard.num_rows:
            return dict.fromkeys(("query", "query_id", "shard", "best"), [])
        top_k = self._leaders(shard_queries, shard)
        is_filled = top_k.rows >= 0
        rows = RaggedArray.of_lengths(top_k.rows[is_filled], is_filled.sum(axis=1))
        fields = [
            -top_k.scores[is_filled],
            *[shard[name].to_numpy()[rows.values] for name in ("vec_id", "list")],
        ]
        neighbours = pa.StructArray.from_arrays(fields, ["loss", "vec_id", "list"])
        neighbours = pa.ListArray.from_arrays(
            pa.array(rows.offsets, pa.int32()), neighbours
        )
        return {
            "query": shard_queries["query"],
            "query_id": shard_queries["vec_id"],
            "shard": shard_queries["shard"],
            "best": neighbours,
        }

    def _leaders(self, shard_queries: pa.Table, shard: pa.Table) -> TopKCandidates:
        lists = self.lists.value
        queries, vectors = (
            as_matrix(table["vector"], lists.n_dimensions)
            for table in (shard_queries, shard)
        )
        query_ids = shard_queries["vec_id"].to_numpy()
        vec_ids = shard["vec_id"].to_numpy()
        cutoffs = shard_queries["cutoff"].to_numpy()
        unit_queries, norms = _normalise_vectors(queries)
        rotation = dimension_scan.random_rotation(lists.n_dimensions, seed=0)
        query_blocks = ColumnBlocks.of(unit_queries, rotation)
        vector_blocks = ColumnBlocks.of(vectors, rotation)
        thresholds = dimension_scan.compute_pruning_thresholds(
            lists.n_dimensions, self.sigmas
        )

        top_k = TopKCandidates(queries, vectors, vec_ids, self.k)
        candidates = dimension_scan.drop_excess_duplicates(vectors, vec_ids, self.k)
        for list_id, list_rows in zip(
            *group_by(candidates, shard["list"].to_numpy()[candidates])
        ):
            active_queries = np.flatnonzero(
                unit_queries @ lists.centroids[list_id] >= cutoffs
            )
            active_blocks = query_blocks.take(active_queries)
            for rows in np.array_split(
                list_rows, math.ceil(len(list_rows) / _MAX_CANDIDATES_PER_BATCH)
            ):
                non_self_mask = query_ids[active_queries, None] != vec_ids[rows]
                kth_scores = top_k.scores[active_queries, -1] / norms[active_queries]
                query_indices, row_indices = dimension_scan.prune_candidate_pairs(
                    active_blocks,
                    vector_blocks.take(rows),
                    non_self_mask,
                    kth_scores,
                    thresholds,
                    self.k,
                )
                top_k.offer(active_queries[query_indices], rows[row_indices])
        return top_k


def _normalise_vectors(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    norms = np.linalg.norm(vectors, axis=1)
    norms[norms == 0] = 1.0
    return vectors / norms[:, None], norms
