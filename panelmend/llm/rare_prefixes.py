"""Prefix filtering for Jaccard similarity joins: select the n-grams on which similar documents must overlap.

Fix a global n-gram order. If two sets have a Jaccard similarity of `t`, each lacks at most `1 - t` of the other,
so their first few shared n-grams fall within a short prefix of both (Bayardo et al., 2007; Wang et al., 2012). This
holds for any order, but putting rare n-grams first minimises false positives. The order used here starts with a fixed
fraction of the hash space, sorted by document frequency over the whole corpus. The remaining n-grams follow in hash
order, so they do not need to be counted or shuffled, and no matching pair is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, shiftleft, spark_partition_id

from panelmend.llm.arrays import RaggedArray, group_by, run_start_mask
from panelmend.llm.shingles import build_shingle_sets
from panelmend.llm.tasks import (
    Columns,
    map_cogroups,
    map_groups,
    map_partitions,
    get_shuffle_partitions,
    sliced,
)
from panelmend.sources.storage import materialise, materialised

# Prefixes are extended to overlap in this many n-grams, so a single shared phrase does not produce a candidate pair.
REQUIRED_MATCHES = 4

# A token is the high 6 bytes of an n-gram's hash; collisions can only add candidates. The low 2 bytes hold
# a count during the shuffle.
_TOKEN_BYTES = 6
_COUNT_BITS = 16
_COUNT_MASK = (1 << _COUNT_BITS) - 1
_UNCOUNTED_LEVEL = _COUNT_BITS
_SLICE_BYTES = 1 << 19
_SLICES_PER_BLOCK = 32
_TOKENS_PER_BUCKET = 1 << 20


@dataclass(frozen=True)
class JaccardThreshold:
    """Two documents match when `100 * intersection >= percent * union` for their sets of `n_words`-grams."""

    n_words: int = 5
    percent: int = 80

    counted_prefixes: float = 2.5
    """How much of each set is counted, in prefix lengths. Higher values shuffle more but give fewer false positives."""

    def __post_init__(self) -> None:
        if self.n_words < 1 or not 0 < self.percent <= 100 or self.counted_prefixes < 0:
            raise ValueError(
                "An n-gram needs a word, percent must be from 1 to 100, and no share can be negative."
            )

    @property
    def counted_below(self) -> int:
        return int(
            self.counted_prefixes * (100 - self.percent) / 100 * 256**_TOKEN_BYTES
        )

    def least_overlap(self, sizes: np.ndarray) -> np.ndarray:
        return -(-sizes * self.percent // 100)

    def prefix_lengths(self, sizes: np.ndarray) -> np.ndarray:
        return sizes - self.least_overlap(sizes) + REQUIRED_MATCHES


def compute_rare_prefixes(
    texts_df: DataFrame, similarity: JaccardThreshold
) -> DataFrame:
    """Replace the first column (the text) with `size`, `prefix` and `home`, and materialise the result.

    `prefix` holds only tokens that also occur in another row. `home` is null if too few remain for a match. Otherwise
    it identifies the prefix's most frequent token, which near-duplicates almost always agree on, and is lower for more
    frequent tokens. Each block of documents requests one count per distinct token, so no n-gram becomes a hot key.
    """
    passthrough_schema = ", ".join(
        f"{field.name} {field.dataType.simpleString()}"
        for field in texts_df.schema.fields[1:]
    )
    tokens_schema = f"tokens binary, size long, block long, {passthrough_schema}"
    rows = map_partitions(
        texts_df, partial(_extract_leading_tokens, similarity), tokens_schema
    )
    rows = rows.withColumn(
        "block", shiftleft(spark_partition_id().cast("long"), 32) + col("block")
    )
    with materialised(rows) as rows:
        n_tokens = (
            (rows.agg(F.sum("size")).first()[0] or 0)
            * similarity.counted_below
            // 256**_TOKEN_BYTES
        )
        n_buckets = max(
            get_shuffle_partitions(texts_df.sparkSession),
            n_tokens // _TOKENS_PER_BUCKET,
        )
        tokens_df = rows.select("tokens", "block")
        requests_df = map_partitions(
            tokens_df,
            partial(_build_frequency_requests, n_buckets),
            "bucket long, block long, entries binary",
        )
        levels_df = map_groups(
            requests_df,
            ["bucket"],
            _compute_frequency_levels,
            "block long, entries binary",
        )
        output_schema = (
            f"{passthrough_schema}, size long, home long, prefix array<long>"
        )
        return materialise(
            map_cogroups(
                rows,
                levels_df,
                ["block"],
                partial(_choose_prefixes, similarity),
                output_schema,
            )
        )


def _extract_leading_tokens(
    similarity: JaccardThreshold, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Yield each shingle set's tokens in the counted hash range, plus any others needed to fill its prefix."""
    for slice_index, batch in enumerate(sliced(batches, _SLICE_BYTES)):
        shingles = build_shingle_sets(batch.column(0), similarity.n_words)
        tokens = RaggedArray(
            (shingles.values >> np.uint64(_COUNT_BITS)).astype("<i8"), shingles.offsets
        )
        in_prefix = tokens.places < np.repeat(
            similarity.prefix_lengths(shingles.lengths), shingles.lengths
        )
        tokens = tokens.where(in_prefix | (tokens.values < similarity.counted_below))
        packed = tokens.values.view(np.uint8).reshape(-1, 8)[:, :_TOKEN_BYTES].ravel()
        yield {
            **dict(zip(batch.schema.names[1:], batch.columns[1:])),
            "tokens": RaggedArray(packed, tokens.offsets * _TOKEN_BYTES).to_binary(),
            "size": shingles.lengths,
            "block": np.full(len(shingles), slice_index // _SLICES_PER_BLOCK),
        }


def _unpack_tokens(column: pa.Array | pa.ChunkedArray) -> RaggedArray:
    packed = RaggedArray.of_bytes(column)
    words = np.ndarray(
        len(packed.values) // _TOKEN_BYTES,
        "<i8",
        np.pad(packed.values, (0, 8)),
        strides=_TOKEN_BYTES,
    )
    return RaggedArray(words & 256**_TOKEN_BYTES - 1, packed.offsets // _TOKEN_BYTES)


def _build_frequency_requests(
    n_buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for batch in batches:
        blocks = batch["block"].to_numpy()
        starts = np.flatnonzero(run_start_mask(blocks))
        for block, block_tokens in zip(
            blocks[starts],
            _unpack_tokens(batch["tokens"]).joined(np.append(starts, len(blocks))),
        ):
            tokens, counts = np.unique(block_tokens.view(np.uint64), return_counts=True)
            entries = tokens << _COUNT_BITS | np.minimum(counts, _COUNT_MASK).view(
                np.uint64
            )
            buckets, bucket_entries = group_by(
                entries, (tokens % n_buckets).astype(np.min_scalar_type(n_buckets))
            )
            yield {
                "bucket": buckets,
                "block": np.full(len(buckets), block),
                "entries": bucket_entries.to_binary(),
            }


def _compute_frequency_levels(questions: pa.Table) -> Columns:
    """Compute the level, floor(log2(document frequency)), of each token that occurs in at least two documents."""
    entries = RaggedArray.of_bytes(questions["entries"], np.uint64)
    order = np.argsort(entries.values)
    sorted_entries = entries.values[order]
    token_index = np.cumsum(run_start_mask(sorted_entries >> _COUNT_BITS)) - 1
    levels = np.empty(len(order), np.uint64)
    levels[order] = np.log2(
        np.minimum(np.bincount(token_index, sorted_entries & _COUNT_MASK), _COUNT_MASK)
    )[token_index]
    responses = RaggedArray(
        entries.values >> _COUNT_BITS << _COUNT_BITS | levels, entries.offsets
    )
    return {
        "block": questions["block"],
        "entries": responses.where(levels > 0).to_binary(),
    }


def _choose_prefixes(
    similarity: JaccardThreshold, rows: pa.Table, answers: pa.Table
) -> Columns:
    tokens = _unpack_tokens(rows["tokens"])
    sizes = rows["size"].to_numpy()
    level_entries = np.append(
        RaggedArray.of_bytes(answers["entries"], np.uint64).values, np.uint64(0)
    )
    entry_indices = pc.index_in(
        tokens.values, pa.array((level_entries[:-1] >> _COUNT_BITS).view(np.int64))
    )
    levels = (level_entries[entry_indices.fill_null(-1).to_numpy()] & _COUNT_MASK).view(
        np.int64
    )
    is_shared = levels > 0
    levels[tokens.values >= similarity.counted_below] = _UNCOUNTED_LEVEL

    row_indices = tokens.owners
    order = np.argsort(row_indices * (_UNCOUNTED_LEVEL + 1) + levels, kind="stable")
    in_prefix = is_shared[order] & (
        tokens.places < similarity.prefix_lengths(sizes)[row_indices]
    )
    can_match = (sizes > 0) & (
        tokens.count(in_prefix)
        >= np.minimum(similarity.least_overlap(sizes), REQUIRED_MATCHES)
    )
    prefix_indices = RaggedArray(order, tokens.offsets).where(
        in_prefix & can_match[row_indices]
    )
    prefixes = RaggedArray(tokens.values[prefix_indices.values], prefix_indices.offsets)
    top_token_keys = np.full(len(sizes), np.iinfo(np.int64).max)
    rarity = _UNCOUNTED_LEVEL - levels[prefix_indices.values]
    np.minimum.at(
        top_token_keys, prefixes.owners, rarity << 8 * _TOKEN_BYTES | prefixes.values
    )
    passthrough_columns = dict(zip(rows.column_names, rows.columns))
    return {
        **passthrough_columns,
        "home": pa.array(top_token_keys, mask=~can_match),
        "prefix": prefixes.to_lists(),
    }
