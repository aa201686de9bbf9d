"""Remove boilerplate lines that appear in many documents, such as menus, notices and signatures.

A single aggregation computes the document frequency of each line hash. The counts are stored in a sharded minimal
perfect hash table (about 12.5 bytes per line) and looked up directly, so line text is never shuffled or joined. The
index is broadcast if it fits in `spark.panelmend.broadcastBytes`; otherwise the hashes are shuffled to its shards.

Lines are split on line feeds. A line's key is its text with surrounding ASCII whitespace stripped and A-Z lowercased.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    xxhash64,
)
from xxhash import xxh3_128_digest

from panelmend.llm.arrays import RaggedArray
from panelmend.llm.perfect_hash import SHARD_SCHEMA, CountTable, build_shard
from panelmend.llm.tasks import (
    Columns,
    fingerprint,
    join_lookup,
    map_cogroups,
    map_groups,
    map_slices,
    make_arrow_udf,
    get_shuffle_partitions,
    temp_column_name,
    text_or_empty,
    with_struct_fields,
)
from panelmend.operators.joins import broadcast_limit, join_dimension
from panelmend.sources.storage import materialise, materialised

KEYS_PER_SHARD = 1 << 20
PROBES_PER_TASK = 1 << 21

_RESULT_SCHEMA = "n_lines long, n_dropped long, kept_text string"


@dataclass(frozen=True)
class LineIndex:
    """Document frequencies of the line keys that appear in at least `min_count` documents."""

    shards: DataFrame
    n_shards: int
    n_bytes: int
    min_count: int


def build_line_index(
    docs: DataFrame, min_count: int = 1, text: str = "text"
) -> LineIndex:
    """Build an index of document frequency per line key. Each row is one document, and empty keys are ignored."""
    keys = map_slices(
        docs.select(text_or_empty(text)),
        _extract_distinct_keys,
        "hash long, check long",
    )
    with materialised(
        keys.groupBy("hash", "check").count().where(col("count") >= min_count)
    ) as key_counts:
        n_shards = max(
            get_shuffle_partitions(docs.sparkSession),
            key_counts.count() // KEYS_PER_SHARD + 1,
        )
        sharded = key_counts.withColumn("shard", pmod("hash", lit(n_shards)))
        shards = materialise(
            map_groups(sharded, ["shard"], _build_index_shard, SHARD_SCHEMA)
        )
    shard_bytes = sum(
        octet_length(name).cast("long") for name in shards.drop("shard").columns
    )
    return LineIndex(
        shards, n_shards, shards.agg(F.sum(shard_bytes)).first()[0] or 0, min_count
    )


def with_shared_lines_dropped(
    docs: DataFrame,
    min_documents: int = 10,
    text: str = "text",
    index: LineIndex | None = None,
) -> DataFrame:
    """Add `n_lines`, `n_dropped` and `kept_text`, which omits lines found in at least `min_documents` documents.

    Every occurrence of such a line is removed from every document. Counts are computed from `docs` unless a prebuilt
    `index` is given. Null or empty text is treated as one empty line, and blank lines are always kept. Each row counts
    as a document, including duplicates, and ids are ignored. Text is never truncated.
    """
    index = index or build_line_index(docs, min_documents, text)
    if min_documents < max(index.min_count, 1):
        raise ValueError(
            f"The index knows only lines in at least {max(index.min_count, 1)} documents."
        )
    if index.n_bytes <= broadcast_limit(docs.sparkSession):
        return _dedup_with_broadcast_index(docs, text, index, min_documents)
    return _dedup_with_sharded_index(docs, text, index, min_documents)


def _dedup_with_broadcast_index(
    docs: DataFrame, text: str, index: LineIndex, min_documents: int
) -> DataFrame:
    broadcast_table = docs.sparkSession.sparkContext.broadcast(
        CountTable(index.shards.toArrow(), index.n_shards)
    )

    def drop_frequent_lines(texts: pa.Array) -> Columns:
        lines = _split_lines(texts)
        return _drop_lines_by_mask(
            lines, broadcast_table.value.counts(_hash_lines(lines)) >= min_documents
        )

    return with_struct_fields(
        docs, make_arrow_udf(drop_frequent_lines, _RESULT_SCHEMA)(text_or_empty(text))
    )


def _dedup_with_sharded_index(
    docs: DataFrame, text: str, index: LineIndex, min_documents: int
) -> DataFrame:
    """Drop frequent lines using a sharded index, salting probes and replicating hot shards to handle skew."""
    n_shards = index.n_shards
    text_key = fingerprint(text_or_empty(text))

    def probe_shard(probes: pa.Table, shard: pa.Table) -> Columns:
        hits = probes.filter(
            CountTable(shard, n_shards).counts(_columns_to_hashes(probes))
            >= min_documents
        )
        return {"text_key": hits["text_key"], "line": hits["line"]}

    keyed_docs = docs.select(text_or_empty(text), text_key.alias("text_key"))
    probes = map_slices(
        keyed_docs,
        _extract_keys_with_line_numbers,
        "text_key binary, line long, hash long, check long",
    ).distinct()
    with materialised(
        probes.withColumn("shard", pmod("hash", lit(n_shards)))
    ) as probes:
        replica_counts = probes.groupBy("shard").agg(
            ceil(count("*") / PROBES_PER_TASK).alias("copies")
        )
        probes = join_dimension(probes, replica_counts, "shard")
        probes = probes.withColumn(
            "copy", pmod(xxhash64("text_key", "line"), "copies")
        ).drop("copies")
        shards = index.shards.join(replica_counts, "shard")
        shards = shards.withColumn("copy", explode(sequence(lit(0), col("copies") - 1)))
        hits = map_cogroups(
            probes, shards, ["shard", "copy"], probe_shard, "text_key binary, line long"
        )
        hits = materialise(
            hits.groupBy("text_key").agg(collect_list("line").alias("lines"))
        )
    line_numbers_col = temp_column_name()
    result = make_arrow_udf(_drop_lines_by_number, _RESULT_SCHEMA)(
        text_or_empty(text), line_numbers_col
    )
    return with_struct_fields(
        join_lookup(docs, text_key, hits, line_numbers_col), result
    ).drop(line_numbers_col)


def _split_lines(texts: pa.Array) -> list[list[bytes]]:
    return [
        content.split(b"\n") for content in texts.cast(pa.large_binary()).to_pylist()
    ]


def _key(line: bytes) -> bytes:
    return line.strip().lower()


def _hash_keys(keys: Iterator[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(map(xxh3_128_digest, keys)), np.uint64).reshape(-1, 2)


def _hash_lines(lines: list[list[bytes]]) -> np.ndarray:
    return _hash_keys(map(_key, chain.from_iterable(lines)))


def _hashes_to_columns(hashes: np.ndarray) -> Columns:
    return dict(zip(("hash", "check"), hashes.view(np.int64).T))


def _columns_to_hashes(table: pa.Table) -> np.ndarray:
    return np.column_stack([table["hash"].to_numpy(), table["check"].to_numpy()]).view(
        np.uint64
    )


def _extract_distinct_keys(batch: pa.RecordBatch) -> Columns:
    keys = (set(map(_key, lines)) - {b""} for lines in _split_lines(batch.column(0)))
    return _hashes_to_columns(_hash_keys(chain.from_iterable(keys)))


def _extract_keys_with_line_numbers(batch: pa.RecordBatch) -> Columns:
    lines = _split_lines(batch.column(0))
    hashes = RaggedArray.of_lengths(
        _hash_lines(lines), [len(doc_lines) for doc_lines in lines]
    )
    return {
        "text_key": batch["text_key"].take(hashes.owners),
        "line": hashes.places,
        **_hashes_to_columns(hashes.values),
    }


def _build_index_shard(counted: pa.Table) -> Columns:
    return build_shard(
        counted["shard"][0].as_py(),
        _columns_to_hashes(counted),
        counted["count"].to_numpy(),
    )


def _drop_lines_by_number(texts: pa.Array, numbers: pa.Array) -> Columns:
    lines = _split_lines(texts)
    numbers = RaggedArray.of_lists(numbers)
    n_lines = [len(doc_lines) for doc_lines in lines]
    drop_mask = RaggedArray.of_lengths(np.zeros(sum(n_lines), bool), n_lines)
    drop_mask.values[drop_mask.offsets[numbers.owners] + numbers.values] = True
    return _drop_lines_by_mask(lines, drop_mask.values)


def _drop_lines_by_mask(lines: list[list[bytes]], drop_mask: np.ndarray) -> Columns:
    keep_mask = RaggedArray.of_lengths(
        ~drop_mask, [len(doc_lines) for doc_lines in lines]
    )
    filtered_texts = [
        b"\n".join(compress(doc_lines, mask.tolist()))
        for doc_lines, mask in zip(lines, keep_mask)
    ]
    return {
        "n_lines": keep_mask.lengths,
        "n_dropped": keep_mask.count(drop_mask),
        "kept_text": pa.array(filtered_texts, pa.binary()).view(pa.string()),
    }
