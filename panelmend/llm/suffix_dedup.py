"""Exact substring deduplication: remove every long repeated byte string in a corpus using a distributed suffix sort.

1. Sample the corpus to compute splitters that range-partition the suffixes into equal-sized buckets.
2. Shuffle each suffix to its bucket by its leading bytes (see `sparse_suffixes` for which suffixes are needed).
3. Sort each bucket with multikey quicksort and find repeats from the common prefixes of adjacent suffixes.
4. Compare the suffixes at both ends of each bucket with those across the boundary.

Passages shared by much of the corpus do not cause skew. Salting spreads equal suffixes across buckets, and each bucket
emits only one copy for the boundary comparison. N-grams that are frequent in the sample are penalised as anchors, so
different suffixes rarely share their leading bytes. The sample only affects partitioning; the result is always exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    length,
    lit,
    md5,
    monotonically_increasing_id,
    sequence,
    substring,
)

from panelmend.llm.arrays import (
    RaggedArray,
    group_by,
    run_start_mask,
    iter_slices_by_size,
)
from panelmend.llm.multikey import sort_strings
from panelmend.llm.sparse_suffixes import PENALTY_SLOTS, SuffixScheme
from panelmend.llm.tasks import (
    FINGERPRINT_BYTES,
    Columns,
    fingerprint,
    join_lookup,
    map_groups,
    map_partitions,
    map_slices,
    make_arrow_udf,
    get_shuffle_partitions,
    text_or_empty,
)
from panelmend.sources.storage import materialise, materialised

# Caps the broadcast splitters at 36 MiB. Once the limit is reached, buckets get larger instead.
MAX_BUCKETS = 1 << 20

SAMPLES_PER_BUCKET = 128
_SAMPLED_WINDOWS = 1024
_SAMPLE_FREQUENCY_THRESHOLD = 8
_SHUFFLE_BATCH_BYTES = 4 << 20
_RECORDS_PER_COMPARISON = 1 << 15

# Each span is packed into a long as `start << 32 | end`, so that spans sort by start offset.
_SPAN_SCHEMA = "owner binary, span long"


def with_repeated_spans(
    docs: DataFrame,
    min_bytes: int = 200,
    text: str = "text",
    doc_id: str = "doc_id",
    bucket_bytes: int = 12 << 20,
) -> DataFrame:
    """Add `repeated_spans`: the maximal byte ranges (`start`, `end`) covered by repeats of at least `min_bytes`.

    A substring of the UTF-8 text is a repeat if it also occurs at another position in any document, including its own.
    Occurrences may overlap, all of them are reported, and none crosses a document boundary. `bucket_bytes` is the
    approximate amount of text sorted per task; a task needs about ten times that in memory.

    Texts that are null, empty or shorter than `min_bytes` have no spans, and long texts are never truncated. Each row
    is a separate document, so the whole text of a duplicate row counts as repeated. Ids may be null or duplicated;
    they are only used to spread copies across buckets.
    """
    scheme = SuffixScheme(min_bytes)
    sc = docs.sparkSession.sparkContext
    doc_key = fingerprint(concat(md5(text_or_empty(doc_id)), text_or_empty(text)))
    corpus = docs.select(
        text_or_empty(text).cast("binary").alias("text"), doc_key.alias("owner")
    )
    corpus = corpus.where(length("text") >= min_bytes)

    with materialised(_sample_passages(corpus, scheme, bucket_bytes)) as sample:
        source = _SuffixSource(
            scheme, sc.broadcast(_build_penalty_table(sample, scheme))
        )
        splitters = sc.broadcast(_compute_bucket_boundaries(sample, source))
    payloads = map_partitions(
        corpus,
        partial(_pack_suffixes_by_bucket, source, splitters),
        "bucket int, records binary",
    )
    buckets = payloads.repartitionById(len(splitters.value) + 1, "bucket")
    results = map_partitions(
        buckets,
        partial(_sort_bucket, scheme),
        f"{_SPAN_SCHEMA}, lead binary, records binary",
    )
    # The suffix shuffle is about three times the size of the text, so release it before the final join, which may
    # shuffle the documents.
    with materialised(results, release_shuffles=True) as results:
        boundary_suffixes = results.where(col("lead").isNotNull()).select(
            "lead", "records"
        )
        boundary_spans = map_groups(
            boundary_suffixes,
            ["lead"],
            partial(_compare_bucket_boundaries, scheme),
            _SPAN_SCHEMA,
        )
        spans = (
            results.where(col("lead").isNull())
            .select(*boundary_spans.columns)
            .union(boundary_spans)
        )
        spans = spans.groupBy("owner").agg(collect_set("span").alias("spans"))
        merged_spans = make_arrow_udf(
            _merge_spans, "array<struct<start: int, end: int>>"
        )("spans")
        spans = materialise(spans.select("owner", merged_spans.alias("spans")))
    docs = join_lookup(docs, doc_key, spans, "repeated_spans")
    return docs.withColumn("repeated_spans", coalesce("repeated_spans", array()))


def remove_span_bytes(text: Column, spans: Column) -> Column:
    """Remove the bytes covered by `spans` and return the rest as binary. This may split multi-byte characters."""
    return make_arrow_udf(
        lambda *arrays: [b"".join(gaps) for gaps in _iter_uncovered_segments(*arrays)],
        "binary",
    )(text, spans)


def remove_span_chars(text: Column, spans: Column) -> Column:
    """Remove every character that overlaps a span and return the rest as a string."""

    def remove_spans(*arrays: pa.Array) -> list[str]:
        return [
            "".join(gap.decode(errors="ignore") for gap in gaps)
            for gaps in _iter_uncovered_segments(*arrays)
        ]

    return make_arrow_udf(remove_spans, "string")(text, spans)


@dataclass(frozen=True)
class _SuffixSource:
    scheme: SuffixScheme
    penalties: Broadcast[np.ndarray]

    def read(self, batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        """Yield suffix records for one bounded chunk of text at a time, even within a very large document."""
        for batch in batches:
            texts = RaggedArray.of_bytes(batch["text"])
            doc_keys = RaggedArray.of_bytes(batch["owner"]).values.reshape(
                -1, FINGERPRINT_BYTES
            )
            for start in range(0, len(texts.values), _SHUFFLE_BATCH_BYTES):
                yield self.scheme.suffixes(
                    texts,
                    doc_keys,
                    self.penalties.value,
                    start,
                    start + _SHUFFLE_BATCH_BYTES,
                )


def _sample_passages(
    corpus: DataFrame, scheme: SuffixScheme, bucket_bytes: int
) -> DataFrame:
    """Sample random passages from anywhere in the texts, targeting `SAMPLES_PER_BUCKET` suffixes per bucket."""
    windows_per_doc = length("text") - scheme.window + 1
    n_windows = corpus.agg(F.sum(windows_per_doc)).first()[0] or 1
    n_buckets = min(
        max(get_shuffle_partitions(corpus.sparkSession), n_windows // bucket_bytes),
        MAX_BUCKETS,
    )
    n_suffixes = 2 * n_windows / (scheme.reach + 2)
    starts = explode(sequence(lit(1), windows_per_doc, lit(_SAMPLED_WINDOWS)))
    sample = corpus.select("text", starts.alias("start"))
    sample = sample.sample(
        min(1.0, SAMPLES_PER_BUCKET * n_buckets / n_suffixes), seed=1
    )
    passage = substring("text", col("start"), _SAMPLED_WINDOWS + scheme.window - 1)
    passage_key = fingerprint(monotonically_increasing_id().cast("string"))
    return sample.select(passage.alias("text"), passage_key.alias("owner"))


def _build_penalty_table(sample: DataFrame, scheme: SuffixScheme) -> np.ndarray:
    """Build a fixed-size table holding the log-scaled count of the most frequent n-gram in each hash slot."""
    n_groups = get_shuffle_partitions(sample.sparkSession)

    def count_ngrams(batch: pa.RecordBatch) -> Columns:
        hashes, counts = np.unique(
            scheme.gram_hashes(RaggedArray.of_bytes(batch["text"]).values),
            return_counts=True,
        )
        groups, packed_counts = group_by(
            counts << 32 | hashes, hashes % PENALTY_SLOTS % n_groups
        )
        return {"group": groups, "counted": packed_counts.to_binary()}

    def find_frequent_ngrams(group: pa.Table) -> Columns:
        packed_counts = RaggedArray.of_bytes(group["counted"], np.int64).values
        hashes, inverse = np.unique(packed_counts & 0xFFFFFFFF, return_inverse=True)
        totals = np.bincount(inverse, packed_counts >> 32)
        is_frequent = totals >= _SAMPLE_FREQUENCY_THRESHOLD
        return {"slot": hashes[is_frequent] % PENALTY_SLOTS, "n": totals[is_frequent]}

    partial_counts = map_slices(
        sample, count_ngrams, "group long, counted binary", _SHUFFLE_BATCH_BYTES
    )
    frequent_ngrams = map_groups(
        partial_counts, ["group"], find_frequent_ngrams, "slot long, n double"
    )
    slots, counts = frequent_ngrams.groupBy("slot").max("n").toArrow().columns
    penalties = np.zeros(PENALTY_SLOTS, np.uint8)
    penalties[slots.to_numpy()] = np.log2(counts.to_numpy()) / 2
    return penalties


def _compute_bucket_boundaries(sample: DataFrame, source: _SuffixSource) -> np.ndarray:
    """Sort the sampled suffix keys in Spark and return every `SAMPLES_PER_BUCKET`-th key as a splitter."""

    def extract_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return (
            {"key": _as_binary(source.scheme.range_keys(records))}
            for records in source.read(batches)
        )

    with materialised(
        map_partitions(sample, extract_keys, "key binary")
    ) as sampled_keys:
        splitters = sampled_keys.orderBy("key").where(
            monotonically_increasing_id() % SAMPLES_PER_BUCKET == 0
        )
        return np.sort(
            RaggedArray.of_bytes(
                splitters.toArrow()["key"], np.dtype(f"S{source.scheme.gram + 4}")
            ).values
        )[1:]


def _pack_suffixes_by_bucket(
    source: _SuffixSource,
    splitters: Broadcast[np.ndarray],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Columns]:
    """Pack each chunk of suffixes into one compressed payload per bucket, to avoid shuffling a row per suffix."""
    compressor = zstandard.ZstdCompressor(level=1)
    for records in map(_drop_excess_duplicates, source.read(batches)):
        buckets, payloads = group_by(
            records, np.searchsorted(splitters.value, source.scheme.range_keys(records))
        )
        yield {
            "bucket": buckets,
            "records": [
                compressor.compress(payload.view(np.uint8)) for payload in payloads
            ],
        }


def _drop_excess_duplicates(records: np.ndarray) -> np.ndarray:
    """Keep at most two copies of each suffix record, which is enough to detect a repeat.

    Rows with the same id and text produce identical records that salting cannot separate. A block boundary can split
    an anchor's windows across two records, so the deduplication key also includes `behind` and `ahead`.
    """
    windows = np.column_stack(
        [records[field] for field in ("anchor", "behind", "ahead")]
    )
    dedup_keys = _as_binary(np.hstack([records["owner"], windows.view(np.uint8)]))
    _, rows = group_by(
        np.arange(len(records)), dedup_keys.dictionary_encode().indices.to_numpy()
    )
    return (
        records.take(rows.values[rows.places < 2])
        if len(rows) < len(records)
        else records
    )


def _sort_bucket(
    scheme: SuffixScheme, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Sort a bucket and yield its repeated spans, then the distinct suffixes with its first or last leading n-gram."""
    buffer = bytearray()
    decompressor = zstandard.ZstdDecompressor()
    for batch in batches:
        for payload in batch["records"]:
            buffer += decompressor.decompress(payload.as_buffer())
    if not buffer:
        return
    records = np.frombuffer(buffer, scheme.record)
    order, lcp = sort_strings(scheme.leads(records), np.full(len(records), scheme.gram))
    prefix_groups = RaggedArray(
        order, np.append(np.flatnonzero(lcp < scheme.gram), len(order))
    )

    tied = prefix_groups.take(np.flatnonzero(prefix_groups.lengths > 1))
    for chunk in iter_slices_by_size(tied.lengths, _RECORDS_PER_COMPARISON):
        spans = _find_repeated_spans(
            scheme,
            records.take(
                tied.values[tied.offsets[chunk.start] : tied.offsets[chunk.stop]]
            ),
        )
        yield {
            **spans,
            **dict.fromkeys(("lead", "records"), pa.nulls(len(spans["span"]))),
        }
    for rows in prefix_groups.take(np.unique([0, len(prefix_groups) - 1])):
        boundary_group = records.take(rows)
        dedup_keys = boundary_group.view(np.uint8).reshape(len(boundary_group), -1)[
            :, : scheme.record.fields["anchor"][1]
        ]
        _, distinct = np.unique(
            _as_binary(dedup_keys).dictionary_encode().indices, return_index=True
        )
        prefix = scheme.leads(boundary_group)[0].tobytes()
        yield {
            "owner": [None],
            "span": [None],
            "lead": [prefix],
            "records": [boundary_group.take(distinct).tobytes()],
        }


def _compare_bucket_boundaries(scheme: SuffixScheme, ends: pa.Table) -> Columns:
    return _find_repeated_spans(
        scheme, RaggedArray.of_bytes(ends["records"], scheme.record).values
    )


def _find_repeated_spans(scheme: SuffixScheme, records: np.ndarray) -> Columns:
    rows, starts, ends = scheme.repeated_windows(records)
    return {"owner": _as_binary(records["owner"][rows]), "span": starts << 32 | ends}


def _as_binary(rows: np.ndarray) -> pa.Array:
    """Convert fixed-width rows to an Arrow binary array, preserving trailing zero bytes."""
    data = np.ascontiguousarray(rows).view(np.uint8).ravel()
    return RaggedArray.of_lengths(
        data, np.full(len(rows), len(data) // max(len(rows), 1))
    ).to_binary()


def _merge_spans(lists: pa.Array) -> pa.Array:
    """Sort each row's spans and merge those that overlap or are adjacent."""
    spans = RaggedArray.of_lists(lists)
    starts = np.sort(spans.owners << 32 | spans.values >> 32)
    ends = np.sort(spans.owners << 32 | spans.values & 0xFFFFFFFF)
    is_span_start = run_start_mask(spans.owners) | (starts > np.roll(ends, 1))
    bounds = [
        starts[is_span_start].astype(np.int32),
        ends[np.roll(is_span_start, -1)].astype(np.int32),
    ]
    offsets = pa.array(spans.where(is_span_start).offsets, pa.int32())
    return pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays(bounds, ["start", "end"])
    )


def _iter_uncovered_segments(texts: pa.Array, spans: pa.Array) -> Iterator[list[bytes]]:
    bounds = np.column_stack(
        [field.to_numpy() for field in pc.list_flatten(spans).flatten()]
    ).ravel()
    bounds = RaggedArray.of_lengths(
        bounds, 2 * pc.list_value_length(spans).fill_null(0).to_numpy()
    )
    for content, doc_bounds in zip(RaggedArray.of_bytes(texts), bounds):
        edges = [0, *doc_bounds.tolist(), len(content)]
        yield [
            content[start:end].tobytes() for start, end in zip(edges[::2], edges[1::2])
        ]
