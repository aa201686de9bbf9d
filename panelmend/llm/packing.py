"""Pack tokenised documents into training sequences with little padding and few splits.

Each document first fills as many full sequences as it can. The remainders of all documents are then packed by minimum
bin slack. Planning needs only a histogram of remainder lengths, so it is as good as planning the whole corpus on one
machine while collecting at most `capacity` counts to the driver. Each remainder's position is derived from its rank
among remainders of the same length. Ranks are assigned during tokenisation and offset per task, so a skewed length is
never sorted or gathered into one partition, and the token ids of full sequences stay in their original partition.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    explode,
    greatest,
    least,
    lit,
    make_valid_utf8,
    rpad,
    sequence,
    sort_array,
    spark_partition_id,
    struct,
    substring,
    when,
)

from panelmend.llm.bin_slack import PackingPattern, minimum_slack_patterns
from panelmend.llm.byte_bpe import batch_tokenizer
from panelmend.llm.tasks import Columns, map_partitions, sliced, text_or_empty
from panelmend.operators.joins import join_dimension
from panelmend.operators.names import quoted
from panelmend.sources.storage import materialise

ID_BYTES = 4

# Each distinct word is encoded once per slice, so larger slices reuse more encodings.
_SLICE_BYTES = 8 << 20
_RUN_FIELDS = ("length", "first_rank", "n_items", "copies", "first_position", "stride")


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = 1024,
    end_id: int = 0,
    max_padding: float = 0.02,
    text: str = "text",
    doc_id: str = "doc_id",
) -> DataFrame:
    """Tokenise documents with a `tokenizers` file, append `end_id` and pack them, returning one row per chunk.

    - `doc_id`, `doc_tokens`: the document id and its total token count.
    - `start`, `length`, `ids`: the chunk's span in the document, and its token ids as little-endian uint32.
    - `sequence_id`, `offset`: the chunk's output position. Sequences are numbered and filled from 0, without gaps.

    Every token belongs to exactly one chunk. If even the best packing pattern would leave more than `max_padding` of a
    sequence empty, its remainders are concatenated and split at sequence boundaries, so only the last sequence can
    exceed that fraction. With `max_padding=1`, remainders are never split.

    Null or empty text produces only `end_id`, and text is never truncated. Every row is packed, including those with
    null or duplicate ids. Remainders of equal length are placed in input order. Other columns are ignored.
    """
    if capacity < 1:
        raise ValueError("capacity must be at least 1.")
    spark = docs.sparkSession
    source = docs.select(
        make_valid_utf8(text_or_empty(text)), col(quoted(doc_id)).alias("doc_id")
    )
    tokenised = materialise(
        _tokenise_documents(
            source, Path(tokenizer_path).read_text(encoding="utf-8"), capacity, end_id
        )
    )
    tokenised = tokenised.withColumn("length", col("doc_tokens") % capacity)
    remainders = tokenised.where(col("length") > 0)
    full_spans = tokenised.where(col("doc_tokens") >= capacity).withColumn(
        "length", lit(capacity).cast("long")
    )
    n_full_sequences = _integer_divide(col("doc_tokens"), capacity)

    items = remainders.select("task", "length", lit(1)).union(
        full_spans.select("task", "length", n_full_sequences)
    )
    task_counts = (
        items.toDF("task", "length", "n")
        .groupBy("task", "length")
        .agg(F.sum("n").alias("n"))
    )
    rank_offset = F.sum("n").over(Window.partitionBy("length").orderBy("task")) - col(
        "n"
    )
    task_counts = materialise(task_counts.withColumn("earlier", rank_offset))
    histogram = dict(task_counts.groupBy("length").sum("n").collect())
    first_position = histogram.pop(capacity, 0) * capacity
    runs = _build_placement_runs(
        minimum_slack_patterns(histogram, capacity),
        first_position,
        capacity,
        max_padding,
    )

    full_spans = join_dimension(
        full_spans,
        task_counts.where(col("length") == capacity).select("task", "earlier"),
        "task",
    )
    full_spans = full_spans.select(
        "doc_id",
        "doc_tokens",
        lit(0).cast("long").alias("start"),
        (n_full_sequences * capacity).alias("length"),
        col("whole_ids").alias("ids"),
        ((col("earlier") + col("whole_rank")) * capacity).alias("position"),
    )
    remainders = join_dimension(
        remainders.drop("whole_ids"), task_counts.drop("n"), ["task", "length"]
    )
    return _split_at_sequence_boundaries(
        full_spans.unionByName(_place(remainders, spark.createDataFrame(runs))),
        capacity,
    )


def assemble_sequences(
    chunks: DataFrame, capacity: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Assemble chunks into one row per `sequence_id`, with `n_tokens`, chunk start `offsets` and padded `ids`.

    A sequence whose length is a power of two is not padded, since it batches evenly with others.
    """
    sorted_chunks = sort_array(collect_list(struct("offset", "ids")))
    sequences = chunks.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_chunks.alias("parts")
    )
    ids = aggregate(
        "parts.ids", lit(b""), lambda acc, chunk_ids: concat(acc, chunk_ids)
    )
    padded_length = when(bit_count("n_tokens") == 1, col("n_tokens")).otherwise(
        capacity
    )
    padded_ids = rpad(
        ids,
        (padded_length * ID_BYTES).cast("int"),
        lit(pad_id.to_bytes(ID_BYTES, "little")),
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        col("parts.offset").alias("offsets"),
        padded_ids.alias("ids"),
    )


def _tokenise_documents(
    source: DataFrame, tokenizer_json: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenise each document into full sequences and a remainder, ranking each by arrival per length and `task`."""
    broadcast_json = source.sparkSession.sparkContext.broadcast(tokenizer_json)
    end_bytes = end_id.to_bytes(ID_BYTES, "little")

    def tokenise_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        tokenizer = batch_tokenizer(broadcast_json.value)
        length_counts = Counter()
        for batch in sliced(batches, _SLICE_BYTES):
            rows = []
            for ids in tokenizer.encode(batch.column(0)):
                n_full_sequences, remainder = divmod(len(ids) + 1, capacity)
                encoded = ids.astype("<u4", copy=False).tobytes() + end_bytes
                split_at = n_full_sequences * capacity * ID_BYTES
                rows.append(
                    (
                        len(ids) + 1,
                        encoded[:split_at],
                        length_counts[capacity],
                        encoded[split_at:],
                        length_counts[remainder],
                    )
                )
                length_counts[capacity] += n_full_sequences
                length_counts[remainder] += 1
            column_names = (
                "doc_tokens",
                "whole_ids",
                "whole_rank",
                "rest_ids",
                "rest_rank",
            )
            yield {"doc_id": batch["doc_id"], **dict(zip(column_names, zip(*rows)))}

    output_schema = f"""doc_id {source.schema["doc_id"].dataType.simpleString()}, doc_tokens long,
        whole_ids binary, whole_rank long, rest_ids binary, rest_rank long"""
    return map_partitions(source, tokenise_partition, output_schema).withColumn(
        "task", spark_partition_id()
    )


def _build_placement_runs(
    patterns: Sequence[PackingPattern], position: int, capacity: int, max_padding: float
) -> pa.Table:
    """Map each length in each pattern to a range of ranks and their positions in the concatenated sequences."""

    def exceeds_max_padding(pattern: PackingPattern) -> bool:
        return capacity - pattern.fill > max_padding * capacity

    runs, next_rank = [], Counter()
    for pattern in sorted(patterns, key=exceeds_max_padding):
        stride = pattern.fill if exceeds_max_padding(pattern) else capacity
        offset = 0
        for length, copies in pattern.copies.items():
            runs.append(
                (
                    length,
                    next_rank[length],
                    copies * pattern.n_windows,
                    copies,
                    position + offset,
                    stride,
                )
            )
            next_rank[length] += copies * pattern.n_windows
            offset += copies * length
        position += stride * pattern.n_windows
    return pa.table(
        list(np.array(runs, np.int64).reshape(-1, len(_RUN_FIELDS)).T),
        names=_RUN_FIELDS,
    )


def _place(remainders: DataFrame, runs: DataFrame) -> DataFrame:
    """Assign each remainder its position in the concatenated sequences.

    `runs` is safe to broadcast: every pattern at least halves the count of some length, so capacity bounds its size.
    """
    rank_in_run = col("earlier") + col("rest_rank") - col("first_rank")
    bin_index = _integer_divide(rank_in_run, col("copies"))
    copy_index = rank_in_run % col("copies")
    matched = remainders.join(broadcast(runs), "length").where(
        (rank_in_run >= 0) & (rank_in_run < col("n_items"))
    )
    return matched.select(
        "doc_id",
        "doc_tokens",
        (col("doc_tokens") - col("length")).alias("start"),
        "length",
        col("rest_ids").alias("ids"),
        (
            col("first_position")
            + bin_index * col("stride")
            + copy_index * col("length")
        ).alias("position"),
    )


def _split_at_sequence_boundaries(spans: DataFrame, capacity: int) -> DataFrame:
    span_start = col("position")
    span_end = col("position") + col("length")
    sequence_ids = sequence(
        _integer_divide(span_start, capacity), _integer_divide(span_end - 1, capacity)
    )
    sequence_start = col("sequence_id") * capacity
    chunk_start = greatest(span_start, sequence_start)
    length = least(span_end, sequence_start + capacity) - chunk_start
    ids = substring(
        "ids",
        ((chunk_start - span_start) * ID_BYTES + 1).cast("int"),
        (length * ID_BYTES).cast("int"),
    )
    return spans.withColumn("sequence_id", explode(sequence_ids)).select(
        "doc_id",
        (col("start") + chunk_start - span_start).alias("start"),
        length.alias("length"),
        ids.alias("ids"),
        "doc_tokens",
        "sequence_id",
        (chunk_start - sequence_start).alias("offset"),
    )


def _integer_divide(dividend: Column, divisor: Column | int) -> Column:
    return call_function("div", dividend, lit(divisor))
