"""SentencePiece encoding and decoding, with oversized documents distributed across tasks.

Regular documents are encoded without a shuffle. An oversized one is encoded by a parallel scan in the max-plus semiring:

1. Split it into fixed-size chunks, possibly mid-word, and distribute them across partitions.
2. Compute a small transfer matrix for each chunk, between the states at its two boundaries.
3. Combine the document's matrices associatively, without its text, to resolve the state at every boundary.
4. Backtrace each chunk independently between its two states, and concatenate the ids in chunk order.

Both paths match the `sentencepiece` library exactly for BPE models, and return the best-scoring ids for unigram models.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    collect_list,
    flatten,
    octet_length,
    sort_array,
    struct,
    when,
)

from panelmend.llm import max_plus, piece_paths
from panelmend.llm.arrays import RaggedArray
from panelmend.llm.piece_model import PieceModel
from panelmend.llm.piece_paths import Chunk
from panelmend.llm.tasks import (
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

# Each distinct word is encoded once per slice, so larger slices benefit more from deduplication.
ENCODING_SLICE_BYTES = 8 << 20

_DECODING_SLICE_IDS = 1 << 17
_CHUNK_KEY = ["text_key", "number"]
_UNDECODED_BYTE_PATTERN = re.compile("[\udc80-\udcff]")


def with_piece_ids(
    docs: DataFrame,
    model: PieceModel,
    text_col: str = "text",
    giant_bytes: int = 1 << 16,
    chunk_chars: int = 1 << 14,
) -> DataFrame:
    """Add an `ids` column with the piece ids of the full text, excluding BOS and EOS.

    Texts larger than `giant_bytes` use the parallel scan; neither size setting affects a BPE model's ids. Null or
    empty text yields no ids, and invalid UTF-8 bytes are treated as U+FFFD. Document ids are not used, duplicate rows
    get identical ids, and duplicate oversized texts are encoded only once.
    """
    if chunk_chars < model.longest or giant_bytes < 0:
        raise ValueError(
            f"chunk_chars must be at least {model.longest}, and giant_bytes at least 0."
        )
    model_bc = docs.sparkSession.sparkContext.broadcast(model)
    normalised = normalised_text(model, text_col)
    text_key = fingerprint(text_or_empty(text_col))

    def encode(texts: pa.Array) -> pa.Array:
        return piece_paths.encode_texts(
            model_bc.value, RaggedArray.of_bytes(texts)
        ).to_lists()

    is_oversized = octet_length(text_or_empty(text_col)) > giant_bytes
    regular_df = docs.where(~is_oversized)
    oversized_df = docs.where(is_oversized)
    regular_df = regular_df.withColumn(
        "ids", make_arrow_udf(encode, "array<int>", ENCODING_SLICE_BYTES)(normalised)
    )
    ids_df = _encode_oversized_texts(
        oversized_df.select(normalised.alias("text"), text_key.alias("text_key")),
        model_bc,
        chunk_chars,
    )
    return regular_df.unionByName(join_lookup(oversized_df, text_key, ids_df, "ids"))


def decode_pieces(ids: Column, model: PieceModel) -> Column:
    """Decode an array of piece ids to text. This inverts `with_piece_ids`, except that U+2581 decodes to a space.

    A null array is treated as empty. BOS and EOS produce no output, null or out-of-vocabulary ids decode as the
    unknown piece, and each byte piece that is not part of a valid UTF-8 sequence becomes U+FFFD.
    """
    model_bc = SparkSession.active().sparkContext.broadcast(model)
    return make_arrow_udf(
        lambda id_lists: _decode_id_lists(model_bc.value, id_lists),
        "string",
        _DECODING_SLICE_IDS,
    )(ids)


def normalised_text(model: PieceModel, text_col: str) -> Column:
    """Apply the model's normalisation to a text column. Null or empty text yields an empty string."""
    return when(text_or_empty(text_col) == "", "").otherwise(
        model.normalised(text_or_empty(text_col))
    )


def _encode_oversized_texts(
    texts_df: DataFrame, model_bc: Broadcast[PieceModel], chunk_chars: int
) -> DataFrame:
    """Return the ids for each distinct `text_key`. Each group holds one text, so group size is bounded by row size."""

    def split_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for text, key in zip(batch["text"], batch["text_key"]):
                texts, entries, exits = zip(
                    *piece_paths.split_into_chunks(
                        model_bc.value, text.as_py(), chunk_chars
                    )
                )
                key_columns = {
                    "text_key": [key.as_py()] * len(texts),
                    "number": range(len(texts)),
                }
                yield {"text": texts, "entry": entries, "exit": exits, **key_columns}

    def compute_matrices(batch: pa.RecordBatch) -> Columns:
        matrices = piece_paths.compute_transfer_matrices(
            model_bc.value, _batch_to_chunks(batch)
        )
        return {
            **{name: batch[name] for name in _CHUNK_KEY},
            "matrix": [matrix.tolist() for matrix in matrices],
        }

    def backtrace(batch: pa.RecordBatch) -> Columns:
        ids = piece_paths.backtrace(
            model_bc.value, _batch_to_chunks(batch), batch["states"].to_pylist()
        )
        return {**{name: batch[name] for name in _CHUNK_KEY}, "ids": ids}

    key_schema = "text_key binary, number int"
    n_partitions = get_shuffle_partitions(texts_df.sparkSession)
    chunks = map_partitions(
        texts_df, split_texts, f"text string, entry int, exit int, {key_schema}"
    ).distinct()
    with materialised(chunks) as chunks:
        matrices_df = map_slices(
            chunks, compute_matrices, f"{key_schema}, matrix array<array<double>>"
        )
        states_df = map_groups(
            matrices_df,
            ["text_key"],
            _resolve_boundary_states,
            f"{key_schema}, states array<int>",
        )
        chunks_with_states = (
            chunks.repartition(n_partitions, *_CHUNK_KEY)
            .join(states_df, _CHUNK_KEY)
            .select(*chunks.columns, "states")
        )
        encoded_chunks = map_slices(
            chunks_with_states,
            backtrace,
            f"{key_schema}, ids array<int>",
            ENCODING_SLICE_BYTES,
        )
        ordered_ids = flatten(sort_array(collect_list(struct("number", "ids"))).ids)
        return materialise(
            encoded_chunks.groupBy("text_key").agg(ordered_ids.alias("ids"))
        )


def _batch_to_chunks(batch: pa.RecordBatch) -> list[Chunk]:
    return list(map(Chunk, *[batch[name].to_pylist() for name in Chunk._fields]))


def _resolve_boundary_states(chunks: pa.Table) -> Columns:
    chunks = chunks.sort_by("number")
    states = max_plus.find_best_state_path(
        [np.array(matrix.as_py()) for matrix in chunks["matrix"]]
    )
    return {
        **{name: chunks[name] for name in _CHUNK_KEY},
        "states": list(zip(states, states[1:])),
    }


def _decode_id_lists(model: PieceModel, id_lists: pa.Array) -> list[str]:
    ids = RaggedArray.of_lists(id_lists, model.unknown)
    ids = RaggedArray(
        np.where(
            (ids.values >= 0) & (ids.values < model.size), ids.values, model.unknown
        ),
        ids.offsets,
    )
    surfaces = model.surfaces.take(ids.values)
    first_nonempty = (
        np.searchsorted(surfaces.offsets, surfaces.offsets[ids.offsets[:-1]], "right")
        - 1
    )
    has_dummy_prefix = (
        model.adds_space
        & model.begins_word[np.append(ids.values, model.unknown)[first_nonempty]]
    )
    # Split at BOS and EOS ids, because a UTF-8 sequence must not span them.
    run_offsets = np.union1d(ids.offsets, np.flatnonzero(surfaces.lengths == 0))
    runs = [_decode_utf8(run.tobytes()) for run in surfaces.joined(run_offsets)]
    bounds = pairwise(np.searchsorted(run_offsets, ids.offsets).tolist())
    return [
        "".join(runs[start:end])[skip:]
        for (start, end), skip in zip(bounds, has_dummy_prefix.tolist())
    ]


def _decode_utf8(content: bytes) -> str:
    try:
        return content.decode()
    except UnicodeDecodeError:
        return _UNDECODED_BYTE_PATTERN.sub(
            "�", content.decode(errors="surrogateescape")
        )
