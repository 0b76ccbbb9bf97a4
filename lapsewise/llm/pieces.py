"""SentencePiece encoding and decoding, with a max-plus parallel scan to distribute large documents over the cluster.

A text's segmentation is the best path through its piece lattice. A large text is split into chunks at fixed offsets,
even mid-word. Each chunk yields a transfer matrix between the states at its two boundaries. A text's matrices are
combined associatively to determine the state at every boundary, and each chunk then backtracks its own part of the
path. A shorter text is a single chunk with known boundary states, so it is encoded without a shuffle.
"""

import os
from collections.abc import Callable, Sequence
from functools import lru_cache, partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewise.llm import arrays
from lapsewise.llm.piece_lattice import best_exit_states, segment, transfer_matrices
from lapsewise.llm.piece_model import PieceModel
from lapsewise.llm.tasks import map_column, map_groups, sanitize_text
from lapsewise.session import get_shuffle_partitions
from lapsewise.sources.storage import join_path, materialize, read_file

DEFAULT_MODEL_FILE = "piece_bpe_32k.model"

# Larger blocks have more repeated words, which are segmented only once. A block needs 25 times its size in memory.
_TEXT_BLOCK_BYTES = 3 << 20

_CHUNKS_SCHEMA = "chunks array<struct<before: string, body: string, after: string>>"
_MATRICES_SCHEMA = "matrix binary, overhangs array<int>"
_TOKEN_IDS_SCHEMA = "token_ids array<int>"
_DECODED_SCHEMA = f"{_TOKEN_IDS_SCHEMA}, text binary"

_get_cached_model = lru_cache(maxsize=2)(PieceModel)


def load_piece_model(spark: SparkSession, path: str | None = None) -> PieceModel:
    """Load a model from any storage that Spark can read, defaulting to the local directory in ``TOKENIZER_DIR``."""
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            "Give the path of a SentencePiece model, or name its folder in TOKENIZER_DIR"
        )
    path = path or join_path(
        "file://" + os.path.abspath(os.environ["TOKENIZER_DIR"]), DEFAULT_MODEL_FILE
    )
    return _get_cached_model(read_file(spark, path))


def encode(
    documents_df: DataFrame,
    model: PieceModel,
    carry: Sequence[Column | str] = ("doc_id",),
    giant_bytes: int = 1 << 15,
    chunk_chars: int = 1 << 12,
    and_decode: bool = False,
) -> DataFrame:
    """Tokenize ``text`` and return the ``carry`` columns and ``token_ids`` for each row of ``documents_df``.

    The ids match the SentencePiece library's, without BOS or EOS tokens. If paths of a unigram model tie, one of
    the best is returned. Texts larger than ``giant_bytes`` are split into chunks of ``chunk_chars``, which affects
    only how the work is distributed. Null and empty texts have no tokens. Duplicate rows and rows with null ids are
    preserved, empty input gives empty output, and columns not in ``carry`` are dropped.

    ``and_decode`` is equivalent to calling :func:`decode` on the result, but avoids a second Python worker per task.
    """
    if chunk_chars < 2 * model.longest:
        raise ValueError(
            f"A chunk must hold two of the longest pieces, {2 * model.longest} characters"
        )
    bind_model = _broadcast_model(documents_df.sparkSession, model)
    texts_df = documents_df.select(F.struct(*carry).alias("carried"), sanitize_text())
    is_large = F.octet_length("text") > giant_bytes
    large_df = _encode_in_chunks(texts_df.filter(is_large), bind_model, chunk_chars)
    encode_fn, schema = (
        (_encode_and_decode, _DECODED_SCHEMA)
        if and_decode
        else (_encode_whole, _TOKEN_IDS_SCHEMA)
    )
    small_df = map_column(
        texts_df.filter(~is_large),
        "text",
        bind_model(encode_fn),
        schema,
        _TEXT_BLOCK_BYTES,
    )
    row = F.col("carried").withField("token_ids", F.col("token_ids"))
    if and_decode:
        small_df = _with_decoded_text(small_df, model)
        large_df = decode(large_df, model)
        row = row.withField("text", F.col("text"))
    return small_df.unionByName(large_df).select(row.alias("row")).select("row.*")


def decode(encoded_df: DataFrame, model: PieceModel) -> DataFrame:
    """Decode ``token_ids`` into a new or replaced ``text`` column, keeping all rows and other columns.

    This inverts :func:`encode` up to the model's normalisation, except that U+2581, SentencePiece's whitespace
    marker, decodes to a space. A null list is treated as empty. Null or out-of-vocabulary ids decode to the unknown
    piece, and invalid UTF-8 bytes to U+FFFD.
    """
    typed_df = encoded_df.drop("text").withColumn(
        "token_ids", F.col("token_ids").try_cast("array<int>")
    )
    bytes_df = map_column(
        typed_df,
        "token_ids",
        partial(_decode_to_bytes, model.surfaces, model.unknown),
        _DECODED_SCHEMA,
    )
    return _with_decoded_text(bytes_df, model)


def _with_decoded_text(bytes_df: DataFrame, model: PieceModel) -> DataFrame:
    """Convert the decoded bytes to a string, stripping the leading space added during encoding."""
    has_added_space = F.lit(model.adds_space) & F.expr("substring(text, 1, 1) = X'20'")
    text = F.when(has_added_space, F.expr("substring(text, 2)")).otherwise(
        F.col("text")
    )
    return bytes_df.withColumn("text", F.make_valid_utf8(text.cast("string")))


def _broadcast_model(
    spark: SparkSession, model: PieceModel
) -> Callable[[Callable], Callable]:
    """Broadcast the model once and return a wrapper that binds it to executor-side ``fn(model, block)`` functions."""
    model_broadcast = spark.sparkContext.broadcast(model)
    return lambda fn, **kwargs: lambda block: fn(model_broadcast.value, block, **kwargs)


def _encode_in_chunks(
    texts: DataFrame, bind_model: Callable, chunk_chars: int
) -> DataFrame:
    chunked_df = map_column(
        texts, "text", bind_model(_split_into_chunks, size=chunk_chars), _CHUNKS_SCHEMA
    )
    documents_df = materialize(
        chunked_df.withColumn("giant", F.monotonically_increasing_id())
    )
    chunks_df = documents_df.select(
        "giant", F.posexplode("chunks").alias("number", "chunk")
    )
    chunks_df = chunks_df.repartition(
        get_shuffle_partitions(texts.sparkSession), "giant", "number"
    )

    matrices_df = map_column(
        chunks_df, "chunk", bind_model(_compute_transfer_matrices), _MATRICES_SCHEMA
    )
    boundaries_df = map_groups(
        matrices_df,
        ["giant"],
        "number",
        _resolve_chunk_boundaries,
        "giant long, number int, skip int, extend int",
        "matrix",
    )
    aligned_text_expr = (
        "substring(concat(chunk.body, left(chunk.after, extend)), skip + 1) AS text"
    )
    # Build the hash table from the small boundary rows to avoid sorting or broadcasting the text.
    aligned_df = chunks_df.join(
        boundaries_df.hint("shuffle_hash"), ["giant", "number"]
    ).selectExpr("giant", "number", aligned_text_expr)
    tokens_df = map_column(
        aligned_df,
        "text",
        bind_model(_segment_normalised),
        _TOKEN_IDS_SCHEMA,
        _TEXT_BLOCK_BYTES,
    )

    ordered_token_ids = F.flatten(
        F.sort_array(F.collect_list(F.struct("number", "token_ids")))["token_ids"]
    )
    joined_df = documents_df.join(
        tokens_df.groupBy("giant").agg(ordered_token_ids.alias("token_ids")),
        "giant",
        "left",
    )
    return joined_df.selectExpr("carried", "coalesce(token_ids, array()) AS token_ids")


def _encode_whole(model: PieceModel, texts: pa.Array) -> list:
    return _segment_normalised(
        model, pa.array(map(model.processor.normalize, texts.to_pylist()), pa.string())
    )


def _encode_and_decode(model: PieceModel, texts: pa.Array) -> list:
    return _decode_to_bytes(model.surfaces, model.unknown, *_encode_whole(model, texts))


def _segment_normalised(model: PieceModel, normalised: pa.Array) -> list:
    return [segment(model, normalised)]


def _compute_transfer_matrices(model: PieceModel, chunks: pa.StructArray) -> list:
    matrices, overhangs = transfer_matrices(model, chunks.to_pylist())
    return [
        [matrix.tobytes() for matrix in matrices],
        [overhang.tolist() for overhang in overhangs],
    ]


def _decode_to_bytes(surfaces: pa.Array, unknown: int, lists: pa.ListArray) -> list:
    ids = lists.flatten().fill_null(-1).to_numpy()
    data, byte_offsets = arrays.arrow_to_ragged(
        surfaces.take(np.where((ids >= 0) & (ids < len(surfaces)), ids, unknown))
    )
    return [
        lists,
        arrays.ragged_to_arrow(
            data,
            byte_offsets[
                arrays.lengths_to_offsets(lists.value_lengths().fill_null(0).to_numpy())
            ],
        ),
    ]


def _split_into_chunks(model: PieceModel, texts: pa.Array, size: int) -> list:
    def split_text(text: str) -> list[tuple[str, str, str]]:
        return [
            (
                text[max(0, pos - model.longest) : pos],
                text[pos : pos + size],
                text[pos + size : pos + size + model.longest],
            )
            for pos in range(0, len(text), size)
        ]

    return [[split_text(model.processor.normalize(text)) for text in texts.to_pylist()]]


def _resolve_chunk_boundaries(chunks: pa.RecordBatch, offsets: np.ndarray) -> Sequence:
    """Align chunks to the best path: return how many leading characters each skips and how far it extends its end."""
    overhangs = chunks["overhangs"].to_pylist()
    matrix_buffers = chunks["matrix"].to_pylist()
    matrices = [
        np.frombuffer(buffer).reshape(-1, len(overhang))
        for buffer, overhang in zip(matrix_buffers, overhangs)
    ]
    exit_states = [
        state
        for start, stop in pairwise(offsets)
        for state in best_exit_states(matrices[start:stop])
    ]
    extensions = [overhang[state] for overhang, state in zip(overhangs, exit_states)]
    # No piece extends past the end of a text, so the first chunk of the next text always has a skip of 0.
    return chunks["giant"], chunks["number"], [0, *extensions[:-1]], extensions
