"""SentencePiece encoding and decoding, with oversized documents split across tasks."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, SparkContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    count,
    explode,
    flatten,
    lit,
    octet_length,
    sequence,
    sort_array,
    struct,
    xxhash64,
)
from sentencepiece import SentencePieceProcessor

from deskline.llm import ragged
from deskline.llm.batches import (
    Columns,
    ddl_to_arrow_schema,
    flat_map_texts,
    prepare_executors,
    build_record_batch,
)
from deskline.llm.expressions import column, sanitize_text
from deskline.llm.max_plus_scan import (
    find_best_states,
    context_bytes,
    compute_transfer_matrix,
)
from deskline.llm.piece_lattice import PieceLattice
from deskline.llm.texts import TextBuffer
from deskline.operators.joins import broadcast_if_small
from deskline.workspace import materialize

_SPACE_SYMBOL = "▁"
_SLICE_BYTES = 2 << 20
_SLICE_TOKENS = 1 << 18
_DOCUMENT_KEY = ["doc_id", "text_hash"]


class PieceModel:
    """A unigram or BPE model with byte fallback and without user-defined symbols.

    The ``sentencepiece`` library parses the model and normalises text. :class:`PieceLattice` handles segmentation.
    """

    def __init__(self, content: bytes):
        self._library = processor = SentencePieceProcessor(model_proto=content)
        all_ids = range(processor.get_piece_size())
        byte_ids = processor.piece_to_id([f"<0x{byte:02X}>" for byte in range(256)])
        if not all(map(processor.is_byte, byte_ids)):
            raise ValueError("the model has no byte fallback")
        special_checks = (
            processor.is_byte,
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
        )
        normal_ids = [
            piece_id
            for piece_id in all_ids
            if not any(is_special(piece_id) for is_special in special_checks)
        ]
        piece_to_id = {
            processor.id_to_piece(piece_id).replace(_SPACE_SYMBOL, " "): piece_id
            for piece_id in normal_ids
        }
        scores = np.array([processor.get_score(piece_id) for piece_id in all_ids])
        scores[byte_ids] = scores.min() - 10
        self.lattice = PieceLattice(
            piece_to_id, scores, byte_ids, is_bpe=not _supports_nbest(processor)
        )

        id_to_bytes = {
            piece_id: piece.encode() for piece, piece_id in piece_to_id.items()
        }
        id_to_bytes |= {
            piece_id: bytes([byte]) for byte, piece_id in enumerate(byte_ids)
        }
        id_to_bytes[processor.unk_id()] = processor.decode(
            [processor.unk_id()]
        ).encode()
        # A text's first piece drops the leading space added by normalisation. These variants are at id + vocab size.
        first_id_to_bytes = id_to_bytes | {
            piece_id: processor.decode([piece_id]).encode() for piece_id in normal_ids
        }
        self._spellings = TextBuffer.of(
            [
                table.get(piece_id, b"")
                for table in (id_to_bytes, first_id_to_bytes)
                for piece_id in all_ids
            ]
        )

    @staticmethod
    @lru_cache(maxsize=2)
    def of(content: bytes) -> PieceModel:
        """Load a model from the bytes of a ``.model`` file, caching the result."""
        return PieceModel(content)

    def normalize(self, texts: TextBuffer) -> TextBuffer:
        normalized = map(self._library.normalize, texts.to_strings().to_pylist())
        return TextBuffer.of([text.replace(_SPACE_SYMBOL, " ") for text in normalized])

    def encode(self, texts: TextBuffer) -> pa.ListArray:
        return pa.ListArray.from_arrays(*self.lattice.best_paths(self.normalize(texts)))

    def decode(self, sequences: pa.ListArray) -> pa.Array:
        vocab_size = self._library.get_piece_size()
        offsets = ragged.lengths_to_offsets(
            pc.list_value_length(sequences).fill_null(0).to_numpy()
        )
        ids = sequences.flatten().fill_null(-1).to_numpy()
        ids = np.where((ids >= 0) & (ids < vocab_size), ids, self._library.unk_id())
        non_empty_idx = np.append(
            np.flatnonzero(self._spellings.lengths[ids]), len(ids)
        )
        first_idx = non_empty_idx[np.searchsorted(non_empty_idx, offsets[:-1])]
        ids[first_idx[first_idx < offsets[1:]]] += vocab_size
        token_bytes = TextBuffer.of(self._spellings.to_arrow().take(ids))
        text_bytes = (
            TextBuffer(token_bytes.data, token_bytes.offsets[offsets])
            .to_arrow()
            .to_pylist()
        )
        null_mask = sequences.is_null().to_numpy(zero_copy_only=False)
        return pa.array(
            [content.decode(errors="replace") for content in text_bytes],
            pa.string(),
            mask=null_mask,
        )


def encode_texts(
    docs: DataFrame,
    model: PieceModel,
    id_col: str = "doc_id",
    text_col: str = "text",
    giant_bytes: int = 1 << 16,
    chunk_bytes: int = 1 << 14,
) -> DataFrame:
    """Tokenise each row, returning ``doc_id``, ``token_ids`` and ``round_trip`` (whether the ids decode to the text).

    No BOS or EOS token is added. Texts larger than ``giant_bytes`` are split into chunks at fixed byte offsets. A
    transfer matrix is computed for each chunk in parallel, a scan over the matrices resolves the state at every
    boundary, and each chunk is then backtraced independently. Smaller texts are not shuffled. The two size settings
    do not affect results, except for tie-breaking between unigram paths with equal scores.

    Null text is treated as empty and yields no tokens. Rows with duplicate or null ids are preserved.
    """
    if min(chunk_bytes, giant_bytes) < 2 * context_bytes(model.lattice):
        raise ValueError("chunks must be longer than two of the longest pieces")
    broadcast_model = _broadcast_model(docs.sparkSession.sparkContext, model)
    keyed_docs = docs.select(
        column(id_col), xxhash64(sanitize_text(text_col)), sanitize_text(text_col)
    ).toDF(*_DOCUMENT_KEY, "text")
    key_ddl = (
        f"doc_id {keyed_docs.schema['doc_id'].dataType.simpleString()}, text_hash long"
    )
    is_oversized = octet_length("text") > giant_bytes

    def encode_batch(batch: pa.RecordBatch, texts: TextBuffer) -> Columns:
        ids = broadcast_model.value.encode(texts)
        return {
            **_batch_to_columns(batch),
            "token_ids": ids,
            "round_trip": pc.equal(broadcast_model.value.decode(ids), batch["text"]),
        }

    ddl = f"{key_ddl}, token_ids array<int>, round_trip boolean"
    regular_docs = flat_map_texts(
        keyed_docs.filter(~is_oversized), encode_batch, ddl, _SLICE_BYTES
    )
    chunks = materialize(
        _with_transfer_matrices(
            _split_into_chunks(
                keyed_docs.filter(is_oversized), key_ddl, broadcast_model, chunk_bytes
            ),
            broadcast_model,
        )
    )
    oversized_docs = _trace_best_paths(
        chunks,
        materialize(_find_boundary_crossings(chunks, key_ddl, model.lattice.none)),
        key_ddl,
        broadcast_model,
    )
    oversized_docs = decode_tokens(oversized_docs, model).withColumn(
        "round_trip", xxhash64("text") == col("text_hash")
    )
    return regular_docs.union(oversized_docs.drop("text")).drop("text_hash")


def decode_tokens(
    df: DataFrame, model: PieceModel, ids_col: str = "token_ids", text_col: str = "text"
) -> DataFrame:
    """Decode each row's token ids into ``text_col``, replacing any existing column of that name.

    A null list decodes to null and an empty list to an empty string. Control tokens are skipped, null and unknown ids
    decode to the model's unknown-token string, and invalid UTF-8 becomes U+FFFD. As in ``sentencepiece``, a U+2581 in
    the original text decodes to a space.
    """
    prepare_executors(df.sparkSession)
    broadcast_model = _broadcast_model(df.sparkSession.sparkContext, model)

    @arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for sequences in batches:
            for row_slice in ragged.bounded_slices(
                pc.list_value_length(sequences).fill_null(0).to_numpy(), _SLICE_TOKENS
            ):
                yield broadcast_model.value.decode(sequences[row_slice])

    return df.withColumn(text_col, decode(column(ids_col)))


@lru_cache(maxsize=2)
def _broadcast_model(context: SparkContext, model: PieceModel) -> Broadcast:
    """Broadcast the model once so each worker reuses one copy across jobs. Its size depends only on the vocabulary."""
    return context.broadcast(model)


def _supports_nbest(processor: SentencePieceProcessor) -> bool:
    """Check for n-best encoding, which only unigram models support. The library does not expose the model type."""
    try:
        return bool(processor.nbest_encode("a", nbest_size=2))
    except RuntimeError:
        return False


def _batch_to_columns(batch: pa.RecordBatch | pa.Table) -> Columns:
    return dict(zip(batch.schema.names, batch.columns))


def _split_into_chunks(
    oversized_docs: DataFrame,
    key_ddl: str,
    broadcast_model: Broadcast,
    chunk_bytes: int,
) -> DataFrame:
    """Normalise and chunk texts, shuffling the chunks across tasks. ``text[start:end]`` is a chunk without context."""

    def split_batch(batch: pa.RecordBatch, texts: TextBuffer) -> Columns:
        texts, context_size = broadcast_model.value.normalize(texts), context_bytes(
            broadcast_model.value.lattice
        )
        chunk_counts = np.maximum(texts.lengths // chunk_bytes, 1)
        text_idx = np.repeat(np.arange(len(texts)), chunk_counts)
        chunk_idx = ragged.concat_ranges(0, chunk_counts)
        is_last = chunk_idx == chunk_counts[text_idx] - 1
        start = texts.offsets[text_idx] + chunk_idx * chunk_bytes
        end = np.where(is_last, texts.offsets[text_idx + 1], start + chunk_bytes)
        context_start = start - context_size * (chunk_idx > 0)
        context_end = end + context_size * ~is_last
        return {
            **_batch_to_columns(batch.select(_DOCUMENT_KEY).take(text_idx)),
            "chunk": chunk_idx,
            "text": [
                texts.data[begin:stop].tobytes()
                for begin, stop in zip(context_start, context_end)
            ],
            "start": start - context_start,
            "end": end - context_start,
        }

    chunks = flat_map_texts(
        oversized_docs,
        split_batch,
        f"{key_ddl}, chunk int, text binary, start int, end int",
    )
    return chunks.groupBy(*chunks.columns).agg(count("*").alias("copies"))


def _with_transfer_matrices(chunks: DataFrame, broadcast_model: Broadcast) -> DataFrame:
    def compute_matrices(batch: pa.RecordBatch, texts: TextBuffer) -> Columns:
        new_columns = {"matrix": [], "overhangs": [], "pieces": []}
        for i, (start, end) in enumerate(
            zip(batch["start"].to_pylist(), batch["end"].to_pylist())
        ):
            matrix, exit_states = compute_transfer_matrix(
                broadcast_model.value.lattice, texts[i : i + 1].data, start, end
            )
            for values, value in zip(
                new_columns.values(),
                (matrix.ravel(), exit_states.ends - end, exit_states.pieces),
            ):
                values.append(value.tolist())
        return {**_batch_to_columns(batch), **new_columns}

    ddl = f"{chunks.schema.toDDL()}, matrix array<double>, overhangs array<int>, pieces array<int>"
    return flat_map_texts(chunks, compute_matrices, ddl)


def _find_boundary_crossings(
    chunks: DataFrame, key_ddl: str, no_piece_id: int
) -> DataFrame:
    """Return each chunk's entry and exit piece on the best path, and how many bytes each extends past its boundary."""
    ddl = f"{key_ddl}, chunk int, entry_overhang int, entry_piece int, exit_overhang int, exit_piece int"
    schema = ddl_to_arrow_schema(ddl)

    def scan_document(doc_chunks: pa.Table) -> pa.Table:
        (doc_chunks,) = doc_chunks.sort_by("chunk").combine_chunks().to_batches()
        matrices, overhangs, pieces = (
            doc_chunks[name].to_pylist() for name in ("matrix", "overhangs", "pieces")
        )
        states = find_best_states(
            [
                np.reshape(matrix, (-1, len(candidates)))
                for matrix, candidates in zip(matrices, pieces)
            ]
        )
        overhangs = [
            candidates[state] for candidates, state in zip(overhangs, states[1:])
        ]
        pieces = [candidates[state] for candidates, state in zip(pieces, states[1:])]
        entry_columns = {
            "entry_overhang": [0, *overhangs[:-1]],
            "entry_piece": [no_piece_id, *pieces[:-1]],
        }
        columns = {
            **_batch_to_columns(doc_chunks),
            **entry_columns,
            "exit_overhang": overhangs,
            "exit_piece": pieces,
        }
        return pa.table(build_record_batch(columns, schema))

    return chunks.drop("text").groupBy(*_DOCUMENT_KEY).applyInArrow(scan_document, ddl)


def _trace_best_paths(
    chunks: DataFrame, crossings: DataFrame, key_ddl: str, broadcast_model: Broadcast
) -> DataFrame:
    def backtrace_batch(batch: pa.RecordBatch, texts: TextBuffer) -> Columns:
        lattice = broadcast_model.value.lattice
        start, end, entry_overhang, entry_piece, exit_overhang, exit_piece = (
            batch[name].to_numpy()
            for name in (
                "start",
                "end",
                "entry_overhang",
                "entry_piece",
                "exit_overhang",
                "exit_piece",
            )
        )
        inner_start = texts.offsets[:-1] + start + entry_overhang
        inner_end = (
            texts.offsets[:-1] + end + exit_overhang - lattice.lengths[exit_piece]
        )
        inner_texts = TextBuffer.of(
            [
                texts.data[begin:stop].tobytes()
                for begin, stop in zip(inner_start, inner_end)
            ]
        )
        offsets, ids = lattice.best_paths(inner_texts, entry_piece)
        has_exit_piece = exit_piece != lattice.none
        ids = np.insert(ids, offsets[1:][has_exit_piece], exit_piece[has_exit_piece])
        return {
            **_batch_to_columns(batch),
            "ids": pa.ListArray.from_arrays(
                offsets + ragged.lengths_to_offsets(has_exit_piece), ids
            ),
        }

    join_key = struct(*_DOCUMENT_KEY, "chunk").alias("place")
    lookup = broadcast_if_small(
        crossings.select(join_key, "*").drop(*_DOCUMENT_KEY, "chunk")
    )
    resolved_chunks = (
        chunks.select(join_key, "*")
        .join(lookup, "place")
        .drop("place", "matrix", "overhangs", "pieces")
    )
    return (
        flat_map_texts(
            resolved_chunks,
            backtrace_batch,
            f"{key_ddl}, copies long, chunk int, ids array<int>",
            _SLICE_BYTES,
        )
        .groupBy(*_DOCUMENT_KEY, "copies")
        .agg(
            flatten(sort_array(collect_list(struct("chunk", "ids")))["ids"]).alias(
                "token_ids"
            )
        )
        .select(
            *_DOCUMENT_KEY,
            "token_ids",
            explode(sequence(lit(1), "copies")).alias("copy"),
        )
        .drop("copy")
    )
