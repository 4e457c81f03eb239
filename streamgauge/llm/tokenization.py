"""SentencePiece decoding, and encoding backed by a lookup table of distinct chunks.

No piece in the model has a whitespace marker after a non-marker character. A text can therefore be
split into chunks (a run of markers plus the following word) whose token ids don't depend on context.
Spark finds the distinct chunks in the corpus and segments each once; every task then looks up the
ids for its own texts locally. Texts and individual word occurrences are never shuffled.
"""

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamgauge.llm import batches
from streamgauge.llm.rows import with_struct_fields
from streamgauge.storage.scratch import materialize

WHITESPACE_MARKER = "▁"
# Together with `max_chunks`, this limits the size of the lookup table sent to each task.
MAX_CHUNK_BYTES = 48

_SPACE = ord(" ")
_IDS_PER_SLICE = 2_000_000
# Probe text that any Unicode normalization or whitespace collapsing would change.
_NORMALIZATION_PROBE = " Ａ ﬁ\té  a "


def _split_into_chunks(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return the chunks of `texts` in order, with markers replaced by spaces, and each text's chunk offset."""
    data, offsets = batches.flatten_to_bytes(
        pc.replace_substring(texts, WHITESPACE_MARKER, " ")
    )
    non_empty = np.diff(offsets) > 0
    data = np.insert(data, offsets[:-1][non_empty], _SPACE)
    offsets = offsets + batches.lengths_to_offsets(non_empty)
    is_space = data == _SPACE
    is_boundary = np.concatenate([[True], is_space[1:] > is_space[:-1], [True]])[
        : len(data) + 1
    ]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return batches.bytes_to_strings(
        data, boundaries
    ).dictionary_encode(), np.searchsorted(boundaries, offsets)


class PieceModel:
    """A SentencePiece model that doesn't normalize text and whose pieces don't cross whitespace markers."""

    def __init__(self, path: str):
        self.processor = sentencepiece.SentencePieceProcessor(
            model_proto=Path(path).read_bytes()
        )
        pieces = self.processor.id_to_piece(
            list(range(self.processor.get_piece_size()))
        )
        if any(
            WHITESPACE_MARKER in piece.lstrip(WHITESPACE_MARKER) for piece in pieces
        ):
            raise ValueError(f"{path} has pieces that cross whitespace markers")
        if self.processor.normalize(
            _NORMALIZATION_PROBE
        ) != WHITESPACE_MARKER + _NORMALIZATION_PROBE.replace(" ", WHITESPACE_MARKER):
            raise ValueError(
                f"{path} normalizes text, or doesn't put a marker before it"
            )
        self.surfaces = pa.array(
            [self._surface(piece_id, piece) for piece_id, piece in enumerate(pieces)],
            pa.large_binary(),
        )
        self.marked = np.array(
            [piece.startswith(WHITESPACE_MARKER) for piece in pieces]
        )

    def _surface(self, piece_id: int, piece: str) -> bytes | None:
        """Return the surface form of a piece as bytes, or None for control and unknown pieces."""
        if self.processor.is_control(piece_id) or self.processor.is_unknown(piece_id):
            return None
        return (
            bytes.fromhex(piece[3:5])
            if self.processor.is_byte(piece_id)
            else piece.replace(WHITESPACE_MARKER, " ").encode()
        )

    def segment(self, chunks: pa.Array) -> pa.Array:
        """Encode each chunk as token ids. The model adds the leading marker itself, except for empty input."""
        ids = self.processor.encode(
            [chunk[1:].decode() for chunk in chunks.to_pylist()], num_threads=1
        )
        marker_only_ids = [self.processor.piece_to_id(WHITESPACE_MARKER)]
        return pa.array(
            [chunk_ids or marker_only_ids for chunk_ids in ids], pa.list_(pa.int32())
        )

    def decode(self, ids: Column | str) -> Column:
        """Decode an array of token ids to text, matching SentencePiece's output.

        A null array decodes to an empty string, and a null or out-of-vocabulary id decodes as the unknown piece.
        """
        return batches.apply_arrow_udf(
            self.decode_lists, "STRING", F.coalesce(ids, F.array().cast("array<int>"))
        )

    def decode_lists(self, id_lists: pa.Array) -> pa.Array:
        sizes = pc.list_value_length(id_lists).to_numpy().astype(np.int64) + 1
        return pa.concat_arrays(
            [
                self._decode(id_lists[row_slice])
                for row_slice in batches.slice_by_size(sizes, _IDS_PER_SLICE)
            ]
        )

    def _decode(self, id_lists: pa.Array) -> pa.Array:
        ids = pc.list_flatten(id_lists).fill_null(-1).to_numpy()
        ids = np.where(
            (ids >= 0) & (ids < len(self.surfaces)), ids, self.processor.unk_id()
        )
        offsets = batches.lengths_to_offsets(pc.list_value_length(id_lists).to_numpy())
        surfaces = self.surfaces.take(ids)
        if not surfaces.null_count:
            data, byte_offsets = batches.flatten_to_bytes(surfaces)
            has_prefix = np.diff(offsets) > 0
            has_prefix[has_prefix] = self.marked[ids[offsets[:-1][has_prefix]]]
            byte_offsets = byte_offsets[offsets]
            decoded = batches.bytes_to_strings(
                np.delete(data, byte_offsets[:-1][has_prefix]),
                byte_offsets - batches.lengths_to_offsets(has_prefix),
            )
            try:
                return decoded.cast(pa.string())
            except pa.ArrowInvalid:
                pass
        # Fall back to SentencePiece for special ids and invalid UTF-8, which encoding never produces.
        return pa.array(
            [
                self.processor.decode(row.tolist())
                for row in np.split(ids, offsets[1:-1])
            ],
            pa.string(),
        )


def build_chunk_table(
    docs: DataFrame, model: PieceModel, max_chunks: int = 500_000
) -> DataFrame:
    """Build a lookup table (`chunk`, `n`, `ids`) of the most frequent repeated chunks in `text`, segmenting each once.

    The table holds at most `max_chunks` chunks of at most `MAX_CHUNK_BYTES` each. Chunks with equal
    frequency are included or excluded together. The table can be persisted and reused for other corpora.
    """

    def count_chunks(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in record_batches:
            for row_slice in batches.slice_texts(batch["text"]):
                chunks = _split_into_chunks(batch["text"][row_slice])[0]
                counts = np.bincount(
                    chunks.indices.to_numpy(), minlength=len(chunks.dictionary)
                )
                yield pa.record_batch(
                    {"chunk": chunks.dictionary.cast(pa.binary()), "n": counts}
                )

    texts_df = docs.select(batches.sanitize_text("text").alias("text"))
    partial_counts_df = texts_df.mapInArrow(
        count_chunks, "chunk BINARY, n BIGINT"
    ).filter(F.length("chunk") <= MAX_CHUNK_BYTES)
    repeated_df = materialize(
        partial_counts_df.groupBy("chunk").agg(F.sum("n").alias("n")).filter("n > 1")
    )
    # Cap frequencies at one million to bound the size of the histogram.
    frequency = F.least("n", F.lit(1_000_000))
    total_chunks, min_frequency = 0, None
    for n, num_chunks in sorted(
        repeated_df.groupBy(frequency).count().collect(), reverse=True
    ):
        if (total_chunks := total_chunks + num_chunks) <= max_chunks:
            min_frequency = n
    frequent_df = repeated_df.filter(frequency >= F.lit(min_frequency))
    return frequent_df.withColumn(
        "ids", batches.apply_arrow_udf(model.segment, "ARRAY<INT>", "chunk")
    )


def encode_documents(
    docs: DataFrame,
    model: PieceModel,
    max_chunks: int = 500_000,
    with_decoded: bool = False,
) -> DataFrame:
    """Add `token_ids` and `n_tokens`, exactly matching SentencePiece's encoding of the full `text` without BOS/EOS ids.

    The result of `build_chunk_table` is sent to every task. A chunk missing from it is segmented once per
    batch in which it occurs, so `max_chunks` only affects performance. `with_decoded` also adds the text of
    the ids as `decoded`, avoiding the second Python worker that `PieceModel.decode` would need.

    A null or empty text has no ids. Duplicate rows get identical results, empty input produces empty
    output, and existing columns with the same names as the output columns are replaced.
    """
    chunk_table = (
        build_chunk_table(docs, model, max_chunks).select("chunk", "ids").toArrow()
    )
    cached_chunks = chunk_table["chunk"].combine_chunks().cast(pa.large_binary())
    cached_ids = chunk_table["ids"].combine_chunks().cast(pa.list_(pa.int32()))

    def encode(texts: pa.Array) -> pa.Array:
        chunks, chunk_offsets = _split_into_chunks(texts)
        cache_indices = pc.index_in(chunks.dictionary, cached_chunks)
        is_missing = cache_indices.is_null().to_numpy(zero_copy_only=False)
        ids = pa.concat_arrays(
            [
                cached_ids.take(cache_indices.drop_null()),
                model.segment(chunks.dictionary.filter(is_missing)),
            ]
        )
        chunk_to_row = np.argsort(np.argsort(is_missing, kind="stable"))
        ids_by_position = ids.take(chunk_to_row[chunks.indices.to_numpy()])
        offsets = ids_by_position.offsets.to_numpy()[chunk_offsets]
        token_ids = batches.build_list_array(ids_by_position.flatten(), offsets)
        fields = {
            "token_ids": token_ids,
            "n_tokens": pa.array(np.diff(offsets), pa.int64()),
        }
        fields |= {"decoded": model.decode_lists(token_ids)} if with_decoded else {}
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))

    return_type = "token_ids ARRAY<INT>, n_tokens BIGINT" + (
        ", decoded STRING" if with_decoded else ""
    )
    return with_struct_fields(docs, batches.apply_text_udf(encode, return_type, "text"))
