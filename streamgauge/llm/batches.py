"""Helpers for running NumPy and Arrow code over a task's record batches in bounded memory."""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SLICE_BYTES = 8 << 20
# Fixed size added to each row, so that a slice of empty rows is bounded too.
_ROW_OVERHEAD_BYTES = 512


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split consecutive rows into slices whose total size exceeds `limit` by at most one row."""
    starts = np.flatnonzero(
        np.diff((np.cumsum(sizes) - sizes) // limit, prepend=-1)
    ).tolist()
    return map(slice, starts, [*starts[1:], len(sizes)])


def slice_texts(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Return slices of about `limit` bytes over `texts`, which must not contain nulls. A text is never split."""
    return slice_by_size(
        pc.binary_length(texts).to_numpy().astype(np.int64) + _ROW_OVERHEAD_BYTES, limit
    )


def sanitize_text(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def apply_arrow_udf(
    func: Callable[..., pa.Array], return_type: str, *columns: Column | str
) -> Column:
    """Apply `func` to `columns` as an Arrow UDF."""

    def process_batch(*arrays: pa.Array) -> pa.Array:
        return func(*arrays)

    return F.arrow_udf(process_batch, return_type)(*columns)


def apply_text_udf(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    text: Column | str,
    limit: int = SLICE_BYTES,
) -> Column:
    """Apply `func` to `sanitize_text(text)` as an Arrow UDF, in slices of about `limit` bytes."""

    def process_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[chunk]) for chunk in slice_texts(texts, limit)]
        )

    return apply_arrow_udf(process_slices, return_type, sanitize_text(text))


def sum_over_partitions(
    rows: DataFrame,
    summand: Callable[[pa.RecordBatch], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Sum the arrays that `summand` returns for each record batch of `rows`.

    Each task computes a partial sum and Spark aggregates these element-wise, so the driver collects
    one array of `shape` regardless of the number of tasks.
    """

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in batches:
            total += summand(batch)
        nonzero_indices = np.flatnonzero(total)
        yield pa.record_batch(
            {"cell": nonzero_indices, "value": total.ravel()[nonzero_indices]}
        )

    partial_sums_df = rows.mapInArrow(compute_partial_sums, "cell BIGINT, value DOUBLE")
    sums = partial_sums_df.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    total = np.zeros(shape)
    total.ravel()[sums["cell"].to_numpy()] = sums["value"].to_numpy()
    return total


def flatten_to_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of `strings` and their start offsets, followed by the final end offset."""
    compacted = pa.concat_arrays([strings]).cast(pa.large_binary())
    offsets = lengths_to_offsets(pc.binary_length(compacted).to_numpy())
    return (
        np.frombuffer(compacted.buffers()[2] or b"", np.uint8)[: offsets[-1]],
        offsets,
    )


def bytes_to_strings(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and offsets; the inverse of `flatten_to_bytes`."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64)),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def mask_first_n_per_group(group_ids: np.ndarray, count: int) -> np.ndarray:
    """Return a boolean mask of the first `count` elements of each group. `group_ids` must be sorted."""
    return np.arange(len(group_ids)) - np.searchsorted(group_ids, group_ids) < count


def build_list_array(
    values: pa.Array | np.ndarray, offsets: np.ndarray
) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def lists_to_matrix(lists: pa.Array, width: int) -> np.ndarray:
    """Convert lists of `width` numbers each to a matrix with one row per list."""
    return pc.list_flatten(lists).to_numpy().reshape(len(lists), width)


def to_code_points(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of `strings` and their offsets."""
    text = flatten_to_bytes(strings)[0].tobytes().decode()
    return np.frombuffer(text.encode("utf-32-le"), np.uint32), lengths_to_offsets(
        pc.utf8_length(strings).to_numpy()
    )


class WordIndex(NamedTuple):
    """Dictionary-encoded words: for each occurrence, the row of its text and its index into `distinct`."""

    rows: np.ndarray
    codes: np.ndarray
    distinct: pa.Array


def build_word_index(word_lists: pa.Array) -> WordIndex:
    """Index the non-empty strings in `word_lists`."""
    words = pc.list_flatten(word_lists)
    non_empty = pc.greater(pc.binary_length(words), 0)
    encoded = words.filter(non_empty).dictionary_encode()
    return WordIndex(
        pc.list_parent_indices(word_lists).filter(non_empty).to_numpy(),
        encoded.indices.to_numpy(),
        encoded.dictionary,
    )


def tokenize_on_whitespace(texts: pa.Array) -> WordIndex:
    """Split `texts` into tokens on ASCII whitespace."""
    return build_word_index(pc.ascii_split_whitespace(texts))


def tokenize_letter_runs(texts: pa.Array) -> WordIndex:
    """Split `texts` into lowercase runs of letters and combining marks."""
    tokens = tokenize_on_whitespace(texts)
    # The regex split is the bottleneck, so run it only once per distinct token.
    letter_runs = build_word_index(
        pc.split_pattern_regex(pc.utf8_lower(tokens.distinct), r"[^\pL\pM]+")
    )
    runs_by_token = build_list_array(
        letter_runs.codes,
        lengths_to_offsets(
            np.bincount(letter_runs.rows, minlength=len(tokens.distinct))
        ),
    )
    occurrences = runs_by_token.take(tokens.codes)
    rows = tokens.rows[pc.list_parent_indices(occurrences).to_numpy()]
    return WordIndex(rows, occurrences.flatten().to_numpy(), letter_runs.distinct)
