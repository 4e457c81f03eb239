"""Document fingerprinting with closed syncmers (Edgar, 2021).

A k-mer (substring of k characters) is an anchor if its s-mer with the smallest hash is its first or
last. Selection is context-independent, so a copied passage has the same anchors wherever it appears,
and any passage of 2k - s - 1 characters contains at least one.

A fingerprint is the Base64-encoded sequence of a text's anchors. Each anchor takes five bytes for
the hash and one for the distance from the previous anchor.
"""

import base64
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamgauge.llm import batches
from streamgauge.llm.rows import with_struct_fields

_HASH_BITS = 40
_ANCHOR_BYTES, _ANCHOR_CHARACTERS = 6, 8
# Small enough for a slice to stay in the CPU cache across multiple passes.
_SLICE_BYTES = 256 << 10
# Odd 32-bit and 64-bit hash multipliers derived from the golden ratio.
_MIX_32 = np.uint32(0x9E3779B1)
_MIX_64 = np.uint64(0x9E3779B97F4A7C15)


def hash_substrings(code_points: np.ndarray, size: int) -> np.ndarray:
    """Compute a 32-bit hash of each sliding window of `size` code points."""
    num_windows = max(len(code_points) - size + 1, 0)
    hashes = np.ones(num_windows, np.uint32)
    for offset in range(size):
        hashes += code_points[offset : offset + num_windows]
        hashes *= _MIX_32
    hashes ^= hashes >> 15
    return hashes * _MIX_32


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def _unpack_fingerprints(
    fingerprints: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Decode `fingerprints` into the row index, position and hash of every anchor."""
    data, offsets = batches.flatten_to_bytes(fingerprints)
    offsets = offsets // _ANCHOR_CHARACTERS
    packed = np.zeros((offsets[-1], 8), np.uint8)
    packed[:, :_ANCHOR_BYTES] = np.frombuffer(base64.b64decode(data), np.uint8).reshape(
        -1, _ANCHOR_BYTES
    )
    records = packed.view("<i8").ravel()
    rows = np.repeat(np.arange(len(fingerprints)), np.diff(offsets))
    cumulative_gaps = batches.lengths_to_offsets(records >> _HASH_BITS)
    return (
        rows,
        cumulative_gaps[1:] - cumulative_gaps[offsets[rows]],
        records & ((1 << _HASH_BITS) - 1),
    )


@dataclass(frozen=True)
class Syncmers:
    """Selects anchors of `k` code points by their s-mers, at a density of about 2 per `k - s + 1` positions."""

    k: int = 32
    s: int = 5

    def __post_init__(self):
        if not 0 < self.s < self.k <= self.s + 255:
            raise ValueError("k must exceed s by 1 to 255, and s must be positive")

    def fingerprint(self, text: Column | str) -> Column:
        """Compute a deterministic fingerprint of the full text.

        A null or empty text has an empty fingerprint. A text too short to contain an anchor is hashed as one anchor.
        If the smallest s-mer occurs several times in a k-mer, one occurrence at either end is enough.
        """
        return batches.apply_text_udf(self._fingerprints, "STRING", text, _SLICE_BYTES)

    def _anchors(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        code_points, offsets = batches.to_code_points(texts)
        smer_hashes = hash_substrings(code_points, self.s)
        last_offset = self.k - self.s
        min_hashes = _sliding_minimum(smer_hashes, last_offset + 1)
        starts = np.flatnonzero(
            (smer_hashes[: len(min_hashes)] == min_hashes)
            | (smer_hashes[last_offset:] == min_hashes)
        )
        rows = np.searchsorted(offsets, starts, side="right") - 1
        in_bounds = starts + self.k <= offsets[rows + 1]
        starts, rows = starts[in_bounds], rows[in_bounds]
        hashes = np.zeros(len(starts), np.uint64)
        for offset in (*range(0, last_offset, self.s), last_offset):
            hashes = (hashes ^ (hashes >> 32) ^ smer_hashes[starts + offset]) * _MIX_64

        anchorless_rows = np.flatnonzero(
            (np.bincount(rows, minlength=len(texts)) == 0) & (np.diff(offsets) > 0)
        )
        text_hashes = [
            xxhash.xxh3_64_intdigest(text.encode())
            for text in texts.take(anchorless_rows).to_pylist()
        ]
        insert_at = np.searchsorted(rows, anchorless_rows)
        hashes = np.insert(hashes, insert_at, np.array(text_hashes, np.uint64)) >> (
            64 - _HASH_BITS
        )
        return (
            np.insert(rows, insert_at, anchorless_rows),
            np.insert(starts - offsets[rows], insert_at, 0),
            hashes.astype(np.int64),
        )

    def _fingerprints(self, texts: pa.Array) -> pa.Array:
        rows, positions, hashes = self._anchors(texts)
        gaps = np.where(
            np.diff(rows, prepend=-1) == 0, np.diff(positions, prepend=0), positions
        )
        packed = (
            (gaps << _HASH_BITS | hashes)
            .astype("<i8")
            .view(np.uint8)
            .reshape(-1, 8)[:, :_ANCHOR_BYTES]
        )
        offsets = batches.lengths_to_offsets(
            np.bincount(rows, minlength=len(texts)) * _ANCHOR_CHARACTERS
        )
        encoded = np.frombuffer(base64.b64encode(packed.tobytes()), np.uint8)
        return batches.bytes_to_strings(encoded, offsets).cast(pa.string())

    def shared_passages(self, first: Column | str, second: Column | str) -> Column:
        """Return the passages two fingerprinted texts share, as an array of (start, other_start, length) in code points.

        The n-th occurrence of an anchor in one text is matched with its n-th occurrence in the other,
        and overlapping matches with the same shift are merged. The reported length is at least `k`,
        even if the whole text is shorter. A null fingerprint has no matches.
        """

        def find_passages(left: pa.Array, right: pa.Array) -> pa.Array:
            rows, starts, other_starts = _matches(
                _unpack_fingerprints(left), _unpack_fingerprints(right)
            )
            order = np.lexsort((starts, other_starts - starts, rows))
            rows, starts, shifts = (
                rows[order],
                starts[order],
                (other_starts - starts)[order],
            )
            same_run = (
                (np.diff(rows) == 0)
                & (np.diff(shifts) == 0)
                & (np.diff(starts) <= self.k)
            )
            run_starts, run_ends = (
                np.flatnonzero(~np.insert(same_run, index, False)[: len(rows)])
                for index in (0, len(same_run))
            )
            fields = [
                starts[run_starts],
                starts[run_starts] + shifts[run_starts],
                starts[run_ends] + self.k - starts[run_starts],
            ]
            passages = pa.StructArray.from_arrays(
                fields, ["start", "other_start", "length"]
            )
            return batches.build_list_array(
                passages,
                batches.lengths_to_offsets(
                    np.bincount(rows[run_starts], minlength=len(left))
                ),
            )

        return_type = (
            "ARRAY<STRUCT<start: BIGINT, other_start: BIGINT, length: BIGINT>>"
        )
        return batches.apply_arrow_udf(
            find_passages,
            return_type,
            *(F.coalesce(side, F.lit("")) for side in (first, second))
        )


def _matches(
    left: tuple[np.ndarray, ...], right: tuple[np.ndarray, ...]
) -> tuple[np.ndarray, ...]:
    """Return the row index and both positions of each pair of equal anchors, matching each anchor at most once."""
    (left_keys, left_positions), (right_keys, right_positions) = _sort_by_hash(
        *left
    ), _sort_by_hash(*right)
    occurrence = np.arange(len(left_keys)) - np.searchsorted(left_keys, left_keys)
    right_indices = np.searchsorted(right_keys, left_keys) + occurrence
    is_match = np.append(right_keys, -1).take(right_indices, mode="clip") == left_keys
    return (
        left_keys[is_match] >> _HASH_BITS,
        left_positions[is_match],
        right_positions[right_indices[is_match]],
    )


def _sort_by_hash(
    rows: np.ndarray, positions: np.ndarray, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    keys = rows << _HASH_BITS | hashes
    order = np.argsort(keys, kind="stable")
    return keys[order], positions[order]


def jaccard_similarity(first: Column | str, second: Column | str) -> Column:
    """Compute the multiset Jaccard similarity of the anchors in two fingerprints.

    A null fingerprint is treated as empty, and two empty fingerprints have similarity 1.0.
    """

    def compute_jaccard(left: pa.Array, right: pa.Array) -> pa.Array:
        intersection_size = np.bincount(
            _matches(_unpack_fingerprints(left), _unpack_fingerprints(right))[0],
            minlength=len(left),
        )
        union_size = (
            sum(
                pc.binary_length(side).to_numpy() // _ANCHOR_CHARACTERS
                for side in (left, right)
            )
            - intersection_size
        )
        return pa.array(
            np.where(union_size > 0, intersection_size / np.maximum(union_size, 1), 1.0)
        )

    return batches.apply_arrow_udf(
        compute_jaccard,
        "DOUBLE",
        *(F.coalesce(side, F.lit("")) for side in (first, second))
    )


def extract_anchors(fingerprint: Column | str) -> Column:
    """Decode a fingerprint into an array of (position, anchor). Explode it to build an inverted index for joins."""

    def decode_anchors(fingerprints: pa.Array) -> pa.Array:
        rows, positions, hashes = _unpack_fingerprints(fingerprints)
        anchors = pa.StructArray.from_arrays(
            [positions, hashes], ["position", "anchor"]
        )
        return batches.build_list_array(
            anchors,
            batches.lengths_to_offsets(np.bincount(rows, minlength=len(fingerprints))),
        )

    return_type = "ARRAY<STRUCT<position: BIGINT, anchor: BIGINT>>"
    return batches.apply_arrow_udf(
        decode_anchors, return_type, F.coalesce(fingerprint, F.lit(""))
    )


def fingerprint_documents(
    docs: DataFrame, syncmers: Syncmers = Syncmers()
) -> DataFrame:
    """Add a `fingerprint` column computed from `text`; see `Syncmers.fingerprint`.

    Rows are processed independently, so duplicate rows get identical results and empty input produces
    empty output. An existing `fingerprint` column is replaced. No shuffle is required.
    """
    return with_struct_fields(
        docs, F.struct(syncmers.fingerprint("text").alias("fingerprint"))
    )
