"""Near-duplicate detection with SimHash, using pivot distance tables to prune candidate pairs.

By the triangle inequality, the Hamming distance between two fingerprints is at least the difference
between their distances to any pivot. A pair is pruned if the largest difference between its rows in
the pivot table exceeds the threshold, and the remaining pairs are verified by exact Hamming distance.

Pivot distances cluster too tightly around 32 to also serve as a partition key. Instead, the bits are
split into blocks: near-duplicate fingerprints match in all but a few blocks, so they land in a cell
(bucket) keyed by the blocks they share (Manku et al., 2007). Neither step introduces false negatives.
"""

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamgauge.llm import batches
from streamgauge.llm.components import connected_components, union_components
from streamgauge.llm.rows import (
    KEY_COLUMNS,
    pack_with_key,
    deduplicate_by_key,
    unpack_rows,
)
from streamgauge.operators.lookup import lookup_join, salted_join
from streamgauge.storage.scratch import materialize

FINGERPRINT_BITS = 64
SEED = 42
PIVOTS = np.random.default_rng(SEED).integers(
    0, 1 << FINGERPRINT_BITS, 32, dtype=np.uint64
)

# Blocks are added until a cell holds about `_USUAL_CELL` unrelated fingerprints, subject to `_MAX_TABLES`.
_USUAL_CELL, _MAX_TABLES = 64, 256
_ROWS_PER_CHUNK = 100_000
_SHINGLES_PER_CHUNK = 1 << 16
# The key columns alone can't distinguish a null id from the maximum long value.
_RANK_COLUMNS = ("unnamed", *KEY_COLUMNS)


def _compute_simhash(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[start:] for start in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, itertools.repeat(SEED)), "<u8"
    )
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_CHUNK):
        bits = np.unpackbits(
            hashes[start : start + _SHINGLES_PER_CHUNK].view(np.uint8),
            bitorder="little",
        )
        bit_counts += bits.reshape(-1, FINGERPRINT_BITS).sum(axis=0, dtype=np.uint32)
    return np.packbits(2 * bit_counts > len(hashes), bitorder="little").tobytes()


def fingerprint(text: Column | str, shingle_words: int = 4) -> Column:
    """Compute the SimHash of the full text as a long, by majority vote over the shingles' XXH64 hash bits.

    Only A-Z are lowercased, and words are split on ASCII whitespace. Repeated shingles count each time.
    A text shorter than `shingle_words` forms a single shingle. A null text or one with no words returns 0.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        packed = b"".join(
            _compute_simhash(text, shingle_words)
            for text in texts.cast(pa.large_binary()).to_pylist()
        )
        return pa.array(np.frombuffer(packed, "<i8"))

    return batches.apply_text_udf(compute_fingerprints, "BIGINT", text)


def build_cell_masks(max_distance: int, num_fingerprints: int) -> list[int]:
    """Build bit masks such that any two fingerprints within `max_distance` match under at least one mask."""
    num_blocks = max_distance + 1
    while (
        num_fingerprints
        > _USUAL_CELL
        * 2 ** (FINGERPRINT_BITS * (num_blocks - max_distance) / num_blocks)
        and math.comb(num_blocks + 1, max_distance) <= _MAX_TABLES
    ):
        num_blocks += 1
    block_masks = [
        sum(1 << bit for bit in range(block, FINGERPRINT_BITS, num_blocks))
        for block in range(num_blocks)
    ]
    masks = map(sum, itertools.combinations(block_masks, num_blocks - max_distance))
    return np.array(list(masks), np.uint64).view(np.int64).tolist()


def _assign_cells(
    fingerprints: DataFrame, max_distance: int, tile_rows: int
) -> DataFrame:
    """Return one row for each fingerprint and `cell` it belongs to.

    To limit skew, a cell with more than `tile_rows` rows is split into parts, and each pair of parts becomes a cell.
    """
    masks = build_cell_masks(max_distance, fingerprints.count())
    cell_keys = (
        F.xxhash64(F.lit(table), F.col("fingerprint").bitwiseAND(mask))
        for table, mask in enumerate(masks)
    )
    members_df = fingerprints.select(
        "fingerprint", F.explode(F.array(*cell_keys)).alias("cell")
    )
    num_parts = F.ceil(F.count("*") / tile_rows)
    skewed_cells_df = materialize(
        members_df.groupBy("cell").agg(num_parts.alias("parts")).filter("parts > 1")
    )
    members_df = salted_join(
        members_df, skewed_cells_df, ["cell"], "parts", ["fingerprint"], how="left"
    ).fillna({"parts": 1})
    members_df = members_df.withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    )
    part_id = F.pmod(F.xxhash64("fingerprint"), F.col("parts"))
    tile_key = F.xxhash64(
        "cell", F.least(part_id, "other"), F.greatest(part_id, "other")
    )
    return members_df.select(tile_key.alias("cell"), "fingerprint")


def _rebatch_by_cell(record_batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Regroup batches sorted by cell into (cell, fingerprint) matrices, keeping each cell in one matrix."""
    buffer = np.zeros((0, 2), np.int64)
    for batch in record_batches:
        buffer = np.concatenate(
            [buffer, np.column_stack([batch["cell"], batch["fingerprint"]])]
        )
        if len(buffer) >= _ROWS_PER_CHUNK:
            last_cell_start = np.searchsorted(buffer[:, 0], buffer[-1, 0])
            yield buffer[:last_cell_start]
            buffer = buffer[last_cell_start:]
    yield buffer


def find_links_within_cells(
    cells: np.ndarray, fingerprints: np.ndarray, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return (fingerprint, root) edges spanning the near-duplicate pairs within cells, at most one per fingerprint."""
    unique_values, value_indices = np.unique(fingerprints, return_inverse=True)
    bits = unique_values.view(np.uint64)
    pivot_table = np.bitwise_count(bits[:, None] ^ PIVOTS).astype(np.int8)
    order = np.lexsort((pivot_table[value_indices, 0], cells))
    cells = cells[order]
    value_indices = value_indices[order]
    first_pivot = pivot_table[value_indices, 0]
    roots = np.arange(len(unique_values))

    # Each cell is sorted by first-pivot distance, so a row is finished once the row `gap` ahead is out of range.
    rows = np.arange(len(value_indices))
    for gap in itertools.count(1):
        rows = rows[rows + gap < len(value_indices)]
        rows = rows[
            (cells[rows + gap] == cells[rows])
            & (first_pivot[rows + gap] - first_pivot[rows] <= max_distance)
        ]
        if not len(rows):
            break
        pairs = np.stack([value_indices[rows], value_indices[rows + gap]])
        pairs = pairs[:, roots[pairs[0]] != roots[pairs[1]]]
        pairs = pairs[
            :,
            np.abs(pivot_table.take(pairs[0], 0) - pivot_table.take(pairs[1], 0)).max(
                axis=1
            )
            <= max_distance,
        ]
        roots = union_components(
            roots,
            *pairs[
                :, np.bitwise_count(bits[pairs[0]] ^ bits[pairs[1]]) <= max_distance
            ],
        )
    non_roots = np.flatnonzero(roots != np.arange(len(unique_values)))
    return unique_values[non_roots], unique_values[roots[non_roots]]


def cluster_fingerprints(
    fingerprints: DataFrame, max_distance: int, tile_rows: int = 1_024
) -> DataFrame:
    """Add `root`, the smallest fingerprint in each connected component, to a table of distinct `fingerprint` values."""
    if not 0 <= max_distance < FINGERPRINT_BITS:
        raise ValueError(f"max_distance must be from 0 to {FINGERPRINT_BITS - 1}")

    def find_edges(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for members in _rebatch_by_cell(record_batches):
            yield pa.record_batch(
                list(find_links_within_cells(*members.T, max_distance)), ["a", "b"]
            )

    cells_df = _assign_cells(
        fingerprints.select("fingerprint"), max_distance, tile_rows
    )
    edges_df = (
        cells_df.repartition("cell")
        .sortWithinPartitions("cell")
        .mapInArrow(find_edges, "a BIGINT, b BIGINT")
    )
    roots_df = connected_components(edges_df).withColumnRenamed("node", "fingerprint")
    return fingerprints.join(roots_df, "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )


def _group_by_fingerprint(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> tuple[DataFrame, DataFrame]:
    """Return per-document `_RANK_COLUMNS` and fingerprints, and per-fingerprint `root`, `copies` and `first` rank."""
    id_is_null = F.col("row.doc_id").isNull().alias("unnamed")
    simhash = fingerprint("row.text", shingle_words)
    fingerprints_df = materialize(
        pack_with_key(docs).select(
            id_is_null, *KEY_COLUMNS, simhash.alias("fingerprint")
        )
    )
    distinct_df = fingerprints_df.groupBy("fingerprint").agg(
        F.min(F.struct(*_RANK_COLUMNS)).alias("first"), F.count("*").alias("copies")
    )
    return fingerprints_df, cluster_fingerprints(materialize(distinct_df), max_distance)


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return the `doc_id`, `fingerprint` (16 hex digits) and `component_id` of each document.

    Documents are linked if their fingerprints differ in at most `max_distance` bits, and
    `component_id` is the smallest id in the connected component. Fingerprints are deduplicated
    before the search, and the text is never shuffled.

    Null, empty and blank texts have fingerprint 0 and are linked like any other. Duplicate rows
    are preserved. `component_id` is null only if every id in the component is null. Empty input
    produces empty output, and other columns are ignored.
    """
    fingerprints_df, clusters_df = _group_by_fingerprint(
        docs, shingle_words, max_distance
    )
    clusters_df = materialize(clusters_df)
    min_id = F.min(F.when(~F.col("first.unnamed"), F.col("first.id_key"))).alias(
        "component_id"
    )
    components_df = materialize(
        clusters_df.groupBy("root").agg(min_id, F.count("*").alias("members"))
    )
    labeled_df = salted_join(
        clusters_df, components_df, ["root"], "members", spread_by=["fingerprint"]
    )
    labeled_df = materialize(labeled_df.select("fingerprint", "copies", "component_id"))
    return lookup_join(
        fingerprints_df,
        labeled_df,
        "fingerprint",
        weight="copies",
        spread_by=KEY_COLUMNS,
    ).select(
        F.when(~F.col("unnamed"), F.col("id_key")).alias("doc_id"),
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep only the row with the smallest id in each `find_near_duplicate_groups` group, with all its columns.

    Ties on id are broken by the text hash and then by the remaining columns.
    """
    clusters_df = _group_by_fingerprint(docs, shingle_words, max_distance)[1]
    retained_keys_df = materialize(
        clusters_df.groupBy("root").agg(F.min("first").alias("first")).select("first.*")
    )
    return unpack_rows(
        deduplicate_by_key(pack_with_key(docs)).join(
            retained_keys_df, list(KEY_COLUMNS), "left_semi"
        )
    )
