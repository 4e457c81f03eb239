"""Approximate nearest neighbour search by cosine similarity over a tree of learned partitions.

Every node has a router (see `routing`), trained in a single task on a bounded sample of the node's vectors.
A node with too many vectors is split, and its partitions become child nodes. Any other node is a leaf, called a
cell, whose partitions are searched. The tree therefore grows with the table while partition size stays stable.

A query first searches its most probable cell. The distance to the k-th neighbour found there becomes its search
radius, and it then probes every other cell and partition that the routers estimate to be within that radius.
A query in a dense cluster thus probes one or two partitions, while an outlier probes many. Candidates are scored
exactly, using the original vectors.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streamgauge.llm import batches
from streamgauge.llm.routing import Router, train_router, l2_normalize
from streamgauge.operators.lookup import lookup_join
from streamgauge.storage.scratch import materialize

_NODES_SCHEMA = "node STRING, size BIGINT, is_cell BOOLEAN, router BINARY"
_CANDIDATES_SCHEMA = "query_id BIGINT, vec_id BIGINT, score DOUBLE, cell STRING, radius DOUBLE, compared BIGINT"

# Maximum number of cosine similarities that a task holds in memory at once.
_MAX_COSINES_PER_BLOCK = 4_000_000
# Rounding error allowed for a matrix product. Candidates within this margin of the k-th score are rescored.
_ROUNDING_TOLERANCE = 1e-9
# A node at this depth becomes a cell regardless of size: its vectors are too similar for a router to separate.
_MAX_DEPTH = 8
# Caps a query's initial search radius at this multiple of the typical neighbour distance in its cell.
_INITIAL_RADIUS_FACTOR = 1.5


def filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Return `vec_id`, `embedding` cast to doubles, and the root `node` for each row that is valid for search.

    Drops rows with a null id, and vectors that are null, all zero, or contain a null or non-finite value.
    Deduplicates by id, keeping the smallest vector in array order. Each dimensionality has its own root node.
    """
    typed_df = vectors.select(
        F.col("vec_id").cast("bigint"), F.col("embedding").cast("array<double>")
    )
    is_finite = F.forall(
        "embedding", lambda value: F.coalesce(F.abs(value) < float("inf"), F.lit(False))
    )
    valid_df = typed_df.filter(
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    )
    deduped_df = valid_df.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    return deduped_df.withColumn("node", F.size("embedding").cast("string"))


def _to_embedding_matrix(table: pa.Table) -> np.ndarray:
    return batches.lists_to_matrix(
        table["embedding"].combine_chunks(), len(table["embedding"][0])
    )


def _rowwise_cosine_similarity(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute the cosine similarity of corresponding rows. Identical pairs give bitwise identical results."""
    # Scaling by a power of two is exact and keeps the squares from overflowing.
    left, right = (
        np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
        for matrix in (left, right)
    )
    return (left * right).sum(axis=1) / (
        np.sqrt((left * left).sum(axis=1)) * np.sqrt((right * right).sum(axis=1))
    )


@dataclass(frozen=True)
class _Node:
    """Task-local view of a node, including a `block` of its vectors when it is being searched."""

    name: str
    is_cell: bool
    router: Router
    block: pa.Table

    def with_destinations(self, table: pa.Table, parts: np.ndarray) -> pa.Table:
        """Set each row's `node` to the child node for its partition in `parts`. Rows in a cell keep their node."""
        names = pa.array(
            [
                self.name if self.is_cell else f"{self.name}/{part}"
                for part in range(self.router.parts)
            ]
        )
        return table.set_column(
            table.column_names.index("node"), "node", names.take(parts)
        )


class _TopKCandidates:
    """Tracks the `k` nearest vectors seen so far for each query in a batch, excluding self-matches."""

    def __init__(self, queries: pa.Table, k: int):
        self.query_ids = queries["vec_id"].to_numpy()
        self.vectors = _to_embedding_matrix(queries)
        self.units = l2_normalize(self.vectors)
        self.compared = np.zeros(len(queries), np.int64)
        self.ids = np.zeros((len(queries), k), np.int64)
        self.scores = np.full((len(queries), k), -np.inf)

    def compare(
        self, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray
    ) -> None:
        """Score `queries`, given as row indices, against all `vectors` and update their top k."""
        k = self.ids.shape[1]
        unit_vectors = l2_normalize(vectors)
        self.compared[queries] += len(ids)
        for batch in (
            queries[batch_slice]
            for batch_slice in batches.slice_by_size(
                np.full(len(queries), len(ids)), _MAX_COSINES_PER_BLOCK
            )
        ):
            approx_scores = self.units[batch] @ unit_vectors.T
            approx_scores[self.query_ids[batch, None] == ids] = -2
            kth_score = np.partition(
                np.column_stack([approx_scores, self.scores[batch]]), -k, axis=1
            )[:, [-k]]
            rows, columns = np.nonzero(
                approx_scores >= np.maximum(kth_score, -1) - _ROUNDING_TOLERANCE
            )
            chunks = batches.slice_by_size(
                np.full(len(rows), vectors.shape[1]), _MAX_COSINES_PER_BLOCK
            )
            exact_scores = (
                _rowwise_cosine_similarity(
                    self.vectors[batch[rows[chunk]]], vectors[columns[chunk]]
                )
                for chunk in chunks
            )
            scores = np.concatenate([self.scores[batch].ravel(), *exact_scores])
            candidate_ids, rows = np.append(self.ids[batch], ids[columns]), np.append(
                np.arange(len(batch)).repeat(k), rows
            )
            order = np.lexsort((candidate_ids, -scores, rows))
            top_k_idx = order[batches.mask_first_n_per_group(rows[order], k)].reshape(
                -1, k
            )
            self.ids[batch], self.scores[batch] = (
                candidate_ids[top_k_idx],
                scores[top_k_idx],
            )

    def radii(self) -> np.ndarray:
        """Return each query's unit-vector distance to its k-th neighbour, or infinity if it has fewer than k."""
        return np.sqrt(np.maximum(2 - 2 * self.scores[:, -1], 0))


def _assign_vectors(vectors: pa.Table, node: _Node) -> pa.Table:
    parts = node.router.gaps(l2_normalize(_to_embedding_matrix(vectors))).argmin(axis=1)
    part_in_cell = (
        pa.array(parts, pa.int32())
        if node.is_cell
        else pa.nulls(len(parts), pa.int32())
    )
    return node.with_destinations(vectors, parts).append_column("part", part_in_cell)


def _route_queries(queries: pa.Table, node: _Node) -> pa.Table:
    if node.is_cell:
        return queries
    gaps = node.router.gaps(l2_normalize(_to_embedding_matrix(queries)))
    rows, parts = np.nonzero(node.router.within(gaps, queries["radius"].to_numpy()))
    return node.with_destinations(queries.take(rows), parts)


def _search_cell(queries: pa.Table, cell: _Node, k: int) -> pa.Table:
    ids = cell.block["vec_id"].to_numpy()
    parts = cell.block["part"].to_numpy()
    vectors = _to_embedding_matrix(cell.block)
    # Among duplicate vectors only the k smallest ids can rank. Keep one extra in case the query is one of them.
    duplicate_groups = np.unique(
        vectors.view(f"V{vectors.strides[0]}").ravel(), return_inverse=True
    )[1]
    order = np.lexsort((ids, duplicate_groups))
    candidate_idx = order[
        batches.mask_first_n_per_group(duplicate_groups[order], k + 1)
    ]
    top_k = _TopKCandidates(queries, k)

    def probe_partitions(probe_mask: np.ndarray) -> None:
        for part in np.intersect1d(
            parts[candidate_idx], np.flatnonzero(probe_mask.any(axis=0))
        ):
            member_idx = candidate_idx[parts[candidate_idx] == part]
            top_k.compare(
                np.flatnonzero(probe_mask[:, part]),
                ids[member_idx],
                vectors[member_idx],
            )

    # Probe enough of the most probable partitions to cover k other vectors, then the rest within the resulting radius.
    gaps = cell.router.gaps(top_k.units)
    ranking = np.argsort(gaps, axis=1, kind="stable")
    part_sizes = np.bincount(parts[candidate_idx], minlength=cell.router.parts)[ranking]
    initial_mask = np.take_along_axis(
        np.cumsum(part_sizes, axis=1) - part_sizes <= k,
        np.argsort(ranking, axis=1),
        axis=1,
    )
    probe_partitions(initial_mask)
    radii = np.minimum(
        top_k.radii(),
        queries["radius"]
        .fill_null(_INITIAL_RADIUS_FACTOR * cell.router.spacing)
        .to_numpy(),
    )
    probe_partitions(cell.router.within(gaps, radii) & ~initial_mask)

    rows, ranks = np.nonzero(np.isfinite(top_k.scores))
    result_cols = {
        "query_id": top_k.query_ids[rows],
        "vec_id": top_k.ids[rows, ranks],
        "score": top_k.scores[rows, ranks],
    }
    metadata_cols = {"cell": pa.repeat(cell.name, len(rows)), "radius": radii[rows]}
    return pa.table(
        result_cols | metadata_cols | {"compared": top_k.compared[rows] * (ranks == 0)}
    )


def _apply_per_node(
    input_df: DataFrame,
    nodes: DataFrame,
    func: Callable[[pa.Table, _Node], pa.Table],
    schema: str,
    block_rows: int,
    vectors: DataFrame | None = None,
) -> DataFrame:
    """Apply `func` to each block of a node's rows in `input_df`, paired with each block of its `vectors` if given."""

    def explode_block_ids(block_col: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(f"{block_col}s") - 1)).alias(
            block_col
        )

    def salt_and_replicate(
        df: DataFrame, count_col: str, salt_col: str, replica_col: str
    ) -> DataFrame:
        joined_df = lookup_join(
            df,
            grid_df.select("node", count_col, f"{salt_col}s", f"{replica_col}s"),
            "node",
            count_col,
            ["vec_id"],
        )
        return joined_df.select(
            *df.columns,
            F.pmod(F.xxhash64("vec_id"), F.col(f"{salt_col}s")).alias(salt_col),
            explode_block_ids(replica_col),
        )

    block_counts = {
        "visitor_blocks": F.ceil(F.col("count") / block_rows),
        "vector_blocks": (
            F.lit(1).cast("bigint")
            if vectors is None
            else F.ceil(F.col("size") / block_rows)
        ),
    }
    grid_df = materialize(
        input_df.groupBy("node").count().join(nodes, "node").withColumns(block_counts)
    )
    node_blocks_df = grid_df.select("*", explode_block_ids("visitor_block"))
    node_blocks_df = node_blocks_df.select(
        "node", "is_cell", "router", "visitor_block", explode_block_ids("vector_block")
    )
    if vectors is not None:
        node_blocks_df = node_blocks_df.unionByName(
            salt_and_replicate(vectors, "size", "vector_block", "visitor_block"),
            allowMissingColumns=True,
        )
    input_cols = input_df.columns
    group_keys = ("node", "visitor_block", "vector_block")

    def process_cogroup(input_rows: pa.Table, node_rows: pa.Table) -> pa.Table:
        (node_info,), block = node_rows.filter(
            node_rows["router"].is_valid()
        ).to_pylist(), node_rows.filter(node_rows["router"].is_null())
        return func(
            input_rows.select(input_cols),
            _Node(
                node_info["node"],
                node_info["is_cell"],
                Router.loads(node_info["router"]),
                block,
            ),
        )

    input_blocks_df = salt_and_replicate(
        input_df, "count", "visitor_block", "vector_block"
    )
    return (
        input_blocks_df.groupBy(*group_keys)
        .cogroup(node_blocks_df.groupBy(*group_keys))
        .applyInArrow(process_cogroup, schema)
    )


def _rank_candidates(candidates: DataFrame, k: int) -> DataFrame:
    """Return the top `k` distinct candidates per query. A vector may appear repeatedly, always with the same score."""
    rank = F.dense_rank().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return (
        candidates.select("query_id", rank.alias("rank"), "vec_id", "score")
        .filter(F.col("rank") <= k)
        .distinct()
    )


@dataclass(frozen=True)
class PartitionIndex:
    """The valid `vectors` with their cell (`node`) and partition (`part`), the tree's `nodes`, and its maximum `depth`."""

    vectors: DataFrame
    nodes: DataFrame
    depth: int

    def search(self, queries: DataFrame, k: int, block_rows: int = 20_000) -> DataFrame:
        """Find the approximate `k` nearest neighbours of each query: `query_id`, one-based `rank`, `vec_id`, `score`.

        The score is the double-precision cosine similarity of the original vectors, and ties go to the smaller
        id. A query never matches its own id and is only compared with vectors of the same dimensionality. It
        gets fewer than `k` results only if no more exist. Queries are validated as in `build_index`, and
        invalid ones produce no rows.

        A task compares at most about `block_rows` vectors with as many queries. Larger cells are split into
        blocks on both the query and the vector side, without dropping any rows.
        """
        return _rank_candidates(self.shortlists(queries, k, block_rows), k)

    def shortlists(
        self, queries: DataFrame, k: int, block_rows: int = 20_000
    ) -> DataFrame:
        """Return each query's top `k` from every `cell` it probes. Summing `compared` gives its candidate count.

        A query may have no close neighbours in its home cell only because a partition boundary separates it from
        its cluster. The first pass over other cells therefore uses a capped radius, and the radius is expanded
        to the k-th neighbour's distance only if that pass also falls short.
        """

        def search_cells(routed_df: DataFrame) -> DataFrame:
            return _apply_per_node(
                routed_df,
                self.nodes,
                partial(_search_cell, k=k),
                _CANDIDATES_SCHEMA,
                block_rows,
                self.vectors,
            )

        def route_to_cells(df: DataFrame) -> DataFrame:
            for _ in range(self.depth):
                df = materialize(
                    _apply_per_node(
                        df,
                        self.nodes,
                        _route_queries,
                        df.schema.simpleString(),
                        block_rows,
                    )
                )
            return df

        valid_queries_df = materialize(filter_valid_vectors(queries))
        if not self.depth:
            return search_cells(valid_queries_df.withColumn("radius", F.lit(math.inf)))
        home_cells_df = route_to_cells(
            valid_queries_df.withColumn("radius", F.lit(0.0))
        ).withColumn("radius", F.lit(None).cast("double"))
        candidates_df = materialize(search_cells(home_cells_df))
        query_key = F.col("query_id").alias("vec_id")
        initial_radii_df = candidates_df.groupBy(query_key).agg(
            F.first("cell").alias("home"), F.min("radius").alias("radius")
        )
        candidates_df = candidates_df.union(
            materialize(
                search_cells(
                    route_to_cells(
                        valid_queries_df.join(initial_radii_df, "vec_id")
                    ).filter("node != home")
                )
            )
        )

        distance = F.sqrt(F.greatest(2 - 2 * F.col("score"), F.lit(0.0)))
        required_radii_df = (
            _rank_candidates(candidates_df, k)
            .filter(F.col("rank") == k)
            .select(query_key, distance.alias("radius"))
        )
        radii_df = required_radii_df.join(
            initial_radii_df.selectExpr("vec_id", "radius AS looked"), "vec_id"
        )
        unresolved_df = (
            valid_queries_df.join(radii_df, "vec_id", "left")
            .fillna({"radius": math.inf, "looked": 0.0})
            .filter("radius > looked")
        )
        return candidates_df.union(
            search_cells(route_to_cells(materialize(unresolved_df)))
        )


@dataclass(frozen=True)
class TreeConfig:
    """Sizing parameters for the partition tree.

    Each node has up to `parts` partitions, and a cell's partitions hold about `part_rows` distinct vectors each.
    Routers are trained on a sample of about `sample_rows` vectors.
    """

    parts: int = 64
    part_rows: int = 128
    sample_rows: int = 8_192

    def __post_init__(self):
        if self.parts < 2 or min(self.part_rows, self.sample_rows) < 1:
            raise ValueError(
                "a node needs two parts or more, and parts and samples need rows"
            )


def _train_node_routers(
    vectors: DataFrame, shape: TreeConfig, recall: float, seed: int, is_last_level: bool
) -> DataFrame:
    """Return one row per node in `vectors`, with a router trained on a sample of the node's distinct vectors."""

    def train_node(sample: pa.Table) -> pa.Table:
        (node,) = sample.select(["node", "size", "kinds"])[:1].to_pylist()
        required_parts = node.pop("kinds") / shape.part_rows
        is_cell = is_last_level or required_parts <= 2 * shape.parts
        num_parts = min(
            math.ceil(required_parts if is_cell else required_parts / shape.parts),
            shape.parts,
        )
        # Recall loss accumulates across levels, so internal nodes are allowed only half the loss of a cell.
        router = train_router(
            _to_embedding_matrix(sample.sort_by("draw")),
            num_parts,
            recall if is_cell else (1 + recall) / 2,
            seed,
        )
        return pa.Table.from_pylist(
            [node | {"is_cell": is_cell or router.parts == 1, "router": router.dumps()}]
        )

    hashed_df = vectors.withColumn("draw", F.xxhash64(F.lit(seed), "node", "embedding"))
    counts_df = materialize(
        hashed_df.groupBy("node").agg(
            F.count("*").alias("size"), F.count_distinct("draw").alias("kinds")
        )
    )
    sample_df = lookup_join(hashed_df, counts_df, "node", "size", ["vec_id"]).filter(
        F.pmod("draw", "kinds") < shape.sample_rows
    )
    return materialize(
        sample_df.drop("vec_id")
        .distinct()
        .groupBy("node")
        .applyInArrow(train_node, _NODES_SCHEMA)
    )


def build_index(
    vectors: DataFrame,
    recall: float = 0.95,
    shape: TreeConfig = TreeConfig(),
    seed: int = 0,
    block_rows: int = 20_000,
) -> PartitionIndex:
    """Build an index over `vectors` (`vec_id`, `embedding`) with a search recall of about `recall` or higher.

    Only rows that pass `filter_valid_vectors` are indexed. Each tree level requires one shuffle of the vectors,
    in blocks of about `block_rows`. Neither vectors nor routers are collected to the driver. Empty input yields
    an index that returns no results. Other columns are ignored.
    """
    pending_df = materialize(filter_valid_vectors(vectors))
    level_dfs = []
    assigned_dfs = []
    schema = "vec_id BIGINT, embedding ARRAY<DOUBLE>, node STRING, part INT"
    while not level_dfs or not level_dfs[-1].filter("NOT is_cell").isEmpty():
        level_dfs.append(
            _train_node_routers(
                pending_df,
                shape,
                recall,
                seed,
                is_last_level=len(level_dfs) == _MAX_DEPTH,
            )
        )
        routed_df = materialize(
            _apply_per_node(
                pending_df, level_dfs[-1], _assign_vectors, schema, block_rows
            )
        )
        assigned_dfs.append(routed_df.filter("part IS NOT NULL"))
        pending_df = routed_df.filter("part IS NULL").drop("part")
    return PartitionIndex(
        reduce(DataFrame.union, assigned_dfs),
        reduce(DataFrame.union, level_dfs),
        len(level_dfs) - 1,
    )
