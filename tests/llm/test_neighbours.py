import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from streamgauge.llm import queries, routing
from streamgauge.llm.neighbours import TreeConfig, build_index
from tests.llm.building import with_conflicting_columns


def table(spark, rows):
    return spark.createDataFrame(
        list(rows), "vec_id BIGINT, embedding ARRAY<DOUBLE>"
    ).repartition(3)


def make_clustered_vectors(num_clusters: int, cluster_size: int) -> np.ndarray:
    rng = np.random.default_rng(0)
    return np.repeat(
        rng.normal(size=(num_clusters, 16)), cluster_size, axis=0
    ) + 0.3 * rng.normal(size=(num_clusters * cluster_size, 16))


def make_embeddings_df(spark, vectors: np.ndarray):
    return spark.createDataFrame(
        pa.table({"vec_id": np.arange(len(vectors)), "embedding": list(vectors)})
    )


def compute_recall(hits: list, vectors: np.ndarray, step: int, first: int = 0) -> float:
    """Return recall@5 for query IDs from `first` onward, asserting that scores are exact cosine similarities."""
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = [row for row in hits if row.query_id >= first]
    assert all(
        math.isclose(
            row.score,
            unit_vectors[row.query_id] @ unit_vectors[row.vec_id],
            abs_tol=1e-12,
        )
        for row in hits
    )
    ground_truth = set()
    for query_ids in np.array_split(np.arange(first, len(unit_vectors), step), 10):
        nearest = np.argpartition(-unit_vectors[query_ids] @ unit_vectors.T, 6, axis=1)[
            :, :6
        ]
        ground_truth |= {
            (query_id, n)
            for query_id, row in zip(query_ids, nearest, strict=True)
            for n in row
            if n != query_id
        }
    assert len(hits) == len(ground_truth)
    return len(ground_truth & {(row.query_id, row.vec_id) for row in hits}) / len(
        ground_truth
    )


def mean_candidates_per_query(index, queries_df) -> float:
    return (
        index.shortlists(queries_df, 5)
        .agg(F.sum("compared") / F.count_distinct("query_id"))
        .first()[0]
    )


def test_graph_partitions_are_balanced_with_small_edge_cut():
    neighbours = routing.find_nearest_neighbours(
        routing.l2_normalize(make_clustered_vectors(12, 100)), 10
    )
    partition_ids = routing.partition_graph(neighbours, 6, np.random.default_rng(0))
    assert (
        np.bincount(partition_ids).max() <= 210
        and (partition_ids[neighbours] != partition_ids[:, None]).mean() < 0.15
    )


def test_few_probes_give_high_recall_on_clustered_data_regardless_of_block_size(spark):
    vectors = make_clustered_vectors(30, 100)
    df = table(spark, enumerate(vectors.tolist()))
    index = build_index(df, shape=TreeConfig(16, 188, 1_500))
    queries_df = df.filter("vec_id % 10 = 0")
    assert (
        index.vectors.count() == len(vectors)
        and mean_candidates_per_query(index, queries_df) <= len(vectors) / 4
    )
    single_block_hits, multi_block_hits = (
        sorted(index.search(queries_df, 5, block_rows).collect())
        for block_rows in (20_000, 100)
    )
    assert (
        compute_recall(multi_block_hits, vectors, step=10)
        >= compute_recall(single_block_hits, vectors, step=10)
        >= 0.95
    )
    # A block contains fewer close neighbours than its whole cell, so the search probes at least as far.
    assert all(
        multi_hit.score >= single_hit.score
        for multi_hit, single_hit in zip(
            multi_block_hits, single_block_hits, strict=True
        )
    )


def test_candidate_count_at_most_doubles_with_ten_times_the_rows(spark):
    candidates_by_depth = {}
    for num_clusters in (60, 600):
        vectors = make_clustered_vectors(num_clusters, 100)
        df = make_embeddings_df(spark, vectors)
        index = build_index(df)
        queries_df = df.filter("vec_id % 50 = 0")
        assert index.vectors.count() == len(vectors)
        assert (
            compute_recall(index.search(queries_df, 5).collect(), vectors, step=50)
            >= 0.9
        )
        candidates_by_depth[index.depth] = mean_candidates_per_query(index, queries_df)
    assert candidates_by_depth[1] <= 2 * candidates_by_depth[0]


def test_recall_for_outlier_queries_among_dense_clusters(spark):
    vectors = np.concatenate(
        [
            make_clustered_vectors(50, 400),
            np.random.default_rng(1).normal(size=(400, 16)),
        ]
    )
    df = make_embeddings_df(spark, vectors)
    hits = build_index(df).search(df.filter("vec_id % 10 = 0"), 5).collect()
    assert (
        compute_recall(hits, vectors, step=10, first=20_000) >= 0.9
        and compute_recall(hits, vectors, step=10) >= 0.9
    )


def test_search_only_matches_vectors_of_same_dimension(spark):
    rows_2d = [(-1, [1.0, 0.0]), (-2, [1.0, 1.0])]
    df = table(spark, [*enumerate(make_clustered_vectors(6, 100).tolist()), *rows_2d])
    index = build_index(df, shape=TreeConfig(parts=2, part_rows=100))
    assert index.depth == 1 and index.vectors.count() == 602
    assert sorted(
        row[:3] for row in index.search(df.filter("vec_id < 0"), 5).collect()
    ) == [(-2, 1, -1), (-1, 1, -2)]


def test_recall_on_sample_data(spark, sample_data):
    rows = (
        spark.read.parquet(f"{sample_data}/embeddings.parquet")
        .orderBy("vec_id")
        .collect()
    )
    hits = queries.nearest_embeddings(spark, sample_data).collect()
    assert (
        compute_recall(hits, np.array([row.embedding for row in rows]), step=50) >= 0.9
    )


def test_breaks_ties_between_duplicates_by_smallest_id(spark):
    vectors = make_clustered_vectors(4, 100)
    vectors[::3] = vectors[0]
    df = table(spark, enumerate(vectors.tolist()))
    hits = sorted(
        build_index(df)
        .search(df.filter("vec_id IN (3, 300)"), 3, block_rows=50)
        .collect()
    )
    assert [tuple(row[:3]) for row in hits] == [
        (3, 1, 0),
        (3, 2, 6),
        (3, 3, 9),
        (300, 1, 0),
        (300, 2, 3),
        (300, 3, 6),
    ]


def test_ignores_invalid_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
        [1.0, 2.0, 3.0],
    ]
    valid_rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (2, [3e200, 4e200]),
        (3, [-1e-200, 0.0]),
    ]
    df = with_conflicting_columns(
        table(spark, [*valid_rows, *enumerate(invalid_vectors, 10), (None, [1.0, 1.0])])
    )
    hits = sorted(build_index(df).search(df, 5).collect())
    assert [tuple(row[:3]) for row in hits] == [
        (1, 1, 2),
        (1, 2, 3),
        (2, 1, 1),
        (2, 2, 3),
        (3, 1, 2),
        (3, 2, 1),
    ]
    assert [row.score for row in hits] == pytest.approx([0.6, -1, 0.6, -0.6, -0.6, -1])


def test_empty_table_or_single_vector_returns_no_neighbours(spark):
    for df in (table(spark, []), table(spark, [(0, [1.0])])):
        assert build_index(df).search(df, 5).collect() == []
