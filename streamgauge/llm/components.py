"""Connected components, computed in memory within a task or distributed over an edge table of any size."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamgauge.operators.lookup import salted_join
from streamgauge.storage.scratch import materialize


def union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Union each (`left`, `right`) pair and return the updated `roots`, the smallest node in each node's component."""
    while (unmerged := roots[left] != roots[right]).any():
        left, right = left[unmerged], right[unmerged]
        left_roots = roots[left]
        right_roots = roots[right]
        roots = roots.copy()
        np.minimum.at(
            roots,
            np.maximum(left_roots, right_roots),
            np.minimum(left_roots, right_roots),
        )
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def connected_components(input_edges_df: DataFrame) -> DataFrame:
    """Map each `node` to its `root`, the smallest node in its component, given edges in BIGINT columns `a` and `b`.

    Root nodes have no output row. Edges with a null endpoint, self-loops and duplicate edges are ignored.

    Alternates large-star and small-star steps (Kiveris et al., 2014) until only stars remain, which
    takes a number of steps polylogarithmic in the component size. Each step is a min aggregation with
    a map-side combine, plus a salted join, so no task collects all of a node's neighbours. Each
    intermediate result is materialized to the shared folder.
    """
    oriented_df = input_edges_df.filter("a != b").select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")
    )
    edges_df = materialize(oriented_df.distinct())
    while not _is_star_forest(edges_df):
        edges_df = materialize(_small_star(_large_star(edges_df)))
    return edges_df


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its neighbourhood's minimum. Salting spreads hubs across tasks."""
    endpoints_df = edges_df.select(
        F.explode(F.array("node", "root")).alias("tip"), "root"
    )
    neighbour_stats_df = endpoints_df.groupBy("tip").agg(
        F.min("root").alias("smallest"),
        F.count_if(F.expr("tip = root")).alias("larger"),
    )
    hubs_df = materialize(
        neighbour_stats_df.filter("larger > 0").withColumnRenamed("tip", "root")
    )
    return salted_join(
        edges_df, hubs_df, ["root"], "larger", spread_by=["node"]
    ).selectExpr("node", "smallest AS root")


def _with_min_neighbour(edges_df: DataFrame) -> DataFrame:
    """Add the `smallest` neighbour of each edge's node. Salting spreads high-degree nodes across tasks."""
    neighbour_stats_df = edges_df.groupBy("node").agg(
        F.min("root").alias("smallest"), F.count("*").alias("smaller")
    )
    multi_parent_df = materialize(neighbour_stats_df.filter("smaller > 1"))
    joined_df = salted_join(
        edges_df, multi_parent_df, ["node"], "smaller", spread_by=["root"], how="left"
    )
    return joined_df.withColumn("smallest", F.coalesce("smallest", "root"))


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    relinked_node = F.when(F.col("root") == F.col("smallest"), F.col("node")).otherwise(
        F.col("root")
    )
    return (
        _with_min_neighbour(edges_df)
        .select(relinked_node.alias("node"), F.col("smallest").alias("root"))
        .distinct()
    )


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Check that every node with a smaller neighbour has exactly one edge."""
    endpoints_df = edges_df.select(
        F.posexplode(F.array("root", "node")).alias("is_larger", "node")
    )
    degrees_df = endpoints_df.groupBy("node").agg(
        F.max("is_larger").alias("is_larger"), F.count("*").alias("links")
    )
    return degrees_df.filter("is_larger = 1 AND links > 1").count() == 0
