import pytest
from pyspark.sql import functions as F

from streamgauge.operators import lookup
from tests.building import collect_sorted_rows


@pytest.fixture
def skewed(spark):
    """Return fact rows, half of which have key 0, and a lookup table that omits key 7 and has one unmatched key."""
    facts_df = spark.range(4000).selectExpr(
        "id", "if(id % 2 = 0, 0, nullif(id % 500, 1)) AS key"
    )
    key_counts_df = facts_df.filter("key != 7").groupBy("key").count()
    return facts_df, key_counts_df.union(spark.sql("SELECT -1L, 0L")).withColumn(
        "label", F.col("key") * 10
    )


@pytest.mark.parametrize(
    "max_broadcast_rows", [lookup.MAX_BROADCAST_ROWS, 0], ids=["broadcast", "shuffled"]
)
def test_lookup_join_matches_inner_join(skewed, monkeypatch, max_broadcast_rows):
    monkeypatch.setattr(lookup, "MAX_BROADCAST_ROWS", max_broadcast_rows)
    facts_df, lookup_df = skewed
    actual_df = lookup.lookup_join(facts_df, lookup_df, "key", "count", ["id"])
    expected_df = facts_df.join(lookup_df, "key")
    assert actual_df.columns == expected_df.columns
    assert collect_sorted_rows(actual_df) == collect_sorted_rows(expected_df)


def test_salted_join_supports_composite_keys_and_empty_lookup(skewed):
    facts_df, lookup_df = skewed
    facts_df = facts_df.withColumn("side", F.col("id") % 3)
    join_keys = ["key", "side"]
    lookup_df = lookup_df.withColumn("side", F.explode(F.lit([0, 1])))
    assert collect_sorted_rows(
        lookup.salted_join(facts_df, lookup_df, join_keys, "count", ["id"])
    ) == collect_sorted_rows(facts_df.join(lookup_df, join_keys))
    assert (
        lookup.salted_join(
            facts_df, lookup_df.limit(0), join_keys, "count", ["id"]
        ).collect()
        == []
    )


def test_hot_key_spans_all_partitions_when_lookup_exceeds_broadcast_limit(
    spark, skewed, monkeypatch
):
    monkeypatch.setattr(lookup, "MAX_BROADCAST_ROWS", 0)
    facts_df, lookup_df = skewed
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined_df = lookup.lookup_join(
            facts_df, lookup_df, "key", "count", ["id"]
        ).withColumn("task", F.spark_partition_id())
        rows_per_partition = [
            count
            for _, count in collect_sorted_rows(
                joined_df.filter("key = 0").groupBy("task").count()
            )
        ]
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert len(rows_per_partition) == 8 and max(rows_per_partition) < 2 * min(
        rows_per_partition
    )


def test_salted_left_join_keeps_unmatched_rows(spark):
    facts_df = spark.range(900).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN -1 WHEN 1 THEN id END AS key"
    )
    lookup_df = spark.createDataFrame(
        [(-1, 300), (1, 1), (5_000, 40)], "key BIGINT, n BIGINT"
    )
    for right_df in (lookup_df, lookup_df.limit(0)):
        joined_df = lookup.salted_join(
            facts_df, right_df, ["key"], "n", spread_by=["id"], how="left"
        )
        assert (
            joined_df.orderBy("id").collect()
            == facts_df.join(right_df, "key", "left").orderBy("id").collect()
        )
