import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from streamgauge.operators import ordered
from streamgauge.operators.ordered import RangeSlices
from streamgauge.session import forced_settings

SCHEMA = "key STRING, major BIGINT, minor BIGINT, value BIGINT"


def make_skewed_rows(count: int) -> list[tuple]:
    """Generate skewed rows: half share a hot key, a third tie on `major`, and other `major` values vary widely."""
    rng = random.Random(5)
    keys = ["hot"] * 40 + [None] + [f"key{number}" for number in range(39)]
    return [
        (
            rng.choice(keys),
            rng.choice([0, rng.getrandbits(62), -rng.getrandbits(9)]),
            index,
            rng.randrange(-50, 50),
        )
        for index in range(count)
    ]


def sort_and_group_rows(rows: list[tuple], keyed: bool) -> list[list[tuple]]:
    def get_group_key(row):
        return str(row[0]) if keyed else ""

    return [
        list(group)
        for _, group in groupby(
            sorted(rows, key=lambda row: (get_group_key(row), row[1], row[2])),
            get_group_key,
        )
    ]


@pytest.mark.parametrize(
    "rows_per_sample", [1, 10**9], ids=["many slices", "one slice"]
)
@pytest.mark.parametrize("keys", [["key"], []], ids=["per key", "overall"])
def test_scan_matches_reference_implementation(spark, keys, rows_per_sample):
    rows = make_skewed_rows(1500)
    df = spark.createDataFrame(rows, SCHEMA)
    slices = RangeSlices(df, keys, ["major", "minor"], rows_per_sample)
    assert (slices.cut_count > 50) if rows_per_sample == 1 else (slices.cut_count == 0)
    scanned_df = slices.scan(
        df,
        count=ordered.running_count(),
        total=ordered.running_sum("value"),
        highest=ordered.max_before("value"),
        lowest=ordered.min_before("value"),
        previous=ordered.previous_value("value"),
        overall=ordered.aggregate_over_key(F.sum, "value"),
    )

    expected = {}
    for group in sort_and_group_rows(rows, bool(keys)):
        values = [row[3] for row in group]
        for index, row in enumerate(group):
            preceding = values[:index] or [None]
            prefix = values[: index + 1]
            expected[row[2]] = (
                *row,
                len(prefix),
                sum(prefix),
                max(preceding),
                min(preceding),
                preceding[-1],
                sum(values),
            )
    actual = scanned_df.collect()
    assert len(actual) == len(rows)
    assert {row.minor: tuple(row) for row in actual} == expected


@pytest.mark.parametrize("shortest", [1, 6])
def test_runs_match_reference_implementation(spark, shortest):
    rng = random.Random(6)
    rows = []
    for group in sort_and_group_rows(make_skewed_rows(3000), keyed=True):
        value = 0
        for key, major, minor, _ in group:
            # All rows that tie on `major` form one run, which spans many slices.
            value = 0 if major == 0 else rng.choice([value, value, 1, 2])
            rows.append((key, major, minor, value))
    df = spark.createDataFrame(rows, SCHEMA).withColumn("length", F.lit(1))
    runs_df = RangeSlices(df, ["key"], ["major", "minor"], rows_per_sample=1).runs(
        df,
        links={"value": "value"},
        totals={"length": "sum"},
        keep=f"length >= {shortest}",
    )

    all_runs = (
        list(run)
        for group in sort_and_group_rows(rows, keyed=True)
        for _, run in groupby(group, lambda row: row[3])
    )
    expected = [(*run[0], len(run)) for run in all_runs if len(run) >= shortest]
    assert sorted(map(tuple, runs_df.select(*df.columns).collect()), key=str) == sorted(
        expected, key=str
    )


def test_hot_key_is_distributed_across_slices(spark):
    df = spark.range(400_000).selectExpr(
        "if(id % 2 = 0, 0, id % 1001) AS key",
        "if(id % 3 = 0, 0, id * id) AS major",
        "id",
    )
    slice_sizes_df = (
        RangeSlices(df, ["key"], ["major", "id"]).label(df).groupBy("_slice").count()
    )
    assert slice_sizes_df.agg(F.max("count")).first()[0] < 400_000 / 25


def test_scan_summary_broadcast_stays_under_2_mib(spark):
    df = spark.createDataFrame(make_skewed_rows(1500), SCHEMA)
    scanned_df = RangeSlices(df, ["key"], ["major", "minor"], 1).scan(
        df, number=ordered.running_count()
    )
    with forced_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        assert len(scanned_df.collect()) == 1500
    node = scanned_df._jdf.queryExecution().executedPlan()
    while node.nodeName() != "BroadcastExchange":
        node = node.children().last()
    assert 0 < node.metrics().apply("dataSize").value() < 2 << 20
