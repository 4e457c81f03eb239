"""Tests for splitting a stored topic into offset ranges and running word counts over them."""

import random
from collections import Counter
from dataclasses import dataclass

import pyarrow.parquet as pq
import pytest
from pyspark import Accumulator
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession

from streamgauge.plans.text import PRINTED_COUNTS_SCHEMA
from streamgauge.sources.relay import TopicRelay
from streamgauge.sources.topics import ARRIVAL_ORDER, MESSAGE_SCHEMA, StoredTopic
from streamgauge.storage.tables import AppendTable
from streamgauge.streaming import word_jobs
from tests.building import MESSAGES_ARROW_SCHEMA, T0, collect_sorted_rows, table


@dataclass(frozen=True)
class CountingTopic(StoredTopic):
    """A stored topic that tracks the number of messages read in an accumulator."""

    meter: Accumulator | None = None

    def scan(self, spark: SparkSession) -> DataFrame:
        accumulator = self.meter

        def count_messages(batches):
            for batch in batches:
                accumulator.add(len(batch))
                yield batch

        return super().scan(spark).mapInArrow(count_messages, MESSAGE_SCHEMA)


def append_topic_file(
    bench, positions: list[tuple[int, int]], texts: list[str] | None = None
) -> None:
    """Append a file to the topic with one message per (offset, partition) position, in random order."""
    rows = [
        (*position, "test", T0, 0, None, text.encode())
        for position, text in zip(positions, texts or "a" * len(positions))
    ]
    pq.write_table(
        table(MESSAGES_ARROW_SCHEMA, random.Random(0).sample(rows, len(rows))),
        bench.topic / f"{positions[0]}.parquet",
    )


def count_relayed_rows(bench) -> int:
    return sum(
        pq.read_metadata(file).num_rows
        for file in bench.folder.glob("**/*relay/**/*.parquet")
    )


@pytest.mark.parametrize("ranges", [2, 30])
def test_relay_scans_source_three_times_and_deletes_consumed_ranges(
    spark, bench, ranges
):
    positions = [
        (2**62 + i * i, partition) for i in range(300) for partition in range(3)
    ]
    append_topic_file(bench, positions)
    source = CountingTopic(str(bench.topic), meter=spark.sparkContext.accumulator(0))
    relay = TopicRelay(spark, source, bench.path("relay"))
    delivered = []
    batch_sizes = []
    for _ in relay.deliveries(max_messages=900 // ranges):
        assert count_relayed_rows(bench) == 900 - len(delivered)
        (range_dir,) = bench.folder.glob("relay/topic/*")
        position_columns = (
            pq.read_table(range_dir, columns=list(ARRIVAL_ORDER)).to_pydict().values()
        )
        delivered += sorted(zip(*position_columns))
        batch_sizes.append(len(delivered) - sum(batch_sizes))
    assert (
        delivered == positions
        and len(batch_sizes) == ranges
        and max(batch_sizes) <= 900 // ranges + 6
    )
    assert source.meter.value == 3 * 900 and count_relayed_rows(bench) == 0


def test_relay_resumes_per_partition_and_rejects_stale_offsets(spark, bench):
    def append_and_relay(*positions: tuple[int, int]) -> list[tuple]:
        if positions:
            append_topic_file(bench, list(positions))
        relay = TopicRelay(spark, StoredTopic(str(bench.topic)), bench.path("relay"))
        return [
            row
            for _ in relay.deliveries(max_messages=100)
            for row in collect_sorted_rows(relay.topic.scan(spark), *ARRIVAL_ORDER)
        ]

    assert append_and_relay() == []
    assert append_and_relay((5, 0), (1, 1)) == [(1, 1), (5, 0)]
    assert append_and_relay() == []
    assert append_and_relay((2, 1), (0, 2)) == [(0, 2), (2, 1)]
    with pytest.raises(ValueError, match="below the offsets"):
        append_and_relay((4, 0))


def test_word_count_uses_one_query_per_run_and_resumes_after_failure_or_completion(
    spark, bench
):
    rng = random.Random(1)
    texts = [" ".join(rng.choices("aaabc", k=3)) for _ in range(12)]
    console = AppendTable(spark, bench.path(), PRINTED_COUNTS_SCHEMA)
    run_ids = []

    def run_word_count(failing_batch: int | None = None) -> None:
        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            if batch_id == failing_batch:
                raise OSError("made-up outage")
            run_ids.append(spark.streams.active[0].runId)
            console.append(batch_df, batch_id)

        word_jobs.count_stored_words(
            spark,
            StoredTopic(str(bench.topic)),
            bench.path("checkpoint"),
            write_batch,
            2,
        )

    append_topic_file(bench, [(offset, 0) for offset in range(8)], texts[:8])
    with pytest.raises(StreamingQueryException, match="made-up outage"):
        run_word_count(failing_batch=2)
    for start_offset in (8, 10):
        append_topic_file(
            bench, [(start_offset, 0), (start_offset + 1, 0)], texts[start_offset:]
        )
        run_word_count()

    totals, expected = Counter(), []
    for word in " ".join(texts).split():
        totals[word] += 1
        expected.append(f"({word},{totals[word]})")
    assert [
        row[-1]
        for row in collect_sorted_rows(
            console.read(), "msg_offset", "word_position", "value"
        )
    ] == expected
    assert list(Counter(run_ids).values()) == [2, 3, 1]
