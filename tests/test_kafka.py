"""Tests for the Kafka source and sink, using a fake data source with the connector's schema. No broker is required."""

import json
from datetime import UTC, datetime
from pathlib import Path

import pytest
from pyspark.sql.datasource import (
    DataSource,
    DataSourceWriter,
    SimpleDataSourceStreamReader,
    WriterCommitMessage,
)
from streamgauge.sources.topics import KafkaTopic


def test_consumer_settings_become_source_options():
    properties = {"auto.offset.reset": "earliest", "fetch.min.bytes": "9"}
    topic = KafkaTopic(
        "broker:9092",
        "in",
        "rollups",
        max_messages_per_batch=5,
        min_tasks=64,
        properties=properties,
    )
    assert topic.options() == {
        "kafka.bootstrap.servers": "broker:9092",
        "kafka.fetch.min.bytes": "9",
        "subscribe": "in",
        "startingOffsets": "earliest",
        "groupIdPrefix": "rollups",
        "maxOffsetsPerTrigger": "5",
        "minPartitions": "64",
    }
    assert KafkaTopic("broker:9092", "in").options()["startingOffsets"] == "latest"


@pytest.fixture
def pretend_kafka(spark, monkeypatch):
    """Return a session with a fake Kafka connector that maps brokers to directories and topics to text files."""

    class Consumer(SimpleDataSourceStreamReader):
        def __init__(self, file: Path):
            self.file = file

        def initialOffset(self):
            return {"offset": 0}

        def read(self, start):
            end = {"offset": len(self.file.read_text().splitlines())}
            return self.readBetweenOffsets(start, end), end

        def readBetweenOffsets(self, start, end):
            lines = list(enumerate(self.file.read_text().splitlines()))[
                start["offset"] : end["offset"]
            ]
            now = datetime.now(UTC)
            return iter(
                [
                    (None, line.encode(), self.file.name, 0, offset, now, 0)
                    for offset, line in lines
                ]
            )

    class Producer(DataSourceWriter):
        def __init__(self, file: Path):
            self.file = file

        def write(self, rows):
            with self.file.open("a") as topic_file:
                topic_file.writelines(json.dumps(row.asDict()) + "\n" for row in rows)
            return WriterCommitMessage()

    class PretendKafka(DataSource):
        def schema(self):
            return (
                "key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT, "
                "timestamp TIMESTAMP, timestampType INT"
            )

        def simpleStreamReader(self, schema):
            return Consumer(
                Path(self.options["kafka.bootstrap.servers"], self.options["subscribe"])
            )

        def writer(self, schema, overwrite):
            return Producer(
                Path(self.options["kafka.bootstrap.servers"], self.options["topic"])
            )

    spark.dataSource.register(PretendKafka)
    for module in ("sources.topics", "sinks.outputs"):
        monkeypatch.setattr(f"streamgauge.{module}.KAFKA_FORMAT", PretendKafka.name())
    return spark
