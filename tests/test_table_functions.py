"""Tests for Python table functions applied to whole windows."""

import math
import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from streamgauge import batch, cli
from streamgauge.functions.times import HOUR_MS
from streamgauge.operators import decoding, rollups
from streamgauge.operators.decoding import TimeSource
from streamgauge.operators.table_functions import TableFunction
from streamgauge.operators.window_functions import deadband_filter
from streamgauge.session import default_settings
from streamgauge.sources.dataset import read_archived_readings
from streamgauge.sources.topics import StoredTopic
from streamgauge.storage.tables import SnapshotTable
from tests.building import (
    READINGS_ARROW_SCHEMA,
    T0,
    make_reading,
    collect_sorted_rows,
    table,
)

WARM_READINGS_SCHEMA = "key BIGINT, early_by BIGINT, place INT"
SMALL_ARROW_BATCH_SETTINGS = {"spark.sql.execution.arrow.maxRecordsPerBatch": "500"}
RETURN_FORMATS = {
    "list of dicts": lambda rows: rows,
    "none for no row": lambda rows: rows or None,
    "dict of columns": lambda rows: {
        name: [row[name] for row in rows] for name in ("place", "key", "early_by")
    },
    "arrow": lambda rows: pa.Table.from_pylist(rows),
    "pandas": lambda rows: pa.Table.from_pylist(rows).to_pandas(),
}


def warm_readings_expression(device_id, window, readings):
    indexed_readings = F.transform(
        readings, lambda reading, i: reading.withField("place", i)
    )
    return F.transform(
        F.filter(indexed_readings, lambda reading: reading["temperature"] > 21),
        lambda reading: F.struct(
            device_id.alias("key"),
            (window["end_ms"] - reading["event_ms"]).alias("early_by"),
            reading["place"],
        ),
    )


def make_warm_readings_table_function(format_result) -> TableFunction:
    def filter_warm_readings(device_id, window, readings):
        indexed_readings = [
            (i, reading)
            for i, reading in enumerate(readings.to_pylist())
            if reading["temperature"] > 21
        ]
        return format_result(
            [
                {
                    "place": i,
                    "key": device_id,
                    "early_by": window.end_ms - reading["event_ms"],
                }
                for i, reading in indexed_readings
            ]
        )

    return TableFunction(filter_warm_readings, WARM_READINGS_SCHEMA)


def send_out_of_order_readings(bench):
    """Send out-of-order readings, with zero, one or many warm readings per window, then one that closes those windows."""
    rng = random.Random(0)
    random_readings = (
        make_reading(
            rng.randrange(60_000), rng.choice([1, 1, 2, 3]), rng.randrange(18, 24)
        )
        for _ in range(70)
    )
    bench.send(*random_readings, make_reading(60_000, temperature=0.0))
    return decoding.readings(
        StoredTopic(str(bench.topic)).read(bench.spark), TimeSource.PAYLOAD
    )


def archive(spark, archive_dir, rows):
    pq.write_table(
        table(READINGS_ARROW_SCHEMA, random.Random(0).sample(rows, len(rows))),
        archive_dir / "archive.parquet",
    )
    return read_archived_readings(spark, str(archive_dir / "archive.parquet"))


def test_large_window_is_processed_in_sorted_chunks_with_single_shuffle(spark):
    def emit_chunk_ids(key, window, chunks):
        for chunk in chunks:
            yield [{"ids": chunk["id"].to_pylist()}]

    input_df = spark.range(0, 6_000, 1, 4).selectExpr(
        "string(NULL) AS name", "-1L AS event_ms", "id * 7 % 3000 AS id"
    )
    table_function = TableFunction(emit_chunk_ids, "ids ARRAY<BIGINT>", in_pieces=True)
    with default_settings(
        spark, SMALL_ARROW_BATCH_SETTINGS | {"spark.sql.adaptive.enabled": "false"}
    ):
        result_df = rollups.apply_window_function(
            input_df, 10, table_function, "name", ["id"], [], distinct=True
        )
        assert collect_sorted_rows(result_df.drop("name")) == [
            (-10, list(range(n, n + 500))) for n in range(0, 3_000, 500)
        ]
        plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == plan.count("Sort ") == 1 and "collect_" not in plan


def test_missing_or_conflicting_output_columns_raise(bench):
    readings_df = send_out_of_order_readings(bench)
    with pytest.raises(ValueError, match="clash"):
        rollups.apply_window_function(
            readings_df, 10_000, TableFunction(lambda *_: None, "Device_Id BIGINT")
        )
    with pytest.raises(PythonException, match="early_by"):
        rollups.apply_window_function(
            readings_df,
            10_000,
            TableFunction(lambda *_: [{"key": 1}], WARM_READINGS_SCHEMA),
        ).collect()


def test_thin_readings_cli_matches_hand_computed_results(spark, tmp_path, monkeypatch):
    measurements = [
        (math.nan, 1.0),
        (20.0, 50.0),
        (20.5, 52.0),
        (20.25, 48.0),
        (20.75, 50.0),
    ]
    measurements += [(0.0, math.inf), (21.0, 52.5)]
    rows = [
        (reading_id, 0, *measurement, -1 - reading_id, T0)
        for reading_id, measurement in enumerate(measurements)
    ]
    rows += [
        rows[2],
        (7, 0, 21.0, 52.5, 0, T0),
        (8, 0, 99.0, 1.0, None, T0),
        (9, 1, math.nan, 1.0, 0, T0),
    ]
    archive(spark, tmp_path, rows)
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    cli.main(
        [
            "thin-readings",
            "--archive",
            f"{tmp_path}/archive.parquet",
            "--table",
            f"{tmp_path}/thin",
        ]
    )
    assert collect_sorted_rows(SnapshotTable(spark, f"{tmp_path}/thin").read()) == [
        (0, -HOUR_MS, 1, 20.0, 50.0, 3),
        (0, -HOUR_MS, 4, 20.75, 50.0, 1),
        (0, -HOUR_MS, 6, 21.0, 52.5, 1),
        (0, 0, 7, 21.0, 52.5, 1),
    ]


def test_deadband_filter_preserves_state_across_chunks(spark, tmp_path):
    readings_df = archive(
        spark,
        tmp_path,
        [(reading_id, 1, reading_id / 4, 50.0, 0, T0) for reading_id in range(9_000)],
    )
    with default_settings(spark, SMALL_ARROW_BATCH_SETTINGS):
        filtered_df = batch.apply_to_archive_windows(
            readings_df, f"{tmp_path}/thin", deadband_filter()
        )
    assert collect_sorted_rows(filtered_df, "reading_id", "covered_count") == [
        (reading_id, 3) for reading_id in range(0, 9_000, 3)
    ]
