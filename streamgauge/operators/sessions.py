"""Sessionization: group each device's readings into sessions separated by an inactivity gap."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from streamgauge.operators.rollups import MEASURES

SUM_COLUMNS = tuple(f"{measure}_sum" for measure in MEASURES)

_ROWS_PER_CHUNK = 250_000


def build_partial_sessions(
    readings: DataFrame, gap_ms: int, rows_per_chunk: int = _ROWS_PER_CHUNK
) -> DataFrame:
    """Aggregate readings into partial sessions with `first_ms`, `last_ms`, `reading_count` and `SUM_COLUMNS`.

    There is no shuffle, and each task buffers about `rows_per_chunk` readings regardless of input size.
    A session may therefore be split into several partial sessions, which overlap or are at most `gap_ms`
    apart. Streaming DataFrames are also supported.
    """
    total_cols = ("reading_count", *SUM_COLUMNS)

    def sessionize_chunk(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(batches)
        sort_indices = np.lexsort(
            [table[name].to_numpy() for name in ("event_ms", "device_id")]
        )
        devices, times, *measures = (
            column.to_numpy()[sort_indices] for column in table.columns
        )
        starts = np.flatnonzero(
            np.append(True, (devices[1:] != devices[:-1]) | (np.diff(times) > gap_ms))
        )
        ends = np.append(starts[1:], len(times))
        with np.errstate(over="ignore", invalid="ignore"):
            sums = [np.add.reduceat(values, starts) for values in measures]
        columns = [
            devices[starts],
            times[starts],
            times[ends - 1],
            ends - starts,
            *sums,
        ]
        return pa.record_batch(
            columns, ["device_id", "first_ms", "last_ms", *total_cols]
        )

    def sessionize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, row_count = [], 0
        for batch in batches:
            buffer.append(batch)
            row_count += batch.num_rows
            if row_count >= rows_per_chunk:
                yield sessionize_chunk(buffer)
                buffer, row_count = [], 0
        if row_count:
            yield sessionize_chunk(buffer)

    schema = "device_id BIGINT, first_ms BIGINT, last_ms BIGINT, reading_count BIGINT, "
    schema += ", ".join(f"{name} DOUBLE" for name in SUM_COLUMNS)
    return readings.select("device_id", "event_ms", *MEASURES).mapInArrow(
        sessionize_partition, schema
    )
