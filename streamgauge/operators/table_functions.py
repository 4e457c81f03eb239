"""Whole-window functions written in plain Python that receive a window's readings as an Arrow table.

This module is pickled by value, so executors need pyarrow but don't need this package installed.
"""

import sys
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

cloudpickle.register_pickle_by_value(sys.modules[__name__])


class WindowBounds(NamedTuple):
    """The window [start, end) in epoch milliseconds."""

    start_ms: int
    end_ms: int


@dataclass(frozen=True)
class TableFunction:
    """Wraps `code(key, bounds, readings)`, which is called once per window with a table of readings in arrival order.

    `code` returns any number of rows matching `schema`, as an Arrow table, pandas DataFrame, dict of columns
    or list of dicts, or None for no rows. Tasks may be retried, so it should have no side effects.

    The table must fit in memory unless `in_pieces` is set. In that case, `readings` is an ordered iterator of
    table chunks, and `code` is a generator that yields rows in any of the formats above.
    """

    code: Callable[[Any, WindowBounds, Any], Any]
    schema: str
    in_pieces: bool = False

    def over_groups(
        self, readings: DataFrame, key: str, columns: Sequence[str], size_ms: int
    ) -> DataFrame:
        """Apply `code` to `columns` of `readings`, which must be partitioned and sorted by `key` and window start."""
        spark_schema, arrow_schema = self._schemas(readings, key)

        def process_window(
            group_key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            chunks = (pa.table(batch.select(columns)) for batch in batches)
            start = group_key[1].as_py()
            yield from self._call(
                group_key[0], WindowBounds(start, start + size_ms), chunks, arrow_schema
            )

        return readings.groupBy(key, "window_start_ms").applyInArrow(
            process_window, spark_schema
        )

    def over_arrays(self, windows: DataFrame, key: str) -> DataFrame:
        """Apply `code` to the `readings` array in each row of `windows`, such as a stream's closed windows."""
        spark_schema, arrow_schema = self._schemas(windows, key)

        def process_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for key_value, start, end, readings in zip(*batch.columns):
                    chunks = iter([pa.Table.from_struct_array(readings.values)])
                    yield from self._call(
                        key_value,
                        WindowBounds(start.as_py(), end.as_py()),
                        chunks,
                        arrow_schema,
                    )

        return windows.select(
            key, "window_start_ms", "window_end_ms", "readings"
        ).mapInArrow(process_partition, spark_schema)

    def _schemas(self, df: DataFrame, key: str) -> tuple[StructType, pa.Schema]:
        """Return the Spark and Arrow output schemas."""
        key_fields = [
            StructField(name, df.schema[name].dataType)
            for name in (key, "window_start_ms")
        ]
        spark_schema = StructType([*key_fields, *StructType.fromDDL(self.schema)])
        if len({name.lower() for name in spark_schema.names}) < len(spark_schema):
            raise ValueError(
                f"the columns {spark_schema.names} clash; the key and the window start are added for you"
            )
        return spark_schema, to_arrow_schema(spark_schema)

    def _call(
        self,
        key: pa.Scalar,
        bounds: WindowBounds,
        chunks: Iterable[pa.Table],
        schema: pa.Schema,
    ) -> Iterator[pa.RecordBatch]:
        result = self.code(
            key.as_py(), bounds, chunks if self.in_pieces else pa.concat_tables(chunks)
        )
        value_schema = schema.remove(0).remove(0)
        for rows in result if self.in_pieces else [result]:
            if rows is not None and len(rows):
                for batch in _to_arrow_table(rows, value_schema).to_batches():
                    key_arrays = pa.repeat(key, len(batch)), pa.repeat(
                        pa.scalar(bounds.start_ms, pa.int64()), len(batch)
                    )
                    yield pa.record_batch([*key_arrays, *batch.columns], schema=schema)


def _to_arrow_table(rows: Any, schema: pa.Schema) -> pa.Table:
    if isinstance(rows, pa.Table | pa.RecordBatch):
        return pa.table(rows).select(schema.names).cast(schema)
    if isinstance(rows, Mapping):
        return pa.Table.from_pydict(rows, schema)
    if isinstance(rows, Sequence):
        return pa.Table.from_pydict(
            {name: [row[name] for row in rows] for name in schema.names}, schema
        )
    return pa.Table.from_pandas(rows, schema, preserve_index=False)
