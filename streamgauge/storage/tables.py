"""Parquet tables with versioned, atomic and idempotent writes.

Each write creates one directory, `batch=<version>`. A stream uses its batch ID as the version, so a
batch that Spark replays after a failure finds its directory already exists and is a no-op. Batch IDs
reset with a new checkpoint, so a table accepts batches from only one stream.
"""

import json
import logging
from collections.abc import Callable, Collection, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from streamgauge.session import get_current_stream_id
from streamgauge.storage.folders import Folder

BATCH_COLUMN = "batch"

# Manifest in each layer of a keyed table, listing the batch IDs of the older layers that are still active.
_BASE_MANIFEST_FILE = "_lies_on.json"
# A layer is compacted only when the newer data is at least this fraction of its size in bytes.
_COMPACTION_THRESHOLD = 0.5

log = logging.getLogger(__name__)


class _VersionedWrites:
    """Manages the batch directories of one table."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | str | None = None
    ):
        self.folder = Folder(spark, path)
        self.schema = schema
        self._withdrawals: dict[int, Callable[[], object]] = {}
        self._known_sizes: dict[int, int] = {}

    def batches(self, before: int | None = None) -> list[int]:
        """Return the IDs of the committed batches in ascending order."""
        name_parts = (name.partition("=") for name in self.folder.names())
        batch_ids = sorted(
            int(batch_id)
            for column, _, batch_id in name_parts
            if column == BATCH_COLUMN
        )
        return [
            batch_id for batch_id in batch_ids if before is None or batch_id < before
        ]

    def _claim(self) -> None:
        """Register the current stream as the only writer; another stream's batches would be mistaken for replays."""
        stream_id = get_current_stream_id(self.folder.spark)
        if stream_id is None:
            return
        writers = self.folder / "_writer"
        if writers.names() not in ([], [stream_id]):
            raise ValueError(
                f"{self.folder.path} was written with another checkpoint; use that one, or a new table"
            )
        (writers / stream_id).create()

    def _write(
        self,
        df: DataFrame,
        batch_id: int,
        partition_by: Sequence[str] = (),
        notes: Mapping[str, str] | None = None,
    ) -> None:
        """Atomically commit `df` together with a sidecar text file for each entry in `notes`."""
        self._claim()
        self.schema = self.schema or df.schema
        name = f"{BATCH_COLUMN}={batch_id}"
        if (self.folder / name).exists():
            log.warning(
                "%s already holds batch %d; not written again",
                self.folder.path,
                batch_id,
            )
            return

        def write_files(path: str) -> None:
            df.write.partitionBy(*partition_by).parquet(path)
            for file_name, text in (notes or {}).items():
                (Folder(self.folder.spark, path) / file_name).write_text(text)

        self._withdrawals[batch_id] = self.folder.publish(name, write_files).remove

    def _sizes(self, batch_ids: Sequence[int]) -> list[int]:
        """Return each batch's size in bytes. Batches are immutable, so the result is cached for the next call."""
        cached = self._known_sizes
        self._known_sizes = {
            n: cached.get(n) or (self.folder / f"{BATCH_COLUMN}={n}").size()
            for n in batch_ids
        }
        return list(self._known_sizes.values())

    def _withdraw_own_writes(self, before: int) -> None:
        """Delete superseded batch directories, but only those written by this instance."""
        for batch_id in [
            batch_id for batch_id in self._withdrawals if batch_id < before
        ]:
            self._withdrawals.pop(batch_id)()

    def _read(self, batch_ids: Sequence[int]) -> DataFrame:
        """Read the given batches, with each row's batch ID in the `batch` column."""
        return self._read_folders(
            [f"{BATCH_COLUMN}={batch_id}" for batch_id in batch_ids]
        )

    def _read_folders(self, names: Sequence[str]) -> DataFrame:
        spark = self.folder.spark
        reader = spark.read.schema(self.schema) if self.schema else spark.read
        if names:
            paths = [f"{self.folder.path}/{name}" for name in names]
            return reader.option("basePath", self.folder.path).parquet(*paths)
        if not self.schema:
            raise FileNotFoundError(f"nothing has been written to {self.folder.path}")
        return reader.parquet().withColumn(BATCH_COLUMN, F.lit(None).cast("int"))


class AppendTable(_VersionedWrites):
    """An append-only table whose directory can be read by any Parquet reader."""

    def append(self, df: DataFrame, batch_id: int) -> None:
        self._write(df, batch_id)
        self._withdrawals.clear()

    def read(self) -> DataFrame:
        """Read all rows, with each row's batch ID in the `batch` column."""
        # Use a single glob so that Spark handles listing a long batch history.
        batch_glob = f"{BATCH_COLUMN}=*"
        return self._read_folders([batch_glob] if self.folder.holds(batch_glob) else [])


class SnapshotTable(_VersionedWrites):
    """A table that each write fully replaces. Readers see the previous snapshot until the new one is committed."""

    VERSIONS_KEPT = 3

    def replace(
        self,
        df: DataFrame,
        batch_id: int | None = None,
        partition_by: Sequence[str] = (),
    ) -> "SnapshotTable":
        version = max(self.batches(), default=-1) + 1 if batch_id is None else batch_id
        self._write(df, version, partition_by)
        if len(self._withdrawals) > self.VERSIONS_KEPT:
            self._withdraw_own_writes(
                before=sorted(self._withdrawals)[-self.VERSIONS_KEPT]
            )
        return self

    def read(self, before: int | None = None) -> DataFrame:
        """Read the latest snapshot, or the latest one before the given batch."""
        return self._read(self.batches(before)[-1:]).drop(BATCH_COLUMN)


class KeyedTable(_VersionedWrites):
    """A merge-on-read table with one row per key, maintained by upserts.

    An upsert writes only the changed rows as a delta, so its cost scales with the batch, not the table.
    Deltas are compacted into a layer once there are `compact_every` of them, or sooner if their size reaches
    both `compact_bytes` and the total size of all layers. An older layer is included only if the newer data is
    at least half its size. Each layer is therefore at least twice the size of the next newer one, readers open
    few layers, and a large base layer isn't rewritten until a comparable amount of data has changed.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        schema: StructType | str | None = None,
        compact_every: int = 50,
        compact_bytes: int = 128 << 20,
    ):
        super().__init__(spark, path, schema)
        self.key = list(key)
        self.compact_every = compact_every
        self.compact_bytes = compact_bytes
        self._snapshots = _VersionedWrites(
            spark, f"{self.folder.path}/snapshots", schema
        )

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Insert or replace the rows in `df`, which must not contain duplicate keys."""
        self._write(df, batch_id)
        layers, deltas = self._parts(before=batch_id + 1)
        layer_sizes = self._snapshots._sizes(layers)
        merged_size = sum(self._sizes(deltas))
        size_limit_reached = len(deltas) > 1 and merged_size >= max(
            self.compact_bytes, sum(layer_sizes)
        )
        if len(deltas) < self.compact_every and not size_limit_reached:
            return
        while layer_sizes and merged_size >= _COMPACTION_THRESHOLD * layer_sizes[-1]:
            merged_size += layer_sizes.pop()
        retained = layers[: len(layer_sizes)]
        to_compact = layers[len(layer_sizes) :]
        self._snapshots._write(
            self._merged(to_compact, deltas),
            batch_id,
            notes={_BASE_MANIFEST_FILE: json.dumps(retained)},
        )
        self._withdraw_superseded(layers, batch_id)

    def layers(self, before: int | None = None) -> list[int]:
        """Return the active layers, base first, each identified by the batch ID of its last upsert."""
        if not (latest := self._snapshots.batches(before)[-1:]):
            return []
        manifest = (
            self._snapshots.folder / f"{BATCH_COLUMN}={latest[0]}/{_BASE_MANIFEST_FILE}"
        )
        return (json.loads(manifest.read_text()) if manifest.exists() else []) + latest

    def read(
        self, before: int | None = None, keys: DataFrame | None = None
    ) -> DataFrame:
        """Read the current rows, or the state before the given batch, optionally filtered to `keys`.

        The base layer is only anti-joined with the newer keys, so it isn't shuffled while Spark can broadcast them.
        """
        layers, deltas = self._parts(before)
        if not layers or len(layers + deltas) == 1:
            return self._merged(layers, deltas, keys)
        base = self._merged(layers[:1], [], keys)
        updates = self._merged(layers[1:], deltas, keys)
        changed = self._stacked(layers[1:], deltas)
        return base.join(
            changed, [base[key].eqNullSafe(changed[key]) for key in self.key], "anti"
        ).unionByName(updates)

    def _stacked(self, layers: Sequence[int], deltas: Sequence[int]) -> DataFrame:
        if not layers:
            return self._read(deltas)
        layers_df = self._snapshots._read(layers)
        return layers_df.unionByName(self._read(deltas)) if deltas else layers_df

    def _merged(
        self,
        layers: Sequence[int],
        deltas: Sequence[int],
        keys: DataFrame | None = None,
    ) -> DataFrame:
        return self._newest(
            self._stacked(layers, deltas),
            keys,
            may_repeat=len(layers) + len(deltas) > 1,
        )

    def _withdraw_superseded(
        self, previous_ids: Collection[int], latest_id: int
    ) -> None:
        """Delete obsolete batches after a compaction, retaining the previous version for in-flight readers."""
        self._withdraw_own_writes(before=max(previous_ids, default=-1) + 1)
        for batch_id in set(self._snapshots._withdrawals) - {latest_id, *previous_ids}:
            self._snapshots._withdrawals.pop(batch_id)()

    def _newest(
        self, df: DataFrame, keys: DataFrame | None, may_repeat: bool
    ) -> DataFrame:
        if keys is not None:
            df = df.join(keys.select(*self.key), self.key, "left_semi")
        if may_repeat:
            dedup_window = Window.partitionBy(*self.key).orderBy(F.desc(BATCH_COLUMN))
            df = df.withColumn("_age", F.row_number().over(dedup_window)).filter(
                "_age = 1"
            )
        return df.drop(BATCH_COLUMN, "_age")

    def _parts(self, before: int | None) -> tuple[list[int], list[int]]:
        """Return the batch IDs of the active layers and of the deltas written after them."""
        layers = self.layers(before)
        return layers, [
            batch_id
            for batch_id in self.batches(before)
            if batch_id > max(layers, default=-1)
        ]


class PartitionedKeyedTable(KeyedTable):
    """A keyed table in which each key maps to one value of the integer column `partition`, such as its hour.

    Partition values are bucketed modulo the prime `slots`, with one directory per slot. This bounds both the
    directories per snapshot and the values collected to the driver, even at high cardinality (e.g. faulty clocks).
    A snapshot contains only the slots changed since the previous one, so compaction cost scales with what recent
    upserts affected. By default, hourly partitions collide in the same slot once per 170 days of history.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        schema: str,
        partition: str,
        compact_every: int = 50,
        slots: int = 4093,
    ):
        super().__init__(spark, path, key, schema, compact_every)
        self.partition, self.slots = partition, slots
        # Encode the slot count in directory names, since a different count would look up rows in the wrong slots.
        self._slot_column = f"slot_of_{slots}"
        # Maps each slot to its latest snapshot. A table has a single writer, which only needs to list them once.
        self._homes: dict[int, int] | None = None

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        snapshot_ids = self._homes = self._current_homes()
        self._write(df, batch_id)
        latest_snapshot_id = max(snapshot_ids.values(), default=-1)
        deltas = [
            delta_id
            for delta_id in self.batches(batch_id + 1)
            if delta_id > latest_snapshot_id
        ]
        if len(deltas) < self.compact_every:
            return
        slot = F.pmod(self.partition, F.lit(self.slots))
        affected_slots = [
            value for (value,) in self._read(deltas).select(slot).distinct().collect()
        ]
        if not affected_slots:
            return
        merged = self._current_rows(affected_slots).withColumn(self._slot_column, slot)
        self._snapshots._write(merged, batch_id, [self._slot_column])
        self._homes = snapshot_ids | dict.fromkeys(affected_slots, batch_id)
        self._withdraw_superseded(snapshot_ids.values(), batch_id)

    def read(
        self, keys: DataFrame | None = None, partitions: Collection[int] | None = None
    ) -> DataFrame:
        """Read the current rows, optionally filtered to `keys` and `partitions`."""
        if partitions is None:
            return self._current_rows(range(self.slots), keys)
        partition_filter = (
            f"{self.partition} IN ({', '.join(map(str, partitions)) or 'NULL'})"
        )
        return self._current_rows(
            {value % self.slots for value in partitions}, keys, partition_filter
        )

    def _current_rows(
        self, slots: Collection[int], keys: DataFrame | None = None, where: str = "true"
    ) -> DataFrame:
        """Return the latest row per key across the snapshots of `slots` and all deltas since the last compaction."""
        snapshot_ids = self._current_homes()
        latest_snapshot_id = max(snapshot_ids.values(), default=-1)
        deltas = [
            delta_id for delta_id in self.batches() if delta_id > latest_snapshot_id
        ]
        df = self._read(deltas)
        if folders := [
            f"{BATCH_COLUMN}={snapshot_ids[slot]}/{self._slot_column}={slot}"
            for slot in slots
            if slot in snapshot_ids
        ]:
            df = df.unionByName(
                self._snapshots._read_folders(folders).drop(self._slot_column)
            )
        return self._newest(
            df.filter(where), keys, may_repeat=len(deltas) + bool(folders) > 1
        )

    def _current_homes(self) -> dict[int, int]:
        if self._homes is not None:
            return self._homes
        snapshot_ids = {}
        for batch_id in self._snapshots.batches():
            for name in (self._snapshots.folder / f"{BATCH_COLUMN}={batch_id}").names():
                column, _, slot = name.partition("=")
                if column != self._slot_column:
                    raise ValueError(
                        f"{self.folder.path} is laid out by {column}, not by {self._slot_column}"
                    )
                snapshot_ids[int(slot)] = batch_id
        return snapshot_ids
