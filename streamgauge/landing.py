"""The readings and quarantine tables for ingested messages, and the redrive from quarantine to readings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamgauge.operators import decoding, repairs
from streamgauge.operators.decoding import REJECTS_SCHEMA
from streamgauge.sources.topics import ARRIVAL_ORDER
from streamgauge.storage.tables import BATCH_COLUMN, AppendTable

READINGS_SCHEMA = (
    "msg_offset BIGINT, msg_partition BIGINT, record_ms BIGINT, "
    "payload_ms BIGINT, device_id BIGINT, temperature DOUBLE, humidity DOUBLE"
)
READING_COLUMNS = tuple(field.split()[0] for field in READINGS_SCHEMA.split(","))

# Hidden folder in the quarantine table that archives the batches replaced by each redrive.
_REDRIVEN = "_redriven"


class Landing:
    """A readings table and a quarantine table, with every message in exactly one of them.

    Ingest batch IDs count up from 0 and redrive batch IDs count down from -1, so both can run
    concurrently. Both folders are plain Parquet. While a redrive is running, or after one was
    interrupted, read through `quarantine` to see each message exactly once.
    """

    def __init__(self, spark: SparkSession, readings_table: str, quarantine_table: str):
        self._readings = AppendTable(spark, readings_table, READINGS_SCHEMA)
        self._rejects = AppendTable(spark, quarantine_table, REJECTS_SCHEMA)

    def land(self, decoded_df: DataFrame, batch_id: int) -> None:
        """Write one batch of decoded messages. Idempotent, even if the batch has since been redriven."""
        self._readings.append(
            decoding.select_valid_readings(decoded_df).select(*READING_COLUMNS),
            batch_id,
        )
        partition = f"{BATCH_COLUMN}={batch_id}"
        if not any(
            map(self._rejects.folder.holds, (partition, f"{_REDRIVEN}/*/{partition}"))
        ):
            self._rejects.append(decoding.rejected(decoded_df), batch_id)

    def readings(self) -> DataFrame:
        return self._readings.read().drop(BATCH_COLUMN)

    def recovered(self) -> DataFrame:
        """Return the readings recovered from quarantine by a redrive."""
        return self._readings.read().filter(F.col(BATCH_COLUMN) < 0).drop(BATCH_COLUMN)

    def quarantine(self) -> DataFrame:
        """Return the currently quarantined messages."""
        rejects_df = self._rejects.read()
        redrive_id = self._unfinished_redrive()
        return (
            self._left_by(redrive_id, rejects_df)
            if redrive_id
            else rejects_df.drop(BATCH_COLUMN)
        )

    def redrive(self) -> None:
        """Move repairable messages from the quarantine to the readings table, then rewrite the quarantine.

        The first write is the commit point: after it, those messages no longer count as quarantined.
        A redrive can therefore be interrupted or retried at any point, but two must not run concurrently.
        """
        self._finish_redrive()
        if self._rejects.batches():
            self._readings.append(
                repairs.repair_rejected_messages(self.quarantine()),
                self._last_redrive() - 1,
            )
            self._finish_redrive()

    def _finish_redrive(self) -> None:
        """Replace all quarantine batches with a single batch of the remaining rejects."""
        if not (redrive_id := self._unfinished_redrive()):
            return
        folder = self._rejects.folder
        batch_ids = self._rejects.batches()
        archive_table = self._replaced_by(redrive_id)
        # Ingestion may append batches concurrently; leave those untouched.
        rejects_df = self._rejects.read().filter(
            F.col(BATCH_COLUMN) <= max(batch_ids + archive_table.batches())
        )

        def write_and_archive_batches(path: str) -> None:
            self._left_by(redrive_id, rejects_df).write.parquet(path)
            for partition in (f"{BATCH_COLUMN}={batch_id}" for batch_id in batch_ids):
                (folder / partition).move_to(archive_table.folder.create() / partition)

        folder.publish(f"{BATCH_COLUMN}={redrive_id}", write_and_archive_batches)

    def _left_by(self, redrive_id: int, rejects_df: DataFrame) -> DataFrame:
        """Return `rejects_df` plus the rejects an unfinished redrive has archived, minus those it recovered."""
        recovered_df = self._readings.read().filter(F.col(BATCH_COLUMN) == redrive_id)
        return (
            rejects_df.unionByName(self._replaced_by(redrive_id).read())
            .join(recovered_df, list(ARRIVAL_ORDER), "left_anti")
            .drop(BATCH_COLUMN)
        )

    def _replaced_by(self, redrive_id: int) -> AppendTable:
        folder = self._rejects.folder / _REDRIVEN / str(-redrive_id)
        return AppendTable(folder.spark, folder.path, REJECTS_SCHEMA)

    def _last_redrive(self) -> int:
        """Return the batch ID of the latest redrive, or 0 if there has been none."""
        return min([0, *self._readings.batches()])

    def _unfinished_redrive(self) -> int:
        """Return the batch ID of a redrive that has written its readings but not rewritten the quarantine, or 0."""
        redrive_id = self._last_redrive()
        return (
            0
            if self._rejects.folder.holds(f"{BATCH_COLUMN}={redrive_id}")
            else redrive_id
        )
