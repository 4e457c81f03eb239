"""Scratch directory for a single plan run."""

from pyspark.sql import SparkSession

from streamgauge.storage.scratch import create_scratch_folder
from streamgauge.storage.tables import AppendTable
from streamgauge.streaming.runner import RunConfig


class Workspace:
    """Holds a plan's checkpoint, its tables, and the directories that simulate topics and the console."""

    def __init__(self, spark: SparkSession, label: str):
        self.spark = spark
        self._root = create_scratch_folder(spark, label).path

    def path(self, name: str = "table") -> str:
        return f"{self._root}/{name}"

    def run(
        self, trigger_interval: str | None = None, partitions: int | None = None
    ) -> RunConfig:
        return RunConfig(self.path("checkpoint"), trigger_interval, partitions)

    def stand_in(self, name: str, schema: str) -> AppendTable:
        """Return a table to use in place of a real sink. `schema` defines the columns to read back."""
        return AppendTable(self.spark, self.path(name), schema)
