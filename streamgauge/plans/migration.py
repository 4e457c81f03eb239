"""Plans that migrate the files and output topic of a legacy deployment."""

from pyspark.sql import DataFrame, SparkSession

from streamgauge import batch
from streamgauge.line_archive import LineArchive
from streamgauge.operators import legacy
from streamgauge.operators.rollups import LIST_COLUMNS
from streamgauge.plans.workspace import Workspace
from streamgauge.sources.dataset import Dataset
from streamgauge.sources.topics import ARRIVAL_ORDER

CONVERTED_SCHEMA = "msg_offset BIGINT, msg_partition BIGINT, status STRING, device_id BIGINT, reading_count BIGINT, value STRING"


def parse_legacy_file_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load legacy text files into a typed table and a quarantine, and return every line with its status."""
    workspace = Workspace(spark, "legacy-lines")
    lines = batch.load_legacy_lines(
        Dataset(spark, sf_dir).file_lines(),
        workspace.path(),
        workspace.path("quarantine"),
    )
    return lines.select(
        "file_path", "line_no", "bucket", "status", "device_id", *LIST_COLUMNS
    )


def rollup_file_compaction_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compact legacy text files, including in-progress ones, into a few per hour and return the archived lines."""
    workspace = Workspace(spark, "compaction")
    archive = LineArchive(spark, workspace.path("archive"))
    return batch.compact_rollup_files(
        Dataset(spark, sf_dir).file_lines(), archive, workspace.path("quarantine")
    )


def convert_legacy_messages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Convert the legacy topic to valid JSON, quarantine malformed messages, and return all with their status."""
    workspace = Workspace(spark, "legacy-messages")
    topic = workspace.stand_in("topic", CONVERTED_SCHEMA)
    messages = Dataset(spark, sf_dir).messages("legacy_messages")
    malformed = batch.convert_legacy_topic(
        messages, topic.append, workspace.path("quarantine")
    )
    all_messages = topic.read().unionByName(malformed, allowMissingColumns=True)
    return all_messages.selectExpr(
        *ARRIVAL_ORDER, "status", "device_id", "reading_count", "value AS message"
    )


def legacy_device_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute per-device totals from the legacy files and topic, weighting each rollup by its reading count."""
    dataset = Dataset(spark, sf_dir)
    lines = legacy.parse_lines(dataset.file_lines())
    messages = legacy.parse_messages(dataset.messages("legacy_messages"))
    return legacy.compute_device_totals({"file": lines, "topic": messages})
