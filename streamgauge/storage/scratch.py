"""Working space in the shared folder that `spark.checkpoint.dir` names."""

import tempfile
from collections.abc import Callable, Iterable
from contextvars import ContextVar
from functools import cache

from py4j.protocol import Py4JJavaError
from pyspark import SparkContext
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from streamgauge.session import default_settings, is_local_mode
from streamgauge.storage.folders import Folder, OwnFolder

_MAX_PROBES = 64
# Without this, shuffle files stay on executor disks until the JVM garbage-collects their plan.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

# Directories created by `materialize` for the current stage of `materialize_stages`, in creation order.
_stage_tables: ContextVar[list[OwnFolder]] = ContextVar("stage_tables")


@cache
def require_shared(context: SparkContext, path: str) -> None:
    """Raise unless executors can read what the driver writes to this `file:` directory, as on a network mount."""
    spark = SparkSession.getActiveSession() or SparkSession(context)
    probe = Folder(spark, path).create_for_this_run("streamgauge-probe")
    for task_index in range(min(context.defaultParallelism, _MAX_PROBES)):
        (probe / str(task_index)).write_text("probe")
    try:
        spark.read.option("ignoreMissingFiles", False).text(probe.path).count()
    except (PySparkException, Py4JJavaError) as exc:
        raise RuntimeError(
            f"spark.checkpoint.dir is {path}, which the executors don't share"
        ) from exc


def _get_shared_folder(spark: SparkSession) -> str:
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    ):
        if (
            not spark.sparkContext.master.startswith("local")
            and Folder(spark, checkpoint_dir).is_local()
        ):
            require_shared(spark.sparkContext, checkpoint_dir)
        return checkpoint_dir
    if not is_local_mode(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return tempfile.gettempdir()


def create_scratch_folder(spark: SparkSession, label: str) -> OwnFolder:
    """Create an empty directory that all executors can access and that is deleted when the application exits."""
    return Folder(spark, _get_shared_folder(spark)).create_for_this_run(
        f"streamgauge-{label}"
    )


def materialize(df: DataFrame) -> DataFrame:
    """Compute `df` once and write it to the shared directory, so that it survives executor loss.

    The result is stored as Parquet, so later reads benefit from column pruning. Upstream shuffle
    files are no longer needed, and Spark cleans them up immediately.
    """
    folder = create_scratch_folder(df.sparkSession, "rows")
    _stage_tables.get([]).append(folder)
    table = folder / "table"
    with default_settings(df.sparkSession, _SHUFFLE_CLEANUP_SETTINGS):
        df.write.parquet(table.path)
    return df.sparkSession.read.schema(df.schema).parquet(table.path)


def materialize_stages(
    df: DataFrame, stages: Iterable[Callable[[DataFrame], DataFrame]]
) -> DataFrame:
    """Apply `stages` in sequence and `materialize` the result of each.

    Once a stage's result is written, the previous result and the stage's intermediate tables are deleted.
    """
    stage_folders: list[OwnFolder] = []
    for stage in stages:
        token = _stage_tables.set(stage_folders)
        try:
            df = materialize(stage(df))
        finally:
            _stage_tables.reset(token)
        while len(stage_folders) > 1:
            stage_folders.pop(0).remove()
    return df
