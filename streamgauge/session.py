"""Spark session creation and temporary configuration overrides."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session for the jobs. If `master` is omitted, spark-submit sets it."""
    builder = (
        SparkSession.builder.appName("streamgauge")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        # Capturing the call site of every Column operation takes longer than running a small job.
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        # A single micro-batch of the live jobs exceeds the default codegen cache size.
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config(map=dict(settings or {}))
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.split("[")[0] == "local"


def get_current_stream_id(spark: SparkSession) -> str | None:
    """Return the current micro-batch's query ID, which is stable across restarts from the same checkpoint."""
    return spark.sparkContext.getLocalProperty("sql.streaming.queryId")


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions, defaulting to one per core.

    On a cluster, some executors may not have registered yet, so the fallback is at least Spark's default.
    """
    if configured := spark.conf.get("spark.sql.shuffle.partitions", None):
        return int(configured)
    num_cores = spark.sparkContext.defaultParallelism
    return (
        num_cores
        if is_local_mode(spark)
        else max(num_cores, int(spark.conf.get("spark.sql.shuffle.partitions")))
    )


@contextmanager
def forced_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Override the session configuration with `settings`, restoring the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def default_settings(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply `defaults` for the keys that are not already set on the session."""
    missing_settings = {
        name: value
        for name, value in defaults.items()
        if spark.conf.get(name, None) is None
    }
    with forced_settings(spark, missing_settings):
        yield
