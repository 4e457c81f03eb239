"""Repartitioning to use all cores on inputs too small for Spark to split."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamgauge.storage.folders import Folder

_BYTES_PER_CORE = 8 << 20


def repartition_if_small(df: DataFrame, path: str, partition_expr: str) -> DataFrame:
    """Repartition `df` by `partition_expr` if its source `path` contains only a few small files.

    Otherwise, the one or two tasks of such a scan would do all the parsing. Spark splits larger
    inputs automatically, so they are never shuffled here.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    source_dir = Folder(df.sparkSession, path)
    if source_dir.exists() and source_dir.holds_less_than(
        entries=num_cores, size=num_cores * _BYTES_PER_CORE
    ):
        return df.repartition(num_cores, F.expr(partition_expr))
    return df
