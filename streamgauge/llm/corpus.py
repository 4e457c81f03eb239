"""Readers for a corpus stored as a folder of `<table>.parquet` tables."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamgauge.sources.parallelism import repartition_if_small

SENTENCEPIECE_MODEL_FILE = "piece_bpe_32k.model"

_MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


class Corpus:
    """The input tables for the built-in queries."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        use_small_batches(spark)

    def documents(self) -> DataFrame:
        return self._spread(
            "documents",
            "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
        )

    def labels(self) -> DataFrame:
        return self._read("labels", "doc_id BIGINT, quality INT, toxic INT")

    def pages(self) -> DataFrame:
        return self._read("pages", "page_id BIGINT, url STRING")

    def benchmark(self) -> DataFrame:
        return self._read("benchmark", "item_id BIGINT, text STRING")

    def embeddings(self) -> DataFrame:
        return self.spark.read.parquet(self._path("embeddings"))

    def _path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"

    def _read(self, table: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self._path(table))

    def _spread(self, table: str, schema: str) -> DataFrame:
        return repartition_if_small(
            self._read(table, schema), self._path(table), "doc_id"
        )


def use_small_batches(spark: SparkSession) -> None:
    """Limit the session's Arrow batches to 8 MB, unless a limit is already configured.

    This doesn't affect results. With Spark's default, two Python UDF steps in one task need about 1 GB of memory.
    """
    if spark.conf.get(_MAX_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_KEY, "8m")


def get_piece_model_path(folder: str | None = None) -> str:
    """Return the path of the SentencePiece model in `folder`, which defaults to `$TOKENIZER_DIR`."""
    return str(Path(folder or os.environ["TOKENIZER_DIR"]) / SENTENCEPIECE_MODEL_FILE)


def in_fold(fold: int, folds: int) -> Column:
    """Check whether the CRC-32 of `doc_id` as a string, modulo `folds`, equals `fold`. A null ID is in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % folds).eqNullSafe(fold)
