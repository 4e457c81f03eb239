"""Builders for small synthetic test corpora."""

import random
from collections import Counter
from collections.abc import Iterable, Sequence
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamgauge.session import default_settings

SYLLABLES = {
    "en": ("th", "er", "ing", "wh", "ou", "ly", "ed", "st"),
    "de": ("sch", "ung", "keit", "ä", "ich", "ver", "pf", "ei"),
    "es": ("ción", "ñ", "os", "ado", "que", "ll", "ez", "í"),
}
DOCUMENTS_SCHEMA = (
    "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
)

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = (
    *(
        "row",
        "id_key",
        "text_key",
        "score",
        "predicted",
        "fingerprint",
        "tokens",
        "path",
        "leaf",
        "epoch",
        "draw",
    ),
    *(
        "digest",
        "start",
        "repeats",
        "cut",
        "place",
        "part",
        "rule",
        "token_ids",
        "removed_chars",
        "a.b",
        "Lang_Pred",
    ),
)


def generate_text(seed: int, num_words: int = 120, lang: str = "en") -> str:
    """Generate pseudo-language text with ten words per sentence and three sentences per line."""
    rng = random.Random(f"{seed}{lang}")
    words = [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    ]
    sentences = [
        " ".join(words[start : start + 10]).capitalize() + "."
        for start in range(0, num_words, 10)
    ]
    return "\n".join(
        " ".join(sentences[start : start + 3]) for start in range(0, len(sentences), 3)
    )


def make_texts_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return spark.createDataFrame(list(rows), "doc_id BIGINT, text STRING").repartition(
        3
    )


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build the documents table from (doc_id, text, lang, source) rows."""
    return spark.createDataFrame(
        [(*row, row[1] and len(row[1]) or 0) for row in rows], DOCUMENTS_SCHEMA
    ).repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMNS})


def collect_by_id(df: DataFrame, id_column: str = "doc_id") -> dict:
    return {row[id_column]: row for row in df.collect()}


def disable_join_optimizations(spark: SparkSession) -> AbstractContextManager:
    """Return a context manager that disables automatic broadcast joins and AQE, including its skew handling."""
    settings = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    return default_settings(spark, settings)


def count_rows_per_task(df: DataFrame) -> list[int]:
    """Return the row count of each non-empty partition in the final stage of `df`."""
    return list(
        Counter(
            partition_id
            for (partition_id,) in df.select(F.spark_partition_id()).collect()
        ).values()
    )
