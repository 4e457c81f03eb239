"""Word counts for messages and documents; see `functions.text.words` for the tokenization rules."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streamgauge.functions import sketches
from streamgauge.functions.sketches import SKETCH_BITS
from streamgauge.functions.text import decode_utf8, words
from streamgauge.functions.times import window_start
from streamgauge.operators.ordered import (
    ROWS_PER_SAMPLE,
    RangeSlices,
    running_count,
    running_sum,
)
from streamgauge.sources.topics import ARRIVAL_ORDER

_WINDOWS_PER_SPAN = 256
# Sample slice boundaries from one in this many texts to avoid an extra tokenization pass over the rest.
_TEXTS_PER_SAMPLE = 16

TOTALS_SCHEMA = "word STRING, total_count BIGINT"


def message_text() -> Column:
    return decode_utf8(F.col("msg_value"))


def decode_text(messages: DataFrame) -> DataFrame:
    """Decode and tokenize each message, and flag whether its bytes are valid UTF-8."""
    return messages.select(
        *ARRIVAL_ORDER,
        message_text().alias("message_text"),
        F.is_valid_utf8(F.col("msg_value").cast("string")).alias("is_valid_utf8"),
    ).withColumn("words", words(F.col("message_text")))


def explode_words(text: Column) -> Column:
    """Explode `text` into a `word` column with one row per occurrence."""
    return F.explode(words(text)).alias("word")


def explode_occurrences(
    texts: DataFrame, text: Column, order: Sequence[str]
) -> DataFrame:
    """Return one row per word occurrence, with its `word_position` and the source row's `order` columns."""
    return texts.select(
        *order, F.posexplode(words(text)).alias("word_position", "word")
    )


def compute_word_totals(
    texts: DataFrame, text: Column, initial_totals: DataFrame | None = None
) -> DataFrame:
    """Compute `total_count` per word for batch or streaming input, starting from `initial_totals` if given."""
    counts = texts.select(
        explode_words(text), F.lit(1).cast("bigint").alias("total_count")
    )
    if initial_totals is not None:
        counts = counts.unionByName(initial_totals)
    return counts.groupBy("word").agg(F.sum("total_count").alias("total_count"))


def compute_running_counts(
    texts: DataFrame, text: Column, order: Sequence[str]
) -> DataFrame:
    """Return each word occurrence with that word's `running_count`, including the current occurrence."""
    sample = explode_occurrences(
        texts.filter(F.pmod(F.hash(*order), F.lit(_TEXTS_PER_SAMPLE)) == 0), text, order
    )
    slices = RangeSlices(
        sample,
        ["word"],
        [*order, "word_position"],
        ROWS_PER_SAMPLE // _TEXTS_PER_SAMPLE,
    )
    return slices.scan(
        explode_occurrences(texts, text, order), running_count=running_count()
    )


def union_texts_and_totals(
    texts: DataFrame, text: Column, order: Sequence[str], totals: DataFrame
) -> DataFrame:
    """Union texts with word totals, representing each total as a single-word text with null `order` columns."""
    totals_as_texts = totals.withColumnRenamed("word", "text")
    return totals_as_texts.unionByName(
        texts.select(*order, text.alias("text")), allowMissingColumns=True
    )


def derive_running_counts_from_totals(
    texts_and_totals: DataFrame, order: Sequence[str]
) -> DataFrame:
    """Derive `running_count` for each word occurrence in the latest texts from totals that already include them.

    Takes the output of `union_texts_and_totals`. Each word's total sorts first, followed by its occurrences
    in reverse order, each subtracting one. Unlike a join on the word, this avoids skew by keeping a very
    frequent word spread across many tasks.
    """
    position_cols = [*order, "word_position"]
    # The bitwise complement reverses the order of integers and, unlike negation, can't overflow.
    reverse_keys = {
        f"reverse_{column}": F.bitwise_not(column) for column in position_cols
    }
    deltas = explode_occurrences(
        texts_and_totals, F.col("text"), [*order, "total_count"]
    ).select(
        "word",
        F.coalesce("total_count", F.lit(-1)).alias("change"),
        *(expr.alias(name) for name, expr in reverse_keys.items()),
    )
    restored_cols = (
        F.bitwise_not(name).alias(column)
        for name, column in zip(reverse_keys, position_cols)
    )
    return (
        RangeSlices(deltas, ["word"], list(reverse_keys))
        .scan(deltas, count_before=running_sum("change"))
        .filter("change < 0")
        .select(
            *restored_cols, "word", (F.col("count_before") + 1).alias("running_count")
        )
    )


def find_top_words(counts: DataFrame, limit: int) -> DataFrame:
    """Return the top `limit` words by count per window, with ties in byte order. Each task keeps only its local top N."""
    rank_window = Window.partitionBy("window_start_ms").orderBy(
        F.desc("word_count"), "word"
    )
    ranked = counts.select(
        "window_start_ms",
        F.row_number().over(rank_window).alias("word_rank"),
        "word",
        "word_count",
    )
    return ranked.filter(f"word_rank <= {limit}")


class FrequentWords:
    """A Misra-Gries heavy-hitters summary of a stream's words, whose size depends only on `support`.

    It reports every word with a relative frequency of at least `support` and none below `support / 2`.
    The count error is less than `support / 2` times the total, regardless of how the stream is batched
    (Agarwal et al., Mergeable Summaries, PODS 2012).
    """

    SCHEMA = "word STRING, counter BIGINT, subtracted BIGINT, total_words BIGINT"

    def __init__(self, support: float):
        if not 0 < support <= 1:
            raise ValueError("support must be a share above 0")
        self.support = support
        self.counters = math.ceil(2 / support)

    def merge(self, summary: DataFrame, new_words: DataFrame) -> DataFrame:
        """Merge a batch of words into `summary` and return the updated summary."""
        counts = (
            new_words.select("word", F.lit(1).alias("counter"))
            .unionByName(summary.select("word", "counter"))
            .groupBy("word")
            .agg(F.sum("counter").alias("counter"))
        )

        def scalar_or_zero(df: DataFrame, aggregate: Column) -> Column:
            return df.select(F.coalesce(aggregate, F.lit(0))).scalar()

        new_word_count = scalar_or_zero(counts, F.sum("counter")) - scalar_or_zero(
            summary, F.sum("counter")
        )
        # Keep one counter beyond capacity. Its value is the decrement, so it ends up at zero.
        top_counts = counts.orderBy(F.desc("counter"), "word").limit(self.counters + 1)
        decrement = F.when(F.count("*") > self.counters, F.min("counter")).otherwise(0)
        collected_counts = top_counts.agg(
            F.collect_list(F.struct("word", "counter")).alias("kept"),
            decrement.alias("excess"),
        )
        return collected_counts.select(F.inline("kept"), "excess").select(
            "word",
            (F.col("counter") - F.col("excess")).alias("counter"),
            (scalar_or_zero(summary, F.max("subtracted")) + F.col("excess")).alias(
                "subtracted"
            ),
            (scalar_or_zero(summary, F.max("total_words")) + new_word_count).alias(
                "total_words"
            ),
        )

    def report(self, summary: DataFrame) -> DataFrame:
        """Return the frequent words. `approx_count` is an upper bound on the true count."""
        estimates = summary.selectExpr(
            "word", "counter + subtracted AS approx_count", "total_words"
        )
        return estimates.filter(f"approx_count >= total_words * {self.support!r}BD")


def estimate_vocabulary_growth(messages: DataFrame, size_ms: int) -> DataFrame:
    """Return each record-time window's word count and its approximate per-window and cumulative distinct counts.

    Sketches are merged within spans of windows and then across spans, so no task has to read every
    window's sketch. Each sketch depends only on its set of input words.
    """
    union_expr = f"theta_union_agg(sketch, {SKETCH_BITS})"
    windows = (
        messages.select(
            window_start("unix_millis(record_time)", size_ms).alias("window_start_ms"),
            "msg_value",
        )
        .select("window_start_ms", explode_words(message_text()))
        .groupBy("window_start_ms", sketches.assign_bucket("word"))
        # Hash the words first because the sketch ignores empty strings.
        .agg(
            F.count("*").alias("word_count"),
            sketches.build_bucket_sketch(F.xxhash64("word")).alias("sketch"),
        )
        .groupBy("window_start_ms")
        .agg(
            F.sum("word_count").alias("word_count"),
            sketches.union("sketch").alias("sketch"),
        )
        .withColumn(
            "span", window_start("window_start_ms", size_ms * _WINDOWS_PER_SPAN)
        )
    )
    preceding_spans = (
        windows.groupBy("span")
        .agg(F.expr(f"{union_expr} AS sketch"))
        .selectExpr(
            "span",
            f"{union_expr} OVER (ORDER BY span ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS earlier",
        )
    )
    running_union_expr = f"{union_expr} OVER (PARTITION BY span ORDER BY window_start_ms ROWS UNBOUNDED PRECEDING)"
    return (
        windows.withColumn("in_span", F.expr(running_union_expr))
        .join(preceding_spans, "span")
        .selectExpr(
            "window_start_ms",
            "word_count",
            "theta_sketch_estimate(sketch) AS approx_distinct",
            f"theta_sketch_estimate(theta_union(in_span, earlier, {SKETCH_BITS})) AS approx_distinct_so_far",
        )
    )
