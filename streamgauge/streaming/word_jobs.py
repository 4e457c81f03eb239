"""Streaming word count jobs over text messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamgauge.functions.formats import format_word_count_line
from streamgauge.operators import words
from streamgauge.sinks.outputs import Output
from streamgauge.sources.relay import TopicRelay
from streamgauge.sources.topics import ARRIVAL_ORDER, StoredTopic
from streamgauge.storage.folders import Folder
from streamgauge.storage.tables import (
    BATCH_COLUMN,
    AppendTable,
    KeyedTable,
    SnapshotTable,
)
from streamgauge.streaming import event_time
from streamgauge.streaming.runner import Job, RunConfig

OCCURRENCE_ORDER = (*ARRIVAL_ORDER, "word_position")
TOP_WORDS_SCHEMA = (
    "window_start_ms BIGINT, word_rank INT, word STRING, word_count BIGINT"
)

# Subdirectories of the checkpoint directory.
WORD_COUNT_QUERY_NAME = "word-count"
_INITIAL_TOTALS_DIR = "initial-word-totals"
_RELAY_DIR = "_relay/text"


def _stream_word_totals(
    messages: DataFrame, run: RunConfig, initial_totals: DataFrame | None
) -> DataFrame:
    """Build the stream of per-word totals.

    Initial totals are saved in the checkpoint directory and seed the state as a second stream, so they
    are counted once and don't need to be passed to later runs.
    """
    spark = messages.sparkSession
    checkpoint = Folder(spark, run.checkpoint)
    seed_dir = checkpoint / _INITIAL_TOTALS_DIR
    if initial_totals is not None and not seed_dir.exists():
        if checkpoint.names():
            raise ValueError(
                f"initial totals need a new checkpoint, but {checkpoint.path} is in use"
            )
        typed_df = initial_totals.select("word", F.col("total_count").cast("bigint"))
        checkpoint.publish(_INITIAL_TOTALS_DIR, typed_df.write.parquet)
    seed_df = (
        spark.readStream.schema(words.TOTALS_SCHEMA).parquet(seed_dir.path)
        if seed_dir.exists()
        else None
    )
    return words.compute_word_totals(messages, words.message_text(), seed_df)


def start_word_count(
    messages: DataFrame,
    run: RunConfig,
    console: Output,
    initial_totals: DataFrame | None = None,
) -> Job:
    """Print "(word,count)" with the running count for every occurrence of a word. Counts never expire.

    The state store holds one total per word. Each batch contains both the updated totals and its
    messages, and the running count at each occurrence is derived backwards from the totals.

    Within a batch, words are counted in arrival order, so batch boundaries don't affect the result as long
    as the batches follow that order. `count_stored_words` guarantees this for a stored topic.
    """
    totals = _stream_word_totals(messages, run, initial_totals)
    texts_and_totals = words.union_texts_and_totals(
        messages, words.message_text(), ARRIVAL_ORDER, totals
    )

    def print_counts(batch_df: DataFrame, batch_id: int) -> None:
        counts = words.derive_running_counts_from_totals(batch_df, ARRIVAL_ORDER)
        console(
            counts.withColumn("value", format_word_count_line("word", "running_count")),
            batch_id,
        )

    return Job(
        run.deliver(
            WORD_COUNT_QUERY_NAME, texts_and_totals, print_counts, mode="update"
        )
    )


def count_stored_words(
    spark: SparkSession,
    topic: StoredTopic,
    checkpoint: str,
    console: Output,
    max_messages: int,
    initial_totals: DataFrame | None = None,
) -> None:
    """Run the word count over a stored topic in batches of about `max_messages`.

    The output is independent of the batch size, and a single query processes all batches. A later run on the
    same `checkpoint` processes only newly added messages.
    """
    relay = TopicRelay(spark, topic, f"{checkpoint}/{_RELAY_DIR}")
    deliveries = relay.deliveries(max_messages)
    job = start_word_count(
        relay.topic.stream(spark),
        RunConfig(checkpoint, "0 seconds"),
        console,
        initial_totals,
    )
    try:
        job.catch_up()
        for _ in deliveries:
            job.catch_up()
    finally:
        job.stop()


def saved_totals(spark: SparkSession, run: RunConfig) -> DataFrame:
    """Read the totals from the word count checkpoint, as of its last committed batch.

    Pass them as `initial_totals` with a new checkpoint to migrate the counts to a different number of partitions.
    """
    state = run.saved_state(spark, WORD_COUNT_QUERY_NAME)
    return state.select("key.word", F.col("value.sum").alias("total_count"))


def start_word_totals(
    messages: DataFrame,
    run: RunConfig,
    table: str,
    initial_totals: DataFrame | None = None,
) -> Job:
    """Maintain per-word totals in `table` by upserting the words updated in each batch."""
    target = KeyedTable(messages.sparkSession, table, ["word"], words.TOTALS_SCHEMA)
    query = run.deliver(
        "word-totals",
        _stream_word_totals(messages, run, initial_totals),
        target.upsert,
        mode="update",
    )
    return Job(query, read=target.read)


def start_top_words(
    messages: DataFrame,
    run: RunConfig,
    table: str,
    size_seconds: int = 600,
    delay_seconds: int = 5,
    limit: int = 10,
) -> Job:
    """Append the most frequent words of each closed record-time window exactly once, excluding empty words."""
    counts = (
        event_time.with_watermark(
            messages.withColumn("event_ms", F.unix_millis("record_time")), delay_seconds
        )
        .select("event_time", words.explode_words(words.message_text()))
        .filter("word != ''")
        .groupBy(event_time.window(size_seconds), "word")
        .agg(F.count("*").alias("word_count"))
    )
    rankings = AppendTable(messages.sparkSession, table, TOP_WORDS_SCHEMA)

    def append_top_words(batch_df: DataFrame, batch_id: int) -> None:
        rankings.append(words.find_top_words(batch_df, limit), batch_id)

    query = run.deliver(
        "top-words", event_time.with_window_bounds(counts), append_top_words
    )
    return Job(query, read=lambda: rankings.read().drop(BATCH_COLUMN))


def start_frequent_words(
    messages: DataFrame, run: RunConfig, table: str, support: float = 0.001
) -> Job:
    """Track words with a relative frequency of at least `support`. The summary doesn't grow with the vocabulary."""
    sketch = words.FrequentWords(support)
    summaries = SnapshotTable(messages.sparkSession, table, sketch.SCHEMA)

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_words = batch_df.select(words.explode_words(words.message_text())).filter(
            "word != ''"
        )
        summaries.replace(
            sketch.merge(summaries.read(before=batch_id), new_words), batch_id
        )

    query = run.for_each_batch(
        "frequent-words", messages.select("msg_value"), merge_batch
    )
    return Job(query, read=lambda: sketch.report(summaries.read()))
