"""Plans that process text messages and documents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamgauge import batch
from streamgauge.functions.formats import format_word_count_line
from streamgauge.functions.times import MINUTE_MS
from streamgauge.operators import words
from streamgauge.plans.workspace import Workspace
from streamgauge.sources.dataset import Dataset
from streamgauge.storage.tables import BATCH_COLUMN
from streamgauge.streaming import word_jobs

PRINTED_COUNTS_SCHEMA = "msg_offset BIGINT, msg_partition BIGINT, word_position INT, word STRING, running_count BIGINT, value STRING"


def _read_backlog_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    return Dataset(spark, sf_dir).backlog("text_messages")


def _read_batched_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    return Dataset(spark, sf_dir).batches("text_messages")


def word_count_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream the text topic and print each word's running count at every occurrence."""
    dataset = Dataset(spark, sf_dir)
    workspace = Workspace(spark, "word-count")
    topic = dataset.topic("text_messages")
    console = workspace.stand_in("console", PRINTED_COUNTS_SCHEMA)
    word_jobs.count_stored_words(
        spark,
        topic,
        workspace.run().checkpoint,
        console.append,
        dataset.messages_per_batch(),
    )
    return console.read().drop(BATCH_COLUMN).withColumnRenamed("value", "line")


def word_totals_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream the text topic and upsert each word's current total into a table."""
    workspace = Workspace(spark, "word-totals")
    return word_jobs.start_word_totals(
        _read_batched_stream(spark, sf_dir), workspace.run(), workspace.path()
    ).result()


def word_totals_from_corpus(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Seed the streaming word totals from the stored documents to avoid replaying history."""
    workspace = Workspace(spark, "seeded-totals")
    initial_totals = words.compute_word_totals(
        Dataset(spark, sf_dir).documents(), F.col("text")
    )
    return word_jobs.start_word_totals(
        _read_batched_stream(spark, sf_dir),
        workspace.run(),
        workspace.path(),
        initial_totals,
    ).result()


def word_count_state_export(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the word count and export its totals from the checkpoint for migration to a new deployment."""
    workspace = Workspace(spark, "state-export")
    # Output lines are evaluated lazily, so the no-op sink never computes them.
    word_jobs.start_word_count(
        _read_batched_stream(spark, sf_dir),
        workspace.run(),
        lambda batch_df, batch_id: None,
    ).wait()
    return word_jobs.saved_totals(spark, workspace.run())


def top_words_per_window(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream the ten most frequent words in each closed ten-minute window."""
    workspace = Workspace(spark, "top-words")
    return word_jobs.start_top_words(
        _read_backlog_stream(spark, sf_dir), workspace.run(), workspace.path()
    ).result()


def approx_frequent_words(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream the words with a relative frequency of at least 0.1%, using bounded memory."""
    workspace = Workspace(spark, "frequent-words")
    return word_jobs.start_frequent_words(
        _read_batched_stream(spark, sf_dir), workspace.run(), workspace.path()
    ).result()


def decode_text_messages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Decode and tokenize each text message, replacing and flagging invalid bytes."""
    return words.decode_text(Dataset(spark, sf_dir).messages("text_messages"))


def approx_vocabulary_growth(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate distinct words per ten-minute window and cumulatively, to size the word count's state."""
    return words.estimate_vocabulary_growth(
        Dataset(spark, sf_dir).messages("text_messages"), 10 * MINUTE_MS
    )


def running_word_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the running count at each word occurrence in the stored documents, in document ID order."""
    return words.compute_running_counts(
        Dataset(spark, sf_dir).documents(), F.col("text"), ["doc_id"]
    )


def document_word_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute word totals for the stored documents, to seed or validate the streaming totals."""
    totals = batch.count_corpus_words(
        Dataset(spark, sf_dir).documents(), Workspace(spark, "corpus-totals").path()
    )
    return totals.withColumn("line", format_word_count_line("word", "total_count"))
