import os
import random
from collections import Counter

import pytest

from streamgauge.operators import words
from streamgauge.plans import text
from streamgauge.sinks.outputs import ConsoleOutput
from streamgauge.sources.topics import StoredTopic
from streamgauge.storage.tables import AppendTable
from streamgauge.streaming import word_jobs
from streamgauge.streaming.runner import RunConfig
from tests.building import T0, messages, collect_sorted_rows


def test_decode_text_splits_on_spaces_only(spark):
    cases = {
        "a b a": ["a", "b", "a"],
        "a  b": ["a", "", "b"],
        " a": ["", "a"],
        "a  ": ["a"],
        "": [""],
        "   ": [],
        None: [],
        "a\tb A,\n ": ["a\tb", "A,\n "],
        b"made-up \xff\xe2\x82": ["made-up", "��"],
    }
    decoded_rows = (
        words.decode_text(messages(spark, cases)).orderBy("msg_offset").collect()
    )
    assert [row.words for row in decoded_rows] == list(cases.values())
    assert [row.is_valid_utf8 for row in decoded_rows][-3:] == [None, True, False]


def test_running_counts_print_in_order_and_persist_across_restarts(bench, capsys):
    def run_and_capture_output(*lines):
        bench.send(*((0, line) for line in lines))
        word_jobs.start_word_count(
            bench.stream(), bench.once, ConsoleOutput(word_jobs.OCCURRENCE_ORDER)
        ).wait()
        return capsys.readouterr().out.split()

    assert run_and_capture_output("a b a") == ["(a,1)", "(b,1)", "(a,2)"]
    assert run_and_capture_output("b a", None, " a") == [
        "(b,2)",
        "(a,3)",
        "(,1)",
        "(a,4)",
    ]


def test_batch_recomputed_after_cache_loss_is_counted_once(spark, bench, capsys):
    def clear_cache_and_print(batch_df, batch_id):
        spark.catalog.clearCache()
        ConsoleOutput(word_jobs.OCCURRENCE_ORDER)(batch_df, batch_id)

    job = word_jobs.start_word_count(bench.stream(), bench.live, clear_cache_and_print)
    for line in ("a b a", "b a"):
        bench.send((0, line))
        job.catch_up()
    assert capsys.readouterr().out.split() == [
        "(a,1)",
        "(b,1)",
        "(a,2)",
        "(b,2)",
        "(a,3)",
    ]


def test_totals_are_unaffected_by_batching_or_runs_without_new_data(spark, bench):
    for line in ("a b a", "b c", "a"):
        bench.send((0, line))
    for _ in range(2):
        stream_df = StoredTopic(str(bench.topic), max_files_per_batch=1).stream(spark)
        job = word_jobs.start_word_totals(stream_df, bench.once, bench.path())
        assert collect_sorted_rows(job.result()) == [("a", 3), ("b", 2), ("c", 1)]


@pytest.mark.parametrize(("limit", "batches"), [(2, 2), (100, 1)])
def test_running_counts_follow_offset_order_regardless_of_batch_limit_and_file_mtime(
    spark, bench, limit, batches
):
    for line in ("a b", "a", "b a", "a"):
        bench.send((0, line))
    for age_minutes, file in enumerate(sorted(bench.topic.iterdir())):
        os.utime(file, (T0 // 1000 - age_minutes * 60,) * 2)
    console = AppendTable(spark, bench.path(), text.PRINTED_COUNTS_SCHEMA)
    word_jobs.count_stored_words(
        spark,
        StoredTopic(str(bench.topic)),
        bench.path("checkpoint"),
        console.append,
        limit,
    )
    output_rows = collect_sorted_rows(
        console.read(), "msg_offset", "word_position", "value"
    )
    assert [row[-1] for row in output_rows] == [
        "(a,1)",
        "(b,1)",
        "(a,2)",
        "(b,2)",
        "(a,3)",
        "(a,4)",
    ]
    assert len(console.batches()) == batches


def test_initial_totals_are_applied_once_across_restarts(spark, bench):
    seed_df = spark.sql("VALUES ('a', 10), ('', 2), ('unseen', 5)").toDF(
        "word", "total_count"
    )
    for initial_totals in (seed_df, seed_df, None):
        bench.send((0, " a b"))
        job = word_jobs.start_word_totals(
            bench.stream(), bench.once, bench.path(), initial_totals
        ).wait()
    assert collect_sorted_rows(job.read()) == [
        ("", 5),
        ("a", 13),
        ("b", 3),
        ("unseen", 5),
    ]


def test_saved_totals_can_only_seed_new_checkpoint(spark, bench, capsys):
    console = ConsoleOutput(word_jobs.OCCURRENCE_ORDER)
    bench.send((0, "a b a"))
    word_jobs.start_word_count(bench.stream(), bench.once, console).wait()
    saved_totals_df = word_jobs.saved_totals(spark, bench.once)
    with pytest.raises(ValueError, match="new checkpoint"):
        word_jobs.start_word_count(bench.stream(), bench.once, console, saved_totals_df)

    messages(spark, ["c a"]).write.parquet(bench.path("new-topic"))
    new_stream_df = StoredTopic(bench.path("new-topic")).stream(spark)
    word_jobs.start_word_count(
        new_stream_df, RunConfig(bench.path("new-checkpoint")), console, saved_totals_df
    ).wait()
    assert capsys.readouterr().out.split() == [
        "(a,1)",
        "(b,1)",
        "(a,2)",
        "(c,1)",
        "(a,3)",
    ]


def test_blank_message_closes_top_words_window_and_late_words_are_dropped(bench):
    job = word_jobs.start_top_words(bench.stream(), bench.live, bench.path(), limit=3)
    for batch in (
        [(0, "😀 ￮ b  b"), (604_999, None)],
        [(1, "z")],
        [(605_000, "  ")],
        [(2, "late late late")],
    ):
        bench.send(*batch)
        job.catch_up()
    assert collect_sorted_rows(job.read()) == [
        (T0, 1, "b", 2),
        (T0, 2, "z", 1),
        (T0, 3, "￮", 1),
    ]


def assert_frequent_word_bounds(
    estimates: list[tuple], exact_counts: Counter, support: float
) -> None:
    total = exact_counts.total()
    assert {
        word for word, count in exact_counts.items() if count >= support * total
    } <= {word for word, _, _ in estimates}
    for word, estimate, total_words in estimates:
        assert total_words == total
        assert exact_counts[word] >= support * total / 2
        assert abs(estimate - exact_counts[word]) <= support * total / 2


def test_frequent_words_meet_error_bounds_with_fixed_size_sketch(spark, bench):
    rng = random.Random(8)
    batches = [[f"once{i}" for i in range(500)], [""]]
    for trending_word in ("early", "middle", "late"):
        rare_words = [f"rare{rng.randrange(5000)}" for _ in range(1500)]
        batches.append(
            rare_words
            + [trending_word] * 300
            + ["steady"] * 130
            + [f"warm{i}" for i in range(12)] * 40
        )
    for batch in batches:
        bench.send((0, " ".join(batch)))
    stream_df = StoredTopic(str(bench.topic), max_files_per_batch=1).stream(spark)
    estimates = collect_sorted_rows(
        word_jobs.start_frequent_words(
            stream_df, bench.once, bench.path(), support=0.05
        ).result()
    )

    assert_frequent_word_bounds(
        estimates, Counter(word for batch in batches for word in batch if word), 0.05
    )
    assert (
        max(
            row["count"]
            for row in spark.read.parquet(bench.path())
            .groupBy("batch")
            .count()
            .collect()
        )
        == 41
    )


def test_vocabulary_growth_estimates_stay_within_five_percent_over_long_history(
    spark, bench
):
    rng = random.Random(9)
    sample_sizes = {-300: 3, 0: 40_000, 1: 30_000, 255: 5, 256: 30_000, 9000: 1}
    words_by_window = {
        window_index: [""] + [f"w{rng.randrange(100_000)}" for _ in range(size)]
        for window_index, size in sample_sizes.items()
    }
    bench.send(
        (2 * 600_000, None),
        *(
            (window_index * 600_000, " ".join(tokens))
            for window_index, tokens in words_by_window.items()
        ),
    )
    estimates = collect_sorted_rows(
        words.estimate_vocabulary_growth(
            StoredTopic(str(bench.topic)).read(spark), 600_000
        )
    )

    assert [row[:2] for row in estimates] == [
        (T0 + window_index * 600_000, len(tokens))
        for window_index, tokens in words_by_window.items()
    ]
    vocabulary = set()
    for (_, _, window_distinct, cumulative_distinct), tokens in zip(
        estimates, words_by_window.values()
    ):
        vocabulary |= set(tokens)
        assert window_distinct == pytest.approx(len(set(tokens)), rel=0.05)
        assert cumulative_distinct == pytest.approx(len(vocabulary), rel=0.05)
