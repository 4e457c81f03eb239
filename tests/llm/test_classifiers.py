import subprocess
import sys
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from streamgauge.llm import batches, quality, queries, toxicity
from streamgauge.llm.corpus import in_fold
from streamgauge.llm.toxicity import (
    ToxicityModel,
    compute_non_negative_risk,
    score_toxicity,
    train_toxicity_model,
)
from streamgauge.session import forced_settings
from tests.llm.building import (
    collect_by_id,
    generate_text,
    make_texts_df,
    with_conflicting_columns,
)

# Made-up insults.
INSULTS = ("grobnik", "snarfle", "blagmo")


def make_toxic_text(seed: int, num_words: int = 60) -> str:
    return f"{generate_text(seed, num_words)} {INSULTS[seed % 3].upper()}! {INSULTS[(seed + 1) % 3]}"


def make_junk_text(seed: int) -> str:
    words = generate_text(seed, 40 + seed % 50).split()
    return (
        "%%% ".join(words),
        " | ".join(words),
        " ".join(word for word in words[:8] for _ in range(9)),
    )[seed % 3]


def compute_held_out_rates(scores, labels, label_col: str) -> tuple[float, float]:
    """Return the false positive and true positive rates on the held-out labelled rows."""
    rates = dict(
        scores.filter("held_out")
        .join(labels, "doc_id")
        .groupBy(label_col)
        .agg(F.avg("predicted"))
        .collect()
    )
    return rates[0], rates[1]


@pytest.fixture(scope="module")
def toxicity_model(spark):
    """Train on a corpus where 20% of the texts are toxic but only half of those are labelled positive."""
    docs = make_texts_df(
        spark,
        [
            *(
                (n, generate_text(n, 60) if n % 5 else make_toxic_text(n))
                for n in range(400)
            ),
            (400, None),
            (None, "x"),
        ],
    )
    positives = spark.createDataFrame(
        [(n,) for n in (*range(0, 400, 10), 0, None, 9_999)], "doc_id BIGINT"
    )
    return train_toxicity_model(with_conflicting_columns(docs), positives, prior=0.2)


def test_toxicity_model_learns_without_negative_labels(spark, toxicity_model):
    unseen = make_texts_df(
        spark,
        (
            (n, make_toxic_text(n) if n % 2 else generate_text(n, 60))
            for n in range(1_000, 1_060)
        ),
    )
    assert all(
        row.predicted == row.doc_id % 2
        for row in score_toxicity(unseen, toxicity_model).collect()
    )


def test_toxicity_model_learns_all_predictive_words_in_large_vocabulary(spark):
    # Made-up insults, each with distinct stems.
    insults = [
        f"zz{first}{second}grobnik"
        for first in "abcdefghijkl"
        for second in "abcdefghijkl"
    ]
    docs = make_texts_df(
        spark,
        (
            (n, f"{generate_text(n, 20)} {'' if n % 5 else insults[n // 5 % 144]}")
            for n in range(14_400)
        ),
    )
    model = train_toxicity_model(docs, docs.filter("doc_id % 5 = 0"), prior=0.2)
    unseen = make_texts_df(
        spark,
        (
            (n, f"{generate_text(-1 - n, 20)} {insults[n // 2] if n % 2 else ''}")
            for n in range(288)
        ),
    )
    assert [
        row.doc_id
        for row in score_toxicity(unseen, model).collect()
        if row.predicted != row.doc_id % 2
    ] == []


@pytest.mark.parametrize("toxic_in_ten", [4, 7])
def test_toxicity_model_learns_with_high_class_prior(spark, toxic_in_ten):
    docs = make_texts_df(
        spark,
        (
            (n, make_toxic_text(n) if n % 10 < toxic_in_ten else generate_text(n, 60))
            for n in range(1_000)
        ),
    )
    model = train_toxicity_model(
        docs, docs.filter(f"doc_id % 20 < {toxic_in_ten}"), prior=toxic_in_ten / 10
    )
    unseen = make_texts_df(
        spark,
        (
            (n, make_toxic_text(n) if n % 2 else generate_text(n, 60))
            for n in range(1_000, 1_060)
        ),
    )
    assert [
        row.doc_id
        for row in score_toxicity(unseen, model).collect()
        if row.predicted != row.doc_id % 2
    ] == []


def test_score_toxicity_handles_edge_case_texts(spark, toxicity_model):
    rows = [
        (1, None),
        (2, ""),
        (3, "ther " * 200_000 + make_toxic_text(3)),
        (4, "ther " * 200_000),
        (None, "grobniks snarfled"),
    ]
    result = score_toxicity(
        with_conflicting_columns(make_texts_df(spark, rows + rows)), toxicity_model
    )
    assert result.count() == 10 and result.distinct().count() == 5
    rows_by_id = collect_by_id(result)
    assert {n: row.predicted for n, row in rows_by_id.items()} == {
        1: 0,
        2: 0,
        3: 1,
        4: 0,
        None: 1,
    }
    assert 0 <= rows_by_id[1].score == rows_by_id[2].score < 0.5
    assert score_toxicity(make_texts_df(spark, []), toxicity_model).collect() == []


def test_toxicity_score_equals_prior_without_positive_labels(spark):
    docs = make_texts_df(spark, [(1, "grobnik"), (2, None)])
    model = train_toxicity_model(docs, docs.limit(0), prior=0.25)
    assert [
        row.score for row in score_toxicity(docs, model).collect()
    ] == pytest.approx([0.25, 0.25])


def test_toxicity_scores_stay_in_range_without_predictive_words(spark):
    docs = make_texts_df(spark, [(1, "ther"), (2, "ing"), (3, "")])
    model = train_toxicity_model(docs, docs.filter("doc_id = 1"), prior=0.1)
    assert all(0 <= row.score <= 1 for row in score_toxicity(docs, model).collect())


@pytest.fixture(scope="module")
def sample_toxicity(spark, sample_data):
    return queries.toxicity_scores(spark, sample_data)


def test_toxicity_held_out_metrics_on_sample_data(spark, sample_data, sample_toxicity):
    labels = spark.read.parquet(f"{sample_data}/labels.parquet")
    false_positive_rate, recall = compute_held_out_rates(
        sample_toxicity, labels, "toxic"
    )
    assert false_positive_rate < 0.03 and recall >= 0.5


@pytest.mark.parametrize(
    ("weights", "overfitted"), [([0.3, 0.1, -1.0], False), ([9.0, 9.0, -14.0], True)]
)
def test_risk_and_gradient_match_numpy_reference(spark, weights, overfitted):
    rng, prior = np.random.default_rng(0), 0.4
    inputs = np.column_stack([rng.integers(0, 3, (200, 2)) / 2, np.ones(200)])
    pos_mask = inputs[:, :2].min(axis=1) == 1

    def compute_class_risks(coefficients: np.ndarray) -> np.ndarray:
        scores = 1 / (1 + np.exp(-inputs @ coefficients))
        return np.array(
            [
                prior * (1 - scores[pos_mask]).mean(),
                scores.mean() - prior * scores[pos_mask].mean(),
            ]
        )

    rows = [
        (
            np.flatnonzero(row).tolist(),
            row[row != 0].tolist(),
            float(is_positive / pos_mask.sum()),
            1 / 200,
        )
        for row, is_positive in zip(inputs, pos_mask, strict=True)
    ]
    schema = (
        "columns ARRAY<INT>, values ARRAY<FLOAT>, positive DOUBLE, unlabelled DOUBLE"
    )
    risk = compute_non_negative_risk(
        spark.createDataFrame(rows, schema).repartition(5), np.array(weights), prior
    )
    pos_risk, neg_risk = compute_class_risks(np.array(weights))
    finite_diffs = [
        compute_class_risks(weights + h) - compute_class_risks(weights - h)
        for h in np.eye(3) * 1e-5
    ]
    assert risk.overfitted == overfitted == (
        neg_risk < 0
    ) and risk.value == pytest.approx(pos_risk + max(neg_risk, 0))
    assert risk.gradient == pytest.approx(
        np.array(finite_diffs) @ ([0, -1] if overfitted else [1, 1]) / 2e-5, abs=1e-8
    )


def test_large_feature_set_is_counted_exactly_with_one_task_per_core(
    spark, monkeypatch
):
    def spy(df, *args, original_fn=batches.sum_over_partitions):
        partition_counts.append(df.rdd.getNumPartitions())
        return original_fn(df, *args)

    partition_counts = []
    cores = spark.sparkContext.defaultParallelism
    monkeypatch.setattr(batches, "sum_over_partitions", spy)
    docs = make_texts_df(
        spark, [(n, f"{n} {'' if n % 4 else INSULTS[0]}") for n in range(400)] * 2
    )
    features = np.append(
        np.arange(1, 10_000), int.from_bytes(INSULTS[0][:4].encode(), "little")
    )
    settings = {
        "spark.sql.shuffle.partitions": str(4 * cores),
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with forced_settings(spark, settings):
        lifts = toxicity._compute_feature_lifts(
            docs, features, np.full(len(features), 0.5), prior=1e-3
        )
    assert partition_counts == [cores]
    assert lifts.tolist() == [0.5 * 402] * 9_999 + [0.5 * 402 / 101]


def test_toxicity_threshold_is_inclusive(spark):
    zero_weight_model = ToxicityModel(np.zeros(0, np.int64), np.zeros(2))
    assert score_toxicity(
        make_texts_df(spark, [(1, "ther")]), zero_weight_model
    ).collect() == [(1, "ther", 0.5, 1)]


@pytest.mark.parametrize(("toxic", "copies"), [(1, 5_000), (0, 20_000)])
def test_labelled_duplicates_do_not_change_toxicity(
    spark, sample_data, sample_toxicity, tmp_path, toxic, copies
):
    docs, labels = (
        spark.read.parquet(f"{sample_data}/{name}.parquet")
        for name in ("documents", "labels")
    )
    train_labels = labels.filter(~in_fold(0, folds=5) & (F.col("toxic") == toxic))
    original = docs.join(train_labels, "doc_id").orderBy("n_chars", "doc_id").limit(1)
    duplicates = original.withColumn(
        "doc_id", F.expr(f"explode(sequence(1000001L, {1_000_000 + copies}L))")
    )
    for name, df in (("documents", docs), ("labels", labels)):
        df.union(duplicates.select(df.columns)).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    rescored = collect_by_id(
        queries.toxicity_scores(spark, str(tmp_path)).filter("doc_id < 1000000")
    )
    assert all(
        rescored[row.doc_id].score == pytest.approx(row.score, abs=1e-6)
        for row in sample_toxicity.collect()
    )


def test_document_statistics_match_hand_computed_values(spark):
    (row,) = (
        make_texts_df(spark, [(1, "Ab ab ab 12.\n#\n#")])
        .select(quality.compute_document_statistics("text"))
        .collect()
    )
    ratios = [
        1 / 11,
        2 / 11,
        1 / 11,
        2 / 11,
        3 / 6,
        2 / 6,
        6 / 6,
        2 / 6,
        4 / 6,
        2 / 6,
        1 / 3,
        1 / 3,
    ]
    assert row[0] == pytest.approx([*np.log1p([6, 11 / 6, 2]), *np.sqrt(ratios)])


def test_isotonic_fit_pools_violators():
    assert quality.fit_isotonic_regression(
        np.array([0.1, 0.6, 0.3, 0.9]), np.array([1, 1, 2, 1])
    ) == pytest.approx([0.1, 0.4, 0.4, 0.9])


def test_ridge_inverse_succeeds_after_fork():
    script = """
import subprocess
import numpy as np
from streamgauge.llm.quality import ridge_inverse

subprocess.run(["true"], preexec_fn=lambda: None)
gram = np.ones((512, 512))
assert np.allclose(ridge_inverse(gram, 0.1) @ (gram + 0.1 * np.eye(512)), np.eye(512))
"""
    subprocess.run(
        [sys.executable, "-c", script],
        cwd=Path(quality.__file__).parents[2],
        check=True,
        timeout=120,
    )


def test_distributed_ridge_fit_matches_closed_form_solution(spark):
    rng = np.random.default_rng(0)
    statistics = rng.normal(size=(300, len(quality.STATISTIC_NAMES)))
    labels = (np.abs(statistics[:, 0]) > 0.7).astype(float)
    df = spark.createDataFrame(
        zip(statistics.tolist(), labels.tolist()),
        "statistics ARRAY<DOUBLE>, label DOUBLE",
    )
    model = quality.train_quality_model(
        df.repartition(5), n_features=512, length_scale=5.0, ridge=0.1
    )
    design = model.features(statistics)
    assert np.allclose(
        model.weights,
        np.linalg.solve(design.T @ design + 0.1 * np.eye(512), design.T @ labels),
    )
    standardized = (statistics - statistics.mean(axis=0)) / statistics.std(axis=0)
    kernel = np.exp(
        -((standardized[:, None] - standardized) ** 2).sum(axis=2) / (2 * 5.0**2)
    )
    assert np.abs(design @ design.T - kernel).mean() < 0.05
    assert (np.diff(model.probabilities) >= 0).all()


def test_calibration_matches_leave_one_out_refits(spark):
    rng = np.random.default_rng(1)
    statistics = rng.normal(size=(60, len(quality.STATISTIC_NAMES)))
    labels = (statistics[:, 0] + rng.normal(size=60) > 0).astype(float)
    df = spark.createDataFrame(
        zip(statistics.tolist(), labels.tolist()),
        "statistics ARRAY<DOUBLE>, label DOUBLE",
    )
    model = quality.train_quality_model(df, n_features=16, ridge=0.1)
    design = model.features(statistics)

    def compute_loo_score(index: int) -> float:
        x_train = np.delete(design, index, axis=0)
        y_train = np.delete(labels, index)
        return design[index] @ np.linalg.solve(
            x_train.T @ x_train + 0.1 * np.eye(16), x_train.T @ y_train
        )

    loo_scores = np.clip(list(map(compute_loo_score, range(60))), 0, 1)
    bin_ids = np.unique(
        np.rint(loo_scores * (quality._CALIBRATION_BINS - 1)), return_inverse=True
    )[1]
    knots = np.bincount(bin_ids, loo_scores) / np.bincount(bin_ids)
    # Max-min formula for isotonic regression: maximize over interval starts the minimum mean over interval ends.
    curve = [
        max(
            min(
                labels[(a <= bin_ids) & (bin_ids <= b)].mean()
                for b in range(i, len(knots))
            )
            for a in range(i + 1)
        )
        for i in range(len(knots))
    ]
    scores = [score for (score,) in df.select(model.score("statistics")).collect()]
    assert scores == pytest.approx(
        np.interp(design @ model.weights, knots, curve), abs=1e-7
    )


def test_score_quality_handles_unseen_and_edge_case_texts(spark):
    corpus = [
        (n, generate_text(n, 30 + n) if n % 4 else make_junk_text(n))
        for n in range(240)
    ]
    edge_cases = [
        (300, None),
        (301, ""),
        (302, generate_text(302, 200_000)),
        (None, generate_text(303)),
        (304, make_junk_text(304)),
        (304, make_junk_text(304)),
    ]
    label_rows = [
        *((n, int(n % 4 > 0)) for n in range(200)),
        (1, 1),
        (2, None),
        (None, 0),
        (9_999, 0),
    ]
    labels = spark.createDataFrame(label_rows, "doc_id BIGINT, label INT")
    result = quality.score_quality(
        with_conflicting_columns(make_texts_df(spark, corpus + edge_cases)),
        labels,
        threshold=0.3,
    ).collect()
    assert (
        len(result) == 246
        and len(set(result)) == 245
        and all(0 <= row.score <= 1 for row in result)
    )
    rows_by_id = {row.doc_id: row for row in result}
    assert all(rows_by_id[n].predicted == (n % 4 > 0) for n in range(200, 240))
    assert rows_by_id[300].score == rows_by_id[301].score
    assert [rows_by_id[n].predicted for n in (302, None, 304)] == [1, 1, 0]


def test_score_quality_handles_empty_labels_and_documents(spark):
    labels = spark.createDataFrame([], "doc_id BIGINT, label INT")
    assert quality.score_quality(
        make_texts_df(spark, [(1, "ther")]), labels
    ).collect() == [(1, 0.5, 1)]
    assert quality.score_quality(make_texts_df(spark, []), labels).collect() == []


def test_quality_held_out_metrics_on_sample_data(spark, sample_data):
    labels = spark.read.parquet(f"{sample_data}/labels.parquet")
    false_positive_rate, recall = compute_held_out_rates(
        queries.quality_scores(spark, sample_data), labels, "quality"
    )
    assert false_positive_rate < 0.1 and recall > 0.98
