"""Toxicity classifier trained with positive-unlabelled (PU) learning on confirmed toxic documents.

There are no negative (non-toxic) examples, so the negative risk is estimated as the unlabelled risk minus the
prior-weighted contribution of the toxic class. The estimate is clipped at zero, since a negative value indicates
overfitting (Kiryo et al., Positive-Unlabeled Learning with Non-Negative Risk Estimator, 2017).

The unlabelled set is every distinct text in the corpus, and Spark aggregates its risk and gradient at each step.
The unlabelled set, the positive set and the prior all use deduplicated texts, so duplicates do not affect the model.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamgauge.llm import batches
from streamgauge.llm.rows import with_struct_fields
from streamgauge.storage.scratch import materialize

# Word prefixes of these byte lengths are also features, so unseen forms of a word share its weight.
_STEM_BYTES = (4, 5, 6, 7, 8)
# Feature selection thresholds: the minimum lift in toxic over non-toxic texts, and the minimum log-likelihood
# ratio statistic (roughly p = 0.001).
_MIN_LIFT, _MIN_ASSOCIATION = 3.0, 10.0
_STEPS = 30
_STEP_SIZE = 0.6
_MOMENTUM = 0.7
_VARIANCE_MEMORY = 0.99
_SPARSITY_PENALTY = 1e-4
_TYPICAL_WORDS = 300
# Aggregating the risk is cheap per row, so use large partitions.
_ROWS_PER_TASK = 200_000
# Each task emits up to one count per candidate feature, so size tasks to emit at most this many counts per text.
_COUNTS_PER_TEXT = 16

# Candidate features are sent to every task at eight bytes each. Exceeding this limit raises an error.
MAX_CANDIDATES = 10_000_000


class SparseFeatures(NamedTuple):
    """Feature matrix in CSR format with one row per text. Consecutive `offsets` delimit each row."""

    offsets: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def logits(self, weights: np.ndarray) -> np.ndarray:
        # Every row includes the bias term, so `reduceat` never sees an empty segment.
        return np.add.reduceat(self.values * weights[self.columns], self.offsets[:-1])


def _extract_word_features(words: pa.Array) -> np.ndarray:
    """Return one row of feature IDs per word: its hash, then its stems (0 where the word is too short)."""
    encoded = words.cast(pa.large_binary()).to_pylist()
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded)
    )
    prefixes = np.array(encoded, "S8").view("<u8")
    lengths = np.diff(batches.flatten_to_bytes(words)[1])
    stems = [
        (prefixes & np.uint64((1 << 8 * size) - 1)) * (lengths >= size)
        for size in _STEM_BYTES
    ]
    return np.column_stack([word_hashes, *stems]).view(np.int64)


def _featurize_texts(texts: pa.Array, features: np.ndarray) -> SparseFeatures:
    """Encode each text as the number of distinct words with each of the sorted `features`, its length and a bias term.

    The length is the number of distinct words. Both the counts and the length are log-scaled.
    """
    rows, codes, vocabulary = _extract_distinct_words(texts)
    packed_indices = [
        np.arange(len(texts)) << 32 | column
        for column in (len(features), len(features) + 1)
    ]
    for ids in _extract_word_features(vocabulary).T if len(features) else ():
        feature_indices = np.minimum(np.searchsorted(features, ids), len(features) - 1)
        matches = np.flatnonzero((features[feature_indices] == ids)[codes])
        packed_indices.append(rows[matches] << 32 | feature_indices[codes[matches]])
    pairs, counts = np.unique(np.concatenate(packed_indices), return_counts=True)
    offsets = batches.lengths_to_offsets(np.bincount(pairs >> 32, minlength=len(texts)))
    values = np.log1p(counts, dtype=np.float32)
    values[offsets[1:] - 2] = np.log1p(
        np.bincount(rows, minlength=len(texts)) / _TYPICAL_WORDS
    )
    values[offsets[1:] - 1] = 1
    return SparseFeatures(offsets, (pairs & 0xFFFFFFFF).astype(np.int32), values)


def _extract_distinct_words(texts: pa.Array) -> batches.WordIndex:
    """Tokenize `texts` and deduplicate the words within each text."""
    words = batches.tokenize_letter_runs(texts)
    pairs = _sorted_distinct(words.rows << 32 | words.codes)
    return batches.WordIndex(pairs >> 32, pairs & 0xFFFFFFFF, words.distinct)


def _sorted_distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[np.diff(values, prepend=-1) != 0]


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


@dataclass(frozen=True)
class ToxicityModel:
    """Logistic model with `weights` for the sorted `features`, followed by the text length and the bias term."""

    features: np.ndarray
    weights: np.ndarray

    def score(self, text: Column | str) -> Column:
        """Return the probability that the text as a whole is toxic."""

        def score_batch(texts: pa.Array) -> pa.Array:
            return pa.array(
                _sigmoid(_featurize_texts(texts, self.features).logits(self.weights))
            )

        return batches.apply_text_udf(score_batch, "DOUBLE", text)


class Risk(NamedTuple):
    """The non-negative risk for a set of weights, and the `gradient` for the next descent step."""

    value: float
    gradient: np.ndarray
    overfitted: bool


def compute_non_negative_risk(
    examples_df: DataFrame, weights: np.ndarray, prior: float
) -> Risk:
    """Compute the risk of `weights` under the sigmoid loss, summed over the partitions of `examples_df`.

    Each row holds a sparse feature vector (`columns`, `values`) and the fractions of `positive` and `unlabelled`
    texts with exactly that vector. If the negative-class risk estimate is below zero, the model is `overfitted`:
    the estimate is clipped to zero, and descending the returned gradient increases it again.
    """

    def compute_batch_sums(batch: pa.RecordBatch) -> np.ndarray:
        row_lengths = pc.list_value_length(batch["columns"]).to_numpy()
        matrix = SparseFeatures(
            batches.lengths_to_offsets(row_lengths),
            *(batch[name].flatten().to_numpy() for name in SparseFeatures._fields[1:]),
        )
        scores = _sigmoid(matrix.logits(weights))
        sums = []
        for sample_weights in (
            batch["positive"].to_numpy(),
            batch["unlabelled"].to_numpy(),
        ):
            gradient_terms = (
                np.repeat(sample_weights * scores * (1 - scores), row_lengths)
                * matrix.values
            )
            sums.append(
                np.append(
                    np.bincount(matrix.columns, gradient_terms, len(weights)),
                    sample_weights @ scores,
                )
            )
        return np.array(sums)

    # Each vector holds the loss gradient followed by the loss itself, treating the texts as non-toxic.
    positive, unlabelled = batches.sum_over_partitions(
        examples_df, compute_batch_sums, (2, len(weights) + 1)
    )
    negative = unlabelled - prior * positive
    overfitted = bool(negative[-1] < 0)
    gradient = -negative if overfitted else negative - prior * positive
    return Risk(
        prior * (1 - positive[-1]) + max(negative[-1], 0), gradient[:-1], overfitted
    )


def fit_non_negative_pu(
    examples_df: DataFrame,
    prior: float,
    scales: np.ndarray,
    toxic_frequencies: np.ndarray,
) -> np.ndarray:
    """Fit weights that minimize `compute_non_negative_risk`, using full-batch Adam.

    Features with larger `scales` are regularized less. Feature weights are constrained to be
    non-negative, so adding benign words cannot cancel the evidence in a toxic text.
    """
    scales = np.append(scales, [1, 1])
    weights = np.zeros(len(scales))
    weights[-1] = np.log(prior / (1 - prior))
    momentum = np.zeros_like(weights)
    variance = np.zeros_like(weights)
    # Scale the L1 penalty by frequency, as if inputs were standardized. A uniform penalty would zero out rare words.
    penalties = np.append(_SPARSITY_PENALTY * np.sqrt(toxic_frequencies), [0, 0])
    for step in range(1, _STEPS + 1):
        gradient = (
            compute_non_negative_risk(examples_df, weights * scales, prior).gradient
            * scales
            + penalties
        )
        momentum += (1 - _MOMENTUM) * (gradient - momentum)
        variance += (1 - _VARIANCE_MEMORY) * (gradient**2 - variance)
        direction = (
            momentum
            / (1 - _MOMENTUM**step)
            / (np.sqrt(variance / (1 - _VARIANCE_MEMORY**step)) + 1e-8)
        )
        weights -= _STEP_SIZE * (1 - step / (_STEPS + 1)) * direction
        weights[:-2] = np.maximum(weights[:-2], 0)
    return weights * scales


def _prepare_texts(docs_df: DataFrame) -> DataFrame:
    return docs_df.select(
        "doc_id", batches.sanitize_text("text").alias("text")
    ).withColumn("digest", F.xxhash64("text"))


def estimate_toxic_prior(docs_df: DataFrame, labels_df: DataFrame) -> float:
    """Estimate the class prior as the toxic fraction of distinct texts in a random sample of labels (`doc_id`, `toxic`).

    A text is toxic if any of its labels is. Null labels and unknown IDs are ignored. Returns 0 if no labels remain.
    """
    labelled_df = (
        _prepare_texts(docs_df)
        .drop("text")
        .join(labels_df.select("doc_id", "toxic"), "doc_id")
    )
    return (
        labelled_df.groupBy("digest")
        .agg(F.max("toxic").alias("toxic"))
        .agg(F.avg("toxic"))
        .first()[0]
        or 0.0
    )


def train_toxicity_model(
    docs_df: DataFrame,
    confirmed_df: DataFrame,
    prior: float,
    max_confirmed: int = 10_000,
) -> ToxicityModel:
    """Train a model on `docs_df` (`doc_id`, `text`), where `confirmed_df` lists the `doc_id`s known to be toxic.

    `prior` is the toxic fraction of the distinct texts in `docs_df`; see `estimate_toxic_prior`. The positive set
    is the `max_confirmed` confirmed texts with the smallest hashes, and the unlabelled set is all distinct texts.
    Only counts, gradients and weights leave the executors, and the texts are shuffled once, for deduplication.

    Null and unknown IDs in `confirmed_df` are ignored. With no confirmed texts, every score equals the prior.
    """
    prior = min(max(prior, 1e-6), 1 - 1e-6)
    texts_df = _prepare_texts(docs_df)
    toxic_df = texts_df.drop("text").join(
        confirmed_df.select("doc_id").distinct(), "doc_id"
    )
    positive_digests_df = materialize(
        toxic_df.select("digest").distinct().orderBy("digest").limit(max_confirmed)
    )
    if not (num_positives := positive_digests_df.count()):
        return ToxicityModel(
            np.zeros(0, np.int64), np.array([0, np.log(prior / (1 - prior))])
        )

    toxic_texts_df = (
        texts_df.join(F.broadcast(positive_digests_df), "digest", "left_semi")
        .select("text")
        .distinct()
    )
    features, toxic_frequencies = _select_candidate_features(
        toxic_texts_df, num_positives, prior
    )
    lifts = _compute_feature_lifts(texts_df, features, toxic_frequencies, prior)
    # The corpus includes the toxic texts, which caps lift at 1 / prior. `_MIN_LIFT` is relative to non-toxic texts, so convert it.
    min_corpus_lift = _MIN_LIFT / (prior * _MIN_LIFT + 1 - prior)
    is_selected = (lifts >= min_corpus_lift) & (
        _log_likelihood_ratio(toxic_frequencies, lifts, num_positives)
        >= _MIN_ASSOCIATION
    )

    examples_df = _build_training_examples(
        texts_df, positive_digests_df, features[is_selected]
    )
    weights = fit_non_negative_pu(
        examples_df, prior, np.log(lifts[is_selected]), toxic_frequencies[is_selected]
    )
    is_nonzero = weights[:-2] > 0
    return ToxicityModel(
        features[is_selected][is_nonzero], weights[np.append(is_nonzero, [True, True])]
    )


def _log_likelihood_ratio(
    frequencies: np.ndarray, lifts: np.ndarray | float, num_positives: int
) -> np.ndarray:
    """Compute the log-likelihood ratio statistic for features with these document `frequencies` in the positive set."""
    return (
        2
        * num_positives
        * (
            frequencies * np.log(lifts)
            + (1 - frequencies) * np.log((1 - frequencies) / (1 - frequencies / lifts))
        )
    )


def _select_candidate_features(
    toxic_texts_df: DataFrame, num_positives: int, prior: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted features that would be significant if absent from non-toxic texts, and their frequencies in toxic texts."""

    def count_texts_per_feature(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in record_batches:
            for chunk in batches.slice_texts(batch["text"]):
                words = _extract_distinct_words(batch["text"][chunk])
                ids, feature_indices = np.unique(
                    _extract_word_features(words.distinct), return_inverse=True
                )
                pairs = _sorted_distinct(
                    (words.rows[:, None] << 32 | feature_indices[words.codes]).ravel()
                )
                yield pa.record_batch(
                    {
                        "feature": ids,
                        "n": np.bincount(pairs & 0xFFFFFFFF, minlength=len(ids)),
                    }
                )

    llr_upper_bounds = _log_likelihood_ratio(
        np.arange(1, num_positives + 1) / (num_positives + 1), 1 / prior, num_positives
    )
    count_threshold = int((llr_upper_bounds < _MIN_ASSOCIATION).sum())
    partial_counts_df = toxic_texts_df.mapInArrow(
        count_texts_per_feature, "feature BIGINT, n BIGINT"
    )
    counts_df = partial_counts_df.groupBy("feature").agg(F.sum("n").alias("n"))
    table = (
        counts_df.filter(f"feature != 0 AND n > {count_threshold}")
        .limit(MAX_CANDIDATES + 1)
        .toArrow()
        .sort_by("feature")
    )
    if len(table) > MAX_CANDIDATES:
        raise ValueError(
            f"the confirmed texts share over {MAX_CANDIDATES} features; lower max_confirmed"
        )
    return table["feature"].to_numpy(), table["n"].to_numpy() / (num_positives + 1)


def _compute_feature_lifts(
    texts_df: DataFrame,
    features: np.ndarray,
    toxic_frequencies: np.ndarray,
    prior: float,
) -> np.ndarray:
    """Compute each feature's lift: its document frequency in toxic texts divided by that in all distinct texts.

    Task size scales with the number of candidates. A larger corpus also has more candidates, so with
    fixed-size tasks the number of partial counts to aggregate would grow with both.
    """

    def count_texts_per_feature(batch: pa.RecordBatch) -> np.ndarray:
        matrices = (
            _featurize_texts(batch["text"][chunk], features)
            for chunk in batches.slice_texts(batch["text"])
        )
        return sum(
            np.bincount(matrix.columns, minlength=len(features) + 2)
            for matrix in matrices
        )

    # The last column is the bias term, so its count is the total number of texts.
    num_columns = len(features) + 2
    parallelism = texts_df.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        parallelism,
        min(texts_df.count() * _COUNTS_PER_TEXT // num_columns, np.iinfo(np.int32).max),
    )
    counts = batches.sum_over_partitions(
        texts_df.select("text").distinct().coalesce(num_partitions),
        count_texts_per_feature,
        (num_columns,),
    )
    return np.minimum(
        toxic_frequencies * (counts[-1] + 2) / (counts[:-2] + 1), 1 / prior
    )


def _build_training_examples(
    texts_df: DataFrame, positive_digests_df: DataFrame, features: np.ndarray
) -> DataFrame:
    """Build the input for `compute_non_negative_risk`, with one weighted row per distinct feature vector.

    Most non-toxic texts of the same length have identical vectors and collapse into a single row.
    """

    def encode_batch(texts: pa.Array) -> pa.Array:
        offsets, *flat_arrays = _featurize_texts(texts, features)
        list_arrays = [
            batches.build_list_array(flat_array, offsets) for flat_array in flat_arrays
        ]
        return pa.StructArray.from_arrays(list_arrays, ["columns", "values"])

    encoded_df = with_struct_fields(
        texts_df,
        batches.apply_text_udf(
            encode_batch, "columns ARRAY<INT>, values ARRAY<FLOAT>", "text"
        ),
    )
    deduplicated_df = encoded_df.select("digest", "columns", "values").distinct()
    flagged_df = deduplicated_df.join(
        F.broadcast(positive_digests_df.withColumn("positive", F.lit(1))),
        "digest",
        "left",
    )
    count_exprs = F.count("positive").alias("positive"), F.count("*").alias(
        "unlabelled"
    )
    counts_df = materialize(flagged_df.groupBy("columns", "values").agg(*count_exprs))
    num_rows, num_positives, num_unlabelled = counts_df.agg(
        F.count("*"), F.sum("positive"), F.sum("unlabelled")
    ).first()
    sample_weights = {
        "positive": F.col("positive") / num_positives,
        "unlabelled": F.col("unlabelled") / num_unlabelled,
    }
    return counts_df.withColumns(sample_weights).coalesce(
        math.ceil(num_rows / _ROWS_PER_TASK)
    )


def score_toxicity(
    docs_df: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Add the toxicity `score` of the full `text`, and `predicted`, which is 1 if `score >= threshold` and 0 otherwise.

    Null text is scored like an empty string, which has no toxic features. Rows are scored independently,
    so duplicate rows get identical results and empty input gives empty output. Existing columns with
    the output names are overwritten. Does not trigger a shuffle.
    """
    scored_df = with_struct_fields(
        docs_df, F.struct(model.score("text").alias("score"))
    )
    return scored_df.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
