"""Quality scoring from document statistics, using kernel ridge regression and isotonic calibration.

Random Fourier features (Rahimi and Recht, 2007) approximate a Gaussian kernel. This reduces the
normal equations to a fixed-size sum over rows, so training uses every labelled document at any scale.
"""

import unicodedata
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamgauge.llm import batches
from streamgauge.llm.rows import with_struct_fields
from streamgauge.storage.scratch import materialize

STATISTIC_NAMES = (
    "log_words",
    "log_word_length",
    "log_line_words",
    "capitals",
    "digits",
    "punctuation",
    "symbols",
    "words_without_letters",
    "words_with_symbols",
    "short_words",
    "doubled_words",
    "distinct_words",
    "commonest_word",
    "repeated_lines",
    "finished_lines",
)

_LETTER, _CAPITAL, _DIGIT, _PUNCTUATION, _SYMBOL = range(5)
# Punctuation used in ordinary prose. All other marks are classified as symbols.
_PROSE_PUNCTUATION = ".,;:!?'\"()-–—‘’“”«»¿¡…。，、！？"
_SENTENCE_END_PATTERN = r"[.!?\"”»…。！？]$"
_LETTER_CODE_POINT_LIMIT = 0x32000

# Z-scores are clipped to this bound so that outliers score like the nearest training documents.
_MAX_Z_SCORE = 4.0
_CALIBRATION_BINS = 1_000
_ROWS_PER_TASK = 20_000


def _build_char_class_table() -> np.ndarray:
    class_by_category = {"Lu": _CAPITAL, "Lt": _CAPITAL, "Nd": _DIGIT} | dict.fromkeys(
        ("Ll", "Lm", "Lo", "Mn", "Mc"), _LETTER
    )
    table = np.array(
        [
            class_by_category.get(unicodedata.category(chr(c)), _SYMBOL)
            for c in range(_LETTER_CODE_POINT_LIMIT)
        ],
        np.uint8,
    )
    table[[ord(char) for char in _PROSE_PUNCTUATION]] = _PUNCTUATION
    return np.append(table, np.uint8(_SYMBOL))


def _compute_text_statistics(
    texts: pa.Array, char_class_table: np.ndarray
) -> np.ndarray:
    """Return one row per text, in `STATISTIC_NAMES` order. Ratios are square-rooted to spread out small values."""
    n_texts = len(texts)
    words = batches.tokenize_on_whitespace(texts)
    lines = batches.build_word_index(pc.split_pattern(texts, "\n"))
    code_points, offsets = batches.to_code_points(words.distinct)
    word_lengths = np.diff(offsets)
    flat_indices = np.repeat(
        np.arange(len(word_lengths)) * 5, word_lengths
    ) + char_class_table.take(code_points, mode="clip")
    class_counts = (
        np.bincount(flat_indices, minlength=len(word_lengths) * 5).reshape(-1, 5).T
    )

    row_word_keys, word_counts = np.unique(
        words.rows << 32 | words.codes, return_counts=True
    )
    rows = row_word_keys >> 32
    codes = row_word_keys & 0xFFFFFFFF
    max_word_counts = np.zeros(n_texts, np.int64)
    np.maximum.at(max_word_counts, rows, word_counts)
    doubled_word_rows = words.rows[1:][
        (np.diff(words.codes) == 0) & (np.diff(words.rows) == 0)
    ]

    def sum_per_text(word_values: np.ndarray) -> np.ndarray:
        return np.bincount(rows, word_values[codes] * word_counts, n_texts)

    def sqrt_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
        return np.sqrt(numerator / np.maximum(denominator, 1))

    n_words = np.bincount(words.rows, minlength=n_texts)
    n_lines = np.bincount(lines.rows, minlength=n_texts)
    n_characters = sum_per_text(word_lengths)
    n_distinct_lines = np.bincount(
        np.unique(lines.rows << 32 | lines.codes) >> 32, minlength=n_texts
    )
    last_chars = pc.utf8_slice_codeunits(pc.utf8_rtrim_whitespace(lines.distinct), -1)
    ends_sentence = pc.match_substring_regex(
        last_chars, _SENTENCE_END_PATTERN
    ).to_numpy(zero_copy_only=False)
    return np.column_stack(
        [
            np.log1p(n_words),
            np.log1p(n_characters / np.maximum(n_words, 1)),
            np.log1p(n_words / np.maximum(n_lines, 1)),
            *(
                sqrt_ratio(sum_per_text(class_counts[char_class]), n_characters)
                for char_class in (_CAPITAL, _DIGIT, _PUNCTUATION, _SYMBOL)
            ),
            sqrt_ratio(
                sum_per_text(class_counts[_LETTER] + class_counts[_CAPITAL] == 0),
                n_words,
            ),
            sqrt_ratio(sum_per_text(class_counts[_SYMBOL] > 0), n_words),
            sqrt_ratio(sum_per_text(word_lengths <= 3), n_words),
            sqrt_ratio(np.bincount(doubled_word_rows, minlength=n_texts), n_words),
            sqrt_ratio(np.bincount(rows, minlength=n_texts), n_words),
            sqrt_ratio(max_word_counts, n_words),
            sqrt_ratio(n_lines - n_distinct_lines, n_lines),
            sqrt_ratio(
                np.bincount(lines.rows, ends_sentence[lines.codes], n_texts), n_lines
            ),
        ]
    )


def compute_document_statistics(text: Column | str) -> Column:
    """Return the full text's statistics as an array in `STATISTIC_NAMES` order; all are 0 for null or empty text."""
    char_class_table = _build_char_class_table()

    def compute_batch(texts: pa.Array) -> pa.Array:
        values = _compute_text_statistics(texts, char_class_table)
        return batches.build_list_array(
            values.ravel(), np.arange(len(texts) + 1) * len(STATISTIC_NAMES)
        )

    return batches.apply_text_udf(compute_batch, "ARRAY<DOUBLE>", text)


@dataclass(frozen=True)
class FourierFeatureMap:
    """Random Fourier features whose inner products approximate a Gaussian kernel on standardized statistics."""

    mean: np.ndarray
    deviation: np.ndarray
    frequencies: np.ndarray

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        z_scores = np.clip(
            (statistics - self.mean) / self.deviation, -_MAX_Z_SCORE, _MAX_Z_SCORE
        )
        angles = z_scores @ self.frequencies
        return np.hstack([np.cos(angles), np.sin(angles)]) / np.sqrt(
            self.frequencies.shape[1]
        )


@dataclass(frozen=True)
class QualityModel:
    """Ridge `weights` over Fourier features, with a monotonic calibration curve from raw scores to probabilities."""

    features: FourierFeatureMap
    weights: np.ndarray
    knots: np.ndarray
    probabilities: np.ndarray

    def score(self, statistics: Column | str) -> Column:
        """Return the probability of label 1 for an array produced by `compute_document_statistics`."""

        def score_batch(statistic_lists: pa.Array) -> pa.Array:
            raw_scores = (
                self.features(
                    batches.lists_to_matrix(statistic_lists, len(STATISTIC_NAMES))
                )
                @ self.weights
            )
            # Round for determinism: the low-order bits of a matrix product depend on the row's position in its batch.
            return pa.array(
                np.interp(raw_scores, self.knots, self.probabilities).round(9)
            )

        return batches.apply_arrow_udf(score_batch, "DOUBLE", statistics)


def fit_isotonic_regression(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return the non-decreasing weighted least-squares fit to `values`, using the pool adjacent violators algorithm."""
    pools: list[tuple[float, float, int]] = []
    for value, weight in zip(values, weights, strict=True):
        length = 1
        while pools and pools[-1][0] > value:
            prev_value, prev_weight, prev_length = pools.pop()
            value = (value * weight + prev_value * prev_weight) / (weight + prev_weight)
            weight = weight + prev_weight
            length = length + prev_length
        pools.append((value, weight, length))
    return np.repeat([pool[0] for pool in pools], [pool[2] for pool in pools])


def ridge_inverse(gram: np.ndarray, ridge: float) -> np.ndarray:
    """Invert the symmetric matrix `gram` after adding `ridge` to its diagonal."""
    # With OpenBLAS 0.3.30, `inv` and `solve` can deadlock in a process that has forked, as PySpark does to start the JVM.
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    return eigenvectors / (eigenvalues + ridge) @ eigenvectors.T


def train_quality_model(
    labelled_df: DataFrame,
    n_features: int = 512,
    length_scale: float = 5.0,
    ridge: float = 0.1,
    seed: int = 0,
) -> QualityModel:
    """Train on all rows with `statistics` and a `label` between 0 and 1, ignoring rows where either is null.

    Three passes aggregate the moments, the normal equations and the calibration bins. Calibration uses each
    row's exact leave-one-out score, so it needs no holdout set. With no training rows, every score is 0.5.
    """
    n_statistics = len(STATISTIC_NAMES)
    train_df = materialize(
        labelled_df.select("statistics", F.col("label").cast("double")).dropna()
    )

    def unpack_batch(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        return (
            batches.lists_to_matrix(batch["statistics"], n_statistics),
            batch["label"].to_numpy(),
        )

    def compute_moments(batch: pa.RecordBatch) -> np.ndarray:
        return np.array(
            [(unpack_batch(batch)[0] ** power).sum(axis=0) for power in range(3)]
        )

    counts, sums, sums_of_squares = batches.sum_over_partitions(
        train_df, compute_moments, (3, n_statistics)
    )
    mean = sums / np.maximum(counts, 1)
    stddev = np.sqrt(
        np.maximum(sums_of_squares / np.maximum(counts, 1) - mean**2, 1e-4)
    )
    frequencies = (
        np.random.default_rng(seed).normal(size=(n_statistics, n_features // 2))
        / length_scale
    )
    feature_map = FourierFeatureMap(mean, stddev, frequencies)
    feature_dim = n_features // 2 * 2
    if not counts[0]:
        return QualityModel(
            feature_map, np.zeros(feature_dim), np.zeros(1), np.array([0.5])
        )

    def compute_normal_equations(batch: pa.RecordBatch) -> np.ndarray:
        statistics, labels = unpack_batch(batch)
        design = feature_map(statistics)
        return np.column_stack([design.T @ design, design.T @ labels])

    # Each task returns a full matrix, so limit the number of partitions based on the row count.
    train_df = train_df.coalesce(int(counts[0]) // _ROWS_PER_TASK + 1)
    equations = batches.sum_over_partitions(
        train_df, compute_normal_equations, (feature_dim, feature_dim + 1)
    )
    inverse = ridge_inverse(equations[:, :-1], ridge)
    weights = inverse @ equations[:, -1]

    def compute_calibration_bins(batch: pa.RecordBatch) -> np.ndarray:
        statistics, labels = unpack_batch(batch)
        design = feature_map(statistics)
        leverage = ((design @ inverse) * design).sum(axis=1)
        loo_scores = np.clip(
            (design @ weights - leverage * labels) / (1 - leverage), 0, 1
        )
        bin_indices = np.rint(loo_scores * (_CALIBRATION_BINS - 1)).astype(int)
        return np.array(
            [
                np.bincount(bin_indices, row_weights, _CALIBRATION_BINS)
                for row_weights in (None, loo_scores, labels)
            ]
        )

    bin_totals = batches.sum_over_partitions(
        train_df, compute_calibration_bins, (3, _CALIBRATION_BINS)
    )
    bin_counts, score_sums, label_sums = bin_totals[:, bin_totals[0] > 0]
    return QualityModel(
        feature_map,
        weights,
        score_sums / bin_counts,
        np.clip(fit_isotonic_regression(label_sums / bin_counts, bin_counts), 0, 1),
    )


def score_quality(
    docs: DataFrame, labels: DataFrame, threshold: float = 0.5
) -> DataFrame:
    """Return each document's `doc_id`, the `score` of its full `text`, and `predicted` (1 if score >= `threshold`, else 0).

    The model is trained on `labels` (`doc_id`, `label`). The texts are read once and never shuffled.

    Null text is scored as empty text. Null labels and ids are ignored in training, and labels for
    duplicate ids are averaged. Duplicate documents get identical results, empty input yields empty
    output, and other columns are ignored.
    """
    statistics_df = materialize(
        docs.select("doc_id", compute_document_statistics("text").alias("statistics"))
    )
    targets_df = labels.groupBy("doc_id").agg(F.avg("label").alias("label"))
    model = train_quality_model(statistics_df.join(targets_df, "doc_id"))
    scored_df = with_struct_fields(
        statistics_df, F.struct(model.score("statistics").alias("score"))
    )
    return scored_df.select(
        "doc_id", "score", (F.col("score") >= threshold).cast("int").alias("predicted")
    )
