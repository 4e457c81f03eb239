"""PCA whitening: project embeddings onto their principal components and scale each to unit variance.

Spark aggregates the mean and then the centred scatter matrix, so each task returns only O(dimensions^2) values.
One-sided Jacobi rotations orthogonalize the columns of its pivoted Cholesky factor, whose squared norms are then
the eigenvalues and whose directions are the components. This gives small eigenvalues the same relative accuracy
as large ones (Demmel and Veselic, Jacobi's Method is More Accurate than QR, 1992), which matters because
whitening divides by their square roots.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamgauge.llm import batches
from streamgauge.llm.rows import with_struct_fields

# A relative residual this small is rounding error, so the dimension is treated as linearly dependent on the pivots.
_RESIDUAL_TOLERANCE = 1e-11
_MAX_SWEEPS = 60


def pivoted_cholesky(scatter: np.ndarray) -> np.ndarray:
    """Return a factor L such that `scatter` = L @ L.T, with as many columns as the rank of `scatter`.

    Each step pivots on the dimension with the largest residual, and L is triangular in pivot order.
    """
    residuals = scatter.diagonal().copy()
    tolerances = _RESIDUAL_TOLERANCE * residuals
    columns = np.zeros_like(scatter)
    pivots = []
    while (residuals > tolerances).any():
        rank = len(pivots)
        pivot = np.where(residuals > tolerances, residuals, 0).argmax()
        columns[rank] = (
            scatter[pivot] - columns[:rank, pivot] @ columns[:rank]
        ) / np.sqrt(residuals[pivot])
        columns[rank, pivots] = 0
        residuals -= columns[rank] ** 2
        residuals[pivot] = 0
        pivots.append(pivot)
    return columns[: len(pivots)].T


def _round_robin_pairs(count: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield rounds of disjoint index pairs that cover every pair in `range(count)` exactly once."""
    indices = np.arange(count + count % 2)
    for _ in indices[1:]:
        first = indices[: len(indices) // 2]
        second = indices[::-1][: len(indices) // 2]
        in_bounds = np.maximum(first, second) < count
        yield first[in_bounds], second[in_bounds]
        indices = np.append(indices[:1], np.roll(indices[1:], 1))


def one_sided_jacobi(factor: np.ndarray) -> np.ndarray:
    """Orthogonalize the columns of `factor` with pairwise Jacobi rotations, preserving `factor @ factor.T`."""
    columns = factor.T.copy()
    tolerance = 2 * np.sqrt(len(factor)) * np.finfo(float).eps
    for _ in range(_MAX_SWEEPS):
        converged = True
        for first, second in _round_robin_pairs(len(columns)):
            x, y = columns[first], columns[second]
            xx, yy, xy = (
                (a * b).sum(axis=1, keepdims=True) for a, b in ((x, x), (y, y), (x, y))
            )
            converged &= (np.abs(xy) <= tolerance * np.sqrt(xx) * np.sqrt(yy)).all()
            # Rotate even pairs within tolerance: whitening amplifies the remaining error by the ratio of the norms.
            angle = np.arctan2(2 * xy * np.copysign(1, yy - xx), np.abs(yy - xx)) / 2
            cosine, sine = np.cos(angle), np.sin(angle)
            columns[first], columns[second] = (
                cosine * x - sine * y,
                cosine * y + sine * x,
            )
        if converged:
            return columns.T
    raise ArithmeticError(f"the columns are not orthogonal after {_MAX_SWEEPS} sweeps")


def compute_principal_axes(scatter: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the positive eigenvalues of `scatter` in descending order, and the unit eigenvectors as columns.

    Each eigenvector's sign is chosen so that its largest-magnitude entry is positive.
    """
    rotated = one_sided_jacobi(pivoted_cholesky(scatter))
    eigenvalues = (rotated**2).sum(axis=0)
    order = np.argsort(-eigenvalues, kind="stable")
    axes = rotated[:, order] / np.sqrt(eigenvalues[order])
    return eigenvalues[order], axes * np.where(
        axes.max(axis=0, initial=0) < -axes.min(axis=0, initial=0), -1, 1
    )


def is_finite_vector(vector: Column) -> Column:
    """Check that an array is non-empty and has no null, NaN or infinite elements. False for a null array."""
    all_finite = F.forall(
        vector,
        lambda element: F.coalesce(
            F.abs(element.cast("double")) < float("inf"), F.lit(False)
        ),
    )
    return vector.isNotNull() & (F.size(vector) > 0) & all_finite


@dataclass(frozen=True)
class WhiteningModel:
    """The leading `components` (columns) fitted on `count` vectors, their `variances`, and the `total_variance`.

    The mean is `origin + offset`. The terms are stored separately to preserve precision for vectors far from zero.
    """

    count: int
    origin: np.ndarray
    offset: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.total_variance

    def apply(self, vectors: pa.Array) -> np.ndarray:
        """Whiten `vectors` and return them as the rows of a matrix."""
        centred = (
            batches.lists_to_matrix(vectors, len(self.origin))
            - self.origin
            - self.offset
        )
        return centred @ self.components / np.sqrt(self.variances)


def _select_finite_vectors(df: DataFrame, column: str) -> DataFrame:
    return df.select(F.col(column).alias("vector")).filter(
        is_finite_vector(F.col("vector"))
    )


def _compute_moments(matrix: np.ndarray) -> np.ndarray:
    """Return the Gram matrix of the columns, with the column sums appended as the last row."""
    return np.vstack([matrix.T @ matrix, matrix.sum(axis=0)])


def fit_whitening(
    df: DataFrame, components: int | None = None, column: str = "embedding"
) -> WhiteningModel:
    """Fit up to `components` principal components from the population covariance of the vectors in `column`.

    Vectors that are null or empty, or contain a null or non-finite element, are ignored. The rest must have the
    same length and are not deduplicated. Zero-variance directions cannot be whitened and are dropped, so empty
    input or identical vectors yield no components. Components with equal variance form an arbitrary orthogonal
    basis of their eigenspace.
    """
    vectors_df = _select_finite_vectors(df, column)
    count, min_dim, dim = vectors_df.agg(
        F.count("*"), F.min(F.size("vector")), F.max(F.size("vector"))
    ).first()
    if not count:
        return WhiteningModel(
            0, np.zeros(0), np.zeros(0), np.zeros((0, 0)), np.zeros(0), 0.0
        )
    if min_dim != dim:
        raise ValueError(
            f"vectors of {min_dim} to {dim} entries share no space; whiten each length by itself"
        )

    def to_matrix(batch: pa.RecordBatch) -> np.ndarray:
        return batches.lists_to_matrix(batch["vector"], dim).astype(float)

    origin = (
        batches.sum_over_partitions(
            vectors_df, lambda batch: to_matrix(batch).sum(axis=0), (dim,)
        )
        / count
    )
    sums = batches.sum_over_partitions(
        vectors_df,
        lambda batch: _compute_moments(to_matrix(batch) - origin),
        (dim + 1, dim),
    )
    if not np.isfinite(sums).all():
        raise OverflowError(
            "the scatter of the vectors is beyond the range of a double"
        )
    offset = sums[-1] / count
    scatter = sums[:-1] - count * np.outer(offset, offset)
    # Mask out constant dimensions, where the subtraction above leaves only rounding error.
    has_variance = scatter.diagonal() > _RESIDUAL_TOLERANCE * sums.diagonal()
    eigenvalues, axes = compute_principal_axes(
        scatter * np.outer(has_variance, has_variance)
    )
    return WhiteningModel(
        count,
        origin,
        offset,
        axes[:, :components],
        eigenvalues[:components] / count,
        scatter.trace() / count,
    )


def whiten(
    df: DataFrame, model: WhiteningModel, column: str = "embedding"
) -> DataFrame:
    """Add the array column `whitened`: the centred vector projected onto each component and scaled to unit variance.

    The result is null for vectors that `fit_whitening` would ignore or whose length does not match the model.
    Rows are transformed independently, so empty input gives empty output. An existing `whitened` column is
    overwritten. Does not trigger a shuffle.
    """
    vector = F.col(column)
    is_valid = is_finite_vector(vector) & (F.size(vector) == len(model.origin))

    def whiten_batch(vectors: pa.Array) -> pa.Array:
        null_mask = vectors.is_null()
        whitened = model.apply(vectors.drop_null())
        offsets = batches.lengths_to_offsets(
            ~null_mask.to_numpy(zero_copy_only=False) * whitened.shape[1]
        )
        return pa.ListArray.from_arrays(
            pa.array(offsets, pa.int32()), whitened.ravel(), mask=null_mask
        )

    whitened = batches.apply_arrow_udf(
        whiten_batch, "ARRAY<DOUBLE>", F.when(is_valid, vector)
    )
    return with_struct_fields(df, F.struct(whitened.alias("whitened")))


def identity_error(
    df: DataFrame, model: WhiteningModel, column: str = "embedding"
) -> float:
    """Return the maximum absolute difference between the whitened covariance and the identity, or 0 with no vectors.

    On the training data this checks numerical accuracy; on other data it measures embedding drift.
    """
    num_components = len(model.variances)
    vectors_df = _select_finite_vectors(df, column).filter(
        F.size("vector") == len(model.origin)
    )

    def compute_batch_sums(batch: pa.RecordBatch) -> np.ndarray:
        return np.vstack(
            [
                _compute_moments(model.apply(batch["vector"])),
                np.full(num_components, len(batch)),
            ]
        )

    sums = batches.sum_over_partitions(
        vectors_df, compute_batch_sums, (num_components + 2, num_components)
    )
    if not sums[-1].any():
        return 0.0
    means = sums[:-1] / sums[-1]
    return float(
        np.abs(
            means[:-1] - np.outer(means[-1], means[-1]) - np.eye(num_components)
        ).max()
    )
