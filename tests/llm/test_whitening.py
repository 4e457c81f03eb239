import math

import numpy as np
import pytest

from streamgauge.llm import queries, whitening
from streamgauge.llm.whitening import fit_whitening, identity_error, whiten
from tests.llm.building import collect_by_id, with_conflicting_columns


def table(spark, rows):
    return spark.createDataFrame(
        list(rows), "vec_id BIGINT, embedding ARRAY<DOUBLE>"
    ).repartition(3)


def make_correlated_vectors(num_rows: int, rank: int, width: int) -> np.ndarray:
    rng = np.random.default_rng(rank)
    return rng.normal(size=(num_rows, rank)) @ rng.normal(size=(rank, width))


@pytest.mark.parametrize(
    ("rank", "width"), [(1, 1), (7, 7), (3, 8), (64, 64), (40, 129)]
)
def test_cholesky_factor_is_triangular_and_principal_axes_are_eigenvectors(rank, width):
    scatter = (vectors := make_correlated_vectors(300, rank, width)).T @ vectors
    factor = whitening.pivoted_cholesky(scatter)
    assert factor.shape == (width, rank) and np.allclose(factor @ factor.T, scatter)
    pivot_rows = factor[np.abs(factor).argmax(axis=0)]
    assert (
        not np.triu(pivot_rows, 1).any() and (np.diff(pivot_rows.diagonal()) <= 0).all()
    )

    eigenvalues, eigenvectors = whitening.compute_principal_axes(scatter)
    assert eigenvalues == pytest.approx(
        np.linalg.svd(vectors, compute_uv=False)[:rank] ** 2, rel=1e-8
    )
    assert np.abs(eigenvectors.T @ eigenvectors - np.eye(rank)).max() < 1e-13
    assert (
        np.abs(scatter @ eigenvectors - eigenvectors * eigenvalues).max()
        < 1e-13 * eigenvalues[0]
    )


def test_whitens_dimensions_with_very_different_scales(spark):
    df = table(
        spark,
        enumerate(
            (
                make_correlated_vectors(500, 6, 6)
                * 10.0 ** np.array([-12, 6, 0, -6, 12, 3])
            ).tolist()
        ),
    )
    model = fit_whitening(df)
    assert len(model.variances) == 6 and identity_error(df, model) < 1e-9


def test_preserves_precision_with_large_offset_and_detects_drift(spark):
    base_vectors = np.round(make_correlated_vectors(400, 5, 5) * 10)
    df = table(spark, enumerate((base_vectors + 1e13).tolist()))
    model = fit_whitening(df, components=3)
    eigenvalues, eigenvectors = np.linalg.eigh(np.cov(base_vectors.T, bias=True))
    expected = (
        (base_vectors - base_vectors.mean(axis=0)) @ eigenvectors / np.sqrt(eigenvalues)
    )[:, :1:-1]
    actual = np.array(
        [row.whitened for row in whiten(df, model).orderBy("vec_id").collect()]
    )
    assert np.abs(actual * np.sign(actual[0] * expected[0]) - expected).max() < 1e-10
    assert model.explained == pytest.approx(
        eigenvalues[:1:-1] / eigenvalues.sum(), rel=1e-10
    )
    assert identity_error(
        table(spark, enumerate((2 * base_vectors + 1e13).tolist())), model
    ) == pytest.approx(3)


def test_handles_invalid_vectors_and_equal_variances(spark):
    invalid_vectors = [
        None,
        [],
        [1.0, None, 0.1],
        [math.nan, 0.0, 0.1],
        [0.0, -math.inf, 0.1],
    ]
    valid_rows = [
        (1, [1.0, 0.0, 0.1]),
        (2, [-1.0, 0.0, 0.1]),
        (3, [0.0, 1.0, 0.1]),
        (None, [0.0, -1.0, 0.1]),
    ] * 3
    df = with_conflicting_columns(
        table(spark, [*valid_rows, *enumerate(invalid_vectors, 10)])
    ).selectExpr("*", "1 AS whitened")
    model = fit_whitening(df)
    assert model.count == 12 and model.variances == pytest.approx([0.5, 0.5])
    result_df = whiten(df, model)
    norms = {
        n: row.whitened and math.hypot(*row.whitened)
        for n, row in collect_by_id(result_df, "vec_id").items()
    }
    assert norms == dict.fromkeys(
        (1, 2, 3, None), pytest.approx(math.sqrt(2))
    ) | dict.fromkeys(range(10, 15))
    assert (
        result_df.count() == 17
        and whiten(table(spark, [(1, [1.0])]), model).first().whitened is None
    )


@pytest.mark.parametrize("vectors", [[], [None], [[0.1, 0.7]], [[0.1, 0.7]] * 77])
def test_zero_variance_input_yields_no_components(spark, tmp_path, vectors):
    df = table(spark, enumerate(vectors))
    model = fit_whitening(df)
    assert len(model.variances) == 0 and identity_error(df, model) == 0
    assert not any(row.whitened for row in whiten(df, model).collect())
    df.write.parquet(f"{tmp_path}/embeddings.parquet")
    assert queries.whitened_embeddings(spark, str(tmp_path)).collect() == []


def test_rejects_vectors_with_mismatched_dimensions(spark):
    with pytest.raises(ValueError, match="1 to 2 entries"):
        fit_whitening(table(spark, [(1, [1.0]), (2, [1.0, 2.0])]))


def test_whitening_matches_numpy_eigendecomposition_on_sample_data(spark, sample_data):
    rows = (
        spark.read.parquet(f"{sample_data}/embeddings.parquet")
        .orderBy("vec_id")
        .collect()
    )
    x = (
        np.floor(64 * np.array([row.embedding for row in rows])).astype(np.int64)
        + 1_000_000
    )
    scaled_deviations = len(x) * x - x.sum(axis=0)
    eigenvalues, eigenvectors = np.linalg.eigh(
        scaled_deviations.T @ scaled_deviations / len(x) ** 3
    )
    expected = (scaled_deviations / len(x) @ eigenvectors / np.sqrt(eigenvalues))[
        :, ::-1
    ][:, :32]

    actual = (
        queries.whitened_embeddings(spark, sample_data)
        .orderBy("vec_id", "component")
        .toArrow()
    )
    columns = {
        name: actual[name].to_numpy().reshape(len(x), 32)
        for name in actual.column_names
    }
    assert (columns["component"] == np.arange(1, 33)).all() and (
        columns["n"] == len(x)
    ).all()
    assert (
        columns["deviation"] == (scaled_deviations**2).sum(axis=1, keepdims=True)
    ).all()
    assert (
        np.abs(
            columns["whitened"] * np.sign(columns["whitened"][0] * expected[0])
            - expected
        ).max()
        < 1e-9
    )
    assert np.allclose(
        columns["explained"],
        eigenvalues[::-1][:32] / eigenvalues.sum(),
        rtol=1e-12,
        atol=0,
    )
    assert (
        len(np.unique(columns["identity_error"])) == 1
        and columns["identity_error"].max() < 1e-12
    )
