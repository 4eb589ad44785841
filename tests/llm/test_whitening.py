"""Components against numpy's own solver, and whitened vectors against their definition."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tessera.llm.eigen import leading_eigenpairs
from tessera.llm.whitening import fit_whitening, moments, project, whiten_embeddings

RNG = np.random.default_rng(5)
LOW_RANK = RNG.standard_normal((40, 2))


@pytest.mark.parametrize(
    "matrix",
    [np.cov(RNG.standard_normal((n, n + 9))).reshape(n, n) for n in (1, 2, 3, 8, 90)]
    + [np.eye(9), np.zeros((4, 4)), np.diag([5.0, 5, 5, 1, 1, 0]), np.full((7, 7), 1e12), LOW_RANK @ LOW_RANK.T],
    ids=lambda m: f"{len(m)} wide",
)
def test_leading_eigenpairs(matrix):
    count = min(8, len(matrix))
    values, vectors = leading_eigenpairs(matrix, count)
    size = max(np.abs(matrix).max() * len(matrix), 1e-300)
    assert np.allclose(values, np.linalg.eigvalsh(matrix)[::-1][:count], atol=1e-14 * size)
    assert np.allclose(vectors @ vectors.T, np.eye(count), atol=1e-11)
    assert np.allclose(matrix @ vectors.T, vectors.T * values, atol=1e-13 * size)


@settings(max_examples=40, deadline=None)
@given(st.lists(st.lists(st.integers(-4, 4), min_size=5, max_size=5), min_size=5, max_size=5))
def test_whole_numbers_with_ties(rows):
    matrix = np.array(rows, float)
    matrix = matrix + matrix.T
    values, vectors = leading_eigenpairs(matrix, 5)
    assert np.allclose(values, np.linalg.eigvalsh(matrix)[::-1], atol=1e-12)
    assert np.allclose(vectors.T @ np.diag(values) @ vectors, matrix, atol=1e-10)


def test_whitened_vectors_have_unit_covariance(spark):
    vectors = RNG.standard_normal((300, 6)) @ RNG.standard_normal((6, 6)) + 1e5
    odd = [(None, "a"), ([], "b"), ([1.0, 2.0], "c")]
    rows = spark.createDataFrame([(v.tolist(), "x") for v in vectors] + odd, "v array<double>, whitened_by string")
    found = moments(rows, "v")
    assert found.n == 300 and np.allclose(found.covariance, np.cov(vectors.T, bias=True), rtol=1e-9)
    fitted = fit_whitening(found, 4)
    done = project(rows, "v", fitted).collect()
    whitened = np.array([r.whitened for r in done if r.whitened_by == "x"])
    assert np.allclose(np.cov(whitened.T, bias=True), np.eye(4), atol=1e-9)
    assert all(r.whitened is None for r in done if r.whitened_by != "x")


def test_embeddings_with_odd_rows(spark, tmp_path):
    vectors = RNG.standard_normal((50, 3))
    rows = [(i, v.tolist(), 1) for i, v in enumerate(vectors)] + [(0, vectors[0].tolist(), 1)]
    odd = [(90, None, 1), (91, [1.0, None, 2.0], 1), (92, [1.0, float("nan"), 2.0], 1), (93, [float("inf"), 0.0, 0.0], None)]
    spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, n int").write.parquet(str(tmp_path / "embeddings.parquet"))
    found = whiten_embeddings(spark, str(tmp_path)).toPandas()
    whole = np.floor(1024 * np.array([np.float32(v) for _, v, _ in rows], float)).astype(int) + 100000
    assert len(found) == 3 * len(rows) and set(found.n) == {len(rows)}
    want = ((len(rows) * whole - whole.sum(0)) ** 2).sum(1)
    assert sorted(found[found.component == 1].deviation) == sorted(want)
    assert found.identity_error.max() < 1e-9
    assert found[found.vec_id == 0].groupby("component").whitened.nunique().max() == 1


def test_nothing_and_equal_vectors(spark, tmp_path):
    schema = "vec_id long, embedding array<float>"
    for name, rows in (("none", []), ("equal", [(1, [1.0, 2.0]), (2, [1.0, 2.0])])):
        spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / name / "embeddings.parquet"))
        assert whiten_embeddings(spark, str(tmp_path / name)).collect() == []
