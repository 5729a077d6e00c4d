"""Whitening against a direct solution of the same covariance."""

import numpy as np
import pytest

from tidemark.llm.whitening import eigenvalues_above, leading_eigenpairs, whiten, whitened_embeddings


def frame(spark, vectors):
    return spark.createDataFrame([(i, None if v is None else [int(x) for x in v]) for i, v in enumerate(vectors)], "vec_id long, vector array<long>")


@pytest.mark.parametrize("values", [[9, 5, 4, 3, 2, 1, 0.5, 0.1], [7] * 8, [9, 9, 9, 9, 9, 1, 1, 1], [3, 1e-3, 0, 0, 0, 0, 0, 0], [5, 5, 5, 5 - 1e-6, 5 - 1e-6, 1, 0, 0]])
def test_eigenpairs_of_clustered_and_missing_directions(values):
    turn = np.linalg.qr(np.random.default_rng(1).standard_normal((8, 8)))[0]
    matrix = turn * values @ turn.T
    assert eigenvalues_above(matrix, 2.5) == sum(v > 2.5 for v in values)
    found, vectors = leading_eigenpairs((matrix + matrix.T) / 2, 4)
    assert np.allclose(found, [v for v in values[:4] if v], rtol=1e-9)
    assert np.abs(matrix @ vectors - vectors * found).max() < 1e-12 and np.allclose(vectors.T @ vectors, np.eye(len(found)), atol=1e-12)


def test_whitened_vectors_match_a_direct_solution(spark):
    pick = np.random.default_rng(2)
    vectors = (pick.standard_normal((500, 7)) * [90, 60, 40, 20, 9, 5, 2] + 1000).astype(int)
    vectors[300:] = vectors[0]  # repeated rows weigh once
    got = whiten(frame(spark, vectors).selectExpr("*", "1 n", "2 component")).toPandas().sort_values(["vec_id", "component"])
    once = np.unique(vectors, axis=0)
    centred = once - once.mean(0)
    values, turn = np.linalg.eigh(centred.T @ centred / len(once))
    want = (vectors - once.mean(0)) @ turn[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    assert np.allclose(np.abs(got.whitened.to_numpy().reshape(-1, 4)), np.abs(want), atol=1e-9)
    assert (got.deviation.to_numpy()[::4] == ((len(once) * vectors - once.sum(0)) ** 2).sum(1)).all()
    assert np.allclose(got.explained[:4], values[::-1][:4] / values.sum()) and got.identity_error.max() < 1e-9 and (got.n == len(once)).all()


def test_tables_without_variance_and_large_components(spark):
    assert whiten(frame(spark, [])).count() == 0 and whiten(frame(spark, [[1, 2], [1, 2]])).count() == 0 and whiten(frame(spark, [[]])).count() == 0
    rows = whiten(frame(spark, [[1, 2], [2**40, 5], [3]])).collect()
    assert len(rows) == 3 and {r["deviation"] is None for r in rows} == {True}


def test_embeddings_with_missing_components_are_left_out(spark, tmp_path):
    made = [(1, [0.5, 1.0]), (2, [0.25, -1.0]), (3, None), (4, [1.0, None]), (5, [float("nan"), 1.0]), (6, [float("inf"), 1.0]), (7, [0.5, 1.0]), (8, [-0.001, 0.0])]
    spark.createDataFrame(made, "vec_id long, embedding array<float>").write.parquet(f"{tmp_path}/embeddings.parquet")
    got = whitened_embeddings(spark, str(tmp_path)).collect()
    assert sorted({r["vec_id"] for r in got}) == [1, 2, 7, 8] and {r["n"] for r in got} == {3} and len(got) == 8
