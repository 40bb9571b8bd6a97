"""Whitened vectors against a dense solution in numpy."""

import numpy as np
import pytest

from hierforecast.llm.whitening import whiten, whitened_embeddings

SCHEMA = "vec_id long, embedding array<float>, n string, place int, index string, x int"


def dense(vectors: np.ndarray, components: int, scale: int = 1024):
    x = np.floor(vectors.astype(np.float32).astype(float) * scale)
    n = len(x)
    far = ((n * x - x.sum(axis=0)) ** 2).sum(axis=1)
    x -= x.mean(axis=0)
    values, directions = np.linalg.eigh(x.T @ x / n)
    values, directions = values[::-1], directions[:, ::-1]
    return far, x @ directions[:, :components] / np.sqrt(values[:components]), values[:components] / values.sum()


@pytest.mark.parametrize("n,size", [(3000, 12), (40, 5)])
def test_equals_a_dense_solution(spark, n, size):
    rng = np.random.default_rng(1)
    vectors = rng.normal(3, 1, (n, size)) * np.linspace(2, 0.5, size)
    rows = [(i, v.tolist(), "a", 1, "b", 2) for i, v in enumerate(vectors)]
    rows += [(n, None, "a", 1, "b", 2), (n + 1, [], "a", 1, "b", 2), (n + 2, [float("nan")] * size, "a", 1, "b", 2),
             (n + 3, [float("inf")] + [0.0] * (size - 1), "a", 1, "b", 2), (n + 4, [None] + [0.0] * (size - 1), "a", 1, "b", 2), (n + 5, [1.0], "a", 1, "b", 2)]
    done = whiten(spark.createDataFrame(rows, SCHEMA).repartition(7), 4)
    got = {r["vec_id"]: r for r in done.rows.collect()}
    far, whitened, explained = dense(vectors, 4)
    assert done.n == n and sorted(got) == list(range(n))
    assert [got[i]["deviation"] for i in range(n)] == far.astype(int).tolist()
    ours = np.array([got[i]["whitened"] for i in range(n)])
    signs = np.sign((ours * whitened).sum(axis=0))
    assert np.allclose(ours * signs, whitened, atol=1e-8)
    assert np.allclose(done.explained, explained)
    assert done.identity_error < 1e-9


def test_empty_single_and_constant_vectors(spark):
    empty = whiten(spark.createDataFrame([(1, None)], "vec_id long, embedding array<float>"))
    assert empty.n == 0 and empty.rows.count() == 0
    # Repeated rows count each time; without any variance nothing can be whitened.
    same = whiten(spark.createDataFrame([(1, [0.5, 0.5]), (1, [0.5, 0.5])], "vec_id long, embedding array<float>"))
    assert [(r["vec_id"], r["deviation"], r["whitened"]) for r in same.rows.collect()] == [(1, 0, [None, None])] * 2
    assert same.identity_error is None
    line = whiten(spark.createDataFrame([(1, [0.5, 0.5]), (2, [1.5, 0.5])], "vec_id long, embedding array<float>"))
    assert sorted(abs(r["whitened"][0]) for r in line.rows.collect()) == pytest.approx([1, 1])
    assert {r["whitened"][1] for r in line.rows.collect()} == {None}


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_a_row_for_each_vector_and_component(spark, data_dir, name):
    found = whitened_embeddings(spark, f"{data_dir}/{name}").toPandas()
    assert set(found["component"]) == set(range(1, 9))
    assert found["n"].iloc[0] * 8 == len(found)
    assert (found["identity_error"] < 1e-4).all()
