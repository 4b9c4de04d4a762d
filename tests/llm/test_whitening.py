import math

import numpy as np
import pytest

from lakeq.llm import whitening
from tests.llm.cases import LARGE_ID

SCHEMA = "vec_id long, embedding array<double>"


def cloud(n, dimension, seed=3):
    """Made-up vectors with a different spread in each direction."""
    draw = np.random.default_rng(seed)
    turn = np.linalg.qr(draw.standard_normal((dimension, dimension)))[0]
    return draw.standard_normal((n, dimension)) * np.linspace(0.2, 2, dimension) @ turn + 4


@pytest.mark.parametrize("values", [[0, 0, 0, 0], [1, 1, 1, 5], [1, 2, 3, 4], [1, 1 + 1e-15, 2, 2]])
def test_one_update_equals_a_full_decomposition(values):
    for vector in ([1, 2, 3, 4], [0, 0, 1, 0], [1e-9, 1, 0, 1], [0, 0, 0, 0]):
        s = whitening.Spectrum(0, np.zeros(4), np.array(values, dtype=float), np.eye(4))
        s.add_square(np.array(vector, dtype=float))
        expected = np.diag(values) + np.outer(vector, vector)
        assert np.allclose(s.vectors * s.values @ s.vectors.T, expected, atol=1e-13)
        assert np.allclose(s.vectors.T @ s.vectors, np.eye(4), atol=1e-13)


def test_components_equal_those_of_the_whole_covariance(spark):
    x = cloud(300, 6)
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)] + [(900 + i, x[0].tolist()) for i in range(50)], SCHEMA)
    model = whitening.fit(rows.repartition(7), "embedding", components=4, fan_in=2)
    values, vectors = np.linalg.eigh(np.cov(x.T, bias=True))
    assert model.count == 300 and np.allclose(model.total, x.sum(axis=0))
    assert np.allclose(model.variances, values[::-1][:4], rtol=1e-12)
    assert np.allclose(np.abs((model.components * vectors[:, ::-1][:, :4]).sum(axis=0)), 1, atol=1e-12)
    assert np.allclose(model.explained, values[::-1][:4] / values.sum()) and model.identity_error < 1e-10
    white = np.array([r.whitened for r in whitening.whiten(rows, "embedding", model).where("vec_id < 300").collect()])
    assert np.allclose(np.cov(white.T, bias=True), np.eye(4), atol=1e-10)


def test_odd_vectors_have_defined_results(spark):
    rows = [(1, [1.0, 2.0]), (2, None), (3, [math.nan, 1.0]), (4, [None, 1.0]), (5, [math.inf, 1.0]), (6, [3.0]), (6, [3.0]),
            (7, [0.0, 0.0]), (None, [2.0, 5.0]), (LARGE_ID, [1.0, 2.0]), (8, [])]
    table = spark.createDataFrame([(*r, "kept") for r in rows], f"{SCHEMA}, whitened string").withColumnRenamed("whitened", "meta.tag")
    model = whitening.fit(table, "embedding")
    found = whitening.whiten(table, "embedding", model, "meta").collect()
    assert model.count == 5 and len(found) == len(rows) and all(r["meta.tag"] == "kept" for r in found)
    by_id = {r.vec_id: r.meta for r in found}
    assert all(by_id[i] is None for i in (2, 3, 4, 5)) and by_id[1] == by_id[LARGE_ID] and by_id[7] == by_id[8] is not None
    assert whitening.whiten(spark.createDataFrame([(1, [1.0] * 3)], SCHEMA), "embedding", model).first().whitened is None


def test_tables_without_variance_have_no_component(spark):
    assert whitening.fit(spark.createDataFrame([], SCHEMA), "embedding") is None
    one = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], SCHEMA)
    assert whitening.whiten(one, "embedding", whitening.fit(one, "embedding")).first().whitened == []


def test_deviations_are_exact(spark, tmp_path):
    x = cloud(40, 5).round(3)
    spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], SCHEMA).write.parquet(f"{tmp_path}/embeddings.parquet")
    steps = np.floor(x * 64).astype(int)
    n = len({tuple(v) for v in steps})
    total = np.unique(steps, axis=0).sum(axis=0)
    rows = whitening.whitened_embeddings(spark, str(tmp_path)).collect()
    assert {(r.vec_id, r.deviation) for r in rows} == {(i, int(((n * v - total) ** 2).sum())) for i, v in enumerate(steps)}
    assert len(rows) == 200 and {r.component for r in rows} == set(range(1, 6)) and {r.n for r in rows} == {n}
