"""Whitened vectors against a full eigendecomposition.  All vectors are made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest

from assay.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, entries int, n string"


def expected(vectors: list) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    x = np.floor(np.array(vectors, np.float32).astype(float) * 64).astype(np.int64) + 1_000_000
    apart = len(x) * x - x.sum(0)
    centred = apart / len(x)
    variances, components = np.linalg.eigh(centred.T @ centred / len(x))
    order = variances.argsort()[::-1]
    return apart, centred, variances[order], components[:, order]


@pytest.mark.parametrize(("size", "decay"), [(90, 0.97), (40, 1.0), (5, 0.5)])
def test_equals_a_full_decomposition(spark, size, decay):
    rng = np.random.default_rng(size)
    vectors = rng.standard_normal((600, size)) * 5 * decay ** np.arange(size) + 3
    vectors = np.concatenate([vectors, vectors[:2]]).astype(np.float32).tolist()
    odd = [None, [], [None] * size, [float("nan")] * size, [float("inf")] + [0.0] * (size - 1), [1.0] * (size + 1)]
    rows = [(i, v, 1, "n") for i, v in enumerate(vectors + odd)]
    got = whitening.whiten_vectors(spark.createDataFrame(rows, SCHEMA).repartition(3)).toPandas().sort_values(["vec_id", "component"])
    apart, centred, variances, components = expected(vectors)
    k = min(size, 32)
    assert len(got) == len(vectors) * k and set(got["n"]) == {len(vectors)}
    assert (got["deviation"].to_numpy().reshape(-1, k) == (apart**2).sum(1)[:, None]).all()
    np.testing.assert_allclose(got["explained"][:k], variances[:k] / variances.sum(), rtol=1e-10)
    assert got["identity_error"].max() < 1e-9
    whitened = got["whitened"].to_numpy().reshape(-1, k)
    wanted = centred @ components[:, :k] / np.sqrt(variances[:k])
    np.testing.assert_allclose(whitened * np.sign((whitened * wanted).sum(0)), wanted, atol=1e-7)


def test_no_spread_no_components(spark):
    same = spark.createDataFrame([(i, [1.0, 2.0], 1, "n") for i in range(3)], SCHEMA)
    assert whitening.whiten_vectors(same).collect() == []
    assert whitening.whiten_vectors(same.limit(0)).collect() == []
    flat = spark.createDataFrame([(i, [float(i), 2.0 * i, 5.0], 1, "n") for i in range(4)], SCHEMA)
    assert {r.component for r in whitening.whiten_vectors(flat).collect()} == {1}
