"""Whitening against a plain eigendecomposition, with equal vectors, directions without spread and odd rows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from caremart.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, whitened int"


def _cases():
    random = np.random.default_rng(4)
    plain = random.normal(size=(150, 12)) * np.arange(1, 13)
    repeated = plain.copy()
    repeated[20:120] = repeated[5]
    flat = plain.copy()
    flat[:, 3:] = 0.25
    return {"plain": plain, "repeated": repeated, "flat": flat, "one": plain[:1], "pair": plain[:2]}


@pytest.mark.parametrize("case", _cases())
def test_spectra_of_parts_join_to_that_of_all(case):
    rows = np.floor(_cases()[case] * 1024).astype(np.int64)
    parts = [whitening.Spectrum.empty(rows.shape[1]) for _ in range(3)]
    for k, part in enumerate(parts):
        part.add(rows[k::3])
    whole = parts[0].join(parts[1]).join(parts[2])
    apart = rows - rows.mean(0)
    scatter, size = apart.T @ apart, max(1.0, float((apart**2).sum()))
    assert whole.sums == rows.sum(0).tolist() and whole.count == len(rows)
    assert np.allclose(whole.vectors.T @ whole.vectors, np.eye(rows.shape[1]), atol=1e-12)
    assert np.allclose(whole.vectors * whole.values @ whole.vectors.T, scatter, atol=1e-12 * size)


def test_whitened_vectors(spark, monkeypatch):
    monkeypatch.setattr(whitening, "FAN_IN", 2)
    data = _cases()["plain"].astype(np.float32)
    odd = [(900, None, 1), (901, [], 1), (902, [float("nan")] * 12, 1), (903, [None] * 12, 1), (904, [1.0] * 5, 1), (905, [float("inf")] * 12, 1)]
    rows = [(k, v, 1) for k, v in enumerate(data.tolist())]
    vectors = spark.createDataFrame([*rows, *odd], SCHEMA).repartition(5)
    white, model = whitening.whiten(spark, vectors, count=4)
    whole = np.floor(data.astype(np.float64) * 1024).astype(np.int64) + 100_000
    apart = len(whole) * whole - whole.sum(0)
    centred = apart / len(whole)
    values, components = np.linalg.eigh(centred.T @ centred / len(whole))
    assert np.allclose(model.values, values[::-1][:4], rtol=1e-12) and np.isclose(model.trace, values.sum())
    found = {r.vec_id: r for r in white.collect()}
    assert set(found) == set(range(len(data)))
    expected = centred @ components[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    got = np.array([found[k].whitened for k in range(len(data))])
    assert np.allclose(np.abs(got), np.abs(expected), atol=1e-9)
    assert [int(found[k].deviation) for k in range(len(data))] == [sum(x * x for x in row) for row in apart.tolist()]
    assert whitening.identity_error(white, 4) < 1e-9


def test_few_or_no_vectors(spark):
    def shapes(rows):
        white, model = whitening.whiten(spark, spark.createDataFrame(rows, SCHEMA))
        assert whitening.identity_error(white, len(model.values)) < 1e-9
        return [len(r.whitened) for r in white.collect()]

    assert shapes([]) == [] and shapes([(1, None, 0)]) == []
    assert shapes([(1, [0.5, 1.0], 0)]) == [0]  # no spread, no component
    assert shapes([(1, [0.5, 1.0], 0), (1, [0.5, 1.0], 0), (2, [0.5, 2.0], 0)]) == [1, 1, 1]
    large = [(k, [3e11 * k, 1.0], 0) for k in range(4)]  # sums of squares beyond 64 bits
    white, _ = whitening.whiten(spark, spark.createDataFrame(large, SCHEMA))
    whole = [int(np.floor(np.float64(np.float32(3e11 * k)) * 1024)) + 100_000 for k in range(4)]
    assert {r.vec_id: int(r.deviation) for r in white.select("vec_id", F.col("deviation").cast("string").alias("deviation")).collect()} == {
        k: (4 * x - sum(whole)) ** 2 for k, x in enumerate(whole)
    }
