"""Whitening against numpy's decomposition of the whole covariance."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from cartlens.llm import queries, whitening
from cartlens.llm.spectrum import Spectrum


def _sets() -> dict[str, np.ndarray]:
    draw = np.random.default_rng(3)
    mixed = np.floor(256 * draw.normal(size=(400, 12)) * np.linspace(0.05, 0.4, 12)).astype(np.int64)
    return {
        "mixed": mixed,
        "two equal entries": np.concatenate([mixed[:, :5], mixed[:, 4:5]], axis=1),
        "repeated": np.repeat(mixed[:7], 30, axis=0),
        "corners": draw.integers(0, 2, (200, 4)),
        "fewer than dimensions": mixed[:5],
        "one": mixed[:1],
        "constant": np.full((20, 3), 7),
        "single entry": mixed[:, :1],
    }


@pytest.mark.parametrize("name", _sets())
def test_spectrum_follows_the_scatter(name):
    vectors = _sets()[name]
    whole, parts = Spectrum(vectors.shape[1]), [Spectrum(vectors.shape[1]) for _ in range(3)]
    for i, vector in enumerate(vectors):
        whole.add(vector)
        parts[i % 3].add(vector)
    for other in parts[1:]:
        parts[0].merge(other)
    centred = vectors - vectors.mean(axis=0)
    scatter = centred.T @ centred
    for found in (whole, parts[0]):
        assert found.count == len(vectors) and (found.sums == vectors.sum(axis=0)).all()
        assert np.allclose(found.basis * found.values @ found.basis.T, scatter, atol=1e-9 * max(scatter.max(), 1))
        assert np.allclose(found.basis.T @ found.basis, np.eye(len(found.values)), atol=1e-11)


def _check(rows: list, embeddings: dict[int, np.ndarray]) -> None:
    vectors = np.array([np.floor(256 * e.astype(float)) for e in embeddings.values()]).astype(np.int64)
    places = {vec: i for i, vec in enumerate(embeddings)}
    distinct = np.unique(vectors, axis=0)
    count, sums = len(distinct), distinct.sum(axis=0)
    centred = distinct - sums / count
    variances, directions = np.linalg.eigh(centred.T @ centred / count)
    variances, directions = variances[::-1], directions[:, ::-1]
    expected = (vectors - sums / count) @ directions[:, :4] / np.sqrt(variances[:4])
    signs = {}
    for row in rows:
        place, component = places[row["vec_id"]], row["component"] - 1
        value = expected[place, component]
        sign = signs.setdefault(component, np.sign(value * row["whitened"]) if abs(value) > 0.01 else 1)
        assert abs(row["whitened"] * sign - value) < 1e-9
        assert row["n"] == count and row["identity_error"] < 1e-9
        assert row["deviation"] == sum((count * int(x) - int(s)) ** 2 for x, s in zip(vectors[place], sums, strict=True))
        assert abs(row["explained"] - variances[component] / variances.sum()) < 1e-12
    assert len(rows) == 4 * len(embeddings)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_registered_columns(spark, data_root, folder):
    table = spark.read.parquet(f"{data_root}/{folder}/embeddings.parquet").collect()
    valid = [r for r in table if r["embedding"] is not None and all(c is not None and np.isfinite(c) for c in r["embedding"])]
    rows = queries.whitened_embeddings(spark, f"{data_root}/{folder}").collect()
    assert len(rows) == 4 * len(valid)
    ids = [r["vec_id"] for r in valid]
    if len(set(ids)) == len(ids):
        _check(rows, {r["vec_id"]: np.array(r["embedding"]) for r in valid})


def test_odd_vectors(spark, tmp_path):
    rows = [
        (1, [0.5, 1.0], "own"), (2, None, "own"), (3, [float("nan"), 1.0], "own"), (4, [None, 1.0], "own"),
        (5, [float("inf"), 0.0], "own"), (6, [0.5, 1.0], "own"), (7, [0.25], "own"), (8, [], "own"), (None, [-1.0, -0.001], "own"),
    ]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, deviation string")
    table.write.parquet(f"{tmp_path}/rows/embeddings.parquet")
    found = queries.whitened_embeddings(spark, f"{tmp_path}/rows").collect()
    assert sorted((r["vec_id"] or 0, r["component"]) for r in found) == [(i, c) for i in (0, 1, 6, 7, 8) for c in (1, 2)]
    assert {r["n"] for r in found} == {4}
    table.where(F.col("vec_id") == 1).write.parquet(f"{tmp_path}/one/embeddings.parquet")
    assert [r["whitened"] for r in queries.whitened_embeddings(spark, f"{tmp_path}/one").collect()] == [0.0, 0.0]
    table.limit(0).write.parquet(f"{tmp_path}/none/embeddings.parquet")
    assert queries.whitened_embeddings(spark, f"{tmp_path}/none").count() == 0


def test_deviation_beyond_64_bits(spark):
    model = whitening.Whitening(1 << 31, np.array([5]), np.array([1.0]), np.eye(1))
    table = spark.createDataFrame([([3],), ([1 << 20],)], "v array<long>")
    found = [r[0]["deviation"] for r in table.select(whitening.whiten("v", model, 1)).collect()]
    assert found == [None, None]
