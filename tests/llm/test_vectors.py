import hashlib
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from fareway.llm import centroid_clusters, embedding_whitening, spectrum

SCHEMA = "vec_id long, embedding array<float>, label int, cluster string, x string, n string"


@pytest.fixture(scope="module")
def vectors(spark):
    """Builds vectors, with other columns whose names clash with results."""
    def build(rows, parts=3):
        full = [(i, None if v is None else [None if x is None else float(x) for x in v], 0, "a", "b", "c") for i, v in rows]
        return spark.createDataFrame(full, SCHEMA).repartition(parts)
    return build


def drawn(seed, n, size):
    """Made-up vectors around three centres, float32 values."""
    draw = np.random.default_rng(seed)
    return (draw.normal(0, 0.2, (n, size)) + draw.normal(0, 0.5, (3, size))[draw.integers(0, 3, n)]).astype(np.float32)


def lloyd(rows, clusters, rounds, scale=1024):
    """Plain rounds over all vectors with Python's whole numbers."""
    points = [(i, [math.floor(float(x) * scale) for x in v]) for i, v in rows]
    centroids = [p for _, _, p in sorted((i is None, hashlib.sha256(f"3:{i}".encode()).hexdigest(), p) for i, p in points)]
    centroids = centroids[:clusters]

    def nearest():
        found = [[sum((a - b) ** 2 for a, b in zip(p, c)) for c in centroids] for _, p in points]
        return [(d.index(min(d)), min(d)) for d in found]

    for _ in range(rounds):
        own = [c for c, _ in nearest()]
        for c in range(len(centroids)):
            if members := [p for (_, p), o in zip(points, own) if o == c]:
                centroids[c] = [sum(column) // len(members) for column in zip(*members)]
    return [(i, *found) for (i, _), found in zip(points, nearest())], centroids


def as_rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


@pytest.mark.parametrize("seed, n, size, clusters, rounds", [(1, 400, 8, 8, 10), (2, 300, 3, 5, 1), (3, 60, 2, 1, 4), (4, 5, 4, 8, 3)])
def test_clusters_equal_plain_rounds(vectors, monkeypatch, seed, n, size, clusters, rounds):
    monkeypatch.setattr(centroid_clusters, "BLOCK", 50)
    rows = list(enumerate(drawn(seed, n, size).tolist()))
    got, centroids = centroid_clusters.cluster(vectors(rows), clusters, rounds, dimensions=size)
    want, ends = lloyd(rows, clusters, rounds)
    assert as_rows(got) == sorted(want, key=str)
    assert centroids == ends


def test_clusters_of_equal_and_repeated_vectors(vectors):
    # A third are copies of one vector, so several first centroids are equal; ids repeat or are missing.
    draw = random.Random(7)
    rows = [(i % 40, [draw.randrange(4) / 4, draw.randrange(4) / 4]) for i in range(60)] + [(i, [0.5, 0.25]) for i in range(40, 70)]
    rows += [(None, [0.25, 0.25]), (None, [0.25, 0.25])]
    got, centroids = centroid_clusters.cluster(vectors(rows), 6, 10, dimensions=2)
    want, ends = lloyd(rows, 6, 10)
    assert as_rows(got) == sorted(want, key=str)
    assert centroids == ends


BAD = [(100, None), (101, []), (102, [1.0]), (103, [None, 1.0, 1.0]), (104, [math.nan, 0, 0]), (105, [math.inf, 0, 0]), (106, [0, -math.inf, 0])]


def test_vectors_that_cannot_be_used_are_left_out(vectors):
    rows = list(enumerate(drawn(5, 50, 3).tolist()))
    got, _ = centroid_clusters.cluster(vectors(rows + BAD), 3, 4, dimensions=3)
    assert sorted(r.vec_id for r in got.collect()) == list(range(50))
    white, fit = embedding_whitening.whiten(vectors(rows + BAD), 2)
    assert sorted(r.vec_id for r in white.collect()) == list(range(50)) and fit.n == 50
    none, centroids = centroid_clusters.cluster(vectors(BAD), 3, 4, dimensions=3)
    assert none.count() == 0 and centroids == []
    assert embedding_whitening.whiten(vectors([]))[0].count() == 0


def test_only_vectors_with_an_expired_gap_are_compared_again(monkeypatch):
    points = np.array([[0, 0], [1, 0], [100, 0], [49, 0]], np.int64)
    row = {"ids": np.arange(4), "points": points, "owners": np.full(4, -1, np.int32), "gaps": np.zeros(4),
           "rows": np.arange(4, dtype=np.int32)}
    block = centroid_clusters.Block({k: v.tobytes() for k, v in row.items()}, 2)
    block.settle(np.array([[0, 0], [100, 0]]), [0.0, 0.0])
    seen = []
    squares = centroid_clusters.squares
    monkeypatch.setattr(centroid_clusters, "squares", lambda p, c: seen.extend(p.tolist()) or squares(p, c))
    change = block.settle(np.array([[0, 0], [95, 0]]), [5.0, 5.0])  # the second centroid moved by 5
    assert seen == [[49, 0]]
    assert block.owners.tolist() == [0, 0, 1, 1]
    assert change.tolist() == [[-49, 0, -1], [49, 0, 1]]


@pytest.mark.parametrize("size", [1, 2, 3, 10, 40])
def test_leading_eigenvalues_equal_numpys(size):
    draw = np.random.default_rng(size)
    a = draw.normal(size=(size, 3 * size)) * np.logspace(0, -3, size)[:, None]
    values, vectors = spectrum.leading(a @ a.T, 7)
    want, axes = np.linalg.eigh(a @ a.T)
    assert np.allclose(values, want[::-1][:7], rtol=1e-9)
    assert np.allclose(np.abs(np.sum(vectors * axes[:, ::-1][:, :7], axis=0)), 1)


def test_leading_eigenvalues_that_are_equal_close_or_zero():
    turn = np.linalg.qr(np.random.default_rng(1).normal(size=(12, 12)))[0]
    spread = np.array([5, 5, 5, 2, 2 - 1e-13, 1, 1e-6, 0, 0, 0, 0, 0])
    values, vectors = spectrum.leading(turn * spread @ turn.T, 10)
    assert np.allclose(values, spread[:7], rtol=1e-8)
    assert np.allclose(vectors.T @ vectors, np.eye(7), atol=1e-12)
    assert np.allclose(turn * spread @ turn.T @ vectors, vectors * values, atol=1e-12)
    assert np.allclose(spectrum.leading(np.eye(6), 9)[0], 1)
    assert len(spectrum.leading(np.zeros((3, 3)), 2)[0]) == 0


def test_counts_of_eigenvalues_below_a_shift():
    a = np.random.default_rng(3).normal(size=(15, 15))
    a = a + a.T
    shifts = np.linspace(-12, 12, 50)
    want = [(np.linalg.eigvalsh(a) < s).sum() for s in shifts]
    assert spectrum.below(*spectrum.tridiagonal(a), shifts).tolist() == want


def test_whitening_equals_a_plain_decomposition(vectors):
    values = drawn(6, 500, 6)
    got, fit = embedding_whitening.whiten(vectors(list(enumerate(values.tolist()))), 4)
    x = np.floor(values.astype(float) * 64) + 1_000_000
    exact = [[int(v) for v in row] for row in x]
    sums = [sum(column) for column in zip(*exact)]
    y = x - x.mean(axis=0)
    e, p = np.linalg.eigh(y.T @ y / 500)
    want = y @ p[:, ::-1][:, :4] / np.sqrt(e[::-1][:4])
    rows = sorted(got.collect())
    white = np.array([r.whitened for r in rows])
    assert np.allclose(white * np.sign((white * want).sum(axis=0)), want, atol=1e-8)
    assert [r.deviation for r in rows] == [sum((500 * v - s) ** 2 for v, s in zip(row, sums)) for row in exact]
    assert np.allclose(fit.explained, e[::-1][:4] / e.sum()) and fit.identity_error < 1e-9


def test_whitening_of_equal_vectors_has_no_components(vectors):
    got, fit = embedding_whitening.whiten(vectors([(1, [0.5, 1]), (1, [0.5, 1]), (None, [0.5, 1])]))
    assert [tuple(r) for r in got.orderBy(F.col("vec_id").asc_nulls_last()).collect()] == [(1, 0, []), (1, 0, []), (None, 0, [])]
    assert fit.explained == []
