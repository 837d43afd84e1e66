"""Whitened embeddings against exact sums and a dense eigenvalue solver."""

from __future__ import annotations

import math
from fractions import Fraction

import numpy as np
import pytest

from panelforge.llm import whitening


def numbers(vector: list[float]) -> list[int]:
    return [math.floor(64 * float(np.float32(c))) + 1_000_000 for c in vector]


def test_components_equal_a_dense_solution(spark):
    random = np.random.default_rng(3)
    vectors = (random.normal(size=(300, 12)) * np.linspace(0.1, 2, 12)).tolist()
    rows = [(n, v, "x") for n, v in enumerate(vectors)] + [(1000 + n, vectors[0], "copy") for n in range(50)]
    # Made-up faulty vectors.
    odd = [(2000, None), (2001, []), (2002, [1.0] * 3), (2003, [math.nan] * 12), (2004, [None] + [1.0] * 11),
           (2005, [math.inf] * 12)]
    rows += [(n, v, None) for n, v in odd] + [(None, vectors[1], None), (5, vectors[2], None)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, n string").repartition(7)
    found = whitening.whiten(table, components=5).collect()
    assert len(found) == 5 * 352 and {r.vec_id for r in found} == {None, *range(300), *range(1000, 1050)}

    fit = np.array([numbers(v) for v in vectors])
    n, sums = len(fit), fit.sum(axis=0)
    centred = np.array([[float(Fraction(int(x) * n - int(s), n)) for x, s in zip(row, sums)] for row in fit])
    values, directions = np.linalg.eigh(centred.T @ centred / n)
    for r in found:
        if r.vec_id is None or r.vec_id >= 1000 or r.vec_id == 5:
            continue
        e = values[-r.component]
        assert r.n == n
        assert r.deviation == sum((n * int(x) - int(s)) ** 2 for x, s in zip(fit[r.vec_id], sums))
        assert abs(r.whitened) == pytest.approx(abs(centred[r.vec_id] @ directions[:, -r.component]) / e ** 0.5, abs=1e-9)
        assert r.explained == pytest.approx(e / values.sum(), rel=1e-12)
        assert r.identity_error < 1e-9
    assert {(r.component, r.whitened) for r in found if r.vec_id == 0} == {
        (r.component, r.whitened) for r in found if r.vec_id == 1007}


def test_tables_without_variance_have_no_components(spark):
    table = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "vec_id long, embedding array<double>")
    assert whitening.whiten(table).count() == 0
    assert whitening.whiten(table.limit(0)).count() == 0
    assert whitening.whiten(table.withColumn("embedding", table.embedding.cast("array<float>")).union(
        spark.createDataFrame([(3, [3.0, 2.0])], "vec_id long, embedding array<float>"))).count() == 3


@pytest.mark.parametrize("spectrum", [
    [5, 5, 5, 5, 5, 5], [9, 4, 4, 4, 1, 1], [1, 1e-3, 1e-6, 1e-9, 1e-12, 1e-15], [3, 2, 1, 0, 0, 0], [0, 0, 0, 0, 0, 2]])
def test_repeated_and_vanishing_singular_values(spectrum):
    random = np.random.default_rng(1)
    for turned in (False, True):
        a = np.diag(np.array(spectrum, float))
        if turned:
            a = np.linalg.qr(random.normal(size=(6, 6)))[0] @ a @ np.linalg.qr(random.normal(size=(6, 6)))[0]
        diagonal, above, v = whitening.bidiagonalise(np.linalg.qr(a, mode="r"))
        values, vectors, total = whitening.singular_directions(diagonal, above, 6)
        exact = np.array([x for x in sorted(spectrum)[::-1] if x > 1e-10 * max(spectrum)], float)
        assert np.sqrt(values) == pytest.approx(exact, abs=1e-14 * exact[0])
        assert total == pytest.approx((exact ** 2).sum(), rel=1e-14)
        vectors = v @ vectors
        assert vectors.T @ vectors == pytest.approx(np.eye(len(values)), abs=1e-10)
        assert np.linalg.norm(a @ vectors, axis=0) == pytest.approx(exact, abs=1e-12 * exact[0])


def test_singular_values_are_accurate_relative_to_themselves():
    # The determinant fixes the least value of this graded matrix.
    diagonal, above = np.array([1.0, 1e-4, 1e-8, 1e-12]), np.array([1e-2, 1e-6, 1e-10])
    values = whitening.squared_singular_values(diagonal, above)
    assert np.prod(np.sqrt(values)) == pytest.approx(1e-24, rel=1e-13)
