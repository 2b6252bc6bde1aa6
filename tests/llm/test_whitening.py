"""Whitening against covariances worked out directly, on vectors made up for the test."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from clubtally.llm.jobs import whitened_embeddings
from clubtally.llm.whitening import cross_products, fit_whitening, whiten

SCHEMA = "vec_id bigint, embedding array<float>, whitened string, x int"


def rows(n=300, size=20):
    draw = random.Random(4)
    found = [[draw.gauss(0, 0.1 + i / size) + i for i in range(size)] for _ in range(n)]
    odd = [None, [], [None, *found[0][1:]], [float("nan"), *found[0][1:]], [float("inf"), *found[0][1:]], [1.0, 2.0], [3e38, *found[0][1:]]]
    # One vector many times over, as itself and with changes too small to count.
    copies = [found[1]] * 40 + [[math.floor(64 * v) / 64 for v in found[1]]]
    return [(i, v, "w", 1) for i, v in enumerate([*found, *odd, *copies])] + [(None, found[2], None, None), (3, found[2], None, None)]


def test_cross_products_are_exact():
    draw = np.random.default_rng(1)
    for high in (2, 90, 1 << 30, 1 << 61):
        values = draw.integers(-high, high, (130, 5))
        values[:, 3] = 7
        sums, products = cross_products(values)
        exact = values.astype(object)
        assert list(sums) == list(exact.sum(axis=0))
        assert (np.triu(products) == np.triu(exact.T @ exact)).all()


def test_whitened_vectors_have_unit_covariance(spark, tmp_path):
    spark.createDataFrame(rows(), SCHEMA).write.parquet(f"{tmp_path}/embeddings.parquet")
    got = whitened_embeddings(spark, str(tmp_path)).collect()
    kept = [(i, [math.floor(64 * float(np.float32(c))) + 1_000_000 for c in v]) for i, v, *_ in rows()
            if v and len(v) == 20 and all(c is not None and math.isfinite(c) and abs(c) < 1e30 for c in v)]
    fitted = np.array(sorted({tuple(x) for _, x in kept}), object)
    n, sums = len(fitted), fitted.sum(axis=0)
    covariance = (n * fitted.T @ fitted - np.outer(sums, sums)).astype(float) / n**2
    values, axes = np.linalg.eigh(covariance)
    values, axes = values[::-1], axes[:, ::-1]
    assert len(got) == 16 * len(kept) and {r.n for r in got} == {n}
    want = sorted((i or -1, int(((n * np.array(x, object) - sums) ** 2).sum())) for i, x in kept)
    assert sorted((r.vec_id or -1, r.deviation) for r in got if r.component == 1) == want
    found = {(r.vec_id, r.component): r for r in got if r.vec_id is not None}
    for k in range(16):
        own = [(found[i, k + 1].whitened, (np.array(x, float) - (sums / n).astype(float)) @ axes[:, k] / math.sqrt(values[k]))
               for i, x in kept if i is not None and i != 3]
        sign = np.sign(own[0][0] * own[0][1])
        assert [a for a, _ in own] == pytest.approx([sign * b for _, b in own], abs=1e-7)
        assert found[0, k + 1].explained == pytest.approx(values[k] / values.sum())
    assert got[0].identity_error < 1e-9


def test_tables_without_variance(spark):
    none = fit_whitening(spark.createDataFrame([(1, None, "", 0)], SCHEMA))
    assert none.n == 0 and whiten(spark.createDataFrame([(1, None, "", 0)], SCHEMA), none).count() == 0
    same = spark.createDataFrame([(1, [1.0, 2.0], "", 0), (2, [1.0, 2.0], "", 0)], SCHEMA)
    model = fit_whitening(same)
    assert model.n == 1 and model.identity_error == 0
    assert [(r.deviation, r.whitened) for r in whiten(same, model).collect()] == [(0, [None, None])] * 2
    line = fit_whitening(same.unionAll(same.withColumn("embedding", F.expr("array(3f, 2f)"))))
    assert line.n == 2 and line.eigenvalues[1] == 0 and line.identity_error < 1e-12
