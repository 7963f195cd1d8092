"""Approximate counts and quantiles against exact values; factorization against held-out entries."""

from __future__ import annotations

import math
import random

import numpy as np

from tessera.operators import matrix as mx
from tessera.operators import sketches
from tessera.operators.factorization import factorize, rmse


def test_product_cell_estimate_close_to_exact(spark):
    rnd = random.Random(1)
    m = [(rnd.randrange(300), rnd.randrange(40), 1.0) for _ in range(2500)]
    n = [(rnd.randrange(40), rnd.randrange(500), 1.0) for _ in range(2500)] + [(0, j, 2.0) for j in range(3000)]
    mdf = spark.createDataFrame(m, "i long, j long, v double")
    ndf = spark.createDataFrame(n, "i long, j long, v double")
    exact = mx.multiply(mdf, ndf).count()
    estimate = sketches.product_cell_estimate(mdf, ndf).first()[0]
    assert abs(estimate - exact) / exact < 0.03


def test_empty_product_estimates_zero(spark):
    m = spark.createDataFrame([(0, 1, 1.0)], "i long, j long, v double")
    n = spark.createDataFrame([(2, 0, 1.0)], "i long, j long, v double")
    assert sketches.product_cell_estimate(m, n).first()[0] == 0.0
    q = sketches.value_quantiles(mx.multiply(m, n)).collect()
    assert [(r.q, r.value) for r in q] == [(0.01, None), (0.25, None), (0.5, None), (0.75, None), (0.99, None)]


def test_distinct_vertices_within_two_percent(spark):
    rnd = random.Random(2)
    e = [(rnd.randrange(20000), rnd.randrange(5), rnd.choice([None, rnd.randrange(30000)])) for _ in range(40000)]
    df = spark.createDataFrame(e, "src long, weight long, dst long")
    exact = len({s for s, _, _ in e} | {d for _, _, d in e if d is not None})
    est = sketches.distinct_vertices(df).first()[0]
    assert abs(est - exact) / exact < 0.02


def test_degree_quantiles_rank_error(spark):
    rnd = random.Random(4)
    e = [(int(rnd.paretovariate(1.2)), 1, 1) for _ in range(20000)]
    df = spark.createDataFrame(e, "src long, weight long, dst long")
    degrees = sorted(np.unique([s for s, _, _ in e], return_counts=True)[1])
    n = len(degrees)
    for row in sketches.out_degree_quantiles(df).collect():
        lo = sum(1 for d in degrees if d < row.out_degree)
        hi = sum(1 for d in degrees if d <= row.out_degree)
        target = row.q * n
        assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_factorization_beats_mean_on_held_out_entries(spark):
    rng = np.random.default_rng(0)
    rows_f, cols_f = rng.normal(size=(60, 3)), rng.normal(size=(50, 3))
    full = rows_f @ cols_f.T
    cells = [(i, j, float(full[i, j])) for i in range(60) for j in range(50) if rng.random() < 0.5]
    rng.shuffle(cells)
    cut = int(len(cells) * 0.8)
    train = spark.createDataFrame(cells[:cut], "i long, j long, v double")
    test = spark.createDataFrame(cells[cut:], "i long, j long, v double")
    model = factorize(train, rank=3, reg=0.01, iterations=15)
    err = rmse(model.predict(test)).first()[0]
    mean = float(np.mean([v for _, _, v in cells[:cut]]))
    baseline = float(np.sqrt(np.mean([(v - mean) ** 2 for _, _, v in cells[cut:]])))
    assert err < 0.5 * baseline
    assert model.factors().where("side = 'row'").count() == 60


def test_factorization_takes_indices_of_any_size(spark):
    far = lambda k: (-1) ** k * (10**12 + k)
    cells = [(far(i), far(3 * j), float((i + 1) * (j - 4))) for i in range(12) for j in range(9) if (i + j) % 4]
    entries = spark.createDataFrame(cells, "i long, j long, v double")
    model = factorize(entries, rank=2, reg=0.001)
    assert {(r.side, r.idx) for r in model.factors().collect()} == {("row", i) for i, _, _ in cells} | {("column", j) for _, j, _ in cells}
    assert rmse(model.predict(entries)).first()[0] < 1
    assert math.isnan(model.predict(spark.createDataFrame([(5, far(3))], "i long, j long")).first().prediction)


def test_product_value_quantiles_rank_error(spark):
    rnd = random.Random(6)
    m = spark.createDataFrame([(rnd.randrange(40), rnd.randrange(30), float(rnd.randint(-9, 9))) for _ in range(600)],
                              "i long, j long, v double")
    n = spark.createDataFrame([(rnd.randrange(30), rnd.randrange(40), float(rnd.randint(-9, 9))) for _ in range(600)],
                              "i long, j long, v double")
    values = sorted(r[0] for r in mx.multiply(m, n).select("v").collect())
    count = len(values)
    for row in sketches.value_quantiles(mx.multiply(m, n)).collect():
        lo = sum(1 for x in values if x < row.value)
        hi = sum(1 for x in values if x <= row.value)
        assert lo - 0.01 * count <= row.q * count <= hi + 0.01 * count
