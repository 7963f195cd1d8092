"""Least squares, similar columns and timed walks against dense or sequential versions."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import numpy as np
import pytest

from tessera.operators.matrix import similar_columns
from tessera.operators.solve import column_weights
from tessera.operators.timed import latest_departures


def stored(rng, rows, columns, entries):
    """Random entries with repeats, a full row, null values and a column whose values cancel out."""
    cells = [(rng.randrange(rows), rng.randrange(columns), float(rng.randint(-9, 9))) for _ in range(entries)]
    cells += cells[:5] + [(0, j, 2.0) for j in range(columns)] + [(1, columns, 3.0), (1, columns, -3.0), (2, 1, None)]
    dense = np.zeros((rows, columns + 1))
    for i, j, v in cells:
        dense[i, j] += v or 0.0
    return cells, dense


def test_column_weights_equal_numpy_also_when_several_solutions_exist(spark):
    cells, dense = stored(random.Random(1), 12, 9, 60)
    cells += [(i, j + 100, v) for i, j, v in cells]  # each column twice: many best solutions
    exact = np.linalg.lstsq(np.hstack([dense, dense]), np.ones(12), rcond=1e-12)[0]
    got = {r.j: r.weight for r in column_weights(spark.createDataFrame(cells, "i long, j long, v double")).collect()}
    assert [got[j] for j in (*range(10), *range(100, 110))] == pytest.approx(list(exact), rel=1e-4, abs=1e-6)


def test_column_weights_of_nothing(spark):
    assert column_weights(spark.createDataFrame([(1, 1, None)], "i long, j long, v double")).count() == 0


def test_similar_columns_equal_dense_cosines(spark):
    cells, dense = stored(random.Random(2), 20, 15, 90)
    cells += [(i, 50, 2 * v) for i, j, v in cells if j == 3 and v]  # ties with column 3
    dense = np.hstack([dense, np.zeros((20, 34)), 2 * dense[:, 3:4]])
    length = np.sqrt((dense**2).sum(axis=0))
    expected = set()
    for a in np.flatnonzero(length):
        near = [(-round(dense[:, a] @ dense[:, b] / length[a] / length[b], 9), int(b)) for b in np.flatnonzero(length) if b != a]
        expected |= {(int(a), k, b, -c) for k, (c, b) in enumerate(sorted(x for x in near if x[0] < 0)[:10], 1)}
    got = similar_columns(spark.createDataFrame(cells, "i long, j long, v double")).collect()
    assert {(r.j, r.rank, r.similar_j, round(r.cosine, 9)) for r in got} == expected


def test_latest_departures_equal_a_pass_back_in_time(spark):
    rng = random.Random(3)
    start = datetime(2026, 10, 1)
    edges = [(rng.randrange(40), rng.randrange(1, 40), start + timedelta(minutes=rng.randrange(90))) for _ in range(150)]
    edges += [(5, 0, start + timedelta(minutes=60)), (6, 0, start + timedelta(minutes=20)), (0, 0, start), (7, None, start)] + edges[:9]
    left = {}
    for moment in sorted({t for _, _, t in edges}, reverse=True):
        now = [(u, v) for u, v, t in edges if t == moment and v is not None and u != 0]
        for _ in now:  # equal moments may follow each other
            left |= {u: moment for u, v in now if u not in left and (v == 0 or v in left)}
    rows = spark.createDataFrame(edges, "src long, dst long, observed_at timestamp_ntz")
    assert {r.id: r.departed_at for r in latest_departures(rows).collect()} == left
    assert latest_departures(rows.where("dst <> 0")).count() == 0
