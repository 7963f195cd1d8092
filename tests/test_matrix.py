"""Sparse product operators: small golden product, edge cases, and properties against NumPy."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
from hypothesis import given, settings
from hypothesis import strategies as st

from conftest import rows
from tessera.operators import matrix as mx

# The 4x3 and 3x3 operands of the classic small example, as (i, j, v).
M_SMALL = [(0, 0, 5), (0, 1, -3), (0, 2, -1), (1, 0, 3), (1, 1, -2), (1, 2, 4), (2, 0, 1), (2, 2, 6),
           (3, 0, -4), (3, 1, 2), (3, 2, 7)]
N_SMALL = [(0, 0, 5), (0, 1, -3), (0, 2, -1), (1, 0, 3), (1, 1, 8), (1, 2, -2), (2, 0, 9), (2, 1, 4)]
PRODUCT_SMALL = {(0, 0): 7, (0, 1): -43, (0, 2): 1, (1, 0): 45, (1, 1): -9, (1, 2): 1, (2, 0): 59, (2, 1): 21,
                 (2, 2): -1, (3, 0): 49, (3, 1): 56, (3, 2): 0}


def frame(spark, triples):
    return spark.createDataFrame([(int(i), int(j), None if v is None else float(v)) for i, j, v in triples], "i long, j long, v double")


def test_small_product_keeps_zero_cell(spark):
    out = mx.multiply(frame(spark, M_SMALL), frame(spark, N_SMALL))
    assert {(i, j): v for i, j, v in rows(out)} == PRODUCT_SMALL


def test_small_partial_products_and_summary(spark):
    m, n = frame(spark, M_SMALL), frame(spark, N_SMALL)
    assert mx.partial_products(m, n).count() == 29
    count, mean = mx.product_summary(mx.multiply(m, n)).first()
    assert (count, mean) == (12, 15.5)


def test_cells_that_cancel_are_kept(spark):
    out = mx.multiply(frame(spark, [(0, 0, 1), (0, 1, 1)]), frame(spark, [(0, 0, 2), (1, 0, -2)]))
    assert rows(out) == [(0, 0, 0.0)]


def test_repeated_coordinates_add_up(spark):
    out = mx.multiply(frame(spark, [(0, 0, 1), (0, 0, 2)]), frame(spark, [(0, 0, 4)]))
    assert rows(out) == [(0, 0, 12.0)]


def test_unmatched_index_gives_empty_summary(spark):
    out = mx.multiply(frame(spark, [(0, 1, 1)]), frame(spark, [(2, 0, 1)]))
    assert out.count() == 0
    assert tuple(mx.product_summary(out).first()) == (0, None)


def test_mean_over_stored_cells(spark):
    both = [(0, 0, 2), (1, 1, 4)]
    assert tuple(mx.product_summary(mx.multiply(frame(spark, both), frame(spark, both))).first()) == (2, 10.0)


def test_presum_matches_direct_product(spark):
    m = frame(spark, [(0, 0, 1.5), (0, 0, 2.25), (1, 0, -1), (1, 1, 3)])
    n = frame(spark, [(0, 0, 2), (0, 0, 1), (1, 5, 4), (0, 5, -1)])
    a = {(i, j): v for i, j, v in rows(mx.multiply(m, n, presum=True))}
    b = {(i, j): v for i, j, v in rows(mx.multiply(m, n, presum=False))}
    assert a.keys() == b.keys() and all(abs(a[k] - b[k]) < 1e-9 for k in a)


def test_tagged_union_and_fanout(spark):
    m, n = frame(spark, M_SMALL), frame(spark, N_SMALL)
    tagged = mx.tagged_union(m, n)
    assert tagged.count() == 19 and tagged.where("tag = 1").count() == 8
    fan = {s: (a, b, p) for s, a, b, p in rows(mx.shared_index_fanout(m, n))}
    assert sum(p for _, _, p in fan.values()) == 29


def test_top_cells_rank_by_value_then_index(spark):
    out = rows(mx.top_cells(mx.multiply(frame(spark, M_SMALL), frame(spark, N_SMALL)), 3))
    assert out == [(1, 2, 0, 59.0), (2, 3, 1, 56.0), (3, 3, 0, 49.0)]


def test_gram_is_symmetric(spark):
    g = {(a, b): v for a, b, v in rows(mx.gram(frame(spark, M_SMALL)))}
    assert all(g[(b, a)] == v for (a, b), v in g.items())
    dense = np.zeros((4, 3))
    for i, j, v in M_SMALL:
        dense[i, j] += v
    expected = dense.T @ dense
    assert all(abs(g[(a, b)] - expected[a, b]) < 1e-9 for (a, b) in g)


@settings(max_examples=8, deadline=None)
@given(
    st.lists(st.tuples(st.integers(0, 4), st.integers(0, 4), st.integers(-5, 5)), min_size=1, max_size=15),
    st.lists(st.tuples(st.integers(0, 4), st.integers(0, 4), st.integers(-5, 5)), min_size=1, max_size=15),
)
def test_product_matches_numpy(spark, m_entries, n_entries):
    out = {(i, j): v for i, j, v in rows(mx.multiply(frame(spark, m_entries), frame(spark, n_entries)))}
    a, b = np.zeros((5, 5)), np.zeros((5, 5))
    for i, j, v in m_entries:
        a[i, j] += v
    for i, j, v in n_entries:
        b[i, j] += v
    dense = a @ b
    stored_m = {(i, j) for i, j, _ in m_entries}
    stored_n = {(i, j) for i, j, _ in n_entries}
    cells = {(i, j) for (i, s) in stored_m for (s2, j) in stored_n if s == s2}
    assert set(out) == cells
    assert all(abs(out[c] - dense[c]) < 1e-9 for c in cells)


def test_same_cells_at_any_partition_count(spark):
    m, n = frame(spark, M_SMALL), frame(spark, N_SMALL)
    a = rows(mx.multiply(m.repartition(1), n.repartition(1)))
    b = rows(mx.multiply(m.repartition(7), n.repartition(5)))
    assert a == b


def test_shape_stats_counts_repeats_and_nulls(spark):
    entries = spark.createDataFrame(
        [("M", 0, 0, 1.0), ("M", 0, 0, 1.0), ("M", 2, 1, None), ("N", 5, 5, 2.0)],
        "matrix string, i long, j long, v double",
    )
    stats = {r["matrix"]: r for r in mx.shape_stats(entries).collect()}
    m = stats["M"]
    assert (m.entries, m.null_values, m.distinct_coordinates, m.repeated_coordinates) == (3, 1, 2, 1)
    assert (m.min_i, m.max_i, m.distinct_i, m.distinct_j) == (0, 2, 2, 2)


def test_hot_shared_index_is_salted_without_changing_cells(spark):
    rnd = np.random.default_rng(3)
    # Shared index 0 holds about half of M's entries and a few of N's.
    m = [(int(i), 0 if k % 2 == 0 else int(rnd.integers(1, 50)), float(rnd.integers(-5, 6)))
         for k, i in enumerate(rnd.integers(0, 300, 4000))]
    n = [(int(s), int(j), float(rnd.integers(-5, 6))) for s, j in zip(rnd.integers(0, 50, 1500), rnd.integers(0, 80, 1500))]
    mdf, ndf = frame(spark, m), frame(spark, n)
    assert list(mx.hot_shared_indices(mdf, ndf)[0]) == [0]
    salted = rows(mx.multiply(mdf, ndf))
    plain = rows(mx.multiply(mdf, ndf, hot=({}, {})))
    assert len(salted) == len(plain)
    assert all(a[:2] == b[:2] and abs(a[2] - b[2]) < 1e-9 for a, b in zip(salted, plain))
    terms = mx.partial_products(mdf, ndf)
    assert terms.count() == mx.partial_products(mdf, ndf, hot=({}, {})).count()


def test_hot_indices_of_stored_operands_are_split(spark, data_dir):
    from tessera.jobs.matrix import load_operands

    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "200")
    try:
        hot_m, hot_n = mx.hot_shared_indices(*load_operands(spark, f"{data_dir}/sf0.1"))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    entries = pq.read_table(f"{data_dir}/sf0.1/matrix_entries.parquet", columns=["matrix", "i", "j", "v"]).to_pylist()
    left = Counter(e["j"] for e in entries if e["matrix"] == "M" and e["v"] is not None)
    right = Counter(e["i"] for e in entries if e["matrix"] == "N" and e["v"] is not None)
    terms = {s: left[s] * right[s] for s in left}
    assert hot_m | hot_n == {s: math.ceil(200 * n / sum(terms.values())) for s, n in terms.items() if 200 * n > sum(terms.values())}


def test_more_partial_products_take_more_tasks_and_a_long_row_is_spread(spark, monkeypatch):
    rnd = np.random.default_rng(5)
    # Row 0 of the product takes about half of the partial products.
    m = [(0 if k % 2 else int(rnd.integers(1, 200)), k % 40, float(rnd.integers(-5, 6))) for k in range(400)]
    n = [(int(s), int(j), float(rnd.integers(-5, 6))) for s, j in zip(rnd.integers(0, 40, 900), rnd.integers(0, 300, 900))]
    mdf, ndf = frame(spark, m), frame(spark, n)
    want = np.zeros((200, 40)), np.zeros((40, 300))
    for entries, dense in zip((m, n), want):
        for i, j, v in entries:
            dense[i, j] += v
    monkeypatch.setattr(mx, "_PACKED", 4)
    monkeypatch.setattr(mx, "_MOST_TERMS", 200)
    tasks, long_rows = mx._row_shares(mx.sum_cells(mdf), mx.sum_cells(ndf))
    assert tasks > 8 and long_rows == [0]
    product = mx.multiply(mdf, ndf)
    assert product.rdd.getNumPartitions() > tasks
    dense = want[0] @ want[1]
    found = rows(product)
    assert len({(i, j) for i, j, _ in found}) == len(found) == mx.partial_products(mdf, ndf).select("i", "j").distinct().count()
    assert all(v == dense[i, j] for i, j, v in found)


def test_null_values_give_no_cells(spark):
    m, n = frame(spark, [(0, 0, None), (1, 0, 2.0)]), frame(spark, [(0, 0, 3.0), (0, 1, None)])
    assert rows(mx.multiply(m, n)) == [(1, 0, 6.0)]
