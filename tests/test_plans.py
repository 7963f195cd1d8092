"""Plan shape: filters reach the scan, no Cartesian products, no Python UDFs, bounded plans per round."""

from __future__ import annotations

import contextlib
import io
import os

from tessera.jobs import distances as dj
from tessera.jobs import graph as gj
from tessera.jobs import matrix as mj
from tessera.jobs import staff as sj
from tessera.operators import matrix as mx
from tessera.operators import paths
from tessera.plans.rounds import RoundStore


def plan_of(df, mode: str = "formatted") -> str:
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain(mode)
    return buffer.getvalue()


def assert_clean(plan: str):
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_product_pushes_filters_and_prunes_columns(spark, data_dir):
    m, n = mj.load_operands(spark, os.path.join(data_dir, "sf0.001"))
    plan = plan_of(mx.multiply(m, n))
    assert_clean(plan)
    assert "PushedFilters: [IsNotNull(matrix), IsNotNull(v), EqualTo(matrix,M)" in plan
    assert "loaded_at" not in plan


def test_graph_and_staff_plans_are_clean(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    for df in (gj.vertex_degrees(spark, folder), gj.asymmetric_links(spark, folder),
               dj.incoming_edges(spark, folder), sj.employees_per_department(spark, folder),
               mj.gram_matrix(spark, folder), dj.top_in_degree_vertices(spark, folder)):
        assert_clean(plan_of(df))


def test_round_plans_do_not_grow(spark, scratch):
    edges = spark.createDataFrame([(k, 1, k + 1) for k in range(12)], "src long, weight long, dst long")
    store = RoundStore(spark, scratch)
    state = paths.relax(edges, store, 0, 2)
    short = len(plan_of(state, "simple"))
    state = paths.relax(edges, store, 0, 9)
    assert len(plan_of(state, "simple")) <= short + 64
