"""Jobs stopped and started again in the same process, in folders made for the run."""

from __future__ import annotations

import pytest
from conftest import rows

from tessera.jobs import text
from tessera.operators import components as cc
from tessera.plans.rounds import RoundStore, StopRequested
from tessera.session import new_workspace
from tessera.sources import tables
from tessera.streaming.graph import streaming_components, streaming_distances
from tessera.streaming.product import incremental_product
from tessera.streaming.sources import stream_folder

ENTRY = "matrix string, i long, j long, v double"


def twice(spark, schema, batches, job):
    """Run ``job`` on the first batch, then again with the same folders and the second one."""
    work = new_workspace(spark, "restart")
    for batch in batches:
        spark.createDataFrame(batch, schema).coalesce(1).write.mode("append").parquet(f"{work}/in")
        result = job(stream_folder(spark, f"{work}/in", schema), f"{work}/state", f"{work}/progress")
    return rows(result)


def test_streaming_jobs_keep_their_state(spark):
    product = twice(spark, ENTRY, [[("M", 0, 0, 2.0)], [("N", 0, 0, 3.0), ("N", 0, 1, 5.0)]], incremental_product)
    assert product == [(0, 0, 6.0), (0, 1, 10.0)]
    edge = "src long, weight long, dst long"
    batches = [[(0, 4, 1), (5, 1, 6)], [(1, 1, 2), (0, 1, 1)]]
    assert twice(spark, edge, batches, streaming_distances) == [(0, 0), (1, 1), (2, 2)]
    assert twice(spark, edge, batches, streaming_components) == [(0, 0), (1, 0), (2, 0), (5, 5), (6, 5)]


def test_propagation_resumes_in_a_fresh_workspace(spark):
    graph = spark.createDataFrame([(k, [k + 1]) for k in range(6)], "id long, neighbors array<long>")
    root = new_workspace(spark, "labels")
    with pytest.raises(StopRequested):
        cc.propagate(graph, RoundStore(spark, root), 4, stop_after=2)
    resumed = RoundStore(spark, root)
    assert resumed.latest_round() == 2
    assert rows(cc.labels_of(cc.propagate(graph, resumed, 4))) == [(k, max(0, k - 4)) for k in range(7)]
    assert [n for n, _ in resumed.completed()] == [0, 1, 2, 3, 4]


def test_quarantine_has_a_bad_line_once(spark):
    lines = spark.createDataFrame([("graph/adjacency/a", 1, "1,2"), ("graph/adjacency/a", 2, "x,2")], "file string, line_no long, text string")
    work = new_workspace(spark, "quarantine")
    with pytest.raises(StopRequested):
        text.run_components_from_lines(spark, lines, work, f"{work}/out", stop_after=1)
    text.run_components_from_lines(spark, lines, work, f"{work}/out")
    assert spark.read.parquet(f"{work}/quarantine").count() == 1


def test_text_tables_keep_names_exactly(spark):
    names = ["", " a ", "two\nlines", "cr\r", "cr\r\nlf", 'quo"te', "com,ma", None, "\\N x", "back\\slash"]
    tables.recreate_table(spark, "exact_names", "name STRING, dno INT", new_workspace(spark, "exact"))
    back = tables.load_table(spark, "exact_names", spark.createDataFrame([(n, k) for k, n in enumerate(names)], "name string, dno int"))
    assert [r["name"] for r in back.orderBy("dno").collect()] == names
    spark.sql("DROP TABLE exact_names")


def test_staff_and_product_jobs_from_files(spark, scratch):
    def file(name, content):
        with open(f"{scratch}/{name}", "w", newline="") as out:
            out.write(content)
        return f"{scratch}/{name}"

    e = file("e.txt", "Smith,1,12 Main St\r\nJones,2,3 Hill Rd\nMary,1,9 Oak Ave\nbad line\n")
    d = file("d.txt", "CSE,1\nEE,2\n")
    found = text.staff_lines_from_files(spark, e, d, f"{scratch}/lines", f"{scratch}/bad")
    assert rows(found) == [("Jones EE",), ("Mary CSE",), ("Smith CSE",)]
    assert [r["text"] for r in spark.read.parquet(f"{scratch}/bad").collect()] == ["bad line"]
    assert text.untyped_join_from_files(spark, e, d, f"{scratch}/untyped").count() == 3
    m, n = file("m.txt", "0,0,2\n0,1,\n1,0,1\n"), file("n.txt", "0,0,3\n0,1,-1\n")
    cells = text.sorted_product_from_files(spark, m, n, f"{scratch}/cells", f"{scratch}/bad_cells")
    assert [tuple(r) for r in cells.collect()] == [(0, 0, 6.0), (0, 1, -2.0), (1, 0, 3.0), (1, 1, -1.0)]
    summary = text.product_summary_from_files(spark, m, n, f"{scratch}/tables", f"{scratch}/bad_entries")
    assert rows(summary) == [(4, 1.5)]
