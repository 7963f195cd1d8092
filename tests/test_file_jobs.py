"""Whole jobs from text files to written outputs, with resume from saved state."""

from __future__ import annotations

import os

import pytest

from conftest import rows
from tessera.jobs import distances as dj
from tessera.jobs import graph as gj
from tessera.jobs import matrix as mj
from tessera.jobs import text as tj
from tessera.plans.rounds import StopRequested


def write(path, lines):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as fh:
        fh.write("\n".join(lines) + "\n")


def read_lines(spark, folder):
    return sorted(r[0] for r in spark.read.text(folder).collect())


M_LINES = ["0,0,5", "0,1,-3", "0,2,-1", "1,0,3", "", "1,1,-2", "1,2,4", "2,0,1", "2,2,6", "3,0,-4", "3,1,2", "3,2,7"]
N_LINES = ["0,0,5", "0,1,-3", "0,2,-1", "1,0,3", "1,1,8", "1,2,-2", "", "2,0,9", "2,1,4"]


def test_product_job_writes_key_value_lines(spark, scratch):
    write(f"{scratch}/M/part-0.txt", M_LINES)
    write(f"{scratch}/N/part-0.txt", N_LINES)
    cells = mj.multiply_files(spark, f"{scratch}/M", f"{scratch}/N", f"{scratch}/out")
    assert len(rows(cells)) == 12
    lines = read_lines(spark, f"{scratch}/out")
    assert "0 1\t-43.0" in lines and "3 2\t0.0" in lines and len(lines) == 12
    with pytest.raises(Exception):
        mj.multiply_files(spark, f"{scratch}/M", f"{scratch}/N", f"{scratch}/out")
    mj.multiply_files(spark, f"{scratch}/M", f"{scratch}/N", f"{scratch}/out", mode="overwrite")


def test_validating_product_job_quarantines_bad_lines(spark, scratch):
    # Made-up operand files with one malformed line each.
    write(f"{scratch}/in/matrix/M/part-0.txt", M_LINES + ["1,x,2"])
    write(f"{scratch}/in/matrix/N/part-0.txt", N_LINES + ["9,9"])
    cells = tj.multiply_text_files(spark, f"{scratch}/in", f"{scratch}/out", f"{scratch}/q")
    assert len(rows(cells)) == 12
    bad = rows(spark.read.parquet(f"{scratch}/q"), "file", "line_no", "text")
    assert bad == [("matrix/M/part-0.txt", 13, "1,x,2"), ("matrix/N/part-0.txt", 10, "9,9")]


def test_components_job_resumes_and_writes_sorted_sizes(spark, scratch):
    adj = spark.createDataFrame(
        [(0, [8, 9]), (1, [3, 4, 6]), (2, [4, 3]), (3, [2, 1]), (4, [2, 1]), (5, [6]), (6, [5, 7, 1]), (7, [6]),
         (8, [0]), (9, [0])], "id long, neighbors array<long>")
    with pytest.raises(StopRequested):
        gj.run_component_sizes(spark, adj, f"{scratch}/out", f"{scratch}/state", stop_after=2)
    sizes = gj.run_component_sizes(spark, adj, f"{scratch}/out", f"{scratch}/state")
    assert rows(sizes) == [(0, 3), (1, 7)]
    assert [r[0] for r in spark.read.text(f"{scratch}/out").collect()] == ["0\t3", "1\t7"]


def test_components_and_distances_from_text_files(spark, scratch, capsys):
    write(f"{scratch}/adj/a.txt", ["0,8,9", "1,3,4,6", "2,4,3", "3,2,1", "4,2,1", "5,6", "6,5,7,1", "7,6", "8,0", "9,0", "x"])
    sizes = tj.component_sizes_from_files(spark, f"{scratch}/adj", f"{scratch}/work", f"{scratch}/sizes")
    assert rows(sizes) == [(0, 3), (1, 7)]
    write(f"{scratch}/edges/e.txt", ["0,2,1", "0,5,2", "", "0,6,3", "1,3,0", "1,1,2", "2,2,3", "3,3,2", "4,1,3"])
    dist = tj.source_distances_from_files(spark, f"{scratch}/edges", f"{scratch}/dwork")
    assert rows(dist) == [(0, 0), (1, 2), (2, 3), (3, 5)]
    assert capsys.readouterr().out.split() == ["(0,0)", "(1,2)", "(2,3)", "(3,5)"]
    csv = dj.source_distances_from_file(spark, f"{scratch}/edges", f"{scratch}/cwork")
    assert rows(csv) == [(0, 0), (1, 2), (2, 3), (3, 5)]
