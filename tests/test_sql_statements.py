"""Table-level jobs against the SQL statements kept beside them, run in DuckDB on the same tables."""

from __future__ import annotations

import glob
import math
import os
from collections import Counter

import duckdb
import pytest

from tessera.jobs import distances as dj
from tessera.jobs import graph as gj
from tessera.jobs import matrix as mj
from tessera.jobs import staff as sj
from tessera.jobs import streams as stj
from tessera.jobs import text as tj

CASES = [
    (mj.matrix_product, mj.PRODUCT_SQL),
    (mj.matrix_product_summary, mj.PRODUCT_SUMMARY_SQL),
    (mj.matrix_product_sorted_export, mj.PRODUCT_SQL),
    (mj.matrix_product_from_tables, mj.PRODUCT_SQL),
    (mj.partial_products, mj.PARTIAL_PRODUCTS_SQL),
    (mj.tagged_operand_union, mj.TAGGED_UNION_SQL),
    (mj.sum_duplicate_coordinates, mj.DUPLICATE_SUMS_SQL),
    (mj.matrix_summary, mj.MATRIX_SUMMARY_SQL),
    (mj.shared_index_fanout, mj.FANOUT_SQL),
    (mj.top_product_cells, mj.TOP_CELLS_SQL),
    (mj.gram_matrix, mj.GRAM_SQL),
    (mj.matrix_shape_stats, mj.SHAPE_STATS_SQL),
    (mj.reload_matrix_tables, mj.RELOAD_TABLES_SQL),
    (gj.adjacency_to_edges, gj.ADJACENCY_TO_EDGES_SQL),
    (gj.merged_adjacency, gj.MERGED_ADJACENCY_SQL),
    (gj.label_candidates, gj.LABEL_CANDIDATES_SQL),
    (gj.component_labels, gj.COMPONENT_LABELS_SQL),
    (gj.component_sizes, gj.COMPONENT_SIZES_SQL),
    (gj.component_labels_converged, gj.CONVERGED_LABELS_SQL),
    (gj.largest_components, gj.LARGEST_COMPONENTS_SQL),
    (gj.label_changes_by_round, gj.LABEL_CHANGES_SQL),
    (gj.graph_state_snapshot, gj.SNAPSHOT_SQL),
    (gj.vertex_degrees, gj.VERTEX_DEGREES_SQL),
    (gj.asymmetric_links, gj.ASYMMETRIC_LINKS_SQL),
    (gj.list_only_vertices, gj.LIST_ONLY_SQL),
    (dj.source_distances, dj.SOURCE_DISTANCES_SQL),
    (dj.source_distances_compat, dj.COMPAT_SQL),
    (dj.edge_endpoint_distances, dj.EDGE_ENDPOINTS_SQL),
    (dj.incoming_edges, dj.INCOMING_EDGES_SQL),
    (dj.distance_frontier_by_round, dj.FRONTIER_SQL),
    (dj.format_distance_tuples, dj.FORMAT_TUPLES_SQL),
    (dj.top_in_degree_vertices, dj.TOP_IN_DEGREE_SQL),
    (dj.hop_distances, dj.HOP_DISTANCES_SQL),
    (sj.employee_department_names, sj.JOIN_NAMES_SQL),
    (sj.employee_department_lines, sj.JOIN_LINES_SQL),
    (sj.employees_per_department, sj.PER_DEPARTMENT_SQL),
    (sj.employees_without_department, sj.WITHOUT_DEPARTMENT_SQL),
    (sj.departments_without_employees, sj.DEPARTMENTS_WITHOUT_SQL),
    (sj.duplicate_employee_records, sj.DUPLICATES_SQL),
    (tj.employee_department_untyped, tj.UNTYPED_JOIN_SQL),
    (tj.read_matrix_lines, tj.READ_MATRIX_LINES_SQL),
    (tj.read_partial_product_lines, tj.READ_PARTIALS_SQL),
    (tj.read_adjacency_lines, tj.READ_ADJACENCY_SQL),
    (tj.read_edge_lines, tj.READ_EDGE_LINES_SQL),
    (tj.read_employee_lines, tj.READ_EMPLOYEES_SQL),
    (tj.read_department_lines, tj.READ_DEPARTMENTS_SQL),
    (tj.read_untyped_staff_fields, tj.READ_UNTYPED_SQL),
    (tj.matrix_product_from_text, tj.PRODUCT_FROM_TEXT_SQL),
    (tj.sum_partial_products_text, tj.SUM_PARTIALS_SQL),
    (tj.component_sizes_from_text, tj.COMPONENTS_FROM_TEXT_SQL),
    (tj.source_distances_from_text, tj.DISTANCES_FROM_TEXT_SQL),
    (stj.edge_stream_ingest, stj.INGEST_SQL),
    (stj.current_edge_weights, stj.CURRENT_WEIGHTS_SQL),
    (stj.late_edge_report, stj.LATE_REPORT_SQL),
    (stj.hourly_edge_counts, stj.HOURLY_COUNTS_SQL),
    (stj.product_incremental_refresh, mj.PRODUCT_SQL),
]


def duck(sql, folder):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW \"{name}\" AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def bag(rows):
    return Counter(tuple(norm(x) for x in r) for r in rows)


@pytest.mark.parametrize("job, sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, data_dir, job, sql):
    folder = os.path.join(data_dir, "sf0.001")
    got = [tuple(r) for r in job(spark, folder).collect()]
    assert bag(got) == bag(duck(sql, folder))


def test_odd_tables_staff_and_text(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    for job, sql in [(sj.employee_department_names, sj.JOIN_NAMES_SQL), (tj.read_edge_lines, tj.READ_EDGE_LINES_SQL),
                     (mj.sum_duplicate_coordinates, mj.DUPLICATE_SUMS_SQL), (gj.merged_adjacency, gj.MERGED_ADJACENCY_SQL)]:
        got = [tuple(r) for r in job(spark, folder).collect()]
        assert bag(got) == bag(duck(sql, folder)), job.__name__
