"""Jobs that start from raw delimited text lines.

The lines arrive as ``(file, line_no, text)`` rows: read from files with
:func:`tessera.sources.lines.read_lines`, or given as the ``raw_lines`` table of
a folder. A file's folder picks its layout (see :mod:`tessera.sources.parsers`).
Invalid lines are written to a quarantine table of ``(file, line_no, text)``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.jobs import matrix as matrix_jobs
from tessera.jobs import staff
from tessera.operators import components as cc
from tessera.operators import matrix as mx
from tessera.operators import paths
from tessera.operators import relational as rel
from tessera.plans.rounds import RoundStore
from tessera.session import new_workspace, path_exists, read_table
from tessera.sources import parsers, readers, writers
from tessera.sources.lines import read_lines, under
from tessera.sources.parsers import Parsed

_LINES = """lines AS (SELECT DISTINCT file, line_no, text FROM raw_lines
          WHERE NOT regexp_matches(text, '^[ \\t\\r]*$'))"""


def _in(folder: str) -> str:
    return f"regexp_matches(file, '(^|/){folder}/')"


def _num_fields() -> str:
    return "list_transform(string_split(regexp_replace(text, '^\\s+|\\s+$', '', 'g'), ','), lambda x: regexp_replace(x, '^\\s+|\\s+$', '', 'g'))"


_INT = "CASE WHEN regexp_matches({x}, '^-?[0-9]+$') THEN TRY_CAST({x} AS BIGINT) END"
_NUM = ("CASE WHEN regexp_matches({x}, '^-?[0-9]+(\\.[0-9]+)?([eE][-+]?[0-9]+)?$') "
        "AND isfinite(TRY_CAST({x} AS DOUBLE)) THEN TRY_CAST({x} AS DOUBLE) END")

READ_MATRIX_LINES_SQL = f"""WITH {_LINES},
f AS (SELECT file, line_no, regexp_extract(file, '(^|/)matrix/([MN])/', 2) AS matrix, {_num_fields()} AS p
      FROM lines WHERE {_in('matrix/[MN]')}),
t AS (SELECT file, line_no, matrix, len(p) AS n, {_INT.format(x='p[1]')} AS i, {_INT.format(x='p[2]')} AS j,
             {_NUM.format(x='p[3]')} AS v FROM f)
SELECT file, line_no, matrix, i, j, v FROM t
WHERE n = 3 AND i IS NOT NULL AND j IS NOT NULL AND v IS NOT NULL"""

READ_EDGE_LINES_SQL = f"""WITH {_LINES},
f AS (SELECT file, line_no, {_num_fields()} AS p FROM lines WHERE {_in('graph/edges')}),
t AS (SELECT file, line_no, len(p) AS n, {_INT.format(x='p[1]')} AS src, {_INT.format(x='p[2]')} AS weight,
             {_INT.format(x='p[3]')} AS dst FROM f)
SELECT file, line_no, src, weight, dst FROM t
WHERE n = 3 AND src IS NOT NULL AND weight IS NOT NULL AND dst IS NOT NULL"""

READ_PARTIALS_SQL = f"""WITH {_LINES},
f AS (SELECT file, line_no, list_filter(regexp_split_to_array(text, '[ \\t\\r]+'), lambda x: x <> '') AS p
      FROM lines WHERE {_in('partials')}),
t AS (SELECT file, line_no, len(p) AS n, {_INT.format(x='p[1]')} AS i, {_INT.format(x='p[2]')} AS j,
             {_NUM.format(x='p[3]')} AS v FROM f)
SELECT file, line_no, i, j, v FROM t WHERE n = 3 AND i IS NOT NULL AND j IS NOT NULL AND v IS NOT NULL"""

READ_ADJACENCY_SQL = f"""WITH {_LINES},
f AS (SELECT file, line_no, list_transform({_num_fields()}, lambda x: {_INT.format(x='x')}) AS p
      FROM lines WHERE {_in('graph/adjacency')})
SELECT file, line_no, p[1] AS id, p[2:] AS neighbors FROM f
WHERE len(p) >= 1 AND len(list_filter(p, lambda x: x IS NULL)) = 0"""

_STAFF = "string_split(regexp_replace(text, '\\r$', ''), ',')"
_INT32 = "CASE WHEN regexp_matches(trim({x}, ' \\t\\r\\n'), '^-?[0-9]+$') THEN TRY_CAST(trim({x}, ' \\t\\r\\n') AS INTEGER) END"

READ_EMPLOYEES_SQL = f"""WITH {_LINES},
f AS (SELECT file, line_no, {_STAFF} AS p FROM lines WHERE {_in('staff/employees')})
SELECT file, line_no, p[1] AS name, {_INT32.format(x='p[2]')} AS dno, p[3] AS address FROM f
WHERE len(p) = 3 AND {_INT32.format(x='p[2]')} IS NOT NULL"""

READ_DEPARTMENTS_SQL = f"""WITH {_LINES},
f AS (SELECT file, line_no, {_STAFF} AS p FROM lines WHERE {_in('staff/departments')})
SELECT file, line_no, p[1] AS name, {_INT32.format(x='p[2]')} AS dno FROM f
WHERE len(p) = 2 AND {_INT32.format(x='p[2]')} IS NOT NULL"""

READ_UNTYPED_SQL = f"""WITH {_LINES},
f AS (SELECT file, line_no, string_split(text, ',') AS p FROM lines WHERE {_in('staff/(employees|departments)')})
SELECT file, line_no, p[1] AS f1, p[2] AS f2, p[3] AS f3 FROM f"""

UNTYPED_JOIN_SQL = f"""WITH {_LINES},
e AS (SELECT string_split(text, ',') AS p FROM lines WHERE {_in('staff/employees')}),
d AS (SELECT string_split(text, ',') AS p FROM lines WHERE {_in('staff/departments')})
SELECT e.p[1] AS ename, d.p[1] AS dname, e.p[3] AS address FROM e JOIN d ON e.p[2] = d.p[2]"""

SUM_PARTIALS_SQL = f"""WITH p AS ({READ_PARTIALS_SQL})
SELECT i, j, sum(v) + 0.0 AS v FROM p GROUP BY i, j"""

PRODUCT_FROM_TEXT_SQL = f"""WITH e AS ({READ_MATRIX_LINES_SQL})
SELECT m.i AS i, n.j AS j, sum(m.v * n.v) + 0.0 AS v
FROM e m JOIN e n ON m.j = n.i AND m.matrix = 'M' AND n.matrix = 'N' GROUP BY m.i, n.j"""


def raw_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "raw_lines")


def quarantined(parsed: Parsed, quarantine_path: str) -> DataFrame:
    """Write the invalid lines to the quarantine table and return the valid rows."""
    rows = parsed.invalid
    if path_exists(rows.sparkSession, quarantine_path):
        known = rows.sparkSession.read.schema(rows.schema).parquet(quarantine_path)
        rows = rows.join(known, ["file", "line_no"], "left_anti")
    rows.write.mode("append").parquet(quarantine_path)
    return parsed.valid


def _read(spark: SparkSession, folder: str, parse, label: str) -> DataFrame:
    return quarantined(parse(raw_lines(spark, folder)), new_workspace(spark, f"{label}_quarantine"))


def read_matrix_lines(spark: SparkSession, folder: str) -> DataFrame:
    return _read(spark, folder, parsers.parse_matrix, "matrix_lines")


def read_partial_product_lines(spark: SparkSession, folder: str) -> DataFrame:
    return _read(spark, folder, parsers.parse_partials, "partial_lines")


def read_adjacency_lines(spark: SparkSession, folder: str) -> DataFrame:
    return _read(spark, folder, parsers.parse_adjacency, "adjacency_lines")


def read_edge_lines(spark: SparkSession, folder: str) -> DataFrame:
    return _read(spark, folder, parsers.parse_edges, "edge_lines")


def read_employee_lines(spark: SparkSession, folder: str) -> DataFrame:
    return _read(spark, folder, parsers.parse_employees, "employee_lines")


def read_department_lines(spark: SparkSession, folder: str) -> DataFrame:
    return _read(spark, folder, parsers.parse_departments, "department_lines")


def read_untyped_staff_fields(spark: SparkSession, folder: str) -> DataFrame:
    lines = raw_lines(spark, folder)
    staff = under(lines, parsers.EMPLOYEES_FOLDER).unionByName(under(lines, parsers.DEPARTMENTS_FOLDER))
    return parsers.untyped_fields(staff)


def raw_line_validation_report(spark: SparkSession, folder: str) -> DataFrame:
    return parsers.validation_report(raw_lines(spark, folder))


def employee_department_untyped(spark: SparkSession, folder: str) -> DataFrame:
    """Join raw staff records on the dno text; also write ``ename,dname,address`` lines."""
    lines = raw_lines(spark, folder)
    e = parsers.untyped_fields(under(lines, parsers.EMPLOYEES_FOLDER))
    d = parsers.untyped_fields(under(lines, parsers.DEPARTMENTS_FOLDER))
    joined = rel.employee_department_untyped(e, d)
    writers.write_delimited(joined, new_workspace(spark, "untyped_join"))
    return joined


# Whole jobs from text: lines in, quarantine and results out.


def run_product_from_lines(spark: SparkSession, lines: DataFrame, output_path: str, quarantine_path: str,
                           mode: str = "errorifexists") -> DataFrame:
    """Validate operand lines (matrix/M and matrix/N folders), multiply, write ``i j<TAB>v`` lines."""
    entries = quarantined(parsers.parse_matrix(lines), quarantine_path)
    m, n = mx.operands(entries)
    cells = mx.multiply(m, n)
    writers.write_key_value(cells, output_path, ["i", "j"], "v", mode=mode)
    return readers.read_matrix_whitespace(spark, output_path)


def multiply_text_files(spark: SparkSession, root: str, output_path: str, quarantine_path: str) -> DataFrame:
    """Product job over operand files under ``root``/matrix/M and ``root``/matrix/N."""
    lines = read_lines(spark, [f"{root}/matrix/M", f"{root}/matrix/N"], relative_to=root)
    return run_product_from_lines(spark, lines, output_path, quarantine_path)


def matrix_product_from_text(spark: SparkSession, folder: str) -> DataFrame:
    work = new_workspace(spark, "product_from_text")
    return run_product_from_lines(spark, raw_lines(spark, folder), f"{work}/cells", f"{work}/quarantine")


def _named(spark: SparkSession, layouts: dict[str, str]) -> DataFrame:
    """Lines of the files at each path, filed under the folder that gives their layout."""
    parts = [read_lines(spark, path).withColumn("file", F.concat(F.lit(f"{layout}/"), "file")) for layout, path in layouts.items()]
    return reduce(DataFrame.unionByName, parts)


def run_product_summary_from_lines(spark: SparkSession, lines: DataFrame, tables_path: str, quarantine_path: str) -> DataFrame:
    """Validate operand lines, load one fresh text table per operand, and report the product's cell count and mean."""
    m, n = mx.operands(quarantined(parsers.parse_matrix(lines), quarantine_path))
    return matrix_jobs.summarize_tables(spark, m, n, tables_path)


def product_summary_from_files(
    spark: SparkSession, m_path: str, n_path: str, tables_path: str, quarantine_path: str
) -> DataFrame:
    lines = _named(spark, {"matrix/M": m_path, "matrix/N": n_path})
    return run_product_summary_from_lines(spark, lines, tables_path, quarantine_path)


def matrix_product_summary_from_text(spark: SparkSession, folder: str) -> DataFrame:
    """Cell count and mean of the product of the stored operand lines."""
    work = new_workspace(spark, "summary_from_text")
    return run_product_summary_from_lines(spark, raw_lines(spark, folder), f"{work}/tables", f"{work}/quarantine")


def run_sorted_product_from_lines(spark: SparkSession, lines: DataFrame, output_path: str, quarantine_path: str) -> DataFrame:
    """Validate operand lines, multiply, and write the cells as ``i,j,v`` lines sorted over all files."""
    m, n = mx.operands(quarantined(parsers.parse_matrix(lines), quarantine_path))
    writers.write_delimited(mx.sort_cells(mx.multiply(m, n)), output_path)
    return mx.sort_cells(readers.read_matrix(spark, output_path))


def sorted_product_from_files(
    spark: SparkSession, m_path: str, n_path: str, output_path: str, quarantine_path: str
) -> DataFrame:
    lines = _named(spark, {"matrix/M": m_path, "matrix/N": n_path})
    return run_sorted_product_from_lines(spark, lines, output_path, quarantine_path)


def matrix_product_sorted_export_from_text(spark: SparkSession, folder: str) -> DataFrame:
    """Sorted cells of the product of the stored operand lines."""
    work = new_workspace(spark, "sorted_from_text")
    return run_sorted_product_from_lines(spark, raw_lines(spark, folder), f"{work}/cells", f"{work}/quarantine")


def run_staff_lines(spark: SparkSession, lines: DataFrame, output_path: str, quarantine_path: str) -> DataFrame:
    """Validate staff lines, join them on the department number, and write one line per pair."""
    employees = quarantined(parsers.parse_employees(lines), quarantine_path)
    departments = quarantined(parsers.parse_departments(lines), quarantine_path)
    return staff.run_employee_department_lines(spark, employees, departments, output_path)


def staff_lines_from_files(
    spark: SparkSession, employees_path: str, departments_path: str, output_path: str, quarantine_path: str
) -> DataFrame:
    lines = _named(spark, {"staff/employees": employees_path, "staff/departments": departments_path})
    return run_staff_lines(spark, lines, output_path, quarantine_path)


def untyped_join_from_files(spark: SparkSession, employees_path: str, departments_path: str, output_path: str) -> DataFrame:
    """Join staff files on the dno text as it stands, and write ``ename,dname,address`` lines."""
    fields = lambda path: parsers.untyped_fields(read_lines(spark, path))
    joined = rel.employee_department_untyped(fields(employees_path), fields(departments_path))
    writers.write_delimited(joined, output_path)
    return joined


def employee_department_lines_from_text(spark: SparkSession, folder: str) -> DataFrame:
    """Employee and department names of the stored staff lines, joined."""
    work = new_workspace(spark, "staff_from_text")
    return run_staff_lines(spark, raw_lines(spark, folder), f"{work}/lines", f"{work}/quarantine")


def run_sum_partials(spark: SparkSession, lines: DataFrame, output_path: str, quarantine_path: str,
                     mode: str = "errorifexists") -> DataFrame:
    """Second product stage: add written partial products sharing a cell; write ``i j<TAB>v``."""
    terms = quarantined(parsers.parse_partials(lines), quarantine_path)
    cells = terms.groupBy("i", "j").agg((F.sum("v") + F.lit(0.0)).alias("v"))
    writers.write_key_value(cells, output_path, ["i", "j"], "v", mode=mode)
    return readers.read_matrix_whitespace(spark, output_path)


def sum_partial_products_text(spark: SparkSession, folder: str) -> DataFrame:
    work = new_workspace(spark, "sum_partials")
    return run_sum_partials(spark, raw_lines(spark, folder), f"{work}/cells", f"{work}/quarantine")


def run_components_from_lines(
    spark: SparkSession, lines: DataFrame, scratch: str, output_path: str, rounds: int = 5,
    stop_after: int | None = None, mode: str = "errorifexists",
) -> DataFrame:
    """Validate adjacency lines, run label rounds with state under ``scratch``, write ``component<TAB>size``."""
    adj = quarantined(parsers.parse_adjacency(lines), f"{scratch}/quarantine").select("id", "neighbors")
    state = cc.propagate(adj, RoundStore(spark, f"{scratch}/state"), rounds=rounds, stop_after=stop_after)
    sizes = cc.component_sizes(cc.labels_of(state))
    writers.write_key_value(sizes.orderBy("component"), output_path, ["component"], "size", mode=mode)
    return sizes


def component_sizes_from_files(spark: SparkSession, input_path: str, scratch: str, output_path: str) -> DataFrame:
    """Components job over adjacency text files (``id,n1,n2,...``) at ``input_path``."""
    lines = read_lines(spark, input_path).withColumn("file", F.concat(F.lit("graph/adjacency/"), F.col("file")))
    return run_components_from_lines(spark, lines, scratch, output_path)


def component_sizes_from_text(spark: SparkSession, folder: str) -> DataFrame:
    work = new_workspace(spark, "components_from_text")
    return run_components_from_lines(spark, raw_lines(spark, folder), work, f"{work}/sizes")


def run_distances_from_lines(
    spark: SparkSession, lines: DataFrame, scratch: str, source: int = 0, rounds: int = 4, show: bool = False
) -> DataFrame:
    """Validate edge lines, relax ``rounds`` times, optionally print ``(id,distance)`` lines in id order."""
    edge_rows = quarantined(parsers.parse_edges(lines), f"{scratch}/quarantine").select("src", "weight", "dst")
    state = paths.relax(edge_rows, RoundStore(spark, f"{scratch}/state"), source=source, rounds=rounds)
    result = paths.distances_of(state).orderBy("id")
    if show:
        from tessera.functions.formatting import pair_tuple_line

        writers.print_lines(result.select(pair_tuple_line(F.col("id"), F.col("distance")).alias("line")))
    return result


def source_distances_from_files(spark: SparkSession, input_path: str, scratch: str, source: int = 0) -> DataFrame:
    """Distance job over ``src,weight,dst`` text files; prints the tuples."""
    lines = read_lines(spark, input_path).withColumn("file", F.concat(F.lit("graph/edges/"), F.col("file")))
    return run_distances_from_lines(spark, lines, scratch, source, show=True)


def source_distances_from_text(spark: SparkSession, folder: str) -> DataFrame:
    return run_distances_from_lines(spark, raw_lines(spark, folder), new_workspace(spark, "distances_from_text"), show=True)


COMPONENTS_FROM_TEXT_SQL = f"""WITH RECURSIVE adj AS ({READ_ADJACENCY_SQL}),
links AS (SELECT DISTINCT src, dst FROM (SELECT id AS src, unnest(neighbors) AS dst FROM adj)),
seeds AS (SELECT DISTINCT id FROM adj),
spread(id, component, hop) AS (
  SELECT id, id, 0 FROM seeds
  UNION
  SELECT l.dst, s.component, s.hop + 1 FROM spread s JOIN links l ON l.src = s.id WHERE s.hop < 5),
labels AS (SELECT id, min(component) AS component FROM spread GROUP BY id)
SELECT component, count(*) AS size FROM labels GROUP BY component"""

DISTANCES_FROM_TEXT_SQL = f"""WITH RECURSIVE e AS ({READ_EDGE_LINES_SQL}),
walk(id, distance, hop) AS (
  SELECT CAST(0 AS BIGINT), CAST(0 AS BIGINT), 0
  UNION
  SELECT e.dst, w.distance + e.weight, w.hop + 1 FROM walk w JOIN e ON e.src = w.id WHERE w.hop < 4)
SELECT id, min(distance) AS distance FROM walk GROUP BY id"""
