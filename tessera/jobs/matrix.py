"""Sparse matrix product jobs over a folder holding ``matrix_entries.parquet``.

``matrix_entries`` stores both operands: rows with ``matrix = 'M'`` are the
left operand and rows with ``'N'`` the right one; rows with a null value take
no part in a product. Each job function takes ``(spark, folder)`` and returns a
DataFrame; jobs that write files put them in a fresh folder under the
session's checkpoint root. The ``*_SQL`` constants state the same results in
plain SQL over the tables, for checking.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.formatting import cell_tuple_line
from tessera.operators import matrix as mx
from tessera.operators.solve import column_weights
from tessera.session import new_workspace, read_table
from tessera.sources import readers, tables, writers

_OPERANDS = """m AS (SELECT i, j, v FROM matrix_entries WHERE matrix = 'M' AND v IS NOT NULL),
n AS (SELECT i, j, v FROM matrix_entries WHERE matrix = 'N' AND v IS NOT NULL)"""

PRODUCT_SQL = f"""WITH {_OPERANDS}
SELECT m.i AS i, n.j AS j, SUM(m.v * n.v) + 0.0 AS v
FROM m JOIN n ON m.j = n.i GROUP BY m.i, n.j"""

PRODUCT_SUMMARY_SQL = f"""WITH {_OPERANDS},
p AS (SELECT m.i AS i, n.j AS j, SUM(m.v * n.v) AS v FROM m JOIN n ON m.j = n.i GROUP BY m.i, n.j)
SELECT COUNT(i) AS count_records, AVG(v) AS product_average FROM p"""

PARTIAL_PRODUCTS_SQL = f"""WITH {_OPERANDS}
SELECT m.i AS i, m.j AS shared, n.j AS j, m.v * n.v AS v FROM m JOIN n ON m.j = n.i"""

TAGGED_UNION_SQL = f"""WITH {_OPERANDS}
SELECT j AS shared, 0 AS tag, i AS idx, v FROM m
UNION ALL SELECT i AS shared, 1 AS tag, j AS idx, v FROM n"""

DUPLICATE_SUMS_SQL = """SELECT matrix, i, j, SUM(v) + 0.0 AS v, COUNT(*) AS entries
FROM matrix_entries WHERE v IS NOT NULL GROUP BY matrix, i, j"""

MATRIX_SUMMARY_SQL = """SELECT matrix, COUNT(*) AS count_records, AVG(v) AS average
FROM matrix_entries GROUP BY matrix"""

FANOUT_SQL = f"""WITH {_OPERANDS},
a AS (SELECT j AS s, COUNT(*) AS m_entries FROM m GROUP BY j),
b AS (SELECT i AS s, COUNT(*) AS n_entries FROM n GROUP BY i)
SELECT COALESCE(a.s, b.s) AS s, COALESCE(m_entries, 0) AS m_entries,
       COALESCE(n_entries, 0) AS n_entries,
       COALESCE(m_entries, 0) * COALESCE(n_entries, 0) AS partial_products
FROM a FULL OUTER JOIN b ON a.s = b.s"""

TOP_CELLS_SQL = f"""WITH {_OPERANDS},
p AS (SELECT m.i AS i, n.j AS j, SUM(m.v * n.v) + 0.0 AS v FROM m JOIN n ON m.j = n.i GROUP BY m.i, n.j)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY v DESC, i, j) AS INTEGER) AS rank, i, j, v
FROM p ORDER BY v DESC, i, j LIMIT 100"""

GRAM_SQL = """WITH m AS (SELECT i, j, v FROM matrix_entries WHERE matrix = 'M' AND v IS NOT NULL)
SELECT x.j AS a, y.j AS b, SUM(x.v * y.v) + 0.0 AS v FROM m x JOIN m y ON x.i = y.i GROUP BY x.j, y.j"""

SHAPE_STATS_SQL = """WITH c AS (SELECT matrix, i, j, COUNT(*) AS n FROM matrix_entries GROUP BY matrix, i, j)
SELECT e.matrix, e.entries, e.null_values, e.min_i, e.max_i, e.min_j, e.max_j, e.distinct_i, e.distinct_j,
       c2.distinct_coordinates, c2.repeated_coordinates
FROM (SELECT matrix, COUNT(*) AS entries, COUNT(*) - COUNT(v) AS null_values, MIN(i) AS min_i, MAX(i) AS max_i,
             MIN(j) AS min_j, MAX(j) AS max_j, COUNT(DISTINCT i) AS distinct_i, COUNT(DISTINCT j) AS distinct_j
      FROM matrix_entries GROUP BY matrix) e
JOIN (SELECT matrix, COUNT(*) AS distinct_coordinates, COUNT(*) FILTER (WHERE n > 1) AS repeated_coordinates
      FROM c GROUP BY matrix) c2 ON e.matrix = c2.matrix"""

RELOAD_TABLES_SQL = """SELECT 'm_table' AS table_name, COUNT(*) AS row_count, SUM(v) AS value_sum
FROM matrix_entries WHERE matrix = 'M'
UNION ALL SELECT 'n_table', COUNT(*), SUM(v) FROM matrix_entries WHERE matrix = 'N'"""


def load_operands(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return mx.operands(read_table(spark, folder, "matrix_entries"))


def matrix_product(spark: SparkSession, folder: str) -> DataFrame:
    """Multiply M by N, write every stored cell as ``i j<TAB>v`` text, return the cells read back."""
    m, n = load_operands(spark, folder)
    out = new_workspace(spark, "matrix_product")
    writers.write_key_value(mx.multiply(m, n), out, ["i", "j"], "v")
    return readers.read_matrix_whitespace(spark, out)


def multiply_files(spark: SparkSession, m_path: str, n_path: str, out_path: str, mode: str = "errorifexists") -> DataFrame:
    """Whole product job from ``i,j,v`` text operands to ``i j<TAB>v`` text output."""
    m = readers.read_matrix(spark, m_path)
    n = readers.read_matrix(spark, n_path)
    writers.write_key_value(mx.multiply(m, n), out_path, ["i", "j"], "v", mode=mode)
    return readers.read_matrix_whitespace(spark, out_path)


def matrix_product_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Load M and N into freshly created text tables, then report cell count and mean."""
    m, n = load_operands(spark, folder)
    return summarize_tables(spark, m, n, new_workspace(spark, "product_tables"))


def summarize_tables(spark: SparkSession, m: DataFrame, n: DataFrame, root: str) -> DataFrame:
    """Load operands into fresh text tables ``M`` and ``N`` below ``root``; cell count and mean of their product."""
    for name, rows in (("M", m), ("N", n)):
        tables.recreate_table(spark, name, "i BIGINT, j BIGINT, v DOUBLE", f"{root}/{name}")
        tables.load_table(spark, name, rows)
    return mx.product_summary(mx.multiply(spark.table("M"), spark.table("N")))


PRODUCT_ROW_NORMS_SQL = f"""WITH p AS ({PRODUCT_SQL})
SELECT i, sum(v * v) AS sum_squares FROM p GROUP BY i"""


def product_row_norms(spark: SparkSession, folder: str) -> DataFrame:
    """For each row of the product, the sum of its squared cell values."""
    cells = mx.multiply(*load_operands(spark, folder))
    return cells.groupBy("i").agg(F.sum(F.col("v") * F.col("v")).alias("sum_squares"))


def matrix_product_sorted_export(spark: SparkSession, folder: str) -> DataFrame:
    """Cells in row-then-column order, also written as globally sorted ``i,j,v`` lines."""
    m, n = load_operands(spark, folder)
    out = new_workspace(spark, "sorted_product")
    cells = mx.multiply(m, n)
    writers.write_delimited(mx.sort_cells(cells), out)
    return mx.sort_cells(readers.read_matrix(spark, out))


def matrix_product_console(spark: SparkSession, folder: str) -> DataFrame:
    """Cells as console tuple lines ``((i,j),v)`` in row-then-column order."""
    m, n = load_operands(spark, folder)
    cells = mx.multiply(m, n)
    return mx.sort_cells(cells).select("i", "j", cell_tuple_line(F.col("i"), F.col("j"), F.col("v")).alias("line"))


def partial_products(spark: SparkSession, folder: str) -> DataFrame:
    m, n = load_operands(spark, folder)
    return mx.partial_products(m, n)


def multiply_tables(spark: SparkSession, left_table: str, right_table: str) -> DataFrame:
    """Product of two catalog tables of ``(i, j, v)``, referred to only by name."""
    return mx.multiply(spark.table(left_table), spark.table(right_table))


def matrix_product_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    m, n = load_operands(spark, folder)
    m.createOrReplaceTempView("M")
    n.createOrReplaceTempView("N")
    return multiply_tables(spark, "M", "N")


def tagged_operand_union(spark: SparkSession, folder: str) -> DataFrame:
    m, n = load_operands(spark, folder)
    return mx.tagged_union(m, n)


def sum_duplicate_coordinates(spark: SparkSession, folder: str) -> DataFrame:
    return mx.duplicate_sums(read_table(spark, folder, "matrix_entries"))


def matrix_summary(spark: SparkSession, folder: str) -> DataFrame:
    return mx.matrix_summary(read_table(spark, folder, "matrix_entries"))


def shared_index_fanout(spark: SparkSession, folder: str) -> DataFrame:
    m, n = load_operands(spark, folder)
    return mx.shared_index_fanout(m, n)


def top_product_cells(spark: SparkSession, folder: str) -> DataFrame:
    m, n = load_operands(spark, folder)
    return mx.top_cells(mx.multiply(m, n), 100)


def gram_matrix(spark: SparkSession, folder: str) -> DataFrame:
    m, _ = load_operands(spark, folder)
    return mx.gram(m)


def similar_matrix_columns(spark: SparkSession, folder: str) -> DataFrame:
    """The ten columns of the left operand most similar to each of its columns."""
    m, _ = load_operands(spark, folder)
    return mx.similar_columns(m)


def least_squares_column_weights(spark: SparkSession, folder: str) -> DataFrame:
    """A weight per column of the left operand, so that the weighted sum of every row comes as close to 1 as possible."""
    m, _ = load_operands(spark, folder)
    return column_weights(m)


def matrix_shape_stats(spark: SparkSession, folder: str) -> DataFrame:
    return mx.shape_stats(read_table(spark, folder, "matrix_entries"))


def reload_matrix_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Recreate m_table and n_table as text, load each operand twice with overwrite, report them."""
    entries = read_table(spark, folder, "matrix_entries")
    root = new_workspace(spark, "reload_tables")
    reports = []
    for name, which in (("m_table", "M"), ("n_table", "N")):
        rows = entries.where(F.col("matrix") == which).select("i", "j", "v")
        tables.recreate_table(spark, name, "i BIGINT, j BIGINT, v DOUBLE", f"{root}/{name}")
        tables.load_table(spark, name, rows)
        table = tables.load_table(spark, name, rows)
        reports.append(
            table.agg(F.count(F.lit(1)).alias("row_count"), F.sum("v").alias("value_sum")).select(
                F.lit(name).alias("table_name"), "row_count", "value_sum"
            )
        )
    return reports[0].unionByName(reports[1])


def export_matrix_delimited(spark: SparkSession, folder: str) -> DataFrame:
    """Write matrix M as ``i,j,v`` lines (null v as an empty field) and return the lines read back."""
    entries = read_table(spark, folder, "matrix_entries")
    rows = entries.where(F.col("matrix") == "M").select("i", "j", "v")
    out = new_workspace(spark, "export_matrix")
    writers.write_delimited(rows, out)
    return spark.read.text(out).select(F.col("value").alias("line"))

