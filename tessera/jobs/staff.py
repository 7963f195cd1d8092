"""Staff jobs over a folder holding ``employees.parquet`` and ``departments.parquet``.

Employees are ``(name, dno, address)`` and departments ``(name, dno)``. Joins
match department numbers as integers; a null dno never matches. Names are kept
exactly as stored: no trimming, case folding or Unicode normalisation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import relational as rel
from tessera.session import new_workspace, read_table
from tessera.sources import tables, writers

JOIN_NAMES_SQL = """SELECT e.name AS ename, d.name AS dname
FROM employees e JOIN departments d ON e.dno = d.dno"""

JOIN_LINES_SQL = """SELECT e.name || ' ' || d.name AS line
FROM employees e JOIN departments d ON e.dno = d.dno"""

PER_DEPARTMENT_SQL = """SELECT d.dno, (SELECT count(*) FROM employees e WHERE e.dno = d.dno) AS employees
FROM (SELECT DISTINCT dno FROM departments) d"""

WITHOUT_DEPARTMENT_SQL = """SELECT name, dno, address FROM employees e
WHERE e.dno IS NULL OR NOT EXISTS (SELECT 1 FROM departments d WHERE d.dno = e.dno)"""

DEPARTMENTS_WITHOUT_SQL = """SELECT name, dno FROM departments d
WHERE NOT EXISTS (SELECT 1 FROM employees e WHERE e.dno = d.dno)"""

DUPLICATES_SQL = """SELECT name, dno, address, count(*) AS copies FROM employees
GROUP BY name, dno, address HAVING count(*) > 1"""


def employees(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "employees")


def departments(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "departments")


def employee_department_names(spark: SparkSession, folder: str) -> DataFrame:
    """Load Employee and Department text tables (recreated, overwritten), join them by name."""
    root = new_workspace(spark, "staff_tables")
    tables.recreate_table(spark, "Employee", "name STRING, dno INT, address STRING", f"{root}/employee")
    tables.recreate_table(spark, "Department", "name STRING, dno INT", f"{root}/department")
    e = tables.load_table(spark, "Employee", employees(spark, folder))
    d = tables.load_table(spark, "Department", departments(spark, folder))
    return rel.employee_department_names(e, d)


def run_employee_department_lines(
    spark: SparkSession, employee_rows: DataFrame, department_rows: DataFrame, output_path: str,
    sep: str = " ", mode: str = "errorifexists",
) -> DataFrame:
    """Write one ``ename<sep>dname`` text line per joined pair; return the pairs' lines, whole even if a name has line breaks."""
    pairs = rel.employee_department_names(employee_rows, department_rows)
    writers.write_lines(pairs, output_path, ["ename", "dname"], sep=sep, mode=mode)
    return pairs.select(F.concat(F.coalesce("ename", F.lit("")), F.lit(sep), F.coalesce("dname", F.lit(""))).alias("line"))


def employee_department_lines(spark: SparkSession, folder: str) -> DataFrame:
    out = new_workspace(spark, "staff_lines")
    return run_employee_department_lines(spark, employees(spark, folder), departments(spark, folder), out)


def employees_per_department(spark: SparkSession, folder: str) -> DataFrame:
    return rel.employees_per_department(employees(spark, folder), departments(spark, folder))


def employees_without_department(spark: SparkSession, folder: str) -> DataFrame:
    """Employee rows with a missing or unknown dno, also written to a quarantine table."""
    rows = rel.employees_without_department(employees(spark, folder), departments(spark, folder))
    return writers.snapshot(rows, new_workspace(spark, "staff_quarantine"))


def departments_without_employees(spark: SparkSession, folder: str) -> DataFrame:
    return rel.departments_without_employees(employees(spark, folder), departments(spark, folder))


def duplicate_employee_records(spark: SparkSession, folder: str) -> DataFrame:
    return rel.duplicate_records(employees(spark, folder), ["name", "dno", "address"])
