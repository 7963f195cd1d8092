"""Employee and department operators: equi-joins, set-asides and duplicate checks.

Joins compare department numbers as integers (null never matches) or, for
untyped records, as exact text. Names are kept exactly as stored.

The department table is small next to the staff table; Spark's planner
broadcasts it when its measured size is under the broadcast threshold and
falls back to a shuffled join otherwise, so no size is assumed here. A
department holding a large share of the staff is joined as salted sub-keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.formatting import joined
from tessera.operators.skew import heavy_keys, salted_join


def equi_join(left: DataFrame, right: DataFrame, on: str, how: str = "inner") -> DataFrame:
    """Join on one key column of equal name; null keys never match."""
    return left.join(right, on, how)


def employee_department_names(employees: DataFrame, departments: DataFrame) -> DataFrame:
    """``(ename, dname)`` for every employee row and department row sharing a dno."""
    e = employees.select(F.col("name").alias("ename"), "dno")
    d = departments.select(F.col("name").alias("dname"), "dno")
    hot = heavy_keys(e, "dno")
    return salted_join(e, d, "dno", hot, {}, ["ename"], ["dname"]).select("ename", "dname")


def employee_department_untyped(employees: DataFrame, departments: DataFrame) -> DataFrame:
    """Join raw text records on their dno text, byte for byte; keeps the address."""
    e = employees.select(F.col("f1").alias("ename"), F.col("f2").alias("dno"), F.col("f3").alias("address"))
    d = departments.select(F.col("f1").alias("dname"), F.col("f2").alias("dno"))
    hot = heavy_keys(e, "dno")
    return salted_join(e, d, "dno", hot, {}, ["ename", "address"], ["dname"]).select("ename", "dname", "address")


def line_of(df: DataFrame, columns: Sequence[str], sep: str = " ") -> DataFrame:
    """One text line per row: the columns joined by ``sep`` (nothing trimmed)."""
    return df.select(joined([F.col(c) for c in columns], sep).alias("line"))


def employees_per_department(employees: DataFrame, departments: DataFrame) -> DataFrame:
    """Employee rows per distinct department number, 0 for departments without any."""
    counts = employees.where(F.col("dno").isNotNull()).groupBy("dno").agg(
        F.count(F.lit(1)).alias("employees")
    )
    return (
        departments.select("dno").distinct()
        .join(counts, "dno", "left")
        .select("dno", F.coalesce("employees", F.lit(0)).alias("employees"))
    )


def employees_without_department(employees: DataFrame, departments: DataFrame) -> DataFrame:
    """Employee rows whose dno is null or names no department."""
    known = departments.select("dno").distinct()
    return employees.join(known, "dno", "left_anti").select("name", "dno", "address")


def departments_without_employees(employees: DataFrame, departments: DataFrame) -> DataFrame:
    """Department rows that no employee row points to."""
    used = employees.where(F.col("dno").isNotNull()).select("dno").distinct()
    return departments.join(used, "dno", "left_anti").select("name", "dno")


def duplicate_records(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Distinct records stored more than once (nulls equal nulls), with their copy count."""
    return (
        df.groupBy(*columns)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )
