"""Line-numbered text reading, validating parsers, readers and writers."""

from __future__ import annotations

import os

import pytest

from conftest import rows
from tessera.sources import parsers
from tessera.sources.lines import read_lines
from tessera.sources.tables import load_table, recreate_table


def lines_df(spark, folder, texts):
    return spark.createDataFrame([(folder + "/part-0.txt", k + 1, t) for k, t in enumerate(texts)],
                                 "file string, line_no long, text string")


def test_line_numbers_survive_split_files(spark, scratch):
    os.makedirs(f"{scratch}/in", exist_ok=True)
    texts = [f"{k},{k * 7}" for k in range(5000)]
    with open(f"{scratch}/in/big.txt", "w") as fh:
        fh.write("\n".join(texts) + "\n")
    with open(f"{scratch}/in/small.txt", "w") as fh:
        fh.write("a\n\nb\r\nc")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        got = read_lines(spark, f"{scratch}/in", relative_to=f"{scratch}/in")
        assert spark.read.text(f"{scratch}/in").rdd.getNumPartitions() > 4
        out = {(f, n): t for f, n, t in got.collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert {n: t for (f, n), t in out.items() if f == "big.txt"} == {k + 1: t for k, t in enumerate(texts)}
    assert {n: t for (f, n), t in out.items() if f == "small.txt"} == {1: "a", 2: "", 3: "b", 4: "c"}


def test_matrix_lines_validation(spark):
    # Made-up dirty lines: padding, carriage return, letters, extra fields, quotes, blanks.
    texts = ["1,2,3.5", " 4, 5, -6", "7,8,9\r", "", "   ", "\t", "2,x,1", "1,2,3,4", '"1","2,3"', "1,2",
             "007,1,1.0E7", "1,2,", "9223372036854775808,1,1", "1,2,-3.25"]
    parsed = parsers.parse_matrix(lines_df(spark, "matrix/M", texts))
    valid = rows(parsed.valid, "line_no", "matrix", "i", "j", "v")
    assert valid == [(1, "M", 1, 2, 3.5), (2, "M", 4, 5, -6.0), (3, "M", 7, 8, 9.0), (11, "M", 7, 1, 1.0e7),
                     (14, "M", 1, 2, -3.25)]
    assert rows(parsed.invalid, "line_no") == [(7,), (8,), (9,), (10,), (12,), (13,)]


def test_repeated_line_rows_count_once(spark):
    df = spark.createDataFrame([("graph/edges/a", 1, "1,2,3"), ("graph/edges/a", 1, "1,2,3")],
                               "file string, line_no long, text string")
    assert parsers.parse_edges(df).valid.count() == 1


def test_adjacency_and_partials(spark):
    adj = parsers.parse_adjacency(lines_df(spark, "graph/adjacency", ["5", "1, 2,3", "4,x", "7,,8", "0010,-1"]))
    assert rows(adj.valid, "line_no", "id", "neighbors") == [(1, 5, []), (2, 1, [2, 3]), (5, 10, [-1])]
    parts = parsers.parse_partials(lines_df(spark, "partials", ["3 4\t5.0", " 1  2\t-1\r", '"1 2\t3"', "1 2"]))
    assert rows(parts.valid, "line_no", "i", "j", "v") == [(1, 3, 4, 5.0), (2, 1, 2, -1.0)]


def test_staff_lines_keep_names_exactly(spark):
    # Made-up staff records, including padding and a quoted field.
    emp = parsers.parse_employees(lines_df(spark, "staff/employees", [
        " Ana Bo , 3 ,12 Elm St\r", "Cy,x,1 Road", '"Di","4,5 Lane"', "Ed,2", "Fay,2147483648,1"]))
    assert rows(emp.valid, "line_no", "name", "dno", "address") == [(1, " Ana Bo ", 3, "12 Elm St")]
    assert emp.invalid.count() == 4
    untyped = parsers.untyped_fields(lines_df(spark, "staff/employees", ["a,b", "a,b,c,d", "  "]))
    assert rows(untyped, "line_no", "f1", "f2", "f3") == [(1, "a", "b", None), (2, "a", "b", "c")]


def test_validation_report_sums(spark):
    df = lines_df(spark, "graph/edges", ["1,2,3", "", "x"]).unionByName(lines_df(spark, "matrix/N", ["1,1,1"]))
    report = rows(parsers.validation_report(df))
    assert report == [("graph/edges/part-0.txt", 3, 1, 1, 1), ("matrix/N/part-0.txt", 1, 0, 1, 0)]


def test_tables_load_twice_leaves_one_copy(spark, scratch):
    recreate_table(spark, "t_people", "name STRING, dno INT", f"{scratch}/t")
    # Made-up names with padding and a comma, to check they survive the text table.
    people = spark.createDataFrame([(" Padded Name ", 1), ("With, Comma", 2)], "name string, dno int")
    load_table(spark, "t_people", people)
    table = load_table(spark, "t_people", people)
    assert rows(table) == [(" Padded Name ", 1), ("With, Comma", 2)]
    recreate_table(spark, "t_people", "name STRING, dno INT", f"{scratch}/t2")
    assert spark.table("t_people").count() == 0


def test_recreate_table_replaces_a_shadowing_view(spark, scratch):
    recreate_table(spark, "t_shadow", "i BIGINT", f"{scratch}/a")
    spark.range(3).withColumnRenamed("id", "i").createOrReplaceTempView("t_shadow")
    recreate_table(spark, "t_shadow", "i BIGINT", f"{scratch}/b")
    assert spark.table("t_shadow").count() == 0
