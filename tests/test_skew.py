"""Hot-key detection and salted joins: same rows as a plain join, split sized by share."""

from __future__ import annotations

import random
from collections import Counter

from pyspark.sql import functions as F

from tessera.operators.relational import employee_department_untyped
from tessera.operators.skew import dealt, heavy_keys, join_dealt, salted_join


def bag(df):
    return Counter(tuple(r) for r in df.collect())


def test_piece_counts_follow_share(spark):
    keys = [0] * 500 + [1] * 50 + [2] * 15 + list(range(100, 535))
    df = spark.createDataFrame([(k, n) for n, k in enumerate(keys)], "k long, n long")
    assert heavy_keys(df, "k", 0.01) == {0: 50, 1: 5, 2: 2}
    assert list(heavy_keys(df, "k")) == [0]  # above the share of one of the session's partitions
    assert heavy_keys(spark.createDataFrame([(k, k) for k in range(1000)], "k long, n long"), "k") == {}


def test_salted_join_equals_plain_join(spark):
    rnd = random.Random(9)
    left_rows = [(rnd.choice([0] * 30 + [None] + list(range(1, 20))), n) for n in range(3000)]
    right_rows = [(rnd.choice([5] * 20 + [None] + list(range(0, 20))), 10_000 + n) for n in range(1500)]
    left = spark.createDataFrame(left_rows, "k long, a long")
    right = spark.createDataFrame(right_rows, "k long, b long")
    hot_left, hot_right = heavy_keys(left, "k"), heavy_keys(right, "k")
    assert 0 in hot_left and 5 in hot_right
    plain = bag(left.join(right, "k").select("k", "a", "b"))
    for hl, hr in ((hot_left, {}), ({}, hot_right), (hot_left, hot_right), ({0: 7, 5: 3}, {0: 4, 5: 9})):
        salted = bag(salted_join(left, right, "k", hl, hr, ["a"], ["b"]).select("k", "a", "b"))
        assert salted == plain
    kept = bag(salted_join(left, right, "k", hot_left, {}, ["a"], ["b"], "left").select("k", "a", "b"))
    assert kept == bag(left.join(right, "k", "left").select("k", "a", "b")) and any(row[2] is None for row in kept)


def test_untyped_join_with_most_staff_in_one_department(spark):
    staff = [(f"n{k}", "7" if k % 10 else str(k), f"a{k % 3}") for k in range(2000)] + [("x", None, None)]
    e = spark.createDataFrame(staff, "f1 string, f2 string, f3 string")
    d = spark.createDataFrame([("seven", "7"), ("old seven", "7"), ("ten", "10"), ("padded", " 7"), ("none", None)], "f1 string, f2 string")
    found = employee_department_untyped(e, d)
    assert heavy_keys(e, "f2") and "_salt" in found._jdf.queryExecution().toString()
    names = {"7": ("seven", "old seven"), "10": ("ten",)}
    assert sorted(map(tuple, found.collect())) == sorted((n, name, a) for n, dno, a in staff for name in names.get(dno, ()))


def test_dealt_rows_stay_where_they_are(spark):
    links = spark.createDataFrame([(0 if k % 2 else k, k) for k in range(400)], "src long, dst long")
    hot = heavy_keys(links, "src")
    senders = spark.range(0, 400, 4).select(F.col("id").alias("src"), F.col("id").alias("label"))
    kept = dealt(links, "src", hot, ["dst"]).persist()
    sizes = "spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold"
    for name in sizes:
        spark.conf.set(name, "-1")
    try:
        kept.count()
        joined = join_dealt(kept, senders, "src", hot)
        assert hot and bag(joined) == bag(links.join(senders, "src"))
        joined.collect()
        plan = joined._jdf.queryExecution().executedPlan().toString().split("\n+- == Initial Plan")[0]
        assert plan.count("ENSURE_REQUIREMENTS") == 1  # the senders
    finally:
        for name in sizes:
            spark.conf.unset(name)
        kept.unpersist()
