"""Walks that follow edges in order of time, traced back from where they end."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.plans.steps import Steps


def latest_departures(edges: DataFrame, target: int = 0) -> DataFrame:
    """``(id, departed_at)``: when a walk to ``target`` can leave each other vertex at the latest.

    ``edges`` has ``src``, ``dst`` and ``observed_at``. Along a walk time never runs
    backwards; equal moments may follow each other. Vertices without such a walk are absent.

    Every edge into the target is a walk. An edge into another vertex extends one if
    it is no later than that vertex's departure. Each round looks only at edges into
    vertices whose departure has just moved, and writes only vertices that gain by it.
    """
    steps = Steps(edges.sparkSession, "departures")
    whole = edges.where("src is not null and dst is not null and observed_at is not null").where(F.col("src") != target)
    direct = whole.where(F.col("dst") == target).groupBy(F.col("src").alias("id")).agg(F.max("observed_at").alias("departed_at"))
    others = whole.where((F.col("dst") != target) & (F.col("src") != F.col("dst"))).select("src", "dst", "observed_at").distinct()
    others = others.repartition("dst").persist(StorageLevel.MEMORY_AND_DISK)
    latest = F.max("departed_at").alias("departed_at")
    try:
        moved, seen = steps.measure(direct, moved=F.count("id"))
        known, parts = moved, 1
        while seen["moved"]:
            reached = moved.select(F.col("id").alias("dst"), F.col("departed_at").alias("until"))
            offers = others.join(reached, "dst").where("observed_at <= until").groupBy(F.col("src").alias("id")).agg(
                F.max("observed_at").alias("offer")
            )
            best = known.groupBy("id").agg(latest)
            gained = offers.join(best, "id", "left").where("departed_at is null or offer > departed_at")
            moved, seen = steps.measure(gained.select("id", F.col("offer").alias("departed_at")), moved=F.count("id"))
            known, parts = known.unionByName(moved), parts + 1
            if parts == 8:  # so that plans stay short
                known, parts = steps.save(known.groupBy("id").agg(latest)), 1
        return known.groupBy("id").agg(latest)
    finally:
        others.unpersist()
