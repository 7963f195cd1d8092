"""Connected components of links between ids, by alternating large-star and small-star.

A link is kept as ``(hi, lo)``. Large-star ties every larger neighbour of an id
to the smallest id around it; small-star ties an id and its smaller neighbours
to the smallest of them. Alternating them turns each component into a star
around its smallest id in a number of rounds that grows with the logarithm of
its size. Each half is a grouped minimum, combined before the shuffle, and one
join whose large side Spark can split, so a hub is no bottleneck. Every round is
written to the shared checkpoint folder and read back; it ends when a round
changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import new_workspace


def _large_star(links: DataFrame) -> DataFrame:
    around = links.select(F.col("hi").alias("lo"), F.col("lo").alias("m")).union(links.select("lo", "hi"))
    least = around.groupBy("lo").agg(F.min("m").alias("m"))
    return links.join(least, "lo").select("hi", F.least("lo", "m").alias("lo")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    least = links.groupBy("hi").agg(F.min("lo").alias("m"))
    return (
        links.join(least, "hi")
        .select(F.explode(F.array("hi", "lo")).alias("hi"), F.col("m").alias("lo"))
        .where("hi != lo")
        .distinct()
    )


def connected(links: DataFrame, a: str, b: str) -> DataFrame:
    """``(id, component)`` for every id in a link, the component being the smallest id reachable."""
    spark = links.sparkSession
    folder = new_workspace(spark, "components")

    def saved(frame: DataFrame, name: str) -> tuple[DataFrame, tuple]:
        frame.write.parquet(f"{folder}/{name}")
        back = spark.read.schema("hi long, lo long").parquet(f"{folder}/{name}")
        marks = F.xxhash64("hi", "lo")
        return back, tuple(back.agg(F.count("hi"), F.bit_xor(marks), F.sum(F.shiftright(marks, 32))).first())

    links = links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo"))
    stars, mark = saved(links.distinct(), "0")
    before, n = None, 0
    while mark != before and mark[0]:
        before, n = mark, n + 1
        stars, mark = saved(_small_star(_large_star(stars)), str(n))
    centres = stars.select(F.col("lo").alias("id"), F.col("lo").alias("component")).distinct()
    return stars.select(F.col("hi").alias("id"), F.col("lo").alias("component")).unionByName(centres)
