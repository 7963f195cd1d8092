"""Minimum spanning forest of an undirected weighted graph, by Borůvka's rounds.

Links are ordered by weight, then by their ends, so no two are equal and the forest
is unique. They are sorted once; from then on a link's place, one number, stands for it.
In each round every group of vertices takes the first link that leaves it.
Such links belong to the forest, and the groups they join become one. At least half
of the groups go in each round, so the number of rounds grows with the logarithm of
the vertices. Between two groups only the first link is kept.

The groups' choices form trees, but for pairs that chose the same link; the smaller
of such a pair is the root. Groups find their root by doubling: each takes over where
the group it points to points.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.strong import relabel
from tessera.plans.steps import Steps


def least_links(edges: DataFrame) -> DataFrame:
    """``(a, b, weight)`` with a < b: the least weight of all edges between two vertices, either way."""
    whole = edges.where("src is not null and dst is not null and weight is not null and src <> dst")
    return whole.groupBy(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")).agg(F.min("weight").alias("weight"))


def _roots(choices: DataFrame, steps: Steps) -> DataFrame:
    """``(id, component)``: where each group's choices lead. ``choices`` is ``(id, to)``."""
    returned = choices.select(F.col("to").alias("id"), F.col("id").alias("to"), F.lit(True).alias("both"))
    pointers = steps.save(
        choices.join(returned, ["id", "to"], "left").select("id", F.when(F.col("both") & (F.col("id") < F.col("to")), F.col("id")).otherwise(F.col("to")).alias("to"))
    )
    moved = 1
    while moved:
        onward = pointers.select(F.col("id").alias("to"), F.col("to").alias("next"))
        stepped, seen = steps.measure(pointers.join(onward, "to").select("id", "to", "next"), moved=F.count_if(F.col("next") != F.col("to")))
        pointers, moved = stepped.select("id", F.col("next").alias("to")), seen["moved"]
    return pointers.withColumnRenamed("to", "component")


def spanning_forest(edges: DataFrame) -> DataFrame:
    """``(a, b, weight)`` of the forest's links. ``edges`` has ``src``, ``dst`` and ``weight``.

    Direction, repeated edges, edges from a vertex to itself and edges with a null play no part.
    """
    steps = Steps(edges.sparkSession, "forest")
    # Each link is there once, so its place in the sorted links is the same however often a task runs.
    ordered = least_links(edges).orderBy("weight", "a", "b").withColumn("link", F.monotonically_increasing_id())
    known, seen = steps.measure(ordered, left=F.count("link"))
    links = known.select(F.col("a").alias("src"), F.col("b").alias("dst"), "link")
    forest = links.select("link").limit(0)
    while seen["left"]:
        ways = F.array(F.struct(F.col("src").alias("id"), F.col("dst").alias("to")), F.struct(F.col("dst").alias("id"), F.col("src").alias("to")))
        first = steps.save(links.select(F.inline(ways), "link").groupBy("id").agg(F.min_by("to", "link").alias("to"), F.min("link").alias("link")))
        forest = forest.union(first.select("link"))
        groups = _roots(first.select("id", "to"), steps)
        joined = relabel(links, groups).where("src <> dst")
        links, seen = steps.measure(
            joined.groupBy(F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")).agg(F.min("link").alias("link")),
            left=F.count("link"),
        )
    # Both ends may have chosen a link.
    return known.join(forest, "link", "left_semi").select("a", "b", "weight")
