"""Groups of similar items from shared hash buckets, without comparing all pairs of a bucket.

Items that share a bucket are candidates. Comparing every pair would grow with
the square of a bucket, so each bucket first compares its members with one hub:
the member that meets the most others over all its buckets, which in a family
of edited copies is the text they were made from. Components of the confirmed
links settle nearly all buckets.

Members of buckets that still span several components meet once more. In a bucket
of few members, those of different components compare their sketches. In a larger
one they meet by prefix filtering: two sets that are similar enough share an element
among the rarest few of each. Edits are rarer than the text they were made in, so
copies of one text don't all meet again, and no link between two components is
passed over. Full sets are compared only where the sketches of both allow a link.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.components import connected
from tessera.llm.minhash import sketches_agree
from tessera.session import new_workspace

#: Groups in which elements are counted together; the table of them takes a byte for each.
_GROUPS = 1 << 16
#: Up to so many members of a bucket compare sketches with each other, which takes less than the rare elements of their sets.
_FEW = 64


def _rare_elements_shared(crowd: DataFrame, similarity: float) -> DataFrame:
    """Pairs ``(a, b)`` of different components whose sets can be similar enough.

    ``crowd`` has ``id``, ``component`` and ``elements``, an array of hashes. With sizes
    m and n, similar sets have v = (m + n) s / (1 + s) elements in common at least.
    So their first common one, in an order that both follow, has v - 1 more behind it.

    The order puts rare elements first. How rare they are is told by counts of groups
    of elements, ``_GROUPS`` in all, so each set finds its few first elements in its own row.
    """
    group = lambda element: F.pmod(element, F.lit(_GROUPS)).cast("int")
    single = crowd.select(F.explode("elements").alias("element"))
    common = bytearray(_GROUPS)
    for row in single.groupBy(group(F.col("element")).alias("group")).count().collect():
        common[row["group"]] = min(4 * row["count"].bit_length() + (row["count"] >> max(row["count"].bit_length() - 3, 0)) % 4, 255)
    table = F.lit(bytes(common))
    ranked = F.sort_array(F.transform("elements", lambda x: F.struct(F.substring(table, group(x) + 1, F.lit(1)).alias("common"), x.alias("element"))))
    first = F.slice(ranked, F.lit(1), F.size("elements") - F.ceil(similarity * F.size("elements") - 1e-6).cast("int") + 1)
    rare = crowd.where(F.size("elements") > 0).select("id", "component", F.size("elements").alias("size"), F.posexplode(first).alias("at", "first")).select(
        "id", "component", "size", F.col("first.element").alias("element"), (F.col("size") - F.col("at")).alias("left")
    )
    a, b = rare.alias("a"), rare.alias("b")
    least = (F.col("a.size") + F.col("b.size")) * (similarity / (1 + similarity)) - 1e-6
    meet = (
        (F.col("a.element") == F.col("b.element")) & (F.col("a.id") < F.col("b.id"))
        & (F.col("a.component") != F.col("b.component")) & (F.col("a.left") >= least) & (F.col("b.left") >= least)
    )
    return a.join(b, meet).select(F.col("a.id").alias("a"), F.col("b.id").alias("b")).distinct()


def similar_groups(
    items: DataFrame, minima: int, confirm: Callable[[DataFrame], DataFrame], elements: Callable[[DataFrame], DataFrame],
    similarity: float,
) -> DataFrame:
    """``(id, component)`` of every item with a confirmed link.

    ``items`` has ``id`` long, ``size`` (of the item's set), ``buckets``
    array<long> and the ``sketch`` of its ``minima``. ``confirm`` takes candidate pairs ``(a, b)`` and returns those
    whose Jaccard similarity is at least ``similarity``. ``elements`` takes rows
    with an ``id`` and returns them with the set itself as ``elements``.
    """
    spark = items.sparkSession
    folder = new_workspace(spark, "similar")

    def saved(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{folder}/{name}")
        return spark.read.schema(frame.schema).parquet(f"{folder}/{name}")

    placed = items.select("id", "size", F.explode("buckets").alias("bucket"))
    shared = placed.groupBy("bucket").agg(F.count("id").alias("members")).where("members > 1")
    members = saved(placed.join(shared, "bucket"), "members")
    met = members.groupBy("id").agg(F.sum("members").alias("met"))
    hubs = (
        members.join(met, "id")
        .groupBy("bucket")
        .agg(F.max(F.struct("met", (-F.col("id")).alias("id"), "size")).alias("hub"))
        .select("bucket", (-F.col("hub.id")).alias("hub"), F.col("hub.size").alias("hub_size"))
    )
    close = lambda x, y: F.least(x, y) >= similarity * F.greatest(x, y)
    sketches = items.select("id", "sketch")
    sketch_of = lambda side: sketches.withColumnsRenamed({"id": side, "sketch": f"sketch_{side}"})
    agree = sketches_agree(F.col("sketch_a"), F.col("sketch_b"), minima, similarity)
    first = saved(
        members.join(hubs, "bucket").where(F.col("id") != F.col("hub")).where(close("size", "hub_size"))
        .select(F.least("id", "hub").alias("a"), F.greatest("id", "hub").alias("b")).distinct()
        .join(sketch_of("a"), "a").join(sketch_of("b"), "b").where(agree).select("a", "b"),
        "first",
    )
    links = saved(confirm(first).select("a", "b"), "links")
    found = connected(links, "a", "b")

    # A bucket of two has been compared in full.
    labelled = members.where("members > 2").join(found, "id", "left").withColumn("component", F.coalesce("component", "id"))
    spans = labelled.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    mixed = saved(labelled.join(spans, "bucket", "left_semi"), "mixed")

    few = mixed.where(F.col("members") <= _FEW).join(sketches, "id")
    side = lambda name: few.select("bucket", *[F.col(c).alias(f"{c}_{name}") for c in ("id", "size", "component", "sketch")])
    near = side("a").join(side("b"), "bucket").where("id_a < id_b and component_a <> component_b").where(close("size_a", "size_b")).where(agree)
    crowd = saved(mixed.where(F.col("members") > _FEW).select("id", "component").distinct(), "crowd")
    rest = saved(
        near.select(F.col("id_a").alias("a"), F.col("id_b").alias("b"))
        .unionByName(_rare_elements_shared(saved(elements(crowd), "sets"), similarity)
                     .join(sketch_of("a"), "a").join(sketch_of("b"), "b").where(agree).select("a", "b"))
        .distinct(),
        "rest",
    )
    more = saved(confirm(rest).select("a", "b"), "more")
    return found if more.isEmpty() else connected(links.unionByName(more), "a", "b")
