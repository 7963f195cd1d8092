"""How much of each source, and how often each document, a training mix takes.

Every source has a weight. The mix has a size in words, shared among the sources by
weight, but no source is taken more than a given number of times; what it can't
give goes to the others, by weight again.

A source's share says how often each of its documents is taken on average. The
whole part of that number is certain. The rest is a chance, and documents are drawn by
Pareto order sampling: each gets a random number, the odds of that number are
divided by the document's odds of being drawn, and the smallest quotients win. The
draw ends when the words still missing are found, so its size is fixed and not left to
chance. ``preference`` makes some documents of a source likelier than others.

The running total in that order is taken within ranges of equal size and over the
ranges before, so no source has to fit one task. A document too long for what is left
is passed over. Then those that still fit are tried again, until less than a
thousandth of the share is missing or nothing fits.

All of it is DataFrame work on ids and sizes; texts are read once.

Rows: a null or empty text has no words and is never taken. A null source is a source
of its own. Rows that repeat an id count as documents of their own, with the same luck.
A document without an id takes part like any other. Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import new_workspace

WORD = r"[^\x20\x09-\x0D]+"
#: The part of a source's share that may stay missing although more documents would fit.
CLOSE = 0.001


def repeating_weights(sources: DataFrame, weights: Sequence[float]) -> DataFrame:
    """``(source, weight)`` for each distinct ``source``: ``weights`` in turn, sources in order, null last."""
    order = Window.orderBy(F.col("source").asc_nulls_last())  # one row per source
    turn = (F.row_number().over(order) - 1) % len(weights)
    given = F.array(*[F.lit(float(w)) for w in weights])
    return sources.select("source").distinct().select("source", F.get(given, turn).alias("weight"))


def source_targets(sizes: DataFrame, share: float, most: float) -> DataFrame:
    """``sizes`` with ``target``: ``share`` times all words, shared by ``weight``, at most ``most`` times a source.

    ``sizes`` has ``source``, ``source_size`` and a positive ``weight``, one row per source.
    """
    cap = most * F.col("source_size")
    order = Window.orderBy(cap / F.col("weight"), F.col("source").asc_nulls_first())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    onward = order.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    # What a unit of weight gets if all earlier sources are at their cap and no later one is.
    level = (share * F.sum("source_size").over(everything) - F.coalesce(F.sum(cap).over(before), F.lit(0.0))) / F.sum("weight").over(onward)
    right = F.max(F.when(F.col("level") * F.col("weight") <= cap, F.col("level"))).over(everything)
    return (
        sizes.withColumn("level", level)
        .withColumn("right", right)
        .withColumn("target", F.when(F.col("right").isNull(), cap).otherwise(F.least(F.col("right") * F.col("weight"), cap)))
        .drop("level", "right")
    )


def _odds(chance: Column) -> Column:
    return chance / (1 - chance)


def mix_sources(
    documents: DataFrame, weights: Sequence[float] | DataFrame, share: float = 1.5, most: float = 2.0, seed: int = 0,
    preference: Column | None = None, id_column: str = "doc_id", source_column: str = "source", text_column: str = "text",
) -> DataFrame:
    """One row per document: ``size`` in words, ``source_size``, ``target``, and ``taken``, its words in the mix.

    ``weights`` are given in turn to the sources in order, or as ``(source, weight)`` for
    each source. ``share`` is the size of the mix as a multiple of all words.
    ``preference`` is a positive number that multiplies a document's odds.
    """
    spark = documents.sparkSession
    folder = new_workspace(spark, "mixing")

    def saved(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{folder}/{name}")
        return spark.read.schema(frame.schema).parquet(f"{folder}/{name}")

    text = F.col(text_column)
    sized = saved(
        documents.select(
            F.col(id_column).alias("id"), F.col(source_column).alias("source"),
            F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
            (F.lit(1.0) if preference is None else preference.cast("double")).alias("preference"),
        ),
        "sized",
    )
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    given = weights if isinstance(weights, DataFrame) else repeating_weights(sizes, weights)
    given = given.select(F.col("source").alias("of"), "weight")
    targets = saved(
        source_targets(sizes.join(given, F.col("source").eqNullSafe(F.col("of"))).drop("of"), share, most)
        .withColumn("times", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)),
        "targets",
    ).withColumnRenamed("source", "of")
    of_source = F.col("source").eqNullSafe(F.col("of"))

    luck = (F.shiftrightunsigned(F.xxhash64("id", F.lit(seed)), 11) + 0.5) / float(1 << 53)
    chance = F.col("times") - F.floor("times")
    drawn = sized.where("size > 0").join(targets, of_source).where(chance > 0)
    ordered = drawn.select("id", "source", "size", (_odds(luck) / (_odds(chance) * F.col("preference"))).alias("turn"))
    left = saved(
        ordered.repartitionByRange("source", "turn", "id", "size").withColumn("range", F.spark_partition_id()), "order"
    )
    missing = targets.select("of", (F.col("target") - F.floor("times") * F.col("source_size")).alias("missing"), "target")
    taken, rounds = None, 0
    while True:
        fitting = left.join(missing, of_source).where(F.col("size") <= F.col("missing")).drop("of", "target")
        if rounds and fitting.isEmpty():
            break
        ranges = fitting.groupBy("source", "range").agg(F.sum("size").alias("words"))
        earlier = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
        before = ranges.select(F.col("source").alias("s"), F.col("range").alias("r"), F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("before"))
        within = Window.partitionBy("source", "range").orderBy("turn", "id", "size").rowsBetween(Window.unboundedPreceding, 0)
        running = fitting.withColumn("running", F.sum("size").over(within)).join(
            before, F.col("source").eqNullSafe(F.col("s")) & (F.col("range") == F.col("r"))
        )
        rounds += 1
        tried = saved(
            running.select("id", "source", "size", "turn", "range", (F.col("before") + F.col("running") <= F.col("missing")).alias("won")),
            f"round-{rounds}",
        )
        won = tried.where("won").select("id", "source", "size")
        taken = won if taken is None else taken.unionByName(won)
        left = tried.where("not won").drop("won")
        found = won.groupBy("source").agg(F.sum("size").alias("found"))
        missing = saved(
            missing.join(found, of_source, "left")
            .select("of", (F.col("missing") - F.coalesce("found", F.lit(0))).alias("missing"), "target")
            .where(F.col("missing") > CLOSE * F.col("target")),
            f"missing-{rounds}",
        )
    # Rows that repeat an id may be taken in part; any of them will do.
    key = ["id", "source", "size"]
    several = Window.partitionBy(*key).orderBy("id")
    numbered = lambda frame: frame.withColumn("copy", F.row_number().over(several))
    extra = numbered(taken).select(*[F.col(c).alias(f"won_{c}") for c in (*key, "copy")])
    same = [F.col(c).eqNullSafe(F.col(f"won_{c}")) for c in (*key, "copy")]
    whole = F.floor("times") * F.col("size")
    return numbered(sized).join(extra, same, "left").join(targets, of_source).select(
        F.col("id").alias(id_column), F.col("source").alias(source_column), "size", "source_size", "target",
        (whole + F.coalesce("won_size", F.lit(0))).cast("long").alias("taken"),
    )
