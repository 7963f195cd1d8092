"""Near-duplicate lines across documents: of each group of similar lines, one stays.

Lines are compared in lower case with single spaces. Equal ones form one class,
however often they occur. The set of a line holds its runs of five characters, one
from every position, so it serves short lines and scripts without spaces as well.
MinHash signatures over these sets put similar lines into common buckets, the
exact Jaccard similarity of the sets confirms candidate pairs, and components of
confirmed pairs are the groups. The occurrence with the smallest document id and
line number stays.

Signatures and exact comparisons run over Arrow batches, the rest is DataFrame work.
Documents are joined only with the numbers of the lines they lose.

Rows: a null or empty text stays as it is, and so do lines of white space alone.
Rows that repeat a document's id and text count as one document and keep the same
lines. A document without an id comes last.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.minhash import PROFILE, banding, confirmed, elements_of, profiles
from tessera.llm.similar import similar_groups
from tessera.llm.words import distinct, shingles
from tessera.session import new_workspace

SIMILARITY = 0.8
#: The chance that a pair of lines just similar enough shares no bucket.
MISSED = 0.001

_LAST = (1 << 63) - 1


def comparable(line: Column) -> Column:
    # Plain searches take half the time of a pattern.
    uneven = F.contains(line, F.lit("  "))
    for space in "\t\n\x0b\f\r":
        uneven = uneven | F.contains(line, F.lit(space))
    return F.lower(F.trim(F.when(uneven, F.regexp_replace(line, r"\s+", " ")).otherwise(line)))


def character_runs(lines: pa.Array) -> list[np.ndarray]:
    """Sorted hashes of each line's distinct runs of 5 characters, one from every position; of the whole line if it is shorter."""
    texts = lines.to_pylist()
    points = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32).astype(np.uint64)
    ends = np.cumsum([0, *map(len, texts)])
    runs = shingles(points, 5)
    return [distinct(runs[i : j - 4] if j - i >= 5 else shingles(points[i:j], 5)) for i, j in zip(ends, ends[1:])]


def drop_repeated_lines(
    documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", similarity: float = SIMILARITY
) -> DataFrame:
    """``documents`` with ``text`` freed of near-duplicate lines, and ``n_lines`` and ``n_dropped`` added."""
    spark = documents.sparkSession
    folder = new_workspace(spark, "line-dedup")

    def saved(frame: DataFrame, name: str) -> DataFrame:
        frame.write.option("compression", "zstd").parquet(f"{folder}/{name}")
        return spark.read.schema(frame.schema).parquet(f"{folder}/{name}")

    doc = [F.coalesce(F.col(id_column).cast("long"), F.lit(_LAST)).alias("doc"), F.xxhash64(text_column).alias("print")]
    lines = (
        documents.select(*doc, F.split(text_column, "\n").alias("lines"))
        .select("doc", "print", F.posexplode("lines").alias("at", "line"))
        .withColumn("line", comparable(F.col("line"))).where("line <> ''").withColumn("id", F.xxhash64("line"))
    )
    classes = saved(lines.select("id", "line").distinct(), "classes")
    texts = classes.withColumnRenamed("line", "text")
    # Bands for 0.8 find more similar pairs too, with fewer minima than bands of their own.
    bands, rows = banding(min(similarity, SIMILARITY), MISSED)
    items = saved(texts.mapInArrow(profiles(character_runs, bands, rows), PROFILE).select("id", "size", "buckets", "sketch"), "items")
    groups = similar_groups(
        items, bands * rows, confirmed(texts, character_runs, round(100 * similarity, 6)), elements_of(texts, character_runs), similarity
    )

    places = saved(lines.select("id", "doc", "print", "at"), "places")
    first = F.min(F.struct("doc", "print", "at")).alias("first")
    repeated = places.groupBy("id").agg(first, F.count("id").alias("n")).join(groups, "id", "left").where(
        "n > 1 or component is not null"
    ).withColumn("component", F.coalesce("component", "id"))
    stays = repeated.groupBy("component").agg(F.min("first").alias("stays"))
    lost = (
        places.join(repeated.select("id", "component").join(stays, "component"), "id")
        .where(F.struct("doc", "print", "at") != F.col("stays"))
        .groupBy("doc", "print").agg(F.collect_set("at").alias("_lost"))
        .withColumnsRenamed({"doc": "_doc", "print": "_print"})
    )
    key = (doc[0] == F.col("_doc")) & (doc[1] == F.col("_print"))
    split = F.split(text_column, "\n")
    kept = F.filter(split, lambda line, at: ~F.array_contains("_lost", at))
    return (
        documents.join(lost, key, "left")
        .withColumns({
            "n_lines": F.coalesce(F.size(split), F.lit(0)).cast("long"),
            "n_dropped": F.coalesce(F.size("_lost"), F.lit(0)).cast("long"),
            text_column: F.when(F.col("_lost").isNull(), F.col(text_column)).otherwise(F.array_join(kept, "\n")),
        })
        .drop("_doc", "_print", "_lost")
    )
