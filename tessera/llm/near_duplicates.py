"""Near-duplicate documents: MinHash signatures, banding, confirmed links and connected components.

A document's set holds the hashes of its distinct word shingles. Documents with
equal sets form one class at once, however many copies there are. One document
of each class gets a signature: the minima of many universal hash functions
over its set. Bands of minima name the buckets in which similar sets meet, and
candidate pairs are confirmed on their full sets, computed again from the texts.

Rows: a null or empty text has an empty set and is linked with nothing. Rows
that share an id count as one document. A row without an id takes the component
of its equals, and otherwise none. Columns other than the two named are ignored.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.minhash import PROFILE, banding, confirmed, elements_of, profiles
from tessera.llm.similar import similar_groups
from tessera.llm.words import NOT_SPACE, hash_words, shingles, utf8
from tessera.session import new_workspace


def word_runs(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Sorted hashes of each text's distinct runs of ``width`` words; of all its words if it has fewer."""
    hashes, at = hash_words(*utf8(texts), NOT_SPACE)
    return [np.unique(shingles(hashes[i:j], width)) for i, j in zip(at, at[1:])]


def near_duplicates(
    documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", width: int = 5, percent: int = 80
) -> DataFrame:
    """One row per document: its id, ``n_shingles``, ``component_id`` and ``kept``.

    Two documents are linked if at least ``percent`` of the union of their
    ``width``-word shingle sets is common to both. ``component_id`` is the
    smallest id reachable over links; that document alone has ``kept``.
    """
    spark = documents.sparkSession
    folder = new_workspace(spark, "near-duplicates")
    texts = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    sets, (bands, rows) = partial(word_runs, width=width), banding(percent / 100)
    texts.mapInArrow(profiles(sets, bands, rows), PROFILE).write.parquet(f"{folder}/profiles")
    signed = spark.read.schema(PROFILE).parquet(f"{folder}/profiles")

    alike = ["size", "print_a", "print_b"]
    classes = signed.where("size > 0").groupBy(*alike).agg(F.min("id").alias("class"))
    items = signed.join(
        classes.where("class is not null").select(F.col("class").alias("id"), *alike), ["id", *alike], "left_semi"
    ).dropDuplicates(["id", *alike])
    groups = similar_groups(
        items.select("id", "size", "buckets", "sketch"), bands * rows, confirmed(texts, sets, percent), elements_of(texts, sets), percent / 100
    )
    labels = classes.join(groups.withColumnRenamed("id", "class"), "class", "left").select(
        *alike, F.coalesce("component", "class").alias("component_id")
    )
    return (
        signed.select("id", *alike)
        .join(labels, alike, "left")
        .select(
            F.col("id").alias(id_column),
            F.col("size").alias("n_shingles"),
            F.coalesce("component_id", "id").alias("component_id"),
        )
        .withColumn("kept", F.col(id_column).eqNullSafe(F.col("component_id")))
    )
