"""MinHash signatures of texts and exact comparison of their sets, in Arrow batches.

What a text's set holds is up to the caller: ``sets`` takes an Arrow column of
texts and returns one sorted array of distinct 64-bit hashes for each. The minima
of many universal hash functions over a set make its signature. Bands of minima
name the buckets in which similar sets meet. Three bits of each minimum make a
short sketch, from which the similarity of two sets can be told roughly.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.words import blocks, mix

Sets = Callable[[pa.Array], list[np.ndarray]]

PROFILE = "id long, size long, print_a long, print_b long, buckets array<long>, sketch array<long>"
#: Rows compared with one copy of a hub's text.
_PER_COPY = 2000
#: As many ids, 16 bytes each, are sent to all executors to pick their texts out before a shuffle.
_SENT_IDS = 2_000_000


def banding(similarity: float, missed: float = 1e-4) -> tuple[int, int]:
    """Bands and rows per band: a pair at exactly ``similarity`` shares no bucket with at most the chance ``missed``."""
    rows = max(1, round(math.log(0.36) / math.log(similarity)))
    return math.ceil(math.log(missed) / math.log(1 - similarity**rows)), rows


def profiles(sets: Sets, bands: int, rows: int):
    """For ``mapInArrow`` over ``id`` and ``text``: rows of ``PROFILE``. An empty set has no buckets and an empty sketch."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        random = np.random.default_rng(7)
        times = (random.integers(0, 2**31, (bands * rows, 1), dtype=np.uint32) * 2 + 1).astype(np.uint32)
        plus = random.integers(0, 2**32, (bands * rows, 1), dtype=np.uint32)
        name = np.arange(1, bands + 1, dtype=np.uint64)
        spare = -3 * bands * rows % 64
        for batch in blocks(batches, "text", 1 << 20):
            found = sets(batch["text"])
            sizes = np.array([len(own) for own in found], np.int64)
            some = np.flatnonzero(sizes)
            least = np.full((len(some), bands * rows), 2**32 - 1, np.uint32)
            for own, minima in zip((found[k] for k in some), least):
                short = (own >> np.uint64(32)).astype(np.uint32)
                for i in range(0, len(short), 2048):
                    np.minimum(minima, (short[i : i + 2048] * times + plus).min(axis=1), out=minima)
            prints = np.zeros((2, len(found)), np.uint64)
            if len(some):
                every, starts = np.concatenate(found), np.cumsum(sizes[some]) - sizes[some]
                prints[0, some] = np.add.reduceat(every, starts)
                prints[1, some] = np.add.reduceat(mix(every + np.uint64(1)), starts)
            keys = np.broadcast_to(name, (len(some), bands))
            for row in range(rows):
                keys = mix(keys + least[:, row::rows])
            bits = (mix(least.astype(np.uint64))[:, :, None] >> np.arange(3, dtype=np.uint64)).astype(np.uint8) & 1
            bits = np.pad(bits.reshape(len(some), 3 * bands * rows), ((0, 0), (0, spare)))
            lists = []
            for values in (keys.view(np.int64), np.packbits(bits, axis=1).view(np.int64)):
                ends = np.cumsum([0, *(values.shape[1] * (sizes > 0))]).astype(np.int32)
                lists.append(pa.ListArray.from_arrays(pa.array(ends), pa.array(values.ravel())))
            yield pa.RecordBatch.from_arrays(
                [batch["id"], pa.array(sizes), *map(pa.array, prints.view(np.int64)), *lists],
                ["id", "size", "print_a", "print_b", "buckets", "sketch"],
            )

    return run


def sketches_agree(a: Column, b: Column, minima: int, similarity: float) -> Column:
    """Whether two sketches of ``minima`` minima each may belong to sets of at least ``similarity``.

    A minimum differs with the chance 1 - similarity, and then in 1.5 of 3 bits on
    average. The limit is six standard deviations above the mean of a pair just similar enough.
    """
    chance = 1 - similarity
    most = 1.5 * chance * minima + 6 * math.sqrt(minima * (3 * chance - (1.5 * chance) ** 2))
    apart = [F.bit_count(a[k].bitwiseXOR(b[k])) for k in range(-(-3 * minima // 64))]
    return sum(apart[1:], apart[0]) <= most


def _similar_texts(sets: Sets, percent: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, "text_b", 1 << 20):
            kept, hub, one = [], None, None
            own = batch["a"].to_numpy(zero_copy_only=False)
            for k, other in enumerate(sets(batch["text_b"])):
                if own[k] != hub:
                    hub, one = own[k], sets(batch["text_a"].slice(k, 1))[0]
                both = len(np.intersect1d(one, other, assume_unique=True))
                kept.append(100 * both >= percent * (len(one) + len(other) - both) > 0)
            yield batch.select(["a", "b"]).filter(pa.array(kept, pa.bool_()))

    return run


def _elements(sets: Sets):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, "text", 1 << 20):
            found = [own.view(np.int64) for own in sets(batch["text"])]
            yield pa.RecordBatch.from_arrays(
                [batch["id"], batch["component"], pa.array(found, pa.list_(pa.int64()))], ["id", "component", "elements"]
            )

    return run


def _texts_of(texts: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``texts`` whose ``id`` is in ``ids``; where these are few, no other text is shuffled for it."""
    wanted = ids.select("id").distinct()
    return texts.join(F.broadcast(wanted) if wanted.count() <= _SENT_IDS else wanted, "id", "left_semi")


def confirmed(texts: DataFrame, sets: Sets, percent: float):
    """A function that keeps those pairs ``(a, b)`` of ``texts`` (``id``, ``text``) whose full sets are similar enough."""

    def confirm(pairs: DataFrame) -> DataFrame:
        own = _texts_of(texts, pairs.select(F.explode(F.array("a", "b")).alias("id")))
        # A hub's text goes to as many places as its pairs fill.
        copies = pairs.groupBy("a").agg(F.ceil(F.count("b") / _PER_COPY).cast("int").alias("copies"))
        hubs = (
            own.join(copies, F.col("id") == F.col("a"))
            .select("a", F.col("text").alias("text_a"), F.explode(F.sequence(F.lit(0), F.col("copies") - 1)).alias("copy"))
        )
        others = (
            pairs.join(copies, "a")
            .select("a", "b", F.pmod(F.xxhash64("b"), "copies").cast("int").alias("copy"))
            .join(own.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b")
        )
        both = hubs.join(others, ["a", "copy"]).select("a", "b", "text_a", "text_b")
        return both.mapInArrow(_similar_texts(sets, percent), "a long, b long").distinct()

    return confirm


def elements_of(texts: DataFrame, sets: Sets):
    """A function that adds the full set, as ``elements``, to rows of ``id`` and ``component``."""
    schema = "id long, component long, elements array<long>"
    return lambda ids: _texts_of(texts, ids).join(ids, "id").mapInArrow(_elements(sets), schema)
