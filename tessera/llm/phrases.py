"""Phrases whose words stand together more often than their parts suggest.

Counts are kept as sorted streams. Each place of the corpus gives one *window*:
the words from there on, up to the longest phrase, within one piece of text. In
the order of their words, windows that start with the same phrase follow one
another, so one pass over them counts phrases of every length.

The counts of frequent phrases are then read twice: sorted by their words from the
front, where each phrase follows the phrases it starts with, and sorted from the
back, where it follows those it ends with. A pass needs only the phrases open
at its place to tell the counts of all shorter parts and of the commonest phrase
that is one word longer.

Streams are cut into ranges of equal size, wherever that falls, so a word that
starts or ends very many phrases is no bottleneck. A range tells which phrases
were open before it began, a few per range, and their counts are added afterwards.

Rows: a null or empty text has no words. A null language counts as ``und``. Rows
that repeat a document count again. Columns other than the two named are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.words import LOWER, blocks, utf8
from tessera.session import new_workspace

UNKNOWN = "und"

# A key is the language, a line feed, and the words with a space after each. No word has either character.
_COUNTS = "key string, n long"
_PARTS = "key string, n long, shorter array<long>, open string, longer long"

_WORD = np.ones(256, bool)
_WORD[[*b" \t", *b".,;:!?", *range(10, 14)]] = False
_BREAK = ~_WORD
_BREAK[[*b" \t"]] = False
#: Windows counted together before they are shuffled.
_TOGETHER = 1 << 20


def _words(column: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """All words with a space after each, the piece of text each is in, and where each text's words start."""
    data, starts = utf8(column)
    inside = _WORD[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[starts] = True
    first = np.flatnonzero(inside & (edge[:-1] | ~np.concatenate(([False], inside[:-1]))))
    last = np.flatnonzero(inside & (edge[1:] | ~np.concatenate((inside[1:], [False])))) + 1
    lengths = last - first
    spaced = np.full(int(lengths.sum()) + len(first), 32, np.uint8)
    spaced[np.arange(int(lengths.sum())) + np.repeat(np.arange(len(first)), lengths)] = LOWER[data[inside]]
    ends = np.concatenate(([0], np.cumsum(lengths + 1))).astype(np.int64)
    words = pa.Array.from_buffers(pa.large_string(), len(first), [None, pa.py_buffer(ends), pa.py_buffer(spaced)])
    piece = np.cumsum(_BREAK[data] | edge[:-1])[first]
    return words, piece, np.searchsorted(first, starts)


def _windows(longest: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        none = pa.scalar("", pa.large_string())
        for batch in blocks(batches, "text"):
            words, piece, at = _words(batch["text"])
            tags = batch["tag"].cast(pa.large_string()).take(pa.array(np.repeat(np.arange(batch.num_rows), np.diff(at))))
            for start in range(0, len(words), _TOGETHER):
                size = min(_TOGETHER, len(words) - start)
                window = [tags.slice(start, size), words.slice(start, size)]
                for step in range(1, longest):
                    follows = np.zeros(size, bool)
                    n = max(min(size, len(words) - start - step), 0)
                    follows[:n] = piece[start + step : start + step + n] == piece[start : start + n]
                    later = pa.concat_arrays([words.slice(start + step, n), pa.nulls(size - n, pa.large_string())])
                    window.append(pc.if_else(pa.array(follows), later, none))
                counted = pc.binary_join_element_wise(*window, none).value_counts()
                keys = counted.field("values").cast(pa.string())
                # Neighbours in this order share most of their bytes, so they compress well on their way to the sort.
                order = pc.sort_indices(keys)
                yield pa.RecordBatch.from_arrays([keys.take(order), counted.field("counts").take(order)], ["key", "n"])
            # A language alone stands for all its words.
            words_of = pa.table({"key": batch["tag"], "n": np.diff(at)}).group_by("key").aggregate([("n", "sum")])
            yield from words_of.rename_columns({"n_sum": "n"}).select(["key", "n"]).combine_chunks().to_batches()

    return run


def _phrases(least: int, longest: int):
    """Counts of the phrases that windows start with, from sorted windows.

    A phrase at either end of a batch may go on in the next one, so it is told
    however rare it is there; counts of one phrase are to be added up.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows == 0:
                continue
            words = pc.split_pattern(batch["key"], " ")
            ends = words.offsets.to_numpy()
            flat = words.flatten().dictionary_encode().indices.to_numpy()
            codes = np.full((batch.num_rows, longest), -1)
            for k in range(longest):
                has = np.flatnonzero(np.diff(ends) - 1 > k)
                codes[has, k] = flat[ends[has] + k]
            new = np.logical_or.accumulate(codes[1:] != codes[:-1], axis=1)
            n = batch["n"].to_numpy()
            alone = np.flatnonzero(codes[:, 0] < 0)
            keys, counts = batch["key"].take(pa.array(alone)).to_pylist(), [n[alone]]
            for k in range(longest):
                starts = np.concatenate(([0], np.flatnonzero(new[:, k]) + 1))
                sums = np.add.reduceat(n, starts)
                told = sums >= least
                told[[0, -1]] = True
                told &= codes[starts, k] >= 0
                keys += [" ".join(key.split(" ")[: k + 1]) + " " for key in batch["key"].take(pa.array(starts[told])).to_pylist()]
                counts.append(sums[told])
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.string()), pa.array(np.concatenate(counts))], ["key", "n"])

    return run


def _beginnings(key: str) -> list[str]:
    """The shorter phrases that ``key`` starts with, shortest first."""
    words = key.split(" ")[:-1]
    return [" ".join(words[:k]) + " " for k in range(1, len(words))]


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each phrase of a sorted stream: counts of its beginnings and of its commonest phrase one word longer.

    Phrases that were open before the stream's range began come without ``n``, and
    ``open`` names the last of them that a phrase starts with.
    """
    stack: list[list] | None = None  # phrases that the current one starts with: key, n, n of the commonest longer one
    closed: list[tuple] = []

    def close() -> None:
        key, n, longer = stack.pop()
        known = [x[1] for x in stack if x[1] is not None]
        before = stack[len(stack) - len(known) - 1][0] if len(known) < len(stack) else None
        closed.append((key, n, known, before, longer))

    def told() -> pa.RecordBatch:
        types = [pa.string(), pa.int64(), pa.list_(pa.int64()), pa.string(), pa.int64()]
        columns = zip(*closed) if closed else [[]] * 5
        batch = pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["key", "n", "shorter", "open", "longer"])
        closed.clear()
        return batch

    for batch in batches:
        for key, n in zip(batch["key"].to_pylist(), batch["n"].to_pylist()):
            if stack is None:
                stack = [[start, None, 0] for start in _beginnings(key)]
            while stack and not key.startswith(stack[-1][0]):
                close()
            if stack:
                stack[-1][2] = max(stack[-1][2], n)
            stack.append([key, n, 0])
        yield told()
    while stack:
        close()
    yield told()


def _backwards(key: Column) -> Column:
    """The same key with its words in reverse order."""
    words = F.split(F.rtrim(F.substring_index(key, "\n", -1)), " ")
    return F.concat(F.substring_index(key, "\n", 1), F.lit("\n"), F.array_join(F.reverse(words), " "), F.lit(" "))


def _sorted_stream(frame: DataFrame) -> DataFrame:
    return frame.repartitionByRange("key").sortWithinPartitions("key")


def collocations(
    documents: DataFrame, least: int = 30, longest: int = 4, best: int = 2000, covered: int = 80,
    lang_column: str = "lang", text_column: str = "text",
) -> DataFrame:
    """The ``best`` phrases of 2 to ``longest`` words per language, by how tightly their words hold together.

    A phrase with at least ``least`` places is cut in two after each word. With
    ``a`` places of its own, ``l`` of its first part and ``r`` of the rest, a cut
    scores 2000000 a / (l + r), rounded down, and the lowest cut counts. A phrase goes if
    one longer phrase has at least ``covered`` percent of its places. ``n`` counts
    all words of the language.
    """
    spark = documents.sparkSession
    folder = new_workspace(spark, "phrases")

    def saved(frame: DataFrame, name: str) -> DataFrame:
        frame.write.option("compression", "zstd").parquet(f"{folder}/{name}")
        return spark.read.schema(frame.schema).parquet(f"{folder}/{name}")

    texts = documents.select(
        F.concat(F.url_encode(F.coalesce(F.col(lang_column), F.lit(UNKNOWN))), F.lit("\n")).alias("tag"), F.col(text_column).alias("text")
    )
    # Windows take more room than the texts, so they are made again for the choice of ranges rather than stored.
    found = _sorted_stream(texts.mapInArrow(_windows(longest), _COUNTS)).mapInArrow(_phrases(least, longest), _COUNTS)
    frequent = saved(found.groupBy("key").agg(F.sum("n").alias("n")).where(F.col("n") >= least), "counts")
    language = F.col("key").endswith("\n")
    totals = frequent.where(language).select(F.substring_index("key", "\n", 1).alias("tag"), "n")
    counts = frequent.where(~language)

    def parts(stream: DataFrame, name: str) -> DataFrame:
        rows = saved(_sorted_stream(stream).mapInArrow(_parts, _PARTS), name)
        # fewer of them than a phrase has words, for each range of the stream
        opened = {r["key"]: r["n"] for r in stream.join(F.broadcast(rows.where("n is null").select("key").distinct()), "key").collect()}
        before = [(key, [opened[k] for k in (*_beginnings(key), key)]) for key in opened]
        known = F.broadcast(spark.createDataFrame(before, "open string, before array<long>"))
        return rows.join(known, "open", "left").select(
            "key", "n", "longer", F.when(F.col("n").isNotNull(), F.concat(F.coalesce("before", F.array().cast("array<long>")), "shorter")).alias("shorter")
        )

    none = F.lit(None).cast("array<long>")
    forth = parts(counts, "forth").select("key", "n", "longer", F.col("shorter").alias("starts"), none.alias("ends"))
    back = parts(counts.select(_backwards(F.col("key")).alias("key"), "n"), "back").select(
        _backwards(F.col("key")).alias("key"), "n", "longer", none.alias("starts"), F.col("shorter").alias("ends")
    )
    joined = forth.unionByName(back).groupBy("key").agg(*[F.max(c).alias(c) for c in ("n", "longer", "starts", "ends")])

    # Products may need more than 64 bits.
    cut = F.expr("""array_min(transform(starts, (l, k) -> struct(
        (cast(n as decimal(20, 0)) * 2000000) div cast(l + ends[size(ends) - 1 - k] as decimal(20, 0)) as score,
        k as k, l as l, ends[size(ends) - 1 - k] as r)))""")
    scored = (
        joined.where((F.size("starts") > 0) & (100 * F.col("longer") < covered * F.col("n")))
        .select(
            F.substring_index("key", "\n", 1).alias("tag"), F.rtrim(F.substring_index("key", "\n", -1)).alias("phrase"),
            F.col("n").alias("a"), cut.alias("cut"),
        )
        .select("tag", "phrase", "a", "cut.l", "cut.r", "cut.score")
    )
    order = Window.partitionBy("tag").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
    return ranked.join(totals, "tag").select(
        F.url_decode("tag").alias("lang"), F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"
    )
