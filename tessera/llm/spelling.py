"""Groups of spelling variants: rare words next to a far more frequent one.

Two words are *near* if one inserted, deleted or replaced character tells them
apart. Comparing all words would grow with the square of the vocabulary. Instead
each word's possible edits are generated and looked up in Bloom filters of the
vocabulary, one for each length. Few edits pass that aren't words, and only those
that pass are shuffled, to be joined with the vocabulary itself.

A filter is a row of 64-bit blocks, and a word sets five bits of one block, so a
look-up reads one number. The hash of an edit follows from that of its word in a
few steps. Filters are broadcast in parts of at most ``PART`` blocks, one part after
another, so a larger vocabulary takes more passes and not more memory.

An insertion is found as the deletion that undoes it, and a replacement from the
side of the character that comes first, so each pair of words is found once.

Rows: null words are left out. A text without letters gives no words. Repeated rows
count again. Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.words import mix
from tessera.session import new_workspace

LETTERS = "A-Za-zÀ-ÿ"
#: Words per filter block: 64 bits for three words let about one edit in 700 pass that is no word.
WORDS_PER_BLOCK = 3
#: Blocks of one broadcast part: 16 MB.
PART = 1 << 21

_STEP = 0x9E3779B97F4A7C15
_BACK = np.uint64(pow(_STEP, -1, 2**64))
_CHUNK = 1 << 21


def _letter(codes: np.ndarray) -> np.ndarray:
    return mix(codes.astype(np.uint64) + np.uint64(1))


def _powers(length: int) -> np.ndarray:
    steps = np.full(length, _STEP, np.uint64)
    steps[:1] = 1
    return np.cumprod(steps, dtype=np.uint64)


def _places(hashes: np.ndarray, first: int, blocks: int) -> tuple[np.ndarray, np.ndarray]:
    """The filter block of each hash, in a filter of ``blocks`` blocks from ``first`` on, and its bits there."""
    mixed = mix(hashes)
    place = first + (((mixed >> np.uint64(34)) * np.uint64(blocks)) >> np.uint64(30)).astype(np.int64)
    bits = np.zeros(mixed.shape, np.uint64)
    for k in range(5):
        bits |= np.uint64(1) << ((mixed >> np.uint64(6 * k)) & np.uint64(63))
    return place, bits


def _by_length(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows of words of equal length, and their characters as a matrix."""
    words = batch["word"].to_pylist()
    lengths = np.array([len(word) for word in words], np.int64)
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        for start in range(0, len(rows), max(_CHUNK // int(length), 1)):
            own = rows[start : start + max(_CHUNK // int(length), 1)]
            text = "".join(words[k] for k in own).encode("utf-32-le", "surrogatepass")
            yield own, np.frombuffer(text, np.uint32).reshape(len(own), length)


def _filter_bits(layout: dict[int, tuple[int, int]]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, codes in _by_length(batch):
                place, bits = _places((_letter(codes) * _powers(codes.shape[1])).sum(axis=1, dtype=np.uint64), *layout[codes.shape[1]])
                yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(bits.view(np.int64))], ["place", "bits"])

    return run


def _edits(layout: dict[int, tuple[int, int]], alphabet: np.ndarray, first: int, part):
    """Pairs of a word and an edit of it that passes the filters, as far as these lie in ``part``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stored = part.value
        letters = _letter(alphabet)

        def passes(hashes: np.ndarray, length: int) -> np.ndarray:
            place, bits = _places(hashes, *layout[length])
            place -= first
            here = (place >= 0) & (place < len(stored))
            return here & (stored[np.where(here, place, 0)] & bits == bits)

        for batch in batches:
            words = batch["word"].to_pylist()
            rows, edits = [], []
            for own, codes in _by_length(batch):
                length = codes.shape[1]
                powers = _powers(length)
                terms = _letter(codes) * powers
                total = terms.sum(axis=1, dtype=np.uint64)[:, None]
                if length - 1 in layout:
                    upto = np.cumsum(terms, axis=1, dtype=np.uint64)
                    found = passes(upto - terms + (total - upto) * _BACK, length - 1)
                    found[:, 1:] &= codes[:, 1:] != codes[:, :-1]  # the same edit as one place earlier
                    for row, at in zip(*np.nonzero(found)):
                        word = words[own[row]]
                        rows.append(own[row])
                        edits.append(word[:at] + word[at + 1 :])
                step = max(_CHUNK // (len(own) * len(alphabet)), 1)
                for start in range(0, length if length in layout else 0, step):
                    here = slice(start, start + step)
                    changed = (total - terms[:, here])[:, :, None] + letters * powers[here, None]
                    found = passes(changed, length) & (alphabet > codes[:, here, None])
                    for row, at, letter in zip(*np.nonzero(found)):
                        word, at = words[own[row]], at + start
                        rows.append(own[row])
                        edits.append(word[:at] + chr(alphabet[letter]) + word[at + 1 :])
            made = batch.take(pa.array(rows, pa.int64()))
            yield pa.RecordBatch.from_arrays([made["word"], made["n"], pa.array(edits, pa.string())], ["word", "n", "edit"])

    return run


def document_words(documents: DataFrame, least_length: int = 7, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(id, word)`` for every run of letters with at least ``least_length`` characters, A-Z in lower case."""
    runs = F.regexp_extract_all(F.col(text_column), F.lit(f"[{LETTERS}]{{{least_length},}}"), 0)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return documents.select(F.col(id_column).alias("id"), F.explode(runs).alias("word")).withColumn(
        "word", F.translate("word", upper, upper.lower())
    )


def near_words(vocabulary: DataFrame, part: int = PART) -> DataFrame:
    """``(word, n, near, near_n)``, both ways round, for all pairs of near words in ``vocabulary``.

    ``vocabulary`` has distinct words in ``word`` and their counts in ``n``. It is read several times.
    """
    spark = vocabulary.sparkSession
    layout, total = {}, 0
    for row in vocabulary.groupBy(F.char_length("word").alias("length")).count().where("length > 0").orderBy("length").collect():
        blocks = -(-row["count"] // WORDS_PER_BLOCK)
        layout[row["length"]] = (total, blocks)
        total += blocks
    alphabet = vocabulary.select(F.explode(F.array_distinct(F.split("word", ""))).alias("letter")).where("letter <> ''").distinct()
    letters = np.array(sorted(ord(r["letter"]) for r in alphabet.collect()), np.uint32)
    words = vocabulary.select("word", "n").where("word <> ''")
    bits = words.mapInArrow(_filter_bits(layout), "place long, bits long")
    passed = None
    for first in range(0, max(total, 1), part):
        own = bits.where(F.col("place").between(first, first + part - 1)).groupBy("place").agg(F.bit_or("bits").alias("bits")).toArrow()
        stored = np.zeros(min(part, max(total - first, 1)), np.uint64)
        stored[own["place"].to_numpy() - first] = own["bits"].to_numpy().view(np.uint64)
        found = words.mapInArrow(_edits(layout, letters, first, spark.sparkContext.broadcast(stored)), "word string, n long, edit string")
        passed = found if passed is None else passed.unionByName(found)
    pairs = passed.join(words.select(F.col("word").alias("edit"), F.col("n").alias("edit_n")), "edit")
    ways = F.array(
        F.struct("word", "n", F.col("edit").alias("near"), F.col("edit_n").alias("near_n")),
        F.struct(F.col("edit").alias("word"), F.col("edit_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n")),
    )
    return pairs.select(F.inline(ways))


def spelling_variants(words: DataFrame, least_length: int = 7, least_count: int = 2, ratio: int = 10, part: int = PART) -> DataFrame:
    """One row per word of at least ``least_length`` characters and ``least_count`` places.

    ``words`` has a row for each place of a word. ``n`` counts these, ``n_near`` the
    word's near words. ``form`` is the most frequent of them, the first in
    character order among equals, if it is at least ``ratio`` times as frequent
    (more than once), with its count ``form_n``. ``root`` is where forms of forms end, the
    word itself if it has none.
    """
    if ratio < 2:
        raise ValueError("forms of forms only end if each is more frequent than the last: ratio must be 2 or more")
    spark = words.sparkSession
    folder = new_workspace(spark, "spelling")

    def saved(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{folder}/{name}")
        return spark.read.schema(frame.schema).parquet(f"{folder}/{name}")

    long_enough = words.where(F.char_length("word") >= least_length)
    vocabulary = saved(long_enough.groupBy("word").agg(F.count("word").alias("n")).where(F.col("n") >= least_count), "vocabulary")
    best = F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("form")))
    near = saved(
        near_words(vocabulary, part).groupBy("word", "n").agg(F.count("near").alias("n_near"), best.alias("best")).select(
            "word", "n_near", F.when(-F.col("best.n") >= ratio * F.col("n"), F.struct("best.form", (-F.col("best.n")).alias("n"))).alias("best")
        ),
        "near",
    )
    # Each round doubles how far a word has followed its forms.
    roots, moved, rounds = saved(near.where("best is not null").select("word", F.col("best.form").alias("root")), "roots-0"), True, 0
    while moved:
        rounds += 1
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        stepped = saved(roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"), f"roots-{rounds}")
        moved = not stepped.where("next is not null").isEmpty()
        roots = stepped.select("word", "root")
    return vocabulary.join(near, "word", "left").join(roots, "word", "left").select(
        "word", F.col("best.form").alias("form"), F.coalesce("root", "word").alias("root"), "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.col("best.n").alias("form_n"),
    )
