"""Document quality: counted base rules, and a log-likelihood ratio against trusted text.

Every document gets a few counts and a score: how much likelier its hashed
n-grams are under the distribution of trusted documents than under that of the
whole corpus, as a mean over the n-grams. They are its words and the last three
characters of each word, which also tell about words never seen before. Text of
a kind that trusted documents lack scores far below zero and is rejected.

The corpus distribution counts every document. The trusted one counts a bounded
sample of the documents labelled good. Both live in one array with a fixed
number of buckets, so the model's size doesn't grow with the corpus. Counting
and scoring are Spark expressions within a row; only bucket counts are shuffled.

Rows: a null or empty text has zero counts and fails the base rules. Equal rows
get equal results. Result columns replace input columns of the same name.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SPACE = r"[\x20\x09-\x0D]"

BUCKETS = 1 << 15
#: Trusted documents that are counted at most.
TRUSTED_SAMPLE = 5_000
#: Documents whose mean log ratio is lower are rejected.
LEAST_SCORE = -1.0


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once per row even where ``use`` needs it for each element of an array."""
    return F.transform(F.array(value), use)[0]


def words_of(text: Column) -> Column:
    spaced = F.coalesce(text, F.lit(""))
    for space in "\t\n\v\f\r":
        spaced = F.replace(spaced, F.lit(space), F.lit(" "))
    return F.array_remove(F.split(spaced, " "), "")


def repeated_words(words: Column) -> Column:
    """Number of words within a three-word run that occurs again in the text, its first occurrence included.

    Sorting the runs brings equal ones together, so long texts cost little more per word.
    """
    def again(runs: Column) -> Column:
        equal = lambda run, k: F.coalesce(run["hash"] == F.get(runs, k)["hash"], F.lit(False))
        found = F.filter(runs, lambda run, k: equal(run, k - 1) | equal(run, k + 1))
        return F.size(F.array_distinct(F.flatten(F.transform(found, lambda run: F.sequence(run["at"], run["at"] + 2)))))

    ordered = lambda runs: F.sort_array(F.transform(runs, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
    count = lambda runs: F.when(F.size(F.array_distinct(runs)) < F.size(runs), _bound(ordered(runs), again))
    # The last two runs are shorter and equal no other.
    runs = F.transform(words, lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)))
    return F.coalesce(_bound(runs, count), F.lit(0))


def with_counts(documents: DataFrame, text: str = "text") -> DataFrame:
    """Adds ``_words`` and the counts that the base rules use."""
    content = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(content, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    # A generator, unlike a plain column, isn't copied into later filters, where each element would split the text again.
    words = F.explode(F.array(words_of(F.col(text))))
    return documents.withColumn("_words", words).withColumns(
        {
            "n_words": F.size("_words").cast("long"),
            "word_chars": F.char_length(F.array_join("_words", "")).cast("long"),
            "n_symbols": F.regexp_count(content, F.lit("[#*$%&|<>]")).cast("long"),
            "n_dup_lines": _bound(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
            "n_repeat_words": repeated_words(F.col("_words")).cast("long"),
        }
    )


def _buckets(word: Column) -> list[Column]:
    """The buckets of a word's n-grams: of the word, and of its last three characters."""
    hashes = F.xxhash64(word), F.xxhash64(F.substring(word, -3, 3), F.lit("ending"))
    return [F.pmod(h, F.lit(BUCKETS)).cast("int") for h in hashes]


def log_ratios(documents: DataFrame, trusted: DataFrame, key: str = "doc_id", text: str = "text") -> list[float]:
    """For each bucket, the log of its trusted share over its corpus share.

    ``trusted`` names good documents by ``key``; at most TRUSTED_SAMPLE of them
    are counted, those with the smallest hashes.
    """
    sample = (
        trusted.select(F.col(key).alias("_id")).where("_id is not null").distinct()
        .orderBy(F.xxhash64("_id"), "_id").limit(TRUSTED_SAMPLE).withColumn("_good", F.lit(1))
    )
    marked = documents.select(F.col(key).alias("_id"), F.col(text).alias("text")).join(F.broadcast(sample), "_id", "left")
    counts = (
        marked.select("_good", F.explode(words_of(F.col("text"))).alias("word"))
        .select("_good", F.explode(F.array(*_buckets(F.col("word")))).alias("bucket"))
        .groupBy("bucket").agg(F.count("bucket").alias("corpus"), F.count("_good").alias("good"))
    )
    corpus, good = [1] * BUCKETS, [1] * BUCKETS
    for row in counts.collect():  # a row for each bucket at most
        corpus[row["bucket"]] += row["corpus"]
        good[row["bucket"]] += row["good"]
    gap = math.log(sum(good)) - math.log(sum(corpus))
    return [round(math.log(g) - math.log(c) - gap, 2) for g, c in zip(good, corpus)]


def judge_quality(
    documents: DataFrame, trusted: DataFrame, key: str = "doc_id", text: str = "text", least_score: float = LEAST_SCORE
) -> DataFrame:
    """``documents`` with counts, ``score``, ``base_failed`` and ``kept``.

    The base rules reject texts of fewer than 50 words, and those with more than
    half their words in repeated three-word runs. A document that passes them is
    kept if its score is at least ``least_score``.
    """
    ratios = ",".join(map(str, log_ratios(documents, trusted, key, text)))
    weights = F.split(F.lit(ratios), ",").cast("array<double>")  # Spark folds this into one constant
    total = F.aggregate("_words", F.lit(0.0), lambda sum, w: sum + reduce(add, (F.get(weights, b) for b in _buckets(w))))
    return (
        with_counts(documents, text)
        .withColumn("score", total / F.greatest(2 * F.size("_words"), F.lit(1)))
        .withColumn("base_failed", (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words")))
        .withColumn("kept", ~F.col("base_failed") & (F.col("score") >= least_score))
        .drop("_words")
    )
