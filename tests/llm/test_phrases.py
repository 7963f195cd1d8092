from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from tessera.llm.phrases import collocations

SCHEMA = "doc_id long, text string, lang string, key string, n string, open string"


def expected(rows, least, longest, best, covered):
    """The same report from plain dictionaries over all phrases."""
    counts, totals = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for size in range(1, longest + 1):
                counts[lang].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    report = []
    for lang, found in counts.items():
        phrases = {p: a for p, a in found.items() if a >= least and len(p) > 1}
        kept = []
        for phrase, a in phrases.items():
            within = lambda longer: any(longer[i : i + len(phrase)] == phrase for i in range(len(longer) - len(phrase) + 1))
            if any(100 * b >= covered * a for longer, b in phrases.items() if len(longer) > len(phrase) and within(longer)):
                continue
            cuts = [(found[phrase[:k]], found[phrase[k:]]) for k in range(1, len(phrase))]
            score, _, (l, r) = min((2_000_000 * a // (l + r), k, (l, r)) for k, (l, r) in enumerate(cuts))
            kept.append((-score, -a, " ".join(phrase).encode(), l, r))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(kept)[:best], 1):
            report.append((lang, rank, phrase.decode(), -a, l, r, totals[lang], -score))
    return sorted(report)


@pytest.mark.parametrize("partitions", ["2", "7", "40"])
def test_equals_counts_in_dictionaries(spark, partitions):
    rng = random.Random(5)
    words = ["the", "of", "The", "new", "york", "city", "é", "É", "a\x01b", "a", "x y", "日本", "end"]
    rows = []
    for _ in range(400):
        text = "".join(rng.choice(words) + rng.choice([" "] * 12 + ["  ", "\t", ". ", ",", "\n", "\r\n", " ?"]) for _ in range(rng.randint(0, 60)))
        rows.append((text + rng.choice(["", "new york city", "New York city hall "]), rng.choice(["en", "en", "en", "de", None, "und", "a b\n", ""])))
    rows += [(None, "en"), ("", None), ("word" * 1000, "en")]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        df = spark.createDataFrame([(i, t, lang, "x", "y", None) for i, (t, lang) in enumerate(rows)], SCHEMA)
        for least, best, covered in ((5, 2000, 80), (2, 25, 50)):
            got = sorted(tuple(r) for r in collocations(df, least=least, best=best, covered=covered).collect())
            assert got == expected(rows, least, 4, best, covered)
            assert got
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_empty_tables_and_rare_phrases_give_no_rows(spark):
    df = spark.createDataFrame([(1, "a b c", "en", None, None, None)], SCHEMA)
    assert collocations(df).count() == 0
    assert collocations(df.limit(0)).count() == 0


def test_repeated_and_overlapping_places_count(spark):
    df = spark.createDataFrame([(1, "a a a a", "en", None, None, None)] * 10, SCHEMA)
    got = [tuple(r) for r in collocations(df, covered=101).orderBy("rank").collect()]
    assert got == [("en", 1, "a a", 30, 40, 40, 40, 750_000)]
