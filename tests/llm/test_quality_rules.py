from __future__ import annotations

import random
import re
from collections import Counter

from tessera.llm.quality_rules import judge_quality

SCHEMA = "doc_id long, text string, score string"


def counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    runs = Counter(zip(words, words[1:], words[2:]))
    covered = {i + k for i, run in enumerate(zip(words, words[1:], words[2:])) if runs[run] > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    symbols = sum(c in "#*$%&|<>" for c in text or "")
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered)


def test_counts_match_plain_python(spark):
    rng = random.Random(1)
    texts = [" ".join(rng.choices("a b c dé #x <y> zz%".split(), k=rng.randint(1, 90))) for _ in range(40)]
    texts += ["\n".join(rng.choices(["one two", " ", "", "three", "\t"], k=20)) for _ in range(10)]
    texts += [None, "", " ", "a b c", "a a a a", "   ", "w " * 60_000, " ".join(map(str, range(60_000))), "x" * 500_000]
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], SCHEMA)
    judged = judge_quality(df, df.select("doc_id"))
    for r in judged.collect():
        n, chars, symbols, lines, repeats = counts(r.text)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (n, chars, symbols, lines, repeats)
        assert r.base_failed == (n < 50 or 100 * repeats > 50 * n) and not (r.base_failed and r.kept)
    assert judge_quality(df.limit(0), df.select("doc_id")).count() == 0


def test_rejects_unseen_junk_and_keeps_unseen_good_text(spark):
    rng = random.Random(2)
    stems = ["".join(rng.choices("aeioulnrst", k=5)) for _ in range(400)]
    good = lambda: " ".join(rng.choice(stems) + rng.choice(["", "s", "ed", "ing"]) for _ in range(120))
    junk = lambda: " ".join(rng.choice(stems).upper() + "!!" for _ in range(120))
    rows = [(i, junk() if i % 4 == 0 else good(), None) for i in range(400)]
    df = spark.createDataFrame(rows, SCHEMA)
    labelled = df.where("doc_id < 200 and doc_id % 4 != 0").select("doc_id")
    held_out = judge_quality(df, labelled).where("doc_id >= 200").collect()
    assert all(r.kept == (r.doc_id % 4 != 0) for r in held_out)


def test_filtering_on_the_verdict_splits_each_text_once(spark):
    df = spark.createDataFrame([(1, "a b c " * 40, None)], SCHEMA)
    plan = judge_quality(df, df).where("kept").select("doc_id")._jdf.queryExecution().optimizedPlan().toString()
    assert not [line for line in plan.split("\n") if "Filter" in line and "split(replace" in line]
