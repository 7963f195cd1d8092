from __future__ import annotations

import random

from tessera.llm.near_duplicates import banding, near_duplicates

SCHEMA = "doc_id long, text string, size long, component string"


def expected(rows, width, percent):
    """Components over all pairs, compared as plain Python sets."""
    sets = []
    for _, text in rows:
        words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").translate(
            {c: " " for c in (9, 10, 11, 12, 13)}
        ).split(" ")
        words = [w for w in words if w]
        n = min(width, len(words))
        sets.append({tuple(words[i : i + n]) for i in range(len(words) - n + 1)} if n else set())
    parent = list(range(len(rows)))

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for i in range(len(rows)):
        for j in range(i):
            both = len(sets[i] & sets[j])
            if both and 100 * both >= percent * len(sets[i] | sets[j]):
                a, b = sorted((root(i), root(j)))
                parent[b] = a
    order = {}
    for i, (doc, _) in enumerate(rows):
        order.setdefault(root(i), []).append(doc)
    return {doc: (len(sets[i]), min(order[root(i)])) for i, (doc, _) in enumerate(rows)}


def family(rng, vocabulary, size, copies, edits):
    base = [rng.choice(vocabulary) for _ in range(size)]
    for _ in range(copies):
        text = list(base)
        for _ in range(rng.randint(0, edits)):
            text[rng.randrange(size)] = rng.choice(vocabulary)
        yield " ".join(text)


def test_matches_all_pairs(spark):
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(500)]
    texts = [t for n in (1, 2, 5, 40, 90) for t in family(rng, vocabulary, 150, n, 5)]
    texts += [texts[4]] * 30 + [" ".join(rng.choices(vocabulary, k=rng.randint(1, 300))) for _ in range(60)]
    texts += ["", None, " \n ", "one", "ONE", "one two", "Été à", "été à", "x" * 3_000_000, "a b " * 50_000]
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    df = spark.createDataFrame([(i, t, None, "x") for i, t in rows], SCHEMA)
    for width, percent in ((3, 85), (5, 80)):
        found = near_duplicates(df, width=width, percent=percent)
        got = {r.doc_id: (r.n_shingles, r.component_id) for r in found.collect()}
        assert got == expected(rows, width, percent)
        assert found.where("kept != (doc_id = component_id)").isEmpty()


def test_odd_rows(spark):
    text = "the same words in every row of this family"
    rows = [(7, text), (7, text), (None, text), (9, text), (None, "alone"), (3, None), (3, "")]
    df = spark.createDataFrame([(i, t, None, None) for i, t in rows], SCHEMA)
    got = sorted((str(r.doc_id), str(r.component_id), r.kept) for r in near_duplicates(df).collect())
    assert got == [
        ("3", "3", True), ("3", "3", True), ("7", "7", True), ("7", "7", True),
        ("9", "7", False), ("None", "7", False), ("None", "None", True),
    ]
    assert near_duplicates(df.limit(0)).count() == 0


def test_banding_misses_few_pairs_at_the_threshold():
    for similarity in (0.5, 0.8, 0.85, 0.95):
        bands, rows = banding(similarity)
        assert (1 - similarity**rows) ** bands <= 1e-4
