from __future__ import annotations

import random
from collections import Counter

import pytest

from tessera.llm.spelling import document_words, spelling_variants


def near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def expected(places, least_length, least_count, ratio):
    """Every pair of words compared."""
    words = {w: n for w, n in Counter(places).items() if w is not None and len(w) >= least_length and n >= least_count}
    forms, found = {}, {}
    for word, n in words.items():
        close = [w for w in words if near(word, w)]
        best = min(((-words[w], w) for w in close), default=None)
        if best and -best[0] >= ratio * n:
            forms[word] = best[1]
        found[word] = len(close)
    rows = set()
    for word, n in words.items():
        root = word
        while root in forms:
            root = forms[root]
        form = forms.get(word)
        rows.add((word, form, root, n, found[word], words.get(form)))
    return rows


@pytest.mark.parametrize("part", [1 << 21, 37])
def test_equals_a_comparison_of_all_pairs(spark, part):
    rng = random.Random(8)
    letters = "abcdeéÀ日\U0001F600"
    places = []
    for _ in range(60):
        word = "".join(rng.choices(letters, k=rng.randint(3, 9)))
        places += [word] * rng.choice([1, 2, 30, 400])
        for _ in range(rng.randint(0, 8)):
            at = rng.randrange(len(word))
            edit = word[:at] + rng.choice(["", rng.choice(letters), word[at] + rng.choice(letters)]) + word[at + 1 :]
            places += [edit] * rng.choice([1, 2, 3, 40])
            word = rng.choice([word, edit or word])
    places += ["qrstuv"] * 2 + ["qrstuw"] * 30 + ["qrstxw"] * 400  # a form of a form
    places += ["aaaa", "aaa", "aaaaa"] * 3 + [None, "", "x" * 40_000, "x" * 40_000, "x" * 40_001, "x" * 40_001]
    df = spark.createDataFrame([(w, "other", 5) for w in places], "word string, near string, n long")
    got = {tuple(r) for r in spelling_variants(df, 3, 2, 10, part).collect()}
    assert got == expected(places, 3, 2, 10)
    assert any(r[1] != r[2] and r[1] for r in got)


def test_words_are_whole_runs_of_letters(spark):
    rows = [(1, "The Library's LIBRARIES, naïveté_ÀÉÎ÷x\nlibrary1librarian"), (2, None), (3, "short one"), (None, "Unnamed")]
    got = {(r.id, r.word) for r in document_words(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {(1, "library"), (1, "libraries"), (1, "naïveté"), (1, "librarian"), (None, "unnamed")}


def test_no_words_give_no_rows(spark):
    empty = spark.createDataFrame([], "word string, n long")
    assert spelling_variants(empty).count() == 0
    alone = spark.createDataFrame([("library", 1)] * 2, "word string, n long")
    assert [tuple(r) for r in spelling_variants(alone).collect()] == [("library", None, "library", 2, 0, None)]
