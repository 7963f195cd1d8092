from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tessera.llm.mixing import mix_sources, source_targets

SCHEMA = "doc_id long, source string, text string, size string, target string, times string"


def by_filling(sizes, weights, share, most):
    """Targets by sharing again and again what sources at their cap can't give."""
    target = dict.fromkeys(sizes, 0.0)
    rest, open_ = share * sum(sizes.values()), {s for s in sizes if sizes[s]}
    while rest > 1e-9 and open_:
        unit = rest / sum(weights[s] for s in open_)
        full = {s for s in open_ if target[s] + unit * weights[s] >= most * sizes[s]}
        for s in full or open_:
            gets = most * sizes[s] - target[s] if full else unit * weights[s]
            target[s] += gets
            rest -= gets
        open_ = open_ - full if full else set()
    return target


@pytest.mark.parametrize("share", [0.3, 1.5, 2.0])
def test_targets_equal_repeated_sharing(spark, share):
    rng = random.Random(2)
    sizes = {f"s{k}": rng.choice([0, 5, 100, 3000, 90_000]) for k in range(20)} | {None: 700}
    weights = {s: rng.choice([1.0, 2.0, 3.0]) for s in sizes}
    rows = [(s, sizes[s], weights[s]) for s in sizes]
    got = source_targets(spark.createDataFrame(rows, "source string, source_size long, weight double"), share, 2.0)
    assert {r.source: r.target for r in got.collect()} == pytest.approx(by_filling(sizes, weights, share, 2.0))


def test_sources_meet_their_targets(spark):
    rng = random.Random(3)
    rows = []
    for k in range(3000):
        source = rng.choice(["a", "a", "a", "b", "c", "d", "É", None])
        rows.append((k, source, "w \t" * rng.choice([0, 1, 10, 50, 400, 2000])))
    rows += [(3000, "b", "w\n" * 60_000), (3001, "empty", None), (3002, "empty", " ")] + [(7, "a", "x y z")] * 3
    df = spark.createDataFrame([(*r, None, None, None) for r in rows], SCHEMA)
    found = mix_sources(df, (3, 1, 2)).collect()
    assert sorted((r.doc_id, r.size) for r in found) == sorted((r[0], len((r[2] or "").split())) for r in rows)
    sizes, taken, targets = Counter(), Counter(), {}
    for r in found:
        sizes[r.source] += r.size
        taken[r.source] += r.taken
        targets[r.source] = r.target
        assert r.taken in (0, r.size, 2 * r.size)
    assert all(r.source_size == sizes[r.source] for r in found)
    order = sorted(sizes, key=lambda s: (s is None, s))
    assert targets == pytest.approx(by_filling(sizes, {s: (3, 1, 2)[k % 3] for k, s in enumerate(order)}, 1.5, 2.0))
    for source in sizes:
        assert taken[source] == pytest.approx(targets[source], rel=0.002)
    again = mix_sources(df.repartition(5), (3, 1, 2)).collect()
    assert Counter(map(tuple, again)) == Counter(map(tuple, found))


def test_preferred_documents_are_drawn_more_often_and_others_still_are(spark):
    rows = [(k, "a", "w " * 10, None, None, None) for k in range(4000)]
    prefer = F.when(F.col("doc_id") % 2 == 0, 4.0).otherwise(1.0)
    got = mix_sources(spark.createDataFrame(rows, SCHEMA), (1,), share=0.4, preference=prefer).where("taken > 0").collect()
    even = sum(r.doc_id % 2 == 0 for r in got)
    assert len(got) == 1600 and 1000 < even < 1300


def test_empty_table(spark):
    assert mix_sources(spark.createDataFrame([], SCHEMA), (3, 1, 2)).count() == 0
