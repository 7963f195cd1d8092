from __future__ import annotations

import random

import numpy as np
import pytest
from tessera.operators.forest import spanning_forest


def reachable(links, start):
    seen, todo = {start}, [start]
    while todo:
        u = todo.pop()
        for v in links.get(u, ()):
            if v not in seen:
                seen.add(v)
                todo.append(v)
    return seen


def by_search(vertices, pairs):
    links = {}
    for u, v in pairs:
        links.setdefault(u, set()).add(v)
    reach = {v: reachable(links, v) for v in vertices}
    return {v: min(u for u in reach[v] if v in reach[u]) for v in vertices}


def kruskal(edges):
    least = {}
    for u, w, v in edges:
        if None not in (u, v, w) and u != v:
            key = (min(u, v), max(u, v))
            least[key] = min(w, least.get(key, w))
    group = {v: v for key in least for v in key}

    def root(v):
        while group[v] != v:
            v = group[v]
        return v

    forest = set()
    for w, a, b in sorted((w, a, b) for (a, b), w in least.items()):
        if root(a) != root(b):
            group[root(a)] = root(b)
            forest.add((a, b, w))
    return forest


@pytest.mark.parametrize("seed,weights", [(1, 3), (2, 1000)])
def test_spanning_forest_equals_kruskal(spark, seed, weights):
    rng = random.Random(seed)
    edges = [(rng.randrange(80), rng.randint(-weights, weights), rng.randrange(80)) for _ in range(160)]
    edges += [(0, 5, v) for v in range(80, 120)] + edges[:20] + [(300, 1, 301), (301, -2, 300), (7, None, 8), (None, 1, 2), (1, 1, None)]
    got = spanning_forest(spark.createDataFrame(edges, "src long, weight long, dst long")).collect()
    assert len(got) == len(set(got)) and {tuple(r) for r in got} == kruskal(edges)


def test_spanning_forest_of_nothing(spark):
    assert spanning_forest(spark.createDataFrame([(1, 2, 1)], "src long, weight long, dst long")).count() == 0
