"""Bounded and converged distances: small golden case, rule cases, brute force, resume."""

from __future__ import annotations

import random

import pytest

from conftest import rows
from tessera.operators import paths
from tessera.plans.rounds import RoundStore, StopRequested

# Eight directed weighted edges (src, weight, dst), the classic small example.
SMALL = [(0, 2, 1), (0, 5, 2), (0, 6, 3), (1, 3, 0), (1, 1, 2), (2, 2, 3), (3, 3, 2), (4, 1, 3)]


def edges(spark, triples):
    return spark.createDataFrame(triples, "src long, weight long, dst long")


def dist(spark, triples, scratch, rounds=4, source=0):
    state = paths.relax(edges(spark, triples), RoundStore(spark, scratch), source, rounds)
    return rows(paths.distances_of(state))


def compat(spark, triples, scratch, rounds=4):
    e = edges(spark, triples)
    reached = paths.distances_of(paths.relax(e, RoundStore(spark, f"{scratch}/d"), 0, rounds))
    store = RoundStore(spark, f"{scratch}/s")
    survivors = paths.reach_sets(e, store, rounds)
    return rows(paths.compat_distances(reached, store.load(0), survivors, 0))


def brute(triples, rounds, source=0):
    best = {source: 0}
    for _ in range(rounds):
        nxt = dict(best)
        for s, w, d in triples:
            if s in best and (d not in nxt or best[s] + w < nxt[d]):
                nxt[d] = best[s] + w
        best = nxt
    return sorted(best.items())


def test_small_graph(spark, scratch):
    assert dist(spark, SMALL, scratch) == [(0, 0), (1, 2), (2, 3), (3, 5)]
    assert compat(spark, SMALL, scratch) == [(0, 0), (1, 2), (2, 3), (3, 5)]


def test_bounded_rounds_miss_longer_cheaper_paths(spark, scratch):
    chain = [(k, 1, k + 1) for k in range(5)] + [(0, 9, 5)]
    assert dict(dist(spark, chain, f"{scratch}/a"))[5] == 9
    assert dict(dist(spark, chain, f"{scratch}/b", rounds=None))[5] == 5


def test_unreached_vertices_are_absent(spark, scratch):
    assert dist(spark, [(0, 1, 1), (1, 1, 0), (2, 1, 3)], scratch) == [(0, 0), (1, 1)]


def test_compat_drops_vertices_without_surviving_predecessors(spark, scratch):
    assert dist(spark, [(0, 1, 1), (1, 1, 2)], f"{scratch}/a") == [(0, 0), (1, 1), (2, 2)]
    assert compat(spark, [(0, 1, 1), (1, 1, 2)], f"{scratch}/b") == []
    path = [(9, 1, 0)] + [(k, 1, k + 1) for k in range(4)]
    assert dist(spark, path, f"{scratch}/c") == [(k, k) for k in range(5)]
    assert compat(spark, path, f"{scratch}/d") == [(4, 4)]


def test_parallel_edges_and_negative_cycle(spark, scratch):
    assert dist(spark, [(0, 5, 1), (0, 2, 1), (1, 1, 0)], f"{scratch}/a") == [(0, 0), (1, 2)]
    assert dist(spark, [(0, -1, 0)], f"{scratch}/b") == [(0, -4)]
    with pytest.raises(ValueError, match="negative"):
        paths.relax(edges(spark, [(0, -1, 0)]), RoundStore(spark, f"{scratch}/c"), 0, None)


def test_overflow_raises(spark, scratch):
    with pytest.raises(Exception, match="overflow"):
        dist(spark, [(0, 9223372036854775806, 1), (1, 2, 2)], scratch)


def test_random_graphs_match_brute_force(spark, scratch):
    rnd = random.Random(7)
    triples = [(rnd.randrange(15), rnd.randrange(0, 9), rnd.randrange(15)) for _ in range(45)]
    for rounds in (1, 2, 4):
        assert dist(spark, triples, f"{scratch}/{rounds}", rounds) == brute(triples, rounds)
    assert dist(spark, triples, f"{scratch}/conv", None) == brute(triples, 60)


def test_resume_after_stop(spark, scratch):
    triples = [(k, 1, k + 1) for k in range(8)]
    with pytest.raises(StopRequested):
        paths.relax(edges(spark, triples), RoundStore(spark, scratch), 0, 4, stop_after=2)
    assert dist(spark, triples, scratch) == [(k, k) for k in range(5)]


def test_hops_and_frontier_report(spark, scratch):
    e = edges(spark, [(0, 7, 1), (1, 7, 2), (0, 1, 2), (2, None, 3)])
    hops = rows(paths.hop_counts(e, RoundStore(spark, f"{scratch}/h")))
    assert hops == [(0, 0), (1, 1), (2, 1), (3, 2)]
    store = RoundStore(spark, f"{scratch}/f")
    paths.relax(edges(spark, SMALL), store, 0, 4)
    report = rows(paths.frontier_report(store, 4))
    assert report[0] == (0, 1, 1) and report[1] == (1, 4, 3)


def test_incoming_edges_sorted_with_repeats(spark):
    e = edges(spark, [(3, 1, 9), (1, 5, 9), (1, 5, 9), (1, 2, 9), (2, None, 9)])
    (dst, incoming, n), = [tuple(r) for r in paths.incoming_edges(e).collect()]
    assert dst == 9 and n == 4 and [tuple(x) for x in incoming] == [(1, 2), (1, 5), (1, 5), (3, 1)]


def test_predecessors_form_a_shortest_path_tree(spark, scratch):
    rnd = random.Random(13)
    triples = [(rnd.randrange(25), rnd.randrange(0, 6), rnd.randrange(25)) for _ in range(90)]
    triples += [(0, 0, 1), (1, 0, 0)]
    state = paths.relax(edges(spark, triples), RoundStore(spark, scratch), 0, None, predecessors=True)
    got = {r.id: (r.distance, r.pred) for r in state.collect()}
    assert sorted((v, d) for v, (d, _) in got.items()) == brute(triples, 200)
    weight = {}
    for s, w, d in triples:
        weight[(s, d)] = min(w, weight.get((s, d), w))
    for v, (d, p) in got.items():
        if v == 0:
            assert p is None
            continue
        assert got[p][0] + weight[(p, v)] == d
        seen, x = set(), v
        while x != 0:
            assert x not in seen
            seen.add(x)
            x = got[x][1]


def test_small_negative_cycle_in_a_large_graph_fails_early(spark, scratch):
    path = [(k, 1, k + 1) for k in range(3000)]
    store = RoundStore(spark, f"{scratch}/cycle")
    with pytest.raises(ValueError, match="negative"):
        paths.relax(edges(spark, path + [(2, -5, 1)]), store, 0, None)
    assert store.latest_round() <= 40


def test_long_cheap_path_is_no_cycle(spark, scratch):
    triples = [(k, -1, k + 1) for k in range(40)] + [(0, 100, k) for k in range(2, 40)]
    state = paths.relax(edges(spark, triples), RoundStore(spark, scratch), 0, None)
    assert rows(paths.distances_of(state)) == [(k, -k) for k in range(41)]
