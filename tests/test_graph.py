"""Label propagation and undirected components: small golden case, rule cases, brute force, resume."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from conftest import rows
from tessera.jobs import graph as graph_jobs
from tessera.operators import components as cc
from tessera.plans.rounds import RoundStore, StopRequested

# Ten vertices, symmetric links: the classic small components example.
SMALL = [(0, [8, 9]), (1, [3, 4, 6]), (2, [4, 3]), (3, [2, 1]), (4, [2, 1]), (5, [6]), (6, [5, 7, 1]),
         (7, [6]), (8, [0]), (9, [0])]


def adjacency(spark, lines):
    return spark.createDataFrame(lines, "id long, neighbors array<long>")


def sizes(spark, lines, rounds=5, scratch=None):
    store = RoundStore(spark, scratch)
    return rows(cc.component_sizes(cc.labels_of(cc.propagate(adjacency(spark, lines), store, rounds))))


def brute_labels(lines, rounds):
    """Smallest seeded id reaching each vertex within ``rounds`` directed hops."""
    out = defaultdict(set)
    for u, ns in lines:
        out[u].update(ns)
    seeds = {u for u, _ in lines}
    vertices = seeds | {n for _, ns in lines for n in ns}
    label = {}
    for v in vertices:
        best = None
        for s in seeds:
            frontier, seen = {s}, {s}
            for _ in range(rounds if rounds is not None else len(vertices)):
                frontier = {n for f in frontier for n in out[f]} - seen
                seen |= frontier
            if v in seen and (best is None or s < best):
                best = s
        label[v] = best
    return label


def test_small_graph_sizes(spark, scratch):
    assert sizes(spark, SMALL, scratch=scratch) == [(0, 3), (1, 7)]


@pytest.mark.parametrize(
    "lines, rounds, expected",
    [
        ([(k, [k - 1, k + 1] if 0 < k < 7 else ([1] if k == 0 else [6])) for k in range(8)], 5, [(0, 6), (1, 1), (2, 1)]),
        ([(k, [k - 1, k + 1] if 0 < k < 7 else ([1] if k == 0 else [6])) for k in range(8)], None, [(0, 8)]),
        ([(1, [0]), (0, [])], 5, [(0, 1), (1, 1)]),
        ([(5, [1])], 5, [(5, 2)]),
        ([(4, [])], 5, [(4, 1)]),
        ([(0, [5]), (5, [6]), (5, [7])], 5, [(0, 4)]),
    ],
)
def test_rule_cases(spark, scratch, lines, rounds, expected):
    assert sizes(spark, lines, rounds, scratch) == expected


def test_random_graphs_match_bounded_search(spark, scratch):
    rnd = random.Random(3)
    lines = [(rnd.randrange(30), [rnd.randrange(40) for _ in range(rnd.randrange(0, 3))]) for _ in range(35)]
    for rounds in (1, 3, None):
        store = RoundStore(spark, f"{scratch}/r{rounds}")
        got = dict(rows(cc.labels_of(cc.propagate(adjacency(spark, lines), store, rounds))))
        assert got == brute_labels(lines, rounds)


def test_resume_after_stop_gives_same_labels(spark, scratch):
    rnd = random.Random(5)
    lines = [(k, [k + 1]) for k in range(12)] + [(rnd.randrange(12), [rnd.randrange(12)]) for _ in range(5)]
    adj = adjacency(spark, lines)
    with pytest.raises(StopRequested):
        cc.propagate(adj, RoundStore(spark, f"{scratch}/a"), 5, stop_after=2)
    assert RoundStore(spark, f"{scratch}/a").latest_round() == 2
    resumed = rows(cc.labels_of(cc.propagate(adj, RoundStore(spark, f"{scratch}/a"), 5)))
    fresh = rows(cc.labels_of(cc.propagate(adj, RoundStore(spark, f"{scratch}/b"), 5)))
    assert resumed == fresh


def test_snapshot_state_holds_merged_neighbours(spark, scratch):
    lines = [(0, [5]), (5, [6, 6]), (5, [7])]
    snap = {r.id: (r.component, r.neighbors) for r in graph_jobs.run_snapshots(spark, adjacency(spark, lines), scratch).collect()}
    assert snap == {0: (0, [5]), 5: (0, [6, 7]), 6: (0, None), 7: (0, None)}


def test_candidates_and_edges_keep_repeats(spark):
    adj = adjacency(spark, [(1, [2, 2]), (1, [2]), (3, [])])
    assert cc.adjacency_to_edges(adj).count() == 3
    assert rows(cc.label_candidates(adj)) == [(1, 1), (2, 1), (2, 1), (2, 1), (3, 3)]


def test_degrees_links_and_list_only(spark):
    adj = adjacency(spark, [(1, [2, 2, 3]), (2, [1]), (2, [2]), (4, [])])
    assert rows(cc.vertex_degrees(adj)) == [(1, 2, 1), (2, 2, 2), (3, 0, 1), (4, 0, 0)]
    assert rows(cc.asymmetric_links(adj)) == [(1, 3)]
    assert rows(cc.list_only_vertices(adj)) == [(3, 1)]
    assert rows(cc.merged_adjacency(adj)) == [(1, [2, 3]), (2, [1, 2]), (4, [])]


def union_find(pairs, vertices):
    parent = {v: v for v in vertices}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {v: find(v) for v in vertices}


def test_snapshot_job_resumes_from_saved_state(spark, scratch):
    lines = [(k, [k + 1, k + 3]) for k in range(20)] + [(30, [2]), (31, [])]
    adj = adjacency(spark, lines)
    with pytest.raises(StopRequested):
        graph_jobs.run_snapshots(spark, adj, f"{scratch}/a", stop_after=2)
    resumed = rows(graph_jobs.run_snapshots(spark, adj, f"{scratch}/a"))
    fresh = rows(graph_jobs.run_snapshots(spark, adj, f"{scratch}/b"))
    assert resumed == fresh
    assert RoundStore(spark, f"{scratch}/a").latest_round() == 5
