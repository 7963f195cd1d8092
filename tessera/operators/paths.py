"""Least-cost distances from a source vertex over weighted directed edges.

Edges are ``(src, weight, dst)`` rows with the weight in the middle; repeats,
parallel edges and self-loops are all kept. ``distance_k(v)`` is the least total
weight of a walk of 1..k edges from the source to v, and for the source itself
the smaller of 0 and that. With a bounded k a cheaper path of more edges is not
used; with ``rounds=None`` relaxation runs until nothing improves (Bellman-Ford)
and a reachable negative cycle is an error.

Each round relaxes only the out-edges of vertices whose distance dropped in
the previous round; offers from the others were applied already, so the result
is that of a full synchronous round. The frontier is small next to the edge
table, and adaptive execution broadcasts it when its measured size allows.
State is saved per round (``tessera.plans.rounds``), cutting the lineage and
letting a stopped run resume. Sums are checked: an overflow raises instead of
wrapping, whatever the session's ANSI setting.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tessera.operators.skew import dealt, heavy_keys, heavy_keys_of, join_dealt, salted_join
from tessera.plans.rounds import RoundStore, StopRequested
from tessera.session import checkpoint_root

STATE_SCHEMA = "id long, distance long, changed int"
# Rounds before the first search for a negative cycle; each later one waits twice as long.
CYCLE_CHECK = 16


def clean_edges(edges: DataFrame) -> DataFrame:
    """Edges with src, weight and dst all present."""
    return edges.where(
        F.col("src").isNotNull() & F.col("weight").isNotNull() & F.col("dst").isNotNull()
    ).select("src", "weight", "dst")


def checked_sum(a: Column, b: Column) -> Column:
    """a + b for longs, raising on overflow instead of wrapping."""
    total = F.try_add(a, b)
    return F.when(a.isNotNull() & b.isNotNull() & total.isNull(), F.raise_error(
        F.lit("distance overflow: a path cost does not fit in a 64-bit integer")
    ).cast("long")).otherwise(total)


def seed_distances(edges: DataFrame, source: int = 0, predecessors: bool = False) -> DataFrame:
    """The seed state: only the source, at distance 0 (other vertices are unreached)."""
    spark = edges.sparkSession
    if predecessors:
        return spark.createDataFrame([(source, 0, 0, None)], STATE_SCHEMA + ", pred long")
    return spark.createDataFrame([(source, 0, 0)], STATE_SCHEMA)


def relax_offers(
    edges: DataFrame, frontier: DataFrame, hot_tails: dict, with_tail: bool = False
) -> DataFrame:
    """Cheapest offer per head vertex from the frontier's out-edges.

    ``edges`` are dealt by ``src`` with ``hot_tails``, the tails with a large share
    of them, which are split into sub-keys; the minimum per head is partially aggregated before its shuffle.
    With ``with_tail`` the offer also names its edge's tail (``via``; the
    smaller tail among equal offers).
    """
    reached = frontier.select(F.col("id").alias("src"), F.col("distance").alias("d"))
    priced = join_dealt(edges, reached, "src", hot_tails).select(
        "dst", "src", checked_sum(F.col("d"), F.col("weight")).alias("total")
    )
    if with_tail:
        best = priced.groupBy(F.col("dst").alias("id")).agg(F.min(F.struct("total", "src")).alias("o"))
        return best.select("id", F.col("o.total").alias("offer"), F.col("o.src").alias("via"))
    return priced.groupBy(F.col("dst").alias("id")).agg(F.min("total").alias("offer"))


def apply_offers(state: DataFrame, offers: DataFrame, round_no: int) -> DataFrame:
    """Keep the smaller of current distance and offer; mark decreases with the round.

    When the state carries ``pred`` and the offers carry ``via``, a decrease
    also records the offering edge's tail as the vertex's predecessor.
    """
    merged = state.join(offers, "id", "full_outer")
    improved = F.col("offer").isNotNull() & (
        F.col("distance").isNull() | (F.col("offer") < F.col("distance"))
    )
    columns = [
        "id",
        F.when(improved, F.col("offer")).otherwise(F.col("distance")).alias("distance"),
        F.when(improved, F.lit(round_no)).otherwise(F.col("changed")).alias("changed"),
    ]
    if "pred" in state.columns and "via" in offers.columns:
        columns.append(F.when(improved, F.col("via")).otherwise(F.col("pred")).alias("pred"))
    return merged.select(*columns)


def relax(
    edges: DataFrame,
    store: RoundStore,
    source: int = 0,
    rounds: int | None = 4,
    stop_after: int | None = None,
    hops_per_save: int = 1,
    predecessors: bool = False,
) -> DataFrame:
    """Distances after ``rounds`` synchronous relaxation rounds (None: until settled).

    Returns the saved state ``(id, distance, changed)``; every row is reached.
    With ``predecessors`` the state also holds ``pred``, the tail of the edge
    that gave each vertex its last decrease (null for the source). Every
    predecessor decreased strictly before its head did, so following ``pred``
    from any vertex ends at the source: the links form a shortest-path tree.
    With ``rounds=None`` only the fixpoint matters, so ``hops_per_save``
    relaxation rounds are planned together between two saves, which cuts the
    per-save cost while keeping each plan small.

    Predecessors also show a negative cycle while it is being walked: see
    :func:`has_cycle`. The search runs after 16 rounds, then 32, 64 and so on.
    """
    edges = clean_edges(edges)
    hot_tails = heavy_keys(edges, "src")
    graph = dealt(edges, "src", hot_tails, ["dst", "weight"]).persist(StorageLevel.MEMORY_AND_DISK)
    track = predecessors or rounds is None
    next_check = CYCLE_CHECK
    try:
        done = store.latest_round()
        if done is None:
            state = store.save(0, seed_distances(graph, source, track))
            done = 0
        else:
            state = store.load(done)
        settled = None
        while rounds is None or done < rounds:
            if stop_after is not None and done >= stop_after:
                raise StopRequested(f"stopped after round {done}")
            frontier = state.where(F.col("changed") == done)
            if rounds is None:
                if settled if settled is not None else frontier.isEmpty():
                    break
                if done >= next_check:
                    next_check = 2 * done
                    if has_cycle(state.where(F.col("changed") > done // 2)):
                        raise ValueError("a negative-weight cycle is reachable from the source")
            step = 1 if rounds is not None else max(1, hops_per_save)
            nxt = state.select("id", "distance", "changed", *(["pred"] if track else []))
            for hop in range(done, done + step):
                sending = nxt.where(F.col("changed") == hop)
                nxt = apply_offers(nxt, relax_offers(graph, sending, hot_tails, track), hop + 1)
            state = store.save(done + step, nxt, observe={"improved": F.count_if(F.col("changed") == done + step)})
            settled = store.last_metrics["improved"] == 0
            done += step
        return state if predecessors or not track else state.drop("pred")
    finally:
        store.flush()
        graph.unpersist()


def has_cycle(improved: DataFrame) -> bool:
    """True when the predecessors of recently improved vertices run in a circle.

    Distances that fall forever do so around a negative cycle, whose vertices
    all improve again on every lap and then name each other as predecessors.
    Each step doubles the length of the predecessor chains looked at and drops
    vertices whose chain leaves the set. A chain longer than the set is a circle.
    """
    checkpoint_root(improved.sparkSession)
    chains = improved.where(F.col("pred").isNotNull()).select("id", "pred").checkpoint()
    left, length = chains.count(), 1
    while 0 < left >= length:
        onward = chains.select(F.col("id").alias("pred"), F.col("pred").alias("next"))
        chains = chains.join(onward, "pred").select("id", F.col("next").alias("pred")).checkpoint()
        length *= 2
        if chains.isEmpty():
            return False
    return left > 0


def distances_of(state: DataFrame) -> DataFrame:
    """``(id, distance)`` of reached vertices."""
    return state.where(F.col("distance").isNotNull()).select("id", "distance")


def reach_sets(edges: DataFrame, store: RoundStore, steps: int = 4) -> DataFrame:
    """V_steps where V_0 = edge heads and V_t = heads of edges leaving V_(t-1).

    This is the vertex set a job keeps when it seeds its state from edge
    destinations only and drops every vertex none of whose predecessors
    survived the previous round.
    """
    graph = clean_edges(edges).select("src", "dst").distinct().persist(StorageLevel.MEMORY_AND_DISK)
    try:
        done = store.latest_round()
        if done is None:
            current = store.save(0, graph.select(F.col("dst").alias("id")).distinct())
            done = 0
        else:
            current = store.load(done)
        while done < steps:
            nxt = (
                graph.join(current.select(F.col("id").alias("src")), "src", "left_semi")
                .select(F.col("dst").alias("id"))
                .distinct()
            )
            current = store.save(done + 1, nxt)
            done += 1
        return current
    finally:
        store.flush()
        graph.unpersist()


def compat_distances(distances: DataFrame, heads: DataFrame, survivors: DataFrame, source: int = 0) -> DataFrame:
    """Bounded distances restricted to surviving vertices, empty unless the source is an edge head.

    ``heads`` is V_0 (edge destinations) and ``survivors`` is V_k.
    """
    if heads.where(F.col("id") == source).isEmpty():
        return distances.select("id", "distance").limit(0)
    return distances.join(survivors, "id", "left_semi").select("id", "distance")


def edge_distances(edges: DataFrame, distances: DataFrame) -> DataFrame:
    """Each edge with the distances of both endpoints (both must be reached)."""
    d_src = distances.select(F.col("id").alias("src"), F.col("distance").alias("src_distance"))
    d_dst = distances.select(F.col("id").alias("dst"), F.col("distance").alias("dst_distance"))
    graph = clean_edges(edges)
    hot = heavy_keys_of(graph, ["src", "dst"])
    with_src = salted_join(graph, d_src, "src", hot["src"], {}, ["dst", "weight"], ["src_distance"])
    both = salted_join(with_src, d_dst, "dst", hot["dst"], {}, ["src", "weight"], ["dst_distance"])
    return both.select("src", "weight", "dst", "src_distance", "dst_distance")


def incoming_edges(edges: DataFrame) -> DataFrame:
    """Per head vertex: every ``(src, weight)`` leading into it, sorted, and their count."""
    return clean_edges(edges).groupBy("dst").agg(
        F.sort_array(F.collect_list(F.struct("src", "weight"))).alias("incoming"),
        F.count(F.lit(1)).alias("edges"),
    )


def hop_counts(edges: DataFrame, store: RoundStore, source: int = 0) -> DataFrame:
    """Breadth-first search: fewest edges from the source to every reachable vertex."""
    links = edges.where(F.col("src").isNotNull() & F.col("dst").isNotNull()).select("src", "dst")
    hot_tails = heavy_keys(links, "src")
    graph = dealt(links.distinct(), "src", hot_tails, ["dst"]).persist(StorageLevel.MEMORY_AND_DISK)
    spark = edges.sparkSession
    try:
        done = store.latest_round()
        if done is None:
            state = store.save(0, spark.createDataFrame([(source, 0)], "id long, hops int"))
            done = 0
        else:
            state = store.load(done)
        while True:
            # Read from the saved state, so each round is computed once.
            frontier = state.where(F.col("hops") == done).select(F.col("id").alias("src"))
            if frontier.isEmpty():
                return state
            reached = (
                join_dealt(graph, frontier, "src", hot_tails)
                .select(F.col("dst").alias("id"))
                .distinct()
                .join(state.select("id"), "id", "left_anti")
            )
            state = store.save(done + 1, state.unionByName(reached.withColumn("hops", F.lit(done + 1))))
            done += 1
    finally:
        store.flush()
        graph.unpersist()


def frontier_report(store: RoundStore, rounds: int) -> DataFrame:
    """Per round 0..rounds: reached vertices and vertices whose distance is new or lower."""
    parts = []
    for r in range(0, rounds + 1):
        state = store.load(r)
        parts.append(
            state.agg(
                F.count(F.lit(1)).alias("reached"),
                F.count_if(F.col("changed") == r).alias("improved"),
            ).select(F.lit(r).alias("round"), "reached", "improved")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def top_in_degree(edges: DataFrame, k: int = 20) -> DataFrame:
    """The k vertices with the most incoming edge rows, ties by smaller id."""
    counts = (
        edges.where(F.col("dst").isNotNull())
        .groupBy(F.col("dst").alias("id"))
        .agg(F.count(F.lit(1)).alias("in_edges"))
    )
    top = counts.orderBy(F.desc("in_edges"), "id").limit(k)
    w = Window.orderBy(F.desc("in_edges"), "id")
    return top.select(F.row_number().over(w).alias("rank"), "id", "in_edges")
