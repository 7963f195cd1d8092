"""Minimum-label propagation and adjacency-graph operators.

Graph model: an adjacency table ``(id, neighbors)`` lists, per line, a vertex
and the vertices it links to. A vertex may have several lines; they are
merged. Every list element is a vertex too, even without a line of its own.
Links are directed (``id -> element``) and are not made symmetric.

Label semantics: after k rounds a vertex holds the smallest *seeded* id (an id
with a line) that reaches it by a directed walk of 0..k links; a vertex seen
only inside lists never offers its own id.

Each round only vertices whose label changed in the previous round send offers
(a frontier). Offers from unchanged vertices were already applied, so the
result equals a full synchronous round while the join shrinks as labels
settle. State is saved per round (``tessera.plans.rounds``), which also cuts
the lineage.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tessera.operators.skew import dealt, heavy_keys, join_dealt
from tessera.plans.rounds import RoundStore, StopRequested

STATE_SCHEMA = "id long, component long, changed int"


def adjacency_to_edges(adjacency: DataFrame) -> DataFrame:
    """One ``(src, dst)`` row per listed neighbour; repeats kept, empty lists give nothing."""
    return adjacency.select(
        F.col("id").alias("src"), F.explode("neighbors").alias("dst")
    )


def links(adjacency: DataFrame) -> DataFrame:
    """Distinct directed links of the graph (repeated listings collapse)."""
    return adjacency_to_edges(adjacency).distinct()


def seed_labels(adjacency: DataFrame) -> DataFrame:
    """Each vertex with its own line, labelled with its own id."""
    return adjacency.select("id").distinct().select("id", F.col("id").alias("component"))


def label_candidates(adjacency: DataFrame) -> DataFrame:
    """One round's offers from the seed state: each seeded id's own label plus one
    ``(n, u)`` row per element n of every line of u (repeats counted)."""
    offers = adjacency.select(F.explode("neighbors").alias("id"), F.col("id").alias("component"))
    return seed_labels(adjacency).unionByName(offers)


def merged_adjacency(adjacency: DataFrame) -> DataFrame:
    """One row per id: the distinct elements of all its lines, ascending (empty if none).

    Elements are de-duplicated as ``(id, element)`` pairs before grouping, so
    the only arrays built are the result rows themselves.
    """
    pairs = adjacency.select("id", F.explode_outer("neighbors").alias("n")).distinct()
    return pairs.groupBy("id").agg(F.array_sort(F.collect_list("n")).alias("neighbors"))


def list_only_vertices(adjacency: DataFrame) -> DataFrame:
    """Elements that never have a line: ``(id, listed_by)`` = distinct ids listing them."""
    listed = links(adjacency).groupBy(F.col("dst").alias("id")).agg(F.count(F.lit(1)).alias("listed_by"))
    return listed.join(adjacency.select("id").distinct(), "id", "left_anti")


def vertex_degrees(adjacency: DataFrame) -> DataFrame:
    """Distinct out- and in-neighbours of every vertex (lines merged)."""
    lk = links(adjacency)
    out_deg = lk.groupBy(F.col("src").alias("id")).agg(F.count(F.lit(1)).alias("out_degree"))
    in_deg = lk.groupBy(F.col("dst").alias("id")).agg(F.count(F.lit(1)).alias("in_degree"))
    ids = adjacency.select("id").distinct()
    return (
        ids.join(out_deg, "id", "full_outer")
        .join(in_deg, "id", "full_outer")
        .select(
            "id",
            F.coalesce("out_degree", F.lit(0)).alias("out_degree"),
            F.coalesce("in_degree", F.lit(0)).alias("in_degree"),
        )
    )


def asymmetric_links(adjacency: DataFrame) -> DataFrame:
    """Links u -> n (u != n) whose reverse n -> u is listed by no line of n."""
    lk = links(adjacency).where(F.col("src") != F.col("dst"))
    reverse = lk.select(F.col("dst").alias("src"), F.col("src").alias("dst"))
    return lk.join(reverse, ["src", "dst"], "left_anti")


def _offers(link_table: DataFrame, frontier: DataFrame, hot_sources: dict) -> DataFrame:
    """Smallest label each vertex is offered by the frontier's out-links.

    ``link_table`` is dealt by ``src`` with ``hot_sources``, the vertices with very
    long lines, whose links are spread over sub-keys; the minimum per head is partially aggregated before
    its shuffle, so a head listed by many lines does not load one task either.
    """
    senders = frontier.select(F.col("id").alias("src"), "component")
    return (
        join_dealt(link_table, senders, "src", hot_sources)
        .groupBy(F.col("dst").alias("id"))
        .agg(F.min("component").alias("offer"))
    )


def _apply_round(state: DataFrame, offers: DataFrame, round_no: int) -> DataFrame:
    """Merge offers into the state; ``changed`` records the round of the last decrease."""
    merged = state.join(offers, "id", "full_outer")
    better = F.col("component").isNull() | (F.col("offer") < F.col("component"))
    improved = F.col("offer").isNotNull() & better
    return merged.select(
        "id",
        F.when(improved, F.col("offer")).otherwise(F.col("component")).alias("component"),
        F.when(improved, F.lit(round_no)).otherwise(F.col("changed")).alias("changed"),
    )


def propagate(
    adjacency: DataFrame,
    store: RoundStore,
    rounds: int | None = 5,
    stop_after: int | None = None,
    extra_state=None,
    hops_per_save: int = 1,
) -> DataFrame:
    """Run minimum-label propagation with per-round saved state.

    ``rounds=None`` runs until a round changes no label. The state table is
    ``(id, component, changed)`` where ``changed`` is the last round that
    lowered the label (0 for seeds). A run restarted on the same ``store``
    continues from its newest saved round. ``stop_after`` raises
    ``StopRequested`` once that round is saved (for exercising resume).
    ``extra_state(state) -> DataFrame`` may widen what is saved each round; the
    three state columns must stay in it. With ``rounds=None`` only the final
    labels matter, so ``hops_per_save`` rounds are planned together between
    two saves.
    """
    widen = extra_state or (lambda s: s)
    done = store.latest_round()
    if done is None:
        seeds = seed_labels(adjacency).withColumn("changed", F.lit(0))
        state = store.save(0, widen(seeds))
        done = 0
    else:
        state = store.load(done)
    hot_sources = heavy_keys(adjacency_to_edges(adjacency), "src")
    link_table = dealt(links(adjacency), "src", hot_sources, ["dst"]).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        settled = None
        while rounds is None or done < rounds:
            if stop_after is not None and done >= stop_after:
                raise StopRequested(f"stopped after round {done}")
            core = state.select("id", "component", "changed")
            frontier = core.where(F.col("changed") == done)
            if rounds is None and (settled if settled is not None else frontier.isEmpty()):
                break
            step = 1 if rounds is not None else max(1, hops_per_save)
            nxt = core
            for hop in range(done, done + step):
                sending = nxt.where(F.col("changed") == hop)
                nxt = _apply_round(nxt, _offers(link_table, sending, hot_sources), hop + 1)
            state = store.save(
                done + step, widen(nxt), observe={"changed": F.count_if(F.col("changed") == done + step)}
            )
            settled = store.last_metrics["changed"] == 0
            done += step
        return state
    finally:
        store.flush()
        link_table.unpersist()


def labels_of(state: DataFrame) -> DataFrame:
    return state.select("id", "component")


def component_sizes(labels: DataFrame) -> DataFrame:
    """Vertices per label."""
    return labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))


def largest(sizes: DataFrame, k: int = 10) -> DataFrame:
    """The k largest labels ranked by size, ties by smaller label."""
    top = sizes.orderBy(F.desc("size"), "component").limit(k)
    w = Window.orderBy(F.desc("size"), "component")
    return top.select(F.row_number().over(w).alias("rank"), "component", "size")


def label_changes(store: RoundStore, rounds: int) -> DataFrame:
    """Per round r in 1..rounds: vertices whose label changed and distinct labels held."""
    parts = []
    for r in range(1, rounds + 1):
        state = store.load(r)
        parts.append(
            state.agg(
                F.count_if(F.col("changed") == r).alias("changed"),
                F.count_distinct("component").alias("labels"),
            ).select(F.lit(r).alias("round"), "changed", "labels")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def with_neighbors(merged: DataFrame):
    """``extra_state`` hook that saves each vertex's merged neighbour list with its label."""

    def widen(state: DataFrame) -> DataFrame:
        return state.join(merged, "id", "left").select("id", "component", "changed", "neighbors")

    return widen
