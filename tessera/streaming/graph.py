"""Streaming graph jobs: distances and undirected components kept current as edges arrive.

Both keep their state as versions keyed by batch id (``RoundStore``) plus an
append-only edge table, so a restarted stream continues from the newest saved
version and a replayed batch is skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import connectivity
from tessera.operators.paths import CYCLE_CHECK, apply_offers, has_cycle, relax_offers
from tessera.operators.skew import dealt
from tessera.plans.rounds import RoundStore
from tessera.session import checkpoint_root, path_exists
from tessera.streaming.sources import run_batches


class StreamingDistances:
    """Least-cost distances from a source over every edge seen so far.

    Adding edges can only lower distances, so each batch starts from the
    saved distances: the new edges leaving reached vertices make offers, and
    every vertex that improves relaxes its out-edges (old and new) until
    nothing improves. Inner rounds cut lineage with ``checkpoint()``; the
    batch's final distances are saved as the version for that batch.
    A reachable negative cycle raises an error.
    """

    def __init__(self, spark: SparkSession, root: str, source: int = 0):
        self.spark = spark
        self.source = source
        self.store = RoundStore(spark, f"{root}/distances")
        self.edge_path = f"{root}/edges"
        checkpoint_root(spark)

    def edges(self) -> DataFrame | None:
        return self.spark.read.schema("src long, weight long, dst long").parquet(self.edge_path) if path_exists(self.spark, self.edge_path) else None

    def distances(self) -> DataFrame:
        done = self.store.latest_round()
        if done is None:
            return self.spark.createDataFrame([(self.source, 0, 0)], "id long, distance long, changed int")
        return self.store.load(done)

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        done = self.store.latest_round()
        if done is not None and done >= batch_id:
            return
        new = batch.where(F.col("weight").isNotNull() & F.col("dst").isNotNull()).select("src", "weight", "dst")
        new.write.mode("append").parquet(self.edge_path)
        graph = dealt(self.edges(), "src", {}, []).persist()
        none = F.lit(None).cast("long").alias("pred")
        state = self.distances().select("id", "distance", F.lit(0).alias("changed"), none)
        state = apply_offers(state, relax_offers(dealt(new, "src", {}, []), state, {}, True), 1).checkpoint()
        rounds, next_check = 1, CYCLE_CHECK
        while not state.where(F.col("changed") == rounds).isEmpty():
            if rounds >= next_check:
                next_check = 2 * rounds
                if has_cycle(state.where(F.col("changed") > rounds // 2)):
                    raise ValueError("a negative-weight cycle is reachable from the source")
            frontier = state.where(F.col("changed") == rounds)
            state = apply_offers(state, relax_offers(graph, frontier, {}, True), rounds + 1).checkpoint()
            rounds += 1
        graph.unpersist()
        self.store.save(batch_id, state.select("id", "distance", F.lit(0).alias("changed")))
        self.store.flush()

    def result(self) -> DataFrame:
        return self.distances().select("id", "distance")


def streaming_distances(stream: DataFrame, root: str, checkpoint: str, source: int = 0) -> DataFrame:
    job = StreamingDistances(stream.sparkSession, root, source)
    run_batches(stream, job.handle, checkpoint)
    return job.result()


class StreamingComponents:
    """Undirected components over every edge seen so far, merged batch by batch.

    The saved labels form a star per component (vertex -> smallest id). A
    batch only touches components that its edges reach: their stars plus the
    new edges are re-solved with large-star/small-star, and every other
    vertex keeps its label. The stars carry the same connectivity as the
    edges they summarise, so old edges are never re-read.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.store = RoundStore(spark, f"{root}/labels")

    def labels(self) -> DataFrame:
        done = self.store.latest_round()
        if done is None:
            return self.spark.createDataFrame([], "id long, component long")
        return self.store.load(done)

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        done = self.store.latest_round()
        if done is not None and done >= batch_id:
            return
        new = batch.where(F.col("dst").isNotNull()).select("src", "dst")
        labels = self.labels()
        ends = batch.select(F.col("src").alias("id")).unionByName(new.select(F.col("dst").alias("id"))).distinct()
        roots = labels.join(ends, "id", "left_semi").select("component").distinct()
        affected = labels.join(roots, "component", "left_semi")
        pairs = new.unionByName(affected.select(F.col("id").alias("src"), F.col("component").alias("dst")))
        vertices = ends.unionByName(affected.select("id"))
        solver = RoundStore(self.spark, f"{self.root}/solve-{batch_id:06d}")
        relabelled = connectivity.connected_components(pairs, vertices, solver)
        kept = labels.join(relabelled.select("id"), "id", "left_anti")
        self.store.save(batch_id, kept.unionByName(relabelled))
        self.store.flush()

    def result(self) -> DataFrame:
        return self.labels()


def streaming_components(stream: DataFrame, root: str, checkpoint: str) -> DataFrame:
    job = StreamingComponents(stream.sparkSession, root)
    run_batches(stream, job.handle, checkpoint)
    return job.result()
