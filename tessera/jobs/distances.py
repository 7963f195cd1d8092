"""Distance jobs over a folder holding ``weighted_edges.parquet``.

Edges are the rows with src, weight and dst all present; the source is vertex
0 unless given. Bounded jobs run four synchronous relaxation rounds; the
converged job relaxes until nothing improves. Per-round state lives in a
fresh folder under the session's checkpoint root; ``run_*`` functions take the
state folder explicitly so a restarted run resumes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.formatting import pair_tuple_line
from tessera.operators import paths
from tessera.plans.rounds import RoundStore
from tessera.session import new_workspace, read_table
from tessera.sources import readers

_EDGES = """e AS (SELECT src, weight, dst FROM weighted_edges
      WHERE src IS NOT NULL AND weight IS NOT NULL AND dst IS NOT NULL)"""


def _walk(rounds: int) -> str:
    return f"""walk(id, distance, hop) AS (
  SELECT CAST(0 AS BIGINT), CAST(0 AS BIGINT), 0
  UNION
  SELECT e.dst, w.distance + e.weight, w.hop + 1 FROM walk w JOIN e ON e.src = w.id WHERE w.hop < {rounds})"""


SOURCE_DISTANCES_SQL = f"""WITH RECURSIVE {_EDGES}, {_walk(4)}
SELECT id, min(distance) AS distance FROM walk GROUP BY id"""

RELAX_ROUND_SQL = f"""WITH RECURSIVE {_EDGES}, {_walk(1)}
SELECT id, min(distance) AS distance FROM walk GROUP BY id"""

COMPAT_SQL = f"""WITH RECURSIVE {_EDGES}, {_walk(4)},
alive(id, hop) AS (
  SELECT DISTINCT dst, 0 FROM e
  UNION
  SELECT e.dst, a.hop + 1 FROM alive a JOIN e ON e.src = a.id WHERE a.hop < 4)
SELECT id, min(distance) AS distance FROM walk
WHERE id IN (SELECT id FROM alive WHERE hop = 4) AND EXISTS (SELECT 1 FROM e WHERE dst = 0)
GROUP BY id"""

EDGE_ENDPOINTS_SQL = f"""WITH RECURSIVE {_EDGES}, {_walk(4)},
d AS (SELECT id, min(distance) AS distance FROM walk GROUP BY id)
SELECT e.src, e.weight, e.dst, a.distance AS src_distance, b.distance AS dst_distance
FROM e JOIN d a ON a.id = e.src JOIN d b ON b.id = e.dst"""

INCOMING_EDGES_SQL = f"""WITH {_EDGES}
SELECT dst, list_sort(list({{'src': src, 'weight': weight}})) AS incoming, count(*) AS edges
FROM e GROUP BY dst"""

DISTANCE_SUMMARY_SQL = f"""WITH RECURSIVE {_EDGES}, {_walk(4)},
d AS (SELECT id, min(distance) AS distance FROM walk GROUP BY id)
SELECT count(*) AS reached, max(distance) AS max_distance, sum(distance) AS total_distance FROM d"""

FORMAT_TUPLES_SQL = f"""WITH RECURSIVE {_EDGES}, {_walk(4)},
d AS (SELECT id, min(distance) AS distance FROM walk GROUP BY id)
SELECT id, '(' || id || ',' || distance || ')' AS line FROM d ORDER BY id"""

FRONTIER_SQL = f"""WITH RECURSIVE {_EDGES}, {_walk(4)},
rounds AS (SELECT CAST(r AS INTEGER) AS r FROM range(0, 5) t(r)),
d AS (SELECT r, id, min(distance) AS distance FROM walk JOIN rounds ON hop <= r GROUP BY r, id)
SELECT cur.r AS round, count(*) AS reached,
       count(*) FILTER (WHERE prev.distance IS NULL OR cur.distance < prev.distance) AS improved
FROM d cur LEFT JOIN d prev ON prev.id = cur.id AND prev.r = cur.r - 1
GROUP BY cur.r"""

HOP_DISTANCES_SQL = """WITH RECURSIVE e AS (SELECT DISTINCT src, dst FROM weighted_edges WHERE src IS NOT NULL AND dst IS NOT NULL),
bfs(id, hops) USING KEY (id) AS (
  SELECT CAST(0 AS BIGINT), 0
  UNION
  SELECT e.dst, min(b.hops) + 1 FROM bfs b JOIN e ON e.src = b.id
  WHERE NOT EXISTS (SELECT 1 FROM recurring.bfs r WHERE r.id = e.dst)
  GROUP BY e.dst)
SELECT id, CAST(hops AS INTEGER) AS hops FROM bfs"""

TOP_IN_DEGREE_SQL = """WITH c AS (SELECT dst AS id, count(*) AS in_edges FROM weighted_edges WHERE dst IS NOT NULL GROUP BY dst)
SELECT CAST(row_number() OVER (ORDER BY in_edges DESC, id) AS INTEGER) AS rank, id, in_edges
FROM c ORDER BY in_edges DESC, id LIMIT 20"""


def edges(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "weighted_edges")


def run_distances(
    spark: SparkSession, edge_rows: DataFrame, state_dir: str, source: int = 0, rounds: int | None = 4,
    stop_after: int | None = None,
) -> DataFrame:
    """``(id, distance)`` of reached vertices, sorted by id; state saved under ``state_dir``."""
    state = paths.relax(edge_rows, RoundStore(spark, state_dir), source=source, rounds=rounds, stop_after=stop_after)
    return paths.distances_of(state).orderBy("id")


def source_distances_from_file(
    spark: SparkSession, edges_path: str, state_dir: str, source: int = 0, rounds: int | None = 4
) -> DataFrame:
    """Whole distance job from ``src,weight,dst`` text files read with a fixed schema."""
    return run_distances(spark, readers.read_weighted_edges(spark, edges_path), state_dir, source, rounds)


def source_distances(spark: SparkSession, folder: str) -> DataFrame:
    return run_distances(spark, edges(spark, folder), new_workspace(spark, "distances"), rounds=4)


def relax_distances_round(spark: SparkSession, folder: str) -> DataFrame:
    return run_distances(spark, edges(spark, folder), new_workspace(spark, "distances"), rounds=1)


def source_distances_converged(spark: SparkSession, folder: str) -> DataFrame:
    return run_distances(spark, edges(spark, folder), new_workspace(spark, "distances"), rounds=None)


def compat_distances_of(spark: SparkSession, edge_rows: DataFrame, source: int = 0, rounds: int = 4) -> DataFrame:
    """Bounded distances that keep only vertices surviving destination-seeded rounds."""
    work = new_workspace(spark, "compat")
    reached = paths.distances_of(paths.relax(edge_rows, RoundStore(spark, f"{work}/distances"), source, rounds))
    store = RoundStore(spark, f"{work}/survivors")
    survivors = paths.reach_sets(edge_rows, store, rounds)
    heads = store.load(0)
    return paths.compat_distances(reached, heads, survivors, source)


def source_distances_compat(spark: SparkSession, folder: str) -> DataFrame:
    return compat_distances_of(spark, edges(spark, folder))


def bounded(spark: SparkSession, folder: str) -> DataFrame:
    return paths.distances_of(paths.relax(edges(spark, folder), RoundStore(spark, new_workspace(spark, "distances")), 0, 4))


def edge_endpoint_distances(spark: SparkSession, folder: str) -> DataFrame:
    return paths.edge_distances(edges(spark, folder), bounded(spark, folder))


def incoming_edges(spark: SparkSession, folder: str) -> DataFrame:
    return paths.incoming_edges(edges(spark, folder))


def hop_distances(spark: SparkSession, folder: str) -> DataFrame:
    return paths.hop_counts(edges(spark, folder), RoundStore(spark, new_workspace(spark, "hops")))


def distance_summary(spark: SparkSession, folder: str) -> DataFrame:
    return bounded(spark, folder).agg(
        F.count(F.lit(1)).alias("reached"),
        F.max("distance").alias("max_distance"),
        F.sum("distance").alias("total_distance"),
    )


def format_distance_tuples(spark: SparkSession, folder: str) -> DataFrame:
    return bounded(spark, folder).orderBy("id").select("id", pair_tuple_line(F.col("id"), F.col("distance")).alias("line"))


def distance_frontier_by_round(spark: SparkSession, folder: str) -> DataFrame:
    store = RoundStore(spark, new_workspace(spark, "distances"))
    paths.relax(edges(spark, folder), store, 0, 4)
    return paths.frontier_report(store, 4)


def shortest_path_predecessors(spark: SparkSession, folder: str) -> DataFrame:
    """Converged distances from vertex 0 with each vertex's predecessor on a least-cost walk.

    ``(id, distance, predecessor)``; the predecessor is null for vertex 0.
    Following predecessors from any vertex rebuilds a least-cost walk from 0.
    """
    store = RoundStore(spark, new_workspace(spark, "predecessors"))
    state = paths.relax(edges(spark, folder), store, 0, None, predecessors=True)
    return state.select("id", "distance", F.col("pred").alias("predecessor"))


def top_in_degree_vertices(spark: SparkSession, folder: str) -> DataFrame:
    return paths.top_in_degree(edges(spark, folder), 20)
