"""Adjacency-graph jobs over a folder holding ``adjacency.parquet``.

Label jobs keep their per-round state in a fresh folder under the session's
checkpoint root; the ``run_*`` functions take explicit input, state and output
locations so that a stopped run restarted with the same state folder resumes
from its newest saved round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import components as cc
from tessera.operators import connectivity
from tessera.plans.rounds import RoundStore
from tessera.plans.steps import Steps
from tessera.session import new_workspace, read_table
from tessera.sources import writers

_LINKS = """links AS (SELECT DISTINCT src, dst FROM (SELECT id AS src, unnest(neighbors) AS dst FROM adjacency)),
seeds AS (SELECT DISTINCT id FROM adjacency)"""


def _spread(rounds: int) -> str:
    return f"""spread(id, component, hop) AS (
  SELECT id, id, 0 FROM seeds
  UNION
  SELECT l.dst, s.component, s.hop + 1 FROM spread s JOIN links l ON l.src = s.id WHERE s.hop < {rounds})"""


ADJACENCY_TO_EDGES_SQL = "SELECT id AS src, unnest(neighbors) AS dst FROM adjacency"

MERGED_ADJACENCY_SQL = """SELECT id, list_sort(list_distinct(flatten(list(neighbors)))) AS neighbors
FROM adjacency GROUP BY id"""

LABEL_CANDIDATES_SQL = """SELECT id, id AS component FROM (SELECT DISTINCT id FROM adjacency)
UNION ALL SELECT unnest(neighbors) AS id, id AS component FROM adjacency"""

PROPAGATE_ROUND_SQL = f"""WITH RECURSIVE {_LINKS}, {_spread(1)}
SELECT id, min(component) AS component FROM spread GROUP BY id"""

COMPONENT_LABELS_SQL = f"""WITH RECURSIVE {_LINKS}, {_spread(5)}
SELECT id, min(component) AS component FROM spread GROUP BY id"""

COMPONENT_SIZES_SQL = f"""WITH RECURSIVE {_LINKS}, {_spread(5)},
labels AS (SELECT id, min(component) AS component FROM spread GROUP BY id)
SELECT component, count(*) AS size FROM labels GROUP BY component"""

LARGEST_COMPONENTS_SQL = f"""WITH RECURSIVE {_LINKS}, {_spread(5)},
labels AS (SELECT id, min(component) AS component FROM spread GROUP BY id),
sizes AS (SELECT component, count(*) AS size FROM labels GROUP BY component)
SELECT CAST(row_number() OVER (ORDER BY size DESC, component) AS INTEGER) AS rank, component, size
FROM sizes ORDER BY size DESC, component LIMIT 10"""

_REACH = f"""{_LINKS},
reach(id, component) AS (
  SELECT id, id FROM seeds
  UNION
  SELECT l.dst, r.component FROM reach r JOIN links l ON l.src = r.id)"""

CONVERGED_LABELS_SQL = f"""WITH RECURSIVE {_REACH}
SELECT id, min(component) AS component FROM reach GROUP BY id"""

CONVERGED_SIZES_SQL = f"""WITH RECURSIVE {_REACH},
labels AS (SELECT id, min(component) AS component FROM reach GROUP BY id)
SELECT component, count(*) AS size FROM labels GROUP BY component"""

LABEL_CHANGES_SQL = f"""WITH RECURSIVE {_LINKS}, {_spread(5)},
rounds AS (SELECT CAST(r AS INTEGER) AS r FROM range(0, 6) t(r)),
lab AS (SELECT r, id, min(component) AS c FROM spread JOIN rounds ON hop <= r GROUP BY r, id)
SELECT cur.r AS round,
       count(*) FILTER (WHERE prev.c IS NULL OR prev.c <> cur.c) AS changed,
       count(DISTINCT cur.c) AS labels
FROM lab cur LEFT JOIN lab prev ON prev.id = cur.id AND prev.r = cur.r - 1
WHERE cur.r >= 1 GROUP BY cur.r"""

SNAPSHOT_SQL = f"""WITH RECURSIVE {_LINKS}, {_spread(5)},
labels AS (SELECT id, min(component) AS component FROM spread GROUP BY id),
merged AS ({MERGED_ADJACENCY_SQL})
SELECT labels.id, labels.component, merged.neighbors FROM labels LEFT JOIN merged ON labels.id = merged.id"""

VERTEX_DEGREES_SQL = f"""WITH {_LINKS},
v AS (SELECT id FROM seeds UNION SELECT dst FROM links)
SELECT v.id,
       (SELECT count(*) FROM links WHERE src = v.id) AS out_degree,
       (SELECT count(*) FROM links WHERE dst = v.id) AS in_degree
FROM v"""

ASYMMETRIC_LINKS_SQL = f"""WITH {_LINKS}
SELECT a.src, a.dst FROM links a
WHERE a.src <> a.dst AND NOT EXISTS (SELECT 1 FROM links b WHERE b.src = a.dst AND b.dst = a.src)"""

LIST_ONLY_SQL = f"""WITH {_LINKS}
SELECT dst AS id, count(*) AS listed_by FROM links
WHERE dst NOT IN (SELECT id FROM seeds) GROUP BY dst"""


def adjacency(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "adjacency")


def run_labels(
    spark: SparkSession, adj: DataFrame, state_dir: str, rounds: int | None = 5, stop_after: int | None = None
) -> DataFrame:
    """Minimum-label propagation with state saved under ``state_dir``; resumes if present."""
    state = cc.propagate(adj, RoundStore(spark, state_dir), rounds=rounds, stop_after=stop_after)
    return cc.labels_of(state)


def run_component_sizes(
    spark: SparkSession, adj: DataFrame, output_path: str, state_dir: str, rounds: int = 5,
    stop_after: int | None = None, mode: str = "errorifexists",
) -> DataFrame:
    """Whole components job: label rounds with saved state, then ``component<TAB>size`` lines sorted by label."""
    sizes = cc.component_sizes(run_labels(spark, adj, state_dir, rounds, stop_after))
    writers.write_key_value(sizes.orderBy("component"), output_path, ["component"], "size", mode=mode)
    return sizes


def adjacency_to_edges(spark: SparkSession, folder: str) -> DataFrame:
    return cc.adjacency_to_edges(adjacency(spark, folder))


def merged_adjacency(spark: SparkSession, folder: str) -> DataFrame:
    return cc.merged_adjacency(adjacency(spark, folder))


def label_candidates(spark: SparkSession, folder: str) -> DataFrame:
    return cc.label_candidates(adjacency(spark, folder))


def propagate_labels_round(spark: SparkSession, folder: str) -> DataFrame:
    return run_labels(spark, adjacency(spark, folder), new_workspace(spark, "labels"), rounds=1)


def component_labels(spark: SparkSession, folder: str) -> DataFrame:
    return run_labels(spark, adjacency(spark, folder), new_workspace(spark, "labels"), rounds=5)


def component_sizes(spark: SparkSession, folder: str) -> DataFrame:
    work = new_workspace(spark, "component_sizes")
    return run_component_sizes(spark, adjacency(spark, folder), f"{work}/sizes", f"{work}/state")


def component_labels_converged(spark: SparkSession, folder: str) -> DataFrame:
    return run_labels(spark, adjacency(spark, folder), new_workspace(spark, "labels"), rounds=None)


def component_sizes_converged(spark: SparkSession, folder: str) -> DataFrame:
    return cc.component_sizes(component_labels_converged(spark, folder))


def largest_components(spark: SparkSession, folder: str) -> DataFrame:
    return cc.largest(cc.component_sizes(component_labels(spark, folder)), 10)


def label_changes_by_round(spark: SparkSession, folder: str) -> DataFrame:
    store = RoundStore(spark, new_workspace(spark, "labels"))
    cc.propagate(adjacency(spark, folder), store, rounds=5)
    return cc.label_changes(store, 5)


def run_snapshots(
    spark: SparkSession, adj: DataFrame, state_dir: str, rounds: int = 5, stop_after: int | None = None
) -> DataFrame:
    """Label rounds whose saved state is the typed vertex record ``(id, component, neighbors)``.

    A stopped run restarts from the newest complete snapshot in ``state_dir``.
    """
    store = RoundStore(spark, state_dir)
    merged = Steps(spark, "neighbours").save(cc.merged_adjacency(adj))  # grouped once for all rounds
    widen = cc.with_neighbors(merged)
    state = cc.propagate(adj, store, rounds=rounds, stop_after=stop_after, extra_state=widen)
    return state.select("id", "component", "neighbors")


def graph_state_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    return run_snapshots(spark, adjacency(spark, folder), new_workspace(spark, "snapshots"))


def undirected_components(spark: SparkSession, folder: str) -> DataFrame:
    adj = adjacency(spark, folder)
    pairs = cc.adjacency_to_edges(adj)
    vertices = adj.select("id").unionByName(pairs.select(F.col("dst").alias("id")))
    store = RoundStore(spark, new_workspace(spark, "undirected"))
    return connectivity.connected_components(pairs, vertices, store)


def undirected_component_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Vertices per connected component of the adjacency graph taken as undirected."""
    return cc.component_sizes(undirected_components(spark, folder))


def vertex_degrees(spark: SparkSession, folder: str) -> DataFrame:
    return cc.vertex_degrees(adjacency(spark, folder))


def asymmetric_links(spark: SparkSession, folder: str) -> DataFrame:
    return cc.asymmetric_links(adjacency(spark, folder))


def list_only_vertices(spark: SparkSession, folder: str) -> DataFrame:
    return cc.list_only_vertices(adjacency(spark, folder))
