"""Streaming jobs replayed over a folder's tables, run until their input is consumed.

Each job streams a stored table as arriving data (``availableNow`` trigger),
keeps its state and progress in a fresh folder under the session's
checkpoint root, and returns its final table. The library functions in
:mod:`tessera.streaming` take explicit folders so that a restarted job resumes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera import schemas
from tessera.session import new_workspace, read_table
from tessera.streaming import edges as edge_streams
from tessera.streaming import graph as graph_streams
from tessera.streaming.product import incremental_product
from tessera.streaming.sources import stream_table

INGEST_SQL = """SELECT DISTINCT src, weight, dst, observed_at, ingested_at FROM weighted_edges
WHERE weight IS NOT NULL AND dst IS NOT NULL"""

CURRENT_WEIGHTS_SQL = """SELECT src, dst, weight, observed_at FROM (
  SELECT *, row_number() OVER (PARTITION BY src, dst ORDER BY observed_at DESC, ingested_at DESC, weight ASC) AS r
  FROM weighted_edges WHERE weight IS NOT NULL AND dst IS NOT NULL) WHERE r = 1"""

LATE_REPORT_SQL = """SELECT DISTINCT src, weight, dst, observed_at, ingested_at,
       CAST(floor((epoch_us(ingested_at) - epoch_us(observed_at)) / 1000000) AS BIGINT) AS delay_seconds
FROM weighted_edges WHERE epoch_us(ingested_at) - epoch_us(observed_at) > 3600000000"""

HOURLY_COUNTS_SQL = """WITH r AS (SELECT DISTINCT * FROM weighted_edges
           WHERE epoch_us(ingested_at) - epoch_us(observed_at) <= 7200000000)
SELECT to_timestamp(floor(epoch(observed_at) / 3600) * 3600) AS window_start, count(*) AS edges, sum(weight) AS total_weight
FROM r GROUP BY 1"""


def _edge_stream(spark: SparkSession, folder: str) -> DataFrame:
    return stream_table(spark, folder, "weighted_edges", schemas.EDGE_OBSERVATIONS)


def edge_stream_ingest(spark: SparkSession, folder: str) -> DataFrame:
    work = new_workspace(spark, "edge_ingest")
    return edge_streams.ingest_edges(_edge_stream(spark, folder), f"{work}/clean", f"{work}/quarantine", f"{work}/progress")


def current_edge_weights(spark: SparkSession, folder: str) -> DataFrame:
    work = new_workspace(spark, "edge_weights")
    return edge_streams.current_edge_weights(_edge_stream(spark, folder), f"{work}/table", f"{work}/progress")


def late_edge_report(spark: SparkSession, folder: str) -> DataFrame:
    return edge_streams.late_edges(read_table(spark, folder, "weighted_edges"), 3600)


def hourly_edge_counts(spark: SparkSession, folder: str) -> DataFrame:
    work = new_workspace(spark, "hourly_counts")
    return edge_streams.hourly_edge_counts(
        _edge_stream(spark, folder), read_table(spark, folder, "weighted_edges"),
        f"{work}/counts", f"{work}/late", f"{work}/progress",
    )


def streaming_source_distances(spark: SparkSession, folder: str) -> DataFrame:
    work = new_workspace(spark, "stream_distances")
    return graph_streams.streaming_distances(_edge_stream(spark, folder), f"{work}/state", f"{work}/progress")


def streaming_weak_components(spark: SparkSession, folder: str) -> DataFrame:
    work = new_workspace(spark, "stream_components")
    return graph_streams.streaming_components(_edge_stream(spark, folder), f"{work}/state", f"{work}/progress")


def product_incremental_refresh(spark: SparkSession, folder: str) -> DataFrame:
    work = new_workspace(spark, "incremental_product")
    stream = stream_table(spark, folder, "matrix_entries", schemas.MATRIX_ENTRIES)
    return incremental_product(stream, f"{work}/state", f"{work}/progress")
