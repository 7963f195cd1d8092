"""Streaming jobs: several landing files, replays, restarts, and equality with batch results."""

from __future__ import annotations

import datetime as dt

from conftest import rows
from tessera import schemas
from tessera.operators import matrix as mx
from tessera.streaming import edges as edge_streams
from tessera.streaming import graph as graph_streams
from tessera.streaming.product import incremental_product
from tessera.streaming.sources import stream_folder, stream_table

T0 = dt.datetime(2026, 10, 1, 0, 0)


def at(minutes):
    return T0 + dt.timedelta(minutes=minutes)


def land(spark, folder, batches, schema):
    """Write each batch of rows as its own Parquet file, in order."""
    for k, batch in enumerate(batches):
        spark.createDataFrame(batch, schema).coalesce(1).write.parquet(f"{folder}/batch-{k:03d}")


def edge_batches():
    a = (1, 5, 2, at(0), at(1))
    b = (2, 7, 3, at(10), at(12))
    late = (3, 1, 4, at(20), at(20 + 300))
    missing = (4, None, 5, at(30), at(31))
    return [[a, b, a], [b, late, missing], [late, (1, 2, 2, at(40), at(41)), (0, 1, 1, at(45), at(46))]]


def test_ingest_drops_replays_and_restarts(spark, scratch):
    schema = schemas.EDGE_OBSERVATIONS
    batches = edge_batches()
    land(spark, f"{scratch}/landing", batches[:2], schema)
    stream = lambda: stream_folder(spark, f"{scratch}/landing/*", schema, max_files_per_trigger=1)
    edge_streams.ingest_edges(stream(), f"{scratch}/clean", f"{scratch}/q", f"{scratch}/ckpt")
    spark.createDataFrame(batches[2], schema).coalesce(1).write.parquet(f"{scratch}/landing/batch-002")
    clean = edge_streams.ingest_edges(stream(), f"{scratch}/clean", f"{scratch}/q", f"{scratch}/ckpt")
    every = [r for b in batches for r in b]
    expected = sorted({r for r in every if r[1] is not None and r[2] is not None})
    assert rows(clean, *edge_streams.COLUMNS) == expected
    assert spark.read.parquet(f"{scratch}/q").count() == 1


def test_current_weights_latest_observation_wins(spark, scratch):
    schema = schemas.EDGE_OBSERVATIONS
    batches = [[(1, 9, 2, at(50), at(51))], [(1, 4, 2, at(10), at(200)), (1, 3, 2, at(50), at(51))]]
    land(spark, f"{scratch}/landing", batches, schema)
    stream = stream_folder(spark, f"{scratch}/landing/*", schema, max_files_per_trigger=1)
    table = edge_streams.current_edge_weights(stream, f"{scratch}/table", f"{scratch}/ckpt")
    assert rows(table) == [(1, 2, 3, at(50))]


def test_hourly_counts_close_hours_and_set_late_rows_aside(spark, scratch):
    schema = schemas.EDGE_OBSERVATIONS
    batches = [
        [(1, 1, 2, at(0), at(1)), (1, 1, 2, at(0), at(1)), (2, 2, 3, at(70), at(71))],
        [(3, 3, 4, at(200), at(201)), (4, 4, 5, at(5), at(300))],
        [(5, None, 6, at(400), at(401))],
    ]
    land(spark, f"{scratch}/landing", batches, schema)
    source = spark.read.schema(schema).parquet(f"{scratch}/landing/*")
    stream = stream_folder(spark, f"{scratch}/landing/*", schema, max_files_per_trigger=1)
    out = edge_streams.hourly_edge_counts(stream, source, f"{scratch}/out", f"{scratch}/late", f"{scratch}/ckpt")
    hour = lambda h: T0 + dt.timedelta(hours=h)
    assert rows(out) == [(hour(0), 1, 1), (hour(1), 1, 2), (hour(3), 1, 3), (hour(6), 1, None)]
    assert spark.read.parquet(f"{scratch}/late").count() == 1


def test_incremental_product_equals_batch_product(spark, scratch):
    schema = schemas.MATRIX_ENTRIES
    batches = [
        [("M", 0, 0, 1.0, at(0)), ("N", 0, 1, 2.0, at(0))],
        [("M", 1, 0, 3.0, at(60)), ("M", 0, 0, 1.0, at(60)), ("N", 0, 2, -1.0, at(60))],
        [("N", 0, 1, -4.0, at(120)), ("M", 2, 5, None, at(120)), ("N", 7, 7, 1.0, at(120))],
    ]
    land(spark, f"{scratch}/landing", batches, schema)
    stream = stream_folder(spark, f"{scratch}/landing/*", schema, max_files_per_trigger=1)
    got = rows(incremental_product(stream, f"{scratch}/state", f"{scratch}/ckpt"))
    everything = spark.createDataFrame([r for b in batches for r in b], schema)
    m, n = mx.operands(everything)
    assert got == rows(mx.multiply(m, n))
    assert len(got) == 4


def test_streaming_graph_jobs_match_batch(spark, scratch):
    schema = schemas.EDGE_OBSERVATIONS
    batches = [
        [(0, 5, 1, at(0), at(0)), (1, 1, 2, at(1), at(1))],
        [(0, 1, 3, at(2), at(2)), (3, 1, 1, at(3), at(3)), (7, 1, 8, at(4), at(4))],
        [(8, 1, 2, at(5), at(5)), (9, None, None, at(6), at(6))],
    ]
    land(spark, f"{scratch}/landing", batches, schema)
    make = lambda: stream_folder(spark, f"{scratch}/landing/*", schema, max_files_per_trigger=1)
    dist = rows(graph_streams.streaming_distances(make(), f"{scratch}/d", f"{scratch}/dc"))
    assert dist == [(0, 0), (1, 2), (2, 3), (3, 1)]
    comps = rows(graph_streams.streaming_components(make(), f"{scratch}/c", f"{scratch}/cc"))
    assert comps == [(0, 0), (1, 0), (2, 0), (3, 0), (7, 0), (8, 0), (9, 9)]


def test_a_table_of_several_files_is_streamed_whole(spark, scratch):
    kept = [row for batch in edge_batches() for row in batch if row[1] is not None]
    for name, observations in (("some", edge_batches()), ("none", [[(4, None, 5, at(30), at(31))]])):
        every = [row for batch in observations for row in batch]
        spark.createDataFrame(every, schemas.EDGE_OBSERVATIONS).repartition(3).write.parquet(f"{scratch}/{name}.parquet")
        stream = stream_table(spark, scratch, name, schemas.EDGE_OBSERVATIONS)
        clean = edge_streams.ingest_edges(stream, f"{scratch}/{name}-clean", f"{scratch}/{name}-bad", f"{scratch}/{name}-progress")
        assert rows(clean) == (sorted(set(kept)) if name == "some" else [])
