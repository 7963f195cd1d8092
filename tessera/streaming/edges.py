"""Streaming jobs over edge observations ``(src, weight, dst, observed_at, ingested_at)``.

Observations arrive in ``ingested_at`` order; ``observed_at`` is their event
time. Rows can be replayed (exact copies) and some lack a weight or a head.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera import schemas
from tessera.plans.rounds import RoundStore
from tessera.session import path_exists
from tessera.streaming.sources import run_batches

COLUMNS = ["src", "weight", "dst", "observed_at", "ingested_at"]


def _read_or_none(spark: SparkSession, path: str, schema: str) -> DataFrame | None:
    return spark.read.schema(schema).parquet(path) if path_exists(spark, path) else None


def complete(rows: DataFrame) -> DataFrame:
    return rows.where(F.col("weight").isNotNull() & F.col("dst").isNotNull())


def incomplete(rows: DataFrame) -> DataFrame:
    return rows.where(F.col("weight").isNull() | F.col("dst").isNull())


class EdgeIngest:
    """Append-only clean edge table with replay removal and a quarantine of incomplete rows.

    The clean table is partitioned by ingestion day. A batch's rows are first
    de-duplicated, then anti-joined to the clean rows of the days the batch
    covers only (static partition pruning), so a replayed row is dropped
    whichever batch it arrives in, and replaying a whole batch after a restart
    adds nothing. The quarantine is de-duplicated the same way, nulls equal.
    """

    def __init__(self, spark: SparkSession, clean_path: str, quarantine_path: str):
        self.spark = spark
        self.clean_path = clean_path
        self.quarantine_path = quarantine_path

    def _append_new(self, rows: DataFrame, path: str, days: list) -> None:
        rows = rows.dropDuplicates(COLUMNS).withColumn("ingest_day", F.to_date("ingested_at"))
        existing = _read_or_none(self.spark, path, schemas.EDGE_OBSERVATIONS + ", ingest_day date")
        if existing is not None:
            seen = existing.where(F.col("ingest_day").isin(days))
            keys = [rows[c].eqNullSafe(seen[c]) for c in COLUMNS + ["ingest_day"]]
            cond = keys[0]
            for k in keys[1:]:
                cond = cond & k
            rows = rows.join(seen, cond, "left_anti")
        rows.write.mode("append").partitionBy("ingest_day").parquet(path)

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.select(*COLUMNS).persist()
        try:
            day_rows = batch.select(F.to_date("ingested_at").alias("d")).distinct().collect()
            days = [r["d"] for r in day_rows]
            if not days:
                return
            self._append_new(complete(batch), self.clean_path, days)
            self._append_new(incomplete(batch), self.quarantine_path, days)
        finally:
            batch.unpersist()

    def clean(self) -> DataFrame:
        rows = _read_or_none(self.spark, self.clean_path, schemas.EDGE_OBSERVATIONS + ", ingest_day date")
        return self.spark.createDataFrame([], schemas.EDGE_OBSERVATIONS) if rows is None else rows.select(*COLUMNS)


def ingest_edges(stream: DataFrame, clean_path: str, quarantine_path: str, checkpoint: str) -> DataFrame:
    """Run the ingest stream to the end of its input; return the clean edge table."""
    job = EdgeIngest(stream.sparkSession, clean_path, quarantine_path)
    run_batches(stream, job.handle, checkpoint)
    return job.clean()


def latest_per_pair(rows: DataFrame) -> DataFrame:
    """Per (src, dst): the row with the latest observed_at, then later ingested_at, then smaller weight."""
    order = F.struct(F.col("observed_at"), F.col("ingested_at"), (-F.col("weight")).alias("neg_weight"))
    return rows.groupBy("src", "dst").agg(
        F.max_by(F.struct("weight", "observed_at", "ingested_at"), order).alias("best")
    ).select("src", "dst", "best.weight", "best.observed_at", "best.ingested_at")


class CurrentWeights:
    """Keyed table of each (src, dst) pair's latest weight, merged batch by batch.

    Each version of the table is saved under the batch id; merging is a
    maximum over (observed_at, ingested_at, -weight), so it does not depend on
    arrival order and replaying a batch changes nothing.
    """

    def __init__(self, spark: SparkSession, table_path: str):
        self.spark = spark
        self.store = RoundStore(spark, table_path)

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        done = self.store.latest_round()
        if done is not None and done >= batch_id:
            return
        fresh = latest_per_pair(complete(batch).select(*COLUMNS))
        current = self.current_full()
        merged = fresh if current is None else latest_per_pair(current.unionByName(fresh))
        self.store.save(batch_id, merged)
        self.store.flush()

    def current_full(self) -> DataFrame | None:
        done = self.store.latest_round()
        return None if done is None else self.store.load(done)

    def table(self) -> DataFrame:
        full = self.current_full()
        if full is None:
            return self.spark.createDataFrame([], "src long, dst long, weight long, observed_at timestamp")
        return full.select("src", "dst", "weight", "observed_at")


def current_edge_weights(stream: DataFrame, table_path: str, checkpoint: str) -> DataFrame:
    job = CurrentWeights(stream.sparkSession, table_path)
    run_batches(stream, job.handle, checkpoint)
    return job.table()


def delay_seconds() -> F.Column:
    """Whole seconds from observation to arrival, rounded down."""
    return F.floor((F.unix_micros("ingested_at") - F.unix_micros("observed_at")) / F.lit(1_000_000)).cast("long")


def late_edges(rows: DataFrame, threshold_seconds: int = 3600) -> DataFrame:
    """Distinct observations that arrived more than ``threshold_seconds`` after being observed."""
    micros = F.unix_micros("ingested_at") - F.unix_micros("observed_at")
    return (
        rows.where(micros > F.lit(threshold_seconds * 1_000_000))
        .dropDuplicates(COLUMNS)
        .select(*COLUMNS, delay_seconds().alias("delay_seconds"))
    )


def hourly_counts(rows: DataFrame) -> DataFrame:
    """Per UTC hour of observed_at: rows and total non-null weight."""
    return rows.groupBy(F.window("observed_at", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("edges"), F.sum("weight").alias("total_weight")
    ).select(F.col("w.start").alias("window_start"), "edges", "total_weight")


def hourly_edge_counts(
    stream: DataFrame, source: DataFrame, output_path: str, late_path: str, checkpoint: str,
    late_after_seconds: int = 7200,
) -> DataFrame:
    """Hourly counts of on-time, de-duplicated observations; late rows go to a side table.

    A row is late when it arrives more than ``late_after_seconds`` after it was
    observed. The stream runs in append mode with a watermark of the same
    delay on observed_at, so an hour is emitted once no on-time row can still
    reach it (rows arrive in ingestion order). When the input ends, hours the
    watermark has not yet closed are completed from ``source``, the same rows
    read as a table, restricted to those hours.
    """
    spark = stream.sparkSession
    limit = F.lit(late_after_seconds * 1_000_000)
    lag = F.unix_micros("ingested_at") - F.unix_micros("observed_at")

    late_query = (
        stream.where(lag > limit).writeStream.format("parquet").option("path", late_path)
        .option("checkpointLocation", f"{checkpoint}/late").trigger(availableNow=True).start()
    )
    on_time = (
        stream.where(lag <= limit)
        .withWatermark("observed_at", f"{late_after_seconds} seconds")
        .dropDuplicates(COLUMNS)
    )
    counts = (
        on_time.groupBy(F.window("observed_at", "1 hour").alias("w"))
        .agg(F.count(F.lit(1)).alias("edges"), F.sum("weight").alias("total_weight"))
        .select(F.col("w.start").alias("window_start"), "edges", "total_weight")
    )
    count_query = (
        counts.writeStream.outputMode("append").format("parquet").option("path", output_path)
        .option("checkpointLocation", f"{checkpoint}/counts").trigger(availableNow=True).start()
    )
    late_query.awaitTermination()
    count_query.awaitTermination()

    emitted = spark.read.schema("window_start timestamp, edges long, total_weight long").parquet(output_path)
    closed_until = emitted.agg(F.max("window_start")).first()[0]
    rest = source.where(lag <= limit)
    if closed_until is not None:
        rest = rest.where(F.col("observed_at") >= F.lit(closed_until) + F.expr("INTERVAL 1 HOUR"))
    return emitted.unionByName(hourly_counts(rest.dropDuplicates(COLUMNS)))
