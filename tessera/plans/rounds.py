"""Saved per-round state for iterative jobs.

Each round's state is written as Parquet under a job folder on shared storage,
then read back. Reading it back cuts the lineage, so the plan does not grow
with the number of rounds, and a stopped run can resume from the newest round
that finished. Progress is an append-only Parquet log of (round, path); a round
counts as done only once its log record exists, so a round whose write was cut
off is simply written again by the next attempt, to a folder of its own. The
record is written on a background thread while the next round runs, and is
awaited before the next save and before progress is read. Nothing is ever
deleted or overwritten.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Iterator

from pyspark import InheritableThread
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tessera.session import path_exists

_LOG_SCHEMA = "round int, path string, saved_at double"


class RoundStore:
    """Durable store of one iterative job's state, one Parquet folder per round."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.log_path = f"{self.root}/_rounds"
        self.attempt = uuid.uuid4().hex[:8]
        self.last_metrics: dict = {}
        self._pending: InheritableThread | None = None
        self._pending_error: BaseException | None = None

    def _record(self, round_no: int, path: str) -> None:
        try:
            record = self.spark.range(0, 1, 1, 1).select(
                F.lit(round_no).cast("int").alias("round"), F.lit(path).alias("path"), F.lit(time.time()).alias("saved_at")
            )
            record.write.mode("append").parquet(self.log_path)
        except BaseException as exc:
            self._pending_error = exc

    def flush(self) -> None:
        """Wait until the progress record of the last saved round is written."""
        if self._pending is not None:
            self._pending.join()
            self._pending = None
        if self._pending_error is not None:
            error, self._pending_error = self._pending_error, None
            raise error

    def _log(self) -> DataFrame | None:
        self.flush()
        if not path_exists(self.spark, self.log_path):
            return None
        return self.spark.read.schema(_LOG_SCHEMA).parquet(self.log_path)

    def completed(self) -> list[tuple[int, str]]:
        """(round, path) of every finished round, in round order; newest path per round."""
        log = self._log()
        if log is None:
            return []
        rows = log.groupBy("round").agg(F.max_by("path", "saved_at").alias("path")).orderBy("round").collect()
        return [(r["round"], r["path"]) for r in rows]

    def latest_round(self) -> int | None:
        done = self.completed()
        return done[-1][0] if done else None

    def load(self, round_no: int, schema: StructType | None = None) -> DataFrame:
        paths = dict(self.completed())
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(paths[round_no])

    def save(self, round_no: int, state: DataFrame, observe: dict[str, Column] | None = None) -> DataFrame:
        """Write the state of ``round_no``, record it, and return it read back.

        ``observe`` names aggregate expressions computed while the state is
        written (no extra pass); their values are left in ``last_metrics``.
        """
        path = f"{self.root}/round-{round_no:05d}-{self.attempt}"
        observation = None
        if observe:
            observation = Observation(f"round-{round_no}-{self.attempt}")
            state = state.observe(observation, *[c.alias(n) for n, c in observe.items()])
        state.write.parquet(path)
        back = self.spark.read.schema(state.schema).parquet(path)
        self.last_metrics = observation.get if observation is not None else {}
        # The round's record is written while the caller plans and runs the next
        # round; it is awaited before the next save and before progress is read.
        self.flush()
        self._pending = InheritableThread(target=self._record, args=(round_no, path))
        self._pending.start()
        return back

    def history(self, schema: StructType | None = None) -> Iterator[tuple[int, DataFrame]]:
        for round_no, _ in self.completed():
            yield round_no, self.load(round_no, schema)


class StopRequested(RuntimeError):
    """Raised by a job when asked to stop after a given round (used to exercise resume)."""
