"""Keep a sparse product current while matrix entries arrive in load batches.

For a batch of new entries dM and dN, with M and N the entries committed
before it, the product changes by

    dP = dM x N + M x dN + dM x dN

which only joins the new entries against the stored operands. Each batch
appends its operand entries as a delta version and merges dP into the keyed
product table, saved as the version for that batch id. A batch whose version
exists is skipped on replay, and operands are read from committed versions
only, so a restart neither loses nor double counts rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import matrix as mx
from tessera.plans.rounds import RoundStore
from tessera.streaming.sources import run_batches

_ENTRY = "matrix string, i long, j long, v double"
_CELL = "i long, j long, v double"


class IncrementalProduct:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.entries = RoundStore(spark, f"{root}/entries")
        self.product = RoundStore(spark, f"{root}/product")

    def _committed_entries(self, before: int) -> DataFrame | None:
        parts = [self.spark.read.schema(_ENTRY).parquet(p) for r, p in self.entries.completed() if r < before]
        return reduce(DataFrame.unionByName, parts) if parts else None

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        done = self.product.latest_round()
        if done is not None and done >= batch_id:
            return
        delta = batch.where(F.col("v").isNotNull()).select("matrix", "i", "j", "v")
        old = self._committed_entries(batch_id)
        dm, dn = mx.operands(delta)
        # A batch is small next to the stored operands and is broadcast by the
        # planner when it fits, so hot indices are not searched for per batch.
        plain = ({}, {})
        terms = [mx.partial_products(dm, dn, plain)]
        if old is not None:
            m, n = mx.operands(old)
            terms += [mx.partial_products(dm, n, plain), mx.partial_products(m, dn, plain)]
        change = reduce(DataFrame.unionByName, terms).groupBy("i", "j").agg(F.sum("v").alias("v"))
        current = self.cells()
        merged = change if current is None else current.unionByName(change).groupBy("i", "j").agg(F.sum("v").alias("v"))
        if self.entries.latest_round() != batch_id:
            self.entries.save(batch_id, delta)
            self.entries.flush()
        self.product.save(batch_id, merged.select("i", "j", (F.col("v") + F.lit(0.0)).alias("v")))
        self.product.flush()

    def cells(self) -> DataFrame | None:
        done = self.product.latest_round()
        return None if done is None else self.product.load(done)

    def result(self) -> DataFrame:
        current = self.cells()
        return current if current is not None else self.spark.createDataFrame([], _CELL)


def incremental_product(stream: DataFrame, root: str, checkpoint: str) -> DataFrame:
    job = IncrementalProduct(stream.sparkSession, root)
    run_batches(stream, job.handle, checkpoint)
    return job.result()
