"""Low-rank factorization of a sparse matrix with Spark ML's alternating least squares.

The stored entries ``(i, j, v)`` are the observed ratings of an explicit-feedback
ALS model: row i gets a factor vector r_i and column j a vector c_j so that
r_i . c_j approximates v. Repeated coordinates are added first (the matrix's
value at a coordinate is the sum of its entries). ALS partitions the row and
column factors into blocks and alternates distributed least-squares solves,
so the work is spread over the cluster; it checkpoints its factor RDDs every
``checkpoint_interval`` iterations into the session's checkpoint folder.
ALS needs 32-bit ids, so where an index of a side doesn't fit, that side's indices
are numbered first.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.matrix import sum_cells
from tessera.plans.steps import Steps

_GROUPS = 1 << 12


def _numbers(cells: DataFrame, side: str, steps: Steps) -> DataFrame:
    """``(side, number)``: a 32-bit number for each distinct index of one side, the index itself if all fit.

    Others are counted within groups by hash, so no task sees all of them.
    """
    index, group = F.col(side), F.pmod(F.xxhash64(side), F.lit(_GROUPS))
    ends = cells.agg(F.min(side).alias("low"), F.max(side).alias("high")).first()
    ids = cells.select(side).distinct()
    if ends["low"] is None or -(2**31) <= ends["low"] and ends["high"] < 2**31:
        return ids.withColumn("number", index.cast("int"))
    at = F.row_number().over(Window.partitionBy(group).orderBy(side)) - 1
    return steps.save(ids.withColumn("number", (at.cast("long") * _GROUPS + group - 2**31).cast("int")))


@dataclass
class Factorization:
    model: ALSModel
    rows: DataFrame
    columns: DataFrame

    def factors(self) -> DataFrame:
        """``(side, idx, factors)``: side 'row' or 'column', one vector per index seen."""
        named = lambda side, factors, numbers, index: factors.join(numbers, factors["id"] == numbers["number"]).select(
            F.lit(side).alias("side"), F.col(index).alias("idx"), F.col("features").alias("factors")
        )
        return named("row", self.model.userFactors, self.rows, "i").unionByName(
            named("column", self.model.itemFactors, self.columns, "j")
        )

    def predict(self, coordinates: DataFrame) -> DataFrame:
        """Adds ``prediction`` = r_i . c_j for each ``(i, j)`` row (NaN for unseen indices)."""
        keyed = coordinates.join(self.rows.withColumnRenamed("number", "_row"), "i", "left").join(
            self.columns.withColumnRenamed("number", "_col"), "j", "left"
        )
        seen = F.col("_row").isNotNull() & F.col("_col").isNotNull()
        found = self.model.transform(keyed.withColumn("_seen", seen).na.fill(0, ["_row", "_col"]))
        return found.select(
            *coordinates.columns, F.when(F.col("_seen"), F.col("prediction")).otherwise(F.lit(float("nan")).cast("float")).alias("prediction")
        )


def factorize(
    entries: DataFrame, rank: int = 8, reg: float = 0.05, iterations: int = 10, seed: int = 7,
    checkpoint_interval: int = 5,
) -> Factorization:
    """Fit row and column factors to the stored entries of one matrix."""
    steps = Steps(entries.sparkSession, "factorization")
    cells = steps.save(sum_cells(entries.where(F.col("v").isNotNull())))
    rows, columns = _numbers(cells, "i", steps), _numbers(cells, "j", steps)
    training = cells.join(rows.withColumnRenamed("number", "_row"), "i").join(columns.withColumnRenamed("number", "_col"), "j").select(
        "_row", "_col", F.col("v").cast("float").alias("v")
    )
    als = ALS(
        rank=rank, maxIter=iterations, regParam=reg, userCol="_row", itemCol="_col", ratingCol="v",
        coldStartStrategy="nan", seed=seed, checkpointInterval=checkpoint_interval,
    )
    return Factorization(als.fit(training), rows, columns)


def rmse(predictions: DataFrame, label: str = "v", prediction: str = "prediction") -> DataFrame:
    """Root mean squared error over rows with a prediction."""
    known = predictions.where(~F.isnan(prediction) & F.col(prediction).isNotNull())
    return known.agg(F.sqrt(F.avg(F.pow(F.col(label) - F.col(prediction), 2))).alias("rmse"))
