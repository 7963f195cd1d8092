"""Least squares with a stored sparse matrix, by conjugate gradients."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.operators.matrix import sum_cells
from tessera.plans.steps import Steps


def column_weights(entries: DataFrame, error: float = 1e-8) -> DataFrame:
    """``(j, weight)`` so that the weighted sum of each row comes as close to 1 as possible.

    ``entries`` has ``i``, ``j`` and ``v``; values at one place add up, and null ones
    don't count. The sum of squared differences is as small as it can be; among several
    such solutions it is the shortest.

    Columns are first brought to equal length, which takes far fewer steps where their
    lengths differ. The search runs from 0 and from a scattered start at once. If both end
    at the same weights, there is only one solution. If not, a search without
    scaling follows: from 0 it only moves by combinations of rows, so it finds the shortest.
    """
    steps = Steps(entries.sparkSession, "least-squares")
    cells = steps.save(sum_cells(entries.where("v is not null").select("i", "j", "v")))
    lengths = cells.groupBy("j").agg(F.sqrt(F.sum(F.col("v") * F.col("v"))).alias("length"))
    scales = steps.save(lengths.select("j", F.when(F.col("length") > 0, 1 / F.col("length")).otherwise(0.0).alias("scale")))
    even = steps.save(cells.join(scales, "j").select("i", "j", (F.col("v") * F.col("scale")).alias("v")))
    scattered = F.when(F.col("scale") > 0, F.pmod(F.xxhash64("j"), F.lit(2001)) / 1000 - 1).otherwise(0.0)
    found = _descend(even, scales, [F.lit(0.0), scattered], steps, error)
    seen = found.agg(F.sum(F.pow(F.col("x0") - F.col("x1"), 2)).alias("apart"), F.count("j").alias("columns")).first()
    if (seen["apart"] or 0.0) <= 1e-12 * seen["columns"]:
        return found.join(scales, "j").select("j", (F.col("x0") * F.col("scale")).alias("weight"))
    return _descend(cells, scales, [F.lit(0.0)], steps, error).select("j", F.col("x0").alias("weight"))


def _descend(cells: DataFrame, columns: DataFrame, starts: list[Column], steps: Steps, error: float) -> DataFrame:
    """``j`` and, for each of ``starts``, the weights ``x0``, ``x1`` and so on that a search from there ends at.

    A search ends when the slope has fallen to ``error`` of its first length. Vectors stay
    distributed, one row per column. A step is one job for all searches: their directions go
    through the matrix and back, and the sums that the next step needs are taken while the
    result is written.
    """
    every = range(len(starts))
    by_column = cells.repartition("j").persist(StorageLevel.MEMORY_AND_DISK)
    by_row = cells.repartition("i").persist(StorageLevel.MEMORY_AND_DISK)

    def there_and_back(state: DataFrame) -> DataFrame:
        """Adds ``w0`` and so on: the directions ``p0`` and so on, times the matrix and its transpose."""
        total = lambda k, name: F.sum(F.col("v") * F.col(f"{name}{k}"))
        fit = by_column.join(state.select("j", *[f"p{k}" for k in every]), "j").groupBy("i").agg(*[total(k, "p").alias(f"fit{k}") for k in every])
        back = by_row.join(fit, "i").groupBy("j").agg(*[total(k, "fit").alias(f"w{k}") for k in every])
        return state.join(back, "j")

    vectors = lambda k, x, r, p: [x.alias(f"x{k}"), r.alias(f"r{k}"), p.alias(f"p{k}")]
    try:
        begin = columns.select("j", *[start.alias(f"p{k}") for k, start in enumerate(starts)]).join(
            cells.groupBy("j").agg(F.sum("v").alias("b")), "j"
        )
        slope = lambda k: F.col("b") - F.col(f"w{k}")
        state, seen = steps.measure(
            there_and_back(begin).select("j", *[c for k in every for c in vectors(k, F.col(f"p{k}"), slope(k), slope(k))]),
            **{f"rr{k}": F.sum(F.col(f"r{k}") * F.col(f"r{k}")) for k in every},
        )
        first = [seen[f"rr{k}"] or 0.0 for k in every]
        length = list(first)
        while any(length[k] > error * error * first[k] for k in every):
            product = lambda k, a, b: F.sum(F.col(f"{a}{k}") * F.col(f"{b}{k}"))
            state, seen = steps.measure(
                there_and_back(state), **{f"{a}{b}{k}": product(k, a, b) for k in every for a, b in ("pw", "rr", "rw", "ww")}
            )
            moved = []
            for k in every:
                x, r, p, w = (F.col(f"{name}{k}") for name in "xrpw")
                pw, rr, rw, ww = (seen[f"{name}{k}"] for name in ("pw", "rr", "rw", "ww"))
                if length[k] <= error * error * first[k] or not pw:
                    length[k] = 0.0
                    moved += vectors(k, x, r, p)
                    continue
                step = rr / pw
                length[k] = max(rr - 2 * step * rw + step * step * ww, 0.0)
                left = r - step * w
                moved += vectors(k, x + step * p, left, left + length[k] / rr * p)
            state = state.select("j", *moved)
        return steps.save(state.select("j", *[f"x{k}" for k in every]))
    finally:
        by_column.unpersist()
        by_row.unpersist()
