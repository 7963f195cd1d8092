"""Approximate counts and quantiles built on Spark's mergeable sketches.

- Distinct vertices: HyperLogLog++ (``approx_count_distinct``), partially
  aggregated per task so only small sketches cross the shuffle.
- Degree and value quantiles: ``percentile_approx`` (a Greenwald-Khanna style
  summary) with rank error 1/accuracy.
- Product cell count without materialising the product: for every shared
  index s, one HLL sketch (Apache DataSketches, ``hll_sketch_agg``) of the
  right operand's columns at s. Row i of the product stores the union of the
  column sets of its shared indices, so joining each left entry (i, s) to the
  sketch of s and merging per i (``hll_union_agg``) estimates the cells of row
  i; the estimates are summed. Sketches are bounded in size (2^lg_k registers)
  however many columns a hot shared index has, so the join moves at most one
  bounded sketch per left entry instead of every partial product.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.skew import heavy_keys, salted_join


def distinct_vertices(edges: DataFrame, rsd: float = 0.005) -> DataFrame:
    """``vertices_estimate``: distinct values among src and non-null dst."""
    ends = edges.select(F.col("src").alias("v")).unionByName(
        edges.where(F.col("dst").isNotNull()).select(F.col("dst").alias("v"))
    )
    return ends.agg(F.approx_count_distinct("v", rsd).cast("double").alias("vertices_estimate"))


def quantile_rows(values: DataFrame, column: str, qs: Sequence[float], name: str, accuracy: int = 10_000) -> DataFrame:
    """One row ``(q, <name>)`` per requested quantile of ``column``; null values when empty."""
    q_array = F.array(*[F.lit(float(q)) for q in qs])
    summary = values.agg(F.percentile_approx(column, q_array, accuracy).alias("vals"))
    paired = summary.select(
        F.arrays_zip(q_array.alias("q"), F.coalesce("vals", F.array_repeat(F.lit(None).cast(values.schema[column].dataType), len(qs))).alias("value")).alias("p")
    )
    return paired.select(F.explode("p").alias("p")).select(
        F.col("p.q").alias("q"), F.col("p.value").alias(name)
    )


def out_degree_quantiles(edges: DataFrame, qs: Sequence[float] = (0.5, 0.9, 0.99, 0.999)) -> DataFrame:
    """Quantiles of out-degree (edge rows per distinct src)."""
    degrees = edges.groupBy("src").agg(F.count(F.lit(1)).alias("out_degree"))
    return quantile_rows(degrees, "out_degree", qs, "out_degree")


def product_cell_estimate(m: DataFrame, n: DataFrame, lg_k: int = 15) -> DataFrame:
    """``cells_estimate``: distinct (i, j) of M x N, estimated from per-index sketches.

    Rows with common columns err alike, so errors don't average out; sketches of
    2^15 registers keep the standard error below 0.6 percent.
    """
    columns_at = n.groupBy(F.col("i").alias("s")).agg(F.hll_sketch_agg("j", lg_k).alias("sketch"))
    row_entries = m.select("i", F.col("j").alias("s")).distinct()
    per_row = (
        salted_join(row_entries, columns_at, "s", heavy_keys(row_entries, "s"), {}, ["i"], ["s"])
        .groupBy("i")
        .agg(F.hll_union_agg("sketch").alias("sketch"))
    )
    return per_row.agg(
        F.coalesce(F.sum(F.hll_sketch_estimate("sketch")), F.lit(0)).cast("double").alias("cells_estimate")
    )


def value_quantiles(cells: DataFrame, qs: Sequence[float] = (0.01, 0.25, 0.5, 0.75, 0.99)) -> DataFrame:
    """Quantiles of cell values; ``value`` is null when there are no cells."""
    return quantile_rows(cells, "v", qs, "value")
