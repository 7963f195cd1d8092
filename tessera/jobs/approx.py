"""Estimates and models: sketch-based counts and quantiles, and low-rank factors.

Each job takes ``(spark, folder)`` and reads ``weighted_edges.parquet`` or
``matrix_entries.parquet`` from the folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.jobs.matrix import load_operands
from tessera.operators import matrix as mx
from tessera.operators import sketches
from tessera.operators.factorization import factorize
from tessera.session import read_table


def approx_distinct_vertices(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.distinct_vertices(read_table(spark, folder, "weighted_edges"))


def approx_out_degree_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.out_degree_quantiles(read_table(spark, folder, "weighted_edges"))


def approx_product_cell_count(spark: SparkSession, folder: str) -> DataFrame:
    m, n = load_operands(spark, folder)
    return sketches.product_cell_estimate(m, n)


def approx_product_value_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    m, n = load_operands(spark, folder)
    return sketches.value_quantiles(mx.multiply(m, n))


def low_rank_matrix_factorization(spark: SparkSession, folder: str, rank: int = 8) -> DataFrame:
    """Rank-8 row and column factors of the left operand M, as ``(side, idx, factors)``."""
    m, _ = load_operands(spark, folder)
    return factorize(m, rank=rank).factors()


def factorization_fit(spark: SparkSession, folder: str, rank: int = 8) -> DataFrame:
    """Each stored cell of M with the factor model's reconstruction of it."""
    m, _ = load_operands(spark, folder)
    model = factorize(m, rank=rank)
    return model.predict(mx.sum_cells(m)).select("i", "j", "v", F.col("prediction").cast("double").alias("prediction"))
