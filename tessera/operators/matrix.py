"""Sparse matrix operators on coordinate DataFrames ``(i long, j long, v double)``.

A matrix is a bag of stored entries; there is no stored shape. Repeated
coordinates all count (they add up), a product cell exists exactly when at
least one pair of entries meets on the shared index, and cells that sum to
zero are kept.

Scale notes
-----------
Repeated coordinates are summed on each operand first, which is exact by
distributivity and shrinks the join's inputs. The right operand's rows are packed
into arrays, so each left entry meets a few long rows instead of many short ones.
What they make travels to the task of its product row packed as before and is
multiplied and added there; a partial product takes two numbers in the shuffle, not
a row of its own. The number of tasks grows with the partial products, so a task's
memory doesn't.

A shared index with more partial products than an average shuffle partition is split
into as many sub-keys as it fills (:func:`hot_shared_indices`). The cells of a product
row that takes more than its share are dealt by row and column (:func:`_row_shares`).
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tessera.operators.skew import partition_share, salted_join
from tessera.schemas import require_columns

#: As many entries of one row of the right operand travel together.
_PACKED = 1024
#: Partial products that one task adds up at most, and as many as make another task worthwhile.
_MOST_TERMS, _FEW_TERMS = 2_000_000, 100_000


def operands(entries: DataFrame, left: str = "M", right: str = "N") -> tuple[DataFrame, DataFrame]:
    """Split a ``(matrix, i, j, v)`` table into its two operands.

    Rows with a null value take no part in a product; the matrix name is
    compared exactly as stored. Both filters reach the Parquet scan.
    """
    require_columns(entries, "matrix", "i", "j", "v")
    base = entries.where(F.col("v").isNotNull())
    pick = lambda name: base.where(F.col("matrix") == F.lit(name)).select("i", "j", "v")
    return pick(left), pick(right)


def sum_cells(entries: DataFrame, keys: tuple[str, ...] = ("i", "j")) -> DataFrame:
    """Add values that share a coordinate: one row per coordinate, zero sums kept."""
    return entries.groupBy(*keys).agg(F.sum("v").alias("v"))


def hot_shared_indices(m: DataFrame, n: DataFrame) -> tuple[dict, dict]:
    """Shared indices with more partial products than one shuffle partition's share, and their sub-keys.

    An index is split on the side with more entries and copied on the other.
    There are fewer such indices than shuffle partitions.
    """
    share = partition_share(m)
    fanout = shared_index_fanout(m, n).where("partial_products > 0")
    total = fanout.agg(F.sum("partial_products")).first()[0] or 0
    hot: tuple[dict, dict] = ({}, {})
    for row in fanout.where(F.col("partial_products") > share * total).collect():
        pieces = min(math.ceil(row["partial_products"] / (share * total)), max(row["m_entries"], row["n_entries"]))
        if pieces > 1:
            hot[row["m_entries"] < row["n_entries"]][row["s"]] = pieces
    return hot


def partial_products(
    m: DataFrame, n: DataFrame, hot: tuple[dict, dict] | None = None
) -> DataFrame:
    """Every term of the product: one row per (M entry, N entry) with M.j = N.i.

    Returns ``(i, shared, j, v)`` where v = M.v * N.v. Repeated entries pair as
    often as they occur. ``hot`` gives the hot shared indices of each side
    (found here when not given); they are joined as salted sub-keys.
    """
    hot_m, hot_n = hot if hot is not None else hot_shared_indices(m, n)
    left = m.select(F.col("i"), F.col("j").alias("shared"), F.col("v").alias("mv"))
    right = n.select(F.col("i").alias("shared"), F.col("j"), F.col("v").alias("nv"))
    joined = salted_join(left, right, "shared", hot_m, hot_n, ["i", "mv"], ["j", "nv"])
    return joined.select("i", "shared", "j", (F.col("mv") * F.col("nv")).alias("v"))


def _row_shares(m: DataFrame, n: DataFrame) -> tuple[int, list]:
    """How many tasks shall add up the product, and the rows of M that make twice a task's share or more."""
    lengths = n.groupBy(F.col("i").alias("j")).agg(F.count(F.lit(1)).alias("length"))
    terms = m.join(lengths, "j").groupBy("i").agg(F.sum("length").alias("terms"))
    seen = terms.agg(F.sum("terms").alias("total"), F.max("terms").alias("most")).first()
    total, most = seen["total"] or 0, seen["most"] or 0
    usual = round(1 / partition_share(m))
    tasks = max(1, min(usual, math.ceil(total / _FEW_TERMS)), math.ceil(total / _MOST_TERMS))
    if most * tasks < 2 * total or tasks == 1:
        return tasks, []
    return tasks, [row["i"] for row in terms.where(F.col("terms") * tasks >= 2 * total).where("i is not null").select("i").collect()]


def _packed(n: DataFrame) -> DataFrame:
    """``(shared, piece, js, vs)``: the rows of N as arrays of at most ``_PACKED`` entries."""
    at = F.row_number().over(Window.partitionBy("i").orderBy("j")) - 1
    pieces = n.withColumn("piece", F.floor(at / _PACKED)).groupBy("i", "piece").agg(F.collect_list(F.struct("j", "v")).alias("row"))
    return pieces.select(F.col("i").alias("shared"), "piece", F.col("row.j").alias("js"), F.col("row.v").alias("vs"))


def multiply(
    m: DataFrame, n: DataFrame, presum: bool = True, hot: tuple[dict, dict] | None = None
) -> DataFrame:
    """Sparse product M x N as ``(i, j, v)``; one row per cell at any partition count.

    With ``presum`` the repeated coordinates of each operand are added first
    (exact: a sum of products over repeats equals the product of the sums).
    Entries with a null value are ignored. Hot shared indices (``hot``, found
    here when not given) are split across tasks in the join.
    """
    m, n = m.where(F.col("v").isNotNull()), n.where(F.col("v").isNotNull())
    # Repeats may make an index look hotter than it is, which does no harm, and needn't be added up for it.
    hot_m, hot_n = hot if hot is not None else hot_shared_indices(m, n)
    if presum:
        m, n = sum_cells(m), sum_cells(n)
    tasks, long_rows = _row_shares(m, n)
    left = m.select("i", F.col("j").alias("shared"), F.col("v").alias("mv"))
    met = salted_join(left, _packed(n), "shared", hot_m, hot_n, ["i", "mv"], ["piece"]).select("i", "mv", "js", "vs")

    def added(rows: DataFrame) -> DataFrame:
        terms = rows.select("i", "mv", F.inline(F.arrays_zip("js", "vs")).alias("j", "nv"))
        return terms.groupBy("i", "j").agg((F.sum(F.col("mv") * F.col("nv")) + F.lit(0.0)).alias("v"))

    if not long_rows:
        return added(met.repartition(tasks, "i"))
    long = F.coalesce(F.col("i").isin(long_rows), F.lit(False))
    return added(met.where(~long).repartition(tasks, "i")).unionByName(added(met.where(long)))


def product_summary(product: DataFrame) -> DataFrame:
    """``(count_records, product_average)`` over stored cells; empty gives (0, null)."""
    return product.agg(
        F.count("i").alias("count_records"), F.avg("v").alias("product_average")
    )


def matrix_summary(entries: DataFrame) -> DataFrame:
    """Per matrix: row count (all rows) and mean of non-null values."""
    return entries.groupBy("matrix").agg(
        F.count(F.lit(1)).alias("count_records"), F.avg("v").alias("average")
    )


def sort_cells(cells: DataFrame) -> DataFrame:
    """Total order by row, then column (range-partitioned sort)."""
    return cells.orderBy("i", "j")


def tagged_union(m: DataFrame, n: DataFrame) -> DataFrame:
    """Stack both operands keyed by the shared index: tag 0 for M, 1 for N."""
    left = m.select(
        F.col("j").alias("shared"), F.lit(0).alias("tag"), F.col("i").alias("idx"), "v"
    )
    right = n.select(
        F.col("i").alias("shared"), F.lit(1).alias("tag"), F.col("j").alias("idx"), "v"
    )
    return left.unionByName(right)


def shared_index_fanout(m: DataFrame, n: DataFrame) -> DataFrame:
    """Per shared index: entries on each side and the partial products they yield."""
    left = m.groupBy(F.col("j").alias("s")).agg(F.count(F.lit(1)).alias("m_entries"))
    right = n.groupBy(F.col("i").alias("s")).agg(F.count(F.lit(1)).alias("n_entries"))
    both = left.join(right, "s", "full_outer")
    return both.select(
        "s",
        F.coalesce("m_entries", F.lit(0)).alias("m_entries"),
        F.coalesce("n_entries", F.lit(0)).alias("n_entries"),
    ).withColumn("partial_products", F.col("m_entries") * F.col("n_entries"))


def top_cells(cells: DataFrame, k: int = 100) -> DataFrame:
    """The k largest cells, ties by smaller i then j, ranked 1..k.

    ``orderBy().limit()`` plans as a per-partition top-k followed by one
    bounded merge, so only k rows per partition move.
    """
    top = cells.orderBy(F.desc("v"), "i", "j").limit(k)
    ranked = Window.orderBy(F.desc("v"), "i", "j")
    return top.select(F.row_number().over(ranked).alias("rank"), "i", "j", "v")


def gram(m: DataFrame) -> DataFrame:
    """Mᵀ·M as ``(a, b, v)``: for columns a and b, the sum over shared rows of M(i,a)·M(i,b)."""
    turned = m.select(F.col("j").alias("i"), F.col("i").alias("j"), "v")
    return multiply(turned, m).select(F.col("i").alias("a"), F.col("j").alias("b"), "v")


def similar_columns(m: DataFrame, most: int = 10) -> DataFrame:
    """For each column its ``most`` nearest by cosine: ``(j, rank, similar_j, cosine)``, ties by smaller column.

    Values at one place add up, and null ones don't count. Cosines are rounded to 9
    decimals and must be above 0. Only columns that meet in a row are compared, each
    pair once; a row that makes very many pairs is split over tasks.
    """
    cells = sum_cells(m.where(F.col("v").isNotNull())).where("v <> 0")
    lengths = cells.groupBy("j").agg(F.sqrt(F.sum(F.col("v") * F.col("v"))).alias("length"))
    turned = cells.select(F.col("j").alias("i"), F.col("i").alias("j"), "v")
    terms = partial_products(turned, cells).where("i < j")
    dots = terms.groupBy(F.col("i").alias("a"), F.col("j").alias("b")).agg(F.sum("v").alias("dot")).where("dot > 0")
    length = lambda of: lengths.select(F.col("j").alias(of), F.col("length").alias(f"length_{of}"))
    cosine = F.round(F.col("dot") / (F.col("length_a") * F.col("length_b")), 9).alias("cosine")
    pairs = dots.join(length("a"), "a").join(length("b"), "b").select("a", "b", cosine).where("cosine > 0")
    ways = F.array(F.struct(F.col("a").alias("j"), F.col("b").alias("similar_j")), F.struct(F.col("b").alias("j"), F.col("a").alias("similar_j")))
    order = Window.partitionBy("j").orderBy(F.desc("cosine"), "similar_j")
    ranked = pairs.select(F.inline(ways), "cosine").withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= most).select("j", "rank", "similar_j", "cosine")


def shape_stats(entries: DataFrame) -> DataFrame:
    """Per matrix: entries, null values, index ranges and distinct counts, repeated coordinates.

    Coordinates are first counted per (matrix, i, j) with a map-side combine,
    then a second aggregate per matrix folds those counts together.
    """
    per_coordinate = entries.groupBy("matrix", "i", "j").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("v").isNull()).alias("nulls"),
    )
    return per_coordinate.groupBy("matrix").agg(
        F.sum("rows").alias("entries"),
        F.sum("nulls").alias("null_values"),
        F.min("i").alias("min_i"),
        F.max("i").alias("max_i"),
        F.min("j").alias("min_j"),
        F.max("j").alias("max_j"),
        F.count_distinct("i").alias("distinct_i"),
        F.count_distinct("j").alias("distinct_j"),
        F.count(F.lit(1)).alias("distinct_coordinates"),
        F.count_if(F.col("rows") > 1).alias("repeated_coordinates"),
    )


def duplicate_sums(entries: DataFrame) -> DataFrame:
    """Per (matrix, i, j): the sum of non-null values and how many rows were added."""
    return (
        entries.where(F.col("v").isNotNull())
        .groupBy("matrix", "i", "j")
        .agg((F.sum("v") + F.lit(0.0)).alias("v"), F.count(F.lit(1)).alias("entries"))
    )
