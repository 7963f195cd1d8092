"""Explicit handling of hot join keys: find them with a bounded pass, then salt them.

A join shuffles all rows of one key to one task. When a single key holds a
large share of a side (a hub vertex, a hot shared index), that task does the
work of thousands. ``heavy_keys`` finds the keys holding a large share of a
side's rows: one pass with Spark's frequent-items aggregate (bounded state, no
false negatives) proposes at most 1/share candidates, and one more pass over
the key column alone counts them exactly. The result is short - at most
1/share keys by construction - so it is safe to collect and to inline into the
plan as a literal map from key to its number of sub-keys, which grows with the
key's share (a key with a third of the rows is cut far finer than one with 3%).

``salted_join`` then splits every hot key into its sub-keys: rows of the side
where the key is hot are spread over the sub-keys by a hash of their other
columns (deterministic, so a recomputed task produces the same split), and the
other side's rows for that key are copied once per sub-key. Keys that are not
hot keep sub-key 0 and join as usual. The result equals the plain inner join.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def partition_share(df: DataFrame) -> float:
    """The share of rows that one shuffle partition holds when all hold the same."""
    return 1 / int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def heavy_keys_of(
    df: DataFrame, keys: Sequence[str], share: float | None = None
) -> dict[str, dict]:
    """Hot values of each column in ``keys``, mapped to their number of sub-keys.

    Two passes for all columns together: one frequent-items aggregate proposes
    candidates (at most 1/share per column), and one global aggregate
    counts each candidate exactly (no shuffle). ``share`` defaults to that of
    one shuffle partition. A value that holds more gets as many sub-keys as it
    fills such shares.
    """
    share = share or partition_share(df)
    found = df.stat.freqItems(list(keys), max(share, 1e-4)).first()  # Spark's least share
    candidates = {k: [c for c in (found[f"{k}_freqItems"] or []) if c is not None] for k in keys}
    if not any(candidates.values()):
        return {k: {} for k in keys}
    counters = [F.count(F.lit(1)).alias("total")]
    for k in keys:
        for n, c in enumerate(candidates[k]):
            counters.append(F.count_if(F.col(k) == F.lit(c)).alias(f"{k}__{n}"))
    counts = df.agg(*counters).first()
    unit = share * counts["total"]
    hot: dict[str, dict] = {}
    for k in keys:
        pieces = {}
        for n, c in enumerate(candidates[k]):
            p = math.ceil(counts[f"{k}__{n}"] / unit) if unit > 0 else 0
            if p >= 2:
                pieces[c] = p
        hot[k] = dict(sorted(pieces.items()))
    return hot


def heavy_keys(df: DataFrame, key: str, share: float | None = None) -> dict:
    """Hot values of ``key`` mapped to their number of sub-keys (see :func:`heavy_keys_of`)."""
    return heavy_keys_of(df, [key], share)[key]


def _lookup(pieces: dict, key: str) -> Column:
    table = F.create_map(*[x for k, n in pieces.items() for x in (F.lit(k), F.lit(n))])
    return F.try_element_at(table, F.col(key))


def _salt(df: DataFrame, key: str, spread: dict, copy: dict, spread_by: Sequence[str]) -> DataFrame:
    salt: Column | None = None
    if spread:
        n = _lookup(spread, key)
        hashed = F.pmod(F.xxhash64(*[F.col(c) for c in spread_by]), n).cast("int")
        salt = F.when(n.isNotNull(), F.array(hashed))
    if copy:
        n = _lookup(copy, key)
        every = F.sequence(F.lit(0), (n - 1).cast("int"))
        salt = F.when(n.isNotNull(), every) if salt is None else salt.when(n.isNotNull(), every)
    salt = F.array(F.lit(0)) if salt is None else salt.otherwise(F.array(F.lit(0)))
    return df.withColumn("_salt", F.explode(salt))


def salted_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    hot_left: dict,
    hot_right: dict,
    left_spread_by: Sequence[str],
    right_spread_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join on ``key`` with hot keys split into sub-keys.

    ``hot_left`` / ``hot_right`` map keys that are hot on that side to their
    number of sub-keys (from :func:`heavy_keys`); the ``*_spread_by`` columns
    decide which sub-key a row of the hot side takes, and the other side's
    rows for that key are copied to every sub-key. With no hot keys this is
    exactly ``left.join(right, key)``.

    ``how`` is ``"inner"`` or ``"left"``. A left join can't copy rows of the left
    side, so there ``hot_right`` must be empty.
    """
    if how != "inner" and hot_right:
        raise ValueError("only an inner join can split keys that are hot on the right side")
    if not hot_left and not hot_right:
        return left.join(right, key, how)
    spread_left = dict(hot_left)
    spread_right = {k: n for k, n in hot_right.items() if k not in spread_left}
    lhs = _salt(left, key, spread_left, spread_right, left_spread_by)
    rhs = _salt(right, key, spread_right, spread_left, right_spread_by)
    return lhs.join(rhs, [key, "_salt"], how).drop("_salt")


def dealt(df: DataFrame, key: str, hot: dict, spread_by: Sequence[str]) -> DataFrame:
    """``df`` dealt by ``key``, with hot keys split into sub-keys, for many joins by :func:`join_dealt`.

    Persist the result: its rows then stay where they are, and a join shuffles its other side only.
    """
    count = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return _salt(df, key, hot, {}, spread_by).repartition(count, key, "_salt")


def join_dealt(rows: DataFrame, other: DataFrame, key: str, hot: dict) -> DataFrame:
    """Inner join on ``key`` of rows from :func:`dealt`, with the same ``hot``, and another frame."""
    return rows.join(_salt(other, key, {}, hot, []), [key, "_salt"]).drop("_salt")
