"""Reproducible key assignment: give child rows parent keys drawn uniformly from a parent table.

Parent keys need not be dense.  They are numbered 0..n-1 in ascending order without
a global sort into one task: a range shuffle orders them across partitions, each
row's position inside its partition comes from monotonically_increasing_id, and
per-partition offsets (one row per partition) turn positions into global numbers.
The numbering is checkpointed, so a recomputation after a lost executor reuses it.
A child then draws a number from a seeded hash of its own key and finds its parent
with an equi-join on that number; draws are uniform, so the join has no hot key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.draws import seeded_hash
from ledgerlake.session import BROADCAST_ROW_LIMIT

POSITION_BITS = 33


def dense_index(parents: DataFrame, key: str) -> tuple[DataFrame, int]:
    """(key, _idx) for the distinct non-NULL keys, _idx = 0..n-1 in key order; and n."""
    distinct = parents.select(key).where(F.col(key).isNotNull()).distinct()
    ordered = distinct.repartitionByRange(F.col(key)).sortWithinPartitions(key)
    placed = ordered.select(key, F.monotonically_increasing_id().alias("_mid"))
    placed = placed.select(key, F.shiftright("_mid", POSITION_BITS).alias("_part"),
                           (F.col("_mid") - F.shiftleft(F.shiftright("_mid", POSITION_BITS), POSITION_BITS))
                           .alias("_pos")).checkpoint()
    sizes = placed.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select("_part", (F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")).alias("_off"))
    indexed = placed.join(F.broadcast(offsets), "_part").select(
        key, (F.col("_off") + F.col("_pos")).alias("_idx"))
    n = placed.count()
    return indexed, n


def _resolve(df: DataFrame, draw: str, indexed: DataFrame, n: int, key: str, alias: str) -> DataFrame:
    side = indexed.select(F.col("_idx").alias(draw), F.col(key).alias(alias))
    if n <= BROADCAST_ROW_LIMIT:
        side = F.broadcast(side)
    return df.join(side, draw).drop(draw)


def assign_parent_key(children: DataFrame, child_key: str, parents: DataFrame, parent_key: str,
                      seed: int = 42, tag: str = "parent") -> DataFrame:
    """One row per distinct child key with a parent key drawn uniformly with replacement.

    Repeated parent keys count once.  Raises ValueError when there is no parent key.
    """
    indexed, n = dense_index(parents, parent_key)
    if n == 0:
        raise ValueError("no parent keys to draw from")
    keys = children.select(child_key).where(F.col(child_key).isNotNull()).distinct()
    drawn = keys.withColumn("_draw", F.pmod(seeded_hash(seed, tag, F.col(child_key)), F.lit(n)))
    return _resolve(drawn, "_draw", indexed, n, parent_key, parent_key).select(child_key, parent_key)


def distinct_pair_positions(seed: int, key, n: int, tag_a: str = "origem",
                            tag_b: str = "destino") -> tuple[F.Column, F.Column]:
    """Two different positions in 0..n-1, the ordered pair uniform over all n(n-1) pairs."""
    a = F.pmod(seeded_hash(seed, tag_a, key), F.lit(n))
    b = F.pmod(a + F.lit(1) + F.pmod(seeded_hash(seed, tag_b, key), F.lit(n - 1)), F.lit(n))
    return a, b


def assign_distinct_pair(children: DataFrame, child_key: str, parents: DataFrame, parent_key: str,
                         first: str, second: str, seed: int = 42) -> DataFrame:
    """One row per distinct child key with an ordered pair of two different parent keys.

    Raises ValueError with fewer than two distinct parent keys.
    """
    indexed, n = dense_index(parents, parent_key)
    if n < 2:
        raise ValueError("a distinct pair needs at least two parent keys")
    keys = children.select(child_key).where(F.col(child_key).isNotNull()).distinct()
    a, b = distinct_pair_positions(seed, F.col(child_key), n)
    drawn = keys.select(child_key, a.alias("_a"), b.alias("_b"))
    drawn = _resolve(drawn, "_a", indexed, n, parent_key, first)
    drawn = _resolve(drawn, "_b", indexed, n, parent_key, second)
    return drawn.select(child_key, first, second)
