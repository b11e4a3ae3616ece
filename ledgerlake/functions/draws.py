"""Seeded, partition-independent random draws from a row key.

h(seed, tag, key) is the first 15 hex digits of md5("<seed>:<tag>:<key>") read as a
non-negative bigint.  It depends only on its inputs, never on partitioning or row
order, and a different tag gives an independent stream for each column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def seeded_hash(seed: int, tag: str, key: Column) -> Column:
    text = F.concat_ws(":", F.lit(str(seed)), F.lit(tag), key.cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 15), 16, 10).cast("bigint")


def draw_int(seed: int, tag: str, key: Column, lo: int, hi: int) -> Column:
    """Uniform integer in [lo, hi], both ends included."""
    return F.lit(lo).cast("bigint") + F.pmod(seeded_hash(seed, tag, key), F.lit(hi - lo + 1))


def draw_cents(seed: int, tag: str, key: Column, lo_cents: int, hi_cents: int) -> Column:
    """Uniform amount with exactly two decimals, as decimal(15,2), in [lo_cents, hi_cents] / 100."""
    cents = draw_int(seed, tag, key, lo_cents, hi_cents)
    return (cents.cast("decimal(17,0)") / F.lit(100)).cast("decimal(15,2)")


def draw_category(seed: int, tag: str, key: Column, values: Sequence[str]) -> Column:
    """One of values, each equally likely."""
    idx = F.pmod(seeded_hash(seed, tag, key), F.lit(len(values))).cast("int") + 1
    return F.element_at(F.array(*[F.lit(v) for v in values]), idx)
