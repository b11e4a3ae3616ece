"""Money conversions: doubles to decimal(15,2) and binary-exact rounding to cents."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_money(c: Column) -> Column:
    """decimal(15,2) from a double: its shortest decimal form rounded half up to cents.

    NULL when the value is not finite or needs more than 15 digits.  The shortest
    decimal text of the double is cast to a wide decimal first, so rounding sees the
    digits a person would read (1.005 becomes 1.01), not the binary expansion.
    """
    wide = c.cast("string").try_cast("decimal(38,20)")
    return F.round(wide, 2).try_cast("decimal(15,2)")


def round_money(c: Column) -> Column:
    """Round a double to two decimals from its exact binary value, ties to even.

    0.125 gives 0.12, 1.005 gives 1.0 and 2.675 gives 2.67.  Spark's round and bround work on the
    shortest decimal text instead.  Here the value is taken as a whole number over a power of two, so
    whole-number steps find its cents and what is left of them.
    """
    size = F.abs(c)
    # One binary digit less than the value has leaves room for an inexact logarithm.
    shift = (F.lit(53) - F.floor(F.log2(size))).cast("int")
    power = F.call_function("shiftleft", F.lit(1).cast("long"), shift)
    scaled = (size * power.cast("double")).cast("long") * 100
    cents = F.call_function("shiftright", scaled, shift)
    rest, half = scaled - cents * power, F.call_function("shiftright", power, F.lit(1))
    up = (rest > half) | ((rest == half) & (cents % 2 == 1))
    rounded = F.signum(c) * (cents + up.cast("long")).cast("double") / 100.0
    # From 2^46 on neighbouring doubles lie over a cent apart, so the value itself is the nearest one.
    return F.when(F.isnan(c) | (size >= float(1 << 46)), c).when(size < 0.004, c * 0.0).otherwise(rounded)
