"""Compare a Spark result with rows from DuckDB as multisets of normalised rows."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal


def norm(v, places: int = 9):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, Decimal):
        return ("n", str(v.normalize()) if v == v else "nan")
    if isinstance(v, float):
        if math.isnan(v):
            return ("n", "nan")
        return ("n", str(Decimal(repr(round(v, places))).normalize()))
    if isinstance(v, int):
        return ("n", str(Decimal(v).normalize()))
    if isinstance(v, dt.datetime):
        return ("t", v.replace(tzinfo=None).isoformat())
    if isinstance(v, dt.date):
        return ("t", v.isoformat())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, places) for x in v)
    return v


def rows_of(values, places: int = 9) -> list:
    return sorted((tuple(norm(x, places) for x in r) for r in values), key=repr)


def assert_same_rows(spark_rows, duck_rows, places: int = 9) -> None:
    left, right = rows_of(spark_rows, places), rows_of(duck_rows, places)
    if left != right:
        extra = [r for r in left if r not in right][:5]
        missing = [r for r in right if r not in left][:5]
        raise AssertionError(f"{len(left)} vs {len(right)} rows; only in job: {extra}; only in SQL: {missing}")
