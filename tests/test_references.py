"""References found from the values alone, against a plain comparison of all columns."""

from __future__ import annotations

from collections import Counter

import pytest

from bank_tables import data_dir
from compare import assert_same_rows
from ledgerlake.operators.references import discover_references
from ledgerlake.plans import checks
from ledgerlake.sources.tables import read_bank
from ledgerlake.specs import RELATIONS


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_equals_comparing_all_columns(spark, folder):
    columns = {}
    for name, df in read_bank(spark, data_dir(folder)).items():
        rows = df.collect()
        for i, field in enumerate(df.schema):
            columns[name, field.name, field.dataType.simpleString()] = Counter(row[i] for row in rows)
    expected = []
    for child, values in columns.items():
        filled = sum(n for v, n in values.items() if v is not None)
        for parent, keys in columns.items():
            if child != parent and child[2] == parent[2] in ("bigint", "string") and None not in keys and keys and max(keys.values()) == 1:
                hits = [n for v, n in values.items() if v in keys]
                if filled and 100 * sum(hits) >= 95 * filled:
                    expected.append((*child[:2], *parent[:2], filled, sum(hits), len(keys), len(hits)))
    found = checks.discover_references(spark, data_dir(folder)).collect()
    assert_same_rows(found, expected)
    if folder == "sf0.001":
        assert {(r.child, r.child_column, r.parent, r.parent_column) for r in RELATIONS} <= {tuple(row)[:4] for row in found}


def test_share_of_exactly_95_percent(spark):
    tables = {"p": spark.range(100), "c": spark.range(80, 100).selectExpr("id + 1 AS ref")}
    assert [tuple(r)[:2] + tuple(r)[4:] for r in discover_references(tables).where("child_table = 'c'").collect()] == [("c", "ref", 20, 19, 100, 19)]
