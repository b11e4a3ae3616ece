"""Money trails against a plain walk in order of time, and the stored Gold layer against its jobs."""

from __future__ import annotations

from datetime import datetime
from itertools import groupby

import pytest

from bank_tables import data_dir
from compare import assert_same_rows
from ledgerlake.operators.money_trails import circular_transfers, trace_funds
from ledgerlake.plans import gold
from pyspark.sql import functions as F

TRANSFER = "Transacao_ID long, Conta_Origem_ID long, Conta_Destino_ID long, Valor decimal(15,2), Data_Hora string"


def _transfers(spark, rows):
    from decimal import Decimal
    typed = [(i, s, r, None if v is None else Decimal(v), at) for i, s, r, v, at in rows]
    return spark.createDataFrame(typed, TRANSFER).withColumn("Data_Hora", F.col("Data_Hora").cast("timestamp_ntz"))


def walked(rows):
    """First arrival at each account, by going through all transfers in order of time."""
    rows = sorted((r for r in rows if r["Valor"] and r["Valor"] > 0 and r["Data_Hora"] and r["Conta_Origem_ID"] is not None
                   and r["Conta_Destino_ID"] not in (None, r["Conta_Origem_ID"])), key=lambda r: (r["Data_Hora"], r["Transacao_ID"]))
    source, reached = rows[0]["Conta_Origem_ID"], {}
    for at, together in groupby(rows, key=lambda r: r["Data_Hora"]):
        before = set(reached) | {source}
        for r in together:
            if r["Conta_Origem_ID"] in before and r["Conta_Destino_ID"] != source:
                reached.setdefault(r["Conta_Destino_ID"], (at, r["Transacao_ID"], r["Conta_Origem_ID"]))
    return [(account, *how) for account, how in reached.items()]


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_trail_equals_a_walk_in_order_of_time(spark, folder):
    root = data_dir(folder)
    assert_same_rows(gold.trace_funds(spark, root).collect(), walked(gold.accepted_transacoes(spark, root).collect()))


def test_trail_needs_later_transfers(spark):
    rows = [(1, 1, 2, 5, "2025-01-01T10:00:00"), (2, 2, 3, 5, "2025-01-01T10:00:00"), (3, 2, 4, 5, "2025-01-01T10:01:00"),
            (4, 4, 1, 5, "2025-01-01T10:02:00"), (5, 5, 6, None, "2025-01-01T09:00:00")]
    assert sorted((r["Conta_ID"], r["Transacao_ID"], r["from_account"]) for r in trace_funds(_transfers(spark, rows)).collect()) == [(2, 1, 1), (4, 3, 2)]
    assert trace_funds(_transfers(spark, [])).count() == 0


def test_trail_in_another_time_zone(spark):
    """The start is the time as written, wherever the session and the machine are."""
    rows = [(1, 1, 2, 5, "2025-01-01T10:00:00"), (2, 2, 3, 5, "2025-01-01T11:00:00")]
    for zone in ("Asia/Tokyo", "America/Sao_Paulo"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        found = trace_funds(_transfers(spark, rows)).count(), trace_funds(_transfers(spark, rows), 1, datetime(2025, 1, 1, 10, 1)).count()
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        assert found == (2, 0)


def test_circle_of_exactly_three_days(spark):
    rows = [(1, 1, 2, 5, "2025-01-01T10:00:00"), (2, 2, 3, 4, "2025-01-02T10:00:00"), (3, 3, 1, 3, "2025-01-04T10:00:00"),
            (4, 3, 1, 3, "2025-01-04T10:00:01"), (5, 3, 2, 9, "2025-01-02T11:00:00")]
    assert [tuple(r)[:6] for r in circular_transfers(_transfers(spark, rows)).collect()] == [(1, 2, 3, 1, 2, 3)]
