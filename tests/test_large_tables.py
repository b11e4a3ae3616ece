"""Jobs keep what they shuffle, and what one task holds, small when tables grow."""

from __future__ import annotations

import datetime
import glob
import re
from decimal import Decimal

import pytest

from ledgerlake.operators import dedup
from ledgerlake.operators.audit import Batch, stamp_audit_columns
from ledgerlake.operators.dedup import last_versions
from ledgerlake.operators.references import value_counts
from ledgerlake.operators.silver import silver_transacoes
from ledgerlake.operators.summaries import dormant_accounts
from ledgerlake.plans.bronze import append_batch, missing_copies
from ledgerlake.sources.tables import DELIVERY
from ledgerlake.specs import TRANSACOES


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_versions_are_shuffled_once_and_not_sorted_before(spark):
    rows = [(1, "old", ("a", 0)), (1, "new", ("b", 0)), (2, "only", ("a", 1)), (None, "first", ("a", 2)), (None, "last", ("a", 3))]
    df = spark.createDataFrame(rows, f"k long, v string, {DELIVERY} struct<file: string, row: long>")
    last = last_versions(df, "k")
    above, below = _plan(last).split("Exchange")
    assert "Sort" in above and "Sort" not in below
    assert {(r["k"], r["v"]) for r in last.collect()} == {(1, "new"), (2, "only"), (None, "last")}


@pytest.mark.parametrize("limit", [dedup.BROADCAST_KEY_LIMIT, 0])
def test_only_repeated_keys_shuffle_whole_rows(spark, monkeypatch, limit):
    """Last versions are the same with more repeated keys than may be broadcast."""
    monkeypatch.setattr(dedup, "BROADCAST_KEY_LIMIT", limit)
    keys = [1, 2, 1, 1025, -3, -3, None, 2**62, -1027, 2**62, None, 0]
    delivered = spark.createDataFrame([(k, f"v{i}", ("a", i)) for i, k in enumerate(keys)], f"k long, v string, {DELIVERY} struct<file: string, row: long>")
    repeated = dedup.last_of_repeated(delivered, "k").drop(DELIVERY).collect()
    assert {tuple(r) for r in repeated} == {(1, "v2"), (-3, "v5"), (2**62, "v9"), (None, "v10")}
    latest = dedup.with_last_of_repeated(delivered.drop(DELIVERY), "k", spark.createDataFrame(repeated, "k long, v string"))
    assert limit == 0 or "hashpartitioning" not in _plan(latest)
    assert sorted(map(str, latest.collect())) == sorted(map(str, last_versions(delivered, "k").drop(DELIVERY).collect()))


def test_dormant_accounts_works_transfers_out_once(spark):
    seen = spark.sparkContext.accumulator(0)

    def count(row):
        seen.add(1)
        return row

    noon = datetime.datetime(2025, 1, 1, 12)
    # The last transfer names no account, but still sets the reference day.
    rows = [(1, 2, noon), (3, 2, noon + datetime.timedelta(days=100)), (None, None, noon + datetime.timedelta(days=190))]
    transfers = spark.createDataFrame(spark.sparkContext.parallelize(rows, 1).map(count),
                                      "Conta_Origem_ID long, Conta_Destino_ID long, Data_Hora timestamp_ntz")
    accounts = spark.createDataFrame([(n, n, 1, Decimal(0)) for n in (1, 2, 3, 4)],
                                     "Conta_ID long, Cliente_ID long, Agencia_ID long, Saldo decimal(15,2)")
    found = {r["Conta_ID"]: r["days_inactive"] for r in dormant_accounts(transfers, accounts).collect()}
    assert found == {1: 190, 2: 90, 3: 90, 4: None}
    assert seen.value == len(rows)


def test_a_batch_goes_to_its_own_folder_and_replaces_only_itself(spark, tmp_path):
    first, second = Batch.start("s"), Batch.start("s")
    table = f"{tmp_path}/bronze"
    for rows, batch in ((5, first), (3, second), (4, first)):
        append_batch(stamp_audit_columns(spark.range(rows), batch, "T"), table, batch)
    held = {r["lote_id"]: r["count"] for r in spark.read.parquet(table).groupBy("lote_id").count().collect()}
    assert held == {first.lote_id: 4, second.lote_id: 3}


def test_values_are_counted_by_flat_keys(spark):
    counts = value_counts({"t": spark.createDataFrame([(1, 2), (1, None)], "a long, b long")}, "bigint")
    assert "keys=[number" in _plan(counts)
    assert {tuple(r) for r in counts.collect()} == {("t", "a", 1, 2), ("t", "b", 2, 1), ("t", "b", None, 1)}


def test_missing_transfers_are_counted_only_after_the_shuffle(spark):
    one, undated, late = (1, 5, 6, 1, 0.0, "2025-01-01T00:00:00"), (None, 5, None, 1, None, None), (2, 5, 6, 1, 2.5, "2024-01-01T00:00:00")
    source = spark.createDataFrame([one, one, one, undated, undated, late], TRANSACOES.schema)
    held = spark.createDataFrame([(*one[:4], -0.0, one[5]), late, late], TRANSACOES.schema)
    missing = missing_copies(source, held)
    above, below = _plan(missing).split("Exchange")
    assert "Aggregate" in above and "Aggregate" not in below
    assert {tuple(r) for r in missing.collect()} == {(*one, 2), (*undated, 2)}


def test_judged_transfers_are_stored_without_delivery_positions(spark):
    rows = [(1, 5, 5, 1, 2.5, "2025-01-01T00:00:00", ("a", 0)), (2, 9, 5, 1, 2.5, "2025-01-01T00:00:00", ("a", 1))]
    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in TRANSACOES.schema)
    delivered = spark.createDataFrame(rows, f"{fields}, {DELIVERY} struct<file: string, row: long>")
    accepted, rejected = silver_transacoes(delivered, spark.createDataFrame([(5,)], "Conta_ID long"), spark.createDataFrame([(1,)], "Tipo_Transacao_ID long"), True)
    assert spark.read.parquet(*accepted.inputFiles()).columns == [*TRANSACOES.columns, "reason"]
    assert [r["Transacao_ID"] for r in accepted.collect()] == [1] and [r["Transacao_ID"] for r in rejected.collect()] == [2]
