"""Jobs whose result SQL cannot state: checked against brute-force Python, exact counts and bounds."""

from __future__ import annotations

import math
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows
from bank_tables import data_dir, duck
from ledgerlake.functions import round_money
from ledgerlake.operators import assign, synth as synth_ops
from ledgerlake.plans import columns, gold, synth
from ledgerlake.specs import CLIENTES, CONTAS, TRANSACOES


# ---------------------------------------------------------------- rounding

def test_round_money_matches_python_round(spark):
    values = [0.125, 1.005, 2.675, -2.675, 0.0, -0.0, 1e14, 12345.678901, 0.005, 0.015, 5e-324,
              float("inf"), float("-inf"), float("nan"), None, 49999.995, -0.001]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i bigint, v double")
    got = {r["i"]: r["r"] for r in df.select("i", round_money(F.col("v")).alias("r")).collect()}
    for i, v in enumerate(values):
        expected = None if v is None else (v if (math.isnan(v) or math.isinf(v)) else round(v, 2))
        if expected is not None and math.isnan(expected):
            assert math.isnan(got[i])
        else:
            assert got[i] == expected, (v, got[i], expected)
    assert got[0] == 0.12 and got[1] == 1.0 and got[2] == 2.67


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_round_money_job_on_all_balances(spark, folder):
    root = data_dir(folder)
    rows = columns.round_money(spark, root).collect()
    source = dict(duck(root).execute("SELECT Conta_ID, Saldo FROM contas").fetchall())
    assert len(rows) == len(source)
    for r in rows:
        v = source[r["Conta_ID"]]
        if v is None:
            assert r["Saldo_rounded"] is None
        elif math.isnan(v):
            assert math.isnan(r["Saldo_rounded"])
        else:
            assert r["Saldo_rounded"] == round(v, 2)


# ---------------------------------------------------------------- seeded draws

def test_seeded_columns_ranges_and_partition_independence(spark):
    root = data_dir("odd")
    first = columns.seeded_columns(spark, root)
    rows = first.collect()
    assert len(rows) == spark.read.parquet(f"{root}/clientes.parquet").count()
    for r in rows:
        assert 1 <= r["draw_int"] <= 100
        assert Decimal("0.00") <= r["draw_amount"] <= Decimal("50000.00")
        assert r["draw_amount"].as_tuple().exponent == -2
        assert r["draw_category"] in ("Débito", "Crédito", "Múltiplo")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        again = columns.seeded_columns(spark, root)
        assert again.rdd.getNumPartitions() > 1
        assert_same_rows(again.collect(), rows)
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    other = {r["Cliente_ID"]: r["draw_int"] for r in columns.seeded_columns(spark, root, seed=7).collect()}
    assert sum(other[r["Cliente_ID"]] != r["draw_int"] for r in rows) > len(rows) // 2


def test_draws_are_roughly_uniform(spark):
    n, k = 60_000, 6
    keys = spark.range(1, n + 1).select(F.col("id").alias("k"))
    from ledgerlake.functions import draw_int
    counts = dict(keys.groupBy(draw_int(42, "u", F.col("k"), 1, k).alias("v")).count().collect())
    assert set(counts) == set(range(1, k + 1))
    expected = n / k
    assert all(abs(c - expected) < 5 * math.sqrt(expected) for c in counts.values())


# ---------------------------------------------------------------- key assignment

def test_assign_parent_key_draws_existing_keys(spark):
    root = data_dir("odd")
    result = columns.assign_parent_key(spark, root)
    rows = result.collect()
    customers = {r[0] for r in spark.read.parquet(f"{root}/clientes.parquet").select("Cliente_ID").collect()}
    accounts = {r[0] for r in spark.read.parquet(f"{root}/contas.parquet").select("Conta_ID").collect()}
    assert {r["Conta_ID"] for r in rows} == accounts and len(rows) == len(accounts)
    assert all(r["Cliente_ID"] in customers for r in rows)
    assert_same_rows(columns.assign_parent_key(spark, root).collect(), rows)


def test_assign_parent_key_with_sparse_repeated_parents(spark):
    # Parents 10, 20, 20, 30 and a NULL: three distinct keys, each equally likely.
    parents = spark.createDataFrame([(10,), (20,), (20,), (30,), (None,)], "p bigint")
    children = spark.range(1, 30_001).select(F.col("id").alias("c"))
    counts = dict(assign.assign_parent_key(children, "c", parents, "p").groupBy("p").count().collect())
    assert set(counts) == {10, 20, 30}
    assert all(abs(v - 10_000) < 500 for v in counts.values())
    with pytest.raises(ValueError):
        assign.assign_parent_key(children, "c", parents.where("p IS NULL"), "p")


def test_assign_distinct_pair(spark):
    root = data_dir("odd")
    rows = columns.assign_distinct_pair(spark, root).collect()
    accounts = {r[0] for r in spark.read.parquet(f"{root}/contas.parquet").select("Conta_ID").collect()}
    ids = {r[0] for r in spark.read.parquet(f"{root}/transacoes.parquet").select("Transacao_ID").collect()}
    assert len(rows) == len(ids)
    for r in rows:
        assert r["Conta_Origem_ID"] != r["Conta_Destino_ID"]
        assert r["Conta_Origem_ID"] in accounts and r["Conta_Destino_ID"] in accounts
    two = spark.createDataFrame([(5,), (9,)], "p bigint")
    children = spark.range(1, 2001).select(F.col("id").alias("c"))
    pairs = {(r[0], r[1]) for r in assign.assign_distinct_pair(children, "c", two, "p", "a", "b")
             .select("a", "b").distinct().collect()}
    assert pairs == {(5, 9), (9, 5)}
    with pytest.raises(ValueError):
        assign.assign_distinct_pair(children, "c", two.limit(1), "p", "a", "b")


# ---------------------------------------------------------------- approximate summaries

def test_approx_daily_accounts_within_five_percent(spark):
    root = data_dir("sf0.01")
    got = {r["day"]: r for r in gold.approx_daily_accounts(spark, root).collect()}
    exact = {r["day"]: r for r in gold.accepted_transacoes(spark, root).where("Data_Hora IS NOT NULL")
             .groupBy(F.to_date("Data_Hora").alias("day"))
             .agg(F.count(F.lit(1)).alias("transfers"), F.countDistinct("Conta_Origem_ID").alias("senders"),
                  F.countDistinct("Conta_Destino_ID").alias("receivers")).collect()}
    assert set(got) == set(exact)
    for day, e in exact.items():
        g = got[day]
        assert g["transfers"] == e["transfers"]
        for c in ("senders", "receivers"):
            assert abs(g[c] - e[c]) <= 0.05 * e[c], (day, c, g[c], e[c])


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_amount_quantiles_rank_bound(spark, folder):
    root = data_dir(folder)
    got = gold.amount_quantiles_by_type(spark, root).collect()
    amounts: dict = {}
    for r in gold.accepted_transacoes(spark, root).where("Valor IS NOT NULL").select(
            "Tipo_Transacao_ID", "Valor").collect():
        amounts.setdefault(r[0], []).append(r[1])
    assert {r["Tipo_Transacao_ID"] for r in got} == set(amounts)
    for r in got:
        values = sorted(amounts[r["Tipo_Transacao_ID"]])
        n = len(values)
        assert r["transfers"] == n
        for q, name in ((0.5, "p50"), (0.95, "p95"), (0.99, "p99")):
            positions = [i + 1 for i, v in enumerate(values) if v == r[name]]
            # A group of n rows moves in rank steps of 1/n, so a small group gets that much slack.
            bound = max(0.01, 1 / n) + 1e-9
            assert any(abs(i / n - q) <= bound for i in positions), (r["Tipo_Transacao_ID"], name)


# ---------------------------------------------------------------- synthetic tables

def test_synth_transactions_domains(spark):
    df = synth_ops.synth_transactions(spark, 5000, 7, 4, 42)
    assert df.columns == TRANSACOES.columns
    rows = df.collect()
    assert sorted(r["Transacao_ID"] for r in rows) == list(range(1, 5001))
    for r in rows:
        assert r["Conta_Origem_ID"] != r["Conta_Destino_ID"]
        assert 1 <= r["Conta_Origem_ID"] <= 7 and 1 <= r["Conta_Destino_ID"] <= 7
        assert 1 <= r["Tipo_Transacao_ID"] <= 4
        assert 5.0 <= r["Valor"] <= 5000.0 and Decimal(repr(r["Valor"])).as_tuple().exponent >= -2
        assert "2025-01-01T00:00:00" <= r["Data_Hora"] <= "2025-10-28T23:59:00"
        assert r["Data_Hora"].endswith(":00") and r["Data_Hora"][10] == "T"
    assert len({(r["Conta_Origem_ID"], r["Conta_Destino_ID"]) for r in rows}) == 42


def test_synth_customers_unique_tax_ids_and_ages(spark):
    df = synth_ops.synth_customers(spark, 20_000, 42, synth_ops.DEFAULT_AS_OF)
    assert df.columns == CLIENTES.columns
    stats = df.agg(F.count(F.lit(1)).alias("n"), F.countDistinct("CPF").alias("cpfs"),
                   F.min("Data_Nascimento").alias("lo"), F.max("Data_Nascimento").alias("hi"),
                   F.count_if(~F.col("CPF").rlike("^[0-9]{11}$")).alias("bad"),
                   F.max(F.length("Nome")).alias("longest"), F.min(F.length("Nome")).alias("shortest")).first()
    assert stats["n"] == stats["cpfs"] == 20_000 and stats["bad"] == 0
    assert stats["lo"] > "1940-01-01" and stats["hi"] <= "2008-01-01"
    assert 0 < stats["shortest"] and stats["longest"] <= 100


def test_synth_is_independent_of_partitioning(spark, monkeypatch):
    base = synth_ops.synth_accounts(spark, 3000, 500, 5, 42).collect()
    monkeypatch.setattr(synth_ops, "ROWS_PER_PARTITION", 100)
    split = synth_ops.synth_accounts(spark, 3000, 500, 5, 42)
    assert split.rdd.getNumPartitions() >= 30
    assert_same_rows(split.collect(), base)
    assert split.columns == CONTAS.columns


def test_synth_dataset_has_no_violations(spark, tmp_root):
    sizes = {"Clientes": 300, "Agencias": 6, "Contas": 450, "Cartoes": 380, "Transacoes": 9000, "Emprestimos": 90}
    report = {r["table_name"]: r for r in
              synth.synth_dataset(spark, data_dir("odd"), out=f"{tmp_root}/synth", sizes=sizes).collect()}
    assert report["Tipos_Transacao"]["rows"] == 4
    for name, n in sizes.items():
        assert report[name]["rows"] == n
        assert report[name]["orphan_rows"] == 0 and report[name]["key_conflicts"] == 0
