"""Each reason for a rejection, the values of synthetic tables, and small Bronze jobs, on rows made up for the tests."""

from __future__ import annotations

from datetime import date

from bank_tables import data_dir
from ledgerlake.functions.text import BRANCH_PREFIX
from ledgerlake.operators import silver, synth
from ledgerlake.plans import bronze
from ledgerlake.session import run_folder
from ledgerlake.sources.tables import DELIVERY, read_table
from ledgerlake.specs import BY_NAME


def bank(spark, name: str, *rows: tuple):
    return spark.createDataFrame(rows, BY_NAME[name].schema)


def reasons(outputs) -> dict:
    accepted, rejected = outputs
    return {row[0]: None for row in accepted.collect()} | {row[0]: row["reason"] for row in rejected.collect()}


def test_reasons(spark):
    customers = bank(spark, "Clientes", (1, "A", "111.111.111-11", "1990-01-01"), (2, "B", "11111111111", None), (3, "C", "123", "1990-01-01"),
                     (4, "D", "123", "1990-02-30"), (5, "E" * 101, None, None), (6, None, None, None))
    assert reasons(silver.silver_clientes(customers)) == {1: None, 2: "duplicate_cpf", 3: "bad_cpf", 4: "bad_date", 5: "too_long", 6: None}
    branches = bank(spark, "Agencias", (1, "x", "y"))
    accounts = bank(spark, "Contas", (1, 1, 1, 5.0), (2, 99, 99, 5.0), (3, 1, 99, 5.0), (4, 99, 1, 1e14), (5, None, None, None))
    assert reasons(silver.silver_contas(accounts, customers, branches)) == {1: None, 2: "orphan_customer", 3: "orphan_branch", 4: "bad_value", 5: None}
    cards = bank(spark, "Cartoes", (1, 1, "1111222233334444", "debito"), (2, 99, "1111222233334444", None))
    accepted, rejected = silver.silver_cartoes(cards, accounts)
    assert [tuple(r) for r in accepted.collect()] == [(1, 1, "**** **** **** 4444", "Débito")]
    assert [tuple(r) for r in rejected.collect()] == [(2, 99, "**** **** **** 4444", None, "orphan_account")]
    loans = bank(spark, "Emprestimos", (1, 1, 5.0, 12, "2025-01-01"), (2, 99, 5.0, 12, None), (3, 1, 5.0, 12, "2025-02-30"))
    assert reasons(silver.silver_emprestimos(loans, customers)) == {1: None, 2: "orphan_customer", 3: "bad_value"}
    types = bank(spark, "Tipos_Transacao", (1, "PIX"))
    moves = bank(spark, "Transacoes", (1, 1, 2, 1, 5.0, "2025-01-01T10:00:00"), (2, 1, 99, 1, 5.0, None), (3, 1, 2, 99, 5.0, None), (4, 99, 2, 99, 5.0, "ontem"))
    placed = moves.selectExpr("*", f"named_struct('file', '', 'row', Transacao_ID) AS {DELIVERY}")
    assert reasons(silver.silver_transacoes(placed, accounts, types)) == {1: None, 2: "orphan_account", 3: "orphan_type", 4: "bad_value"}


def test_values_of_synthetic_tables(spark):
    branches = synth.synth_branches(spark, 300).collect()
    assert [r.Agencia_ID for r in sorted(branches)] == [*range(1, 301)]
    cities = {r.Cidade for r in branches}
    assert len(cities) > 5 and all(r.Nome_Agencia.removeprefix(BRANCH_PREFIX) in cities for r in branches)
    assert any(r.Nome_Agencia != BRANCH_PREFIX + r.Cidade for r in branches)
    cards = synth.synth_cards(spark, 2000, accounts=50).collect()
    assert len({r.Cartao_ID for r in cards}) == 2000 and {r.Conta_ID for r in cards} == {*range(1, 51)}
    assert all(r.Numero_Cartao_Mascarado[:15] == "**** **** **** " and r.Numero_Cartao_Mascarado[15:].isdigit() and len(r.Numero_Cartao_Mascarado) == 19 for r in cards)
    assert {r.Tipo_Cartao for r in cards} <= {"Débito", "Crédito", "Múltiplo"}
    loans = synth.synth_loans(spark, 2000, customers=50, as_of=date(2026, 1, 1)).collect()
    assert {r.Cliente_ID for r in loans} == {*range(1, 51)} and {r.Parcelas for r in loans} == {12, 24, 36, 48, 60}
    assert all(1000 <= r.Valor_Contratado <= 30000 and round(r.Valor_Contratado, 2) == r.Valor_Contratado for r in loans)
    assert min(r.Data_Contrato for r in loans) >= "2024-01-01" and max(r.Data_Contrato for r in loans) <= "2026-01-01"


def test_small_bronze_jobs(spark):
    root = data_dir("odd")
    transfers = read_table(spark, root, "Transacoes")
    own = transfers.where("Conta_Origem_ID = Conta_Destino_ID").count()
    assert [transfers.count(), own] == list(bronze.entry_self_transfer_count(spark, root).first())[-2:]
    stamped = bronze.bronze_extract_transacoes(spark, root, run_folder(spark, "test_extract"))
    assert stamped.count() == transfers.count() and stamped.select("lote_id").distinct().count() == 1
