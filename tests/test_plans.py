"""Physical plans: filters and column pruning reach the scans, key-dense generation and the
bucketed rollup do not shuffle, and only the money-rounding helper leaves the JVM."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from bank_tables import data_dir
from ledgerlake.operators import synth as synth_ops
from ledgerlake.plans import bronze, checks, gold


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_filter_is_pushed_into_the_scan(spark):
    plan = plan_of(checks.filter_negative_balances(spark, data_dir("odd")))
    assert re.search(r"PushedFilters: \[IsNotNull\(Saldo\), LessThan\(Saldo,0\.0\)\]", plan)


def test_row_counts_read_no_columns(spark):
    plan = plan_of(checks.table_row_counts(spark, data_dir("odd")))
    schemas = re.findall(r"ReadSchema: (struct<[^\n]*>)", plan)
    assert len(schemas) == 7 and set(schemas) == {"struct<>"}


def test_width_check_reads_only_text_columns(spark):
    plan = plan_of(checks.check_column_widths(spark, data_dir("odd")))
    for schema in re.findall(r"ReadSchema: (struct<[^\n]*>)", plan):
        assert "bigint" not in schema and "double" not in schema, schema


@pytest.mark.parametrize("make", [
    lambda spark: synth_ops.synth_transactions(spark, 100_000, 500, 4, 42),
    lambda spark: synth_ops.synth_customers(spark, 100_000, 42, synth_ops.DEFAULT_AS_OF),
    lambda spark: synth_ops.synth_accounts(spark, 100_000, 5_000, 40, 42),
])
def test_generation_needs_no_shuffle(spark, make):
    plan = plan_of(make(spark))
    assert "Exchange" not in plan
    assert "[codegen id" in plan


def test_bucketed_rollup_reads_transfers_without_shuffling_them(spark, tmp_root):
    plan = plan_of(bronze.cluster_by_key(spark, data_dir("odd"), out=f"{tmp_root}/plans_clustered"))
    assert re.search(r"transacoes_by_origem[^\n]*", plan)
    assert "Bucketed: true" in plan
    assert not re.search(r"Exchange hashpartitioning\(Conta_Origem_ID", plan)


@pytest.mark.parametrize("job", [
    checks.check_foreign_keys, checks.quality_scorecard, checks.conform_transacoes,
    gold.daily_transaction_counts, gold.customer_position, gold.net_flow_by_account,
])
def test_no_python_in_the_plan(spark, job):
    plan = plan_of(job(spark, data_dir("odd")))
    assert not re.search(r"ArrowEvalPython|BatchEvalPython|PythonUDF", plan)


@pytest.mark.parametrize("job", [gold.net_flow_by_account, gold.balance_history_by_day])
def test_both_legs_of_a_transfer_come_from_one_scan(spark, job):
    plan = plan_of(job(spark, data_dir("odd")))
    assert len(re.findall(r"Location: InMemoryFileIndex \[[^\]]*/transacoes\.parquet\]", plan)) == 1
    assert "Generate" in plan and "Union" not in plan


def test_conversion_report_scans_each_table_once(spark):
    plan = plan_of(checks.conform_types(spark, data_dir("odd")))
    locations = re.findall(r"Location: InMemoryFileIndex \[[^\]]*/(\w+)\.parquet\]", plan)
    assert sorted(locations) == ["clientes", "contas", "emprestimos", "transacoes"]
