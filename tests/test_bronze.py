"""Bronze and Silver writes: exact round trips of what was written, manifests, marks and merges."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows
from bank_tables import BANK_STEMS, data_dir, duck
from ledgerlake.operators.audit import AUDIT_COLUMNS, Batch, stamp_audit_columns
from ledgerlake.plans import bronze
from ledgerlake.sources.tables import  read_table
from ledgerlake.specs import BANK_TABLES

TABLE_NAMES = [spec.name for spec in BANK_TABLES]


def source_rows(spark, root, name):
    return read_table(spark, root, name).collect()


def test_stamp_keeps_rows_and_adds_one_batch(spark):
    root = data_dir("odd")
    batch = Batch("bank", "3f1c0d2e-9a4b-4c5d-8e6f-7a8b9c0d1e2f", "2026-01-01T00:00:00.000000")
    stamped = stamp_audit_columns(read_table(spark, root, "Emprestimos").repartition(7), batch, "Emprestimos")
    assert stamped.columns[-3:] == list(AUDIT_COLUMNS)
    audit = stamped.select(*AUDIT_COLUMNS).distinct().collect()
    assert [tuple(r) for r in audit] == [("bank::Emprestimos", batch.lote_id, batch.data_carga)]
    assert_same_rows(stamped.drop(*AUDIT_COLUMNS).collect(), source_rows(spark, root, "Emprestimos"))


def test_sink_dual_format_job(spark, tmp_root):
    root = data_dir("odd")
    out = f"{tmp_root}/dual"
    back = bronze.sink_dual_format(spark, root, out=out)
    expected = [tuple(None if v == "" else v for v in r) for r in source_rows(spark, root, "Clientes")]
    assert_same_rows(back.drop(*AUDIT_COLUMNS).collect(), expected)
    assert_same_rows(spark.read.parquet(f"{out}/clientes_raw.parquet").drop(*AUDIT_COLUMNS).collect(),
                     source_rows(spark, root, "Clientes"))


def test_full_load_writes_nothing_when_a_source_is_missing(spark, tmp_root):
    partial = f"{tmp_root}/partial_source"
    for stem in BANK_STEMS:
        if stem != "emprestimos":
            spark.read.parquet(f"{data_dir('odd')}/{stem}.parquet").write.parquet(f"{partial}/{stem}.parquet")
    out = f"{tmp_root}/never_written"
    with pytest.raises(Exception):
        bronze.full_load(spark, partial, out=out)
    assert not os.path.exists(out)


def test_load_manifest_paths(spark, tmp_root):
    out = f"{tmp_root}/manifest"
    rows = bronze.load_manifest(spark, data_dir("odd"), out=out).collect()
    assert sorted(r["table_name"] for r in rows) == sorted(TABLE_NAMES)
    for r in rows:
        stem = r["table_name"].lower()
        assert r["parquet_path"] == f"{out}/{stem}_raw.parquet" and r["csv_path"] == f"{out}/{stem}_raw.csv"


def test_incremental_by_id_never_reloads_and_reruns_cleanly(spark, tmp_root):
    root = data_dir("odd")
    out = f"{tmp_root}/incremental"
    source = read_table(spark, root, "Transacoes")
    mid = source.agg(F.percentile_approx("Transacao_ID", 0.5)).first()[0]
    first, mark = bronze.extract_by_id(spark, source.where(F.col("Transacao_ID") <= mid), out, Batch.start())
    assert mark == mid
    batch = Batch.start()
    second, mark2 = bronze.extract_by_id(spark, source, out, batch)
    again, mark3 = bronze.extract_by_id(spark, source, out, batch, mark=mid)
    assert mark2 == mark3 == source.agg(F.max("Transacao_ID")).first()[0]
    expected = source.where(F.col("Transacao_ID") > mid).collect()
    assert_same_rows(again.drop(*AUDIT_COLUMNS).collect(), expected)
    table = spark.read.parquet(f"{out}/transacoes_bronze")
    assert table.count() == source.count()
    empty, mark4 = bronze.extract_by_id(spark, source, out, Batch.start())
    assert empty.count() == 0 and mark4 == mark2


def test_incremental_by_time(spark, tmp_root):
    root = data_dir("odd")
    rows = bronze.incremental_load_by_time(spark, root, out=f"{tmp_root}/by_time", mark="2025-06-30T23:59:59")
    expected = duck(root).execute(
        r"SELECT * FROM transacoes WHERE regexp_matches(Data_Hora, "
        r"'^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?$') "
        r"AND TRY_CAST(Data_Hora AS TIMESTAMP) > TIMESTAMP '2025-06-30 23:59:59'").fetchall()
    assert_same_rows(rows.drop(*AUDIT_COLUMNS).collect(), expected)


def test_bulk_append_keeps_every_row(spark, tmp_root):
    root = data_dir("odd")
    assert_same_rows(bronze.bulk_append(spark, root, out=f"{tmp_root}/append").collect(),
                     source_rows(spark, root, "Contas"))


def test_cluster_by_key_equals_plain_join(spark, tmp_root):
    root = data_dir("odd")
    result = bronze.cluster_by_key(spark, root, out=f"{tmp_root}/clustered")
    expected = duck(root).execute("""
        SELECT c.Cliente_ID, count(*) AS transfers, count(DISTINCT c.Conta_ID) AS accounts
        FROM transacoes t JOIN contas c ON t.Conta_Origem_ID = c.Conta_ID
        WHERE c.Cliente_ID IS NOT NULL GROUP BY c.Cliente_ID""").fetchall()
    assert_same_rows(result.collect(), expected)


def test_upsert_is_last_delivered_row_for_any_split(spark, tmp_root):
    root = data_dir("odd")
    last = {}
    for r in spark.read.parquet(f"{root}/transacoes.parquet").collect():  # file order is delivery order
        last[r["Transacao_ID"]] = tuple(r)
    for batches in (1, 4):
        got = bronze.upsert_transacoes_silver(spark, root, out=f"{tmp_root}/upsert_{batches}", batches=batches,
                                              width=5_000)
        assert_same_rows(got.collect(), list(last.values()))


@pytest.mark.parametrize("job,column", [(bronze.lineage_column, "arquivo_origem"),
                                        (bronze.batch_id_column, "lote_id"),
                                        (bronze.load_time_column, "data_carga")])
def test_single_audit_column_is_one_value_over_unchanged_rows(spark, job, column):
    root = data_dir("odd")
    stamped = job(spark, root, "bank")
    assert stamped.columns == read_table(spark, root, "Transacoes").columns + [column]
    values = [r[0] for r in stamped.select(column).distinct().collect()]
    assert len(values) == 1 and values[0]
    if column == "arquivo_origem":
        assert values == ["bank::Transacoes"]
    assert_same_rows(stamped.drop(column).collect(), source_rows(spark, root, "Transacoes"))


@pytest.mark.parametrize("job,suffix", [(bronze.sink_parquet, "_raw.parquet"), (bronze.sink_csv, "_raw.csv")])
def test_single_format_sinks_round_trip(spark, tmp_root, job, suffix):
    root = data_dir("odd")
    out = f"{tmp_root}/{job.__name__}"
    back = job(spark, root, out)
    assert os.path.isdir(f"{out}/transacoes{suffix}")
    assert back.columns[-3:] == list(AUDIT_COLUMNS)
    rows = source_rows(spark, root, "Transacoes")
    if suffix == "_raw.csv":
        # CSV writes NULL as an empty field, so an empty text value reads back as NULL.
        rows = [tuple(None if v == "" else v for v in r) for r in rows]
    assert_same_rows(back.drop(*AUDIT_COLUMNS).collect(), rows)
