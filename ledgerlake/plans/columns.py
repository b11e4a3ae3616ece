"""Column-transform jobs: each applies one column function to a whole source table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.functions import (
    format_iso8601 as iso_text, mask_card_number as mask, normalize_tax_id as norm_cpf,
    offset_timestamp as shift, parse_event_time, prefix_label as label, round_money as cents,
)
from ledgerlake.functions.draws import draw_category, draw_cents, draw_int
from ledgerlake.operators import assign
from ledgerlake.sources.tables import read_table



def normalize_tax_id(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "Clientes").select("Cliente_ID", norm_cpf(F.col("CPF")).alias("cpf_norm"))


def mask_card_number(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "Cartoes").select(
        "Cartao_ID", mask(F.col("Numero_Cartao_Mascarado")).alias("masked"))


def prefix_label(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "Agencias").select("Agencia_ID", label(F.col("Cidade")).alias("label"))


def round_money(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "Contas").select("Conta_ID", cents(F.col("Saldo")).alias("Saldo_rounded"))


def offset_timestamp(spark: SparkSession, root: str, days: int = 300, hours: int = 23,
                     minutes: int = 59) -> DataFrame:
    return read_table(spark, root, "Transacoes").select(
        "Transacao_ID", shift(parse_event_time(F.col("Data_Hora")), days, hours, minutes).alias("shifted"))


def format_iso8601(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "Transacoes").select(
        "Transacao_ID", iso_text(parse_event_time(F.col("Data_Hora"))).alias("iso"))


# ---------------------------------------------------------------- seeded draws and key assignment

def seeded_columns(spark: SparkSession, root: str, seed: int = 42, lo: int = 1, hi: int = 100,
                   lo_cents: int = 0, hi_cents: int = 5_000_000,
                   categories: tuple[str, ...] = ("Débito", "Crédito", "Múltiplo")) -> DataFrame:
    """Customers with an integer, a money amount and a category drawn from the key and seed."""
    key = F.col("Cliente_ID")
    return read_table(spark, root, "Clientes").select(
        key, draw_int(seed, "draw_int", key, lo, hi).alias("draw_int"),
        draw_cents(seed, "draw_amount", key, lo_cents, hi_cents).alias("draw_amount"),
        draw_category(seed, "draw_category", key, list(categories)).alias("draw_category"))


def assign_parent_key(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """Each distinct account gets an owner drawn uniformly from the existing customer keys."""
    return assign.assign_parent_key(read_table(spark, root, "Contas"), "Conta_ID",
                                    read_table(spark, root, "Clientes"), "Cliente_ID", seed, "conta_cliente")


def assign_distinct_pair(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """Each distinct transfer gets an ordered pair of two different existing account keys."""
    return assign.assign_distinct_pair(read_table(spark, root, "Transacoes"), "Transacao_ID",
                                       read_table(spark, root, "Contas"), "Conta_ID",
                                       "Conta_Origem_ID", "Conta_Destino_ID", seed)


# ---------------------------------------------------------------- reference SQL (DuckDB, tables as views)

NORMALIZED_TAX_IDS_SQL = "SELECT Cliente_ID, replace(replace(CPF, '.', ''), '-', '') AS cpf_norm FROM clientes"

MASKED_CARD_NUMBERS_SQL = ("SELECT Cartao_ID, '**** **** **** ' || right(Numero_Cartao_Mascarado, 4) AS masked "
                           "FROM cartoes")

BRANCH_LABELS_SQL = "SELECT Agencia_ID, 'Agência ' || Cidade AS label FROM agencias"

SHIFTED_TRANSFER_TIMES_SQL = (
    r"SELECT Transacao_ID, CASE WHEN regexp_matches(Data_Hora, '^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:"
    r"[0-9]{2}(\.[0-9]{1,6})?$') THEN TRY_CAST(Data_Hora AS TIMESTAMP) END "
    r"+ INTERVAL 300 DAY + INTERVAL 23 HOUR + INTERVAL 59 MINUTE AS shifted FROM transacoes")

ISO_TRANSFER_TIMES_SQL = (
    r"SELECT Transacao_ID, CASE WHEN microsecond(ts) % 1000000 = 0 THEN strftime(ts, '%Y-%m-%dT%H:%M:%S') "
    r"ELSE strftime(ts, '%Y-%m-%dT%H:%M:%S.%f') END AS iso FROM (SELECT Transacao_ID, "
    r"CASE WHEN regexp_matches(Data_Hora, '^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:"
    r"[0-9]{2}(\.[0-9]{1,6})?$') THEN TRY_CAST(Data_Hora AS TIMESTAMP) END AS ts FROM transacoes)")
