"""Synthetic bank tables of any size, generated in parallel from spark.range.

Every value is a seeded draw from the row's own ID (see functions.draws), so a
table depends only on its parameters, never on the partition count.  Children
draw parent IDs from 1..count, which needs only the parent count, so tables can
be generated and written in any order and every reference is valid.
"""

from __future__ import annotations

import math
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.functions.draws import draw_category, draw_cents, draw_int, seeded_hash
from ledgerlake.functions.text import BRANCH_PREFIX, MASK_PREFIX
from ledgerlake.operators.assign import distinct_pair_positions
from ledgerlake.specs import AGENCIAS, CARTOES, CLIENTES, CONTAS, EMPRESTIMOS, TRANSACOES

ROWS_PER_PARTITION = 2_000_000
MIN_ROWS_PER_PARTITION = 20_000
DEFAULT_AS_OF = date(2026, 1, 1)

# Invented city names for branches; none is longer than 40 characters.
CITIES = [
    "Vale Claro", "Porto Areia", "Serra Alta", "Campo Verde", "Lagoa Funda", "Rio Manso",
    "Pedra Branca", "Monte Sereno", "Boa Colheita", "Santa Brisa", "Nova Aurora", "Ilha Mansa",
    "Barra Serena", "Colina Azul", "Ponte Velha", "Mata Grande", "Vila Orvalho", "Cachoeira Sol",
]
# Invented given names and family names for customers.
GIVEN_NAMES = [
    "Ana", "Bruno", "Clara", "Davi", "Elisa", "Fábio", "Gabriela", "Heitor", "Íris", "João",
    "Larissa", "Mateus", "Natália", "Otávio", "Paula", "Rafael", "Sofia", "Tiago", "Úrsula", "Vítor",
]
FAMILY_NAMES = [
    "Almeida", "Barros", "Campos", "Duarte", "Esteves", "Faria", "Gonçalves", "Holanda", "Inácio",
    "Jardim", "Lacerda", "Moraes", "Nogueira", "Otero", "Peixoto", "Queiroz", "Rocha", "Siqueira",
]
CARD_TYPES = ["Débito", "Crédito", "Múltiplo"]
INSTALMENTS = ["12", "24", "36", "48", "60"]
TRANSFER_START = "2025-01-01 00:00:00"
TRANSFER_MINUTES = 301 * 24 * 60  # whole minutes from 2025-01-01T00:00 to 2025-10-28T23:59
TAX_ID_SPACE = 10 ** 11


def id_range(spark: SparkSession, n: int, name: str) -> DataFrame:
    """IDs 1..n as bigint column name, split into partitions of bounded size.

    At most ROWS_PER_PARTITION rows per partition; a smaller table is still spread
    over the cluster's task slots as long as each keeps MIN_ROWS_PER_PARTITION rows.
    """
    slots = min(spark.sparkContext.defaultParallelism, math.ceil(n / MIN_ROWS_PER_PARTITION))
    parts = max(1, math.ceil(n / ROWS_PER_PARTITION), slots)
    return spark.range(1, n + 1, 1, parts).select(F.col("id").alias(name))


def _money_double(seed: int, tag: str, key: Column, lo_cents: int, hi_cents: int) -> Column:
    return draw_cents(seed, tag, key, lo_cents, hi_cents).cast("double")


def _date_between(seed: int, tag: str, key: Column, lo: Column, hi: Column) -> Column:
    """A date uniform from lo to hi, both included."""
    return F.date_add(lo, F.pmod(seeded_hash(seed, tag, key), F.datediff(hi, lo) + 1).cast("int"))


def synth_branches(spark: SparkSession, n: int, seed: int = 42) -> DataFrame:
    key = F.col("Agencia_ID")
    return id_range(spark, n, "Agencia_ID").select(
        key, F.concat(F.lit(BRANCH_PREFIX), draw_category(seed, "agencia_nome", key, CITIES)).alias("Nome_Agencia"),
        draw_category(seed, "agencia_cidade", key, CITIES).alias("Cidade"),
    ).select(*AGENCIAS.columns)


def tax_id_permutation(seed: int) -> tuple[int, int]:
    """Multiplier and offset of an affine permutation of 0..10^11-1 (the multiplier is prime to 10)."""
    a = 7_919_000_003 + 2 * (seed % 1_000_000) * 10
    while math.gcd(a, TAX_ID_SPACE) != 1:
        a += 2
    return a, (seed * 104_729) % TAX_ID_SPACE


def synth_customers(spark: SparkSession, n: int, seed: int = 42, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Customers 1..n; CPFs are an affine permutation of the ID, so no two rows share one."""
    if n > TAX_ID_SPACE:
        raise ValueError("at most 10^11 customers have distinct 11-digit taxpayer numbers")
    key = F.col("Cliente_ID")
    a, b = tax_id_permutation(seed)
    cpf = F.lpad(F.pmod((key - F.lit(1)).cast("decimal(38,0)") * F.lit(a) + F.lit(b), F.lit(TAX_ID_SPACE))
                 .cast("bigint").cast("string"), 11, "0")
    asof = F.lit(as_of.isoformat()).cast("date")
    born = _date_between(seed, "cliente_nascimento", key,
                         F.date_add(F.add_months(asof, -86 * 12), 1), F.add_months(asof, -18 * 12))
    name = F.concat_ws(" ", draw_category(seed, "cliente_nome", key, GIVEN_NAMES),
                       draw_category(seed, "cliente_sobrenome1", key, FAMILY_NAMES),
                       draw_category(seed, "cliente_sobrenome2", key, FAMILY_NAMES))
    return id_range(spark, n, "Cliente_ID").select(
        key, name.alias("Nome"), cpf.alias("CPF"), F.date_format(born, "yyyy-MM-dd").alias("Data_Nascimento"),
    ).select(*CLIENTES.columns)


def synth_accounts(spark: SparkSession, n: int, customers: int, branches: int, seed: int = 42) -> DataFrame:
    key = F.col("Conta_ID")
    return id_range(spark, n, "Conta_ID").select(
        key, draw_int(seed, "conta_cliente", key, 1, customers).alias("Cliente_ID"),
        draw_int(seed, "conta_agencia", key, 1, branches).alias("Agencia_ID"),
        _money_double(seed, "conta_saldo", key, 0, 5_000_000).alias("Saldo"),
    ).select(*CONTAS.columns)


def synth_cards(spark: SparkSession, n: int, accounts: int, seed: int = 42) -> DataFrame:
    key = F.col("Cartao_ID")
    digits = F.lpad(draw_int(seed, "cartao_digitos", key, 0, 9999).cast("string"), 4, "0")
    return id_range(spark, n, "Cartao_ID").select(
        key, draw_int(seed, "cartao_conta", key, 1, accounts).alias("Conta_ID"),
        F.concat(F.lit(MASK_PREFIX), digits).alias("Numero_Cartao_Mascarado"),
        draw_category(seed, "cartao_tipo", key, CARD_TYPES).alias("Tipo_Cartao"),
    ).select(*CARTOES.columns)


def synth_transactions(spark: SparkSession, n: int, accounts: int, types: int = 4, seed: int = 42) -> DataFrame:
    """Transfers 1..n between two different accounts of 1..accounts, at whole minutes of 2025."""
    if accounts < 2:
        raise ValueError("transfers need at least two accounts")
    key = F.col("Transacao_ID")
    a, b = distinct_pair_positions(seed, key, accounts, "transacao_origem", "transacao_destino")
    minute = draw_int(seed, "transacao_minuto", key, 0, TRANSFER_MINUTES - 1)
    when = F.lit(TRANSFER_START).cast("timestamp_ntz") + F.make_dt_interval(
        F.lit(0), F.lit(0), minute.cast("int"), F.lit(0))
    return id_range(spark, n, "Transacao_ID").select(
        key, (a + 1).alias("Conta_Origem_ID"), (b + 1).alias("Conta_Destino_ID"),
        draw_int(seed, "transacao_tipo", key, 1, types).alias("Tipo_Transacao_ID"),
        _money_double(seed, "transacao_valor", key, 500, 500_000).alias("Valor"),
        F.date_format(when, "yyyy-MM-dd'T'HH:mm:ss").alias("Data_Hora"),
    ).select(*TRANSACOES.columns)


def synth_loans(spark: SparkSession, n: int, customers: int, seed: int = 42,
                as_of: date = DEFAULT_AS_OF) -> DataFrame:
    key = F.col("Emprestimo_ID")
    asof = F.lit(as_of.isoformat()).cast("date")
    signed = _date_between(seed, "emprestimo_data", key, F.add_months(asof, -24), asof)
    return id_range(spark, n, "Emprestimo_ID").select(
        key, draw_int(seed, "emprestimo_cliente", key, 1, customers).alias("Cliente_ID"),
        _money_double(seed, "emprestimo_valor", key, 100_000, 3_000_000).alias("Valor_Contratado"),
        draw_category(seed, "emprestimo_parcelas", key, INSTALMENTS).cast("bigint").alias("Parcelas"),
        F.date_format(signed, "yyyy-MM-dd").alias("Data_Contrato"),
    ).select(*EMPRESTIMOS.columns)
