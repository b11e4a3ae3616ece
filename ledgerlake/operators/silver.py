"""Silver rules: conform each table, reject rows with the first failing reason, keep the rest.

Each function returns (accepted, rejected).  Rejected rows keep their raw values and
carry a reason column; accepted plus rejected always equals the rows judged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions import mask_card_number, parse_iso_date, to_money
from ledgerlake.functions.text import fold_accents
from ledgerlake.operators.conform import (
    CLIENTES_CONVERSIONS, CONTAS_CONVERSIONS, EMPRESTIMOS_CONVERSIONS, TRANSACOES_CONVERSIONS,
    conversion_failed,
)
from ledgerlake.operators.dedup import last_versions
from ledgerlake.operators.integrity import flag_missing, missing_references
from ledgerlake.session import stored_table
from ledgerlake.sources.tables import DELIVERY

# Canonical card types, keyed by their trimmed, lower-case, accent-free spelling.
CARD_TYPES = {"debito": "Débito", "credito": "Crédito", "multiplo": "Múltiplo"}


def _first_reason(checks: list[tuple[Column, str]]) -> Column:
    out = None
    for cond, reason in checks:
        out = F.when(cond, F.lit(reason)) if out is None else out.when(cond, F.lit(reason))
    return out


def _split(judged: DataFrame, accepted_cols: list[Column], raw_cols: list[str],
           materialize: bool = False) -> tuple[DataFrame, DataFrame]:
    """(accepted, rejected) from judged rows.

    With materialize, judged is stored first, so writing both outputs computes
    the judgement once and a lost executor does not recompute it.
    """
    if materialize:
        judged = stored_table(judged.select(*raw_cols, "reason"), "judged_rows")
    accepted = judged.where(F.col("reason").isNull()).select(*accepted_cols)
    rejected = judged.where(F.col("reason").isNotNull()).select(*raw_cols, "reason")
    return accepted, rejected


def _flag(df: DataFrame, column: str, child: DataFrame, parent: DataFrame, parent_column: str,
          flag: str, child_columns: list[str] | None = None) -> DataFrame:
    missing = missing_references(child, child_columns or [column], parent, parent_column)
    return flag_missing(df, column, missing, flag)


def strip_outer_space(c: Column) -> Column:
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def judge_transacoes(versions: DataFrame, contas: DataFrame, tipos: DataFrame,
                     references: DataFrame | None = None) -> DataFrame:
    """versions with a reason column: the first failing rule, or NULL for an accepted row.

    Missing account and type sets come from references (default: versions itself),
    which must hold every reference value of versions; the delivered rows do.
    """
    references = versions if references is None else references
    accounts = ["Conta_Origem_ID", "Conta_Destino_ID"]
    missing_accounts = missing_references(references, accounts, contas, "Conta_ID")
    missing_types = missing_references(references, ["Tipo_Transacao_ID"], tipos, "Tipo_Transacao_ID")
    flagged = flag_missing(versions, "Conta_Origem_ID", missing_accounts, "_o1")
    flagged = flag_missing(flagged, "Conta_Destino_ID", missing_accounts, "_o2")
    flagged = flag_missing(flagged, "Tipo_Transacao_ID", missing_types, "_o3")
    return flagged.withColumn("reason", _first_reason([
        (conversion_failed(TRANSACOES_CONVERSIONS), "bad_value"),
        (F.col("_o1") | F.col("_o2"), "orphan_account"),
        (F.col("_o3"), "orphan_type"),
    ])).drop("_o1", "_o2", "_o3")


def conformed_transacoes_columns() -> list[Column]:
    """The Silver transfer columns, conformed from the raw ones."""
    return [
        F.col("Transacao_ID"), F.col("Conta_Origem_ID"), F.col("Conta_Destino_ID"),
        F.col("Tipo_Transacao_ID"), to_money(F.col("Valor")).alias("Valor"),
        TRANSACOES_CONVERSIONS["Data_Hora"](F.col("Data_Hora")).alias("Data_Hora"),
    ]


def silver_transacoes(delivered: DataFrame, contas: DataFrame, tipos: DataFrame, materialize: bool = False,
                      latest: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Last delivered version per Transacao_ID, conformed; bad values and orphan references rejected.

    delivered carries the delivery column, unless latest gives the last versions.  Missing account and type
    sets come from the delivered rows (a superset of the kept versions' references).
    """
    raw_cols = [c for c in delivered.columns if c != DELIVERY]
    latest = last_versions(delivered, "Transacao_ID") if latest is None else latest
    judged = judge_transacoes(latest, contas, tipos, delivered)
    return _split(judged, conformed_transacoes_columns(), raw_cols, materialize)


def plain_cpf(cpf: Column) -> Column:
    """A taxpayer number without outer white space, dots and hyphens."""
    return F.translate(strip_outer_space(cpf), ".-", "")


def judge_clientes(clientes: DataFrame) -> DataFrame:
    """clientes with a reason column: the first rule that a customer fails on its own, or NULL."""
    cpf = plain_cpf(F.col("CPF"))
    return clientes.withColumn("reason", _first_reason([
        (conversion_failed(CLIENTES_CONVERSIONS), "bad_date"),
        (cpf.isNotNull() & ~cpf.rlike(r"^[0-9]{11}\z"), "bad_cpf"),
        (F.char_length(F.col("Nome")) > 100, "too_long"),
    ]))


def settle_shared_cpf(judged: DataFrame) -> DataFrame:
    """judged customers, where of those without another fault the lowest Cliente_ID keeps each CPF."""
    judged = judged.withColumn("_cpf", plain_cpf(F.col("CPF"))) \
        .withColumn("reason", F.when(F.col("reason") != "duplicate_cpf", F.col("reason")))
    winners = (judged.where(F.col("reason").isNull() & F.col("_cpf").isNotNull())
               .groupBy("_cpf").agg(F.min("Cliente_ID").alias("Cliente_ID"))
               .withColumn("_winner", F.lit(True)))
    return judged.join(winners, ["_cpf", "Cliente_ID"], "left").withColumn(
        "reason", F.when(F.col("reason").isNull() & F.col("_cpf").isNotNull()
                         & F.col("_winner").isNull(), F.lit("duplicate_cpf")).otherwise(F.col("reason"))).drop("_cpf", "_winner")


def clientes_accepted_columns() -> list[Column]:
    """The Silver customer columns: plain CPF, and the birth date as a date."""
    return [F.col("Cliente_ID"), F.col("Nome"), plain_cpf(F.col("CPF")).alias("CPF"),
            parse_iso_date(F.col("Data_Nascimento")).alias("Data_Nascimento")]


def silver_clientes(clientes: DataFrame, materialize: bool = False) -> tuple[DataFrame, DataFrame]:
    """Normalised CPF, conformed birth date, one customer per CPF (lowest ID); others rejected."""
    return _split(settle_shared_cpf(judge_clientes(clientes)), clientes_accepted_columns(), clientes.columns, materialize)


def judge_contas(contas: DataFrame, clientes: DataFrame, agencias: DataFrame) -> DataFrame:
    """contas with a reason column: the first failing account rule, or NULL for an accepted row."""
    flagged = _flag(contas, "Cliente_ID", contas, clientes, "Cliente_ID", "_oc")
    flagged = _flag(flagged, "Agencia_ID", contas, agencias, "Agencia_ID", "_ob")
    return flagged.withColumn("reason", _first_reason([
        (conversion_failed(CONTAS_CONVERSIONS), "bad_value"),
        (F.col("_oc"), "orphan_customer"),
        (F.col("_ob"), "orphan_branch"),
    ])).drop("_oc", "_ob")


def contas_accepted_columns() -> list[Column]:
    """The Silver account columns: source columns with the balance as decimal(15,2)."""
    return [F.col("Conta_ID"), F.col("Cliente_ID"), F.col("Agencia_ID"), to_money(F.col("Saldo")).alias("Saldo")]


def silver_contas(contas: DataFrame, clientes: DataFrame, agencias: DataFrame,
                  materialize: bool = False) -> tuple[DataFrame, DataFrame]:
    """Balances as decimal(15,2); unconvertible balances and orphan owners or branches rejected."""
    return _split(judge_contas(contas, clientes, agencias), contas_accepted_columns(), contas.columns,
                  materialize)


def normalize_card_type(c: Column) -> Column:
    """Débito, Crédito or Múltiplo from any case, accent or outer-space variant; anything else NULL."""
    folded = fold_accents(strip_outer_space(c))
    out = None
    for plain, canonical in CARD_TYPES.items():
        out = (F.when(folded == plain, F.lit(canonical)) if out is None
               else out.when(folded == plain, F.lit(canonical)))
    return out


def judge_cartoes(cartoes: DataFrame, contas: DataFrame) -> DataFrame:
    """cartoes with masked numbers and a reason column: orphan_account, or NULL for an accepted card."""
    flagged = _flag(cartoes, "Conta_ID", cartoes, contas, "Conta_ID", "_oa")
    masked = flagged.withColumn("Numero_Cartao_Mascarado", mask_card_number(F.col("Numero_Cartao_Mascarado")))
    return masked.withColumn("reason", _first_reason([(F.col("_oa"), "orphan_account")])).drop("_oa")


def cartoes_accepted_columns() -> list[Column]:
    """The Silver card columns: masked number and one spelling for each card type."""
    return [F.col("Cartao_ID"), F.col("Conta_ID"), F.col("Numero_Cartao_Mascarado"),
            normalize_card_type(F.col("Tipo_Cartao")).alias("Tipo_Cartao")]


def silver_cartoes(cartoes: DataFrame, contas: DataFrame, materialize: bool = False) -> tuple[DataFrame, DataFrame]:
    """Every card number masked, card type normalised; orphan-account rows rejected (masked too)."""
    return _split(judge_cartoes(cartoes, contas), cartoes_accepted_columns(), cartoes.columns, materialize)


def judge_emprestimos(emprestimos: DataFrame, clientes: DataFrame) -> DataFrame:
    """emprestimos with a reason column: the first failing loan rule, or NULL for an accepted row."""
    flagged = _flag(emprestimos, "Cliente_ID", emprestimos, clientes, "Cliente_ID", "_oc")
    return flagged.withColumn("reason", _first_reason([
        (conversion_failed(EMPRESTIMOS_CONVERSIONS), "bad_value"),
        (F.col("_oc"), "orphan_customer"),
    ])).drop("_oc")


def emprestimos_accepted_columns() -> list[Column]:
    """The Silver loan columns, conformed from the raw ones."""
    return [F.col("Emprestimo_ID"), F.col("Cliente_ID")] + [
        EMPRESTIMOS_CONVERSIONS[c](F.col(c)).alias(c)
        for c in ("Valor_Contratado", "Parcelas", "Data_Contrato")]


def silver_emprestimos(emprestimos: DataFrame, clientes: DataFrame,
                       materialize: bool = False) -> tuple[DataFrame, DataFrame]:
    """Principal, instalments and contract date conformed; failed conversions and orphan borrowers rejected."""
    return _split(judge_emprestimos(emprestimos, clientes), emprestimos_accepted_columns(), emprestimos.columns, materialize)
