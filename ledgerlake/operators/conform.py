"""Convert runtime types (text and doubles) to the declared ones, flagging failed conversions.

A conversion fails when a non-NULL input becomes NULL; conform_ok is false exactly then.
Every conversion is a narrow projection, so it stays inside one code-generated stage.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions import parse_event_time, parse_iso_date, to_money

Conversion = Callable[[Column], Column]


def _to_int(c: Column) -> Column:
    return c.try_cast("int")


TRANSACOES_CONVERSIONS: dict[str, Conversion] = {"Valor": to_money, "Data_Hora": parse_event_time}
CLIENTES_CONVERSIONS: dict[str, Conversion] = {"Data_Nascimento": parse_iso_date}
CONTAS_CONVERSIONS: dict[str, Conversion] = {"Saldo": to_money}
EMPRESTIMOS_CONVERSIONS: dict[str, Conversion] = {
    "Valor_Contratado": to_money, "Parcelas": _to_int, "Data_Contrato": parse_iso_date,
}


def conversion_failed(conversions: dict[str, Conversion]) -> Column:
    """True when some non-NULL input column of conversions converts to NULL."""
    return reduce(or_, [F.col(c).isNotNull() & fn(F.col(c)).isNull() for c, fn in conversions.items()])


def conform(df: DataFrame, conversions: dict[str, Conversion], flag: str = "conform_ok") -> DataFrame:
    """Apply conversions in place, keep column order, and append the conform_ok flag."""
    cols = [fn(F.col(c)).alias(c) if (fn := conversions.get(c)) else F.col(c) for c in df.columns]
    return df.select(*cols, (~conversion_failed(conversions)).alias(flag))


def conform_transacoes(df: DataFrame) -> DataFrame:
    return conform(df, TRANSACOES_CONVERSIONS)


def conform_clientes(df: DataFrame) -> DataFrame:
    return conform(df, CLIENTES_CONVERSIONS)


def conform_contas(df: DataFrame) -> DataFrame:
    return conform(df, CONTAS_CONVERSIONS)


def conform_emprestimos(df: DataFrame) -> DataFrame:
    return conform(df, EMPRESTIMOS_CONVERSIONS)


# Conversions per table name, for checks that count unconvertible rows.
CONVERSIONS_BY_TABLE: dict[str, dict[str, Conversion]] = {
    "Transacoes": TRANSACOES_CONVERSIONS,
    "Clientes": CLIENTES_CONVERSIONS,
    "Contas": CONTAS_CONVERSIONS,
    "Emprestimos": EMPRESTIMOS_CONVERSIONS,
}


def conversion_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table and converted column: rows, non-NULL inputs and inputs that fail to convert.

    Each table is scanned once: one global aggregate computes every column's counts,
    and inline() turns that single row into one row per column.
    """
    frames = []
    for table, conversions in CONVERSIONS_BY_TABLE.items():
        df = tables[table]
        counts = [F.count(F.lit(1)).alias("rows")]
        for c, fn in conversions.items():
            counts.append(F.count(c).alias(f"{c}__in"))
            counts.append(F.count_if(F.col(c).isNotNull() & fn(F.col(c)).isNull()).alias(f"{c}__bad"))
        per_column = F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(f"{c}__in").alias("non_null_values"),
                     F.col(f"{c}__bad").alias("unconvertible"))
            for c in conversions])
        frames.append(df.agg(*counts).select(
            F.lit(table).alias("table_name"), F.col("rows").cast("bigint"), F.inline(per_column)))
    report = reduce(lambda a, b: a.unionByName(b), frames)
    return report.select("table_name", "column_name", "rows",
                         F.col("non_null_values").cast("bigint"), F.col("unconvertible").cast("bigint"))
