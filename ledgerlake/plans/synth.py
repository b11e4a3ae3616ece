"""Synthetic-table jobs: generate bank tables sized like the given ones (or of any size).

Sizes default to the row counts of the tables in the folder, so the generated data
grows with the source.  synth_dataset writes all seven tables and verifies them
with the same key and reference checks as the quality scorecard.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.operators import synth
from ledgerlake.operators.integrity import quality_scorecard
from ledgerlake.session import run_folder
from ledgerlake.sources.literal import literal_dimension
from ledgerlake.sources.tables import read_table
from ledgerlake.specs import BANK_TABLES


def _rows(spark: SparkSession, root: str, name: str) -> int:
    return read_table(spark, root, name).count()


def synth_branches(spark: SparkSession, root: str, n: int | None = None, seed: int = 42) -> DataFrame:
    return synth.synth_branches(spark, n if n is not None else _rows(spark, root, "Agencias"), seed)


def synth_customers(spark: SparkSession, root: str, n: int | None = None, seed: int = 42,
                    as_of: date = synth.DEFAULT_AS_OF) -> DataFrame:
    return synth.synth_customers(spark, n if n is not None else _rows(spark, root, "Clientes"), seed, as_of)


def synth_accounts(spark: SparkSession, root: str, n: int | None = None, customers: int | None = None,
                   branches: int | None = None, seed: int = 42) -> DataFrame:
    return synth.synth_accounts(
        spark, n if n is not None else _rows(spark, root, "Contas"),
        customers if customers is not None else _rows(spark, root, "Clientes"),
        branches if branches is not None else _rows(spark, root, "Agencias"), seed)


def synth_cards(spark: SparkSession, root: str, n: int | None = None, accounts: int | None = None,
                seed: int = 42) -> DataFrame:
    return synth.synth_cards(spark, n if n is not None else _rows(spark, root, "Cartoes"),
                             accounts if accounts is not None else _rows(spark, root, "Contas"), seed)


def synth_transactions(spark: SparkSession, root: str, n: int | None = None, accounts: int | None = None,
                       types: int = 4, seed: int = 42) -> DataFrame:
    return synth.synth_transactions(spark, n if n is not None else _rows(spark, root, "Transacoes"),
                                    accounts if accounts is not None else _rows(spark, root, "Contas"),
                                    types, seed)


def synth_loans(spark: SparkSession, root: str, n: int | None = None, customers: int | None = None,
                seed: int = 42, as_of: date = synth.DEFAULT_AS_OF) -> DataFrame:
    return synth.synth_loans(spark, n if n is not None else _rows(spark, root, "Emprestimos"),
                             customers if customers is not None else _rows(spark, root, "Clientes"),
                             seed, as_of)


def generate_dataset(spark: SparkSession, sizes: dict[str, int], seed: int = 42,
                     as_of: date = synth.DEFAULT_AS_OF) -> dict[str, DataFrame]:
    """The seven tables, lazily, from one size per table (Tipos_Transacao is the fixed four)."""
    return {
        "Clientes": synth.synth_customers(spark, sizes["Clientes"], seed, as_of),
        "Agencias": synth.synth_branches(spark, sizes["Agencias"], seed),
        "Contas": synth.synth_accounts(spark, sizes["Contas"], sizes["Clientes"], sizes["Agencias"], seed),
        "Cartoes": synth.synth_cards(spark, sizes["Cartoes"], sizes["Contas"], seed),
        "Tipos_Transacao": literal_dimension(spark),
        "Transacoes": synth.synth_transactions(spark, sizes["Transacoes"], sizes["Contas"], 4, seed),
        "Emprestimos": synth.synth_loans(spark, sizes["Emprestimos"], sizes["Clientes"], seed, as_of),
    }


def synth_dataset(spark: SparkSession, root: str, out: str | None = None, sizes: dict[str, int] | None = None,
                  seed: int = 42, as_of: date = synth.DEFAULT_AS_OF) -> DataFrame:
    """Generate and write all seven tables, then report rows, orphan rows and key conflicts per table."""
    out = out or run_folder(spark, "synth_dataset")
    sizes = dict(sizes or {})
    for spec in BANK_TABLES:
        if spec.name != "Tipos_Transacao" and spec.name not in sizes:
            sizes[spec.name] = _rows(spark, root, spec.name)
    sizes["Tipos_Transacao"] = 4
    written = {}
    for name, df in generate_dataset(spark, sizes, seed, as_of).items():
        path = f"{out}/{name.lower()}.parquet"
        df.write.mode("overwrite").parquet(path)
        written[name] = spark.read.parquet(path)
    card = quality_scorecard(written)
    configured = spark.createDataFrame([(k, v) for k, v in sizes.items()], "table_name string, rows bigint")
    return configured.join(card.select("table_name", "orphan_rows", "key_conflicts"), "table_name")
