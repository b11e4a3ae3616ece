"""Erase the personal data of customers from every stored layer, while accounts, transfers and totals stay."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.operators import silver
from ledgerlake.plans.silver import BATCH_MARK, quarantine_rows
from ledgerlake.session import scratch_tables, stored_table
from ledgerlake.sources.sinks import raw_paths, write_csv, write_parquet
from ledgerlake.specs import BY_NAME

PERSONAL = {"Clientes": ("Nome", "CPF", "Data_Nascimento"), "Cartoes": ("Numero_Cartao_Mascarado",)}


def person_number(cpf: Column) -> Column:
    """The plain taxpayer number if it can name one person: 11 digits that aren't all equal; else NULL."""
    plain = silver.plain_cpf(cpf)
    return F.when(plain.rlike(r"^[0-9]{11}\z") & (plain != F.repeat(F.left(plain, F.lit(1)), F.lit(11))), plain)


def customers_to_erase(clientes: DataFrame, asked: DataFrame) -> DataFrame:
    """Cliente_ID and requested: the known customers among asked, and all others with the taxpayer number of one."""
    requested = clientes.join(asked.select("Cliente_ID"), "Cliente_ID", "left_semi")
    people = requested.select(person_number(F.col("CPF")).alias("person")).where("person IS NOT NULL").distinct()
    same = clientes.select("Cliente_ID", person_number(F.col("CPF")).alias("person")).join(people, "person", "left_semi")
    return requested.select("Cliente_ID", F.lit(True).alias("requested")) \
        .union(same.select("Cliente_ID", F.lit(False))).groupBy("Cliente_ID").agg(F.max("requested").alias("requested"))


def erasure_report(erased: DataFrame, contas: DataFrame, cartoes: DataFrame) -> DataFrame:
    """Each erased customer with the numbers of its accounts and of the cards on them."""
    owned = contas.join(erased, "Cliente_ID", "left_semi").select("Cliente_ID", "Conta_ID")
    accounts = owned.groupBy("Cliente_ID").agg(F.count("*").alias("accounts"))
    cards = owned.distinct().join(cartoes.groupBy("Conta_ID").agg(F.count("*").alias("cards")), "Conta_ID") \
        .groupBy("Cliente_ID").agg(F.sum("cards").alias("cards"))
    return erased.join(accounts, "Cliente_ID", "left").join(cards, "Cliente_ID", "left").na.fill(0, ["accounts", "cards"])


def without_personal_data(table: str, rows: DataFrame, key: str, erased: DataFrame) -> DataFrame:
    """rows with NULL in the personal columns of those whose key is in erased."""
    gone = erased.select(key).distinct().withColumn("_gone", F.lit(True))
    return rows.join(gone, key, "left").select(
        *(F.when(F.col("_gone").isNull(), F.col(c)).alias(c) if c in PERSONAL[table] else F.col(c) for c in rows.columns))


def erase_customers(spark: SparkSession, lake: str, asked: DataFrame) -> DataFrame:
    """Erase the customers whose Cliente_ID is in asked, and other records of the same people, from the lake of silver_load.

    Bronze (Parquet and CSV), Silver and quarantine become what they would be had the source never held
    the erased values.  Returns Cliente_ID, requested, accounts and cards of every erased customer.

    Bronze customers are replaced last, so after a failure the same call finds the same people again and
    finishes the work.  The copies that tables are replaced from are removed at the end.  Checkpoints of
    earlier jobs aren't part of the lake: let Spark remove them (spark.cleaner.referenceTracking.cleanCheckpoints).
    """
    raw = {name: spark.read.parquet(raw_paths(f"{lake}/bronze", name)[0]) for name in ("Clientes", "Contas", "Cartoes")}
    batch = spark.read.parquet(f"{lake}/{BATCH_MARK}").first()["lote_id"]
    report = stored_table(erasure_report(customers_to_erase(raw["Clientes"], asked), raw["Contas"], raw["Cartoes"]), "erase_customers")
    accounts = raw["Contas"].join(report, "Cliente_ID", "left_semi")

    with scratch_tables(spark, "erase_customers") as keep:
        clean = {"Cartoes": keep(without_personal_data("Cartoes", raw["Cartoes"], "Conta_ID", accounts)),
                 "Clientes": keep(without_personal_data("Clientes", raw["Clientes"], "Cliente_ID", report))}
        source = {name: rows.select(*BY_NAME[name].columns) for name, rows in clean.items()}
        judged = {"Cartoes": silver.silver_cartoes(source["Cartoes"], raw["Contas"]), "Clientes": silver.silver_clientes(source["Clientes"])}
        others = spark.read.parquet(f"{lake}/quarantine").where(~F.col("table_name").isin(*judged))
        quarantine = keep(reduce(DataFrame.unionByName, (quarantine_rows(name, rejected, batch) for name, (_, rejected) in judged.items()), others))
        quarantine.write.mode("overwrite").parquet(f"{lake}/quarantine")
        for name, (accepted, _) in judged.items():
            accepted.write.mode("overwrite").parquet(f"{lake}/silver/{name.lower()}")
        for name, rows in clean.items():
            parquet_path, csv_path = raw_paths(f"{lake}/bronze", name)
            write_csv(rows, csv_path)
            write_parquet(rows, parquet_path)
    return report
