"""Integrity checks: row counts, rule counts, keys, references, widths and card leaks.

References are checked by semi-join reduction: the distinct non-NULL values a child
uses (aggregated map-side, so a hot key costs one row per task) are anti-joined with
the parent keys.  Only that set of missing values, usually tiny, is joined back to
the child rows: broadcast when its size is proven small, otherwise a shuffle join
whose skewed partitions adaptive execution splits.  The large child table is
therefore never shuffled on a skewed reference column just to find orphans.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions import is_masked, mask_card_number, normalize_tax_id
from ledgerlake.operators.conform import CONVERSIONS_BY_TABLE, conversion_failed
from ledgerlake.session import checked_join
from ledgerlake.specs import BANK_TABLES, BY_NAME, RELATIONS, Relation, relations_of

Tables = dict[str, DataFrame]


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def orphan_flag(column: str) -> str:
    return f"_orphan_{column}"


# ---------------------------------------------------------------- filters and counts

def filter_self_transfers(transacoes: DataFrame) -> DataFrame:
    """Rows whose sender equals the receiver; a NULL on either side never matches."""
    return transacoes.where(F.col("Conta_Origem_ID") == F.col("Conta_Destino_ID"))


def filter_negative_balances(contas: DataFrame) -> DataFrame:
    """Accounts with Saldo < 0 as a double; zero, -0.0, NULL and NaN do not match."""
    return contas.where(F.col("Saldo") < F.lit(0.0))


def table_row_counts(tables: Tables) -> DataFrame:
    """One row per table with its row count; an empty table gives 0."""
    return _union([
        df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
        for name, df in tables.items()
    ])


def validation_report(tables: Tables) -> DataFrame:
    """Row count per table, then self-transfers and negative balances, which should both be 0.

    Each table is scanned once: its counts come from one aggregate and are then dealt into rows.
    """
    parts = []
    for name, df in tables.items():
        aggs = [F.count(F.lit(1)).alias("row_count")]
        if name == "Transacoes":
            aggs.append(F.count_if(F.col("Conta_Origem_ID") == F.col("Conta_Destino_ID")).alias("self_transfers"))
        if name == "Contas":
            aggs.append(F.count_if(F.col("Saldo") < F.lit(0.0)).alias("negative_balances"))
        counted = df.agg(*aggs)
        checks = F.explode(F.array(*[F.struct(F.lit(c).alias("check"), F.col(c).alias("value")) for c in counted.columns]))
        parts.append(counted.select(checks.alias("c")).select(
            F.lit(name).alias("table_name"), "c.check", "c.value",
            F.when(F.col("c.check") != "row_count", F.col("c.value") == 0).alias("passed")))
    return _union(parts)


# ---------------------------------------------------------------- references

def missing_references(child: DataFrame, columns: list[str], parent: DataFrame,
                       parent_column: str) -> DataFrame:
    """Distinct non-NULL values of the child columns that equal no parent key, as column 'value'."""
    # One scan of the child: its reference columns are exploded into one value column.
    values = F.col(columns[0]) if len(columns) == 1 else F.explode(F.array(*[F.col(c) for c in columns]))
    used = child.select(values.alias("value"))
    used = used.where(F.col("value").isNotNull()).distinct()
    keys = parent.select(F.col(parent_column).alias("value"))
    # Checkpointed once: the broadcast size check and the join then read the result
    # instead of scanning the child again.
    return used.join(keys, "value", "left_anti").checkpoint()


def flag_missing(df: DataFrame, column: str, missing: DataFrame, flag: str) -> DataFrame:
    """Add boolean flag: true when df[column] is non-NULL and in the missing set."""
    marks = missing.select(F.col("value").alias(column), F.lit(True).alias(flag))
    joined = checked_join(df, marks, column, "left")
    return joined.select(*df.columns, F.coalesce(F.col(flag), F.lit(False)).alias(flag))


def flag_references(tables: Tables, child: str, df: DataFrame | None = None) -> DataFrame:
    """The child table (or df, a table derived from it) with one orphan flag per declared reference.

    Relations to the same parent share one missing-value set, computed from the
    child table as read, which holds every value df can hold.
    """
    df = tables[child] if df is None else df
    by_parent: dict[tuple[str, str], list[Relation]] = {}
    for rel in relations_of(child):
        by_parent.setdefault((rel.parent, rel.parent_column), []).append(rel)
    for (parent, parent_column), rels in by_parent.items():
        missing = missing_references(tables[child], [r.child_column for r in rels],
                                     tables[parent], parent_column)
        for rel in rels:
            df = flag_missing(df, rel.child_column, missing, orphan_flag(rel.child_column))
    return df


def check_foreign_keys(tables: Tables) -> DataFrame:
    """Child rows whose non-NULL reference equals no parent key, one row per row and relation."""
    out = []
    for rel in RELATIONS:
        child = tables[rel.child]
        missing = missing_references(child, [rel.child_column], tables[rel.parent], rel.parent_column)
        hits = checked_join(child, missing.withColumnRenamed("value", rel.child_column),
                            rel.child_column, "left_semi")
        out.append(hits.select(
            F.lit(rel.child).alias("child_table"), F.lit(rel.child_column).alias("child_column"),
            F.col(BY_NAME[rel.child].key).alias("child_key"),
            F.col(rel.child_column).alias("fk_value")))
    return _union(out)


def orphan_counts(tables: Tables) -> DataFrame:
    """Per relation: orphan references and NULL references, 0 when there are none."""
    out = []
    for child in dict.fromkeys(r.child for r in RELATIONS):
        flagged = flag_references(tables, child)
        rels = relations_of(child)
        aggs = []
        for rel in rels:
            aggs.append(F.count_if(F.col(orphan_flag(rel.child_column))).alias(f"o_{rel.child_column}"))
            aggs.append(F.count_if(F.col(rel.child_column).isNull()).alias(f"n_{rel.child_column}"))
        counted = flagged.agg(*aggs)
        for rel in rels:
            out.append(counted.select(
                F.lit(rel.child).alias("child_table"), F.lit(rel.child_column).alias("child_column"),
                F.lit(rel.parent).alias("parent_table"),
                F.col(f"o_{rel.child_column}").cast("bigint").alias("orphan_rows"),
                F.col(f"n_{rel.child_column}").cast("bigint").alias("null_refs")))
    return _union(out)


# ---------------------------------------------------------------- keys and uniqueness

def check_primary_key(tables: Tables) -> DataFrame:
    """Key values held by more than one row, and a NULL-key line per table that has NULL keys."""
    out = []
    for name, df in tables.items():
        key = BY_NAME[name].key
        counted = df.groupBy(key).agg(F.count(F.lit(1)).alias("occurrences"))
        bad = counted.where((F.col("occurrences") > 1) | F.col(key).isNull())
        out.append(bad.select(F.lit(name).alias("table_name"), F.col(key).alias("key_value"),
                              "occurrences"))
    return _union(out)


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values of column stored in two or more rows, compared exactly."""
    counted = df.where(F.col(column).isNotNull()).groupBy(column).agg(
        F.count(F.lit(1)).alias("occurrences"))
    return counted.where(F.col("occurrences") > 1)


def check_declared_unique(tables: Tables) -> DataFrame:
    """Every value stored twice or more in a column its table spec declares unique.

    One row per (table, column, value) with its occurrences; NULLs may repeat.
    Values are compared as text exactly as stored.
    """
    out = []
    for spec in BANK_TABLES:
        for column in spec.unique:
            out.append(check_unique(tables[spec.name], column).select(
                F.lit(spec.name).alias("table_name"), F.lit(column).alias("column_name"),
                F.col(column).cast("string").alias("value"), "occurrences"))
    return _union(out)


def duplicate_tax_ids_normalized(clientes: DataFrame) -> DataFrame:
    """People registered under several customer IDs once punctuation is removed from the CPF.

    Numbers are counted first, so IDs are gathered only for those that repeat.
    """
    norm = clientes.select("Cliente_ID", normalize_tax_id(F.col("CPF")).alias("cpf_norm")).where(F.col("cpf_norm").isNotNull())
    repeated = norm.groupBy("cpf_norm").agg(
        F.count(F.lit(1)).alias("occurrences"),
        F.min("Cliente_ID").alias("first_cliente_id")).where(F.col("occurrences") > 1).checkpoint()
    ids = checked_join(norm, repeated.select("cpf_norm"), "cpf_norm", "left_semi").groupBy("cpf_norm").agg(
        F.sort_array(F.collect_set("Cliente_ID")).alias("cliente_ids"))
    return repeated.join(ids, "cpf_norm")


# ---------------------------------------------------------------- widths and card numbers

def check_column_widths(tables: Tables) -> DataFrame:
    """Per width-limited text column: values longer than the declared width, and the longest length."""
    out = []
    for spec in BANK_TABLES:
        if not spec.widths or spec.name not in tables:
            continue
        aggs = []
        for column, width in spec.widths.items():
            n = F.char_length(F.col(column))
            aggs += [F.count_if(n > width).alias(f"t_{column}"), F.max(n).alias(f"m_{column}")]
        counted = tables[spec.name].agg(*aggs)
        for column, width in spec.widths.items():
            out.append(counted.select(
                F.lit(spec.name).alias("table_name"), F.lit(column).alias("column_name"),
                F.lit(width).alias("width"), F.col(f"t_{column}").cast("bigint").alias("too_long"),
                F.col(f"m_{column}").cast("int").alias("max_length")))
    return _union(out)


def card_leak_scan(cartoes: DataFrame) -> DataFrame:
    """Stored card numbers not in masked form, re-masked so no more than four characters show."""
    value = F.col("Numero_Cartao_Mascarado")
    digits = F.regexp_replace(value, "[ -]", "")
    kind = F.when(digits.rlike(r"^[0-9]{13,19}\z"), F.lit("full_number")).otherwise(F.lit("other"))
    return cartoes.where(value.isNotNull() & ~is_masked(value)).select(
        "Cartao_ID", "Conta_ID", kind.alias("leak_kind"), mask_card_number(value).alias("remasked"))


# ---------------------------------------------------------------- scorecard

def quality_scorecard(tables: Tables) -> DataFrame:
    """One line per table: rows, exact copies, key conflicts, orphan rows, NULL references, bad values."""
    out = []
    for name, df in tables.items():
        spec = BY_NAME[name]
        rels = relations_of(name)
        flagged = flag_references(tables, name) if rels else df
        orphan = reduce(or_, [F.col(orphan_flag(r.child_column)) for r in rels]) if rels else F.lit(False)
        nulls = reduce(or_, [F.col(r.child_column).isNull() for r in rels]) if rels else F.lit(False)
        conversions = CONVERSIONS_BY_TABLE.get(name)
        bad = conversion_failed(conversions) if conversions else F.lit(False)
        flags = flagged.agg(
            F.count(F.lit(1)).alias("rows"), F.count_if(orphan).alias("orphan_rows"),
            F.count_if(nulls).alias("null_refs"), F.count_if(bad).alias("bad_values"),
        ).withColumn("table_name", F.lit(name))
        # Distinct rows, then distinct keys among them; NULL equals NULL in both groupings.
        per_row = df.groupBy(*spec.columns).agg(F.count(F.lit(1)).alias("n"))
        per_key = per_row.groupBy(spec.key).agg(F.count(F.lit(1)).alias("versions"))
        distinct = per_key.agg(F.sum("versions").alias("distinct_rows"),
                               F.count(F.lit(1)).alias("distinct_keys"))
        distinct = distinct.withColumn("table_name", F.lit(name))
        line = flags.join(distinct, "table_name").select(
            "table_name", F.col("rows").cast("bigint"),
            (F.col("rows") - F.coalesce(F.col("distinct_rows"), F.lit(0))).cast("bigint").alias("copies"),
            (F.coalesce(F.col("distinct_rows"), F.lit(0)) - F.col("distinct_keys")).cast("bigint").alias("key_conflicts"),
            F.col("orphan_rows").cast("bigint"), F.col("null_refs").cast("bigint"),
            F.col("bad_values").cast("bigint"))
        out.append(line)
    return _union(out)


def transfer_type_coverage(transacoes: DataFrame, tipos: DataFrame, declared: DataFrame) -> DataFrame:
    """The declared transfer types against the types the transfers use and the source's lookup table.

    One row per type ID that is declared or used by a transfer (a NULL ID is its own
    row): the declared description (NULL when undeclared), the transfers of that
    type, and whether the source's lookup table stores that ID with the declared
    description.  Transfers are counted per type first (map-side), so a type used by
    most transfers costs one row per task; the declared side has four rows and is
    broadcast.
    """
    used = transacoes.groupBy("Tipo_Transacao_ID").agg(F.count(F.lit(1)).alias("transfers"))
    agrees = (tipos.join(F.broadcast(declared), ["Tipo_Transacao_ID", "Descricao"], "left_semi")
              .select("Tipo_Transacao_ID").distinct().withColumn("source_agrees", F.lit(True)))
    merged = F.broadcast(declared).join(used, "Tipo_Transacao_ID", "full_outer")
    return merged.join(agrees, "Tipo_Transacao_ID", "left").select(
        "Tipo_Transacao_ID", "Descricao",
        F.coalesce("transfers", F.lit(0)).cast("bigint").alias("transfers"),
        F.coalesce("source_agrees", F.lit(False)).alias("source_agrees"))
