"""Find which columns refer to which keys, from the values alone."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.session import stored_table

# Least share of a column's values, in hundredths, that must occur in the key column.
LEAST_FOUND = 95


def value_counts(tables: dict[str, DataFrame], kind: str) -> DataFrame:
    """table, column, value and n: how often each value (null included) stands in each column of the given type."""
    parts = [next(iter(tables.values())).sparkSession.createDataFrame([], f"table string, column string, value {kind}, n long")]
    for name, df in tables.items():
        columns = [f.name for f in df.schema if f.dataType.simpleString() == kind]
        if columns:
            # Columns go by their number until counted: flat, fixed-size keys keep the counting table of a task small.
            counts = df.select(F.posexplode(F.array(*columns)).alias("number", "value")).groupBy("number", "value").agg(F.count("*").alias("n"))
            names = F.array(*map(F.lit, columns))
            parts.append(counts.select(F.lit(name).alias("table"), F.get(names, F.col("number")).alias("column"), "value", "n"))
    return reduce(DataFrame.unionByName, parts)


def discover_references(tables: dict[str, DataFrame], least_found: int = LEAST_FOUND) -> DataFrame:
    """Pairs of a column and a key column that holds at least 95 % of its values.

    A key column has no null and no value twice.  Only columns of one type are compared, whole numbers
    with each other and texts with each other, exactly as stored.  All columns are brought together by
    value, once: each value lists the columns that hold it, so no pair of columns needs a join of its own.
    """
    found = []
    for kind in ("bigint", "string"):
        counts = stored_table(value_counts(tables, kind), "value_counts")
        name = F.struct("table", "column").alias("name")
        columns = counts.groupBy(name).agg(F.sum(F.when(F.col("value").isNotNull(), F.col("n"))).alias("filled"), F.sum("n").alias("rows"),
                                           ((F.max("n") == 1) & (F.count_if(F.col("value").isNull()) == 0)).alias("is_key"))
        columns = stored_table(columns, "column_facts")
        held = counts.where("value IS NOT NULL").join(F.broadcast(columns), F.struct("table", "column") == F.col("name")) \
            .groupBy("value").agg(F.collect_list(F.struct("name", "n", "is_key")).alias("holders"))
        pairs = (held.select("holders", F.explode(F.filter("holders", lambda h: h["is_key"])).alias("parent"))
                 .select("parent", F.explode("holders").alias("child"))
                 .groupBy(F.col("child.name").alias("child"), F.col("parent.name").alias("parent"))
                 .agg(F.sum("child.n").alias("found"), F.count("*").alias("used")).where("child <> parent"))
        child, parent = (columns.select(F.col("name").alias(side), F.col(fact).alias(f"{side}_values")) for side, fact in (("child", "filled"), ("parent", "rows")))
        found.append(pairs.join(F.broadcast(child), "child").join(F.broadcast(parent), "parent").where(100 * F.col("found") >= least_found * F.col("child_values")))
    return reduce(DataFrame.unionByName, found).select(
        F.col("child.table").alias("child_table"), F.col("child.column").alias("child_column"), F.col("parent.table").alias("parent_table"),
        F.col("parent.column").alias("parent_column"), "child_values", "found", "parent_values", "used")
