"""Deduplication: exact copies, keep-first by a normalised key, and last delivered version per key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions import normalize_tax_id
from ledgerlake.session import BROADCAST_ROW_LIMIT, parts_for, stored_table
from ledgerlake.sources.tables import DELIVERY

# Keys that may be broadcast as runs: the numbers that share all but their last RUN_BITS bits are one row.
BROADCAST_KEY_LIMIT = 10_000_000
RUN_BITS = 10


def drop_exact_copies(df: DataFrame) -> DataFrame:
    """One row per distinct full row; NULL equals NULL.  Copies collapse map-side first."""
    return df.dropDuplicates()


def keep_first_by(df: DataFrame, key: Column, order_column: str) -> DataFrame:
    """Of rows sharing a non-NULL key, keep the one with the lowest order_column; keep NULL-key rows.

    The winners are found with a min aggregate (partial aggregation absorbs a hot key)
    and matched back on (key, order value), which spreads a hot key over many tasks.
    """
    keyed = df.withColumn("_k", key)
    winners = (keyed.where(F.col("_k").isNotNull()).groupBy("_k")
               .agg(F.min(order_column).alias(order_column)))
    kept = keyed.join(winners, ["_k", order_column], "left_semi")
    return kept.unionByName(keyed.where(F.col("_k").isNull())).select(*df.columns)


def dedup_by_key(clientes: DataFrame) -> DataFrame:
    """Keep-first customers on the punctuation-free CPF: the lowest Cliente_ID per number survives."""
    return keep_first_by(clientes, normalize_tax_id(F.col("CPF")), "Cliente_ID")


def last_versions(delivered: DataFrame, key: str, parts: int | None = None) -> DataFrame:
    """Per key, its last delivered row (greatest delivery position); delivery column kept.

    The last version is the one that no other follows.  Rows are shuffled once and sorted only after
    that; an aggregate that keeps whole rows would sort them before the shuffle as well.  They go to as many
    parts as given, or as the session shuffles into.
    """
    if parts:
        delivered = delivered.repartition(parts, key)
    cols = [c for c in delivered.columns if c != DELIVERY]
    follows = F.lead(F.lit(True)).over(Window.partitionBy(key).orderBy(DELIVERY))
    return delivered.withColumn("_follows", follows).where(F.col("_follows").isNull()).select(*cols, DELIVERY)


def flag_keys(df: DataFrame, key: str, keys: DataFrame, flag: str) -> DataFrame:
    """Add boolean flag: true when df[key], a whole number, is in keys, which holds each once under the same name.

    Runs of keys take a few bytes for each key, so millions of them are still broadcast and df isn't shuffled.
    More than that are joined with a shuffle.
    """
    place = F.col(key).bitwiseAND(F.lit(2 ** RUN_BITS - 1)).cast("int")
    run = F.shiftright(key, RUN_BITS)
    runs = stored_table(keys.where(F.col(key).isNotNull()).groupBy(run.alias("_run")).agg(F.collect_list(place).alias("_places")), "key_runs")
    held = runs.agg(F.count("*").alias("runs"), F.coalesce(F.sum(F.size("_places")), F.lit(0)).alias("keys")).first()
    if held["runs"] <= BROADCAST_ROW_LIMIT and held["keys"] <= BROADCAST_KEY_LIMIT:
        joined, found = df.withColumn("_run", run).join(F.broadcast(runs), "_run", "left"), F.array_contains("_places", place)
    else:
        joined, found = df.join(keys.select(key, F.lit(True).alias("_found")), key, "left"), F.col("_found")
    return joined.select(*df.columns, F.coalesce(found, F.lit(False)).alias(flag))


def last_of_repeated(delivered: DataFrame, key: str) -> DataFrame:
    """The last delivered row of each key that was delivered more than once, and of the rows without a key.

    Only the keys of all rows are shuffled, and whole rows just for repeated keys.  Keys are counted after
    the shuffle: few are equal, so counting them before would only fill the memory of a task.
    """
    counts = delivered.select(key).repartition(parts_for(delivered), key).groupBy(key).agg(F.count("*").alias("_n"))
    keys = stored_table(counts.where((F.col("_n") > 1) & F.col(key).isNotNull()).select(key), "repeated_keys")
    flagged = flag_keys(delivered, key, keys, "_repeated")
    return last_versions(flagged.where(F.col("_repeated") | F.col(key).isNull()).drop("_repeated"), key)


def with_last_of_repeated(rows: DataFrame, key: str, last: DataFrame) -> DataFrame:
    """The last version of every key in rows, in any order, where last is what last_of_repeated found for them."""
    flagged = flag_keys(rows, key, last.select(key), "_repeated")
    return flagged.where(~F.col("_repeated") & F.col(key).isNotNull()).drop("_repeated").unionByName(last.select(*rows.columns))


def transfer_corrections(delivered: DataFrame) -> DataFrame:
    """Transfer IDs delivered in two or more distinct versions, with first and last delivered values.

    Two aggregation steps: distinct full rows (copies collapse map-side), then per ID.
    """
    cols = [c for c in delivered.columns if c != DELIVERY]
    per_version = delivered.groupBy(*cols).agg(
        F.count(F.lit(1)).alias("n"), F.min(DELIVERY).alias("first"), F.max(DELIVERY).alias("last"))
    vals = F.struct(F.col("Valor"), F.col("Data_Hora"))
    per_id = per_version.groupBy("Transacao_ID").agg(
        F.count(F.lit(1)).alias("versions"), F.sum("n").alias("deliveries"),
        F.min_by(vals, F.col("first")).alias("f"), F.max_by(vals, F.col("last")).alias("l"))
    return per_id.where(F.col("versions") > 1).select(
        "Transacao_ID", F.col("versions").cast("bigint"), F.col("deliveries").cast("bigint"),
        F.col("f.Valor").alias("first_valor"), F.col("f.Data_Hora").alias("first_data_hora"),
        F.col("l.Valor").alias("last_valor"), F.col("l.Data_Hora").alias("last_data_hora"))
