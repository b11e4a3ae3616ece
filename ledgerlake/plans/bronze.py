"""Bronze jobs: stamped copies of the source tables in Parquet and CSV, manifests,
incremental extracts, appends, clustered layouts and the keyed transfer merge.

Every job writes below a fresh folder of the shared root named by
spark.checkpoint.dir (or below an output root it is given) and returns what it
wrote, read back from the written files.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ledgerlake.functions import parse_event_time
from ledgerlake.operators import layout
from ledgerlake.operators.audit import AUDIT_COLUMNS, DEFAULT_SOURCE, Batch
from ledgerlake.operators.audit import stamp_audit_columns as stamp
from ledgerlake.operators.audit import with_batch_id, with_lineage, with_load_time
from ledgerlake.operators.dedup import last_of_repeated
from ledgerlake.operators.merge import DEFAULT_RANGE_WIDTH, merge_by_key, read_keyed
from ledgerlake.session import checked_join, path_exists, run_folder, stored_table
from ledgerlake.sources.sinks import raw_paths, read_csv, write_csv, write_dual_format, write_parquet
from ledgerlake.sources.tables import DELIVERY, read_bank, read_delivered, read_table, with_delivery_order
from ledgerlake.specs import BANK_TABLES, CONTAS, TRANSACOES

MANIFEST = "_load_manifest"
MARKS = "_marks"
# Last versions of the transfers that a batch holds more than once.
REPEATED = "_repeated_transfers"


# ---------------------------------------------------------------- stamping and sinks

def stamp_audit_columns(spark: SparkSession, root: str, source: str = DEFAULT_SOURCE) -> DataFrame:
    """Loans with the three audit columns of one new batch."""
    return stamp(read_table(spark, root, "Emprestimos"), Batch.start(source), "Emprestimos")


def lineage_column(spark: SparkSession, root: str, source: str = DEFAULT_SOURCE) -> DataFrame:
    """Transfers followed by arquivo_origem, the '<source>::Transacoes' lineage label."""
    return with_lineage(read_table(spark, root, "Transacoes"), Batch.start(source), "Transacoes")


def batch_id_column(spark: SparkSession, root: str, source: str = DEFAULT_SOURCE) -> DataFrame:
    """Transfers followed by lote_id, one batch ID shared by all rows."""
    return with_batch_id(read_table(spark, root, "Transacoes"), Batch.start(source))


def load_time_column(spark: SparkSession, root: str, source: str = DEFAULT_SOURCE) -> DataFrame:
    """Transfers followed by data_carga, one load time taken before the read."""
    return with_load_time(read_table(spark, root, "Transacoes"), Batch.start(source))


def sink_parquet(spark: SparkSession, root: str, out: str | None = None,
                 source: str = DEFAULT_SOURCE) -> DataFrame:
    """Stamped transfers replacing transacoes_raw.parquet; rows read back from the file."""
    out = out or run_folder(spark, "sink_parquet")
    stamped = stamp(read_table(spark, root, "Transacoes"), Batch.start(source), "Transacoes")
    parquet_path, _ = raw_paths(out, "Transacoes")
    write_parquet(stamped, parquet_path)
    return spark.read.schema(stamped.schema).parquet(parquet_path)


def sink_csv(spark: SparkSession, root: str, out: str | None = None,
             source: str = DEFAULT_SOURCE) -> DataFrame:
    """Stamped transfers replacing transacoes_raw.csv; rows read back with the stamped schema."""
    out = out or run_folder(spark, "sink_csv")
    stamped = stamp(read_table(spark, root, "Transacoes"), Batch.start(source), "Transacoes")
    _, csv_path = raw_paths(out, "Transacoes")
    write_csv(stamped, csv_path)
    return read_csv(spark, csv_path, stamped.schema)


def sink_dual_format(spark: SparkSession, root: str, out: str | None = None,
                     source: str = DEFAULT_SOURCE) -> DataFrame:
    """Stamped customers written to clientes_raw.parquet and clientes_raw.csv; rows read back from the CSV."""
    out = out or run_folder(spark, "sink_dual_format")
    stamped = stamp(read_table(spark, root, "Clientes"), Batch.start(source), "Clientes")
    _, _, csv_path = write_dual_format(stamped, out, "Clientes")
    return read_csv(spark, csv_path, stamped.schema)


# ---------------------------------------------------------------- full load and manifest

def run_full_load(spark: SparkSession, root: str, out: str, source: str = DEFAULT_SOURCE,
                  batch: Batch | None = None) -> Batch:
    """Copy all seven tables, stamped with one batch, to Parquet and CSV under out; manifest last.

    Every source is resolved before anything is written, so a missing table raises
    and leaves out untouched.  Row counts are taken while writing.

    Bronze files don't keep the order in which transfers were delivered.  So the last version of each
    transfer delivered more than once is stored beside them, for Silver.
    """
    batch = batch or Batch.start(source)
    tables = read_bank(spark, root)
    lines = []
    repeated = last_of_repeated(with_delivery_order(tables["Transacoes"]), "Transacao_ID").drop(DELIVERY)
    with_batch_id(repeated, batch).write.mode("overwrite").parquet(f"{out}/{REPEATED}")
    for spec in BANK_TABLES:
        rows, parquet_path, csv_path = write_dual_format(
            stamp(tables[spec.name], batch, spec.name), out, spec.name)
        lines.append((spec.name, rows, parquet_path, csv_path, batch.lote_id, batch.data_carga))
    manifest = spark.createDataFrame(
        lines, "table_name string, rows bigint, parquet_path string, csv_path string, "
               "lote_id string, data_carga string")
    (manifest.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("lote_id").parquet(f"{out}/{MANIFEST}"))
    return batch


def read_manifest(spark: SparkSession, out: str, lote_id: str) -> DataFrame:
    return spark.read.parquet(f"{out}/{MANIFEST}").where(F.col("lote_id") == lote_id)


def full_load(spark: SparkSession, root: str, out: str | None = None,
              source: str = DEFAULT_SOURCE) -> DataFrame:
    """Full Bronze load; one row per table with its rows, batch ID and load time."""
    out = out or run_folder(spark, "full_load")
    batch = run_full_load(spark, root, out, source)
    return read_manifest(spark, out, batch.lote_id).select("table_name", "rows", "lote_id", "data_carga")


def load_manifest(spark: SparkSession, root: str, out: str | None = None,
                  source: str = DEFAULT_SOURCE) -> DataFrame:
    """Full Bronze load; its manifest rows: rows, both paths and the batch ID per table."""
    out = out or run_folder(spark, "load_manifest")
    batch = run_full_load(spark, root, out, source)
    return read_manifest(spark, out, batch.lote_id).select(
        "table_name", "rows", "parquet_path", "csv_path", "lote_id")


def bronze_extract_transacoes(spark: SparkSession, root: str, out: str | None = None,
                              source: str = DEFAULT_SOURCE) -> DataFrame:
    """Transfers stamped and written in both formats; rows read back from the Parquet."""
    out = out or run_folder(spark, "bronze_extract_transacoes")
    stamped = stamp(read_table(spark, root, "Transacoes"), Batch.start(source), "Transacoes")
    _, parquet_path, _ = write_dual_format(stamped, out, "Transacoes")
    return spark.read.schema(stamped.schema).parquet(parquet_path)


def export_raw_csv(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Every source table as its own CSV with a header and no audit columns; rows written per table."""
    out = out or run_folder(spark, "export_raw_csv")
    tables = read_bank(spark, root)
    lines = [(spec.name, write_csv(tables[spec.name], raw_paths(out, spec.name)[1]))
             for spec in BANK_TABLES]
    return spark.createDataFrame(lines, "table_name string, rows bigint")


def entry_self_transfer_count(spark: SparkSession, root: str, out: str | None = None,
                              source: str = DEFAULT_SOURCE) -> DataFrame:
    """Stamp transfers, write them to Bronze Parquet, then count all rows and self-transfers from the files."""
    out = out or run_folder(spark, "entry_self_transfer_count")
    stamped = stamp(read_table(spark, root, "Transacoes"), Batch.start(source), "Transacoes")
    parquet_path, _ = raw_paths(out, "Transacoes")
    stamped.write.mode("overwrite").parquet(parquet_path)
    written = spark.read.parquet(parquet_path)
    return written.agg(
        F.count(F.lit(1)).cast("bigint").alias("total_rows"),
        F.count_if(F.col("Conta_Origem_ID") == F.col("Conta_Destino_ID")).cast("bigint").alias("self_transfers"))


# ---------------------------------------------------------------- incremental extracts

def save_mark(spark: SparkSession, out: str, job: str, lote_id: str, mark: str | None) -> None:
    """Store a job's high-water mark as text; called only after the batch is written."""
    spark.createDataFrame([(job, lote_id, mark)], "job string, lote_id string, mark string") \
        .write.mode("overwrite").parquet(f"{out}/{MARKS}/{job}")


def load_mark(spark: SparkSession, out: str, job: str) -> str | None:
    """The stored mark of a job, or None before its first run."""
    path = f"{out}/{MARKS}/{job}"
    if not path_exists(spark, path):
        return None
    row = spark.read.parquet(path).first()
    return row["mark"] if row else None


def append_batch(df: DataFrame, table_path: str, batch: Batch) -> None:
    """Write df, rows of one batch, as its lote_id partition of table_path; a rerun of the batch replaces it.

    The rows go straight to the batch's folder, so they need no sort by partition.
    """
    df.drop("lote_id").write.mode("overwrite").parquet(f"{table_path}/lote_id={batch.lote_id}")


def extract_by_id(spark: SparkSession, transacoes: DataFrame, out: str, batch: Batch,
                  mark: int | None = None) -> tuple[DataFrame, int]:
    """Append transfers with Transacao_ID above the mark as one batch; returns (batch rows, new mark).

    The mark defaults to the stored one (0 before the first run).  The new mark is
    the greatest ID written, observed during the write, or the old mark if nothing was.
    """
    job = "transacoes_by_id"
    if mark is None:
        stored = load_mark(spark, out, job)
        mark = int(stored) if stored is not None else 0
    picked = stamp(transacoes.where(F.col("Transacao_ID") > F.lit(mark)), batch, "Transacoes")
    seen = Observation()
    table_path = f"{out}/transacoes_bronze"
    append_batch(picked.observe(seen, F.max("Transacao_ID").alias("top")), table_path, batch)
    top = seen.get["top"]
    new_mark = int(top) if top is not None else mark
    save_mark(spark, out, job, batch.lote_id, str(new_mark))
    rows = spark.read.schema(picked.schema).parquet(table_path).where(F.col("lote_id") == batch.lote_id)
    return rows.select(*picked.columns), new_mark


def extract_by_time(spark: SparkSession, transacoes: DataFrame, out: str, batch: Batch,
                    mark: str | None = None) -> tuple[DataFrame, str | None]:
    """Append transfers whose valid Data_Hora is strictly after the time mark; returns (rows, new mark).

    No mark (a first run) selects every row with a valid time.  The new mark is the
    greatest selected time as ISO text, or the old mark when nothing was selected.
    """
    job = "transacoes_by_time"
    if mark is None:
        mark = load_mark(spark, out, job)
    ts = parse_event_time(F.col("Data_Hora"))
    cond = ts.isNotNull() if mark is None else ts > F.lit(mark).cast("timestamp_ntz")
    picked = stamp(transacoes.where(cond), batch, "Transacoes")
    seen = Observation()
    table_path = f"{out}/transacoes_bronze_by_time"
    append_batch(picked.observe(seen, F.date_format(F.max(ts), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").alias("top")),
                 table_path, batch)
    top = seen.get["top"]
    new_mark = top if top is not None else mark
    save_mark(spark, out, job, batch.lote_id, new_mark)
    rows = spark.read.schema(picked.schema).parquet(table_path).where(F.col("lote_id") == batch.lote_id)
    return rows.select(*picked.columns), new_mark


def incremental_load_by_id(spark: SparkSession, root: str, out: str | None = None, mark: int | None = None,
                           source: str = DEFAULT_SOURCE) -> DataFrame:
    """Incremental Bronze extract of transfers above an ID mark; by default the one stored below out."""
    out = out or run_folder(spark, "incremental_load_by_id")
    rows, _ = extract_by_id(spark, read_table(spark, root, "Transacoes"), out, Batch.start(source), mark)
    return rows


def incremental_load_by_time(spark: SparkSession, root: str, out: str | None = None,
                             mark: str | None = None, source: str = DEFAULT_SOURCE) -> DataFrame:
    """Incremental Bronze extract of transfers after a time mark (none on a first run)."""
    out = out or run_folder(spark, "incremental_load_by_time")
    rows, _ = extract_by_time(spark, read_table(spark, root, "Transacoes"), out, Batch.start(source), mark)
    return rows


def missing_copies(source: DataFrame, held: DataFrame) -> DataFrame:
    """Distinct transfers that source holds more often than held, with missing, the number of copies held lacks.

    The rows of both are counted together, one up and one down, on the six source columns.  They are brought
    together first, in as many parts as the session shuffles into: few are equal, so counting them before that,
    or in fewer parts, would only fill the memory of a task.
    """
    columns = TRANSACOES.columns
    parts = int(source.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    copies = source.select(*columns, F.lit(1).alias("n")).union(held.select(*columns, F.lit(-1).alias("n")))
    return copies.repartition(parts, "Transacao_ID", "Data_Hora") \
        .groupBy(*columns).agg(F.sum("n").alias("missing")).where("missing > 0")


def append_missing_transfers(spark: SparkSession, transacoes: DataFrame, out: str, batch: Batch) -> DataFrame:
    """Append the source transfers that loads by time left out; each distinct row with its missing copies.

    Late, undated and repeated rows are all found in one grouping.  A second repair finds nothing.
    """
    table_path = f"{out}/transacoes_bronze_by_time"
    columns = TRANSACOES.columns
    held = spark.read.schema(stamp(transacoes, batch, "Transacoes").schema).parquet(table_path)
    missing = stored_table(missing_copies(transacoes, held), "missing_transfers")
    rows = missing.withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("missing")))).select(*columns)
    append_batch(stamp(rows, batch, "Transacoes"), table_path, batch)
    return missing


# ---------------------------------------------------------------- appends and layouts

def _table_name(prefix: str) -> str:
    return f"{prefix}_{uuid.uuid4().hex[:12]}"


def create_empty_table(spark: SparkSession, name: str, schema, location: str) -> None:
    """An empty catalog table with the given schema, stored as Parquet at location."""
    spark.createDataFrame([], schema).write.mode("overwrite").option("path", location).saveAsTable(name)


def bulk_append(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Append accounts to an empty table in two batches, by column position; the table read back.

    The first batch holds the accounts with Conta_ID up to the midpoint of the key
    range, the second the rest (and any NULL key).
    """
    out = out or run_folder(spark, "bulk_append")
    name = _table_name("contas_append")
    create_empty_table(spark, name, CONTAS.schema, f"{out}/{name}")
    contas = read_table(spark, root, "Contas")
    bounds = contas.agg(F.min("Conta_ID").alias("lo"), F.max("Conta_ID").alias("hi")).first()
    mid = (bounds["lo"] + bounds["hi"]) // 2 if bounds["lo"] is not None else 0
    low = F.col("Conta_ID") <= F.lit(mid)
    for part in (contas.where(low), contas.where(~low | F.col("Conta_ID").isNull())):
        part.write.insertInto(name)
    return spark.table(name)


def cluster_by_key(spark: SparkSession, root: str, out: str | None = None,
                   buckets: int | None = None) -> DataFrame:
    """Store accounts bucketed by Cliente_ID and transfers by Conta_Origem_ID, then roll transfers up per customer.

    Transfers are reduced per sender inside their buckets (no exchange of the large
    table), joined to the accounts on the sender, then counted per customer.
    """
    out = out or run_folder(spark, "cluster_by_key")
    n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    contas_name, transacoes_name = _table_name("contas_by_cliente"), _table_name("transacoes_by_origem")
    # Rows go to the task of their bucket first, so that a bucket is one file.
    (read_table(spark, root, "Contas").repartition(n, "Cliente_ID").write.bucketBy(n, "Cliente_ID").sortBy("Cliente_ID")
     .option("path", f"{out}/{contas_name}").saveAsTable(contas_name))
    (read_table(spark, root, "Transacoes").repartition(n, "Conta_Origem_ID").write.bucketBy(n, "Conta_Origem_ID").sortBy("Conta_Origem_ID")
     .option("path", f"{out}/{transacoes_name}").saveAsTable(transacoes_name))
    return clustered_rollup(spark.table(contas_name), spark.table(transacoes_name))


def clustered_rollup(contas: DataFrame, transacoes: DataFrame) -> DataFrame:
    """Per customer: transfers sent from their accounts and the distinct accounts that sent."""
    per_sender = transacoes.groupBy("Conta_Origem_ID").agg(F.count(F.lit(1)).alias("n"))
    joined = per_sender.join(contas.select("Conta_ID", "Cliente_ID"),
                             per_sender["Conta_Origem_ID"] == contas["Conta_ID"])
    per_account = joined.where(F.col("Cliente_ID").isNotNull()).groupBy("Cliente_ID", "Conta_ID").agg(
        F.sum("n").alias("n"))
    return per_account.groupBy("Cliente_ID").agg(
        F.sum("n").cast("bigint").alias("transfers"), F.count(F.lit(1)).cast("bigint").alias("accounts"))


def store_by_both_accounts(spark: SparkSession, root: str, out: str | None = None, files: int = 64) -> DataFrame:
    """Store transfers so that a sender's and a receiver's are each found in few files; the range of accounts in each file."""
    out = out or run_folder(spark, "store_by_both_accounts")
    ranges = layout.store_for_two_keys(read_table(spark, root, "Transacoes"), "Conta_Origem_ID", "Conta_Destino_ID", f"{out}/transacoes", files)
    return ranges.select("file_no", "rows", F.col("min_first").alias("min_sender"), F.col("max_first").alias("max_sender"),
                         F.col("min_second").alias("min_receiver"), F.col("max_second").alias("max_receiver"))


# ---------------------------------------------------------------- keyed merge of transfers

def delivery_batches(delivered: DataFrame, batches: int) -> list[DataFrame]:
    """Split delivered rows into consecutive batches in delivery order.

    Each file is cut into `batches` runs of consecutive rows; batch i holds run i of
    every file, so batches follow delivery order within each file.  The run width of
    each file comes from a per-file table (one row per file) joined back on the file
    name, broadcast only when its size is proven small; nothing is collected.  A row's
    batch follows from its place in its file, so each batch reads the source itself.
    """
    file_col = F.col(f"{DELIVERY}.file")
    widths = delivered.groupBy(file_col.alias("_file")).agg(
        F.greatest(F.lit(1), F.ceil((F.max(f"{DELIVERY}.row") + 1) / F.lit(batches))).alias("_width")).checkpoint()
    tagged = checked_join(delivered.withColumn("_file", file_col), widths, "_file", "inner").withColumn(
        "_batch", F.floor(F.col(f"{DELIVERY}.row") / F.col("_width"))).drop("_file", "_width")
    return [tagged.where(F.col("_batch") == i).drop("_batch") for i in range(batches)]


def upsert_transacoes_silver(spark: SparkSession, root: str, out: str | None = None, batches: int = 3,
                             width: int = DEFAULT_RANGE_WIDTH) -> DataFrame:
    """Merge the delivered transfer records batch by batch into a table keyed on Transacao_ID."""
    out = out or run_folder(spark, "upsert_transacoes_silver")
    table_path = f"{out}/transacoes_keyed"
    for part in delivery_batches(read_delivered(spark, root, "Transacoes"), batches):
        merge_by_key(spark, table_path, part, "Transacao_ID", width)
    return read_keyed(spark, table_path, TRANSACOES.columns)


__all__ = [
    "AUDIT_COLUMNS", "batch_id_column", "bronze_extract_transacoes", "bulk_append", "cluster_by_key",
    "entry_self_transfer_count", "export_raw_csv", "full_load", "incremental_load_by_id",
    "incremental_load_by_time", "lineage_column", "load_manifest", "load_time_column", "sink_csv",
    "sink_dual_format", "sink_parquet", "stamp_audit_columns", "upsert_transacoes_silver",
]
