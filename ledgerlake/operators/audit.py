"""Bronze audit columns: lineage label, batch ID and load time.

All three are literals fixed once per run on the Spark driver, so every row of
every table in a run carries the same values whatever the partitioning or task
retries (a per-row uuid() or current_timestamp() would not).
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

AUDIT_COLUMNS = ("arquivo_origem", "lote_id", "data_carga")
DEFAULT_SOURCE = "testdata"


@dataclass(frozen=True)
class Batch:
    """One load run: a source label, a UUID4 batch ID and the UTC load time as ISO text."""

    source: str
    lote_id: str
    data_carga: str

    @staticmethod
    def start(source: str = DEFAULT_SOURCE) -> "Batch":
        """A new batch; the load time is taken now, before any table is read."""
        loaded = datetime.now(timezone.utc).replace(tzinfo=None).isoformat(timespec="microseconds")
        return Batch(source, str(uuid.uuid4()), loaded)

    def label(self, table: str) -> str:
        """Lineage label '<source>::<Table>'; the source is a plain name, never a connection string."""
        return f"{self.source}::{table}"


def with_lineage(df: DataFrame, batch: Batch, table: str) -> DataFrame:
    """df followed by arquivo_origem, the '<source>::<Table>' label of where its rows came from."""
    return df.select(*df.columns, F.lit(batch.label(table)).alias("arquivo_origem"))


def with_batch_id(df: DataFrame, batch: Batch) -> DataFrame:
    """df followed by lote_id, one UUID4 shared by every row of the batch (not one per row)."""
    return df.select(*df.columns, F.lit(batch.lote_id).alias("lote_id"))


def with_load_time(df: DataFrame, batch: Batch) -> DataFrame:
    """df followed by data_carga, the batch's load time taken once before any read."""
    return df.select(*df.columns, F.lit(batch.data_carga).alias("data_carga"))


def stamp_audit_columns(df: DataFrame, batch: Batch, table: str) -> DataFrame:
    """df with its rows and columns unchanged, followed by arquivo_origem, lote_id and data_carga."""
    return df.select(
        *df.columns,
        F.lit(batch.label(table)).alias("arquivo_origem"),
        F.lit(batch.lote_id).alias("lote_id"),
        F.lit(batch.data_carga).alias("data_carga"),
    )
