"""The transfer-type lookup table, built as a literal relation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.specs import TIPOS_TRANSACAO

# Transfer types of the source system, by ID: 1 PIX, 2 TED, 3 DOC, 4 Boleto.
TRANSFER_TYPES = [(1, "PIX"), (2, "TED"), (3, "DOC"), (4, "Boleto")]


def literal_dimension(spark: SparkSession) -> DataFrame:
    """The four transfer types as a DataFrame with the Tipos_Transacao schema."""
    return spark.createDataFrame(TRANSFER_TYPES, TIPOS_TRANSACAO.schema)
