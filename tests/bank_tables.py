"""Where the test tables lie, and DuckDB views of them."""

from __future__ import annotations

import os

import duckdb

BANK_STEMS = ("clientes", "agencias", "contas", "cartoes", "tipos_transacao", "transacoes", "emprestimos")


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the seven bank tables of folder as views."""
    con = duckdb.connect()
    for stem in BANK_STEMS:
        con.execute(f"CREATE VIEW {stem} AS SELECT * FROM read_parquet('{folder}/{stem}.parquet')")
    return con
