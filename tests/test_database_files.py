"""Reads of many SQLite files: odd names, declared types, write-ahead logs, and files too large for one value."""

from __future__ import annotations

import os
import sqlite3
import tempfile

import pytest

from ledgerlake.sources.database_files import read_database_files


def write(path: str, rows: list[tuple], log: bool = False) -> None:
    con = sqlite3.connect(path)
    if log:
        con.execute("PRAGMA journal_mode=WAL")
    con.execute('CREATE TABLE Saldos (id INTEGER, "valor ""novo""" DECIMAL(9,2), taxa DOUBLE PRECISION, nome VARCHAR(9))')
    con.executemany("INSERT INTO Saldos VALUES (?, ?, ?, ?)", rows)
    con.commit()
    con.close()


@pytest.mark.parametrize("largest_value", [10**9, 10_000, 10])
def test_every_row_of_every_file(spark, tmp_root, largest_value):
    folder = tempfile.mkdtemp(dir=tmp_root)
    files = {"a b%20.sqlite": [(1, 1.5, 2.0, "é"), (1, 1.5, 2.0, "é"), (None, None, None, None)], "empty.sqlite": [],
             "large.sqlite": [(2**40 + i, i, 0.5, "x" * 9) for i in range(3000)]}
    for name, rows in files.items():
        write(os.path.join(folder, name), rows, log=name.startswith("a"))
    before = {name: open(os.path.join(folder, name), "rb").read() for name in files}
    read = read_database_files(spark, f"{folder}/*.sqlite", "Saldos", largest_value)
    assert read.dtypes == [("id", "bigint"), ('valor "novo"', "string"), ("taxa", "double"), ("nome", "string")]
    expected = [(i, None if v is None else str(v), t, n) for rows in files.values() for i, v, t, n in rows]
    assert sorted(map(tuple, read.collect()), key=repr) == sorted(expected, key=repr)
    assert before == {name: open(os.path.join(folder, name), "rb").read() for name in files}


def test_wrong_names_are_refused(spark, tmp_root):
    folder = tempfile.mkdtemp(dir=tmp_root)
    write(f"{folder}/one.sqlite", [])
    for table in ("Outra", 'x"; DROP TABLE Saldos'):
        with pytest.raises(ValueError):
            read_database_files(spark, folder, table)
