"""Customer segments against many plain k-means runs, and the layout for searches on two columns."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from bank_tables import data_dir
from compare import assert_same_rows
from ledgerlake.operators import layout
from ledgerlake.plans import bronze, gold
from ledgerlake.session import run_folder
from ledgerlake.sources.tables import read_table

MEASURES = ["total_balance", "total_principal", "transfers_out", "amount_out"]


def least_cost(points: np.ndarray, k: int) -> float:
    """Sum of squared distances of the best of 60 plain runs."""
    rng, best = np.random.default_rng(1), np.inf
    for _ in range(60):
        centres = points[rng.choice(len(points), k, replace=False)]
        for _ in range(40):
            own = ((points[:, None] - centres) ** 2).sum(2).argmin(1)
            centres = np.array([points[own == i].mean(0) if (own == i).any() else centres[i] for i in range(k)])
        best = min(best, ((points[:, None] - centres) ** 2).sum(2).min(1).sum())
    return best


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_segments_are_tight_and_nearest(spark, folder):
    position = gold.customer_position(spark, data_dir(folder)).toPandas()
    raw = position[MEASURES].astype(float).fillna(0).to_numpy()
    logs = np.sign(raw) * np.log1p(abs(raw))
    std = logs.std(0)
    points = np.where(std > 0, (logs - logs.mean(0)) / np.where(std > 0, std, 1), 0)
    found = {row.Cliente_ID: row for row in gold.customer_segments(spark, data_dir(folder)).collect()}
    assert set(found) == set(position["Cliente_ID"])
    own = np.array([found[key].segment for key in position["Cliente_ID"]])
    far = np.array([found[key].distance for key in position["Cliente_ID"]])
    assert set(own) == set(range(1, 6))
    centres = np.array([points[own == i].mean(0) for i in range(1, 6)])
    assert np.allclose(np.sqrt(((points - centres[own - 1]) ** 2).sum(1)), far)
    assert (np.sqrt(((points[:, None] - centres) ** 2).sum(2)).min(1) < far - 1e-9).mean() <= 0.01
    assert (far ** 2).sum() <= 1.1 * least_cost(points, 5)


def test_searches_read_few_files(spark):
    out, transfers = run_folder(spark, "test_layout"), read_table(spark, data_dir("sf0.001"), "Transacoes")
    files = bronze.store_by_both_accounts(spark, data_dir("sf0.001"), out).collect()
    stored = spark.read.parquet(f"{out}/transacoes")
    assert_same_rows(stored.select(*transfers.columns).collect(), transfers.collect())
    assert len(stored.inputFiles()) == len(files) == 64
    assert max(f["rows"] for f in files) <= 2 * -(-transfers.count() // 64)
    for side, column in (("sender", "Conta_Origem_ID"), ("receiver", "Conta_Destino_ID")):
        accounts = [row[0] for row in transfers.select(column).distinct().collect() if row[0] is not None]
        read = [sum(f[f"min_{side}"] is not None and f[f"min_{side}"] <= a <= f[f"max_{side}"] for f in files) for a in accounts]
        assert sum(read) / len(read) <= 0.3 * 64


def test_search_and_few_rows(spark):
    rows = [(i % 5 or None, i % 3, "x") for i in range(11)]
    out = run_folder(spark, "test_layout")
    ranges = layout.store_for_two_keys(spark.createDataFrame(rows, "a long, b long, c string"), "a", "b", out, 64)
    assert Counter(r["rows"] for r in ranges.collect()) == {1: 11}
    found = layout.read_matching(spark, out, ranges, "b", "second", 2).collect()
    assert sorted((r.a or 0, r.b) for r in found) == sorted((a or 0, b) for a, b, _ in rows if b == 2)
