"""Merkle proofs against a plain version that builds the trees in memory, on records made up for the tests."""

from __future__ import annotations

import hashlib

from ledgerlake.llm import queries


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def tree(nodes: list[str]) -> tuple[str, list[str]]:
    """Root, and the siblings of each node on the way to it, joined."""
    paths, place = [""] * len(nodes), list(range(len(nodes)))
    while len(nodes) > 1:
        for i, at in enumerate(place):
            run = nodes[at // 8 * 8:at // 8 * 8 + 8]
            paths[i] += "".join(run[:at % 8] + run[at % 8 + 1:])
            place[i] = at // 8
        nodes = [digest("".join(nodes[i:i + 8])) for i in range(0, len(nodes), 8)]
    return nodes[0], paths


def leaf(row: tuple) -> str:
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def by_hand(rows: list[tuple]) -> dict:
    """Rows are doc_id, source, lang, n_chars and text."""
    langs = sorted({row[2] for row in rows}, key=lambda lang: (lang is not None, (lang or "").encode()))
    trees = {lang: tree([leaf(row) for row in sorted(rows) if row[2] == lang]) for lang in langs}
    root, above = tree([trees[lang][0] for lang in langs])
    result = {}
    for lang, upper in zip(langs, above):
        for row, path in zip([row for row in sorted(rows) if row[2] == lang], trees[lang][1]):
            result[row[0]] = (leaf(row), trees[lang][0], root, digest(path + upper))
    return result


def test_equals_plain_trees(spark, tmp_path):
    """Trees of one, 8, 9, 600 and 5,000 leaves, so that some span several blocks and the last run has one node."""
    rows = []
    for lang, n in (("de", 1), (None, 8), ("en", 9), ("é", 600), ("zh", 5000), ("", 65)):
        rows += [(7 * len(rows) + i * 11, None if i % 5 else f"s{i}", lang, i if i % 4 else None, None if i % 6 == 2 else f"Text ß {i}") for i in range(n)]
    rows = list({row[0]: row for row in rows}.values())
    schema = "doc_id long, source string, lang string, n_chars long, text string"
    spark.createDataFrame(rows, schema).repartition(7).write.parquet(f"{tmp_path}/documents.parquet")
    found = queries.proven_documents(spark, str(tmp_path)).collect()
    assert {row.doc_id: (row.leaf, row.subroot, row.root, row.proof_sha256) for row in found} == by_hand(rows)
    assert len(found) == len(rows)
    assert all(row.verified == (row.folded_root == row.root) for row in found)
    assert 0.5 < sum(row.verified for row in found) / len(found) < 0.8


def test_no_records(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, source string, lang string, n_chars long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    assert queries.proven_documents(spark, str(tmp_path)).count() == 0
