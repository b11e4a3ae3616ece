"""Alignment of two tokenizers against a plain version that encodes whole texts, on odd texts made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import pyarrow as pa
import pytest
import sentencepiece
from tokenizers import Tokenizer

from ledgerlake.llm import queries, token_alignment

FOLDER = os.environ["TOKENIZER_DIR"]


def texts() -> list[str | None]:
    rng = random.Random(8)
    signs = " \n\t'sdlreABCßé中文\U0001f642▁　 \x00,.=-_0189"
    words = ["".join(rng.choices(signs[3:], k=rng.randint(1, 9))) for _ in range(60)] + ["the", "house", "they're", "antidisestablishment"]
    found = [None, "", " ", "one", "a  b", " a", "a ", "x\n y", "=" * 500, "<|endoftext|> and </s> <s>", "tab\t end"]
    found += ["".join(rng.choices(signs, k=rng.randint(1, 30))) for _ in range(150)]
    return found + [rng.choice((" ", "\n")).join(rng.choices(words, k=rng.randint(1, 60))) for _ in range(60)]


def by_hand(texts: list[str | None]) -> list[tuple]:
    a = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=os.path.join(FOLDER, "piece_bpe_32k.model"))
    bytes_a = token_alignment.ByteTokenizer(os.path.join(FOLDER, "byte_bpe_50k.json")).bytes_of
    piece = [bytes([int(b.id_to_piece(n)[3:5], 16)]) if b.is_byte(n) else b.id_to_piece(n).replace("▁", " ").encode() for n in range(b.get_piece_size())]
    rows, counts = [], Counter()
    for text in texts:
        ids = (a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)) if text else ([], [])
        if text and any(b"".join(side[n] for n in part) != (" " + text).encode() for part, side in zip(ids, (bytes_a, piece))):
            ids = [], []
        ends = []
        for part, side in zip(ids, (bytes_a, piece)):
            at, own = 0, []
            for n in part:
                at += len(side[n])
                own.append(at)
            ends.append(own)
        groups, before = [], 0
        for end in sorted(set(ends[0]) & set(ends[1])):
            groups.append([[n for n, e in zip(part, own) if before < e <= end] for part, own in zip(ids, ends)])
            before = end
        links = Counter((x, y) for left, right in groups for x in left for y in right)
        counts.update(links.keys())
        rows.append((ids, groups, links))
    most = Counter()
    for (x, _), n in counts.items():
        most[x] = max(most[x], n)
    return [(len(ids[0]), len(ids[1]), len(groups), sum(links.values()), sum(n for pair, n in links.items() if counts[pair] == most[pair[0]]),
             sum(n * counts[pair] for pair, n in links.items()),
             hashlib.sha256(";".join("|".join(",".join(map(str, side)) for side in group) for group in groups).encode()).hexdigest() if ids[0] else "")
            for ids, groups, links in rows]


@pytest.mark.parametrize("broadcast_rows", [1_000_000, 40])
def test_equals_plain_alignment(spark, tmp_path, monkeypatch, broadcast_rows):
    """With few rows to broadcast, rare pairs take the way of a shuffle."""
    monkeypatch.setattr(token_alignment, "PIECE", 300)
    monkeypatch.setattr(token_alignment.score_links, "__defaults__", ("alignment", broadcast_rows))
    spark.createDataFrame(list(enumerate(texts())), "doc_id long, text string").repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    found = sorted(tuple(row) for row in queries.aligned_tokenizers(spark, str(tmp_path)).collect())
    assert found == [(i, *row) for i, row in enumerate(by_hand(texts()))]


def test_no_texts(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    assert queries.aligned_tokenizers(spark, str(tmp_path)).count() == 0


def test_results_leave_a_task_part_by_part(monkeypatch):
    monkeypatch.setattr(token_alignment, "PIECE", 10)
    monkeypatch.setattr(token_alignment.F, "arrow_udf", lambda function, kind: function)
    align = token_alignment.aligner(os.path.join(FOLDER, "byte_bpe_50k.json"), os.path.join(FOLDER, "piece_bpe_32k.model"))
    assert [len(part) for part in align(iter([pa.array(["eight by", "ten letters", None, "more of it"])]))] == [1, 2, 1]
