"""The jobs over a folder of corpus tables against plain Python versions of what they return, for every row."""

from __future__ import annotations

import os
import re
import zlib
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pyarrow.parquet as pq
import pytest
from bank_tables import data_dir
from tokenizers import Tokenizer

from ledgerlake.llm import queries

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
FOLDERS = ["sf0.001", "odd"]


def rows(folder: str, table: str) -> list[dict]:
    return pq.read_table(os.path.join(data_dir(folder), f"{table}.parquet")).to_pylist()


def digest(text: str | bytes) -> str:
    return sha256(text.encode() if isinstance(text, str) else text).hexdigest()


def assert_equal(df, columns: str, expected: list[tuple]) -> None:
    found = Counter(tuple(r) for r in df.select(*columns.split()).collect())
    wanted = Counter(expected)
    assert found == wanted, f"only in job: {list((found - wanted).items())[:3]}; only expected: {list((wanted - found).items())[:3]}"


def covered(starts, length: int, size: int) -> np.ndarray:
    """Marks the places that a run of the given length from one of the starts covers."""
    marks = np.zeros(size, bool)
    for i in starts:
        marks[i:i + length] = True
    return marks


def in_key_order(docs: list[dict]) -> list[dict]:
    return sorted(docs, key=lambda d: (d["doc_id"] is not None, d["doc_id"]))


def test_token_files(spark):
    """Only the folder without repeated keys, as those have no fixed order."""
    plain, start, expected = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")), 0, []
    for doc in in_key_order(rows("sf0.001", "documents")):
        ids = [*plain.encode(doc["text"] or "", add_special_tokens=False).ids, 1]
        expected.append((doc["doc_id"], start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert_equal(queries.token_file_digest(spark, data_dir("sf0.001")), "doc_id start n_tokens ids_crc32", expected)


@pytest.mark.parametrize("folder", FOLDERS)
def test_text_counts(spark, folder):
    expected = []
    for doc in rows(folder, "documents"):
        text = doc["text"] or ""
        words, lines = WORD.findall(text), [line for line in text.split("\n") if WORD.search(line)]
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        times = Counter(windows)
        repeated = int(covered([i for i, w in enumerate(windows) if times[w] > 1], 3, len(words)).sum())
        expected.append((doc["doc_id"], len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
                         repeated, len(words) < 50 or 100 * repeated > 50 * len(words)))
    assert_equal(queries.quality_verdicts(spark, data_dir(folder)), "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed", expected)


@pytest.mark.parametrize("folder", FOLDERS)
def test_benchmark_passages(spark, folder):
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    windows, expected = defaultdict(set), []
    for item in rows(folder, "benchmark"):
        words = word.findall((item["text"] or "").translate(LOWER))
        for i in range(max(1, len(words) - 9) if words else 0):
            windows[tuple(words[i:i + 10])].add(str(item["item_id"]))
    lengths = sorted({len(w) for w in windows})
    for doc in rows(folder, "documents"):
        words, hit, items = word.findall((doc["text"] or "").translate(LOWER)), set(), set()
        for size in lengths:
            for i in range(len(words) - size + 1):
                if (found := windows.get(tuple(words[i:i + size]))):
                    hit.update(range(i, i + size))
                    items |= found
        expected.append((doc["doc_id"], len(words), len(hit), len(items), digest(",".join(sorted(items))), bool(hit)))
    assert_equal(queries.benchmark_passages(spark, data_dir(folder)), "doc_id n_words n_hit n_items items_sha256 contaminated", expected)


@pytest.mark.parametrize("folder", FOLDERS)
def test_addresses(spark, folder):
    expected = []
    for page in rows(folder, "pages"):
        parts = re.search(r"://([^/?#]*)([^?#]*)", page["url"] or "")
        host, path = (parts[1].translate(LOWER), parts[2]) if parts else ("", "")
        fits = [rule for rule, _ in queries.URL_RULES if f".{host}".endswith("." + rule.split("/", 1)[0]) and path.startswith("/" + rule.split("/", 1)[1])]
        expected.append((page["page_id"], host, path, max(fits, key=len, default=None)))
    judged = queries.url_verdicts(spark, data_dir(folder)).cache()
    assert_equal(judged, "page_id host path rule", expected)
    verdicts = dict(queries.URL_RULES)
    assert all(r["verdict"] == verdicts.get(r["rule"], r["verdict"]) and r["verdict"] in ("allow", "block") for r in judged.collect())


def test_archive(spark):
    first, expected = {}, []
    for page in sorted(rows("sf0.001", "pages"), key=lambda p: p["page_id"]):
        payload = (page["html"] or "").encode()
        kept = first.setdefault(payload, page["page_id"]) if len(payload) >= 100 else page["page_id"]
        revisit = kept != page["page_id"]
        expected.append((page["page_id"], len(payload), digest(payload), "revisit" if revisit else "response", kept if revisit else None))
    assert_equal(queries.warc_round_trip(spark, data_dir("sf0.001")), "page_id payload_bytes payload_digest record_type refers_to", expected)


@pytest.mark.parametrize("folder", FOLDERS)
def test_first_passages(spark, folder):
    docs, first, expected = in_key_order(rows(folder, "documents")), {}, []
    for doc in docs:
        doc["words"] = WORD.findall(doc["text"] or "")
        for i in range(len(doc["words"]) - 12):
            first.setdefault(tuple(doc["words"][i:i + 13]), doc["doc_id"])
    for doc in docs:
        words = doc["words"]
        gone = covered([i for i in range(len(words) - 12) if first[tuple(words[i:i + 13])] != doc["doc_id"]], 13, len(words))
        expected.append((doc["doc_id"], len(words), int(gone.sum()), digest(" ".join(w for w, g in zip(words, gone) if not g))))
    assert_equal(queries.first_passages(spark, data_dir(folder)), "doc_id n_words n_removed kept_sha256", expected)


@pytest.mark.parametrize("folder", FOLDERS)
def test_known_secrets(spark, folder):
    assign = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
    expected = []
    for doc in rows(folder, "documents"):
        text = doc["text"] or ""
        spans = [[m.span() for m in assign.finditer(text) if len(m[2]) >= 6], [m.span() for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20],
                 [m.span() for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]]
        listed = sorted((a, kind, b) for kind, found in enumerate(spans) for a, b in found)
        expected.append((doc["doc_id"], *map(len, spans), digest(",".join(f"{('assign', 'access', 'hex')[kind]}:{a}:{b}" for a, kind, b in listed))))
    assert_equal(queries.secret_spans(spark, data_dir(folder)), "doc_id n_assign n_access n_hex base_sha256", expected)


def test_first_byte_strings(spark):
    first, expected = set(), []
    for doc in in_key_order(rows("sf0.001", "documents")):
        text = (doc["text"] or "").encode()
        starts = []
        for i in range(len(text) - 99):
            code = hash(text[i:i + 100])
            if code in first:
                starts.append(i)
            first.add(code)
        gone = covered(starts, 100, len(text))
        runs = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
        expected.append((doc["doc_id"], len(text), int(gone.sum()), runs, digest(np.frombuffer(text, np.uint8)[~gone].tobytes())))
    assert_equal(queries.first_byte_strings(spark, data_dir("sf0.001")), "doc_id n_bytes n_removed n_spans kept_sha256", expected)


def test_proven_documents(spark):
    def leaf(doc: dict, text: str | None) -> str:
        values = [*(doc[c] for c in ("doc_id", "source", "lang", "n_chars")), text]
        return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))

    def climb(nodes: list[str], paths: list[list]) -> str:
        """Root of nodes; adds to the path of each the siblings before and after it, level by level."""
        under = [[i] for i in range(len(nodes))]
        while len(nodes) > 1:
            for a in range(0, len(nodes), 8):
                for i in range(a, min(a + 8, len(nodes))):
                    for leaf_no in under[i]:
                        paths[leaf_no].append((nodes[a:i], nodes[i + 1:a + 8]))
            under = [sum(under[a:a + 8], []) for a in range(0, len(nodes), 8)]
            nodes = [digest("".join(nodes[a:a + 8])) for a in range(0, len(nodes), 8)]
        return nodes[0]

    docs, trees, expected = in_key_order(rows("sf0.001", "documents")), defaultdict(list), []
    for doc in docs:
        trees[doc["lang"]].append(doc)
    order = sorted(trees, key=lambda lang: (lang is not None, (lang or "").encode()))
    lower = {lang: [[] for _ in trees[lang]] for lang in order}
    subroots = [climb([leaf(d, d["text"]) for d in trees[lang]], lower[lang]) for lang in order]
    upper = [[] for _ in order]
    root = climb(subroots, upper)
    for lang, subroot, top in zip(order, subroots, upper):
        for doc, path in zip(trees[lang], lower[lang]):
            changed = zlib.crc32(str(doc["doc_id"]).encode()) % 3 == 0 and doc["text"] is not None
            folded = leaf(doc, doc["text"].translate(LOWER) if changed else doc["text"])
            for before, after in path + top:
                folded = digest("".join([*before, folded, *after]))
            proof = digest("".join(s for before, after in path + top for s in before + after))
            expected.append((doc["doc_id"], leaf(doc, doc["text"]), subroot, root, proof, folded, folded == root))
    assert_equal(queries.proven_documents(spark, data_dir("sf0.001")), "doc_id leaf subroot root proof_sha256 folded_root verified", expected)
