"""Text corpus operators against brute-force versions and exact round trips, on small and odd rows.

All texts, keys and passwords here are made up for the tests.
"""

from __future__ import annotations

import os
import random
import re
import time

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from ledgerlake.llm import (block_labeller, decontamination, jaccard_join, line_frequency, mixing, repeated_passages, secret_scan,
                            token_files, url_model, warc_archive)
from ledgerlake.session import run_folder

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def corpus() -> list[tuple]:
    """Texts with shared passages, near copies, repeated rows, nulls and white space."""
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdeéß", k=rng.randint(1, 5))) for _ in range(300)]
    passage = rng.choices(words, k=30)
    rows = []
    for i in range(60):
        own = rng.choices(words, k=rng.choice((2, 4, 40, 120)))
        if i % 4 == 0:
            own[len(own) // 2:len(own) // 2] = passage[:rng.randint(10, 30)]
        rows.append((i, rng.choice((" ", "\n", " \t")).join(own), "a"))
        if i % 5 == 0:
            for j in rng.sample(range(len(own)), min(len(own), rng.randint(0, 4))):
                own[j] = "EDIT"
            rows.append((100 + i, " ".join(own).upper() if i % 2 else " ".join(own), "b"))
    return [*rows, (0, rows[0][1], "a"), (200, None, "a"), (201, "", None), (202, " \n ", "b"), (None, "one odd row", "b")]


def frame(spark, rows=None):
    return spark.createDataFrame(corpus() if rows is None else rows, "doc_id long, text string, source string")


def found(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=repr)


def groups_by_all_pairs(rows: list[tuple]) -> list[tuple]:
    fold = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    sets = []
    for key, text, _ in rows:
        w = WORD.findall((text or "").translate(fold))
        sets.append((key, {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()))
    group = list(range(len(sets)))
    for i, (_, a) in enumerate(sets):
        for j, (_, b) in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b):
                group = [group[j] if g == group[i] else g for g in group]
    least = {g: min((k for (k, _), h in zip(sets, group) if h == g and k is not None), default=None) for g in group}
    return sorted(((k, len(s), least[g]) for (k, s), g in zip(sets, group)), key=repr)


def test_groups_equal_all_pairs(spark):
    assert found(jaccard_join.group_similar(frame(spark)), "doc_id", "n_shingles", "component_id") == groups_by_all_pairs(corpus())
    assert jaccard_join.group_similar(frame(spark, [])).count() == 0


def test_groups_of_many_loose_copies(spark, monkeypatch):
    """Copies about as far apart as the limit, short and long, on routes that are cut into blocks."""
    monkeypatch.setattr(jaccard_join, "TILE", 16)
    rng, rows = random.Random(3), []
    for size in (60, 900):
        base = [f"w{i}" for i in range(size)]
        for _ in range(90):
            text = list(base)
            for i in rng.sample(range(size), rng.randint(size // 60, size // 22)):
                text[i] = f"e{rng.random()}"
            rows.append((len(rows), " ".join(text), "a"))
    expected = groups_by_all_pairs(rows)
    assert 2 < len({row[2] for row in expected}) < len(rows)
    assert found(jaccard_join.group_similar(frame(spark, rows)), "doc_id", "n_shingles", "component_id") == expected


def test_repeated_passages_equal_brute_force(spark):
    first, expected = {}, []
    for key, text, _ in corpus():
        w = WORD.findall(text or "")
        for i in range(len(w) - 12):
            run = tuple(w[i:i + 13])
            first[run] = min(first.get(run, 1e9), 1e9 if key is None else key)
    for key, text, _ in corpus():
        w, gone = WORD.findall(text or ""), set()
        for i in range(len(w) - 12):
            if first[tuple(w[i:i + 13])] < (1e9 if key is None else key):
                gone.update(range(i, i + 13))
        expected.append((key, len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone)))
    assert found(repeated_passages.remove_repeated_passages(frame(spark)), "doc_id", "n_words", "n_removed", "kept_text") == sorted(expected, key=repr)


def test_benchmark_passages_in_one_and_in_many_blocks(spark):
    docs = frame(spark, [(1, "x A b-c D e f g h i j k y", "s"), (2, "short one", "s"), (3, None, "s"), (4, "é tiny É", "s")])
    items = spark.createDataFrame([(7, "a b c d e f g h i j"), (8, "tiny"), (9, None)], "item_id long, text string")
    for size in (10, 1):
        hits = decontamination.find_benchmark_passages(docs, items, block_items=size)
        assert found(hits.withColumn("n", decontamination.covered(F.col("leak.spans"))), "doc_id", "n", "leak.items", "leak.n_words") == [
            (1, 10, ["7"], 13), (2, 0, [], 2), (3, 0, [], 0), (4, 1, ["8"], 3)]


def test_text_counts_and_boilerplate(spark):
    docs = frame(spark, [(i, " ".join(f"w{i}x{j}" for j in range(80)) + "\nAll rights reserved", "h") for i in range(30)]
                 + [(90, "a b c a b c\nsame\nsame\n# $", "h"), (91, None, "h")])
    rows = {r["doc_id"]: r for r in line_frequency.judge_quality(docs).collect()}
    assert [rows[90][c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")] == [10, 16, 2, 1, 6]
    assert rows[3]["kept"] and "rights" not in rows[3]["clean_text"] and rows[91]["n_words"] == 0 and not rows[91]["kept"]


def test_shared_lines_of_a_large_host(spark, monkeypatch):
    """A line in 30 of 400 documents is boilerplate, whether the list of lines goes to all tasks or is joined."""
    docs = frame(spark, [(i, " ".join(f"w{i}x{j}" for j in range(60)) + ("\nRead more" if i < 30 else "\nRare" if i < 50 else ""), None)
                         for i in range(400)] + [(900, None, None)])
    for listed in (100, 0):
        monkeypatch.setattr(line_frequency, "LISTED_LINES", listed)
        rows = line_frequency.judge_quality(docs).collect()
        assert len(rows) == 401 and all(r["kept"] == (r["doc_id"] < 900) for r in rows)
        assert not any("Read more" in (r["clean_text"] or "") for r in rows)
        assert sum("Rare" in (r["clean_text"] or "") for r in rows) == 20


def test_copies_do_not_make_their_lines_boilerplate(spark):
    """A third of the rows are copies of two texts, exact or with a word changed; a line that many other texts share still goes."""
    rng = random.Random(8)

    def lines(name: str) -> list[str]:
        return [" ".join(f"{name}{line}x{i}" for i in range(25)) for line in range(4)]

    rows = [(i, "\n".join([*lines(f"own{i}w"), "Share this page"]), "h") for i in range(200)]
    for i in range(200, 300):
        text = lines("exact" if i % 2 else "near")
        if i % 2 == 0:
            at = rng.randrange(4)
            text[at] = text[at].replace(f"x{rng.randrange(25)} ", f"edit{i} ", 1)
        rows.append((i, "\n".join([*text, "Share this page"]), "h"))
    judged = line_frequency.judge_quality(frame(spark, rows)).collect()
    assert all(r["kept"] and r["words_left"] == 100 and "Share" not in r["clean_text"] for r in judged) and len(judged) == 300


def test_pages_that_are_mostly_boilerplate(spark):
    """Pages of one host share five lines of 30 words.  However large their part, the lines go; a page with little else is rejected."""
    shared = [" ".join(f"menu{line}x{i}" for i in range(30)) for line in range(5)]
    for own, kept in ((250, True), (200, True), (60, False)):
        rows = [(i, "\n".join([*shared, " ".join(f"own{i}x{j}" for j in range(own))]), "h") for i in range(100)]
        judged = line_frequency.judge_quality(frame(spark, rows)).collect()
        assert {(r["kept"], r["words_left"]) for r in judged} == {(kept, own)}


def test_passages_are_cut_out_of_texts(spark):
    """In one block or several, what is left of a text has every word outside the spans, with the signs around it."""
    rng = random.Random(2)
    vocabulary = [f"{c}{d}" for c in "aBéz" for d in range(4)]
    item = [rng.choice(vocabulary) for _ in range(60)]
    rows = []
    for i in range(40):
        at = rng.randrange(50)
        text = rng.choices(vocabulary, k=12) + item[at:at + rng.randint(5, 25)] + rng.choices(vocabulary, k=9) + item[:rng.choice((0, 10, 14))]
        rows.append((i, "(" + "".join(w + rng.choice((" ", ", ", "-", "\n")) for w in text), "a"))
    items = spark.createDataFrame([(i, " ".join(item[a:b])) for i, (a, b) in enumerate(((0, 30), (15, 60), (21, 44)))], "item_id long, text string")
    windows = {tuple(w.lower() for w in item[i:i + 10]) for i in range(51)}
    for size in (5, 1):
        docs = decontamination.find_benchmark_passages(frame(spark, [*rows, (90, None, "a")]), items, block_items=size)
        left = {r["doc_id"]: r["text"] for r in decontamination.remove_passages(docs).collect()}
        assert left.pop(90) is None
        for key, text, _ in rows:
            found = re.findall(r"[^\W_]+", text)
            hit = {j for i in range(len(found)) if tuple(w.lower() for w in found[i:i + 10]) in windows for j in range(i, i + 10)}
            assert re.findall(r"[^\W_]+", left[key]) == [w for i, w in enumerate(found) if i not in hit]
            assert hit or left[key] == text


def test_long_lists_of_checksums():
    """Made-up checksums: time grows with the list, not with its square."""
    rng = random.Random(3)
    text = "\n".join(f"{rng.getrandbits(256):064x}  {rng.getrandbits(150):040X}Zq" for _ in range(20_000))
    start = time.monotonic()
    found = secret_scan.find_secrets(text)
    assert sum(kind == 2 for _, kind, _ in found) >= 20_000 and time.monotonic() - start < 60
    assert all(a[2] <= b[0] for a, b in zip(found, found[1:]))


def test_long_page_beside_short_ones():
    """A page of 20,000 blocks runs alone, and pages get the same labels in any company."""
    labeller = block_labeller.BlockLabeller(1)
    rng = np.random.default_rng(1)
    pages = [rng.normal(0, 1, (n, block_labeller.INPUTS)).astype(np.float32) for n in (3, 20_000, 40, 0, 9)]
    together = labeller.chances(pages)
    assert [len(c) for c in together] == [3, 20_000, 40, 0, 9]
    assert all(np.allclose(c, labeller.chances([p])[0], atol=1e-4) for c, p in zip(together, pages))


def test_columns_with_the_names_of_helpers(spark):
    docs = frame(spark, [(i, " ".join(f"w{i}x{j}" for j in range(60)), "a") for i in range(40)])
    odd = docs.selectExpr("*", "doc_id AS q_host", "doc_id AS q_line", "doc_id AS mix_source", "doc_id AS n_words")
    for judged in (line_frequency.judge_quality(odd), mixing.mix_sources(odd, mixing.tempered_weights(odd, 1.0))):
        rows = judged.collect()
        assert rows and all(r["q_host"] == r["q_line"] == r["mix_source"] == r["doc_id"] for r in rows)
    assert line_frequency.judge_quality(odd.limit(0)).count() == 0
    assert mixing.mix_sources(odd.limit(0), mixing.tempered_weights(odd, 1.0)).count() == 0


def test_token_files_round_trip(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rows = [*corpus(), (300, "Don't STOP... it's <|endoftext|> 3.14, ΣΑΣ　x", "a")]
    shards = token_files.write_token_files(frame(spark, rows), path, run_folder(spark, "tokens"))
    plain, read = Tokenizer.from_file(path), []
    for shard in shards.orderBy("shard").collect():
        file = token_files.TokenShard(shard["path"])
        read += [file.ids(n).tolist() for n in range(len(file))]
    expected = [plain.encode(t or "", add_special_tokens=False).ids + [1] for k, t, _ in sorted(rows, key=lambda r: -1 if r[0] is None else r[0])]
    assert read == expected
    facts = token_files.read_token_facts(spark, shards).orderBy("start").collect()
    assert [f["start"] for f in facts] == np.cumsum([0, *map(len, expected[:-1])]).tolist()


def test_pipeline_writes_documents_in_random_order(spark):
    """Token files neither follow the keys nor hold the copies of a document side by side; a rerun gives the same order."""
    docs = frame(spark, [(i, f"text {i}", "a") for i in range(200) for _ in range(3)])
    first, again = ([r["doc_id"] for r in corpus_pipeline.write_tokens(spark, d, "").orderBy("start").collect()]
                    for d in (docs, docs.repartition(5)))
    assert first == again and sorted(first) == sorted([*range(200)] * 3)
    assert sum(a == b for a, b in zip(first, first[1:])) < 20 and 200 < sum(a < b for a, b in zip(first, first[1:])) < 400


def test_mix_meets_its_weights(spark):
    docs = spark.range(6000).select(F.col("id").alias("doc_id"), F.lit("abcd").alias("text"), F.when(F.col("id") % 6 == 0, "rare").otherwise("big").alias("source"))
    weights = spark.createDataFrame([("rare", 1.0), ("big", 1.0)], "source string, weight double")
    counts = dict(found(mixing.mix_sources(docs, weights).groupBy("source").count(), "source", "count"))
    assert all(abs(n - 3000) < 250 for n in counts.values())


def test_archive_gives_back_every_record(spark):
    long = "é" * 60
    pages = spark.createDataFrame([(1, "http://a/\r\nx", long), (2, None, long), (3, "u", "s"), (4, "u", "s"), (5, "u", None)], "page_id long, url string, html string")
    path = run_folder(spark, "archive")
    warc_archive.write_archive(pages, path)
    assert found(warc_archive.read_headers(spark, path), "record_key", "record_type", "refers_to") == [
        ("1", "response", None), ("2", "revisit", "1"), ("3", "response", None), ("4", "response", None), ("5", "response", None)]
    records = {r["record_key"]: bytes(r["record"]) for r in warc_archive.read_records(spark, path).collect()}
    assert records["1"].endswith(b"\r\n\r\n" + long.encode() + b"\r\n\r\n") and long.encode() not in records["2"]


def test_addresses(spark):
    pages = spark.createDataFrame([(1, "HTTP://A.Example.NET/en/x?q"), (2, "http://b.net"), (3, None), (4, "no address")], "page_id long, url string")
    rules = (("net/", "block"), ("example.net/en/", "allow"))
    assert found(url_model.judge_urls(pages, rules, None), "page_id", "host", "path", "rule", "verdict") == [
        (1, "a.example.net", "/en/x", "example.net/en/", "allow"), (2, "b.net", "", None, "allow"), (3, "", "", None, "allow"), (4, "", "", None, "allow")]


def test_repeated_addresses_do_not_fill_the_training_rows(spark):
    pages = [(i, f"http://{'bad' if i % 2 else 'good'}{i}.com/") for i in range(20)]
    labelled = spark.createDataFrame([(url, i % 2) for i, url in pages for _ in range(20)], "url string, blocked int")
    judged = url_model.judge_urls(spark.createDataFrame(pages, "page_id long, url string"), (), url_model.fit_url_model(labelled, max_rows=20))
    assert found(judged, "page_id", "verdict") == sorted(((i, "block" if i % 2 else "allow") for i, _ in pages), key=repr)


def test_secrets():
    text = 'é password = "hunter22" token: abc ' + "AKIA" + "Q7" * 9 + " plain words stay plain " + "0123456789abcdef" * 2
    assert [(secret_scan.KINDS[k], text[a:b]) for a, k, b in secret_scan.known_secrets(text)] == [
        ("assign", 'password = "hunter22'), ("access", "AKIA" + "Q7" * 9), ("hex", "0123456789abcdef" * 2)]
    assert secret_scan.find_secrets(None) == [] == secret_scan.find_secrets("an-ordinary-sentence-with-2-numbers-and-1-dash")


def test_random_keys_of_every_alphabet():
    """The keys are made up: drawn evenly from each alphabet, some without a digit."""
    rng, letters, digits = random.Random(4), "abcdefghijklmnopqrstuvwxyz", "0123456789"
    for alphabet in (digits + letters, digits + letters.upper(), letters.upper() + "234567", letters + letters.upper(),
                     letters + letters.upper() + digits + "+/", digits + "abcdef", digits + "ABCDEF"):
        keys = ["".join(rng.choices(alphabet, k=32)) for _ in range(300)]
        assert sum(secret_scan.find_secrets(f"it is {key} here") != [] for key in keys) > 270
    for words in ("internationalization", "INTERNATIONALIZATION", "getElementsByClassNameAndValue", "src/main/java/org/apache/spark/sql",
                  "Donaudampfschifffahrtsgesellschaft", "--------------------"):
        assert secret_scan.find_secrets(words) == []


def test_block_labels_on_held_out_pages():
    labeller = block_labeller.train_labeller()
    pages, labels = block_labeller.labelled_pages(99, 200)
    right = np.concatenate([(c > 0.5) == y for c, y in zip(labeller.chances(pages), labels)])
    assert right.mean() > 0.98
    assert block_labeller.main_texts(labeller, [None, "", "<p"], block_labeller.WordSlots())[:2] == ["", ""]
