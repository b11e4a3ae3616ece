"""Jobs over a folder of corpus tables: documents, pages and benchmark, one <table>.parquet each.

Each job applies one operator to the whole table and returns one digest row for each input row.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm import (block_labeller, decontamination, jaccard_join, line_frequency, merkle_manifest, mixing, repeated_bytes, repeated_passages, secret_scan, token_alignment, token_files, url_model, warc_archive)
from ledgerlake.session import run_folder

URL_RULES = (("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow"))
MIX_EXPONENT = 0.5


def table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def text_sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def token_file_digest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents to token files, read them back, and give each one's place, length and checksum."""
    shards = token_files.write_token_files(table(spark, sf_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"),
                                           run_folder(spark, "token_files"))
    return token_files.read_token_facts(spark, shards).withColumnRenamed("key", "doc_id")


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Word counts, repeats and verdict of every document; boilerplate is judged within its source."""
    return line_frequency.judge_quality(table(spark, sf_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "words_left")


def mixed_sources(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents repeated or left out so that large sources weigh less: by the square root of their text."""
    docs = table(spark, sf_dir, "documents")
    return mixing.mix_sources(docs, mixing.tempered_weights(docs, MIX_EXPONENT))


def benchmark_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words of every document that lie in passages of the benchmark, and the items they come from."""
    found = decontamination.find_benchmark_passages(
        table(spark, sf_dir, "documents").select("doc_id", "text"), table(spark, sf_dir, "benchmark"))
    hit = decontamination.covered(F.col("leak.spans"))
    return found.select("doc_id", F.col("leak.n_words").alias("n_words"), hit.alias("n_hit"),
                        F.size("leak.items").cast("long").alias("n_items"), text_sha256(F.array_join("leak.items", ",")).alias("items_sha256"),
                        (F.size("leak.spans") > 0).alias("contaminated"))


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Block or allow every page by its address; the model learns from the pages that rules decide."""
    pages = table(spark, sf_dir, "pages").select("page_id", "url")
    matched = url_model.matching_rule(url_model.url_host(F.col("url")), url_model.url_path(F.col("url")), URL_RULES)
    labelled = pages.select("url", (matched["verdict"] == "block").cast("int").alias("blocked"))
    return url_model.judge_urls(pages, URL_RULES, url_model.fit_url_model(labelled)) \
        .select("page_id", "host", "path", "rule", "verdict", "score")


def warc_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive every page, read the archive back, and give each record's payload facts and type."""
    path = run_folder(spark, "warc_archive")
    warc_archive.write_archive(table(spark, sf_dir, "pages"), path)
    return warc_archive.read_headers(spark, path).join(warc_archive.read_payload_facts(spark, path), "digest").select(
        F.col("record_key").cast("long").alias("page_id"), "payload_bytes", F.col("digest").alias("payload_digest"),
        "record_type", F.col("refers_to").cast("long").alias("refers_to"))


def secret_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets of every document: how many of each known form, and where all of them stand."""
    found = secret_scan.scan_secrets(table(spark, sf_dir, "documents").select("doc_id", "text"))
    names = F.array(*map(F.lit, secret_scan.KINDS))

    def count(kind: int) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["first"], s["last"])), ",")

    return found.select("doc_id", count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"),
                        text_sha256(listed(F.filter("secrets", lambda s: s["kind"] < 3))).alias("base_sha256"),
                        listed(F.col("secrets")).alias("spans"))


def first_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of every document without the passages that earlier documents hold."""
    kept = repeated_passages.remove_repeated_passages(table(spark, sf_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", text_sha256(F.col("kept_text")).alias("kept_sha256"))


def similar_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group of near copies that every document belongs to, named by its smallest doc_id."""
    return jaccard_join.group_similar(table(spark, sf_dir, "documents"))


def main_text_of_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Article text of every web page, without menus, adverts, comments and the like."""
    pages = table(spark, sf_dir, "pages").select("page_id", "url", "html")
    found = block_labeller.extract_main_text(pages, block_labeller.train_labeller())
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def first_byte_strings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of every document without the 100-byte strings that start earlier in the corpus."""
    kept = repeated_bytes.remove_repeated_bytes(table(spark, sf_dir, "documents").select("doc_id", "text"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, span: n + span["last"] - span["first"])
    return kept.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
                       F.sha2("kept_bytes", 256).alias("kept_sha256"))


def proven_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merkle proof of every document; in a third of them the text is put in lower case, to show that the proof finds it."""
    docs = table(spark, sf_dir, "documents")
    fields = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    changed = F.when(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0, F.translate("text", upper, upper.lower())).otherwise(F.col("text"))
    leaves = docs.select("doc_id", "lang", merkle_manifest.record_digest(*fields, F.col("text")).alias("leaf"),
                         merkle_manifest.record_digest(*fields, changed).alias("claimed"))
    proven = merkle_manifest.prove_records(leaves, "lang", "doc_id", "leaf")
    folded = merkle_manifest.fold_path(F.col("claimed"), F.col("path"))
    return proven.select("doc_id", "leaf", "subroot", "root", merkle_manifest.path_digest(F.col("path")).alias("proof_sha256"), folded.alias("folded_root")) \
        .withColumn("verified", F.col("folded_root") == F.col("root"))


def aligned_tokenizers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How the tokens of two public tokenizers fit together in every document, and how common their links are in all."""
    folder = os.environ["TOKENIZER_DIR"]
    aligned = token_alignment.align_tokens(table(spark, sf_dir, "documents").select("doc_id", "text"),
                                           os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
    groups = F.when(F.col("alignment.n_a") == 0, "").otherwise(F.sha2("alignment.groups", 256)).alias("groups_sha256")
    scored = token_alignment.score_links(aligned.select("doc_id", *(F.col(f"alignment.{c}").alias(c) for c in ("n_a", "n_b", "n_groups", "n_links")), groups, "alignment"))
    return scored.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
