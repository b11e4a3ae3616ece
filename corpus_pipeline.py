"""Turn a folder of raw documents into token files, in five stages.

Each stage gets what the one before it kept, as written to Parquet.  All stages but the last return
the columns of documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.llm import decontamination, jaccard_join, line_frequency, mixing, token_files
from ledgerlake.llm.queries import MIX_EXPONENT
from ledgerlake.session import run_folder

ORDER_SEED = 1


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the rules, and take boilerplate lines out of the others."""
    judged = line_frequency.judge_quality(docs).where("kept")
    return judged.withColumn("text", F.col("clean_text")).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of similar ones."""
    return jaccard_join.keep_one_of_each_group(docs).select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return decontamination.find_benchmark_passages(docs, benchmark).where(F.size("leak.spans") == 0).select(*docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that large sources weigh less, in random order."""
    return mixing.mix_sources(docs, mixing.tempered_weights(docs, MIX_EXPONENT)).select(*docs.columns)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write token files in random order and return each document's place, length and checksum, as read back.

    The place comes from a hash of the document's key and the number of the copy, so copies lie apart and a rerun
    gives the same order.
    """
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    copy = F.row_number().over(Window.partitionBy("doc_id").orderBy(F.xxhash64("text")))
    shards = token_files.write_token_files(docs.withColumn("copy", copy), tokenizer, run_folder(spark, "token_files"),
                                           order=F.xxhash64(F.lit(ORDER_SEED), "doc_id", "copy"))
    return token_files.read_token_facts(spark, shards).withColumnRenamed("key", "doc_id")


STAGES = [
    ("quality rules", apply_quality_rules),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("source mix", mix_to_weights),
    ("token files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder and return what the last one gives."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = run_folder(spark, name.replace(" ", "_"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
