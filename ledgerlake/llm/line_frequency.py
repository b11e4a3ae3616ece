"""Quality rules for texts: word counts and repeats, and lines that many documents of a host share.

A line is boilerplate if it stands in more than a set number of its host's documents, however many
the host has.  Such lines are removed.  A document that loses too much of its text that way is depleted and is rejected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.storage import stored
from ledgerlake.session import checked_join, fits_broadcast

SPACE = r"[\x20\x09-\x0D]+"
BLANKS = "\x20\x09\x0a\x0b\x0c\x0d"
MIN_WORDS = 50
MAX_REPEATED_SHARE = 50
LINE_DOCUMENTS = 20
LISTED_LINES = 20_000
LISTED_PASSAGES = 200_000
# A text is judged by up to 64 of its passages, and is a copy if other texts hold at least this share of them.  Texts that
# share 75 % of all passages that both hold share 86 % of their own.
SAMPLE_BITS = 6
COPY_SHARE = 0.8
ONE_DOCUMENT = 1 << 32
MIN_SHARE_LEFT = 0.5


def words(text: Column) -> Column:
    """Runs of characters other than ASCII white space."""
    trimmed = F.btrim(text, F.lit(BLANKS))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, SPACE))


def settled(column: Column) -> Column:
    """column as the only element of an exploded array, which the optimizer doesn't fold into later steps.

    Without it a filter on a result would work out the word windows anew for each of their elements.
    """
    return F.explode(F.array(column))


def text_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """docs with n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words; a null text has none.

    word_chars counts the code points in words, n_symbols the characters # * $ % & | < >,
    n_dup_lines the lines with a word that equal an earlier line, and n_repeat_words the words in
    3-word windows that occur again in the text.  Windows are compared by a 64-bit hash.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(whole, "\n"), lambda line: F.btrim(line, F.lit(BLANKS)) != "")
    windows = F.when(F.size("q_words") >= 3, F.sort_array(F.transform(
        F.sequence(F.lit(0), F.size("q_words") - 3),
        lambda i: F.struct(F.xxhash64(F.get("q_words", i), F.get("q_words", i + 1), F.get("q_words", i + 2)).alias("hash"), i.alias("at")))))
    again = F.filter("q_windows", lambda w, i: (w["hash"] == F.get("q_windows", i - 1)["hash"]).eqNullSafe(True)
                     | (w["hash"] == F.get("q_windows", i + 1)["hash"]).eqNullSafe(True))
    return (docs.withColumn("q_words", settled(words(whole))).withColumn("q_lines", lines)
            .withColumn("q_windows", settled(windows)).withColumn("q_again", settled(F.transform(again, lambda w: w["at"])))
            .withColumn("n_words", F.size("q_words").cast("long"))
            .withColumn("word_chars", F.length(F.array_join("q_words", "")).cast("long"))
            .withColumn("n_symbols", F.length(F.regexp_replace(whole, r"[^#*$%&|<>]++", "")).cast("long"))
            .withColumn("n_dup_lines", (F.size("q_lines") - F.size(F.array_distinct("q_lines"))).cast("long"))
            .withColumn("n_repeat_words", settled(F.coalesce(F.size(F.array_distinct(F.concat(
                "q_again", F.transform("q_again", lambda i: i + 1), F.transform("q_again", lambda i: i + 2)))), F.lit(0)).cast("long")))
            .drop("q_words", "q_lines", "q_windows", "q_again"))


def line_hash(line: Column) -> Column:
    """Hash of a line in lower case without outer blanks; null if it has no word."""
    normal = F.lower(F.btrim(line, F.lit(BLANKS)))
    return F.when(normal != "", F.xxhash64(normal))


def line_hashes(text: str) -> Column:
    """Hashes of the distinct lines of a text that have a word."""
    return F.array_compact(F.array_distinct(F.transform(F.split(F.coalesce(F.col(text), F.lit("")), "\n"), line_hash)))


def with_host_lines(docs: DataFrame, lines: DataFrame, host: str, text: str) -> DataFrame:
    """docs with q_boilerplate: hashes of lines(q_host, q_line), among them all that stand in the text; null if there are none.

    Short lists go to every task, whole for each host.  Long ones are joined to the lines of the texts by host and
    hash, and each text gets its own.
    """
    if fits_broadcast(lines, LISTED_LINES):
        listed = lines.groupBy("q_host").agg(F.collect_list("q_line").alias("q_boilerplate"))
        return docs.join(F.broadcast(listed), F.col(host).eqNullSafe(F.col("q_host")), "left").drop("q_host")
    # A hash of host and text names a document, as its rows need not have a key.
    keyed = docs.withColumn("q_text", F.xxhash64(F.col(host), F.col(text)))
    held = keyed.select("q_text", F.col(host).alias("q_of"), F.explode(line_hashes(text)).alias("q_held"))
    own = (held.join(lines, (F.col("q_held") == F.col("q_line")) & F.col("q_of").eqNullSafe(F.col("q_host")))
           .groupBy(F.col("q_text").alias("q_own")).agg(F.collect_set("q_line").alias("q_boilerplate")))
    return keyed.join(own, F.col("q_text") == F.col("q_own"), "left").drop("q_text", "q_own")


def with_passage_sample(docs: DataFrame, host: str, text: str) -> DataFrame:
    """docs with q_sample: the smallest hash of a text's 3-word windows in each of 64 classes of hashes.

    A text that holds all passages of another and many more has other smallest hashes, so it isn't its copy.
    """
    windows = F.when(F.size("q_words") >= 3, F.transform(
        F.sequence(F.lit(0), F.size("q_words") - 3),
        lambda i: F.xxhash64(F.get("q_words", i), F.get("q_words", i + 1), F.get("q_words", i + 2)))).otherwise(F.array(F.xxhash64("q_words")))

    def class_of(hash_: Column) -> Column:
        return F.shiftright(hash_, 64 - SAMPLE_BITS)

    smallest = F.filter("q_hashes", lambda h, i: (i == 0) | (class_of(h) != class_of(F.get("q_hashes", i - 1))))
    return (docs.withColumn("q_words", settled(words(F.lower(F.col(text))))).withColumn("q_hashes", settled(F.sort_array(windows)))
            .withColumn("q_sample", F.transform(smallest, lambda h: F.xxhash64(F.col(host), h))).drop("q_words", "q_hashes"))


def boilerplate_lines(docs: DataFrame, host: str, text: str = "text", documents: int = LINE_DOCUMENTS) -> DataFrame:
    """q_host and q_line: hashes of the lines that more than the given number of a host's documents hold.

    Copies count as one document, so that a text doesn't become boilerplate by being repeated.  Texts are
    copies if they share three quarters of the passages that both hold, judged by samples.  Each of n copies
    counts 1/n.  Pages that are mostly boilerplate share less and count in full.
    """
    frequent = stored(docs.select(F.col(host).alias("q_host"), F.explode(line_hashes(text)).alias("q_line"))
                      .groupBy("q_host", "q_line").agg(F.count("*").alias("n")).where(F.col("n") > documents).select("q_host", "q_line"),
                      "frequent_lines")
    holders = with_host_lines(docs.select(F.col(host).alias("q_in"), F.col(text).alias("q_body")), frequent, "q_in", "q_body") \
        .withColumn("q_lines", settled(F.array_intersect(line_hashes("q_body"), F.col("q_boilerplate")))).where(F.size("q_lines") > 0)
    sampled = stored(with_passage_sample(holders, "q_in", "q_body")
                     .select(F.monotonically_increasing_id().alias("q_doc"), "q_in", "q_lines", "q_sample"), "line_holders")

    passages = sampled.select("q_doc", F.size("q_sample").alias("q_size"), F.explode("q_sample").alias("q_passage"))
    repeated = stored(passages.groupBy(F.col("q_passage").alias("q_again")).agg(F.count("*").alias("n")).where("n > 1"), "repeated_passages")
    enough = F.ceil(F.col("q_size") * COPY_SHARE).cast("int")
    copies = (checked_join(passages, repeated, F.col("q_passage") == F.col("q_again"), max_rows=LISTED_PASSAGES)
              .groupBy(F.col("q_doc").alias("q_copy"), "q_size").agg(F.sort_array(F.collect_list("n"), asc=False).alias("q_counts"))
              .select("q_copy", F.get("q_counts", enough - 1).alias("q_copies")).where("q_copies > 1"))
    # Whole numbers, rounded down, keep a sum of shares from passing the limit by rounding.
    share = F.floor(F.lit(ONE_DOCUMENT) / F.coalesce("q_copies", F.lit(1)))
    return stored(sampled.join(copies, F.col("q_doc") == F.col("q_copy"), "left")
                  .select(F.col("q_in").alias("q_host"), F.explode("q_lines").alias("q_line"), share.alias("q_share"))
                  .groupBy("q_host", "q_line").agg(F.sum("q_share").alias("n")).where(F.col("n") > documents * ONE_DOCUMENT)
                  .select("q_host", "q_line"), "boilerplate_lines")


def judge_quality(docs: DataFrame, host: str = "source", text: str = "text") -> DataFrame:
    """docs with the counts of text_counts, base_failed, clean_text, words_left and kept.

    base_failed: fewer than 50 words, or over half of them in repeated windows.  clean_text is the
    text without boilerplate lines.  A document is kept unless its base rules failed or it is
    depleted: fewer than 50 words, or less than half of its words, are left.  Null hosts are one
    host.  A null text has no words and fails.  Columns named like the new ones are replaced.
    """
    new = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "clean_text", "words_left", "kept")
    own = F.struct(*(c for c in docs.columns if c not in new))
    packed = docs.select(own.alias("q_row"), F.col(host).alias("q_in"), F.col(text).alias("q_body"))
    counted = text_counts(with_host_lines(packed, boilerplate_lines(docs, host, text), "q_in", "q_body"), "q_body")
    stays = F.filter(F.split("q_body", "\n"), lambda line: ~F.coalesce(F.array_contains("q_boilerplate", line_hash(line)), F.lit(False)))
    clean = F.when(F.col("q_boilerplate").isNull(), F.col("q_body")).otherwise(F.array_join(stays, "\n"))
    left = F.when(F.col("clean_text").eqNullSafe(F.col("q_body")), F.col("n_words")) \
        .otherwise(F.size(words(F.col("clean_text"))).cast("long"))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_SHARE * F.col("n_words"))
    return (counted.withColumn("clean_text", settled(clean)).withColumn("words_left", left).withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & (F.col("words_left") >= MIN_WORDS)
                        & (F.col("words_left") >= MIN_SHARE_LEFT * F.col("n_words")))
            .select("q_row.*", *new))
