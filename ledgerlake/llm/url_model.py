"""Block or allow web addresses by rules, and by a model of host and path where no rule fits."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
GRAM_WIDTHS = (3, 4, 5)
TRAINING_ROWS = 20_000


def url_host(url: Column) -> Column:
    """Host in lower case: what stands between the first :// and the next /, ? or #; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """Path as written, from the end of the host up to ? or #; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """Longest rule (host/path, verdict) that fits, as struct<rule, verdict>; null if none does.

    A rule covers its host and all subdomains, for paths that begin with the rule's path.
    """
    found = []
    for rule, verdict in sorted(rules, key=lambda r: -len(r[0])):
        name, slash, rest = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + rest)
        found.append(F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))))
    return F.coalesce(*found) if found else F.lit(None).cast("struct<rule:string,verdict:string>")


def url_grams(host: Column, path: Column) -> Column:
    """Character n-grams of host and path; a mark in front tells the two apart."""
    def grams(text: Column, mark: str, width: int) -> Column:
        last = F.length(text) - width + 1
        starts = F.when(last > 0, F.sequence(F.lit(1), last)).otherwise(F.array().cast("array<int>"))
        return F.transform(starts, lambda i: F.concat(F.lit(mark), F.substring(text, i, F.lit(width))))

    parts = ((F.concat(F.lit("^"), host, F.lit("$")), "h"), (F.concat(path, F.lit("$")), "p"))
    return F.flatten(F.array(*(grams(text, mark, n) for text, mark in parts for n in GRAM_WIDTHS)))


def fit_url_model(labelled: DataFrame, max_rows: int = TRAINING_ROWS, features: int = 1 << 14):
    """Logistic regression on hashed n-grams of labelled(url, blocked 0/1).

    The model is fitted on at most max_rows distinct labelled addresses, those with the smallest
    hash of the url.  Rows without a url or label are left out; without any row the result is None.
    """
    rows = (labelled.where("url is not null and blocked is not null")
            .select("url", F.col("blocked").cast("double").alias("label")).distinct()
            .orderBy(F.xxhash64("url"), "url", "label").limit(max_rows)
            .select(url_grams(url_host(F.col("url")), url_path(F.col("url"))).alias("grams"), "label")
            .cache())
    try:
        if rows.isEmpty():
            return None
        return Pipeline(stages=[
            HashingTF(inputCol="grams", outputCol="gram_counts", numFeatures=features, binary=True),
            LogisticRegression(featuresCol="gram_counts", labelCol="label", regParam=1e-3, maxIter=50),
        ]).fit(rows)
    finally:
        rows.unpersist()


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]], model, key: str = "page_id") -> DataFrame:
    """key, url, host, path, rule, verdict and score of every row of pages(key, url).

    The verdict is the longest fitting rule's; where no rule fits, the model blocks a page whose
    score (probability of block) is above one half.  Null or odd addresses have an empty host and
    path and are judged like any other.  Without a model, pages that no rule covers are allowed.
    """
    url = F.col("url")
    parts = pages.select(key, "url", url_host(url).alias("host"), url_path(url).alias("path"))
    ruled = parts.withColumn("matched", matching_rule(F.col("host"), F.col("path"), rules))
    if model is None:
        scored = ruled.withColumn("prediction", F.lit(0.0)).withColumn("score", F.lit(None).cast("double"))
    else:
        from pyspark.ml.functions import vector_to_array
        scored = (model.transform(ruled.withColumn("grams", url_grams(F.col("host"), F.col("path"))))
                  .withColumn("score", vector_to_array("probability")[1]))
    learned = F.when(F.col("prediction") > 0.5, "block").otherwise("allow")
    return scored.select(key, "url", "host", "path", F.col("matched.rule").alias("rule"),
                         F.coalesce("matched.verdict", learned).alias("verdict"), "score")
