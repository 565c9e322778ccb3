"""Select good text by importance resampling.

Two generative models of hashed word n-grams are learned: one of texts known to
be good, one of the raw corpus. The ratio of a document's probabilities under
them is its importance. Adding Gumbel noise to the log-ratios and keeping the
largest k draws k documents without replacement, in proportion to importance.
Long documents are weighed by an average stretch, so that length does not decide.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlens.llm.bpe import chunks
from fraudlens.llm.ngrams import BUCKETS, word_grams
from fraudlens.llm.texts import ascii_lower
from fraudlens.sources.tables import new_work_dir, read_table

# The target model is learned from at most this many labelled texts.
MAX_TARGETS = 20_000
# Added to the count of each n-gram, seen and expected.
SMOOTHING = 1
# Largest log-ratio of an n-gram, so that none rejects a document by occurring once.
MOST_RATIO = 3.0
# N-grams in the stretch that documents are weighed by.
STRETCH = 100
# Documents with a lower log-weight are not asked for.
LEAST_WEIGHT = -5.0
SEED = 17


def log_ratios(docs: DataFrame, targets: DataFrame, max_targets: int = MAX_TARGETS) -> np.ndarray:
    """Log-ratio of each n-gram bucket's share in target texts to its share in all texts.

    ``targets`` lists the ``doc_id`` of good documents. Of their texts at most
    ``max_targets``, drawn by a hash, are used. All texts count as raw text.
    Texts that are equal but for the case of A to Z count once, and are a target
    if any copy is, so the number of copies changes no ratio.
    """
    key = F.xxhash64(ascii_lower(F.coalesce("text", F.lit("")))).alias("key")
    drawn = (docs.select("doc_id", key).join(targets.select("doc_id"), "doc_id", "left_semi")
             .select("key").distinct().orderBy("key").limit(max_targets).withColumn("target", F.lit(True)))
    # Copies are combined before the shuffle, which moves each text at most once per task.
    texts = docs.groupBy(key).agg(F.first("text").alias("text"))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((2, BUCKETS), np.int64)
        for batch in batches:
            for kind, rows in batch.groupby("target"):
                for texts in chunks(rows["text"]):
                    total[int(kind)] += np.bincount(word_grams(texts).bucket, minlength=BUCKETS)
        bucket = np.flatnonzero(total.sum(0))
        yield pd.DataFrame({"bucket": bucket, "other": total[0, bucket], "good": total[1, bucket]})

    counts = (texts.join(F.broadcast(drawn), "key", "left")
              .select("text", F.coalesce("target", F.lit(False)).alias("target"))
              .mapInPandas(count, "bucket int, other long, good long")
              .groupBy("bucket").agg(F.sum("good").alias("good"), F.sum(F.expr("good + other")).alias("raw")).toPandas())
    good, raw = np.zeros((2, BUCKETS))
    good[counts["bucket"]], raw[counts["bucket"]] = counts["good"], counts["raw"]
    return shrunk_ratios(good, raw)


def shrunk_ratios(good: np.ndarray, raw: np.ndarray) -> np.ndarray:
    """Log-ratio of each n-gram's count in target texts to the count expected from all texts.

    Each is moved towards 0 by its own standard error: what is rare says little,
    however large the corpus, and what is frequent in a small one still counts.
    """
    seen = good + SMOOTHING
    expected = raw * (good.sum() / max(raw.sum(), 1)) + SMOOTHING
    ratio = np.log(seen / expected)
    sure = np.maximum(np.abs(ratio) - np.sqrt(1 / seen + 1 / expected), 0)
    return np.sign(ratio) * np.minimum(sure, MOST_RATIO)


def largest(keys: DataFrame, k: int) -> float | None:
    """The k-th largest value of the column ``key``, found by ever finer histograms."""
    if k < 1:
        return None
    while True:
        low, high, n = keys.agg(F.min("key"), F.max("key"), F.count("key")).first()
        if not n or low == high or k >= n:
            return low
        step = F.floor((F.col("key") - low) / (high - low) * 1024)
        for row in sorted(keys.groupBy(step.alias("step")).agg(
                F.count("*").alias("n"), F.min("key").alias("low"), F.max("key").alias("high")).collect(), reverse=True):
            if k <= row["n"]:
                break
            k -= row["n"]
        keys = keys.where(F.col("key").between(row["low"], row["high"]))


def resample(docs: DataFrame, targets: DataFrame, k: int | None = None, keep_text: bool = True) -> DataFrame:
    """Draw ``k`` documents that resemble the targets, by their column ``text``.

    Adds ``log_weight`` and ``kept`` to every row; columns with these names are
    replaced. Without ``k``, as many are drawn as have a log-weight of at least
    ``LEAST_WEIGHT``. Texts without words have log-weight 0, as has every text
    if no target is given. Rows that repeat a document share its fate, even if
    that makes more than ``k``.
    ``keep_text=False`` leaves the text out.
    """
    spark = docs.sparkSession
    ratios = spark.sparkContext.broadcast(log_ratios(docs.select("doc_id", "text"), targets))

    @F.pandas_udf("double")
    def weigh(texts: pd.Series) -> pd.Series:
        parts = []
        for part in chunks(texts):
            grams = word_grams(part)
            total = np.bincount(grams.text, ratios.value[grams.bucket], len(part))
            size = np.bincount(grams.text, minlength=len(part))
            parts.append(total * STRETCH / np.maximum(size, STRETCH))
        return pd.Series(np.concatenate(parts or [np.zeros(0)]))

    carried = [c for c in docs.columns if c.lower() not in ("log_weight", "kept") and (keep_text or c != "text")]
    path = new_work_dir(spark, "resampling")
    docs.select(F.struct(*carried).alias("doc"), weigh("text").alias("log_weight")).write.parquet(path)
    uniform = (F.pmod(F.xxhash64("doc.doc_id", F.lit(SEED)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    scored = spark.read.parquet(path).withColumn("key", F.col("log_weight") - F.log(-F.log(uniform)))
    if k is None:
        k = scored.where(F.col("log_weight") >= LEAST_WEIGHT).count()
    least = largest(scored.select("key"), k)
    return scored.select("doc.*", "log_weight", (F.col("key") >= F.lit(least)).alias("kept") if least is not None
                         else F.lit(False).alias("kept"))


def good_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw the documents that resemble those labelled as good."""
    good = read_table(spark, data_dir, "labels").where("quality = 1")
    return resample(read_table(spark, data_dir, "documents").select("doc_id", "text"), good, keep_text=False)
