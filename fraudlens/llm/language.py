"""Identify a text's language by naive Bayes over hashed letter trigrams."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlens.llm.bpe import chunks
from fraudlens.llm.ngrams import BUCKETS, letter_trigrams
from fraudlens.llm.texts import free_name
from fraudlens.sources.tables import read_table

UNKNOWN = "und"
# Labels that may be learned; bounds the model and what the driver gets.
MAX_LANGUAGES = 200
# Documents are divided into this many folds by their doc_id; one is held out.
FOLDS, HELD_OUT = 4, 2


class LanguageModel(NamedTuple):
    """Log-probability of each trigram bucket in each language."""

    languages: list[str]
    log_share: np.ndarray

    def predict(self, texts: list[str]) -> pd.DataFrame:
        """The likeliest language of each text and its probability, all languages
        being as likely beforehand. Texts without a letter are ``und`` with 0."""
        grams = letter_trigrams(texts)
        seen = np.bincount(grams.text, minlength=len(texts)) > 0
        if not self.languages:
            return pd.DataFrame({"language": [UNKNOWN] * len(texts), "score": 0.0})
        total = np.stack([np.bincount(grams.text, share[grams.bucket], len(texts)) for share in self.log_share])
        best = total.argmax(0)
        score = 1 / np.exp(total - total.max(0)).sum(0)
        return pd.DataFrame({"language": np.where(seen, np.array(self.languages, object)[best], UNKNOWN),
                             "score": np.where(seen, score, 0.0)})


def held_out(doc_id: Column) -> Column:
    """Whether a document belongs to the fold that is not learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % FOLDS == HELD_OUT, F.lit(False))


def train(docs: DataFrame) -> LanguageModel:
    """Learn from the columns ``text`` and ``lang``; rows without either are skipped,
    and repeated rows count each time. Of more than ``MAX_LANGUAGES`` labels, the most
    frequent are learned, which bounds the model where labels are dirty.

    Every task adds up its texts' trigrams, so one row per language and bucket
    leaves it, and the driver gets one such row in all.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, rows in batch.groupby("lang"):
                total = totals.setdefault(lang, np.zeros(BUCKETS, np.int64))
                for texts in chunks(rows["text"]):
                    total += np.bincount(letter_trigrams(texts).bucket, minlength=BUCKETS)
        for lang, total in totals.items():
            bucket = np.flatnonzero(total)
            yield pd.DataFrame({"lang": lang, "bucket": bucket, "n": total[bucket]})

    labelled = docs.select("text", "lang").dropna()
    known = [r.lang for r in labelled.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(MAX_LANGUAGES).collect()]
    counts = (labelled.where(F.col("lang").isin(known)).mapInPandas(count, "lang string, bucket int, n long")
              .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(counts["lang"].unique())
    table = np.ones((len(languages), BUCKETS))
    np.add.at(table, (np.searchsorted(languages, counts["lang"]) if languages else [], counts["bucket"]), counts["n"])
    return LanguageModel(languages, np.log(table / table.sum(1, keepdims=True)))


def identify(docs: DataFrame, model: LanguageModel, language: str = "lang_pred", score: str = "score") -> DataFrame:
    """Add the language of the column ``text`` and its probability. A null text
    counts as empty, and equal texts get equal results. Columns with the names of the
    results are replaced; all other columns and rows stay."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("language string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.concat([shared.value.predict(part) for part in chunks(texts)] or [shared.value.predict([])])

    both = free_name(docs)
    found = docs.withColumn(both, predict("text"))
    return found.withColumns({language: F.col(both)["language"], score: F.col(both)["score"]}).drop(both)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, learning from three quarters of them."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    model = train(docs.where(~held_out(F.col("doc_id"))))
    return identify(docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "text"), model).drop("text")
