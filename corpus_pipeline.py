"""Turn raw documents into packed training sequences.

Each stage takes (spark, docs, data_dir), with the documents that the stage
before it kept, and gives the documents it keeps. The last one packs them.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlens.llm import exact_dedup, language, packing, quality, simhash
from fraudlens.sources.tables import new_work_dir, read_table

# Documents whose language is less certain than this are rejected.
LEAST_CERTAIN = 0.5


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents whose language can be told from their text."""
    found = language.identify(docs, language.train(docs), "_language", "_certain")
    kept = (F.col("_language") != language.UNKNOWN) & (F.col("_certain") >= LEAST_CERTAIN)
    return found.where(kept).select(*docs.columns)


def good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents that resemble those labelled as good."""
    good = read_table(spark, data_dir, "labels").where("quality = 1")
    return quality.resample(docs, good).where("kept").select(*docs.columns)


def one_of_equal(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return exact_dedup.exact_groups(docs).where("kept").select(*docs.columns)


def one_of_near(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return simhash.keep_one(docs).select(*docs.columns)


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the documents into sequences of 2048 tokens."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("language", known_language),
    ("quality", good_quality),
    ("exact duplicates", one_of_equal),
    ("near duplicates", one_of_near),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents; each one's result is written before the next reads it."""
    path = new_work_dir(spark, "pipeline")
    docs = read_table(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{path}/{number}")
        docs = spark.read.parquet(f"{path}/{number}")
    return docs
