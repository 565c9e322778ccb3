"""Fraud-score models trained on the labelled feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlens.operators.models import bank_features, card_features, held_out, score, train_scorer
from fraudlens.sources.tables import new_work_dir, read_table, stream_table
from fraudlens.streaming.scores import SCORE_SCHEMA, train_card_model, write_card_scores


def _distinct_records(df: DataFrame) -> DataFrame:
    # Rows sharing a source key are copies of one record. Training reads them
    # many times, so they are written once, which needs no cache to release.
    path = new_work_dir(df.sparkSession, "records")
    df.dropDuplicates(["source_key"]).write.parquet(path)
    return df.sparkSession.read.parquet(path)


SCORES_SCHEMA = "source_key bigint, fraud_score double"


def _no_scores(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], SCORES_SCHEMA)


def card_fraud_model(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Fraud score for every labelled card record, trained without the held-out fifth."""
    card = _distinct_records(read_table(spark, data_dir, "card_feed").where(F.col("Class").isNotNull()))
    data, feats = card_features(card)
    train = data.where(~held_out(F.col("source_key")))
    if train.isEmpty():
        return _no_scores(spark)
    model = train_scorer(train, feats, "Class", seed=seed)
    return score(model, data).select("source_key", "fraud_score")


def bank_fraud_model(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Fraud score for every bank record, trained without the held-out fifth."""
    bank = _distinct_records(read_table(spark, data_dir, "bank_feed").where(F.col("isFraud").isNotNull()))
    data, feats = bank_features(bank)
    train = data.where(~held_out(F.col("source_key")))
    if train.isEmpty():
        return _no_scores(spark)
    model = train_scorer(train, feats, "isFraud", seed=seed)
    return score(model, data).select("source_key", "fraud_score")


def stream_card_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score card transactions as they stream in, by a model of earlier months' labelled cases."""
    work = new_work_dir(spark, "card-scores")
    learnt = train_card_model(read_table(spark, data_dir, "card_history"), f"{work}/model")
    write_card_scores(stream_table(spark, data_dir, "card_feed"), f"{work}/model" if learnt else None,
                      f"{work}/scores", f"{work}/checkpoint").awaitTermination()
    return spark.read.schema(SCORE_SCHEMA).parquet(f"{work}/scores")


JOBS = (
    "stream_card_scores",
    "card_fraud_model",
    "bank_fraud_model",
)
