"""Fraud scores for card transactions while they stream in, from a model trained and stored before."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fraudlens.operators.card_measures import MEASURES, measured
from fraudlens.operators.models import card_features, score, train_scorer

SCORE_SCHEMA = "source_key bigint, fraud_score double"
UNDECIDED = 0.5


def train_card_model(history: DataFrame, path: str) -> bool:
    """Learn fraud from labelled card cases and store the model under ``path``.

    Cases without a label are left out. Without fraud and other cases to tell
    apart there is no model, and the result is False.
    """
    labelled = history.where("Class IS NOT NULL").select("Class", *map(measured, MEASURES))
    if labelled.select(F.col("Class") == 1).distinct().count() < 2:
        return False
    data, features = card_features(labelled)
    train_scorer(data, features, "Class").write().save(path)
    return True


def score_cards(card: DataFrame, model: PipelineModel | None) -> DataFrame:
    """``source_key`` and ``fraud_score`` of every row, from its measures alone; 0.5 without a model."""
    if model is None:
        return card.select("source_key", F.lit(UNDECIDED).alias("fraud_score"))
    data, _ = card_features(card.select("source_key", *map(measured, MEASURES)))
    return score(model, data).select("source_key", "fraud_score")


def write_card_scores(card: DataFrame, model_path: str | None, out_path: str, checkpoint: str, *,
                      available_now: bool = True) -> StreamingQuery:
    """Append the scores of a stream of card transactions to the Parquet table ``out_path``.

    The table records which micro-batches it holds, so a stream restarted from its
    checkpoint neither loses nor repeats a row.
    """
    scored = score_cards(card, None if model_path is None else PipelineModel.load(model_path))
    w = (scored.writeStream.format("parquet").outputMode("append")
         .option("path", out_path).option("checkpointLocation", checkpoint))
    w = w.trigger(availableNow=True) if available_now else w
    return w.start()
