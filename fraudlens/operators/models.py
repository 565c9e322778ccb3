"""Fraud scores learned from the labelled feeds with Spark ML.

Each model is a Spark ML pipeline (feature assembly and a class-weighted
logistic regression) trained on a split of distinct records; scoring runs as
ordinary JVM-side column expressions over any number of rows. Fraud is rare,
so fraud rows are weighted up to balance the two classes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraudlens.schemas import CARD_COMPONENTS

# Transaction types of the bank feed.
BANK_TYPES = ["CASH_IN", "CASH_OUT", "DEBIT", "PAYMENT", "TRANSFER"]


def card_features(card: DataFrame) -> tuple[DataFrame, list[str]]:
    """Time, the components and the amount; a missing value becomes 0 plus a flag."""
    cols = ["Time", *CARD_COMPONENTS, "Amount"]
    feats = [F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(f"f_{c}") for c in cols]
    flags = [F.col(c).isNull().cast("double").alias(f"m_{c}") for c in ("Time", "Amount")]
    out = card.select("*", *feats, *flags)
    return out, [f"f_{c}" for c in cols] + ["m_Time", "m_Amount"]


def bank_features(bank: DataFrame) -> tuple[DataFrame, list[str]]:
    """Hour, type, amount, balances, and whether the sender's balance was drained."""
    def num(c: str) -> Column:
        return F.coalesce(F.col(c).cast("double"), F.lit(0.0))

    kind = F.upper(F.trim(F.col("type")))
    amount, old_org, new_org = num("amount"), num("oldbalanceOrg"), num("newbalanceOrig")
    old_dst, new_dst = num("oldbalanceDest"), num("newbalanceDest")
    feats = {
        "f_step": num("step"),
        "f_log_amount": F.log1p(F.greatest(amount, F.lit(0.0))),
        "f_log_old_org": F.log1p(F.greatest(old_org, F.lit(0.0))),
        "f_log_new_org": F.log1p(F.greatest(new_org, F.lit(0.0))),
        "f_log_old_dst": F.log1p(F.greatest(old_dst, F.lit(0.0))),
        "f_log_new_dst": F.log1p(F.greatest(new_dst, F.lit(0.0))),
        "f_drained": ((F.abs(amount - old_org) < 0.005) & (amount > 0)).cast("double"),
        "f_emptied": ((new_org == 0) & (old_org > 0)).cast("double"),
        "f_org_error": F.signum(old_org - amount - new_org),
        "f_dst_error": F.signum(old_dst + amount - new_dst),
        "f_amount_missing": F.col("amount").isNull().cast("double"),
    }
    for t in BANK_TYPES:
        feats[f"f_type_{t.lower()}"] = F.coalesce((kind == t).cast("double"), F.lit(0.0))
    out = bank.select("*", *[v.alias(k) for k, v in feats.items()])
    return out, list(feats)


def _weighted(train: DataFrame, label: str) -> DataFrame:
    counts = train.groupBy(label).count().collect()
    by = {r[label]: r["count"] for r in counts}
    pos, neg = by.get(1, 0), by.get(0, 0)
    w = (neg / pos) if pos else 1.0
    return train.withColumn("_w", F.when(F.col(label) == 1, F.lit(float(w))).otherwise(F.lit(1.0)))


def train_scorer(train: DataFrame, features: Sequence[str], label: str, seed: int = 42,
                 reg: float = 0.01) -> PipelineModel:
    """Fit a class-weighted logistic regression on ``features``."""
    data = _weighted(train.withColumn(label, F.col(label).cast("int")), label)
    lr = LogisticRegression(featuresCol="_features", labelCol=label, weightCol="_w",
                            regParam=reg, elasticNetParam=0.0, maxIter=200, standardization=True)
    pipe = Pipeline(stages=[VectorAssembler(inputCols=list(features), outputCol="_features",
                                            handleInvalid="keep"), lr])
    return pipe.fit(data.withColumn(label, F.col(label).cast("double")))


def score(model: PipelineModel, df: DataFrame, out: str = "fraud_score") -> DataFrame:
    """Add the probability of fraud, in [0, 1]."""
    scored = model.transform(df)
    return scored.withColumn(out, vector_to_array(F.col("probability"))[1]).drop(
        "_features", "rawPrediction", "probability", "prediction")


def held_out(key: Column, modulus: int = 5) -> Column:
    """Records kept out of training and tuning."""
    return F.pmod(key, F.lit(modulus)) == 0


def auc(scored: DataFrame, label: str, score_col: str = "fraud_score") -> float | None:
    """Area under the ROC curve of ``score_col`` against ``label``, computed by Spark ML."""
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    data = scored.select(F.col(score_col).alias("s"), F.col(label).cast("double").alias("y"))
    ev = BinaryClassificationEvaluator(rawPredictionCol="s", labelCol="y", metricName="areaUnderROC")
    return ev.evaluate(data)


# Envelope columns the two models read, and how they map to feed columns.
CARD_INPUTS = {"Time": "Time", **{c: c for c in CARD_COMPONENTS}, "Amount": "card_amount"}
BANK_INPUTS = {
    "step": "step", "type": "type", "oldbalanceOrg": "oldbalanceOrg", "newbalanceOrig": "newbalanceOrig",
    "oldbalanceDest": "oldbalanceDest", "newbalanceDest": "newbalanceDest",
}
SCORE_INPUTS = sorted({*CARD_INPUTS.values(), *BANK_INPUTS.values(), "bank_amount", "bank_amount_alias"})


def card_view(env: DataFrame) -> DataFrame:
    """Envelope rows shaped like the card feed."""
    return env.select("*", *[F.col(src).alias(dst) for dst, src in CARD_INPUTS.items() if dst != src])


def bank_view(env: DataFrame) -> DataFrame:
    """Envelope rows shaped like the bank feed; the amount may come under its second name."""
    return env.withColumn("amount", F.coalesce(F.col("bank_amount"), F.col("bank_amount_alias")))


def message_scorer(card_model: PipelineModel | None, bank_model: PipelineModel | None, card_tag: str,
                   bank_tag: str):
    """A function adding ``fraud_score`` to canonical rows that carry envelope columns.

    Card rows are scored by the card model and bank rows by the bank model;
    rows of any other source, or of a source without a model, get NULL.
    """
    def apply(rows: DataFrame) -> DataFrame:
        base = rows.columns
        src = F.col("data_source")
        unscored = src.isNull() | ~src.isin(card_tag, bank_tag)
        parts = []
        if card_model is not None:
            card, _ = card_features(card_view(rows.where(src == card_tag)))
            parts.append(score(card_model, card).select(*base, "fraud_score"))
        else:
            unscored = unscored | (src == card_tag)
        if bank_model is not None:
            bank, _ = bank_features(bank_view(rows.where(src == bank_tag)))
            parts.append(score(bank_model, bank).select(*base, "fraud_score"))
        else:
            unscored = unscored | (src == bank_tag)
        out = rows.where(unscored).withColumn("fraud_score", F.lit(None).cast("double")).select(
            *base, "fraud_score")
        for part in parts:
            out = out.unionByName(part)
        return out
    return apply
