"""What the measured columns of card transactions say about fraud, with labels and without."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraudlens.schemas import CARD_COMPONENTS

MEASURES = ["Time", *CARD_COMPONENTS, "Amount"]
# Distances are cut here, so that one absurd value cannot make a score infinite.
FARTHEST = 1e6


def measured(column: str) -> Column:
    """A column as a double, NULL where it is NaN."""
    value = F.col(column).cast("double")
    return F.when(~F.isnan(value), value).alias(column)


def fraud_drivers(card: DataFrame) -> DataFrame:
    """Each measured column's mean for fraud and for other transactions, and its correlation with fraud.

    Copies of a transaction (equal ``source_key``) count once, those without a
    ``Class`` are left out. A row per column comes back even from an empty table.
    """
    labelled = (card.where("Class IS NOT NULL").dropDuplicates(["source_key"])
                .select((F.col("Class") == 1).cast("double").alias("fraud"), *map(measured, MEASURES)))
    # Aggregates ignore the row of NULLs; it only gives every column a group.
    nulls = card.sparkSession.range(1).select(*[F.lit(None).cast("double").alias(c) for c in labelled.columns])
    values = labelled.union(nulls).unpivot("fraud", MEASURES, "column_name", "value").withColumn(
        "fraud", F.when(F.col("value").isNotNull(), F.col("fraud")))
    varied = (F.min("value") < F.max("value")) & (F.min("fraud") < F.max("fraud"))
    return values.groupBy("column_name").agg(
        F.count("value").alias("n"),
        F.avg(F.when(F.col("fraud") == 1, F.col("value"))).alias("fraud_mean"),
        F.avg(F.when(F.col("fraud") == 0, F.col("value"))).alias("other_mean"),
        F.when(varied, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.corr("value", "fraud")))).alias("correlation"))


def anomaly_scores(card: DataFrame) -> DataFrame:
    """How far each transaction lies from the average one, without looking at labels.

    The score is the sum of the squared distances of the components V1 to V28
    from their means, in standard deviations; the components are uncorrelated,
    so this is the Mahalanobis distance. A missing value counts as the mean.
    """
    distinct = card.select("source_key", *map(measured, CARD_COMPONENTS)).dropDuplicates(["source_key"])
    # Rounding hides the order in which partial means were added up.
    spread = distinct.agg(*[F.struct(F.round(F.avg(c), 9), F.round(F.stddev(c), 9)) for c in CARD_COMPONENTS]).first()
    parts = [F.least(F.abs(F.coalesce((F.col(c) - mean) / deviation, F.lit(0.0))), F.lit(FARTHEST)) ** 2
             for c, (mean, deviation) in zip(CARD_COMPONENTS, spread) if deviation]
    return distinct.select("source_key", sum(parts, F.lit(0.0)).alias("anomaly_score"))
