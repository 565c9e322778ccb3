"""Columns the detail table declares besides the canonical five."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraudlens.functions.columns import utc_day_of_month, utc_hour
from fraudlens.operators.joins import join_small


def processing_time_parts(tx: DataFrame) -> DataFrame:
    """Add UTC ``processed_hour`` (0-23) and ``processed_day`` (1-31)."""
    ts = F.col("processed_timestamp")
    return tx.withColumn("processed_hour", utc_hour(ts)).withColumn("processed_day", utc_day_of_month(ts))


def source_average(tx: DataFrame) -> DataFrame:
    """Add each row's source mean amount and its amount-to-mean ratio.

    The mean is over the whole input frame (one micro-batch when streaming),
    the NULL source being one group. The ratio is NULL when the mean is 0 or
    NULL. Means are computed per source and joined back, so no source's rows
    are gathered in one task.
    """
    means = tx.groupBy("data_source").agg(F.avg("transaction_amount").alias("_avg"))
    means = means.withColumnRenamed("data_source", "_src")
    cond = F.col("data_source").eqNullSafe(F.col("_src"))
    j = join_small(tx, means, cond, "left")
    return j.drop("_src", "avg_amount_by_source", "amount_to_avg_ratio").withColumnRenamed(
        "_avg", "avg_amount_by_source"
    ).withColumn(
        "amount_to_avg_ratio",
        F.try_divide(F.col("transaction_amount"), F.col("avg_amount_by_source")),
    )


def with_score(tx: DataFrame, score: Column | None = None) -> DataFrame:
    """Set ``fraud_score`` from a caller's expression (NULL without one)."""
    s = F.lit(None).cast("double") if score is None else score.cast("double")
    return tx.withColumn("fraud_score", s)

