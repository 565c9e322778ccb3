"""Keeping every core busy on CPU-heavy steps."""

from __future__ import annotations

from pyspark.errors import PySparkAttributeError, PySparkNotImplementedError
from pyspark.sql import DataFrame


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Round-robin ``df`` over at least ``min_partitions`` tasks, if it has fewer.

    JSON encoding and decoding cost far more per row than reading, so a small
    input held in a few splits would leave most cores idle. Large inputs
    already have many splits and pass through unchanged, without a shuffle.
    """
    try:
        target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
        current = df.rdd.getNumPartitions()
    except (PySparkAttributeError, PySparkNotImplementedError):
        # Sessions without RDD access (Spark Connect) leave the plan as it is.
        return df
    return df if current >= target else df.repartition(target)
