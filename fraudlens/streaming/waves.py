"""Waves of fraud: fraudulent messages of one source that follow each other closely."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fraudlens.operators.standardize import standardize_messages

WAVE_SCHEMA = ("data_source string, wave_start timestamp, wave_end timestamp, messages bigint, total_amount double")
GAP_HOURS = 6


def fraud_waves(messages: DataFrame, gap_hours: int = GAP_HOURS) -> DataFrame:
    """Fraudulent messages of each source, grouped while less than ``gap_hours`` lie between them.

    The open groups are kept as state for good, so a message that comes late joins
    the wave it belongs to, or joins two waves into one. Only fraud is kept, and of
    each wave only its totals.
    """
    fraud = standardize_messages(messages, keep=["publish_ts"]).where("is_fraud = 1 AND publish_ts IS NOT NULL")
    # A session takes in what begins at its very end, so that is a microsecond earlier.
    gap = f"{gap_hours * 3_600_000_000 - 1} microseconds"
    return fraud.groupBy("data_source", F.session_window("publish_ts", gap)).agg(
        F.min("publish_ts").alias("wave_start"), F.max("publish_ts").alias("wave_end"),
        F.count("*").alias("messages"), F.sum("transaction_amount").alias("total_amount")).drop("session_window")


def write_fraud_waves(messages: DataFrame, out_path: str, checkpoint: str, *, gap_hours: int = GAP_HOURS,
                      available_now: bool = True) -> StreamingQuery:
    """Keep ``out_path`` holding the waves so far, rewritten with every micro-batch."""
    def write(waves: DataFrame, batch_id: int) -> None:
        waves.write.mode("overwrite").parquet(out_path)

    w = (fraud_waves(messages, gap_hours).writeStream.outputMode("complete").foreachBatch(write)
         .option("checkpointLocation", checkpoint))
    w = w.trigger(availableNow=True) if available_now else w
    return w.start()
