"""Alerts on fraudulent transactions, raised while their messages stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fraudlens.operators.standardize import standardize_messages

ALERT_SCHEMA = ("payload string, transaction_time double, transaction_amount double, "
                "data_source string, publish_ts timestamp")


def fraud_alerts(messages: DataFrame) -> DataFrame:
    """One row per distinct payload of a fraudulent transaction.

    The payloads already alerted are kept as state for good, since a copy may
    be published at any later time; only fraudulent ones are kept.
    """
    rows = standardize_messages(messages, keep=["value", "publish_ts"])
    return rows.where("is_fraud = 1").dropDuplicates(["value"]).select(
        F.col("value").cast("string").alias("payload"), "transaction_time", "transaction_amount",
        "data_source", "publish_ts")


def write_fraud_alerts(messages: DataFrame, out_path: str, checkpoint: str, *,
                       available_now: bool = True) -> StreamingQuery:
    """Append alerts to the Parquet table ``out_path`` as they arise.

    The table records which micro-batches it holds, so a stream restarted from
    its checkpoint neither loses nor repeats an alert.
    """
    w = (fraud_alerts(messages).writeStream.format("parquet").outputMode("append")
         .option("path", out_path).option("checkpointLocation", checkpoint))
    w = w.trigger(availableNow=True) if available_now else w
    return w.start()
