"""Running totals per fraud label and source over the message stream."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fraudlens.operators.aggregates import KEYS
from fraudlens.streaming.ingest import standardize_stream


def running_totals(messages: DataFrame) -> DataFrame:
    """A streaming aggregate of message count and amount per label and source.

    Its state lives in the query's checkpoint, so a restart continues the
    totals instead of starting over or counting a batch twice.
    """
    canonical = standardize_stream(messages)
    return canonical.groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("transaction_count"),
        F.sum("transaction_amount").alias("total_amount"),
    )


def write_running_totals(messages: DataFrame, out_path: str, checkpoint: str, *,
                         available_now: bool = True) -> StreamingQuery:
    """Keep ``out_path`` holding the current totals, rewritten every batch.

    The totals have one row per label and source, so rewriting them whole is
    cheap and makes a replayed batch harmless.
    """
    def write(df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(out_path)

    w = (running_totals(messages).writeStream.outputMode("complete").foreachBatch(write)
         .option("checkpointLocation", checkpoint))
    w = w.trigger(availableNow=True) if available_now else w
    return w.start()
