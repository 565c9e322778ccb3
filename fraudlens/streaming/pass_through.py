"""Money that is transferred to an account and cashed out there soon after."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

PAIR_SCHEMA = ("transfer_id bigint, cash_out_id bigint, account bigint, amount double, "
               "transferred_at timestamp, cashed_out_at timestamp")
WITHIN_HOURS = 24
# Amounts are equal if they differ by less.
TOLERANCE = 0.005


def of_kind(kind: str) -> Column:
    return (F.upper(F.trim("kind")) == kind) & ~F.isnan("amount")


def pass_through(moves: DataFrame, hours: int = WITHIN_HOURS, tolerance: float = TOLERANCE) -> DataFrame:
    """Pairs of a transfer and a cash-out of the same amount from its account within ``hours`` hours.

    Works on a table or a stream. A stream joins with itself and keeps both sides
    as state for good, because a movement may arrive at any later time. Amounts
    are matched by whole steps of ``tolerance``: equal ones are in the same step
    or in neighbouring ones. So an account in a third of all movements is spread
    by amount, both in the shuffle and in the state.
    """
    step = F.floor(F.col("amount") / tolerance)
    transfers = moves.where(of_kind("TRANSFER")).select(
        F.col("move_id").alias("transfer_id"), F.col("to_account").alias("account"), "amount",
        F.col("moved_at").alias("transferred_at"), F.explode(F.array(step - 1, step, step + 1)).alias("step"))
    cash_outs = moves.where(of_kind("CASH_OUT")).select(
        F.col("move_id").alias("cash_out_id"), F.col("from_account").alias("cashed_from"),
        F.col("amount").alias("cashed"), F.col("moved_at").alias("cashed_out_at"), step.alias("cashed_step"))
    until = F.col("transferred_at") + F.make_dt_interval(hours=F.lit(hours))
    return transfers.join(
        cash_outs,
        (F.col("account") == F.col("cashed_from")) & (F.col("step") == F.col("cashed_step"))
        & (F.abs(F.col("amount") - F.col("cashed")) < tolerance)
        & (F.col("cashed_out_at") >= F.col("transferred_at")) & (F.col("cashed_out_at") <= until),
    ).select("transfer_id", "cash_out_id", "account", "amount", "transferred_at", "cashed_out_at")


def write_pass_through(moves: DataFrame, out_path: str, checkpoint: str, *,
                       available_now: bool = True) -> StreamingQuery:
    """Append the pairs of a stream of movements to the Parquet table ``out_path`` as they arise.

    The table records which micro-batches it holds, so a stream restarted from its
    checkpoint neither loses nor repeats a pair.
    """
    w = (pass_through(moves).writeStream.format("parquet").outputMode("append")
         .option("path", out_path).option("checkpointLocation", checkpoint))
    w = w.trigger(availableNow=True) if available_now else w
    return w.start()
