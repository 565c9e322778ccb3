"""How central accounts are in the flow of money."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudlens.sources.tables import new_work_dir

# An account passes on so much of its influence to those it pays.
PASSED_ON = 0.85
# Influence left out at the end, as a part of all.
TOLERANCE = 1e-4


def account_influence(moves: DataFrame, passed_on: float = PASSED_ON, tolerance: float = TOLERANCE) -> DataFrame:
    """PageRank of every account, weighted by the money sent: ``account`` and ``influence``, which adds up to 1.

    An account has influence of its own, the same for all, and what others pass on
    to it in proportion to the amounts they pay. What is cashed out passes nothing
    on, and cash brought in brings none. Payments to oneself and amounts that are
    not positive numbers are left out. Movements are combined by sender and
    recipient first. Each round then passes on only what the last one added, and is
    written, so a lost executor costs one round at most.
    """
    spark = moves.sparkSession
    path = new_work_dir(spark, "influence")
    sent = moves.where((F.col("amount") > 0) & (F.col("amount") < float("inf"))
                       & ~F.col("from_account").eqNullSafe(F.col("to_account")))
    sent.groupBy("from_account", "to_account").agg(F.sum("amount").alias("amount")).write.parquet(f"{path}/pairs")
    pairs = spark.read.parquet(f"{path}/pairs")
    (pairs.select(F.explode(F.array("from_account", "to_account")).alias("account")).where("account IS NOT NULL")
     .distinct().select("account", F.lit(1.0).alias("added")).write.parquet(f"{path}/added/round=0"))
    # Cash-outs have no recipient but count in what an account sent.
    totals = pairs.groupBy("from_account").agg(F.sum("amount").alias("sent"))
    (pairs.where("to_account IS NOT NULL").join(totals, "from_account")
     .select(F.col("from_account").alias("account"), "to_account", (passed_on * F.col("amount") / F.col("sent")).alias("weight"))
     .write.parquet(f"{path}/weights"))
    weights = spark.read.parquet(f"{path}/weights")

    level, total = 0, 0.0
    while True:
        added = spark.read.parquet(f"{path}/added/round={level}")
        new = added.agg(F.sum("added")).first()[0] or 0.0
        total += new
        # All later rounds together add at most this.
        if new * passed_on / (1 - passed_on) <= tolerance * total:
            break
        level += 1
        (weights.join(added, "account").groupBy(F.col("to_account").alias("account"))
         .agg(F.sum(F.col("weight") * F.col("added")).alias("added")).write.parquet(f"{path}/added/round={level}"))
    return spark.read.parquet(f"{path}/added").groupBy("account").agg((F.sum("added") / total).alias("influence"))
