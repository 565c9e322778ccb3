"""Payments as a network of accounts: how often an account is paid, and where money goes on to."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fraudlens.sources.tables import new_work_dir

VELOCITY_HOURS = 24
# What an account passes on counts as this much less fraudulent than what it received.
PASSED_ON = 0.85
# Shares are exact to this.
TOLERANCE = 1e-7


def recipient_velocity(payments: DataFrame, hours: int = VELOCITY_HOURS) -> DataFrame:
    """Payments, amount and distinct senders of each payment's recipient in its last ``hours`` hours.

    Copies of a payment (equal ``source_key``) count once, payments without a
    recipient are left out. Everything is first combined by recipient, sender and
    hour, then by recipient and hour, so a recipient of a third of all payments
    has one row per hour.
    """
    paid = payments.where("nameDest IS NOT NULL").select(
        "source_key", "nameDest", "nameOrig", "step", F.nanvl("amount", F.lit(0.0)).alias("amount")
    ).dropDuplicates(["source_key"])
    by_sender = paid.groupBy("nameDest", "nameOrig", "step").agg(F.count("*").alias("n"), F.sum("amount").alias("amount"))

    # A sender comes with a payment that has none in the window before it, and goes
    # once the window has passed a payment that no other followed within its length.
    # Both are noted in the hour of the payment, so no hours without payments arise.
    sender = Window.partitionBy("nameDest", "nameOrig").orderBy("step")
    comes = F.coalesce(F.col("step") - F.lag("step").over(sender) >= hours, F.lit(True))
    goes = F.coalesce(F.lead("step").over(sender) - F.col("step") >= hours, F.lit(True))
    by_hour = by_sender.select("nameDest", "step", "n", "amount", comes.alias("comes"), goes.alias("goes")).groupBy(
        "nameDest", "step").agg(
        F.sum("n").alias("n"), F.coalesce(F.sum("amount"), F.lit(0.0)).alias("amount"),
        F.count_if("comes").alias("come"), F.count_if("goes").alias("go"))

    recipient = Window.partitionBy("nameDest").orderBy("step")
    recent = recipient.rangeBetween(1 - hours, 0)
    gone = F.coalesce(F.sum("go").over(recipient.rangeBetween(Window.unboundedPreceding, -hours)), F.lit(0))
    figures = by_hour.select(
        "nameDest", "step", F.sum("n").over(recent).alias("recent_payments"),
        F.sum("amount").over(recent).alias("recent_amount"),
        (F.sum("come").over(recipient.rangeBetween(Window.unboundedPreceding, 0)) - gone).alias("recent_senders"))
    return paid.select("source_key", "nameDest", "step").join(figures, ["nameDest", "step"]).select(
        "source_key", "recent_payments", "recent_amount", "recent_senders")


def trace_money(payments: DataFrame) -> DataFrame:
    """Every account that money of fraudulent payments may have reached, and when first.

    An account is reached in the hour of a fraudulent payment to it, or of any
    payment from an account reached in an earlier hour. ``from_fraud`` tells
    whether it received a fraudulent payment itself. Cash brought in by the
    sender, and payments without a recipient, lead nowhere. Each round follows
    the money one payment further, from the accounts whose first hour has just
    changed, and is written, so a lost executor costs one round at most.
    """
    spark = payments.sparkSession
    path = new_work_dir(spark, "trace")
    cash_in = F.coalesce(F.upper(F.trim("type")) == "CASH_IN", F.lit(False))
    moved = payments.where(F.col("nameDest").isNotNull() & ~cash_in)
    # Only payments of accounts that were paid themselves can pass anything on.
    (moved.select("nameOrig", "nameDest", "step").distinct()
     .join(moved.select(F.col("nameDest").alias("nameOrig")).distinct(), "nameOrig", "left_semi")
     .write.parquet(f"{path}/onward"))
    onward = spark.read.parquet(f"{path}/onward")

    (moved.where("isFraud = 1").groupBy(F.col("nameDest").alias("account"))
     .agg(F.min("step").alias("first_step"))
     .select("account", "first_step", F.lit(True).alias("from_fraud"), F.lit(True).alias("changed"))
     .write.parquet(f"{path}/0"))
    level, reached = 0, spark.read.parquet(f"{path}/0")
    while not reached.where("changed").isEmpty():
        level += 1
        changed = reached.where("changed").select(F.col("account").alias("nameOrig"), "first_step")
        passed = onward.join(changed, "nameOrig").where("step > first_step").groupBy(
            F.col("nameDest").alias("account")).agg(F.min("step").alias("first_step"))
        known = reached.select("account", "first_step", "from_fraud", F.col("first_step").alias("before"))
        (known.union(passed.select("account", "first_step", F.lit(False), F.lit(None).cast("int")))
         .groupBy("account").agg(F.min("first_step").alias("first_step"), F.max("from_fraud").alias("from_fraud"),
                                 F.min("before").alias("before"))
         .select("account", "first_step", "from_fraud",
                 (F.col("before").isNull() | (F.col("first_step") < F.col("before"))).alias("changed"))
         .write.parquet(f"{path}/{level}"))
        reached = spark.read.parquet(f"{path}/{level}")
    return reached.select("account", F.col("first_step").cast("int").alias("first_step"), "from_fraud")


def fraud_exposure(payments: DataFrame, passed_on: float = PASSED_ON, tolerance: float = TOLERANCE) -> DataFrame:
    """The share of the money each account received that stems from fraud, directly or through others.

    A fraudulent payment counts fully, any other by ``passed_on`` times the
    sender's own share. Copies of a payment (equal ``source_key``) count once.
    Cash brought in, payments without a recipient and amounts that are not
    positive numbers are left out. Payments are combined by sender and recipient
    first. Each round then passes on only what the last one added, and is written,
    so a lost executor costs one round at most. Every round adds less, until all
    that could follow is below ``tolerance``.
    """
    spark = payments.sparkSession
    path = new_work_dir(spark, "exposure")
    cash_in = F.coalesce(F.upper(F.trim("type")) == "CASH_IN", F.lit(False))
    paid = payments.where(F.col("nameDest").isNotNull() & ~cash_in & (F.col("amount") > 0)
                          & (F.col("amount") < float("inf"))).dropDuplicates(["source_key"])
    fraud = F.coalesce(F.col("isFraud") == 1, F.lit(False))
    (paid.groupBy("nameOrig", "nameDest").agg(
        F.coalesce(F.sum(F.when(fraud, F.col("amount"))), F.lit(0.0)).alias("fraud"),
        F.coalesce(F.sum(F.when(~fraud, F.col("amount"))), F.lit(0.0)).alias("other")).write.parquet(f"{path}/pairs"))
    pairs = spark.read.parquet(f"{path}/pairs")
    received = pairs.groupBy("nameDest").agg(F.sum(F.col("fraud") + F.col("other")).alias("received"), F.sum("fraud").alias("fraud"))
    received.select("nameDest", "received", (F.col("fraud") / F.col("received")).alias("added")).write.parquet(f"{path}/added/round=0")
    first = spark.read.parquet(f"{path}/added/round=0")
    (pairs.where("other > 0").join(first.select("nameDest", "received"), "nameDest")
     .select("nameOrig", "nameDest", (passed_on * F.col("other") / F.col("received")).alias("weight"))
     .join(first.select(F.col("nameDest").alias("nameOrig")), "nameOrig", "left_semi").write.parquet(f"{path}/weights"))
    weights = spark.read.parquet(f"{path}/weights")
    level, added = 0, first
    while (added.agg(F.max("added")).first()[0] or 0.0) * passed_on > tolerance * (1 - passed_on):
        level += 1
        (weights.join(added.where("added > 0").select(F.col("nameDest").alias("nameOrig"), "added"), "nameOrig")
         .groupBy("nameDest").agg(F.sum(F.col("weight") * F.col("added")).alias("added"))
         .write.parquet(f"{path}/added/round={level}"))
        added = spark.read.parquet(f"{path}/added/round={level}")
    every = spark.read.schema("nameDest string, added double").parquet(f"{path}/added")
    return every.groupBy(F.col("nameDest").alias("account")).agg(F.least(F.sum("added"), F.lit(1.0)).alias("fraud_share"))
