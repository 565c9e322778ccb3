"""Movements of money between accounts: gaps in their balances, and money that comes back."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fraudlens.sources.tables import new_work_dir

CENT_PART = 0.005
RETURN_HOURS = 72


def known(amount: str) -> Column:
    """A balance, NULL where it is NaN."""
    return F.when(~F.isnan(amount), F.col(amount))


def account_entries(moves: DataFrame) -> DataFrame:
    """Each movement once per account it names: ``side`` is 'from' or 'to', ``before`` and ``after`` the balance."""
    sides = [moves.select(F.col(f"{side}_account").alias("account"), "moved_at", "move_id", F.lit(side).alias("side"),
                          known(f"{side}_balance_before").alias("before"), known(f"{side}_balance_after").alias("after"))
             for side in ("from", "to")]
    return sides[0].union(sides[1]).where("account IS NOT NULL")


def balance_gaps(moves: DataFrame, tolerance: float = CENT_PART) -> DataFrame:
    """Entries whose opening balance isn't what the account's earlier entries left.

    ``known_balance`` is the latest earlier balance on record, ``stated_balance``
    the entry's own. Entries are ordered by time, then ``move_id``, then 'from'
    before 'to'. An account's history is cut into hours, each of which starts from
    the last balance of those before it, so an account in a third of all movements
    is not ordered in one task.
    """
    entries = account_entries(moves).withColumn("hour", F.date_trunc("hour", "moved_at"))
    earlier = (Window.unboundedPreceding, -1)
    place = ["moved_at", "move_id", "side"]
    within = F.last("after", ignorenulls=True).over(
        Window.partitionBy("account", "hour").orderBy(*place).rowsBetween(*earlier))
    hours = entries.groupBy("account", "hour").agg(
        F.max_by("after", F.when(F.col("after").isNotNull(), F.struct(*place))).alias("closing"))
    opening = hours.select("account", "hour", F.last("closing", ignorenulls=True).over(
        Window.partitionBy("account").orderBy("hour").rowsBetween(*earlier)).alias("opening"))
    return (entries.withColumn("within", within).join(opening, ["account", "hour"])
            .select("account", "move_id", "side", F.coalesce("within", "opening").alias("known_balance"),
                    F.col("before").alias("stated_balance"))
            .where(F.abs(F.col("known_balance") - F.col("stated_balance")) > tolerance))


def returning_money(moves: DataFrame, hours: int = RETURN_HOURS) -> DataFrame:
    """Movements whose money can come back to the sender within ``hours`` hours through other accounts.

    A chain goes on from the account that the movement before went to, at a later
    time. ``hops`` is the length of the shortest chain back and ``returned_at`` the
    earliest time at which any ends. Each round follows every movement's money one
    account further. Only the earliest arrival at an account matters, as whatever
    leaves after a later one also leaves after the earliest. Rounds are written, so
    a lost executor costs one round at most.
    """
    spark = moves.sparkSession
    path = new_work_dir(spark, "returning-money")
    links = moves.where("from_account <> to_account").select(
        "move_id", "from_account", "to_account", "moved_at", F.to_date("moved_at").alias("day"))
    # An account that nothing leaves passes nothing on.
    senders = links.select(F.col("from_account").alias("to_account")).distinct()
    links.join(senders, "to_account", "left_semi").write.parquet(f"{path}/links")
    links = spark.read.parquet(f"{path}/links")
    onward = links.select(F.col("from_account").alias("account"), F.col("to_account").alias("next"),
                          F.col("moved_at").alias("next_at"), "day")

    until = F.col("moved_at") + F.make_dt_interval(hours=F.lit(hours))
    (links.select("move_id", F.col("from_account").alias("home"), until.alias("until"), F.col("to_account").alias("account"),
                  F.col("moved_at").alias("arrived"), F.lit(True).alias("changed")).write.parquet(f"{path}/1"))
    hop, reached = 1, spark.read.parquet(f"{path}/1")
    state = ["move_id", "home", "until", "account"]
    while not reached.where("changed AND account <> home").isEmpty():
        hop += 1
        days = F.explode(F.sequence(F.to_date("arrived"), F.to_date("until")))
        passed = (reached.where("changed AND account <> home").select(*state, "arrived", days.alias("day"))
                  .join(onward, ["account", "day"]).where("next_at > arrived AND next_at <= until")
                  .groupBy("move_id", "home", "until", F.col("next").alias("account")).agg(F.min("next_at").alias("arrived")))
        before = F.col("arrived").alias("before")
        (reached.select(*state, "arrived", before).union(passed.select(*state, "arrived", F.lit(None).cast("timestamp")))
         .groupBy(*state).agg(F.min("arrived").alias("arrived"), F.min("before").alias("before"))
         .select(*state, "arrived", (F.col("before").isNull() | (F.col("arrived") < F.col("before"))).alias("changed"))
         .write.parquet(f"{path}/{hop}"))
        reached = spark.read.parquet(f"{path}/{hop}")
    # The first round in which the money is home again has the shortest chain.
    home = [spark.read.parquet(f"{path}/{n}").where("changed AND account = home").select(
        "move_id", "home", F.lit(n).alias("hops"), "arrived") for n in range(1, hop + 1)]
    every = home[0]
    for part in home[1:]:
        every = every.union(part)
    return every.groupBy("move_id", F.col("home").alias("account")).agg(
        F.min("hops").alias("hops"), F.min("arrived").alias("returned_at"))
