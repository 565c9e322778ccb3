"""How unlike the stored amounts of a day are to those of the week before."""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fraudlens.functions.columns import utc_date

BASELINE_DAYS = 7
# Amounts are counted up in so many ranges of similar size.
RANGES = 200


def amount_drift(tx: DataFrame, amount: str = "transaction_amount", days: int = BASELINE_DAYS) -> DataFrame:
    """The Kolmogorov-Smirnov distance of each source's amounts on a day to those of the ``days`` before.

    Returns a row for every source and processing date of ``tx``, with the number
    of amounts on the date (``n``) and in the baseline (``baseline_n``). NULL and
    NaN amounts are left out; without amounts on either side there is no distance.
    Equal amounts are counted first. Running shares are then added up within ranges
    of amounts, each starting from the totals of those below it, so no task sorts
    all amounts of a source. Dates are compared a period of ``days`` at a time: an
    amount is needed in the period of its date and, for the baselines, in the next
    one, so it moves twice instead of once for every date it is compared with.
    """
    rows = tx.select("data_source", utc_date(F.col("processed_timestamp")).alias("processed_date"),
                     F.when(~F.isnan(amount), F.col(amount)).alias("amount"))
    counted = rows.groupBy("data_source", "processed_date", "amount").agg(F.count("amount").alias("count"))
    cuts = counted.agg(F.percentile_approx("amount", [i / RANGES for i in range(1, RANGES)])).first()[0] or []
    splits = [-float("inf"), *sorted(set(cuts) | {0.0}), float("inf")]
    ranged = Bucketizer(splits=splits, inputCol="amount", outputCol="range", handleInvalid="keep").transform(counted)

    # ``day`` counts from the first day of a period and is negative for the days before it.
    # Amounts without a date have no days before them and are compared with themselves.
    day = F.pmod(F.unix_date("processed_date"), F.lit(days))
    places = F.when(F.col("processed_date").isNull(), F.sequence(F.lit(-days), F.lit(0))).otherwise(
        F.array(day, day - days))
    # As one column, a NULL source or date equals another in the join below.
    period = F.struct("data_source", F.date_sub("processed_date", F.col("day")).alias("first_day")).alias("period")
    placed = ranged.withColumn("day", F.explode(places)).select(
        period, F.coalesce(F.col("range").cast("int"), F.lit(0)).alias("range"), "amount", "day", "count")
    # For each day of a period, the amounts on it and those of its baseline.
    counts = {f"own_{k}": F.sum(F.when(F.col("day") == k, F.col("count")).otherwise(0)) for k in range(days)} | {
        f"base_{k}": F.sum(F.when(F.col("day").between(k - days, k - 1), F.col("count")).otherwise(0)) for k in range(days)}

    ranges = placed.groupBy("period", "range").agg(
        *[c.alias(name) for name, c in counts.items()],
        *[F.max(F.col("day") == k).alias(f"present_{k}") for k in range(days)])
    whole = Window.partitionBy("period")
    below = whole.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranges.select(
        "period", "range", *[F.coalesce(F.sum(name).over(below), F.lit(0)).alias(f"{name}_below") for name in counts],
        *[F.sum(name).over(whole).alias(f"{name}_all") for name in counts],
        *[F.max(f"present_{k}").over(whole).alias(f"present_{k}") for k in range(days)])

    # Equal amounts of several days are peers, so each has the counts up to and with all of them.
    up_to = Window.partitionBy("period", "range").orderBy("amount").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    # Moved before these counts are worked out, rows stay narrow.
    running = placed.repartition("period", "range").select(
        "period", "range", *[c.over(up_to).alias(name) for name, c in counts.items()])

    def share(name: str) -> Column:
        return F.try_divide(F.col(name) + F.col(f"{name}_below"), F.col(f"{name}_all"))

    distances = running.join(starts, ["period", "range"]).groupBy("period").agg(
        *[F.max(F.abs(share(f"own_{k}") - share(f"base_{k}"))).alias(f"ks_distance_{k}") for k in range(days)],
        *[F.max(f"{name}_all").alias(name) for name in counts],
        *[F.max(f"present_{k}").alias(f"present_{k}") for k in range(days)])
    dates = F.inline(F.array(*[F.struct(
        F.date_add("period.first_day", k).alias("processed_date"), F.col(f"own_{k}").alias("n"),
        F.col(f"base_{k}").alias("baseline_n"), F.col(f"ks_distance_{k}").alias("ks_distance"),
        F.col(f"present_{k}").alias("present")) for k in range(days)]))
    return distances.select("period.data_source", dates).where("present").drop("present")
