"""Distinct senders per recipient over any period, from small sketches that are kept per day.

Distinct counts of days can't be added up, as a sender may pay on several days.
Sketches can be merged, so the payments are read once, however many periods are
asked for later. Each new day only adds its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HOURS_A_DAY = 24
# Base-2 logarithm of a sketch's size; 12 means 4 KB at most and a standard error of 1.6 %.
SKETCH_SIZE = 12


def day_sketches(payments: DataFrame, size: int = SKETCH_SIZE) -> DataFrame:
    """``recipient``, ``day`` (from 1) and a sketch of that day's ``senders``.

    Payments without a recipient are left out. Copies of a payment change nothing.
    """
    day = F.ceil(F.col("step") / HOURS_A_DAY).cast("int")
    return payments.where("nameDest IS NOT NULL").groupBy(F.col("nameDest").alias("recipient"), day.alias("day")).agg(
        F.hll_sketch_agg("nameOrig", size).alias("senders"))


def senders_by_period(sketches: DataFrame, days: int) -> DataFrame:
    """About how many ``senders`` paid each recipient in each period of so many days that starts on ``first_day``.

    For a single period of other bounds, select its days first.
    """
    first = F.col("day") - F.pmod(F.col("day") - 1, F.lit(days))
    return sketches.groupBy("recipient", first.alias("first_day")).agg(
        F.hll_sketch_estimate(F.hll_union_agg("senders")).alias("senders"))
