"""Joining facts about groups to the groups' rows, however large a group is."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraudlens.sources.tables import new_work_dir

# A group with more than one in so many of the rows is dealt out over several tasks.
LARGE = 1000
# Deals per shuffle partition; more of them spread rows more evenly.
DEALS = 4


def join_facts(rows: DataFrame, facts: DataFrame, keys: Sequence[str], count: str, own: str | Column) -> DataFrame:
    """Left-join ``facts``, which has one row per group and the group's number of rows in ``count``.

    A plain join gathers all rows of a group in one task. Here the rows of a large
    group are dealt out by their ``own`` value, the more the larger it is, and the
    group's fact is repeated for each deal. Rows without a key match nothing and are
    dealt out too. Fewer than 1000 groups are large, and only a hash of each is
    broadcast. It decides where rows go, never what matches. ``count`` is left out
    of the result.
    """
    spark = rows.sparkSession
    path = new_work_dir(spark, "facts")
    facts.write.parquet(path)
    facts = spark.read.parquet(path)
    deals = DEALS * int(spark.conf.get("spark.sql.shuffle.partitions"))
    total = facts.select(F.sum(count)).scalar()
    hashed = F.xxhash64(*keys).alias("_hash")
    large = facts.where(F.col(count) * LARGE > total).select(
        hashed, F.ceil(F.col(count) * deals / total).cast("int").alias("_deals"))
    # Groups whose hashes collide are dealt out alike.
    large = F.broadcast(spark.createDataFrame(
        list({r[0]: r for r in sorted(large.collect())}.values()), "_hash long, _deals int"))
    no_key = reduce(or_, [F.col(k).isNull() for k in keys])
    n = F.when(no_key, deals).otherwise(F.coalesce("_deals", F.lit(1)))
    dealt = rows.withColumn("_hash", hashed).join(large, "_hash", "left").withColumn(
        "_deal", F.pmod(F.xxhash64(own), n).cast("int")).drop("_hash", "_deals")
    repeated = facts.drop(count).withColumn("_hash", hashed).join(large, "_hash", "left").withColumn(
        "_deal", F.explode(F.sequence(F.lit(0), F.coalesce("_deals", F.lit(1)) - 1))).drop("_hash", "_deals")
    return dealt.join(repeated, [*keys, "_deal"], "left").drop("_deal")
