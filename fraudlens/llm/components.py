"""Connected components of a link table, without gathering it anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudlens.llm.joins import join_facts
from fraudlens.sources.tables import new_work_dir


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each node of ``links`` (``a``, ``b``) can reach.

    Returns ``node`` and ``root``; nodes without a link are left out, as are
    links with a null end. Two steps alternate until nothing changes: every
    node's larger neighbours are linked to its smallest one, then its smaller
    neighbours are. Chains shorten by half a round, and there are never more
    links than at the start. A node linked to a large part of all others is
    handled in many tasks. Each round is written, so a lost executor costs one
    round at most.
    """
    spark = links.sparkSession
    path = new_work_dir(spark, "components")
    up = F.struct(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    links.where("a <> b").select(up.alias("l")).select("l.*").distinct().write.parquet(f"{path}/0")
    level, before = 0, None
    while True:
        now = spark.read.parquet(f"{path}/{level}")
        # The sums change whenever a link does: links only move to smaller nodes.
        state = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return now.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                now.select("b", "b").distinct())
        before, level = state, level + 1
        # Larger neighbours go to the smallest neighbour, or to the node itself if it is smaller.
        both = now.union(now.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"), F.count("*").alias("n"))
        (join_facts(both.where("b > a"), least, ["a"], "n", "b").where("b <> least")
         .select(F.col("b").alias("a"), F.col("least").alias("b")).distinct().write.parquet(f"{path}/{level}-large"))
        large = spark.read.parquet(f"{path}/{level}-large")
        # Then a node and its smaller neighbours go to the smallest.
        least = large.groupBy("a").agg(F.min("b").alias("least"), F.count("*").alias("n"))
        small = (join_facts(large, least, ["a"], "n", "b").where("b <> least")
                 .select(F.col("b").alias("a"), F.col("least").alias("b")).union(least.select("a", "least"))).distinct()
        small.write.parquet(f"{path}/{level}")
