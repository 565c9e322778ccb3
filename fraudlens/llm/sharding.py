"""Deal documents into shards of nearly equal bytes, keeping equal texts together.

Karmarkar-Karp differencing: a partial partition is one subset sum per shard.
The two with the largest spread are combined again and again, the heaviest
subset of one with the lightest of the other, until one is left. Texts larger
than a small share of the corpus are items of their own; all others are hashed
into a fixed number of bundles. So the number of items does not grow with the
corpus, and a document finds its shard from its text's digest without a join.
"""

from __future__ import annotations

import heapq

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fraudlens.sources.tables import new_work_dir, read_table

SHARDS = 16
# Small texts fall into so many bundles; at most as many texts are items of their own.
BUNDLES = 8192
# Documents are numbered within so many parts of each shard.
NUMBERING_PARTS = 512


def difference(sizes: list[int], shards: int) -> list[int]:
    """The shard of each item, by Karmarkar-Karp differencing over ``shards`` subsets."""
    # Partial partitions: (-spread, tie-breaker, subset sums in order, their items as nested pairs).
    heap = [(-size, i, (0,) * (shards - 1) + (size,), (None,) * (shards - 1) + (i,))
            for i, size in enumerate(sizes)]
    heapq.heapify(heap)
    while len(heap) > 1:
        _, tie, sums_a, items_a = heapq.heappop(heap)
        _, _, sums_b, items_b = heapq.heappop(heap)
        joined = sorted(((a + b, k) for k, (a, b) in enumerate(zip(sums_a, reversed(sums_b)))))
        pairs = [(x, y) if x is not None and y is not None else (y if x is None else x)
                 for x, y in zip(items_a, reversed(items_b))]
        # Sums are kept relative to the smallest: only differences matter.
        low = joined[0][0]
        heapq.heappush(heap, (low - joined[-1][0], tie, tuple(s - low for s, _ in joined),
                              tuple(pairs[k] for _, k in joined)))
    out = [0] * len(sizes)
    for shard, items in enumerate(heap[0][3] if heap else ()):
        stack = [items]
        while stack:
            item = stack.pop()
            if isinstance(item, tuple):
                stack += item
            elif item is not None:
                out[item] = shard
    return out


def balance(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Assign documents to ``shards`` of nearly equal bytes.

    Returns ``doc_id``, ``size`` (UTF-8 bytes of the text and 1 more),
    ``text_crc32``, ``shard`` and ``slot``, which numbers a shard's documents
    from 0 without gaps. Equal texts share a shard; a null text has size 1 and
    is grouped with empty ones. Repeated rows count each. Balance is limited
    only by a text whose copies outweigh a shard's fair share.
    """
    spark = docs.sparkSession
    text = F.coalesce("text", F.lit(""))
    keyed = docs.select("doc_id", F.unhex(F.md5(text)).alias("key"), (F.octet_length(text) + 1).cast("long").alias("size"),
                        F.crc32(text).alias("text_crc32"))
    path = new_work_dir(spark, "sharding")
    keyed.write.parquet(f"{path}/documents")
    keyed = spark.read.parquet(f"{path}/documents")
    bundle: Column = F.pmod(F.xxhash64("key"), F.lit(BUNDLES)).cast("int")
    keyed.groupBy("key").agg(F.sum("size").alias("size")).write.parquet(f"{path}/texts")
    texts = spark.read.parquet(f"{path}/texts").withColumn("bundle", bundle)
    # Fewer than BUNDLES texts can each have more than one part in BUNDLES of all bytes.
    total = texts.agg(F.sum("size")).first()[0] or 0
    large = F.col("size") > total // BUNDLES
    single = texts.where(large).select("key", "size").collect()
    bundles = texts.where(~large).groupBy("bundle").agg(F.sum("size").alias("size")).collect()
    shard = difference([r["size"] for r in [*single, *bundles]], shards)
    own = spark.createDataFrame([(r.key, s) for r, s in zip(single, shard)], "key binary, own_shard int")
    others = spark.createDataFrame([(r["bundle"], s) for r, s in zip(bundles, shard[len(single):])],
                                   "bundle int, bundle_shard int")
    # Both tables have at most BUNDLES rows.
    return number(keyed.withColumn("bundle", bundle)
                  .join(F.broadcast(own), "key", "left").join(F.broadcast(others), "bundle", "left")
                  .select("doc_id", "size", "text_crc32", F.coalesce("own_shard", "bundle_shard").alias("shard")))


def number(placed: DataFrame) -> DataFrame:
    """Add ``slot``, numbering the rows of each ``shard`` from 0 without gaps.

    Rows are numbered within parts dealt by a hash, and each part begins where
    the parts before it end; no task sees a whole shard.
    """
    parts = placed.withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(NUMBERING_PARTS)).cast("int"))
    earlier = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    begin = (parts.groupBy("shard", "part").count()
             .select("shard", "part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("begin")))
    within = F.row_number().over(Window.partitionBy("shard", "part").orderBy("doc_id", "text_crc32"))
    # At most one row for each shard and part.
    return (parts.withColumn("within", within).join(F.broadcast(begin), ["shard", "part"])
            .withColumn("slot", F.col("begin") + F.col("within") - 1).drop("part", "within", "begin"))


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deal all documents into 16 shards of nearly equal bytes."""
    placed = balance(read_table(spark, data_dir, "documents"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
