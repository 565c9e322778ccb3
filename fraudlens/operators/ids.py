"""Dense, unique, increasing row ids without a global sort.

A global ``row_number()`` runs in one task. Instead:

1. identical rows are collapsed into one row with its number of copies,
   combining map-side, so even a row repeated a billion times costs one row;
2. distinct rows are hashed into buckets on their ordering columns and
   numbered within their bucket, each taking as many ids as it has copies;
3. bucket totals (one small row per bucket) give each bucket's first id;
4. each distinct row is expanded back into its copies, in chunks spread over
   tasks, so no task emits more than one chunk of copies.

Buckets and the order within them depend only on row content, so a retried
task or a rerun over the same input gives every row the same id. Identical
rows are interchangeable, so which copy gets which of their ids does not
matter.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fraudlens.operators.joins import join_small

MAX_BUCKETS = 1_000_000
COPIES_PER_CHUNK = 1_000_000


def default_buckets(df: DataFrame) -> int:
    """Four buckets per shuffle partition: enough to spread rows evenly."""
    return 4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def assign_ids(df: DataFrame, start: int, order_cols: Sequence[str] | None = None,
               id_col: str = "id", buckets: int | None = None,
               copies_per_chunk: int = COPIES_PER_CHUNK, unique_order: bool = False) -> DataFrame:
    """Add ``id_col`` holding start+1 .. start+k for the k rows of ``df``.

    ``order_cols`` decide which row gets which id (default: every column).
    With ``unique_order`` the caller promises that no two rows share the
    ordering columns (such as a message's topic, partition and offset); rows
    are then numbered where they are hashed, with a single shuffle.
    """
    if unique_order:
        return _assign_unique(df, start, list(order_cols or df.columns), id_col, buckets or default_buckets(df))
    cols = list(df.columns)
    order = list(order_cols) if order_cols else cols
    order += [c for c in cols if c not in order]
    nb = buckets or default_buckets(df)
    if not 1 <= nb <= MAX_BUCKETS:
        raise ValueError(f"buckets must be within 1..{MAX_BUCKETS}")
    quoted = [F.col(f"`{c}`") for c in cols]
    distinct = df.groupBy(*quoted).agg(F.count(F.lit(1)).alias("_m"))
    keyed = distinct.withColumn("_idb", F.pmod(F.xxhash64(*[F.col(f"`{c}`") for c in order]), F.lit(nb)))
    sizes = keyed.groupBy("_idb").agg(F.sum("_m").alias("_n"))
    # At most ``nb`` rows, bounded above: the running sum over them is small.
    earlier = Window.orderBy("_idb").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        F.col("_idb").alias("_ob"), F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_off")
    )
    within = Window.partitionBy("_idb").orderBy(*[F.col(f"`{c}`").asc_nulls_first() for c in order]) \
        .rowsBetween(Window.unboundedPreceding, -1)
    numbered = keyed.withColumn("_before", F.coalesce(F.sum("_m").over(within), F.lit(0)))
    placed = join_small(numbered, offsets, F.col("_idb") == F.col("_ob"), "inner").withColumn(
        "_first", F.lit(int(start)) + F.col("_off") + F.col("_before") + 1)
    # Rows with many copies are expanded chunk by chunk on different tasks.
    chunk = int(copies_per_chunk)
    chunks = placed.withColumn(
        "_c", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("_m") - 1) / chunk).cast("long")))
    )
    spread = chunks.repartition("_idb", "_c") if chunk > 0 else chunks
    expanded = spread.withColumn(
        "_j",
        F.explode(F.sequence(F.lit(0).cast("long"),
                             (F.least(F.lit(chunk).cast("long"), F.col("_m") - F.col("_c") * chunk) - 1))),
    )
    out = expanded.withColumn(id_col, (F.col("_first") + F.col("_c") * chunk + F.col("_j")).cast("long"))
    return out.select(*quoted, id_col)


def _assign_unique(df: DataFrame, start: int, order: list[str], id_col: str, nb: int) -> DataFrame:
    keyed = df.withColumn("_idb", F.pmod(F.xxhash64(*[F.col(f"`{c}`") for c in order]), F.lit(nb)))
    sizes = keyed.groupBy("_idb").agg(F.count(F.lit(1)).alias("_n"))
    # At most ``nb`` rows, bounded above: the running sum over them is small.
    earlier = Window.orderBy("_idb").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        F.col("_idb").alias("_ob"), F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_off")
    )
    within = Window.partitionBy("_idb").orderBy(*[F.col(f"`{c}`").asc_nulls_first() for c in order])
    numbered = keyed.withColumn("_rn", F.row_number().over(within))
    joined = join_small(numbered, offsets, F.col("_idb") == F.col("_ob"), "inner")
    return joined.withColumn(id_col, (F.lit(int(start)) + F.col("_off") + F.col("_rn")).cast("long")).drop(
        "_idb", "_ob", "_off", "_rn")
