"""Group equal texts by distributed radix partitioning, most significant bytes first.

Texts are split by length and first bytes, then again and again by their next
bytes, in growing steps. A group is done once it holds one text or its texts
have ended; then all its members are equal, byte for byte. Only groups still
open are read in the next round. Counting combines rows before they are
shuffled, and what is counted goes back to the rows of a large group in many
tasks, so no group is ever gathered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlens.llm.joins import join_facts
from fraudlens.llm.texts import ascii_lower
from fraudlens.sources.tables import new_work_dir, read_table

FIRST_BYTES = 64
GROWTH = 8
MAX_BYTES = 1 << 20


def exact_groups(docs: DataFrame, keep_text: bool = True) -> DataFrame:
    """Find documents whose texts are equal but for the case of A to Z.

    Adds ``keep_id`` (the largest ``doc_id`` of the group), ``group_size``,
    ``kept`` and ``text_sha256`` (of the lower-cased text) to every row; columns
    with these names are replaced. A null text counts as empty. Exactly one row
    of a group is kept, also where rows repeat its largest ``doc_id``; a null
    ``doc_id`` ranks below all others. ``keep_text=False`` leaves the text out.
    """
    spark = docs.sparkSession
    added = {"keep_id", "group_size", "kept", "text_sha256"}
    carried = [c for c in docs.columns if c.lower() not in added and (keep_text or c != "text")]
    text = F.coalesce("text", F.lit(""))
    head = F.concat(F.octet_length(text).cast("string"), F.lit(":"), ascii_lower(F.substring(text, 1, FIRST_BYTES)))
    repeated = docs.select(head.alias("group")).groupBy("group").count().where("count > 1").select(
        "group", "count", F.lit(True).alias("open"))

    # Every row is written once. Only texts whose length and beginning repeat go on.
    # The join moves each text once; the lower-cased copy is made after it.
    rest = F.when(F.col("open"), F.col("whole"))
    first = (join_facts(docs.select(F.struct(*docs.columns).alias("all"), head.alias("group")), repeated,
                        ["group"], "count", "all.doc_id")
             .select(F.struct(*[F.col("all")[c].alias(c) for c in carried]).alias("doc"), "group", "open",
                     ascii_lower(F.coalesce("all.text", F.lit(""))).cast("binary").alias("whole"))
             .select("doc", F.monotonically_increasing_id().alias("row"), F.unhex(F.sha2("whole", 256)).alias("sha"),
                     F.when(F.col("open"), F.col("group")).alias("group"), rest.alias("rest")))
    path = new_work_dir(spark, "exact-dedup")
    first.write.parquet(f"{path}/0")
    rows = spark.read.parquet(f"{path}/0")
    itself = F.struct("doc.doc_id", "row")
    done = [rows.where("group IS NULL").select("doc", "row", "sha", itself.alias("keep"), F.lit(1).cast("long").alias("n"))]

    rows, width, level = rows.where("group IS NOT NULL"), FIRST_BYTES * GROWTH, 0
    while not rows.isEmpty():
        level += 1
        step = rows.select("doc", "row", "sha", "group", "rest", F.substring("rest", 1, width).alias("next"))
        splits = step.groupBy("group", "next").agg(
            F.count("*").alias("n"), F.count("*").alias("rows"), F.min("row").cast("string").alias("into"), F.max(itself).alias("keep"))
        # All texts of a group have the same length, so they end together.
        goes_on = (F.col("n") > 1) & (F.octet_length("rest") > width)
        (join_facts(step, splits, ["group", "next"], "rows", "row")
         .select("doc", "row", "sha", "keep", "n",
                 F.when(goes_on, F.col("into")).alias("group"),
                 F.when(goes_on, F.substring(F.col("rest"), F.lit(width + 1), F.octet_length("rest"))).alias("rest"))
         .write.parquet(f"{path}/{level}"))
        rows = spark.read.parquet(f"{path}/{level}")
        done.append(rows.where("group IS NULL").select("doc", "row", "sha", "keep", "n"))
        rows, width = rows.where("group IS NOT NULL"), min(width * GROWTH, MAX_BYTES)

    every = done[0]
    for part in done[1:]:
        every = every.union(part)
    return every.select("doc.*", F.col("keep.doc_id").alias("keep_id"), F.col("n").alias("group_size"),
                        (F.col("keep.row") == F.col("row")).alias("kept"),
                        F.lower(F.hex("sha")).alias("text_sha256"))


def equal_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document with the copy of its text that stays, and the size of its group."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return exact_groups(docs, keep_text=False)
