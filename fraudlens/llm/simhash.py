"""SimHash fingerprints of word shingles, and the documents they link.

Fingerprints within two bits of each other are found by equality joins. Cut in
two halves, one half of such a pair differs in at most one bit, so the halves
agree once that bit is left out. Every fingerprint is indexed under its halves
with one bit left out in turn, and what shares a key is verified.

Where many fingerprints crowd under one key, comparing them in pairs would cost
the square of their number. They are linked instead through the values one bit
away: two fingerprints are within two bits exactly if they share such a value
or one is such a value of the other.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlens.llm.components import components
from fraudlens.llm.joins import join_facts
from fraudlens.sources.tables import new_work_dir, read_table

WORDS = 3
SEED = 42
# Keys with more fingerprints than this are linked without comparing pairs.
CROWD = 32
# Shingle hashes counted at once; bounds memory for texts of any length.
BLOCK = 1 << 16


def fingerprint(text: str, words: int = WORDS) -> int:
    """The SimHash of a text's word shingles, repeats included.

    A to Z are lower-cased, ASCII white space separates words. A text with fewer
    words is one shingle; one without words has fingerprint 0. A bit is set if
    it is set in more than half of the shingles' hashes.
    """
    # Both byte methods know ASCII only, which is what is wanted here.
    parts = text.encode().lower().split()
    if not parts:
        return 0
    joined = b" ".join(parts)
    end = np.cumsum(np.fromiter(map(len, parts), np.int64, len(parts)) + 1) - 1
    begin = np.append(0, end[:-1] + 1)
    n = max(1, len(parts) - words + 1)
    hashed = xxhash.xxh64_intdigest
    ones = np.zeros(64, np.int64)
    for at in range(0, n, BLOCK):
        spans = zip(begin[at:min(at + BLOCK, n)].tolist(), end[min(words, len(parts)) - 1:][at:at + BLOCK].tolist())
        hashes = np.array([hashed(joined[a:b], SEED) for a, b in spans], ">u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > n).tobytes(), "big")


def fingerprints(docs: DataFrame, words: int = WORDS, text: str = "text", out: str = "fingerprint") -> DataFrame:
    """Add the fingerprint of a text column as a signed 64-bit integer; a null text counts as empty."""

    @F.pandas_udf("long")
    def add(texts: pd.Series) -> pd.Series:
        marks = np.array([fingerprint(t if isinstance(t, str) else "", words) for t in texts], np.uint64)
        return pd.Series(marks.view(np.int64))

    return docs.withColumn(out, add(F.col(text)))


def close_links(marks: DataFrame) -> DataFrame:
    """Links (``a``, ``b``) that connect all fingerprints within two bits of each other.

    ``marks`` has distinct fingerprints in ``mark``. Close fingerprints under a
    crowded key are connected by a chain of links, all others by a link each.
    """
    half = "IF(bit < 32, mark & 4294967295L, shiftrightunsigned(mark, 32))"
    index = (marks.select("mark", F.explode(F.sequence(F.lit(0), F.lit(63))).alias("bit"))
             .selectExpr("mark", f"shiftleft(CAST(bit AS LONG), 32) | ({half} & ~shiftleft(1L, bit % 32)) AS key"))
    path = new_work_dir(marks.sparkSession, "simhash")
    (index.repartition("key").sortWithinPartitions("key")
     .mapInPandas(compare, "a long, b long").write.parquet(path))
    found = marks.sparkSession.read.parquet(path)
    # A value that is at most one bit away from several fingerprints joins them; there can be 65 of them.
    nearby = F.transform(F.sequence(F.lit(-1), F.lit(63)), lambda bit: F.when(bit < 0, F.col("mark")).otherwise(
        F.col("mark").bitwiseXOR(F.call_function("shiftleft", F.lit(1).cast("long"), bit))))
    joined = (found.where("b IS NULL").select(F.col("a").alias("mark")).distinct()
              .select("mark", F.explode(nearby).alias("value"))
              .groupBy("value").agg(F.collect_set("mark").alias("marks")).where("size(marks) > 1")
              .select(F.array_min("marks").alias("a"), F.explode("marks").alias("b")).where("a <> b"))
    return found.where("b IS NOT NULL").union(joined)


def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Verify fingerprints that share a key, in rows sorted by key.

    Gives pairs within two bits, and each fingerprint under a crowded key alone.
    """
    key = mark = np.zeros(0, np.int64)
    crowded = -1
    for batch in chain(batches, [None]):
        if batch is not None:
            key = np.concatenate([key, batch["key"].to_numpy()])
            mark = np.concatenate([mark, batch["mark"].to_numpy()])
        if not len(key):
            continue
        begin = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
        size = np.diff(begin, append=len(key))
        many = np.repeat((size > CROWD) | (key[begin] == crowded), size)
        if many[-1]:
            crowded = key[-1]
        # The last key may go on in the next batch.
        ready = len(key) if batch is None or many[-1] else begin[-1]
        yield pd.DataFrame({"a": mark[:ready][many[:ready]], "b": None}, dtype="Int64")
        few_key, few = key[:ready][~many[:ready]], mark[:ready][~many[:ready]]
        for step in range(1, CROWD):
            same = np.flatnonzero(few_key[step:] == few_key[:-step])
            if not len(same):
                break
            a, b = few[same], few[same + step]
            differ, bit = (a ^ b).view(np.uint64), (few_key[same] >> 32).astype(np.uint64)
            # Equal halves meet under each of their bits; the first is enough.
            apart = (differ >> (bit // 32 * 32)) & np.uint64(0xFFFFFFFF) > 0
            close = (np.bitwise_count(differ) <= 2) & (apart | (bit % 32 == 0))
            yield pd.DataFrame({"a": a[close], "b": b[close]}, dtype="Int64")
        key, mark = key[ready:], mark[ready:]


def near_groups(docs: DataFrame, words: int = WORDS, keep_text: bool = True) -> DataFrame:
    """Add ``fingerprint`` (16 hex digits) and ``component_id`` to every row.

    Documents are linked if the fingerprints of their ``text`` differ in at most
    two bits; ``component_id`` is the smallest ``doc_id`` that links lead to.
    Columns with these names are replaced. A null text counts as empty, and
    texts without words are linked with each other. Rows without a ``doc_id``
    share their fingerprint's component but never name it.
    ``keep_text=False`` leaves the text out.
    """
    carried = [c for c in docs.columns
               if c.lower() not in ("fingerprint", "component_id") and (keep_text or c != "text")]
    marked, roots = rooted(docs.select(F.struct(*carried).alias("doc"), "text"), words)
    names = roots.groupBy("root").agg(F.min("least")["doc_id"].alias("component_id"), F.count("*").alias("marks"))
    named = join_facts(roots, names, ["root"], "marks", "mark").select("mark", "component_id", "rows")
    return join_facts(marked, named, ["mark"], "rows", "row").select(
        "doc.*", F.lower(F.lpad(F.hex("mark"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one(docs: DataFrame, words: int = WORDS) -> DataFrame:
    """One row of each near-duplicate group: that with the smallest ``doc_id``.

    A group of rows that repeat a ``doc_id``, or have none, keeps one row too.
    """
    marked, roots = rooted(docs.select(F.struct(*docs.columns).alias("doc"), "text"), words)
    kept = roots.groupBy("root").agg(F.min("least").alias("least")).select("least.row")
    # Only row numbers are shuffled here. Written, the dropped ones have a known size, so
    # Spark broadcasts them if they are few and moves no text; many are joined by a shuffle.
    path = new_work_dir(docs.sparkSession, "near-dropped")
    marked.select("row").join(kept, "row", "left_anti").write.parquet(path)
    return marked.join(docs.sparkSession.read.parquet(path), "row", "left_anti").select("doc.*")


def rooted(docs: DataFrame, words: int) -> tuple[DataFrame, DataFrame]:
    """Fingerprint the rows of ``doc`` and ``text`` and connect the fingerprints.

    Gives the rows with their ``mark`` and a ``row`` number, and for each mark
    its component's ``root``, the ``least`` of its rows and their number.
    """
    spark = docs.sparkSession
    path = new_work_dir(spark, "simhash")
    (fingerprints(docs, words, out="mark").select("doc", "mark", F.monotonically_increasing_id().alias("row"))
     .write.parquet(f"{path}/documents"))
    marked = spark.read.parquet(f"{path}/documents")
    # A row without a doc_id comes after all others.
    least = F.struct(F.col("doc.doc_id").isNull().alias("unnamed"), "doc.doc_id", "row")
    marked.groupBy("mark").agg(F.min(least).alias("least"), F.count("*").alias("rows")).write.parquet(f"{path}/marks")
    marks = spark.read.parquet(f"{path}/marks")
    roots = components(close_links(marks.select("mark"))).withColumnRenamed("node", "mark")
    return marked, marks.join(roots, "mark", "left").select("mark", "least", "rows", F.coalesce("root", "mark").alias("root"))


def near_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of every document, and the near-duplicate group it belongs to."""
    return near_groups(read_table(spark, data_dir, "documents").select("doc_id", "text"), keep_text=False)
