"""Group spelling variants: words that differ by one letter inserted, deleted or replaced.

All words form a trie, and all words read backwards another. Numbering the nodes
of both turns every beginning and every end of a word into an integer. A word
with one letter skipped is then a pair of integers, and so is a word with a gap
between two letters: words are neighbours exactly if such pairs are equal.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraudlens.llm.texts import ascii_lower
from fraudlens.sources.tables import new_work_dir

RUN = r"[A-Za-zÀ-ÿ]+"
MIN_LETTERS = 5
MIN_COUNT = 3
# A word's form occurs at least so many times as often.
MORE_OFTEN = 2
# Words are sorted in ranges; their bounds come from about so many words each.
SAMPLED_PER_RANGE = 16
# Bounds are cut to this many letters.
BOUND_LETTERS = 64
# Numbers of nodes from here on belong to one range, the lower ones to several.
PER_RANGE = 1 << 40


def count_words(texts: DataFrame, text: str = "text", min_letters: int = MIN_LETTERS,
                min_count: int = MIN_COUNT) -> DataFrame:
    """``word`` and ``n``: the runs of Latin letters in a text column, A to Z lower-cased, and how
    often each occurs. Shorter and rarer words are left out; a null text has none."""
    runs = F.regexp_extract_all(ascii_lower(F.col(text)), F.lit(RUN), F.lit(0))
    return (texts.select(F.explode(runs).alias("word")).where(F.char_length("word") >= min_letters)
            .groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count))


def range_bounds(words: DataFrame, key: Column) -> list[str]:
    """Strings that cut the distinct ``key`` into ranges of similar size, two per shuffle partition."""
    ranges = 2 * int(words.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    every = max(1, words.count() // (ranges * SAMPLED_PER_RANGE))
    sample = (words.select(F.substring(key, 1, BOUND_LETTERS).alias("key"))
              .where(F.pmod(F.xxhash64("key"), F.lit(every)) == 0).distinct())
    return sorted(r.key for r in sample.collect())[SAMPLED_PER_RANGE // 2::SAMPLED_PER_RANGE]


def common_letters(a: str, b: str) -> int:
    """How many letters two words begin with alike."""
    n = min(len(a), len(b))
    if a[:n] == b[:n]:
        return n
    return next(i for i in range(n) if a[i] != b[i])


def number_nodes(words: DataFrame, key: Column, nodes: str, place: str | None = None) -> DataFrame:
    """Add the numbers of the trie nodes that ``key`` leads through, from the root on, as ``nodes``.

    Equal beginnings get equal numbers, different ones different numbers. The
    trie is never held: in sorted words, a node is new exactly where a word
    departs from the one before. Ranges of words are numbered apart. Only
    beginnings of a range's bound can occur in several ranges, and those are
    numbered first. ``place`` adds a number that orders the words.
    """
    bounds = range_bounds(words, key)
    shared = {beginning: number for number, beginning in enumerate(
        dict.fromkeys(b[:size] for b in bounds for size in range(1, len(b) + 1)), 1)}
    carried = words.columns
    added = f"{nodes} array<long>" + (f", {place} long" if place else "")
    schema = ", ".join([f"{f.name} {f.dataType.simpleString()}" for f in words.schema.fields] + [added])

    @F.pandas_udf("int")
    def find_range(keys: pd.Series) -> pd.Series:
        return pd.Series([bisect_right(bounds, k) + 1 for k in keys], dtype="int32")

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, before, path, last, row = 0, "", [0], 0, 0
        for batch in batches:
            paths, places = [], []
            for word, own in zip(batch.column("_key").to_pylist(), batch.column("_range").to_pylist()):
                if own != current:
                    current, before, path = own, "", [0]
                    last = row = own * PER_RANGE
                known = common_letters(before, word)
                del path[known + 1:]
                for size in range(known + 1, len(word) + 1):
                    last += 1
                    path.append(shared.get(word[:size], last) if size <= BOUND_LETTERS else last)
                before, row = word, row + 1
                paths.append(path[:])
                places.append(row)
            columns = [batch.column(c) for c in carried] + [pa.array(paths, pa.list_(pa.int64()))]
            columns += [pa.array(places, pa.int64())] if place else []
            yield pa.RecordBatch.from_arrays(columns, [*carried, nodes, *[place] * bool(place)])

    ranged = words.select("*", key.alias("_key")).withColumn("_range", find_range("_key"))
    return ranged.repartition("_range").sortWithinPartitions("_range", "_key").mapInArrow(number, schema)


def neighbours(spelled: DataFrame) -> DataFrame:
    """For every word with a near one: ``place``, ``n_near`` and its ``best`` near word, the most
    frequent, of equally frequent ones the first in order.

    ``spelled`` has ``place``, ``n``, ``word`` and the nodes of its beginnings and ends.
    """
    size = F.size("ends") - 1
    letters = F.split("word", "")
    at = F.col("at")
    left, right = F.get("beginnings", at), F.get("ends", F.col("size") - at)
    # One of several equal letters in a row is as good as the other; the first one counts.
    skipped = F.when(F.get("letters", at) == F.get("letters", at - 1), 1).otherwise(2)
    member = [(-F.col("n")).alias("rarity"), F.col("place")]
    entries = (spelled.select("*", size.alias("size"), letters.alias("letters"))
               .select("*", F.explode(F.sequence(F.lit(0), F.col("size"))).alias("at"))
               .select(F.explode(F.array(
                   F.struct(left.alias("left"), right.alias("right"), *member, F.lit(0).alias("skips")),
                   F.struct(left.alias("left"), F.get("ends", F.col("size") - at - 1).alias("right"), *member,
                            F.coalesce(skipped, F.lit(2)).alias("skips")))).alias("e"))
               .select("e.*").where("right IS NOT NULL"))
    # The words of a group differ in one letter, so it has no more members than there are letters.
    groups = (entries.groupBy("left", "right")
              .agg(F.collect_list(F.struct("rarity", "place", "skips")).alias("members")).where("size(members) > 1"))
    # Two skipped letters are a replacement, one skipped letter and a gap are an insertion.
    near = groups.select("members", F.explode("members").alias("m")).select(
        F.col("m.place").alias("place"),
        F.filter("members", lambda o: (o["place"] != F.col("m.place")) & (o["skips"] + F.col("m.skips") >= 2)).alias("near"))
    return near.where("size(near) > 0").groupBy("place").agg(
        F.sum(F.size("near")).cast("long").alias("n_near"), F.min(F.array_min("near")).alias("best"))


def last_forms(forms: DataFrame) -> DataFrame:
    """Follow ``place`` to ``form`` until there is none; returns ``place`` and ``root``.

    Every round doubles the steps taken. It is written, so a lost executor costs
    one round at most. Forms are more frequent each time, so no way is longer
    than the digits of a count.
    """
    spark = forms.sparkSession
    path = new_work_dir(spark, "spelling-roots")
    forms.select("place", F.col("form").alias("root"), F.lit(True).alias("moved")).write.parquet(f"{path}/0")
    level, now = 0, spark.read.parquet(f"{path}/0")
    while not now.where("moved").isEmpty():
        level += 1
        further = now.select(F.col("place").alias("root"), F.col("root").alias("next"))
        (now.drop("moved").join(further, "root", "left")
         .select("place", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved"))
         .write.parquet(f"{path}/{level}"))
        now = spark.read.parquet(f"{path}/{level}")
    return now.select("place", "root")


def variants(texts: DataFrame, text: str = "text", min_letters: int = MIN_LETTERS,
             min_count: int = MIN_COUNT) -> DataFrame:
    """Every word of a text column with its neighbours, and the word it is probably meant to be.

    Words are runs of Latin letters with A to Z lower-cased, of at least
    ``min_letters`` letters and ``min_count`` occurrences (``n``). ``n_near``
    counts the words one letter inserted, deleted or replaced away. ``form`` is
    the most frequent of them (``form_n``; of equals the first by code points) if
    it is at least twice as frequent as the word, else null. ``root`` is the last
    form that forms lead to, or the word itself. Repeated rows count again; null
    and empty texts have no words, and other columns play no role.
    """
    spark = texts.sparkSession
    path = new_work_dir(spark, "spelling")
    count_words(texts, text, min_letters, min_count).write.parquet(f"{path}/words")
    forward = number_nodes(spark.read.parquet(f"{path}/words"), F.col("word"), "beginnings", "place")
    forward.write.parquet(f"{path}/forward")
    number_nodes(spark.read.parquet(f"{path}/forward"), F.reverse("word"), "ends").write.parquet(f"{path}/spelled")
    spelled = spark.read.parquet(f"{path}/spelled")
    neighbours(spelled).write.parquet(f"{path}/near")
    words = spelled.select("place", "word", "n")
    best = spark.read.parquet(f"{path}/near").select(
        "place", "n_near", F.col("best.place").alias("form"), (-F.col("best.rarity")).alias("form_n"))
    joined = words.join(best, "place", "left").withColumns({
        c: F.when(F.col("form_n") >= MORE_OFTEN * F.col("n"), F.col(c)) for c in ("form", "form_n")})
    joined.write.parquet(f"{path}/formed")
    formed = spark.read.parquet(f"{path}/formed")
    roots = last_forms(formed.where("form IS NOT NULL"))
    form_names = words.select(F.col("place").alias("form"), F.col("word").alias("form_word"))
    root_names = words.select(F.col("place").alias("root"), F.col("word").alias("root_word"))
    named = roots.join(root_names, "root").select("place", "root_word")
    known = formed.where("form IS NOT NULL").join(form_names, "form").join(named, "place").select(
        "word", F.col("form_word").alias("form"), F.col("root_word").alias("root"), "n", "n_near", "form_n")
    alone = formed.where("form IS NULL").select(
        "word", F.lit(None).cast("string").alias("form"), F.col("word").alias("root"), "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.lit(None).cast("long").alias("form_n"))
    return known.union(alone)
