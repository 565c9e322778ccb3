"""Pack tokenised documents into few fixed-size sequences, by best fit in bulk.

Documents are ranked by length, and the gaps left in sequences by room. In each
round, one sweep over the sizes matches them: from the tightest gap up, each takes
the longest document that fits and that no tighter gap has taken. Where several
want the same, their ranks decide. Then the gaps shrink, and the next round
matches what is left. The driver only sees how many documents there are of each
length and how many gaps of each size; the gaps themselves are a table, and each
finds out from its rank what it takes.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fraudlens.llm.bpe import chunks, encode_texts, vocabulary
from fraudlens.sources.tables import new_work_dir, read_table

MAX_TOKENS = 2048
# Follows every document's tokens.
END_ID = 0


class Matches(NamedTuple):
    """What one sweep matched: from slot ``slot`` on, ``n`` slots take the documents
    of ``length`` from ``rank`` on, one each."""

    slot: np.ndarray
    n: np.ndarray
    length: np.ndarray
    rank: np.ndarray


def slots(room: np.ndarray, longest: int) -> np.ndarray:
    """How many documents a gap may take at once: as many as surely fit, or one."""
    return np.maximum(room // longest, 1)


def first_slots(gaps: np.ndarray, longest: int) -> np.ndarray:
    """The first slot of the gaps of each room; slots are numbered by size."""
    room = np.arange(1, len(gaps))
    n = slots(room, longest)
    order = np.lexsort((room, room // n))
    taken = (gaps[1:] * n)[order]
    first = np.zeros(len(gaps), np.int64)
    first[room[order]] = np.cumsum(taken) - taken
    return first


def sweep(left: np.ndarray, gaps: np.ndarray, placed: np.ndarray) -> Matches:
    """Match the longest documents left with gaps, from the tightest gap up.

    ``left[length]`` documents and ``gaps[room]`` gaps there are, and
    ``placed[length]`` documents already have a place. Documents less than half
    as long as the longest wait, because they fit almost anywhere.
    """
    longest = int(np.flatnonzero(left)[-1])
    room = np.arange(1, len(gaps))
    n = slots(room, longest)
    of_size = np.bincount(room // n, gaps[1:] * n, len(gaps)).astype(np.int64).tolist()
    waiting: list[list[int]] = []  # documents passed by so far, the longest last
    placed, found, slot = placed.copy(), [], 0
    for size in range(1, len(gaps)):
        if left[size] and 2 * size >= longest:
            waiting.append([size, int(left[size])])
        free, at = of_size[size], slot
        slot += free
        while free and waiting:
            length, n_docs = waiting[-1]
            taken = min(free, n_docs)
            found.append((at, taken, length, placed[length]))
            placed[length] += taken
            at, free = at + taken, free - taken
            waiting[-1][1] -= taken
            if taken == n_docs:
                waiting.pop()
    return Matches(*np.array(found, np.int64).reshape(-1, 4).T)


def cut(docs: DataFrame, tokenizer: str, max_tokens: int, keep_ids: bool = False) -> DataFrame:
    """Tokenise documents and cut those longer than ``max_tokens`` into pieces.

    Each piece also gets its number among those of its length in its task
    (``task``, ``place``). ``keep_ids`` adds the ids as little-endian unsigned
    32-bit integers.
    """
    names = ["doc_id", "piece", "start", "length", "ids_crc32", "task", "place", "ids"][:7 + keep_ids]
    types = (pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.binary())
    schema = (f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, piece int, start long, length long, "
              "ids_crc32 long, task int, place long" + ", ids binary" * keep_ids)

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocab = vocabulary(tokenizer)
        task = TaskContext.get().partitionId()
        seen = np.zeros(max_tokens + 1, np.int64)
        end = np.array([END_ID], "<u4")
        for batch in batches:
            at = 0
            for texts in chunks(pd.Series(batch.column("text").to_pylist(), dtype=object)):
                rows: list[tuple] = []
                for i, ids in enumerate(encode_texts(vocab, texts), at):
                    ids = np.concatenate([ids.astype("<u4"), end])
                    for n, start in enumerate(range(0, len(ids), max_tokens)):
                        part = ids[start:start + max_tokens].tobytes()
                        size = len(part) // 4
                        rows.append((i, n, start, size, zlib.crc32(part), task, seen[size], part))
                        seen[size] += 1
                at += len(texts)
                doc, *columns = zip(*rows)
                arrays = [batch.column("doc_id").take(pa.array(doc))]
                arrays += [pa.array(c, t) for c, t in zip(columns, types)]
                yield pa.RecordBatch.from_arrays(arrays[:len(names)], names)

    return docs.select("doc_id", "text").mapInArrow(pieces, schema)


def ranked(table: DataFrame, size: str) -> DataFrame:
    """Add each row's ``rank`` among those of its ``size``, from its ``place`` among those of its ``task``."""
    earlier = Window.partitionBy(size).orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    begin = table.groupBy(size, "task").agg(F.count("*").alias("n")).select(
        size, "task", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("begin"))
    return table.join(begin, [size, "task"]).withColumn("rank", F.col("begin") + F.col("place")).drop("begin", "task", "place")


def fill(gaps: DataFrame, rooms: np.ndarray, longest: int, found: Matches) -> DataFrame:
    """Let each gap, given by ``sequence_id``, ``room`` and ``rank``, take its documents.

    Returns a row for each document placed (``length``, ``rank``, ``sequence_id``,
    ``offset``) and a row without a length for each gap that still has ``room``.
    """
    size, first = len(rooms) - 1, first_slots(rooms, longest)

    def take(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        task = TaskContext.get().partitionId()
        seen = np.zeros(size + 1, np.int64)
        for batch in batches:
            room, rank = batch["room"].to_numpy(), batch["rank"].to_numpy()
            n = slots(room, longest)
            gap = np.repeat(np.arange(len(room)), n)
            slot = np.repeat(first[room] + rank * n - (np.cumsum(n) - n), n) + np.arange(len(gap))
            match = np.searchsorted(found.slot, slot, side="right") - 1
            full = (match >= 0) & (slot < (found.slot + found.n)[match])
            gap, slot, match = gap[full], slot[full], match[full]
            length = found.length[match]
            taken = np.bincount(gap, length, len(room)).astype(np.int64)
            before = np.cumsum(length) - length - (np.cumsum(taken) - taken)[gap]
            sequence = batch["sequence_id"].to_numpy()
            yield pd.DataFrame({"sequence_id": sequence[gap], "length": length, "rank": found.rank[match] + slot - found.slot[match],
                                "offset": size - room[gap] + before, "room": None, "task": None, "place": None}, dtype="Int64")
            room, sequence = (room - taken)[room > taken], sequence[room > taken]
            order = np.argsort(room, kind="stable")
            run = np.arange(len(room)) - np.searchsorted(room[order], room[order])
            place = np.empty(len(room), np.int64)
            place[order] = seen[room[order]] + run
            seen += np.bincount(room, minlength=size + 1)
            yield pd.DataFrame({"sequence_id": sequence, "length": None, "rank": None, "offset": None,
                                "room": room, "task": task, "place": place}, dtype="Int64")

    return gaps.select("sequence_id", "room", "rank").mapInPandas(
        take, "sequence_id long, length long, rank long, offset long, room long, task long, place long")


def find_places(spark: SparkSession, counts: np.ndarray, path: str) -> DataFrame:
    """Places for ``counts[length]`` documents of each length in sequences as long as the longest may be.

    Returns ``length``, ``rank``, ``sequence_id`` and ``offset``. Each round is
    written to ``path``, so a lost executor costs one round at most.
    """
    size, left, placed = len(counts) - 1, counts.copy(), np.zeros_like(counts)
    rooms = np.zeros(size + 1, np.int64)
    gaps, opened, level, new = None, 0, 0, -(-int(np.arange(size + 1) @ counts) // size)
    while left.any():
        longest = int(np.flatnonzero(left)[-1])
        known = int(rooms[size])
        rooms[size] += new
        found = sweep(left, rooms, placed)
        if longest not in found.length:
            # The longest fit nowhere, so they get sequences of their own.
            more = -(-int(left[longest]) // (size // longest))
            rooms[size] += more
            new += more
            found = sweep(left, rooms, placed)
        fresh = spark.range(new).select((F.col("id") + opened).alias("sequence_id"), F.lit(size).cast("long").alias("room"),
                                        (F.col("id") + known).alias("rank"))
        gaps = fresh if gaps is None else ranked(gaps, "room").select("sequence_id", "room", "rank").union(fresh)
        fill(gaps, rooms, longest, found).write.parquet(f"{path}/round={level}")
        gaps = spark.read.parquet(f"{path}/round={level}").where("length IS NULL")
        rooms = np.zeros(size + 1, np.int64)
        for r in gaps.groupBy("room").count().collect():
            rooms[r["room"]] = r["count"]
        np.subtract.at(left, found.length, found.n)
        np.add.at(placed, found.length, found.n)
        opened, new, level = opened + new, 0, level + 1
    if not level:
        return spark.createDataFrame([], "length long, rank long, sequence_id long, offset long")
    return spark.read.parquet(path).where("length IS NOT NULL").select("length", "rank", "sequence_id", "offset")


def pack(docs: DataFrame, tokenizer: str, max_tokens: int = MAX_TOKENS, keep_ids: bool = False) -> DataFrame:
    """Place every document's tokens into sequences of at most ``max_tokens``.

    A document is the ids of its ``text`` (null: none) and a closing id 0. Only
    longer documents are cut. Returns one row per piece: ``doc_id``, ``piece``,
    ``start`` (the document's ids before it), ``length``, ``ids_crc32``,
    ``sequence_id`` and ``offset``, and ``ids`` if kept. Other columns are left
    out. Rows that repeat a ``doc_id``, or have none, are packed like any other.
    """
    spark = docs.sparkSession
    path = new_work_dir(spark, "packing")
    cut(docs, tokenizer, max_tokens, keep_ids).write.parquet(f"{path}/pieces")
    pieces = spark.read.parquet(f"{path}/pieces")
    counts = np.zeros(max_tokens + 1, np.int64)
    for r in pieces.groupBy("length").count().collect():
        counts[r["length"]] = r["count"]
    places = find_places(spark, counts, f"{path}/places")
    return ranked(pieces, "length").join(places, ["length", "rank"]).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset", *["ids"] * keep_ids)


def sequences(packed: DataFrame) -> DataFrame:
    """The packed sequences themselves: ``sequence_id`` and its ``ids``, from
    the result of ``pack`` with ``keep_ids``. A group holds one sequence at most."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    joined = F.aggregate(parts, F.lit(b""), lambda done, part: F.concat(done, part["ids"]))
    return packed.groupBy("sequence_id").agg(joined.alias("ids"))


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack(read_table(spark, data_dir, "documents"), path)
