"""A memory-mapped lexicon of frequent words with their token ids.

The words form a minimal acyclic automaton: words with the same endings share
their states. Walking it adds up numbers on the way, and the sum is the word's
rank in sorted order, under which its token ids are stored. Words outside the
lexicon are merged by the vocabulary's own rules, so results never depend on
which words it holds.
"""

from __future__ import annotations

import atexit
import os
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudlens.llm.bpe import ROW_BYTES, PairTable, Vocabulary, chunks, spread, vocabulary

# Words the lexicon may hold; bounds the rows brought to the driver.
MAX_WORDS = 1 << 16


class Lexicon:
    """The automaton and the ids, as slices of one array that may be a mapped file."""

    def __init__(self, packed: np.ndarray):
        sizes = packed[:4]
        table, table_values, self.final, self.counts, self.ids = np.split(
            packed[4:], np.cumsum([sizes[0], sizes[0], sizes[1], sizes[2]]))
        self.steps = PairTable(table, table_values)
        self.begin = np.cumsum(self.counts) - self.counts

    @classmethod
    def build(cls, words: list[bytes], vocab: Vocabulary) -> Lexicon:
        return cls(pack(words, vocab))

    def find(self, data: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
        """Rank of each word ``data[start:start + length]``, or -1 if absent."""
        state = np.where(length <= ROW_BYTES, 0, -1)
        rank = np.zeros(len(start), np.int64)
        for place in range(ROW_BYTES):
            go = np.flatnonzero((state >= 0) & (length > place))
            if not len(go):
                break
            step = self.steps.get(state[go], data[start[go] + place], -1)
            state[go] = step >> 32
            rank[go] += step & 0xFFFFFFFF
        return np.where((state >= 0) & (self.final[state] > 0), rank, -1)

    def encode_distinct(self, vocab: Vocabulary, data: np.ndarray, start: np.ndarray,
                        length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """As ``Vocabulary.encode_distinct``: known words are looked up, the others merged."""
        rank = self.find(data, start, length)
        known = rank >= 0
        fresh, fresh_counts = vocab.encode_distinct(data, start[~known], length[~known])
        values = np.concatenate([self.ids.astype(np.int32), fresh])
        counts = np.concatenate([self.counts, fresh_counts])
        code = np.where(known, rank, len(self.counts) + np.cumsum(~known) - 1)
        return spread(values, counts, code)


def pack(words: list[bytes], vocab: Vocabulary) -> np.ndarray:
    """Compile ``words`` into the array that ``Lexicon`` reads."""
    words = sorted(set(words))
    known: dict[tuple, int] = {}
    below: list[int] = []  # words that end at or after each state
    finals: list[bool] = []
    steps: list[tuple[int, int, int, int]] = []  # state, byte, next state, words passed over

    def settle(final: bool, arcs: list[tuple[int, int]]) -> int:
        """The number of the state with this ending and these arcs; equal ones are shared."""
        key = (final, *arcs)
        if key not in known:
            known[key] = state = len(below)
            passed = int(final)
            for byte, target in arcs:
                steps.append((state, byte, target, passed))
                passed += below[target]
            below.append(passed)
            finals.append(final)
        return known[key]

    # Unfinished states along the last word; a state is settled once no later word can change it.
    path: list[list] = [[False, []]]
    last = b""
    for word in [*words, b""]:
        shared = len(os.path.commonprefix([word, last]))
        for depth in range(len(last), shared, -1):
            path[depth - 1][1].append((last[depth - 1], settle(*path.pop())))
        path += [[False, []] for _ in word[shared:]]
        path[-1][0] |= bool(word)
        last = word
    root = settle(*path[0])
    # The root becomes state 0, where every walk begins.
    swap = {root: 0, 0: root}
    state, byte, target, passed = np.array(steps, np.int64).reshape(-1, 4).T
    state, target = (np.array([swap.get(s, s) for s in x.tolist()], np.int64) for x in (state, target))
    final = np.array(finals, np.int64)
    final[[0, root]] = final[[root, 0]]
    table = PairTable.build(state, byte, (target << 32) | passed)
    data = np.frombuffer(b"".join(words) or b"\0", np.uint8)
    length = np.fromiter(map(len, words), np.int64, len(words))
    ids, counts = vocab.encode_distinct(data, np.cumsum(length) - length, length)
    sizes = [len(table.keys), len(final), len(words), len(ids)]
    return np.concatenate([np.array(sizes, np.int64), table.keys, table.values, final, counts, ids])


def frequent_words(texts: DataFrame, tokenizer: str, max_words: int = MAX_WORDS) -> list[bytes]:
    """The most frequent words of the column ``text``, at most ``max_words``.

    Every occurrence in every text counts. Each task adds up its own before the
    shuffle, so a word costs one row per task.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        vocab = vocabulary(tokenizer)
        for batch in batches:
            for part in chunks(batch["text"]):
                found = vocab.pieces(part)
                seen = np.bincount(found.code, minlength=len(found.start))
                for_all = np.flatnonzero(found.length <= ROW_BYTES)
                data, start, end = found.data.tobytes(), found.start, found.start + found.length
                yield pd.DataFrame({"word": [data[start[i]:end[i]] for i in for_all], "n": seen[for_all]})

    words = (texts.select("text").mapInPandas(count, "word binary, n long")
             .groupBy("word").agg(F.sum("n").alias("n")).persist())
    try:
        # Counts fall into steps of about 9 %; whole steps are taken from the top.
        level = F.floor(F.log2("n") * 8)
        room, lowest = max_words, None
        for row in sorted(words.groupBy(level.alias("level")).count().collect(), reverse=True):
            room -= row["count"]
            if room < 0:
                break
            lowest = row["level"]
        if lowest is None:
            return []
        return [bytes(r.word) for r in words.where(level >= lowest).select("word").collect()]
    finally:
        words.unpersist()


def ship(texts: DataFrame, tokenizer: str, max_words: int = MAX_WORDS) -> str:
    """Build the lexicon of ``texts`` and give every executor a copy; returns its file name."""
    packed = pack(frequent_words(texts, tokenizer, max_words), vocabulary(tokenizer))
    folder = tempfile.mkdtemp(prefix="fraudlens-lexicon-")
    # Executors that start later fetch the file too, so it stays until the session's process ends.
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    name = f"lexicon-{uuid.uuid4().hex}.npy"
    np.save(os.path.join(folder, name), packed)
    texts.sparkSession.sparkContext.addFile(os.path.join(folder, name))
    return name


@lru_cache(2)
def shipped(name: str) -> Lexicon:
    """The lexicon file of this executor, mapped so that its workers share the memory."""
    return Lexicon(np.load(SparkFiles.get(name), mmap_mode="r"))
