"""Exact token counts at every prefix of a text, by dynamic programming.

The encoding of a prefix ends in one token, and what comes before that token is
the encoding of a shorter prefix. So the count at a place is one more than the
count where its last token begins. That token is the only vocabulary entry that
ends there and may follow the shorter prefix's last token. One pass over a text
answers how many tokens it has, how many any of its prefixes has, and where it
must be cut to fit a budget.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlens.llm.bpe import NO_RANK, PairTable, Vocabulary, byte_letters, chunks, spread, vocabulary
from fraudlens.llm.texts import free_name
from fraudlens.sources.tables import read_table

MAX_TOKENS = 1024
# Longer pieces are walked in sections of so many bytes, so many at once.
SECTION, SECTIONS_AT_ONCE = 1024, 1024
# Count at places where no prefix can end: inside an added token.
INSIDE = np.int32(2**31 - 1)


class PrefixCounts(NamedTuple):
    """Counts of a batch of texts: ``at[i]`` belongs to the prefix that ends with
    character i of the texts laid end to end, text k being ``end[k-1]:end[k]``."""

    at: np.ndarray
    end: np.ndarray
    total: np.ndarray


class PrefixCounter:
    """Token counts under a byte-level vocabulary."""

    def __init__(self, vocab: Vocabulary):
        if vocab.word_end:
            raise ValueError("prefix counts need a byte-level vocabulary")
        self.vocab = vocab
        letters = byte_letters()
        size = len(vocab.tokens)
        self.rank = np.full(size, -1, np.int64)
        self.rank[vocab.made] = np.arange(len(vocab.made))
        self.left, self.right = np.zeros((2, size), np.int64)
        self.left[vocab.made], self.right[vocab.made] = vocab.pairs.T
        # Tokens whose own bytes are encoded as that one token, in a trie.
        spelled = [bytes(letters[c] for c in t) if i not in vocab.added.values() else b""
                   for i, t in enumerate(vocab.tokens)]
        data = np.frombuffer(b"".join(spelled), np.uint8)
        length = np.fromiter(map(len, spelled), np.int64, size)
        _, parts = vocab.encode_distinct(data, np.cumsum(length) - length, length)
        steps: dict[tuple[int, int], int] = {}
        ends = {}
        for token in np.flatnonzero(parts == 1).tolist():
            node = 0
            for byte in spelled[token]:
                node = steps.setdefault((node, byte), len(steps) + 1)
            ends[node] = token
        here = np.array(list(steps), np.int64)
        self.trie = PairTable.build(here[:, 0], here[:, 1], np.array(list(steps.values()), np.int32))
        self.token = np.full(len(steps) + 1, -1, np.int64)
        self.token[list(ends)] = list(ends.values())
        self.longest = int(length.max())

    def follows(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Whether the encoder can leave each pair of tokens side by side.

        Merges are undone from the last to the first on both sides of the
        boundary. A pair that would have merged across it, before the merge
        undone last took one of the two away, rules the tokens out.
        """
        first, second = first.copy(), second.copy()
        limit = np.full(len(first), NO_RANK, np.int64)
        out = np.ones(len(first), bool)
        live = np.arange(len(first))
        while len(live):
            a, b = first[live], second[live]
            crossed = self.vocab.ranks.get(a, b) < limit[live]
            out[live[crossed]] = False
            rank_a, rank_b = self.rank[a], self.rank[b]
            undo_a = rank_a > rank_b
            first[live] = np.where(undo_a, self.right[a], a)
            second[live] = np.where(undo_a, b, self.left[b])
            # Of equal merges the left one came first.
            limit[live] = np.where(undo_a, rank_a, rank_b + 1)
            live = live[~crossed & (np.maximum(rank_a, rank_b) >= 0)]
        return out

    def count_pieces(self, data: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
        """Counts after every byte of the pieces ``data[start:start + length]``, end to end."""
        begin = np.cumsum(length) - length
        out = np.zeros(int(length.sum()), np.int32)
        low = 0
        while low < SECTION:
            high = max(8, low * 2)
            rows = np.flatnonzero((length > low) & (length <= high))
            low = high
            if len(rows):
                count, _ = self.walk(data, start[rows], length[rows])
                real = np.arange(count.shape[1] - 1) < length[rows][:, None]
                out[(begin[rows][:, None] + np.arange(count.shape[1] - 1))[real]] = count[:, 1:][real]
        for row in np.flatnonzero(length > SECTION):
            out[begin[row]:begin[row] + length[row]] = self.count_long(data[start[row]:start[row] + length[row]])
        return out

    def walk(self, data: np.ndarray, start: np.ndarray, length: np.ndarray, known: int = 0,
             count: np.ndarray | None = None, last: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Count and last token after each byte of pieces side by side, from their beginnings on.

        The first ``known`` places may be given; only the places after them are worked out.
        """
        width = int(length.max())
        if count is None:
            count = np.zeros((len(start), width + 1), np.int32)
            last = np.full((len(start), width + 1), -1, np.int64)
        # Vocabulary entries that may still end later: piece, first byte, trie node.
        row = first = node = np.zeros(0, np.int64)
        for place in range(width):
            row = np.concatenate([row, np.arange(len(start))])
            first = np.concatenate([first, np.full(len(start), place)])
            node = np.concatenate([node, np.zeros(len(start), np.int64)])
            inside = length[row] > place
            row, first, node = row[inside], first[inside], node[inside]
            node = self.trie.get(node, data[start[row] + place], -1).astype(np.int64)
            row, first, node = row[node >= 0], first[node >= 0], node[node >= 0]
            if place < known:
                continue
            whole = np.flatnonzero(self.token[node] >= 0)
            token, before = self.token[node[whole]], last[row[whole], first[whole]]
            fits = before < 0
            fits[~fits] = self.follows(before[~fits], token[~fits])
            at = whole[fits]
            last[row[at], place + 1] = token[fits]
            count[row[at], place + 1] = count[row[at], first[at]] + 1
        return count, last

    def count_long(self, data: np.ndarray) -> np.ndarray:
        """Counts after every byte of one long piece.

        Its sections are walked side by side, each as if the piece began there. What
        follows a place depends only on the longest token's length before it. So once
        a section agrees with the one before it over that length, it is right from
        there on, but for a constant. A section that never agrees is walked again from
        what is known.
        """
        overlap = 2 * self.longest
        count, last = np.zeros(len(data) + 1, np.int32), np.full(len(data) + 1, -1, np.int64)
        starts = np.arange(0, len(data), SECTION)
        for group in np.split(starts, range(SECTIONS_AT_ONCE, len(starts), SECTIONS_AT_ONCE)):
            length = np.minimum(len(data) - group, SECTION + overlap)
            for begin, size, counted, ended in zip(group, length, *self.walk(data, group, length)):
                done = min(overlap, size) if begin else 0
                check = slice(begin + max(done - self.longest, 1), begin + done + 1)
                own = slice(check.start - begin, done + 1)
                apart = count[check] - counted[own]
                if begin and ((ended[own] != last[check]).any() or (apart != apart[0]).any()):
                    # The first place has a token before it, unlike a beginning.
                    again = slice(begin, begin + size + 1)
                    counted, ended = self.walk(data, np.array([begin]), np.array([size]), done,
                                               count[None, again].copy(), last[None, again].copy())
                    counted, ended, apart = counted[0], ended[0], np.zeros(1, np.int32)
                new = slice(begin + done + bool(begin), begin + size + 1)
                count[new] = counted[done + bool(begin):size + 1] + (apart[0] if begin else 0)
                last[new] = ended[done + bool(begin):size + 1]
        return count[1:]

    def count(self, texts: list[str]) -> PrefixCounts:
        """Token counts of all prefixes of ``texts``."""
        found = self.vocab.pieces(texts)
        length = found.length[found.code]
        within = self.count_pieces(found.data, found.start, found.length)
        self._split_contractions(found, within)
        at, _ = spread(within, found.length, found.code)
        last = np.cumsum(length) - 1
        special = found.special >= 0
        each = np.where(special, 1, at[last])
        total = np.bincount(found.text, each, len(texts)).astype(np.int64)
        before = np.cumsum(each) - each - (np.cumsum(total) - total)[found.text]
        at += np.repeat(before, length).astype(np.int32)
        for i in np.flatnonzero(special):
            at[last[i] - length[i] + 1:last[i]] = INSIDE
            at[last[i]] = before[i] + 1
        self._join_blanks(found, at, before, last)
        # Keep the counts at whole characters: where the next byte starts one.
        whole = np.append((found.data[1:] & 0xC0) != 0x80, True)[:len(found.data)]
        return PrefixCounts(at[whole], np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts))), total)

    def _split_contractions(self, found, within: np.ndarray) -> None:
        """``'re``, ``'ve`` and ``'ll`` are pieces, but their first two characters are two."""
        begin = np.cumsum(found.length) - found.length
        for i in np.flatnonzero((found.length == 3) & (found.data[found.start] == 0x27)
                                if len(found.start) else []):
            if found.data[found.start[i]:found.start[i] + 3].tobytes() in (b"'re", b"'ve", b"'ll"):
                within[begin[i] + 1] = 2

    def _join_blanks(self, found, at: np.ndarray, before: np.ndarray, last: np.ndarray) -> None:
        """A run of blanks gives its last one to the next word. Where a prefix
        ends with the run, there is no next word and the run is one piece."""
        code = found.code
        split = np.flatnonzero(found.ends_blank[code[:-1]] & found.opens_blank[code[1:]]
                               & (found.text[:-1] == found.text[1:]))
        if not len(split):
            return
        lead = found.data[found.start[code[split + 1]]]
        width = 1 + (lead >= 0xC0) + (lead >= 0xE0)
        runs, which = np.unique(np.stack([code[split], code[split + 1], width]), axis=1, return_inverse=True)
        spelled = [found.data[found.start[a]:found.start[a] + found.length[a]].tobytes()
                   + found.data[found.start[b]:found.start[b] + w].tobytes() for a, b, w in runs.T]
        size = np.fromiter(map(len, spelled), np.int64, len(spelled))
        _, counts = self.vocab.encode_distinct(np.frombuffer(b"".join(spelled), np.uint8),
                                               np.cumsum(size) - size, size)
        at[last[split] + width] = before[split] + counts[which.ravel()]


@lru_cache(2)
def counter(path: str) -> PrefixCounter:
    """The prefix counter of a tokenizer file, built once per process."""
    return PrefixCounter(vocabulary(path))


def prefix_counts(docs: DataFrame, tokenizer: str, text: str = "text",
                  counts: str = "prefix_counts") -> DataFrame:
    """Add the token counts of all prefixes of a text column.

    They are little-endian signed 32-bit integers, one per character; a place
    inside an added token, where no prefix can end, has the largest integer.
    A null or empty text has none.
    """
    @F.pandas_udf("binary")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            found = [counter(tokenizer).count(part) for part in chunks(batch)]
            yield pd.Series([x.astype("<i4").tobytes() for f in found for x in np.split(f.at, f.end[:-1])],
                            dtype=object)

    return docs.withColumn(counts, count(F.col(text)))


def measure(docs: DataFrame, tokenizer: str, max_tokens: int, text: str = "text") -> DataFrame:
    """Add ``n_tokens`` and ``fit_chars`` of a text column: its token count and
    the characters of its longest prefix of at most ``max_tokens`` tokens.

    A null or empty text has 0 of both. Columns with these names are replaced; all
    other columns and rows stay, repeated rows included.
    """
    @F.pandas_udf("n_tokens long, fit_chars long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for part in chunks(batch):
                found = counter(tokenizer).count(part)
                fits = np.where(found.at <= max_tokens, np.arange(1, len(found.at) + 1), 0)
                begin = np.append(0, found.end[:-1])
                real = found.end > begin
                fit = np.zeros(len(part), np.int64)
                if real.any():
                    fit[real] = np.maximum(np.maximum.reduceat(fits, begin[real]) - begin[real], 0)
                rows.append(pd.DataFrame({"n_tokens": found.total, "fit_chars": fit}))
            yield pd.concat(rows) if rows else pd.DataFrame({"n_tokens": [], "fit_chars": []}, dtype="int64")

    both = free_name(docs)
    found = docs.withColumn(both, count(F.col(text)))
    return found.withColumns({c: F.col(both)[c] for c in ("n_tokens", "fit_chars")}).drop(both)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every document, and how much of it fits into 1024 tokens."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = measure(read_table(spark, data_dir, "documents").select("doc_id", "text"), path, MAX_TOKENS)
    return docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                       "n_tokens", (F.col("n_tokens") > MAX_TOKENS).alias("over_limit"), "fit_chars")
