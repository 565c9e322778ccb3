"""Byte-pair encoding over numpy batches, exact to the tokenizer file.

A batch of texts becomes one code-point array. Piece boundaries come from
comparing the character classes of neighbours, equal pieces are merged once,
and the merges of all distinct pieces run side by side, one merge per piece
and step. Two kinds of vocabulary files are read: byte-level (a piece keeps the
blank before it) and word-end (lower case, blanks dropped, ``</w>`` marks).
"""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Iterator
from functools import lru_cache
from heapq import heappop, heappush
from typing import NamedTuple

import numpy as np
import pandas as pd
from tokenizers import Regex, normalizers, pre_tokenizers

# Characters handled at once; bounds a worker's memory whatever the batch.
CHUNK_CHARS = 1_000_000
# Pieces up to this many bytes are merged as matrix rows, longer ones singly.
ROW_BYTES = 64
NO_RANK = np.int32(2**31 - 1)
PAD = 0xFFFFF

SPACE, LETTER, NUMBER, OTHER, SPECIAL = range(5)
# Code points with the Unicode property White_Space.
WHITE_SPACE = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B),
               0x2028, 0x2029, 0x202F, 0x205F, 0x3000]


# No letters or numbers lie beyond.
LAST_LETTER = 0x3FFFF


@lru_cache(1)
def newer_characters() -> str:
    """Code points that Python's Unicode tables don't know; the tokenizers library may be ahead of them."""
    return "".join(chr(i) for i in range(LAST_LETTER + 1) if unicodedata.category(chr(i)) == "Cn")


@lru_cache(1)
def newer_places() -> np.ndarray:
    """Whether each code point is one of ``newer_characters``."""
    table = np.zeros(0x110000, bool)
    table[np.frombuffer(newer_characters().encode("utf-32-le"), np.uint32)] = True
    return table


def has_newer(text: str) -> bool:
    return not text.isascii() and bool(newer_places()[np.frombuffer(text.encode("utf-32-le"), np.uint32)].any())


@lru_cache(1)
def normalizer() -> normalizers.Normalizer:
    return normalizers.Sequence([normalizers.NFC(), normalizers.Lowercase()])


@lru_cache(1)
def char_classes() -> np.ndarray:
    """The class of every code point, as the tokenizers library has it: blank, letter, number or other."""
    of = {"L": LETTER, "N": NUMBER}
    table = np.fromiter((of.get(unicodedata.category(chr(i))[0], OTHER) for i in range(0x110000)),
                        np.uint8, 0x110000)
    newer = newer_characters()
    places = np.frombuffer(newer.encode("utf-32-le"), np.uint32)
    for kind, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+")):
        runs = pre_tokenizers.Split(Regex(pattern), "removed", invert=True).pre_tokenize_str(newer)
        for _, (begin, end) in runs:
            table[places[begin:end]] = kind
    table[WHITE_SPACE] = SPACE
    return table


@lru_cache(1)
def byte_letters() -> dict[str, int]:
    """Vocabulary files spell each byte as one printable character: bytes that
    print stand for themselves, the others take code points from 256 up."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class PairTable:
    """Open-addressing map from pairs of numbers (the second below 2**20) to integers."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        self.keys, self.values = keys, values
        self.bits = len(keys).bit_length() - 1

    @classmethod
    def build(cls, left: np.ndarray, right: np.ndarray, values: np.ndarray) -> PairTable:
        bits = max(4, int(len(values) * 4 - 1).bit_length())
        table = cls(np.full(1 << bits, -1, np.int64), np.zeros(1 << bits, values.dtype))
        todo = np.arange(len(values))
        key = (left.astype(np.int64) << 20) | right
        slot = table._slot(key)
        while len(todo):
            free = todo[table.keys[slot[todo]] < 0]
            _, first = np.unique(slot[free], return_index=True)
            placed = free[first]
            table.keys[slot[placed]] = key[placed]
            table.values[slot[placed]] = values[placed]
            todo = np.setdiff1d(todo, placed, assume_unique=True)
            slot[todo] = (slot[todo] + 1) & ((1 << bits) - 1)
        return table

    def _slot(self, key: np.ndarray) -> np.ndarray:
        mixed = key.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return (mixed >> np.uint64(64 - self.bits)).astype(np.int64)

    def get(self, left: np.ndarray, right: np.ndarray, default: int = NO_RANK) -> np.ndarray:
        key = ((left.astype(np.int64) << 20) | right).ravel()
        slot = self._slot(key)
        found = self.keys[slot]
        out = np.where(found == key, self.values[slot], self.values.dtype.type(default))
        todo = np.flatnonzero((found != key) & (found >= 0))
        while len(todo):
            slot[todo] = (slot[todo] + 1) & (len(self.keys) - 1)
            found = self.keys[slot[todo]]
            hit = found == key[todo]
            out[todo[hit]] = self.values[slot[todo[hit]]]
            todo = todo[~hit & (found >= 0)]
        return out.reshape(left.shape)


class Pieces(NamedTuple):
    """The pieces of a batch of texts; ``code`` numbers the distinct ones."""

    data: np.ndarray  # UTF-8 of all texts
    text: np.ndarray  # per piece: its text's position in the batch
    code: np.ndarray  # per piece: its distinct piece
    special: np.ndarray  # per piece: id of an added token, else -1
    start: np.ndarray  # per distinct piece: first byte in data
    length: np.ndarray  # per distinct piece: bytes
    opens_blank: np.ndarray  # per distinct piece: its first character is a blank
    ends_blank: np.ndarray  # per distinct piece: its last one is, so all of them are


class Vocabulary:
    """Merge rules and ids of one tokenizer file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        model = spec["model"]
        vocab: dict[str, int] = model["vocab"]
        self.word_end: str = model.get("end_of_word_suffix") or ""
        self.added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.added_pattern = re.compile("|".join(map(re.escape, self.added)) or r"(?!)")
        spelled = {i: t for t, i in vocab.items()} | {i: t for t, i in self.added.items()}
        self.tokens = [spelled.get(i, "") for i in range(max(spelled) + 1)]
        self.joins_with_blanks = spec["decoder"] is None
        pairs = np.array([(vocab[a], vocab[b]) for a, b in model["merges"]], np.int64).reshape(-1, 2)
        self.made = np.array([vocab[a + b] for a, b in model["merges"]], np.int32)
        self.pairs = pairs
        self.ranks = PairTable.build(pairs[:, 0], pairs[:, 1], np.arange(len(pairs), dtype=np.int32))
        self.rank_of = dict(zip(((pairs[:, 0] << 20) | pairs[:, 1]).tolist(), range(len(pairs))))
        self.inner = np.zeros(256, np.int32)
        self.last = np.zeros(256, np.int32)
        for letter, b in byte_letters().items():
            self.inner[b] = vocab[letter]
            self.last[b] = vocab[letter + self.word_end]

    # -- cutting texts into pieces ------------------------------------------

    def pieces(self, texts: list[str]) -> Pieces:
        """Cut ``texts`` at the tokenizer's piece boundaries."""
        parts, part_text, part_id = [], [], []
        normal = self._normal
        if self.word_end and has_newer("".join(texts)):
            normal = self._newer_normal
        for i, text in enumerate(texts):
            at = 0
            for m in self.added_pattern.finditer(text) if "<" in text else ():
                parts += [normal(text[at:m.start()]), m[0]]
                part_text += [i, i]
                part_id += [-1, self.added[m[0]]]
                at = m.end()
            parts.append(normal(text[at:] if at else text))
            part_text.append(i)
            part_id.append(-1)
        joined = "".join(parts)
        points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        data = np.frombuffer(joined.encode(), np.uint8)
        size = np.fromiter(map(len, parts), np.int64, len(parts))
        begin = np.cumsum(size) - size
        kind = char_classes()[points]
        for k in np.flatnonzero(np.array(part_id) >= 0):
            kind[begin[k]:begin[k] + size[k]] = SPECIAL
        cut = self._cuts(points, kind, begin[size > 0])
        start = np.flatnonzero(cut)
        kept = kind[start] != SPACE if self.word_end else np.ones(len(start), bool)
        part = np.searchsorted(begin, start, side="right") - 1
        where = start
        if len(data) > len(points):
            width = 1 + (points >= 0x80) + (points >= 0x800) + (points >= 0x10000)
            where = (np.cumsum(width) - width)[start]
        code, first = distinct(data, where, kept)
        length = np.diff(where, append=len(data))
        return Pieces(data, np.array(part_text)[part[kept]], code, np.array(part_id)[part[kept]],
                      where[kept][first], length[kept][first], kind[start[kept][first]] == SPACE,
                      kind[np.append(start[1:], len(points))[kept][first] - 1] == SPACE)

    def _normal(self, text: str) -> str:
        if not self.word_end:
            return text
        # Lower-casing goes character by character: no final-sigma rule.
        return unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()

    def _newer_normal(self, text: str) -> str:
        """As ``_normal``, by the tokenizers library where Python doesn't know the characters."""
        return normalizer().normalize_str(text) if has_newer(text) else self._normal(text)

    def _cuts(self, points: np.ndarray, kind: np.ndarray, begin: np.ndarray) -> np.ndarray:
        """Where a piece starts, blanks included."""
        n = len(points)
        edge = np.zeros(n + 1, bool)
        edge[begin] = True
        edge[n] = True
        cut = edge[:n].copy()
        cut[1:] |= kind[1:] != kind[:-1]
        if self.word_end:
            cut |= kind == NUMBER
        # An apostrophe that starts a piece takes s, t, m, d, re, ve or ll along.
        quote = np.flatnonzero((points == 0x27) & cut & (kind == OTHER))
        quote = quote[~edge[quote + 1]]
        if not self.word_end:
            quote = quote[edge[quote] | (points[quote - 1] != 0x20)]
        one = points[quote + 1]
        two = np.where(edge[quote + 2], 0, points[np.minimum(quote + 2, n - 1)])
        tail = np.where(np.isin(one, [ord(c) for c in "stmd"]), 1,
                        2 * ((np.isin(one, [ord("r"), ord("v")]) & (two == ord("e")))
                             | ((one == ord("l")) & (two == ord("l")))))
        quote, tail = quote[tail > 0], tail[tail > 0]
        cut[quote + 1] = False
        after = quote + 1 + tail
        cut[after[after < n]] = True
        if not self.word_end:
            # The last blank before a word belongs to it if it is a plain space,
            # else it is a piece of its own.
            word = np.flatnonzero((kind[1:] != SPACE) & (kind[:-1] == SPACE) & ~edge[1:n]) + 1
            cut[word - 1] = True
            cut[word[points[word - 1] == 0x20]] = False
        return cut

    def decode(self, ids: np.ndarray) -> str:
        """The text of ``ids``, added tokens included. Vocabularies without a
        decoder give their tokens as spelled, with blanks between them."""
        tokens = [self.tokens[i] for i in ids.tolist()]
        if self.joins_with_blanks:
            return " ".join(tokens)
        letters = byte_letters()
        return bytes(letters[c] for c in "".join(tokens)).decode("utf-8", "replace")

    # -- merging ------------------------------------------------------------

    def encode_distinct(self, data: np.ndarray, start: np.ndarray,
                        length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the pieces ``data[start:start + length]``, end to end, and
        how many each has."""
        counts = np.zeros(len(start), np.int64)
        blocks: list[tuple[np.ndarray, np.ndarray]] = []
        low = 0
        for high in (4, 8, 12, 16, 24, 40, ROW_BYTES):
            rows = np.flatnonzero((length > low) & (length <= high))
            low = high
            if len(rows):
                blocks += self._merge_rows(rows, self._symbols(data, start[rows], length[rows], high))
        for row in np.flatnonzero(length > ROW_BYTES):
            ids = self._symbols(data, start[row:row + 1], length[row:row + 1], int(length[row]))[0]
            blocks.append((np.array([row]), self._merge_long(ids)[None, :]))
        for rows, ids in blocks:
            counts[rows] = (ids != PAD).sum(1)
        offset = np.cumsum(counts) - counts
        out = np.zeros(int(counts.sum()), np.int32)
        for rows, ids in blocks:
            real = ids != PAD
            out[(offset[rows][:, None] + np.arange(ids.shape[1]))[real]] = ids[real]
        return out, counts

    def _symbols(self, data: np.ndarray, start: np.ndarray, length: np.ndarray, width: int) -> np.ndarray:
        column = np.arange(width)
        taken = data[np.minimum(start[:, None] + column, len(data) - 1)]
        ids = np.where(column == length[:, None] - 1, self.last[taken], self.inner[taken])
        return np.where(column < length[:, None], ids, PAD).astype(np.int32)

    def _merge_rows(self, rows: np.ndarray, ids: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Apply in every row its lowest-ranked, leftmost merge until none is left."""
        rank = self.ranks.get(ids[:, :-1], ids[:, 1:])
        while len(rows):
            if not rank.shape[1]:
                yield rows, ids
                return
            at = rank.argmin(1)
            best = rank[np.arange(len(rows)), at]
            live = best != NO_RANK
            if not live.all():
                yield rows[~live], ids[~live]
                rows, ids, rank, at, best = rows[live], ids[live], rank[live], at[live], best[live]
                if not len(rows):
                    return
            each = np.arange(len(rows))
            ids[each, at] = self.made[best]
            left = np.arange(ids.shape[1] - 1) <= at[:, None]
            ids = np.where(left, ids[:, :-1], ids[:, 1:])
            rank = np.where(left[:, :-1], rank[:, :-1], rank[:, 1:])
            width = rank.shape[1]
            if width:
                ok = np.flatnonzero(at > 0)
                rank[ok, at[ok] - 1] = self.ranks.get(ids[ok, at[ok] - 1], ids[ok, at[ok]])
                ok = np.flatnonzero(at < width)
                rank[ok, at[ok]] = self.ranks.get(ids[ok, at[ok]], ids[ok, at[ok] + 1])

    def _merge_long(self, ids: np.ndarray) -> np.ndarray:
        """One long piece: take its merges from a queue, lowest-ranked and leftmost first."""
        ranks, made = self.rank_of, self.made.tolist()
        token = ids.tolist()
        n = len(token)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        rank = self.ranks.get(ids[:-1], ids[1:])
        at = np.flatnonzero(rank != NO_RANK)
        # Rank and place in one number. What no longer holds when its turn comes is skipped.
        queue = np.sort((rank[at].astype(np.int64) << 32) | at).tolist()
        current = np.append(rank, NO_RANK).tolist()
        while queue:
            best, place = divmod(heappop(queue), 1 << 32)
            if current[place] != best:
                continue
            token[place] = made[best]
            gone = after[place]
            current[gone] = current[place] = None
            token[gone] = -1
            follower = after[place] = after[gone]
            for left, right in ((before[place], place), (place, follower)):
                if left >= 0 and right < n:
                    current[left] = ranks.get((token[left] << 20) | token[right])
                    if current[left] is not None:
                        heappush(queue, (current[left] << 32) | left)
            if follower < n:
                before[follower] = place
        return np.array([t for t in token if t >= 0], np.int32)


def distinct(data: np.ndarray, start: np.ndarray, kept: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number equal pieces alike: codes of the ``kept`` pieces, and for each
    code a piece that has it. Equality is checked byte by byte."""
    if not kept.any():
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    length = np.diff(start, append=len(data))
    place = np.arange(len(data), dtype=np.int32) - np.repeat(start.astype(np.int32), length)
    hashed = np.add.reduceat((data + np.uint64(1)) * place_weights()[place & 0xFFFF], start)[kept]
    code, values = pd.factorize(hashed)
    first = np.empty(len(values), np.int64)
    first[code[::-1]] = np.arange(len(code))[::-1]
    model = np.zeros(len(start), np.int64)
    model[kept] = start[kept][first[code]]
    model[~kept] = start[~kept]
    same = np.take(data, place + np.repeat(model, length), mode="clip") == data
    differs = ~np.logical_and.reduceat(same, start)[kept] | (length[kept] != length[kept][first[code]])
    if differs.any():
        odd = np.flatnonzero(differs)
        code[odd] = len(first) + np.arange(len(odd))
        first = np.concatenate([first, odd])
    return code, first


@lru_cache(1)
def place_weights() -> np.ndarray:
    return np.random.default_rng(7).integers(1, 2**63, 1 << 16, np.uint64) * np.uint64(2) + np.uint64(1)


def spread(values: np.ndarray, counts: np.ndarray, code: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Put the value runs of ``code`` end to end; ``counts`` are the runs' lengths
    in ``values``. Returns the values and each run's length."""
    size = counts[code]
    begin = (np.cumsum(counts) - counts)[code]
    shift = np.repeat(begin - (np.cumsum(size) - size), size)
    return values[shift + np.arange(len(shift))], size


def chunks(texts: pd.Series) -> Iterator[list[str]]:
    """The texts (null: empty) in lists of about ``CHUNK_CHARS`` characters."""
    part: list[str] = []
    chars = 0
    for text in texts:
        text = text if isinstance(text, str) else ""
        if part and chars + len(text) > CHUNK_CHARS:
            yield part
            part, chars = [], 0
        part.append(text)
        chars += len(text)
    if part:
        yield part


def text_ids(found: Pieces, n_texts: int, values: np.ndarray,
             counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all texts end to end, and the end of each text's ids."""
    plain = found.special < 0
    if plain.all():
        ids, size = spread(values, counts, found.code)
    else:
        # An added token stands for its whole piece.
        ids, size = spread(np.concatenate([values, found.special[~plain].astype(np.int32)]),
                           np.concatenate([counts, np.ones((~plain).sum(), np.int64)]),
                           np.where(plain, found.code, len(counts) + np.cumsum(~plain) - 1))
    return ids, np.cumsum(np.bincount(found.text, size, n_texts)).astype(np.int64)


@lru_cache(4)
def vocabulary(path: str) -> Vocabulary:
    """The vocabulary of a tokenizer file, read once per process."""
    return Vocabulary(path)


def encode_texts(vocab: Vocabulary, texts: list[str], encode_distinct=None) -> list[np.ndarray]:
    """Token ids of each text. ``encode_distinct`` may replace the vocabulary's
    own merging of distinct pieces."""
    found = vocab.pieces(texts)
    values, counts = (encode_distinct or vocab.encode_distinct)(found.data, found.start, found.length)
    ids, end = text_ids(found, len(texts), values, counts)
    return np.split(ids, end[:-1])
