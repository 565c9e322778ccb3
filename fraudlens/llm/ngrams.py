"""Hashed character and word n-grams of a batch of texts, as numpy arrays."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from fraudlens.llm.bpe import LETTER, NUMBER, SPACE, char_classes, place_weights

BITS = 16
BUCKETS = 1 << BITS
MIX = np.uint64(0x9E3779B97F4A7C15)


class Grams(NamedTuple):
    """N-grams by bucket, and the position of the text each comes from."""

    bucket: np.ndarray
    text: np.ndarray


def _bucket(hashed: np.ndarray) -> np.ndarray:
    return (hashed * MIX >> np.uint64(64 - BITS)).astype(np.int32)


def _points(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Lower-cased code points, a blank around each text, and each one's text."""
    lower = [t.lower() for t in texts]
    points = np.frombuffer((" " + "".join(t + " " for t in lower)).encode("utf-32-le"), np.uint32)
    size = np.fromiter(map(len, lower), np.int64, len(lower)) + 1
    return points, np.append(0, np.repeat(np.arange(len(texts), dtype=np.int32), size))


def letter_trigrams(texts: list[str]) -> Grams:
    """Each letter with its neighbours; whatever is no letter counts as a blank."""
    points, text = _points(texts)
    letter = char_classes()[points] == LETTER
    points = np.where(letter, points, 0x20).astype(np.uint64)
    at = np.flatnonzero(letter)
    hashed = (points[at - 1] << np.uint64(42)) | (points[at] << np.uint64(21)) | points[at + 1]
    return Grams(_bucket(hashed), text[at])


def word_grams(texts: list[str]) -> Grams:
    """Words, runs of signs, and pairs of neighbours among them."""
    points, text = _points(texts)
    kind = char_classes()[points]
    kind = np.where(kind == NUMBER, LETTER, kind)
    start = np.flatnonzero(np.append(True, kind[1:] != kind[:-1]))
    place = np.arange(len(points)) - np.repeat(start, np.diff(start, append=len(points)))
    hashed = np.add.reduceat(points * place_weights()[place & 0xFFFF], start)
    word = kind[start] != SPACE
    hashed, text = hashed[word], text[start[word]]
    pair = np.flatnonzero(text[1:] == text[:-1])
    return Grams(np.concatenate([_bucket(hashed), _bucket(hashed[pair] * np.uint64(31) + hashed[pair + 1])]),
                 np.concatenate([text, text[pair]]))
