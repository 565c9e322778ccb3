"""Encoding, prefix counts and packing, against the tokenizers library."""

import hashlib
import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fraudlens.llm import bpe, encoding, packing, token_counts
from fraudlens.llm.lexicon import Lexicon, frequent_words, pack

WORD = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
BYTE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")

ALPHABET = ["'", "s", "re", "ll", "m", " ", "  ", "\n", "\t", "\u0085", "a", "b", "é", "1", "22", "!", "%%", "<|endoftext|>",
            "ß", "Σ", "日", "🎉", "th", "ing", "THE", "̇", "_", "²", "İ"]


def odd_texts(n: int) -> list[str]:
    rng = random.Random(3)
    mixed = ["".join(rng.choice(ALPHABET) for _ in range(rng.randint(1, 40))) for _ in range(n)]
    return ["", " ", "a" * 500, "ab" * 2000, "it's 'sx 's", "a   b", "<|endoftext|>", *mixed]


@pytest.mark.parametrize("path", [WORD, BYTE])
def test_ids_and_text_match_the_library(path):
    texts, vocab, library = odd_texts(3000), bpe.vocabulary(path), Tokenizer.from_file(path)
    for ids, want in zip(bpe.encode_texts(vocab, texts), library.encode_batch(texts, add_special_tokens=False)):
        assert ids.tolist() == want.ids
        assert vocab.decode(ids) == library.decode(want.ids, skip_special_tokens=False)


def long_words() -> list[str]:
    rng = random.Random(7)
    letters = "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=200_000))
    return [letters, "a" * 30_001, "abc" * 9000, "éü" * 9000, "ab" * 3000 + "c" * 5000 + "the" * 3000, "=" * 20_000, "x " + " " * 9000]


@pytest.mark.parametrize("path", [WORD, BYTE])
def test_long_words_match_the_library(path):
    library = Tokenizer.from_file(path)
    for text, ids in zip(long_words(), bpe.encode_texts(bpe.vocabulary(path), long_words())):
        assert ids.tolist() == library.encode(text, add_special_tokens=False).ids


def test_prefixes_of_long_words_are_counted():
    rng, library = random.Random(8), Tokenizer.from_file(BYTE)
    found = token_counts.counter(BYTE).count(long_words())
    for text, counts in zip(long_words(), np.split(found.at, found.end[:-1])):
        for size in [*rng.sample(range(1, 9000), 12), len(text)]:
            assert counts[size - 1] == len(library.encode(text[:size]).ids)


@pytest.mark.parametrize("path", [WORD, BYTE])
def test_every_character_between_letters(path):
    points = [*range(1, 0xD800), *range(0xE000, 0x40000), *range(0xE0000, 0xE0200), *range(0xF0000, 0xF0010)]
    vocab, library = bpe.vocabulary(path), Tokenizer.from_file(path)
    for at in range(0, len(points), 20_000):
        texts = [f"the{chr(p)}house" for p in points[at:at + 20_000]]
        for ids, want in zip(bpe.encode_texts(vocab, texts), library.encode_batch(texts, add_special_tokens=False)):
            assert ids.tolist() == want.ids


def test_lexicon_finds_its_words_and_no_others():
    vocab = bpe.vocabulary(WORD)
    words = [b"the", b"then", b"thing", b"sing", b"ring", "é".encode()]
    found = Lexicon(pack(words, vocab))
    asked = [*sorted(words), b"th", b"them", b"in", b"x" * 100]
    data = np.frombuffer(b"".join(asked), np.uint8)
    length = np.array([len(w) for w in asked])
    start = np.cumsum(length) - length
    assert found.find(data, start, length).tolist() == [*range(6), -1, -1, -1, -1]
    for ours, plain in zip(found.encode_distinct(vocab, data, start, length), vocab.encode_distinct(data, start, length)):
        assert ours.tolist() == plain.tolist()


def test_empty_lexicon():
    found = Lexicon(pack([], bpe.vocabulary(WORD)))
    assert found.find(np.frombuffer(b"a", np.uint8), np.array([0]), np.array([1])).tolist() == [-1]


def test_words_spread_thinly_are_counted(spark):
    texts = spark.range(0, 6, 1, 6).select(F.lit("thin words").alias("text"))
    assert sorted(frequent_words(texts, WORD)) == [b"thin", b"words"]


def test_every_prefix_is_counted():
    texts, library = odd_texts(400), Tokenizer.from_file(BYTE)
    found = token_counts.counter(BYTE).count(texts)
    for text, counts in zip(texts, np.split(found.at, found.end[:-1])):
        want = [len(e.ids) for e in library.encode_batch([text[:i + 1] for i in range(len(text))])]
        assert all(a in (b, token_counts.INSIDE) for a, b in zip(counts.tolist(), want))


def test_encode_decode_keep_rows_and_columns(spark):
    texts = [None, "", "Hello hello wORLD <|endoftext|>", "Hello hello wORLD <|endoftext|>", "word " * 30_000]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, ids string")
    library = Tokenizer.from_file(WORD)
    rows = encoding.decode(encoding.encode(docs, WORD), WORD).orderBy("doc_id").collect()
    for row, text in zip(rows, texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert bytes(row.ids) == np.array(ids, "<u4").tobytes()
        assert row.decoded == library.decode(ids, skip_special_tokens=False)
    at_once = encoding.encode(docs, WORD, decoded="decoded").orderBy("doc_id").collect()
    assert [(r.text, r.ids, r.decoded) for r in at_once] == [(r.text, r.ids, r.decoded) for r in rows]
    assert encoding.encode(docs.limit(0), WORD).count() == 0


def test_measure_cuts_at_the_budget(spark):
    text = "A few words, and more words. " * 20
    docs = spark.createDataFrame([(1, text), (2, None), (3, "")], "doc_id long, text string")
    rows = {r.doc_id: r for r in token_counts.measure(docs, BYTE, 10).collect()}
    library = Tokenizer.from_file(BYTE)
    want = max(i for i in range(len(text) + 1) if len(library.encode(text[:i]).ids) <= 10)
    assert (rows[1].n_tokens, rows[1].fit_chars) == (len(library.encode(text).ids), want)
    assert (rows[2].n_tokens, rows[2].fit_chars, rows[3].n_tokens) == (0, 0, 0)


def test_packing_is_complete_and_tight(spark):
    rng = random.Random(5)
    texts = [None, "", "same text", "same text"] + ["word " * rng.randint(0, 60) for _ in range(300)]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)] + [(7, texts[7]), (None, "none")],
                                 "doc_id long, text string").repartition(5)
    rows = packing.pack(docs, WORD, 32, keep_ids=True)
    placed = rows.toPandas().sort_values(["sequence_id", "offset"])
    ends = placed.groupby("sequence_id").length.cumsum()
    assert (ends - placed.length == placed.offset).all() and ends.max() <= 32
    room: list[int] = []  # of each sequence, one document after another, longest first
    for length in sorted(placed.length, reverse=True):
        fit = min((r for r in room if r >= length), default=32)
        if fit in room:
            room.remove(fit)
        room.append(fit - length)
    assert placed.sequence_id.nunique() <= len(room)
    assert (placed.ids_crc32 == [zlib.crc32(i) for i in placed.ids]).all()
    assert placed.length.sum() == sum(len(Tokenizer.from_file(WORD).encode(t or "").ids) + 1 for t in [*texts, texts[7], "none"])
    whole = {r.sequence_id: hashlib.md5(r.ids).digest() for r in packing.sequences(rows).collect()}
    assert whole == {s: hashlib.md5(b"".join(g.ids)).digest() for s, g in placed.groupby("sequence_id")}
    assert packing.pack(docs.limit(0), WORD).count() == 0
