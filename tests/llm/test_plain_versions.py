"""Chunks, languages and importance weights against slow versions in plain Python."""

import math
import random
from collections import Counter

import pytest
import xxhash

from fraudlens.llm import chunk_marks, language, quality

WORDS = {"en": ["the", "house", "with", "thing", "was"], "de": ["das", "haus", "mit", "schön", "war"],
         "fr": ["la", "maison", "avec", "chose", "été"]}


def made_up(rng, lang, size=20):
    return " ".join(rng.choice(WORDS[lang]) for _ in range(size))


def plain_chunks(text):
    """Ends of chunks: where the hash of the last 16 bytes has enough zeros, sooner after 48 bytes."""
    data, at, chunks = text.encode(), 0, []
    while at < len(data):
        to = at
        while to < min(len(data), at + 256):
            to += 1
            rolled = sum(int(chunk_marks.GEAR[b]) << k for k, b in enumerate(reversed(data[max(to - 16, 0):to])))
            if to - at >= 16 and not rolled >> 16 & (0xFF if to - at < 48 else 0xF):
                break
        chunks.append(data[at:to])
        at = to
    return chunks


def test_chunks_and_their_digests():
    rng = random.Random(1)
    texts = [made_up(rng, "fr", n) for n in (1, 3, 40, 400)] + ["", "x" * 2000, made_up(rng, "en", 300)]
    for text, marks in zip(texts, chunk_marks.marks(texts)):
        want = {xxhash.xxh64_intdigest(c) >> 16 << 16 | len(c) for c in plain_chunks(text)}
        assert set(marks.tolist()) == want and len(marks) == len(want)


def test_containment_counts_bytes_of_common_chunks():
    rng = random.Random(2)
    a, b = made_up(rng, "en", 200), made_up(rng, "de", 200)
    mixed = a[:600] + b
    first, second = ({c: len(c) for c in plain_chunks(t)} for t in (a, mixed))
    want = sum(n for c, n in first.items() if c in second) / sum(first.values())
    assert chunk_marks.containment(*chunk_marks.marks([a, mixed])) == pytest.approx(want) and want > 0.3


def trigrams(text):
    letters = [" ", *(c if c.isalpha() else " " for c in text.lower()), " "]
    return [tuple(letters[i - 1:i + 2]) for i in range(1, len(letters) - 1) if letters[i] != " "]


def test_languages_by_naive_bayes(spark):
    rng = random.Random(3)
    rows = [(made_up(rng, lang), lang) for lang in WORDS for _ in range(8)] + [("rare words", "xx"), (None, "en"), ("no label", None)]
    model = language.train(spark.createDataFrame(rows * 2, "text string, lang string"))
    seen = {lang: Counter(g for t, other in rows * 2 if other == lang and t for g in trigrams(t)) for lang in (*WORDS, "xx")}
    texts = [made_up(rng, lang, n) for lang in WORDS for n in (1, 2, 30)] + ["the haus avec"]
    found = model.predict(texts)
    for text, guess, score in zip(texts, found.language, found.score):
        # Every bucket has one count to begin with.
        logs = {lang: sum(math.log((c[g] + 1) / (c.total() + (1 << 16))) for g in trigrams(text)) for lang, c in seen.items()}
        best = max(logs, key=logs.get)
        assert guess == best and score == pytest.approx(1 / sum(math.exp(v - logs[best]) for v in logs.values()), rel=1e-6)


def test_only_frequent_labels_are_learned(spark, monkeypatch):
    monkeypatch.setattr(language, "MAX_LANGUAGES", 2)
    rows = [("the house", "en"), ("the house", "en"), ("das haus", "de"), ("das haus", "de"), ("x", "a typo")]
    assert language.train(spark.createDataFrame(rows, "text string, lang string")).languages == ["de", "en"]


def grams(text):
    words = text.split()
    return Counter([*words, *zip(words, words[1:])])


def test_importance_weights(spark):
    rng = random.Random(4)
    texts = [made_up(rng, "en" if i % 3 else "de", rng.choice([5, 40, 120])) for i in range(60)]
    docs = spark.createDataFrame(list(enumerate([*texts, texts[0]])), "doc_id long, text string")
    good = [i for i in range(60) if i % 3 and i % 2]
    found = quality.resample(docs, spark.createDataFrame([(i,) for i in good], "doc_id long"))
    every, target = Counter(), Counter()
    for text in set(texts):
        every += grams(text)
        target += grams(text) if text in {texts[i] for i in good} else Counter()

    def ratio(gram):
        seen = target[gram] + 1
        expected = every[gram] * target.total() / every.total() + 1
        log = math.log(seen / expected)
        return math.copysign(min(3, max(0, abs(log) - math.sqrt(1 / seen + 1 / expected))), log)

    for row in found.collect():
        counts = grams(row.text)
        want = sum(n * ratio(g) for g, n in counts.items()) * 100 / max(100, counts.total())
        assert row.log_weight == pytest.approx(want, abs=1e-6)
