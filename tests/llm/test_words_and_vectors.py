"""Spelling variants, secrets and clusters, against plain Python."""

import hashlib
import math
import os
import random
import re
import string
from collections import Counter

import numpy as np
import pytest

from fraudlens.llm import clustering, secret_scan, spelling

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def distance_one(a, b):
    """Whether two words differ by exactly one letter inserted, deleted or replaced."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def brute_variants(texts):
    counts = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", (t or "").translate(LOWER)))
    counts = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    near = {w: [o for o in counts if distance_one(w, o)] for w in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda o: (-counts[o], o), default=None)
        form[word] = best if best and counts[best] >= 2 * counts[word] else None

    def root(word):
        return root(form[word]) if form[word] else word
    return {(w, form[w], root(w), counts[w], len(near[w]), form[w] and counts[form[w]]) for w in counts}


def test_spelling_variants(spark):
    rng = random.Random(3)
    # Few letters and long runs of one letter give many neighbours, also some with several ways between them.
    words = ["".join(rng.choice("abÉé") for _ in range(rng.randint(4, 7))) for _ in range(500)]
    words += ["a" * n for n in range(4, 12)] + ["letter" * 400, "letter" * 400 + "s"] * 3
    texts = [" ".join(rng.choices(words, [1 / (i + 1) for i in range(len(words))], k=400)) + ", Ünder-WORDS1words" for _ in range(40)]
    texts += [" ".join(words[-6:]), None, "", "12 !?", texts[0], "Ünder" * 3]
    rows = [(t, "a", 1) for t in texts]
    table = spark.createDataFrame(rows, "text string, word string, n int").repartition(3)
    found = [tuple(r) for r in spelling.variants(table).collect()]
    assert len(found) > 300 and len(found) == len(set(found)) and set(found) == brute_variants(texts)
    assert spelling.variants(table.limit(0)).count() == 0


def test_nodes_are_numbered_alike_across_ranges(spark):
    rng = random.Random(4)
    words = {"".join(rng.choice("ab") for _ in range(rng.randint(1, 12))) for _ in range(3000)} | {"a" * 100, "a" * 100 + "b"}
    table = spark.createDataFrame([(w,) for w in words], "word string")
    assert len(spelling.range_bounds(table, table.word)) > 3
    rows = spelling.number_nodes(table, table.word, "nodes", "place").collect()
    number = {}
    for row in rows:
        for size, node in enumerate(row.nodes):
            assert number.setdefault(row.word[:size], node) == node
    assert len(set(number.values())) == len(number)
    assert [r.word for r in sorted(rows, key=lambda r: r.place)] == sorted(words)


def test_secrets(spark):
    # All keys and passwords here are made up for the test.
    rng = random.Random(5)
    key = "".join(rng.choices(string.ascii_letters + string.digits, k=40))
    digest = hashlib.sha1(b"x").hexdigest()
    cases = {
        f"é Password = 'abc.def-1' and api_key:{key}": [("assign", 2, 23), ("assign", 29, 77)],
        "token=short secret=token:abcdefgh": [],
        "ſecret=abcdefgh": [],
        f"AKIA{'A1' * 8} AKIA{'A1' * 7}": [("access", 0, 20)],
        f"commit {digest} {digest.upper()}": [("hex", 7, 47)],
        f"see {key} there": [("random", 4, 44)],
        "MAX_RETRY_COUNT_EXCEEDED_2 Donaudampfschifffahrtsgesellschaft 4111111111111111-2026-05": [],
        "123e4567-e89b-12d3-a456-426614174000": [],
        "": [], None: [],
    }
    table = spark.createDataFrame([(i, t, "old", 7) for i, t in enumerate([*cases, *cases])],
                                  "doc_id long, text string, secrets string, start int")
    found = secret_scan.scan(table, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    assert found.columns == table.columns
    rows = found.collect()
    assert len(rows) == 2 * len(cases)
    assert all([tuple(s) for s in r.secrets] == cases[r.text] and r.start == 7 for r in rows)
    assert secret_scan.scan(table.limit(0), "unused").count() == 0


def brute_clusters(rows, clusters, rounds):
    rows = sorted(rows, key=lambda r: (hashlib.sha256(f"2:{r[0]}".encode()).hexdigest(), r[1]))
    vectors = np.array([[math.floor(256 * x) for x in v] for _, v in rows], object)
    centroids = vectors[:clusters].copy()

    def assign():
        apart = ((vectors[:, None] - centroids[None]) ** 2).sum(-1)
        return apart.argmin(1), apart.min(1)
    for _ in range(rounds):
        cluster, _ = assign()
        for c in set(cluster):
            centroids[c] = vectors[cluster == c].sum(0) // (cluster == c).sum()
    cluster, apart = assign()
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return Counter((k, c, d, apart[cluster == c].sum(), apart.sum(), digest[c])
                   for (k, _), c, d in zip(rows, cluster, apart))


@pytest.mark.parametrize("clusters", [7, 400])
def test_clusters(spark, clusters):
    rng = random.Random(6)
    rows = [(i, [rng.gauss(i % 5, 0.5) for _ in range(6)]) for i in range(250)]
    # Equal vectors tie; large ones test exactness.
    rows += [(1000 + i, [1.0] * 6) for i in range(30)] + [(2000, [1e5] * 6), (2001, [-1e5] * 6), rows[3], rows[3]]
    odd = [(3000, None), (3001, [1.0]), (3002, [1.0] * 5 + [None]), (3003, [1.0] * 5 + [math.nan]), (3004, [math.inf] * 6)]
    table = spark.createDataFrame([(k, v, 1, 2) for k, v in [*rows, *odd]],
                                  "vec_id long, embedding array<double>, cluster int, to_pivots int").repartition(4)
    found = clustering.k_means(table, components=6, clusters=clusters)
    assert Counter(tuple(r) for r in found.collect()) == brute_clusters(rows, clusters, 5)
    assert clustering.k_means(table.limit(0), components=6).count() == 0


def test_pivots_never_rule_out_the_nearest_centroid():
    rng = np.random.default_rng(7)
    centroids = rng.integers(-1000, 1000, (40, 8))
    vectors = centroids[rng.integers(0, 40, 500)] + rng.integers(-9, 9, (500, 8))
    pivots = centroids[:16]
    far = np.sqrt(clustering.squared(vectors[:, None], pivots[None]).astype(float))
    best, distance = clustering.nearest(vectors, far, centroids, pivots)
    every = ((vectors[:, None] - centroids[None]) ** 2).sum(-1)
    assert (best == every.argmin(1)).all() and (distance == every.min(1)).all()
