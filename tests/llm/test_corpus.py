"""Deduplication, sharding, fingerprints, models and archives, against plain Python."""

import hashlib
import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from fraudlens.llm import (chunk_marks, components, exact_dedup, joins, language, quality, sharding, simhash, warc)
from fraudlens.sources.tables import new_work_dir

DOCS = "doc_id long, text string, lang string, source string, n_chars long, kept string"


@pytest.fixture(scope="module")
def docs(spark):
    """Copies, near copies, nulls, repeated rows, and a column named like a result."""
    rng = random.Random(1)
    words = ["the", "of", "and", "und", "der", "été", "ÉTÉ", "house", "water", "X", "y,"]
    texts = [" ".join(rng.choice(words) for _ in range(rng.randint(1, 300))) for _ in range(60)]
    texts += [texts[0]] * 20 + [texts[1].upper().replace("É", "é"), None, "", None, " \n", "x" * 5000, "x" * 5000 + "y"]
    texts += [texts[2] + " end", texts[2] + " fin", "word " * 3000]
    rows = [(i, t, "en", "s", 0, "no") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[5], rows[5], (None, "no id", None, None, None, None)], DOCS).repartition(4)


def test_rows_of_large_groups_go_to_many_tasks(spark, monkeypatch):
    monkeypatch.setattr(joins, "LARGE", 10)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        # A third has one key, a third none, the rest a key each or keys without a fact.
        rows = spark.range(3000).selectExpr(
            "id", "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 3 = 1 THEN CAST(id AS STRING) END AS key")
        facts = rows.where("key IS NOT NULL AND id % 7 < 5").groupBy("key").agg(F.count("*").alias("n"), F.max("id").alias("fact"))
        joined = joins.join_facts(rows, facts, ["key"], "n", "id")
        found = joined.withColumn("task", F.spark_partition_id()).toPandas()
        # Less than twice an even share; a plain join gathers a third and more.
        assert found.groupby("task").size().max() < 2 * 3000 / 8
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.enabled")
    want = {r.key: r.fact for r in facts.collect()}
    assert len(found) == 3000 and found.id.is_unique
    assert all((want.get(r.key) == r.fact) if r.key in want else np.isnan(r.fact) for r in found.itertuples())


def low(text):
    return (text or "").encode().lower()


def test_equal_texts(spark, docs):
    rows = exact_dedup.exact_groups(docs).toPandas()
    assert len(rows) == docs.count() and list(rows.columns).count("kept") == 1
    key = rows.text.map(low)
    assert (rows.text_sha256 == key.map(lambda k: hashlib.sha256(k).hexdigest())).all()
    assert (rows.group_size == rows.groupby(key).doc_id.transform("size")).all()
    want = rows.groupby(key).doc_id.transform("max")
    assert (rows.keep_id.fillna(-1) == want.fillna(-1)).all()
    assert (rows.groupby(key).kept.sum() == 1).all()
    assert (rows[rows.kept].doc_id.fillna(-1) == rows[rows.kept].keep_id.fillna(-1)).all()
    assert exact_dedup.exact_groups(docs.limit(0)).count() == 0


def test_differencing_beats_a_greedy_split():
    # Largest first, each to the lighter shard, ends 4 apart here.
    sizes = [8, 7, 6, 5, 4]
    sums = np.bincount(sharding.difference(sizes, 2), sizes)
    assert abs(int(sums[0] - sums[1])) == 2
    assert sharding.difference([], 4) == []


def test_shards_balance_and_keep_groups(spark, docs):
    rows = sharding.balance(docs, 4).toPandas()
    total = rows.groupby("shard")["size"].sum()
    assert len(rows) == docs.count() and total.max() <= max(total.sum() / 4 * 1.05, 15_001)
    for _, shard in rows.groupby("shard"):
        assert sorted(shard.slot) == list(range(len(shard)))
    assert (rows.groupby("text_crc32").shard.nunique() == 1).all()
    assert sharding.balance(docs.limit(0), 4).count() == 0


def brute_fingerprint(text):
    words = low(text).split()
    parts = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(p, 42) for p in parts]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def smallest_reachable(marks, within=2):
    """For each of ``marks``, the smallest one that steps of few bits lead to."""
    root = {m: m for m in marks}
    for _ in marks:
        new = {a: min(root[b] for b in root if (a ^ b).bit_count() <= within) for a in root}
        if new == root:
            return root
        root = new
    return root


def test_near_groups(spark, docs):
    rows = simhash.near_groups(docs).toPandas()
    assert all(int(r.fingerprint, 16) == brute_fingerprint(r.text) for r in rows.itertuples())
    root = smallest_reachable({int(f, 16) for f in rows.fingerprint})
    group = rows.fingerprint.map(lambda f: root[int(f, 16)])
    assert (rows.component_id.fillna(-1) == rows.groupby(group).doc_id.transform("min").fillna(-1)).all()
    assert simhash.keep_one(docs).count() == group.nunique()
    assert simhash.near_groups(docs.limit(0)).count() == 0


def test_close_links_in_crowds(spark):
    # Numbers around two centres, the upper half alike, so that keys are crowded.
    rng = random.Random(2)
    marks = {c ^ (1 << rng.randrange(32)) ^ (1 << rng.randrange(32)) for c in (5 << 40, -7 << 40) for _ in range(120)}
    links = simhash.close_links(spark.createDataFrame([(m,) for m in marks], "mark long"))
    found = {r.node: r.root for r in components.components(links).collect()}
    unsigned = {m % 2**64: m for m in marks}
    want = smallest_reachable(set(unsigned))
    ours: dict = {}
    for number, mark in unsigned.items():
        ours.setdefault(found.get(mark, mark), set()).add(want[number])
    assert all(len(roots) == 1 for roots in ours.values()) and len(ours) == len(set(want.values()))


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(0, i) for i in range(1, 50)] + [(7, 7), (None, 3), (200, 201), (201, 200)]
    found = {r.node: r.root for r in components.components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 100 for i in range(100, 161)} | {i: 0 for i in range(50)} | {200: 200, 201: 200}


def test_edited_texts(spark, docs):
    rows = {r.doc_id: r for r in chunk_marks.compare_edits(docs.where("doc_id <> 5")).collect()}
    texts = {r.doc_id: r.text or "" for r in docs.where("doc_id <> 5").collect()}
    order = sorted(texts)
    assert sorted(rows) == order
    for doc, after in zip(order, [*order[1:], order[0]]):
        a, b = texts[doc], texts[after]
        edited = a[:len(a) - len(a) // 4] + b[:len(a) // 4]
        own, new, other = (chunk_marks.marks([t])[0] for t in (a, edited, b))
        assert rows[doc].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert rows[doc].fingerprint == chunk_marks.written(own) and rows[doc].n_chars == len(a)
        assert rows[doc].near_edited == chunk_marks.containment(own, new)
        assert rows[doc].near_next == chunk_marks.containment(own, other)
    assert chunk_marks.compare_edits(docs.limit(0)).count() == 0


def test_an_insertion_moves_few_chunks():
    rng = random.Random(4)
    text = "".join(rng.choice("abcdefgh ") for _ in range(20_000))
    a, b = chunk_marks.marks([text, text[:300] + "INSERTED" + text[300:]])
    assert chunk_marks.containment(a, b) > 0.97


def test_language_of_held_out_texts(spark):
    rng = random.Random(6)
    words = {"en": ["the", "house", "with", "thing"], "de": ["das", "haus", "mit", "schön"]}
    rows = [(i, " ".join(rng.choice(words[lang]) for _ in range(30)), lang) for i in range(80) for lang in [rng.choice(["en", "de"])]]
    model = language.train(spark.createDataFrame(rows[:60] + [(0, None, "en"), (1, "x", None)], "doc_id long, text string, lang string"))
    found = model.predict([t for _, t, _ in rows[60:]] + ["", "12 !?"])
    assert found.language.tolist() == [lang for *_, lang in rows[60:]] + ["und", "und"]
    assert found.score.between(0, 1).all()
    assert language.LanguageModel([], np.zeros((0, 1))).predict(["a"]).language.tolist() == ["und"]


def test_resampling_keeps_what_resembles_the_targets(spark):
    rng = random.Random(8)
    rows = [(i, " ".join(rng.choice(["the", "of", "house"]) + ("%%%" if i % 5 == 0 else "") for _ in range(80))) for i in range(300)]
    docs = spark.createDataFrame([*rows, (1000, None)], "doc_id long, text string")
    targets = spark.createDataFrame([(i,) for i in range(100) if i % 5], "doc_id long")
    kept = {r.doc_id for r in quality.resample(docs, targets).where("kept").collect()}
    assert kept == {i for i in range(300) if i % 5} | {1000}
    assert quality.resample(docs, targets, k=50).where("kept").count() == 50
    assert quality.resample(docs.limit(0), targets).count() == 0


def test_copies_do_not_make_a_text_unlike_the_targets(spark):
    rng = random.Random(10)
    words = [f"{a}{b}" for a in "bcdfghklmn" for b in ("a", "e", "i", "o", "u", "an", "en", "in", "on", "un")]
    texts = [" ".join(rng.choice(words) for _ in range(80)) for _ in range(400)]
    copied = " ".join(f"{rng.choice(words)}x" for _ in range(80))
    labelled = " ".join(f"{rng.choice(words)}y" for _ in range(80))
    texts += [copied, copied.upper()] * 100 + [labelled] * 200
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    targets = spark.createDataFrame([(i,) for i in [*range(0, 400, 2), 700]], "doc_id long")
    assert quality.resample(docs, targets).where("log_weight < -5").count() == 0
    once = quality.log_ratios(docs.where("doc_id <= 400 OR doc_id = 700"), targets)
    assert np.allclose(quality.log_ratios(docs, targets), once)


def test_a_repeated_word_is_rejected_in_a_small_table(spark):
    rng = random.Random(11)
    texts = [" ".join(rng.choice(["the", "of", "house", "water", "and"]) for _ in range(80)) for _ in range(60)]
    docs = spark.createDataFrame(list(enumerate([*texts, "again " * 80])), "doc_id long, text string")
    targets = spark.createDataFrame([(i,) for i in range(20)], "doc_id long")
    rejected = quality.resample(docs, targets).where("log_weight < -5").collect()
    assert [r.doc_id for r in rejected] == [60]


@pytest.mark.parametrize("k", [1, 2, 500, 1999, 2000])
def test_kth_largest(spark, k):
    values = [random.Random(9).gauss(0, 1) for _ in range(5)] * 100 + [random.Random(i).gauss(0, 50) for i in range(1500)]
    assert quality.largest(spark.createDataFrame([(v,) for v in values], "key double"), k) == sorted(values)[-k]


def test_archives_round_trip(spark):
    big = "<p>é</p>" * 300
    pages = [(1, "http://a/\r\nX: y", big), (2, None, big), (3, "http://b", "small"), (4, "u", "small"), (5, "u", None), (6, "u", big + "!")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3)
    index = warc.write_archives(table, new_work_dir(spark, "test"))
    rows = {r.page_id: r for r in warc.read_archives(index).collect()}
    for page, _, html in pages:
        data = (html or "").encode()
        assert (rows[page].payload_bytes, rows[page].payload_digest) == (len(data), hashlib.sha1(data).hexdigest())
        assert (rows[page].record_type, rows[page].refers_to) == (("revisit", 2) if page == 1 else ("response", None))
    for r in index.collect():
        assert warc.fetch(r.archive, r.frame, r.offset).page_id == r.page_id
    assert warc.read_archives(warc.write_archives(table.limit(0), new_work_dir(spark, "test"))).count() == 0


def test_pipeline_stages_take_odd_rows(spark, docs, tmp_path):
    spark.createDataFrame([(i, 1) for i in range(40)], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    for table in (docs, docs.limit(0)):
        now = table
        for name, stage in corpus_pipeline.STAGES:
            now = stage(spark, now, str(tmp_path))
            if name != "packing":
                assert now.columns == docs.columns
        assert (now.count() > 0) == (table is docs)
    assert now.where(F.col("length") > 2048).count() == 0
