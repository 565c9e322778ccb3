"""Publishing, exports, reports, backfill and models."""

import datetime as dt
import glob
import json
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from fraudlens.operators.aggregates import fraud_summary, label_totals
from fraudlens.operators.models import auc, held_out
from fraudlens.operators.sampling import sample_size
from fraudlens.plans import models, pipeline
from fraudlens.schemas import BANK_FEED, BANK_FEED_SCHEMA, CARD_FEED
from fraudlens.sources.files import read_feed_csv, read_report_table
from fraudlens.sources.store import ParquetStore

from .conftest import data_dir


def _feed(spark, name, folder="sf0.01"):
    return spark.read.parquet(os.path.join(data_dir(folder), f"{name}.parquet"))


@pytest.mark.parametrize("spec", [CARD_FEED, BANK_FEED])
def test_publish_sample_size_and_exact_round_trip(spark, scratch, spec):
    raw = _feed(spark, spec.feed_table, "odd")
    out = pipeline.publish_feed(raw, spec, os.path.join(scratch, "msgs"))
    values = [r.value for r in out.collect()]
    assert len(values) == sample_size(raw.count())
    src = Counter(tuple(r) for r in raw.collect())
    cols = raw.columns
    seen = Counter()
    for v in values:
        obj = json.loads(v)
        assert obj.pop("data_source") == spec.data_source
        assert all(val is not None for val in obj.values())
        row = tuple(obj.get(c) for c in cols)
        seen[row] += 1
        for c in cols:
            if isinstance(obj.get(c), float):
                assert isinstance(obj[c], float)
    for row, k in seen.items():
        assert src[row] >= k


def test_publish_is_deterministic(spark, scratch):
    raw = _feed(spark, "bank_feed")
    a = pipeline.publish_feed(raw.repartition(3), BANK_FEED, os.path.join(scratch, "a"))
    b = pipeline.publish_feed(raw.repartition(7), BANK_FEED, os.path.join(scratch, "b"))
    assert sorted(r.value for r in a.collect()) == sorted(r.value for r in b.collect())


def test_csv_round_trip_keeps_every_value(spark, scratch):
    bank = _feed(spark, "bank_feed", "odd")
    path = os.path.join(scratch, "bank_csv")
    (bank.write.option("header", True).option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False).csv(path))
    back = read_feed_csv(spark, path, BANK_FEED_SCHEMA)
    assert back.columns == bank.columns
    assert [f.dataType for f in back.schema] == [f.dataType for f in bank.schema]
    assert Counter(tuple(r) for r in back.collect()) == Counter(tuple(r) for r in bank.collect())


def test_export_tsv_named_by_date(spark, scratch):
    tx = _feed(spark, "txn_detail", "odd")
    got = pipeline.export_totals(tx, scratch, dt.date(2025, 5, 24))
    files = glob.glob(os.path.join(scratch, "fraud_summary_20250524", "*.csv"))
    assert len(files) == 1
    with open(files[0], encoding="utf-8") as fh:
        assert fh.readline().rstrip("\n").split("\t") == ["is_fraud", "data_source", "count", "total_amount"]
    want = {(r.is_fraud, r.data_source): r["count"] for r in tx.groupBy("is_fraud", "data_source").count().collect()}
    assert {(r.is_fraud, r.data_source): r["count"] for r in got.collect()} == want


def test_daily_report_replaces_only_its_date(spark, scratch):
    tx = _feed(spark, "txn_detail")
    pipeline.daily_report(tx, scratch, dt.date(2025, 5, 23))
    pipeline.daily_report(tx.limit(10), scratch, dt.date(2025, 5, 24))
    again = pipeline.daily_report(tx.limit(20), scratch, dt.date(2025, 5, 24))
    for name in pipeline.REPORT_TABLES:
        assert sorted(os.listdir(os.path.join(scratch, name)))[-2:] == ["run_date=20250523", "run_date=20250524"]
    counts = read_report_table(spark, scratch, "fraud_summary")
    by_day = {r.run_date: r.n for r in counts.groupBy("run_date").agg(F.sum("transaction_count").alias("n")).collect()}
    assert by_day == {"20250523": tx.count(), "20250524": 20}
    assert again.agg(F.sum("transaction_count")).first()[0] == 20


def test_report_counts_come_from_one_aggregate(spark):
    tx = _feed(spark, "txn_detail")
    totals = spark.createDataFrame(label_totals(tx).collect(), label_totals(tx).schema)
    for name, table in pipeline.report_tables(tx, totals).items():
        plan = table._jdf.queryExecution().optimizedPlan().toString()
        assert ("parquet" in plan) == (name in ("median_amount_by_class", "amount_box_stats"))


def test_publishing_twice_returns_only_the_new_messages(spark, scratch):
    raw = _feed(spark, "card_feed")
    for _ in range(2):
        assert pipeline.publish_feed(raw, CARD_FEED, scratch).count() == sample_size(raw.count())


def test_daily_report_on_empty_store(spark, scratch):
    tx = _feed(spark, "txn_detail").limit(0)
    pipeline.daily_report(tx, scratch, dt.date(2025, 1, 1))
    head = read_report_table(spark, scratch, "headline_stats").first()
    assert head.total_rows == 0 and head.fraud_rate_pct is None
    counts = {r.is_fraud: r.n for r in read_report_table(spark, scratch, "class_counts").collect()}
    assert counts == {0: 0, 1: 0}


def test_backfill_twice_keeps_row_count(spark, scratch):
    log = _feed(spark, "message_log", "odd")
    store = ParquetStore(spark, os.path.join(scratch, "store"))
    store.reset()
    first = pipeline.backfill(log, store).count()
    second = pipeline.backfill(log, store)
    assert first == second.count() == log.count()
    assert sorted(r.id for r in second.collect()) == list(range(1, first + 1))


def test_saved_report_arithmetic(spark):
    # Rows built to give the saved report's summary: 1,000 card rows and
    # 1,000 bank rows of 0.00, four of them fraud.
    card = [(0, "kaggle_fraud", 85.22)] * 997 + [(0, "kaggle_fraud", a) for a in (0.0, 89.88, 3502.11)]
    bank = [(0, "bank_sim", 0.0)] * 996 + [(1, "bank_sim", 0.0)] * 4
    tx = spark.createDataFrame(card + bank, "is_fraud int, data_source string, transaction_amount double")
    got = {(r.is_fraud, r.data_source): r for r in fraud_summary(tx).collect()}
    card_row = got[(0, "kaggle_fraud")]
    assert card_row.transaction_count == 1000
    assert card_row.total_amount == pytest.approx(88556.33)
    assert card_row.avg_amount == pytest.approx(88.55633)
    assert (card_row.min_amount, card_row.max_amount) == (0.0, 3502.11)
    assert got[(0, "bank_sim")].transaction_count == 996 and got[(1, "bank_sim")].transaction_count == 4


@pytest.mark.parametrize("job,table,label,floor", [
    ("card_fraud_model", "card_feed", "Class", 0.90),
    ("bank_fraud_model", "bank_feed", "isFraud", 0.85),
])
def test_model_quality_on_held_out_rows(spark, job, table, label, floor):
    d = data_dir("sf0.1")
    scores = getattr(models, job)(spark, d)
    labels = spark.read.parquet(os.path.join(d, f"{table}.parquet")).dropDuplicates(["source_key"])
    j = scores.join(labels.select("source_key", label), "source_key").where(
        held_out(F.col("source_key")) & F.col(label).isNotNull())
    r = scores.agg(F.min("fraud_score"), F.max("fraud_score"), F.count(F.lit(1))).first()
    assert 0.0 <= r[0] <= r[1] <= 1.0
    assert r[2] == labels.where(F.col(label).isNotNull()).count()
    if j.where(F.col(label) == 1).count() >= 10:
        assert auc(j, label) >= floor
    again = getattr(models, job)(spark, d)
    a = {x.source_key: x.fraud_score for x in scores.collect()}
    b = {x.source_key: x.fraud_score for x in again.collect()}
    assert a.keys() == b.keys() and all(abs(a[k] - b[k]) < 1e-9 for k in a)


def test_batch_scores_are_means_of_row_scores_and_tell_fraud(spark, monkeypatch):
    stores = []
    ingest_log = pipeline.ingest_log
    monkeypatch.setattr(pipeline, "ingest_log", lambda *a, **k: stores.append(ingest_log(*a, **k)) or stores[0])
    summary = {(r.batch_id, r.is_fraud, r.data_source): (r.transaction_count, r.avg_fraud_score)
               for r in pipeline.score_batch_summaries(spark, data_dir("sf0.1")).collect()}
    detail = stores[0].detail(with_batch=True)
    means = {(r._batch, r.is_fraud, r.data_source): (r.n, r.mean) for r in detail.groupBy(
        "_batch", "is_fraud", "data_source").agg(F.count("*").alias("n"), F.avg("fraud_score").alias("mean")).collect()}
    assert summary.keys() == means.keys()
    for key, (n, mean) in means.items():
        assert summary[key] == (n, mean if mean is None else pytest.approx(mean))
    known = detail.where("data_source IN ('bank_sim', 'kaggle_fraud')")
    assert known.where("fraud_score IS NULL OR fraud_score NOT BETWEEN 0 AND 1").count() == 0
    assert detail.where("data_source IS NULL AND fraud_score IS NOT NULL").count() == 0
    # The models know these labels; scores that mean anything order most of them.
    assert auc(known.where("data_source = 'bank_sim'"), "is_fraud") > 0.9


def test_daily_run_counts_follow_sample_rule(spark):
    d = data_dir("sf0.01")
    want = {"kaggle_fraud": sample_size(_feed(spark, "card_feed").count()),
            "bank_sim": sample_size(_feed(spark, "bank_feed").count())}
    for _ in range(2):
        out = pipeline.ingest_and_report(spark, d)
        got = {r.data_source: r.n for r in out.groupBy("data_source")
               .agg(F.sum("transaction_count").alias("n")).collect()}
        assert got == want


def test_published_card_labels_arrive_as_integers(spark, scratch):
    # A card row labelled fraud, published and read back through the stream.
    from fraudlens.sources.messages import read_message_folder
    from fraudlens.streaming.ingest import drain, ingest

    card = _feed(spark, "card_feed", "odd").where("Class = 1").limit(3)
    folder = os.path.join(scratch, "msgs")
    pipeline.publish_feed(card, CARD_FEED, folder)
    store = ParquetStore(spark, os.path.join(scratch, "store"))
    store.reset()
    drain(ingest(read_message_folder(spark, folder, streaming=True), store, os.path.join(scratch, "ckpt")))
    labels = [r.is_fraud for r in store.detail().collect()]
    assert labels and set(labels) == {1}
