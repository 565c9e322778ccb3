"""Money between accounts, waves of fraud, later reports and purges, against plain Python. All rows are made up."""

import datetime as dt
import os
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from fraudlens.operators import corrections, drift, moves
from fraudlens.operators.aggregates import rebuild_batch_summaries
from fraudlens.operators.models import auc
from fraudlens.operators.payments import fraud_exposure
from fraudlens.plans import pipeline
from fraudlens.plans.catalog import expected_sql
from fraudlens.sources.store import ParquetStore
from fraudlens.streaming import pass_through, scores, waves
from fraudlens.streaming.ingest import drain

from .compare import duck, rows_of
from .conftest import data_dir

T0 = dt.datetime(2026, 5, 1)


def table(spark, name, folder="sf0.01"):
    return spark.read.parquet(os.path.join(data_dir(folder), f"{name}.parquet"))


def test_fraud_exposure_with_cycles(spark):
    rng = random.Random(1)
    names = [f"C{i}" for i in range(12)]
    rows = [(i, "TRANSFER", rng.choice([1.0, 50.0, 999.5]), rng.choice(names), rng.choice(names), int(rng.random() < 0.1))
            for i in range(80)]
    rows += [rows[0], (900, " cash_in", 1e9, "C1", "C2", 1), (901, None, 5.0, "C1", "C3", 1), (902, "DEBIT", 5.0, "C1", None, 1),
             (903, "DEBIT", float("nan"), "C1", "C2", 1), (904, "DEBIT", float("inf"), "C1", "C2", 1), (905, "DEBIT", -5.0, "C1", "X", 1)]
    found = fraud_exposure(spark.createDataFrame(
        rows, "source_key long, type string, amount double, nameOrig string, nameDest string, isFraud int"))
    paid = [*rows[:80], (901, None, 5.0, "C1", "C3", 1)]
    share = defaultdict(float)
    for _ in range(200):
        total, dirty = defaultdict(float), defaultdict(float)
        for _, _, amount, sender, recipient, fraud in paid:
            total[recipient] += amount
            dirty[recipient] += amount * (1 if fraud else 0.85 * share[sender])
        share = defaultdict(float, {a: dirty[a] / total[a] for a in total})
    assert {r.account: r.fraud_share for r in found.collect()} == pytest.approx(dict(share), abs=1e-6)


def test_money_returns_at_the_last_hour_but_not_at_equal_times(spark):
    hours = [(1, "a", "b", 0), (2, "b", "c", 0), (3, "b", "a", 72), (4, "a", "d", 80), (5, "d", "e", 81), (6, "e", "a", 82),
             (7, "d", "a", 153), (8, "a", "a", 90), (9, "c", "b", 1)]
    links = [(i, ord(a), ord(b), T0 + dt.timedelta(hours=h)) for i, a, b, h in hours] + [(10, None, 97, T0), (11, 97, None, T0)]
    found = moves.returning_money(spark.createDataFrame(
        links, "move_id long, from_account long, to_account long, moved_at timestamp"))
    back = {r.move_id: (r.hops, (r.returned_at - T0).total_seconds() / 3600) for r in found.collect()}
    # Movement 2 returns through 9, the last one home for movement 4 is an hour too late.
    assert back == {1: (2, 72.0), 2: (2, 1.0), 4: (3, 82.0)}


def test_balances_carry_over_hours(spark):
    rows = [(1, 0, "from", 5.0, 7.0), (2, 0.5, "from", 8.0, None), (3, 30, "from", 7.004, float("nan")), (4, 60, "to", 9.0, 1.0)]
    table = spark.createDataFrame(
        [(i, T0 + dt.timedelta(hours=h), *((1, b, a, None, None, None) if side == "from" else (None, None, None, 1, b, a)))
         for i, h, side, b, a in rows],
        "move_id long, moved_at timestamp, from_account long, from_balance_before double, from_balance_after double, "
        "to_account long, to_balance_before double, to_balance_after double")
    found = {tuple(r) for r in moves.balance_gaps(table).collect()}
    assert found == {(1, 2, "from", 7.0, 8.0), (1, 4, "to", 7.0, 9.0)}


def split(spark, rows, folder, parts):
    for part in range(parts):
        rows.where(F.pmod(F.hash(*rows.columns), F.lit(parts)) == part).coalesce(1).write.mode("append").parquet(folder)


def stream(spark, folder):
    return spark.readStream.schema(spark.read.parquet(folder).schema).option("maxFilesPerTrigger", 1).parquet(folder)


def test_pairs_are_the_same_however_the_stream_is_split(spark, scratch):
    folder, out, checkpoint = (os.path.join(scratch, x) for x in ("moves", "pairs", "checkpoint"))
    every = table(spark, "account_moves")
    split(spark, every.where("move_id % 3 = 0"), folder, 2)
    drain(pass_through.write_pass_through(stream(spark, folder), out, checkpoint))
    split(spark, every.where("move_id % 3 > 0"), folder, 2)
    drain(pass_through.write_pass_through(stream(spark, folder), out, checkpoint))
    want = duck(data_dir("sf0.01")).sql(expected_sql("stream_pass_through")).fetchall()
    assert rows_of(spark.read.parquet(out).collect(), 10) == rows_of(want, 10) and want
    assert rows_of(pass_through.pass_through(every).collect(), 10) == rows_of(want, 10)


def brute_waves(fraud):
    """Waves of (source, seconds, amount): source, first and last second, messages, amount."""
    out = []
    for source in {s for s, *_ in fraud}:
        times = sorted((t, a) for s, t, a in fraud if s == source)
        wave = [times[0]]
        for row in times[1:] + [(float("inf"), 0)]:
            if row[0] - wave[-1][0] >= 6 * 3600:
                out.append((source, wave[0][0], wave[-1][0], len(wave), sum(a for _, a in wave)))
                wave = []
            wave.append(row)
    return Counter(out)


def test_waves_join_when_a_message_comes_late(spark, scratch):
    folder, out, checkpoint = (os.path.join(scratch, x) for x in ("log", "waves", "checkpoint"))
    hour = 3600
    batches = [[("s", 0, 1), ("s", 11 * hour, 2), (None, 5, 4), (None, 5 + 6 * hour, 8)],
               [("s", 6 * hour - 1, 16), ("s", 17 * hour, 32), ("t", 7, 64), ("t", 7, 64)], [(None, 6 * hour, 128)]]
    seen = []
    for number, batch in enumerate(batches):
        rows = [("p", 0, 10 * number + i, T0 + dt.timedelta(seconds=t), 0, None, bytearray(
            ('{"Class":1,"Amount":%d%s}' % (a, f',"data_source":"{s}"' if s else "")).encode())) for i, (s, t, a) in enumerate(batch)]
        rows.append(("p", 1, number, T0 + dt.timedelta(hours=8), 0, None, bytearray(b'{"Class":0,"data_source":"s"}')))
        (spark.createDataFrame(rows, table(spark, "message_log").schema).coalesce(1).write.mode("append").parquet(folder))
        drain(waves.write_fraud_waves(stream(spark, folder), out, checkpoint))
        seen += batch
        found = Counter((r.data_source, (r.wave_start - T0).total_seconds(), (r.wave_end - T0).total_seconds(), r.messages,
                         r.total_amount) for r in spark.read.parquet(out).collect())
        assert found == brute_waves(seen)


def test_card_scores_find_fraud_and_survive_restarts(spark, scratch):
    card = table(spark, "card_feed", "sf0.1")
    folder, out, model = (os.path.join(scratch, x) for x in ("cards", "scores", "model"))
    assert scores.train_card_model(table(spark, "card_history", "sf0.1"), model)
    split(spark, card.where("source_key % 2 = 0").withColumn("Class", F.lit(0)), folder, 2)
    drain(scores.write_card_scores(stream(spark, folder), model, out, os.path.join(scratch, "checkpoint")))
    split(spark, card.where("source_key % 2 = 1"), folder, 1)
    drain(scores.write_card_scores(stream(spark, folder), model, out, os.path.join(scratch, "checkpoint")))
    found = spark.read.parquet(out)
    assert found.count() == card.count() and found.where("fraud_score IS NULL OR fraud_score NOT BETWEEN 0 AND 1").isEmpty()
    assert found.groupBy("source_key").agg(F.countDistinct("fraud_score").alias("n")).where("n > 1").isEmpty()
    labelled = found.distinct().join(card.where("Class IS NOT NULL").select("source_key", "Class").distinct(), "source_key")
    assert labelled.where("Class = 1").count() >= 5 and auc(labelled, "Class") >= 0.9


def test_one_kind_of_case_teaches_nothing(spark, scratch):
    history = table(spark, "card_history").where("Class = 0")
    assert not scores.train_card_model(history, os.path.join(scratch, "model"))
    assert {r.fraud_score for r in scores.score_cards(history.withColumn("source_key", F.lit(1)), None).collect()} == {0.5}


def test_reports_correct_labels_once(spark, scratch):
    store = ParquetStore(spark, scratch)
    store.reset()
    reports = table(spark, "fraud_reports")
    first = corrections.apply_reports(table(spark, "txn_detail"), reports, store).collect()
    again = corrections.apply_reports(store.detail(), reports, store)
    assert Counter(first) == Counter(again.collect())
    columns = ["processed_timestamp", "is_fraud", "data_source", "transaction_count"]
    summary = store.summary()
    assert Counter(summary.select(*columns).collect()) == Counter(rebuild_batch_summaries(again).select(*columns).collect())
    assert summary.select("id").distinct().count() == summary.count()
    assert store.last_ids("next", 0)[0] == max(r.id for r in first)


def test_purge_deletes_only_what_no_longer_shows(spark, scratch):
    store = ParquetStore(spark, scratch)
    store.reset()
    log = table(spark, "message_log", "odd")
    for _ in range(3):
        pipeline.backfill(log, store)
    shown = Counter(store.detail().collect()), Counter(store.summary().collect())
    assert spark.read.parquet(store.detail_path).count() == 3 * log.count()
    assert ParquetStore(spark, scratch).purge() == 0  # the runs of another store object
    assert (store.purge(), store.purge()) == (2, 0)
    assert shown == (Counter(store.detail().collect()), Counter(store.summary().collect()))
    assert spark.read.parquet(store.detail_path).count() == log.count()
    assert spark.read.parquet(store.summary_path).count() == store.summary().count()


def test_drift_in_narrow_ranges(spark, monkeypatch):
    monkeypatch.setattr(drift, "RANGES", 3)
    rng = random.Random(2)
    rows = [(rng.choice(["a", None]), T0 + dt.timedelta(days=rng.randrange(12)), float(rng.randrange(30))) for _ in range(400)]
    rows += [("b", T0, None), ("b", T0 + dt.timedelta(days=1), float("nan")), ("a", T0, float("inf"))]
    found = {(r.data_source, r.processed_date): (r.n, r.baseline_n, r.ks_distance) for r in drift.amount_drift(
        spark.createDataFrame(rows, "data_source string, processed_timestamp timestamp, transaction_amount double")).collect()}
    for (source, day), (n, baseline_n, distance) in found.items():
        of = lambda lo, hi: [a for s, t, a in rows if s == source and a is not None and a == a
                             and lo <= (day - t.date()).days <= hi]
        own, base = of(0, 0), of(1, 7)
        assert (n, baseline_n) == (len(own), len(base))
        want = max((abs(sum(a <= x for a in own) / n - sum(a <= x for a in base) / baseline_n) for x in own + base),
                   default=None) if own and base else None
        assert distance == (want if want is None else pytest.approx(want))
    assert len(found) == len({(s, t.date()) for s, t, _ in rows})


def test_drift_without_dates_or_sources(spark):
    day = dt.timedelta(days=1)
    rows = [("a", None, 1.0), ("a", None, 2.0), (None, None, 3.0), ("b", None, None),
            (None, T0, 1.0), (None, T0 + day, 1.0), (None, T0 + day, 2.0), (None, T0 + 8 * day, 5.0), (None, T0 + 16 * day, 5.0)]
    schema = "data_source string, processed_timestamp timestamp, transaction_amount double"
    found = drift.amount_drift(spark.createDataFrame(rows, schema)).collect()
    date = T0.date()
    # Amounts without a date are compared with themselves, once for each day of a baseline.
    assert {tuple(r) for r in found} == {
        ("a", None, 2, 14, 0.0), (None, None, 1, 7, 0.0), ("b", None, 0, 0, None), (None, date, 1, 0, None),
        (None, date + day, 2, 1, 0.5), (None, date + 8 * day, 1, 2, 1.0), (None, date + 16 * day, 1, 0, None)}
    assert len(found) == 7
    assert drift.amount_drift(spark.createDataFrame([], schema)).count() == 0
