"""Account networks, card measures and alerts, on rows made up for the tests."""

import math
import random

import pytest
from pyspark.sql import functions as F

from fraudlens.operators import card_measures, payments
from fraudlens.operators.models import auc
from fraudlens.plans import pipeline
from fraudlens.sources.messages import read_message_log
from fraudlens.streaming.alerts import write_fraud_alerts
from fraudlens.streaming.ingest import drain
from tests.conftest import data_dir

BANK = "source_key long, step int, type string, amount double, nameOrig string, nameDest string, isFraud int"


def test_money_is_followed_forward_in_time_only(spark):
    rows = [(1, 5, "TRANSFER", 1.0, "thief", "a", 1), (2, 5, "TRANSFER", 1.0, "a", "same hour", 0),
            (3, 6, None, 1.0, "a", "b", 0), (4, 9, "PAYMENT", 1.0, "b", "c", 0), (4, 9, "PAYMENT", 1.0, "b", "c", 0),
            (5, 4, "PAYMENT", 1.0, "c", "too early", 0), (6, 20, " cash_in ", 1.0, "c", "cash", 0),
            (7, 20, "DEBIT", 1.0, "c", None, 0), (8, 30, "DEBIT", 1.0, "c", "a", 0), (9, 8, "TRANSFER", 1.0, "x", "c", 1),
            (10, 9, "DEBIT", 1.0, "c", "d", 0)]
    got = payments.trace_money(spark.createDataFrame(rows, BANK)).collect()
    assert sorted(map(tuple, got)) == [("a", 5, True), ("b", 6, False), ("c", 8, True), ("d", 9, False)]
    assert payments.trace_money(spark.createDataFrame([], BANK)).count() == 0


def test_velocity_window_holds_24_hours(spark):
    rows = [(1, 1, "P", 10.0, "x", "m", 0), (2, 24, "P", None, "x", "m", 0), (3, 25, "P", float("nan"), "y", "m", 0),
            (4, 25, "P", 5.0, "X", "m", 0), (4, 25, "P", 5.0, "X", "m", 0), (5, 48, "P", 1.0, "x", None, 0),
            (6, 49, "P", 2.0, "y", "m", 0)]
    got = payments.recipient_velocity(spark.createDataFrame(rows, BANK)).collect()
    assert sorted(map(tuple, got)) == [(1, 1, 10.0, 1), (2, 2, 10.0, 1), (3, 3, 5.0, 3), (4, 3, 5.0, 3), (6, 1, 2.0, 1)]


def test_velocity_of_senders_who_come_back(spark):
    rng = random.Random(3)
    rows = [(i, rng.randrange(1, 200), "P", float(rng.randrange(9)), rng.choice(["x", "y", "z", None]), rng.choice("mn"), 0)
            for i in range(150)]
    rows += [(900, 1, "P", 1.0, "x", "o", 0), (901, 24, "P", 1.0, "x", "o", 0), (902, 47, "P", 1.0, "x", "o", 0),
             (903, 71, "P", 1.0, "x", "o", 0), (904, 71, "P", 1.0, "x", "o", 0)]
    undated = [(950, None, "P", 1.0, "x", "o", 0), (951, None, "P", 1.0, "w", "o", 0)]
    want = set()
    for key, step, _, _, _, to, _ in rows:
        near = [r for r in rows if r[5] == to and step - 23 <= r[1] <= step]
        want.add((key, len(near), sum(r[3] for r in near), len({r[4] for r in near})))
    # Copies count once, payments without a time have no window and are in none.
    got = payments.recipient_velocity(spark.createDataFrame(rows + undated + rows[::7], BANK)).collect()
    assert len(got) == len(rows) and {tuple(r) for r in got} == want
    assert payments.recipient_velocity(spark.createDataFrame([], BANK)).count() == 0


def test_drivers_of_an_empty_extract(spark):
    card = spark.read.parquet(data_dir("sf0.001") + "/card_feed.parquet")
    got = card_measures.fraud_drivers(card.where("false")).collect()
    assert {r.column_name for r in got} == set(card_measures.MEASURES) and len(got) == 30
    assert all(r[1:] == (0, None, None, None) for r in got)


def test_anomaly_scores_find_fraud_without_labels(spark):
    card = spark.read.parquet(data_dir("sf0.1") + "/card_feed.parquet")
    scores = card_measures.anomaly_scores(card)
    labels = card.where("Class IS NOT NULL").select("source_key", "Class").distinct()
    assert auc(scores.join(labels, "source_key"), "Class", "anomaly_score") >= 0.9
    unlabelled = card_measures.anomaly_scores(card.withColumn("Class", F.lit(None).cast("int")))
    assert sorted(map(tuple, scores.collect())) == sorted(map(tuple, unlabelled.collect()))


def test_anomaly_scores_are_finite(spark):
    card = spark.read.parquet(data_dir("sf0.001") + "/card_feed.parquet").limit(3)
    odd = card.withColumns({"V1": F.lit(float("nan")), "V2": F.lit(None).cast("double"), "V3": F.lit(1.0)})
    for rows in (odd, odd.limit(1), odd.where("false")):
        assert all(math.isfinite(r.anomaly_score) for r in card_measures.anomaly_scores(rows).collect())


@pytest.mark.parametrize("files", [1, 4])
def test_alerts_survive_restarts_and_copies(spark, scratch, files):
    log = spark.read.parquet(data_dir("sf0.01") + "/message_log.parquet")
    whole = {r.payload for r in pipeline.stream_fraud_alerts(spark, data_dir("sf0.01")).collect()}
    assert whole
    # The second load repeats messages of the first.
    for load in (log.where("msg_offset % 2 = 0"), log):
        load.repartition(files).write.mode("append").parquet(f"{scratch}/log")
        stream = read_message_log(spark, f"{scratch}/log", streaming=True, max_files_per_trigger=1)
        drain(write_fraud_alerts(stream, f"{scratch}/alerts", f"{scratch}/checkpoint"))
    got = [r.payload for r in spark.read.parquet(f"{scratch}/alerts").collect()]
    assert sorted(got) == sorted(whole)
