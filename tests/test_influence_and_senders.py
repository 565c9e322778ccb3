"""Influence of accounts and merged sender counts, against plain versions; small rows are made up for the tests."""

from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from fraudlens.operators.influence import account_influence
from fraudlens.operators.sender_counts import day_sketches, senders_by_period
from fraudlens.plans import accounts, feeds
from tests.conftest import data_dir

MOVES = "from_account long, to_account long, amount double"


def plain_influence(rows, passed_on=0.85):
    """Solve for the influence of all accounts at once."""
    rows = [(a, b, x) for a, b, x in rows if x is not None and 0 < x < float("inf") and a != b]
    names = sorted({n for a, b, _ in rows for n in (a, b) if n is not None})
    at = {n: i for i, n in enumerate(names)}
    sent = defaultdict(float)
    for a, _, x in rows:
        sent[a] += x
    passes = np.zeros((len(names), len(names)))
    for a, b, x in rows:
        if a is not None and b is not None:
            passes[at[b], at[a]] += passed_on * x / sent[a]
    found = np.linalg.solve(np.eye(len(names)) - passes, np.ones(len(names)))
    return dict(zip(names, found / found.sum()))


def test_influence_of_odd_movements(spark):
    rows = [(1, 2, 5.0), (1, 2, 5.0), (1, 3, 30.0), (2, 1, 1.0), (3, None, 7.0), (3, 2, 7.0), (None, 4, 9.0), (5, 5, 3.0),
            (6, 1, None), (6, 1, float("nan")), (6, 1, float("inf")), (6, 1, -1.0), (None, None, 1.0), (7, 8, 0.01)]
    got = {r.account: r.influence for r in account_influence(spark.createDataFrame(rows, MOVES), 0.5, 1e-6).collect()}
    assert got == pytest.approx(plain_influence(rows, 0.5), rel=1e-5)
    assert 5 not in got and 6 not in got
    assert account_influence(spark.createDataFrame([], MOVES)).collect() == []


def test_influence_of_all_accounts(spark):
    rows = spark.read.parquet(data_dir("sf0.01") + "/account_moves.parquet").select("from_account", "to_account", "amount")
    got = {r.account: r.influence for r in accounts.influential_accounts(spark, data_dir("sf0.01")).collect()}
    assert sum(got.values()) == pytest.approx(1)
    plain = plain_influence([tuple(r) for r in rows.collect()])
    assert got.keys() == plain.keys()
    assert sum(abs(got[a] - plain[a]) for a in plain) < 2e-4


@pytest.mark.parametrize("table", ["sf0.1", "odd"])
def test_merged_sketches_count_senders(spark, table):
    paid = spark.read.parquet(data_dir(table) + "/bank_feed.parquet").where("nameDest IS NOT NULL")
    week = (F.floor((F.col("step") - 1) / 168) * 7 + 1).cast("int")
    exact = {(r[0], r[1]): r[2] for r in paid.groupBy("nameDest", week).agg(F.count_distinct("nameOrig")).collect()}
    rows = feeds.merged_recipient_counts(spark, data_dir(table)).collect()
    got = {(r.recipient, r.first_day): r.senders for r in rows}
    assert len(rows) == len(got) and got.keys() == exact.keys()
    assert all(abs(got[k] - n) <= 0.08 * n for k, n in exact.items())


def test_sketches_of_chosen_days(spark):
    rows = [("a", "m", 1), ("b", "m", 24), ("a", "m", 25), ("c", "m", 49), ("c", None, 1), ("a", "n", 72), ("a", "n", 72)]
    days = day_sketches(spark.createDataFrame(rows, "nameOrig string, nameDest string, step int"))
    assert sorted(map(tuple, senders_by_period(days, 2).collect())) == [("m", 1, 2), ("m", 3, 1), ("n", 3, 1)]
    chosen = senders_by_period(days.where("day BETWEEN 2 AND 3"), 31)
    assert sorted(map(tuple, chosen.collect())) == [("m", 1, 2), ("n", 1, 1)]
    assert senders_by_period(days.where("false"), 7).collect() == []
