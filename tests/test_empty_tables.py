"""Every job over tables that have their columns but no rows."""

import os

import pytest

from fraudlens.plans.catalog import jobs

from .conftest import data_dir

TABLES = ["card_feed", "bank_feed", "message_log", "txn_detail", "txn_batch_summary",
          "card_arrivals", "bank_arrivals", "account_moves", "card_history", "fraud_reports"]


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("empty"))
    src = data_dir("sf0.001")
    for t in TABLES:
        spark.read.parquet(os.path.join(src, f"{t}.parquet")).limit(0).write.parquet(os.path.join(out, f"{t}.parquet"))
    spark.read.parquet(os.path.join(src, "feed_registry.parquet")).write.parquet(
        os.path.join(out, "feed_registry.parquet"))
    return out


@pytest.mark.parametrize("name", sorted(jobs()))
def test_runs_on_empty_tables(spark, empty_dir, name):
    jobs()[name](spark, empty_dir).collect()


def test_fixed_rows_on_empty_tables(spark, empty_dir):
    j = jobs()
    assert [tuple(r) for r in j["headline_stats"](spark, empty_dir).collect()] == [(0, 0, 0, 0, None)]
    assert [tuple(r) for r in j["dataset_profile"](spark, empty_dir).collect()] == [
        (None, True, 0, 0, None, None, None, None)]
    assert [tuple(r) for r in j["class_counts"](spark, empty_dir).collect()] == [(0, 0), (1, 0)]
    assert [tuple(r) for r in j["run_overview"](spark, empty_dir).collect()] == [(0, "", None, None, 0, None, 0.0)]
    metrics = {r.metric: tuple(r)[1:] for r in j["metrics_by_dataset"](spark, empty_dir).collect()}
    assert metrics["total_transactions"] == (0.0, 0.0, 0.0) and metrics["avg_amount"] == (None, None, None)
    overview = {r.data_source: tuple(r)[1:] for r in j["source_overview"](spark, empty_dir).collect()}
    assert overview["wire_sim"] == (0, 0, None, 0.0, None)
