"""Jobs over many-file tables and the audits of arrivals, against plain Python."""

import os

import pytest

from fraudlens.functions.json_codec import decode_envelope
from fraudlens.operators import audits, enrich
from fraudlens.plans import pipeline, store_reports
from pyspark.sql import functions as F

from tests.conftest import data_dir


@pytest.fixture(scope="module")
def many_files(spark, tmp_path_factory):
    """The tables that the streams read, with the message log as a folder of files."""
    folder = str(tmp_path_factory.mktemp("many"))
    for name, parts in (("message_log", 3), ("feed_registry", 1)):
        spark.read.parquet(os.path.join(data_dir("sf0.001"), f"{name}.parquet")).repartition(parts).write.parquet(
            f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("job", [pipeline.ingest_message_stream, pipeline.split_stream_by_source])
def test_streams_read_every_file(spark, many_files, job):
    content = ["transaction_time", "transaction_amount", "is_fraud", "data_source"]
    one = sorted(map(str, job(spark, data_dir("sf0.001")).select(*content).collect()))
    many = sorted(map(str, job(spark, many_files).select(*content).collect()))
    assert one == many and len(one) == spark.read.parquet(f"{many_files}/message_log.parquet").count()


def test_running_totals_and_summaries_read_every_file(spark, many_files):
    n = spark.read.parquet(f"{many_files}/message_log.parquet").count()
    for job, column in ((pipeline.stream_running_totals, "transaction_count"),
                        (pipeline.ingest_batch_summaries, "transaction_count")):
        assert job(spark, many_files).agg(F.sum(column)).first()[0] == n


def test_split_puts_sources_into_their_tables(spark):
    rows = pipeline.split_stream_by_source(spark, data_dir("sf0.001")).collect()
    tags = {r[0] for r in spark.read.parquet(os.path.join(data_dir("sf0.001"), "feed_registry.parquet"))
            .select("data_source").collect()}
    assert all(r.destination == (r.data_source if r.data_source in tags else None) for r in rows)


def test_late_records_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(audits, "ARRIVALS_PER_BLOCK", 3)
    times = [5.0, 7.0, 6.0, None, 9.0, 9.0, 1.0, float("nan"), 8.0, 10.0]
    arrivals = spark.createDataFrame([(i, 1, i) for i in range(10)] + [(10, 2, 0)],
                                     "arrival_no long, extract_no long, source_key long")
    records = spark.createDataFrame([(i, t) for i, t in enumerate(times)], "source_key long, t double")
    got = {(r.arrival_no, r.latest_before, r.late_by) for r in audits.late_records(arrivals, records, "t").collect()}
    assert got == {(2, 7.0, 1.0), (6, 9.0, 8.0), (8, 9.0, 1.0)}


def test_only_one_strict_object_is_well_formed(spark):
    texts = ['{"Time":1.0}', "{'Time':1.0}", '{"Time":1.0} trailing', '{"Time":1.0}{"Time":2.0}', '{"Amount":NaN}', "[1]"]
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, value string")
    bad = {r.i for r in decode_envelope(rows, F.col("value"), keep=["i"]).where("is_malformed").collect()}
    assert bad == {1, 2, 3, 5}


def test_small_aggregates_leave_the_detail_unshuffled(spark):
    rows = spark.range(100).selectExpr("CAST(id % 3 AS STRING) data_source", "CAST(id AS DOUBLE) transaction_amount")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "1")
    try:
        plan = enrich.source_average(rows)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_question_over_the_stored_tables(spark, tmp_path):
    tables = {"txn_detail": "id long, data_source string, transaction_amount double, is_fraud int",
              "txn_batch_summary": "data_source string, total_amount double, transaction_count long"}
    rows = {"txn_detail": [(1, "a", 11.0, 1), (2, "a", 10.0, 1), (3, "a", 99.0, 0), (4, None, 99.0, 1), (5, "b", 1.0, 1)],
            "txn_batch_summary": [("a", 20.0, 1), ("a", 0.0, 1), (None, 1.0, 1), ("b", 0.0, 0)]}
    for name, schema in tables.items():
        spark.createDataFrame(rows[name], schema).write.parquet(f"{tmp_path}/{name}.parquet")
    assert [tuple(r) for r in store_reports.query_store(spark, str(tmp_path)).collect()] == [(1, "a", 11.0, 10.0)]
