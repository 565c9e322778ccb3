"""The ingest stream: batching, restarts, replays and empty batches."""

import os
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from fraudlens.operators.standardize import standardize_messages
from fraudlens.sources.messages import read_message_log
from fraudlens.sources.store import ParquetStore
from fraudlens.streaming.ingest import BatchWriter, drain, ingest, run_id_for, standardize_stream
from fraudlens.streaming.totals import write_running_totals

from .conftest import data_dir

CONTENT = ["transaction_time", "transaction_amount", "is_fraud", "data_source"]


@pytest.fixture
def landed(scratch):
    """The small message log split into three files, plus an empty fourth."""
    table = pq.read_table(os.path.join(data_dir("sf0.001"), "message_log.parquet"))
    folder = os.path.join(scratch, "messages")
    os.makedirs(folder)
    n = table.num_rows
    cuts = [0, n // 3, 2 * n // 3, n]
    for i in range(3):
        pq.write_table(table.slice(cuts[i], cuts[i + 1] - cuts[i]), os.path.join(folder, f"part-{i}.parquet"))
    pq.write_table(table.slice(0, 0), os.path.join(folder, "part-3.parquet"))
    return folder, table


def _content(df):
    return Counter(tuple(r) for r in df.select(*CONTENT).collect())


def _stream(spark, folder):
    return read_message_log(spark, folder, streaming=True, max_files_per_trigger=1)


def test_stream_equals_batch_and_restarts_are_exact(spark, scratch, landed):
    folder, table = landed
    store = ParquetStore(spark, os.path.join(scratch, "store"))
    store.reset()
    ckpt = os.path.join(scratch, "ckpt")
    drain(ingest(_stream(spark, folder), store, ckpt))

    expected = _content(standardize_messages(read_message_log(spark, folder)))
    detail = store.detail()
    assert _content(detail) == expected
    ids = [r.id for r in detail.collect()]
    assert sorted(ids) == list(range(1, len(ids) + 1))
    assert store.ledger().count() == 3  # the empty file wrote nothing

    summary = store.summary()
    assert summary.where("transaction_count = 0").count() == 0
    assert summary.groupBy("batch_id", "is_fraud", "data_source").count().where("count > 1").count() == 0
    per_group = {(r.is_fraud, r.data_source): (r.c, r.s) for r in summary.groupBy("is_fraud", "data_source")
                 .agg(F.sum("transaction_count").alias("c"), F.sum("total_amount").alias("s")).collect()}
    want = {(r.is_fraud, r.data_source): (r.c, r.s) for r in detail.groupBy("is_fraud", "data_source")
            .agg(F.count(F.lit(1)).alias("c"), F.sum("transaction_amount").alias("s")).collect()}
    assert per_group.keys() == want.keys()
    for k, (c, s) in want.items():
        assert per_group[k][0] == c and per_group[k][1] == pytest.approx(s)

    # A restart without new input changes nothing.
    drain(ingest(_stream(spark, folder), store, ckpt))
    assert _content(store.detail()) == expected and store.ledger().count() == 3

    # A restart after one more file adds exactly that file's messages.
    pq.write_table(table.slice(0, 5), os.path.join(folder, "part-4.parquet"))
    drain(ingest(_stream(spark, folder), store, ckpt))
    extra = _content(standardize_messages(read_message_log(spark, folder, file_name="part-4.parquet")))
    assert _content(store.detail()) == expected + extra
    ids = [r.id for r in store.detail().collect()]
    assert len(set(ids)) == len(ids)


class Crash(RuntimeError):
    pass


def test_failure_between_detail_and_summary_is_repaired(spark, scratch, landed):
    folder, _ = landed
    store = ParquetStore(spark, os.path.join(scratch, "store"))
    store.reset()
    ckpt = os.path.join(scratch, "ckpt")
    run = run_id_for(spark, ckpt)

    def crash_on_second(batch_id):
        if batch_id == 1:
            raise Crash("stopped after the detail write")

    writer = BatchWriter(store, run, on_detail_written=crash_on_second)
    q = (standardize_stream(_stream(spark, folder)).writeStream.foreachBatch(writer)
         .option("checkpointLocation", f"{ckpt}/store").trigger(availableNow=True).start())
    with pytest.raises(Exception):
        drain(q)
    # Batch 1's detail rows are on disk but not visible, and no summary was written.
    assert store.ledger().count() == 1
    drain(ingest(_stream(spark, folder), store, ckpt))
    expected = _content(standardize_messages(read_message_log(spark, folder)))
    assert _content(store.detail()) == expected
    assert store.summary().agg(F.sum("transaction_count")).first()[0] == sum(expected.values())


def test_running_totals_survive_restart(spark, scratch, landed):
    folder, table = landed
    out, ckpt = os.path.join(scratch, "totals"), os.path.join(scratch, "ckpt")
    drain(write_running_totals(_stream(spark, folder), out, ckpt))
    drain(write_running_totals(_stream(spark, folder), out, ckpt))
    pq.write_table(table.slice(0, 7), os.path.join(folder, "part-4.parquet"))
    drain(write_running_totals(_stream(spark, folder), out, ckpt))
    batch = standardize_messages(read_message_log(spark, folder)).groupBy("is_fraud", "data_source").agg(
        F.count(F.lit(1)).alias("c"), F.sum("transaction_amount").alias("s"))
    want = {(r.is_fraud, r.data_source): (r.c, r.s) for r in batch.collect()}
    got = {(r.is_fraud, r.data_source): (r.transaction_count, r.total_amount)
           for r in spark.read.parquet(out).collect()}
    assert got.keys() == want.keys()
    for k, (c, s) in want.items():
        assert got[k][0] == c and got[k][1] == pytest.approx(s)


def test_fan_out_feeds_every_sink_from_one_read(spark, scratch, landed):
    from fraudlens.streaming.ingest import fan_out

    folder, _ = landed
    seen = {"a": 0, "b": 0}

    def counter(name):
        def handle(df, batch_id):
            seen[name] += df.count()
        return handle

    query = fan_out(standardize_stream(_stream(spark, folder)), [counter("a"), counter("b")],
                    os.path.join(scratch, "ckpt"))
    drain(query)
    n = read_message_log(spark, folder).count()
    assert seen == {"a": n, "b": n}
    assert sum(p["numInputRows"] for p in query.recentProgress) == n


def test_split_tables_survive_a_failure(spark, scratch, landed, monkeypatch):
    from pyspark.sql import DataFrameWriter

    from fraudlens.plans.pipeline import split_by_source

    folder, _ = landed
    root, ckpt = os.path.join(scratch, "tables"), os.path.join(scratch, "ckpt")
    write, calls = DataFrameWriter.parquet, []

    def fail_after_second_batch(self, path, *args, **kwargs):
        write(self, path, *args, **kwargs)
        calls.append(path)
        if calls.count(root) == 2:
            raise Crash("stopped after the write, before the batch was recorded")

    monkeypatch.setattr(DataFrameWriter, "parquet", fail_after_second_batch)
    with pytest.raises(Exception):
        split_by_source(_stream(spark, folder), ["bank_sim", "none"], root, ckpt)
    monkeypatch.undo()
    tables = split_by_source(_stream(spark, folder), ["bank_sim", "none"], root, ckpt)
    every = standardize_messages(read_message_log(spark, folder))
    for tag, rows in (("bank_sim", every.where("data_source = 'bank_sim'")), ("none", every.limit(0)),
                      (None, every.where("data_source IS NULL OR data_source <> 'bank_sim'"))):
        assert _content(spark.read.parquet(tables[tag])) == _content(rows)


def test_console_rows_come_from_the_ingest_query(spark, scratch, landed, capsys):
    folder, _ = landed
    store = ParquetStore(spark, os.path.join(scratch, "store"))
    store.reset()
    drain(ingest(_stream(spark, folder), store, os.path.join(scratch, "ckpt"), console=True))
    assert "Batch 0" in capsys.readouterr().out and not spark.streams.active
    assert store.detail().count() == read_message_log(spark, folder).count()


def test_queries_leave_the_sessions_views_alone(spark):
    from fraudlens.sources.store import query_tables

    spark.range(3).createOrReplaceTempView("transactions")
    found = query_tables(spark.range(5), spark.range(7), "SELECT count(*) FROM transactions, transaction_summary")
    assert found.first()[0] == 35 and spark.table("transactions").count() == 3
    spark.catalog.dropTempView("transactions")
    assert not spark.catalog.tableExists("transaction_summary")


def test_query_store_sql(spark, scratch, landed):
    from fraudlens.sources.store import query_store

    folder, _ = landed
    store = ParquetStore(spark, os.path.join(scratch, "store"))
    store.reset()
    drain(ingest(_stream(spark, folder), store, os.path.join(scratch, "ckpt")))
    got = query_store(store, "SELECT count(*) AS n FROM transactions WHERE is_fraud = 0").first().n
    assert got == store.detail().where("is_fraud = 0").count()


def test_scored_ingest_stores_scores_and_batch_means(spark, scratch, landed):
    folder, _ = landed
    store = ParquetStore(spark, os.path.join(scratch, "store"))
    store.reset()

    def scorer(rows):
        # A simple score for the test: larger amounts score higher.
        return rows.withColumn("fraud_score", F.col("transaction_amount") / (F.col("transaction_amount") + 100.0))

    drain(ingest(_stream(spark, folder), store, os.path.join(scratch, "ckpt"), scorer=scorer))
    detail = store.detail(with_batch=True)
    assert detail.where("fraud_score IS NULL").count() == 0
    means = {(r._batch, r.is_fraud, r.data_source): r.m for r in detail.groupBy("_batch", "is_fraud", "data_source")
             .agg(F.avg("fraud_score").alias("m")).collect()}
    summary = {(r.batch_id, r.is_fraud, r.data_source): r.avg_fraud_score for r in store.summary().collect()}
    assert summary.keys() == means.keys()
    for k, m in means.items():
        assert summary[k] == pytest.approx(m)


def test_await_any_returns_when_a_stream_ends(spark, scratch, landed):
    from fraudlens.streaming.ingest import await_any, fan_out

    folder, _ = landed
    spark.streams.resetTerminated()
    queries = [fan_out(standardize_stream(_stream(spark, folder)), [lambda df, i: None], os.path.join(scratch, name))
               for name in ("one", "two")]
    await_any(spark, timeout_s=300)
    for query in queries:
        drain(query)
    assert not any(query.isActive for query in queries)
