"""Sources: message folders, Kafka options, and the store's visibility rule."""

import os

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fraudlens.plans.pipeline import backfill
from fraudlens.sources.files import read_feed_csv
from fraudlens.sources.messages import kafka_options, read_kafka, read_message_folder, write_message_folder
from fraudlens.sources.store import ParquetStore

from .conftest import data_dir


def test_kafka_options_subscribe_from_earliest():
    opts = kafka_options("broker:9092", "payments", maxOffsetsPerTrigger="10000")
    assert opts == {"kafka.bootstrap.servers": "broker:9092", "subscribe": "payments",
                    "startingOffsets": "earliest", "maxOffsetsPerTrigger": "10000"}


def test_kafka_needs_its_connector(spark):
    with pytest.raises(AnalysisException, match="(?i)kafka"):
        read_kafka(spark, kafka_options("localhost:1", "payments"), streaming=False)


def test_message_folder_round_trip(spark, scratch):
    msgs = spark.createDataFrame([('{"a": 1}',), ("{oops",), ('{"b": "x y"}',)], "value string")
    folder = os.path.join(scratch, "m")
    write_message_folder(msgs, folder)
    back = read_message_folder(spark, folder)
    assert back.columns == ["topic", "partition_no", "msg_offset", "publish_ts", "ts_type", "key", "value"]
    assert sorted(r.v for r in back.select(F.col("value").cast("string").alias("v")).collect()) == \
        sorted(r.value for r in msgs.collect())


def test_store_shows_only_committed_batches(spark, scratch):
    store = ParquetStore(spark, os.path.join(scratch, "store"))
    store.reset()
    rows = spark.read.parquet(os.path.join(data_dir("sf0.001"), "txn_detail.parquet"))
    # Detail rows written without their ledger row stay invisible.
    store._write(rows.select(*rows.columns, F.lit("r1").alias("_run"), F.lit(0).cast("long").alias("_batch")),
                 store.detail_path)
    assert store.detail().count() == 0
    summary = spark.read.parquet(os.path.join(data_dir("sf0.001"), "txn_batch_summary.parquet"))
    store.replace(rows, summary, rows.count(), summary.count())
    assert store.detail().count() == rows.count()
    assert store.last_ids("r3", 0) == (rows.count(), summary.count())


@pytest.mark.parametrize("mode", ["static", "dynamic"])
def test_backfill_and_reset_replace_both_tables(spark, scratch, mode):
    log = spark.read.parquet(os.path.join(data_dir("sf0.001"), "message_log.parquet"))
    store = ParquetStore(spark, os.path.join(scratch, "store"))
    before = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", mode)
    try:
        store.reset()
        for _ in range(2):
            backfill(log, store)
            assert store.detail().count() == log.count()
            assert store.summary().agg(F.sum("transaction_count")).first()[0] == log.count()
        store.reset()
        assert store.detail().count() == store.summary().count() == 0
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", before)


def test_standard_csv_reads_back_exactly(spark, scratch):
    path = os.path.join(scratch, "feed.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write('name,n\n"a ""b"" c",1\n"x\\",2\n"p, q",3\n" r ",4\n,5\n')
    rows = read_feed_csv(spark, path, T.StructType().add("name", T.StringType()).add("n", T.IntegerType())).collect()
    assert [r.name for r in rows] == ['a "b" c', "x\\", "p, q", " r ", None]
