"""The pipeline's jobs: publish, ingest, backfill, report and export.

Library entry points take explicit locations (``store_root``, ``folder``,
``checkpoint``). The ``(spark, data_dir)`` forms below read the tables of a
data folder and write into a new folder under the cluster's shared folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fraudlens.operators import aggregates as agg
from fraudlens.operators.ids import assign_ids
from fraudlens.operators.partitioning import spread
from fraudlens.operators.sampling import capped_sample
from fraudlens.operators.standardize import encode_messages, standardize_messages, union_feeds
from fraudlens.schemas import BANK_FEED, CARD_FEED, FeedSpec
from fraudlens.sources import files
from fraudlens.sources.messages import read_message_folder, read_message_log, write_message_folder
from fraudlens.sources.store import ParquetStore, detail_columns
from fraudlens.sources.tables import new_work_dir, read_registry, read_table, stream_table, table_path
from fraudlens.streaming.alerts import ALERT_SCHEMA, write_fraud_alerts
from fraudlens.streaming.ingest import drain, ingest
from fraudlens.streaming.totals import write_running_totals
from fraudlens.streaming.waves import WAVE_SCHEMA, write_fraud_waves

SAMPLE_CAP, SAMPLE_FRACTION, SAMPLE_SEED = 1000, 0.1, 42
# Files of the message log that one micro-batch takes.
FILES_PER_BATCH = 100
TOTALS_STREAM_SCHEMA = "is_fraud int, data_source string, transaction_count bigint, total_amount double"
# A message log holds each (topic, partition, offset) once.
MESSAGE_IDENTITY = ["topic", "partition_no", "msg_offset"]


# --- publishing -----------------------------------------------------------

def feed_messages(raw: DataFrame, spec: FeedSpec, *, sample: bool = True, cap: int = SAMPLE_CAP,
                  fraction: float = SAMPLE_FRACTION, seed: int = SAMPLE_SEED) -> DataFrame:
    """A feed's rows (sampled by the capped rule, or whole) as tagged JSON messages."""
    rows = capped_sample(raw, cap, fraction, seed) if sample else raw
    return encode_messages(rows, spec.data_source)


def publish_feed(raw: DataFrame, spec: FeedSpec, folder: str, **sample_args) -> DataFrame:
    """Sample, tag and encode a feed and append it to a message folder.

    Returns what was published, not what the folder held before.
    """
    messages = feed_messages(raw, spec, **sample_args)
    write_message_folder(messages, folder)
    return messages


def _publish(spark: SparkSession, data_dir: str, spec: FeedSpec) -> DataFrame:
    folder = new_work_dir(spark, f"messages-{spec.data_source}")
    publish_feed(read_table(spark, data_dir, spec.feed_table), spec, folder)
    return spark.read.text(folder)


def publish_card_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a capped, seeded sample of the card extract as JSON messages."""
    return _publish(spark, data_dir, CARD_FEED)


def publish_bank_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a capped, seeded sample of the bank extract as JSON messages."""
    return _publish(spark, data_dir, BANK_FEED)


def wire_round_trip_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both whole extracts through the message format and back, then summarised."""
    msgs = union_feeds(*[
        feed_messages(spread(read_table(spark, data_dir, s.feed_table)), s, sample=False)
        for s in (CARD_FEED, BANK_FEED)
    ])
    return agg.fraud_summary(standardize_messages(msgs, keep=()))


# --- ingest -----------------------------------------------------------------

def ingest_log(messages: DataFrame, store_root: str, checkpoint: str, *, reset: bool = False,
               **kwargs) -> ParquetStore:
    """Drain a streaming message frame into the store at ``store_root``."""
    store = ParquetStore(messages.sparkSession, store_root)
    if reset:
        store.reset()
    drain(ingest(messages, store, checkpoint, **kwargs))
    return store


def _ingest_message_log(spark: SparkSession, data_dir: str) -> ParquetStore:
    work = new_work_dir(spark, "ingest")
    stream = read_message_log(spark, table_path(data_dir, "message_log"), streaming=True,
                              max_files_per_trigger=FILES_PER_BATCH)
    return ingest_log(stream, f"{work}/store", f"{work}/checkpoint", reset=True)


def ingest_message_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drain the message log into a new store; return its detail table."""
    return _ingest_message_log(spark, data_dir).detail()


def ingest_batch_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drain the message log into a new store; return its per-batch summaries."""
    return _ingest_message_log(spark, data_dir).summary()


def backfill(messages: DataFrame, store: ParquetStore) -> DataFrame:
    """Rebuild the store's detail and summary tables from a whole (batch) message log.

    Every message becomes one row, republished copies included. Ids run from
    1; both tables are replaced, so running again gives the same rows.
    """
    rows = standardize_messages(messages, keep=MESSAGE_IDENTITY).persist()
    try:
        n = rows.count()
        ids = assign_ids(rows, 0, MESSAGE_IDENTITY, unique_order=True)
        now = F.lit(dt.datetime.now(dt.timezone.utc)).cast("timestamp")
        summary = agg.batch_summary(rows, None).withColumns(
            {"batch_id": F.lit(0).cast("long"), "processed_timestamp": now})
        summary = assign_ids(summary, 0, ["is_fraud", "data_source"], unique_order=True)
        store.replace(detail_columns(ids), summary, n, summary.count())
    finally:
        rows.unpersist()
    return store.detail()


def _backfilled_store(spark: SparkSession, data_dir: str) -> ParquetStore:
    store = ParquetStore(spark, f"{new_work_dir(spark, 'backfill')}/store")
    store.reset()
    backfill(spread(read_table(spark, data_dir, "message_log")), store)
    return store


def backfill_from_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace a store's tables from the whole message log; return the detail table."""
    return _backfilled_store(spark, data_dir).detail()


def backfill_batch_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace a store's tables from the whole message log; return the summary table."""
    return _backfilled_store(spark, data_dir).summary()


def assign_store_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardised messages numbered after the largest stored id."""
    last = read_table(spark, data_dir, "txn_detail").agg(F.max("id")).first()[0] or 0
    rows = standardize_messages(spread(read_table(spark, data_dir, "message_log")), keep=MESSAGE_IDENTITY)
    ids = assign_ids(rows, int(last), MESSAGE_IDENTITY, unique_order=True)
    return ids.select("id", "partition_no", "msg_offset", "transaction_time", "transaction_amount",
                      "is_fraud", "data_source")


def ingest_and_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily run: reset the store, publish both feeds, drain, summarise."""
    work = new_work_dir(spark, "daily-run")
    folder = f"{work}/messages"
    for spec in (CARD_FEED, BANK_FEED):
        write_message_folder(feed_messages(read_table(spark, data_dir, spec.feed_table), spec), folder)
    stream = read_message_folder(spark, folder, streaming=True)
    store = ingest_log(stream, f"{work}/store", f"{work}/checkpoint", reset=True)
    return agg.fraud_summary(store.detail())


def train_message_scorer(messages: DataFrame, seed: int = SAMPLE_SEED):
    """Fit the card and bank models on the labelled messages of a log."""
    from fraudlens.operators.models import (SCORE_INPUTS, bank_features, bank_view, card_features,
                                            card_view, message_scorer, train_scorer)
    from fraudlens.operators.standardize import parse_messages
    from fraudlens.schemas import STANDARDIZE_COLUMNS

    # Unlabelled rows are left out below; a mistyped feature is already NULL.
    env = parse_messages(messages, sorted({*STANDARDIZE_COLUMNS, *SCORE_INPUTS}), keep=(), flags=()).persist()
    card, card_cols = card_features(card_view(env.where(
        (F.col("data_source") == CARD_FEED.data_source) & F.col("Class").isNotNull())))
    bank, bank_cols = bank_features(bank_view(env.where(
        (F.col("data_source") == BANK_FEED.data_source) & F.col("isFraud").isNotNull())))
    # A source without labelled messages gets no model, and NULL scores.
    card_model = None if card.isEmpty() else train_scorer(card, card_cols, "Class", seed=seed)
    bank_model = None if bank.isEmpty() else train_scorer(bank, bank_cols, "isFraud", seed=seed)
    env.unpersist()
    return message_scorer(card_model, bank_model, CARD_FEED.data_source, BANK_FEED.data_source)


def _scored_store(spark: SparkSession, data_dir: str) -> ParquetStore:
    from fraudlens.operators.models import SCORE_INPUTS

    log = spread(read_table(spark, data_dir, "message_log"))
    scorer = train_message_scorer(log)
    work = new_work_dir(spark, "scored-ingest")
    stream = read_message_log(spark, table_path(data_dir, "message_log"), streaming=True)
    return ingest_log(stream, f"{work}/store", f"{work}/checkpoint", reset=True,
                      scorer=scorer, score_inputs=SCORE_INPUTS)


def score_batch_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the message log with a fraud score on every row; return the
    summaries, whose ``avg_fraud_score`` is the mean per batch, label and source.

    The scores come from card and bank models fitted on the log's own labels.
    """
    return _scored_store(spark, data_dir).summary()


def stream_running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running totals per label and source over the message log as a stream."""
    work = new_work_dir(spark, "running-totals")
    # Totals exist, empty, before the first micro-batch replaces them.
    spark.createDataFrame([], TOTALS_STREAM_SCHEMA).write.parquet(f"{work}/totals")
    stream = read_message_log(spark, table_path(data_dir, "message_log"), streaming=True)
    drain(write_running_totals(stream, f"{work}/totals", f"{work}/checkpoint"))
    return spark.read.parquet(f"{work}/totals")


def stream_fraud_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One alert per fraudulent transaction of the message log, raised as its messages stream in."""
    work = new_work_dir(spark, "alerts")
    stream = read_message_log(spark, table_path(data_dir, "message_log"), streaming=True,
                              max_files_per_trigger=FILES_PER_BATCH)
    drain(write_fraud_alerts(stream, f"{work}/alerts", f"{work}/checkpoint"))
    return spark.read.schema(ALERT_SCHEMA).parquet(f"{work}/alerts")


def stream_fraud_waves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each source's fraudulent messages in waves, kept up to date while the message log streams in."""
    work = new_work_dir(spark, "waves")
    # The table exists, empty, before the first micro-batch replaces it.
    spark.createDataFrame([], WAVE_SCHEMA).write.parquet(f"{work}/waves")
    drain(write_fraud_waves(stream_table(spark, data_dir, "message_log"), f"{work}/waves", f"{work}/checkpoint"))
    return spark.read.parquet(f"{work}/waves")


def split_by_source(messages: DataFrame, tags: list[str], root: str, checkpoint: str) -> dict[str | None, str]:
    """Drain a message stream into one table per source tag and one for all other rows.

    Returns each table's folder by tag, the leftover table's under None. The
    stream is read and decoded once; each micro-batch is written in one go,
    partitioned by table. Its rows have a partition of their own in each table,
    so a batch that is repeated after a failure replaces them.
    """
    spark = messages.sparkSession
    rows = standardize_messages(messages)
    tables = {tag: f"{root}/table={i}" for i, tag in enumerate([None, *tags])}
    # Tags count from 1; whatever has none of them goes to table 0.
    table = F.coalesce(F.array_position(F.array(*map(F.lit, tags)).cast("array<string>"), F.col("data_source")), F.lit(0))

    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumns({"table": table, "batch": F.lit(batch_id)}).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("table", "batch").parquet(root))

    for path in tables.values():
        spark.createDataFrame([], rows.schema).write.mode("overwrite").parquet(f"{path}/batch=-1")
    drain(rows.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
          .trigger(availableNow=True).start())
    return tables


def split_stream_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed each registered source's transactions to a table of its own, the rest to a leftover table."""
    work = new_work_dir(spark, "split")
    # The registry is configuration with one row per source.
    tags = [r[0] for r in read_registry(spark, data_dir).select("data_source").dropna().distinct().collect()]
    stream = read_message_log(spark, table_path(data_dir, "message_log"), streaming=True)
    out = None
    for tag, path in split_by_source(stream, tags, f"{work}/tables", f"{work}/checkpoint").items():
        table = spark.read.parquet(path).select(
            F.lit(tag).cast("string").alias("destination"), "partition_no", "msg_offset", "transaction_time",
            "transaction_amount", "is_fraud", "data_source")
        out = table if out is None else out.union(table)
    return out


def stream_console_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Print the canonical rows of each micro-batch while draining the log."""
    from fraudlens.streaming.ingest import console_preview, standardize_stream

    work = new_work_dir(spark, "console")
    stream = read_message_log(spark, table_path(data_dir, "message_log"), streaming=True)
    drain(console_preview(standardize_stream(stream), f"{work}/checkpoint"))
    return standardize_messages(read_table(spark, data_dir, "message_log"))


# --- reports ----------------------------------------------------------------

REPORT_TABLES = ("fraud_summary", "headline_stats", "class_counts", "median_amount_by_class",
                 "amount_box_stats", "source_share", "avg_amount_by_source_label")


def report_tables(tx: DataFrame, totals: DataFrame | None = None) -> dict[str, DataFrame]:
    """The daily report's figures, one DataFrame each.

    Counts, sums and means come from one small aggregate (``totals``, computed
    if not given); only the quantiles read the transactions again.
    """
    totals = agg.label_totals(tx) if totals is None else totals
    return {
        "fraud_summary": agg.summary_of(totals),
        "headline_stats": agg.headline_of(totals),
        "class_counts": agg.class_counts_of(totals),
        "median_amount_by_class": agg.median_by_class(tx, totals),
        "amount_box_stats": agg.amount_box_stats(tx),
        "source_share": agg.source_share_of(totals),
        "avg_amount_by_source_label": agg.averages_of(totals),
    }


def daily_report(tx: DataFrame, out_dir: str, run_date: dt.date) -> DataFrame:
    """Save the report tables under ``run_date`` and return the fraud summary."""
    totals = agg.label_totals(tx).persist()
    try:
        paths = files.write_report_tables(report_tables(tx, totals), out_dir, run_date)
    finally:
        totals.unpersist()
    return tx.sparkSession.read.parquet(paths["fraud_summary"])


def daily_fraud_report(spark: SparkSession, data_dir: str, run_date: dt.date | None = None) -> DataFrame:
    """The report job over the stored detail table, saved under today's date."""
    day = run_date or dt.datetime.now(dt.timezone.utc).date()
    out = new_work_dir(spark, "reports")
    return daily_report(read_table(spark, data_dir, "txn_detail"), out, day)


TOTALS_SCHEMA = T.StructType([
    T.StructField("is_fraud", T.IntegerType()), T.StructField("data_source", T.StringType()),
    T.StructField("count", T.LongType()), T.StructField("total_amount", T.DoubleType()),
])


def export_totals(tx: DataFrame, out_dir: str, run_date: dt.date) -> DataFrame:
    """Write row count and amount per label and source as dated TSV; return it read back."""
    path = files.export_tsv(agg.fraud_totals(tx), out_dir, run_date)
    return files.read_tsv(tx.sparkSession, path, TOTALS_SCHEMA)


def export_fraud_totals(spark: SparkSession, data_dir: str, run_date: dt.date | None = None) -> DataFrame:
    """End-of-run export of the stored detail table's totals."""
    day = run_date or dt.datetime.now(dt.timezone.utc).date()
    return export_totals(read_table(spark, data_dir, "txn_detail"), new_work_dir(spark, "exports"), day)


JOBS = (
    "publish_card_feed",
    "publish_bank_feed",
    "wire_round_trip_summary",
    "ingest_message_stream",
    "ingest_batch_summaries",
    "backfill_from_messages",
    "backfill_batch_summaries",
    "assign_store_ids",
    "ingest_and_report",
    "stream_running_totals",
    "split_stream_by_source",
    "stream_fraud_alerts",
    "stream_fraud_waves",
    "stream_console_preview",
    "daily_fraud_report",
    "export_fraud_totals",
    "score_batch_summaries",
)
