"""Checks and transforms over the raw feed extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fraudlens.operators import audits, card_measures, payments, sender_counts
from fraudlens.operators.aggregates import label_rate
from fraudlens.operators.sampling import head_rows
from fraudlens.operators.standardize import standardize_feed, union_feeds
from fraudlens.schemas import CARD_FEED
from fraudlens.sources.tables import feed_specs, new_work_dir, read_registry, read_table

FEED_TABLES = ("card_feed", "bank_feed")
HEAD_ROWS = 50_000


def _stack(frames: list[DataFrame], schema: str) -> DataFrame:
    if not frames:
        raise ValueError("the registry names no feed with a table")
    return union_feeds(*frames).select(*[c.split(" ")[0] for c in schema.split(", ")])


def batch_standardize_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every registered feed renamed to canonical columns, tagged and stacked.

    No defaults are filled in; a registered feed without a table adds nothing.
    """
    specs = feed_specs(read_registry(spark, data_dir))
    frames = [standardize_feed(read_table(spark, data_dir, s.feed_table), s) for s in specs]
    return _stack(frames, "data_source, source_key, transaction_time, transaction_amount, is_fraud")


def profile_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count, column count and column names of each registered feed."""
    specs = feed_specs(read_registry(spark, data_dir))
    frames = []
    for s in specs:
        raw = read_table(spark, data_dir, s.feed_table)
        names = F.array(*[F.lit(c) for c in raw.columns]).cast(T.ArrayType(T.StringType()))
        frames.append(raw.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(s.feed_table).alias("feed_table"), F.lit(s.data_source).alias("data_source"),
            "row_count", F.lit(len(raw.columns)).alias("column_count"), names.alias("column_names"),
        ))
    return union_feeds(*frames)


def feed_fraud_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud rate of each registered feed over all its rows, labelled or not."""
    specs = feed_specs(read_registry(spark, data_dir))
    frames = [
        label_rate(read_table(spark, data_dir, s.feed_table).select(s.label_column), s.label_column)
        .select(F.lit(s.data_source).alias("data_source"), "n", "fraud_count", "fraud_rate_pct")
        for s in specs
    ]
    return union_feeds(*frames)


def card_head_fraud_rate(spark: SparkSession, data_dir: str, limit: int = HEAD_ROWS) -> DataFrame:
    """Fraud rate over the first ``limit`` card rows in source-key order."""
    card = read_table(spark, data_dir, CARD_FEED.feed_table).select("source_key", CARD_FEED.label_column)
    return label_rate(head_rows(card, limit, ["source_key"]), CARD_FEED.label_column)


def fraud_by_transaction_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bank rows, fraud count and rate per normalised transaction type."""
    from fraudlens.operators.aggregates import fraud_by_type

    return fraud_by_type(read_table(spark, data_dir, "bank_feed"))


def top_recipient_share(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The 20 bank recipients with the most rows, with their share of traffic."""
    from fraudlens.operators.aggregates import top_recipients

    return top_recipients(read_table(spark, data_dir, "bank_feed"), k)


def sender_drain_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bank rows that empty the sender's account, per type and fraud label."""
    from fraudlens.operators.aggregates import sender_drain

    return sender_drain(read_table(spark, data_dir, "bank_feed"))


def feed_column_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per column of each raw extract."""
    return union_feeds(*[audits.column_nulls(read_table(spark, data_dir, t), t) for t in FEED_TABLES])


def feed_repeat_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows each raw extract delivers more than once."""
    return union_feeds(*[audits.repeat_audit(read_table(spark, data_dir, t), t) for t in FEED_TABLES])


def late_record_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records of each raw extract that arrived after a record with a later time."""
    def late(feed: str, time: str) -> DataFrame:
        found = audits.late_records(read_table(spark, data_dir, f"{feed}_arrivals"),
                                    read_table(spark, data_dir, f"{feed}_feed"), time)
        return found.select(F.lit(f"{feed}_feed").alias("feed_table"), "*")

    return late("card", "Time").union(late("bank", "step"))


def recipient_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each bank payment with how often, how much and by how many its recipient was paid within 24 hours."""
    return payments.recipient_velocity(read_table(spark, data_dir, "bank_feed"))


def merged_recipient_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """About how many senders paid each bank recipient per week, merged from stored sketches of its days."""
    path = new_work_dir(spark, "sender-sketches")
    sender_counts.day_sketches(read_table(spark, data_dir, "bank_feed")).write.parquet(path)
    return sender_counts.senders_by_period(spark.read.parquet(path), days=7)


def trace_fraud_money(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts that the money of fraudulent bank payments may have reached, and when first."""
    return payments.trace_money(read_table(spark, data_dir, "bank_feed"))


def account_fraud_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """The share of each bank account's received money that stems from fraud, directly or through others."""
    return payments.fraud_exposure(read_table(spark, data_dir, "bank_feed"))


def card_fraud_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each measured column of the card extract goes with fraud."""
    return card_measures.fraud_drivers(read_table(spark, data_dir, "card_feed"))


def card_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How unusual each card transaction is, judged without fraud labels."""
    return card_measures.anomaly_scores(read_table(spark, data_dir, "card_feed"))


JOBS = (
    "account_fraud_exposure",
    "recipient_velocity",
    "merged_recipient_counts",
    "trace_fraud_money",
    "card_fraud_drivers",
    "card_anomaly_scores",
    "late_record_audit",
    "batch_standardize_feeds",
    "profile_feeds",
    "feed_fraud_rate",
    "card_head_fraud_rate",
    "feed_column_nulls",
    "feed_repeat_audit",
    "fraud_by_transaction_type",
    "top_recipient_share",
    "sender_drain_audit",
)
