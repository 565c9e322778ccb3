"""Jobs over the landed message log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fraudlens.operators import audits
from fraudlens.operators.aggregates import fraud_summary
from fraudlens.operators.partitioning import spread
from fraudlens.operators.standardize import parse_messages as parse
from fraudlens.operators.standardize import standardize_messages as standardize
from fraudlens.sources.tables import new_work_dir, read_table

MESSAGE_LOG = "message_log"


def message_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The message log, spread over the cluster's cores for decoding."""
    return spread(read_table(spark, data_dir, MESSAGE_LOG))


def parse_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every message decoded into the card and bank envelope, corrupt ones marked."""
    return parse(message_log(spark, data_dir))


def standardize_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every message as one canonical transaction."""
    return standardize(message_log(spark, data_dir))


def message_fraud_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud summary by label and source straight from the message log."""
    return fraud_summary(standardize(message_log(spark, data_dir), keep=()))


def quarantine(messages: DataFrame, out_path: str) -> DataFrame:
    """Write the messages that could not be read cleanly, with the reason, to
    their own Parquet folder, apart from the stored transactions; return them."""
    audits.quarantine_bad_messages(messages).write.mode("append").parquet(out_path)
    return messages.sparkSession.read.parquet(out_path)


def quarantine_bad_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages that could not be read cleanly, written to a quarantine folder."""
    return quarantine(message_log(spark, data_dir), f"{new_work_dir(spark, 'quarantine')}/messages")


def replayed_message_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payloads published more than once."""
    return audits.replayed_message_audit(message_log(spark, data_dir))


def message_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """JSON keys per source and how their values are written."""
    return audits.message_field_profile(message_log(spark, data_dir))


JOBS = (
    "parse_messages",
    "standardize_messages",
    "message_fraud_summary",
    "quarantine_bad_messages",
    "replayed_message_audit",
    "message_field_profile",
)
