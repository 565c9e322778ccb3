"""Schemas shared by every job: feed layouts, the JSON envelope, the canonical
transaction and the two stored tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# Tags that the two known feeds put in ``data_source``.
CARD_TAG = "kaggle_fraud"
BANK_TAG = "bank_sim"

# Display names for the fraud label.
LABEL_NAMES = {0: "Non-Fraud", 1: "Fraud"}

CARD_COMPONENTS = [f"V{i}" for i in range(1, 29)]

CARD_FEED_SCHEMA = T.StructType(
    [T.StructField("source_key", T.LongType()), T.StructField("Time", T.DoubleType())]
    + [T.StructField(c, T.DoubleType()) for c in CARD_COMPONENTS]
    + [T.StructField("Amount", T.DoubleType()), T.StructField("Class", T.IntegerType())]
)

BANK_FEED_SCHEMA = T.StructType(
    [
        T.StructField("source_key", T.LongType()),
        T.StructField("step", T.IntegerType()),
        T.StructField("type", T.StringType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("nameOrig", T.StringType()),
        T.StructField("oldbalanceOrg", T.DoubleType()),
        T.StructField("newbalanceOrig", T.DoubleType()),
        T.StructField("nameDest", T.StringType()),
        T.StructField("oldbalanceDest", T.DoubleType()),
        T.StructField("newbalanceDest", T.DoubleType()),
        T.StructField("isFraud", T.IntegerType()),
        T.StructField("isFlaggedFraud", T.IntegerType()),
    ]
)


@dataclass(frozen=True)
class EnvelopeField:
    """One field of the JSON message envelope.

    ``key`` is the JSON key (matched case-sensitively), ``column`` the output
    column, and ``kind`` one of ``double``, ``int`` or ``string``.
    """

    key: str
    column: str
    kind: str


# The union of card and bank message fields, in output order. The card amount
# (key ``Amount``) and the bank amount (key ``amount``, or ``bank_amount`` as
# an accepted second name) get distinct column names because Spark resolves
# column names case-insensitively.
ENVELOPE = (
    [EnvelopeField("Time", "Time", "double")]
    + [EnvelopeField(c, c, "double") for c in CARD_COMPONENTS]
    + [
        EnvelopeField("Amount", "card_amount", "double"),
        EnvelopeField("Class", "Class", "int"),
        EnvelopeField("step", "step", "int"),
        EnvelopeField("type", "type", "string"),
        EnvelopeField("amount", "bank_amount", "double"),
        EnvelopeField("bank_amount", "bank_amount_alias", "double"),
        EnvelopeField("nameOrig", "nameOrig", "string"),
        EnvelopeField("oldbalanceOrg", "oldbalanceOrg", "double"),
        EnvelopeField("newbalanceOrig", "newbalanceOrig", "double"),
        EnvelopeField("nameDest", "nameDest", "string"),
        EnvelopeField("oldbalanceDest", "oldbalanceDest", "double"),
        EnvelopeField("newbalanceDest", "newbalanceDest", "double"),
        EnvelopeField("isFraud", "isFraud", "int"),
        EnvelopeField("isFlaggedFraud", "isFlaggedFraud", "int"),
        EnvelopeField("data_source", "data_source", "string"),
    ]
)

ENVELOPE_BY_COLUMN = {f.column: f for f in ENVELOPE}

# Envelope columns that standardisation reads, in order of precedence.
AMOUNT_COLUMNS = ["card_amount", "bank_amount", "bank_amount_alias"]
LABEL_COLUMNS = ["Class", "isFraud"]
TIME_COLUMNS = ["Time", "step"]
STANDARDIZE_COLUMNS = AMOUNT_COLUMNS + LABEL_COLUMNS + TIME_COLUMNS + ["data_source"]

# Columns of a landed message log; a Kafka source is renamed to these.
MESSAGE_LOG_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition_no", T.IntegerType()),
        T.StructField("msg_offset", T.LongType()),
        T.StructField("publish_ts", T.TimestampType()),
        T.StructField("ts_type", T.IntegerType()),
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
    ]
)

CANONICAL_COLUMNS = [
    "transaction_time",
    "transaction_amount",
    "is_fraud",
    "data_source",
    "processed_timestamp",
]

DETAIL_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("transaction_time", T.DoubleType()),
        T.StructField("transaction_amount", T.DoubleType()),
        T.StructField("is_fraud", T.IntegerType()),
        T.StructField("data_source", T.StringType()),
        T.StructField("processed_timestamp", T.TimestampType()),
        T.StructField("processed_hour", T.IntegerType()),
        T.StructField("processed_day", T.IntegerType()),
        T.StructField("avg_amount_by_source", T.DoubleType()),
        T.StructField("amount_to_avg_ratio", T.DoubleType()),
        T.StructField("fraud_score", T.DoubleType()),
    ]
)

SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("is_fraud", T.IntegerType()),
        T.StructField("data_source", T.StringType()),
        T.StructField("total_amount", T.DoubleType()),
        T.StructField("transaction_count", T.LongType()),
        T.StructField("avg_fraud_score", T.DoubleType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("processed_timestamp", T.TimestampType()),
    ]
)

FEED_REGISTRY_SCHEMA = T.StructType(
    [
        T.StructField("data_source", T.StringType()),
        T.StructField("feed_table", T.StringType()),
        T.StructField("time_column", T.StringType()),
        T.StructField("time_unit", T.StringType()),
        T.StructField("amount_column", T.StringType()),
        T.StructField("amount_alias", T.StringType()),
        T.StructField("label_column", T.StringType()),
        T.StructField("flag_column", T.StringType()),
    ]
)


@dataclass(frozen=True)
class FeedSpec:
    """How one raw feed maps onto the canonical columns."""

    data_source: str
    feed_table: str | None
    time_column: str
    time_unit: str
    amount_column: str
    amount_alias: str | None
    label_column: str
    flag_column: str | None = None


# The two known feeds, for callers without a registry table.
CARD_FEED = FeedSpec(CARD_TAG, "card_feed", "Time", "second", "Amount", None, "Class")
BANK_FEED = FeedSpec(
    BANK_TAG, "bank_feed", "step", "hour", "amount", "bank_amount", "isFraud", "isFlaggedFraud"
)
