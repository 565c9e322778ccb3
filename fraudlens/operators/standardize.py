"""From raw feeds and JSON messages to the canonical transaction schema.

The canonical transaction has five columns: ``transaction_time`` (seconds for
card rows, hours for bank rows; never compared across sources),
``transaction_amount``, ``is_fraud``, ``data_source`` and
``processed_timestamp``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraudlens.functions.columns import unify_amount, unify_label, unify_time
from fraudlens.functions.json_codec import bare_nan, decode_envelope, encode_json
from fraudlens.schemas import ENVELOPE, ENVELOPE_BY_COLUMN, STANDARDIZE_COLUMNS, FeedSpec

MESSAGE_KEYS = ["partition_no", "msg_offset"]


def tag_source(df: DataFrame, tag: str) -> DataFrame:
    """Add a constant ``data_source`` column."""
    return df.withColumn("data_source", F.lit(tag))


def decode_payload(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """The message payload as text, plus any identity columns to keep."""
    return df.select(*keep, F.col("value").cast("string").alias("value"))


def encode_messages(df: DataFrame, tag: str | None = None) -> DataFrame:
    """One flat JSON object per row under the row's own column names.

    NULL columns are left out; ``data_source`` is added when ``tag`` is given.
    """
    if tag is not None:
        df = tag_source(df, tag)
    numbers = [f.name for f in df.schema.fields if f.dataType.typeName() in ("double", "float")]
    return df.select(bare_nan(encode_json(*[F.col(c) for c in df.columns]), numbers).alias("value"))


def parse_messages(
    messages: DataFrame,
    columns: Sequence[str] | None = None,
    keep: Sequence[str] = MESSAGE_KEYS,
    flags: Sequence[str] = ("is_corrupt",),
) -> DataFrame:
    """Decode each message into envelope columns plus ``is_corrupt``.

    ``columns`` narrows the envelope to the columns a caller needs, so the
    JSON parser skips everything else. ``keep`` columns of the message log
    are carried through; ``flags`` picks ``is_corrupt`` and ``is_malformed``.
    """
    fields = ENVELOPE if columns is None else [ENVELOPE_BY_COLUMN[c] for c in columns]
    decoded = decode_envelope(messages, F.col("value").cast("string"), fields, keep=keep)
    return decoded.select(*keep, *[f.column for f in fields], *flags)


def canonical_columns(processed_at: Column | None = None) -> list[Column]:
    """The canonical projection of an envelope frame."""
    ts = F.current_timestamp() if processed_at is None else processed_at
    return [
        unify_time(),
        unify_amount(),
        unify_label(),
        F.col("data_source"),
        ts.cast("timestamp").alias("processed_timestamp"),
    ]


def standardize(envelope: DataFrame, processed_at: Column | None = None,
                keep: Sequence[str] = ()) -> DataFrame:
    """Canonical transactions from an envelope frame.

    Card fields win over bank fields even when zero; a missing amount or time
    is 0.0 and a missing label 0, so the three numeric columns are never NULL.
    """
    return envelope.select(*keep, *canonical_columns(processed_at))


def standardize_messages(messages: DataFrame, processed_at: Column | None = None,
                         keep: Sequence[str] = MESSAGE_KEYS) -> DataFrame:
    """Canonical transactions straight from a message log, one per message."""
    env = parse_messages(messages, STANDARDIZE_COLUMNS, keep=keep)
    return standardize(env, processed_at, keep=keep)


def resolve_column(df: DataFrame, *candidates: str | None) -> str | None:
    """The first candidate that names a column of ``df`` exactly."""
    names = set(df.columns)
    for c in candidates:
        if c is not None and c in names:
            return c
    return None


def standardize_feed(raw: DataFrame, spec: FeedSpec, keep: Sequence[str] = ("source_key",)) -> DataFrame:
    """Batch form of standardisation for one raw feed.

    Renames the feed's time, amount and label columns and adds its tag. No
    defaults are filled in, so NULLs survive.
    """
    amount = resolve_column(raw, spec.amount_column, spec.amount_alias)
    missing = [n for n, c in (("time", spec.time_column), ("label", spec.label_column))
               if c not in raw.columns]
    if amount is None or missing:
        raise ValueError(f"feed {spec.data_source!r} lacks columns: {missing or ['amount']}")
    keep_cols = [F.col(c) for c in keep if c in raw.columns]
    return raw.select(
        F.lit(spec.data_source).alias("data_source"),
        *keep_cols,
        F.col(spec.time_column).cast("double").alias("transaction_time"),
        F.col(amount).cast("double").alias("transaction_amount"),
        F.col(spec.label_column).cast("int").alias("is_fraud"),
    )


def union_feeds(*frames: DataFrame) -> DataFrame:
    """Stack standardised feeds by column name, keeping duplicates."""
    if not frames:
        raise ValueError("no feeds to stack")
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def filter_source(tx: DataFrame, tag: str) -> DataFrame:
    """Rows of one source, compared exactly."""
    return tx.where(F.col("data_source") == F.lit(tag))
