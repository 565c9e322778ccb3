"""Data-quality audits of feeds, message logs and the store."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fraudlens.functions.json_codec import exceeds_long, parse_field_map, variant_kind
from fraudlens.operators.standardize import parse_messages

CONTENT = ["transaction_time", "transaction_amount", "is_fraud", "data_source"]


def _row_hashes(cols: Sequence[str | Column]) -> tuple[Column, Column]:
    """Two independent 64-bit hashes of a row; NULL differs from every value."""
    values = [F.col(c) if isinstance(c, str) else c for c in cols]
    parts = [F.struct(*values), F.array(*[v.isNull() for v in values])]
    return F.xxhash64(F.lit(1), *parts), F.xxhash64(F.lit("second"), *parts)


def rerun_batch_audit(tx: DataFrame, content: Sequence[str] = CONTENT) -> DataFrame:
    """Stored batches whose content repeats an earlier batch.

    A batch is the rows sharing one ``processed_timestamp``; its content is
    the multiset of ``content`` columns. Each batch is reduced to a fingerprint
    (row count and two order-independent sums of 64-bit row hashes), so only
    one small row per batch is compared, never pairs of rows. A batch is
    reported with the earliest earlier batch of equal content.
    """
    h1, h2 = _row_hashes(content)
    batches = tx.groupBy("processed_timestamp").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(h1.cast("decimal(38,0)")).alias("_f1"),
        F.sum(h2.cast("decimal(38,0)")).alias("_f2"),
    )
    same = Window.partitionBy("rows", "_f1", "_f2")
    first = F.min("processed_timestamp").over(same)
    return batches.select(
        "processed_timestamp", "rows", first.alias("original_processed_timestamp")
    ).where(F.col("processed_timestamp") > F.col("original_processed_timestamp"))


def reloaded_rows_by_batch(tx: DataFrame, content: Sequence[str] = CONTENT) -> DataFrame:
    """Per stored batch: rows, and rows whose content already appeared in an
    earlier batch.

    A reload that does not line up with batch boundaries shows as batches
    made wholly (``fully_reloaded``) or partly of earlier content. Copies are
    first collapsed to one row per (content, batch), so a value repeated in a
    third of the table costs one row per batch; each content then needs only
    its first batch, and no two rows are ever paired.
    """
    ts = "processed_timestamp"
    h1, h2 = _row_hashes(list(content))
    keyed = tx.select(ts, h1.alias("_h1"), h2.alias("_h2"), *content)
    per_batch = keyed.groupBy("_h1", "_h2", *content, ts).agg(F.count(F.lit(1)).alias("_c"))
    first = per_batch.groupBy("_h1", "_h2", *content).agg(F.min(ts).alias("_first"))
    on = (per_batch["_h1"] == first["_h1"]) & (per_batch["_h2"] == first["_h2"])
    for c in content:
        on = on & per_batch[c].eqNullSafe(first[c])
    marked = per_batch.join(first, on, "inner").select(
        per_batch[ts].alias(ts), per_batch["_c"].alias("_c"), (per_batch[ts] > first["_first"]).alias("_later"))
    out = marked.groupBy(ts).agg(
        F.sum("_c").cast("long").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("_later"), F.col("_c"))), F.lit(0)).cast("long").alias("reloaded_rows"),
    )
    return out.select(ts, "rows", "reloaded_rows", (F.col("rows") == F.col("reloaded_rows")).alias("fully_reloaded"))


def replayed_message_audit(messages: DataFrame) -> DataFrame:
    """Payloads published more than once, compared byte for byte.

    Copies are combined within each task first, so a payload repeated in a third
    of the log crosses the network once per task.
    """
    return messages.where(F.col("value").isNotNull()).groupBy("value").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min("publish_ts").alias("first_publish_ts"),
        F.max("publish_ts").alias("last_publish_ts"),
    ).where("copies > 1").select(F.col("value").cast("string").alias("payload"), "copies",
                                 "first_publish_ts", "last_publish_ts")


def message_field_profile(messages: DataFrame) -> DataFrame:
    """Which JSON keys each source's messages carry, and how values are written.

    Messages that are not one JSON object are skipped. ``data_source`` is
    the message's ``data_source`` when that is JSON text, else NULL. A key that a
    message repeats counts once, with its last value.
    """
    text = F.col("value").cast("string")
    m = messages.select(text.alias("text"), parse_field_map(text).alias("m")).where("m IS NOT NULL").select(
        "text", F.map_keys("m").alias("keys"), F.map_values("m").alias("values"))

    def last(key: Column) -> Column:
        return F.size("keys") - F.array_position(F.reverse("keys"), key).cast("int")

    src_v = F.get("values", last(F.lit("data_source")))
    src = F.when(F.array_contains("keys", "data_source") & (variant_kind(src_v) == "text"),
                 F.variant_get(src_v, "$", "string"))
    kv = m.select("text", src.alias("data_source"), "keys", "values",
                  F.explode(F.array_distinct("keys")).alias("field")).withColumn("at", last(F.col("field")))
    v = F.get("values", F.col("at"))
    # Integers beyond 64 bits are held like decimals; the text tells how they were written.
    written = F.get(F.map_values(F.from_json("text", "map<string, string>", {"allowSingleQuotes": "false"})), F.col("at"))
    kind = F.coalesce(F.when(exceeds_long(v) & written.rlike("^-?[0-9]+$"), "integer").otherwise(variant_kind(v)),
                      F.lit("null"))
    return kv.select("data_source", "field", kind.alias("kind")).groupBy("data_source", "field").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("kind") == "integer").alias("as_integer"),
        F.count_if(F.col("kind") == "decimal").alias("as_decimal"),
        F.count_if(F.col("kind") == "text").alias("as_text"),
        F.count_if(F.col("kind").isin("null", "other")).alias("as_other"),
    )


def quarantine_bad_messages(messages: DataFrame) -> DataFrame:
    """Messages that could not be read cleanly, with the reason.

    ``malformed``: the payload is not one JSON object. ``mistyped``: a known
    envelope field holds a value of the wrong kind.
    """
    keep = ["partition_no", "msg_offset", "publish_ts", "value"]
    parsed = parse_messages(messages, columns=None, keep=keep, flags=("is_corrupt", "is_malformed"))
    return parsed.where("is_corrupt").select(
        "partition_no", "msg_offset", "publish_ts",
        F.col("value").cast("string").alias("payload"),
        F.when(F.col("is_malformed"), "malformed").otherwise("mistyped").alias("reason"),
    )


def column_nulls(df: DataFrame, table: str) -> DataFrame:
    """Rows and NULL count of every column, in one pass. NaN is not NULL."""
    cols = df.columns
    agg = df.agg(F.count(F.lit(1)).alias("_rows"),
                 *[F.count_if(F.col(f"`{c}`").isNull()).alias(f"n{i}") for i, c in enumerate(cols)])
    pairs = ", ".join(f"'{c}', n{i}" for i, c in enumerate(cols))
    return agg.select(
        F.lit(table).alias("feed_table"),
        F.expr(f"stack({len(cols)}, {pairs}) AS (column_name, null_count)"),
        F.col("_rows").alias("rows"),
    ).select("feed_table", "column_name", "rows", "null_count")


def repeat_audit(df: DataFrame, table: str, key: str = "source_key") -> DataFrame:
    """Rows, distinct rows (NULL equal to NULL), repeats, and repeated keys.

    Rows are grouped by their whole content, which combines copies within each
    task and moves each row once.
    """
    distinct = df.groupBy(*[F.col(f"`{c}`") for c in df.columns]).agg(F.count(F.lit(1)).alias("_c"))
    keys = df.groupBy(key).agg(F.count(F.lit(1)).alias("_k")).where("_k > 1").select(
        F.count(F.lit(1)).alias("n")).scalar()
    totals = distinct.agg(F.coalesce(F.sum("_c"), F.lit(0)).cast("long").alias("rows"),
                          F.count(F.lit(1)).alias("distinct_rows"))
    return totals.select(
        F.lit(table).alias("feed_table"), "rows", "distinct_rows",
        (F.col("rows") - F.col("distinct_rows")).alias("repeated_rows"), keys.alias("keys_repeated"),
    )


# Arrivals numbered alike but for their last digits are judged in one task.
ARRIVALS_PER_BLOCK = 100_000


def late_records(arrivals: DataFrame, records: DataFrame, time: str) -> DataFrame:
    """Arrivals that come after one with a later time, in the same extract.

    ``arrivals`` numbers the rows of each ``extract_no`` by ``arrival_no``, and
    ``source_key`` leads to the record with the column ``time``. Adds the
    largest time before each late arrival and how much later it is. An extract
    is cut into blocks of arrivals; each starts from the largest time of those
    before it, so no task orders a whole extract.
    """
    times = records.select("source_key", F.col(time).cast("double").alias("event_time")).dropDuplicates(["source_key"])
    known = (arrivals.join(times, "source_key").where(F.col("event_time").isNotNull() & ~F.isnan("event_time"))
             .withColumn("block", F.floor(F.col("arrival_no") / ARRIVALS_PER_BLOCK)))
    earlier = (Window.unboundedPreceding, -1)
    blocks = known.groupBy("extract_no", "block").agg(F.max("event_time").alias("latest")).select(
        "extract_no", "block",
        F.max("latest").over(Window.partitionBy("extract_no").orderBy("block").rowsBetween(*earlier)).alias("before"))
    within = F.max("event_time").over(
        Window.partitionBy("extract_no", "block").orderBy("arrival_no").rowsBetween(*earlier))
    return (known.withColumn("within", within).join(blocks, ["extract_no", "block"])
            .withColumn("latest_before", F.greatest("within", "before"))
            .where(F.col("latest_before") > F.col("event_time"))
            .select("extract_no", "arrival_no", "source_key", "event_time", "latest_before",
                    (F.col("latest_before") - F.col("event_time")).alias("late_by")))
