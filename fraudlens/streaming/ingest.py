"""The restartable ingest stream: messages in, detail rows and summaries out.

Messages are decoded and standardised as a stateless stream. Each
micro-batch is then written by ``write_batch`` inside ``foreachBatch``:
detail rows with fresh ids, their per-batch summary, then a ledger row. The
writes overwrite the batch's own partitions, so a batch replayed after a
failure, even one between the detail and the summary write, replaces what it
wrote before instead of adding to it.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.errors import AnalysisException

from fraudlens.operators.aggregates import batch_summary
from fraudlens.operators.ids import assign_ids
from fraudlens.operators.standardize import MESSAGE_KEYS, parse_messages, standardize
from fraudlens.schemas import STANDARDIZE_COLUMNS
from fraudlens.sources.store import ParquetStore, detail_columns

# A message's identity on its topic; unique within a micro-batch when present.
IDENTITY = ["topic", *MESSAGE_KEYS]
# Orders rows for id assignment: message identity first, then content, so
# that messages without broker metadata still get stable ids.
ID_ORDER = IDENTITY + ["transaction_time", "transaction_amount", "is_fraud", "data_source"]


# Gets a micro-batch and its number.
Handler = Callable[[DataFrame, int], None]


def standardize_stream(messages: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Canonical rows from a (streaming) message frame, keeping message identity.

    ``extra`` envelope columns are carried along, for scoring. The processing
    time is one value per micro-batch.
    """
    extra = list(dict.fromkeys(extra))
    fields = list(dict.fromkeys([*STANDARDIZE_COLUMNS, *extra]))
    env = parse_messages(messages, fields, keep=IDENTITY)
    return standardize(env, keep=[*IDENTITY, *extra])


def run_id_for(spark: SparkSession, checkpoint: str) -> str:
    """The run id tied to a checkpoint, created on first use.

    Batch ids restart at 0 with a new checkpoint; pairing them with this id
    keeps batches of different runs apart in the store.
    """
    marker = f"{checkpoint.rstrip('/')}/_fraudlens_run"
    try:
        return spark.read.text(marker).first()["value"]
    except AnalysisException:
        rid = uuid.uuid4().hex
        spark.createDataFrame([(rid,)], "value string").coalesce(1).write.mode("errorifexists").text(marker)
        return rid


@dataclass
class BatchWriter:
    """``foreachBatch`` handler that writes one micro-batch to the store."""

    store: ParquetStore
    run: str
    scorer: Callable[[DataFrame], DataFrame] | None = None
    on_detail_written: Callable[[int], None] | None = None

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        cached = [batch]
        try:
            # Row count and whether every message carries its full identity,
            # in one pass; messages with an identity are unique in the batch.
            if all(c in batch.columns for c in IDENTITY):
                missing = F.count_if(F.expr(" OR ".join(f"{c} IS NULL" for c in IDENTITY)))
            else:
                missing = F.count(F.lit(1))
            stats = batch.agg(F.count(F.lit(1)).alias("n"), missing.alias("unkeyed")).first()
            n = stats["n"]
            if n == 0:
                return
            keyed = stats["unkeyed"] == 0
            # One processing time for the whole batch, detail and summary alike.
            ts = datetime.now(timezone.utc)
            rows = batch.withColumn("processed_timestamp", F.lit(ts).cast("timestamp"))
            rows = rows if self.scorer is None else self.scorer(rows)
            rows = rows.persist()
            cached.append(rows)
            last_detail, last_summary = self.store.last_ids(self.run, batch_id)
            order = [c for c in ID_ORDER if c in rows.columns]
            detail = detail_columns(assign_ids(rows, last_detail, order, unique_order=keyed))
            score_col = "fraud_score" if self.scorer is not None else None
            summary = batch_summary(rows, score_col).withColumn(
                "batch_id", F.lit(batch_id).cast("long")
            ).withColumn("processed_timestamp", F.lit(ts).cast("timestamp")).persist()
            cached.append(summary)
            k = summary.count()
            # Summary rows are unique per label and source.
            summary = assign_ids(summary, last_summary, ["is_fraud", "data_source"], unique_order=True)
            self.store.write_batch(
                self.run, batch_id, detail, summary,
                (last_detail + 1, last_detail + n), (last_summary + 1, last_summary + k),
                after_detail=self.on_detail_written and (lambda: self.on_detail_written(batch_id)),
            )
        finally:
            for df in cached:
                df.unpersist()


def ingest(messages: DataFrame, store: ParquetStore, checkpoint: str, *,
           available_now: bool = True, processing_time: str | None = None,
           scorer: Callable[[DataFrame], DataFrame] | None = None,
           score_inputs: Sequence[str] = (),
           console: bool = False, query_name: str | None = None) -> StreamingQuery:
    """Start the ingest stream from a streaming message frame.

    With ``available_now`` (the default) the query drains the backlog in
    micro-batches and stops; otherwise it runs on ``processing_time``.
    ``scorer`` adds ``fraud_score`` to each batch from the canonical columns
    and the ``score_inputs`` envelope columns. ``console`` also prints the first
    rows of each batch, once it is stored.
    """
    spark = messages.sparkSession
    canonical = standardize_stream(messages, score_inputs)
    run = run_id_for(spark, checkpoint)
    write = BatchWriter(store, run, scorer)
    writer = canonical.writeStream.foreachBatch(in_turn([write, show_rows()]) if console else write).option(
        "checkpointLocation", f"{checkpoint.rstrip('/')}/store")
    if query_name:
        writer = writer.queryName(query_name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=processing_time or "10 seconds")
    return writer.start()


def in_turn(handlers: Sequence[Handler]) -> Handler:
    """One ``foreachBatch`` handler that gives each micro-batch, computed once, to all ``handlers``."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            for handler in handlers:
                handler(batch, batch_id)
        finally:
            batch.unpersist()
    return handle


def show_rows(rows: int = 20) -> Handler:
    """Print the first rows of each micro-batch; only those reach the driver."""
    def show(batch: DataFrame, batch_id: int) -> None:
        print(f"Batch {batch_id}")
        batch.show(rows, truncate=False)
    return show


def console_preview(canonical: DataFrame, checkpoint: str, *, available_now: bool = True,
                    rows: int = 20) -> StreamingQuery:
    """Print the first rows of each micro-batch for a person watching."""
    return fan_out(canonical, [show_rows(rows)], checkpoint, available_now=available_now)


def fan_out(canonical: DataFrame, sinks: Sequence[Handler], checkpoint: str, *,
            available_now: bool = True) -> StreamingQuery:
    """Feed several sinks from one query, which reads and decodes the stream once.

    Each sink is called with every micro-batch in turn. If one fails, the batch
    is repeated for all of them after a restart, so a sink must replace what it
    wrote for a batch. Sinks that must not hold back each other need queries and
    checkpoints of their own, and ``await_any`` to watch them.
    """
    w = canonical.writeStream.foreachBatch(in_turn(sinks)).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w
    return w.start()


def await_any(spark: SparkSession, timeout_s: float | None = None) -> None:
    """Block until any active stream of the session ends; raise its error."""
    if timeout_s is None:
        spark.streams.awaitAnyTermination()
    else:
        spark.streams.awaitAnyTermination(int(timeout_s))
    for q in spark.streams.active:
        if q.exception() is not None:
            raise q.exception()


def drain(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to finish, raising its error if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
