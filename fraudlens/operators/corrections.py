"""Fraud labels corrected from reports that come in after a transaction was stored."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fraudlens.operators.aggregates import KEYS, batch_summary
from fraudlens.operators.ids import assign_ids
from fraudlens.schemas import DETAIL_SCHEMA
from fraudlens.sources.store import ParquetStore


def corrected_labels(tx: DataFrame, reports: DataFrame) -> DataFrame:
    """Stored transactions with ``is_fraud`` as their latest report has it.

    Of equally late reports the one with the largest ``report_no`` decides. Reports
    without a transaction, a time or a label of 0 or 1 are ignored, as are those
    about transactions that are not stored. Nothing else changes.
    """
    found = (reports.where("txn_id IS NOT NULL AND reported_at IS NOT NULL AND is_fraud IN (0, 1)")
             .groupBy(F.col("txn_id").alias("id"))
             .agg(F.max_by("is_fraud", F.struct("reported_at", "report_no")).alias("reported")))
    return tx.join(found, "id", "left").withColumn(
        "is_fraud", F.coalesce("reported", "is_fraud").cast("int")).select(*tx.columns)


def stored_summaries(tx: DataFrame) -> DataFrame:
    """Summary rows for stored transactions, a batch being one processing time, numbered from 0."""
    time = "processed_timestamp"
    # One row per batch.
    batches = tx.select(time).distinct().select(
        F.col(time).alias("batch_time"), (F.row_number().over(Window.orderBy(time)) - 1).cast("long").alias("batch_id"))
    rows = batch_summary(tx, "fraud_score", [time, *KEYS])
    numbered = rows.join(batches, F.col(time) == F.col("batch_time")).drop("batch_time")
    return assign_ids(numbered, 0, ["batch_id", *KEYS], unique_order=True)


def apply_reports(tx: DataFrame, reports: DataFrame, store: ParquetStore) -> DataFrame:
    """Replace a store's detail rows by ``tx`` with corrected labels, and its summaries to match.

    ``tx`` may be the store's own detail table. Returns the new one.
    """
    rows = corrected_labels(tx, reports).select(*DETAIL_SCHEMA.names).persist()
    try:
        summary = stored_summaries(rows).persist()
        store.replace(rows, summary, rows.agg(F.max("id")).first()[0] or 0, summary.count())
        summary.unpersist()
    finally:
        rows.unpersist()
    return store.detail()
