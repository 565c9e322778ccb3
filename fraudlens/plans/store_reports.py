"""Reports over the stored detail and per-batch summary tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fraudlens.operators import aggregates as agg
from fraudlens.operators import audits, enrich, presentation
from fraudlens.operators.corrections import apply_reports
from fraudlens.operators.drift import amount_drift
from fraudlens.operators.quantiles import approx_quantiles
from fraudlens.sources.store import ParquetStore, query_tables
from fraudlens.sources.tables import new_work_dir, read_registry, read_table

DETAIL = "txn_detail"
SUMMARY = "txn_batch_summary"


def detail(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, DETAIL)


def fraud_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, total, mean, min and max amount per fraud label and source."""
    return agg.fraud_summary(detail(spark, data_dir))


def headline_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total rows, rows per known source, fraud count and rate."""
    return agg.headline_stats(detail(spark, data_dir))


def class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per fraud label, both labels always shown."""
    return agg.class_counts(detail(spark, data_dir))


def class_counts_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per source and fraud label, both labels shown for every source."""
    return agg.class_counts_by_source(detail(spark, data_dir))


def median_amount_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median amount per fraud label."""
    return agg.median_by_class(detail(spark, data_dir))


def amount_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartiles, whiskers and outlier count per fraud label and source."""
    return agg.amount_box_stats(detail(spark, data_dir))


def source_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per source and their share of all rows."""
    return agg.source_share(detail(spark, data_dir))


def avg_amount_by_source_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean amount per source and label, with the label spelled out."""
    return agg.avg_by_source_label(detail(spark, data_dir))


def dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source and pooled: count, fraud count and rate, mean, median, max."""
    return agg.dataset_profile(detail(spark, data_dir))


def dataset_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source and pooled: count, fraud count and rate, mean, min, max."""
    return agg.dataset_comparison(detail(spark, data_dir))


def fraud_rate_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud rate per source beside the pooled rate."""
    return agg.fraud_rate_comparison(detail(spark, data_dir))


def avg_amount_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean amount per source beside the pooled mean."""
    return agg.avg_amount_comparison(detail(spark, data_dir))


def metrics_by_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comparison metrics as rows, card, bank and pooled as columns."""
    return presentation.metrics_by_dataset(detail(spark, data_dir))


def formatted_dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dataset profile rendered as display text."""
    return presentation.formatted_dataset_profile(detail(spark, data_dir))


def run_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row overview of what the store holds."""
    return agg.run_overview(detail(spark, data_dir))


def source_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per registered source, with or without data: counts, rate, total, mean."""
    return agg.source_overview(detail(spark, data_dir), read_registry(spark, data_dir))


def rebuild_batch_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-batch summaries recomputed from stored detail rows."""
    return agg.rebuild_batch_summaries(detail(spark, data_dir))


def fraud_by_processing_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, fraud count and amount per processing date and source."""
    return agg.fraud_by_processing_day(detail(spark, data_dir))


def hourly_fraud_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, fraud count and amount per UTC processing hour and source."""
    return agg.fraud_by_processing_hour(detail(spark, data_dir))


def processing_time_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stored row's UTC processing hour and day of month."""
    return enrich.processing_time_parts(detail(spark, data_dir)).select(
        "id", "processed_hour", "processed_day"
    )


def enrich_source_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stored row's source mean amount and amount-to-mean ratio."""
    return enrich.source_average(detail(spark, data_dir)).select(
        "id", "avg_amount_by_source", "amount_to_avg_ratio"
    )


def stored_summary_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals per label and source accumulated from the stored summaries."""
    return agg.stored_summary_totals(read_table(spark, data_dir, SUMMARY))


def summary_detail_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored summaries checked against stored detail rows."""
    return agg.summary_detail_reconciliation(detail(spark, data_dir), read_table(spark, data_dir, SUMMARY))


def rerun_batch_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored batches that repeat an earlier batch's content."""
    return audits.rerun_batch_audit(detail(spark, data_dir))


def reloaded_rows_by_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stored batch, the rows whose content an earlier batch already held."""
    return audits.reloaded_rows_by_batch(detail(spark, data_dir))


def amount_drift_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """How unlike each source's amounts on a day are to those of the week before."""
    return amount_drift(detail(spark, data_dir))


def apply_fraud_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct stored fraud labels from later reports; return the detail table that replaces the stored one."""
    store = ParquetStore(spark, f"{new_work_dir(spark, 'corrected')}/store")
    store.reset()
    return apply_reports(detail(spark, data_dir), read_table(spark, data_dir, "fraud_reports"), store)


def approx_amount_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based amount quartiles per label and source (rank error 1e-4 n)."""
    return approx_quantiles(detail(spark, data_dir), ["is_fraud", "data_source"], "transaction_amount",
                            [0.25, 0.5, 0.75], ["q1", "median", "q3"])


def approx_median_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based median amount per fraud label (rank error 1e-4 n)."""
    return approx_quantiles(detail(spark, data_dir), ["is_fraud"], "transaction_amount",
                            [0.5], ["median_amount"])


# Stored frauds above the average transaction that the summaries record for their source.
FRAUDS_ABOVE_AVERAGE = """
SELECT t.id, t.data_source, t.transaction_amount, a.source_average
FROM transactions t
JOIN (SELECT data_source, sum(total_amount) / sum(transaction_count) AS source_average
      FROM transaction_summary GROUP BY data_source HAVING sum(transaction_count) <> 0) a
  ON t.data_source = a.data_source
WHERE t.is_fraud = 1 AND t.transaction_amount > a.source_average
"""


def query_store(spark: SparkSession, data_dir: str, sql: str = FRAUDS_ABOVE_AVERAGE) -> DataFrame:
    """Answer a question in SQL over the stored transactions and their summaries."""
    return query_tables(detail(spark, data_dir), read_table(spark, data_dir, "txn_batch_summary"), sql)


JOBS = (
    "amount_drift_audit",
    "apply_fraud_reports",
    "query_store",
    "fraud_summary",
    "headline_stats",
    "class_counts",
    "class_counts_by_source",
    "median_amount_by_class",
    "amount_box_stats",
    "source_share",
    "avg_amount_by_source_label",
    "dataset_profile",
    "dataset_comparison",
    "fraud_rate_comparison",
    "avg_amount_comparison",
    "metrics_by_dataset",
    "formatted_dataset_profile",
    "run_overview",
    "source_overview",
    "rebuild_batch_summaries",
    "fraud_by_processing_day",
    "hourly_fraud_trend",
    "processing_time_parts",
    "enrich_source_average",
    "stored_summary_totals",
    "summary_detail_reconciliation",
    "rerun_batch_audit",
    "reloaded_rows_by_batch",
    "approx_amount_quartiles",
    "approx_median_by_class",
)
