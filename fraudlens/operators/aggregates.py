"""Fraud summaries over canonical transactions.

Every aggregate groups with ``groupBy``, so Spark combines map-side and only
one partial row per group and task crosses the network; a label or source that
holds a third of the rows costs no more than any other. Results that must show
a group even when it has no rows are zero-filled by stacking zero rows and
aggregating again, which needs no join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraudlens.functions.columns import label_name, percent, utc_date
from fraudlens.operators.joins import join_small
from fraudlens.operators.quantiles import exact_quantiles
from fraudlens.schemas import BANK_TAG, CARD_TAG

KEYS = ["is_fraud", "data_source"]
AMOUNT = "transaction_amount"


def _fraud_rows() -> Column:
    return F.count_if(F.col("is_fraud") == 1)


def label_totals(tx: DataFrame) -> DataFrame:
    """Rows, amounts, and their sum, smallest and largest, per fraud label and source.

    One small row per group; the counts, shares and means of a report all follow
    from it, so the transactions are read once for any number of them.
    """
    return tx.groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("transaction_count"),
        F.count(AMOUNT).alias("amount_count"),
        F.sum(AMOUNT).alias("total_amount"),
        F.min(AMOUNT).alias("min_amount"),
        F.max(AMOUNT).alias("max_amount"),
    )


def fraud_summary(tx: DataFrame) -> DataFrame:
    """Count, total, mean, min and max amount per fraud label and source.

    Equal rows are separate transactions. The NULL source is its own group.
    """
    return summary_of(label_totals(tx))


def summary_of(totals: DataFrame) -> DataFrame:
    """``fraud_summary`` from ``label_totals``."""
    return totals.select(
        *KEYS, "transaction_count", "total_amount",
        F.try_divide(F.col("total_amount"), F.col("transaction_count")).alias("avg_amount"),
        "min_amount", "max_amount",
    )


def fraud_totals(tx: DataFrame) -> DataFrame:
    """Row count and total amount per fraud label and source."""
    return tx.groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("count"), F.sum(AMOUNT).alias("total_amount")
    )


def batch_summary(batch: DataFrame, score_col: str | None = None, by: Sequence[str] = KEYS) -> DataFrame:
    """One micro-batch's totals per fraud label and source, or whatever ``by`` names.

    Counts rows with a non-NULL time, which after standardisation is every
    row. ``avg_fraud_score`` is the mean of ``score_col`` when given.
    """
    score = F.avg(score_col) if score_col else F.lit(None).cast("double")
    return batch.groupBy(*by).agg(
        F.sum(AMOUNT).alias("total_amount"),
        F.count("transaction_time").alias("transaction_count"),
        score.alias("avg_fraud_score"),
    )


def headline_stats(tx: DataFrame, tags: Sequence[str] = (CARD_TAG, BANK_TAG)) -> DataFrame:
    """Total rows, rows per expected source, fraud count and fraud rate."""
    return headline_of(label_totals(tx), tags)


def headline_of(totals: DataFrame, tags: Sequence[str] = (CARD_TAG, BANK_TAG)) -> DataFrame:
    """``headline_stats`` from ``label_totals``."""
    def rows(where: Column) -> Column:
        return F.coalesce(F.sum(F.when(where, F.col("transaction_count"))), F.lit(0)).cast("long")

    per_tag = [rows(F.col("data_source") == F.lit(t)).alias(f"{t}_rows") for t in tags]
    out = totals.agg(rows(F.lit(True)).alias("total_rows"), *per_tag, rows(F.col("is_fraud") == 1).alias("fraud_count"))
    return out.select(
        "total_rows", *[f"{t}_rows" for t in tags], "fraud_count",
        percent(F.col("fraud_count"), F.col("total_rows")).alias("fraud_rate_pct"),
    )


def _zero_filled_counts(totals: DataFrame, by: Sequence[str], labels: Sequence[int]) -> DataFrame:
    label = F.coalesce(F.col("is_fraud"), F.lit(0)).alias("is_fraud")
    counts = totals.groupBy(*by, label).agg(F.sum("transaction_count").alias("n"))
    zero_labels = F.explode(F.array(*[F.lit(x) for x in labels])).alias("is_fraud")
    if by:
        zeros = counts.select(*by).distinct().select(*by, zero_labels, F.lit(0).cast("long").alias("n"))
    else:
        spark = totals.sparkSession
        zeros = spark.range(1).select(zero_labels, F.lit(0).cast("long").alias("n"))
    return counts.unionByName(zeros).groupBy(*by, "is_fraud").agg(F.sum("n").alias("n"))


def class_counts(tx: DataFrame, labels: Sequence[int] = (0, 1)) -> DataFrame:
    """Rows per fraud label; both labels always shown, a NULL label counted as 0."""
    return class_counts_of(label_totals(tx), labels)


def class_counts_of(totals: DataFrame, labels: Sequence[int] = (0, 1)) -> DataFrame:
    """``class_counts`` from ``label_totals``."""
    return _zero_filled_counts(totals, [], labels).orderBy("is_fraud")


def class_counts_by_source(tx: DataFrame, labels: Sequence[int] = (0, 1)) -> DataFrame:
    """Rows per source and label; both labels shown for every source present."""
    return _zero_filled_counts(label_totals(tx), ["data_source"], labels).select(
        "data_source", "is_fraud", "n"
    ).orderBy("data_source", "is_fraud")


def median_by_class(tx: DataFrame, totals: DataFrame | None = None) -> DataFrame:
    """Exact median amount per fraud label, all sources together.

    A label whose amounts are all NULL gets a NULL median. ``totals`` saves a
    read of the transactions, if ``label_totals`` are there already.
    """
    groups = (tx if totals is None else totals).select("is_fraud").distinct()
    med = exact_quantiles(tx, ["is_fraud"], AMOUNT, [0.5], ["median_amount"])
    return groups.join(med, groups["is_fraud"].eqNullSafe(med["is_fraud"]), "left").select(
        groups["is_fraud"], med["median_amount"]
    )


def amount_box_stats(tx: DataFrame, by: Sequence[str] = ("is_fraud", "data_source")) -> DataFrame:
    """Tukey box plot numbers per group: quartiles, whiskers and outliers.

    Quartiles are interpolated at (n-1)p. Whiskers are the most extreme
    amounts within 1.5 IQR of the quartiles; amounts beyond are outliers,
    each repeated value counted.
    """
    by = list(by)
    q = exact_quantiles(tx, by, AMOUNT, [0.25, 0.5, 0.75], ["q1", "median", "q3"])
    iqr = F.col("q3") - F.col("q1")
    fences = q.select(*[F.col(c).alias(f"_b_{c}") for c in by], "q1", "median", "q3",
                      (F.col("q1") - 1.5 * iqr).alias("_lo"), (F.col("q3") + 1.5 * iqr).alias("_hi"))
    cond = F.lit(True)
    for c in by:
        cond = cond & F.col(c).eqNullSafe(F.col(f"_b_{c}"))
    joined = join_small(tx.select(*by, AMOUNT), fences, cond, "inner")
    amt = F.col(AMOUNT)
    lo, hi = F.col("_lo"), F.col("_hi")
    return joined.groupBy(*by, "q1", "median", "q3").agg(
        F.min(F.when(amt >= lo, amt)).alias("whisker_low"),
        F.max(F.when(amt <= hi, amt)).alias("whisker_high"),
        F.count_if((amt < lo) | (amt > hi)).alias("outlier_count"),
    )


def source_share(tx: DataFrame) -> DataFrame:
    """Rows per source and their percentage of all rows, most frequent first."""
    return source_share_of(label_totals(tx))


def source_share_of(totals: DataFrame) -> DataFrame:
    """``source_share`` from ``label_totals``."""
    counts = totals.groupBy("data_source").agg(F.sum("transaction_count").alias("n"))
    # The total is a scalar subquery, so no step gathers all sources in one task.
    total = totals.select(F.sum("transaction_count")).scalar()
    return counts.select("data_source", "n", percent(F.col("n"), total).alias("pct")).orderBy(
        F.col("n").desc(), F.col("data_source").asc_nulls_last()
    )


def avg_by_source_label(tx: DataFrame) -> DataFrame:
    """Mean amount per source and label, with the label spelled out."""
    return averages_of(label_totals(tx))


def averages_of(totals: DataFrame) -> DataFrame:
    """``avg_by_source_label`` from ``label_totals``."""
    return totals.select("data_source", "is_fraud", label_name(F.col("is_fraud")).alias("label"),
                         F.try_divide("total_amount", "amount_count").alias("avg_amount"))


def _source_stats(tx: DataFrame) -> DataFrame:
    return tx.groupBy("data_source").agg(
        F.count(F.lit(1)).alias("total_transactions"),
        _fraud_rows().alias("fraud_count"),
        F.sum(AMOUNT).alias("_sum"),
        F.count(AMOUNT).alias("_n_amount"),
        F.min(AMOUNT).alias("min_amount"),
        F.max(AMOUNT).alias("max_amount"),
    )


def _with_combined(per_source: DataFrame) -> DataFrame:
    """Per-source rows plus one pooled row, computed from the per-source rows.

    A global aggregate always yields one row, so the pooled row exists even
    when there is no data.
    """
    combined = per_source.agg(
        F.coalesce(F.sum("total_transactions"), F.lit(0)).cast("long").alias("total_transactions"),
        F.coalesce(F.sum("fraud_count"), F.lit(0)).cast("long").alias("fraud_count"),
        F.sum("_sum").alias("_sum"),
        F.coalesce(F.sum("_n_amount"), F.lit(0)).cast("long").alias("_n_amount"),
        F.min("min_amount").alias("min_amount"),
        F.max("max_amount").alias("max_amount"),
    ).select(F.lit(None).cast("string").alias("data_source"), F.lit(True).alias("is_combined"), "*")
    rows = per_source.select("data_source", F.lit(False).alias("is_combined"), *[
        c for c in per_source.columns if c != "data_source"])
    out = rows.unionByName(combined)
    return out.select(
        "data_source", "is_combined", "total_transactions", "fraud_count",
        percent(F.col("fraud_count"), F.col("total_transactions")).alias("fraud_rate_pct"),
        F.try_divide(F.col("_sum"), F.col("_n_amount")).alias("avg_amount"),
        "min_amount", "max_amount",
    )


def _combined_medians(tx: DataFrame) -> DataFrame:
    per = tx.select("data_source", F.lit(False).alias("is_combined"), AMOUNT)
    pooled = tx.select(F.lit(None).cast("string").alias("data_source"), F.lit(True).alias("is_combined"), AMOUNT)
    return exact_quantiles(per.unionByName(pooled), ["data_source", "is_combined"], AMOUNT,
                           [0.5], ["median_amount"])


def dataset_comparison(tx: DataFrame) -> DataFrame:
    """Per source and pooled: count, fraud count and rate, mean, min, max."""
    return _with_combined(_source_stats(tx)).orderBy("is_combined", "data_source")


def dataset_profile(tx: DataFrame) -> DataFrame:
    """Per source and pooled: count, fraud count and rate, mean, exact median, max."""
    stats = _with_combined(_source_stats(tx))
    med = _combined_medians(tx)
    cond = stats["data_source"].eqNullSafe(med["data_source"]) & (stats["is_combined"] == med["is_combined"])
    return stats.join(med, cond, "left").select(
        stats["data_source"], stats["is_combined"], "total_transactions", "fraud_count",
        "fraud_rate_pct", "avg_amount", med["median_amount"], "max_amount",
    ).orderBy("is_combined", "data_source")


def fraud_rate_comparison(tx: DataFrame) -> DataFrame:
    """Fraud rate per source beside the pooled rate over every row."""
    return dataset_comparison(tx).select("data_source", "is_combined", "fraud_rate_pct")


def avg_amount_comparison(tx: DataFrame) -> DataFrame:
    """Mean amount per source beside the pooled mean over every row."""
    return dataset_comparison(tx).select("data_source", "is_combined", "avg_amount")


def run_overview(tx: DataFrame) -> DataFrame:
    """One row: rows, sources, processing time span, fraud count and rate, total."""
    per = tx.groupBy("data_source").agg(
        F.count(F.lit(1)).alias("n"), _fraud_rows().alias("f"), F.sum(AMOUNT).alias("s"),
        F.min("processed_timestamp").alias("t0"), F.max("processed_timestamp").alias("t1"),
    )
    out = per.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("total_transactions"),
        F.array_join(F.array_sort(F.collect_list("data_source")), ", ").alias("data_sources"),
        F.min("t0").alias("first_processed"),
        F.max("t1").alias("last_processed"),
        F.coalesce(F.sum("f"), F.lit(0)).cast("long").alias("fraud_count"),
        F.coalesce(F.sum("s"), F.lit(0.0)).alias("total_amount"),
    )
    return out.select(
        "total_transactions", F.coalesce("data_sources", F.lit("")).alias("data_sources"),
        "first_processed", "last_processed", "fraud_count",
        percent(F.col("fraud_count"), F.col("total_transactions")).alias("fraud_rate_pct"),
        "total_amount",
    )


def source_overview(tx: DataFrame, expected: DataFrame) -> DataFrame:
    """Per expected source (a frame with ``data_source``), data or not.

    Sources outside ``expected`` and the NULL source are left out. A source
    without rows has zero counts and total, and NULL rate and mean.
    """
    tags = expected.select("data_source").where(F.col("data_source").isNotNull()).distinct()
    per = tx.groupBy("data_source").agg(
        F.count(F.lit(1)).alias("n"), _fraud_rows().alias("fraud_count"),
        F.sum(AMOUNT).alias("_sum"), F.avg(AMOUNT).alias("avg_amount"),
    )
    j = tags.join(per, "data_source", "left")
    return j.select(
        "data_source",
        F.coalesce("n", F.lit(0)).cast("long").alias("n"),
        F.coalesce("fraud_count", F.lit(0)).cast("long").alias("fraud_count"),
        percent(F.col("fraud_count"), F.col("n")).alias("fraud_rate_pct"),
        F.coalesce("_sum", F.lit(0.0)).alias("total_amount"),
        "avg_amount",
    ).orderBy("data_source")


def rebuild_batch_summaries(tx: DataFrame) -> DataFrame:
    """Per-batch totals from stored detail rows, a batch being one processing time."""
    return tx.groupBy("processed_timestamp", *KEYS).agg(
        F.sum(AMOUNT).alias("total_amount"),
        F.count("transaction_time").alias("transaction_count"),
    )


def fraud_by_processing_day(tx: DataFrame) -> DataFrame:
    """Rows, fraud count and amount per UTC processing date and source."""
    return tx.groupBy(utc_date(F.col("processed_timestamp")).alias("processed_date"), "data_source").agg(
        F.count(F.lit(1)).alias("n"), _fraud_rows().alias("fraud_count"),
        F.sum(AMOUNT).alias("total_amount"),
    )


def stored_summary_totals(summary: DataFrame) -> DataFrame:
    """Totals per label and source accumulated from per-batch summary rows."""
    return summary.groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("summary_rows"),
        F.sum("transaction_count").alias("transaction_count"),
        F.sum("total_amount").alias("total_amount"),
    )


def summary_detail_reconciliation(tx: DataFrame, summary: DataFrame, rel_tol: float = 1e-6) -> DataFrame:
    """Do stored summaries agree with stored detail rows, per label and source?"""
    zero_l, zero_d = F.lit(0).cast("long"), F.lit(0.0)
    detail = tx.groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("detail_count"),
        F.coalesce(F.sum(AMOUNT), zero_d).alias("detail_amount"),
    ).select(*KEYS, "detail_count", "detail_amount",
             zero_l.alias("summary_count"), zero_d.alias("summary_amount"))
    summ = summary.groupBy(*KEYS).agg(
        F.coalesce(F.sum("transaction_count"), zero_l).alias("summary_count"),
        F.coalesce(F.sum("total_amount"), zero_d).alias("summary_amount"),
    ).select(*KEYS, zero_l.alias("detail_count"), zero_d.alias("detail_amount"),
             "summary_count", "summary_amount")
    both = detail.unionByName(summ).groupBy(*KEYS).agg(
        *[F.sum(c).alias(c) for c in ("detail_count", "summary_count", "detail_amount", "summary_amount")]
    )
    d, s = F.col("detail_amount"), F.col("summary_amount")
    close = F.abs(d - s) <= F.lit(rel_tol) * F.greatest(F.abs(d), F.abs(s))
    return both.select(
        *KEYS, "detail_count", "summary_count",
        (F.col("detail_count") - F.col("summary_count")).alias("count_diff"),
        "detail_amount", "summary_amount", (d - s).alias("amount_diff"),
        ((F.col("detail_count") == F.col("summary_count")) & close).alias("matches"),
    )


def label_rate(df: DataFrame, label_col: str) -> DataFrame:
    """Rows, rows whose label is 1, and their percentage over every row."""
    out = df.agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col(label_col) == 1).alias("fraud_count"))
    return out.select("n", "fraud_count", percent(F.col("fraud_count"), F.col("n")).alias("fraud_rate_pct"))


def fraud_by_type(bank: DataFrame, type_col: str = "type", label_col: str = "isFraud",
                  amount_col: str = "amount") -> DataFrame:
    """Bank rows, fraud count and rate and amount per transaction type.

    The type is trimmed and upper-cased, since the extract spells it
    inconsistently; a missing type is its own group.
    """
    kind = F.upper(F.trim(F.col(type_col))).alias("transaction_type")
    out = bank.groupBy(kind).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col(label_col) == 1).alias("fraud_count"),
        F.sum(amount_col).alias("total_amount"),
    )
    return out.select("transaction_type", "n", "fraud_count",
                      percent(F.col("fraud_count"), F.col("n")).alias("fraud_rate_pct"), "total_amount")


def fraud_by_processing_hour(tx: DataFrame) -> DataFrame:
    """Rows, fraud count and amount per UTC processing hour of day and source."""
    from fraudlens.functions.columns import utc_hour

    return tx.groupBy(utc_hour(F.col("processed_timestamp")).alias("processed_hour"), "data_source").agg(
        F.count(F.lit(1)).alias("n"), _fraud_rows().alias("fraud_count"), F.sum(AMOUNT).alias("total_amount"),
    )


def top_recipients(bank: DataFrame, k: int = 20, recipient_col: str = "nameDest",
                   amount_col: str = "amount", label_col: str = "isFraud") -> DataFrame:
    """The ``k`` recipients with the most bank rows, with their share of rows and amount.

    Rows are counted per recipient with a map-side combine, so a merchant
    receiving a large share of all traffic costs no more than any other; only
    the per-recipient totals are ranked, as a top-k. Ties in row count go to
    the smaller name. Rows without a recipient are not ranked.
    """
    per = bank.where(F.col(recipient_col).isNotNull()).groupBy(recipient_col).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col(label_col) == 1).alias("fraud_count"),
        F.sum(amount_col).alias("total_amount"),
    )
    # Whole-table totals as scalar subqueries: one value each, no join.
    total_rows = bank.select(F.count(F.lit(1))).scalar()
    total_amount = bank.select(F.sum(amount_col)).scalar()
    top = per.orderBy(F.col("n").desc(), F.col(recipient_col).asc()).limit(k)
    return top.select(
        F.col(recipient_col).alias("recipient"), "n",
        percent(F.col("n"), total_rows).alias("row_share_pct"),
        "total_amount", percent(F.col("total_amount"), total_amount).alias("amount_share_pct"),
        "fraud_count",
    ).orderBy(F.col("n").desc(), F.col("recipient").asc())


def sender_drain(bank: DataFrame, tolerance: float = 0.005) -> DataFrame:
    """Per normalised transaction type and fraud label: rows, and rows that
    empty the sender's account (amount equal to the old balance, within
    ``tolerance``, and a new balance of 0), with their share.

    Rows missing the amount or a balance cannot be judged and do not count as
    draining.
    """
    kind = F.upper(F.trim(F.col("type"))).alias("transaction_type")
    amount, old, new = F.col("amount"), F.col("oldbalanceOrg"), F.col("newbalanceOrig")
    drained = (F.abs(amount - old) <= F.lit(tolerance)) & (new == 0) & (amount > 0)
    out = bank.groupBy(kind, F.col("isFraud").alias("is_fraud")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(drained).alias("drained"))
    return out.select("transaction_type", "is_fraud", "n", "drained",
                      percent(F.col("drained"), F.col("n")).alias("drained_pct"))
