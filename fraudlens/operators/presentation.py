"""Report layouts: metrics as rows, datasets as columns, and display text."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudlens.functions.columns import percent
from fraudlens.functions.formatting import format_count, format_money, format_percent
from fraudlens.operators.aggregates import AMOUNT, dataset_profile
from fraudlens.operators.quantiles import exact_quantiles
from fraudlens.schemas import BANK_TAG, CARD_TAG

METRICS = [
    "total_transactions",
    "fraud_count",
    "fraud_rate_pct",
    "avg_amount",
    "median_amount",
    "min_amount",
    "max_amount",
]


def metrics_by_dataset(tx: DataFrame, tags: Sequence[str] = (CARD_TAG, BANK_TAG),
                       combined: str = "combined") -> DataFrame:
    """Seven metrics as rows; one column per source tag plus the pooled column.

    A tag column covers rows whose source equals the tag exactly; the pooled
    column covers every row. Counts are doubles; a dataset without rows has 0
    counts and NULL elsewhere. All datasets come from one global aggregate,
    which always has exactly one row, so no join or pivot is needed.
    """
    tags = list(tags)
    datasets = tags + [combined]
    amount, src, fraud = F.col(AMOUNT), F.col("data_source"), F.col("is_fraud") == 1

    def member(d: str):
        return F.lit(True) if d == combined else (src == F.lit(d))

    aggs = []
    for i, d in enumerate(datasets):
        inside = member(d)
        aggs += [
            F.count_if(inside).cast("double").alias(f"n{i}"),
            F.count_if(inside & fraud).cast("double").alias(f"f{i}"),
            F.avg(F.when(inside, amount)).alias(f"a{i}"),
            F.min(F.when(inside, amount)).alias(f"lo{i}"),
            F.max(F.when(inside, amount)).alias(f"hi{i}"),
        ]
    stats = tx.agg(*aggs)
    tagged = tx.where(src.isin(*tags)).select(src.alias("dataset"), AMOUNT)
    pooled = tx.select(F.lit(combined).alias("dataset"), AMOUNT)
    med = exact_quantiles(tagged.unionByName(pooled), ["dataset"], AMOUNT, [0.5], ["m"])
    # The medians of all datasets as one scalar subquery returning a struct.
    medians = med.agg(F.struct(*[F.max(F.when(F.col("dataset") == d, F.col("m"))).alias(f"m{i}")
                                 for i, d in enumerate(datasets)])).scalar()
    cells = {
        "total_transactions": [F.col(f"n{i}") for i in range(len(datasets))],
        "fraud_count": [F.col(f"f{i}") for i in range(len(datasets))],
        "fraud_rate_pct": [percent(F.col(f"f{i}"), F.col(f"n{i}")) for i in range(len(datasets))],
        "avg_amount": [F.col(f"a{i}") for i in range(len(datasets))],
        "median_amount": [medians[f"m{i}"] for i in range(len(datasets))],
        "min_amount": [F.col(f"lo{i}") for i in range(len(datasets))],
        "max_amount": [F.col(f"hi{i}") for i in range(len(datasets))],
    }
    rows = F.array(*[
        F.struct(F.lit(order).alias("ord"), F.lit(metric).alias("metric"),
                 *[c.cast("double").alias(f"v{i}") for i, c in enumerate(cells[metric])])
        for order, metric in enumerate(METRICS)
    ])
    out = stats.select(F.inline(rows))
    return out.orderBy("ord").select("metric", *[F.col(f"v{i}").alias(d) for i, d in enumerate(datasets)])


def formatted_dataset_profile(tx: DataFrame) -> DataFrame:
    """The dataset profile as display text."""
    p = dataset_profile(tx)
    return p.select(
        "data_source", "is_combined",
        format_count(F.col("total_transactions")).alias("total_transactions"),
        format_count(F.col("fraud_count")).alias("fraud_count"),
        format_percent(F.col("fraud_rate_pct"), 4).alias("fraud_rate"),
        format_money(F.col("avg_amount")).alias("avg_amount"),
        format_money(F.col("median_amount")).alias("median_amount"),
        format_money(F.col("max_amount")).alias("max_amount"),
    )
