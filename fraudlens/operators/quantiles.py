"""Exact and approximate quantiles per group.

Spark's ``percentile`` and ``median`` keep every distinct value of a group in
one aggregation buffer, which one large group would overflow. ``exact_quantiles``
aggregates twice instead and never shuffles the values themselves. A mergeable
sketch first gives two values that are sure to enclose each quantile. Then each
group's values below them are counted, and only those between them are kept
apart: a few in ten thousand of a large group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fraudlens.operators.joins import join_small

# The sketch is off by at most one row in so many.
ACCURACY = 10_000


def exact_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    probs: Sequence[float],
    names: Sequence[str],
    accuracy: int = ACCURACY,
) -> DataFrame:
    """Linearly interpolated quantiles of ``value_col`` per group.

    With a group's n non-NULL values sorted as x[0..n-1], the p-quantile is
    interpolated at position (n-1)p. Returns one row per group that has at
    least one non-NULL value: the group columns, ``n``, and one column per
    name in ``names``.
    """
    if len(probs) != len(names):
        raise ValueError("one name per probability")
    g = list(group_cols)
    v = F.col("_value")
    values = df.select(*g, F.col(value_col).cast("double").alias("_value")).where(v.isNotNull())
    # Twice the sketch's error: room for its error and for one neighbour.
    # Groups too small for that are enclosed whole.
    low, high = (F.percentile_approx(v, [min(1.0, max(0.0, p + d)) for p in probs], accuracy)
                 for d in (-2 / accuracy, 2 / accuracy))
    small = F.count(v) <= accuracy
    bounds = values.groupBy(*[F.col(c).alias(f"_group{i}") for i, c in enumerate(g)]).agg(
        F.count(v).alias("n"),
        F.when(small, F.array_repeat(F.min(v), len(probs))).otherwise(low).alias("_low"),
        F.when(small, F.array_repeat(F.max(v), len(probs))).otherwise(high).alias("_high"))
    same_group = F.lit(True)
    for i, c in enumerate(g):
        same_group = same_group & F.col(c).eqNullSafe(F.col(f"_group{i}"))
    # Values below the lower bound are counted under NULL.
    counts = (join_small(values, bounds, same_group)
              .select(*g, "n", "_value", F.posexplode(F.arrays_zip("_low", "_high")).alias("_p", "_bound"))
              .where(v <= F.col("_bound._high"))
              .groupBy(*g, "n", "_p", F.when(v >= F.col("_bound._low"), v).alias("_value"))
              .agg(F.count("*").alias("_count")))
    up_to = F.sum("_count").over(Window.partitionBy(*g, "_p").orderBy(F.asc_nulls_first("_value")))
    ranked = counts.withColumn("_end", up_to)
    picked = []
    for i, (p, name) in enumerate(zip(probs, names)):
        place = (F.col("n") - 1) * F.lit(float(p))
        lower, upper = (F.max(F.when((F.col("_p") == i) & (at < F.col("_end")) & (at >= F.col("_end") - F.col("_count")), v))
                        for at in (F.floor(place), F.ceil(place)))
        share = F.max(place - F.floor(place))
        picked.append(F.when(share == 0, lower).otherwise(lower + (upper - lower) * share).alias(name))
    return ranked.groupBy(*g, "n").agg(*picked)


def approx_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    probs: Sequence[float],
    names: Sequence[str],
    accuracy: int = 10000,
) -> DataFrame:
    """Quantiles from a mergeable sketch, one pass, bounded memory per group.

    Each returned value is one of the group's values whose rank lies within
    n / ``accuracy`` of p * n. ``n`` is exact.
    """
    g = list(group_cols)
    v = F.col(value_col).cast("double")
    q = F.percentile_approx(v, list(map(float, probs)), accuracy)
    out = df.groupBy(*g).agg(F.count(v).alias("n"), q.alias("_q"))
    return out.select(*g, "n", *[F.col("_q")[i].alias(name) for i, name in enumerate(names)])
