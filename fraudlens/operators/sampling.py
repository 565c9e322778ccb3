"""Sampling and "first n" cuts.

Both keep a bounded number of rows by design: they are the feature, not a
way around data volume.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sample_size(n: int, cap: int = 1000, fraction: float = 0.1) -> int:
    """Rows kept from ``n``: all when n <= cap, else min(cap, floor(fraction * n))."""
    if n <= cap:
        return n
    return min(cap, int(n * fraction))


def capped_sample(df: DataFrame, cap: int = 1000, fraction: float = 0.1, seed: int = 42,
                  order_key: Sequence[str] | None = None) -> DataFrame:
    """Exactly ``sample_size(n)`` rows drawn without replacement.

    Rows are ranked by a seeded hash of their content, ties broken by
    ``order_key`` (default: every column), and the first k kept. The choice
    therefore depends only on the data and the seed, never on how the input
    is partitioned. Identical rows are interchangeable, so repeated input rows
    stay separate candidates. Spark plans the cut as a per-partition top-k,
    so at most k rows per task ever move.
    """
    n = df.count()
    k = sample_size(n, cap, fraction)
    if k == n:
        return df
    cols = list(df.columns)
    ties = list(order_key) if order_key else cols
    rank = F.xxhash64(F.lit(seed), *[F.col(c) for c in cols])
    return df.orderBy(rank, *ties).limit(k)


def head_rows(df: DataFrame, n: int, order_by: Sequence[str]) -> DataFrame:
    """The first ``n`` rows in ascending ``order_by`` order."""
    return df.orderBy(*order_by).limit(n)
