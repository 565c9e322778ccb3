"""Joining a small aggregate back onto detail rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_BROADCAST_ROWS = 10_000


def join_small(big: DataFrame, small: DataFrame, on: Column, how: str = "inner",
               max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``big`` joined with an aggregate ``small`` without shuffling ``big``.

    The aggregate is computed first. With at most ``max_rows`` rows its result
    is broadcast; a larger one is joined as usual. ``on`` names the columns,
    which must be unique across both sides.
    """
    rows = small.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        return big.join(small, on, how)
    return big.join(F.broadcast(big.sparkSession.createDataFrame(rows, small.schema)), on, how)
