"""Text expressions shared by the corpus operators."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def ascii_lower(text: Column) -> Column:
    """Lower-case A to Z and nothing else. Null stays null."""
    plain = F.octet_length(text) == F.char_length(text)
    return F.when(plain, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def free_name(df: DataFrame) -> str:
    """A column name that ``df`` doesn't use, for a column in passing."""
    return "_" * (1 + max(map(len, df.columns), default=0))
