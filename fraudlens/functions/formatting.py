"""Display text for report figures.

``format_number`` rounds half to even on the double's exact binary value,
which is what a report reader expects from a printed figure.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def format_count(x: Column) -> Column:
    """Integer with a comma every three digits: 1,234,567."""
    return F.format_number(x.cast("long"), 0)


def format_money(x: Column) -> Column:
    """$ then two decimals, no separators; the sign follows the $: $-5.00."""
    return F.concat(F.lit("$"), F.regexp_replace(F.format_number(x.cast("double"), 2), ",", ""))


def format_percent(x: Column, places: int = 4) -> Column:
    """A percentage with a fixed number of decimals and a % sign: 0.1729%."""
    return F.concat(
        F.regexp_replace(F.format_number(x.cast("double"), places), ",", ""), F.lit("%")
    )
