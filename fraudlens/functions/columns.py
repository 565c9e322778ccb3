"""Canonical transaction fields and small scalar helpers."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from fraudlens.schemas import AMOUNT_COLUMNS, LABEL_COLUMNS, LABEL_NAMES, TIME_COLUMNS

_MICROS_PER_HOUR = 3_600_000_000
_MICROS_PER_DAY = 86_400_000_000


def first_present(cols: Sequence[str | Column], default: Column | None = None) -> Column:
    """First non-NULL of ``cols``, else ``default``."""
    exprs = [F.col(c) if isinstance(c, str) else c for c in cols]
    if default is not None:
        exprs.append(default)
    return F.coalesce(*exprs)


def unify_amount(cols: Sequence[str] = AMOUNT_COLUMNS) -> Column:
    """Card amount, else bank amount, else its alias, else 0.0."""
    return first_present([F.col(c).cast("double") for c in cols], F.lit(0.0)).alias(
        "transaction_amount"
    )


def unify_label(cols: Sequence[str] = LABEL_COLUMNS) -> Column:
    """Card class, else bank label, else 0. The upstream flag is not a label."""
    return first_present([F.col(c).cast("int") for c in cols], F.lit(0)).alias("is_fraud")


def unify_time(cols: Sequence[str] = TIME_COLUMNS) -> Column:
    """Card seconds, else bank hour, as a double, else 0.0. Units differ by source."""
    return first_present([F.col(c).cast("double") for c in cols], F.lit(0.0)).alias(
        "transaction_time"
    )


def percent(part: Column, whole: Column) -> Column:
    """100 * part / whole, NULL when whole is 0 or NULL."""
    return F.try_divide(part.cast("double") * F.lit(100.0), whole.cast("double"))


def label_name(label: Column, names: Mapping[int, str] = LABEL_NAMES) -> Column:
    """Display name of a fraud label; NULL for any other value."""
    expr = None
    for code, name in names.items():
        expr = F.when(label == code, name) if expr is None else expr.when(label == code, name)
    return expr


def utc_hour(ts: Column) -> Column:
    """Hour of day in UTC, whatever the session time zone."""
    return F.pmod(F.floor(F.unix_micros(ts) / _MICROS_PER_HOUR), F.lit(24)).cast("int")


def utc_date(ts: Column) -> Column:
    """Calendar date in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / _MICROS_PER_DAY).cast("int"))


def utc_day_of_month(ts: Column) -> Column:
    return F.dayofmonth(utc_date(ts))


def date_stamp(d) -> str:
    """A run date as ``yyyyMMdd``, used to name outputs."""
    return d.strftime("%Y%m%d")
