"""Every named job, for the command line and for tests."""

from __future__ import annotations

from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from fraudlens.plans import accounts, feeds, messages, models, pipeline, store_reports

Job = Callable[[SparkSession, str], DataFrame]

_MODULES = (store_reports, feeds, accounts, messages, pipeline, models)
SQL_DIR = Path(__file__).with_name("sql")


def jobs() -> dict[str, Job]:
    """Job name -> function of (spark, data_dir), from each module's ``JOBS``."""
    out: dict[str, Job] = {}
    for mod in _MODULES:
        for name in mod.JOBS:
            out[name] = getattr(mod, name)
    return out


def expected_sql(name: str) -> str | None:
    """DuckDB SQL stating what job ``name`` returns, where it can be stated."""
    path = SQL_DIR / f"{name}.sql"
    return path.read_text() if path.exists() else None
