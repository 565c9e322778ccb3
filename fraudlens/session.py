"""A SparkSession with the settings these jobs are tuned for."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings applied unless the caller overrides them.
RECOMMENDED = {
    # Re-plan joins and partition counts from measured sizes.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Generated methods above the JIT's size limit fall back to split code.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Processing hours and dates are reported in UTC.
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "fraudlens", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Get or create a session with ``RECOMMENDED`` settings, then ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(RECOMMENDED)
    settings.update({k: str(v) for k, v in (conf or {}).items()})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
