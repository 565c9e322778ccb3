"""Named Parquet tables in a data folder, and a shared scratch location."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from fraudlens.schemas import FEED_REGISTRY_SCHEMA, FeedSpec


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One table of a data folder, stored as ``<name>.parquet``."""
    return spark.read.parquet(table_path(data_dir, name))


def stream_table(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int = 100) -> DataFrame:
    """The same table as a stream of its files, oldest first."""
    path = table_path(data_dir, name)
    # A stream reads a plain path only if it is a folder; a pattern matches a single file too.
    return (spark.readStream.schema(spark.read.parquet(path).schema)
            .option("maxFilesPerTrigger", max_files_per_trigger).parquet(f"{path[:-1]}[{path[-1]}]"))


def read_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feed_registry").select(
        *[f.name for f in FEED_REGISTRY_SCHEMA.fields]
    )


def feed_specs(registry: DataFrame) -> list[FeedSpec]:
    """The registry's feeds that have a raw table, ordered by tag.

    The registry lists expected feeds; it is configuration and has one row per
    feed, so it is read on the driver.
    """
    rows = registry.where("feed_table IS NOT NULL").orderBy("data_source").collect()
    return [FeedSpec(**r.asDict()) for r in rows]


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and intermediate tables.

    Taken from ``spark.checkpoint.dir``. Only a local session without that
    setting gets a fresh folder of its own, which is then set as the
    checkpoint folder; a cluster without it is an error.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if base:
        return base.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    base = tempfile.mkdtemp(prefix="fraudlens-")
    spark.sparkContext.setCheckpointDir(base)
    return base


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the shared folder for one job run."""
    return f"{shared_dir(spark)}/fraudlens/{name}-{uuid.uuid4().hex}"

