"""Message sources and sinks: a landed message folder, or a Kafka topic.

Whatever the transport, messages come out with the message-log columns:
``topic``, ``partition_no``, ``msg_offset``, ``publish_ts``, ``ts_type``,
``key`` and ``value``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlens.schemas import MESSAGE_LOG_SCHEMA

_LOG_COLUMNS = [f.name for f in MESSAGE_LOG_SCHEMA.fields]


def _as_log(text: DataFrame) -> DataFrame:
    nulls = {f.name: F.lit(None).cast(f.dataType) for f in MESSAGE_LOG_SCHEMA.fields}
    nulls["value"] = F.col("value").cast("binary")
    return text.select(*[nulls[c].alias(c) for c in _LOG_COLUMNS])


def read_message_log(spark: SparkSession, path: str, *, streaming: bool = False,
                     file_name: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Messages landed as Parquet files with the message-log columns.

    ``file_name`` restricts the read to files of that name inside ``path``.
    """
    reader = spark.readStream if streaming else spark.read
    reader = reader.schema(MESSAGE_LOG_SCHEMA)
    if streaming:
        # A stream reads a plain path only if it is a folder; a pattern matches a single file too.
        path = path.rstrip("/")
        path = f"{path[:-1]}[{path[-1]}]"
    if file_name:
        reader = reader.option("pathGlobFilter", file_name)
    if streaming and max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path).select(*_LOG_COLUMNS)


def read_message_folder(spark: SparkSession, path: str, *, streaming: bool = False,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Messages landed as text files, one JSON object per line.

    Lines carry no broker metadata, so those columns are NULL.
    """
    reader = spark.readStream if streaming else spark.read
    if streaming and max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return _as_log(reader.text(path))


def kafka_options(bootstrap_servers: str, topic: str, starting_offsets: str = "earliest",
                  **extra: str) -> dict[str, str]:
    """Options for Spark's Kafka source (needs the spark-sql-kafka package)."""
    opts = {"kafka.bootstrap.servers": bootstrap_servers, "subscribe": topic,
            "startingOffsets": starting_offsets}
    opts.update(extra)
    return opts


def read_kafka(spark: SparkSession, options: dict[str, str], *, streaming: bool = True) -> DataFrame:
    """Messages from a Kafka topic, renamed to the message-log columns."""
    reader = spark.readStream if streaming else spark.read
    df = reader.format("kafka").options(**options).load()
    return df.select(
        "topic", F.col("partition").alias("partition_no"), F.col("offset").alias("msg_offset"),
        F.col("timestamp").alias("publish_ts"), F.col("timestampType").alias("ts_type"), "key", "value",
    )


def write_message_folder(messages: DataFrame, path: str) -> None:
    """Append messages (a ``value`` text column) to a folder as JSON lines.

    Each task writes its own file, so publishing scales with the cluster.
    """
    messages.select(F.col("value").cast("string")).write.mode("append").text(path)


def write_kafka(messages: DataFrame, bootstrap_servers: str, topic: str, **extra: str) -> None:
    """Publish messages to a Kafka topic without keys, waiting for all replicas."""
    opts = {"kafka.bootstrap.servers": bootstrap_servers, "topic": topic, "kafka.acks": "all",
            "kafka.retries": "10", "kafka.request.timeout.ms": "30000", "kafka.max.block.ms": "60000"}
    opts.update(extra)
    messages.select(F.col("value").cast("string")).write.format("kafka").options(**opts).save()
