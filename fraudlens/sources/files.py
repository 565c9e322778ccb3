"""Feed CSV files, the end-of-run text export and dated report tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from fraudlens.functions.columns import date_stamp

NULL_TEXT = "NULL"


def read_feed_csv(spark: SparkSession, path: str, schema: T.StructType | None = None,
                  multi_line: bool = False) -> DataFrame:
    """A raw feed delivered as headed, comma-separated UTF-8 text.

    With ``schema`` the declared types are applied and nothing is inferred;
    an empty field is NULL and text keeps its spaces. Files stay splittable
    unless ``multi_line`` allows quoted line breaks.
    """
    reader = spark.read.option("header", True).option("mode", "FAILFAST")
    reader = reader.option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
    reader = reader.option("encoding", "UTF-8").option("multiLine", multi_line)
    # A quote inside quoted text is doubled; a backslash is a plain character.
    reader = reader.option("quote", '"').option("escape", '"')
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", True)
    return reader.csv(path)


def export_name(prefix: str, run_date: dt.date) -> str:
    return f"{prefix}{date_stamp(run_date)}"


def export_tsv(df: DataFrame, out_dir: str, run_date: dt.date, prefix: str = "fraud_summary_") -> str:
    """Write a small result as tab-separated text with a header, named by date.

    NULL is written as the text NULL. The result is an aggregate, so one
    file is written.
    """
    path = f"{out_dir.rstrip('/')}/{export_name(prefix, run_date)}"
    (df.coalesce(1).write.mode("overwrite").option("sep", "\t").option("header", True)
     .option("nullValue", NULL_TEXT).option("encoding", "UTF-8").csv(path))
    return path


def read_tsv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return (spark.read.schema(schema).option("sep", "\t").option("header", True)
            .option("nullValue", NULL_TEXT).csv(path))


def write_report_tables(tables: dict[str, DataFrame], out_dir: str, run_date: dt.date) -> dict[str, str]:
    """Save each report table under ``<out_dir>/<name>/run_date=<yyyyMMdd>``.

    Each date is its own folder, overwritten whole: writing again for the
    same date replaces that date, even with no rows, and leaves other dates
    as they are. Reading ``<out_dir>/<name>`` gives every date.
    """
    stamp = date_stamp(run_date)
    paths = {}
    for name, df in tables.items():
        path = f"{out_dir.rstrip('/')}/{name}/run_date={stamp}"
        df.write.mode("overwrite").parquet(path)
        paths[name] = path
    return paths


def read_report_table(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    """A saved report table across all run dates, ``run_date`` kept as text."""
    path = f"{out_dir.rstrip('/')}/{name}"
    one = spark.read.option("recursiveFileLookup", True).parquet(path).schema
    schema = T.StructType([f for f in one.fields if f.name != "run_date"]
                          + [T.StructField("run_date", T.StringType())])
    return spark.read.schema(schema).parquet(path)
