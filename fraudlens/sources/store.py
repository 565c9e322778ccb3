"""The transaction store: detail rows, per-batch summaries and a batch ledger.

Tables are Parquet folders partitioned by run and micro-batch
(``_run``/``_batch``). A batch is written with dynamic partition overwrite, so
writing it again replaces it instead of adding to it. The ledger gets one
small row per batch after both tables are written; readers see only batches
the ledger lists, so a failure between the detail and the summary write
never shows half a batch, and the retry repairs it. Ids continue from the
ledger's largest id.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fraudlens.operators.joins import join_small
from fraudlens.schemas import DETAIL_SCHEMA, SUMMARY_SCHEMA

RUN, BATCH = "_run", "_batch"
# Runs named so replace everything committed before them.
REPLACEMENT = "replacement-"
_PARTS = [T.StructField(RUN, T.StringType()), T.StructField(BATCH, T.LongType())]
LEDGER_SCHEMA = T.StructType(
    _PARTS
    + [
        T.StructField("detail_first", T.LongType()),
        T.StructField("detail_last", T.LongType()),
        T.StructField("summary_first", T.LongType()),
        T.StructField("summary_last", T.LongType()),
        T.StructField("committed_at", T.TimestampType()),
    ]
)


def _stored(schema: T.StructType) -> T.StructType:
    return T.StructType(list(schema.fields) + _PARTS)


@dataclass
class ParquetStore:
    """A store rooted at one folder, shared by every executor.

    One ingest stream writes a store at a time; ids continue from the
    ledger, so two concurrent writers would hand out the same ids.
    """

    spark: SparkSession
    root: str
    # Runs by which this object has replaced the tables.
    replacements: list[str] = field(default_factory=list)

    @property
    def detail_path(self) -> str:
        return f"{self.root}/transactions"

    @property
    def summary_path(self) -> str:
        return f"{self.root}/transaction_summary"

    @property
    def ledger_path(self) -> str:
        return f"{self.root}/batch_ledger"

    def _empty(self, schema: T.StructType) -> DataFrame:
        return self.spark.createDataFrame([], schema)

    def reset(self) -> None:
        """Replace all three tables with empty ones."""
        for path, schema in ((self.detail_path, _stored(DETAIL_SCHEMA)),
                             (self.summary_path, _stored(SUMMARY_SCHEMA)),
                             (self.ledger_path, LEDGER_SCHEMA)):
            (self._empty(schema).write.mode("overwrite").option("partitionOverwriteMode", "static")
             .partitionBy(RUN, BATCH).parquet(path))

    def ledger(self) -> DataFrame:
        """Batches whose rows count: the latest replacement and what was written since."""
        every = self.spark.read.schema(LEDGER_SCHEMA).parquet(self.ledger_path)
        latest = every.where(F.col(RUN).startswith(REPLACEMENT)).agg(F.max("committed_at")).first()[0]
        return every if latest is None else every.where(F.col("committed_at") >= F.lit(latest))

    def _committed(self, path: str, schema: T.StructType) -> DataFrame:
        rows = self.spark.read.schema(_stored(schema)).parquet(path)
        done = self.ledger().select(F.col(RUN).alias("_lr"), F.col(BATCH).alias("_lb"))
        on = (F.col(RUN) == F.col("_lr")) & (F.col(BATCH) == F.col("_lb"))
        return join_small(rows, done, on, "left_semi")

    def detail(self, with_batch: bool = False) -> DataFrame:
        """Committed detail rows with the detail table's columns."""
        extra = [RUN, BATCH] if with_batch else []
        return self._committed(self.detail_path, DETAIL_SCHEMA).select(*DETAIL_SCHEMA.names, *extra)

    def summary(self) -> DataFrame:
        """Committed summary rows with the summary table's columns."""
        return self._committed(self.summary_path, SUMMARY_SCHEMA).select(*SUMMARY_SCHEMA.names)

    def last_ids(self, run: str, batch: int) -> tuple[int, int]:
        """Largest detail and summary ids committed by any other batch."""
        other = self.ledger().where(~((F.col(RUN) == run) & (F.col(BATCH) == batch)))
        row = other.agg(F.max("detail_last").alias("d"), F.max("summary_last").alias("s")).first()
        return int(row["d"] or 0), int(row["s"] or 0)

    def _write(self, df: DataFrame, path: str) -> None:
        (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(RUN, BATCH).parquet(path))

    def write_batch(self, run: str, batch: int, detail: DataFrame, summary: DataFrame,
                    detail_ids: tuple[int, int], summary_ids: tuple[int, int],
                    after_detail=None) -> None:
        """Write one batch: detail rows, then summary rows, then its ledger row.

        ``after_detail`` is called between the detail and the summary write.
        """
        tag = [F.lit(run).alias(RUN), F.lit(batch).cast("long").alias(BATCH)]
        self._write(detail.select(*DETAIL_SCHEMA.names, *tag), self.detail_path)
        if after_detail:
            after_detail()
        self._write(summary.select(*SUMMARY_SCHEMA.names, *tag), self.summary_path)
        entry = self.spark.createDataFrame(
            [(run, batch, detail_ids[0], detail_ids[1], summary_ids[0], summary_ids[1])],
            "_run string, _batch long, detail_first long, detail_last long, "
            "summary_first long, summary_last long",
        ).withColumn("committed_at", F.current_timestamp())
        self._write(entry.select(*LEDGER_SCHEMA.names), self.ledger_path)

    def replace(self, detail: DataFrame, summary: DataFrame, last_detail: int, last_summary: int) -> None:
        """Replace both tables with one batch; new ids will follow the last ones given.

        The new rows are written beside the old ones. They take their place
        with the ledger row, the last write, so a failure before it leaves the
        store as it was.
        """
        run = f"{REPLACEMENT}{uuid.uuid4().hex}"
        self.replacements.append(run)
        self.write_batch(run, 0, detail, summary, (1, last_detail), (1, last_summary))

    def purge(self) -> int:
        """Delete for good the replacements that this store object wrote and that no longer show.

        That frees their rows in both tables; returns how many runs were deleted.
        Readers never see any of them, so a purge that is cut short harms nothing
        and the next one finishes it. Runs written elsewhere are left to their writers.
        """
        shown = {r[0] for r in self.ledger().select(RUN).distinct().collect()}
        hidden = [run for run in self.replacements if run not in shown]
        jvm, conf = self.spark._jvm, self.spark._jsc.hadoopConfiguration()
        for run in hidden:
            # The ledger goes last: a run it lists may still have rows.
            for table in (self.detail_path, self.summary_path, self.ledger_path):
                path = jvm.org.apache.hadoop.fs.Path(f"{table}/{RUN}={run}")
                path.getFileSystem(conf).delete(path, True)
            self.replacements.remove(run)
        return len(hidden)


def query_store(store: ParquetStore, sql: str) -> DataFrame:
    """Run Spark SQL over the store's committed tables.

    The tables are visible to the query as ``transactions`` and
    ``transaction_summary``; filters and aggregates in ``sql`` are planned
    against the Parquet scans like any other query.
    """
    return query_tables(store.detail(), store.summary(), sql)


def query_tables(transactions: DataFrame, summary: DataFrame, sql: str) -> DataFrame:
    """Run Spark SQL over ``transactions`` and ``transaction_summary``, given as DataFrames.

    The session's own temporary views of these names are put back afterwards.
    """
    spark = transactions.sparkSession
    own = {t.name: spark.table(t.name) for t in spark.catalog.listTables()
           if t.isTemporary and t.name in ("transactions", "transaction_summary")}
    transactions.createOrReplaceTempView("transactions")
    summary.createOrReplaceTempView("transaction_summary")
    try:
        # Names are resolved here, so the result doesn't need the views.
        return spark.sql(sql)
    finally:
        for name in ("transactions", "transaction_summary"):
            spark.catalog.dropTempView(name)
            if name in own:
                own[name].createOrReplaceTempView(name)


def detail_columns(rows: DataFrame) -> DataFrame:
    """Canonical rows (plus ``id``) padded with the detail table's other columns as NULL."""
    present = set(rows.columns)
    return rows.select(*[
        F.col(f.name) if f.name in present else F.lit(None).cast(f.dataType).alias(f.name)
        for f in DETAIL_SCHEMA.fields
    ])


def jdbc_write(df: DataFrame, url: str, table: str, mode: str = "append", **options: str) -> None:
    """Write to a database table over JDBC; the caller supplies credentials."""
    df.write.format("jdbc").options(url=url, dbtable=table, **options).mode(mode).save()


def jdbc_read(spark: SparkSession, url: str, *, table: str | None = None, query: str | None = None,
              **options: str) -> DataFrame:
    """Read a table, or push an aggregate ``query`` down to the database.

    Pass ``partitionColumn``, ``lowerBound``, ``upperBound`` and
    ``numPartitions`` to read a large table in parallel.
    """
    if (table is None) == (query is None):
        raise ValueError("give exactly one of table or query")
    src = {"dbtable": table} if table else {"query": query}
    return spark.read.format("jdbc").options(url=url, **src, **options).load()
