"""Jobs over the movements of money between accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fraudlens.operators import influence, moves
from fraudlens.sources.tables import new_work_dir, read_table, stream_table
from fraudlens.streaming.pass_through import PAIR_SCHEMA, write_pass_through

MOVES = "account_moves"


def balance_gap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movements whose opening balance contradicts what the account's previous one left."""
    return moves.balance_gaps(read_table(spark, data_dir, MOVES))


def returning_money(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movements whose money comes back to the sender within three days."""
    return moves.returning_money(read_table(spark, data_dir, MOVES))


def influential_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How central each account is in the flow of money: its part of all influence."""
    return influence.account_influence(read_table(spark, data_dir, MOVES))


def stream_pass_through(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transfers that are cashed out in the same amount within a day, flagged while movements stream in."""
    work = new_work_dir(spark, "pass-through")
    write_pass_through(stream_table(spark, data_dir, MOVES), f"{work}/pairs", f"{work}/checkpoint").awaitTermination()
    return spark.read.schema(PAIR_SCHEMA).parquet(f"{work}/pairs")


JOBS = ("balance_gap_audit", "returning_money", "influential_accounts", "stream_pass_through")
