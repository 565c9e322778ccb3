"""Physical plans: no Python in the hot path, pruned scans, pushed filters."""

import pytest
from pyspark.sql import functions as F

from fraudlens.operators import drift, payments
from fraudlens.operators.quantiles import exact_quantiles
from fraudlens.operators.standardize import filter_source, parse_messages, standardize_messages
from fraudlens.plans.catalog import jobs

from .conftest import data_dir

# Jobs whose plans are pure DataFrame work over the given tables.
READ_ONLY = [
    "fraud_summary", "headline_stats", "class_counts", "class_counts_by_source", "median_amount_by_class",
    "amount_box_stats", "source_share", "avg_amount_by_source_label", "dataset_profile", "metrics_by_dataset",
    "run_overview", "source_overview", "enrich_source_average", "rerun_batch_audit", "parse_messages",
    "standardize_messages", "message_fraud_summary", "replayed_message_audit", "message_field_profile",
    "wire_round_trip_summary", "batch_standardize_feeds", "feed_repeat_audit", "assign_store_ids",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _formatted(df) -> str:
    return df._jdf.queryExecution().explainString(
        df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))


@pytest.fixture
def fixed_plans(spark):
    """Plans that don't change while they run, so that their nodes keep what they counted."""
    before = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield
    spark.conf.set("spark.sql.adaptive.enabled", before)


def _shuffled_rows(df) -> int:
    """Rows that all shuffles of ``df`` move."""
    def below(node) -> int:
        written, children = node.metrics().get("shuffleRecordsWritten"), node.children()
        return (written.get().value() if written.isDefined() else 0) + sum(below(children.apply(i)) for i in range(children.size()))

    df.collect()
    return below(df._jdf.queryExecution().executedPlan())


@pytest.mark.parametrize("name", READ_ONLY)
def test_no_python_udf(spark, name):
    plan = _plan(jobs()[name](spark, data_dir("sf0.001")))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


@pytest.mark.parametrize("name", ["standardize_messages", "parse_messages", "message_fraud_summary"])
def test_one_json_parse_per_message(spark, name):
    df = jobs()[name](spark, data_dir("sf0.001"))
    assert df._jdf.queryExecution().optimizedPlan().toString().count("from_json") == 1


def test_scan_reads_only_needed_columns(spark):
    text = _formatted(jobs()["fraud_summary"](spark, data_dir("sf0.001")))
    schema = [ln for ln in text.splitlines() if ln.startswith("ReadSchema")]
    assert schema == ["ReadSchema: struct<transaction_amount:double,is_fraud:int,data_source:string>"]


def test_source_filter_reaches_the_scan(spark):
    tx = spark.read.parquet(f"{data_dir('sf0.001')}/txn_detail.parquet")
    text = _formatted(filter_source(tx, "bank_sim").groupBy("is_fraud").count())
    assert "PushedFilters: [IsNotNull(data_source), EqualTo(data_source,bank_sim)]" in text


def test_exact_quantiles_shuffle_counts_not_values(spark):
    df = spark.range(1000).select((F.col("id") % 3).alias("g"), F.col("id").cast("double").alias("x"))
    plan = exact_quantiles(df, ["g"], "x", [0.5], ["m"])._jdf.queryExecution().executedPlan().toString()
    lines = plan.splitlines()
    first = max(i for i, line in enumerate(lines) if "Exchange hashpartitioning" in line)
    # What is shuffled first has been counted within its task.
    assert "partial_count" in lines[first + 1] and "rangepartitioning" not in plan


def test_drift_does_not_move_amounts_for_every_date_compared(spark, fixed_plans, monkeypatch):
    monkeypatch.setattr(drift, "RANGES", 3)
    tx = spark.range(4000).selectExpr(
        "'a' AS data_source", "timestamp'2026-05-01' + make_dt_interval(id % 20) AS processed_timestamp",
        "double(id) AS transaction_amount")
    assert _shuffled_rows(drift.amount_drift(tx)) < 4 * 4000


def test_velocity_moves_no_hours_without_payments(spark, fixed_plans):
    paid = spark.range(3000).selectExpr("id AS source_key", "int(id % 700) AS step", "double(id) AS amount",
                                        "string(id) AS nameOrig", "string(id % 900) AS nameDest")
    assert _shuffled_rows(payments.recipient_velocity(paid)) <= 6 * 3000


# The JIT does not compile methods with more bytecode.
LARGEST_COMPILED_METHOD = 8000


@pytest.mark.parametrize("decode", [parse_messages, standardize_messages])
def test_generated_decode_can_be_compiled(spark, decode):
    log = spark.read.parquet(f"{data_dir('sf0.001')}/message_log.parquet")
    plan = decode(log)._jdf.queryExecution().executedPlan()
    debug = getattr(getattr(spark._jvm.org.apache.spark.sql.execution.debug, "package$"), "MODULE$")
    code = debug.codegenStringSeq(plan)
    assert code.size() > 0
    assert all(code.apply(i)._3().maxMethodCodeSize() < LARGEST_COMPILED_METHOD for i in range(code.size()))
