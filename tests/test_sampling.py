"""The capped sample's size rule and its independence from partitioning."""

import pytest
from pyspark.sql import functions as F

from fraudlens.operators.sampling import capped_sample, sample_size


@pytest.mark.parametrize("n,k", [(0, 0), (1000, 1000), (1001, 100), (1500, 150), (9999, 999),
                                 (10000, 1000), (284807, 1000)])
def test_size_rule(n, k):
    assert sample_size(n) == k


@pytest.mark.parametrize("n", [0, 999, 1001, 2500, 12000])
def test_sample_size_and_no_reuse(spark, n):
    # Every tenth row is repeated, as extracts repeat records.
    df = spark.range(n).select((F.col("id") - F.col("id") % 10 * 0).alias("k"), (F.col("id") % 7).alias("v"))
    df = df.unionByName(df.where("k % 10 = 0")) if n else df
    total = df.count()
    s = capped_sample(df, order_key=["k"])
    assert s.count() == sample_size(total)
    picked = s.groupBy("k").count().collect()
    available = {r.k: r["count"] for r in df.groupBy("k").count().collect()}
    assert all(r["count"] <= available[r.k] for r in picked)


def test_independent_of_partitioning(spark):
    df = spark.range(5000).select((F.col("id") * 7919 % 5003).alias("k"), (F.col("id") % 13).alias("v"))
    a = sorted(tuple(r) for r in capped_sample(df.repartition(3)).collect())
    b = sorted(tuple(r) for r in capped_sample(df.repartition(11, "v")).collect())
    assert a == b and len(a) == 500


def test_seed_changes_choice(spark):
    df = spark.range(5000).select(F.col("id").alias("k"))
    a = {r.k for r in capped_sample(df, seed=42).collect()}
    b = {r.k for r in capped_sample(df, seed=7).collect()}
    assert a != b
