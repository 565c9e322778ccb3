"""Dense ids: exact range, no repeats, and stable across reruns."""

from pyspark.sql import functions as F

from fraudlens.operators.ids import assign_ids


def _triples(d):
    return sorted((r.p, r.o, r.id) for r in d.collect())


def test_dense_unique_and_stable(spark):
    df = spark.range(2500).select((F.col("id") % 17).alias("p"), F.col("id").alias("o"))
    df = df.unionByName(df.where("o < 100"))  # repeated rows
    a = assign_ids(df.repartition(5), 1000, ["p", "o"])
    ids = [r.id for r in a.collect()]
    assert sorted(ids) == list(range(1001, 1001 + df.count()))
    b = assign_ids(df.repartition(13, "p"), 1000, ["p", "o"], buckets=40)
    c = assign_ids(df.repartition(2), 1000, ["p", "o"], buckets=40)
    assert _triples(b) == _triples(c)


def test_empty_input(spark):
    df = spark.range(0).select(F.col("id").alias("o"))
    assert assign_ids(df, 5).count() == 0


def test_many_copies_expand_in_chunks(spark):
    hot = spark.range(3000).select(F.lit(7).alias("p"), F.lit(1).alias("o"))
    rest = spark.range(500).select((F.col("id") % 5).alias("p"), F.col("id").alias("o"))
    df = hot.unionByName(rest)
    out = assign_ids(df, 10, ["p", "o"], copies_per_chunk=128).collect()
    assert sorted(r.id for r in out) == list(range(11, 11 + 3500))
    assert sum(1 for r in out if (r.p, r.o) == (7, 1)) == 3000


def test_unique_order_path(spark):
    df = spark.range(3000).select((F.col("id") % 7).alias("p"), F.col("id").alias("o"), (F.col("id") % 3).alias("v"))
    a = assign_ids(df.repartition(4), 99, ["p", "o"], unique_order=True)
    b = assign_ids(df.repartition(9), 99, ["p", "o"], unique_order=True)
    assert sorted(r.id for r in a.collect()) == list(range(100, 3100))
    assert _triples(a) == _triples(b)
