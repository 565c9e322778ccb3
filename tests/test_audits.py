"""Audits on rows built by the test, including awkward values."""

from fraudlens.operators.audits import column_nulls, repeat_audit, replayed_message_audit


def test_repeat_audit_counts_like_distinct(spark):
    rows = [(1, 0.0, "a"), (1, -0.0, "a"), (2, None, "b"), (2, None, "b"), (3, float("nan"), None),
            (3, float("nan"), None), (4, 1.5, " b"), (5, 1.5, "b")]
    df = spark.createDataFrame(rows, "source_key long, x double, t string")
    r = repeat_audit(df, "t").first()
    assert (r.rows, r.distinct_rows, r.repeated_rows, r.keys_repeated) == (8, df.distinct().count(), 3, 3)


def test_column_nulls_ignores_nan_and_blank_text(spark):
    rows = [(float("nan"), ""), (None, " "), (1.0, None)]
    got = {r.column_name: (r.rows, r.null_count) for r in column_nulls(
        spark.createDataFrame(rows, "x double, t string"), "f").collect()}
    assert got == {"x": (3, 1), "t": (3, 1)}


def test_replayed_payloads_compare_bytes(spark):
    rows = [(bytearray(b'{"a":1}'), "2026-05-01 00:00:00"), (bytearray(b'{"a":1}'), "2026-05-02 00:00:00"),
            (bytearray(b'{"a": 1}'), "2026-05-03 00:00:00"), (None, "2026-05-04 00:00:00"),
            (None, "2026-05-05 00:00:00")]
    df = spark.createDataFrame(rows, "value binary, publish_ts string").selectExpr(
        "value", "CAST(publish_ts AS TIMESTAMP) AS publish_ts")
    out = replayed_message_audit(df).collect()
    assert [(r.payload, r.copies) for r in out] == [('{"a":1}', 2)]
    assert str(out[0].first_publish_ts).startswith("2026-05-01") and str(out[0].last_publish_ts).startswith("2026-05-02")
