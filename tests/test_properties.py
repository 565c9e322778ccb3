"""Properties over generated rows: exact JSON round trip, sample size."""

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from fraudlens.operators.sampling import capped_sample, sample_size
from fraudlens.operators.standardize import encode_messages, parse_messages
from fraudlens.schemas import BANK_FEED_SCHEMA

finite = st.floats(allow_nan=False, allow_infinity=False, width=64)
text = st.text(alphabet=st.characters(codec="utf-8", exclude_categories=("Cs",)), max_size=12)


def maybe(s):
    return st.one_of(st.none(), s)


ROW = st.tuples(
    st.integers(min_value=0, max_value=2**62), maybe(st.integers(-2**31, 2**31 - 1)), maybe(text), maybe(finite),
    maybe(text), maybe(finite), maybe(finite), maybe(text), maybe(finite), maybe(finite),
    maybe(st.integers(-2**31, 2**31 - 1)), maybe(st.integers(-2**31, 2**31 - 1)),
)
COLUMNS = {"amount": "bank_amount"}

SLOW = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return a == b or (math.isnan(a) and math.isnan(b))
    return a == b


@SLOW
@given(rows=st.lists(ROW, min_size=1, max_size=40))
def test_bank_rows_round_trip_through_json(spark, rows):
    df = spark.createDataFrame(rows, BANK_FEED_SCHEMA)
    msgs = encode_messages(df, "bank_sim").selectExpr("CAST(value AS BINARY) AS value", "0 AS partition_no",
                                                      "CAST(0 AS BIGINT) AS msg_offset")
    cols = [COLUMNS.get(c, c) for c in BANK_FEED_SCHEMA.names if c != "source_key"]
    back = parse_messages(msgs, cols + ["data_source"], keep=()).collect()
    want = sorted((tuple(r[1:]) for r in rows), key=repr)
    got = sorted((tuple(r[c] for c in cols) for r in back), key=repr)
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert all(_same(x, y) for x, y in zip(g, w)), (g, w)
    assert all(r["data_source"] == "bank_sim" and not r["is_corrupt"] for r in back)


@SLOW
@given(n=st.integers(min_value=0, max_value=3000), seed=st.integers(0, 1000))
def test_sample_size_rule_holds(spark, n, seed):
    df = spark.range(n).selectExpr("id % 97 AS k", "id")
    assert capped_sample(df, seed=seed).count() == sample_size(n)
