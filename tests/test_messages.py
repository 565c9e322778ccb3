"""Decoding and standardising single messages, including broken ones."""

import json

import pytest

from fraudlens.operators.audits import message_field_profile, quarantine_bad_messages
from fraudlens.operators.standardize import encode_messages, parse_messages, standardize_messages

# (message, expected (time, amount, label), expected is_corrupt)
CASES = [
    ('{"Time":10.0,"Amount":25.5,"Class":1}', (10.0, 25.5, 1), False),
    ('{"Time":10.0,"Amount":25.5,"Class":1.0}', (10.0, 25.5, 1), False),
    ('{"step":3,"amount":900.0,"isFraud":1}', (3.0, 900.0, 1), False),
    ('{"step":3,"bank_amount":900.0,"isFraud":0}', (3.0, 900.0, 0), False),
    ('{"Time":0.0,"step":3,"Amount":0.0,"bank_amount":9.0,"Class":0,"isFraud":1}', (0.0, 0.0, 0), False),
    ('{"step":1,"isFlaggedFraud":1}', (1.0, 0.0, 0), False),
    ('{"Time":5.0,"Amount":"7","Class":1}', (5.0, 0.0, 1), True),
    ('{"Time":5.0,"Amount":NaN,"Class":0}', (5.0, 0.0, 0), False),
    ("{}", (0.0, 0.0, 0), False),
    ("{oops", (0.0, 0.0, 0), True),
    ('{"Time":5,"Amount":1e2,"Class":2}', (5.0, 100.0, 2), False),
    ('{"Time":5.0,"Class":0.5}', (5.0, 0.0, 0), True),
    ('{"Time":"5","step":7}', (7.0, 0.0, 0), True),
    ('{"Amount":"NaN"}', (0.0, 0.0, 0), True),
    ('{"Amount": "Infinity", "Time": 1}', (1.0, 0.0, 0), True),
    ('{"type":"\\"Amount\\":\\"NaN\\"","Amount" : NaN,"other":NaN}', (0.0, 0.0, 0), False),
    ('{"Amount":true,"step":null,"isFraud":[1]}', (0.0, 0.0, 0), True),
    ('{"Amount":12345678901234567890,"Class":1e0}', (0.0, 12345678901234567890.0, 1), False),
    ('{"type":5,"Time":1.0}', (1.0, 0.0, 0), True),
    ('[{"Time":1.0}]', (0.0, 0.0, 0), True),
    ('{"note":"x","Time":2.0,"nested":{"a":[1,2]}}', (2.0, 0.0, 0), False),
]


def _log(spark, values):
    rows = [("payments", 0, i, None, 0, None, None if v is None else bytearray(v.encode())) for i, v in enumerate(values)]
    return spark.createDataFrame(
        rows, "topic string, partition_no int, msg_offset long, publish_ts timestamp, ts_type int, "
              "key binary, value binary")


def test_standardize_cases(spark):
    log = _log(spark, [c[0] for c in CASES])
    got = {r.msg_offset: (r.transaction_time, r.transaction_amount, r.is_fraud)
           for r in standardize_messages(log).collect()}
    for i, (msg, want, _) in enumerate(CASES):
        assert got[i] == want, msg


def test_corrupt_flags(spark):
    log = _log(spark, [c[0] for c in CASES])
    got = {r.msg_offset: r.is_corrupt for r in parse_messages(log).collect()}
    for i, (msg, _, corrupt) in enumerate(CASES):
        assert got[i] is corrupt, msg


def test_case_sensitive_keys_and_text_kept(spark):
    msg = '{"Amount":1.5,"amount":2.5,"bank_amount":3.5,"type":" cash_in ","data_source":"Bank_Sim "}'
    r = parse_messages(_log(spark, [msg])).first()
    assert (r.card_amount, r.bank_amount, r.bank_amount_alias) == (1.5, 2.5, 3.5)
    assert r.type == " cash_in " and r.data_source == "Bank_Sim "


def test_null_value_is_corrupt_and_sourceless(spark):
    log = _log(spark, [None])
    r = standardize_messages(log).first()
    assert (r.transaction_time, r.transaction_amount, r.is_fraud, r.data_source) == (0.0, 0.0, 0, None)
    assert parse_messages(log).first().is_corrupt is True


def test_quarantine_reasons(spark):
    log = _log(spark, ["{oops", '{"Amount":"7"}', "{}", '{"Amount":NaN}', '{"note":"unknown key"}'])
    got = {r.msg_offset: r.reason for r in quarantine_bad_messages(log).collect()}
    assert got == {0: "malformed", 1: "mistyped"}


@pytest.mark.parametrize("label,want", [("1", 1), ("1.0", 1), ("0.0", 0), ("-0.0", 0),
                                        ("-2147483648", -2147483648), ("2147483648", 0)])
def test_integral_labels(spark, label, want):
    r = standardize_messages(_log(spark, [f'{{"Class":{label}}}'])).first()
    assert r.is_fraud == want


def test_out_of_range_integer_is_mistyped(spark):
    r = parse_messages(_log(spark, ['{"Class": 2147483648}', '{"Class": -2147483648}'])).collect()
    assert [(x.Class, x.is_corrupt) for x in sorted(r, key=lambda x: x.msg_offset)] == [
        (None, True), (-2147483648, False)]


def test_nan_is_published_as_a_number(spark):
    # Made-up rows; the text column imitates an encoded NaN.
    rows = spark.createDataFrame([(float("nan"), 1.5, '"Amount":"NaN"'), (2.0, None, "NaN")],
                                 "Amount double, Time double, note string")
    texts = [r.value for r in encode_messages(rows, "card").collect()]
    assert texts[0].startswith('{"Amount":NaN,"Time":1.5,')
    assert [json.loads(t)["note"] for t in texts] == ['"Amount":"NaN"', "NaN"]
    parsed = parse_messages(encode_messages(rows, "card"), ["Time", "card_amount"], keep=())
    assert not any(r.is_corrupt for r in parsed.collect())


def test_field_profile_counts_keys_once_per_message(spark):
    texts = ['{"a":1,"a":2.5,"data_source":"s"}', '{"a":12345678901234567890,"data_source":"s"}',
             '{"a":-1234567890123456789012345678901234567890123,"b":1e3,"data_source":"s"}',
             '{"a":12345678901234567890.0,"b":NaN,"data_source":"s"}', '{"a":null,"data_source":5,"b":"7"}', "[1]"]
    rows = {(r.data_source, r.field): tuple(r)[2:] for r in message_field_profile(_log(spark, texts)).collect()}
    assert rows == {("s", "a"): (4, 2, 2, 0, 0), ("s", "b"): (2, 0, 2, 0, 0), ("s", "data_source"): (4, 0, 0, 4, 0),
                    (None, "a"): (1, 0, 0, 0, 1), (None, "b"): (1, 0, 0, 1, 0), (None, "data_source"): (1, 1, 0, 0, 0)}
