"""Encode rows as flat JSON messages and decode messages into the envelope.

Number fields are parsed as doubles, and the parser itself reports a value of
another kind. Text fields are parsed as ``variant``, because a typed parse would
turn a number into text. That gives exact answers to questions a plain typed
parse gets wrong: a number sent where text belongs, a label written as ``1.0``,
a quoted ``"NaN"`` amount, or the bare ``NaN`` token.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraudlens.schemas import ENVELOPE, EnvelopeField

CORRUPT_COLUMN = "_corrupt_record"

# JSON number kinds as reported by schema_of_variant.
_INTEGER_KINDS = ("TINYINT", "SMALLINT", "INT", "BIGINT")
_FLOAT_KINDS = ("FLOAT", "DOUBLE")
_INT_MIN, _INT_MAX = -2147483648, 2147483647


def encode_json(*cols: str | Column) -> Column:
    """One flat JSON object per row; NULL columns are left out."""
    return F.to_json(F.struct(*cols), {"ignoreNullFields": "true"})


def bare_nan(text: Column, columns: Sequence[str]) -> Column:
    """Encoded rows with each NaN of the given number columns as the bare token, not as text.

    Quotes inside a value are escaped, so the pattern matches keys only.
    """
    if not columns:
        return text
    key = "|".join(map(re.escape, columns))
    has_nan = reduce(or_, [F.isnan(F.col(_quote(c))) for c in columns])
    return F.when(has_nan, F.regexp_replace(text, f'("(?:{key})":)"NaN"', "$1NaN")).otherwise(text)


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _parse_schema(fields: Sequence[EnvelopeField], names: Sequence[str]) -> str:
    parts = [f"{_quote(n)}: {'variant' if f.kind == 'string' else 'double'}" for f, n in zip(fields, names)]
    parts.append(f"{CORRUPT_COLUMN}: string")
    return "struct<" + ", ".join(parts) + ">"


def variant_kind(v: Column) -> Column:
    """``integer``, ``decimal``, ``text``, ``null`` or ``other`` for a JSON value.

    ``integer`` means a number written without fraction or exponent. The bare
    ``NaN`` token counts as ``decimal``. A missing value gives SQL NULL.
    """
    k = F.schema_of_variant(v)
    return (
        F.when(v.isNull(), F.lit(None).cast("string"))
        .when(k.isin(*_INTEGER_KINDS), "integer")
        .when(k.startswith("DECIMAL") | k.isin(*_FLOAT_KINDS), "decimal")
        .when(k == "STRING", "text")
        .when(k == "VOID", "null")
        .otherwise("other")
    )


def exceeds_long(v: Column) -> Column:
    """Whether a JSON number is held as if it were beyond 64-bit integers."""
    return F.coalesce(F.schema_of_variant(v).rlike(r"^DECIMAL\((19|[23][0-9]),0\)$|^DOUBLE$"), F.lit(False))


def _plain_numbers(text: Column, fields: Sequence[EnvelopeField]) -> Column:
    """JSON text in which number fields hold no NaN: the bare token becomes null, and
    quoted text that the parser would take for a number becomes text that it rejects.

    Quotes inside a value are escaped, so the patterns match keys only.
    """
    keys = "|".join(re.escape(f.key) for f in fields if f.kind != "string")
    if not keys:
        return text
    key = f'("(?:{keys})"\\s*:\\s*)'
    quoted = F.regexp_replace(text, key + '"[-+]?(?:NaN|INF|Infinity)"', '$1""')
    return F.when(text.rlike("NaN|INF|Infinity"), F.regexp_replace(quoted, key + r"NaN\b", "$1null")).otherwise(text)


def _integral(d: str) -> str:
    return f"({d} = floor({d}) AND {d} BETWEEN {_INT_MIN} AND {_INT_MAX})"


def is_one_value(text: Column) -> Column:
    """Whether the text is one JSON value with nothing after it. The parser stops
    at the end of the first value; as the only element of an array, it cannot.
    The bare ``NaN`` token, which the counting function rejects, is allowed."""
    plain = F.regexp_replace(text.cast("string"), r":\s*NaN\b", ":0")
    return F.coalesce(F.json_array_length(F.concat(F.lit("["), plain, F.lit("]"))) == 1, F.lit(False))


def decode_envelope(
    df: DataFrame,
    value: Column,
    fields: Sequence[EnvelopeField] = ENVELOPE,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Decode JSON text into one column per envelope field.

    Adds ``is_malformed`` (the text is not one JSON object) and
    ``is_corrupt`` (malformed, or some field holds a value of the wrong
    kind). Keys match case-sensitively and unknown keys are ignored. A
    wrong-kind value is NULL; so is every field of a malformed message. The
    bare ``NaN`` token reads as NULL without marking the message.

    One parse gives all fields and tells whether a number field held anything
    else. Only integers and text need checks of their own, so the generated
    code stays small enough to be compiled, however many fields there are. A
    message is parsed a second time only to tell malformed from mistyped.
    """
    options = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT_COLUMN, "allowSingleQuotes": "false"}
    slots = [f"_f{i}" for i in range(len(fields))]
    raw = F.from_json(_plain_numbers(value, fields), _parse_schema(fields, [f.key for f in fields]), options)
    # Keys such as Amount and amount differ only in case, which Spark's
    # resolver treats as the same name; a positional cast renames them.
    parsed = df.select(*keep, value.alias("_text"),
                       F.when(is_one_value(value), raw).cast(_parse_schema(fields, slots)).alias("_r"))
    unread = F.from_json("_text", _parse_schema([], []), options)[CORRUPT_COLUMN].isNotNull()
    faulty = F.col("_r").isNull() | F.col(f"_r.{CORRUPT_COLUMN}").isNotNull()
    split = parsed.select(*keep, "_r.*", faulty.alias("_faulty"),
                          (F.col("_r").isNull() | (faulty & unread)).alias("is_malformed"))

    values, wrong = [], ["_faulty"]
    for slot, field in zip(slots, fields):
        if field.kind == "string":
            is_text = f"schema_of_variant({slot}) = 'STRING'"
            read = f"CASE WHEN {is_text} THEN variant_get({slot}, '$', 'string') END"
            wrong.append(f"coalesce(schema_of_variant({slot}) NOT IN ('STRING', 'VOID'), false)")
        elif field.kind == "int":
            read = f"CASE WHEN {_integral(slot)} THEN CAST({slot} AS INT) END"
            wrong.append(f"coalesce(NOT {_integral(slot)}, false)")
        else:
            read = slot
        values.append(f"{read} AS {_quote(field.column)}")
    return split.selectExpr(*[_quote(c) for c in keep], *values, "is_malformed",
                            "(" + " OR ".join(wrong) + ") AS is_corrupt")


def parse_field_map(value: Column) -> Column:
    """Every top-level key of a JSON object with its value as a variant.

    NULL when the text is not one JSON object.
    """
    return F.when(is_one_value(value), F.from_json(value, "map<string, variant>", {"allowSingleQuotes": "false"}))
