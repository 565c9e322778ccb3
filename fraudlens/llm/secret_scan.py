"""Find passwords, keys and tokens left in texts.

Patterns find secrets that say what they are. Others show by how badly they
compress: a vocabulary learnt from text spends a token on every one or two
characters of a random string, but on three to five of a word. Strings that look
random but are known to be harmless, digests and identifiers, are left out.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlens.sources.tables import read_table

# The pattern that goes with the vocabulary's merge ranks.
PIECE = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

ASSIGNED = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
# Kinds in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "random")

STRING = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}")
# Random letters and digits have at most two characters a token, words three and more.
MOST_CHARS_PER_TOKEN = 1.9
# Hex digits of the common digests, and UUIDs.
DIGEST = re.compile(r"(?:[0-9a-fA-F]{32}|[0-9a-fA-F]{40}|[0-9a-fA-F]{56}|[0-9a-fA-F]{64}|[0-9a-fA-F]{96}"
                    r"|[0-9a-fA-F]{128}|[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12})")
# Words and numbers, alone or joined by signs: names of constants and files, dates, card numbers.
IDENTIFIER = re.compile(r"[-+/_=]*(?:(?:[A-Z]?[a-z]+|[A-Z]+|[0-9]+)(?:[-+/_=]+|$))*")


class Span(NamedTuple):
    start: int
    kind: int
    end: int


@lru_cache(2)
def vocabulary(path: str) -> tiktoken.Encoding:
    """The vocabulary of a file of merge ranks, read once per process."""
    with open(path, "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    return tiktoken.Encoding(os.path.basename(path), pat_str=PIECE, mergeable_ranks=ranks, special_tokens={})


def looks_random(string: str, tokens: tiktoken.Encoding) -> bool:
    """Whether a string is neither a digest nor an identifier and has few characters per token."""
    if DIGEST.fullmatch(string) or IDENTIFIER.fullmatch(string):
        return False
    return len(string) < MOST_CHARS_PER_TOKEN * len(tokens.encode_ordinary(string))


def find_secrets(text: str, tokens: tiktoken.Encoding) -> list[Span]:
    """All secrets of a text in order; a random string counts if no pattern covers part of it."""
    spans = [Span(m.start(), 0, m.end()) for m in ASSIGNED.finditer(text) if len(m[2]) >= 6]
    spans += [Span(m.start(), 1, m.end()) for m in ACCESS_KEY.finditer(text) if len(m[0]) >= 20]
    spans += [Span(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    spans.sort()
    known, at, added = spans, 0, []
    for m in STRING.finditer(text):
        while at < len(known) and known[at].end <= m.start():
            at += 1
        if (at == len(known) or known[at].start >= m.end()) and looks_random(m[0], tokens):
            added.append(Span(m.start(), 3, m.end()))
    return sorted(spans + added)


def scan(docs: DataFrame, vocabulary_file: str, text: str = "text", out: str = "secrets") -> DataFrame:
    """Add the secrets in a text column: an array of ``kind``, ``start`` and ``end``, in order.

    Kinds are ``assign`` (a value given to a name such as password), ``access``
    (an access key's id), ``hex`` (24 hex digits or more) and ``random``. Places
    count characters; the end is excluded. ``vocabulary_file`` holds tiktoken merge
    ranks, readable by every worker. A null or empty text has no secrets. A
    column named like the result is replaced; all other columns and rows stay.
    """
    kind = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])

    @F.arrow_udf("array<struct<kind string, start long, end long>>")
    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokens = vocabulary(vocabulary_file)
        for batch in batches:
            found = (find_secrets(value.as_py() or "", tokens) for value in batch)
            yield pa.array([[(KINDS[s.kind], s.start, s.end) for s in spans] for spans in found], pa.list_(kind))

    return docs.withColumn(out, find(F.col(text)))


def scan_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document, counted by kind and written as kind:start:end."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    found = scan(read_table(spark, data_dir, "documents").select("doc_id", "text"), path)

    def written(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of_kind(kind):
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    by_pattern = F.filter("secrets", lambda s: s["kind"] != "random")
    return found.select("doc_id", *map(of_kind, KINDS[:3]), F.sha2(written(by_pattern), 256).alias("base_sha256"),
                        written(F.col("secrets")).alias("spans"))
