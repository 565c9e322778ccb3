"""Document fingerprints from content-defined chunks.

A rolling gear hash of the last bytes decides where a chunk ends, so an edit
moves only the boundaries next to it. Boundaries are normalised: they are rare
before a chunk has its normal size and frequent after it. A fingerprint is the
set of the chunks' digests with their lengths, and the share of one text that
another contains is the length of their common chunks.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlens.llm.bpe import chunks
from fraudlens.sources.tables import read_table

LEAST, NORMAL, MOST = 16, 48, 256
# Bits of the hash that must be zero at a boundary, before and after the normal size.
STRICT, LOOSE = 0xFF, 0xF
# One random number for each byte value; the hash covers the last 16 bytes.
GEAR = np.random.default_rng(11).integers(0, 2**32, 256, np.uint32)


def cut(data: np.ndarray, begin: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut the texts ``data[begin:end]``: each chunk's text, first byte and end."""
    rolled = GEAR[data]
    for width in (1, 2, 4, 8):
        # A byte shifts left once with each byte after it; each step doubles the bytes covered.
        rolled[width:] += rolled[:-width] << np.uint32(width)
    # The upper half depends on all 16 bytes.
    rolled >>= np.uint32(16)
    n = len(data)

    def following(mask: int) -> np.ndarray:
        """The first boundary at or after each place."""
        place = np.full(n + 1, n, np.int32)
        at = np.flatnonzero((rolled & mask) == 0) + 1
        place[at] = at
        return np.minimum.accumulate(place[::-1])[::-1]

    strict, loose = following(STRICT), following(LOOSE)
    text = np.flatnonzero(end > begin)
    at, stop = begin[text], end[text]
    found = []
    while len(text):
        early = strict[np.minimum(at + LEAST, n)]
        late = np.minimum(loose[np.minimum(at + NORMAL, n)], at + MOST)
        to = np.minimum(np.where(early < at + NORMAL, early, late), stop)
        found.append((text, at, to))
        goes_on = to < stop
        text, at, stop = text[goes_on], to[goes_on], stop[goes_on]
    if not found:
        return (np.zeros(0, np.int64),) * 3
    return tuple(np.concatenate(x) for x in zip(*found))


def marks(texts: list[str]) -> list[np.ndarray]:
    """The chunks of each text as sorted numbers: 48 bits of digest, 16 of length."""
    raw = [t.encode() for t in texts]
    joined = b"".join(raw)
    end = np.cumsum(np.fromiter(map(len, raw), np.int64, len(raw)))
    text, at, to = cut(np.frombuffer(joined, np.uint8), np.append(0, end[:-1]), end)
    digest = np.fromiter((xxhash.xxh64_intdigest(joined[a:b]) for a, b in zip(at.tolist(), to.tolist())),
                         np.uint64, len(at))
    mark = (digest & np.uint64(0xFFFFFFFFFFFF0000)) | (to - at).astype(np.uint64)
    order = np.lexsort((mark, text))
    text, mark = text[order], mark[order]
    fresh = np.append(True, (text[1:] != text[:-1]) | (mark[1:] != mark[:-1]))[:len(text)]
    return np.split(mark[fresh], np.searchsorted(text[fresh], np.arange(1, len(texts))))


def containment(inner: np.ndarray, outer: np.ndarray) -> float:
    """Share of the first text's chunks, by length, that the second has too.
    An empty text is contained in empty ones only."""
    total = int((inner & np.uint64(0xFFFF)).sum())
    if not total:
        return float(not len(outer))
    common = inner[np.isin(inner, outer, assume_unique=True)]
    return int((common & np.uint64(0xFFFF)).sum()) / total


def written(mark: np.ndarray) -> str:
    """A fingerprint as text: its numbers, big-endian, in Base64."""
    return base64.b64encode(mark.astype(">u8").tobytes()).decode()


def fingerprints(docs: DataFrame, text: str = "text", out: str = "fingerprint") -> DataFrame:
    """Add the fingerprint of a text column; a null or empty text has an empty one."""

    @F.pandas_udf("string")
    def add(texts: pd.Series) -> pd.Series:
        return pd.Series([written(m) for part in chunks(texts) for m in marks(part)], dtype=object)

    return docs.withColumn(out, add(F.col(text)))


def with_successors(docs: DataFrame, n_ranges: int) -> DataFrame:
    """Partition ``doc_id`` and ``text`` into ranges of ``doc_id``, sorted, each
    followed by the first row of the next range (``tail``); the last range is
    followed by the first. Rows without a ``doc_id`` come first."""
    key = F.coalesce(F.col("doc_id").cast("long"), F.lit(-2**63))
    shares = [i / n_ranges for i in range(1, n_ranges)]
    bounds = np.unique(docs.select(F.percentile_approx(key, shares or [0.5], 10_000)).first()[0] or [])

    @F.pandas_udf("int")
    def range_of(keys: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(bounds, keys.to_numpy(), side="right").astype(np.int32))

    firsts = sorted(tuple(r) for r in docs.select(key.alias("key")).groupBy(range_of("key").alias("range"))
                    .agg(F.min("key")).collect())
    before = {first: firsts[i - 1][0] for i, (_, first) in enumerate(firsts)}

    @F.pandas_udf("array<int>")
    def targets(keys: pd.Series) -> pd.Series:
        own = np.searchsorted(bounds, keys.to_numpy(), side="right").tolist()
        return pd.Series([[r, ~before[k]] if k in before else [r] for k, r in zip(keys.tolist(), own)])

    return (docs.select("doc_id", "text", key.alias("key")).select("*", F.explode(targets("key")).alias("to"))
            .select("doc_id", "text", "key", (F.col("to") < 0).alias("tail"),
                    F.when(F.col("to") < 0, -F.col("to") - 1).otherwise(F.col("to")).alias("range"))
            .repartitionById(len(bounds) + 1, F.col("range")).sortWithinPartitions("tail", "key", "text"))


def compare_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint documents and what becomes of them when their ends are replaced.

    The last quarter of each text, in characters, gives way to as many from the
    start of the next document by ``doc_id``. Returns ``doc_id``, ``n_chars``,
    ``edited_sha256``, ``fingerprint``, ``edited_fingerprint``, ``near_edited``
    and ``near_next``: the share of the text found in the edited text, and in
    the next document. Null texts count as empty; repeated rows follow each other.
    """
    n_ranges = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: tuple | None = None  # the last row: its id, text and marks
        for batch in batches:
            at = 0
            for texts in chunks(pd.Series(batch.column("text").to_pylist(), dtype=object)):
                ids = batch.column("doc_id").slice(at, len(texts))
                rows = len(texts) - sum(batch.column("tail").slice(at, len(texts)).to_pylist())
                at += len(texts)
                own = marks(texts)
                if held:
                    ids = pa.concat_arrays([held[0], ids])
                    texts, own, rows = [held[1], *texts], [held[2], *own], rows + 1
                # The last row waits for the next one, unless what follows a range has come.
                ready = min(rows, len(texts) - 1)
                edited = [a[:len(a) - len(a) // 4] + b[:len(a) // 4] for a, b in zip(texts[:ready], texts[1:])]
                changed = marks(edited)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": ids[:ready],
                    "n_chars": pa.array(map(len, texts[:ready]), pa.int64()),
                    "edited_sha256": pa.array([hashlib.sha256(e.encode()).hexdigest() for e in edited], pa.string()),
                    "fingerprint": pa.array(map(written, own[:ready]), pa.string()),
                    "edited_fingerprint": pa.array(map(written, changed), pa.string()),
                    "near_edited": pa.array(map(containment, own[:ready], changed), pa.float64()),
                    "near_next": pa.array(map(containment, own[:ready], own[1:]), pa.float64())})
                if rows < len(texts):
                    return
                held = ids[-1:], texts[-1], own[-1]

    schema = (f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_chars long, edited_sha256 string, "
              "fingerprint string, edited_fingerprint string, near_edited double, near_next double")
    return with_successors(docs, n_ranges).select("doc_id", "text", "tail").mapInArrow(compare, schema)


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint every document and its edited text, and compare it with both neighbours."""
    return compare_edits(read_table(spark, data_dir, "documents").select("doc_id", "text"))
