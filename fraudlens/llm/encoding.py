"""Encode texts to token ids and decode them again."""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fraudlens.llm import lexicon
from fraudlens.llm.bpe import chunks, encode_texts, vocabulary
from fraudlens.sources.tables import read_table


def encode(docs: DataFrame, tokenizer: str, text: str = "text", ids: str = "ids", decoded: str | None = None,
           max_words: int = lexicon.MAX_WORDS) -> DataFrame:
    """Add the token ids of a text column, as little-endian unsigned 32-bit integers.

    Frequent words of the column are looked up in a lexicon that is built first,
    all others are merged exactly. A null or empty text has no ids. With
    ``decoded``, the text of the ids is added under that name in the same pass.
    Columns named like a result, in upper or lower case, are replaced; all other
    columns and rows stay, repeated rows included.
    """
    words = lexicon.ship(docs.select(F.col(text).alias("text")), tokenizer, max_words)
    added = [T.StructField(ids, T.BinaryType())] + ([T.StructField(decoded, T.StringType())] if decoded else [])
    kept = [f for f in docs.schema.fields if f.name.lower() not in (a.name.lower() for a in added)]
    schema = T.StructType(kept + added)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocab = vocabulary(tokenizer)
        merge = partial(lexicon.shipped(words).encode_distinct, vocab)
        for batch in batches:
            at = 0
            # Small batches go back, however large the one that came.
            for part in chunks(pd.Series(batch.column(text).to_pylist(), dtype=object)):
                coded = encode_texts(vocab, part, merge)
                columns = [batch.column(f.name).slice(at, len(part)) for f in kept]
                columns.append(pa.array([x.astype("<u4").tobytes() for x in coded], pa.binary()))
                if decoded:
                    columns.append(pa.array(map(vocab.decode, coded), pa.string()))
                at += len(part)
                yield pa.RecordBatch.from_arrays(columns, schema.names)

    return docs.mapInArrow(run, schema)


def decode(encoded: DataFrame, tokenizer: str, ids: str = "ids", text: str = "decoded") -> DataFrame:
    """Add the text of a column of ids made by ``encode``; null ids give an empty text."""

    @F.pandas_udf("string")
    def to_text(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        vocab = vocabulary(tokenizer)
        for batch in batches:
            yield pd.Series([vocab.decode(np.frombuffer(x or b"", "<u4")) for x in batch], dtype=object)

    return encoded.withColumn(text, to_text(F.col(ids)))


def encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document: its token count and digests of both results."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    both = encode(docs, path, decoded="decoded")
    return both.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                       F.sha2("ids", 256).alias("ids_sha256"),
                       F.sha2("decoded", 256).alias("decoded_sha256"))
