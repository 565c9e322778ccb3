"""WARC archives in seekable Zstandard bundles.

Records are grouped into frames that decompress on their own. A seek table at
the end of each file gives every frame's size, and an index maps each record to
its frame and its place there, so one record is read without the rest of the
file. Payloads stored before are written as revisits that refer to them.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

import pandas as pd
import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlens.llm.joins import join_facts
from fraudlens.sources.tables import new_work_dir, read_table

# Smaller payloads are stored each time.
MIN_REVISIT_BYTES = 1000
# Uncompressed bytes after which a frame ends, and frames' bytes after which a file does.
FRAME_BYTES = 1 << 20
FILE_BYTES = 1 << 30
SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


class Record(NamedTuple):
    """What an archive says of one page."""

    page_id: int | None
    payload_bytes: int
    payload_digest: str
    record_type: str
    refers_to: int | None
    payload: bytes | None


def uri(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def page_of(uri: str) -> int | None:
    number = uri.removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def write_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC record. A revisit keeps the HTTP header, which has the payload's length."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    head = {"WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": uri(page_id),
            "WARC-Date": date, "WARC-Payload-Digest": f"sha1:{digest}"}
    if url is not None:
        # Nothing in an address may end its header line.
        head["WARC-Target-URI"] = quote(url, safe="%/:=&?~#+!$,;'@()*[]")
    if refers_to is not None:
        head |= {"WARC-Profile": REVISIT, "WARC-Refers-To": uri(refers_to)}
    head |= {"Content-Type": "application/http;msgtype=response", "Content-Length": str(len(block))}
    return "\r\n".join(["WARC/1.1", *(f"{k}: {v}" for k, v in head.items()), "\r\n"]).encode() + block + b"\r\n\r\n"


def read_record(data: bytes, at: int = 0) -> tuple[Record, int]:
    """The record that starts at ``at``, and where the next one does."""
    body = data.index(b"\r\n\r\n", at) + 4
    head = dict(line.split(": ", 1) for line in data[at:body - 4].decode().split("\r\n")[1:])
    end = body + int(head["Content-Length"])
    payload = data.index(b"\r\n\r\n", body) + 4
    digest = base64.b32decode(head["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
    page, kind = page_of(head["WARC-Record-ID"]), head["WARC-Type"]
    if kind == "revisit":
        size = int(data[body:payload].split(b"Content-Length: ")[1].split(b"\r\n")[0])
        return Record(page, size, digest, kind, page_of(head["WARC-Refers-To"]), None), end + 4
    content = data[payload:end]
    if hashlib.sha1(content).hexdigest() != digest:
        raise ValueError(f"the payload of {head['WARC-Record-ID']} does not match its digest")
    return Record(page, len(content), digest, kind, None, content), end + 4


def seek_table(frames: list[tuple[int, int]]) -> bytes:
    """The closing frame that lists each frame's compressed and full size; decompressors skip it."""
    table = b"".join(struct.pack("<II", *f) for f in frames) + struct.pack("<IBI", len(frames), 0, SEEKABLE)
    return struct.pack("<II", SKIPPABLE, len(table)) + table


def read_seek_table(file: BinaryIO, size: int) -> list[tuple[int, int]]:
    """First byte and compressed size of every frame of an open archive of ``size`` bytes."""
    file.seek(size - 9)
    n, _, magic = struct.unpack("<IBI", file.read(9))
    if magic != SEEKABLE:
        raise ValueError("the file has no seek table")
    file.seek(size - 9 - 8 * n)
    sizes = [compressed for compressed, _ in struct.iter_unpack("<II", file.read(8 * n))]
    return [(sum_before, s) for sum_before, s in zip([0, *pd.Series(sizes, dtype="int64").cumsum()], sizes)]


def fetch(archive: str, frame: int, offset: int) -> Record:
    """One record, by its place in the index."""
    files, path = FileSystem.from_uri(archive)
    with files.open_input_file(path) as file:
        start, size = read_seek_table(file, file.size())[frame]
        file.seek(start)
        return read_record(zstandard.decompress(file.read(size)), offset)[0]


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write a record for every row of ``page_id``, ``url`` and ``html`` into archives in ``folder``.

    Returns their index: ``page_id``, ``archive``, ``frame`` and ``offset``. A
    null html is an empty payload. Of equal payloads of at least 1000 bytes, the
    one with the largest ``page_id`` is stored, and the others revisit it; rows
    that repeat that ``page_id`` are stored too, as are rows without one. Each
    task writes files of its own under new names. If a task is repeated, only
    the files in the index count.
    """
    html = F.coalesce("html", F.lit(""))
    digest, size = F.unhex(F.sha1(html)), F.octet_length(html)
    stored = (pages.where(size >= MIN_REVISIT_BYTES).select("page_id", digest.alias("digest")).groupBy("digest")
              .agg(F.max("page_id").alias("stored"), F.count("*").alias("n")).where("n > 1"))
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = FileSystem.from_uri(folder)
        press = zstandard.ZstdCompressor(level=3)
        name, file, frames, index, held = "", None, [], [], bytearray()

        def end_frame() -> None:
            pressed = press.compress(bytes(held))
            file.write(pressed)
            frames.append((len(pressed), len(held)))
            held.clear()

        def end_file() -> None:
            if held:
                end_frame()
            file.write(seek_table(frames))
            file.close()
            frames.clear()

        for batch in batches:
            for row in batch.to_pylist():
                if file is None:
                    name = f"{uuid.uuid4().hex}.warc.zst"
                    file = files.open_output_stream(f"{root}/{name}", compression=None)
                index.append((row["page_id"], f"{folder}/{name}", len(frames), len(held)))
                revisits = row["stored"] if row["page_id"] != row["stored"] and row["page_id"] is not None else None
                held += write_record(row["page_id"], row["url"], row["html"].encode(), revisits, date)
                if len(held) >= FRAME_BYTES:
                    end_frame()
                    if sum(f[0] for f in frames) >= FILE_BYTES:
                        end_file()
                        file = None
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*index) if index else [[]] * 4,
                                                (pa.int64(), pa.string(), pa.int32(), pa.int64()))],
                ["page_id", "archive", "frame", "offset"])
            index.clear()
        if file is not None:
            end_file()

    files, root = FileSystem.from_uri(folder)
    files.create_dir(root, recursive=True)
    keyed = pages.select("page_id", "url", html.alias("html"), F.when(size >= MIN_REVISIT_BYTES, digest).alias("digest"))
    index = (join_facts(keyed, stored, ["digest"], "n", "page_id").select("page_id", "url", "html", "stored")
             .mapInArrow(write, "page_id long, archive string, frame int, offset long"))
    index.write.parquet(f"{folder}/index")
    return pages.sparkSession.read.parquet(f"{folder}/index")


def read_archives(archives: DataFrame) -> DataFrame:
    """All records of the files listed in ``archive``, without their payloads; frames are read in parallel."""
    def frames(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for archive in batch["archive"]:
                files, path = FileSystem.from_uri(archive)
                with files.open_input_file(path) as file:
                    table = read_seek_table(file, file.size())
                yield pd.DataFrame(table, columns=["start", "size"]).assign(archive=archive)

    def records(batches: Iterator[pd.DataFrame]) -> Iterator[pa.RecordBatch]:
        names = Record._fields[:-1]
        types = (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64())
        for batch in batches:
            for archive, start, size in zip(*(batch.column(c).to_pylist() for c in ("archive", "start", "size"))):
                files, path = FileSystem.from_uri(archive)
                with files.open_input_file(path) as file:
                    file.seek(start)
                    data = zstandard.decompress(file.read(size))
                at, found = 0, []
                while at < len(data):
                    record, at = read_record(data, at)
                    found.append(record[:-1])
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), types)], names)

    return (archives.select("archive").distinct().mapInPandas(frames, "start long, size long, archive string")
            .repartition(F.col("archive"), F.col("start")).mapInArrow(
                records, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"))


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to archives and list the records read back from them."""
    return read_archives(write_archives(read_table(spark, data_dir, "pages"), new_work_dir(spark, "warc")))
