"""Web archives in seekable Zstandard bundles.

A bundle is a WARC file whose records are compressed in independent frames. A seek table in the
footer lists the frames' sizes, and an index maps each record to its frame and its place there,
so one record is read without decompressing the rest.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterable, Iterator
from itertools import accumulate
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tooltally.llm.common import Scratch

#: Uncompressed bytes after which a frame is closed, and a bundle.
FRAME_BYTES, BUNDLE_BYTES = 1 << 18, 1 << 30
#: Marks of the seekable format: a skippable frame, and the end of its seek table.
SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1
INDEX = "record_id string, bundle string, frame_start long, frame_bytes long, record_start long, record_bytes long"


def digest(payload: bytes) -> str:
    """SHA-1 as archives write it: base32, upper case."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(record_id: str, url: str | None, payload: bytes, refers_to: str | None, date: str) -> bytes:
    """A response record, or without its payload a revisit of an earlier one."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    head = [f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{record_id}>", f"WARC-Date: {date}",
            "Content-Type: application/http; msgtype=response", f"WARC-Payload-Digest: sha1:{digest(payload)}", f"Content-Length: {len(block)}"]
    if url is not None:
        head.append(f"WARC-Target-URI: {quote(url, safe=''':/?#[]@!$&'()*+,;=%~''')}")
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return "\r\n".join(["WARC/1.1", *head, "", ""]).encode() + block + b"\r\n\r\n"


def parse_records(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """(headers, block) of each record of a decompressed frame."""
    at = 0
    while at < len(data):
        end = data.index(b"\r\n\r\n", at)
        head = dict(line.split(": ", 1) for line in data[at:end].decode().split("\r\n")[1:])
        at = end + 4 + int(head["Content-Length"])
        yield head, data[end + 4: at]
        at += 4


def open_store(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path within it."""
    return fs.FileSystem.from_uri(path if "://" in path else "file://" + path.removeprefix("file:"))


class Bundle:
    """Writes one seekable file; ``close`` adds the seek table."""

    def __init__(self, folder: str):
        self.path = f"{folder}/{uuid.uuid4().hex}.warc.zst"
        place, path = open_store(self.path)
        place.create_dir(path.rsplit("/", 1)[0])
        self.file = place.open_output_stream(path, compression=None)
        self.pack = zstandard.ZstdCompressor(level=3, write_checksum=True)
        self.frames: list[tuple[int, int]] = []
        self.start = self.size = 0
        self.open: list[bytes] = []
        self.held: list[tuple[str, int, int]] = []

    def add(self, record_id: str, data: bytes) -> list[tuple]:
        """Index rows of the frame that this record closes, if it does."""
        at = self.held[-1][1] + self.held[-1][2] if self.held else 0
        self.open.append(data)
        self.held.append((record_id, at, len(data)))
        self.size += len(data)
        return self.flush() if at + len(data) >= FRAME_BYTES else []

    def flush(self) -> list[tuple]:
        if not self.open:
            return []
        whole = b"".join(self.open)
        frame = self.pack.compress(whole)
        self.file.write(frame)
        rows = [(i, self.path, self.start, len(frame), at, n) for i, at, n in self.held]
        self.frames.append((len(frame), len(whole)))
        self.start += len(frame)
        self.open, self.held = [], []
        return rows

    def close(self) -> list[tuple]:
        rows = self.flush()
        table = b"".join(struct.pack("<II", *f) for f in self.frames) + struct.pack("<IBI", len(self.frames), 0, SEEKABLE)
        self.file.write(struct.pack("<II", SKIPPABLE, len(table)) + table)
        self.file.close()
        return rows


def seek_table(path: str) -> list[tuple[int, int]]:
    """(start, compressed bytes) of each frame, read from a bundle's footer."""
    place, name = open_store(path)
    with place.open_input_file(name) as f:
        f.seek(f.size() - 9)
        count, _, mark = struct.unpack("<IBI", f.read(9))
        if mark != SEEKABLE:
            raise ValueError(f"{path} has no seek table")
        f.seek(f.size() - 9 - 8 * count)
        sizes = [n for n, _ in struct.iter_unpack("<II", f.read(8 * count))]
    return list(zip(accumulate(sizes, initial=0), sizes))


def read_record(entry: dict) -> tuple[dict[str, str], bytes]:
    """Headers and block of one record, given its index row."""
    place, name = open_store(entry["bundle"])
    with place.open_input_file(name) as f:
        f.seek(entry["frame_start"])
        data = zstandard.ZstdDecompressor().decompress(f.read(entry["frame_bytes"]))
    return next(parse_records(data[entry["record_start"]: entry["record_start"] + entry["record_bytes"]]))


def _write(folder: str, date: str):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bundle = None
        names = ["record_id", "bundle", "frame_start", "frame_bytes", "record_start", "record_bytes"]

        def index(rows: list[tuple]) -> pa.RecordBatch:
            kinds = [pa.string()] * 2 + [pa.int64()] * 4
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [()] * 6, kinds)], names=names)

        for batch in batches:
            rows = []
            for record_id, url, html, refers_to in zip(*batch.columns):
                bundle = bundle or Bundle(folder)
                data = record(record_id.as_py() or "", url.as_py(), html.as_buffer().to_pybytes() if html.is_valid else b"", refers_to.as_py(), date)
                rows += bundle.add(record_id.as_py(), data)
                if bundle.size >= BUNDLE_BYTES:
                    rows += bundle.close()
                    bundle = None
            yield index(rows)
        if bundle:
            yield index(bundle.close())
    return run


#: Tasks that read an archive, at most; with fewer bundles, one for each.
READ_TASKS = 10_000


def write_archive(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
                  date: str = "1970-01-01T00:00:00Z", least_bytes: int = 0) -> DataFrame:
    """Write a record for every page into bundles in ``folder``; returns the index of records.

    Of pages with equal payloads of at least ``least_bytes``, that with the smallest id is the
    response and the others revisit it. Null html is an empty payload. Pages without an id share
    the empty id and come after all others. Rows that repeat the smallest id are responses each.
    ``folder`` must be open to all executors. A task that is run again writes new bundles; the
    index, which is stored beside them, names only those of tasks that ended.
    """
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).cast("string").alias("url"),
                        F.coalesce(F.col(html_col).cast("string").cast("binary"), F.lit(b"")).alias("html")).withColumn("sha1", F.sha1("html"))
    first = rows.where(F.octet_length("html") >= least_bytes).groupBy("sha1").agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1")
    refers_to = F.when(~F.col("id").eqNullSafe(F.col("first")), F.col("first").cast("string"))
    records = rows.join(first.drop("n"), "sha1", "left").select(F.col("id").cast("string"), "url", "html", refers_to)
    path = f"{folder}/index"
    records.mapInArrow(_write(folder, date), INDEX).write.parquet(path)
    return pages.sparkSession.read.parquet(path)


def _read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    unpack = zstandard.ZstdDecompressor()
    for batch in batches:
        for path in batch.column(0).to_pylist():
            place, name = open_store(path)
            with place.open_input_file(name) as f:
                for start, size in seek_table(path):
                    f.seek(start)
                    rows = []
                    for head, block in parse_records(unpack.decompress(f.read(size))):
                        http, payload = block.split(b"\r\n\r\n", 1)
                        named = head["WARC-Payload-Digest"].removeprefix("sha1:")
                        kind = head["WARC-Type"]
                        if kind == "response" and digest(payload) != named:
                            raise ValueError(f"{path}: the payload of {head['WARC-Record-ID']} is damaged")
                        length = int(http.rpartition(b"Content-Length: ")[2])
                        ids = [head[k][len("<urn:page:"):-1] or None if k in head else None for k in ("WARC-Record-ID", "WARC-Refers-To")]
                        rows.append((ids[0], head.get("WARC-Target-URI"), length, named, kind, ids[1], payload if kind == "response" else None))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, t) for c, t in zip(zip(*rows), [pa.string(), pa.string(), pa.int64(), *[pa.string()] * 3, pa.binary()])],
                        names=["record_id", "url", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload"])


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of the bundles that the index in ``folder`` names; response payloads are verified."""
    bundles = spark.read.parquet(f"{folder}/index").select("bundle").distinct()
    # a stated number: adaptive execution would merge the short list of bundles into one task
    return bundles.repartition(max(1, min(bundles.count(), READ_TASKS))).mapInArrow(
        _read, "record_id string, url string, payload_bytes long, payload_digest string, record_type string, refers_to string, payload binary")


def page_archive(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive all pages, then list the records as read back from the bundles."""
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet")
    folder = Scratch(spark, "archive").root
    write_archive(pages, folder)
    kind = pages.schema["page_id"].dataType
    return read_archive(spark, folder).select(F.col("record_id").cast(kind).alias("page_id"), "payload_bytes", "payload_digest",
                                              "record_type", F.col("refers_to").cast(kind).alias("refers_to"))
