"""WARC archives as seekable Zstandard bundles.

Each task writes bundles of its own: records are grouped into frames that decompress on their
own, and the file ends with a seek table that gives the size of every frame. An index table
maps each record to its bundle, frame and offset in the frame, so one record costs one ranged
read. Only the index says which bundles count: what a lost or repeated task attempt has left
behind is never read.

A payload that occurs more than once is stored once, by the record with the largest key; the
others are revisits that refer to it.
"""

from __future__ import annotations

import base64
import re
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.llm.common import as_bytes, file_system, saved

FRAME_BYTES = 1 << 20
BUNDLE_BYTES = 1 << 30
#: Magic numbers of the seekable format: a skippable frame, and the end of a seek table.
SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1
RECORD_URI = "urn:record:"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
READ = "payload_bytes long, payload_digest string, record_type string, refers_to long, url string, payload binary"


class BundleWriter:
    """Writes records to a seekable bundle; ``add`` tells where a record begins."""

    def __init__(self, path: str):
        files, name = file_system(path)
        self.path, self.out = path, files.open_output_stream(name, compression=None)
        self.pending, self.size, self.frames, self.written = [], 0, [], 0

    def add(self, record: bytes) -> tuple[int, int]:
        if self.size >= FRAME_BYTES:
            self.flush()
        place = len(self.frames), self.size
        self.pending.append(record)
        self.size += len(record)
        return place

    def flush(self) -> None:
        if self.pending:
            packed = zstandard.ZstdCompressor().compress(b"".join(self.pending))
            self.out.write(packed)
            self.frames.append((len(packed), self.size))
            self.written += len(packed)
            self.pending, self.size = [], 0

    def close(self) -> None:
        self.flush()
        table = b"".join(struct.pack("<II", *f) for f in self.frames) + struct.pack("<IBI", len(self.frames), 0, SEEKABLE)
        self.out.write(struct.pack("<II", SKIPPABLE, len(table)) + table)
        self.out.close()


class BundleReader:
    """Reads single frames of a bundle by its seek table."""

    def __init__(self, path: str):
        files, name = file_system(path)
        self.file = files.open_input_file(name)
        size = self.file.size()
        count, _, magic = struct.unpack("<IBI", self.file.read_at(9, size - 9))
        if magic != SEEKABLE:
            raise ValueError(f"{path} does not end with a seek table")
        table = self.file.read_at(8 * count, size - 9 - 8 * count)
        self.frames, at = [], 0
        for packed, full in struct.iter_unpack("<II", table):
            self.frames.append((at, packed, full))
            at += packed

    def frame(self, number: int) -> bytes:
        at, packed, full = self.frames[number]
        return zstandard.ZstdDecompressor().decompress(self.file.read_at(packed, at), max_output_size=full)

    def record(self, frame: int, offset: int) -> tuple[dict[str, str], bytes]:
        """Headers and block of the record that begins at ``offset`` of a frame."""
        return next(parse_records(self.frame(frame), offset))


def _header(first: str, fields: dict[str, str | None]) -> bytes:
    lines = [first, *(f"{k}: {re.sub(r'[\x00-\x1f\x7f]', ' ', v)}" for k, v in fields.items() if v is not None)]
    return ("\r\n".join(lines) + "\r\n\r\n").encode()


def _uri(key: int | None) -> str:
    return f"<{RECORD_URI}{key}>" if key is not None else f"<urn:uuid:{uuid.uuid4()}>"


def _key(uri: str | None) -> int | None:
    number = (uri or "").removeprefix(f"<{RECORD_URI}").removesuffix(">")
    return int(number) if re.fullmatch(r"-?\d+", number) else None


def format_record(key: int | None, url: str | None, payload: bytes, digest: str, first: int | None, date: str) -> bytes:
    """A response record, or a revisit without payload if ``first`` names the record that holds it."""
    http = _header("HTTP/1.1 200 OK", {"Content-Type": "text/html; charset=utf-8", "Content-Length": str(len(payload))})
    block = http + payload if first is None else http
    fields = {
        "WARC-Type": "response" if first is None else "revisit",
        "WARC-Record-ID": _uri(key),
        "WARC-Date": date,
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Refers-To": None if first is None else _uri(first),
        "WARC-Profile": None if first is None else PROFILE,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    return _header("WARC/1.1", fields) + block + b"\r\n\r\n"


def parse_records(data: bytes, at: int = 0) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of each record from ``at`` on."""
    while at < len(data):
        end = data.index(b"\r\n\r\n", at)
        fields = dict(x.split(": ", 1) for x in data[at:end].decode().split("\r\n")[1:])
        begin = end + 4
        at = begin + int(fields["Content-Length"])
        yield fields, data[begin:at]
        at += 4


def write_archives(df: DataFrame, key: str, url: str, payload: str, folder: str, date: str, least_bytes: int = 0) -> DataFrame:
    """Archive each row as a WARC record below ``folder``; returns the index of the records.

    ``key`` is a long. Of equal payloads of at least ``least_bytes`` the one with the largest key
    becomes the response (each of them, if rows repeat that key), the others revisit it. A null
    payload is stored as an empty one; rows without a key are stored under a random identifier.
    """
    pages = df.select(F.col(key).cast("long").alias("key"), F.col(url).cast("string").alias("url"), as_bytes(payload).alias("payload"))
    pages = pages.withColumn("digest", F.sha1("payload"))
    long_enough = F.length("payload") >= least_bytes
    first = saved(pages.where(long_enough).groupBy("digest").agg(F.max("key").alias("first"), F.count("*").alias("n")).where("n > 1"), f"{folder}/repeated")
    marked = pages.join(first.select("digest", "first"), "digest", "left")
    marked = marked.select("key", "url", "payload", "digest", F.when(F.col("first").isNotNull() & ~F.col("key").eqNullSafe(F.col("first")) & long_enough, F.col("first")).alias("first"))
    names = ["key", "bundle", "frame", "offset"]

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bundle = None
        for batch in batches:
            places = []
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                number, address, data, digest, refers = row
                if bundle is None or bundle.written >= BUNDLE_BYTES:
                    if bundle:
                        bundle.close()
                    bundle = BundleWriter(f"{folder}/bundle-{uuid.uuid4().hex}.warc.zst")
                sha1 = base64.b32encode(bytes.fromhex(digest)).decode()
                frame, offset = bundle.add(format_record(number, address, data, sha1, refers, date))
                places.append((number, bundle.path, frame, offset))
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*places), (pa.int64(), pa.string(), pa.int64(), pa.int64()))], names)
        if bundle:
            bundle.close()

    return saved(marked.mapInArrow(write, "key long, bundle string, frame long, offset long"), f"{folder}/index")


def read_archives(index: DataFrame, key: str = "key") -> DataFrame:
    """Every record of the indexed bundles: ``key`` and the columns of ``READ``.

    ``payload`` is null for a revisit; its length and digest are those that the record states.
    For responses both are measured on the payload read.
    """
    names = [key, *(x.split()[0] for x in READ.split(", "))]
    types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.binary()]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import hashlib

        for path in (p for batch in batches for p in batch.column(0).to_pylist()):
            reader = BundleReader(path)
            for number in range(len(reader.frames)):
                rows = []
                for fields, block in parse_records(reader.frame(number)):
                    http, _, body = block.partition(b"\r\n\r\n")
                    if fields["WARC-Type"] == "response":
                        size, digest = len(body), base64.b32encode(hashlib.sha1(body).digest()).decode()
                    else:
                        size, digest, body = int(re.search(rb"Content-Length: (\d+)", http)[1]), fields["WARC-Payload-Digest"].removeprefix("sha1:"), None
                    rows.append((_key(fields["WARC-Record-ID"]), size, digest, fields["WARC-Type"], _key(fields.get("WARC-Refers-To")), fields.get("WARC-Target-URI"), body))
                yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), types)], names)

    bundles = index.select("bundle").distinct()
    return bundles.repartition(max(1, bundles.count())).mapInArrow(read, f"`{key}` long, {READ}")
