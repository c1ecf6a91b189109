"""Web pages as WARC records in seekable Zstandard archives.

Records are grouped into independent Zstandard frames.  A skippable frame at the end of each
archive is the seek table of the Zstandard seekable format: the compressed and plain size of
every frame.  The returned index maps a page to its archive, frame and offset in that frame, so
one record is read by decompressing one frame.
"""

from __future__ import annotations

import hashlib
import re
import struct

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailstar.llm.storage import new_file, open_file, shared_folder, slices, to_batch
from trailstar.session import scratch_path

FRAME_BYTES = 1 << 20
ARCHIVE_BYTES = 256 << 20
#: Shorter payloads are always stored.
REVISIT_BYTES = 100
SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
INDEX = "page_id long, path string, frame long, offset long, length long"

_CONTROL = re.compile(r"[\x00-\x20\x7f]")
_FRAME_SCHEMA = pa.schema([("page_id", pa.int64()), ("path", pa.string()), ("frame", pa.int64()),
                           ("offset", pa.int64()), ("length", pa.int64())])


def _uri(page_id: int | None) -> str:
    return f"urn:page:{'' if page_id is None else page_id}"


def _page_id(uri: str) -> int | None:
    number = uri.strip("<>").rpartition(":")[2]
    return int(number) if number else None


def record(page_id: int | None, url: str | None, payload: bytes, digest: str,
           refers_to: int | None, revisit: bool, date: str) -> bytes:
    """One WARC record; a revisit has the payload's length and digest but not its bytes."""
    http = ("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    block = http if revisit else http + payload
    target = _CONTROL.sub(lambda c: f"%{ord(c[0]):02X}", url) if url else _uri(page_id)
    fields = [("WARC-Type", "revisit" if revisit else "response"),
              ("WARC-Record-ID", f"<{_uri(page_id)}>"), ("WARC-Date", date),
              ("WARC-Target-URI", target), ("WARC-Payload-Digest", f"sha256:{digest}"),
              ("Content-Type", "application/http;msgtype=response")]
    if revisit:
        fields += [("WARC-Profile", PROFILE), ("WARC-Refers-To", f"<{_uri(refers_to)}>")]
    fields.append(("Content-Length", str(len(block))))
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields) + "\r\n"
    return head.encode() + block + b"\r\n\r\n"


def parse_record(data: bytes, at: int = 0) -> tuple[dict[str, str], bytes, int]:
    """Header fields, block and end of the record that starts at ``at``."""
    end = data.index(b"\r\n\r\n", at)
    version, *lines = data[at:end].decode().split("\r\n")
    if version != "WARC/1.1":
        raise ValueError(f"no WARC record at {at}")
    fields = dict(line.split(": ", 1) for line in lines)
    stop = end + 4 + int(fields["Content-Length"])
    return fields, data[end + 4:stop], stop + 4


class ArchiveWriter:
    """Writes records to one archive, frame by frame."""

    def __init__(self, folder: str):
        self.path, self.out = new_file(folder, ".warc.zst")
        self.packer = zstandard.ZstdCompressor(level=3)
        self.frames: list[tuple[int, int]] = []
        self.open: list[bytes] = []
        self.plain = self.written = 0

    def add(self, data: bytes) -> tuple[int, int]:
        """Returns the frame and the offset in it."""
        place = len(self.frames), self.plain
        self.open.append(data)
        self.plain += len(data)
        if self.plain >= FRAME_BYTES:
            self._flush()
        return place

    def _flush(self) -> None:
        packed = self.packer.compress(b"".join(self.open))
        self.out.write(packed)
        self.frames.append((len(packed), self.plain))
        self.written += len(packed)
        self.open, self.plain = [], 0

    def close(self) -> None:
        if self.open:
            self._flush()
        table = b"".join(struct.pack("<II", *sizes) for sizes in self.frames)
        footer = struct.pack("<IBI", len(self.frames), 0, SEEKABLE)
        self.out.write(struct.pack("<II", SKIPPABLE, len(table) + 9) + table + footer)
        self.out.close()


class ArchiveReader:
    """Reads single frames or records of an archive through its seek table."""

    def __init__(self, path: str):
        self.file = open_file(path)
        size = self.file.size()
        count, _, magic = struct.unpack("<IBI", self.file.read_at(9, size - 9))
        if magic != SEEKABLE:
            raise ValueError(f"{path} has no seek table")
        table = self.file.read_at(8 * count, size - 9 - 8 * count)
        self.frames, at = [], 0
        for packed, plain in struct.iter_unpack("<II", table):
            self.frames.append((at, packed, plain))
            at += packed

    def __enter__(self):
        return self

    def __exit__(self, *_):
        self.file.close()

    def frame(self, number: int) -> bytes:
        at, packed, plain = self.frames[number]
        return zstandard.ZstdDecompressor().decompress(self.file.read_at(packed, at), plain)

    def record(self, frame: int, offset: int) -> tuple[dict[str, str], bytes]:
        return parse_record(self.frame(frame), offset)[:2]


def write_archives(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write one record per page (page_id, url, html) under ``folder``; returns the index.

    Of pages with equal payloads of at least 100 bytes, the one with the smallest page_id is
    stored and the others become revisits of it; repeated rows of that page are all stored.
    Null html is an empty payload.  A null page_id is never referred to unless no other exists.
    """
    spark = pages.sparkSession
    folder = shared_folder(spark, folder)
    html = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    rows = pages.select(F.col("page_id").cast("long"), "url", html.alias("html"))
    rows = rows.withColumn("_digest", F.sha2("html", 256))
    # Only digests that occur twice are joined back; most payloads are their own first.
    first = (rows.filter(F.octet_length("html") >= REVISIT_BYTES).groupBy("_digest")
             .agg(F.min("page_id").alias("_first"), F.count("*").alias("_n"))
             .filter("_n > 1 and _first is not null").drop("_n"))
    joined = rows.join(first, "_digest", "left").select("page_id", "url", "html", "_digest",
                                                       "_first")

    def write(batches):
        archive, index = None, []
        for batch in slices(batches):
            for page_id, url, payload, digest, first_id in zip(
                    *(c.to_pylist() for c in batch.columns)):
                archive = archive or ArchiveWriter(folder)
                revisit = first_id is not None and page_id != first_id
                data = record(page_id, url, payload, digest, first_id, revisit, date)
                index.append((page_id, archive.path, *archive.add(data), len(data)))
                if archive.written >= ARCHIVE_BYTES:
                    archive.close()
                    yield to_batch(index, _FRAME_SCHEMA)
                    archive, index = None, []
        if archive:
            archive.close()
            yield to_batch(index, _FRAME_SCHEMA)

    path = scratch_path(spark, "warc-index")
    joined.mapInArrow(write, INDEX).write.parquet(path)
    return spark.read.parquet(path)


def read_archives(index: DataFrame) -> DataFrame:
    """One row per record of the archives that ``index`` names.

    Stored payloads are checked against their digest; a difference raises an error.
    """
    parts = int(index.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    schema = pa.schema([("page_id", pa.int64()), ("payload_bytes", pa.int64()),
                        ("payload_digest", pa.string()), ("record_type", pa.string()),
                        ("refers_to", pa.int64()), ("url", pa.string())])

    def describe(fields, block):
        http = block.index(b"\r\n\r\n") + 4
        size = int(re.search(rb"Content-Length: (\d+)", block[:http])[1])
        digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
        if fields["WARC-Type"] == "response" and (
                len(block) - http != size or hashlib.sha256(block[http:]).hexdigest() != digest):
            raise ValueError(f"damaged payload in {fields['WARC-Record-ID']}")
        refers_to = fields.get("WARC-Refers-To")
        return (_page_id(fields["WARC-Record-ID"]), size, digest, fields["WARC-Type"],
                _page_id(refers_to) if refers_to else None, fields["WARC-Target-URI"])

    def read(batches):
        for batch in batches:
            for path in batch.column(0).to_pylist():
                with ArchiveReader(path) as archive:
                    for number in range(len(archive.frames)):
                        data, at, rows = archive.frame(number), 0, []
                        while at < len(data):
                            fields, block, at = parse_record(data, at)
                            rows.append(describe(fields, block))
                        yield to_batch(rows, schema)

    # Dealt by a hash: by the path itself the rows are dealt already, and Spark would put the few
    # bytes of path names, and with them all archives, into one task.
    return (index.select("path").distinct().repartition(parts, F.xxhash64("path")).mapInArrow(
        read, "page_id long, payload_bytes long, payload_digest string, record_type string, "
              "refers_to long, url string"))


def archive_pages(pages: DataFrame) -> DataFrame:
    """Write ``pages`` to archives in the shared working folder and read them back."""
    return read_archives(write_archives(pages, scratch_path(pages.sparkSession, "warc")))
