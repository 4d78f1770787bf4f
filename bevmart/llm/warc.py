"""Write web pages as WARC records in seekable Zstandard bundles, and read them.

A bundle is one file. Its records are grouped into frames that decompress on
their own. Two skippable frames follow, which any Zstandard reader passes
over: the record index, and the seek table of the Zstandard seekable format,
which ends the file. The index maps each record's identifier to its frame and
its offset inside that frame's content, so one record is read by
decompressing one frame.
"""

from __future__ import annotations

import base64
import hashlib
import json
import struct
from collections.abc import Iterator

import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bevmart.llm.common import stored, write_files
from bevmart.runtime import fresh_folder

# Numbers of the Zstandard format: skippable frames, and the end of a seek table.
INDEX_FRAME, SEEK_FRAME, SEEK_END = 0x184D2A50, 0x184D2A5E, 0x8F92EAB1

# Uncompressed bytes after which a frame, and compressed bytes after which a bundle, is closed. A record is never cut.
FRAME_BYTES, BUNDLE_BYTES = 1 << 20, 16 << 20

WARC_DATE = "1970-01-01T00:00:00Z"  # pages carry no date of capture
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def payload_digest(payload: bytes) -> str:
    """SHA-1 in base32, as WARC payload digests are written."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _headers(first: str, fields: dict[str, object]) -> bytes:
    lines = (f"{name}: {' '.join(str(value).split())}" for name, value in fields.items() if value is not None)
    return "\r\n".join([first, *lines, "", ""]).encode()


def _record(page_id: str | None, url: str | None, payload: bytes, digest: str, response_id: str | None) -> bytes:
    """A response record, or a revisit of the record ``response_id``, which has no payload of its own."""
    http = _headers("HTTP/1.1 200 OK", {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)})
    block = http + (payload if response_id is None else b"")
    name = lambda i: f"<urn:page:{i}>"
    return _headers("WARC/1.1", {
        "WARC-Type": "response" if response_id is None else "revisit",
        "WARC-Record-ID": name("" if page_id is None else page_id),
        "WARC-Date": WARC_DATE,
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Refers-To": None if response_id is None else name(response_id),
        "WARC-Profile": None if response_id is None else REVISIT,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }) + block + b"\r\n\r\n"


class Bundle:
    """A bundle being filled."""

    def __init__(self, frame_bytes: int = FRAME_BYTES):
        self.frame_bytes = frame_bytes
        self.packer = zstandard.ZstdCompressor(level=3)
        self.frames: list[bytes] = []
        self.lengths: list[int] = []
        self.index: list[tuple[str | None, int, int, int]] = []
        self.open, self.size = bytearray(), 0

    def add(self, record_id: str | None, record: bytes) -> None:
        self.index.append((record_id, len(self.frames), len(self.open), len(record)))
        self.open += record
        if len(self.open) >= self.frame_bytes:
            self._close_frame()

    def _close_frame(self) -> None:
        if self.open:
            self.frames.append(self.packer.compress(bytes(self.open)))
            self.lengths.append(len(self.open))
            self.size += len(self.frames[-1])
            self.open = bytearray()

    def close(self) -> bytes:
        """The whole file."""
        self._close_frame()
        index = self.packer.compress(json.dumps(self.index).encode())
        skipped = struct.pack("<II", INDEX_FRAME, len(index)) + index
        # The record index is a frame too, of no content, so that the seek table covers the whole file before it.
        sizes = [*((len(f), n) for f, n in zip(self.frames, self.lengths)), (len(skipped), 0)]
        table = b"".join(struct.pack("<II", *x) for x in sizes) + struct.pack("<IBI", len(sizes), 0, SEEK_END)
        return b"".join(self.frames) + skipped + struct.pack("<II", SEEK_FRAME, len(table)) + table


class BundleReader:
    """Reads records of a bundle by identifier, or all of them."""

    def __init__(self, content: bytes):
        frames, _, end = struct.unpack("<IBI", content[-9:])
        if end != SEEK_END:
            raise ValueError("not a seekable Zstandard file: its seek table is missing")
        table = struct.unpack(f"<{2 * frames}I", content[-9 - 8 * frames:-9])
        self.content, self.unpacker = content, zstandard.ZstdDecompressor()
        self.sizes, self.starts = table[::2], [0]
        for size in self.sizes:
            self.starts.append(self.starts[-1] + size)
        self.index = json.loads(self.unpacker.decompress(content[self.starts[-2] + 8:self.starts[-1]]))

    def frame(self, number: int) -> bytes:
        return self.unpacker.decompress(self.content[self.starts[number]:self.starts[number + 1]])

    def record(self, record_id: str | None) -> bytes:
        """The record of this identifier; only its frame is decompressed."""
        for name, frame, offset, length in self.index:
            if name == record_id:
                return self.frame(frame)[offset:offset + length]
        raise KeyError(record_id)

    def __iter__(self) -> Iterator[bytes]:
        number, content = -1, b""
        for _, frame, offset, length in self.index:
            if frame != number:
                number, content = frame, self.frame(frame)
            yield content[offset:offset + length]


def _parsed(record: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """WARC fields, HTTP fields and payload."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = lambda lines: dict(line.split(": ", 1) for line in lines.decode().split("\r\n")[1:])
    warc = fields(head)
    http, _, payload = rest[:int(warc["Content-Length"])].partition(b"\r\n\r\n")
    return warc, fields(http), payload


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url",
                   html_col: str = "html") -> None:
    """Write one record for each page into bundles below ``folder``.

    Of pages with equal payloads, the one with the smallest id is a response
    and the others revisit it; repeated rows of that page are all responses. A
    null page text is an empty payload. A null id is larger than any other and
    is left out of the record. Other columns are not read; an empty table
    writes an empty folder.
    """
    payload = F.coalesce(F.col(html_col), F.lit(""))
    sums = stored(pages.select(F.col(id_col).alias("page_id"), F.sha1(payload.cast("binary")).alias("sum")), "page-sums")
    first = sums.groupBy("sum").agg(F.min("page_id").alias("response_id"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    later = sums.join(first, "sum").where("page_id > response_id or page_id is null").select(
        F.col("page_id").alias("later_id"), F.col("sum").alias("later_sum"), "response_id").distinct()
    rows = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"), payload.alias("html"),
                        F.sha1(payload.cast("binary")).alias("sum"))
    rows = rows.join(later, F.col("page_id").eqNullSafe(F.col("later_id")) & (F.col("sum") == F.col("later_sum")), "left").select(
        F.col("page_id").cast("string").alias("page_id"), "url", "html", F.col("response_id").cast("string").alias("response_id"))

    def bundles(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bundle = Bundle()
        for frame in frames:
            for page_id, url, html, response_id in frame.itertuples(index=False):
                body = html.encode()
                bundle.add(page_id, _record(page_id, url, body, payload_digest(body), response_id))
                if bundle.size >= BUNDLE_BYTES:
                    yield pd.DataFrame({"bundle": [bundle.close()]})
                    bundle = Bundle()
        if bundle.index:
            yield pd.DataFrame({"bundle": [bundle.close()]})

    write_files(rows.mapInPandas(bundles, "bundle binary"), folder, struct.pack("<I", SEEK_END))


def read_archives(spark: SparkSession, folder: str, id_type: str = "bigint") -> DataFrame:
    """Every record below ``folder``: page_id, url, record_type, refers_to, payload_bytes, payload_digest, payload.

    A revisit has no payload; its size and digest are those of the page that
    it stands for. A payload that doesn't match its digest raises an error.
    """

    def records(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        page = lambda name: None if name is None else name[len("<urn:page:"):-1] or None
        for frame in frames:
            for content in frame["content"]:
                rows, held = [], 0
                for record in BundleReader(content):
                    warc, http, payload = _parsed(record)
                    digest = warc["WARC-Payload-Digest"].removeprefix("sha1:")
                    kind = warc["WARC-Type"]
                    if kind == "response" and payload_digest(payload) != digest:
                        raise ValueError(f"damaged record {warc['WARC-Record-ID']}")
                    rows.append((page(warc["WARC-Record-ID"]), warc.get("WARC-Target-URI"), kind, page(warc.get("WARC-Refers-To")),
                                 int(http["Content-Length"]), digest, payload if kind == "response" else None))
                    held += len(payload)
                    if held >= BUNDLE_BYTES:
                        yield pd.DataFrame(rows, columns=names)
                        rows, held = [], 0
                yield pd.DataFrame(rows, columns=names)

    names = ["page_id", "url", "record_type", "refers_to", "payload_bytes", "payload_digest", "payload"]
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder).select("content")
    found = files.mapInPandas(records, "page_id string, url string, record_type string, refers_to string, payload_bytes long, payload_digest string, payload binary")
    return found.withColumns({c: F.col(c).cast(id_type) for c in ("page_id", "refers_to")})


def archived(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Write ``pages`` as archives to a fresh shared folder and return what ``read_archives`` finds there."""
    folder = fresh_folder(pages.sparkSession, "warc")
    write_archives(pages, folder, id_col, url_col, html_col)
    return read_archives(pages.sparkSession, folder, pages.schema[id_col].dataType.simpleString())
