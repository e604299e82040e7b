"""Web archives as seekable Zstandard bundles, written and read by Spark.

A bundle is one file: WARC records, compressed in independent frames, then a
seek table with the size of every frame, as the Zstandard seekable format lays
it down. Any Zstandard tool can unpack it whole; a reader that knows a
record's frame and its offset within the frame unpacks that frame alone.

Pages whose payload equals that of an earlier page are stored as revisit
records without a body, so a page copied a million times is kept once.
"""

from __future__ import annotations

import base64
import re
import struct
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: From the Zstandard frame format: a skippable frame, and the end of a seek table.
SKIPPABLE_MAGIC, SEEK_TABLE_MAGIC = 0x184D2A5E, 0x8F92EAB1
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_ID = "<urn:x-page:{}>"
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"

RECORD_SCHEMA = ("page_id string, url string, record_type string, refers_to string, payload_bytes long, "
                 "payload_digest string, payload binary, bundle string, frame_offset long, frame_bytes long, "
                 "record_offset long, record_bytes long")


def warc_record(page_id, url: str | None, payload: bytes, payload_bytes: int, sha1: bytes,
                refers_to, date: str) -> bytes:
    """One record; a revisit if `refers_to` names the page that holds the payload."""
    uri = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or "about:blank")
    head = [("WARC-Type", "response" if refers_to is None else "revisit"),
            ("WARC-Record-ID", RECORD_ID.format("" if page_id is None else page_id)),
            ("WARC-Date", date), ("WARC-Target-URI", uri),
            ("WARC-Payload-Digest", "sha1:" + base64.b32encode(sha1).decode()),
            ("X-Payload-Length", payload_bytes), ("Content-Type", "application/http; msgtype=response")]
    if refers_to is not None:
        head += [("WARC-Profile", REVISIT_PROFILE), ("WARC-Refers-To", RECORD_ID.format(refers_to))]
        payload = b""
    head.append(("Content-Length", len(HTTP_HEAD) + len(payload)))
    lines = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in head) + "\r\n"
    return lines.encode() + HTTP_HEAD + payload + b"\r\n\r\n"


def parse_records(frame: bytes) -> Iterator[tuple[int, int, dict[str, str], bytes]]:
    """Offset, length, headers and payload of each record in an unpacked frame."""
    at = 0
    while at < len(frame):
        body = frame.index(b"\r\n\r\n", at) + 4
        head = dict(x.split(": ", 1) for x in frame[at:body - 4].decode().split("\r\n")[1:])
        end = body + int(head["Content-Length"])
        yield at, end + 4 - at, head, frame[frame.index(b"\r\n\r\n", body) + 4:end]
        at = end + 4


def seek_table(frames: list[tuple[int, int]]) -> bytes:
    """The closing frame: packed and unpacked size of every frame, in order."""
    entries = b"".join(struct.pack("<II", *f) for f in frames)
    footer = struct.pack("<IBI", len(frames), 0, SEEK_TABLE_MAGIC)
    return struct.pack("<II", SKIPPABLE_MAGIC, len(entries) + len(footer)) + entries + footer


def read_seek_table(bundle: bytes) -> list[tuple[int, int, int]]:
    """Offset, packed and unpacked size of each frame of a bundle."""
    count, _, magic = struct.unpack("<IBI", bundle[-9:])
    if magic != SEEK_TABLE_MAGIC:
        raise ValueError("the file has no seek table")
    sizes = struct.iter_unpack("<II", bundle[len(bundle) - 9 - 8 * count:-9])
    frames, at = [], 0
    for packed, unpacked in sizes:
        frames.append((at, packed, unpacked))
        at += packed
    return frames


def _bundles(frame_bytes: int, bundle_bytes: int, date: str, level: int):
    """Pack the pages of a partition, in the order they come, into bundles."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = zstandard.ZstdCompressor(level=level, write_content_size=True)
        pending, pending_bytes, done, sizes = [], 0, [], []

        def close_frame() -> None:
            nonlocal pending, pending_bytes
            done.append(packer.compress(b"".join(pending)))
            sizes.append((len(done[-1]), pending_bytes))
            pending, pending_bytes = [], 0

        def close_bundle() -> pa.RecordBatch:
            nonlocal done, sizes
            whole = b"".join(done) + seek_table(sizes)
            done, sizes = [], []
            return pa.RecordBatch.from_pydict({"bundle": pa.array([whole], pa.binary())})

        for batch in batches:
            for page_id, url, html, size, sha1, refers_to in zip(*batch.columns):
                record = warc_record(page_id.as_py(), url.as_py(), (html.as_py() or "").encode(), size.as_py(),
                                     sha1.as_py(), refers_to.as_py(), date)
                pending.append(record)
                pending_bytes += len(record)
                if pending_bytes >= frame_bytes:
                    close_frame()
                    if sum(p for p, _ in sizes) >= bundle_bytes:
                        yield close_bundle()
        if pending:
            close_frame()
        if done:
            yield close_bundle()
    return pack


def write_archives(pages: DataFrame, path: str, min_revisit_bytes: int = 0, frame_bytes: int = 1 << 18,
                   bundle_bytes: int = 1 << 22, date: str = "1970-01-01T00:00:00Z", level: int = 3,
                   id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> None:
    """Write a WARC record for every page into bundles below `path`.

    Of pages with equal payloads of at least `min_revisit_bytes` bytes, the one
    with the smallest id is stored in full and the others refer to it. A null
    payload counts as empty, a null url as about:blank. `date` is the capture
    date of all records. Frames and bundles close once they reach their sizes,
    so one very long page makes one larger frame.
    """
    html = F.coalesce(F.col(html_col), F.lit(""))
    keyed = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), html.alias("html"),
                         F.octet_length(html).cast("long").alias("size"), F.unhex(F.sha1(html)).alias("sha1"))
    firsts = (keyed.where(F.col("size") >= min_revisit_bytes).groupBy("sha1").agg(F.min("id").alias("first")))
    revisit = F.col("first").isNotNull() & ~F.col("id").eqNullSafe(F.col("first"))
    records = keyed.join(firsts, "sha1", "left").select(
        "id", "url", F.when(~revisit, F.col("html")).alias("html"), "size", "sha1",
        F.when(revisit, F.col("first")).alias("refers_to"))
    packed = records.mapInArrow(_bundles(frame_bytes, bundle_bytes, date, level), "bundle binary")
    # Spark's text writer puts raw bytes and a separator; here the separator is the
    # last byte of the seek table, and each row gets a file of its own.
    (packed.select(F.expr("substring(bundle, 1, length(bundle) - 1)").cast("string"))
     .write.option("encoding", "ISO-8859-1").option("lineSep", chr(SEEK_TABLE_MAGIC >> 24))
     .option("maxRecordsPerFile", 1).text(path))


def _unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    unpacker = zstandard.ZstdDecompressor()
    names = [c.split(" ")[0] for c in RECORD_SCHEMA.split(", ")]
    page_of = lambda urn: None if urn is None else urn[len(RECORD_ID) - 3:-1] or None
    types = [pa.int64() if c.endswith(" long") else pa.binary() if c.endswith(" binary") else pa.string()
             for c in RECORD_SCHEMA.split(", ")]
    for batch in batches:
        for name, content in zip(*batch.columns):
            name, bundle = name.as_py(), content.as_py()
            for offset, packed, unpacked in read_seek_table(bundle):
                frame = unpacker.decompress(bundle[offset:offset + packed], max_output_size=unpacked)
                rows = [(page_of(h["WARC-Record-ID"]), h["WARC-Target-URI"], h["WARC-Type"],
                         page_of(h.get("WARC-Refers-To")), int(h["X-Payload-Length"]),
                         h["WARC-Payload-Digest"].removeprefix("sha1:"), payload, name, offset, packed, at, size)
                        for at, size, h, payload in parse_records(frame)]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the bundles below `path`, with where it lies.

    bundle, frame_offset and frame_bytes say what to fetch and unpack;
    record_offset and record_bytes cut the record out of the unpacked frame.
    Selecting id and location columns alone gives the index of the archive.
    """
    files = spark.read.format("binaryFile").load(path)
    return files.select("path", "content").mapInArrow(_unpack, RECORD_SCHEMA)


def read_record(bundle: bytes, frame_offset: int, frame_bytes: int, record_offset: int, record_bytes: int) -> bytes:
    """One record of a bundle, unpacking its frame only."""
    frame = zstandard.ZstdDecompressor().decompress(bundle[frame_offset:frame_offset + frame_bytes])
    return frame[record_offset:record_offset + record_bytes]

