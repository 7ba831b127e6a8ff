"""WARC archives of web pages, compressed with Zstandard: written and read by Spark tasks.

An archive begins with a skippable frame that holds a dictionary, followed by a
frame for every record. Archives are written through Spark's text sink, so they
can lie in any store that Spark writes to; the sink puts a line separator after
each frame, for which an empty skippable frame serves. Pages with equal content
are stored once: the others are `revisit` records that name it.
"""

from __future__ import annotations

import base64
import hashlib
import struct
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicflow.llm.components import small
from topicflow.session import run_dir

#: Bytes of pages in one archive, about; an archive is read by one task.
ARCHIVE_BYTES = 64 << 20
DICTIONARY_BYTES = 32 << 10
SAMPLE_BYTES = 2 << 20
LEVEL = 3
#: Groups of equal pages from this size on are few enough to be looked up in memory.
LARGE_GROUP = 1000
CAPTURED = "2000-01-01T00:00:00Z"

_DICTIONARY_FRAME = 0x184D2A5D
#: An empty skippable frame, whose eight bytes are text.
_SEPARATOR = "P*M\x18\0\0\0\0"
_CHUNK = 32 << 10
_ID = "urn:page:"
_RECORDS = "page_id string, url string, record_type string, refers_to string, payload_digest string, payload_bytes long, payload binary, problem string"


def _head(lines: list[tuple[str, str]], first: str) -> bytes:
    return "".join([first, "\r\n", *[f"{name}: {value}\r\n" for name, value in lines], "\r\n"]).encode()


def _record(page: str | None, url: str | None, payload: bytes, refers_to: str | None) -> bytes:
    """One WARC record: a response with its payload, or a revisit with the response's header alone."""
    http = _head([("Content-Type", "text/html; charset=utf-8"), ("Content-Length", str(len(payload)))], "HTTP/1.1 200 OK")
    block = http if refers_to is not None else http + payload
    lines = [
        ("WARC-Type", "response" if refers_to is None else "revisit"),
        ("WARC-Record-ID", f"<{_ID}{page or ''}>"),
        ("WARC-Date", CAPTURED),
        ("WARC-Payload-Digest", "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()),
        ("Content-Type", "application/http;msgtype=response"),
        ("Content-Length", str(len(block))),
    ]
    if url is not None:
        lines.insert(1, ("WARC-Target-URI", quote(url, safe=":/?#[]@!$&'()*+,;=%~")))
    if refers_to is not None:
        lines.insert(1, ("WARC-Refers-To", f"<{_ID}{refers_to}>"))
        lines.insert(1, ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"))
    return _head(lines, "WARC/1.1") + block + b"\r\n\r\n"


def _dictionary(samples: list[bytes]) -> zstandard.ZstdCompressionDict | None:
    """A dictionary from the first records of an archive; None where they are too few."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples, k=256, d=8)
    except zstandard.ZstdError:
        return None


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Frames of one archive, in order, from its pages."""

    def records(batch: pa.RecordBatch) -> Iterator[bytes]:
        for page, url, payload, refers_to in zip(*(batch.column(i) for i in range(4)), strict=True):
            yield _record(page.as_py(), url.as_py(), payload.as_py() or b"", refers_to.as_py())

    def frames(some: list[bytes]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(some, pa.binary())], ["frame"])

    compressor = None
    for batch in batches:
        if compressor is None and len(batch):
            samples, size = [], 0
            for record in records(batch):
                samples.append(record[:_CHUNK])
                size += len(samples[-1])
                if size > SAMPLE_BYTES:
                    break
            known = _dictionary(samples)
            if known:
                data = known.as_bytes()
                yield frames([struct.pack("<II", _DICTIONARY_FRAME, len(data)) + data])
            compressor = zstandard.ZstdCompressor(level=LEVEL, dict_data=known) if known else zstandard.ZstdCompressor(level=LEVEL)
        some, size = [], 0
        for record in records(batch):
            some.append(compressor.compress(record))
            size += len(some[-1])
            if size > SAMPLE_BYTES:
                yield frames(some)
                some, size = [], 0
        yield frames(some)


def _frames(archive: bytes) -> Iterator[bytes]:
    """What each frame of an archive holds, given the dictionary of its first frame; skippable frames hold nothing."""
    view, at, known = memoryview(archive), 0, None
    while at < len(view):
        magic, size = struct.unpack_from("<II", view, at) if at + 8 <= len(view) else (0, 0)
        if 0x184D2A50 <= magic <= 0x184D2A5F:
            if magic == _DICTIONARY_FRAME and at == 0:
                data = bytes(view[8 : 8 + size])
                if data[:4] == zstandard.FRAME_HEADER:  # a dictionary may be compressed itself
                    data = zstandard.ZstdDecompressor().decompress(data, max_output_size=1 << 27)
                known = zstandard.ZstdCompressionDict(data)
            at += 8 + size
            continue
        frame = (zstandard.ZstdDecompressor(dict_data=known) if known else zstandard.ZstdDecompressor()).decompressobj()
        parts = []
        while not frame.eof:
            if at >= len(view):
                raise ValueError("the archive ends within a frame")
            chunk = view[at : at + _CHUNK]
            parts.append(frame.decompress(chunk))
            at += len(chunk) - len(frame.unused_data)
        yield b"".join(parts)


def _fields(head: bytes) -> dict[str, str]:
    lines = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in lines}


def parse_record(record: bytes) -> dict:
    """The record's columns; `problem` says what is wrong with its header, lengths or digest, if anything is."""
    out = dict.fromkeys(["page_id", "url", "record_type", "refers_to", "payload_digest", "payload_bytes", "payload", "problem"])
    head, found, rest = record.partition(b"\r\n\r\n")
    if not found or not head.startswith(b"WARC/1."):
        return out | {"problem": "no WARC header"}
    fields = _fields(head)
    missing = [f for f in ("warc-type", "warc-record-id", "warc-date", "content-length") if f not in fields]
    if missing:
        return out | {"problem": f"no {', '.join(missing)}"}

    def page(field: str) -> str | None:
        return fields.get(field, "").strip("<>").removeprefix(_ID) or None

    out |= {"page_id": page("warc-record-id"), "url": fields.get("warc-target-uri"), "record_type": fields["warc-type"]}
    out |= {"refers_to": page("warc-refers-to"), "payload_digest": fields.get("warc-payload-digest", "").removeprefix("sha1:") or None}
    length = fields["content-length"]
    if not length.isdecimal() or len(rest) != int(length) + 4 or rest[-4:] != b"\r\n\r\n":
        return out | {"problem": "the block does not have the length that the header gives"}
    http, found, payload = rest[:-4].partition(b"\r\n\r\n")
    stated = _fields(http).get("content-length", "")
    if not found or not stated.isdecimal():
        return out | {"problem": "no HTTP header"}
    out["payload_bytes"] = int(stated)
    if fields["warc-type"] == "revisit":
        return out | {"problem": "a revisit with a payload"} if payload else out
    if len(payload) != int(stated):
        return out | {"problem": "the payload does not have the length that its header gives"}
    if base64.b32encode(hashlib.sha1(payload).digest()).decode() != out["payload_digest"]:
        return out | {"problem": "the payload does not have the digest that the header gives"}
    return out | {"payload": payload}


def _unpack(with_payload: bool):
    names = [c.split()[0] for c in _RECORDS.split(", ")]
    kinds = {"payload_bytes": pa.int64(), "payload": pa.binary()}

    def unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def table(rows: list[dict]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([r[n] for r in rows], kinds.get(n, pa.string())) for n in names], names)

        for batch in batches:
            for content in batch.column(0):
                rows, size = [], 0
                for frame in _frames(content.as_buffer()):
                    size += len(frame) if with_payload else 0
                    rows.append(parse_record(frame) | ({} if with_payload else {"payload": None}))
                    if size > ARCHIVE_BYTES // 8 or len(rows) == 1 << 13:
                        yield table(rows)
                        rows, size = [], 0
                yield table(rows)

    return unpacked


def with_originals(pages: DataFrame, parts: int, least: int = 0) -> DataFrame:
    """Add `refers_to`: of pages with equal `payload` of `least` bytes or more, the largest `page_id`; null on that page itself.

    The pages of a large group find it in memory, since such groups are few; all others by a join. That join
    deals the pages to `parts` partitions, so that they are shuffled once.
    """
    pages = pages.withColumn("_digest", F.when(F.octet_length("payload") >= least, F.sha1("payload")))
    groups = pages.filter("_digest is not null").groupBy("_digest").agg(F.max("page_id").alias("_original"), F.count("*").alias("_n")).filter("_n > 1")
    large = groups.filter(F.col("_n") >= LARGE_GROUP).select(F.col("_digest").alias("_large"), F.col("_original").alias("_first"))
    rest = groups.filter(F.col("_n") < LARGE_GROUP).select(F.col("_digest").alias("_small"), F.col("_original").alias("_second"))
    found = pages.join(small(large), F.col("_digest") == F.col("_large"), "left")
    # A page whose group was large must not meet the others of it again, so it goes by its own id.
    key = F.coalesce(F.when(F.col("_first").isNull(), F.col("_digest")), F.col("page_id").cast("string"))
    found = found.withColumn("_key", key).repartition(parts, "_key").join(rest, F.col("_key") == F.col("_small"), "left")
    original = F.coalesce("_first", "_second")
    refers_to = F.when(original.eqNullSafe(F.col("page_id")), F.lit(None)).otherwise(original)
    return found.withColumn("refers_to", refers_to).drop("_digest", "_large", "_first", "_key", "_small", "_second")


def write_archives(pages: DataFrame, path: str, page_id: str, url: str, html: str, least: int = 0) -> None:
    """Write every page as a WARC record to archives of some 64 MB of pages each in the new folder `path`.

    Pages with equal content of `least` bytes or more are stored once, under the largest id. A null page is
    an empty one, a null address is left out, and a page without an id gets a record that names none.
    """
    rows = pages.select(F.col(page_id).alias("page_id"), F.col(url).cast("string").alias("url"), F.coalesce(F.col(html).cast("binary"), F.lit(b"")).alias("payload"))
    size = rows.agg(F.sum(F.octet_length("payload") + 512)).first()[0] or 0
    dealt = with_originals(rows, size // ARCHIVE_BYTES + 1, least).select(F.col("page_id").cast("string"), "url", "payload", F.col("refers_to").cast("string"))
    frames = dealt.mapInArrow(_pack, "frame binary")
    frames.select(F.col("frame").cast("string")).write.option("lineSep", _SEPARATOR).text(path)


def read_archives(spark: SparkSession, path: str, payload: bool = True) -> DataFrame:
    """A row for every record of the archives in a folder, with `problem` where one is damaged.

    Without `payload`, contents are checked but not returned.
    """
    archives = spark.read.format("binaryFile").load(path).select("content")
    return archives.mapInArrow(_unpack(payload), _RECORDS)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All pages written to archives and read back: the length and digest of each, and the page it repeats."""
    path = run_dir(spark, "web_archives")
    write_archives(spark.read.parquet(f"{tables_dir}/pages.parquet"), path, "page_id", "url", "html")
    found = read_archives(spark, path, payload=False)
    return found.select(
        F.col("page_id").cast("long"), "payload_bytes", "payload_digest", "record_type", F.col("refers_to").cast("long"), "problem"
    )
