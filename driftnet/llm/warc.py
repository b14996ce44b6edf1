"""Web pages to and from WARC archives: one gzip member per record, read back record by record."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from itertools import chain
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftnet.session import work_dir

CHUNK = 1 << 16
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD = (
    "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, "
    "intact boolean, record_id string, payload binary"
)


def base32_sha1(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def record(page_id: int | None, url: str | None, payload: bytes, response: int | None, date: str) -> bytes:
    """One gzip member with the page's WARC record; a revisit names ``response`` and leaves the payload out."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if response is not None else http + payload
    head = [
        "WARC/1.1",
        f"WARC-Type: {'response' if response is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
        f"WARC-Date: {date}",
        f"WARC-Target-URI: {quote(url or 'about:blank', safe=':/?#[]@!$&()*+,;=%~')}",
        f"WARC-Payload-Digest: {base32_sha1(payload)}",
        f"WARC-Block-Digest: {base32_sha1(block)}",
        "Content-Type: application/http;msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if response is not None:
        head[2:2] = [f"WARC-Refers-To: <urn:page:{response}>", f"WARC-Profile: {SAME_PAYLOAD}"]
    return gzip.compress("\r\n".join([*head, "", ""]).encode() + block + b"\r\n\r\n", 6, mtime=0)


def write_archives(pages: DataFrame, path: str, min_revisit: int = 1000) -> None:
    """Write a record per row of (page_id, url, html) to archive files in the new folder ``path``.

    Of pages with equal payloads of at least ``min_revisit`` bytes, that with the largest id is a
    response and the others revisit it; all else are responses. A null ``html`` is an empty payload;
    a page without id is a response that no other refers to. Rows that repeat the largest id are each
    a response. Files follow the session's advisory partition size, whatever pages repeat most.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    html = F.coalesce(F.col("html"), F.lit(""))
    rows = pages.select(
        F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), html.alias("html"),
        F.when(F.octet_length(html) >= min_revisit, F.sha1(html.cast("binary")))
        .otherwise(F.concat(F.lit("page "), F.coalesce(F.col("page_id").cast("string"), F.lit("")))).alias("digest"),
    )
    shared = rows.where(F.octet_length("html") >= min_revisit).groupBy("digest").agg(
        F.max("page_id").alias("response"), F.count(F.lit(1)).alias("n")
    )
    linked = rows.join(shared.where("n > 1").drop("n"), "digest", "left").select(
        "page_id", "url", "html", F.when(F.col("page_id") < F.col("response"), F.col("response")).alias("response")
    )

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = zip(*(c.to_pylist() for c in batch.slice(at, 256).columns))
                members = [record(page, url, text.encode(), response, date) for page, url, text, response in part]
                # The text sink ends each row with a zero byte, which is how members below 16 MiB end anyway.
                # Larger ones get it as padding, which readers of gzip files skip.
                values = pa.array([m.removesuffix(b"\0") for m in members], pa.binary())
                yield pa.RecordBatch.from_arrays([values], ["value"])

    members = linked.mapInArrow(pack, "value binary")
    members.select(F.col("value").cast("string").alias("value")).write.option("lineSep", "\0").text(path)


class Members:
    """The gzip members of a stream one after another, decompressed as they are read."""

    def __init__(self, stream: BinaryIO):
        self.stream, self.packed, self.plain, self.unzip = stream, b"", b"", None

    def open_next(self) -> bool:
        """Go to the next member; False at the end of the stream."""
        self.plain = b""
        while True:
            self.packed = self.packed.lstrip(b"\0") or self.stream.read(CHUNK)
            if not self.packed:
                return False
            if self.packed[0]:
                self.unzip = zlib.decompressobj(31)
                return True

    def more(self) -> bytes:
        """The member's next decompressed bytes, or none at its end."""
        while not self.unzip.eof:
            self.packed = self.packed or self.stream.read(CHUNK)
            if not self.packed:
                raise EOFError("archive ends inside a record")
            out = self.unzip.decompress(self.packed, CHUNK)
            self.packed = self.unzip.unused_data if self.unzip.eof else self.unzip.unconsumed_tail
            if out:
                return out
        return b""

    def head(self) -> dict[str, str]:
        """Header fields up to the empty line, names in lower case."""
        while b"\r\n\r\n" not in self.plain:
            got = self.more()
            if not got:
                raise ValueError("record header without an end")
            self.plain += got
        head, _, self.plain = self.plain.partition(b"\r\n\r\n")
        fields = (line.partition(":") for line in head.decode().split("\r\n")[1:])
        return {name.lower(): value.strip() for name, _, value in fields}

    def take(self, length: int) -> Iterator[bytes]:
        """The next ``length`` bytes in pieces."""
        while length:
            piece = self.plain or self.more()
            if not piece:
                raise ValueError("record shorter than its content length")
            self.plain = piece[length:]
            yield piece[:length]
            length -= len(piece[:length])


def page_of(uri: str | None) -> int | None:
    """The number in a record id that ``record`` made, else nothing."""
    number = re.fullmatch(r"<urn:page:(\d+)>", uri or "")
    return int(number[1]) if number else None


def sha1_of(told: str | None) -> str | None:
    """A SHA-1 digest of a record header as bare hexadecimal; nothing for other kinds."""
    kind, _, value = (told or "").partition(":")
    if kind.lower() != "sha1":
        return None
    return value.lower() if len(value) == 40 else base64.b32decode(value.upper()).hex()


def without_chunks(body: bytes) -> bytes:
    """A body sent in chunks, put together; as it is if it does not follow the form."""
    out, rest = [], body
    while rest:
        size, found, rest = rest.partition(b"\r\n")
        length = re.fullmatch(rb"\s*([0-9a-fA-F]+)\s*(;.*)?", size)
        if not found or not length:
            return body
        if not int(length[1], 16):
            break
        out.append(rest[: int(length[1], 16)])
        rest = rest[int(length[1], 16) + 2 :]
    return b"".join(out)


def http_parts(pieces: Iterator[bytes]) -> tuple[dict[bytes, bytes], Iterator[bytes]]:
    """Header fields of an HTTP message, names in lower case, and the rest of its pieces."""
    seen = b""
    for piece in pieces:
        seen += piece
        if b"\r\n\r\n" in seen:
            break
    head, _, rest = seen.partition(b"\r\n\r\n")
    fields = (line.partition(b":") for line in head.split(b"\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in fields}, chain([rest], pieces)


def read_records(stream: BinaryIO, payloads: bool = True) -> Iterator[tuple]:
    """Rows as in ``RECORD`` from one archive, a row for each record of any kind.

    The payload of an HTTP response or revisit is its body, chunks put together; that of other records their whole
    block. ``payload_bytes`` and ``payload_digest`` are those that the record tells, else those found. ``intact``
    tells if the lengths and SHA-1 digests that are given hold; a digest may be that of the body as it was sent.
    """
    members = Members(stream)
    while members.open_next():
        head = members.head()
        kind, whole = head.get("warc-type", ""), hashlib.sha1()

        def block() -> Iterator[bytes]:
            for piece in members.take(int(head["content-length"])):
                whole.update(piece)
                yield piece

        http = kind in ("response", "revisit") and head.get("content-type", "").startswith("application/http")
        fields, pieces = http_parts(block()) if http else ({}, block())
        chunked = fields.get(b"transfer-encoding", b"").lower() == b"chunked"
        sent, size, kept = hashlib.sha1(), 0, []
        for piece in pieces:
            sent.update(piece)
            size += len(piece)
            if payloads or chunked:
                kept.append(piece)
        payload, digests = b"".join(kept), {sent.hexdigest()}
        if chunked:
            payload = without_chunks(payload)
            size = len(payload)
            digests.add(hashlib.sha1(payload).hexdigest())
        told = fields.get(b"content-length", b"")
        length = int(told) if told.isdigit() and not chunked else None
        told_block, told_payload = sha1_of(head.get("warc-block-digest")), sha1_of(head.get("warc-payload-digest"))
        intact = b"".join(members.take(4)) == b"\r\n\r\n" and not members.more() and told_block in (None, whole.hexdigest())
        if kind != "revisit":
            intact &= length in (None, size) and told_payload in (None, *digests)
        found = hashlib.sha1(payload).hexdigest() if chunked else sent.hexdigest()
        ids = page_of(head.get("warc-record-id")), head.get("warc-target-uri", "").strip("<>") or None
        yield (
            *ids, size if length is None else length, told_payload or found, kind, page_of(head.get("warc-refers-to")), intact,
            head.get("warc-record-id"), payload if payloads and kind != "revisit" else None,
        )


def read_archives(spark: SparkSession, path: str, payloads: bool = True, files: str = "part-*") -> DataFrame:
    """A row per record of the archive ``files`` in ``path``, with the payload if asked for."""
    schema = RECORD if payloads else RECORD.removesuffix(", payload binary")
    names = [f.split()[0] for f in schema.split(", ")]
    kinds = [{"long": pa.int64(), "string": pa.string(), "boolean": pa.bool_(), "binary": pa.binary()}[f.split()[1]] for f in schema.split(", ")]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def packed(rows):
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

        for batch in batches:
            for content in batch.column("content"):
                rows = []
                for row in read_records(io.BytesIO(content.as_buffer()), payloads):
                    rows.append(row)
                    if len(rows) == 256:
                        yield packed(rows)
                        rows = []
                if rows:
                    yield packed(rows)

    archives = spark.read.format("binaryFile").option("pathGlobFilter", files).load(path)
    return archives.select("content").mapInArrow(scan, schema)


def archive_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page, then report what the archives hold."""
    path = work_dir(spark, "warc")
    write_archives(spark.read.parquet(f"{folder}/pages.parquet"), path)
    return read_archives(spark, path, payloads=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "intact"
    )
