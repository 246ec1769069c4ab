"""WARC archives written from page rows and read back as a table of chunks.

Each task writes one archive with one compressed member per record. Payloads pass through in
chunks, when written and when read, and each chunk row carries the length and SHA-1 digest of the
payload so far, so no step holds a whole record that it reads. A page whose payload equals that of
a page with a smaller id becomes a revisit record.
"""

from __future__ import annotations

import re
import zlib
from base64 import b32encode
from collections.abc import Iterator
from functools import partial
from hashlib import sha1
from uuid import uuid4

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.workspace import Workspace

CHUNK = 1 << 20  # bytes
BROADCAST_REVISITS = 1_000_000
_ID = re.compile(rb"urn:page:(-?\d+)")
CHUNKS = (
    "record_id long, record_type string, refers_to long, target_uri string, chunk int, last boolean, "
    "payload binary, bytes_so_far long, digest_so_far string, full_bytes long, full_digest string"
)


def write_archives(
    pages: DataFrame, work: Workspace, id_col: str = "page_id", url_col: str = "url", html_col: str = "html", least_revisit_bytes: int = 0
) -> DataFrame:
    """Write a record for each row of ``pages``; return ``path`` and ``n_records`` of the archives.

    The payload is the html in UTF-8, empty for null. Of equal payloads of ``least_revisit_bytes``
    or more, the one with the smallest id is a response and the others revisit it; smaller ones
    are all responses. Rows that repeat the smallest id are responses too. A task that runs twice
    leaves a second file, which the returned table doesn't name.
    """
    rows = pages.select(
        F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(url_col).cast("string"), F.lit("")).alias("url"), F.coalesce(F.col(html_col).cast("string"), F.lit("")).alias("html")
    ).withColumn("digest", F.sha1(F.col("html").cast("binary")))
    keys = rows.where(F.octet_length("html") >= least_revisit_bytes).groupBy("id", "digest").agg(F.count("*").alias("n"))
    originals = keys.groupBy("digest").agg(F.min("id").alias("original"), F.count("*").alias("n")).where("n > 1").drop("n")
    revisits = work.save(keys.drop("n").join(originals, "digest").where("id <> original"), "revisits")
    few = revisits.count() <= BROADCAST_REVISITS
    rows = rows.join(F.broadcast(revisits) if few else revisits, ["id", "digest"], "left")
    written = rows.select("id", "url", "html", "original").mapInArrow(partial(_write, folder=work.path("archives")), "path string, n_records long")
    return work.save(written, "manifest")


def read_archives(archives: DataFrame) -> DataFrame:
    """The records of the archives at ``path`` as chunk rows, in the columns of CHUNKS.

    ``refers_to`` is the record that a revisit repeats; a revisit has one chunk with no payload.
    ``full_bytes`` and ``full_digest`` are the length and digest that the record's headers state.
    Each archive is read by a task of its own.
    """
    return archives.select("path").repartitionByRange(max(1, archives.count()), "path").mapInArrow(_read, CHUNKS)


def archived_pages(pages: DataFrame, work: Workspace, id_col: str = "page_id", **columns: str) -> DataFrame:
    """Archive ``pages``, read the archives back, and return a row for each record.

    ``payload_bytes`` and ``payload_digest`` are computed from the chunks of a response, and are
    those of the repeated payload for a revisit.
    """
    last = read_archives(write_archives(pages, work, id_col, **columns)).where("last")
    own = F.col("record_type") == "response"
    return last.select(
        F.col("record_id").alias(id_col),
        F.when(own, F.col("bytes_so_far")).otherwise(F.col("full_bytes")).alias("payload_bytes"),
        F.when(own, F.col("digest_so_far")).otherwise(F.col("full_digest")).alias("payload_digest"),
        "record_type",
        "refers_to",
        "target_uri",
    )


def _digest(hashed) -> str:
    return b32encode(hashed.digest()).decode()


def _record_head(id_: int, url: str, original: int | None, size: int, digest: str) -> bytes:
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    lines = ["WARC/1.1", f"WARC-Type: {'response' if original is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{id_}>"]
    lines += ["WARC-Date: 1970-01-01T00:00:00Z", f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http; msgtype=response"]
    if url := re.sub(r"[\x00-\x20]+", "%20", url):
        lines.append(f"WARC-Target-URI: {url}")
    if original is not None:
        lines += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", f"WARC-Refers-To: <urn:page:{original}>"]
    lines.append(f"Content-Length: {len(http) + (size if original is None else 0)}")
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + http


def _write(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    store = out = None
    path, count = f"{folder}/{uuid4().hex}.warc.gz", 0
    for batch in batches:
        for id_, url, html, original in zip(*(batch.column(c) for c in ("id", "url", "html", "original"))):
            if out is None:
                store, place = pafs.FileSystem.from_uri(folder if "://" in folder or folder.startswith("file:") else f"file://{folder}")
                store.create_dir(place, recursive=True)
                out = store.open_output_stream(f"{place}/{path.rsplit('/', 1)[1]}", compression=None)
            payload = memoryview(html.as_buffer())
            head = _record_head(id_.as_py(), url.as_py(), original.as_py(), len(payload), _digest(sha1(payload)))
            packer = zlib.compressobj(3, zlib.DEFLATED, 31)
            out.write(packer.compress(head))
            if not original.is_valid:
                for at in range(0, len(payload), CHUNK):
                    out.write(packer.compress(payload[at : at + CHUNK]))
            out.write(packer.compress(b"\r\n\r\n") + packer.flush())
            count += 1
    if out is not None:
        out.close()
        yield pa.RecordBatch.from_arrays([pa.array([path]), pa.array([count], pa.int64())], ["path", "n_records"])


class _Unpacked:
    """The bytes of an archive of compressed members, a chunk at a time."""

    def __init__(self, stream):
        self.stream, self.unpacker, self.packed, self.held = stream, zlib.decompressobj(31), b"", b""

    def more(self) -> bool:
        """Add up to a chunk of bytes to ``held``; False at the end."""
        while True:
            if self.unpacker.eof:  # the next member
                self.packed, self.unpacker = self.unpacker.unused_data, zlib.decompressobj(31)
            self.packed = self.packed or self.stream.read(CHUNK)
            if not self.packed:
                return False
            got = self.unpacker.decompress(self.packed, CHUNK)
            self.packed = self.unpacker.unconsumed_tail
            if got:
                self.held += got
                return True

    def head(self) -> bytes:
        """Take what stands before the next blank line; nothing at the end."""
        while (at := self.held.find(b"\r\n\r\n")) < 0:
            if not self.more():
                return b""
        head, self.held = self.held[:at], self.held[at + 4 :]
        return head

    def take(self, most: int) -> bytes:
        if not self.held:
            self.more()
        got, self.held = self.held[:most], self.held[most:]
        return got


def _fields(head: bytes) -> dict[bytes, bytes]:
    return {k.lower(): v.strip() for k, _, v in (line.partition(b":") for line in head.split(b"\r\n")[1:])}


def _record_chunks(source: _Unpacked) -> Iterator[tuple]:
    while head := source.head().lstrip(b"\r\n"):
        warc = _fields(head)
        http = source.head()
        kind = warc[b"warc-type"].decode()
        left = int(warc[b"content-length"]) - len(http) - 4
        refers = _ID.search(warc.get(b"warc-refers-to", b""))
        uri = warc.get(b"warc-target-uri")
        about = (int(_ID.search(warc[b"warc-record-id"])[1]), kind, int(refers[1]) if refers else None, uri.decode() if uri else None)
        stated = (int(_fields(http)[b"content-length"]), warc[b"warc-payload-digest"].decode().removeprefix("sha1:"))
        hashed, size, chunk = sha1(), 0, 0
        while True:
            payload = source.take(min(left, CHUNK)) if left else b""
            if left and not payload:
                raise ValueError(f"record {about[0]} ends {left} bytes early")
            hashed.update(payload)
            left, size = left - len(payload), size + len(payload)
            yield (*about, chunk, not left, payload, size, _digest(hashed), *stated)
            chunk += 1
            if not left:
                break
        while len(source.held) < 4 and source.more():
            pass
        source.held = source.held[4:]


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [x.split()[0] for x in CHUNKS.split(", ")]
    kinds = [{"long": pa.int64(), "int": pa.int32(), "string": pa.string(), "boolean": pa.bool_(), "binary": pa.binary()}[x.split()[1]] for x in CHUNKS.split(", ")]

    def table(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*rows), kinds)], names)

    for batch in batches:
        for path in batch.column("path").to_pylist():
            store, place = pafs.FileSystem.from_uri(path if "://" in path or path.startswith("file:") else f"file://{path}")
            rows, held = [], 0
            with store.open_input_stream(place, compression=None) as stream:
                for row in _record_chunks(_Unpacked(stream)):
                    rows.append(row)
                    held += len(row[6])
                    if held > 8 * CHUNK or len(rows) == 1000:
                        yield table(rows)
                        rows, held = [], 0
            if rows:
                yield table(rows)
