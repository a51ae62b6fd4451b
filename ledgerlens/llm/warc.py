"""WARC archives: pages out to gzipped records, and a sequential reader that checks every payload.

Each record is a gzip member of its own. A payload that several pages share is
stored once, as the response of the page with the smallest id; the others are
revisit records that name it and keep only the headers. The reader inflates an
archive step by step, takes each block by its Content-Length and compares the
payload with its digest, so it never holds more than one record.

Tasks write archives of bounded size to the shared folder under names of their
own, and only names that a finished task returns are used; what a lost task
leaves is never read.

Defined cases: a null html is an empty payload; of repeated rows with the
smallest id one is the response; a null id is written as "null" and comes
after all others; an empty table gives no archives.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.llm.frames import stored, table
from ledgerlens.session import new_output_dir

ARCHIVE_BYTES = 256 << 20
READ_BYTES = 1 << 20
MIN_REVISIT_BYTES = 0
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _bare_digest(sha1_hex: str) -> str:
    return base64.b32encode(bytes.fromhex(sha1_hex)).decode()


def record(page_id: int | None, url: str | None, payload: bytes, size: int, digest: str, refers_to: int | None) -> bytes:
    """One record as a gzip member; payload is left out of a revisit."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    kind = "response" if refers_to is None else "revisit"
    block = http + (payload if refers_to is None else b"")
    target = "".join(c if c.isprintable() else "?" for c in url or "")
    head = [
        "WARC/1.1",
        f"WARC-Type: {kind}",
        f"WARC-Record-ID: <urn:page:{'null' if page_id is None else page_id}>",
        f"WARC-Target-URI: {target}",
        "WARC-Date: 1970-01-01T00:00:00Z",
        f"WARC-Payload-Digest: sha1:{digest}",
        *([f"WARC-Profile: {PROFILE}", f"WARC-Refers-To: <urn:page:{refers_to}>"] if refers_to is not None else []),
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    squeeze = zlib.compressobj(6, zlib.DEFLATED, 31)
    return squeeze.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + squeeze.flush()


def _responses(pages: DataFrame) -> DataFrame:
    """pages with digest (hex), size, and refers_to where an equal payload has a response."""
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    rows = rows.withColumns({"digest": F.sha1("html"), "size": F.octet_length("html").cast("long")})
    shared = rows.where(F.col("size") >= MIN_REVISIT_BYTES).groupBy("digest")
    shared = shared.agg(F.min("page_id").alias("first_id"), F.count(F.lit(1)).alias("copies")).where("copies > 1")
    rows = rows.join(stored(shared, "shared-payloads"), "digest", "left")
    alone = rows.where("copies is null").withColumn("refers_to", F.lit(None).cast("long"))
    grouped = rows.where("copies is not null")
    same_row = F.row_number().over(Window.partitionBy("digest", "page_id").orderBy("copies"))
    first = F.col("page_id").eqNullSafe(F.col("first_id")) & (same_row == 1)
    return alone.unionByName(grouped.withColumn("refers_to", F.when(~first, F.col("first_id")))).drop("first_id", "copies")


def write_archives(pages: DataFrame, folder: str, archive_bytes: int = ARCHIVE_BYTES) -> DataFrame:
    """Writes page_id, url and html as WARC archives under folder; returns their paths."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root)
        out, size, paths = None, 0, []
        for batch in batches:
            columns = (batch[c] for c in ("page_id", "url", "html", "size", "digest", "refers_to"))
            for page_id, url, html, length, digest, refers_to in zip(*columns):
                if out is None or size >= archive_bytes:
                    if out is not None:
                        out.close()
                    name = f"pages-{uuid.uuid4().hex}.warc.gz"
                    out, size = store.open_output_stream(f"{root}/{name}", compression=None), 0
                    paths.append(f"{folder}/{name}")
                refers_to = refers_to.as_py()
                payload = b"" if refers_to is not None else html.as_py().encode()
                member = record(page_id.as_py(), url.as_py(), payload, length.as_py(), _bare_digest(digest.as_py()), refers_to)
                out.write(member)
                size += len(member)
        if out is not None:
            out.close()
        yield pa.RecordBatch.from_arrays([pa.array(paths, pa.string())], names=["path"])

    return stored(_responses(pages).mapInArrow(run, "path string"), "archive-list")


@dataclass
class Record:
    """One record's headers (names in lower case), and its payload's size and SHA-1 in bare base32."""

    headers: dict[str, str]
    payload_bytes: int
    payload_digest: str


class _Member:
    """Reads one gzip member from a stream; what follows it is left in rest."""

    def __init__(self, file: BinaryIO, rest: bytes):
        self.file, self.rest = file, rest
        self.inflate = zlib.decompressobj(31)
        self.ready = b""

    def _more(self) -> bool:
        while not self.inflate.eof:
            data = self.inflate.unconsumed_tail or self.rest or self.file.read(READ_BYTES)
            self.rest = b""
            if not data:
                raise ValueError("the archive ends inside a record")
            found = self.inflate.decompress(data, READ_BYTES)
            if self.inflate.eof:
                self.rest = self.inflate.unused_data
            if found:
                self.ready += found
                return True
        return False

    def head(self) -> list[str]:
        """The lines up to an empty one."""
        while b"\r\n\r\n" not in self.ready:
            if not self._more():
                raise ValueError("a record has no end of its headers")
        head, self.ready = self.ready.split(b"\r\n\r\n", 1)
        return head.decode("utf-8").split("\r\n")

    def take(self, size: int) -> Iterator[bytes]:
        """The next size bytes, in parts."""
        while size:
            if not self.ready and not self._more():
                raise ValueError("a record is shorter than its Content-Length")
            part, self.ready = self.ready[:size], self.ready[size:]
            size -= len(part)
            yield part


def _fields(lines: list[str]) -> dict[str, str]:
    return {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}


def read_records(file: BinaryIO) -> Iterator[Record]:
    """The records of an archive in order; a payload that differs from its digest raises ValueError."""
    rest = file.read(READ_BYTES)
    while rest:
        member = _Member(file, rest)
        headers = _fields(member.head()[1:])
        http = member.head()
        size = int(headers["content-length"]) - len("\r\n".join(http).encode()) - 4
        digest = hashlib.sha1()
        for part in member.take(size):
            digest.update(part)
        if b"".join(member.take(4)) != b"\r\n\r\n" or member.ready or member._more():
            raise ValueError("a record is longer than its Content-Length")
        found = base64.b32encode(digest.digest()).decode()
        stated = headers["warc-payload-digest"].removeprefix("sha1:")
        if headers["warc-type"] == "revisit":
            size, found = int(_fields(http[1:])["content-length"]), stated
        elif found != stated:
            raise ValueError(f"{headers['warc-record-id']}: the payload differs from its digest")
        yield Record(headers, size, found)
        rest = member.rest or file.read(READ_BYTES)


def _page(name: str | None) -> int | None:
    number = (name or "null").removeprefix("<urn:page:").removesuffix(">")
    return None if number == "null" else int(number)


def read_archives(archives: DataFrame) -> DataFrame:
    """One row per record of the archives (column path), read one archive at a time."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
        kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()]

        def rows(found: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([r[i] for r in found], k) for i, k in enumerate(kinds)], names=names)

        for path in (p for batch in batches for p in batch["path"].to_pylist()):
            store, name = fs.FileSystem.from_uri(path)
            found = []
            with store.open_input_stream(name, compression=None) as file:
                for r in read_records(file):
                    page, first = _page(r.headers["warc-record-id"]), _page(r.headers.get("warc-refers-to"))
                    found.append((page, r.payload_bytes, r.payload_digest, r.headers["warc-type"], first))
                    if len(found) == 10_000:
                        yield rows(found)
                        found = []
            yield rows(found)

    result = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"
    return archives.repartition(max(1, archives.count())).mapInArrow(run, result)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page as found in the archives that were written from the table."""
    folder = new_output_dir(spark, "archives")
    folder = folder if "://" in folder or folder.startswith("file:") else f"file://{folder}"
    return read_archives(write_archives(table(spark, tables_dir, "pages"), folder))
