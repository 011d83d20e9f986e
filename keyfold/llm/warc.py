"""Web archives (WARC): pages written as gzip records, and archives read back record by record.

Each record is a gzip member of its own. The reader inflates an archive piece by piece: it takes the
header, then as many bytes as the header announces, and compares their digests with the recorded ones. It
never holds more than one piece of an archive, or one payload if payloads are wanted.

Archives are read and written by tasks through pyarrow's file systems (local or mounted folders, HDFS, S3,
Google Cloud Storage, Azure). A task that is run again writes files of new names, and only the files of
successful tasks are listed in the result.
"""

from __future__ import annotations

import os
import re
import zlib
from base64 import b32encode
from collections.abc import Iterator
from hashlib import sha1
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyfold.llm.components import saved

PIECE = 1 << 20
ARCHIVE_BYTES = 1 << 30
BREAK = b"\r\n"
#: Payloads that repeat most are looked up in a table of so many rows, which every task gets.
COMMON = 1000
MOST_TASKS = 20_000
PAGE_ID = "urn:page:"
SAME = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD = (
    "archive string, position long, record_id string, record_type string, uri string, refers_to string, "
    "payload_bytes long, payload_digest string, payload binary, error string"
)


def open_store(path: str) -> tuple[fs.FileSystem, str]:
    """The file system that holds `path`, and the path there. As in Spark, nothing in `path` is percent-encoded."""
    return fs.FileSystem.from_uri(quote(path, safe="/:@") if re.match(r"\w+:/", path) else os.path.abspath(path))


def digest_of(content: bytes) -> str:
    return b32encode(sha1(content).digest()).decode()


def record(url: str | None, payload: bytes, page_id: int | None, first: int | None, date: str) -> bytes:
    """One gzip member: a response, or a revisit without its payload if `first` names the page that has it."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http if first is not None else http + payload
    fields = {
        "WARC-Type": "response" if first is None else "revisit",
        "WARC-Record-ID": f"<{PAGE_ID}{page_id}>" if page_id is not None else f"<{uuid4().urn}>",
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(r"[\r\n]", lambda m: f"%{ord(m[0]):02X}", url or ""),
        "WARC-Payload-Digest": f"sha1:{digest_of(payload)}",
        "WARC-Block-Digest": f"sha1:{digest_of(block)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if first is not None:
        fields |= {"WARC-Refers-To": f"<{PAGE_ID}{first}>", "WARC-Profile": SAME}
    header = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    pack = zlib.compressobj(wbits=31)
    return pack.compress(header.encode() + BREAK + block + BREAK * 2) + pack.flush()


def _write(batches: Iterator[pa.RecordBatch], folder: str, date: str, size: int) -> Iterator[pa.RecordBatch]:
    store, root = open_store(folder)
    store.create_dir(root, recursive=True)
    file, name, records = None, "", 0

    def close() -> Iterator[pa.RecordBatch]:
        if file:
            length = file.tell()
            file.close()
            yield pa.RecordBatch.from_pylist([{"archive": f"{folder}/{name}", "records": records, "bytes": length}])

    for batch in batches:
        for row in range(len(batch)):
            page_id, url, html, first = (column[row].as_py() for column in batch.columns)
            if file is None or file.tell() >= size:
                yield from close()
                name, records = f"{uuid4().hex}.warc.gz", 0
                file = store.open_output_stream(f"{root}/{name}", compression=None)
            file.write(record(url, html or b"", page_id, first, date))
            records += 1
    yield from close()


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0, date: str = "1970-01-01T00:00:00Z", size: int = ARCHIVE_BYTES) -> DataFrame:
    """Write `pages(page_id, url, html)` to new archives in `folder`; return `archive, records, bytes` of each.

    `html` is stored as UTF-8; null counts as empty. Of equal payloads with `least_bytes` or more, the page
    with the smallest id is stored, and the others are revisits that refer to it; smaller payloads are always
    stored. Rows that share this smallest id are all stored. So are rows without an id if no equal page has
    one; their records get random ids. `date` stands in all records. Other columns are ignored. An archive
    ends after `size` bytes.
    """
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", F.coalesce(F.col("html").cast("binary"), F.lit(b"")).alias("html"))
    long = F.octet_length("html") >= least_bytes
    digests = pages.filter(long).select("page_id", F.sha2("html", 256).alias("digest"))
    firsts = digests.groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("rows"))
    firsts = saved(firsts.filter("rows > 1"))
    common = firsts.orderBy(F.desc("rows"), "digest").limit(COMMON).select("digest", F.col("first").alias("known"))

    pages = pages.withColumn("digest", F.when(long, F.sha2("html", 256))).join(F.broadcast(common), "digest", "left")
    # what is known already, or never shared, goes to any task
    spread = F.concat(F.lit("page "), F.xxhash64("page_id", "url").cast("string"))
    pages = pages.withColumn("digest", F.when(F.col("known").isNull() & F.col("digest").isNotNull(), F.col("digest")).otherwise(spread))
    pages = pages.join(firsts.select("digest", "first").hint("shuffle_hash"), "digest", "left")
    first = F.coalesce("known", "first")
    pages = pages.select("page_id", "url", "html", F.when(~F.col("page_id").eqNullSafe(first), first).alias("first"))

    # only tasks that succeed add to the list, whatever others left behind
    pages.mapInArrow(lambda rows: _write(rows, folder, date, size), "archive string, records long, bytes long").write.parquet(f"{folder}/index")
    return pages.sparkSession.read.parquet(f"{folder}/index")


def page_number(record_id: Column | str) -> Column:
    """The `page_id` in a record id of these archives; null for other ids."""
    return F.regexp_extract(record_id, f"^{PAGE_ID}(-?[0-9]+)$", 1).try_cast("long")


class Member:
    """The inflated bytes of one gzip member, read piece by piece from `source`; `rest` is what follows it."""

    def __init__(self, source, rest: bytes) -> None:
        self.source, self.rest, self.ready = source, rest, b""
        self.inflater = zlib.decompressobj(wbits=31)

    def fill(self) -> bool:
        """Inflate another piece; false at the end of the member."""
        while not self.inflater.eof:
            given = self.inflater.unconsumed_tail or self.rest or self.source.read(PIECE)
            self.rest = b""
            if not given:
                raise ValueError("the archive ends within a record")
            piece = self.inflater.decompress(given, PIECE)
            if self.inflater.eof:
                self.rest = self.inflater.unused_data
            if piece:
                self.ready += piece
                return True
        return False

    def header(self) -> tuple[str, dict[str, str]]:
        """First line and fields up to the next empty line."""
        while BREAK * 2 not in self.ready:
            if not self.fill():
                raise ValueError("a header has no end")
        head, self.ready = self.ready.split(BREAK * 2, 1)
        first, *lines = head.decode(errors="replace").split("\r\n")
        return first, {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}

    def content(self, length: int) -> Iterator[bytes]:
        """The next `length` bytes."""
        while length:
            if not self.ready and not self.fill():
                raise ValueError("a record is shorter than its header says")
            piece, self.ready = self.ready[:length], self.ready[length:]
            length -= len(piece)
            yield piece


class Body:
    """The block of a record as a source for its HTTP header; every byte counts for the block's digest."""

    def __init__(self, pieces: Iterator[bytes]) -> None:
        self.pieces, self.digest = pieces, sha1()

    def __iter__(self) -> Iterator[bytes]:
        for piece in self.pieces:
            self.digest.update(piece)
            yield piece


def _checked(fields: dict[str, str], name: str, digest) -> str | None:
    kind, _, value = fields.get(name, "").partition(":")
    if kind.lower() == "sha1" and value.upper() != b32encode(digest.digest()).decode():
        return f"{name} does not match"
    return None


def _parsed(member: Member, payloads: bool) -> dict:
    """One record with all its digests checked."""
    version, fields = member.header()
    if not version.startswith("WARC/"):
        raise ValueError("a record does not start with WARC/")
    body = Body(member.content(int(fields["content-length"])))
    kind, digest, kept, length = fields.get("warc-type"), sha1(), [], 0
    http, head = fields.get("content-type", "").startswith("application/http"), b""
    announced = None
    for piece in body:
        if http:
            head += piece
            if BREAK * 2 not in head:
                continue
            head, piece = head.split(BREAK * 2, 1)
            found = re.search(rb"(?im)^content-length:\s*(\d+)", head)
            announced, http = int(found[1]) if found else None, False
        digest.update(piece)
        length += len(piece)
        if payloads:
            kept.append(piece)
    while member.ready or member.fill():
        if member.ready.strip(BREAK):
            raise ValueError("a record is longer than its header says")
        member.ready = b""
    error = _checked(fields, "warc-block-digest", body.digest)
    if kind != "revisit":
        error = error or _checked(fields, "warc-payload-digest", digest)
    elif announced is not None:
        length = announced
    recorded = fields.get("warc-payload-digest", "").partition(":")[2].upper()
    return {
        "record_id": fields.get("warc-record-id", "").strip("<>"), "record_type": kind, "uri": fields.get("warc-target-uri"),
        "refers_to": fields["warc-refers-to"].strip("<>") if "warc-refers-to" in fields else None, "payload_bytes": length,
        "payload_digest": recorded or b32encode(digest.digest()).decode(),
        "payload": b"".join(kept) if payloads and kind != "revisit" else None, "error": error,
    }


def records(archive: str, payloads: bool) -> Iterator[dict]:
    """All records of an archive in order; what can't be read ends it with a row that has only an `error`."""
    store, path = open_store(archive)
    with store.open_input_stream(path, compression=None) as source:
        rest, number = source.read(PIECE), 0
        while rest:
            member = Member(source, rest)
            try:
                yield {"archive": archive, "position": number, **_parsed(member, payloads)}
            except (ValueError, KeyError, zlib.error) as error:
                yield {"archive": archive, "position": number, "error": f"{type(error).__name__}: {error}"}
                return
            rest, number = member.rest or source.read(PIECE), number + 1


def read_archives(archives: DataFrame, payloads: bool = True) -> DataFrame:
    """Every record of the archives that column `archive` lists, with its `position` in the archive from 0.

    `payload_bytes` and `payload_digest` (SHA-1 in base 32) describe the full payload, also for revisits, which
    have a null `payload`; without `payloads` it is null everywhere. `error` tells which digest doesn't match, or why
    the rest of an archive could not be read. Null names are skipped; an archive listed twice is read twice.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([(name, {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}[kind])
                            for name, kind in (field.split() for field in RECORD.split(", "))])
        for batch in batches:
            for archive in batch.column(0).to_pylist():
                rows, size = [], 0
                for row in records(archive, payloads):
                    rows.append(row)
                    size += len(row.get("payload") or b"") + 500
                    if size >= PIECE:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    listed = archives.select("archive").filter("archive is not null")
    return listed.repartition(min(max(1, listed.count()), MOST_TASKS)).mapInArrow(read, RECORD)
