"""Web pages as WARC archives, written in shards and read back.

Pages are sorted by their id over all shards, and each shard is written by one task as a stream
of compressed records, with a new file whenever the present one is large enough. Headers and
digests are made from the payload. A payload that an earlier page already has isn't stored
again: its record refers to the first one.

Tasks may fail or run twice, so they write under names of their own. The manifest lists what
the successful ones wrote; only those files get their final names, and only they are read.
Equal pages give equal files, however their rows are dealt.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import os
import uuid
from collections.abc import Iterator
from urllib.parse import urlparse

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgepanel.llm.histogram_sort import range_pieces
from lodgepanel.llm.tables import read_table, written
from lodgepanel.workspace import sized_lookup, work_path

MANIFEST = "file string, written string, records long, bytes long, sha256 string"
RECORDS = "page_id long, url string, record_type string, refers_to long, payload binary, payload_bytes long, payload_digest string"
STORED, REVISIT = "response", "revisit"


def record_id(page_id: int | None) -> str:
    """A record's identifier: a custom UUID (version 8) that holds the page's id."""
    value = (page_id or 0) % 2**64
    number = 0x7765622D7067 << 80 | 8 << 76 | (page_id is None) << 66 | value >> 62 << 64 | 2 << 62 | value % 2**62
    return f"<urn:uuid:{uuid.UUID(int=number)}>"


def page_of(identifier: str) -> int | None:
    """The page id that ``record_id`` put into an identifier."""
    number = uuid.UUID(identifier.strip("<>").removeprefix("urn:uuid:")).int
    value = (number >> 64 & 3) << 62 | number % 2**62
    return None if number >> 66 & 1 else value - (value >> 63 << 64)


def base32_sha1(digest: bytes) -> str:
    return "sha1:" + base64.b32encode(digest).decode()


def header_value(text: str) -> str:
    """A text that stays on its header line: white space and control characters as %XX."""
    return "".join(c if c > " " and c != "\x7f" else f"%{ord(c):02X}" for c in text)


def record(kind: str, identifier: str, date: str, fields: dict[str, str | None], block: bytes) -> bytes:
    """One record as a compressed member of an archive."""
    lines = {"WARC-Type": kind, "WARC-Record-ID": identifier, "WARC-Date": date, **fields}
    lines |= {"WARC-Block-Digest": base32_sha1(hashlib.sha1(block).digest()), "Content-Length": str(len(block))}
    head = "".join(f"{name}: {value}\r\n" for name, value in lines.items() if value is not None)
    return gzip.compress(b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n", 6, mtime=0)


def page_record(page_id: int | None, url: str | None, payload: bytes, size: int, digest: bytes, refers_to: int | None, date: str) -> bytes:
    """A page's record. ``payload`` is left out if the page refers to another with the same one."""
    revisit = refers_to is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    fields = {
        "WARC-Target-URI": None if url is None else header_value(url),
        "WARC-Payload-Digest": base32_sha1(digest),
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if revisit else None,
        "WARC-Refers-To": record_id(refers_to) if revisit else None,
        "Content-Type": "application/http; msgtype=response",
    }
    return record(REVISIT if revisit else STORED, record_id(page_id), date, fields, http + (b"" if revisit else payload))


def open_folder(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """The file system of a folder and the path there; a path without a scheme is a mounted one."""
    parts = urlparse(uri)
    if parts.scheme in ("", "file"):
        return pyarrow.fs.LocalFileSystem(), os.path.abspath(parts.path)
    return pyarrow.fs.FileSystem.from_uri(uri.replace("s3a://", "s3://"))


class ArchiveFile:
    """An archive in the making, under a name that no other attempt uses."""

    def __init__(self, store: pyarrow.fs.FileSystem, folder: str, name: str, date: str):
        self.name, self.written = name, f"{name}.{uuid.uuid4().hex}.part"
        self.stream, self.records, self.bytes, self.digest = store.open_output_stream(f"{folder}/{self.written}"), 0, 0, hashlib.sha256()
        about = f"software: lodgepanel\r\nformat: WARC File Format 1.1\r\nfilename: {name}\r\n".encode()
        info = f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, name)}>"
        self.add(record("warcinfo", info, date, {"WARC-Filename": name, "Content-Type": "application/warc-fields"}, about))

    def add(self, member: bytes) -> None:
        self.stream.write(member)
        self.digest.update(member)
        self.records, self.bytes = self.records + 1, self.bytes + len(member)

    def close(self) -> tuple[str, str, int, int, str]:
        self.stream.close()
        return self.name, self.written, self.records, self.bytes, self.digest.hexdigest()


def first_pages(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """``page_id`` and ``refers_to`` of pages whose payload one with a smaller id has too."""
    payload = F.coalesce("html", F.lit(""))
    digests = written(pages.where(F.octet_length(payload) >= least_bytes).select("page_id", F.unhex(F.sha2(payload, 256)).alias("digest")), "payload-digests")
    repeated = digests.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count(F.lit(1)).alias("pages")).where("pages > 1").drop("pages")
    return digests.join(sized_lookup(repeated), "digest").where("page_id > refers_to").select("page_id", "refers_to").distinct()


def write_archives(
    pages: DataFrame, folder: str, least_bytes: int = 0, file_bytes: int = 1 << 30, shard_bytes: int = 32 << 20, date: str = "1970-01-01T00:00:00Z"
) -> DataFrame:
    """Writes a record for each row of ``pages`` into ``folder`` and returns the manifest.

    ``pages`` has page_id, url and html; a null html is an empty payload, a null url is left
    out. Of pages with equal payloads of at least ``least_bytes``, that with the smallest
    page_id is stored and the others refer to it. Rows that share this page_id are all stored,
    as are rows without a page_id. Other columns are left out; an empty table gives no files.
    A file ends once it has ``file_bytes``; a shard holds about ``shard_bytes`` of payloads or,
    in very large tables, more. ``folder`` must be new and reachable by all tasks. The manifest
    (name, records, bytes and SHA-256 of each file) also lies in ``folder``/manifest.
    """
    later = sized_lookup(first_pages(pages, least_bytes))
    payload = F.coalesce("html", F.lit("")).cast("binary")
    rows = pages.select(F.col("page_id").cast("long"), "url", payload.alias("html")).join(later, "page_id", "left")
    # A repeated payload doesn't travel: its size and digest are enough.
    body = F.when(F.col("refers_to").isNull(), F.col("html"))
    rows = rows.select("page_id", "url", body.alias("html"), F.octet_length("html").cast("long").alias("size"), F.unhex(F.sha1("html")).alias("sha1"), "refers_to")
    tie = F.xxhash64("url", "sha1")
    placed, rows_before = range_pieces(rows, (F.col("page_id"), tie), F.coalesce(F.octet_length("html"), F.lit(0)) + 400, 1, shard_bytes)
    ordered = placed.repartitionById(len(rows_before), F.col("__piece")).sortWithinPartitions("__piece", "__a", "__b")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = open_folder(folder)
        store.create_dir(path)
        shard, number, file, done = None, 0, None, []
        for batch in batches:
            for at in range(batch.num_rows):
                piece, page_id, url, html, size, sha1, refers_to = (column[at].as_py() for column in batch.columns)
                if file and (piece != shard or file.bytes >= file_bytes):
                    done.append(file.close())
                    file = None
                if piece != shard:
                    shard, number = piece, 0
                if not file:
                    file, number = ArchiveFile(store, path, f"pages-{shard:05d}-{number:05d}.warc.gz", date), number + 1
                file.add(page_record(page_id, url, html, size, sha1, refers_to, date))
        if file:
            done.append(file.close())
        names = [field.split()[0] for field in MANIFEST.split(", ")]
        yield pa.RecordBatch.from_pylist([dict(zip(names, entry, strict=True)) for entry in done], pa.schema([(n, pa.int64() if n in ("records", "bytes") else pa.string()) for n in names]))

    def commit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = open_folder(folder)
        for batch in batches:
            for name, own in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                # An earlier attempt may have got this far already.
                if store.get_file_info(f"{path}/{own}").type != pyarrow.fs.FileType.NotFound:
                    store.move(f"{path}/{own}", f"{path}/{name}")
            yield batch

    columns = ["__piece", "page_id", "url", "html", "size", "sha1", "refers_to"]
    attempts = written(ordered.select(*columns).mapInArrow(write, MANIFEST), "archive-attempts")
    manifest = f"{folder.rstrip('/')}/manifest"
    attempts.mapInArrow(commit, MANIFEST).drop("written").write.parquet(manifest)
    return pages.sparkSession.read.parquet(manifest)


def parse_records(stream: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields, named in lower case, and block of each record of an uncompressed archive."""
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"A record begins with {line[:40]!r}")
        fields = {}
        while (line := stream.readline()).strip():
            name, _, value = line.decode().partition(":")
            fields[name.lower()] = value.strip()
        yield fields, stream.read(int(fields["content-length"]))


def read_page(fields: dict[str, str], block: bytes) -> tuple:
    """The values of RECORDS for one record; digests are computed again and compared."""
    if base32_sha1(hashlib.sha1(block).digest()) != fields["warc-block-digest"]:
        raise ValueError(f"The block of {fields['warc-record-id']} doesn't match its digest")
    head, _, payload = block.partition(b"\r\n\r\n")
    digest, kind = fields["warc-payload-digest"], fields["warc-type"]
    if kind == STORED and base32_sha1(hashlib.sha1(payload).digest()) != digest:
        raise ValueError(f"The payload of {fields['warc-record-id']} doesn't match its digest")
    size = next(int(line.split(b":")[1]) for line in head.split(b"\r\n") if line.lower().startswith(b"content-length:"))
    refers_to = page_of(fields["warc-refers-to"]) if kind == REVISIT else None
    return page_of(fields["warc-record-id"]), fields.get("warc-target-uri"), kind, refers_to, payload if kind == STORED else None, size, digest.removeprefix("sha1:")


def read_archives(spark: SparkSession, folder: str, batch_bytes: int = 16 << 20) -> DataFrame:
    """All pages of the archives that the manifest in ``folder`` lists.

    ``payload`` is null for a page that refers to another. Files are read as streams.
    """
    manifest = spark.read.parquet(f"{folder.rstrip('/')}/manifest").select("file")
    names = [field.split()[0] for field in RECORDS.split(", ")]
    kinds = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    schema = pa.schema([(name, kinds[kind]) for name, kind in (field.split() for field in RECORDS.split(", "))])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = open_folder(folder)
        rows, held = [], 0
        for name in (name for batch in batches for name in batch.column(0).to_pylist()):
            with store.open_input_stream(f"{path}/{name}", compression=None) as raw, gzip.GzipFile(fileobj=raw) as archive:
                for fields, block in parse_records(archive):
                    if fields["warc-type"] in (STORED, REVISIT):
                        rows.append(dict(zip(names, read_page(fields, block), strict=True)))
                        held += len(block) + 500
                    if held > batch_bytes:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, held = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    files = manifest.count()
    return manifest.repartition(max(1, min(files, 10_000)), "file").mapInArrow(read, RECORDS)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each page is stored after all were archived and read back."""
    folder = work_path(spark, "archives")
    write_archives(read_table(spark, data_dir, "pages"), folder)
    return read_archives(spark, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
