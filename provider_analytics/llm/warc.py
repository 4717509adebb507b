"""Writes records to WARC archives and reads them back.

Each record is compressed on its own, so an archive is the plain joining of its
members and its size is known before it is written.  Records are sorted by id
over all archives.  Equal long payloads are stored once: one record is the
response, the others revisit it.

A task writes an archive under a temporary name and renames it when it is
complete.  The name and the bytes follow from the records alone, so a repeated
task replaces an archive by the same one.  Only archives listed in the manifest,
which Spark commits when all tasks are done, count as written.
"""

from __future__ import annotations

import base64
import hashlib
import posixpath
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from provider_analytics.llm import tables
from provider_analytics.session import scratch_path

URN = "urn:record:"
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
READ_BYTES = 1 << 20
MANIFEST = "file string, records long, bytes long, sha256 string"
RECORDS = "id string, uri string, record_type string, refers_to string, payload_bytes long, payload_digest string, payload binary"


def _member(record_id: str | None, uri: str | None, size: int, digest: str, date: str, payload: bytes | None, refers_to: str | None) -> bytes:
    """One compressed record; without ``payload`` a revisit of the record ``refers_to``."""
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    named = lambda value: "<" + URN + ("null" if value is None else "id:" + quote(value, safe="")) + ">"
    headers = {
        "WARC-Type": "revisit" if payload is None else "response",
        "WARC-Record-ID": named(record_id),
        "WARC-Date": date,
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(digest)).decode(),
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block) + len(payload or b""),
    }
    if uri is not None:
        headers["WARC-Target-URI"] = quote(uri, safe="%/:=&?~#+!$,;'@()*[]")
    if payload is None:
        headers |= {"WARC-Profile": IDENTICAL, "WARC-Refers-To": named(refers_to)}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers.items()) + "\r\n"
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    parts = [packer.compress(part) for part in (head.encode(), block, payload or b"", b"\r\n\r\n")]
    return b"".join([*parts, packer.flush()])


def _pack(date: str):
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                rows = batch.slice(at, 256)
                ids, uris, payloads = (rows.column(i) for i in range(3))
                out = []
                for i in range(rows.num_rows):
                    payload = payloads[i].as_py() or b""
                    digest = hashlib.sha1(payload).hexdigest()
                    record_id, uri = ids[i].as_py(), uris[i].as_py()
                    out.append((len(payload), digest, _member(record_id, uri, len(payload), digest, date, payload, None)))
                size, digest, member = zip(*out)
                yield pa.RecordBatch.from_arrays(
                    [ids, uris, rows.column(3), pa.array(size, pa.int64()), pa.array(digest), pa.array(member, pa.binary())],
                    ["id", "uri", "order", "size", "digest", "member"],
                )

    return pack


def _store(folder: str, roll_bytes: int, date: str):
    """Joins the sorted members of a partition to archives of about ``roll_bytes``."""

    def store(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, path = fs.FileSystem.from_uri(folder)
        out = None

        def close() -> pa.RecordBatch:
            out["to"].close()
            # Named by content: no two tasks, and no repeated one, clash.
            name = f"{out['hash'].hexdigest()[:32]}.warc.gz"
            files.move(out["temporary"], posixpath.join(path, name))
            row = {"file": name, "records": out["records"], "bytes": out["bytes"], "sha256": out["hash"].hexdigest()}
            return pa.RecordBatch.from_pylist([row])

        for batch in batches:
            for row in (r for at in range(0, batch.num_rows, 64) for r in batch.slice(at, 64).to_pylist()):
                member = row["member"] or _member(
                    row["id"], row["uri"], row["size"], row["digest"], date, None, row["refers_to"]
                )
                if out and out["bytes"] + len(member) > roll_bytes:
                    yield close()
                    out = None
                if out is None:
                    temporary = posixpath.join(path, f"_{uuid.uuid4().hex}.tmp")
                    out = {"temporary": temporary, "to": files.open_output_stream(temporary), "hash": hashlib.sha256(), "records": 0, "bytes": 0}
                out["to"].write(member)
                out["hash"].update(member)
                out["records"] += 1
                out["bytes"] += len(member)
        if out:
            yield close()

    return store


def write_archives(
    records: DataFrame,
    folder: str,
    id_column: str,
    uri_column: str,
    payload_column: str,
    min_revisit_bytes: int = 1000,
    roll_bytes: int = 64 << 20,
    date: str = "1970-01-01T00:00:00Z",
) -> DataFrame:
    """Writes a record per row into new archives in ``folder`` and returns their manifest.

    ``folder`` must be new and reachable from every executor.  A null payload
    is empty, and text is stored in UTF-8.  Of the records with equal payloads of at least
    ``min_revisit_bytes`` bytes, the one with the largest id is the response
    (all of them, where rows with that id repeat) and the others revisit it; a
    null id is the smallest.  Archives hold at most ``roll_bytes`` compressed
    bytes, or one record.  Other columns are ignored.  An empty table gives an
    empty manifest and no archive.
    """
    spark = records.sparkSession
    files, path = fs.FileSystem.from_uri(folder)
    files.create_dir(path, recursive=True)
    rows = records.select(
        F.col(id_column).cast("string").alias("id"),
        F.col(uri_column).cast("string").alias("uri"),
        F.col(payload_column).cast("binary").alias("payload"),
        F.col(id_column).alias("order"),
    )
    order_type = records.schema[id_column].dataType.simpleString()
    members = rows.mapInArrow(_pack(date), f"id string, uri string, order {order_type}, size long, digest string, member binary")
    keys = rows.select(F.octet_length("payload").alias("size"), F.sha1("payload").alias("digest"), "order", "id")
    holders = (
        keys.where(F.col("size") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.max(F.struct("order", "id")).alias("holder"), F.count(F.lit(1)).alias("copies"))
        .where("copies > 1")
        .select("digest", "holder")
    )
    revisits = F.col("holder").isNotNull() & (F.col("size") >= min_revisit_bytes) & ~F.col("id").eqNullSafe(F.col("holder.id"))
    dealt = (
        members.join(holders, "digest", "left")
        .select("id", "uri", "order", "size", "digest", F.when(~revisits, F.col("member")).alias("member"), F.when(revisits, F.col("holder.id")).alias("refers_to"))
        .repartitionByRange("order", "digest")
        .sortWithinPartitions("order", "digest", "uri")
    )
    manifest = f"{folder}/_manifest"
    dealt.mapInArrow(_store(folder, roll_bytes, date), MANIFEST).write.parquet(manifest)
    return spark.read.schema(T.StructType.fromDDL(MANIFEST)).parquet(manifest)


def _members(stream) -> Iterator[bytes]:
    """The unpacked members of a stream, one at a time."""
    unpacker, parts, data = zlib.decompressobj(31), [], b""
    while data := data or stream.read(READ_BYTES):
        parts.append(unpacker.decompress(data))
        data = unpacker.unused_data
        if unpacker.eof:
            yield b"".join(parts)
            unpacker, parts = zlib.decompressobj(31), []
    if any(parts):
        raise ValueError("an archive ends within a record")


def _parsed(member: bytes) -> dict:
    head, _, rest = member.partition(b"\r\n\r\n")
    headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(headers["Content-Length"])].partition(b"\r\n\r\n")
    size = int(dict(line.split(": ", 1) for line in http.decode().split("\r\n")[1:])["Content-Length"])
    digest = base64.b32decode(headers["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
    response = headers["WARC-Type"] == "response"
    if response and (len(payload) != size or hashlib.sha1(payload).hexdigest() != digest):
        raise ValueError(f"record {headers['WARC-Record-ID']} doesn't match its digest")

    def named(value: str | None) -> str | None:
        name = (value or "").strip("<>").removeprefix(URN)
        return unquote(name[3:]) if name.startswith("id:") else None

    return {
        "id": named(headers["WARC-Record-ID"]), "uri": headers.get("WARC-Target-URI"), "record_type": headers["WARC-Type"],
        "refers_to": named(headers.get("WARC-Refers-To")), "payload_bytes": size, "payload_digest": digest,
        "payload": payload if response else None,
    }


def read_archives(manifest: DataFrame, folder: str) -> DataFrame:
    """The records of the archives that ``manifest`` lists, payloads checked against their digests.

    ``payload_bytes`` and ``payload_digest`` describe the full payload, also of
    a revisit, whose own ``payload`` is null.  A target URI comes back as it was
    written, with blanks and non-ASCII characters percent-encoded.
    """
    schema = pa.schema([("id", pa.string()), ("uri", pa.string()), ("record_type", pa.string()), ("refers_to", pa.string()),
                        ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())])

    def load(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, path = fs.FileSystem.from_uri(folder)
        for name in (name for batch in batches for name in batch.column(0).to_pylist()):
            rows, held = [], 0
            with files.open_input_stream(posixpath.join(path, name), compression=None) as stream:
                for member in _members(stream):
                    rows.append(_parsed(member))
                    held += len(member)
                    if held > 4 * READ_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, held = [], 0
            if rows:
                yield pa.RecordBatch.from_pylist(rows, schema)

    # A given number of parts stays as it is: Spark would merge so short a list into one.
    return manifest.select("file").repartition(max(1, manifest.count()), "file").mapInArrow(load, RECORDS)


def page_archive_records(spark: SparkSession, folder: str) -> DataFrame:
    """Archives every page's HTML and lists the records read back from the archives."""
    pages = tables.read(spark, folder, "pages")
    archive = scratch_path(spark, "page-archives")
    records = read_archives(write_archives(pages, archive, "page_id", "url", "html"), archive)
    kind = pages.schema["page_id"].dataType
    return records.select(
        F.col("id").cast(kind).alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast(kind).alias("refers_to"),
    )
