"""WARC archives packaged in ZIP files: written once, then read by byte range without extraction."""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
import zipfile
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portico.llm.frames import open_uri, spread, stage
from portico.session import new_warehouse

ARCHIVE_MEMBER, INDEX_MEMBER = "archive/data.warc.gz", "indexes/records.idx"
MAX_ARCHIVE_BYTES = 1 << 30
RANGE_BYTES = 4 << 20
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
RECORDS = ("record_id long, record_type string, url string, refers_to long, payload_digest string,"
           " payload_bytes long, payload binary")


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", body_col: str = "html", min_revisit_bytes: int = 0) -> DataFrame:
    """Write a gzipped WARC record per page; returns the ``path`` of each archive written.

    Of pages with equal bodies of at least ``min_revisit_bytes`` bytes, the one with the
    smallest id is stored as a response and the others as revisits of it.  A null body is
    empty.  Bodies are compressed before the join that finds the copies.
    """
    body = F.coalesce(F.col(body_col), F.lit("")).cast("binary")
    pages = pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).cast("string").alias("url"), body.alias("body"), F.sha1(body).alias("sha1"))
    copied = pages.where(F.octet_length("body") >= min_revisit_bytes).groupBy("sha1").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n"))
    records = pages.mapInArrow(_response_records, "id long, url string, size long, sha1 string, record binary")
    records = records.join(copied.where("n > 1").select("sha1", "first"), "sha1", "left")
    return stage(records.mapInArrow(lambda batches: _write(batches, folder), "path string"), "archive-list")


def _record(kind: str, page: int | None, url: str | None, digest: str, size: int, block: bytes, refers_to: int | None = None) -> bytes:
    fields = [("WARC-Type", kind), ("WARC-Record-ID", f"<urn:page:{'' if page is None else page}>"), ("WARC-Payload-Digest", f"sha1:{digest}"),
              ("WARC-Payload-Length", size), ("Content-Type", "application/http; msgtype=response"), ("Content-Length", len(block))]
    if url is not None:
        fields.append(("WARC-Target-URI", url.replace("%", "%25").replace("\r", "%0D").replace("\n", "%0A")))
    if refers_to is not None:
        fields.append(("WARC-Refers-To", f"<urn:page:{refers_to}>"))
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields) + "\r\n"
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(head.encode() + block + b"\r\n\r\n") + packer.flush()


def _base32(sha1: str) -> str:
    return base64.b32encode(bytes.fromhex(sha1)).decode()


def _response_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        bodies = [x.as_py() for x in batch.column("body")]
        records = [_record("response", page, url, _base32(sha1), len(body), HTTP_HEAD + body)
                   for page, url, sha1, body in zip(*(batch.column(k).to_pylist() for k in ("id", "url", "sha1")), bodies)]
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), batch.column("url"), pa.array(map(len, bodies), pa.int64()), batch.column("sha1"), pa.array(records, pa.binary())],
            ["id", "url", "size", "sha1", "record"])


def _write(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    """One archive after the other from a task's records; a repeated task writes others, and only returned ones count."""
    rows = (row for batch in batches for row in zip(*(batch.column(k).to_pylist() for k in ("id", "url", "size", "sha1", "first", "record"))))
    row = next(rows, None)
    while row is not None:
        path = f"{folder}/{uuid.uuid4().hex}.wacz"
        system, name = open_uri(path)
        system.create_dir(name.rpartition("/")[0], recursive=True)
        lengths, written = [], 0
        with system.open_output_stream(name) as out, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as package:
            with package.open(ARCHIVE_MEMBER, "w", force_zip64=True) as archive:
                while row is not None and written < MAX_ARCHIVE_BYTES:
                    page, url, size, sha1, first, record = row
                    if first is not None and first != page:
                        record = _record("revisit", page, url, _base32(sha1), size, HTTP_HEAD, first)
                    archive.write(record)
                    lengths.append(len(record))
                    written += len(record)
                    row = next(rows, None)
            package.writestr(INDEX_MEMBER, struct.pack(f"<{len(lengths)}Q", *lengths))
        yield pa.RecordBatch.from_arrays([pa.array([path])], ["path"])


def stored_members(file: pa.NativeFile) -> dict[str, tuple[int, int]]:
    """Offset and length of the data of each member that a ZIP file stores uncompressed.

    Reads the end of the file, the central directory (ZIP64 fields included) and the local
    headers, never the members.
    """
    size = file.size()
    tail_at = max(0, size - (1 << 16) - 22 - 20)
    tail = _range(file, tail_at, size - tail_at)
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("no end of central directory: not a ZIP file")
    length, offset = struct.unpack_from("<II", tail, end + 12)
    if end >= 20 and tail[end - 20:end - 16] == b"PK\x06\x07":
        (end64,) = struct.unpack_from("<Q", tail, end - 12)
        length, offset = struct.unpack_from("<QQ", _range(file, end64, 56), 40)
    directory, at, members = _range(file, offset, length), 0, {}
    while directory[at:at + 4] == b"PK\x01\x02":
        method, packed, plain, n_name, n_extra, n_comment, local = struct.unpack_from("<10xH8xIIHHH8xI", directory, at)
        name, extra = directory[at + 46:at + 46 + n_name].decode(), directory[at + 46 + n_name:at + 46 + n_name + n_extra]
        plain, packed, local = _zip64_fields(extra, [plain, packed, local])
        if method == 0:
            n_name_local, n_extra_local = struct.unpack("<HH", _range(file, local + 26, 4))
            members[name] = (local + 30 + n_name_local + n_extra_local, plain)
        at += 46 + n_name + n_extra + n_comment
    return members


def _zip64_fields(extra: bytes, fields: list[int]) -> list[int]:
    """Fields that are all ones stand in the ZIP64 extra field instead, in this order."""
    at = 0
    while at + 4 <= len(extra):
        kind, size = struct.unpack_from("<HH", extra, at)
        if kind == 1:
            wide = iter(struct.unpack_from(f"<{size // 8}Q", extra, at + 4))
            return [next(wide) if x == 0xFFFFFFFF else x for x in fields]
        at += 4 + size
    return fields


def _range(file: pa.NativeFile, start: int, length: int) -> bytes:
    file.seek(start)
    return file.read(length)


def read_archives(paths: DataFrame) -> DataFrame:
    """All records of packaged archives (``path`` each), as in ``RECORDS``.

    One pass locates members and indexes; the records are then read by ranges of a few
    megabytes, spread over the cluster whatever the sizes of the archives.  Revisits have no
    payload, but the digest and size of the one they refer to.  A payload that does not
    match its digest stops the job.
    """
    ranges = paths.select("path").mapInArrow(_locate, "path string, start long, lengths array<long>")
    return spread(ranges, "path", "start").mapInArrow(_read, RECORDS)


def _locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for path in (p for batch in batches for p in batch.column("path").to_pylist()):
        system, name = open_uri(path)
        with system.open_input_file(name) as file:
            members = stored_members(file)
            start = members[ARCHIVE_MEMBER][0]
            index = _range(file, *members[INDEX_MEMBER])
        lengths, held, starts, groups = struct.unpack(f"<{len(index) // 8}Q", index), [], [], []
        for i, length in enumerate(lengths):
            held.append(length)
            if sum(held) >= RANGE_BYTES or i == len(lengths) - 1:
                starts.append(start)
                groups.append(held)
                start, held = start + sum(held), []
        yield pa.RecordBatch.from_arrays([pa.array([path] * len(starts), pa.string()), pa.array(starts, pa.int64()), pa.array(groups, pa.list_(pa.int64()))], ["path", "start", "lengths"])


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("record_id", pa.int64()), ("record_type", pa.string()), ("url", pa.string()), ("refers_to", pa.int64()),
                        ("payload_digest", pa.string()), ("payload_bytes", pa.int64()), ("payload", pa.binary())])
    for batch in batches:
        for path, start, lengths in zip(*(batch.column(k).to_pylist() for k in ("path", "start", "lengths"))):
            system, name = open_uri(path)
            with system.open_input_file(name) as file:
                data = memoryview(_range(file, start, sum(lengths)))
            records, at = [], 0
            for length in lengths:
                records.append(parse_record(zlib.decompress(data[at:at + length], 31)))
                at += length
            yield pa.RecordBatch.from_pylist(records, schema)


def parse_record(record: bytes) -> dict:
    """The fields of one uncompressed WARC record."""
    head, _, block = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    page = lambda uri: int(uri[len("<urn:page:"):-1]) if uri and uri != "<urn:page:>" else None
    url, digest, kind = fields.get("WARC-Target-URI"), fields["WARC-Payload-Digest"].removeprefix("sha1:"), fields["WARC-Type"]
    payload = block[:int(fields["Content-Length"])].partition(b"\r\n\r\n")[2] if kind == "response" else None
    if payload is not None and _base32(hashlib.sha1(payload).hexdigest()) != digest:
        raise ValueError(f"record {fields['WARC-Record-ID']} does not match its digest")
    return {"record_id": page(fields["WARC-Record-ID"]), "record_type": kind, "url": url and url.replace("%0A", "\n").replace("%0D", "\r").replace("%25", "%"),
            "refers_to": page(fields.get("WARC-Refers-To")), "payload_digest": digest,
            "payload_bytes": int(fields["WARC-Payload-Length"]) if payload is None else len(payload), "payload": payload}


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the whole ``pages`` table and list what the archives hold."""
    paths = write_archives(spark.read.parquet(f"{data_dir}/pages.parquet"), new_warehouse(spark, "archives"))
    return read_archives(paths).select(F.col("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to")
