"""Web archives packaged as ZIP files: writing, and reading without extraction.

A package stores a WARC file and its index as uncompressed members. Every
WARC record is a gzip member of its own, so a reader that knows where the
stored file begins can fetch any record with one range read. The reader
takes that from the ZIP directory at the end of the package.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import struct
import uuid
import zipfile
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WARC_MEMBER = "archive/data.warc.gz"
INDEX_MEMBER = "indexes/index.txt"
_ID = "urn:page:"


def open_store(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a URI or an absolute path; ``file:/x`` is read as ``file:///x``."""
    if uri.startswith("file:/") and not uri.startswith("file://"):
        uri = "file://" + uri.removeprefix("file:")
    return fs.FileSystem.from_uri(uri)


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record(page: object, url: str | None, payload: bytes, original: object) -> bytes:
    """A response, or with ``original`` a revisit, which names that page and leaves the payload out."""
    body = b"" if original is not None else payload
    lines = ["WARC/1.1", f"WARC-Type: {'revisit' if original is not None else 'response'}",
             f"WARC-Record-ID: <{_ID}{'' if page is None else page}>", "WARC-Date: 1970-01-01T00:00:00Z",
             f"WARC-Target-URI: {' '.join((url or '').split())}", f"WARC-Payload-Digest: sha1:{payload_digest(payload)}",
             f"WARC-Payload-Length: {len(payload)}"]
    if original is not None:
        lines += [f"WARC-Refers-To: <{_ID}{original}>",
                  "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    head = "\r\n".join([*lines, f"Content-Length: {len(body)}", "", ""]).encode()
    return gzip.compress(head + body + b"\r\n\r\n", compresslevel=1, mtime=0)


def write_packages(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url",
                   html_col: str = "html", min_revisit_bytes: int = 0, package_bytes: int = 1 << 30) -> DataFrame:
    """Write a record per page into packages under ``folder``; returns their paths.

    Of pages with equal payloads of ``min_revisit_bytes`` or more, the one
    with the largest id is stored as response and the others refer to it.
    Null payloads count as empty. Rows that repeat the largest id are all
    responses, and so are payloads whose pages all lack an id.

    Packages have unique names and only those of successful tasks are
    returned, so a repeated task does no harm. ``folder`` must be one that
    all executors share.
    """
    payload = F.coalesce(F.col(html_col).cast("string"), F.lit("")).cast("binary")
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).cast("string").alias("url"), payload.alias("payload"))
    rows = rows.withColumn("sum", F.unhex(F.sha1("payload")))
    first = rows.groupBy("sum").agg(F.max("id").alias("original"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    rows = rows.join(first, "sum", "left").select("id", "url", "payload", F.when(
        (F.octet_length("payload") >= min_revisit_bytes) & ~F.col("id").eqNullSafe(F.col("original")), F.col("original")).alias("original"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, top = open_store(folder)
        store.create_dir(top, recursive=True)
        pending = ((r["id"], r["url"], r["payload"], r["original"]) for batch in batches for part in range(0, len(batch), 256)
                   for r in batch.slice(part, 256).to_pylist())
        row = next(pending, None)
        while row is not None:
            name, index, at = f"{uuid.uuid4().hex}.wacz", io.StringIO(), 0
            with store.open_output_stream(f"{top}/{name}", compression=None) as out, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as package:
                with package.open(zipfile.ZipInfo(WARC_MEMBER), "w", force_zip64=True) as member:
                    while row is not None and at < package_bytes:
                        data = _record(*row)
                        member.write(data)
                        index.write(f"{at} {len(data)}\n")
                        at += len(data)
                        row = next(pending, None)
                package.writestr(zipfile.ZipInfo(INDEX_MEMBER), index.getvalue())
            yield pa.RecordBatch.from_pydict({"path": [f"{folder.rstrip('/')}/{name}"]})

    return rows.mapInArrow(run, "path string").checkpoint()


def stored_members(file: pa.NativeFile) -> dict[str, tuple[int, int]]:
    """Where each uncompressed member's bytes begin and how many there are, from the directory at the file's end.

    Follows the ZIP64 records where sizes or places do not fit 32 bits.
    Compressed members are left out.
    """
    size = file.size()
    tail_size = min(size, 22 + 65535 + 20)
    tail = file.read_at(tail_size, size - tail_size)
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("not a ZIP file: it has no end record")
    entries, length, start = struct.unpack("<10xHII", tail[end:end + 20])
    if tail[max(0, end - 20):end].startswith(b"PK\x06\x07"):
        record = file.read_at(56, struct.unpack("<8xQ", tail[end - 20:end - 4])[0])
        entries, length, start = struct.unpack("<32xQQQ", record)
    directory, members, at = file.read_at(length, start), {}, 0
    for _ in range(entries):
        method, packed, full, name_len, extra_len, note_len, place = struct.unpack("<10xH8xIIHHH8xI", directory[at:at + 46])
        name = directory[at + 46:at + 46 + name_len].decode()
        extra = directory[at + 46 + name_len:at + 46 + name_len + extra_len]
        while len(extra) >= 4:
            kind, n = struct.unpack("<HH", extra[:4])
            if kind == 1:
                wide = iter(struct.unpack(f"<{n // 8}Q", extra[4:4 + n // 8 * 8]))
                full = next(wide) if full == 0xFFFFFFFF else full
                packed = next(wide) if packed == 0xFFFFFFFF else packed
                place = next(wide) if place == 0xFFFFFFFF else place
            extra = extra[4 + n:]
        if method == 0:
            own_name, own_extra = struct.unpack("<26xHH", file.read_at(30, place))
            members[name] = place + 30 + own_name + own_extra, full
        at += 46 + name_len + extra_len + note_len
    return members


def _parse(record: bytes) -> dict[str, object]:
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    plain = lambda name: fields[name].strip("<>").removeprefix(_ID) if name in fields else None
    return {"record": plain("WARC-Record-ID") or None, "url": fields["WARC-Target-URI"], "record_type": fields["WARC-Type"],
            "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:"), "payload_bytes": int(fields["WARC-Payload-Length"]),
            "refers_to": plain("WARC-Refers-To"), "payload": rest[:int(fields["Content-Length"])]}


def read_packages(packages: DataFrame, range_bytes: int = 8 << 20) -> DataFrame:
    """The records of ZIP-packaged web archives, given their paths (column path).

    Returns record (id), url, record_type, payload_digest, payload_bytes (of
    the full payload), refers_to and payload (empty for revisits). A large
    package is read by many tasks: its index is cut into ranges of about
    ``range_bytes``. A response whose payload does not match its digest
    raises an error.
    """

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (p for batch in batches for p in batch.column("path").to_pylist()):
            store, name = open_store(path)
            with store.open_input_file(name) as file:
                members = stored_members(file)
                begin, length = members[INDEX_MEMBER]
                places = [tuple(map(int, line.split())) for line in file.read_at(length, begin).decode().splitlines()]
            starts, used = [], range_bytes
            for at, n in places:
                if used >= range_bytes:
                    starts.append(at)
                    used = 0
                used += n
            ends = [*starts[1:], members[WARC_MEMBER][1]]
            yield pa.RecordBatch.from_pydict({"path": pa.array([path] * len(starts), pa.string()),
                                              "start": pa.array([members[WARC_MEMBER][0] + s for s in starts], pa.int64()),
                                              "length": pa.array([e - s for s, e in zip(starts, ends)], pa.int64())})

    fields = {"record": pa.string(), "url": pa.string(), "record_type": pa.string(), "payload_digest": pa.string(),
              "payload_bytes": pa.int64(), "refers_to": pa.string(), "payload": pa.binary()}

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (r for batch in batches for r in batch.to_pylist()):
            store, name = open_store(part["path"])
            with store.open_input_file(name) as file:
                data = file.read_at(part["length"], part["start"])
            found = []
            while data:
                unpack = zlib.decompressobj(31)
                record = _parse(unpack.decompress(data))
                data = unpack.unused_data
                if record["record_type"] == "response" and payload_digest(record["payload"]) != record["payload_digest"]:
                    raise ValueError(f"damaged record {record['record']} in {part['path']}")
                found.append(record)
            yield pa.RecordBatch.from_pylist(found, schema=pa.schema(fields))

    tasks = int(packages.sparkSession.conf.get("spark.sql.shuffle.partitions"))  # given as a number, small rows are not merged into few tasks
    return (packages.select("path").mapInArrow(locate, "path string, start long, length long").repartition(tasks, "path", "start")
            .mapInArrow(fetch, "record string, url string, record_type string, payload_digest string, payload_bytes long, "
                               "refers_to string, payload binary"))
