"""Web archives in ZIP packages: writing pages as WARC records and reading them back by range.

A package is an ordinary ZIP whose members are stored, not compressed:

    archive/data.warc.gz    one gzip member per WARC record
    indexes/index.cdxj      one line per record with its offset and length

So a record can be read from the middle of a package.  Packages are opened with
pyarrow's file systems and must lie where every executor reaches them.
"""

from __future__ import annotations

import base64
import io
import json
import struct
import uuid
import zipfile
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime, timezone
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kasa.session import new_location
from kasa.sources.tables import read_table

DATA_MEMBER = "archive/data.warc.gz"
INDEX_MEMBER = "indexes/index.cdxj"
MAX_PACKAGE_BYTES = 256 << 20
RANGE_BYTES = 4 << 20
MIN_REVISIT_BYTES = 1000
COMPRESSION_LEVEL = 4
RECORD_ID = "urn:page:"

RECORD_SCHEMA = (
    "record_id string, record_type string, target_uri string, refers_to string,"
    " payload_bytes long, payload_digest string, payload binary"
)

# Sizes of the fixed parts of a ZIP file's directory structures, and the end
# record's largest distance from the end of the file (its comment has 16 bits).
_END, _END64, _LOCATOR64, _ENTRY, _LOCAL = 22, 56, 20, 46, 30
_TAIL = _END + _LOCATOR64 + 0xFFFF


# --- writing ---------------------------------------------------------------


def _record(row: dict, date: str) -> bytes:
    """One WARC record; a revisit holds the HTTP headers of its response but no payload."""
    payload = row["payload"] or b""
    revisit = row["refers_to"] is not None
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http if revisit else http + payload
    uri = "".join(c if c.isprintable() and c != " " else "".join(f"%{b:02X}" for b in c.encode()) for c in row["target_uri"] or "")
    headers = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<{row['record_id']}>",
        "WARC-Date": date,
        "WARC-Target-URI": uri or None,
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(row["payload_digest"])).decode(),
        "WARC-Refers-To": f"<{row['refers_to']}>" if revisit else None,
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if revisit else None,
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    lines = "".join(f"{name}: {value}\r\n" for name, value in headers.items() if value is not None)
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n"


def write_package(out: io.RawIOBase, rows: Iterator[dict], date: str, max_bytes: int = MAX_PACKAGE_BYTES) -> int:
    """Write records to one package until it is full or ``rows`` end; return how many."""
    index, offset = [], 0
    with zipfile.ZipFile(out, "w", zipfile.ZIP_STORED, allowZip64=True) as package:
        with package.open(DATA_MEMBER, "w", force_zip64=True) as data:
            for row in rows:
                packer = zlib.compressobj(COMPRESSION_LEVEL, zlib.DEFLATED, 31)
                member = packer.compress(_record(row, date)) + packer.flush()
                data.write(member)
                place = {"url": row["target_uri"], "filename": DATA_MEMBER, "offset": offset, "length": len(member)}
                index.append(f"{row['record_id']} {date} {json.dumps(place)}\n")
                offset += len(member)
                if offset >= max_bytes:
                    break
        package.writestr(INDEX_MEMBER, "".join(index))
    return len(index)


def write_packages(records: DataFrame, folder: str, max_bytes: int = MAX_PACKAGE_BYTES) -> DataFrame:
    """Write records to packages under ``folder``; one row per package with its ``path`` and ``records``.

    Records have ``record_id``, ``target_uri``, ``payload``, ``payload_digest``
    (hex SHA-1) and ``refers_to`` (null for responses).  Only the packages listed
    in the result count: a task that is lost and run again writes new ones.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = fs.FileSystem.from_uri(folder)
        rows = (row for batch in batches for at in range(0, batch.num_rows, 64) for row in batch.slice(at, 64).to_pylist())
        for first in rows:
            store.create_dir(base, recursive=True)
            name = f"{uuid.uuid4().hex}.wacz"
            with store.open_output_stream(f"{base}/{name}") as out:
                n = write_package(out, chain([first], rows), date, max_bytes)
            yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"], "records": [n]})

    columns = records.select("record_id", "target_uri", "payload", "payload_digest", "refers_to")
    return columns.mapInArrow(run, "path string, records long").checkpoint()


# --- reading ---------------------------------------------------------------


@dataclass(frozen=True)
class Member:
    """A stored member of a ZIP file: where its bytes start, and how many there are."""

    name: str
    start: int
    size: int


def zip_members(file: pa.NativeFile) -> dict[str, Member]:
    """The members of a ZIP file, from its central directory, by ZIP64 fields where there are any."""
    size = file.size()
    tail_at = max(0, size - _TAIL)
    tail = file.read_at(size - tail_at, tail_at)
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("not a ZIP file: it has no end record")
    count, length, start = struct.unpack_from("<HII", tail, end + 10)
    if tail[max(0, end - _LOCATOR64) : end].startswith(b"PK\x06\x07"):
        (end64,) = struct.unpack_from("<Q", tail, end - _LOCATOR64 + 8)
        count, length, start = struct.unpack_from("<QQQ", file.read_at(_END64, end64), 32)
    directory, at, members = file.read_at(length, start), 0, {}
    for _ in range(count):
        flags, method = struct.unpack_from("<HH", directory, at + 8)
        packed, full, name_size, extra_size, comment_size = struct.unpack_from("<IIHHH", directory, at + 20)
        (local,) = struct.unpack_from("<I", directory, at + 42)
        name = directory[at + _ENTRY : at + _ENTRY + name_size].decode("utf-8" if flags & 0x800 else "cp437")
        extra = directory[at + _ENTRY + name_size :][:extra_size]
        while len(extra) >= 4:
            kind, n = struct.unpack_from("<HH", extra)
            if kind == 1:  # 64-bit values, only of those fields that are full of ones
                wide = iter(struct.unpack_from(f"<{n // 8}Q", extra, 4))
                full = next(wide) if full == 0xFFFFFFFF else full
                packed = next(wide) if packed == 0xFFFFFFFF else packed
                local = next(wide) if local == 0xFFFFFFFF else local
            extra = extra[4 + n :]
        if method == 0:
            local_name, local_extra = struct.unpack_from("<HH", file.read_at(_LOCAL, local), 26)
            members[name] = Member(name, local + _LOCAL + local_name + local_extra, packed)
        at += _ENTRY + name_size + extra_size + comment_size
    return members


def record_ranges(file: pa.NativeFile, range_bytes: int = RANGE_BYTES) -> Iterator[np.ndarray]:
    """Offsets in the file at which records start, in groups of neighbours; each group ends with its end offset."""
    members = zip_members(file)
    index = members[INDEX_MEMBER]
    places = [json.loads(line.split(b" ", 2)[2]) for line in file.read_at(index.size, index.start).splitlines()]
    spans = sorted((members[p["filename"]].start + p["offset"], p["length"]) for p in places)
    group: list[int] = []
    for start, length in spans:
        if group and (group[-1] != start or start - group[0] >= range_bytes):
            yield np.array(group)
            group = []
        if not group:
            group.append(start)
        group.append(start + length)
    if group:
        yield np.array(group)


def parse_record(data: bytes) -> dict:
    """The fields of one unpacked WARC record."""
    head, _, rest = data.partition(b"\r\n\r\n")
    headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(headers["Content-Length"])].partition(b"\r\n\r\n")
    revisit = headers["WARC-Type"] == "revisit"
    length = next(int(line.split(b":")[1]) for line in http.split(b"\r\n") if line.lower().startswith(b"content-length:"))
    refers_to = headers.get("WARC-Refers-To")
    return {
        "record_id": headers["WARC-Record-ID"].strip("<>"),
        "record_type": headers["WARC-Type"],
        "target_uri": headers.get("WARC-Target-URI"),
        "refers_to": refers_to and refers_to.strip("<>"),
        "payload_bytes": length if revisit else len(payload),
        "payload_digest": base64.b32decode(headers["WARC-Payload-Digest"].removeprefix("sha1:")).hex(),
        "payload": None if revisit else payload,
    }


def read_packages(packages: DataFrame) -> DataFrame:
    """Every record in the packages at ``path``: ids, type, URI, and the payload of responses.

    The directories and indexes are read first; the record ranges they name are
    then spread over the cluster and read without unpacking anything else.
    """

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column("path").to_pylist():
                store, name = fs.FileSystem.from_uri(path)
                with store.open_input_file(name) as file:
                    for offsets in record_ranges(file):
                        yield pa.RecordBatch.from_pydict({"path": [path], "offsets": [offsets]})

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for place in batch.to_pylist():
                store, name = fs.FileSystem.from_uri(place["path"])
                offsets = place["offsets"]
                with store.open_input_file(name) as file:
                    data = memoryview(file.read_at(offsets[-1] - offsets[0], offsets[0]))
                for at in range(0, len(offsets) - 1, 64):
                    cuts = [o - offsets[0] for o in offsets[at : at + 65]]
                    found = [parse_record(zlib.decompress(data[a:b], 31)) for a, b in zip(cuts, cuts[1:])]
                    yield pa.RecordBatch.from_pylist(found, schema=_RECORDS)

    ranges = packages.select("path").mapInArrow(locate, "path string, offsets array<long>")
    # The ranges are tiny beside the records they name, so Spark would join them into one task without a number.
    tasks = int(packages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return ranges.repartition(tasks, F.col("path"), F.col("offsets")[0]).mapInArrow(read, RECORD_SCHEMA)


_RECORDS = pa.schema(
    [(n, {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}[t]) for n, t in map(str.split, RECORD_SCHEMA.split(","))]
)


# --- pages -----------------------------------------------------------------


def page_records(pages: DataFrame, min_revisit_bytes: int = MIN_REVISIT_BYTES) -> DataFrame:
    """Records of web pages (``page_id``, ``url``, ``html``); null html is empty.

    Of pages with the same html of at least ``min_revisit_bytes``, the one with
    the largest id is the response that the others refer to.  A page without an
    id is always a response.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    records = pages.select("page_id", F.col("url").alias("target_uri"), payload.alias("payload"))
    records = records.withColumn("payload_digest", F.sha1("payload"))
    large = records.where(F.octet_length("payload") >= min_revisit_bytes)
    latest = large.groupBy("payload_digest").agg(F.max("page_id").alias("latest"), F.count(F.lit(1)).alias("n"))
    joined = records.join(latest.where("n > 1").drop("n"), "payload_digest", "left")
    return joined.select(
        F.concat(F.lit(RECORD_ID), F.coalesce(F.col("page_id").cast("string"), F.lit(""))).alias("record_id"), "target_uri", "payload", "payload_digest",
        F.when(F.col("latest") != F.col("page_id"), F.concat(F.lit(RECORD_ID), F.col("latest").cast("string"))).alias("refers_to"),
    )


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages, then read the packages back: size, digest and type of each page's record."""
    packages = write_packages(page_records(read_table(spark, folder, "pages")), new_location(spark, "archives"))
    page = lambda column: F.nullif(F.substring(column, len(RECORD_ID) + 1, 20), F.lit("")).cast("long")
    return read_packages(packages).select(
        page("record_id").alias("page_id"), "payload_bytes",
        F.coalesce(F.sha1("payload"), "payload_digest").alias("payload_digest"), "record_type", page("refers_to").alias("refers_to"),
    )
