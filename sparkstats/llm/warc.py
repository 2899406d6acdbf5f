"""Web archives packaged in ZIP files: WARC records, read in place.

A package stores its members without compression, so each member is one range of the file.
``archive/data.warc.gz`` has one gzip member for each record; ``indexes/index.cdx`` has a line for each
with its range.  The reader finds both by the ZIP directory, or the ZIP64 one of a
large package, and then reads single records by their ranges; nothing is extracted.
"""

from __future__ import annotations

import gzip
import hashlib
import json
import re
import struct
import zipfile
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkstats.llm.store import new_file, open_file
from sparkstats.sources.storage import run_dir

PACKAGE_BYTES = 256 << 20
MIN_REVISIT_BYTES = 100
ARCHIVE, INDEX = "archive/data.warc.gz", "indexes/index.cdx"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# ZIP structures, without their variable parts: signature, format of what follows it.
_END = (b"PK\x05\x06", "<4H2IH")  # disks, entries, directory's size and offset, comment's length
_END64_AT = (b"PK\x06\x07", "<IQI")  # where the ZIP64 end record is
_END64 = (b"PK\x06\x06", "<Q2H2I4Q")
_ENTRY = (b"PK\x01\x02", "<6H3I5H2I")
_LOCAL = (b"PK\x03\x04", "<5H3I2H")
_MAX16, _MAX32 = 0xFFFF, 0xFFFFFFFF


@dataclass(frozen=True)
class Member:
    """A stored member's range in its package."""

    name: str
    offset: int
    size: int


def _fields(data: bytes, kind: tuple[bytes, str], at: int = 0) -> tuple[int, ...]:
    signature, form = kind
    if data[at : at + 4] != signature:
        raise ValueError(f"not a ZIP structure {signature!r} at {at}")
    return struct.unpack_from(form, data, at + 4)


def _range(file: pa.NativeFile, offset: int, size: int) -> bytes:
    file.seek(offset)
    data = file.read(size)
    if len(data) < size:
        raise ValueError(f"the package ends within a range of {size} bytes at {offset}")
    return data


def members(file: pa.NativeFile) -> list[Member]:
    """All members of a package; a compressed one is an error."""
    total = file.size()
    tail_at = max(0, total - 22 - _MAX16)  # the end record and the longest comment
    tail = _range(file, tail_at, total - tail_at)
    end = tail.rfind(_END[0])
    if end < 0:
        raise ValueError("no end record: not a ZIP file")
    _, _, _, entries, size, offset, _ = _fields(tail, _END, end)
    if _MAX16 == entries or _MAX32 in (size, offset):
        _, at, _ = _fields(_range(file, tail_at + end - 20, 20), _END64_AT)
        *_, entries, size, offset = _fields(_range(file, at, 56), _END64)
    directory, at, found = _range(file, offset, size), 0, []
    for _ in range(entries):
        _, _, _, method, _, _, _, packed, unpacked, n_name, n_extra, n_comment, _, _, _, header = _fields(directory, _ENTRY, at)
        name = directory[at + 46 : at + 46 + n_name].decode("utf-8")
        extra, i = directory[at + 46 + n_name : at + 46 + n_name + n_extra], 0
        while i + 4 <= len(extra):
            tag, length = struct.unpack_from("<2H", extra, i)
            if tag == 1:  # ZIP64: only the fields that did not fit, in this order
                large = iter(struct.unpack_from(f"<{length // 8}Q", extra, i + 4))
                unpacked, packed, header = (next(large) if x == _MAX32 else x for x in (unpacked, packed, header))
            i += 4 + length
        if method != zipfile.ZIP_STORED:
            raise ValueError(f"{name} is compressed: its records have no ranges")
        *_, local_name, local_extra = _fields(_range(file, header, 30), _LOCAL)
        found.append(Member(name, header + 30 + local_name + local_extra, packed))
        at += 46 + n_name + n_extra + n_comment
    return found


def record_ranges(file: pa.NativeFile) -> list[tuple[int, int]]:
    """Offset and length in the package of each record that its indexes list."""
    found = members(file)
    archives = {m.name.removeprefix("archive/"): m for m in found if m.name.startswith("archive/")}
    ranges = []
    for index in (m for m in found if m.name.startswith("indexes/")):
        data = _range(file, index.offset, index.size)
        for line in (gzip.decompress(data) if index.name.endswith(".gz") else data).decode("utf-8").splitlines():
            entry = json.loads(line[line.find("{") :]) if "{" in line else {}
            if not {"filename", "offset", "length"} <= entry.keys():
                continue  # a header, or a line of an index of indexes
            ranges.append((archives[entry["filename"]].offset + int(entry["offset"]), int(entry["length"])))
    return ranges


def _headers(lines: dict[str, object]) -> bytes:
    return "".join(f"{k}: {v}\r\n" for k, v in lines.items() if v is not None).encode("utf-8") + b"\r\n"


def build_record(key: object, url: str | None, payload: bytes, digest: str, refers_to: object, date: str) -> bytes:
    """A response record, or a revisit of the page ``refers_to``, which leaves the payload out."""
    http = b"HTTP/1.1 200 OK\r\n" + _headers({"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)})
    block = http + payload if refers_to is None else http
    head = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{'' if key is None else key}>",
        "WARC-Date": date,
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Refers-To": None if refers_to is None else f"<urn:page:{refers_to}>",
        "WARC-Profile": None if refers_to is None else REVISIT_PROFILE,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return b"WARC/1.1\r\n" + _headers(head) + block + b"\r\n\r\n"


def _parse_headers(data: bytes) -> dict[str, str]:
    lines = data.decode("utf-8", "replace").split("\r\n")[1:]
    return {k.lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}


def _page(record_id: str | None) -> str | None:
    """The page of an id that this library gave, or any other id as it is, without its brackets."""
    return record_id and (record_id.strip("<>").removeprefix("urn:page:") or None)


def parse_record(data: bytes) -> dict[str, object] | None:
    """``record_type``, ``key``, ``refers_to``, ``url``, ``payload``, ``payload_bytes`` and ``payload_digest`` of a record.

    Only responses and revisits hold pages; for all other records, such as requests and metadata, it returns None.  What a header
    doesn't tell is measured: the block's end, and size and SHA-256 of a response's payload.  A revisit without them has nulls.
    """
    head, _, rest = data.partition(b"\r\n\r\n")
    warc = _parse_headers(head)
    kind = warc.get("warc-type")
    if kind not in ("response", "revisit"):
        return None
    block = rest[: int(warc["content-length"])] if "content-length" in warc else rest.removesuffix(b"\r\n\r\n")
    http, _, payload = block.partition(b"\r\n\r\n")
    response, digest, size = kind == "response", warc.get("warc-payload-digest", ""), _parse_headers(http).get("content-length")
    measured = hashlib.sha256(payload).hexdigest() if response and not digest.startswith("sha256:") else digest.removeprefix("sha256:") or None
    return {
        "record_type": kind,
        "key": _page(warc.get("warc-record-id")),
        "refers_to": _page(warc.get("warc-refers-to")),
        "url": warc.get("warc-target-uri"),
        "payload": payload if response else None,
        "payload_bytes": len(payload) if response else size and int(size),
        "payload_digest": measured,
    }


class PackageWriter:
    """One package, written from front to back."""

    def __init__(self, sink: pa.NativeFile):
        self.sink, self.zip = sink, zipfile.ZipFile(sink, "w", zipfile.ZIP_STORED)
        self.archive, self.size, self.index = self.zip.open(ARCHIVE, "w", force_zip64=True), 0, []

    def add(self, url: str | None, date: str, record: bytes) -> None:
        packed = gzip.compress(record, 6, mtime=0)
        self.archive.write(packed)
        place = {"filename": ARCHIVE.removeprefix("archive/"), "offset": self.size, "length": len(packed)}
        self.index.append(f"{url or '-'} {re.sub(r'[^0-9]', '', date)} {json.dumps(place)}\n")
        self.size += len(packed)

    def close(self) -> None:
        self.archive.close()
        self.zip.writestr(INDEX, "".join(self.index))
        self.zip.close()
        self.sink.close()


def write_packages(pages: DataFrame, path: str, date: str, key: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Write a record for each row below the new folder ``path``; returns ``file``, the packages.

    Of rows with equal payloads of ``MIN_REVISIT_BYTES`` or more, that with the smallest key is the response and the others revisit it.
    A null page is an empty payload, a null URL has no header; control characters and spaces in URLs are percent-encoded.
    A null key stays null, and its page is always a response.  ``date`` is the time of the crawl, such as ``2026-01-31T00:00:00Z``.
    """
    payload = F.coalesce(F.encode(html_col, "UTF-8"), F.lit(b""))
    rows = pages.select(F.col(key).alias("key"), F.col(url_col).alias("url"), payload.alias("payload")).withColumn("digest", F.sha2("payload", 256))
    large = rows.filter(F.octet_length("payload") >= MIN_REVISIT_BYTES)
    repeated = large.groupBy("digest").agg(F.min("key").alias("first"), F.count("*").alias("n")).filter("n > 1").drop("n")
    placed = rows.join(repeated, "digest", "left").withColumn("refers_to", F.when(F.col("key") != F.col("first"), F.col("first"))).drop("first")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer, done = None, []
        for batch in batches:
            for row in zip(*(batch[c] for c in ("key", "url", "payload", "digest", "refers_to"))):
                number, url, body, digest, refers_to = (x.as_py() for x in row)
                if writer is None:
                    location, sink = new_file(f"{path}/packages", ".wacz")
                    writer = PackageWriter(sink)
                url = url and re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", url)
                writer.add(url, date, build_record(number, url, body, digest, refers_to, date))
                if writer.size >= PACKAGE_BYTES:
                    writer.close()
                    done.append(location)
                    writer = None
        if writer is not None:
            writer.close()
            done.append(location)
        yield pa.record_batch({"file": pa.array(done, pa.string())})

    placed.mapInArrow(write, "file string").write.parquet(f"{path}/manifest")
    return pages.sparkSession.read.parquet(f"{path}/manifest")


def read_packages(files: DataFrame) -> DataFrame:
    """A row for each page of the packages in ``file``: what :func:`parse_record` returns; keys are strings.

    Packages are listed first; then the records are dealt anew, so a large package is read by many tasks.
    """

    def ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for location in (f for batch in batches for f in batch["file"].to_pylist()):
            with open_file(location) as file:
                found = record_ranges(file)
            yield pa.record_batch({"file": [location] * len(found), "offset": pa.array([r[0] for r in found], pa.int64()), "length": pa.array([r[1] for r in found], pa.int64())})

    schema = "record_type string, key string, refers_to string, url string, payload binary, payload_bytes long, payload_digest string"
    types = pa.schema([(n, {"binary": pa.binary(), "long": pa.int64()}.get(t, pa.string())) for n, t in (c.split(" ") for c in schema.split(", "))])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        location, file = None, None
        for whole in batches:
            for first in range(0, len(whole), 256):
                records = []
                for name, offset, length in zip(*(c.to_pylist() for c in whole.slice(first, 256).columns)):
                    if name != location:
                        location, file = name, open_file(name)
                    if record := parse_record(gzip.decompress(_range(file, offset, length))):
                        records.append(record)
                yield pa.RecordBatch.from_pylist(records, types)

    listed = files.repartition("file").mapInArrow(ranges, "file string, offset long, length long")
    return listed.repartition("file", F.floor(F.col("offset") / (16 << 20))).mapInArrow(read, schema)


def archived_pages(pages: DataFrame, date: str) -> DataFrame:
    """Write all pages to packages in a new folder of the job and read them back."""
    return read_packages(write_packages(pages, run_dir(pages.sparkSession, "web_archive"), date))
