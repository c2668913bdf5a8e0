"""Web archives in ZIP packages: writing pages, and reading single records in place.

A package is a ZIP file whose members are stored, not compressed: an archive
of gzipped WARC records and an index with each record's offset and length.  So
the ZIP directory at the file's end leads to the index, the index leads to any
record, and a reader fetches only those byte ranges.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import json
import struct
import uuid
import zipfile
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomsense.llm.tables import read_table
from roomsense.llm.text import bounded_batches
from roomsense.session import scratch_path
from roomsense.sources.sinks import stage

ARCHIVE, INDEX = "archive/data.warc.gz", "indexes/index.cdxj"
#: Page bytes in one package, about; records are never split.
PACKAGE_BYTES = 16 << 20
#: Packages that one task reads, about.
_PACKAGES_A_TASK = 4
_READ_BYTES = 1 << 20
_RECORD_ID = "urn:page:"


def sha1_base32(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def warc_record(page_id: int, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One response, or a revisit without payload that names the page with the same one."""
    kind = "response" if refers_to is None else "revisit"
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block += payload if refers_to is None else b""
    fields = {"WARC-Type": kind, "WARC-Record-ID": f"<{_RECORD_ID}{page_id}>", "WARC-Date": date,
              "WARC-Target-URI": "".join((url or "about:blank").split()), "WARC-Payload-Digest": f"sha1:{sha1_base32(payload)}"}
    if refers_to is not None:
        fields |= {"WARC-Refers-To": f"<{_RECORD_ID}{refers_to}>",
                   "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
    fields |= {"Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block))}
    return ("WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n").encode() + block + b"\r\n\r\n"


def parse_record(record: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """WARC fields, HTTP fields and payload of one record."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    return fields, dict(line.split(": ", 1) for line in http.decode().split("\r\n")[1:]), payload


def package(records: list[tuple[int, bytes]]) -> bytes:
    """ZIP file with the gzipped records and an index of where each one lies."""
    archive, index = io.BytesIO(), []
    for page_id, record in records:
        packed = gzip.compress(record, compresslevel=1, mtime=0)
        index.append(json.dumps({"id": page_id, "offset": archive.tell(), "length": len(packed)}))
        archive.write(packed)
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as z:
        z.writestr(ARCHIVE, archive.getvalue())
        z.writestr(INDEX, "\n".join(index))
    return out.getvalue()


def stored_members(file) -> dict[str, tuple[int, int]]:
    """Offset and length of each stored member's bytes, from the directory at the end of a ZIP file.

    ``file`` needs ``size()`` and ``read_at(length, offset)``.  Sizes, offsets
    and counts that do not fit the classic fields are taken from the ZIP64
    records.  Compressed members are left out: they have no readable ranges.
    """
    size = file.size()
    tail_at = max(0, size - 65_557)
    tail = file.read_at(size - tail_at, tail_at)
    at = tail.rfind(b"PK\x05\x06")
    if at < 0:
        raise ValueError("no ZIP directory found")
    count, length, start = struct.unpack("<HII", tail[at + 10:at + 20])
    if at >= 20 and tail[at - 20:at - 16] == b"PK\x06\x07":
        end64 = file.read_at(56, struct.unpack("<Q", tail[at - 12:at - 4])[0])
        count, length, start = struct.unpack("<QQQ", end64[32:56])
    directory, members, at = file.read_at(length, start), {}, 0
    for _ in range(count):
        method, = struct.unpack("<H", directory[at + 10:at + 12])
        packed, full, name_length, extra_length, note_length = struct.unpack("<IIHHH", directory[at + 20:at + 34])
        local, = struct.unpack("<I", directory[at + 42:at + 46])
        name = directory[at + 46:at + 46 + name_length].decode()
        extra = directory[at + 46 + name_length:at + 46 + name_length + extra_length]
        while len(extra) >= 4:
            kind, n = struct.unpack("<HH", extra[:4])
            if kind == 1:  # 64-bit values stand only for the fields that overflowed, in this order
                wide = iter(struct.unpack(f"<{n // 8}Q", extra[4:4 + n // 8 * 8]))
                full, packed, local = (next(wide) if v == 0xFFFFFFFF else v for v in (full, packed, local))
            extra = extra[4 + n:]
        if method == 0:
            own_name, own_extra = struct.unpack("<HH", file.read_at(4, local + 26))
            members[name] = (local + 30 + own_name + own_extra, packed)
        at += 46 + name_length + extra_length + note_length
    return members


def read_records(file, ids: set[int] | None = None) -> Iterator[tuple[int, bytes]]:
    """Records of a package, all or those of some pages, by range reads.

    Neighbouring records are fetched together, about a megabyte at a time.
    """
    members = stored_members(file)
    (archive, _), (index, length) = members[ARCHIVE], members[INDEX]
    entries = [json.loads(line) for line in file.read_at(length, index).decode().splitlines()]
    entries = [e for e in entries if ids is None or e["id"] in ids]
    while entries:
        start, n = entries[0]["offset"], 1
        while n < len(entries) and entries[n]["offset"] == entries[n - 1]["offset"] + entries[n - 1]["length"] \
                and entries[n]["offset"] + entries[n]["length"] - start <= _READ_BYTES:
            n += 1
        data = file.read_at(entries[n - 1]["offset"] + entries[n - 1]["length"] - start, archive + start)
        for e in entries[:n]:
            yield e["id"], zlib.decompress(data[e["offset"] - start:e["offset"] - start + e["length"]], wbits=31)
        entries = entries[n:]


def write_packages(pages: DataFrame, folder: str, package_bytes: int = PACKAGE_BYTES) -> DataFrame:
    """Write ``pages`` (``page_id``, ``url``, ``html``) to packages in ``folder``; returns their paths and sizes.

    Of pages with equal html the one of the smallest id is stored whole and the
    others refer to it.  A null html is an empty payload, and pages without a
    url get a blank one.  Each package has a name of its own and counts only if
    the returned table lists it, so a task that runs twice does no harm.
    """
    filesystem, root = fs.FileSystem.from_uri(folder)
    filesystem.create_dir(root, recursive=True)
    payload = F.coalesce("html", F.lit("")).cast("binary")
    digests = pages.select("page_id", F.sha2(payload, 256).alias("digest"))
    first = digests.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    repeats = digests.join(first, "digest").where("page_id != refers_to").select("page_id", "refers_to")
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def packages(batches):
        store, top = fs.FileSystem.from_uri(folder)
        records, size = [], 0

        def flush():
            path = f"{top}/{uuid.uuid4().hex}.wacz"
            data = package(records)
            with store.open_output_stream(path) as out:
                out.write(data)
            return pa.record_batch({"path": [path.removeprefix(top + "/")], "records": [len(records)], "bytes": [len(data)]})

        for batch in bounded_batches(batches, "html"):
            for row in batch.to_pylist():
                html = (row["html"] or "").encode()
                records.append((row["page_id"], warc_record(row["page_id"], row["url"], html, row["refers_to"], date)))
                size += len(html)
                if size >= package_bytes:
                    yield flush()
                    records, size = [], 0
        if records:
            yield flush()

    written = pages.select("page_id", "url", "html").join(repeats, "page_id", "left")
    return stage(written.mapInArrow(packages, "path string, records long, bytes long"), "archive-packages")


def read_packages(packages: DataFrame, folder: str) -> DataFrame:
    """One row per record of the listed packages, with its full payload's size and digest."""

    def records(batches):
        store, top = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for path in batch["path"].to_pylist():
                rows = []
                with store.open_input_file(f"{top}/{path}") as file:
                    for page_id, record in read_records(file):
                        fields, http, payload = parse_record(record)
                        digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
                        if fields["WARC-Type"] == "response" and sha1_base32(payload) != digest:
                            raise ValueError(f"{path}: the payload of page {page_id} is damaged")
                        refers_to = fields.get("WARC-Refers-To")
                        rows.append((page_id, fields["WARC-Target-URI"], int(http["Content-Length"]), digest, fields["WARC-Type"],
                                     refers_to and int(refers_to.strip("<>").removeprefix(_RECORD_ID))))
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), _RECORD_TYPES, strict=True)], _RECORD_NAMES)

    # The listing is tiny, so Spark would read all packages in one task if the number of tasks were left to it.
    tasks = packages.count() // _PACKAGES_A_TASK + 1
    return packages.select("path").repartition(tasks).mapInArrow(
        records, "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long")


_RECORD_NAMES = ["page_id", "url", "payload_bytes", "payload_digest", "record_type", "refers_to"]
_RECORD_TYPES = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64()]


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every page's record after the crawl has been written to packages and read back."""
    folder = scratch_path(spark, "web-archive")
    folder = folder if ":" in folder else f"file://{folder}"
    return read_packages(write_packages(read_table(spark, sf_dir, "pages"), folder), folder)
