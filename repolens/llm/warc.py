"""Web archives (WARC 1.1): writing crawled pages and reading archives in parallel.

An archive is a sequence of gzip members, one per record. The reader cuts files into
byte ranges. A range's task looks for the gzip magic bytes, accepts a place only if a
WARC header unpacks from it (compressed data can hold the same bytes by chance), and reads
the records that start inside its range, the last one past the range's end. So
every record belongs to exactly one task, and one large archive spreads over many.
"""

from __future__ import annotations

import re
import uuid
import zlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from repolens.session import materialize
from repolens.sources.shared_files import open_system, qualified

_MAGIC = b"\x1f\x8b\x08"
_VERSION = b"WARC/1."
_CHUNK = 1 << 16
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
MANIFEST = "path string, bytes long"
RECORDS = (
    "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"
)


def _record_id(page_id: int) -> str:
    return f"<urn:uuid:{uuid.UUID(int=page_id & (1 << 128) - 1)}>"


def _page_id(record_id: str | None) -> int | None:
    if not record_id:
        return None
    number = uuid.UUID(record_id.strip("<>").removeprefix("urn:uuid:")).int
    return number - (1 << 128) if number >> 127 else number


def _record(row: dict) -> bytes:
    """One record: WARC header, HTTP header and, unless it is a revisit, the payload."""
    revisit = row["refers_to"] is not None
    http = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {row['payload_bytes']}\r\n\r\n"
    ).encode()
    block = http if revisit else http + row["payload"]
    header = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": _record_id(row["page_id"]),
        "WARC-Date": "1970-01-01T00:00:00Z",  # the pages carry no fetch time
        "WARC-Target-URI": re.sub(r"\s", lambda m: f"%{ord(m[0]):02X}", row["url"] or ""),
        "WARC-Payload-Digest": f"sha256:{row['payload_digest']}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if revisit:
        header |= {"WARC-Profile": _PROFILE, "WARC-Refers-To": _record_id(row["refers_to"])}
    lines = "".join(f"{name}: {value}\r\n" for name, value in header.items())
    return b"WARC/1.1\r\n" + lines.encode("utf-8", "replace") + b"\r\n" + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str, min_revisit_bytes: int = 100) -> DataFrame:
    """Write a record per row of ``pages`` below ``folder`` → the manifest ``(path, bytes)``.

    ``pages`` has ``page_id``, ``url`` and ``html``; the payload is the html in UTF-8, a NULL
    counts as empty. Of records with equal payloads of at least ``min_revisit_bytes``
    the one with the smallest id holds the payload, the others are revisits that
    refer to it. Rows without an id cannot be referred to and are left out;
    a row stored twice is written twice. ``folder`` must be shared by all machines. Files are written once, before this returns.
    """
    target = qualified(pages.sparkSession, folder).rstrip("/")
    payload = F.coalesce("html", F.lit("")).cast("binary")
    rows = pages.where("page_id is not null").select("page_id", "url", payload.alias("payload"))
    rows = rows.withColumn("payload_digest", F.sha2("payload", 256)).withColumn("payload_bytes", F.octet_length("payload"))
    # One row per payload, made from ids and digests only: a payload that is everywhere is summed up before it moves.
    keys = rows.where(F.col("payload_bytes") >= min_revisit_bytes)
    originals = keys.groupBy("payload_digest").agg(F.min("page_id").alias("original"), F.count(F.lit(1)).alias("n"))
    copied = originals.where("n > 1").select("payload_digest", "original")
    copies = keys.select("page_id", "payload_digest").join(copied, "payload_digest").select("page_id", "original").distinct()
    linked = rows.join(copies, "page_id", "left")
    refers_to = F.when(F.col("original") != F.col("page_id"), F.col("original"))
    records = linked.withColumn("refers_to", refers_to).drop("original")
    records = records.withColumn("payload", F.when(F.col("refers_to").isNull(), F.col("payload")))

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, size, out = f"{target}/pages-{uuid.uuid4().hex}.warc.gz", 0, None
        for batch in batches:
            for row in batch.to_pylist():
                if out is None:
                    system, inside = open_system(path)
                    system.create_dir(inside.rsplit("/", 1)[0], recursive=True)
                    out = system.open_output_stream(inside, compression=None)
                packer = zlib.compressobj(6, zlib.DEFLATED, 31)
                member = packer.compress(_record(row)) + packer.flush()
                out.write(member)
                size += len(member)
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pylist([{"path": path, "bytes": size}])

    return materialize(records.mapInArrow(write, MANIFEST), "warc-manifest")


class _Window:
    """Part of a file, read ahead as far as needed."""

    def __init__(self, source, start: int, size: int):
        self.source, self.start, self.size, self.data = source, start, size, b""

    def upto(self, end: int) -> bytes:
        """The bytes from the window's start to ``end`` at least, or to the end of the file."""
        missing = min(end, self.size) - self.start - len(self.data)
        if missing > 0:
            self.source.seek(self.start + len(self.data))
            self.data += self.source.read(max(missing, min(_CHUNK, self.size - self.start - len(self.data))))
        return self.data

    def skip_to(self, at: int) -> None:
        self.data = self.data[at - self.start :] if at - self.start < len(self.data) else b""
        self.start = at


def _starts_record(window: _Window, at: int) -> bool:
    """Whether a WARC record unpacks from ``at``: the first bytes of its header are enough to tell."""
    data = window.upto(at + _CHUNK)[at - window.start :]
    try:
        return zlib.decompressobj(31).decompress(data, len(_VERSION)) == _VERSION
    except zlib.error:
        return False


def records_in_range(source, size: int, start: int, end: int) -> Iterator[bytes]:
    """Every record whose gzip member starts in ``[start, end)`` of an open file."""
    window, at = _Window(source, start, size), start
    while at < min(end, size):
        data = window.upto(at + _CHUNK)
        found = data.find(_MAGIC, at - window.start)
        if found < 0:
            at = max(at + 1, window.start + len(data) - len(_MAGIC) + 1)
            if window.start + len(data) >= size:
                return
            window.skip_to(at)
            continue
        at = window.start + found
        if at >= end:
            return
        window.skip_to(at)
        if not _starts_record(window, at):
            at += 1
            continue
        parts, unpacker = [], zlib.decompressobj(31)
        while not unpacker.eof:
            data = window.upto(at + 1)
            if not data:
                raise ValueError(f"the record at byte {at} is cut off")
            parts.append(unpacker.decompress(data))
            at += len(data) - len(unpacker.unused_data)
            window.skip_to(at)
        yield b"".join(parts)


def parse_record(record: bytes) -> dict | None:
    """Fields of a response or revisit record; None for records of other types."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode("utf-8", "replace").split("\r\n")[1:] if ": " in line)
    kind = fields.get("WARC-Type")
    if kind not in ("response", "revisit"):
        return None
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    length = re.search(rb"(?im)^content-length: *(\d+)", http)
    return {
        "page_id": _page_id(fields["WARC-Record-ID"]),
        "url": fields.get("WARC-Target-URI"),
        "record_type": kind,
        "refers_to": _page_id(fields.get("WARC-Refers-To")),
        "payload_bytes": int(length[1]) if length else len(payload),
        "payload_digest": fields.get("WARC-Payload-Digest", "").removeprefix("sha256:") or None,
        "payload": payload if kind == "response" else None,
    }


def read_archives(manifest: DataFrame, range_bytes: int = 8 << 20, with_payload: bool = True) -> DataFrame:
    """Read the records of every archive, whatever its size, in ranges of ``range_bytes``.

    ``manifest`` has ``path`` and ``bytes`` of each file. Returns ``(page_id, url, record_type, refers_to,
    payload_bytes, payload_digest, payload)``; the payload is NULL in revisits and without
    ``with_payload``. An archive of no records gives no rows; one that ends inside a record fails.
    """
    parts = int(manifest.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    starts = F.sequence(F.lit(0).cast("long"), F.col("bytes") - 1, F.lit(range_bytes).cast("long"))
    ranges = manifest.where("bytes > 0").select("path", "bytes", F.explode(starts).alias("start")).repartition(parts)
    names = [part.split()[0] for part in RECORDS.split(", ")]
    kinds = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary()]
    schema = pa.schema(list(zip(names, kinds)))

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            system, inside = open_system(row["path"])
            with system.open_input_file(inside) as source:
                rows, held = [], 0
                for record in records_in_range(source, row["bytes"], row["start"], row["start"] + range_bytes):
                    fields = parse_record(record)
                    if fields is None:
                        continue
                    if not with_payload:
                        fields["payload"] = None
                    rows.append(fields)
                    held += len(fields["payload"] or b"") + 200
                    if held > _CHUNK * 64:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, held = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema)

    return ranges.mapInArrow(read, RECORDS)
