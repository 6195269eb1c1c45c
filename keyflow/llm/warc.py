"""Write pages as WARC archives, and read archives that may be damaged.

Writing: every record is a gzip member of its own, as the format recommends.
Pages with the same payload are stored once; the others become revisit records.

Reading: records are taken one after the other and checked (version line,
header, lengths, end marks, digest).  After a failed check the reader looks for
the next gzip member or version line that starts a sound record, goes on from
there, and reports the bytes in between as a gap.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.llm.common import stored

END = b"\r\n\r\n"
START = re.compile(rb"\x1f\x8b\x08|WARC/1\.[01]\r\n")
VERSION = re.compile(rb"WARC/1\.[01]\r\n")
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# A gzip member ends with its length in four bytes, lowest first.  Below 16 MiB
# the last byte is zero, so Spark's text writer can supply it as the separator.
MEMBER_BYTES = 2**24 - 1
READ_SCHEMA = (
    "path STRING, start BIGINT, end BIGINT, record_id STRING, record_type STRING, url STRING, "
    "payload_bytes BIGINT, payload_digest STRING, refers_to STRING, payload BINARY"
)
READ_ARROW = pa.schema([
    (column.split()[0], {"STRING": pa.string(), "BIGINT": pa.int64(), "BINARY": pa.binary()}[column.split()[1]])
    for column in READ_SCHEMA.split(", ")
])


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _stated(header: str) -> str | None:
    """A SHA-1 as a header states it, in hex or base32 of either case, in the
    form of :func:`digest`; None if there is none or by another algorithm."""
    algorithm, _, value = header.partition(":")
    if algorithm.strip().lower() != "sha1":
        return None
    value = value.strip()
    if re.fullmatch("[0-9A-Fa-f]{40}", value):
        return base64.b32encode(bytes.fromhex(value)).decode()
    return value.upper()


def _dechunked(http: bytes, payload: bytes) -> bytes:
    """The body of a response that was sent in chunks; any other as it is."""
    if not re.search(rb"(?i)\r\ntransfer-encoding:[^\r]*chunked", http):
        return payload
    parts, at = [], 0
    while size := re.compile(rb"([0-9A-Fa-f]+)[^\r\n]*\r\n").match(payload, at):
        length = int(size[1], 16)
        parts.append(payload[size.end() : size.end() + length])
        at = size.end() + length + 2
        if not length:
            return b"".join(parts)
    return payload


def _is_sound(header: dict[str, str], block: bytes, http: bytes, payload: bytes) -> bool:
    """Whether a record agrees with its digests.  That of the block covers all
    of it; that of the payload may be of the body as sent or as decoded."""
    if known := _stated(header.get("warc-block-digest", "")):
        return known == digest(block)
    known = _stated(header.get("warc-payload-digest", ""))
    if not known or header.get("warc-type") == "revisit":
        return True
    return known == digest(payload) or known == digest(_dechunked(http, payload))


def record(record_id: str, url: str | None, payload: bytes, date: str, refers_to: str | None = None) -> bytes:
    """A response record, or a revisit of ``refers_to`` without the payload.
    Its HTTP header gives the length of the full payload in both cases."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (b"" if refers_to else payload)
    header = {
        "WARC-Type": "revisit" if refers_to else "response",
        "WARC-Record-ID": f"<{record_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "about:blank", safe="%/:=&?~#+!$,;'@()*[]"),
        "WARC-Payload-Digest": f"sha1:{digest(payload)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if refers_to:
        header |= {"WARC-Refers-To": f"<{refers_to}>", "WARC-Profile": REVISIT}
    return b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in header.items()).encode() + b"\r\n" + block + END


def members(data: bytes) -> bytes:
    """``data`` as gzip members of less than 16 MiB each."""
    out = []
    for at in range(0, len(data), MEMBER_BYTES):
        packer = zlib.compressobj(6, zlib.DEFLATED, 31)
        out.append(packer.compress(data[at : at + MEMBER_BYTES]) + packer.flush())
    return b"".join(out)


def write_archives(pages: DataFrame, path: str, min_payload: int = 0, records_per_file: int = 5_000) -> None:
    """Write ``pages`` (``page_id``, ``url``, ``html``) to a new folder.

    Of pages with equal payloads of ``min_payload`` bytes or more, the one
    with the largest identifier is a response and the others revisit it; all
    other pages are responses.  Null html is an empty payload.  Rows that
    repeat the largest identifier are responses too, and a page without an
    identifier only has a response of its own if no equal page has one.
    Readers hold a whole file, so ``records_per_file`` should keep files below
    a gigabyte: lower it for pages of over 200 kB each when compressed.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    rows = pages.select("page_id", "url", payload.alias("payload"), F.unhex(F.sha1(payload)).alias("sha1"))
    # Stored, so that Spark can split the join for a payload that very many pages
    # share.
    same = stored(
        rows.where(F.length("payload") >= min_payload)
        .groupBy("sha1")
        .agg(F.max("page_id").alias("response"), F.count("*").alias("n"))
        .where("n > 1"),
        "repeated-payloads",
    )

    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = []
            for row in zip(*(batch[c] for c in ("page_id", "url", "payload", "response"))):
                page, url, payload, response = (x.as_py() for x in row)
                other = None if response in (None, page) or len(payload) < min_payload else f"urn:page:{response}"
                packed.append(members(record(f"urn:page:{'' if page is None else page}", url, payload, date, other))[:-1])
            yield pa.RecordBatch.from_pydict({"value": pa.array(packed, pa.binary())})

    archive = rows.join(same, "sha1", "left").select("page_id", "url", "payload", "response")
    (
        archive.mapInArrow(written, "value BINARY")
        .select(F.col("value").cast("string"))
        .write.option("lineSep", "\0")
        .option("maxRecordsPerFile", records_per_file)
        .text(path)
    )


@dataclass
class Record:
    header: dict[str, str]
    http_length: int | None
    payload: bytes


def _unpack(data: memoryview, at: int) -> tuple[bytes, int | None, list[tuple[int, int]]]:
    """What can be unpacked of the gzip member at ``at``; where it ends, or
    None if it is damaged; and how much was unpacked before which byte."""
    reader, parts, steps = zlib.decompressobj(31), [], []
    here, size = at, 0
    try:
        while not reader.eof and here < len(data):
            part, before = data[here : here + 2**20], reader.copy()
            steps.append((size, here))
            parts.append(reader.decompress(part))
            size += len(parts[-1])
            here += len(part)
    except zlib.error:
        # The failed step again, byte by byte up to the error.
        try:
            for k in range(len(part)):
                if found := before.decompress(part[k : k + 1]):
                    steps.append((size, here + k))
                    parts.append(found)
                    size += len(found)
        except zlib.error:
            pass
        return b"".join(parts), None, steps
    return b"".join(parts), here - len(reader.unused_data) if reader.eof else None, steps


def _parse(block: bytes, at: int) -> tuple[Record, int] | int | None:
    """The record at ``at`` and where it ends; how many bytes are missing; or
    None if it fails a check."""
    head = VERSION.match(block, at)
    middle = block.find(END, at)
    if not head or middle < 0:
        return None
    header = {}
    for line in block[head.end() : middle].decode("utf-8", "replace").split("\r\n"):
        name, _, value = line.partition(":")
        header[name.strip().lower()] = value.strip()
    if not header.get("content-length", "").isdecimal():
        return None
    start = middle + len(END)
    end = start + int(header["content-length"])
    if end + len(END) > len(block):
        return end + len(END) - len(block)
    if block[end : end + len(END)] != END:
        return None
    payload, length, http = block[start:end], None, b""
    if header.get("content-type", "").startswith("application/http"):
        http, _, payload = payload.partition(END)
        stated = re.search(rb"(?i)\r\ncontent-length:\s*(\d+)", http)
        length = int(stated[1]) if stated else None
    if not _is_sound(header, block[start:end], http, payload):
        return None
    return Record(header, length, payload), end + len(END)


def _record_at(data: memoryview, at: int) -> tuple[list[Record | None], int] | None:
    """The records that start at ``at``: one, or all sound ones of a gzip
    member, and None after them if others in it are lost."""
    if bytes(data[at : at + 2]) != b"\x1f\x8b":
        # Only as much as the record needs is copied.
        size = 2**16
        while True:
            found = _parse(bytes(data[at : at + size]), 0)
            if isinstance(found, tuple):
                return [found[0]], at + found[1]
            if at + size >= len(data) or found is None and size > 2**20:
                return None
            size += found or size
    block, end, steps = _unpack(data, at)
    records, here, sound_to, lost = [], 0, 0, False
    while here < len(block):
        found = _parse(block, here)
        if isinstance(found, int) and end is not None and end < len(data):
            # A long record goes on in the next member.
            more, more_end, _ = _unpack(data, end)
            if more_end is not None and not VERSION.match(more):
                block, end = block + more, more_end
                continue
        if isinstance(found, tuple):
            records.append(found[0])
            here = sound_to = found[1]
        else:
            lost = True
            following = VERSION.search(block, here + 1)
            here = following.start() if following else len(block)
    # If all of a damaged member is one record, the damage is in that one.
    if not records or end is None and not lost and len(records) == 1:
        return None
    if end is None:
        lost = True
        # The next member may start before the error, but not before the
        # bytes that the last sound record came from.
        last = max(place for size, place in steps if size < sound_to)
        following = START.search(data, max(at, last) + 1)
        end = following.start() if following else len(data)
    return records + [None] * lost, end


def salvage(data: bytes) -> Iterator[tuple[int, int, Record | None]]:
    """Start and end of each sound record of an archive, in order, with the
    record; and of each gap between them, with None.  All records of a gzip
    member, and a gap for those lost in it, have the member's start and end."""
    view, at, bad_from = memoryview(data), 0, None
    while at < len(data):
        found = _record_at(view, at) if START.match(data, at) else None
        if found is None:
            bad_from = at if bad_from is None else bad_from
            following = START.search(data, at + 1)
            at = following.start() if following else len(data)
            continue
        if bad_from is not None:
            yield bad_from, at, None
            bad_from = None
        records, end = found
        for item in records:
            yield at, end, item
        at = end
    if bad_from is not None:
        yield bad_from, len(data), None


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Records and gaps of all archives in a folder.

    A gap has a null ``record_type``; ``start`` and ``end`` are its bytes in
    the file.  ``payload_bytes`` and ``payload_digest`` describe the full
    payload, for revisits too.  ``payloads=False`` leaves ``payload`` null.
    One file is held in memory at a time, so archives should stay below a
    gigabyte.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch["path"], batch["content"]):
                rows, size = [], 0
                for start, end, item in salvage(content.as_py()):
                    row = {"path": name.as_py(), "start": start, "end": end}
                    if item:
                        header = item.header
                        # Only a revisit leaves its payload out.
                        length = item.http_length if header.get("warc-type") == "revisit" else None
                        row |= {
                            "record_id": header.get("warc-record-id", "").strip("<>"),
                            "record_type": header.get("warc-type", "unknown"),
                            "url": header.get("warc-target-uri"),
                            "payload_bytes": len(item.payload) if length is None else length,
                            "payload_digest": _stated(header.get("warc-payload-digest", "")) or digest(item.payload),
                            "refers_to": header["warc-refers-to"].strip("<>") if "warc-refers-to" in header else None,
                            "payload": item.payload if payloads else None,
                        }
                        size += len(item.payload) if payloads else 100
                    rows.append(row)
                    if size > 2**24:
                        yield pa.RecordBatch.from_pylist(rows, READ_ARROW)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, READ_ARROW)

    return spark.read.format("binaryFile").load(path).select("path", "content").mapInArrow(read, READ_SCHEMA)
