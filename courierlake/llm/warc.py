"""Web archives: WARC records, each compressed as one Zstandard frame with a dictionary that its file brings along.

A file begins with a skippable frame that holds the dictionary.  Every record
follows in a frame of its own, so records can be read one by one.  Spark writes
the files as lines of bytes; what ends a line is an empty skippable frame,
which readers of such archives pass over.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Payloads from this size on are stored once; further records refer to the stored one.
LEAST_REVISIT_BYTES = 1000

# Bytes of records that a file's dictionary is trained on, and its size.
SAMPLE_BYTES = 4 << 20
DICTIONARY_BYTES = 64 << 10

# Bytes of payload that a task hands over at a time.
BATCH_BYTES = 8 << 20

_DICTIONARY_FRAME = b"\x5d\x2a\x4d\x18"
_SKIPPABLE = re.compile(rb"[\x50-\x5f]\x2a\x4d\x18")
_ZSTD_FRAME = b"\x28\xb5\x2f\xfd"
# Plain ASCII, as Spark asks of what ends a line.
EMPTY_FRAME = "P*M\x18\0\0\0\0"

_IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_NEEDED = ("warc-record-id", "warc-type", "warc-date", "content-length")

RECORD = (
    "record_id string, record_type string, url string, date string, refers_to string, payload_digest string, "
    "payload_bytes bigint, payload binary, error string"
)


def write(pages: DataFrame, path: str, key: str = "page_id", url: str = "url", payload: str = "html", date: str | None = None) -> None:
    """Archive each row as a record of id ``urn:page:<key>`` in new files under ``path``.

    The payload is text, stored as UTF-8, or binary; null counts as empty.  Of
    equal payloads of at least ``LEAST_REVISIT_BYTES``, the one with the
    greatest key is stored and the others refer to it.  Rows with a null key,
    and repeats of the greatest key, are stored whole.  A null url gives a
    record without one.  ``date`` is the capture time, by default now.  Other
    columns are left out.
    """
    at = date or datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    body = F.coalesce(F.col(payload).cast("binary"), F.lit(b""))
    rows = pages.select(F.col(key).alias("key"), F.col(url).alias("url"), body.alias("payload"), F.sha1(body).alias("digest"))
    large = rows.where(F.octet_length("payload") >= LEAST_REVISIT_BYTES).select("key", "digest")
    stored = large.groupBy("digest").agg(F.max("key").alias("stored"), F.count("*").alias("n")).where("n > 1").drop("n")
    # Only keys and digests meet here, also where one payload makes up much of the table.
    repeats = large.join(stored, "digest").where("key < stored").distinct()
    records = rows.join(repeats, ["key", "digest"], "left").select("key", "url", "payload", "digest", "stored")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size, compress = [], 0, None
        for batch in batches:
            for row in zip(*(column.to_pylist() for column in batch.columns)):
                waiting.append(_record(*row, at))
                size += len(waiting[-1])
                if size >= SAMPLE_BYTES:
                    if compress is None:
                        head, compress = _compressor(waiting)
                        yield _frames(head)
                    yield _frames([compress(record) for record in waiting])
                    waiting, size = [], 0
        if waiting:
            head = []
            if compress is None:
                head, compress = _compressor(waiting)
            yield _frames(head + [compress(record) for record in waiting])

    frames = records.mapInArrow(run, "frame binary").select(F.col("frame").cast("string"))
    frames.write.option("lineSep", EMPTY_FRAME).option("maxRecordsPerFile", 0).option("compression", "none").text(path)


def _frames(frames: list[bytes]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(frames, pa.binary())], ["frame"])


def _compressor(sample: list[bytes]):
    """The leading frame with a dictionary made from ``sample``, and a function that compresses records with it."""
    try:
        dictionary = zstandard.train_dictionary(DICTIONARY_BYTES, sample, k=512, d=8)
    except zstandard.ZstdError:  # Too few or too short records: their frames need no dictionary.
        return [], zstandard.ZstdCompressor(write_checksum=True).compress
    content = dictionary.as_bytes()
    head = _DICTIONARY_FRAME + len(content).to_bytes(4, "little") + content
    return [head], zstandard.ZstdCompressor(dict_data=dictionary, write_checksum=True).compress


def _record(key, url: str | None, payload: bytes, digest: str, stored, at: str) -> bytes:
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http + payload if stored is None else http
    fields = {
        "WARC-Type": "response" if stored is None else "revisit",
        "WARC-Record-ID": f"<{_id(key)}>",
        "WARC-Date": at,
        # A url is one line; white space and control characters would end it.
        "WARC-Target-URI": url and re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", url),
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(digest)).decode(),
        "WARC-Profile": stored is not None and _IDENTICAL,
        "WARC-Refers-To": stored is not None and f"<{_id(stored)}>",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    lines = ["WARC/1.1", *(f"{name}: {value}" for name, value in fields.items() if value)]
    return "\r\n".join(lines).encode("utf-8", "replace") + b"\r\n\r\n" + block + b"\r\n\r\n"


def _id(key) -> str:
    return f"urn:page:{'' if key is None else key}"


def frames(data: memoryview) -> Iterator[tuple[bytes, memoryview | None]]:
    """Frames of an archive with the first four bytes of each; None in place of one that is cut off or no frame."""
    at = 0
    while at < len(data):
        magic = bytes(data[at : at + 4])
        end = at + 8 + int.from_bytes(data[at + 4 : at + 8], "little") if _SKIPPABLE.fullmatch(magic) else _end_of_frame(data, at)
        if end is None or end > len(data):
            yield magic, None
            return
        yield magic, data[at:end]
        at = end


def _end_of_frame(data: memoryview, at: int) -> int | None:
    """Where the compressed frame at ``at`` ends, by the sizes of its blocks."""
    head = data[at : at + 18]
    try:
        checksum = 4 * zstandard.get_frame_parameters(head).has_checksum
        at += zstandard.frame_header_size(head)
    except zstandard.ZstdError:
        return None
    last = False
    while not last and at + 3 <= len(data):
        block = int.from_bytes(data[at : at + 3], "little")
        last, kind, size = block & 1, block >> 1 & 3, block >> 3
        at += 3 + (1 if kind == 1 else size)  # A run of one byte is stored as that byte.
    return at + checksum if last else None


def parse(record: bytes) -> dict:
    """Fields of a record (columns of :data:`RECORD`); ``error`` names the first thing that is wrong with it."""
    head, _, rest = record.partition(b"\r\n\r\n")
    version, *lines = re.sub(rb"\r\n[ \t]+", b" ", head).decode("utf-8", "replace").split("\r\n")
    fields = {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
    kind, digest = fields.get("warc-type"), _sha1(fields.get("warc-payload-digest", ""))
    found = {
        "record_id": _bare(fields.get("warc-record-id")),
        "record_type": kind,
        "url": _bare(fields.get("warc-target-uri")),
        "date": fields.get("warc-date"),
        "refers_to": _bare(fields.get("warc-refers-to")),
        "payload_digest": digest,
    }
    missing = [name for name in _NEEDED if not fields.get(name)]
    if not re.fullmatch(r"WARC/1\.[01]", version):
        return found | {"error": "version"}
    if missing:
        return found | {"error": f"no {missing[0]}"}
    length = fields["content-length"]
    if not re.fullmatch("[0-9]{1,18}", length) or len(rest) != int(length) + 4 or not rest.endswith(b"\r\n\r\n"):
        return found | {"error": "length"}
    payload = rest[:-4]
    size = None
    if fields.get("content-type", "").lower().startswith("application/http"):
        http, _, payload = payload.partition(b"\r\n\r\n")
        size = re.search(rb"(?im)^content-length:[ \t]*([0-9]{1,18})[ \t]*\r?$", http)
    if kind == "revisit":
        return found | {"payload_bytes": size and int(size[1])}
    wrong = digest is not None and digest != hashlib.sha1(payload).hexdigest()
    return found | {"payload": payload, "payload_bytes": len(payload), "error": "digest" if wrong else None}


def _sha1(labelled: str) -> str | None:
    """Lower-case hex of a digest ``sha1:`` in base 32 or hex; None for other ones."""
    name, _, value = labelled.partition(":")
    if name.lower() != "sha1":
        return None
    if re.fullmatch("[A-Z2-7]{32}", value.upper()):
        return base64.b32decode(value.upper()).hex()
    return value.lower()


def _bare(value: str | None) -> str | None:
    return value and value.strip("<>")


def records(data: memoryview) -> Iterator[dict]:
    """All records of an archive, one per frame.  A frame that can't be read gives a row with an ``error`` only."""
    decompressor = zstandard.ZstdDecompressor()
    for number, (magic, frame) in enumerate(frames(data)):
        if frame is None:
            yield {"error": "frame"}
        elif number == 0 and magic == _DICTIONARY_FRAME:
            content = bytes(frame[8:])
            if content.startswith(_ZSTD_FRAME):
                content = decompressor.decompressobj().decompress(content)
            decompressor = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(content))
        elif magic == _ZSTD_FRAME:
            try:
                record = decompressor.decompressobj().decompress(frame)
            except zstandard.ZstdError:
                yield {"error": "frame"}
                continue
            yield parse(record)


def read(spark: SparkSession, path: str) -> DataFrame:
    """The records of all archives under ``path``, with the columns of :data:`RECORD`.

    Lengths, the fields that every record needs and SHA-1 digests of payloads
    (given in lower-case hex) are checked; ``error`` is null where all is right.  Of a revisit, which has
    no payload, ``payload_bytes`` is the size that its HTTP headers give.  A
    file is read by one task, and must be smaller than 2 GB.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file in batch.column(0):
                rows, size = [], 0
                for record in records(memoryview(file.as_buffer())):
                    rows.append(record)
                    size += len(record.get("payload") or b"") + 500
                    if size >= BATCH_BYTES:
                        yield _rows(rows)
                        rows, size = [], 0
                yield _rows(rows)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(run, RECORD)


def _rows(rows: list[dict]) -> pa.RecordBatch:
    types = {"string": pa.string(), "bigint": pa.int64(), "binary": pa.binary()}
    return pa.RecordBatch.from_pylist(rows, schema=pa.schema([(name, types[kind]) for name, kind in (c.split() for c in RECORD.split(", "))]))
