"""Write pages to WARC archives and read archives record by record.

Each record is a gzip member of its own, so a reader can stream an archive, or
start at any record, without unpacking the rest. Repeated payloads are stored
once and referred to by ``revisit`` records.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchline.llm.storage import saved

GZIP = 16 + zlib.MAX_WBITS
READ_BYTES = 1 << 20
HEADER_END = b"\r\n\r\n"
RECORD_NAME = "urn:record:"

RECORD_TYPE = (
    "record_id string, record_type string, refers_to string, url string, payload_bytes long, payload_digest string, "
    "payload binary, valid boolean, archive string"
)


def _headers(values: dict[str, str | None]) -> bytes:
    clean = lambda value: re.sub(r"[\x00-\x20\x7f]", lambda m: quote(m[0]), value)
    return "".join(f"{name}: {clean(value)}\r\n" for name, value in values.items() if value is not None).encode()


def _record_name(record_id: str | None) -> str | None:
    return None if record_id is None else f"<{RECORD_NAME}{quote(record_id, safe='')}>"


def _record_id(name: str | None) -> str | None:
    return None if name is None else unquote(name.strip("<>").removeprefix(RECORD_NAME))


def encode_record(record_id: str | None, url: str | None, payload: bytes, refers_to: str | None, captured_at: str) -> bytes:
    """One WARC record as a gzip member: a response, or a revisit if ``refers_to`` names an earlier record."""
    http = b"HTTP/1.1 200 OK\r\n" + _headers({"Content-Type": "text/html", "Content-Length": str(len(payload))}) + b"\r\n"
    block = http if refers_to is not None else http + payload
    head = _headers(
        {
            "WARC-Type": "response" if refers_to is None else "revisit",
            "WARC-Record-ID": _record_name(record_id),
            "WARC-Refers-To": _record_name(refers_to),
            "WARC-Target-URI": url,
            "WARC-Date": captured_at,
            "WARC-Payload-Digest": "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode(),
            "Content-Type": "application/http;msgtype=response",
            "Content-Length": str(len(block)),
        }
    )
    packer = zlib.compressobj(6, zlib.DEFLATED, GZIP)
    return packer.compress(b"WARC/1.1\r\n" + head + b"\r\n" + block + HEADER_END) + packer.flush()


def gzip_members(stream, read_bytes: int = READ_BYTES) -> Iterator[tuple[bytes, bool]]:
    """The unpacked members of a gzip stream one after another, and whether each was whole."""
    data = stream.read(read_bytes)
    while data:
        unpacker, parts = zlib.decompressobj(GZIP), []
        try:
            while data and not unpacker.eof:
                parts.append(unpacker.decompress(data))
                data = unpacker.unused_data if unpacker.eof else stream.read(read_bytes)
        except zlib.error:
            yield b"".join(parts), False
            return
        yield b"".join(parts), unpacker.eof
        data = data or stream.read(read_bytes)


def _parse_headers(head: bytes) -> dict[str, str]:
    lines = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in lines}


def _length(headers: dict[str, str]) -> int:
    value = headers.get("content-length", "")
    return int(value) if value.isdecimal() else -1


def decode_record(member: bytes, whole: bool) -> dict:
    """The fields of one unpacked record; ``valid`` tells whether its length and digest hold."""
    head, _, rest = member.partition(HEADER_END)
    headers = _parse_headers(head)
    length = _length(headers)
    block, tail = rest[: max(0, length)], rest[max(0, length) :]
    http, _, payload = block.partition(HEADER_END)
    revisit = headers.get("warc-type") == "revisit"
    digest = headers.get("warc-payload-digest", "").removeprefix("sha1:")
    try:
        digest = base64.b32decode(digest).hex()
    except ValueError:
        digest = ""
    return {
        "record_id": _record_id(headers.get("warc-record-id")),
        "record_type": headers.get("warc-type"),
        "refers_to": _record_id(headers.get("warc-refers-to")),
        "url": headers.get("warc-target-uri"),
        "payload_bytes": _length(_parse_headers(http)) if revisit else len(payload),
        "payload_digest": digest,
        "payload": None if revisit else payload,
        "valid": whole and len(block) == length and tail == HEADER_END and (revisit or hashlib.sha1(payload).hexdigest() == digest),
    }


def write_archives(
    pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html", min_revisit_bytes: int = 1000
) -> DataFrame:
    """Write one record per row into ``*.warc.gz`` files of ``folder``; returns ``(archive, n_records)``.

    Of rows whose payloads are equal and have at least ``min_revisit_bytes``
    bytes, those with the largest id are responses and the others revisit it;
    all other rows are responses. A null page has an empty payload; a row with
    a null id or url gets a record without that header, and one without an id
    is never referred to. Other columns are ignored. An empty table writes no
    file.

    ``folder`` is a path or URI that all executors reach. Each task attempt
    writes a file of its own, and only files that the returned table names
    belong to the result, so a task that is lost and run again adds nothing.
    """
    captured_at = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = pages.select(
        F.col(id_col).alias("id"), F.col(url_col).cast("string").alias("url"), F.coalesce(html_col, F.lit("")).alias("html")
    ).withColumn("digest", F.when(F.octet_length("html") >= min_revisit_bytes, F.sha1(F.encode("html", "UTF-8"))))
    originals = (
        rows.where("digest is not null").groupBy("digest").agg(F.max("id").alias("original"), F.count("*").alias("copies")).where("copies > 1")
    )
    revisits = F.when(F.col("id").isNull() | (F.col("id") != F.col("original")), F.col("original").cast("string"))
    records = rows.join(originals, "digest", "left").select(F.col("id").cast("string").alias("id"), "url", "html", revisits.alias("refers_to"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, count = None, 0
        for batch in batches:
            if out is None and batch.num_rows:
                files, root = fs.FileSystem.from_uri(folder)
                files.create_dir(root, recursive=True)
                name = f"{uuid.uuid4().hex}.warc.gz"
                out = files.open_output_stream(f"{root}/{name}", compression=None)
            for record_id, url, html, refers_to in zip(*(column.to_pylist() for column in batch.columns)):
                out.write(encode_record(record_id, url, html.encode(), refers_to, captured_at))
                count += 1
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pydict({"archive": [f"{folder.rstrip('/')}/{name}"], "n_records": [count]})

    return saved(records.mapInArrow(write, "archive string, n_records long"))


def read_archives(archives: DataFrame, archive_col: str = "archive") -> DataFrame:
    """Every record of the archives that ``archives`` names, with its payload.

    An archive is streamed: one record is unpacked at a time, framed by its
    content length and checked against its digest. ``valid`` is false for a
    record that fails a check or is cut short; reading an archive ends at bytes
    that aren't gzip. A revisit has no payload but the size and digest of the
    one that it refers to. Null paths are skipped.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive in batch.column(0).to_pylist():
                files, path = fs.FileSystem.from_uri(archive)
                with files.open_input_stream(path, compression=None) as stream:
                    records, held = [], 0
                    for member in gzip_members(stream):
                        records.append(decode_record(*member) | {"archive": archive})
                        held += len(member[0])
                        if held > READ_BYTES:
                            yield pa.RecordBatch.from_pylist(records, schema)
                            records, held = [], 0
                    yield pa.RecordBatch.from_pylist(records, schema)

    text, number = pa.string(), pa.int64()
    schema = pa.schema(
        [("record_id", text), ("record_type", text), ("refers_to", text), ("url", text), ("payload_bytes", number),
         ("payload_digest", text), ("payload", pa.binary()), ("valid", pa.bool_()), ("archive", text)]
    )
    return archives.where(F.col(archive_col).isNotNull()).select(archive_col).mapInArrow(read, RECORD_TYPE)
