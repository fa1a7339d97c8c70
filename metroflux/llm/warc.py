"""WARC archives of web pages: one gzip member per record, equal payloads stored once.

Writing: of records with equal payloads of at least ``min_shared_bytes``, the one with the largest page
id is a response and the others are revisit records that refer to it. Spark's text writer stores the
members, so a lost executor leaves no half-written archive. The writer ends each row with one zero
byte: members are handed over without their last byte where that is zero (any record under 16 MB),
and readers skip the zero as padding otherwise.

Reading: each archive is decompressed piece by piece, records are framed by their content length, and
payload digests are verified. A damaged record is returned with a ``problem``; what follows it in that
archive can't be framed and is not returned.

Defined results: a NULL payload is empty; a NULL URL is written as an empty one; repeated page rows
give repeated records; an empty table gives an archive without records.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metroflux.session import output_path
from metroflux.sources.sinks import materialize
from metroflux.sources.tables import read_table

RECORD = "page_id long, record_type string, url string, refers_to long, payload_bytes long, payload_digest string, payload binary, problem string"
PIECE = 1 << 16


def record_member(page_id: int | None, url: str, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """One record as a gzip member. ``digest`` is the payload's SHA-1 in hexadecimal."""
    base32 = base64.b32encode(bytes.fromhex(digest)).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    head = [("WARC-Type", "response" if refers_to is None else "revisit"),
            ("WARC-Record-ID", f"<urn:page:{'' if page_id is None else page_id}>"),
            ("WARC-Target-URI", re.sub(r"[\r\n]+", " ", url)), ("WARC-Payload-Digest", f"sha1:{base32}")]
    if refers_to is not None:
        head += [("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
                 ("WARC-Refers-To", f"<urn:page:{refers_to}>")]
    block = http if refers_to is not None else http + payload
    head += [("Content-Type", "application/http; msgtype=response"), ("Content-Length", str(len(block)))]
    lines = "".join(f"{name}: {value}\r\n" for name, value in head).encode()
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(b"WARC/1.1\r\n" + lines + b"\r\n" + block + b"\r\n\r\n") + packer.flush()


def _headers(lines: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in lines.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def _number(text: str | None) -> int | None:
    found = re.search(r"(-?\d+)>?$", text or "")
    return int(found[1]) if found else None


def parse_record(data: bytes) -> dict:
    """Frame one decompressed record and verify its digest, if it has one; raises ValueError where it is damaged."""
    head, found, rest = data.partition(b"\r\n\r\n")
    if not found or not head.startswith(b"WARC/"):
        raise ValueError("no WARC header")
    fields = _headers(head)
    length = _number(fields.get("content-length"))
    if length is None or rest[length:] != b"\r\n\r\n":
        raise ValueError("the content length does not frame the record")
    kind, digest = fields.get("warc-type"), fields.get("warc-payload-digest", "")
    # Only records of pages hold an HTTP head; in others, such as the archive's own description, all is payload.
    http, _, payload = rest[:length].partition(b"\r\n\r\n") if kind in ("response", "revisit") else (b"", b"", rest[:length])
    digest = base64.b32decode(digest.removeprefix("sha1:")).hex() if digest.startswith("sha1:") else None
    revisit = kind == "revisit"
    if not revisit and digest and hashlib.sha1(payload).hexdigest() != digest:
        raise ValueError("the payload does not match its digest")
    return {"page_id": _number(fields.get("warc-record-id")), "record_type": kind, "url": fields.get("warc-target-uri"),
            "refers_to": _number(fields.get("warc-refers-to")), "payload_bytes": _number(_headers(http).get("content-length")),
            "payload_digest": digest, "payload": None if revisit else payload, "problem": None}


def read_records(pieces: Iterable[bytes]) -> Iterator[dict]:
    """Records of one archive, given its bytes in order. Holds one record at a time.

    A damaged record becomes a row with its ``problem``, and reading goes on with the next gzip member.
    """
    member, content = None, bytearray()
    try:
        for piece in pieces:
            while piece:
                if member is None:
                    piece = piece.lstrip(b"\0")
                    if not piece:
                        break
                    member, content = zlib.decompressobj(31), bytearray()
                content += member.decompress(piece)
                piece = member.unused_data
                if member.eof:
                    member = None
                    try:
                        yield parse_record(bytes(content))
                    except ValueError as e:
                        yield {"problem": str(e)}
        if member is not None:
            raise ValueError("the archive ends inside a record")
    except (ValueError, zlib.error) as e:
        yield {"problem": str(e) or type(e).__name__}


def shared_payloads(pages: DataFrame, min_shared_bytes: int = 1000) -> DataFrame:
    """(``digest``, ``bytes``, ``original_id``) of payloads that several of the pages have."""
    groups = pages.filter(F.col("bytes") >= min_shared_bytes).groupBy("digest", "bytes")
    return groups.agg(F.max("page_id").alias("original_id"), F.count(F.lit(1)).alias("n")).filter("n > 1").drop("n")


def write_archives(pages: DataFrame, path: str, page_id: str = "page_id", url: str = "url", payload: str = "html",
                   min_shared_bytes: int = 1000, records_per_file: int = 2000) -> str:
    """Write a record per row to archives under ``path``."""
    text = F.coalesce(pages[payload], F.lit(""))
    rows = pages.select(pages[page_id].cast("long").alias("page_id"), F.coalesce(pages[url], F.lit("")).alias("url"),
                        text.cast("binary").alias("payload"), F.sha1(text.cast("binary")).alias("digest"),
                        F.octet_length(text).alias("bytes"))
    shared = materialize(pages.sparkSession, shared_payloads(rows, min_shared_bytes), "shared_payloads")
    original = F.when(F.col("original_id") != F.col("page_id"), F.col("original_id"))
    ready = rows.join(shared, ["digest", "bytes"], "left").select("page_id", "url", "payload", "digest", original.alias("refers_to"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 200):
                columns = [c.to_pylist() for c in batch.slice(start, 200).columns]
                members = [record_member(i, u, p, d, r) for i, u, p, d, r in zip(*columns, strict=True)]
                yield pa.RecordBatch.from_arrays([pa.array([m.removesuffix(b"\0") for m in members], pa.binary())], ["member"])

    packed = ready.mapInArrow(run, "member binary").select(F.col("member").cast("string"))
    packed.write.option("lineSep", "\0").option("maxRecordsPerFile", records_per_file).text(path)
    return path


def read_archives(spark: SparkSession, path: str, keep_payload: bool = True) -> DataFrame:
    """All records of the archives under ``path`` (see ``RECORD``)."""
    names = [f.split()[0] for f in RECORD.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([pa.field(n, {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}[f.split()[1]]) for n, f in zip(names, RECORD.split(", "), strict=True)])
        for batch in batches:
            for archive in batch.column(0):
                data, held = archive.as_buffer(), []
                pieces = (data.slice(at, min(PIECE, data.size - at)).to_pybytes() for at in range(0, data.size, PIECE))
                for record in read_records(pieces):
                    held.append(record if keep_payload else record | {"payload": None})
                    if len(held) == 200:
                        yield pa.RecordBatch.from_pylist(held, schema)
                        held = []
                yield pa.RecordBatch.from_pylist(held, schema)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path)
    return files.select("content").mapInArrow(run, RECORD)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every page to WARC archives, read them back, and return what the records say of each page."""
    path = write_archives(read_table(spark, tables_dir, "pages"), output_path(spark, "warc"))
    return read_archives(spark, path, keep_payload=False).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "problem")
