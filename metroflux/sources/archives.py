"""Daily compressed archives: take the trip and stop-time members and tag rows with the archive date.

Spark's ``binaryFile`` source reads archives from any store. A task unpacks one archive at a time as a stream
and passes on blocks of lines, so memory holds the packed archive and one block, however large the members
are. Each archive is read to its end first; one that cannot be is rejected whole, and none of its rows pass.
"""

from __future__ import annotations

import codecs
import os
import tarfile
from collections.abc import Iterator
from typing import IO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MEMBER_SCHEMA = "archive string, date string, kind string, first_line long, lines array<string>, error string"

# Member names that hold each kind of table.
MEMBER_KINDS = {"trips": "trips.csv", "stop_times": "stop_times.csv"}


def archive_date(path: str) -> str | None:
    """The date of a daily archive: the second ``_``-separated token of its file name."""
    parts = os.path.basename(path).split("_")
    return parts[1] if len(parts) > 1 else None


def line_blocks(member: IO[bytes], block_bytes: int) -> Iterator[tuple[int, list[str]]]:
    """(number of the first line, lines) for blocks of about ``block_bytes``; lines end in LF or CR LF."""
    decode, rest, count = codecs.getincrementaldecoder("utf-8")(), "", 0
    while data := member.read(block_bytes):
        *lines, rest = (rest + decode.decode(data)).split("\n")
        yield count, [line.removesuffix("\r") for line in lines]
        count += len(lines)
    rest += decode.decode(b"", final=True)
    if rest:
        yield count, [rest.removesuffix("\r")]


def member_blocks(content: pa.Buffer, block_bytes: int) -> Iterator[tuple[str, int, list[str]]]:
    """(kind, number of the first line, lines) for every block of every useful member, in order."""
    with tarfile.open(fileobj=pa.BufferReader(content), mode="r|*") as tar:
        for member in tar:
            for kind, marker in MEMBER_KINDS.items():
                if marker in member.name and member.isfile():
                    yield from ((kind, first, lines) for first, lines in line_blocks(tar.extractfile(member), block_bytes))


def read_archive_members(spark: SparkSession, folder: str, pattern: str = "*.tar.xz", block_bytes: int = 4_000_000) -> DataFrame:
    """A row per block of lines (``archive``, ``date``, ``kind``, ``first_line``, ``lines``) or per rejected archive (``error`` set)."""

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("archive", pa.string()), ("date", pa.string()), ("kind", pa.string()), ("first_line", pa.int64()),
                            ("lines", pa.list_(pa.string())), ("error", pa.string())])
        for batch in batches:
            for path, content in zip(batch.column("path").to_pylist(), batch.column("content"), strict=True):
                head, error = {"archive": path, "date": archive_date(path)}, None
                try:
                    if not sum(1 for _ in member_blocks(content.as_buffer(), block_bytes)):
                        error = "no trips or stop_times member"
                except (tarfile.TarError, EOFError, OSError, ValueError) as exc:
                    error = f"{type(exc).__name__}: {exc}"
                if error:
                    yield pa.RecordBatch.from_pylist([head | {"error": error}], schema)
                    continue
                for kind, first, lines in member_blocks(content.as_buffer(), block_bytes):
                    yield pa.RecordBatch.from_pylist([head | {"kind": kind, "first_line": first, "lines": lines}], schema)

    raw = spark.read.format("binaryFile").option("pathGlobFilter", pattern).load(folder).select("path", "content")
    return raw.mapInArrow(unpack, MEMBER_SCHEMA)


def parse_member_rows(members: DataFrame, kind: str, schema: T.StructType) -> DataFrame:
    """Rows of one member kind parsed with ``schema`` (header line skipped), tagged with the archive date.

    A ``date`` column in the member itself is replaced by the archive's date.
    """
    lines = members.filter((F.col("kind") == kind) & F.col("error").isNull()).select("date", "first_line", F.posexplode("lines").alias("i", "line"))
    lines = lines.filter((F.col("first_line") + F.col("i") > 0) & (F.length("line") > 0))
    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    parsed = lines.select(F.col("date").alias("__archive_date"), F.from_csv(F.col("line"), ddl).alias("r"))
    cols = [F.col(f"r.{f.name}") for f in schema.fields if f.name != "date"]
    return parsed.select(*cols, F.col("__archive_date").alias("date"))


def rejected_archives(members: DataFrame) -> DataFrame:
    return members.filter(F.col("error").isNotNull()).select("archive", "date", "error")
