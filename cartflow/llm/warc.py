"""Legacy web archives (ARC, versions 1 and 2) converted to WARC.

An ARC file starts with a record that names its version and the fields of its
header lines; every record is such a line, the declared number of bytes, and a
line feed. The converter reads both versions by those names and writes what
WARC asks for besides: record ids, ISO timestamps, record types and digests.
A page whose payload was captured before becomes a revisit that refers to the
first capture, so each payload is stored once.

Archives are read and written by Spark's own file sources, which reach any
shared file system and commit whole tasks: a lost executor leaves no half
archive behind. A record id is derived from the record, so a retried task
writes the same one.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: What follows every WARC record.
RECORD_END = b"\r\n\r\n"
#: The last byte of a compressed record: the top of its size, for all below 16 MB.
MEMBER_END = b"\0"
#: Smaller payloads are stored again rather than referred to.
LEAST_REVISITED = 100
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Bytes of records that a task hands on at a time.
HANDED_ON = 4 << 20

ARC_COLUMNS = "url string, ip string, captured string, content_type string, http_header binary, payload binary, digest string, capture bigint, record_id string"
WARC_COLUMNS = "record_type string, record_id string, url string, captured string, http_header binary, payload binary, digest string, refers_to string"


@dataclass(frozen=True)
class ArcRecord:
    """One record: the fields of its header line by their names, and its content."""

    fields: dict[str, str]
    content: bytes


def _open(data: bytes) -> io.BufferedIOBase:
    return gzip.GzipFile(fileobj=io.BytesIO(data)) if data[:2] == b"\x1f\x8b" else io.BytesIO(data)


def read_arc(data: bytes) -> Iterator[ArcRecord]:
    """The records of an archive, plain or compressed, without the one that describes the file.

    A header line is split from its end, since only the URL at its start may hold spaces.
    """
    file, names = _open(data), ["URL", "IP-address", "Archive-date", "Content-type", "Archive-length"]
    while line := file.readline():
        line = line.rstrip(b"\r\n")
        if not line:
            continue
        describes = line.startswith(b"filedesc:")
        values = line.decode("utf-8", "replace").rsplit(" ", (5 if describes and line.count(b" ") < 9 else 10 if describes else len(names)) - 1)
        if not values[-1].isdigit():
            raise ValueError(f"not an ARC header line: {line[:200]!r}")
        content = file.read(int(values[-1]))
        if len(content) < int(values[-1]):
            raise ValueError(f"archive ends within a record: {line[:200]!r}")
        if describes:
            names = content.split(b"\n")[1].decode().split()
        else:
            yield ArcRecord(dict(zip(names, values, strict=True)), content)


def split_http(content: bytes) -> tuple[bytes, bytes]:
    """Header and payload of a captured response; content that is none has no header."""
    if not content.startswith(b"HTTP/"):
        return b"", content
    ends = [(i, len(gap)) for gap in (b"\r\n\r\n", b"\n\n") if (i := content.find(gap)) >= 0]
    if not ends:
        return content, b""
    at, size = min(ends)
    return content[:at], content[at + size :]


def http_field(header: bytes | None, name: str) -> str | None:
    for line in (header or b"").splitlines()[1:]:
        key, _, value = line.partition(b":")
        if key.strip().lower() == name.lower().encode():
            return value.strip().decode("utf-8", "replace")
    return None


def archive_files(spark: SparkSession, path: str) -> DataFrame:
    """The files under ``path`` as rows with their ``content``; archives are kept to a size that a task can hold."""
    return spark.read.format("binaryFile").option("pathGlobFilter", "[!_.]*").option("recursiveFileLookup", "true").load(path).select("content")


def _in_parts(rows: Iterator[tuple[int, tuple]], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Rows, each with its size, as batches of bounded size."""
    held, size = [], 0
    for own, row in rows:
        held.append(row)
        size += own
        if size > HANDED_ON:
            yield pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(zip(*held, strict=True), schema, strict=True)], schema=schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(zip(*held, strict=True), schema, strict=True)], schema=schema)


def _schema(columns: str) -> pa.Schema:
    kinds = {"string": pa.string(), "binary": pa.binary(), "bigint": pa.int64()}
    return pa.schema([(name, kinds[kind]) for name, kind in (c.split() for c in columns.split(", "))])


def arc_records(archives: DataFrame, number_field: str) -> DataFrame:
    """All records of the ARC files in the column ``content``. ``capture`` is the number in the HTTP header's ``number_field``, null without one."""

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple[int, tuple]]:
            for batch in batches:
                for content in batch.column("content"):
                    for record in read_arc(content.as_py()):
                        f, (header, payload) = record.fields, split_http(record.content)
                        digest, number = hashlib.sha256(payload).hexdigest(), http_field(header, number_field)
                        date = f["Archive-date"].ljust(14, "0")
                        date = f"{date[:4]}-{date[4:6]}-{date[6:8]}T{date[8:10]}:{date[10:12]}:{date[12:14]}Z"
                        own = uuid.uuid5(uuid.NAMESPACE_URL, f"{f['URL']} {date} {number} {digest}").urn
                        yield len(record.content), (f["URL"], f["IP-address"], date, f["Content-type"], header, payload, digest, int(number) if number else None, own)

        yield from _in_parts(rows(), _schema(ARC_COLUMNS))

    return archives.select("content").mapInArrow(parse, ARC_COLUMNS)


def _warc_record(lines: dict[str, str | None], block: bytes) -> bytes:
    """A record compressed by itself, so that tools can seek to it. It ends in ``MEMBER_END``; after one of 16 MB or more an empty member sees to that."""
    lines |= {"WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}", "Content-Length": str(len(block))}
    record = "\r\n".join(["WARC/1.1", *(f"{name}: {value}" for name, value in lines.items() if value is not None), "", ""]).encode() + block + RECORD_END
    member = gzip.compress(record, 6, mtime=0)
    return member if member.endswith(MEMBER_END) else member + gzip.compress(b"", mtime=0)


def convert_archives(archives: DataFrame, warc_path: str, number_field: str = "X-Capture-Number") -> None:
    """Writes the records of ARC files (their bytes in the column ``content``) as WARC files to ``warc_path``, a new folder, each record compressed by itself.

    Captures are numbered by the HTTP header field ``number_field``. Of those
    with equal payloads of at least 100 bytes, the one with the smallest number
    is kept whole and the others become revisits of it. Captures without a
    number are kept whole. What is no HTTP response becomes a resource.
    Repeated captures are written again, and without archives there are no files with records.
    """
    records = arc_records(archives, number_field)
    large = records.where(F.octet_length("payload") >= LEAST_REVISITED).where("capture is not null").select("digest", "capture", "record_id", "url", "captured").checkpoint()
    first = large.groupBy("digest").agg(F.min(F.struct("capture", "record_id", "url", "captured")).alias("first"), F.max("capture").alias("last")).where("last > first.capture")
    repeated = large.join(first, "digest").where("capture > first.capture").select("capture", "digest", "first").dropDuplicates(["capture", "digest"])
    joined = records.join(repeated, ["capture", "digest"], "left").select(*records.columns, F.col("first.record_id").alias("refers_to"), F.col("first.url").alias("first_url"), F.col("first.captured").alias("first_captured"))

    def stored(lines: dict[str, str | None], block: bytes) -> bytes:
        return _warc_record(lines, block).removesuffix(MEMBER_END)  # the writer puts it back

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple[int, tuple]]:
            begun = False
            for batch in batches:
                for r in batch.to_pylist():
                    if not begun:
                        begun = True
                        info = b"software: cartflow\r\nformat: WARC File Format 1.1\r\n"
                        yield 0, (stored({"WARC-Type": "warcinfo", "WARC-Record-ID": f"<{uuid.uuid5(uuid.NAMESPACE_URL, 'file of ' + r['record_id']).urn}>", "WARC-Date": r["captured"], "Content-Type": "application/warc-fields"}, info),)
                    revisit, http = r["refers_to"] is not None, bool(r["http_header"])
                    lines = {
                        "WARC-Type": "revisit" if revisit else "response" if http else "resource",
                        "WARC-Record-ID": f"<{r['record_id']}>",
                        "WARC-Date": r["captured"],
                        "WARC-Target-URI": r["url"],
                        "WARC-IP-Address": r["ip"],
                        "WARC-Payload-Digest": f"sha256:{r['digest']}",
                        "WARC-Profile": PROFILE if revisit else None,
                        "WARC-Refers-To": f"<{r['refers_to']}>" if revisit else None,
                        "WARC-Refers-To-Target-URI": r["first_url"],
                        "WARC-Refers-To-Date": r["first_captured"],
                        "Content-Type": "application/http; msgtype=response" if http else r["content_type"],
                    }
                    block = (r["http_header"] + b"\r\n\r\n" if http else b"") + (b"" if revisit else r["payload"])
                    yield len(block), (stored(lines, block),)

        yield from _in_parts(rows(), _schema("value binary"))

    # A string column holds any bytes, and what ends a line is what ends a compressed record.
    joined.mapInArrow(write, "value binary").select(F.col("value").cast("string")).write.option("lineSep", MEMBER_END.decode()).option("compression", "none").text(warc_path)


def read_warc(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and block of each record of an archive, plain or compressed."""
    file = _open(data)
    while line := file.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not a WARC record: {line[:200]!r}")
        fields = {}
        while (line := file.readline()).strip():
            name, _, value = line.decode().partition(":")
            fields[name] = value.strip()
        yield fields, file.read(int(fields["Content-Length"]))


def warc_records(spark: SparkSession, path: str) -> DataFrame:
    """The responses, resources and revisits of all WARC files under ``path``; a revisit has no payload of its own, but its digest.

    The digest of a payload that is there is computed anew; one that differs from what the record states raises an error.
    """

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple[int, tuple]]:
            for batch in batches:
                for content in batch.column("content"):
                    for f, block in read_warc(content.as_py()):
                        if f["WARC-Type"] == "warcinfo":
                            continue
                        header, payload = split_http(block) if "application/http" in f["Content-Type"] else (b"", block)
                        digest, refers_to = f["WARC-Payload-Digest"].removeprefix("sha256:"), f.get("WARC-Refers-To")
                        if refers_to is None and hashlib.sha256(payload).hexdigest() != digest:
                            raise ValueError(f"payload of {f['WARC-Record-ID']} is damaged")
                        yield len(block), (f["WARC-Type"], f["WARC-Record-ID"].strip("<>"), f["WARC-Target-URI"], f["WARC-Date"], header, payload if refers_to is None else None, digest, refers_to and refers_to.strip("<>"))

        yield from _in_parts(rows(), _schema(WARC_COLUMNS))

    return archive_files(spark, path).mapInArrow(parse, WARC_COLUMNS)
