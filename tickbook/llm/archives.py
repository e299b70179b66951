"""Convert legacy ARC web archives to WARC.

ARC files name their version and header fields in their first record; each
further record has one header line, ending in the length of what follows. The
converter synthesises what WARC asks for besides: record identifiers, ISO 8601
dates, record types and payload digests. Records with the payload of another one
become revisits of it. Archives are gzip files that Spark writes and reads in any
store; each is parsed as a stream in one task.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickbook.llm.texts import store

REVISIT_FROM_BYTES = 1000
BATCH_BYTES = 8 << 20
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_CAPTURES = "record_id string, url string, ip string, captured string, mime string, http_header string, payload binary, payload_bytes long, payload_digest string"
_RECORDS = "record_id string, record_type string, url string, captured string, refers_to string, payload_digest string, http_header string, payload_bytes long"


def write_archives(records: DataFrame, path: str, separator: str) -> None:
    """Write a column of records as gzip files, one for each partition, with ``separator`` after each record.

    Records are bytes that pass through Spark's text writer as they are.
    """
    (records.select(F.col(records.columns[0]).cast("string").alias("value")).write.option("lineSep", separator)
     .option("compression", "gzip").option("zlib.compress.level", "BEST_SPEED").text(path))


def _batches(rows: Iterator[tuple], schema: str, size_of) -> Iterator[pa.RecordBatch]:
    """Record batches of about ``BATCH_BYTES`` of the given rows."""
    kinds = {"string": pa.string(), "binary": pa.binary(), "long": pa.int64()}
    fields = pa.schema([(name, kinds[kind]) for name, kind in (c.split() for c in schema.split(", "))])
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += size_of(row)
        if size >= BATCH_BYTES or len(held) >= 10_000:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held, strict=True), fields, strict=True)], schema=fields)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held, strict=True), fields, strict=True)], schema=fields)


def split_http(block: bytes) -> tuple[str | None, bytes]:
    """HTTP header and payload of a captured block; without a header all of it is payload."""
    if not block.startswith(b"HTTP/"):
        return None, block
    header, _, payload = block.partition(b"\r\n\r\n")
    return header.decode("latin-1"), payload


def arc_records(name: str, content: bytes) -> Iterator[tuple]:
    """Captures of one ARC file, by the header fields that its version block names."""
    stream = gzip.GzipFile(fileobj=io.BytesIO(content)) if content[:2] == b"\x1f\x8b" else io.BytesIO(content)
    stream = io.BufferedReader(stream, 1 << 20)
    fields, number = None, 0
    while line := stream.readline():
        if line == b"\n":
            continue
        header = line.rstrip(b"\r\n")
        length = int(header.rpartition(b" ")[2])
        block = stream.read(length)
        if len(block) < length:
            raise ValueError(f"{name} ends inside record {number}")
        if fields is None:
            version, names = block.split(b"\n")[:2]
            if version[:1] not in (b"1", b"2"):
                raise ValueError(f"{name} has an unknown version: {version!r}")
            fields = names.decode().split(" ")
            continue
        values = dict(zip(fields, header.decode("utf-8", "replace").rsplit(" ", len(fields) - 1), strict=True))
        http, payload = split_http(block)
        t = values["Archive-date"]
        yield (f"urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{name}#{number}')}", values["URL"], values["IP-address"],
               f"{t[:4]}-{t[4:6]}-{t[6:8]}T{t[8:10]}:{t[10:12]}:{t[12:14]}Z", values["Content-type"], http, payload, len(payload), hashlib.sha1(payload).hexdigest())
        number += 1


def _parse(reader, schema: str, size_of):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files = ((p.as_py(), c.as_py()) for b in batches for p, c in zip(b.column(0), b.column(1), strict=True))
        return _batches((row for path, content in files for row in reader(path.rpartition("/")[2], content)), schema, size_of)

    return run


def read_arc(spark: SparkSession, path: str) -> DataFrame:
    """Captures of all ARC files in a folder, with synthesised identifiers, dates and digests."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).select("path", "content")
    return files.mapInArrow(_parse(arc_records, _CAPTURES, lambda r: r[7]), _CAPTURES)


def with_revisits(captures: DataFrame, rank: Column | None = None) -> DataFrame:
    """Mark captures whose payload another one has as well.

    Of equal payloads of at least ``REVISIT_FROM_BYTES``, the capture highest by
    ``rank`` (else the latest) stays a response; the others get its identifier
    as ``refers_to``. This is decided without payloads; these move by record only,
    so that many equal or empty ones never meet in one task.
    """
    rank = rank if rank is not None else F.col("captured")
    large = store(captures.where(F.col("payload_bytes") >= REVISIT_FROM_BYTES).select("payload_digest", rank.alias("rank"), "record_id", "url"), "large-captures")
    groups = store(large.groupBy("payload_digest").agg(F.max(F.struct("rank", "record_id", "url")).alias("first"), F.count("*").alias("n")).where("n > 1")
                   .select("payload_digest", F.col("first.record_id").alias("first_id"), F.col("first.url").alias("first_url")), "equal-captures")
    others = store(large.join(groups, "payload_digest").where("first_id != record_id")
                   .select("record_id", F.col("first_id").alias("refers_to"), F.col("first_url").alias("refers_to_url")), "revisits")
    return captures.join(others, "record_id", "left").select(*captures.columns, "refers_to", "refers_to_url")


def _warc_record(record_id: str, kind: str, date: str, headers: list[tuple[str, str | None]], block: bytes) -> bytes:
    lines = [("WARC-Type", kind), ("WARC-Record-ID", f"<{record_id}>"), ("WARC-Date", date), *headers, ("Content-Length", str(len(block)))]
    return "".join(["WARC/1.1\r\n", *(f"{k}: {v}\r\n" for k, v in lines if v is not None), "\r\n"]).encode() + block


def _write_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    part = TaskContext.get().partitionId()
    info = _warc_record(f"urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'warcinfo-{part}')}", "warcinfo", "1970-01-01T00:00:00Z",
                        [("Content-Type", "application/warc-fields")], b"format: WARC File Format 1.1\r\n")
    yield pa.RecordBatch.from_arrays([pa.array([info], pa.binary())], names=["record"])
    for batch in batches:
        records = []
        for r in batch.to_pylist():
            header = None if r["http_header"] is None else r["http_header"].encode("latin-1") + b"\r\n\r\n"
            kind = "revisit" if r["refers_to"] else "response" if header is not None else "resource"
            records.append(_warc_record(r["record_id"], kind, r["captured"], [
                ("WARC-Target-URI", r["url"]), ("WARC-IP-Address", r["ip"]), ("WARC-Payload-Digest", "sha1:" + base64.b32encode(bytes.fromhex(r["payload_digest"])).decode()),
                ("WARC-Profile", REVISIT_PROFILE if r["refers_to"] else None), ("WARC-Refers-To", f"<{r['refers_to']}>" if r["refers_to"] else None),
                ("WARC-Refers-To-Target-URI", r["refers_to_url"]), ("Content-Type", r["mime"] if header is None else "application/http; msgtype=response"),
            ], (header or b"") + (b"" if r["refers_to"] else r["payload"])))
        yield pa.RecordBatch.from_arrays([pa.array(records, pa.binary())], names=["record"])


def convert_arc(spark: SparkSession, arc_path: str, warc_path: str, rank: Column | None = None) -> None:
    """Convert the ARC files of a folder to WARC files in a new folder.

    ``rank`` says which of equal captures stays whole (see :func:`with_revisits`).
    A folder without captures gives archives without any.
    """
    write_archives(with_revisits(read_arc(spark, arc_path), rank).mapInArrow(_write_records, "record binary"), warc_path, "\r\n\r\n")


def warc_records(name: str, content: bytes) -> Iterator[tuple]:
    """Records of one WARC file but for its own description; payload digests are checked."""
    stream = io.BufferedReader(gzip.GzipFile(fileobj=io.BytesIO(content)), 1 << 20)
    while line := stream.readline():
        if line == b"\r\n":
            continue
        if not line.startswith(b"WARC/1."):
            raise ValueError(f"{name} holds no record where one should begin: {line[:40]!r}")
        fields = {}
        while (line := stream.readline()) not in (b"\r\n", b""):
            key, _, value = line.decode().partition(":")
            fields[key.lower()] = value.strip()
        block = stream.read(int(fields["content-length"]))
        kind = fields["warc-type"]
        if kind == "warcinfo":
            continue
        http, payload = split_http(block)
        digest = base64.b32decode(fields["warc-payload-digest"].removeprefix("sha1:")).hex()
        if kind != "revisit" and hashlib.sha1(payload).hexdigest() != digest:
            raise ValueError(f"{name}: the payload of {fields['warc-record-id']} doesn't have its digest")
        yield (fields["warc-record-id"].strip("<>"), kind, fields.get("warc-target-uri"), fields["warc-date"],
               fields["warc-refers-to"].strip("<>") if "warc-refers-to" in fields else None, digest, http, None if kind == "revisit" else len(payload))


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Headers, digests and payload sizes of all records in a folder of WARC files; a revisit's size is null."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).select("path", "content")
    return files.mapInArrow(_parse(warc_records, _RECORDS, lambda r: 200), _RECORDS)
