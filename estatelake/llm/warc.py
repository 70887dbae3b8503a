"""Write web pages as WARC records and read archives back, segmented records included.

A record whose block is longer than a segment is written as a first segment and continuation
records that name it as their origin.  Reading groups those by their origin, orders them by
segment number, checks that none is missing and that the total length is right, and takes the
chunked transfer framing off the HTTP body.  A page whose payload another page has too is written
as a revisit that refers to it.

Records of an archive end with an empty line, so Spark's text writer, with that line as its
separator, writes archives to any store.  They are read as whole files, which the writer keeps
at a bounded size.
"""

from __future__ import annotations

import base64
import hashlib
import math
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelake.llm.common import read_table
from estatelake.operators.stats import materialize
from estatelake.session import run_dir

VERSION = "WARC/1.1"
END = "\r\n\r\n"
SEGMENT_BYTES = 32 << 10      # longest block of a record
CHUNK_BYTES = 8 << 10         # chunks of the transfer framing
FILE_BYTES = 32 << 20         # payload bytes in a file, before compression
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def payload_digest(payload: bytes) -> str:
    """SHA-1 in upper-case base32."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record(fields: dict[str, object], block: bytes) -> bytes:
    lines = [VERSION, *(f"{name}: {value}" for name, value in fields.items() if value is not None),
             f"Content-Length: {len(block)}"]
    return "\r\n".join(lines).encode() + END.encode() + block


def page_records(record_id: str, uri: str | None, payload: bytes, refers_to: str | None, date: str,
                 segment_bytes: int = SEGMENT_BYTES) -> Iterator[bytes]:
    """The records of one page, without the empty line that ends each."""
    uri = None if uri is None else "".join(uri.split())
    common = {"WARC-Target-URI": uri, "WARC-Date": date, "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
              "Content-Type": "application/http; msgtype=response"}
    head = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"
    if refers_to is not None:
        yield _record({"WARC-Type": "revisit", "WARC-Record-ID": f"<{record_id}>", "WARC-Profile": SAME_PAYLOAD,
                       "WARC-Refers-To": f"<{refers_to}>"} | common, head)
        return
    chunks = (payload[at:at + CHUNK_BYTES] for at in range(0, len(payload), CHUNK_BYTES))
    block = head + b"".join(b"%x\r\n%b\r\n" % (len(c), c) for c in chunks) + b"0\r\n\r\n"
    first = {"WARC-Type": "response", "WARC-Record-ID": f"<{record_id}>"} | common
    if len(block) <= segment_bytes:
        yield _record(first, block)
        return
    yield _record(first | {"WARC-Segment-Number": 1}, block[:segment_bytes])
    for number, at in enumerate(range(segment_bytes, len(block), segment_bytes), 2):
        total = len(block) if at + segment_bytes >= len(block) else None
        yield _record({"WARC-Type": "continuation", "WARC-Record-ID": f"<{record_id}:{number}>", "WARC-Date": date,
                       "WARC-Segment-Origin-ID": f"<{record_id}>", "WARC-Segment-Number": number,
                       "WARC-Segment-Total-Length": total}, block[at:at + segment_bytes])


def parse_archive(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields (names in lower case) and block of every record of an archive, which may be
    compressed as a whole or record by record."""
    if data[:2] == b"\x1f\x8b":
        members = []
        while data[:2] == b"\x1f\x8b":
            member = zlib.decompressobj(31)
            members.append(member.decompress(data))
            data = member.unused_data
        data = b"".join(members)
    at = 0
    while (at := data.find(b"WARC/", at)) >= 0:
        body = data.index(b"\r\n\r\n", at) + 4
        lines = data[at:body].decode("utf-8", "replace").split("\r\n")[1:]
        fields = {name.strip().lower(): value.strip() for name, _, value in (x.partition(":") for x in lines)}
        at = body + int(fields["content-length"])
        yield fields, data[body:at]


def http_payload(block: bytes) -> bytes:
    """The body of a stored HTTP response, without its chunked framing if it has one."""
    head, _, body = block.partition(b"\r\n\r\n")
    if not any(line.lower().replace(b" ", b"") == b"transfer-encoding:chunked" for line in head.split(b"\r\n")):
        return body
    parts, at = [], 0
    while True:
        line = body.index(b"\r\n", at)
        size = int(body[at:line].split(b";")[0], 16)
        if not size:
            return b"".join(parts)
        parts.append(body[line + 2:line + 2 + size])
        at = line + 4 + size


def joined_segments(segments: list[tuple[int, bytes]], total: int | None) -> bytes | None:
    """The whole block, or None if a segment is missing or the length is not the one announced."""
    segments = sorted(segments)
    block = b"".join(part for _, part in segments)
    whole = [number for number, _ in segments] == list(range(1, len(segments) + 1))
    return block if whole and (len(segments) == 1 and total is None or len(block) == total) else None


FIELDS = "record_id string, uri string, type string, refers_to string, digest string"
PIECES = pa.schema([*((name, pa.string()) for name in ("record_id", "uri", "type", "refers_to", "digest")),
                    ("number", pa.int32()), ("total", pa.int64()), ("block", pa.binary())])


def write_archives(pages: DataFrame, path: str, least_revisit_bytes: int = 0) -> None:
    """Write ``pages`` (``page_id, uri, payload``) as archives under ``path``.

    Of pages with equal payloads of at least ``least_revisit_bytes`` the one with the largest id
    is a response and the others refer to it.  A missing payload is an empty one.  Rows that
    repeat an id and its payload are written alike.  Record ids are ``urn:page:ID:SHA1``.
    """
    name = lambda page, hash_: F.concat_ws(":", F.lit("urn:page"), F.coalesce(page.cast("string"), F.lit("")), hash_)
    marked = (pages.select("page_id", "uri", F.coalesce(F.col("payload").cast("binary"), F.lit(b"")).alias("payload"))
              .withColumn("hash", F.sha1("payload"))
              .withColumn("record_id", name(F.col("page_id"), F.col("hash"))))
    brief = materialize(marked.select("record_id", "page_id", "hash", F.length("payload").alias("bytes")), "payload-hashes")
    total = brief.agg(F.sum("bytes")).first()[0] or 0
    files = max(1, math.ceil(total / FILE_BYTES))
    largest = (brief.where(F.col("bytes") >= least_revisit_bytes).groupBy("hash")
               .agg(F.max("page_id").alias("first")))
    revisits = (brief.select("record_id", "page_id", "hash").distinct().join(largest, "hash")
                .where(~F.col("page_id").eqNullSafe(F.col("first")))
                .select("record_id", name(F.col("first"), F.col("hash")).alias("refers_to")))
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for record_id, uri, payload, refers_to in zip(*(column.to_pylist() for column in batch.columns)):
                records = list(page_records(record_id, uri, payload, refers_to, date))
                yield pa.RecordBatch.from_arrays([pa.array(records, pa.binary())], ["record"])

    # a plain string as the key: both sides keep their partitioning, and payloads are shuffled once
    (marked.select("record_id", "uri", "payload").repartition(files, "record_id")
     .join(revisits.repartition(files, "record_id"), "record_id", "left")
     .select("record_id", "uri", "payload", "refers_to")
     .mapInArrow(write, "record binary").select(F.col("record").cast("string"))
     .write.option("lineSep", END).option("compression", "gzip").text(path))


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Every record of the archives: ``record_id, uri, type, refers_to, payload_bytes,
    payload_digest, intact, payload``.

    Length and digest are computed from the reassembled payload; a revisit has none of its own.
    ``intact`` is false where a segment is missing, the total length is wrong or the digest is
    not the recorded one.  Repeated records are returned as often as they occur.  Without
    ``payloads`` the last column is NULL.
    """
    files = spark.read.format("binaryFile").load(path).select("content")
    pieces = lambda several: files.mapInArrow(
        _pieces_reader(several), f"{FIELDS}, number int, total long, block binary")
    single = pieces(False).select(
        "record_id", "uri", "type", "refers_to", "digest", "total", F.lit(1).cast("long").alias("copies"),
        F.array(F.struct("number", "block")).alias("segments"))
    grouped = (pieces(True).groupBy("record_id")
               .agg(*(F.max(name).alias(name) for name in ("uri", "type", "refers_to", "digest", "total")),
                    F.count_if(F.col("number") == 1).alias("copies"),
                    F.collect_set(F.struct("number", "block")).alias("segments")))

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                block = joined_segments([(s["number"], s["block"]) for s in row["segments"]], row["total"])
                has_body = row["type"] != "revisit" and block is not None
                payload = http_payload(block) if has_body else None
                digest = payload_digest(payload) if has_body else None
                rows += [{**{name: row[name] for name in ("record_id", "uri", "type", "refers_to")},
                          "payload_bytes": len(payload) if has_body else None, "payload_digest": digest,
                          "intact": block is not None and (not has_body or row["digest"] in (None, digest)),
                          "payload": payload if payloads else None}] * max(row["copies"], 1)
            yield pa.RecordBatch.from_pylist(rows, schema=pa.schema([
                *((name, pa.string()) for name in ("record_id", "uri", "type", "refers_to")),
                ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("intact", pa.bool_()),
                ("payload", pa.binary())]))

    return single.unionByName(grouped).mapInArrow(
        finish, "record_id string, uri string, type string, refers_to string, payload_bytes long, "
                "payload_digest string, intact boolean, payload binary")


def _pieces_reader(several: bool):
    """Reads files into records: those in segments, or all others."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data in batch.column(0):
                rows, size = [], 0
                for fields, block in parse_archive(data.as_py()):
                    number = fields.get("warc-segment-number")
                    if (number is not None) != several:
                        continue
                    total, of = fields.get("warc-segment-total-length"), fields.get("warc-segment-origin-id")
                    first = of is None
                    plain = lambda name: fields[name].strip("<>") if first and name in fields else None
                    rows.append({"record_id": (of or fields["warc-record-id"]).strip("<>"),
                                 "uri": plain("warc-target-uri"), "type": plain("warc-type"),
                                 "refers_to": plain("warc-refers-to"),
                                 "digest": (plain("warc-payload-digest") or "").removeprefix("sha1:") or None,
                                 "number": int(number or 1), "total": total and int(total), "block": block})
                    size += len(block)
                    if size > 8 << 20:
                        yield pa.RecordBatch.from_pylist(rows, schema=PIECES)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema=PIECES)

    return read


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive the ``pages`` table and read it back: ``page_id, payload_bytes, payload_digest,
    record_type, refers_to``; a revisit has length and digest of the payload it refers to."""
    pages = read_table(spark, folder, "pages")
    path = run_dir(spark, "archives")
    write_archives(pages.select("page_id", F.col("url").alias("uri"), F.col("html").alias("payload")), path)
    records = materialize(read_archives(spark, path, payloads=False).drop("payload", "uri", "intact"), "records")
    page = lambda name: F.split_part(name, F.lit(":"), F.lit(3)).try_cast(pages.schema["page_id"].dataType)
    full = (records.where("type = 'response'")
            .select(F.col("record_id").alias("refers_to"), "payload_bytes", "payload_digest").dropDuplicates(["refers_to"]))
    revisits = records.where("type = 'revisit'").select("record_id", "type", "refers_to").join(full, "refers_to", "left")
    return (records.where("type = 'response'").unionByName(revisits)
            .select(page(F.col("record_id")).alias("page_id"), "payload_bytes", "payload_digest",
                    F.col("type").alias("record_type"), page(F.col("refers_to")).alias("refers_to")))
