"""Convert legacy ARC archives of web crawls to WARC, and read WARC archives.

Executors write and read the archives through Spark's own sources, so any file system that
Spark knows will do, and a task that runs again replaces its own file only.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

RECORDS = """record_id string, url string, ip string, date timestamp, mime string,
             headers binary, payload binary, payload_bytes long, payload_digest string"""
WARC_RECORDS = """record_id string, record_type string, url string, date string, refers_to string,
                  headers binary, payload binary, payload_bytes long, payload_digest string"""
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
BATCH_BYTES = 8 << 20


def digest(payload: bytes) -> str:
    """SHA-1 in upper-case base 32, as archives state it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def opened(content: bytes) -> io.BufferedIOBase:
    return gzip.GzipFile(fileobj=io.BytesIO(content)) if content[:2] == b"\x1f\x8b" else io.BytesIO(content)


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """HTTP headers, with the empty line that ends them, and payload; a block without headers is all payload."""
    end = block.find(b"\r\n\r\n") if block.startswith(b"HTTP/") else -1
    return (block[: end + 4], block[end + 4 :]) if end >= 0 else (b"", block)


def exactly(archive: io.BufferedIOBase, size: int, name: str) -> bytes:
    data = archive.read(size)
    if len(data) != size:
        raise ValueError(f"{name}: a record declares {size} bytes and has {len(data)}")
    return data


def arc_records(name: str, content: bytes) -> Iterator[tuple]:
    """The records of one ARC file, which its first record describes.

    Its first line names the version, its second the fields of all header lines: 5 in
    version 1, and 10 in version 2.  The last field is the length of what follows.
    """
    archive, fields, place = opened(content), [], 0
    while line := archive.readline():
        if not line.strip():
            continue
        place += 1
        values = line.decode("utf-8", "replace").rstrip("\r\n").split(" ")
        block = exactly(archive, int(values[-1]), name)
        if not fields:
            if not values[0].startswith("filedesc://"):
                raise ValueError(f"{name}: an ARC file starts with a filedesc record")
            version, names = block.decode("ascii", "replace").split("\n")[:2]
            fields, expected = names.strip().split(" "), {"1": 5, "2": 10}.get(version.split(" ")[0])
            if len(fields) != expected:
                raise ValueError(f"{name}: unknown ARC version line {version!r}")
            continue
        # A URL may hold blanks; the other fields can't.
        head = dict(zip(fields[1:], values[1 - len(fields) :], strict=True))
        headers, payload = split_http(block)
        # The same place in the same file always gives the same identifier.
        record_id = f"urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{name}#{place}')}"
        yield record_id, " ".join(values[: 1 - len(fields)]), head["IP-address"], head["Archive-date"], head["Content-type"], headers, payload, len(payload), digest(payload)


def in_batches(rows: Iterator[tuple], schema: pa.Schema, size_at: int) -> Iterator[pa.RecordBatch]:
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += row[size_at] + 500
        if size > BATCH_BYTES:
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, x, strict=True)) for x in held], schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_pylist([dict(zip(schema.names, x, strict=True)) for x in held], schema)


def read_files(archives: DataFrame, parse, schema: str, payloads: bool) -> DataFrame:
    """Rows of ``parse`` over ``archives`` (path and content, as the ``binaryFile`` source gives them).

    Without ``payloads`` that column is null, which spares sending it to Spark.
    """
    names = [x.split()[0] for x in schema.split(",")]
    kinds = [{"binary": pa.binary(), "long": pa.int64()}.get(x.split()[1], pa.string()) for x in schema.split(",")]
    arrow, payload = pa.schema(list(zip(names, kinds, strict=True))), names.index("payload")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column("path"), batch.column("content"), strict=True):
                rows = parse(path.as_py(), content.as_py())
                if not payloads:
                    rows = ((*x[:payload], None, *x[payload + 1 :]) for x in rows)
                yield from in_batches(rows, arrow, names.index("payload_bytes"))

    return archives.select("path", "content").mapInArrow(run, schema)


def parse_arc(archives: DataFrame, payloads: bool = True) -> DataFrame:
    """Records of ARC files (path and content, gzipped or not), with identifiers, times and digests as WARC has them.

    A damaged file raises an error that names it.  Null contents have no records.
    """
    found = read_files(archives.filter("content IS NOT NULL"), arc_records, RECORDS.replace("timestamp", "string"), payloads)
    return found.withColumn("date", F.try_to_timestamp(F.rpad("date", 14, "0"), F.lit("yyyyMMddHHmmss")))


def first_records(records: DataFrame, order: Column, least_bytes: int = 0) -> DataFrame:
    """For each payload that several records have: its digest, and the record_id of the first of them by ``order``.

    Payloads under ``least_bytes`` stand for themselves.
    """
    large = records.filter(F.col("payload_bytes") >= least_bytes)
    firsts = large.groupBy("payload_digest").agg(F.count("*").alias("copies"), F.min_by("record_id", F.struct(order, "record_id")).alias("first_id"))
    return firsts.filter("copies > 1").drop("copies")


def mark_revisits(records: DataFrame, firsts: DataFrame) -> DataFrame:
    """Add ``refers_to``: the first record with the same payload, or null for that one and for single payloads."""
    joined = records.join(firsts, "payload_digest", "left")
    return joined.withColumn("refers_to", F.when(F.col("first_id") != F.col("record_id"), F.col("first_id"))).drop("first_id")


def write_warc(records: DataFrame, path: str) -> None:
    """Write ``records`` (of :func:`parse_arc`, with ``refers_to``) as gzipped WARC files, one for each task.

    A revisit has the HTTP headers of its response and no payload, whose length an extra field states.
    """
    revisit = F.col("refers_to").isNotNull()
    block = F.concat(F.col("headers"), F.when(revisit, F.lit(b"")).otherwise(F.col("payload")))
    line = lambda name, value: F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))
    head = F.concat(
        F.lit("WARC/1.1\r\n"),
        line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", F.concat(F.lit("<"), "record_id", F.lit(">"))),
        line("WARC-Target-URI", F.col("url")),
        line("WARC-Date", F.date_format(F.coalesce("date", F.timestamp_seconds(F.lit(0))), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        line("WARC-IP-Address", F.col("ip")),
        line("WARC-Refers-To", F.concat(F.lit("<"), "refers_to", F.lit(">"))),
        line("WARC-Profile", F.when(revisit, PROFILE)),
        line("X-Payload-Length", F.when(revisit, F.col("payload_bytes").cast("string"))),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "payload_digest")),
        line("Content-Type", F.when(F.length("headers") > 0, "application/http; msgtype=response").otherwise(F.col("mime"))),
        line("Content-Length", F.length(block).cast("string")),
        F.lit("\r\n"),
    )
    # The end of a WARC record is the writer's line separator; the cast keeps every byte.
    records.select(F.concat(head.cast("binary"), block).cast("string").alias("value")).write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(path)


def warc_records(name: str, content: bytes) -> Iterator[tuple]:
    """The records of one WARC file; a revisit's payload size is what its own or its HTTP headers declare."""
    archive = opened(content)
    while line := archive.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"{name}: a record starts with {line[:40]!r}")
        head = {}
        while (line := archive.readline()).strip():
            key, _, value = line.decode("utf-8", "replace").partition(":")
            head[key.lower()] = value.strip()
        headers, payload = split_http(exactly(archive, int(head["content-length"]), name))
        size, sha1, refers_to = len(payload), digest(payload), head.get("warc-refers-to", "").strip("<>") or None
        stated = head.get("warc-payload-digest", "").removeprefix("sha1:")
        if head["warc-type"] == "revisit":
            sha1 = stated
            lengths = [x.partition(b":")[2] for x in headers.split(b"\r\n") if x.lower().startswith(b"content-length:")]
            size = int(head.get("x-payload-length") or (lengths[0] if lengths else 0))
        elif stated and stated != sha1:
            raise ValueError(f"{name}: the payload of {head['warc-record-id']} doesn't match its digest")
        yield head["warc-record-id"].strip("<>"), head["warc-type"], head.get("warc-target-uri"), head.get("warc-date"), refers_to, headers, payload, size, sha1


def read_warc(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Records of the WARC files in a folder; payloads are checked against their digests."""
    return read_files(spark.read.format("binaryFile").load(path), warc_records, WARC_RECORDS, payloads)


def convert_arc(archives: DataFrame, path: str, order: Column, least_bytes: int = 0) -> None:
    """Convert ARC files to WARC files in the folder ``path``; of equal payloads, the first by ``order`` is kept."""
    firsts = first_records(parse_arc(archives, payloads=False), order, least_bytes)
    write_warc(mark_revisits(parse_arc(archives), firsts), path)
