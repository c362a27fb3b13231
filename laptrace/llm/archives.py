"""Convert legacy ARC web archives to WARC, with revisit records for repeated payloads, and read WARC files.

Archives are read and written through Spark's own readers and writers, so they may lie in any store that Spark reaches, and
a lost executor repeats its files.  Record ids, dates and digests follow from the legacy record alone, so a repeated task
writes the same bytes.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

# Header fields after the URL, by the version that an ARC file's first record declares.  A URL may hold spaces, so lines are
# read from their right end.
ARC_FIELDS = {
    b"1": ("ip", "date", "content_type", "length"),
    b"2": ("ip", "date", "content_type", "result_code", "checksum", "location", "offset", "filename", "length"),
}
PAYLOAD_LENGTH = "X-Payload-Length"  # an extension field, as a revisit does not hold its payload
CRLF = b"\r\n"
HEADER_END = re.compile(rb"\r?\n\r?\n")
RECORDS_TOGETHER = 256  # rows handed to Spark at a time, which bounds a task's memory
FILE_RECORDS = 20_000  # most records of a written file


def opened(data: bytes) -> io.BufferedIOBase:
    """The content as a stream that unpacks gzip members as they are read."""
    return gzip.GzipFile(fileobj=io.BytesIO(data)) if data[:2] == b"\x1f\x8b" else io.BytesIO(data)


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """The HTTP header with its blank line, and the payload; a block without header is all payload."""
    end = HEADER_END.search(block) if block.startswith(b"HTTP/") else None
    return (block[:end.end()], block[end.end():]) if end else (b"", block)


def arc_records(data: bytes) -> Iterator[dict]:
    """The records of an ARC file after its version record, each with its ``place`` in the unpacked file.

    Blocks are taken by their declared length.
    """
    stream, fields = opened(data), None
    while line := stream.readline():
        if not line.strip():  # records are set apart by line feeds
            continue
        place = stream.tell() - len(line)
        # The version record always has the five fields of version 1.
        names = fields or ARC_FIELDS[b"1"]
        found = dict(zip(("url", *names), line.strip(CRLF).rsplit(b" ", len(names))))
        block = stream.read(int(found["length"]))
        if fields is None:
            version = block.split(b" ", 1)[0]
            if not found["url"].startswith(b"filedesc:") or version not in ARC_FIELDS:
                raise ValueError("an ARC file must start with a version record of version 1 or 2")
            fields = ARC_FIELDS[version]
        else:
            yield {k: v.decode("utf-8", "replace") for k, v in found.items()} | {"block": block, "place": place}


def record_id(file: str, place: int, url: str, date: str) -> str:
    """An identifier that follows from the archive's name and the record's place, address and date."""
    return f"urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{file} {place} {date} {url}')}"


def _batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    waiting = []
    for row in rows:
        waiting.append(row)
        if len(waiting) == RECORDS_TOGETHER:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*waiting), schema)], schema=schema)
            waiting = []
    if waiting:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*waiting), schema)], schema=schema)


def _contents(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, bytes]]:
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"]):
            yield path.as_py().rsplit("/", 1)[-1], content.as_py()


ARC_SCHEMA = "id string, url string, ip string, date string, content_type string, http binary, payload binary, digest string"
WARC_SCHEMA = ("id string, record_type string, refers_to string, refers_to_url string, url string, date string, payload_bytes long, "
               "payload_digest string, payload binary")


def _schema(text: str) -> pa.Schema:
    kinds = {"string": pa.string(), "binary": pa.binary(), "long": pa.int64()}
    return pa.schema([(name, kinds[kind]) for name, kind in (field.split(" ") for field in text.split(", "))])


def _read(spark: SparkSession, path: str, rows: Callable[[str, bytes], Iterator[tuple]], schema: str) -> DataFrame:
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _batches((row for name, content in _contents(batches) for row in rows(name, content)), _schema(schema))

    return spark.read.format("binaryFile").load(path).select("path", "content").mapInArrow(work, schema)


def read_arc(spark: SparkSession, path: str) -> DataFrame:
    """Records of all ARC files in a folder: ``id``, ``url``, ``ip``, ``date``, ``content_type``, ``http``, ``payload``, ``digest``."""

    def rows(name: str, content: bytes) -> Iterator[tuple]:
        for r in arc_records(content):
            http, payload = split_http(r["block"])
            yield (record_id(name, r["place"], r["url"], r["date"]), r["url"], r["ip"], r["date"], r["content_type"], http, payload, payload_digest(payload))

    return _read(spark, path, rows, ARC_SCHEMA)


def warc_date(date: str) -> str:
    """An ARC date of up to 14 digits as a WARC date; missing digits start the day."""
    date = date + "00000101000000"[len(date):]
    return f"{date[:4]}-{date[4:6]}-{date[6:8]}T{date[8:10]}:{date[10:12]}:{date[12:14]}Z"


def warc_record(r: dict) -> bytes:
    """A WARC 1.1 record without its last line break: a revisit if ``r`` has another record as its keeper.

    What was not fetched by HTTP, such as a name look-up, becomes a resource of its own type.
    """
    keeper = r["keeper"] if r["keeper"] and r["keeper"]["id"] != r["id"] else None
    kind = "revisit" if keeper else "response" if r["http"] else "resource"
    block = r["http"] + (b"" if keeper else r["payload"])
    fields = [("WARC-Type", kind), ("WARC-Record-ID", f"<{r['id']}>")]
    if keeper:
        fields += [("WARC-Refers-To", f"<{keeper['id']}>"), ("WARC-Refers-To-Target-URI", keeper["url"]), ("WARC-Refers-To-Date", warc_date(keeper["date"])),
                   ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")]
    fields += [
        ("WARC-Target-URI", r["url"]), ("WARC-IP-Address", r["ip"]), ("WARC-Date", warc_date(r["date"])),
        ("WARC-Payload-Digest", f"sha1:{r['digest']}"), ("WARC-Block-Digest", f"sha1:{payload_digest(block)}"), (PAYLOAD_LENGTH, str(len(r["payload"]))),
        ("Content-Type", "application/http; msgtype=response" if r["http"] else r["content_type"]), ("Content-Length", str(len(block))),
    ]
    return b"WARC/1.1\r\n" + b"".join(f"{k}: {v}\r\n".encode() for k, v in fields) + CRLF + block + CRLF


def convert_archives(spark: SparkSession, source: str, target: str, least_bytes: int = 0, order: Column | None = None) -> None:
    """Write the ARC files of a folder as gzipped WARC files in another.

    Of HTTP records with equal payloads of at least ``least_bytes``, the one with the largest ``order`` (its date, unless given) keeps the
    payload, and the others become revisits of it; ties go to the largest id.  A folder with no records gives no records.
    """
    records = read_arc(spark, source)
    shared = (F.octet_length("payload") >= least_bytes) & (F.octet_length("http") > 0)
    last = F.max_by(F.struct("id", "url", "date"), F.struct(F.col("date") if order is None else order, "id"))
    keepers = records.where(shared).groupBy("digest").agg(last.alias("keeper"))
    # An unmatched record keeps its payload; a very frequent digest is split over tasks by the adaptive join.
    joined = records.join(keepers, "digest", "left").withColumn("keeper", F.when(shared, F.col("keeper")))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for at in range(0, len(batch), RECORDS_TOGETHER):
                yield from ((warc_record(r),) for r in batch.slice(at, RECORDS_TOGETHER).to_pylist())

    made = joined.mapInArrow(lambda batches: _batches(rows(batches), _schema("record binary")), "record binary")
    # The text writer stores the bytes as they are; its line end closes the record.
    made.select(F.col("record").cast("string")).write.option("lineSep", "\r\n").option("compression", "gzip").option(
        "maxRecordsPerFile", FILE_RECORDS).text(target)


def warc_records(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields (names in lower case) and block of every record."""
    stream = opened(data)
    while line := stream.readline():
        if not line.strip():
            continue
        fields = {}
        while (line := stream.readline()).strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            fields[name.lower()] = value.strip()
        yield fields, stream.read(int(fields["content-length"]))


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Records of all WARC files in a folder: ``id``, ``record_type``, ``refers_to`` (an id) and its ``refers_to_url``, ``url``, ``date``,
    ``payload_bytes``, ``payload_digest`` and ``payload`` (null for revisits).  A payload that its digest doesn't fit raises an error."""

    def rows(_: str, content: bytes) -> Iterator[tuple]:
        for fields, block in warc_records(content):
            payload = None if fields["warc-type"] == "revisit" else split_http(block)[1]
            digest = fields["warc-payload-digest"].removeprefix("sha1:")
            if payload is not None and payload_digest(payload) != digest:
                raise ValueError(f"damaged payload in {fields['warc-record-id']}")
            refers_to = fields.get("warc-refers-to")
            yield (fields["warc-record-id"].strip("<>"), fields["warc-type"], refers_to and refers_to.strip("<>"), fields.get("warc-refers-to-target-uri"),
                   fields["warc-target-uri"], fields["warc-date"], int(fields[PAYLOAD_LENGTH.lower()]), digest, payload)

    return _read(spark, path, rows, WARC_SCHEMA)
