"""Conversion of legacy ARC web archives to WARC.

An ARC file opens with a version block that says which fields the header line
of each later record has; version 1 has five, version 2 ten. The last field is
the length of the record in bytes. A record becomes a WARC record with the
identifier, timestamp, type and digests that ARC lacks. Of captures with equal
payloads, the earliest is a ``response`` and the later ones ``revisit`` it.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.buffers import blocks
from tessera.llm.tables import stored
from tessera.session import scratch_path

# Fields of a record's header line by the version that the archive declares.
ARC_FIELDS = {
    b"1": ("url", "ip", "date", "mime", "length"),
    b"2": ("url", "ip", "date", "mime", "status", "checksum", "location", "offset", "filename", "length"),
}
# A header line from its left end: URLs may hold spaces, so the address and the date after them are looked for.
LINE_START = re.compile(rb"(?P<url>.*?) (?P<ip>[\da-fA-F.:]+|-) (?P<date>\d{4,14}) (?P<rest>.*)", re.DOTALL)
# A WARC record ends with two line ends.
RECORD_END = "\r\n\r\n"
RECORDS_PER_FILE = 2000
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CAPTURE = "record_id string, url string, ip string, date string, head binary, payload binary, digest string"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """The HTTP head, with the blank line that ends it, and the payload; a block without a head is all payload."""
    end = block.find(b"\r\n\r\n") + 4 if block.startswith(b"HTTP/") else 0
    return (block[:end], block[end:]) if end >= 4 else (b"", block)


def header_fields(line: bytes, names: tuple[str, ...]) -> dict[str, str] | None:
    """The fields of a header line, or None if it has no date. URLs and MIME types may hold spaces."""
    start = LINE_START.fullmatch(line)
    # The type comes after the date, and all that follows it is counted from the right.
    last = names[names.index("mime") + 1 :]
    values = start["rest"].rsplit(b" ", len(last)) if start else []
    if len(values) != len(last) + 1:
        return None
    found = zip(names, (start["url"], start["ip"], start["date"], *values))
    return {name: value.decode("utf-8", "replace") for name, value in found}


def arc_records(content: bytes) -> Iterator[tuple[int, dict[str, str] | str, bytes]]:
    """Offset, header fields and block of each record after the version block; gzipped archives are unpacked.

    Lengths are taken as declared, so a record whose other fields can't be read
    doesn't hide those after it. What can't be read has the reason in place of fields.
    """
    if content[:2] == b"\x1f\x8b":
        try:
            content = gzip.decompress(content)
        except (OSError, EOFError, zlib.error):
            yield 0, "damaged compression", b""
            return
    at, names = 0, None
    while at < len(content):
        line, _, _ = content[at : content.find(b"\n", at) + 1].partition(b"\n")
        size = line.rstrip(b"\r").rsplit(b" ", 1)[-1]
        start = at + len(line) + 1
        if not size.isdigit():
            yield at, "no length", b""
            return
        stop = start + int(size)
        if stop > len(content):
            yield at, "cut off", b""
            return
        block = content[start:stop]
        if names is None:
            names = ARC_FIELDS.get(block.split(b" ", 1)[0])
            if names is None:
                yield at, "unknown version", b""
                return
        else:
            yield at, header_fields(line.rstrip(b"\r"), names) or "unknown header", block
        at = stop + (content[stop : stop + 1] == b"\n")


def _problems(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in blocks(batches, "content"):
        for path, content in zip(*(batch.column(c).to_pylist() for c in ("path", "content"))):
            found = [(path, at, fields) for at, fields, _ in arc_records(content or b"") if isinstance(fields, str)]
            if found:
                columns = [pa.array(c, t) for c, t in zip(zip(*found), (pa.string(), pa.int64(), pa.string()))]
                yield pa.RecordBatch.from_arrays(columns, names=["path", "offset", "reason"])


def unreadable_records(archives: DataFrame) -> DataFrame:
    """What ``warc_records`` leaves out of ``archives`` (path, content): path, offset (unpacked) and reason.

    After an "unknown header" the archive is read on; any other reason ends it.
    """
    return archives.select("path", "content").mapInArrow(_problems, "path string, offset long, reason string")


def _captures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in blocks(batches, "content"):
        rows = []
        for path, content in zip(*(batch.column(c).to_pylist() for c in ("path", "content"))):
            for offset, fields, block in arc_records(content or b""):
                if isinstance(fields, str):
                    continue
                head, payload = split_http(block)
                d = fields["date"].ljust(14, "0")
                date = f"{d[:4]}-{d[4:6]}-{d[6:8]}T{d[8:10]}:{d[10:12]}:{d[12:14]}Z"
                name = uuid.uuid5(uuid.NAMESPACE_URL, f"{path}#{offset} {fields['url']} {date}")
                rows.append((f"<urn:uuid:{name}>", fields["url"], fields["ip"], date, head, payload, payload_digest(payload)))
        if rows:
            kinds = (*[pa.string()] * 4, pa.binary(), pa.binary(), pa.string())
            columns = [pa.array(c, k) for c, k in zip(zip(*rows), kinds)]
            yield pa.RecordBatch.from_arrays(columns, names=["record_id", "url", "ip", "date", "head", "payload", "digest"])


def warc_records(archives: DataFrame) -> DataFrame:
    """For ``archives`` (path, content), one WARC record per ARC record as column ``record``, without its end.

    Captures with equal payloads refer to the earliest of them (by date, then
    identifier). Paths must be distinct. Empty and null archives give no records;
    ``unreadable_records`` lists what is left out of the others.
    """
    captures = archives.select("path", "content").mapInArrow(_captures, CAPTURE)
    keys = captures.select("digest", "date", "record_id", "url")
    first = F.min(F.struct("date", "record_id", "url")).alias("first")
    groups = stored(keys.groupBy("digest").agg(F.count("*").alias("n"), first).where("n > 1").drop("n"), "equal-payloads")
    later = stored(keys.join(groups, "digest").where("record_id != first.record_id").select("record_id", "first"), "revisits")
    rows = captures.join(later, "record_id", "left")
    revisit = F.col("first").isNotNull()

    def line(name: str, value) -> Column:
        return F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))

    size = F.length("head") + F.when(revisit, 0).otherwise(F.length("payload"))
    http = F.length("head") > 0
    header = F.concat(
        F.lit("WARC/1.1\r\n"),
        line("WARC-Type", F.when(revisit, "revisit").when(http, "response").otherwise("resource")),
        line("WARC-Record-ID", F.col("record_id")),
        line("WARC-Date", F.col("date")),
        line("WARC-Target-URI", F.col("url")),
        line("WARC-IP-Address", F.col("ip")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        F.when(revisit, F.concat(
            line("WARC-Profile", F.lit(REVISIT_PROFILE)),
            line("WARC-Refers-To", F.col("first.record_id")),
            line("WARC-Refers-To-Target-URI", F.col("first.url")),
            line("WARC-Refers-To-Date", F.col("first.date")),
        )).otherwise(""),
        line("Content-Type", F.when(http, "application/http; msgtype=response").otherwise("application/octet-stream")),
        line("Content-Length", size.cast("string")),
        F.lit("\r\n"),
    )
    payload = F.when(revisit, F.lit(b"")).otherwise(F.col("payload"))
    return rows.select(F.concat(header.cast("binary"), "head", payload).alias("record"))


def write_warc(records: DataFrame, path: str) -> None:
    """Write ``records`` as gzipped WARC files into the new folder ``path``, in any store that Spark writes to."""
    lines = records.select(F.col("record").cast("string").alias("value"))
    lines.write.option("lineSep", RECORD_END).option("compression", "gzip").option("maxRecordsPerFile", RECORDS_PER_FILE).text(path)


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for content in batch.column("content"):
            data, at, rows = gzip.decompress(content.as_py()), 0, []
            while at < len(data):
                start = data.index(b"\r\n\r\n", at) + 4
                fields = dict(x.split(": ", 1) for x in data[at : start - 4].decode().split("\r\n")[1:])
                stop = start + int(fields["Content-Length"])
                head, payload = split_http(data[start:stop])
                refers = fields.get("WARC-Refers-To")
                digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
                rows.append((fields["WARC-Record-ID"], fields["WARC-Type"], fields["WARC-Target-URI"], refers, digest, head, payload))
                at = stop + len(RECORD_END)
            if rows:
                kinds = (*[pa.string()] * 5, pa.binary(), pa.binary())
                columns = [pa.array(c, k) for c, k in zip(zip(*rows), kinds)]
                yield pa.RecordBatch.from_arrays(columns, names=["record_id", "record_type", "url", "refers_to", "digest", "head", "payload"])


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """The records of the WARC files that ``write_warc`` left in ``path``; a revisit's payload is empty."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path).select("content")
    return files.mapInArrow(
        _read, "record_id string, record_type string, url string, refers_to string, digest string, head binary, payload binary"
    )


def convert(archives: DataFrame, path: str | None = None) -> DataFrame:
    """Write ``archives`` as WARC files to the new folder ``path`` (a fresh one without it) and describe what they hold.

    One row per record as read back: record_id, record_type, url, head, digest,
    the payload's bytes, and for a revisit the response it refers to, with that
    one's head and payload size.
    """
    spark = archives.sparkSession
    path = path or scratch_path(spark, "warc")
    write_warc(warc_records(archives), path)
    records = read_warc(spark, path).withColumn("payload_bytes", F.length("payload").cast("long")).drop("payload")
    referred = records.where("refers_to is not null").select("refers_to").distinct()
    first = records.select(
        F.col("record_id").alias("refers_to"), F.col("head").alias("response_head"), F.col("payload_bytes").alias("response_bytes")
    )
    responses = stored(first.join(referred, "refers_to"), "responses")
    return records.join(responses, "refers_to", "left").withColumn("payload_bytes", F.coalesce("response_bytes", "payload_bytes")).drop("response_bytes")
