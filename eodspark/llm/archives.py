"""Conversion of legacy ARC web archives to WARC.

An ARC file begins with a version block that says which fields the header line
of every record has; a record is its header line, as many bytes as the line
declares, and a line break. Each record becomes a WARC record with an
identifier, a timestamp, a type and digests made from what ARC holds. Records
with equal payloads are written once: one is the response, the others are
revisit records that refer to it.

Files are read and written by Spark, so they may lie in any store it reaches.
WARC records end in two line breaks, which lets the text writer produce them.
"""

from __future__ import annotations

import base64
import datetime as dt
import gzip
import hashlib
import re
import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Field names of header lines by version, if the version block has no list.
ARC_FIELDS = {
    b"1": b"URL IP-address Archive-date Content-type Archive-length",
    b"2": b"URL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length",
}
RECORD_END = b"\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Field of revisit records for the size of the payload that they leave out.
PAYLOAD_BYTES = "Payload-Length"
# Payload bytes that one WARC file holds, about.
FILE_BYTES = 32 << 20
_ARC_SCHEMA = ("archive string, position long, url string, ip string, captured string, mime string, "
               "http_header binary, payload binary, payload_digest string")
_WARC_SCHEMA = ("record_id string, record_type string, url string, captured string, http_header binary, "
                "payload_bytes long, payload_digest string, refers_to string, sound boolean")


def digest(data: bytes) -> str:
    """SHA-1 in upper-case base32, as WARC headers give it."""
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def _plain(path: str, content: bytes) -> bytes:
    return gzip.decompress(content) if path.endswith(".gz") else content


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """Header (with the blank line after it) and payload of an HTTP response;
    a block without one is all payload."""
    end = block.find(RECORD_END) if block.startswith(b"HTTP/") else -1
    return (block[:end + 4], block[end + 4:]) if end >= 0 else (b"", block)


def arc_records(data: bytes) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """Position, header fields and content of each record after the version
    block. The URL may hold spaces: the other fields are taken from the end.
    A file that ends within a record raises an error."""
    at, fields = 0, ARC_FIELDS[b"1"].decode().split()
    while at < len(data):
        end = data.index(b"\n", at)
        line = data[at:end].decode("utf-8", "replace")
        if line.startswith("filedesc:"):
            length = int(line.rsplit(" ", 1)[1])
            block = data[end + 1:end + 1 + length].split(b"\n")
            listed = block[1] if len(block) > 1 and block[1].strip() else ARC_FIELDS[block[0].split()[0]]
            fields = listed.decode().split()
        else:
            values = line.rsplit(" ", len(fields) - 1)
            header = dict(zip(fields, values))
            length = int(header["Archive-length"])
            yield at, header, data[end + 1:end + 1 + length]
        at = end + 1 + length
        if at > len(data):
            raise ValueError(f"record at {end + 1 - len(line)} is cut off")
        at += data[at:at + 1] == b"\n"


def read_arc(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record of all ARC files in ``folder``, plain or gzipped."""
    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                name = path.rsplit("/", 1)[-1]
                rows = [(name, at, header["URL"], header["IP-address"], header["Archive-date"], header["Content-type"],
                         *split_http(block)) for at, header, block in arc_records(_plain(path, content))]
                found = pd.DataFrame(rows, columns=["archive", "position", "url", "ip", "captured", "mime",
                                                    "http_header", "payload"], dtype=object)
                found["payload_digest"] = found["payload"].map(digest).astype(object)
                yield found

    return _files(spark, folder).mapInPandas(parse, _ARC_SCHEMA)


def _files(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.format("binaryFile").load(folder).select("path", "content")


def warc_record(row) -> bytes:
    """One WARC record without the two line breaks that end it. A revisit
    (a row with ``to_archive``) keeps the HTTP header and leaves out the
    payload."""
    revisit = isinstance(row.to_archive, str)
    block = row.http_header + (b"" if revisit else row.payload)
    when = dt.datetime.strptime(row.captured, "%Y%m%d%H%M%S").strftime("%Y-%m-%dT%H:%M:%SZ")
    lines = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: <{record_id(row.archive, row.position)}>",
             f"WARC-Date: {when}", f"WARC-Target-URI: {row.url}", f"WARC-IP-Address: {row.ip}",
             f"WARC-Payload-Digest: sha1:{row.payload_digest}", f"WARC-Block-Digest: sha1:{digest(block)}"]
    if revisit:
        lines += [f"WARC-Profile: {REVISIT_PROFILE}", f"WARC-Refers-To: <{record_id(row.to_archive, int(row.to_position))}>",
                  f"{PAYLOAD_BYTES}: {len(row.payload)}"]
    kind = "application/http; msgtype=response" if row.http_header else row.mime
    lines += [f"Content-Type: {kind}", f"Content-Length: {len(block)}"]
    return "\r\n".join(lines).encode() + RECORD_END + block


def record_id(archive: str, position: int) -> str:
    """The same record gets the same identifier in every run."""
    return uuid.uuid5(uuid.NAMESPACE_URL, f"{archive}#{position}").urn


def convert(spark: SparkSession, arc_folder: str, warc_folder: str, least_bytes: int = 0) -> None:
    """Write all records of the ARC files in one folder as WARC files in
    another, which must not exist.

    Of records with equal payloads of at least ``least_bytes`` bytes the
    latest capture is the response and the others refer to it; between equal
    times the later place in the archives wins. Empty payloads are equal to
    each other. Payloads are grouped by digest alone, so a payload that many
    records share costs one row per task in that step.
    """
    records = read_arc(spark, arc_folder)
    order = F.struct("captured", "archive", "position")
    large = F.length("payload") >= least_bytes
    latest = (records.filter(large).groupBy("payload_digest").agg(F.max(order).alias("latest")))
    size, count = records.agg(F.coalesce(F.sum(F.length("payload")), F.lit(0)), F.count("*")).first()

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"record": list(map(warc_record, batch.itertuples(index=False)))}, dtype=object)

    other = F.when(large & (F.col("latest") != order), F.col("latest"))
    (records.join(latest, "payload_digest", "left")
     .select(*records.columns, other["archive"].alias("to_archive"), other["position"].alias("to_position"))
     .mapInPandas(write, "record binary").select(F.col("record").cast("string"))
     .write.option("lineSep", RECORD_END.decode()).option("compression", "gzip")
     .option("maxRecordsPerFile", max(1, FILE_BYTES * count // max(1, size)))
     .option("zlib.compress.level", "BEST_SPEED").text(warc_folder))


def warc_records(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and block of each WARC record."""
    at = 0
    while at < len(data):
        end = data.index(RECORD_END, at)
        lines = data[at:end].decode().split("\r\n")
        header = dict(line.split(": ", 1) for line in lines[1:])
        at = end + 4 + int(header["Content-Length"])
        if data[at:at + 4] != RECORD_END:
            raise ValueError(f"record {header['WARC-Record-ID']} is not as long as it says")
        yield header, data[end + 4:at]
        at += 4


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record of the WARC files in ``folder``. The size of a
    revisit's payload comes from its record header or, in files of other
    writers, from the HTTP header, and is null if neither has it; ``sound`` says whether
    block and payload still have their digests."""
    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                rows = []
                for header, block in warc_records(_plain(path, content)):
                    http, payload = split_http(block)
                    revisit = header["WARC-Type"] == "revisit"
                    told = re.search(rb"(?im)^content-length: *(\d+)", http)
                    size = header.get(PAYLOAD_BYTES, told and told[1]) if revisit else len(payload)
                    named = header["WARC-Payload-Digest"].removeprefix("sha1:")
                    rows.append((header["WARC-Record-ID"].strip("<>"), header["WARC-Type"], header["WARC-Target-URI"],
                                 header["WARC-Date"], http, None if size is None else int(size), named,
                                 header.get("WARC-Refers-To", "").strip("<>") or None,
                                 header["WARC-Block-Digest"] == f"sha1:{digest(block)}"
                                 and (revisit or named == digest(payload))))
                yield pd.DataFrame(rows, columns=[field.split()[0] for field in _WARC_SCHEMA.split(", ")], dtype=object)

    return _files(spark, folder).mapInPandas(parse, _WARC_SCHEMA)
