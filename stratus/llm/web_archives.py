"""Convert ARC archives, the format of early web crawls, to WARC.

An ARC file opens with a description that names its version and the fields of the header lines to come;
each record is one such line and as many bytes as it declares. Conversion gives each record what WARC
wants and ARC lacks: an identifier, an ISO timestamp, a type and a payload digest. Of records with equal
payloads one keeps it, the others become revisits that refer to it.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.llm.common import map_batches, stored

#: WARC ends each record with two line breaks.
RECORD_END = "\r\n\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

RECORD = """record_id string, url string, ip string, date string, number long, http_headers binary,
    payload binary, payload_bytes long, payload_digest string"""
WARC = "record_id string, record_type string, url string, date string, refers_to string, refers_to_number long, payload_digest string, payload_bytes long, number long, payload binary"


def unpacked(content: bytes) -> bytes:
    return gzip.decompress(content) if content[:2] == b"\x1f\x8b" else content


def arc_records(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields by name and content of each record but the description; damaged ends are left out."""
    at, names = 0, ["URL", "IP-address", "Archive-date", "Content-type", "Archive-length"]
    while (end := content.find(b"\n", at)) >= 0:
        line = content[at:end].decode("utf-8", "replace").strip()
        if not line:  # records are parted by an empty line
            at = end + 1
            continue
        if line.startswith("filedesc://"):
            values, length = {}, int(line.rsplit(" ", 1)[1])
        else:
            values = dict(zip(names, line.rsplit(" ", len(names) - 1)))
            length = int(values["Archive-length"])
        body = content[end + 1 : end + 1 + length]
        if len(body) < length:
            return
        if values:
            yield values, body
        else:
            names = body.decode("utf-8", "replace").split("\n")[1].split()
        at = end + 1 + length


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def header(headers: bytes, name: str) -> str | None:
    """A header field's value, without regard to case."""
    for line in headers.split(b"\r\n"):
        key, colon, value = line.partition(b":")
        if colon and key.strip().lower() == name.lower().encode():
            return value.strip().decode("utf-8", "replace")
    return None


def converted(fields: dict[str, str], body: bytes, number_header: str) -> dict:
    """One ARC record with what WARC wants: identifier and timestamp follow from the record itself."""
    headers, gap, payload = body.partition(b"\r\n\r\n") if body.startswith(b"HTTP/") else (b"", b"", body)
    stamp = fields["Archive-date"].ljust(14, "0")
    date = f"{stamp[:4]}-{stamp[4:6]}-{stamp[6:8]}T{stamp[8:10]}:{stamp[10:12]}:{stamp[12:14]}Z"
    number, found = header(headers, number_header), digest(payload)
    identity = uuid.uuid5(uuid.NAMESPACE_URL, f"{fields['URL']} {stamp} {number} {found}")
    return {
        "record_id": f"<urn:uuid:{identity}>",
        "url": fields["URL"],
        "ip": fields.get("IP-address"),
        "date": date,
        "number": int(number) if number and number.isdigit() else None,
        "http_headers": headers + gap,
        "payload": payload,
        "payload_bytes": len(payload),
        "payload_digest": found,
    }


def columns(rows: list[dict], schema: str) -> dict:
    names = [part.split()[0] for part in schema.split(",")]
    return {n: [r.get(n) for r in rows] for n in names}


def read_arc(spark: SparkSession, path: str, number_header: str) -> DataFrame:
    """The records of all ARC files under ``path``, plain or gzipped, ready to be written as WARC."""

    def rows(content):
        return columns([converted(*record, number_header) for c in content for record in arc_records(unpacked(c))], RECORD)

    return map_batches(spark.read.format("binaryFile").load(path).select("content"), rows, RECORD, 1)


def originals(records: DataFrame) -> DataFrame:
    """For each payload that several records have, the one that keeps it: that with the highest number."""
    best = F.max_by(F.struct("record_id", "number", "url", "date"), F.struct(F.coalesce("number", F.lit(-1)), "record_id"))
    return records.groupBy("payload_digest").agg(best.alias("original"), F.count("*").alias("records")).where("records > 1").drop("records")


def warc_record() -> Column:
    """A record's WARC text; a revisit keeps its HTTP headers but not the payload."""
    line = lambda name, value: F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))
    again = F.col("original.record_id") != F.col("record_id")
    revisit = F.coalesce(again, F.lit(False))
    block = F.when(revisit, F.col("http_headers")).otherwise(F.concat("http_headers", "payload"))
    web = F.octet_length("http_headers") > 0
    head = F.concat(
        F.lit("WARC/1.1\r\n"),
        line("WARC-Type", F.when(revisit, "revisit").when(web, "response").otherwise("resource")),
        line("WARC-Record-ID", F.col("record_id")),
        line("WARC-Date", F.col("date")),
        line("WARC-Target-URI", F.col("url")),
        line("WARC-IP-Address", F.col("ip")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "payload_digest")),
        line("WARC-Payload-Length", F.col("payload_bytes").cast("string")),
        line("WARC-Profile", F.when(revisit, PROFILE)),
        line("WARC-Refers-To", F.when(revisit, F.col("original.record_id"))),
        line("WARC-Refers-To-Number", F.when(revisit, F.col("original.number").cast("string"))),
        line("Content-Type", F.when(web, "application/http; msgtype=response").otherwise("application/octet-stream")),
        line("Content-Length", F.octet_length(block).cast("string")),
        F.lit("\r\n"),
    )
    return F.concat(head.cast("binary"), block)


def convert(spark: SparkSession, arc_path: str, warc_path: str, number_header: str = "X-Record-Number") -> None:
    """Write the records of all ARC files under ``arc_path`` as gzipped WARC files under ``warc_path``.

    ``number_header`` names the HTTP header that numbers records. Of equal payloads the record with the
    highest number keeps it; records without a number come last.
    """
    records = read_arc(spark, arc_path, number_header)
    kept = stored(originals(records.drop("payload", "http_headers")), "original-records")
    text = records.join(kept, "payload_digest", "left").select(warc_record().cast("string").alias("value"))
    text.write.option("lineSep", RECORD_END).option("compression", "gzip").text(warc_path)


def warc_records(content: bytes, number_header: str) -> Iterator[dict]:
    at = 0
    while content.startswith(b"WARC/", at):
        end = content.index(b"\r\n\r\n", at)
        head, start = content[at:end], end + 4
        stop = start + int(header(head, "Content-Length") or 0)
        block = content[start:stop]
        headers, _, payload = block.partition(b"\r\n\r\n") if block.startswith(b"HTTP/") else (b"", b"", block)
        kind, number = header(head, "WARC-Type"), header(headers, number_header)
        length = header(head, "WARC-Payload-Length")
        yield {
            "record_id": header(head, "WARC-Record-ID"),
            "record_type": kind,
            "url": header(head, "WARC-Target-URI"),
            "date": header(head, "WARC-Date"),
            "refers_to": header(head, "WARC-Refers-To"),
            "refers_to_number": int(other) if (other := header(head, "WARC-Refers-To-Number")) else None,
            "payload_digest": (header(head, "WARC-Payload-Digest") or "").rpartition(":")[2],
            "payload_bytes": int(length) if length else len(payload),
            "number": int(number) if number and number.isdigit() else None,
            "payload": None if kind == "revisit" else payload,
        }
        at = stop + len(RECORD_END)


def read_warc(spark: SparkSession, path: str, number_header: str = "X-Record-Number") -> DataFrame:
    """The records of all WARC files under ``path``; a revisit has no payload, but its digest and length."""

    def rows(content):
        return columns([r for c in content for r in warc_records(unpacked(c), number_header)], WARC)

    return map_batches(spark.read.format("binaryFile").load(path).select("content"), rows, WARC, 1)
