"""Conversion of legacy ARC web archives to WARC.

An ARC file starts with a version block that names the fields of its record lines; each record
is such a line, as many bytes as the line declares, and a newline. Every record becomes a WARC
record with the identifier, date, type and digests that the older format lacks: the first of
several equal payloads is the response, later ones are revisits that refer to it.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.llm.tables import materialise

#: Field names of the record line, by the version number in the first block.
ARC_FIELDS = {
    "1": ["url", "ip", "date", "content_type", "length"],
    "2": ["url", "ip", "date", "content_type", "result_code", "checksum", "location", "offset", "filename", "length"],
}
#: Records of one WARC file.
RECORDS_PER_FILE = 5000
RECORD_END = "\r\n\r\n"
ARC_COLUMNS = "archive string, position long, url string, ip string, date string, content_type string, http_head binary, payload binary, payload_digest string"
WARC_COLUMNS = "archive string, record_id string, record_type string, date string, url string, refers_to_id string, http_head binary, payload binary, payload_digest string"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """Status line and headers (with the empty line after them), and the payload."""
    if not block.startswith(b"HTTP/"):
        return b"", block
    end = re.search(rb"\r?\n\r?\n", block)
    return (block, b"") if end is None else (block[: end.end()], block[end.end() :])


def arc_records(data: bytes) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """Position, fields and content of each record of an ARC file, without its version block.

    Raises ``ValueError`` where a line does not fit the declared version or a record is cut off.
    """
    fields, at = ARC_FIELDS["1"], 0
    while at < len(data):
        if data[at : at + 1] in (b"\n", b"\r"):
            at += 1
            continue
        end = data.find(b"\n", at)
        values = data[at:end].decode("latin-1").rstrip("\r").split(" ")
        opening = values[0].startswith("filedesc://")
        names = ARC_FIELDS["1" if opening and len(values) == 5 else "2"] if opening else fields
        # A URL may hold spaces, the fields after it may not.
        values = [" ".join(values[: len(values) - len(names) + 1]), *values[len(values) - len(names) + 1 :]]
        if end < 0 or len(values) != len(names) or not values[-1].isdigit():
            raise ValueError(f"no record line at byte {at}")
        record = dict(zip(names, values))
        start, size = end + 1, int(record["length"])
        if start + size > len(data):
            raise ValueError(f"the record at byte {at} is cut off")
        content = data[start : start + size]
        if opening:
            version = content.split(b" ", 1)[0].decode("latin-1")
            if version not in ARC_FIELDS:
                raise ValueError(f"unknown version {version!r}")
            fields = ARC_FIELDS[version]
        else:
            yield at, record, content
        at = start + size


def _parse_arc(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        for path, data in zip(frame["path"], frame["content"]):
            rows = []
            for at, record, content in arc_records(data):
                head, payload = split_http(content)
                rows.append((path, at, record["url"], record["ip"], record["date"], record["content_type"], head, payload, payload_digest(payload)))
                if len(rows) == 500:
                    yield pd.DataFrame(rows, columns=[c.split(" ")[0] for c in ARC_COLUMNS.split(", ")])
                    rows = []
            yield pd.DataFrame(rows, columns=[c.split(" ")[0] for c in ARC_COLUMNS.split(", ")])


def read_arc(spark: SparkSession, folder: str) -> DataFrame:
    """Records of all ARC files below ``folder``: position, line fields, HTTP head, payload and its digest."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
    return files.select("path", "content").mapInPandas(_parse_arc, ARC_COLUMNS)


def with_warc_fields(records: DataFrame, order_col: str) -> DataFrame:
    """Add what WARC needs: ``record_id``, ``record_type``, ``refers_to_id`` and an ISO ``date``.

    Of records with equal payloads, empty ones included, the one with the smallest ``order_col``
    is the response (the smallest position among equal ones); the others revisit it.
    """
    md5 = F.md5(F.concat_ws("#", "archive", "position"))
    parts = [F.substring(md5, start, size) for start, size in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]
    marked = records.withColumn("record_id", F.concat(F.lit("<urn:uuid:"), F.concat_ws("-", *parts), F.lit(">")))
    order = F.struct(F.col(order_col).isNull(), order_col, "archive", "position", "record_id")
    repeated = materialise(
        marked.groupBy("payload_digest").agg(F.min(order)["record_id"].alias("first_id"), F.count("*").alias("copies")).where("copies > 1").drop("copies"), "payloads"
    )
    revisit = F.coalesce(F.col("record_id") != F.col("first_id"), F.lit(False))
    instant = F.date_format(F.try_to_timestamp(F.rpad("date", 14, "0"), F.lit("yyyyMMddHHmmss")), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    return (
        marked.join(repeated, "payload_digest", "left")
        .withColumn("record_type", F.when(revisit, "revisit").otherwise("response"))
        .withColumn("refers_to_id", F.when(revisit, F.col("first_id")))
        .withColumn("date", F.coalesce(instant, F.lit("1970-01-01T00:00:00Z")))
        .drop("first_id")
    )


def write_warc(records: DataFrame, folder: str) -> None:
    """Write the records of :func:`with_warc_fields` as gzipped WARC files; a revisit has no payload."""
    revisit = F.col("record_type") == "revisit"
    body = F.concat("http_head", F.when(revisit, F.lit(b"")).otherwise(F.col("payload")))
    is_http = F.length("http_head") > 0

    def line(name: str, value) -> F.Column:
        return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))

    head = F.concat(
        F.lit("WARC/1.0\r\n"),
        line("WARC-Type", F.col("record_type")),
        line("WARC-Record-ID", F.col("record_id")),
        line("WARC-Date", F.col("date")),
        line("WARC-Target-URI", F.col("url")),
        line("WARC-IP-Address", F.when(F.col("ip") != "-", F.col("ip"))),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "payload_digest")),
        line("WARC-Refers-To", F.col("refers_to_id")),
        line("WARC-Profile", F.when(revisit, F.lit("http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"))),
        line("Content-Type", F.when(is_http, F.lit("application/http; msgtype=response")).otherwise(F.col("content_type"))),
        line("Content-Length", F.length(body).cast("string")),
        F.lit("\r\n"),
    )
    # The text writer copies bytes as they are, so payloads in any encoding survive.
    whole = F.concat(head.cast("binary"), body).cast("string")
    records.select(whole.alias("value")).write.option("lineSep", RECORD_END).option("compression", "gzip").option(
        "maxRecordsPerFile", RECORDS_PER_FILE
    ).text(folder)


def warc_records(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers (names in lower case) and block of each record of a WARC file."""
    at = 0
    while at < len(data):
        end = data.find(b"\r\n\r\n", at)
        if end < 0 or data[at : at + 5] != b"WARC/":
            raise ValueError(f"no WARC record at byte {at}")
        lines = data[at:end].decode("utf-8", "replace").split("\r\n")[1:]
        headers = {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
        start = end + 4
        size = int(headers["content-length"])
        if start + size > len(data):
            raise ValueError(f"the record at byte {at} is cut off")
        yield headers, data[start : start + size]
        at = start + size + len(RECORD_END)


def _parse_warc(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    import gzip

    names = [c.split(" ")[0] for c in WARC_COLUMNS.split(", ")]
    for frame in frames:
        for path, data in zip(frame["path"], frame["content"]):
            rows = []
            for headers, block in warc_records(gzip.decompress(data) if data[:2] == b"\x1f\x8b" else data):
                head, payload = split_http(block)
                kind, stored = headers["warc-type"], headers.get("warc-payload-digest", "").removeprefix("sha1:")
                if kind != "revisit" and stored != payload_digest(payload):
                    raise ValueError(f"{path}: payload of {headers['warc-record-id']} does not match its digest")
                rows.append((path, headers["warc-record-id"], kind, headers["warc-date"], headers.get("warc-target-uri"), headers.get("warc-refers-to"), head, None if kind == "revisit" else payload, stored))
                if len(rows) == 500:
                    yield pd.DataFrame(rows, columns=names)
                    rows = []
            yield pd.DataFrame(rows, columns=names)


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Records of all WARC files in ``folder``; payloads are checked against their digests, and
    are null for revisits."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder)
    return files.select("path", "content").mapInPandas(_parse_warc, WARC_COLUMNS)


def _header_number(name: str) -> F.Column:
    return F.expr(f"try_cast(regexp_extract(cast(http_head AS string), '(?im)^{re.escape(name)}: *([0-9]+)', 1) AS bigint)")


def payload_report(records: DataFrame, number_header: str) -> DataFrame:
    """What each of the ``records`` of :func:`read_warc` holds, named by the number in an HTTP header.

    Returns ``number``, ``payload_bytes``, ``payload_digest``, ``record_type`` and ``refers_to``, the number
    of the response that a revisit refers to. Revisits have the size of that response's payload.
    """
    size = F.octet_length("payload").cast("long").alias("payload_bytes")
    found = records.select(_header_number(number_header).alias("number"), "record_id", size, "payload_digest", "record_type", "refers_to_id")
    first = found.where("record_type = 'response'").select(
        F.col("record_id").alias("refers_to_id"), F.col("number").alias("refers_to"), F.col("payload_bytes").alias("full_bytes")
    )
    return found.join(first, "refers_to_id", "left").select(
        "number", F.coalesce("payload_bytes", "full_bytes").alias("payload_bytes"), "payload_digest", "record_type", "refers_to"
    )


def convert_archives(spark: SparkSession, arc_folder: str, warc_folder: str, order_header: str) -> None:
    """Convert every ARC file below ``arc_folder`` to WARC files in the new ``warc_folder``.

    ``order_header`` names an HTTP header with a number; of equal payloads the record with the
    smallest number is kept whole. Records without it come last.
    """
    write_warc(with_warc_fields(read_arc(spark, arc_folder).withColumn("number", _header_number(order_header)), "number"), warc_folder)
