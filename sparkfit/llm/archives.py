"""Converting legacy ARC web archives to WARC.

An ARC file opens with a ``filedesc:`` record that names its version; each
record then has one header line, whose fields depend on the version, and as many
bytes as the line declares.  The converter gives every record what WARC asks
for: an identifier, an ISO timestamp, a type and a payload digest.  Records
whose payload was already captured become revisits.

Archives are read with Spark's ``binaryFile`` source, one file per row, so files
should stay well below a task's memory; the writers here keep them small.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import ship_package

ARC_FIELDS = {
    "1": ["url", "ip", "date", "content_type", "length"],
    "2": ["url", "ip", "date", "content_type", "result_code", "checksum", "location", "offset", "filename", "length"],
}
# Records per written WARC file.
RECORDS_PER_FILE = 1_000

_RECORD = ("url string, ip string, date string, content_type string, type string, record_id string, "
           "block binary, payload_start int, payload_bytes long, payload_digest string")


def _unpacked(content: bytes) -> bytes:
    return gzip.decompress(content) if content[:2] == b"\x1f\x8b" else content


def payload_digest(payload: bytes) -> str:
    """Upper-case base-32 SHA-1, as WARC digests are written."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def arc_records(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and declared bytes of each record after the ``filedesc:`` one.

    A header line may have spaces in its URL.  Blank lines between records are
    skipped.  A line without a valid length, or with more declared than there
    is, ends in a ``ValueError`` that names the position.
    """
    content, at, version = _unpacked(content), 0, "1"
    while at < len(content):
        end = content.find(b"\n", at)
        end = len(content) if end < 0 else end
        line = content[at:end].rstrip(b"\r").decode("utf-8", "replace")
        if line:
            # The opening line of version 2 files may be written with the fields of version 1.
            names = ARC_FIELDS["1" if line.startswith("filedesc:") else version]
            values = line.rsplit(" ", len(names) - 1)
            if len(values) != len(names) or not values[-1].isdigit() or end + 1 + int(values[-1]) > len(content):
                raise ValueError(f"no ARC record at byte {at}: {line[:80]!r}")
            body = content[end + 1:end + 1 + int(values[-1])]
            if line.startswith("filedesc:"):
                version = body.split(b" ", 1)[0].decode()
                if version not in ARC_FIELDS:
                    raise ValueError(f"unknown ARC version {version!r}")
            else:
                yield dict(zip(names, values)), body
            end += int(values[-1])
        at = end + 1


def _converted(fields: dict[str, str], block: bytes) -> tuple:
    http = block.startswith(b"HTTP/")
    split = block.find(b"\r\n\r\n") + 4 if http else 0
    split = len(block) if http and split == 3 else split
    d = fields["date"].ljust(14, "0")
    date = f"{d[:4]}-{d[4:6]}-{d[6:8]}T{d[8:10]}:{d[10:12]}:{d[12:14]}Z"
    digest = payload_digest(block[split:])
    name = uuid.uuid5(uuid.NAMESPACE_URL, f"{fields['url']} {date} {digest}")
    return (fields["url"], fields["ip"], date, "application/http; msgtype=response" if http else fields["content_type"],
            "response" if http else "resource", f"<urn:uuid:{name}>", block, split, len(block) - split, digest)


def read_arc(spark: SparkSession, path: str) -> DataFrame:
    """The records of all ARC files below ``path``, plain or gzipped, with their WARC properties."""
    ship_package(spark)

    def parse(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [c.split()[0] for c in _RECORD.split(", ")]
        for frame in frames:
            for content in frame["content"]:
                yield pd.DataFrame([_converted(*record) for record in arc_records(content)], columns=names)

    return spark.read.format("binaryFile").load(path).select("content").mapInPandas(parse, _RECORD)


def with_revisits(records: DataFrame, order: str, min_bytes: int = 0) -> DataFrame:
    """Make all but the first record (by ``order``, unique) of each equal payload a revisit of it.

    Payloads under ``min_bytes`` always stay responses.  Only digests that
    occur more than once are joined back, so few records need to move.
    """
    alike = (records.where(f"type = 'response' and payload_bytes >= {min_bytes}").groupBy("payload_digest")
             .agg(F.min(F.struct(F.col(order).alias("place"), "record_id", "url", "date")).alias("first"), F.count("*").alias("n")).where("n > 1"))
    again = F.expr(f"type = 'response' and payload_bytes >= {min_bytes} and first is not null and {order} <> first.place")
    joined = records.join(alike.drop("n"), "payload_digest", "left").withColumn("again", again)
    return joined.select(*[c for c in records.columns if c != "type"],
                         F.when(F.col("again"), F.lit("revisit")).otherwise(F.col("type")).alias("type"),
                         F.when(F.col("again"), F.col("first")).alias("refers_to"))


def write_warc(records: DataFrame, path: str) -> None:
    """Write records as gzipped WARC 1.1 files.

    A revisit keeps its HTTP header, which states the payload's length, and
    leaves the payload to the record it refers to.  Compression favours speed,
    since it takes most of the time of writing.
    """
    line = lambda name, value: F.when(value.isNotNull(), F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))).otherwise(F.lit(""))
    revisit = F.col("type") == "revisit"
    block = F.when(revisit, F.expr("substring(block, 1, payload_start)")).otherwise(F.col("block"))
    profile = F.when(revisit, F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"))
    header = F.concat(
        F.lit("WARC/1.1\r\n"), line("WARC-Type", F.col("type")), line("WARC-Record-ID", F.col("record_id")),
        line("WARC-Date", F.col("date")), line("WARC-Target-URI", F.col("url")), line("WARC-IP-Address", F.col("ip")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "payload_digest")), line("WARC-Profile", profile),
        line("WARC-Refers-To", F.col("refers_to.record_id")), line("WARC-Refers-To-Target-URI", F.col("refers_to.url")),
        line("WARC-Refers-To-Date", F.col("refers_to.date")), line("Content-Type", F.col("content_type")),
        line("Content-Length", F.octet_length(block).cast("string")), F.lit("\r\n"))
    # The text writer puts a string's bytes out unchanged, so binary blocks survive the cast.
    (records.select(F.concat(header.cast("binary"), block).cast("string").alias("value")).write
     .option("lineSep", "\r\n\r\n").option("compression", "gzip").option("zlib.compress.level", "BEST_SPEED")
     .option("maxRecordsPerFile", RECORDS_PER_FILE).text(path))


def warc_records(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields (lower-case names) and block of each record of a WARC file."""
    content, at = _unpacked(content), 0
    while at < len(content):
        end = content.index(b"\r\n\r\n", at)
        version, *lines = content[at:end].decode("utf-8", "replace").split("\r\n")
        if not version.startswith("WARC/"):
            raise ValueError(f"no WARC record at byte {at}: {version[:80]!r}")
        fields = {name.strip().lower(): value.strip() for name, _, value in (x.partition(":") for x in lines)}
        size = int(fields["content-length"])
        yield fields, content[end + 4:end + 4 + size]
        at = end + 4 + size + 4


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Records of all WARC files below ``path``: ``url``, ``type``, ``refers_to_url``, payload facts and ``block``.

    ``payload_bytes`` counts the bytes held, or for a revisit those that its
    HTTP header states; ``payload_digest`` is computed from held payloads and
    taken from the header of revisits.
    """
    ship_package(spark)
    schema = "url string, type string, refers_to_url string, payload_bytes long, payload_digest string, block binary"

    def parse(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for content in frame["content"]:
                rows = []
                for fields, block in warc_records(content):
                    head, mark, payload = block.partition(b"\r\n\r\n") if block.startswith(b"HTTP/") else (b"", b"", block)
                    size, digest = len(payload), payload_digest(payload)
                    if fields["warc-type"] == "revisit":
                        stated = [x.split(b":")[1] for x in head.lower().split(b"\r\n") if x.startswith(b"content-length:")]
                        size, digest = int(stated[0]) if stated else None, fields["warc-payload-digest"].removeprefix("sha1:")
                    rows.append((fields.get("warc-target-uri"), fields["warc-type"], fields.get("warc-refers-to-target-uri"),
                                 size, digest, block))
                yield pd.DataFrame(rows, columns=[c.split()[0] for c in schema.split(", ")])

    return spark.read.format("binaryFile").load(path).select("content").mapInPandas(parse, schema)
