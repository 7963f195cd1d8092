"""WARC archives: writing pages as records, and reading them back from their segments.

A page whose payload equals that of a page with a smaller id becomes a revisit
record, which names that page and stores no payload. Every other page becomes a
response record with a chunked HTTP body. Bodies longer than a segment go on in
continuation records. The reader parses all records on their own, so the
segments of one body may lie in different files: it groups them by the id of
their first record, orders them by segment number, checks the total length, and
then decodes the chunks.

Spark's text writer puts the records into compressed files, so the folder may be on any
storage that Spark writes to, and lost tasks leave nothing behind. A file holds
at most ``RECORDS_PER_FILE`` segments, which bounds what one task reads at once.

Rows: a null payload is an empty one. Rows that repeat an id and a payload are
all responses if no smaller id has that payload. A page without an id revisits
an equal page with one, and is a response otherwise. Other columns are ignored.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.words import blocks

SEGMENT_BYTES = 1 << 16
RECORDS_PER_FILE = 500
CHUNK_BYTES = 8192
DATE = "2026-01-01T00:00:00Z"

PAGE = (
    "page_id long, url string, record_type string, refers_to long, payload_digest string, payload_bytes long, payload binary"
)
_SEGMENT = (
    "page_id long, url string, record_type string, refers_to long, payload_digest string, payload_bytes long, "
    "origin string, segment int, total long, body binary"
)


def digest(payload: bytes) -> str:
    """A payload's SHA-1 in upper-case base32."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def chunked(payload: bytes) -> bytes:
    """``payload`` in HTTP chunks, with the closing empty one."""
    parts = (payload[i : i + CHUNK_BYTES] for i in range(0, len(payload), CHUNK_BYTES))
    return b"".join(b"%x\r\n%s\r\n" % (len(p), p) for p in parts) + b"0\r\n\r\n"


def unchunked(body: bytes) -> bytes:
    """The payload of a chunked HTTP body; chunk extensions and trailers are passed over."""
    parts, at = [], 0
    while True:
        end = body.index(b"\r\n", at)
        length = int(body[at:end].partition(b";")[0], 16)
        if length == 0:
            return b"".join(parts)
        at = end + 2 + length
        if body[at : at + 2] != b"\r\n":
            raise ValueError("an HTTP chunk doesn't end where its length says")
        parts.append(body[end + 2 : at])
        at += 2


def _record(headers: dict[str, object], block: bytes) -> bytes:
    """One record up to its last line break, which the writer adds."""
    lines = "".join(f"{k}: {v}\r\n" for k, v in {**headers, "Content-Length": len(block)}.items() if v is not None)
    return b"WARC/1.1\r\n%s\r\n%s\r\n" % (lines.encode(), block)


def _records(segment_bytes: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, "html", 1 << 20):
            made = []
            for row in batch.to_pylist():
                payload = (row["html"] or "").encode()
                named = uuid.uuid4().urn
                common = {
                    "WARC-Record-ID": f"<{named}>", "WARC-Date": DATE, "WARC-Page-ID": row["page_id"],
                    "WARC-Target-URI": None if row["url"] is None else quote(row["url"], safe="%/:?#[]@!$&'()*+,;=-._~"),
                    "WARC-Payload-Digest": f"sha1:{digest(payload)}", "Content-Type": "application/http; msgtype=response",
                }
                if row["refers_to"] is not None:
                    http = b"HTTP/1.1 200 OK\r\nContent-Length: %d\r\n\r\n" % len(payload)
                    profile = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
                    made.append(_record(
                        {"WARC-Type": "revisit", "WARC-Profile": profile, "WARC-Refers-To-Page-ID": row["refers_to"], **common}, http,
                    ))
                    continue
                block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n" + chunked(payload)
                parts = [block[i : i + segment_bytes] for i in range(0, len(block), segment_bytes)]
                first = {"WARC-Segment-Number": 1} if len(parts) > 1 else {}
                made.append(_record({"WARC-Type": "response", **common, **first}, parts[0]))
                for k, part in enumerate(parts[1:], 2):
                    made.append(_record({
                        "WARC-Type": "continuation", "WARC-Record-ID": f"<{uuid.uuid4().urn}>", "WARC-Date": DATE,
                        "WARC-Segment-Origin-ID": f"<{named}>", "WARC-Segment-Number": k,
                        "WARC-Segment-Total-Length": len(block) if k == len(parts) else None,
                    }, part))
            yield pa.RecordBatch.from_arrays([pa.array(made, pa.binary())], ["record"])

    return run


def write_archives(
    pages: DataFrame, folder: str, least_revisit_bytes: int = 0, segment_bytes: int = SEGMENT_BYTES
) -> None:
    """Write ``pages`` (``page_id``, ``url``, ``html``) as WARC files into the new folder ``folder``.

    Payloads of fewer than ``least_revisit_bytes`` bytes are always stored.
    """
    rows = pages.select(F.col("page_id").cast("long"), "url", F.coalesce("html", F.lit("")).alias("html"))
    keyed = rows.withColumn("print", F.sha1(F.col("html").cast("binary")))
    firsts = (
        keyed.where(F.octet_length("html") >= least_revisit_bytes).groupBy("print")
        .agg(F.min("page_id").alias("first"), F.count("print").alias("n")).where("n > 1 and first is not null").drop("n")
    )
    known = keyed.join(firsts, "print", "left").select(
        "page_id", "url", "html", F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first")).alias("refers_to")
    )
    (
        known.mapInArrow(_records(segment_bytes), "record binary").select(F.col("record").cast("string").alias("value"))
        .write.option("compression", "gzip").option("lineSep", "\r\n").option("maxRecordsPerFile", RECORDS_PER_FILE).text(folder)
    )


def parse_records(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers, with their names in lower case, and block of each record of an archive file."""
    at = 0
    while at < len(data):
        if not data.startswith(b"WARC/", at):
            raise ValueError(f"no record starts at byte {at}")
        end = data.index(b"\r\n\r\n", at)
        lines = data[at:end].decode().split("\r\n")[1:]
        headers = {k.lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
        start, at = end + 4, end + 4 + int(headers["content-length"])
        if data[at : at + 4] != b"\r\n\r\n":
            raise ValueError(f"a record doesn't end at byte {at}, where its length says")
        yield headers, data[start:at]
        at += 4


def _segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    number = lambda x: None if x is None else int(x)
    schema = pa.schema([
        ("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
        ("payload_digest", pa.string()), ("payload_bytes", pa.int64()), ("origin", pa.string()), ("segment", pa.int32()),
        ("total", pa.int64()), ("body", pa.binary()),
    ])
    for batch in batches:
        for content in batch["content"]:
            rows = []
            for h, block in parse_records(gzip.decompress(content.as_py())):
                kind, length = h["warc-type"], None
                if kind == "revisit":
                    http = dict(line.lower().split(b": ", 1) for line in block.split(b"\r\n") if b": " in line)
                    length, block = int(http[b"content-length"]), None
                rows.append((
                    number(h.get("warc-page-id")), h.get("warc-target-uri"), kind, number(h.get("warc-refers-to-page-id")),
                    h.get("warc-payload-digest", "").removeprefix("sha1:") or None, length,
                    h.get("warc-segment-origin-id", h["warc-record-id"]), number(h.get("warc-segment-number")),
                    number(h.get("warc-segment-total-length")), block,
                ))
            for k in range(0, len(rows), 100):
                yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r)) for r in rows[k : k + 100]], schema)


def _decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        payloads = []
        for total, body in zip(batch["total"].to_pylist(), batch["body"].to_pylist()):
            if total is not None and total != len(body):
                raise ValueError(f"segments hold {len(body)} bytes of {total}")
            head, _, rest = (body or b"").partition(b"\r\n\r\n")
            payloads.append(None if body is None else unchunked(rest) if b"\r\ntransfer-encoding: chunked" in head.lower() else rest)
        sizes = [n if p is None else len(p) for n, p in zip(batch["payload_bytes"].to_pylist(), payloads)]
        names = ["page_id", "url", "record_type", "refers_to", "payload_digest"]
        yield pa.RecordBatch.from_arrays(
            [*(batch[n] for n in names), pa.array(sizes, pa.int64()), pa.array(payloads, pa.binary())],
            [*names, "payload_bytes", "payload"],
        )


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """One row per page of the archives in ``folder``, its payload whole; a revisit has none but states its length."""
    files = spark.read.format("binaryFile").load(folder).select("content")
    segments = files.mapInArrow(_segments, _SEGMENT)
    single = segments.where("segment is null").drop("origin", "segment")
    parts = F.sort_array(F.collect_list(F.struct("segment", "body")))
    first = [F.max(c).alias(c) for c in ("page_id", "url", "refers_to", "payload_digest", "payload_bytes", "total")]
    joined = (
        segments.where("segment is not null").groupBy("origin").agg(*first, parts.alias("parts"), F.max("segment").alias("last"))
        .withColumns({
            "record_type": F.lit("response"),
            "total": F.when(F.col("last") == F.size("parts"), F.coalesce("total", F.lit(-1))).otherwise(-1),
            "body": F.aggregate("parts", F.lit(b""), lambda all, part: F.concat(all, part["body"])),
        })
        .select(single.columns)
    )
    return single.unionByName(joined).mapInArrow(_decoded, PAGE)
