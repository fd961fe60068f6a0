"""Write pages to WARC archives and read such archives back, segments included.

A record whose block is longer than a segment is cut: the first part keeps the record's
type, the others are continuation records that name its id as their origin and carry a
segment number, the last also the total length. The reader groups the parts by origin,
orders them by number, checks the total length, and removes the HTTP header and the
framing of chunked transfer.

Pages with equal payloads are stored once; the others become revisit records that refer
to the stored one. Archives are ordinary files of a Spark write, so they can lie in any
store. Whole records are decoded where they are read; only cut ones are shuffled.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm.text import read_table
from starforge.session import materialize, shared_path

URN = "urn:page:"
BREAK = b"\r\n\r\n"
PARSED = ("record string, kind string, refers_to string, number int, total long, "
          "payload_bytes long, payload_digest string, part binary")


def digest(payload: bytes) -> str:
    """SHA-1 in upper-case base 32, as WARC headers state it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def chunked(payload: bytes, size: int) -> bytes:
    """The payload in chunked transfer framing."""
    parts = (payload[i:i + size] for i in range(0, len(payload), size))
    return b"".join(b"%x\r\n%b\r\n" % (len(p), p) for p in parts) + b"0\r\n\r\n"


def http_payload(block: bytes) -> bytes:
    """The body of an HTTP response, without its header and chunked transfer framing."""
    header, _, body = block.partition(BREAK)
    if not re.search(rb"(?im)^transfer-encoding:.*\bchunked\b", header):
        return body
    parts, at = [], 0
    while True:
        stop = body.index(b"\r\n", at)
        size = int(body[at:stop].split(b";")[0], 16)
        if not size:
            return b"".join(parts)
        parts.append(body[stop + 2:stop + 2 + size])
        at = stop + 2 + size + 2


def records(page_id: str, url: str | None, payload: bytes, original: str | None,
            segment_bytes: int, chunk_bytes: int) -> Iterator[bytes]:
    """The WARC records of one page, each without the line breaks that end it."""
    name = f"<{URN}{page_id}>"
    fields = {"WARC-Type": "response", "WARC-Record-ID": name,
              "WARC-Target-URI": re.sub(r"\s", lambda m: f"%{ord(m[0]):02X}", url or "about:blank"),
              "WARC-Date": "1970-01-01T00:00:00Z", "WARC-Payload-Digest": f"sha1:{digest(payload)}",
              "Content-Type": "application/http; msgtype=response"}
    if original is not None:
        fields |= {"WARC-Type": "revisit", "WARC-Refers-To": f"<{URN}{original}>"}
        block = b"HTTP/1.1 200 OK\r\nContent-Length: %d" % len(payload) + BREAK
    else:
        block = b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked" + BREAK + chunked(payload, chunk_bytes)
    parts = [block[i:i + segment_bytes] for i in range(0, len(block), segment_bytes)]
    for number, part in enumerate(parts, 1):
        if number > 1:
            fields = {"WARC-Type": "continuation", "WARC-Record-ID": f"<{URN}{page_id}:{number}>",
                      "WARC-Date": fields["WARC-Date"], "WARC-Segment-Origin-ID": name}
        if len(parts) > 1:
            fields["WARC-Segment-Number"] = str(number)
        if number == len(parts) > 1:
            fields["WARC-Segment-Total-Length"] = str(len(block))
        fields["Content-Length"] = str(len(part))
        head = "\r\n".join(["WARC/1.1", *(f"{k}: {v}" for k, v in fields.items())])
        yield head.encode() + BREAK + part


def write_archives(pages: DataFrame, path: str, segment_bytes: int = 32_768,
                   chunk_bytes: int = 8_192, records_per_file: int = 5_000) -> None:
    """Store ``page_id, url, html`` as gzipped WARC files in the new folder ``path``.

    A null html is an empty payload and a null url is written as ``about:blank``. Pages with
    a null id are left out, as a record is known by its id. Of
    pages with equal payloads the one with the largest id is stored. A file holds at most
    ``records_per_file`` records of at most ``segment_bytes`` and a header, so a reader
    can hold it in memory.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    keyed = pages.where("page_id IS NOT NULL").select("page_id", "url", payload.alias("payload"), F.sha1(payload).alias("key"))
    repeated = (keyed.groupBy("key").agg(F.max("page_id").alias("original"),
                                         F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"))
    # Ids are text from here on: pandas would turn whole numbers beside nulls into floats.
    marked = keyed.join(repeated, "key", "left").select(
        F.col("page_id").cast("string"), "url", "payload",
        F.nullif("original", "page_id").cast("string").alias("original"))

    def encode(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for page_id, url, html, original in frame.itertuples(index=False):
                yield pd.DataFrame({"record": list(records(
                    page_id, url, html, original, segment_bytes, chunk_bytes))})

    # A text file whose "lines" end as WARC records do is a WARC file.
    (marked.mapInPandas(encode, "record binary").select(F.col("record").cast("string"))
     .write.option("lineSep", BREAK.decode()).option("compression", "gzip")
     .option("maxRecordsPerFile", records_per_file).text(path))


def parse_archive(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields (names in lower case) and block of each record in an archive file."""
    stream = io.BufferedReader(gzip.open(io.BytesIO(data)) if data[:2] == b"\x1f\x8b"
                               else io.BytesIO(data))
    while line := stream.readline():
        if not line.strip():
            continue
        fields = {}
        while (line := stream.readline()).strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            fields[name.strip().lower()] = value.strip()
        yield fields, stream.read(int(fields.get("content-length", 0)))


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per archived page: ``page_id, payload_bytes, payload_digest, record_type,
    refers_to, payload``.

    Rows of revisit records have no payload; their size and digest are those that the
    record states. A record of which segments are missing, or whose parts do not add up to
    the stated length, has nulls for all three. A record in
    segments gives one row, however often they are stored; one in a single piece gives a row
    each time. An empty folder of archives gives no rows.
    """
    def identifier(value: str | None) -> str | None:
        return value.strip("<>").removeprefix(URN) if value else None

    def parse(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = [c.split()[0] for c in PARSED.split(", ")] + ["payload"]
        for frame in frames:
            for data in frame["content"]:
                rows = []
                for f, block in parse_archive(data):
                    number = int(f["warc-segment-number"]) if "warc-segment-number" in f else None
                    total = int(f["warc-segment-total-length"]) if number and \
                        "warc-segment-total-length" in f else None
                    name, kind = identifier(f.get("warc-record-id")), f.get("warc-type")
                    refers_to, size, sha, payload = identifier(f.get("warc-refers-to")), None, None, None
                    if kind == "revisit":
                        stated = re.search(rb"(?im)^content-length:\s*(\d+)", block)
                        size = int(stated[1]) if stated else None
                        sha = f.get("warc-payload-digest", "").removeprefix("sha1:") or None
                    elif kind == "response" and number is None:
                        payload = http_payload(block)
                        size, sha = len(payload), digest(payload)
                    elif kind == "continuation":
                        name, kind = identifier(f.get("warc-segment-origin-id")), None
                    elif kind != "response":
                        continue
                    rows.append((name, kind, refers_to, number, total, size, sha,
                                 block if number else None, payload))
                    if len(rows) == 200:
                        yield pd.DataFrame(rows, columns=columns)
                        rows = []
                yield pd.DataFrame(rows, columns=columns)

    @F.pandas_udf("payload_bytes long, payload_digest string, payload binary")
    def reassemble(parts: pd.Series, total: pd.Series) -> pd.DataFrame:
        out = []
        for segments, length in zip(parts, total, strict=True):
            block = b"".join(s["part"] for s in segments)
            whole = [s["number"] for s in segments] == list(range(1, len(segments) + 1))
            payload = http_payload(block) if whole and len(block) == length else None
            out.append((None, None, None) if payload is None else
                       (len(payload), digest(payload), payload))
        return pd.DataFrame(out, columns=["payload_bytes", "payload_digest", "payload"])

    parsed = materialize(spark.read.format("binaryFile").load(path).select("content")
                         .mapInPandas(parse, PARSED + ", payload binary"), "records")

    def finished(rows: DataFrame, source: str, kind: Column) -> DataFrame:
        at = (lambda name: F.col(f"{source}.{name}")) if source else F.col
        return rows.select(F.col("record").cast("long").alias("page_id"), at("payload_bytes"),
                           at("payload_digest"), kind.alias("record_type"),
                           F.col("refers_to").cast("long").alias("refers_to"), at("payload"))

    whole = parsed.where("number IS NULL")
    cut = (parsed.where("number IS NOT NULL").groupBy("record")
           .agg(F.sort_array(F.collect_set(F.struct("number", "part"))).alias("parts"),
                F.max("total").alias("total"), F.max("kind").alias("kind"),
                F.max("refers_to").alias("refers_to"))
           .withColumn("joined", reassemble("parts", "total")))
    return finished(whole, "", F.col("kind")).unionByName(finished(cut, "joined", F.col("kind")))


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages in the shared folder and list what the archives hold."""
    import uuid

    path = shared_path(spark, "archives", uuid.uuid4().hex)
    write_archives(read_table(spark, data_dir, "pages"), path)
    return read_archives(spark, path).drop("payload")
