"""Web archives: write captures as WARC records and assemble them again.

A capture is written as three records: the request, the response (or a revisit
of an earlier payload) and metadata. Requests and metadata name the capture they
belong to in ``WARC-Concurrent-To``, which is what the reader joins on.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from goalline.llm import bloom
from goalline.llm.storage import stored

VERSION, BREAK = "WARC/1.1", "\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD = ("record_id string, type string, concurrent_to string, refers_to string, uri string, date string, "
          "http_head string, payload_digest string, payload_bytes long, payload binary")
FLUSH_BYTES = 4 << 20


def payload_digest(payload: Column) -> Column:
    """SHA-1 in upper-case base32: eight groups of five hexadecimal digits make four characters each."""
    groups = [F.lpad(F.conv(F.substring(F.sha1(payload), 1 + 5 * k, 5), 16, 32), 4, "0") for k in range(8)]
    return F.translate(F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _record_id(kind: str, capture: Column) -> Column:
    digest = F.md5(F.concat(F.lit(f"{kind}:"), capture.cast("string")))
    parts = [F.substring(digest, start, size) for start, size in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]
    return F.concat(F.lit("<urn:uuid:"), F.concat_ws("-", *parts), F.lit(">"))


def _record(kind: Column, headers: dict[str, Column], content: Column) -> Column:
    """A record without the two line breaks that end it; headers with a null value are left out."""
    lines = [F.concat(F.lit(f"{name}: "), value) for name, value in headers.items()]
    return F.concat_ws(BREAK, F.lit(VERSION), F.concat(F.lit("WARC-Type: "), kind), *lines,
                       F.concat(F.lit("Content-Length: "), F.octet_length(content).cast("string")), F.lit(""), content)


def find_revisits(captures: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Captures (capture_id, refers_to) whose payload also occurs under a larger capture id.

    Payloads shorter than ``least_bytes`` are always written in full.
    """
    payload = F.coalesce(F.col("payload").cast("binary"), F.lit(b""))
    digests = stored(captures.where(F.length(payload) >= least_bytes)
                     .select("capture_id", F.sha1(payload).alias("digest")), "payload-digests")
    groups = stored(digests.groupBy("digest").agg(F.max("capture_id").alias("refers_to"), F.count(F.lit(1)).alias("n"))
                    .where("n > 1").select("digest", "refers_to"), "payload-groups")
    return stored(digests.join(groups, "digest").where("capture_id < refers_to")
                  .select("capture_id", "refers_to"), "revisits")


def write_archive(captures: DataFrame, folder: str, least_revisit_bytes: int = 0, captures_per_file: int = 5000) -> None:
    """Write captures (capture_id, url, captured_at, payload) as gzipped WARC files into a new folder.

    Capture ids are unique. A null payload is empty; a null url leaves its header
    out. Only captures that may be revisits are shuffled, not all payloads.
    """
    rows = captures.select("capture_id", "url", "captured_at", "payload")
    revisits = find_revisits(rows, least_revisit_bytes)
    marked = bloom.mark(rows, bloom.build(revisits, "capture_id"), "capture_id", "maybe")
    whole = marked.where("NOT maybe").withColumn("refers_to", F.lit(None).cast(rows.schema["capture_id"].dataType))
    rows = whole.drop("maybe").unionByName(marked.where("maybe").drop("maybe").join(revisits, "capture_id", "left"))

    uri = F.regexp_replace("url", r"[\r\n]+", "%0A")
    date = F.date_format("captured_at", "yyyy-MM-dd'T'HH:mm:ss'Z'")
    payload = F.coalesce(F.col("payload").cast("string"), F.lit(""))  # bytes stay as they are
    main, again = _record_id("capture", F.col("capture_id")), F.col("refers_to").isNotNull()
    common = {"WARC-Target-URI": uri, "WARC-Date": date}
    host = F.coalesce(F.regexp_extract(uri, r"://([^/?#]*)", 1), F.lit(""))
    path = F.coalesce(F.regexp_extract(uri, r"://[^/?#]*([^#]*)", 1), F.lit(""))
    asked = F.concat(F.lit("GET "), F.when(path.startswith("/"), path).otherwise(F.concat(F.lit("/"), path)),
                     F.lit(f" HTTP/1.1{BREAK}Host: "), host, F.lit(BREAK * 2))
    head = F.concat(F.lit(f"HTTP/1.1 200 OK{BREAK}Content-Type: text/html; charset=utf-8{BREAK}Content-Length: "),
                    F.octet_length(payload).cast("string"), F.lit(BREAK * 2))
    records = F.concat_ws(
        BREAK * 2,
        _record(F.lit("request"), {"WARC-Record-ID": _record_id("request", F.col("capture_id")),
                                   "WARC-Concurrent-To": main, **common,
                                   "Content-Type": F.lit("application/http;msgtype=request")}, asked),
        _record(F.when(again, "revisit").otherwise("response"),
                {"WARC-Record-ID": main, **common,
                 "WARC-Payload-Digest": F.concat(F.lit("sha1:"), payload_digest(payload)),
                 "WARC-Profile": F.when(again, REVISIT_PROFILE),
                 "WARC-Refers-To": F.when(again, _record_id("capture", F.col("refers_to"))),
                 "Content-Type": F.lit("application/http;msgtype=response")},
                F.when(again, head).otherwise(F.concat(head, payload))),
        _record(F.lit("metadata"), {"WARC-Record-ID": _record_id("metadata", F.col("capture_id")),
                                    "WARC-Concurrent-To": main, **common,
                                    "Content-Type": F.lit("application/warc-fields")},
                F.concat(F.lit("captureId: "), F.col("capture_id").cast("string"), F.lit(BREAK))))
    # Every record ends with two line breaks, which the text writer puts between and behind rows.
    rows.select(records.alias("value")).write.option("lineSep", BREAK * 2).option("compression", "gzip") \
        .option("maxRecordsPerFile", captures_per_file).text(folder)


def parse_records(stream: io.BufferedIOBase) -> Iterator[dict]:
    """Records of one uncompressed WARC stream; a damaged record raises ValueError."""
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not a WARC record: {line[:60]!r}")
        headers = {}
        while (line := stream.readline()).strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            headers[name.strip().lower()] = value.strip()
        length = int(headers.get("content-length", -1))
        content = stream.read(max(length, 0))
        if len(content) != length:
            raise ValueError(f"record {headers.get('warc-record-id')} is cut short")
        kind, head, payload, size = headers.get("warc-type"), None, content, len(content)
        digest = headers.get("warc-payload-digest", "").removeprefix("sha1:") or None
        if headers.get("content-type", "").startswith("application/http"):
            first, _, payload = content.partition(b"\r\n\r\n")
            head, size = first.decode("utf-8", "replace"), len(payload)
        if kind == "revisit":  # the payload is elsewhere; its headers tell the size
            named = dict(x.lower().split(":", 1) for x in (head or "").splitlines() if ":" in x)
            size, payload = int(named.get("content-length", 0)), None
        elif kind == "response":
            digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        yield {"record_id": headers.get("warc-record-id"), "type": kind, "concurrent_to": headers.get("warc-concurrent-to"),
               "refers_to": headers.get("warc-refers-to"), "uri": headers.get("warc-target-uri"),
               "date": headers.get("warc-date"), "http_head": head, "payload_digest": digest, "payload_bytes": size,
               "payload": payload}


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """All records of the WARC files in a folder, gzipped or not.

    A task holds one file at a time, so files should stay well below its memory.
    The digest of a response is computed from the payload that was read.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([(f.split()[0], {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}[f.split()[1]])
                            for f in RECORD.split(", ")])
        for batch in batches:
            for content in batch.column(0):
                raw = io.BytesIO(content.as_buffer())
                stream = io.BufferedReader(gzip.GzipFile(fileobj=raw)) if raw.read(2) == b"\x1f\x8b" else raw
                raw.seek(0)
                rows, size = [], 0
                for record in parse_records(stream):
                    rows.append(record)
                    size += len(record["payload"] or b"")
                    if size > FLUSH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    files = spark.read.format("binaryFile").load(folder).select("content")
    return files.mapInArrow(run, RECORD)


def assemble_captures(records: DataFrame) -> DataFrame:
    """One row per response or revisit with its request and its metadata nested in it.

    Records are matched by ``WARC-Concurrent-To``. A capture without a request or
    metadata has null there; of several requests the smallest record id counts,
    of several metadata records all are kept.
    """
    captures = records.where("type IN ('response', 'revisit')").drop("concurrent_to")
    others = records.where("type IN ('request', 'metadata') AND concurrent_to IS NOT NULL")
    request = F.when(F.col("type") == "request", F.struct("record_id", "uri", "date", "http_head"))
    text = F.when(F.col("type") == "metadata", F.col("payload").cast("string"))
    attached = others.groupBy(F.col("concurrent_to").alias("record_id")).agg(
        F.min(request).alias("request"), F.sort_array(F.collect_list(text)).alias("metadata"))
    return captures.join(attached, "record_id", "left")
