"""Web pages as WARC records: archives written and read by Spark, long records in segments.

A response's HTTP body is sent in chunks, as servers do, and a record above a size limit is
continued in further records. Reading groups these by the record they continue, puts them in order
and takes the chunk framing off. Pages that repeat another's content become short revisit records.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Content shorter than this is always stored again: a revisit record would save nothing.
LEAST_REVISIT_BYTES = 1000
#: Bytes of a record's block, beyond which a continuation record follows.
SEGMENT_BYTES = 32_768
#: Bytes of one chunk of an HTTP body.
CHUNK_BYTES = 8_192
#: Records of one archive file, which a task reads as a whole.
RECORDS_PER_FILE = 4_000

HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_RECORDS = pa.schema([("record_id", pa.string()), ("type", pa.string()), ("url", pa.string()), ("refers_to", pa.string()), ("digest", pa.string()),
                      ("origin", pa.string()), ("segment", pa.int32()), ("total", pa.int64()), ("block", pa.binary())])


def chunked(body: bytes, size: int = CHUNK_BYTES) -> bytes:
    """`body` in HTTP/1.1 chunked transfer framing."""
    return b"".join(b"%x\r\n%b\r\n" % (len(part := body[k:k + size]), part) for k in range(0, len(body), size)) + b"0\r\n\r\n"


def unchunked(data: bytes) -> bytes | None:
    """The body within chunked framing; None if the framing is broken or incomplete."""
    parts, at = [], 0
    while (end := data.find(b"\r\n", at)) >= 0:
        try:
            size = int(data[at:end].split(b";")[0], 16)
        except ValueError:
            return None
        if not size:
            return b"".join(parts)
        at = end + 2 + size
        if data[at:at + 2] != b"\r\n":
            return None
        parts.append(data[end + 2:at])
        at += 2
    return None


def _record(fields: dict[str, object], block: bytes) -> bytes:
    lines = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
    return f"WARC/1.1\r\n{lines}Content-Length: {len(block)}\r\n\r\n".encode() + block


def _uri(url: str | None) -> str | None:
    """A URL that fits on a header line: blanks and control characters are percent-encoded."""
    return url and "".join(c if c > " " and c != "\x7f" else "".join(f"%{b:02X}" for b in c.encode()) for c in url)


def _written(date: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            records = []
            for row in batch.to_pylist():
                fields = {"WARC-Type": "response", "WARC-Record-ID": f"<{row['record_id']}>", "WARC-Date": date, "WARC-Target-URI": _uri(row["url"]),
                          "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(row["digest"])).decode()}
                if row["refers_to"]:
                    records.append(_record(fields | {"WARC-Type": "revisit", "WARC-Profile": IDENTICAL, "WARC-Refers-To": f"<{row['refers_to']}>"}, b""))
                    continue
                block = HTTP_HEAD + chunked(row["payload"])
                fields["Content-Type"] = "application/http; msgtype=response"
                parts = [block[k:k + SEGMENT_BYTES] for k in range(0, len(block), SEGMENT_BYTES)]
                for k, part in enumerate(parts, 1):
                    if len(parts) > 1:
                        fields["WARC-Segment-Number"] = k
                    if k > 1:
                        fields = {"WARC-Type": "continuation", "WARC-Record-ID": f"<{row['record_id']}:{k}>", "WARC-Date": date,
                                  "WARC-Segment-Origin-ID": f"<{row['record_id']}>", "WARC-Segment-Number": k}
                        if k == len(parts):
                            fields["WARC-Segment-Total-Length"] = len(block)
                    records.append(_record(fields, part))
            yield pa.RecordBatch.from_arrays([pa.array(records, pa.binary())], ["record"])
    return run


def write_archive(pages: DataFrame, path: str) -> None:
    """Writes a WARC record for each row of `pages` (page_id, url, html) to gzip files in a new folder.

    The payload is the html's bytes; a null html is an empty page, a null url is left out. Of pages
    with the same payload of at least LEAST_REVISIT_BYTES, the one with the largest page_id is
    stored, and the others refer to it. Rows that repeat both page_id and html are one page; one
    with a null page_id is stored under its content alone. Other columns are ignored.
    """
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    rows = (pages.select("page_id", F.col("url").cast("string").alias("url"), payload.alias("payload"))
            .withColumn("digest", F.sha1("payload")))
    if not rows.groupBy("page_id", "digest").count().where("count > 1").isEmpty():  # else whole pages needn't be shuffled for it
        rows = rows.dropDuplicates(["page_id", "digest"])
    kept = (pages.select("page_id", payload.alias("payload")).where(F.length("payload") >= LEAST_REVISIT_BYTES)
            .groupBy(F.sha1("payload").alias("digest")).agg(F.max("page_id").alias("kept"), F.count("*").alias("n"))
            .where("n > 1").select("digest", "kept"))
    name = lambda page: F.concat(F.lit("urn:page:"), F.coalesce(page.cast("string"), F.lit("")), F.lit(":"), F.col("digest"))
    repeats = ~F.col("page_id").eqNullSafe(F.col("kept")) & F.col("kept").isNotNull()
    (rows.join(kept, "digest", "left")
     .select(name(F.col("page_id")).alias("record_id"), "url", "digest", F.when(repeats, name(F.col("kept"))).alias("refers_to"),
             F.when(~repeats, F.col("payload")).alias("payload"))
     .mapInArrow(_written(datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")), "record binary")
     .select(F.col("record").cast("string"))  # bytes as they are: the text writer adds only the end of a record
     .write.option("lineSep", "\r\n\r\n").option("maxRecordsPerFile", RECORDS_PER_FILE).text(path, compression="gzip"))


def records_of(content: bytes) -> Iterator[dict]:
    """The records of one archive file."""
    at = 0
    while (end := content.find(b"\r\n\r\n", at)) >= 0:
        head = content[at:end].decode("utf-8", "replace").split("\r\n")
        fields = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in head[1:])}
        if not head[0].startswith("WARC/") or "content-length" not in fields:
            raise ValueError(f"no WARC record at byte {at}")
        start, bare = end + 4, lambda k: fields[k].strip("<>") if k in fields else None
        at = start + int(fields["content-length"]) + 4
        yield {"record_id": bare("warc-record-id"), "type": fields["warc-type"], "url": fields.get("warc-target-uri"), "refers_to": bare("warc-refers-to"),
               "digest": fields.get("warc-payload-digest"), "origin": bare("warc-segment-origin-id"),
               "segment": int(fields.get("warc-segment-number", 0)), "total": int(fields.get("warc-segment-total-length", -1)), "block": content[start:at - 4]}


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for content in batch.column("content"):
            rows, held = [], 0
            for row in records_of(gzip.decompress(content.as_buffer())):
                rows.append(row)
                held += len(row["block"])
                if held > 8_000_000:
                    yield pa.RecordBatch.from_pylist(rows, _RECORDS)
                    rows, held = [], 0
            yield pa.RecordBatch.from_pylist(rows, _RECORDS)


def _decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        payloads, digests, intact = [], [], []
        for row in batch.select(["blocks", "segments", "total", "digest"]).to_pylist():
            block = b"".join(row["blocks"])
            whole = row["segments"] in ([0], list(range(1, len(row["segments"]) + 1))) and row["total"] in (-1, len(block))
            head, _, body = block.partition(b"\r\n\r\n")
            if whole and b"transfer-encoding: chunked" in head.lower():
                body = unchunked(body)
            digest = hashlib.sha1(body).digest() if whole and body is not None else None
            payloads.append(body if digest else None)
            digests.append(digest and digest.hex())
            intact.append(bool(digest) and row["digest"] in (None, "sha1:" + base64.b32encode(digest).decode()))
        yield pa.RecordBatch.from_arrays(
            [batch.column("record_id"), batch.column("url"), pa.array(payloads, pa.binary()), pa.array(digests, pa.string()), pa.array(intact)],
            ["record_id", "url", "payload", "payload_digest", "intact"])


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """(record_id, url, record_type, refers_to, payload, payload_bytes, payload_digest, intact), one row per page.

    payload_bytes and payload_digest (hexadecimal SHA-1) are those of the whole payload, also for a
    revisit, whose own payload is null. intact is false where segments are missing, lengths or
    framing don't add up, or the payload doesn't match its stated digest.
    """
    records = spark.read.format("binaryFile").load(path).select("content").mapInArrow(
        _read, "record_id string, type string, url string, refers_to string, digest string, origin string, segment int, total long, block binary")
    # The first segment names its own record; later ones name the record they continue.
    single = records.where("type = 'response' AND segment = 0").select(
        "record_id", "url", "digest", "total", F.array("block").alias("blocks"), F.array("segment").alias("segments"))
    parts = F.array_sort(F.collect_list(F.struct("segment", "block")))
    joined = (records.where("segment > 0").groupBy(F.coalesce("origin", "record_id").alias("record_id"))
              .agg(F.max("url").alias("url"), F.max("digest").alias("digest"), F.max("total").alias("total"), parts.alias("parts"))
              .select("record_id", "url", "digest", "total", F.col("parts.block").alias("blocks"), F.col("parts.segment").alias("segments")))
    responses = single.union(joined).mapInArrow(
        _decoded, "record_id string, url string, payload binary, payload_digest string, intact boolean")
    sizes = responses.select(F.col("record_id").alias("refers_to"), F.length("payload").cast("long").alias("payload_bytes"), "payload_digest", "intact")
    revisits = records.where("type = 'revisit'").select("record_id", "url", "refers_to").join(sizes, "refers_to", "left")
    return (responses.select("record_id", "url", F.lit("response").alias("record_type"), F.lit(None).cast("string").alias("refers_to"), "payload",
                             F.length("payload").cast("long").alias("payload_bytes"), "payload_digest", "intact")
            .union(revisits.select("record_id", "url", F.lit("revisit"), "refers_to", F.lit(None).cast("binary"), "payload_bytes", "payload_digest",
                                   F.coalesce("intact", F.lit(False)))))
