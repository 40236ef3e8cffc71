"""Web archives: writing pages as WARC records and assembling captures from them.

Every capture is three records: the request, the response (or a revisit that
points to an equal payload) and the metadata. Request and metadata name the
response in ``WARC-Concurrent-To``. Reading joins the three through that
identifier and gives one nested row per capture.

Records are composed by SQL functions and written by Spark's text writer, which
keeps any bytes as they are; files are compressed as a whole.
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

from deskhouse.session import new_workspace

BREAK = "\r\n"
#: Captures of a file, at most.
CAPTURES_PER_FILE = 10_000
DATE = "2025-07-01T00:00:00Z"

RECORDS = ("record_type string, record_id string, concurrent_to string, refers_to_id string, target_uri string, "
           "payload_bytes long, payload_digest string, payload binary")


def base32_sha1(payload: Column) -> Column:
    """Upper-case base32 of the SHA-1 of a string or binary column, five bytes at a time."""
    digest = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(digest, at, 10), 16, 32), 8, "0") for at in (1, 11, 21, 31)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _record(kind: str, record_id: Column, fields: list[tuple[str, Column]], body: Column) -> Column:
    """A record without its closing blank lines. Fields that are null are left out."""
    lines = [F.lit(f"WARC/1.1{BREAK}WARC-Type: {kind}{BREAK}WARC-Date: {DATE}"),
             F.concat(F.lit("WARC-Record-ID: <"), record_id, F.lit(">")),
             *(F.concat(F.lit(f"{name}: "), value) for name, value in fields),
             F.concat(F.lit("Content-Length: "), F.octet_length(body).cast("string"))]
    return F.concat(F.concat_ws(BREAK, *lines), F.lit(2 * BREAK), body)


def choose_revisits(pages: DataFrame, least_bytes: int) -> DataFrame:
    """Add ``original`` (page_id and url) to pages whose payload of ``least_bytes`` or more has an equal with a larger id.

    Only digests and ids are grouped. The few digests that occur more than once
    then join the pages; Spark copies them to all tasks if they are small and
    splits hot digests otherwise.
    """
    large = pages.filter(F.octet_length("html") >= least_bytes).select("digest", F.struct("page_id", "url").alias("page"))
    repeated = large.groupBy("digest").agg(F.max("page").alias("last"), F.min("page").alias("first")) \
        .filter(~F.col("last").eqNullSafe(F.col("first"))).select("digest", "last")
    path = new_workspace(pages.sparkSession, "repeated-payloads")
    repeated.write.parquet(path)
    is_last = F.col("last").eqNullSafe(F.struct("page_id", "url")) | (F.octet_length("html") < least_bytes)
    return pages.join(pages.sparkSession.read.parquet(path), "digest", "left") \
        .withColumn("original", F.when(~is_last, F.col("last"))).drop("last")


def write_archive(pages: DataFrame, path: str, least_bytes: int = 0) -> None:
    """Write one capture per row of ``page_id``, ``url`` and ``html`` to WARC files below ``path``.

    A null html is an empty payload, a null url an empty one. Of equal payloads
    of at least ``least_bytes`` bytes the page with the largest id (then url,
    nulls lowest) is the response and the others revisit it. Exact repeats of a
    row stay captures of their own with the same identifier. Other columns are
    ignored; an empty table gives no records.
    """
    url = F.regexp_replace(F.coalesce("url", F.lit("")), r"\s", "%20")
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), url.alias("url"),
                        F.coalesce("html", F.lit("")).alias("html"))
    rows = choose_revisits(rows.withColumn("digest", base32_sha1(F.col("html"))), least_bytes)
    identify = lambda page, address: F.concat(F.lit("urn:page:"), F.coalesce(page.cast("string"), F.lit("")), F.lit(":"),
                                              F.md5(address), F.lit(":"), F.col("digest"))
    own, original = identify(F.col("page_id"), F.col("url")), F.col("original")
    angled = lambda value: F.concat(F.lit("<"), value, F.lit(">"))
    target = ("WARC-Target-URI", F.col("url"))
    concurrent = ("WARC-Concurrent-To", angled(own))
    digest = ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest")))
    head = F.lit(f"HTTP/1.1 200 OK{BREAK}Content-Type: text/html; charset=utf-8{2 * BREAK}")
    http = ("Content-Type", F.lit("application/http"))
    response = _record("response", own, [target, digest, http], F.concat(head, F.col("html")))
    revisit = _record("revisit", own, [target, digest, http, (
        "WARC-Profile", F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")), (
        "WARC-Refers-To", angled(identify(original["page_id"], original["url"])))], head)
    request = _record("request", F.concat(own, F.lit(":request")), [target, concurrent, http],
                      F.concat(F.lit("GET "), F.col("url"), F.lit(f" HTTP/1.1{2 * BREAK}")))
    length = F.concat(F.lit("payload-bytes: "), F.octet_length("html").cast("string"), F.lit(BREAK))
    metadata = _record("metadata", F.concat(own, F.lit(":metadata")),
                       [target, concurrent, ("Content-Type", F.lit("application/warc-fields"))], length)
    capture = F.concat_ws(2 * BREAK, request, F.when(original.isNull(), response).otherwise(revisit), metadata)
    rows.select(capture.alias("value")).write.option("lineSep", 2 * BREAK).option("compression", "gzip") \
        .option("maxRecordsPerFile", CAPTURES_PER_FILE).text(path)


def parse_warc(stream: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields (names in lower case, the version at ``""``) and block of every record."""
    while line := stream.readline():
        if not line.strip():
            continue
        fields = {"": line.decode("utf-8", "replace").strip()}
        while (line := stream.readline()).strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            fields[name.lower()] = value.strip()
        yield fields, stream.read(int(fields.get("content-length", 0)))


def read_records(spark: SparkSession, path: str, with_payload: bool = True) -> DataFrame:
    """All records of the WARC files below ``path``.

    A response's payload is the body of its HTTP message; its length and digest
    are computed from it. A revisit has those of the payload that it refers to,
    the length from its capture's metadata. ``payload`` is null without
    ``with_payload``.
    """
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [f.split()[0] for f in RECORDS.split(", ")]
        kinds = [pa.string()] * 5 + [pa.int64(), pa.string(), pa.binary()]
        rows: list[tuple] = []
        held = 0
        for batch in batches:
            for content in batch.column(0):
                stream = io.BytesIO(content.as_buffer())
                opened = gzip.open(stream) if stream.getvalue()[:2] == b"\x1f\x8b" else stream
                for fields, block in parse_warc(io.BufferedReader(opened) if opened is not stream else stream):
                    kind, body, size = fields.get("warc-type"), None, None
                    digest = fields.get("warc-payload-digest", "").partition(":")[2] or None
                    if kind == "response":
                        body = block.partition(b"\r\n\r\n")[2]
                        size, digest = len(body), base64.b32encode(hashlib.sha1(body).digest()).decode()
                    elif kind == "metadata" and block.startswith(b"payload-bytes:"):
                        size = int(block.partition(b":")[2])
                    rows.append((kind, fields.get("warc-record-id", "").strip("<>"),
                                 fields.get("warc-concurrent-to", "").strip("<>") or None,
                                 fields.get("warc-refers-to", "").strip("<>") or None, fields.get("warc-target-uri"),
                                 size, digest, body if with_payload else None))
                    held += len(block) if with_payload else 200
                    if held > 8_000_000:
                        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)
                        rows, held = [], 0
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path)
    return files.select("content").mapInArrow(parse, RECORDS)


def assemble_captures(records: DataFrame) -> DataFrame:
    """One nested row per capture, from its records joined through their concurrent-to identifiers.

    ``capture_id`` is the identifier of the response or revisit; ``response``,
    ``request`` and ``metadata`` are null where a capture lacks the record, and
    ``copies`` counts how often the capture was written.
    """
    record = F.struct("record_type", "record_id", "refers_to_id", "target_uri", "payload_bytes", "payload_digest",
                      "payload")
    kind = F.col("record_type")
    main = kind.isin("response", "revisit")
    return records.withColumn("capture_id", F.coalesce("concurrent_to", "record_id")).groupBy("capture_id").agg(
        F.first(F.when(main, record), True).alias("response"),
        F.first(F.when(kind == "request", record), True).alias("request"),
        F.first(F.when(kind == "metadata", record), True).alias("metadata"),
        F.count(F.when(main, 1)).alias("copies"))


def archived_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Archive the page table, read the archive back and describe the capture of every page."""
    path = new_workspace(spark, "archive")
    write_archive(spark.read.parquet(f"{source_dir}/pages.parquet"), path)
    captures = assemble_captures(read_records(spark, path, with_payload=False))
    page_of = lambda identifier: F.nullif(F.split_part(identifier, F.lit(":"), F.lit(3)), F.lit("")).cast("long")
    return captures.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select(
        page_of(F.col("capture_id")).alias("page_id"),
        F.coalesce("response.payload_bytes", "metadata.payload_bytes").alias("payload_bytes"),
        F.col("response.payload_digest").alias("payload_digest"), F.col("response.record_type").alias("record_type"),
        page_of(F.col("response.refers_to_id")).alias("refers_to"))
