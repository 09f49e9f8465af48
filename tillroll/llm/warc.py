"""Write web pages to WARC archives and read archives back, one row per capture.

A capture is a transaction of three records: the request, the response or a
revisit of equal content, and metadata. Request and metadata name the response
they belong to in ``WARC-Concurrent-To``. Reading joins them again.

Spark's text writer ends every row with a separator. As WARC records end with
two line breaks, that separator turns a table of records into an archive, on
any file system that Spark can write to.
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

from tillroll.llm.batches import in_small_batches
from tillroll.llm.storage import WorkTables

_END = "\r\n\r\n"
RECORD_SCHEMA = ("record_id string, type string, concurrent_to string, target_uri string, refers_to string, "
                 "payload_digest string, payload_bytes long, fields map<string,string>, payload string")


def sha1_base32(value: Column) -> Column:
    """The SHA-1 of a string's bytes in upper-case base32: every 5 hexadecimal digits are 4 of base32."""
    digits = F.sha1(F.encode(value, "UTF-8"))
    parts = [F.lpad(F.conv(F.substring(digits, k, 5), 16, 32), 4, "0") for k in range(1, 41, 5)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _urn(*parts: Column) -> Column:
    digest = F.md5(F.concat_ws("\n", *parts))
    pieces = [F.substring(digest, start, size) for start, size in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]
    return F.concat(F.lit("<urn:uuid:"), F.concat_ws("-", *pieces), F.lit(">"))


def _lines(headers: dict[str, Column | str]) -> Column:
    """Header lines; one whose value is null is left out. Line breaks inside a value become blanks."""
    lines = [F.concat(F.lit(f"{name}: "), F.regexp_replace(value if isinstance(value, Column) else F.lit(value), r"[\r\n]+", " "))
             for name, value in headers.items()]
    return F.concat_ws("\r\n", *lines)


def _record(headers: dict[str, Column | str], block: Column) -> Column:
    size = F.octet_length(block).cast("string")
    return F.concat(F.lit("WARC/1.1\r\n"), _lines(headers | {"Content-Length": size}), F.lit(_END), block)


def write_archives(pages: DataFrame, folder: str, id_column: str = "page_id", url_column: str = "url",
                   html_column: str = "html", least_bytes: int = 0, date: str = "2024-01-01T00:00:00Z",
                   pages_per_file: int = 2000) -> None:
    """Write three records per page to gzip-compressed archives in ``folder``, which must not exist yet.

    Of pages with equal content of at least ``least_bytes`` bytes, the one with
    the largest id is written in full and the others as revisits of it. A null
    html is empty content, a null url an empty one. Every row becomes a capture of
    its own, also without an id or with a repeated one.
    """
    html = F.coalesce(F.col(html_column), F.lit(""))
    pages = pages.select(F.col(id_column).alias("id"), F.coalesce(F.col(url_column), F.lit("")).alias("url"),
                         html.alias("html"), sha1_base32(html).alias("digest"), F.monotonically_increasing_id().alias("row"))
    work = WorkTables(pages.sparkSession, "archives")
    pages = work.store(pages, "pages")  # fixes the row numbers, which tell captures apart
    copies = (pages.where(F.octet_length("html") >= least_bytes).groupBy("digest")
              .agg(F.max(F.struct("id", "row")).alias("o"), F.count("*").alias("n")).where("n > 1")
              .select("digest", F.col("o.id").alias("original"), F.col("o.row").alias("original_row")))
    copies = work.store_side(copies, "copies", most=300_000)
    pages = pages.join(copies, "digest", "left")
    revisit = F.col("id") < F.col("original")
    key, row = F.col("id").cast("string"), F.col("row").cast("string")
    capture, sha1 = _urn(F.lit("capture"), row, F.col("digest")), F.concat(F.lit("sha1:"), F.col("digest"))
    shared = {"WARC-Date": date, "WARC-Target-URI": F.col("url")}
    original = F.when(revisit, F.col("original").cast("string"))
    answer = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                      F.octet_length("html").cast("string"), F.lit(_END))
    response = _record({
        "WARC-Type": F.when(revisit, "revisit").otherwise("response"), "WARC-Record-ID": capture, **shared,
        "WARC-Payload-Digest": sha1, "Content-Type": "application/http; msgtype=response",
        "WARC-Refers-To": F.when(revisit, _urn(F.lit("capture"), F.col("original_row").cast("string"), F.col("digest"))),
        "WARC-Profile": F.when(revisit, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
    }, F.when(revisit, answer).otherwise(F.concat(answer, "html")))
    request = _record({
        "WARC-Type": "request", "WARC-Record-ID": _urn(F.lit("request"), row, F.col("digest")), **shared,
        "WARC-Concurrent-To": capture, "Content-Type": "application/http; msgtype=request",
    }, F.concat(F.lit("GET "), F.regexp_replace("url", r"\s+", "%20"), F.lit(" HTTP/1.1" + _END)))
    metadata = _record({
        "WARC-Type": "metadata", "WARC-Record-ID": _urn(F.lit("metadata"), row, F.col("digest")), **shared,
        "WARC-Concurrent-To": capture, "Content-Type": "application/warc-fields",
    }, _lines({"page-id": key, "payload-bytes": F.octet_length("html").cast("string"), "original-page-id": original}))
    (pages.select(F.concat_ws(_END, request, response, metadata).alias("value")).write
     .option("lineSep", _END).option("compression", "gzip").option("maxRecordsPerFile", pages_per_file).text(folder))


def _headers(stream: io.BufferedIOBase) -> dict[str, str]:
    out = {}
    while line := stream.readline().strip():
        name, _, value = line.decode("utf-8", "replace").partition(":")
        out[name.strip().lower()] = value.strip()
    return out


def parse_archive(content: bytes, with_payload: bool = True) -> Iterator[tuple]:
    """The records of a WARC file, compressed or not, in the order of ``RECORD_SCHEMA``.

    The payload of an HTTP block is what follows its headers. Its digest is
    computed, except for a revisit, whose header names that of the original.
    """
    packed = content[:2] == b"\x1f\x8b"
    stream = io.BufferedReader(gzip.GzipFile(fileobj=io.BytesIO(content))) if packed else io.BytesIO(content)
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            continue
        headers = _headers(stream)
        block = stream.read(int(headers.get("content-length", 0)))
        kind, fields = headers.get("warc-type"), {}
        if headers.get("content-type", "").startswith("application/http"):
            block = block.partition(b"\r\n\r\n")[2]
        elif headers.get("content-type") == "application/warc-fields":
            fields = _headers(io.BytesIO(block))
        digest = headers.get("warc-payload-digest", "").removeprefix("sha1:")
        if kind != "revisit":
            digest = base64.b32encode(hashlib.sha1(block).digest()).decode()
        yield (headers.get("warc-record-id"), kind, headers.get("warc-concurrent-to"), headers.get("warc-target-uri"),
               headers.get("warc-refers-to"), digest, len(block), list(fields.items()),
               block.decode("utf-8", "replace") if with_payload and kind != "metadata" else None)


def read_captures(spark: SparkSession, folder: str, with_payload: bool = True) -> DataFrame:
    """Read all archives of a folder and emit one nested row per capture.

    Returns ``capture_id`` and the structs ``response`` (a response or revisit),
    ``request`` and ``metadata``; a part that is missing is null. If several
    records of one kind name the same capture, the one with the largest id counts.
    """
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [pa.string()] * 6 + [pa.int64(), pa.map_(pa.string(), pa.string()), pa.string()]
        names = [part.split()[0] for part in RECORD_SCHEMA.split(", ")]
        for batch in batches:
            for content in batch.column(0):
                rows: list[tuple] = []
                size = 0
                for record in parse_archive(content.as_py(), with_payload):
                    rows.append(record)
                    size += len(record[-1] or "") + 200
                    if size > 1 << 23:
                        yield pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(zip(*rows), kinds)], names)
                        rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(zip(*rows), kinds)], names)

    files = in_small_batches(spark.read.format("binaryFile").load(folder).select("content"), 4)
    records = files.mapInArrow(task, RECORD_SCHEMA)
    record = F.struct("record_id", "type", "target_uri", "refers_to", "payload_digest", "payload_bytes", "payload")
    notes = F.struct("record_id", "fields")
    kind = F.col("type")

    def latest(kinds: list[str], value: Column) -> Column:
        return F.max_by(value, F.when(kind.isin(kinds), F.col("record_id")))

    return records.groupBy(F.coalesce("concurrent_to", "record_id").alias("capture_id")).agg(
        latest(["response", "revisit"], F.when(kind.isin("response", "revisit"), record)).alias("response"),
        latest(["request"], F.when(kind == "request", record)).alias("request"),
        latest(["metadata"], F.when(kind == "metadata", notes)).alias("metadata"))
