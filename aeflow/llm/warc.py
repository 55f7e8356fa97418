"""Web pages as WARC archives: writing with segmentation, and reading with reassembly of segments."""

from __future__ import annotations

import base64
import datetime as dt
import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aeflow.llm.common import table
from aeflow.session import new_run_dir

END = b"\r\n\r\n"
# Longer record blocks are continued in further records, so that no record is large.
SEGMENT_BYTES = 4 * 1024
RECORDS_PER_FILE = 4096
CHUNK_BYTES = 16 * 1024
# A gzip member without content. It stands between records, where Spark's text writer puts a line end.
EMPTY_MEMBER = gzip.compress(b"", mtime=0)
READ_BYTES = 8 * 1024

RECORD_TYPE = pa.schema([("record", pa.binary())])
PART_TYPE = pa.schema([
    ("origin", pa.string()), ("segment", pa.int32()), ("total", pa.int64()), ("kind", pa.string()), ("page_id", pa.int64()),
    ("refers_to", pa.int64()), ("url", pa.string()), ("block", pa.binary()), ("digest", pa.string()),
])
PAGE_TYPE = pa.schema([
    ("page_id", pa.int64()), ("url", pa.string()), ("payload", pa.binary()), ("payload_bytes", pa.int64()),
    ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
])
PART_FIELDS = "origin string, segment int, total long, kind string, page_id long, refers_to long, url string, block binary, digest string"
PAGE_FIELDS = "page_id long, url string, payload binary, payload_bytes long, payload_digest string, record_type string, refers_to long"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def chunked(payload: bytes) -> bytes:
    """A payload in HTTP/1.1 chunked transfer framing."""
    parts = [payload[i : i + CHUNK_BYTES] for i in range(0, len(payload), CHUNK_BYTES)]
    return b"".join(b"%x\r\n%b\r\n" % (len(p), p) for p in parts) + b"0\r\n\r\n"


def unchunked(body: bytes) -> bytes:
    """The payload of a chunked body; raises ValueError if the framing is broken."""
    parts, at = [], 0
    while True:
        line_end = body.index(b"\r\n", at)
        size = int(body[at:line_end].partition(b";")[0], 16)
        if size == 0:
            return b"".join(parts)
        at = line_end + 2
        if body[at + size : at + size + 2] != b"\r\n":
            raise ValueError("chunk does not end where its size says")
        parts.append(body[at : at + size])
        at += size + 2


def _header(fields: list[tuple[str, object]]) -> bytes:
    """A record header. Line breaks and other control characters in values are percent-encoded."""
    clean = lambda v: re.sub(r"[\x00-\x1f\x7f]", lambda m: f"%{ord(m[0]):02X}", str(v))
    return ("WARC/1.1\r\n" + "".join(f"{k}: {clean(v)}\r\n" for k, v in fields if v is not None) + "\r\n").encode()


def page_records(number: int, page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, refers_to_url: str | None, date: str) -> Iterator[bytes]:
    """The records of one page: a revisit, or a response in as many segments as its block needs."""
    name = lambda n, k: f"<urn:uuid:{uuid.UUID(int=(n << 32) | k)}>"
    first = [("WARC-Record-ID", name(number, 0)), ("WARC-Date", date), ("WARC-Target-URI", url), ("Page-ID", page_id), ("WARC-Payload-Digest", f"sha1:{payload_digest(payload)}")]
    if refers_to is not None:
        block = b"HTTP/1.1 200 OK\r\nContent-Length: %d\r\n\r\n" % len(payload)
        profile = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        original = [("WARC-Refers-To-Target-URI", refers_to_url), ("WARC-Refers-To-Date", date), ("Refers-To-Page-ID", refers_to)]
        yield _header([("WARC-Type", "revisit"), *first, ("WARC-Profile", profile), *original, ("Content-Length", len(block))]) + block
        return
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n" + chunked(payload)
    parts = [block[i : i + SEGMENT_BYTES] for i in range(0, len(block), SEGMENT_BYTES)]
    for k, part in enumerate(parts):
        fields = [("WARC-Type", "response"), *first] if k == 0 else [
            ("WARC-Type", "continuation"), ("WARC-Record-ID", name(number, k)), ("WARC-Date", date), ("WARC-Target-URI", url), ("WARC-Segment-Origin-ID", name(number, 0))
        ]
        if len(parts) > 1:
            fields += [("WARC-Segment-Number", k + 1)]
        if len(parts) > 1 and k == len(parts) - 1:
            fields += [("WARC-Segment-Total-Length", len(block))]
        yield _header([*fields, ("Content-Length", len(part))]) + part


def write_archives(pages: DataFrame, folder: str, date: dt.datetime | None = None) -> None:
    """Write pages (page_id, url, html) as WARC files into a new folder.

    Each record is a gzip member of its own, so readers can start at any record. ``date``
    is when the pages were fetched, in UTC; now if not given.

    Of pages with equal payloads, the one with the smallest page_id becomes the response
    and the others revisit it. Null html is an empty payload. Pages without an id are
    responses unless another page with the same payload has one. Rows that repeat the
    smallest page_id are responses too. A revisit names its original by address and date.

    Records go through Spark's text writer, so files appear only when their task succeeds,
    on any file system that Spark can write.
    """
    stamp = (date or dt.datetime.now(dt.timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
    pages = pages.withColumn("digest", F.sha1("payload"))
    groups = pages.groupBy("digest").agg(F.min("page_id").alias("original"), F.min_by("url", "page_id").alias("original_url"), F.count("*").alias("n"))
    groups = groups.where("n > 1").select("digest", "original", "original_url")
    pages = pages.join(groups, "digest", "left").select(
        F.monotonically_increasing_id().alias("number"), "page_id", "url", "payload",
        F.when(~F.col("page_id").eqNullSafe(F.col("original")), F.col("original")).alias("refers_to"),
        F.col("original_url").alias("refers_to_url"),
    )

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 256):
                rows = batch.slice(start, 256).to_pylist()
                yield pa.RecordBatch.from_pydict({"record": [gzip.compress(r + END, 6, mtime=0) for row in rows for r in page_records(**row, date=stamp)]}, RECORD_TYPE)

    lines = pages.mapInArrow(records, "record binary").select(F.col("record").cast("string"))
    between = {"encoding": "ISO-8859-1", "lineSep": EMPTY_MEMBER.decode("latin-1")}
    lines.write.options(maxRecordsPerFile=RECORDS_PER_FILE, **between).text(folder, compression="none")


def gzip_members(data: bytes) -> Iterator[bytes]:
    """The content of each gzip member of a file, one at a time."""
    view, at = memoryview(data), 0
    while at < len(view):
        member, parts = zlib.decompressobj(31), []
        while not member.eof:
            some = view[at : at + READ_BYTES]
            if not some:
                raise ValueError("the file ends inside a record")
            parts.append(member.decompress(some))
            at += len(some) - len(member.unused_data)
        yield b"".join(parts)


def parse_archive(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields (lower-case names) and block of each record of an archive."""
    at = 0
    while at < len(data):
        header_end = data.index(END, at)
        version, *lines = data[at:header_end].decode().split("\r\n")
        if not version.startswith("WARC/"):
            raise ValueError(f"no record starts at byte {at}")
        fields = {k.lower(): v.strip() for k, _, v in (x.partition(":") for x in lines)}
        start = header_end + len(END)
        end = start + int(fields["content-length"])
        if data[end : end + len(END)] != END:
            raise ValueError(f"the record at byte {at} does not end where its length says")
        yield fields, data[start:end]
        at = end + len(END)


def decode_page(page_id, url, kind, refers_to, block: bytes) -> dict:
    """A page from its whole record block."""
    head, _, body = block.partition(END)
    fields = {k.lower().strip(): v.strip() for k, _, v in (x.partition(b":") for x in head.split(b"\r\n")[1:])}
    payload = unchunked(body) if fields.get(b"transfer-encoding") == b"chunked" else body
    size = int(fields[b"content-length"]) if kind == "revisit" else len(payload)
    digest = None if kind == "revisit" else payload_digest(payload)
    return {"page_id": page_id, "url": url, "payload": None if kind == "revisit" else payload, "payload_bytes": size,
            "payload_digest": digest, "record_type": kind, "refers_to": refers_to}


def read_archives(spark, folder: str) -> DataFrame:
    """Pages from the WARC files of a folder: page_id, url, payload, payload_bytes, payload_digest, record_type, refers_to.

    Continuation records are grouped by the record they continue, ordered by segment
    number and joined; the length must be the total that the last one states, and no
    segment may be missing. Chunked framing is removed, and a response's digest is
    computed from what was read and must be the stored one. Any fault fails the job. A
    revisit has no payload of its own; its length and digest are the stored ones. An
    empty folder gives no rows.
    """
    files = spark.read.format("binaryFile").load(folder).select("content")

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = lambda v: None if v is None else int(v)
        for batch in batches:
            for content in batch.column(0):
                rows = []
                for f, block in (r for member in gzip_members(content.as_py()) for r in parse_archive(member)):
                    rows.append({
                        "origin": f.get("warc-segment-origin-id", f["warc-record-id"]), "segment": number(f.get("warc-segment-number")),
                        "total": number(f.get("warc-segment-total-length")), "kind": f["warc-type"], "page_id": number(f.get("page-id")),
                        "refers_to": number(f.get("refers-to-page-id")), "url": f.get("warc-target-uri"), "block": block,
                        "digest": f.get("warc-payload-digest", "").removeprefix("sha1:") or None,
                    })
                    if len(rows) == 256:
                        yield pa.RecordBatch.from_pylist(rows, PART_TYPE)
                        rows = []
                yield pa.RecordBatch.from_pylist(rows, PART_TYPE)

    def pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for r in batch.to_pylist():
                page = decode_page(r["page_id"], r["url"], r["kind"], r["refers_to"], r["block"])
                if page["payload_digest"] not in (None, r["digest"]):
                    raise ValueError(f"page {r['page_id']}: the payload does not have the stored digest")
                found.append(page | {"payload_digest": r["digest"]})
            yield pa.RecordBatch.from_pylist(found, PAGE_TYPE)

    records = files.mapInArrow(parts, PART_FIELDS)
    whole = records.where("segment is null").select("page_id", "url", "kind", "refers_to", "digest", "block")
    ordered = F.sort_array(F.collect_list(F.struct("segment", "block")))
    first = lambda c: F.max(F.when(F.col("segment") == 1, F.col(c))).alias(c)
    joined = records.where("segment is not null").groupBy("origin").agg(
        ordered.alias("parts"), F.max("total").alias("total"), *map(first, ("page_id", "url", "kind", "refers_to", "digest"))
    )
    numbers = F.transform("parts", lambda p: p["segment"])
    block = F.aggregate("parts", F.lit(b""), lambda a, p: F.concat(a, p["block"]))
    joined = joined.withColumn("block", block)
    sound = (numbers == F.sequence(F.lit(1), F.size("parts"))) & (F.octet_length("block") == F.col("total"))
    fault = F.raise_error(F.concat(F.lit("segments are missing or of wrong length: "), F.col("origin"))).cast("binary")
    joined = joined.withColumn("block", F.when(F.coalesce(sound, F.lit(False)), F.col("block")).otherwise(fault))
    return whole.unionByName(joined.select(*whole.columns)).mapInArrow(pages, PAGE_FIELDS)


def archive_all_pages(spark, folder: str) -> DataFrame:
    """Write the whole pages table as WARC archives and report each page as read back."""
    archives = new_run_dir(spark, "warc")
    write_archives(table(spark, folder, "pages"), archives)
    return read_archives(spark, archives).drop("url", "payload")
