"""Pages as WARC archives: writing them, and reading them back.

A page is written as a response record that holds an HTTP message in chunked framing.
Blocks longer than a segment continue in further records, so no record, and no archive
file, grows with the longest page. Of pages with equal payloads one is written whole and
the others are revisit records that refer to it.

Reading takes the records apart by their lengths, groups continuations by the identifier of
the record they continue, orders them by segment number, checks their total length and
decodes the chunks. Archives are written and read by Spark's own sources, so they may lie
in any store that it reaches.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starboard.llm.tables import read_corpus, stored, text_or_empty
from starboard.session import work_dir

#: Longest block of one record, and longest chunk of the HTTP message, in bytes.
SEGMENT_BYTES, CHUNK_BYTES = 16_384, 4_096
#: Records in one archive file at most; with the segment length this bounds a file.
RECORDS_PER_FILE = 4_096
#: Bytes of records or pages handed to Spark at a time.
BATCH_BYTES = 4 << 20
END = b"\r\n\r\n"
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked" + END
PROFILE = b"http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD = "record_id string, record_type string, page_id long, url string, refers_to string, " \
         "segment int, total long, block binary"
PAGE = "record_id string, record_type string, page_id long, url string, refers_to string, " \
       "payload binary, payload_digest string, complete boolean"


def sha1_digest(payload: bytes) -> str:
    """The SHA-1 as archives state it: base32, upper case."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _cut(data: bytes, size: int) -> Iterator[bytes]:
    """Parts of at most ``size`` bytes that break no UTF-8 character."""
    at = 0
    while at < len(data):
        end = min(at + size, len(data))
        while end < len(data) and data[end] & 0xC0 == 0x80:
            end -= 1
        yield data[at:end]
        at = end


def _record(kind: str, record_id: str, fields: dict[str, object], block: bytes) -> bytes:
    """One record without the blank lines that end it."""
    head = {"WARC-Type": kind, "WARC-Record-ID": f"<urn:uuid:{record_id}>",
            "WARC-Date": "1970-01-01T00:00:00Z", **fields, "Content-Length": len(block)}
    lines = [f"{k}: {v}" for k, v in head.items() if v is not None]
    return "\r\n".join(["WARC/1.1", *lines]).encode() + END + block


def page_records(page_id: int | None, url: str | None, payload: bytes, record_id: str,
                 refers_to: str | None, digest: str | None = None) -> Iterator[bytes]:
    """The records of one page: a revisit, or a response and its continuations.

    A revisit needs no payload, only its ``digest``.
    """
    address = " ".join(url.split()) if url else None  # a header value is one line
    fields = {"WARC-Target-URI": address, "Page-ID": page_id,
              "WARC-Payload-Digest": f"sha1:{digest or sha1_digest(payload)}",
              "Content-Type": "application/http; msgtype=response"}
    if refers_to:
        yield _record("revisit", record_id, {
            **fields, "WARC-Profile": PROFILE.decode(), "WARC-Refers-To": f"<urn:uuid:{refers_to}>"},
            HTTP_HEAD)
        return
    chunks = b"".join(b"%x\r\n%s\r\n" % (len(c), c) for c in _cut(payload, CHUNK_BYTES))
    message = HTTP_HEAD + chunks + b"0" + END
    segments = list(_cut(message, SEGMENT_BYTES))
    if len(segments) == 1:
        yield _record("response", record_id, fields, message)
        return
    yield _record("response", record_id, {**fields, "WARC-Segment-Number": 1}, segments[0])
    for number, segment in enumerate(segments[1:], 2):
        own = uuid.uuid5(uuid.UUID(record_id), str(number))
        total = len(message) if number == len(segments) else None
        yield _record("continuation", str(own), {
            "WARC-Segment-Origin-ID": f"<urn:uuid:{record_id}>", "WARC-Segment-Number": number,
            "WARC-Segment-Total-Length": total}, segment)


def _write_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        records, size = [], 0
        for page in range(batch.num_rows):
            row = {name: batch.column(name)[page].as_py() for name in batch.schema.names}
            for record in page_records(row["page_id"], row["url"], row["html"].encode(),
                                       row["record_id"], row["refers_to"],
                                       row["sha1"] and base64.b32encode(bytes.fromhex(row["sha1"])).decode()):
                records.append(record)
                size += len(record)
            if size > BATCH_BYTES:
                yield pa.record_batch([pa.array(records, pa.binary())], ["value"])
                records, size = [], 0
        yield pa.record_batch([pa.array(records, pa.binary())], ["value"])


def write_archives(pages: DataFrame, out: str | None = None, least_revisit: int = 0) -> str:
    """Write ``pages`` (page_id, url, html) as gzipped WARC files; return their folder.

    Of pages with equal payloads of at least ``least_revisit`` bytes, that with the smallest
    ``page_id`` (nulls last) is a response and the others revisit it. A null html is an empty
    payload. Rows may repeat; other columns are ignored. ``pages`` must read the same rows in
    the same order each time, as a stored table does. ``out`` must not exist; without it a
    new folder under the session's checkpoint folder is used.
    """
    out = out or work_dir(pages.sparkSession, "archives")
    rows = pages.select("page_id", "url", text_or_empty("html").alias("html"),
                        F.monotonically_increasing_id().alias("row"))
    # Responses are chosen among narrow rows. The html moves by row number alone, so copies
    # of one page, however many, are spread over all tasks.
    keys = rows.select("page_id", "row", F.sha2(F.encode("html", "UTF-8"), 256).alias("payload"),
                       (F.octet_length("html") >= least_revisit).alias("may_revisit"))
    first = keys.groupBy(F.col("payload").alias("same")).agg(F.min(F.struct(
        F.col("page_id").isNull().alias("none"), "page_id", "row")).alias("first"))

    def record_id(row) -> F.Column:  # one for each input row
        return F.regexp_replace(F.md5(F.concat_ws(" ", "payload", row)),
                                "^(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-")
    again = (F.col("row") != F.col("first.row")) & F.col("may_revisit")
    # Null-safe equality shuffles both sides anew, which lets Spark split a large group.
    roles = keys.join(first, F.col("payload").eqNullSafe(F.col("same"))).select(
        "row", record_id("row").alias("record_id"), F.when(again, record_id("first.row")).alias("refers_to"))
    revisit = F.col("refers_to").isNotNull()
    written = rows.join(roles, "row").select(
        "page_id", "url", F.when(revisit, "").otherwise(F.col("html")).alias("html"), "record_id", "refers_to",
        F.when(revisit, F.sha1(F.encode("html", "UTF-8"))).alias("sha1"))
    (written.mapInArrow(_write_pages, "value binary").select(F.col("value").cast("string"))
     .write.option("lineSep", END.decode()).option("compression", "gzip")
     .option("maxRecordsPerFile", RECORDS_PER_FILE).text(out))
    return out


def parse_records(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields (names in lower case) and block of each record."""
    at = 0
    while at < len(archive):
        end = archive.index(END, at)
        lines = archive[at:end].decode().split("\r\n")
        head = {k.lower(): v for k, _, v in (line.partition(": ") for line in lines[1:])}
        begin = end + len(END)
        at = begin + int(head["content-length"])
        yield head, archive[begin:at]
        at += len(END)


def decode_message(message: bytes) -> bytes | None:
    """The payload of a chunked HTTP message; None if it is cut short."""
    at = message.find(END) + len(END)
    parts = []
    while (end := message.find(b"\r\n", at)) >= 0:
        size = int(message[at:end].split(b";")[0], 16)
        if not size:
            return b"".join(parts)
        parts.append(message[end + 2:end + 2 + size])
        at = end + 2 + size + 2
    return None


def _uuid(value: str | None) -> str | None:
    return value[len("<urn:uuid:"):-1] if value else None


def _records(archive: bytes, segmented: bool) -> Iterator[dict]:
    """The records that are, or are not, segments of a longer one."""
    for head, block in parse_records(archive):
        number = head.get("warc-segment-number")
        if (number is not None) != segmented:
            continue
        page, total = head.get("page-id"), head.get("warc-segment-total-length")
        yield {"record_id": _uuid(head.get("warc-segment-origin-id") or head["warc-record-id"]),
               "record_type": head["warc-type"], "page_id": page and int(page),
               "url": head.get("warc-target-uri"), "refers_to": _uuid(head.get("warc-refers-to")),
               "segment": number and int(number), "total": total and int(total), "block": block}


def _as_page(row: dict, message: bytes, whole: bool) -> dict:
    payload = decode_message(message) if whole and row["record_type"] == "response" else None
    return {**{k: row[k] for k in ("record_id", "record_type", "page_id", "url", "refers_to")},
            "payload": payload, "payload_digest": None if payload is None else sha1_digest(payload),
            "complete": payload is not None or row["record_type"] == "revisit"}


RECORD_TYPES = pa.schema([("record_id", pa.string()), ("record_type", pa.string()), ("page_id", pa.int64()),
                          ("url", pa.string()), ("refers_to", pa.string()), ("segment", pa.int32()),
                          ("total", pa.int64()), ("block", pa.binary())])
PAGE_TYPES = pa.schema([("record_id", pa.string()), ("record_type", pa.string()), ("page_id", pa.int64()),
                        ("url", pa.string()), ("refers_to", pa.string()), ("payload", pa.binary()),
                        ("payload_digest", pa.string()), ("complete", pa.bool_())])


def _batches(rows: Iterator[dict], data: str, types: pa.Schema) -> Iterator[pa.RecordBatch]:
    """The rows in batches of about ``BATCH_BYTES`` of column ``data``."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += len(row[data] or b"")
        if size > BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(held, types)
            held, size = [], 0
    yield pa.RecordBatch.from_pylist(held, types)


def _whole_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pages of archives that are one record each."""
    for batch in batches:
        for content in batch.column("content"):
            records = _records(gzip.decompress(content.as_py()), segmented=False)
            yield from _batches((_as_page(r, r["block"], True) for r in records), "payload", PAGE_TYPES)


def _segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The records of archives that are segments of a longer one."""
    for batch in batches:
        for content in batch.column("content"):
            records = _records(gzip.decompress(content.as_py()), segmented=True)
            yield from _batches(records, "block", RECORD_TYPES)


def _reassemble(records: pa.Table) -> pa.Table:
    """One page from the segments of its record."""
    rows = sorted(records.to_pylist(), key=lambda r: r["segment"])
    message = b"".join(r["block"] for r in rows)
    whole = ([r["segment"] for r in rows] == list(range(1, len(rows) + 1))
             and rows[-1]["total"] == len(message))
    first = rows[0] if rows[0]["segment"] == 1 else {**rows[0], "record_type": "response"}
    return pa.Table.from_pylist([_as_page(first, message, whole)], PAGE_TYPES)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row for each response and revisit in the gzipped archives of a folder.

    ``payload`` is the decoded page, null for a revisit; ``refers_to`` is the record that a
    revisit repeats. If segments are missing or their total length is wrong, ``complete``
    is false and ``payload`` null.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path).select("content")
    whole = files.mapInArrow(_whole_pages, PAGE)
    parts = files.mapInArrow(_segments, RECORD)
    return whole.unionByName(parts.groupBy("record_id").applyInArrow(_reassemble, PAGE))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as archives, read them back and list what each page became."""
    folder = write_archives(read_corpus(spark, data_dir, "pages"))
    found = stored(read_archives(spark, folder).select(
        "record_id", "page_id", "record_type", F.col("refers_to").alias("origin"), "payload_digest",
        F.octet_length("payload").cast("long").alias("payload_bytes")), "archived")
    origin = found.where("record_type = 'response'").select(
        F.col("record_id").alias("origin"), F.col("page_id").alias("refers_to"),
        F.col("payload_bytes").alias("size"), F.col("payload_digest").alias("digest"))
    return found.join(origin, "origin", "left").select(
        "page_id", F.coalesce("payload_bytes", "size").alias("payload_bytes"),
        F.coalesce("payload_digest", "digest").alias("payload_digest"), "record_type", "refers_to")
