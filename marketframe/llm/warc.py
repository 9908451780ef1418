"""Web pages as WARC archives, written and read in chunks.

A page becomes one record, or several segments if its payload is longer than a
chunk.  Segments are rows of record identifier and chunk number, each with the
digest of the payload up to its end, so writer and reader hold one chunk of an
oversized page at a time.  A payload that an earlier page has stored already
becomes a revisit record without content.

Archives are gzip files of bounded size.  Each starts with a whole record
header and holds whole segments; segments of one record may lie in two files.
"""

from __future__ import annotations

import hashlib
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketframe.session import scratch_path

GAP = b"\r\n\r\n"
HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8" + GAP
SEGMENTS = ("record_id string, chunk int, last boolean, page_id long, record_type string, refers_to long,"
            " payload_bytes long, declared string, running string, found string, found_bytes long, payload binary")


def with_record_types(pages: DataFrame, min_bytes: int = 100) -> DataFrame:
    """``page_id``, ``url``, ``html`` with ``payload_bytes``, ``payload_digest`` and ``refers_to``.

    Of pages with equal payloads of ``min_bytes`` or more, ``refers_to`` is the
    least ``page_id`` for all others and null for that one.  Null html is an
    empty payload.  Rows that repeat the least ``page_id`` all stay responses.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    digested = pages.select("page_id", "url", "html", F.octet_length(payload).cast("long").alias("payload_bytes"),
                            F.sha2(payload, 256).alias("payload_digest"))
    first = (digested.filter(F.col("payload_bytes") >= min_bytes).groupBy(F.col("payload_digest").alias("__digest"))
             .agg(F.min("page_id").alias("__first"), F.count(F.lit(1)).alias("n")).filter("n > 1 and __first is not null").drop("n"))
    return (digested.join(first, F.col("payload_digest") == F.col("__digest"), "left")
            .withColumn("refers_to", F.when(~F.col("page_id").eqNullSafe(F.col("__first")), F.col("__first"))).drop("__digest", "__first"))


def chunks(payload: memoryview, size: int) -> Iterator[bytes]:
    """The payload in pieces of up to ``size`` bytes that don't cut a UTF-8 character; one empty piece if it is empty."""
    start = 0
    while True:
        end = min(start + size, len(payload))
        while end < len(payload) and payload[end] & 0xC0 == 0x80:
            end -= 1
        yield bytes(payload[start:end])
        start = end
        if start >= len(payload):
            return


def segments(row: dict, payload: memoryview, record_id: str, date: str, chunk_bytes: int) -> Iterator[bytes]:
    """The WARC records of one page, without the blank lines that end them; only one chunk of ``payload`` is copied at a time."""
    revisit = row["refers_to"] is not None
    pieces = [b""] if revisit else chunks(payload, chunk_bytes)
    long = not revisit and row["payload_bytes"] > chunk_bytes
    url = "".join(c if c.isprintable() and c != " " else f"%{ord(c):02X}" for c in row["url"] or "about:blank")
    digest, total = hashlib.sha256(), 0
    for number, piece in enumerate(pieces, 1):
        digest.update(piece)
        total += len(piece)
        block = (HTTP if number == 1 else b"") + piece
        head = {"WARC-Type": "continuation" if number > 1 else "revisit" if revisit else "response",
                "WARC-Record-ID": f"<urn:uuid:{record_id if number == 1 else uuid.uuid5(uuid.UUID(record_id), str(number))}>",
                "WARC-Date": date, "WARC-Target-URI": url, "WARC-Payload-Digest": f"sha256:{row['payload_digest']}",
                "Payload-Length": row["payload_bytes"], "Page-ID": "" if row["page_id"] is None else row["page_id"],
                "Running-Digest": row["payload_digest"] if revisit else digest.hexdigest()}
        if revisit:
            head |= {"WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                     "Refers-To-Page-ID": row["refers_to"]}
        if long:
            head |= {"WARC-Segment-Number": number}
            if number > 1:
                head |= {"WARC-Segment-Origin-ID": f"<urn:uuid:{record_id}>"}
            if total >= row["payload_bytes"]:
                head |= {"WARC-Segment-Total-Length": total + len(HTTP)}
        head |= {"Content-Type": "application/http; msgtype=response", "Content-Length": len(block)}
        yield b"WARC/1.1\r\n" + "\r\n".join(f"{k}: {v}" for k, v in head.items()).encode() + GAP + block


def write_archives(pages: DataFrame, path: str, chunk_bytes: int = 1_000_000, archive_bytes: int = 16_000_000) -> None:
    """Write ``pages`` (``page_id``, ``url``, ``html``) to gzip WARC files of about ``archive_bytes`` before compression."""
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, number, held, size = TaskContext.get().partitionId(), 0, [], 0
        whole = lambda: pa.RecordBatch.from_arrays([pa.array([GAP.join(held).decode()], pa.string())], ["value"])
        for batch in batches:
            html = batch.column("html")
            for i, row in enumerate(batch.drop_columns(["html"]).to_pylist()):
                number += 1
                payload = memoryview(html[i].as_buffer() or b"").cast("B")  # the UTF-8 text where it lies in the batch
                for record in segments(row, payload, str(uuid.uuid5(uuid.NAMESPACE_OID, f"{part}/{number}")), date, chunk_bytes):
                    if held and size + len(record) > archive_bytes:
                        yield whole()
                        held, size = [], 0
                    held.append(record)
                    size += len(record)
        if held:
            yield whole()

    # The text writer ends each value, one archive, with the blank lines that end a record.
    (with_record_types(pages).mapInArrow(archives, "value string").write
     .option("lineSep", GAP.decode()).option("maxRecordsPerFile", 1).option("compression", "gzip").text(path))


def records(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of every record of an uncompressed archive."""
    at = 0
    while at < len(archive):
        head_end = archive.index(GAP, at)
        lines = archive[at:head_end].decode().split("\r\n")
        if not lines[0].startswith("WARC/"):
            raise ValueError(f"no record at byte {at}")
        head = dict(line.split(": ", 1) if ": " in line else (line.rstrip(":"), "") for line in lines[1:])
        start = head_end + len(GAP)
        end = start + int(head["Content-Length"])
        yield head, archive[start:end]
        at = end + len(GAP)


def read_segments(archives: DataFrame) -> DataFrame:
    """One row per stored segment of ``archives`` (``content``, from Spark's ``binaryFile`` source).

    Payloads that lie in one record are digested here (``found``); only the
    segments of longer ones carry their ``payload`` on.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [f.split()[0] for f in SEGMENTS.split(", ")]
        kinds = [pa.string(), pa.int32(), pa.bool_(), pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.int64(), pa.binary()]
        number = lambda text: int(text) if text else None
        for batch in batches:
            for content in batch.column("content"):
                rows, size = [], 0
                for head, block in records(zlib.decompress(content.as_py(), wbits=31)):
                    chunk = int(head.get("WARC-Segment-Number", 1))
                    origin = head.get("WARC-Segment-Origin-ID", head["WARC-Record-ID"])
                    piece = block[len(HTTP):] if chunk == 1 else block
                    whole = "WARC-Segment-Number" not in head
                    rows.append((origin, chunk, whole or "WARC-Segment-Total-Length" in head,
                                 number(head["Page-ID"]), head["WARC-Type"], number(head.get("Refers-To-Page-ID")),
                                 int(head["Payload-Length"]), head["WARC-Payload-Digest"].removeprefix("sha256:"),
                                 head["Running-Digest"], hashlib.sha256(piece).hexdigest() if whole else None, len(piece),
                                 None if whole else piece))
                    size += 0 if whole else len(piece)
                    if size > 4_000_000:
                        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)
                        rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    return archives.select("content").mapInArrow(read, SEGMENTS)


def read_records(archives: DataFrame) -> DataFrame:
    """One row per page: ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type``, ``refers_to``, ``intact``.

    Chunks of a record are sorted by number and hashed one after another; the
    digest and length of a response come from its content, those of a revisit
    from its header.  ``intact`` tells whether content, running digests and
    header agree.
    """
    names = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "intact"]
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.bool_()]

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, whole, total, intact, first = None, hashlib.sha256(), 0, True, {}
        for batch in batches:
            done = []
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                if row["record_id"] != current:
                    current, whole, total, intact, first = row["record_id"], hashlib.sha256(), 0, True, row
                whole.update(row["payload"] or b"")
                total += row["found_bytes"]
                found = row["found"] or whole.hexdigest()
                revisit = row["record_type"] == "revisit"
                intact = intact and (revisit or found == row["running"])
                if row["last"]:
                    done.append((row["page_id"], row["payload_bytes"] if revisit else total, row["declared"] if revisit else found,
                                 first["record_type"], row["refers_to"], intact and (revisit or found == row["declared"])))
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*done), kinds)], names)

    return (read_segments(archives).repartition("record_id").sortWithinPartitions("record_id", "chunk")
            .mapInArrow(digest, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, intact boolean"))


def archive_pages(pages: DataFrame, path: str | None = None) -> DataFrame:
    """Write ``pages`` to WARC archives and describe the records as read back from them."""
    spark = pages.sparkSession
    path = path or scratch_path(spark, "warc")
    write_archives(pages, path)
    return read_records(spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path))
