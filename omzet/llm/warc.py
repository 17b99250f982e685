"""Web archives (WARC 1.1): write pages, read them back, and reassemble segmented records.

Archives are gzip files written and read by Spark's text source, with the record boundary
as line separator, so they can live wherever Spark can read and write. A long record is cut
into a first segment and continuation records; the reader groups those by the identifier of
their origin, orders them by segment number, checks the total length, and then undoes the
chunked transfer framing.

Null html is an empty page. A missing segment or a wrong length makes the read fail. A record
is named for its page and, as page ids may be null or repeat, for the row that it came from.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SEGMENT_BYTES = 32_768
CHUNK_BYTES = 8_192
SHORTEST_REVISIT = 1_000
_VERSION = b"WARC/1.1\r\n"
_BOUNDARY = b"\r\n\r\n" + _VERSION


def _record(headers: dict[str, object], block: bytes) -> bytes:
    headers["Content-Length"] = len(block)
    lines = "".join(f"{name}: {value}\r\n" for name, value in headers.items())
    return _VERSION + lines.encode() + b"\r\n" + block + b"\r\n"


def page_records(
    page_id: object, url: str | None, payload: bytes, digest: str, refers_to: object, segment: int, row: str = ""
) -> Iterator[bytes]:
    """The records of one page: a revisit, or a response in one or more segments.

    ``row`` tells pages apart whose ids are null or repeat.
    """
    name = lambda page: f"<urn:page:{page}>"
    own = f"{'' if page_id is None else page_id}{row and '#'}{row}"
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": name(own),
        "WARC-Date": "1970-01-01T00:00:00Z",
        "WARC-Target-URI": "".join((url or "").split()),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http;msgtype=response",
    }
    status = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    if refers_to is not None:
        headers["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        headers["WARC-Refers-To"] = name(refers_to)
        yield _record(headers, status + b"Content-Length: %d\r\n\r\n" % len(payload))
        return
    chunks = [payload[i : i + CHUNK_BYTES] for i in range(0, len(payload), CHUNK_BYTES)]
    framed = b"".join(b"%x\r\n%b\r\n" % (len(c), c) for c in chunks) + b"0\r\n\r\n"
    block = status + b"Transfer-Encoding: chunked\r\n\r\n" + framed
    parts = [block[i : i + segment] for i in range(0, len(block), segment)]
    if len(parts) > 1:
        headers["WARC-Segment-Number"] = 1
    yield _record(headers, parts[0])
    for number, part in enumerate(parts[1:], 2):
        more = {
            "WARC-Type": "continuation",
            "WARC-Record-ID": f"<urn:page:{own}:segment:{number}>",
            "WARC-Date": headers["WARC-Date"],
            "WARC-Segment-Origin-ID": name(own),
            "WARC-Segment-Number": number,
        }
        if number == len(parts):
            more["WARC-Segment-Total-Length"] = len(block)
        yield _record(more, part)


def write_archives(pages: DataFrame, folder: str, segment: int = SEGMENT_BYTES) -> None:
    """Write ``pages`` (page_id, url, html) as archives into a new folder.

    Of pages with equal payloads of at least ``SHORTEST_REVISIT`` bytes, the one with the
    largest id is stored; the others become revisits of it. Null and repeated ids are allowed.
    """
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
    rows = rows.withColumn("digest", F.sha1("payload"))
    stored = (
        rows.filter(F.octet_length("payload") >= SHORTEST_REVISIT)
        .groupBy("digest")
        .agg(F.max("page_id").alias("stored"), F.count("*").alias("n"))
        .filter("n > 1")
        .select("digest", "stored")
    )
    rows = rows.join(stored, "digest", "left").select(
        "page_id", "url", "payload", "digest", F.expr("nullif(stored, page_id)").alias("refers_to")
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, count = TaskContext.get().partitionId(), itertools.count()
        for batch in batches:
            for row in zip(*(batch.column(i) for i in range(5))):
                records = list(page_records(*(x.as_py() for x in row), segment, f"{task}-{next(count)}"))
                yield pa.RecordBatch.from_arrays([pa.array(records, pa.binary())], ["record"])

    records = rows.mapInArrow(write, "record binary").select(F.col("record").cast("string"))
    records.write.option("lineSep", "\r\n").option("compression", "gzip").text(folder)


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Records from the stretches between boundaries, in file order."""
    names = ["record_id", "type", "refers_to", "digest", "number", "total_length", "block"]
    types = [pa.string(), pa.string(), pa.string(), pa.string(), pa.int32(), pa.int64(), pa.binary()]
    begun = b""
    for batch in batches:
        found = []
        for stretch in batch.column(0):
            # A boundary inside a block cuts it short: it goes on with the next stretch.
            begun = begun + _BOUNDARY + stretch.as_py() if begun else stretch.as_py().removeprefix(_VERSION)
            head, _, rest = begun.partition(b"\r\n\r\n")
            headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n") if ": " in line)
            length = int(headers["Content-Length"])
            if len(rest) < length:
                continue
            begun = b""
            number, total = headers.get("WARC-Segment-Number"), headers.get("WARC-Segment-Total-Length")
            found.append(
                (
                    headers.get("WARC-Segment-Origin-ID", headers["WARC-Record-ID"]),
                    headers["WARC-Type"],
                    headers.get("WARC-Refers-To"),
                    headers.get("WARC-Payload-Digest"),
                    number and int(number),
                    total and int(total),
                    rest[:length],
                )
            )
        columns = zip(*found) if found else [[]] * len(names)
        yield pa.RecordBatch.from_arrays([pa.array(list(c), t) for c, t in zip(columns, types)], names)
    if begun:
        raise ValueError("an archive ends inside a record")


def http_payload(block: bytes) -> tuple[bytes | None, int]:
    """The body of an HTTP response without its transfer framing, and its length."""
    head, _, body = block.partition(b"\r\n\r\n")
    headers = dict(line.lower().split(b": ", 1) for line in head.split(b"\r\n")[1:])
    if headers.get(b"transfer-encoding") != b"chunked":
        stated = int(headers.get(b"content-length", len(body)))
        return (body if len(body) == stated else None), stated
    parts, at = [], 0
    while True:
        line = body.index(b"\r\n", at)
        size = int(body[at:line].split(b";")[0], 16)
        if not size:
            payload = b"".join(parts)
            return payload, len(payload)
        parts.append(body[line + 2 : line + 2 + size])
        at = line + 4 + size


def _decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        decoded = [http_payload(block.as_py()) for block in batch.column(4)]
        payloads, lengths = pa.array([p for p, _ in decoded], pa.binary()), pa.array([n for _, n in decoded], pa.int64())
        yield pa.RecordBatch.from_arrays(
            [*batch.columns[:4], payloads, lengths], ["record_id", "type", "refers_to", "digest", "payload", "payload_bytes"]
        )


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Whole records of gzip archives: (record_id, type, refers_to, digest, payload, payload_bytes).

    A revisit has no payload of its own, only the length of the one it refers to.
    """
    stretches = spark.read.option("lineSep", _BOUNDARY.decode()).text(folder).select(F.col("value").cast("binary"))
    records = stretches.mapInArrow(
        _parse, "record_id string, type string, refers_to string, digest string, number int, total_length long, block binary"
    )
    blocks = F.transform(F.array_sort(F.collect_list(F.struct("number", "block"))), lambda x: x.block)
    joined = (
        records.filter("number IS NOT NULL")
        .groupBy("record_id")
        .agg(
            F.max(F.when(F.col("type") != "continuation", F.col("type"))).alias("type"),
            F.max("refers_to").alias("refers_to"),
            F.max("digest").alias("digest"),
            F.expr("unhex('')").alias("_empty"),
            blocks.alias("blocks"),
            F.max("total_length").alias("total_length"),
            F.max("number").alias("last"),
        )
        .withColumn("block", F.aggregate("blocks", F.col("_empty"), lambda a, b: F.concat(a, b)))
        .withColumn(
            "block",
            F.when(
                (F.size("blocks") == F.col("last")) & (F.octet_length("block") == F.col("total_length")), F.col("block")
            ).otherwise(F.raise_error(F.concat(F.lit("incomplete record "), "record_id"))),
        )
    )
    columns = ["record_id", "type", "refers_to", "digest", "block"]
    whole = records.filter("number IS NULL").select(columns).unionByName(joined.select(columns))
    # The row in a page's name has done its part once the segments are together.
    whole = whole.withColumn("record_id", F.regexp_replace("record_id", r"^(<urn:page:[^#>]*)#[0-9-]+>$", "$1>"))
    return whole.mapInArrow(_decode, "record_id string, type string, refers_to string, digest string, payload binary, payload_bytes long")
