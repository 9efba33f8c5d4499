"""Web archives (WARC files with one gzip member per record)."""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MAGIC = b"\x1f\x8b\x08"
#: A gzip member without content.
EMPTY_MEMBER = MAGIC + bytes(6) + b"\xff\x03" + bytes(9)
#: Bytes of a range that one task scans, and bytes read and inflated at a time.
RANGE_BYTES = 32 << 20
#: Most tasks that read an archive; each takes several ranges of a larger one.
READ_TASKS = 20_000
READ_BYTES, PIECE_BYTES = 1 << 20, 1 << 14
RECORDS = (
    "record_id string, record_type string, url string, refers_to string, payload_bytes long, payload_digest string, "
    "payload binary"
)


def payload_digest(payload: bytes) -> str:
    """SHA-1 in upper-case base 32."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def warc_member(record_id: str, url: str, payload: bytes, refers_to: str | None) -> bytes:
    """One record as a gzip member that ends with a zero byte.

    A revisit keeps the HTTP header of its page, with the payload's length, and
    leaves out the payload.
    """
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to else http + payload
    fields = {
        "WARC-Type": "revisit" if refers_to else "response",
        "WARC-Record-ID": f"<{record_id}>",
        "WARC-Target-URI": url.translate({10: "%0A", 13: "%0D"}),
        "WARC-Date": "1970-01-01T00:00:00Z",
        "WARC-Payload-Digest": "sha1:" + payload_digest(payload),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if refers_to:
        fields |= {
            "WARC-Refers-To": f"<{refers_to}>",
            "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        }
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    packer = zlib.compressobj(4, wbits=31)
    member = packer.compress(head.encode() + block + b"\r\n\r\n") + packer.flush()
    return member if member[-1] == 0 else member + EMPTY_MEMBER


def _member_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        columns = (batch[name] for name in ("record_id", "url", "payload", "refers_to"))
        members = [warc_member(*(x.as_py() for x in row))[:-1] for row in zip(*columns, strict=True)]
        yield pa.RecordBatch.from_arrays([pa.array(members, pa.binary())], names=["member"])


def write_archive(records: DataFrame, path: str) -> None:
    """Write ``record_id``, ``url``, ``payload`` and ``refers_to`` (null for a
    response) as WARC files in folder ``path``, one file per partition.

    Spark's text writer takes the members as lines with a zero byte as line
    end, which is the last byte of each: so the files are committed like any
    other table, whatever the store, also when tasks are repeated.
    """
    members = records.mapInArrow(_member_batches, "member binary")
    members.select(F.col("member").cast("string")).write.option("lineSep", "\0").text(path)


def read_archive(spark: SparkSession, path: str, payloads: bool = True, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Read the records of all WARC files in folder ``path`` (see ``RECORDS``).

    Files are split: a task scans a range of bytes for gzip headers, keeps those
    that open a WARC record, and reads every record that starts in its range to
    its end.  Damaged members are skipped.  ``payloads=False`` leaves ``payload``
    null, for reports that need only lengths and digests.
    """
    files = spark.read.format("binaryFile").load(path).filter("length > 0").select("path", "length")
    starts = F.sequence(F.lit(0).cast("long"), F.col("length") - 1, F.lit(range_bytes).cast("long"))
    ranges = files.select("path", F.explode(starts).alias("start"))
    # a given number keeps adaptive execution from merging these few bytes, and so all reading, into one task
    ranges = ranges.repartition(max(1, min(ranges.count(), READ_TASKS)))

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([(f.split()[0], {"long": pa.int64(), "binary": pa.binary()}.get(f.split()[1], pa.string()))
                            for f in RECORDS.split(", ")])
        for batch in batches:
            for row in batch.to_pylist():
                rows, size = [], 0
                for record in members_in_range(row["path"], row["start"], row["start"] + range_bytes):
                    rows.append(parse_record(record, payloads))
                    size += len(record) if payloads else 0
                    if size > READ_BYTES * 16 or len(rows) == 10_000:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    return ranges.mapInArrow(read, RECORDS)


def members_in_range(path: str, start: int, end: int) -> Iterator[bytes]:
    """Contents of the WARC members that start in ``[start, end)``."""
    store, name = fs.FileSystem.from_uri(path.replace("file:/", "file:///", 1) if path[:7] != "file://" else path)
    with store.open_input_file(name) as file:
        held, at, position = b"", start, start  # held: the bytes from ``at``
        while position < end:
            if len(held) - (position - at) < PIECE_BYTES:
                held, at = held[position - at :], position
                held += file.read_at(READ_BYTES, at + len(held))
            found = held.find(MAGIC, position - at)
            if found < 0:
                if at + len(held) >= file.size():
                    return
                position = max(position + 1, at + len(held) - len(MAGIC) + 1)
                continue
            if at + found >= end:
                return
            parts, used, unpack = [], found, zlib.decompressobj(31)
            try:
                while not unpack.eof:
                    if used >= len(held):
                        if not (more := file.read_at(READ_BYTES, at + len(held))):
                            raise zlib.error("cut short")
                        held += more
                    parts.append(unpack.decompress(held[used : used + PIECE_BYTES]))
                    used = min(used + PIECE_BYTES, len(held))
                    if parts[0][:5] != b"WARC/"[: len(parts[0])] or (unpack.eof and not parts[0]):
                        raise zlib.error("not a record")
            except zlib.error:
                position = at + found + 1
                continue
            position = at + used - len(unpack.unused_data)
            yield b"".join(parts)


def parse_record(record: bytes, with_payload: bool = True) -> dict:
    """Fields of one record; length and digest come from the payload itself if
    the record has it, else from its headers."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = _fields(head)
    http, _, payload = rest[: int(fields["content-length"])].partition(b"\r\n\r\n")
    whole = fields["warc-type"] != "revisit"
    return {
        "record_id": fields["warc-record-id"].strip("<>"),
        "record_type": fields["warc-type"],
        "url": fields.get("warc-target-uri"),
        "refers_to": fields.get("warc-refers-to", "").strip("<>") or None,
        "payload_bytes": len(payload) if whole else int(_fields(http)["content-length"]),
        "payload_digest": payload_digest(payload) if whole else fields["warc-payload-digest"].removeprefix("sha1:"),
        "payload": payload if whole and with_payload else None,
    }


def _fields(head: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def archive_pages(
    pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html", min_bytes: int = 0
) -> None:
    """Write one record per page to a WARC archive in folder ``path``.

    Of pages with equal payloads of at least ``min_bytes`` bytes, that with the
    smallest id becomes a response and the others revisits of it.  Null html
    counts as empty.  Rows that repeat the smallest id, and rows without an id,
    are responses.  Other columns are ignored.
    """
    payload = F.encode(F.coalesce(F.col(html_col).cast("string"), F.lit("")), "UTF-8")
    rows = pages.select(
        F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(url_col), F.lit("")).alias("url"), payload.alias("payload")
    ).withColumn("digest", F.sha1("payload"))
    large = F.length("payload") >= min_bytes
    first = (
        rows.filter(large & F.col("id").isNotNull()).groupBy("digest")
        .agg(F.min("id").alias("first"), F.count("*").alias("rows")).filter("rows > 1").select("digest", "first")
    )
    refers = F.when(large & (F.col("id") != F.col("first")), F.concat(F.lit("urn:page:"), F.col("first")))
    name = F.concat(F.lit("urn:page:"), F.coalesce(F.col("id").cast("string"), F.lit("")))
    write_archive(
        rows.join(first, "digest", "left").select(name.alias("record_id"), "url", "payload", refers.alias("refers_to")), path
    )


def archived_pages(spark: SparkSession, path: str) -> DataFrame:
    """Report an archive written by ``archive_pages``: ``page_id``,
    ``payload_bytes``, ``payload_digest``, ``record_type`` and ``refers_to``."""
    number = lambda c: F.substring_index(c, ":", -1).try_cast("long").alias(c.replace("record", "page"))
    return read_archive(spark, path, payloads=False).select(
        number("record_id"), "payload_bytes", "payload_digest", "record_type", number("refers_to")
    )
