"""WARC archives compressed record by record with a shared Zstandard dictionary.

Every archive file starts with a skippable frame that holds the dictionary,
followed by one compressed frame for each record, so a record can be read on
its own.  The dictionary is trained on records of the archive.

The files are written by Spark's text sink: each value is the bytes of one or
more frames, and the line separator is an empty skippable frame, which readers
pass over.  So archives go to any store that Spark writes to, and a task that
is run again replaces its file.
"""

from __future__ import annotations

import base64
import struct
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paneltide.llm.storage import spread

#: A skippable frame of zero bytes; all of it is ASCII text.
EMPTY_FRAME = struct.pack("<II", 0x184D2A50, 0)
#: Marks the skippable frame that holds the dictionary.
DICTIONARY_FRAME = 0x184D2A5D
SKIPPABLE = range(0x184D2A50, 0x184D2A60)
FRAME = 0xFD2FB528


def choose_records(pages: DataFrame, min_bytes: int = 1000) -> DataFrame:
    """Decide which pages are stored whole and which refer to a page with the same payload.

    ``pages`` has ``page_id``, ``url`` and ``html``.  Of pages whose payloads
    are equal and have at least ``min_bytes``, the one with the largest
    ``page_id`` is stored and the others refer to it.  A null html is an
    empty payload.
    """
    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    rows = pages.select(
        F.col("page_id").cast("long").alias("page_id"), F.coalesce(F.col("url").cast("string"), F.lit("")).alias("url"),
        payload.alias("payload")).withColumn("payload_digest", F.sha1("payload"))
    stored_pages = (
        rows.where(F.octet_length("payload") >= min_bytes).groupBy("payload_digest")
        .agg(F.max("page_id").alias("stored_id"), F.count("*").alias("copies")).where("copies > 1").drop("copies")
    )
    return rows.join(stored_pages, "payload_digest", "left").select(
        "page_id", "url", "payload", "payload_digest",
        F.when(F.col("stored_id") != F.col("page_id"), F.col("stored_id")).alias("refers_to"))


def _urn(page_id: int | None) -> bytes:
    return b"<urn:page:%s>" % (b"" if page_id is None else b"%d" % page_id)


def warc_record(page_id: int | None, url: str, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """One WARC/1.1 record: the whole HTTP response, or for a revisit its headers alone."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + payload if refers_to is None else http
    # Header values are one line; a line break in an address would end it.
    address = url.replace("\r", "%0D").replace("\n", "%0A").encode()
    head = [
        b"WARC/1.1", b"WARC-Type: " + (b"response" if refers_to is None else b"revisit"),
        b"WARC-Record-ID: " + _urn(page_id), b"WARC-Date: 1970-01-01T00:00:00Z", b"WARC-Target-URI: " + address,
        b"WARC-Payload-Digest: sha1:" + base64.b32encode(bytes.fromhex(digest)),
        b"Content-Type: application/http; msgtype=response", b"Content-Length: %d" % len(block),
    ]
    if refers_to is not None:
        head += [b"WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                 b"WARC-Refers-To: " + _urn(refers_to)]
    return b"\r\n".join(head) + b"\r\n\r\n" + block + b"\r\n\r\n"


def _row_records(batch: pa.RecordBatch) -> Iterator[bytes]:
    for page_id, url, payload, digest, refers_to in zip(*(c.to_pylist() for c in batch.columns)):
        yield warc_record(page_id, url, payload, digest, refers_to)


def train_dictionary(pages: DataFrame, dictionary_bytes: int = 112_640, sample_bytes: int = 6_000_000, sample_rows: int = 2_000) -> bytes:
    """Build a dictionary from records of ``pages``; empty if they are too few or too small.

    It sees the records of at most ``sample_rows`` pages, those with the
    smallest hash of ``page_id``, as long as their payloads together stay
    within ``sample_bytes``.
    """
    size = F.octet_length(F.col("html").cast("string"))
    chosen, total = [], 0
    for r in (pages.select("page_id", size.alias("size")).where("page_id IS NOT NULL AND size > 0")
              .orderBy(F.xxhash64("page_id"), "page_id").limit(sample_rows).collect()):
        if total + r["size"] <= sample_bytes:
            chosen.append(r["page_id"])
            total += r["size"]
    if len(chosen) < 8:
        return b""
    rows = pages.where(F.col("page_id").isin(chosen)).select("page_id", "url", "html").collect()
    samples = [warc_record(r["page_id"], r["url"] or "", (r["html"] or "").encode(), "00" * 20, None) for r in rows]
    try:
        return zstandard.train_dictionary(dictionary_bytes, samples).as_bytes()
    except zstandard.ZstdError:  # too little to learn from
        return b""


def write_archives(records: DataFrame, path: str, dictionary: bytes = b"", level: int = 3) -> None:
    """Write the rows of ``choose_records`` as archives under ``path``, one file for each task."""

    def frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shared = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        packer = zstandard.ZstdCompressor(level=level, dict_data=shared, write_checksum=True)
        head = struct.pack("<II", DICTIONARY_FRAME, len(dictionary)) + dictionary
        for batch in batches:
            out = [packer.compress(r) for r in _row_records(batch)]
            if out:
                out[0], head = head + out[0], b""
            yield pa.RecordBatch.from_arrays([pa.array(out, pa.binary())], ["value"])

    columns = records.select("page_id", "url", "payload", "payload_digest", "refers_to")
    (columns.mapInArrow(frames, "value binary").select(F.col("value").cast("string").alias("value"))
     .write.option("lineSep", EMPTY_FRAME.decode("ascii")).text(path))


def archive_records(data: bytes) -> Iterator[bytes]:
    """The records of one archive file, each unpacked on its own."""
    at, view = 0, memoryview(data)
    unpacker = zstandard.ZstdDecompressor()
    while at < len(data):
        (magic,) = struct.unpack_from("<I", data, at)
        if magic in SKIPPABLE:
            (size,) = struct.unpack_from("<I", data, at + 4)
            if magic == DICTIONARY_FRAME and size:
                unpacker = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(data[at + 8 : at + 8 + size]))
            at += 8 + size
        elif magic == FRAME:
            # The frame ends where the unpacker stops reading.
            one = unpacker.decompressobj()
            size = zstandard.frame_content_size(view[at : at + 18])
            end = at + size + (size >> 8) + 128  # no frame is longer than this
            record = one.decompress(view[at:end])
            yield record
            at = min(end, len(data)) - len(one.unused_data)
        else:
            raise ValueError(f"not a Zstandard frame at byte {at}")


def parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """The headers of a WARC record and its block."""
    head, _, rest = record.partition(b"\r\n\r\n")
    lines = head.decode("utf-8").split("\r\n")
    if not lines[0].startswith("WARC/"):
        raise ValueError("not a WARC record")
    headers = dict(line.split(": ", 1) for line in lines[1:])
    return headers, rest[: int(headers["Content-Length"])]


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read archives back: one row for each record.

    Returns ``page_id``, ``payload_bytes`` and ``payload_digest`` of the full
    payload, ``record_type`` (``response`` or ``revisit``), ``refers_to``,
    ``url`` and ``payload`` (null for a revisit).
    """

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url", "payload"]
        types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.binary()]
        number = lambda urn: int(digits) if (digits := urn.removeprefix("<urn:page:").removesuffix(">")) else None

        def packed(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

        for batch in batches:
            for data in batch.column(0):
                rows, held = [], 0
                for record in archive_records(data.as_py()):
                    head, block = parse_record(record)
                    http, _, payload = block.partition(b"\r\n\r\n")
                    whole = head["WARC-Type"] == "response"
                    size = int(http.rpartition(b"Content-Length: ")[2])
                    digest = base64.b32decode(head["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
                    refers = None if whole else number(head["WARC-Refers-To"])
                    rows.append((number(head["WARC-Record-ID"]), size, digest, head["WARC-Type"], refers,
                                 head["WARC-Target-URI"], payload if whole else None))
                    held += len(record)
                    if held > 16_000_000:
                        yield packed(rows)
                        rows, held = [], 0
                if rows:
                    yield packed(rows)

    files = spark.read.format("binaryFile").load(path).select("content")
    return files.mapInArrow(
        records, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, url string, payload binary")


def archive_pages(pages: DataFrame, path: str, min_bytes: int = 1000) -> DataFrame:
    """Archive every page under ``path``, then return what the archives hold.

    An empty table gives an archive without records.  Rows that repeat a
    ``page_id`` are each archived.
    """
    write_archives(choose_records(spread(pages), min_bytes), path, train_dictionary(pages))
    return read_archives(pages.sparkSession, path)
