"""Web archives (WARC 1.1) compressed record by record with a shared Zstandard dictionary.

An archive starts with a skippable frame that holds the dictionary, and every record
is a frame of its own, so any record can be read alone.  Spark's text writer stores
the files, on whatever file system the session uses: its line separator is an empty
skippable frame, which readers of Zstandard pass over.  A page whose payload another
record holds already is written as a revisit, without the payload.
"""

from __future__ import annotations

import base64
import hashlib
import io
import struct
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import new_folder, ship_package

ARCHIVE_BYTES = 32 << 20
DICTIONARY_BYTES, SAMPLE_BYTES = 64 << 10, 4 << 20
#: The frame that a dictionary stands in, and an empty frame that readers skip.
DICTIONARY_MAGIC, EMPTY_FRAME = b"\x5d\x2a\x4d\x18", "P*M\x18\0\0\0\0"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: A payload that at least one in HOT_SHARE pages carries is looked up by broadcast; there are at most HOT_SHARE of them.
HOT_SHARE = 1000

RECORD = pa.schema([("record_id", pa.string()), ("record_type", pa.string()), ("target_uri", pa.string()), ("payload_digest", pa.string()), ("payload_bytes", pa.int64()), ("refers_to", pa.string()), ("payload", pa.binary())])


def mark_revisits(pages: DataFrame, page_id: str, payload: str, least_bytes: int = 0) -> DataFrame:
    """pages with `_body`, `_digest` and `_refers_to`: of equal payloads of `least_bytes` or more, all but the largest id refer to that one.

    Repeated rows with the largest id all keep their payload, and so do rows without
    id if no copy has one.  A null payload is an empty one.
    """
    spark = pages.sparkSession
    body = F.coalesce(F.col(payload).cast("binary"), F.lit(b""))
    marked = pages.withColumns({"_body": body, "_digest": F.unhex(F.sha1(body))})
    seen = marked.where(F.octet_length("_body") >= least_bytes).groupBy("_digest").agg(F.max(page_id).alias("_first"), F.count("*").alias("_n"))
    folder = new_folder(spark, "repeated-payloads")
    seen.where("_n > 1 and _first is not null").write.parquet(folder)  # its size decides how the join below is done
    repeated, total = spark.read.parquet(folder), pages.count()
    hot = F.col("_n") * HOT_SHARE >= total
    marked = marked.join(F.broadcast(repeated.where(hot).select("_digest", F.col("_first").alias("_hot"))), "_digest", "left")
    marked = marked.join(repeated.where(~hot).select("_digest", "_first"), "_digest", "left")
    first = F.coalesce("_hot", "_first")
    return marked.withColumn("_refers_to", F.when(~first.eqNullSafe(F.col(page_id)), first)).drop("_hot", "_first")


def warc_record(fields: dict[str, str | None], block: bytes) -> bytes:
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}", "", ""]).encode() + block + b"\r\n\r\n"


def page_record(page_id: str | None, url: str | None, body: bytes, digest: bytes, refers_to: str | None, date: str) -> bytes:
    """A response with the payload, or a revisit with the response's head alone."""
    urn = f"urn:page:{page_id or ''}"
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\nContent-Length: {len(body)}\r\n\r\n".encode()
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<{urn}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(url, safe="!#$%&'()*+,/:;=?@[]~") if url else urn,
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(digest).decode()}",
        "WARC-Profile": None if refers_to is None else SAME_PAYLOAD,
        "WARC-Refers-To": None if refers_to is None else f"<urn:page:{refers_to}>",
        "Content-Type": "application/http;msgtype=response",
    }
    return warc_record(fields, head if refers_to is not None else head + body)


def train(records: list[bytes]) -> zstandard.ZstdCompressionDict | None:
    """A dictionary of what the records have in common; None if there are too few to learn from."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, records)
    except zstandard.ZstdError:
        return None


def pack_archives(records: Iterator[bytes], archive_bytes: int, date: str) -> Iterator[bytes]:
    """Whole archives of about `archive_bytes`; the first records up to SAMPLE_BYTES teach the dictionary of all."""
    sample, size = [], 0
    for record in records:
        sample.append(record)
        size += len(record)
        if size >= SAMPLE_BYTES:
            break
    if not sample:
        return
    dictionary = train(sample)
    packer = zstandard.ZstdCompressor(dict_data=dictionary)
    start = packer.compress(warc_record({"WARC-Type": "warcinfo", "WARC-Record-ID": "<urn:tessera:archive>", "WARC-Date": date, "Content-Type": "application/warc-fields"}, b"format: WARC File Format 1.1\r\n"))
    if dictionary:
        data = dictionary.as_bytes()
        start = DICTIONARY_MAGIC + struct.pack("<I", len(data)) + data + start
    archive = bytearray(start)
    for part in (sample, records):
        for record in part:
            archive += packer.compress(record)
            if len(archive) >= archive_bytes:
                yield bytes(archive)
                archive = bytearray(start)
    if len(archive) > len(start):
        yield bytes(archive)


def write_archives(pages: DataFrame, page_id: str = "page_id", url: str = "url", payload: str = "html", least_bytes: int = 0, archive_bytes: int = ARCHIVE_BYTES) -> str:
    """Write a record for every row to archives in a new folder, whose name is returned."""
    spark = pages.sparkSession
    ship_package(spark)
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    marked = mark_revisits(pages.select(page_id, url, payload), page_id, payload, least_bytes)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (page_record(*(v.as_py() for v in row), date) for batch in batches for row in zip(*batch.columns))
        for archive in pack_archives(records, archive_bytes, date):
            yield pa.RecordBatch.from_arrays([pa.array([archive], pa.binary())], names=["archive"])

    folder = new_folder(spark, "archives")
    rows = marked.select(F.col(page_id).cast("string"), F.col(url), "_body", "_digest", F.col("_refers_to").cast("string"))
    archives = rows.mapInArrow(pack, "archive binary").select(F.col("archive").cast("string"))
    archives.write.option("lineSep", EMPTY_FRAME).option("maxRecordsPerFile", 1).text(folder)
    return folder


def read_records(archive: bytes) -> Iterator[dict]:
    """The pages' records of an archive; a payload that doesn't fit its digest is an error."""
    dictionary = None
    if archive.startswith(DICTIONARY_MAGIC):
        dictionary = zstandard.ZstdCompressionDict(archive[8 : 8 + struct.unpack_from("<I", archive, 4)[0]])
    stream = io.BufferedReader(zstandard.ZstdDecompressor(dict_data=dictionary).stream_reader(archive, read_across_frames=True), 1 << 16)
    while stream.readline():
        fields = dict(line.decode().rstrip("\r\n").split(": ", 1) for line in iter(stream.readline, b"\r\n"))
        block = stream.read(int(fields["Content-Length"]))
        stream.read(4)
        if fields["WARC-Type"] == "warcinfo":
            continue
        head, _, payload = block.partition(b"\r\n\r\n")
        digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
        if fields["WARC-Type"] == "response" and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
            raise ValueError(f"damaged payload in {fields['WARC-Record-ID']}")
        page = lambda name: fields[name][len("<urn:page:") : -1] or None if name in fields else None
        yield {
            "record_id": page("WARC-Record-ID"),
            "record_type": fields["WARC-Type"],
            "target_uri": fields["WARC-Target-URI"],
            "payload_digest": digest,
            "payload_bytes": int(head.rpartition(b"Content-Length: ")[2]),
            "refers_to": page("WARC-Refers-To"),
            "payload": payload if fields["WARC-Type"] == "response" else None,
        }


def read_archives(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """All pages' records of the archives in a folder; a revisit has no payload of its own, but its size and digest."""
    ship_package(spark)
    schema = RECORD if payloads else RECORD.remove(RECORD.get_field_index("payload"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for archive in (a.as_py() for batch in batches for a in batch.column(0)):
            rows, size = [], 0
            for record in read_records(archive):
                if not payloads:
                    del record["payload"]
                rows.append(record)
                size += 200 + len(record.get("payload") or b"")
                if size > SAMPLE_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema=schema)
                    rows, size = [], 0
            yield pa.RecordBatch.from_pylist(rows, schema=schema)

    kinds = "record_id string, record_type string, target_uri string, payload_digest string, payload_bytes bigint, refers_to string"
    return spark.read.format("binaryFile").load(folder).select("content").mapInArrow(read, kinds + ", payload binary" * payloads)
