"""WARC archives of web pages, with an index that is read first.

Each task writes one archive and returns an index row for every record: file, offset,
length, URL and digest.  Readers select rows of the index, sort them by place and
merge neighbouring byte ranges, so an archive is read in few long pieces.

A record is a gzip member of its own (WARC 1.1, ISO 28500).  Of pages with equal
payloads one is stored whole; the others are revisit records that point to it.
"""

from __future__ import annotations

import os
import re
import uuid
import zlib
from base64 import b32encode
from collections.abc import Iterator
from hashlib import sha1

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slowship.llm.storage import file_system, written
from slowship.session import run_dir
from slowship.sources.tables import table_path

#: Fixed, so that the same pages always give the same archives.
DATE = "1970-01-01T00:00:00Z"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Ranges that lie closer than this are read together ...
MAX_GAP = 1 << 16
#: ... up to about this many bytes at a time.
MAX_READ = 1 << 23
INDEX = "path string, offset long, length long, url string, digest string, page_id long, record_type string"
_HEADER = re.compile(rb"([^:\r\n]+): *([^\r\n]*)\r\n")


def record(page_id: int | None, url: str | None, payload: bytes, size: int, digest: str, refers_to: int | None) -> bytes:
    """One WARC record; a revisit holds the HTTP header alone."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    block = http + payload
    fields = [("WARC-Type", "response" if refers_to is None else "revisit"), ("WARC-Record-ID", f"<urn:page:{'' if page_id is None else page_id}>"),
              ("WARC-Date", DATE), ("WARC-Target-URI", None if url is None else re.sub(r"[\r\n]", " ", url)),
              ("WARC-Payload-Digest", f"sha1:{digest}"), ("Content-Type", "application/http; msgtype=response"), ("Content-Length", len(block))]
    if refers_to is not None:
        fields += [("WARC-Profile", PROFILE), ("WARC-Refers-To", f"<urn:page:{refers_to}>")]
    head = "".join(f"{name}: {value}\r\n" for name, value in fields if value is not None)
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def parse(data: bytes) -> dict:
    """What a record says: page_id, url, payload (None for a revisit), payload_bytes, payload_digest, record_type, refers_to."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = {k.lower(): v.decode() for k, v in _HEADER.findall(head + b"\r\n")}
    block = rest[:int(fields[b"content-length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    size = int(dict((k.lower(), v) for k, v in _HEADER.findall(http + b"\r\n"))[b"content-length"])
    page = lambda uri: int(uri) if (uri := uri[len("<urn:page:"):-1]) else None
    response = fields[b"warc-type"] == "response"
    if response and (len(payload), f"sha1:{b32encode(sha1(payload).digest()).decode()}") != (size, fields[b"warc-payload-digest"]):
        raise ValueError(f"the payload of record {fields[b'warc-record-id']} is damaged")
    return {"page_id": page(fields[b"warc-record-id"]), "url": fields.get(b"warc-target-uri"), "payload": payload if response else None,
            "payload_bytes": size, "payload_digest": fields[b"warc-payload-digest"].removeprefix("sha1:"), "record_type": fields[b"warc-type"],
            "refers_to": None if response else page(fields[b"warc-refers-to"])}


def write_archives(pages: DataFrame, folder: str, min_bytes: int = 0) -> DataFrame:
    """Write a record for every row of ``pages`` (page_id, url, html) below ``folder``; return the index.

    The payload is the html in UTF-8; null counts as empty.  Of equal payloads
    of at least ``min_bytes``, the page of the largest page_id is the response that the
    others revisit; rows that repeat that page_id are responses too.  Rows
    without a page_id are revisits where another page has their payload, else responses.
    """
    rows = pages.select(F.col("page_id").cast("long"), "url", F.coalesce(F.col("html"), F.lit("")).alias("html"))
    keyed = rows.select("page_id", "url", "html", F.unhex(F.sha1(F.col("html").cast("binary"))).alias("key"))
    shared = written(keyed.where(F.octet_length("html") >= min_bytes).groupBy("key").agg(F.max("page_id").alias("kept"), F.count("*").alias("pages"))
                     .where("pages > 1").select("key", "kept"), "shared-payloads")
    placed = keyed.join(shared, "key", "left").select(
        "page_id", "url", F.when(F.col("kept").eqNullSafe(F.col("page_id")) | F.col("kept").isNull(), None).otherwise(F.col("kept")).alias("refers_to"), "html")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, at = f"{folder}/{uuid.uuid4().hex}.warc.gz", 0
        system, place = file_system(path)
        system.create_dir(os.path.dirname(place), recursive=True)
        with system.open_output_stream(place, compression=None) as file:  # each record is compressed on its own
            for batch in batches:
                index = []
                for page_id, url, refers_to, html in zip(*(c.to_pylist() for c in batch.columns)):
                    payload = html.encode()
                    digest = b32encode(sha1(payload).digest()).decode()
                    data = record(page_id, url, payload if refers_to is None else b"", len(payload), digest, refers_to)
                    packed = zlib.compress(data, 1, wbits=31)
                    file.write(packed)
                    index.append((path, at, len(packed), url, digest, page_id, "response" if refers_to is None else "revisit"))
                    at += len(packed)
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*index), _INDEX_TYPES)], names=_INDEX_NAMES) if index else _NO_INDEX

    return written(placed.mapInArrow(write, INDEX), "warc-index")


_INDEX_NAMES = [c.split()[0] for c in INDEX.split(", ")]
_INDEX_TYPES = [{"string": pa.string(), "long": pa.int64()}[c.split()[1]] for c in INDEX.split(", ")]
_NO_INDEX = pa.RecordBatch.from_arrays([pa.array([], t) for t in _INDEX_TYPES], names=_INDEX_NAMES)
_RECORD = pa.schema([("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("record_type", pa.string()),
                     ("refers_to", pa.int64()), ("url", pa.string()), ("payload", pa.binary())])


def ranges(places: list[tuple[str, int, int]]) -> Iterator[tuple[str, int, int, list[tuple[int, int]]]]:
    """Merge sorted (path, offset, length) into reads: path, start, end and the records inside."""
    path, start, end, inside = None, 0, 0, []
    for file, offset, length in places:
        if inside and (file != path or offset > end + MAX_GAP or offset + length > start + MAX_READ):
            yield path, start, end, inside
            inside = []
        if not inside:
            path, start, end = file, offset, offset
        inside.append((offset, length))
        end = max(end, offset + length)
    if inside:
        yield path, start, end, inside


def read_records(index: DataFrame, payloads: bool = True) -> DataFrame:
    """The records that the rows of ``index`` name: page_id, payload_bytes, payload_digest, record_type, refers_to, url, payload.

    Size and digest are those of the full payload, also for revisits, whose
    payload is null.  ``payloads=False`` leaves all of them null.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file, name = None, None
        for batch in batches:
            for path, start, end, inside in ranges(list(zip(*(c.to_pylist() for c in batch.columns)))):
                if path != name:
                    if file:
                        file.close()
                    system, place = file_system(path)
                    file, name = system.open_input_file(place), path
                data = file.read_at(end - start, start)
                found = [parse(zlib.decompress(data[at - start:at - start + size], wbits=31)) for at, size in inside]
                yield pa.RecordBatch.from_pylist(found if payloads else [x | {"payload": None} for x in found], _RECORD)
        if file:
            file.close()

    spark = index.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    places = index.select("path", "offset", "length").repartitionByRange(parts, "path", "offset").sortWithinPartitions("path", "offset")
    return places.mapInArrow(read, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, url string, payload binary")


def archive_pages_job(spark: SparkSession, root: str) -> DataFrame:
    """Archive the ``pages`` table under ``root`` and read every record back."""
    index = write_archives(spark.read.parquet(table_path(root, "pages")), run_dir(spark, "archives"))
    return read_records(index, payloads=False).drop("payload")
