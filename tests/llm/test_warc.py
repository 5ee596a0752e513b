"""WARC archives: exact round trips, revisits and selective reads."""

import gzip
from base64 import b32encode
from hashlib import sha1

import pytest
from pyspark.sql import functions as F

from slowship.llm.storage import file_system
from slowship.llm.warc import parse, ranges, read_records, record, write_archives

SCHEMA = "page_id long, url string, html string, key string, kept int"


def made_up_pages():
    htmls = ["", None, "<p>é</p>", "a\r\n\r\nb", "x" * 300_000] + ["<p>same</p>"] * 40 + [f"<p>{i}</p>" for i in range(60)]
    return [(7 * i % 1009, None if i == 3 else f"http://site{i % 3}.example/{i}", h) for i, h in enumerate(htmls)]


def test_round_trip(spark, tmp_path):
    pages = made_up_pages()
    df = spark.createDataFrame([(*p, "clash", 1) for p in pages], SCHEMA).repartition(5)
    index = write_archives(df, f"file://{tmp_path}/archives")
    rows = {r.page_id: r for r in read_records(index).collect()}
    assert len(rows) == index.count() == len(pages)
    for page_id, url, html in pages:
        body = (html or "").encode()
        kept = max(p for p, _, h in pages if (h or "") == (html or ""))
        r = rows[page_id]
        assert (r.payload_bytes, r.payload_digest, r.url) == (len(body), b32encode(sha1(body).digest()).decode(), url)
        assert (r.record_type, r.refers_to) == (("response", None) if page_id == kept else ("revisit", kept))
        assert r.payload == (body if page_id == kept else None)
    some = index.where(F.col("url").startswith("http://site1"))
    assert {r.page_id for r in read_records(some).collect()} == {p for p, u, _ in pages if u and "site1" in u}
    path = index.first().path
    system, place = file_system(path)
    with system.open_input_stream(place, compression=None) as file:
        whole = gzip.decompress(file.read())
    assert whole.startswith(b"WARC/1.1\r\n") and whole.endswith(b"\r\n\r\n")
    assert write_archives(df, f"{tmp_path}/more", min_bytes=12).where("record_type = 'revisit'").count() == 0


def test_a_damaged_payload_is_an_error():
    digest = b32encode(sha1(b"<p>text</p>").digest()).decode()
    data = record(1, "u", b"<p>text</p>", 11, digest, None)
    assert parse(data)["payload"] == b"<p>text</p>"
    with pytest.raises(ValueError):
        parse(data.replace(b"text", b"tent"))


def test_ranges_are_merged():
    near, far = [("a", 0, 10), ("a", 10, 5), ("a", 100, 5)], [("a", 10 ** 7, 1), ("b", 0, 3)]
    assert [(p, s, e, len(x)) for p, s, e, x in ranges(near + far)] == [("a", 0, 105, 3), ("a", 10 ** 7, 10 ** 7 + 1, 1), ("b", 0, 3, 1)]


def test_null_and_repeated_ids_and_no_rows(spark, tmp_path):
    df = spark.createDataFrame([(None, "u", "a", "", 0), (5, "u", "a", "", 0), (5, "u", "a", "", 0), (None, None, "b", "", 0), (None, None, "b", "", 0)], SCHEMA)
    rows = read_records(write_archives(df, f"{tmp_path}/odd")).collect()
    assert sorted((r.page_id or 0, r.record_type, r.refers_to or 0) for r in rows) == [
        (0, "response", 0), (0, "response", 0), (0, "revisit", 5), (5, "response", 0), (5, "response", 0)]
    assert read_records(write_archives(df.limit(0), f"{tmp_path}/none")).count() == 0
