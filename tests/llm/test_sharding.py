"""Jump-hash sharding against a plain Python version of the algorithm."""

import zlib

import pytest
from pyspark.sql import functions as F

from slowship.llm.sharding import jump_hash, shard_documents

DOCS = "doc_id long, text string, shard string, _block int"


def jump(key: int, shards: int) -> int:
    shard, following = -1, 0
    while following < shards:
        shard = following
        key = (key * 2862933555777941757 + 1) % 2 ** 64
        following = int((shard + 1) * (2.0 ** 31 / ((key >> 33) + 1)))
    return shard


@pytest.mark.parametrize("shards", [1, 2, 8, 9, 100])
def test_same_shards_as_plain_python(spark, shards):
    keys = [0, 1, -1, 2 ** 63 - 1, -2 ** 63, 12345678901234567] + list(range(1000, 1300))
    rows = spark.createDataFrame([(k,) for k in keys], "k long").select("k", jump_hash(F.col("k"), shards)).collect()
    assert {r[0]: r[1] for r in rows} == {k: jump(k % 2 ** 64, shards) for k in keys}


def test_slots_sizes_and_growth(spark):
    texts = ["", None, "naïve", "x" * 200_000] + ["same text"] * 400
    docs = spark.createDataFrame([(i, t, "clash", 1) for i, t in enumerate(texts)], DOCS)
    rows = shard_documents(docs.repartition(5)).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    for r in rows:
        body = (texts[r.doc_id] or "").encode()
        assert (r["size"], r.text_crc32, r.law) == (len(body) + 1, zlib.crc32(body), "key")
        assert r.grown_shard in (r.shard, 8)
    for shard in range(8):
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots)))
    assert {r.doc_id: r.shard for r in rows} == {
        r.doc_id: r.shard for r in shard_documents(docs.where("doc_id % 2 = 0").unionByName(docs.where("doc_id % 2 = 1"))).collect()}


def test_repeated_and_null_ids_and_no_rows(spark):
    docs = spark.createDataFrame([(7, "a", None, None)] * 3 + [(None, "b", None, None)] * 2, DOCS)
    rows = shard_documents(docs).collect()
    assert len(rows) == 5
    assert len({(r.shard, r.slot) for r in rows}) == 5
    assert shard_documents(docs.limit(0)).count() == 0
