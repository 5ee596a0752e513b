"""Near-duplicate documents by SimHash fingerprints (Charikar, 2002).

Every text gets a 64-bit fingerprint of its word shingles.  Fingerprints within
a few bits of each other are linked, and linked documents form components.

Two fingerprints that differ in at most d bits agree on at least k of d + k bit
segments.  Each distinct fingerprint is therefore sent once per choice of k
segments to the group that shares those bits, and inside the groups a
Gray-ordered index finds the links.  Every group yields a star, not all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from slowship.llm.components import connected_components
from slowship.llm.gray_index import link_groups
from slowship.llm.storage import written
from slowship.sources.tables import table_path

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42
#: Fingerprints that a group of unrelated texts should hold at most.
GROUP_SIZE = 2000
_LOWER = bytes.maketrans(ascii_uppercase.encode(), ascii_lowercase.encode())
_BATCH = 1 << 16


def fingerprint(text: bytes | None, size: int = SHINGLE_WORDS) -> int:
    """Majority vote of the bits of the hashes of all ``size``-word shingles.

    A-Z count as lower case.  A text of fewer words is one shingle; one without
    words gets 0.
    """
    words = (text or b"").translate(_LOWER).split()
    if not words:
        return 0
    grams = [b" ".join(words)] if len(words) < size else map(b" ".join, zip(*(words[i:] for i in range(size))))
    total = max(1, len(words) - size + 1)
    hashes = np.fromiter(map(xxh64_intdigest, grams, repeat(SEED)), np.uint64, total)
    votes = np.zeros(64, np.int64)
    for i in range(0, total, _BATCH):
        votes += np.unpackbits(hashes[i:i + _BATCH].view(np.uint8)).reshape(-1, 64).sum(0, dtype=np.int64)
    return int(np.packbits(2 * votes > total).view(np.uint64)[0])


def fingerprints(docs: DataFrame, size: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, text_hash, print) for every row of ``docs``; ``print`` holds the 64 bits as a long."""
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.fromiter((fingerprint(x.as_py(), size) for x in batch["text"]), np.uint64, batch.num_rows)
            yield pa.record_batch({"doc_id": batch["doc_id"], "text_hash": batch["text_hash"], "print": pa.array(prints.view(np.int64))})

    return docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), F.col("text").cast("binary").alias("text")).mapInArrow(
        hashed, "doc_id long, text_hash long, print long")


def segment_masks(max_bits: int, distinct: int) -> list[int]:
    """Bit masks, as longs, of which two fingerprints within ``max_bits`` agree on at least one.

    More segments are combined the more fingerprints there are, so groups of
    unrelated texts stay small.
    """
    shared = 1
    while distinct > GROUP_SIZE * 2 ** (64 * shared // (max_bits + shared)) and max_bits + shared < 16:
        shared += 1
    cuts = np.linspace(0, 64, max_bits + shared + 1).astype(int)
    parts = [(1 << int(b)) - (1 << int(a)) for a, b in zip(cuts, cuts[1:])]
    return [m - (1 << 64) if m >> 63 else m for m in map(sum, combinations(parts, shared))]


def link_prints(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) that connect the distinct values of ``print`` as far as ``max_bits`` reaches.

    Every group of a shared bit pattern gives one star for each of its
    components, which connects the same values as all their pairs would.
    """
    masks = F.array(*[F.lit(m) for m in segment_masks(max_bits, prints.count())])

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def stars(rows: pa.Table) -> pa.RecordBatch:
            part, key, value = (rows[c].to_numpy() for c in ("part", "key", "print"))
            group = np.cumsum(np.r_[False, (part[1:] != part[:-1]) | (key[1:] != key[:-1])])
            root = link_groups(value.view(np.uint64), group, max_bits)
            moved = root != np.arange(len(root))
            return pa.record_batch({"a": pa.array(value[moved]), "b": pa.array(value[root[moved]])})

        held = None
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            held = pa.concat_tables([held, rows]) if held else rows
            last = (held["part"][-1].as_py(), held["key"][-1].as_py())
            if held.num_rows >= _BATCH and (held["part"][0].as_py(), held["key"][0].as_py()) != last:
                whole = int(np.flatnonzero((held["part"].to_numpy() != last[0]) | (held["key"].to_numpy() != last[1]))[-1]) + 1
                yield stars(held[:whole])
                held = held[whole:]
        if held:
            yield stars(held)

    return (prints.select("print", F.posexplode(masks).alias("part", "mask"))
            .select("part", F.col("print").bitwiseAND(F.col("mask")).alias("key"), "print")
            .repartition("part", "key").sortWithinPartitions("part", "key")
            .mapInArrow(linked, "a long, b long"))


def components(docs: DataFrame, size: int, max_bits: int) -> DataFrame:
    """``fingerprints`` with ``first``, the (no_id, doc_id, text_hash) that comes first in each row's component."""
    rows = written(fingerprints(docs, size), "fingerprints")
    prints = written(rows.groupBy("print").agg(F.min(_member()).alias("first")), "distinct-fingerprints")
    roots = connected_components(link_prints(prints, max_bits)).withColumnRenamed("node", "print")
    rooted = prints.join(roots, "print", "left").select("print", "first", F.coalesce("root", "print").alias("root"))
    firsts = rooted.groupBy("root").agg(F.min("first").alias("first"))
    return rows.join(written(rooted.select("print", "root").join(firsts, "root").select("print", "first"), "fingerprint-components"), "print")


def _member() -> Column:
    return F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash")


def near_duplicates(docs: DataFrame, size: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Component of near-duplicate texts for every row of ``docs`` (doc_id, text).

    Returns doc_id, fingerprint (16 lower-case hex digits) and component_id, the
    smallest doc_id that links reach.  Null, empty and blank texts share
    fingerprint zero, which is linked like any other.  Rows with a null doc_id
    are members but never name a component.  Other columns are ignored.
    """
    return components(docs, size, max_bits).select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), F.col("first.doc_id").alias("component_id"))


def drop_near_duplicates(docs: DataFrame, size: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with one row of each component, that of the smallest doc_id.

    Rows are told apart by doc_id and text, so different texts under one doc_id,
    or without any, are judged each on its own.
    """
    found = written(components(docs, size, max_bits).groupBy("doc_id", "text_hash").agg(
        F.min(_member() != F.col("first")).alias("extra"), F.count("*").alias("copies")), "near-duplicates")
    extra = found.where("extra").select(F.col("doc_id").alias("extra_id"), F.col("text_hash").alias("extra_hash"))
    # The list of extra documents grows with the corpus, so it is never broadcast: one plan for every size.
    same = docs["doc_id"].cast("long").eqNullSafe(extra["extra_id"]) & (F.xxhash64(docs["text"]) == extra["extra_hash"])
    kept = docs.join(extra.hint("merge"), same, "left_anti")
    return kept if found.where("not extra and copies > 1").isEmpty() else kept.dropDuplicates(["doc_id", "text"])


def near_duplicates_job(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints and components of the ``documents`` table under ``root``."""
    return near_duplicates(spark.read.parquet(table_path(root, "documents")))
