"""Removal of documents that hold passages of a benchmark.

The normalised word windows of the benchmark items form a hash set that is
broadcast.  Every document is scanned window by window; a window whose hash is in
the set is then compared word by word, so chance hits don't count.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slowship.llm.storage import written
from slowship.llm.text_bytes import LETTERS, LOWER, hash_ranges, hash_words, pieces, word_bounds
from slowship.sources.tables import table_path

WINDOW = 13
#: A document is contaminated if at least one word in so many is part of a benchmark window.
WORDS_PER_HIT = 20
#: Windows of one broadcast hash set; a larger benchmark is scanned for in several passes.
BLOCK_WINDOWS = 1_000_000

_BITMAP_BITS = 22


class Windows:
    """Hash set of benchmark windows, by their number of words."""

    def __init__(self):
        self.found: dict[int, dict[int, dict[bytes, set[str]]]] = defaultdict(lambda: defaultdict(lambda: defaultdict(set)))
        self.size = 0

    def add(self, item: str | None, text: str | None, window: int) -> None:
        data = np.frombuffer((text or "").encode(), np.uint8)
        start, end = word_bounds(data, np.array([0, len(data)]), LETTERS)
        length = min(window, len(start))
        if length:
            hashes = window_hashes(data, start, end, length)
            for i, h in enumerate(hashes.tolist()):
                self.found[length][h][window_text(data, start, end, i, length)].update([] if item is None else [item])
            self.size += len(hashes)

    def frozen(self) -> list[tuple[int, np.ndarray, dict]]:
        """For each window length a bitmap of the hashes' first bits, and the windows by hash."""
        out = []
        for length, by_hash in sorted(self.found.items()):
            bitmap = np.zeros(1 << _BITMAP_BITS, bool)
            bitmap[np.fromiter(by_hash, np.uint64, len(by_hash)) >> np.uint64(64 - _BITMAP_BITS)] = True
            out.append((length, bitmap, {h: {w: sorted(i) for w, i in x.items()} for h, x in by_hash.items()}))
        return out


def window_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray, length: int) -> np.ndarray:
    first = np.arange(len(start) - length + 1)
    return hash_ranges(hash_words(data, start, end), first, first + length)


def window_text(data: np.ndarray, start: np.ndarray, end: np.ndarray, i: int, length: int) -> bytes:
    return b" ".join(data[a:b].tobytes() for a, b in zip(start[i:i + length], end[i:i + length])).translate(LOWER)


def _scan_piece(data: np.ndarray, bounds: np.ndarray, windows: list) -> tuple[np.ndarray, dict, dict]:
    """Words per text; for the texts with hits, the places of hit words and the items."""
    start, end = word_bounds(data, bounds, LETTERS)
    first = np.searchsorted(start, bounds)  # of each text's words
    owner = np.repeat(np.arange(len(bounds) - 1), np.diff(first))
    words = hash_words(data, start, end)
    places, items = defaultdict(set), defaultdict(set)
    for length, bitmap, by_hash in windows:
        if len(start) < length:
            continue
        at = np.arange(len(start) - length + 1)
        hashes = hash_ranges(words, at, at + length)
        at = np.flatnonzero(bitmap[hashes >> np.uint64(64 - _BITMAP_BITS)])
        at = at[owner[at] == owner[at + length - 1]]
        for i, h in zip(at.tolist(), hashes[at].tolist()):
            if h in by_hash and (found := by_hash[h].get(window_text(data, start, end, i, length))) is not None:
                text = int(owner[i])
                places[text].update(range(i - int(first[text]), i - int(first[text]) + length))
                items[text].update(found)
    return np.diff(first), places, items


def _scan(rows: DataFrame, windows: list, last: bool) -> DataFrame:
    """Add the hits of one hash set to ``rows`` (row, text, n_words, places, items)."""
    shared = rows.sparkSession.sparkContext.broadcast(windows)

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_words, places, items = [], [], []
            for data, bounds in pieces(batch["text"]):
                count, at, found = _scan_piece(data, bounds, shared.value)
                n_words.append(count)
                places += [sorted(at.get(i, ())) for i in range(len(count))]
                items += [sorted(found.get(i, ())) for i in range(len(count))]
            if "places" in batch.schema.names:
                places = [a + b for a, b in zip(batch["places"].to_pylist(), places)]
                items = [a + b for a, b in zip(batch["items"].to_pylist(), items)]
            yield pa.record_batch({
                "row": batch["row"], "text": pa.nulls(batch.num_rows, pa.string()) if last else batch["text"],
                "n_words": pa.array(np.concatenate(n_words or [np.zeros(0, np.int64)])),
                "places": pa.array(places, pa.list_(pa.int64())), "items": pa.array(items, pa.list_(pa.string()))})
            pa.default_memory_pool().release_unused()  # the worker lives on after this task

    row = rows.schema["row"].dataType.simpleString()
    return rows.mapInArrow(scanned, f"row {row}, text string, n_words long, places array<bigint>, items array<string>")


def benchmark_blocks(benchmark: DataFrame, window: int = WINDOW, size: int = BLOCK_WINDOWS) -> Iterator[list]:
    """Hash sets of about ``size`` windows that together hold all of ``benchmark`` (item_id, text)."""
    held, blocks = Windows(), 0
    for item in benchmark.select(F.col("item_id").cast("string"), "text").toLocalIterator():
        held.add(item.item_id, item.text, window)
        if held.size >= size:
            yield held.frozen()
            held, blocks = Windows(), blocks + 1
    if held.size or not blocks:
        yield held.frozen()


def find_hits(rows: DataFrame, benchmark: DataFrame, window: int = WINDOW, size: int = BLOCK_WINDOWS) -> DataFrame:
    """``rows`` (row, text) with n_words, n_hit and ``items``, the sorted ids of the items found.

    One pass over the texts for each block of the benchmark, without a shuffle.
    """
    blocks = benchmark_blocks(benchmark, window, size)
    block = next(blocks)
    while block is not None:
        following = next(blocks, None)
        rows, block = _scan(rows, block, last=following is None), following
        if block is not None:
            rows = written(rows, "benchmark-hits")  # so that no task holds two blocks
    return rows.select("row", "n_words", F.size(F.array_distinct("places")).cast("long").alias("n_hit"),
                       F.array_sort(F.array_distinct("items")).alias("items"))


def contaminated() -> Column:
    return (F.col("n_hit") > 0) & (WORDS_PER_HIT * F.col("n_hit") >= F.col("n_words"))


def judge_contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Compare every row of ``docs`` (doc_id, text) with all items of ``benchmark`` (item_id, text).

    Returns doc_id, n_words, n_hit (words inside any benchmark window), n_items,
    items_sha256 (of the items' ids, sorted as strings and joined by commas) and
    contaminated.  An item of fewer words than a window is one window.  Null and
    empty texts have no words.  An item without an id counts for n_hit only;
    items that share an id count once.  Other columns are ignored.
    """
    found = find_hits(docs.select(F.struct("doc_id").alias("row"), "text"), benchmark, window)
    return found.select("row.doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), contaminated().alias("contaminated"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """The rows of ``docs`` that ``judge_contamination`` finds clean, with all their columns."""
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), "text")
    kept = find_hits(rows, benchmark, window).where(~contaminated())
    return kept.select(*[F.col("row").getField(c).alias(c) for c in docs.columns])


def judge_contamination_job(spark: SparkSession, root: str) -> DataFrame:
    """Contamination of the ``documents`` table by the ``benchmark`` table under ``root``."""
    return judge_contamination(spark.read.parquet(table_path(root, "documents")), spark.read.parquet(table_path(root, "benchmark")))
