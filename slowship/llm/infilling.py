"""Rewriting of documents for training a model to fill in the middle (Bavarian et al., 2022).

A text is cut at two places into prefix, middle and suffix, and the middle moves
to the end behind markers.  To find the cuts, a Fenwick tree over blocks of the
text's bytes holds how many units and code points begin in each block: a
descent by powers of two leads to the block of a unit, and only that block is
searched for the place.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slowship.sources.tables import table_path

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Percent of the documents that are rewritten, and of these the share whose suffix comes first.
REWRITTEN, SUFFIX_FIRST = 90, 20
BLOCK_BYTES = 4096
_BLANKS = np.isin(np.arange(256), list(b" \t\n\x0b\f\r"))


class Cuts:
    """Finds the places of units in a UTF-8 text; a unit is a code point ('char') or a word with the blanks before it ('word')."""

    def __init__(self, text: bytes, unit: str = "char", block: int = BLOCK_BYTES):
        data = np.frombuffer(text, np.uint8)
        self.size, self.block = len(data), block
        self.chars = self.units = (data & 0xC0) != 0x80
        if unit == "word":
            blank = _BLANKS[data]
            self.units = blank & ~np.concatenate(([True], blank[:-1]))
            self.units[:1] = True
        starts = np.arange(0, len(data), block)
        counts = np.array([np.add.reduceat(x, starts, dtype=np.int64) for x in (self.units, self.chars)]) if len(data) else np.zeros((2, 0), np.int64)
        before = np.concatenate((np.zeros((2, 1), np.int64), counts.cumsum(1)), 1)
        node = np.arange(before.shape[1])
        self.tree = (before - before[:, node - (node & -node)]).T.tolist()
        self.total = int(before[0, -1])

    def find(self, unit: int) -> tuple[int, int]:
        """Byte offset and number of code points before the unit of this number, or at the end of the text."""
        at, left, chars, step = 0, unit, 0, 1 << len(self.tree).bit_length()
        while step := step >> 1:
            if at + step < len(self.tree) and self.tree[at + step][0] <= left:
                at += step
                left -= self.tree[at][0]
                chars += self.tree[at][1]
        start = at * self.block
        if start >= self.size:
            return self.size, chars
        offset = int(np.flatnonzero(self.units[start:start + self.block])[left])
        return start + offset, chars + int(np.count_nonzero(self.chars[start:start + offset]))


def rearrange(doc_id: int | str | None, text: str, unit: str = "char", seed: int = 1) -> dict:
    """The rewritten text of one document; the hash of its id decides on cuts and form."""
    data = text.encode()
    cuts = Cuts(data, unit)
    digest = sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    first, second, rewritten, order = (int(digest[i:i + 8], 16) for i in range(0, 32, 8))
    row = {"doc_id": doc_id, "n": cuts.total, "form": "plain", "prefix_chars": None, "middle_chars": None, "output": text}
    if not text or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)) or rewritten % 100 >= REWRITTEN:
        return row
    (start, before), (end, until) = (cuts.find(n) for n in sorted((first % (cuts.total + 1), second % (cuts.total + 1))))
    prefix, middle, suffix = PREFIX + data[:start].decode(), MIDDLE + data[start:end].decode(), SUFFIX + data[end:].decode()
    suffix_first = order % 100 < SUFFIX_FIRST
    return row | {"form": "spm" if suffix_first else "psm", "prefix_chars": before, "middle_chars": until - before,
                  "output": (suffix + prefix if suffix_first else prefix + suffix) + middle}


def fill_in_middle(docs: DataFrame, unit: str = "char", seed: int = 1) -> DataFrame:
    """Every row of ``docs`` (doc_id, text), rewritten for infilling.

    Returns doc_id, n (units of the text), form, prefix_chars, middle_chars (code
    points) and output.  Form 'psm' is prefix, suffix, middle, each behind its marker; 'spm'
    begins with the suffix; 'plain' is the text as it was: one of ten documents,
    empty texts and those that hold a marker.  Null texts count as empty.  Rows with
    equal ids are cut by the same numbers, and so are all without an id.  Other
    columns are ignored; an empty table gives an empty result.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [rearrange(i.as_py(), text.as_py() or "", unit, seed) for i, text in zip(batch["doc_id"], batch["text"])]
            yield pa.RecordBatch.from_pylist(rows, pa.schema([
                ("doc_id", batch.schema.field("doc_id").type), ("n", pa.int64()), ("form", pa.string()),
                ("prefix_chars", pa.int64()), ("middle_chars", pa.int64()), ("output", pa.string())]))

    return docs.select("doc_id", "text").mapInArrow(
        rewrite, f"doc_id {kind}, n long, form string, prefix_chars long, middle_chars long, output string")


def restored(form: Column, output: Column) -> Column:
    """The text that ``output`` was made from."""
    def between(mark: str, following: str) -> Column:
        return F.substring_index(F.substring_index(output, mark, -1), following, 1)

    middle = F.substring_index(output, MIDDLE, -1)
    return (F.when(form == "psm", F.concat(between(PREFIX, SUFFIX), middle, between(SUFFIX, MIDDLE)))
            .when(form == "spm", F.concat(between(PREFIX, MIDDLE), middle, between(SUFFIX, PREFIX)))
            .otherwise(output))


def fill_in_middle_job(spark: SparkSession, root: str) -> DataFrame:
    """Cuts of the ``documents`` table under ``root``, with digests of the rewritten and the restored texts."""
    rows = fill_in_middle(spark.read.parquet(table_path(root, "documents")))
    return rows.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(restored(F.col("form"), F.col("output")), 256).alias("restored_sha256"))
