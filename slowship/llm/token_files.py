"""Token ids of documents as binary files, written and read by Spark tasks.

Documents are range-partitioned and sorted by id.  Each task encodes its texts and
writes one file of packed ids; the rows it returns name the file, so files that a
lost or repeated task left behind are never read.
"""

from __future__ import annotations

import os
import re
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from slowship.llm.packed_ids import IdReader, IdWriter
from slowship.llm.storage import file_system, written
from slowship.llm.text_bytes import pieces
from slowship.session import run_dir
from slowship.sources.tables import table_path

END_ID = 2
_PIECE_BYTES = 1 << 24
_BLANK = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_LETTER = np.array([b < 128 and chr(b).isalpha() for b in range(256)])
_MARK = np.array([32 < b < 127 and not chr(b).isalnum() for b in range(256)])
#: Words whose ids a Python worker keeps, and words that are encoded at a time.
_KNOWN, _BATCH = 2_000_000, 20_000


class TextEncoder:
    """Encodes Arrow columns with a byte-level tokenizer, each distinct word once.

    Words stay known from one call to the next; when there are too many, the
    encoder starts over with those of the latest texts.
    """

    def __init__(self, tokenizer: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on every core already
        self.tokenizer = Tokenizer.from_str(tokenizer)
        special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values() if token.content]
        self.special = re.compile("|".join(map(re.escape, sorted(special, key=len, reverse=True))).encode()) if special else None
        self.words, self.ids = pa.array([], pa.large_binary()), pa.array([], pa.large_list(pa.uint32()))

    def encode(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (lengths, ids) for runs of texts; nulls count as empty."""
        for data, bounds in pieces(texts, _PIECE_BYTES):
            starts = word_starts(data, bounds, self.special)
            words = pa.Array.from_buffers(pa.large_binary(), len(starts) - 1, [None, pa.py_buffer(starts), pa.py_buffer(data)]).dictionary_encode()
            if len(self.words) + len(words.dictionary) > _KNOWN:
                self.words, self.ids = self.words[:0], self.ids[:0]
            new = words.dictionary.filter(pc.is_null(pc.index_in(words.dictionary, value_set=self.words)))
            self.words = pa.concat_arrays([self.words, new])
            self.ids = pa.concat_arrays([self.ids, *(self._ids(new[i:i + _BATCH]) for i in range(0, len(new), _BATCH))])
            found = self.ids.take(pc.index_in(words.dictionary, value_set=self.words).take(words.indices))
            ends = found.offsets.to_numpy()[np.searchsorted(starts, bounds)]
            yield np.diff(ends), found.values.to_numpy()

    def _ids(self, words: pa.Array) -> pa.Array:
        coded = self.tokenizer.encode_batch_fast([w.decode() for w in words.to_pylist()], add_special_tokens=False)
        return pa.array([e.ids for e in coded], pa.large_list(pa.uint32()))


def word_starts(data: np.ndarray, bounds: np.ndarray, special: re.Pattern | None = None) -> np.ndarray:
    """Places where texts can be cut without changing their tokens, and the end of ``data``.

    The tokenizer's own split always falls between an ASCII letter and a
    punctuation mark, and before white space that follows another character.
    After C2, E1, E2 or E3 a character may be white space outside ASCII, so there
    is no cut.  ``special`` finds the tokens that stand for themselves in a text;
    they stay whole.
    """
    before = np.concatenate((np.full(3, 32, np.uint8), data))
    cut = _BLANK[data] & ~_BLANK[before[2:-1]] & (before[1:-2] != 0xC2) & ~((before[:-3] >= 0xE1) & (before[:-3] <= 0xE3))
    cut |= _LETTER[before[2:-1]] & _MARK[data]
    if special:
        for found in special.finditer(data):
            cut[found.start() + 1:found.end() + 1] = False
    cut[bounds[:-1][bounds[:-1] < len(data)]] = True
    return np.append(np.flatnonzero(cut), len(data))


@lru_cache(maxsize=1)
def encoder_of(tokenizer: str) -> TextEncoder:
    """The encoder of a tokenizer file's text, kept between the tasks of a Python worker."""
    return TextEncoder(tokenizer)


def with_end(lengths: np.ndarray, ids: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """The documents with ``end_id`` after each."""
    lengths = lengths + 1
    out = np.full(len(ids) + len(lengths), end_id, np.uint32)
    own = np.ones(len(out), bool)
    own[np.cumsum(lengths) - 1] = False
    out[own] = ids
    return lengths, out


def write_token_files(docs: DataFrame, folder: str, tokenizer: str | None = None, end_id: int = END_ID) -> DataFrame:
    """Write the ids of all texts of ``docs`` (doc_id, text) below ``folder``, in doc_id order.

    ``tokenizer`` is a file of the tokenizers library on the driver, by default
    byte_bpe_50k.json in TOKENIZER_DIR.  Returns a row for each file: part (files in
    doc_id order), path, bytes, n_docs, n_tokens.  Null texts count as empty;
    rows with a null doc_id come first.
    """
    with open(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, path = TaskContext.get().partitionId(), f"{folder}/{uuid.uuid4().hex}.ids"
        system, place = file_system(path)
        system.create_dir(os.path.dirname(place), recursive=True)
        encoder, n_docs = encoder_of(shared.value), 0
        with system.open_output_stream(place) as file:
            writer = IdWriter(file)
            for batch in batches:
                row = 0
                for lengths, ids in encoder.encode(batch["text"]):
                    writer.add(batch["doc_id"].slice(row, len(lengths)), *with_end(lengths, ids, end_id))
                    row += len(lengths)
                n_docs += row
            writer.finish()
        yield pa.record_batch({"part": [part], "path": [path], "bytes": [writer.at], "n_docs": [n_docs], "n_tokens": [writer.size]})

    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id")
    return written(rows.mapInArrow(write, "part long, path string, bytes long, n_docs long, n_tokens long"), "token-file-list")


def read_token_files(files: DataFrame) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of every document in ``files``.

    ``start`` counts the ids of all documents before it in all files;
    ``ids_crc32`` is that of the ids as little-endian unsigned 32-bit integers.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for of in batch.to_pylist():
                system, place = file_system(of["path"])
                start = of["start"]
                with system.open_input_file(place) as file:
                    for documents, ids in IdReader(file, of["bytes"]).each():
                        lengths = documents["n_tokens"].to_numpy()
                        ends = np.cumsum(lengths)
                        raw = memoryview(ids.astype("<u4", copy=False)).cast("B")
                        yield pa.record_batch({
                            "doc_id": documents["doc_id"].combine_chunks(), "start": pa.array(start + ends - lengths),
                            "n_tokens": pa.array(lengths),
                            "ids_crc32": pa.array([zlib.crc32(raw[4 * (b - n):4 * b]) for b, n in zip(ends.tolist(), lengths.tolist())], pa.int64())})
                        start += len(ids)

    # One row for each file, so one task can add them up.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    placed = files.select("path", "bytes", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("start"))
    return placed.repartition(max(1, files.count())).mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_files_job(spark: SparkSession, root: str) -> DataFrame:
    """Encode the ``documents`` table under ``root`` into files and read them back."""
    docs = spark.read.parquet(table_path(root, "documents"))
    return read_token_files(write_token_files(docs, run_dir(spark, "token-files")))
