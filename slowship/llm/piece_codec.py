"""SentencePiece encoding and decoding of whole documents.

A text is cut into marked words: runs of spaces with what follows them.  No
piece reaches across the start of a marked word, so each distinct one is encoded
once.  The distinct words are sorted, which makes them a trie in depth-first
order, and a Viterbi forward pass runs along it: the scores of a prefix that a
word shares with the one before are kept, and only the rest is worked out.

In a unigram model the best-scored path wins.  In a BPE model, two pieces may
follow each other only if their own merges leave them apart; that admits one
path, the one that the merges produce.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from slowship.llm.text_bytes import pieces
from slowship.sources.tables import table_path

MARK = "▁"
_UNKNOWN_SCORE = -1e10
_START, _UNKNOWN = -1, -2
_PIECE_BYTES = 1 << 23
#: Documents that are handed on at a time.
BATCH_ROWS = 2500
_MOST_PAIRS = 300_000
_SPACE = ord(" ")


class PieceTable:
    """Pieces with their ids and scores, and the forward pass over them."""

    def __init__(self, scores: dict[str, tuple[int, float]], byte_ids: list[int], merges: bool):
        self.scores, self.byte_ids, self.merges = scores, byte_ids, merges
        self.text = {i: p for p, (i, _) in scores.items()}
        self.root: dict = {}  # the pieces as a trie; a node's id and score are under ""
        for piece, found in scores.items():
            node = self.root
            for char in piece:
                node = node.setdefault(char, {})
            node[""] = found
        self.apart: dict[int, bool] = {}

    def merged(self, text: str) -> list[str]:
        """Pieces of ``text`` after merging its characters, the best-scored pair first."""
        parts = list(text)
        while True:
            found = [(-self.scores[a + b][1], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.scores]
            if not found:
                return parts
            i = min(found)[1]
            parts[i:i + 2] = [parts[i] + parts[i + 1]]

    def may_follow(self, first: int, second: int) -> bool:
        """Whether the piece ``second`` can come right after ``first``."""
        if not self.merges or first < 0:
            return True
        key = first << 32 | second
        known = self.apart.get(key)
        if known is None:
            if len(self.apart) >= _MOST_PAIRS:
                self.apart.clear()
            pair = [self.text[first], self.text[second]]
            known = self.apart[key] = self.merged("".join(pair)) == pair
        return known

    def encode_sorted(self, words: list[str]) -> Iterator[list[int]]:
        """Ids of each of the sorted ``words``; the states of shared prefixes are reused."""
        score, last, size = [0.0], [_START], [0]
        begun: list[list] = [[]]  # for each place, the pieces that begin before it and may go on
        before = ""
        for word in words:
            shared = 0
            for a, b in zip(word, before):
                if a != b:
                    break
                shared += 1
            for states in (score, last, size, begun):
                del states[shared + 1:]
            for end, char in enumerate(word[shared:], shared + 1):
                going = [(start, below) for start, node in begun[-1] if (below := node.get(char))]
                if below := self.root.get(char):
                    going.append((end - 1, below))
                best, piece, length = score[-1] + _UNKNOWN_SCORE, _UNKNOWN, 1
                for start, node in going:
                    if found := node.get(""):
                        total = score[start] + found[1]
                        if (total > best or piece == _UNKNOWN) and self.may_follow(last[start], found[0]):
                            best, piece, length = total, found[0], end - start
                            if self.merges:
                                break
                score.append(best)
                last.append(piece)
                size.append(length)
                begun.append(going)
            ids, end = [], len(word)
            while end:
                if last[end] == _UNKNOWN:
                    ids += [self.byte_ids[b] for b in reversed(word[end - 1].encode())]
                else:
                    ids.append(last[end])
                end -= size[end]
            yield ids[::-1]
            before = word


class PieceCodec:
    """Encodes and decodes Arrow columns with the model of a SentencePiece file."""

    def __init__(self, model: bytes):
        library = SentencePieceProcessor(model_proto=model)
        scores, self.bytes_of, byte_ids = {}, [], [0] * 256
        for i in range(library.get_piece_size()):
            piece = library.id_to_piece(i)
            if library.is_byte(i):
                self.bytes_of.append(bytes([int(piece[3:5], 16)]))
                byte_ids[self.bytes_of[-1][0]] = i
            elif library.is_control(i) or library.is_unknown(i):
                self.bytes_of.append(b"")
            else:
                self.bytes_of.append(piece.replace(MARK, " ").encode())
                scores[piece] = (i, library.get_score(i))
        ranks = [s for _, s in scores.values()]
        self.table = PieceTable(scores, byte_ids, merges=all(s == int(s) for s in ranks))
        first = [b.removeprefix(b" ") for b in self.bytes_of]  # a text doesn't begin with the mark of its first word
        self.pieces = pa.array(self.bytes_of + first, pa.large_binary())

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Ids of each text; a null text is encoded as an empty one."""
        texts = pc.replace_substring(texts.cast(pa.large_binary()).fill_null(b""), MARK.encode(), b" ")
        space = pa.scalar(b" ", pa.large_binary())
        texts = pc.if_else(pc.equal(pc.binary_length(texts), 0), texts, pc.binary_join_element_wise(space, texts, pa.scalar(b"", pa.large_binary())))
        found = [self._encode_piece(data, bounds) for data, bounds in pieces(texts, _PIECE_BYTES)]
        return pa.concat_arrays(found) if found else pa.array([], pa.large_list(pa.int32()))

    def _encode_piece(self, data: np.ndarray, bounds: np.ndarray) -> pa.LargeListArray:
        starts = data == _SPACE
        starts[1:] &= data[:-1] != _SPACE
        starts[bounds[:-1][bounds[:-1] < len(data)]] = True
        starts = np.append(np.flatnonzero(starts), len(data))
        words = pa.Array.from_buffers(pa.large_binary(), len(starts) - 1, [None, pa.py_buffer(starts), pa.py_buffer(data)]).dictionary_encode()
        distinct = [w.decode().replace(" ", MARK) for w in words.dictionary.to_pylist()]
        order = sorted(range(len(distinct)), key=distinct.__getitem__)
        ids = pa.array(self.table.encode_sorted([distinct[i] for i in order]), pa.large_list(pa.int32()))
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        coded = ids.take(pa.array(place[words.indices.to_numpy()]))
        ends = coded.offsets.to_numpy()[np.searchsorted(starts, bounds)]
        return pa.LargeListArray.from_arrays(pa.array(ends), coded.values)

    def decode(self, ids: pa.Array) -> pa.Array:
        """Text of each list of ids; bytes that aren't UTF-8 become U+FFFD."""
        bounds = ids.cast(pa.large_list(pa.int32())).offsets.to_numpy()
        places = ids.flatten().to_numpy().astype(np.int64)
        bounds = bounds - bounds[0]
        places[bounds[:-1][bounds[:-1] < bounds[1:]]] += len(self.bytes_of)
        coded = self.pieces.take(pa.array(places))
        ends = np.frombuffer(coded.buffers()[1], np.int64)[bounds] if len(coded) else bounds
        texts = pa.Array.from_buffers(pa.large_binary(), len(ids), [None, pa.py_buffer(ends), coded.buffers()[2] or pa.py_buffer(b"")])
        try:
            return texts.cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array([t.decode(errors="replace") for t in texts.to_pylist()], pa.string())


@lru_cache(maxsize=1)
def codec_of(model: bytes) -> PieceCodec:
    """The codec of ``model``, kept between the tasks of a Python worker."""
    return PieceCodec(model)


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encode_documents(docs: DataFrame, model: str | None = None) -> DataFrame:
    """Encode every whole text of ``docs`` (doc_id, text) and decode it again.

    ``model`` is the path of a SentencePiece file on the driver, by default
    piece_bpe_32k.model in TOKENIZER_DIR.  Returns doc_id, n_tokens, ids and
    decoded, the text that the ids stand for.  Null and empty texts have no ids
    and decode to an empty text.  Repeated rows are encoded alike; other columns
    are ignored.
    """
    with open(model or default_model(), "rb") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = codec_of(shared.value)
        for batch in batches:
            for start in range(0, batch.num_rows, BATCH_ROWS):
                rows = batch.slice(start, BATCH_ROWS)
                ids = codec.encode(rows["text"])
                yield pa.record_batch({
                    "doc_id": rows["doc_id"], "n_tokens": pc.list_value_length(ids).cast(pa.int64()),
                    "ids": ids.cast(pa.list_(pa.int32())), "decoded": codec.decode(ids)})
            pa.default_memory_pool().release_unused()  # the worker lives on after this task

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(coded, f"doc_id {kind}, n_tokens long, ids array<int>, decoded string")


def encode_documents_job(spark: SparkSession, root: str) -> DataFrame:
    """Piece ids and decoded texts of the ``documents`` table under ``root``."""
    return encode_documents(spark.read.parquet(table_path(root, "documents")))
