"""A file format for token ids: patched frame-of-reference blocks.

File: magic; blocks; an Arrow stream with a row for each document (its id and
its number of tokens); the byte offset of every block, as unsigned 64-bit
integers; then the tail: bytes of the Arrow stream, number of blocks, number of
ids, magic.

Block of up to ``BLOCK`` ids: its minimum, its bit width and its number of
exceptions; the ids less the minimum, cut to the width and packed, high bits first;
the places of the exceptions, then what the cut took from them.  The width fits
that percentile of the block which makes it smallest.
"""

from __future__ import annotations

from collections.abc import Iterator
from struct import Struct
from typing import BinaryIO

import numpy as np
import pyarrow as pa

BLOCK = 1024
#: Percentiles that a block's bit width may be chosen to fit.
PERCENTILES = (75, 90, 95, 98, 100)
#: Bits of an exception: its place and the rest of its value.
_EXCEPTION_BITS = 48
MAGIC = b"PFORIDS1"
_HEAD = np.dtype([("least", "<u4"), ("width", "u1"), ("unused", "u1"), ("exceptions", "<u2")])
_TAIL = Struct("<QQQ8s")
#: Blocks that are packed or unpacked at a time.
_RUN = 512


def pack(ids: np.ndarray) -> list[bytes]:
    """Blocks of ``ids``, unsigned 32-bit integers."""
    out = []
    for first in range(0, len(ids), BLOCK * _RUN):
        run = ids[first:first + BLOCK * _RUN]
        full = np.pad(run, (0, -len(run) % BLOCK), mode="edge").reshape(-1, BLOCK)
        least = full.min(1)
        over = full - least[:, None]
        ranks = [p * (BLOCK - 1) // 100 for p in PERCENTILES]
        widths = np.frexp(np.partition(over, ranks, axis=1)[:, ranks].astype(np.float64))[1]
        size = BLOCK * widths + _EXCEPTION_BITS * (BLOCK - 1 - np.array(ranks))
        width = widths[np.arange(len(full)), size.argmin(1)].astype(np.uint8)
        rest = over >> np.minimum(width, 31)[:, None] >> (width == 32)[:, None]
        head = np.zeros(len(full), _HEAD)
        head["least"], head["width"], head["exceptions"] = least, width, np.count_nonzero(rest, 1)
        packed: list[bytes] = [b""] * len(full)
        for w in np.unique(width):
            same = np.flatnonzero(width == w)
            size = 2 if w <= 16 else 4
            bits = np.unpackbits(over[same].astype(f">u{size}").view(np.uint8).reshape(len(same), BLOCK, size), axis=2)
            rows = np.packbits(bits[:, :, 8 * size - int(w):].reshape(len(same), -1), axis=1)
            for i, row in zip(same, rows):
                packed[i] = row.tobytes()
        block, place = np.nonzero(rest)
        cuts = np.searchsorted(block, np.arange(len(full) + 1))
        place, high = place.astype("<u2"), rest[block, place].astype("<u4")
        out += [head[i].tobytes() + packed[i] + place[a:b].tobytes() + high[a:b].tobytes()
                for i, (a, b) in enumerate(zip(cuts, cuts[1:]))]
    return out


def unpack(data: bytes, starts: np.ndarray) -> np.ndarray:
    """The ids of whole blocks, which begin at ``starts`` in ``data``."""
    raw = np.frombuffer(data, np.uint8)
    head = raw[starts[:, None] + np.arange(_HEAD.itemsize)].view(_HEAD).ravel() if len(starts) else np.zeros(0, _HEAD)
    out = np.empty((len(starts), BLOCK), np.uint32)
    for w in np.unique(head["width"]):
        same = np.flatnonzero(head["width"] == w)
        size = 2 if w <= 16 else 4
        for some in np.array_split(same, -(-len(same) // _RUN)):
            rows = raw[(starts[some] + _HEAD.itemsize)[:, None] + np.arange(BLOCK * int(w) // 8)]
            bits = np.zeros((len(some), BLOCK, 8 * size), np.uint8)
            bits[:, :, 8 * size - int(w):] = np.unpackbits(rows, axis=1).reshape(len(some), BLOCK, int(w))
            out[some] = np.packbits(bits, axis=2).view(f">u{size}")[:, :, 0]
    for i in np.flatnonzero(head["exceptions"]):
        at, n, w = int(starts[i]) + _HEAD.itemsize + BLOCK * int(head["width"][i]) // 8, int(head["exceptions"][i]), int(head["width"][i])
        places = np.frombuffer(data, "<u2", n, at)
        out[i, places] |= np.frombuffer(data, "<u4", n, at + 2 * n) << np.uint32(w)
    return (out + head["least"][:, None]).ravel()


class IdWriter:
    """Writes documents to an open file as they come; holds one block of ids at most."""

    def __init__(self, file: BinaryIO):
        self.file, self.at, self.starts, self.size = file, 0, [], 0
        self.rest, self.documents = np.zeros(0, np.uint32), []
        self._write(MAGIC)

    def _write(self, data: bytes) -> None:
        self.file.write(data)
        self.at += len(data)

    def _blocks(self, ids: np.ndarray) -> None:
        for block in pack(ids):
            self.starts.append(self.at)
            self._write(block)

    def add(self, doc_ids: pa.Array, lengths: np.ndarray, ids: np.ndarray) -> None:
        """Append documents whose ids lie end to end in ``ids``."""
        self.documents.append(pa.record_batch({"doc_id": doc_ids, "n_tokens": pa.array(lengths, pa.int64())}))
        self.size += len(ids)
        ids = np.concatenate((self.rest, ids.astype(np.uint32)))
        whole = len(ids) - len(ids) % BLOCK
        self._blocks(ids[:whole])
        self.rest = ids[whole:]

    def finish(self) -> None:
        self._blocks(self.rest)
        sink = pa.BufferOutputStream()
        if self.documents:
            with pa.ipc.new_stream(sink, self.documents[0].schema) as stream:
                for rows in self.documents:
                    stream.write_batch(rows)
        documents = sink.getvalue().to_pybytes()
        self._write(documents + np.array(self.starts, "<u8").tobytes())
        self._write(_TAIL.pack(len(documents), len(self.starts), self.size, MAGIC))


class IdReader:
    """Reads an open, seekable file of ids."""

    def __init__(self, file: BinaryIO, length: int):
        self.file = file
        documents, blocks, self.size, magic = _TAIL.unpack(self._read(length - _TAIL.size, _TAIL.size))
        if magic != MAGIC:
            raise ValueError("not a file of packed ids, or cut off")
        self.end = length - _TAIL.size - 8 * blocks - documents
        index = self._read(self.end, documents + 8 * blocks)
        self.starts = np.append(np.frombuffer(index, "<u8", blocks, documents), self.end).astype(np.int64)
        self.documents = pa.ipc.open_stream(index[:documents]).read_all() if documents else None

    def _read(self, at: int, size: int) -> bytes:
        self.file.seek(at)
        return self.file.read(size)

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Ids ``start`` to ``stop`` of the file; only their blocks are read."""
        stop = min(stop, self.size)
        if start >= stop:
            return np.zeros(0, np.uint32)
        first, last = start // BLOCK, -(-stop // BLOCK)
        at = self.starts[first:last + 1]
        found = unpack(self._read(int(at[0]), int(at[-1] - at[0])), at[:-1] - at[0])
        return found[start - first * BLOCK:stop - first * BLOCK]

    def each(self, most: int = 1 << 20) -> Iterator[tuple[pa.Table, np.ndarray]]:
        """Documents with their ids, in runs of about ``most`` ids."""
        if self.documents is None:
            return
        ends = np.cumsum(self.documents["n_tokens"].to_numpy())
        row = at = 0
        while row < len(ends):
            following = max(row + 1, int(np.searchsorted(ends, at + most, "right")))
            yield self.documents[row:following], self.ids(at, int(ends[following - 1]))
            row, at = following, int(ends[following - 1])
