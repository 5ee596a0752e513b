"""Token files: exact round trips, and the same ids as encoding whole texts."""

import io
import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from slowship.llm.packed_ids import BLOCK, IdReader, IdWriter
from slowship.llm.token_files import TextEncoder, read_token_files, write_token_files

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.mark.parametrize("most", [1, 2, 300, 50_000, 2 ** 32])
def test_packed_ids_round_trip(most):
    rng = np.random.default_rng(most)
    lengths = np.array([0, 1, BLOCK - 1, BLOCK, 3 * BLOCK + 5, 0, 700_000])
    ids = (rng.random(lengths.sum()) ** 3 * most).astype(np.uint32)
    ids[5:9] = most - 1
    file = io.BytesIO()
    writer = IdWriter(file)
    for a, b in ((0, 3), (3, 7)):
        cut = slice(lengths[:a].sum(), lengths[:b].sum())
        writer.add(pa.array(range(a, b)), lengths[a:b], ids[cut])
    writer.finish()
    reader = IdReader(file, writer.at)
    assert np.array_equal(reader.ids(0, len(ids)), ids)
    assert np.array_equal(reader.ids(BLOCK - 3, 2 * BLOCK + 9), ids[BLOCK - 3:2 * BLOCK + 9])
    runs = list(reader.each(5000))
    assert np.array_equal(np.concatenate([x for _, x in runs]), ids)
    assert [i for t, _ in runs for i in t["doc_id"].to_pylist()] == list(range(7))
    with pytest.raises(ValueError):
        IdReader(io.BytesIO(file.getvalue()[:-1]), writer.at - 1)


def made_up_texts(count):
    rng = random.Random(8)
    parts = ["the", " the", "'ll", " ", "  ", "\n", "\t ", " ", "　", "  ", "é", "à ", "日本 ", "😀 ", "<|endoftext|>", "<|endoftext", "|>", "12", " 3.", "!?", "\x1c", "\u0085"]
    return ["".join(rng.choice(parts) for _ in range(rng.randrange(1, 20))) for _ in range(count)]


def whole_ids(texts):
    return [e.ids for e in Tokenizer.from_file(FILE).encode_batch([t or "" for t in texts], add_special_tokens=False)]


def test_words_give_the_ids_of_whole_texts():
    texts = [None, "", *made_up_texts(4000)]
    with open(FILE, encoding="utf-8") as file:
        encoder = TextEncoder(file.read())
    got = []
    for lengths, ids in encoder.encode(pa.array(texts)):
        got += [x.tolist() for x in np.split(ids, np.cumsum(lengths)[:-1])]
    assert got == whole_ids(texts)


def test_files_of_documents(spark, tmp_path):
    texts = [None, "", *made_up_texts(60), "word " * 50_000, "é" * 30_000]
    docs = spark.createDataFrame([(3 * i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, path string")
    files = write_token_files(docs.repartition(5), f"file://{tmp_path}/ids")
    rows = sorted(read_token_files(files).collect())
    start = 0
    assert [r.doc_id for r in rows] == [3 * i for i in range(len(texts))]
    for r, ids in zip(rows, whole_ids(texts)):
        raw = np.array([*ids, 2], "<u4")
        assert tuple(r)[1:] == (start, len(raw), zlib.crc32(raw.tobytes()))
        start += len(raw)
    odd = spark.createDataFrame([(None, "a", ""), (1, "b", ""), (1, "b", "")], docs.schema)
    assert sorted((r.doc_id or 0, r.start) for r in read_token_files(write_token_files(odd, f"{tmp_path}/odd")).collect()) == [(0, 0), (1, 2), (1, 4)]
    assert read_token_files(write_token_files(docs.limit(0), f"{tmp_path}/none")).count() == 0
