"""Piece ids against the sentencepiece library, best paths against all paths, exact round trips."""

import os
import random

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from slowship.llm.piece_codec import PieceCodec, PieceTable, default_model, encode_documents


@pytest.fixture(scope="module")
def model():
    with open(default_model(), "rb") as file:
        return file.read()


def made_up_texts(count, seed=0):
    rng = random.Random(seed)
    parts = ["the ", "in", "er", " ", "  ", "a", "tion", "é", "日本", "😀", "\n", "\t", "▁", "<s>", "<0x0A>", "x" * 20, " " * 18, "23", "''", "　", "\x00"]
    return [None, "", " ", "a", " a"] + ["".join(rng.choice(parts) for _ in range(rng.randrange(1, 25))) for _ in range(count)]


def test_same_ids_as_the_library(model):
    texts = made_up_texts(3000)
    codec, library = PieceCodec(model), SentencePieceProcessor(model_proto=model)
    ids = codec.encode(pa.array(texts))
    assert ids.to_pylist() == [library.encode(t or "") for t in texts]
    assert codec.decode(ids).to_pylist() == [(t or "").replace("▁", " ") for t in texts]
    assert codec.decode(pa.array([[3 + 0xE9], [0, 1, 2], []], pa.list_(pa.int32()))).to_pylist() == ["�", "", ""]


def test_best_path_of_a_unigram_table():
    rng = random.Random(4)
    names = {"".join(rng.choice("abc") for _ in range(rng.choice([1, 2, 3, 4]))) for _ in range(30)} | {"a", "b", "c"}
    scores = {p: (i, -rng.random() * len(p)) for i, p in enumerate(sorted(names))}
    table = PieceTable(scores, list(range(1000, 1256)), merges=False)
    words = sorted({"".join(rng.choice("abc") for _ in range(rng.randrange(1, 9))) for _ in range(200)})

    def paths(word):
        return [[]] if not word else [[word[:n], *rest] for n in range(1, 5) if word[:n] in scores for rest in paths(word[n:])]

    for word, ids in zip(words, table.encode_sorted(words)):
        best = max(paths(word), key=lambda path: sum(scores[p][1] for p in path))
        assert ids == [scores[p][0] for p in best]


def test_documents(spark, model):
    texts = made_up_texts(50) + ["word " * 60_000, "y" * 5000]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)] + [(None, "a", "")] * 2, "doc_id long, text string, ids string")
    rows = encode_documents(docs.repartition(4), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")).collect()
    library = SentencePieceProcessor(model_proto=model)
    assert len(rows) == len(texts) + 2
    for r in rows:
        text = "a" if r.doc_id is None else texts[r.doc_id] or ""
        assert (r.ids, r.n_tokens, r.decoded) == (ids := library.encode(text), len(ids), text.replace("▁", " "))
    assert encode_documents(docs.limit(0)).count() == 0
