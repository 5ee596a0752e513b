"""Cuts equal slices of the text, and every rewritten text can be put back together."""

from hashlib import sha256

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from slowship.llm.infilling import Cuts, fill_in_middle, restored

TEXTS = ["", None, "a", "äöü€𝄞" * 3000, "x" * 10000 + "é", "has <S> inside", "<", "<S", "S>M>P>" * 5, " \n\t ", "ends with <P", "<<<P" * 50]


@given(st.text(st.sampled_from("aé€𝄞 \n"), max_size=60), st.integers(1, 9))
def test_places_of_code_points(text, block):
    cuts = Cuts(text.encode(), block=block)
    assert cuts.total == len(text)
    assert [cuts.find(i) for i in range(len(text) + 1)] == [(len(text[:i].encode()), i) for i in range(len(text) + 1)]


@pytest.mark.parametrize("block", [1, 4, 4096])
def test_places_of_words(block):
    text = "  Ein  schöner\nTag "
    cuts = Cuts(text.encode(), "word", block)
    places = [cuts.find(i) for i in range(cuts.total + 1)]
    words = [text.encode()[a:b].decode() for (a, _), (b, _) in zip(places, places[1:])]
    assert words == ["  Ein", "  schöner", "\nTag", " "]
    assert [n for _, n in places] == [0, 5, 14, 18, 19]


def by_hand(doc_id, text):
    """The rewritten text from slices of the code points."""
    text = text or ""
    h = [int(sha256(f"1:{doc_id}".encode()).hexdigest()[i:i + 8], 16) for i in range(0, 32, 8)]
    a, b = sorted(x % (len(text) + 1) for x in h[:2])
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return doc_id, len(text), "plain", None, None, text
    prefix, suffix, form = "<P>" + text[:a], "<S>" + text[b:], "spm" if h[3] % 100 < 20 else "psm"
    return doc_id, len(text), form, a, b - a, (suffix + prefix if form == "spm" else prefix + suffix) + "<M>" + text[a:b]


def test_rewritten_and_restored(spark):
    rows = [(i, TEXTS[i % len(TEXTS)]) for i in range(40 * len(TEXTS))] + [(3, TEXTS[3])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("form", F.lit(0))
    found = fill_in_middle(docs).withColumn("restored", restored(F.col("form"), F.col("output"))).collect()
    assert sorted(tuple(r)[:-1] for r in found) == sorted(by_hand(*r) for r in rows)
    assert {r.form for r in found} == {"plain", "psm", "spm"}
    assert all(r.restored == (TEXTS[r.doc_id % len(TEXTS)] or "") for r in found)
    assert fill_in_middle(docs.limit(0)).collect() == []
    assert fill_in_middle(spark.createDataFrame([(None, "text")], "doc_id string, text string")).first().n == 4
