"""Quality counts against plain Python, and what the rules keep."""

import re
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from slowship.llm.quality import judge_documents, keep_good

SCHEMA = "doc_id long, text string, m string, kept boolean"
WORD = re.compile("[^\x20\x09-\x0D]+")
PROSE = ("The ship left the harbour in the morning and was seen by the people at the pier.\n"
         "It carried letters for the towns on the other side of the bay, which had no road to them.")


def plain_counts(text):
    text = text or ""
    words = WORD.findall(text)
    lines = [x for x in text.split("\n") if WORD.search(x)]
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    often = Counter(windows)
    hit = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(8)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(hit))


def check(spark, texts):
    rows = judge_documents(spark.createDataFrame([(i, t, "clash", None) for i, t in enumerate(texts)], SCHEMA)).collect()
    assert len(rows) == len(texts)
    for r in rows:
        expected = plain_counts(texts[r.doc_id])
        assert tuple(r[1:6]) == expected, texts[r.doc_id]
        assert r.base_failed == (expected[0] < 20 or 100 * expected[4] > 30 * expected[0])
        assert not (r.kept and r.base_failed)


def test_counts_of_odd_texts(spark):
    cycle = " ".join(str(i % 11) for i in range(60))
    check(spark, [None, "", " \t\n\x0b\f\r", "a", "a\n\na\n a\n", cycle, cycle + "\n" + PROSE, PROSE + "\n" + PROSE,
                  "é ü 😀 | <b> & 5 %", "w " * 30_000, " ".join(map(str, range(20_000))), "x" * 150_000])


@settings(max_examples=5, deadline=None)
@given(st.lists(st.text(alphabet="ab \n\t#é", max_size=80), min_size=20, max_size=40))
def test_counts_of_random_texts(spark, texts):
    check(spark, texts)


def test_keeps_prose_and_drops_junk(spark):
    junk = [" ".join(w + "$$$" for w in PROSE.split()), " ".join(f"item{i} |" for i in range(40)), "buy now " * 50, "too short", None]
    docs = spark.createDataFrame([(i, t, "clash", None) for i, t in enumerate([PROSE, *junk, PROSE])], SCHEMA)
    kept = keep_good(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [0, 6]
    assert keep_good(docs.limit(0)).count() == 0
