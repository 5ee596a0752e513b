"""Benchmark windows in documents against plain Python."""

import hashlib
import random
import re

from slowship.llm import decontamination
from slowship.llm.decontamination import drop_contaminated, judge_contamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SCHEMA = "doc_id long, text string, row string, items string, n_words int"


def words(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def plain(text, benchmark):
    own, hit, items = words(text), set(), set()
    for item, passage in benchmark:
        theirs = words(passage)
        size = min(13, len(theirs))
        windows = {tuple(theirs[i:i + size]) for i in range(len(theirs) - size + 1)} if size else set()
        at = [i for i in range(len(own) - size + 1) if tuple(own[i:i + size]) in windows] if size else []
        hit.update(i + k for i in at for k in range(size))
        if at and item is not None:
            items.add(str(item))
    digest = hashlib.sha256(",".join(sorted(items)).encode()).hexdigest()
    return len(own), len(hit), len(items), digest, bool(hit) and 20 * len(hit) >= len(own)


def made_up(seed=5):
    rng = random.Random(seed)
    prose = lambda n: " ".join(rng.choice(["the", "sea", "Ship", "é-ü", "9", "is", "far", "日本"]) for _ in range(n))
    benchmark = [(i, prose(n)) for i, n in enumerate([40, 40, 13, 12, 20, 5])] + [(2, prose(30)), (None, prose(15)), (9, None), (10, ""), (11, "!?")]
    texts = [None, "", "...", prose(3000), "x" * 300_000, benchmark[3][1]]
    for i in range(60):
        passage = words(rng.choice(benchmark)[1])
        cut = rng.randrange(len(passage) + 1)
        texts.append(prose(rng.choice([0, 30, 400])) + "\n" + "... ".join(passage[cut // 3:]).upper() + "; " + prose(20))
    return texts, benchmark


def test_hits_of_all_windows(spark, monkeypatch):
    texts, benchmark = made_up()
    docs = spark.createDataFrame([(i, t, "clash", "clash", 1) for i, t in enumerate(texts)], SCHEMA).repartition(3)
    items = spark.createDataFrame(benchmark, "item_id long, text string")
    expected = {i: plain(t, benchmark) for i, t in enumerate(texts)}
    assert {tuple(r)[0]: tuple(r)[1:] for r in judge_contamination(docs, items).collect()} == expected
    assert any(x[4] for x in expected.values()) and not all(x[4] for x in expected.values())
    kept = drop_contaminated(docs, items)
    assert kept.columns == docs.columns
    assert {r.doc_id: r.text for r in kept.collect()} == {i: texts[i] for i, x in expected.items() if not x[4]}
    several = decontamination.find_hits(docs.selectExpr("struct(doc_id) row", "text"), items, size=20).collect()
    assert {r.row.doc_id: (r.n_words, r.n_hit, len(r["items"])) for r in several} == {i: x[:3] for i, x in expected.items()}


def test_no_documents_or_items(spark):
    docs = spark.createDataFrame([(1, "a b c", "", "", 0)], SCHEMA)
    none = spark.createDataFrame([], "item_id long, text string")
    assert [tuple(r)[1:4] for r in judge_contamination(docs, none).collect()] == [(3, 0, 0)]
    assert judge_contamination(docs.limit(0), none).count() == 0
