"""SimHash near-duplicates against plain Python, all pairs compared."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from slowship.llm.gray_index import link_groups
from slowship.llm.simhash import drop_near_duplicates, link_prints, near_duplicates, segment_masks

SCHEMA = "doc_id long, text string, print long, component_id string"


def plain_print(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    if not words:
        return 0
    grams = [b" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxh64_intdigest(g, 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(prints):
    """Smallest index that each print reaches over links of at most 4 bits."""
    root = list(range(len(prints)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(prints):
            least = min(root[j] for j, b in enumerate(prints) if (a ^ b).bit_count() <= 4)
            if least < root[i]:
                root[i], changed = least, True
    return root


def texts():
    rng = random.Random(3)
    words = [f"w{i}" for i in range(400)]
    out = [None, "", " \n", "One two", "one TWO", "É é", "a b c d"]
    for _ in range(25):
        base = [rng.choice(words) for _ in range(rng.choice([30, 300, 3000]))]
        for _ in range(rng.choice([1, 2, 6])):
            copy = list(base)
            for _ in range(rng.randrange(3)):
                copy[rng.randrange(len(copy))] = "changed"
            out.append(" ".join(copy))
    return out


def test_components_of_texts(spark):
    given = texts()
    docs = spark.createDataFrame([(i, t, 5, "clash") for i, t in enumerate(given)], SCHEMA).repartition(6)
    rows = {r.doc_id: r for r in near_duplicates(docs).collect()}
    prints = [plain_print(t) for t in given]
    assert [rows[i].fingerprint for i in range(len(given))] == [f"{p:016x}" for p in prints]
    expected = plain_components(prints)
    assert [rows[i].component_id for i in range(len(given))] == expected
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(expected))


@pytest.mark.parametrize("distinct", [1, 10 ** 9])
def test_chains_are_one_component(spark, distinct, monkeypatch):
    """A chain of links holds together over many steps, with few and with many segments combined."""
    rng = np.random.default_rng(1)
    value, chain = np.uint64(rng.integers(2 ** 63)), []
    for _ in range(60):
        chain.append(value)
        for bit in rng.choice(64, 4, replace=False):
            value ^= np.uint64(1) << np.uint64(bit)
    monkeypatch.setattr("slowship.llm.simhash.segment_masks", lambda bits, _: segment_masks(bits, distinct))
    from slowship.llm.components import connected_components
    rows = spark.createDataFrame([(int(x),) for x in np.array(chain).view(np.int64)], "print long")
    roots = connected_components(link_prints(rows)).collect()
    assert len(roots) == 59 and len({r.root for r in roots}) == 1


def test_index_against_all_pairs():
    rng = np.random.default_rng(2)
    centres = rng.integers(0, 2 ** 64, 150, dtype=np.uint64)
    values = centres[rng.integers(0, 150, 700)]
    for _ in range(3):
        values ^= np.uint64(1) << rng.integers(0, 64, 700, dtype=np.uint64)
    found = link_groups(values, np.zeros(700, int), 4)
    expected = plain_components([int(x) for x in values])
    assert len({*zip(found, expected)}) == len({*found}) == len({*expected})


def test_repeated_null_and_no_rows(spark):
    docs = spark.createDataFrame([(1, "x y", 0, ""), (1, "x y", 0, ""), (2, "x y", 0, ""), (None, "x y", 0, ""), (None, "z", 0, "")], SCHEMA)
    assert sorted((r.doc_id or -1, r.component_id or -1) for r in near_duplicates(docs).collect()) == [
        (-1, -1), (-1, 1), (1, 1), (1, 1), (2, 1)]
    assert sorted((r.doc_id or -1, r.text) for r in drop_near_duplicates(docs).collect()) == [(-1, "z"), (1, "x y")]
    shared = spark.createDataFrame([(1, "x y", 0, ""), (2, "x y", 0, ""), (2, "another text", 0, ""), (None, "a third one", 0, "")], SCHEMA)
    assert {r.text for r in drop_near_duplicates(shared).collect()} == {"x y", "another text", "a third one"}
    assert near_duplicates(docs.limit(0)).count() == drop_near_duplicates(docs.where(F.lit(False))).count() == 0
