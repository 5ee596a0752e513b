"""Boilerplate removal against plain Python counts."""

from collections import defaultdict

from slowship.llm.site_lines import drop_boilerplate

SCHEMA = "doc_id long, text string, source string, n_chars long, keys string, site string, row string"


def plain(docs, share, least):
    pages = defaultdict(set)
    for _, text, site in docs:
        if text is not None and site is not None:
            pages[site].add(text)
    out = {}
    for i, text, site in docs:
        if text is not None and site is not None:
            def held(line):
                return sum(line.strip() in [x.strip() for x in p.split("\n")] for p in pages[site])

            def common(line):
                n, total = held(line), len(pages[site])
                return n >= least and n > share * total or n >= 3 and n > 0.75 * total
            text = "\n".join(x for x in text.split("\n") if not x.strip() or not common(x))
        out[i] = text
    return out


def test_drops_lines_by_site_share(spark):
    docs = []
    for i in range(300):
        site = "big" if i % 3 else f"s{i % 4}"
        lines = ["Menu | Home" if i % 2 else " Menu | Home ", f"own line {i}", "", "now and then" if i % 40 == 0 else f"é {i}", "All rights reserved"]
        docs.append((i, "\n".join(lines if i % 7 else lines[:2]), site))
    docs += [(300 + i, "copied page\nwith two lines", "big") for i in range(90)]
    docs += [(400, None, "big"), (401, "Menu | Home", None), (402, "", "big"), (403, "Menu | Home", "big"), (404, "w " * 100_000, "s1")]
    rows = spark.createDataFrame([(*d, -1, "clash", "clash", "clash") for d in docs], SCHEMA).repartition(7)
    out = drop_boilerplate(rows, max_share=0.05, min_pages=5)
    assert out.columns == rows.columns
    got = {r.doc_id: r for r in out.collect()}
    expected = plain(docs, 0.05, 5)
    assert {i: r.text for i, r in got.items()} == expected
    assert all(r.n_chars == (None if r.text is None else len(r.text)) and r["keys"] == "clash" for r in got.values())
    assert got[300].text == "copied page\nwith two lines"


def test_a_small_site_loses_what_is_on_all_its_pages(spark):
    docs = [(i, f"Menu\npage {i}\n{'Now' if i < 2 else 'Then'}", "small", 0, "", "", "") for i in range(3)]
    docs += [(i, f"Menu\npage {i}", "tiny", 0, "", "", "") for i in (10, 11)]
    texts = {r.doc_id: r.text for r in drop_boilerplate(spark.createDataFrame(docs, SCHEMA)).collect()}
    assert texts == {0: "page 0\nNow", 1: "page 1\nNow", 2: "page 2\nThen", 10: "Menu\npage 10", 11: "Menu\npage 11"}


def test_no_rows(spark):
    assert drop_boilerplate(spark.createDataFrame([], SCHEMA)).count() == 0
