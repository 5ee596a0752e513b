"""Main-text extraction on made-up pages whose article is known."""

import pytest

from slowship.llm.html_text import extract_pages, main_text

LONG = [f"Paragraph {i} tells, at some length, how the harbour was built & who paid for it; it took years." for i in range(4)]
TEXT = "\n\n".join(["A title", *LONG])


def body(article):
    return f"""<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style><script>var x = "</p><p>no</p>";</script></head><body>
<header><h1>Site name</h1></header><nav><ul><li><a href="/">Home</a><li><a href="/b">News, more news, and other news</a></ul></nav>
<div class="cookie-notice"><p>We use cookies, and so do others, as ever, on every page that we show to you.</p></div>
{article}
<aside><p>Also read this, that, and the other thing, which is long enough to look like an article itself.</p></aside>
<div id="comments"><p>First, I liked it, second, I didn't, and third, I have a lot more to say about all of this.</p></div>
<form><p>Name, address, and so on</p><input><button>Send</button></form><footer>&copy; Site, all rights reserved</footer></body></html>"""


PARAGRAPHS = "".join(f"<p>{p.replace('&', '&amp;')}</p>" for p in LONG)
FIRST, REST = PARAGRAPHS[:PARAGRAPHS.index("</p>") + 4], PARAGRAPHS[PARAGRAPHS.index("</p>") + 4:]


@pytest.mark.parametrize("article", [
    f"<article><h1>A title</h1>{PARAGRAPHS}</article>",
    f"<article><header><h1>A title</h1></header>{PARAGRAPHS}<div class='ad'>Buy, buy, buy</div></article>",
    f"<div class=content><h2>A \n title</h2>{PARAGRAPHS}</div>",
    f"<div><div><div><h2>A title</h2>{PARAGRAPHS[:len(PARAGRAPHS) // 2]}</div><div>{PARAGRAPHS[len(PARAGRAPHS) // 2:]}</div></div></div>",
    f"<main><section><h2>A title</h2>{PARAGRAPHS[:len(PARAGRAPHS) // 2]}{PARAGRAPHS[len(PARAGRAPHS) // 2:]}</section></main>",
    "<article><h1>A title</h1>" + "".join(f"<p><b>{p.replace('&', '&#38;')}<br>" for p in LONG) + "</article>",
    "<article><h1>A title</h1>" + "".join(f"<div>{p.replace('paid', '<i>pa</i>id')}</div>" for p in LONG) + "</article>",
    f"<article><h1>A title</h1>{FIRST}<div class=body>{REST}</div></article>",
    f"<main><h1>A title</h1><article>{FIRST}<div>{REST}</div></article></main>",
    f"<div><h1>A title</h1>{FIRST}<div class=body>{REST}</div><ul><li><a href='/c'>Other news</a></ul></div>",
])
def test_finds_the_article(article):
    assert main_text(body(article)) == TEXT


ARTICLE = f"<article><h1>A title</h1>{PARAGRAPHS}</article>"


@pytest.mark.parametrize("page", [
    *[body(f"<div class='{name}'>{ARTICLE}</div>") for name in ("content-sidebar-wrap", "has-sidebar", "no-ads", "topic-social-science", "comments-open")],
    f"<div class='site widget-area'>{body(ARTICLE)}</div>",
    f"<body><form id=page>{ARTICLE}<input></form></body>",
    f"<body><form id=page><div><h2>A title</h2>{PARAGRAPHS}</div></form></body>",
    f"<body><div class=topic-social-science><div><h2>A title</h2>{PARAGRAPHS}</div></div><nav>Home</nav></body>",
    body(f"<article><div class=entry-header><h1>A title</h1></div>{FIRST.replace('<p>', '<p class=\'lead notice\'>')}{REST}</article>"),
    f"<body><nav>Home</nav><h1>A title</h1><article>{PARAGRAPHS}</article></body>",
    body(ARTICLE.replace("</article>", "<section class=responses><p>I liked it, really, I did, and so did he.</p></section></article>")),
    f"<body><div><h2>A title</h2>{PARAGRAPHS}</div><p>© 2021 The site</p></body>",
    f"<body><div><h2>A title</h2>{PARAGRAPHS}<p>Copyright 2021, the site. All rights reserved.</p></div></body>",
    f"<body>{ARTICLE}<section class=comments><article><p>Me too, {LONG[0]}</p></article></section></body>",
    f"<body>{ARTICLE}<section class=related><article><h3>Next</h3><p>More, {LONG[0]}</p></article></section></body>",
])
def test_names_of_wrappers_and_parts(page):
    assert main_text(page) == TEXT


@pytest.mark.parametrize("tag", ["article", "main", "div"])
def test_keeps_a_short_section(tag):
    page = body(f"<{tag}><section><h1>A title</h1>{PARAGRAPHS * 5}</section><section><p>It ends here.</p></section></{tag}>")
    assert main_text(page) == "\n\n".join(["A title", *LONG * 5, "It ends here."])


def test_odd_pages():
    assert main_text(None) == main_text("") == main_text("<nav>a</nav>") == main_text("<!-- never closed <p>x") == ""
    assert main_text("just text &lt;b&gt;\n here") == "just text <b> here"
    assert main_text("<article><p>cut o") == "cut o"
    assert main_text("<div>" * 20_000 + "deep") == "deep"
    assert main_text("<article>" + "<p>word, word</p>" * 20_000).count("\n\n") == 19_999
    assert main_text("<article><ul><li>one<li>two</ul><table><tr><td>a<td>b</table></article>") == "one\n\ntwo\n\na\n\nb"


def test_table_of_pages(spark):
    htmls = [None, "", body(f"<article><h1>A title</h1>{PARAGRAPHS}</article>"), "<p>é</p>"]
    pages = spark.createDataFrame([(i, None if i else "u", h, "clash") for i, h in enumerate(htmls)] * 2, "page_id long, url string, html string, text string")
    rows = extract_pages(pages.repartition(3)).collect()
    assert len(rows) == 8
    assert {(r.page_id, r.url, r.text, r.n_chars) for r in rows} == {(0, "u", "", 0), (1, None, "", 0), (2, None, TEXT, len(TEXT)), (3, None, "é", 1)}
    assert extract_pages(pages.limit(0)).count() == 0
