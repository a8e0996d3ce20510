"""Main text of made-up pages: marked parts and template texts go, everything else stays."""

from paystar.llm.pages import extract_main_text, main_text

# Invented pages; several are malformed on purpose.
PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</p><p>no</p>";</script></head>
<body class="has-sidebar"><nav><ul><li><a href="/a">menu</a></li></ul></nav><!-- <p>no</p> --><div class="top ad">buy <div>now</div></div>
<article><h1>Fish &amp; chips</h1><p>One  two<br>three <b>four</b>.<p class='x'>Five &lt;six&gt; &#233;</p><aside>side</aside>
<form><input value="no"><p>mail</p></form><section id="comments"><p>first!</p></section></article><footer>&copy; me</footer></body></html>"""


def test_one_page():
    assert main_text(PAGE, set()) == "Fish & chips\nOne two three four.\nFive <six> é"
    assert main_text("", set()) == "" and main_text("plain &am", set()) == "plain &am"
    assert main_text("<article><p>cut off &amp</arti", set()) == "cut off &"
    assert main_text("<div class=ad>open<article><p>a</p></article>", set()) == "a"
    assert main_text("<p>" * 3000 + "deep", set()) == "deep"
    long = "word " * 300_000
    assert main_text(f"<p>{long}</p>", set()) == long.strip()


def test_template_texts_go_and_slots_stay(spark):
    page = lambda i: f"<body><div><b>Site of wonders</b></div><div id=main><p>story {i}</p><p>shared line</p></div><p>page {i % 3}</p></body>"
    rows = [(i, f"http://a.example/{i}", page(i), "x") for i in range(9)]
    rows += [(20, "http://b.example/", page(1), "x"), (21, None, page(2), None), (22, "http://a.example/n", None, None), (22, "http://a.example/n", None, None)]
    rows += [(30 + i, "http://copies.example/", "<body><p>same everywhere</p></body>", None) for i in range(8)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, main_text string")
    got = {r.page.page_id: r.main_text for r in extract_main_text(pages).collect()}
    assert got[4] == "story 4\nshared line\npage 1"
    assert got[20] == "Site of wonders\nstory 1\nshared line\npage 1"
    assert got[21].startswith("Site") and got[22] == "" and got[33] == "same everywhere"
    assert extract_main_text(pages).count() == len(rows) and extract_main_text(pages.limit(0)).count() == 0


def test_template_decides_beside_and_inside_articles(spark):
    page = lambda i: f"<body><article><h2>Teaser {i}</h2><div>Terms of the site</div></article><div><p>story {i}</p><p>its end {i}</p></div></body>"
    pages = spark.createDataFrame([(i, f"http://a.example/{i}", page(i)) for i in range(9)], "page_id long, url string, html string")
    got = {r.page.page_id: r.main_text for r in extract_main_text(pages).collect()}
    assert got == {i: f"Teaser {i}\nstory {i}\nits end {i}" for i in range(9)}


def test_marked_elements_with_most_of_the_text_stay():
    story = "<p>A long story of many words.</p><p>And <b>its</b> end.</p>"
    text = "A long story of many words.\nAnd its end."
    for wrapper in ('div class="content has-sidebar"', "div id=search-result", 'div class="search"', 'span class="share-text"'):
        name = wrapper.split()[0]
        assert main_text(f"<{wrapper}>{story}<div class=ad>buy</div></{name}><div class=sidebar>side</div>", set()) == text
    assert main_text(f'<article>Teaser</article><div class="has-sidebar">{story}</div>', set()) == f"Teaser\n{text}"
    assert main_text(f"<div class=ad>{story}</div><article><p>short</p></article>", set()) == "short"
    assert main_text(f"<article><p>short</p><div id=comments>{story}</div></article>", set()) == "short"
