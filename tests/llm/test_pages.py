from ordino.llm.pages import extract_text, read_blocks

PAGE = "page_id long, url string, html string"


def _text(html):
    return "\n".join(text for text, _ in read_blocks(html))


def test_article_without_what_surrounds_it():
    html = """<!DOCTYPE html><html><head><title>t</title><style>p{}</style></head><body><header><h1>Site</h1></header>
    <nav><ul><li><a href="/">Home</a></ul></nav><div class="cookie-notice">We use cookies</div><!-- <p>no</p> -->
    <main><article><header><h1>Caf&eacute; &amp;  bar</h1></header><p>One <b>two</b>
    three<br>four<p>five<div class="ad">Buy</div><aside>side</aside><table><tr><td>1<td>2</table><ul><li>x<li>y</ul>
    <form><input>Search</form><script>var a = "</p>";</script><section id="comments"><p>First!</p></section></article></main>
    <footer>&copy;</footer></body></html>"""
    assert _text(html) == "Café & bar\nOne two three four\nfive\n1\n2\nx\ny"


def test_odd_pages():
    assert _text(None) == _text("") == _text("<div></div>") == _text("<p") == ""
    assert _text("1 &lt; 2 &amp; <b>so") == "1 < 2 & so"
    assert _text("<div>a<div>b</div>c</div></div></p>d") == "a\nb\nc\nd"
    assert _text("<div>" * 3000 + "deep") == "deep"


def test_templates_are_found_by_host(spark):
    page = lambda i, text: f"<body><div><span>Our site</span> welcomes you</div><div><p>{text}</p><p>Own words {i}</p></div></body>"
    rows = [(i, f"https://a.example/{i}", page(i, "Shared by some" if i % 3 == 0 else "Other")) for i in range(30)]
    rows += [(100 + i, "https://b.example/x", page(0, "A copied article")) for i in range(30)]  # one article, many copies
    rows += [(200, None, page(0, "x")), (201, "https://a.example/none", None)]
    text = {r.page_id: r.text for r in extract_text(spark.createDataFrame(rows, PAGE)).collect()}
    assert text[3] == "Shared by some\nOwn words 3"
    assert text[100] == "Our site welcomes you\nA copied article\nOwn words 0"
    assert text[200].startswith("Our site") and text[201] == ""
    assert extract_text(spark.createDataFrame([], PAGE)).count() == 0


def test_names_that_mislead():
    assert _text('<p style="overflow:hidden">x</p>') == _text('<p data-id="menu">x</p>') == _text('<div class="social-science"><p>x</p></div>') == "x"
    assert _text('<div class="content has-sidebar"><article>x</article></div><div class="sidebar-left">y</div>') == "x"
    assert _text("<form><nav>menu</nav><p>A page within one form</p></form>") == "A page within one form"
    assert _text("<form><article>A long article</article><nav>menu</nav></form><p>short</p>") == "A long article"
    assert _text("<aside><article>Teaser</article></aside><p>The story itself</p>") == "The story itself"


def test_page_cut_off_within_a_tag():
    assert _text("<p>text</p><div " + '"' * 10_001) == "text"
    assert _text("<p>text</p><div " + "a='" * 10_001) == "text"


def test_templates_equal_plain_counting(spark):
    rows = []
    for i in range(120):
        section = "news" if i % 3 else "help"
        parts = ["Welcome", f"Only {section}" if i % 5 else "rest", f"Shared {i % 4}", f"Own words {i % 110}"]
        rows.append((i, f"https://a.example/{section}/{i}", "".join(f"<div><p>{p}</p></div>" for p in parts)))
    pages = {i: (url.split("/")[3], [t for t, _ in read_blocks(html)]) for i, url, html in rows}
    articles = {(section, *texts) for section, texts in pages.values()}

    def is_template(text, section):
        scopes = [articles, [a for a in articles if a[0] == section]]
        return any(n >= 10 and n > len(scope) / 2 for scope in scopes for n in [sum(text in a[1:] for a in scope)])

    found = {r.page_id: r.text for r in extract_text(spark.createDataFrame(rows, PAGE)).collect()}
    assert found == {i: "\n".join(t for t in texts if not is_template(t, section)) for i, (section, texts) in pages.items()}
    assert "Only" not in "".join(found.values()) and "Shared 1" in "".join(found.values())
