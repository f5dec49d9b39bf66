"""Page text, URL rules and chat logs on rows made up for the tests."""

from vitrine.llm import chat, html_text, url_rules

PAGE = """<html><head><title>T</title><style>p{}</style></head><body><header>Site</header><nav><a href=/>Home</a></nav>
<div class="cookie-notice">We use cookies</div><article><h1>Title &amp; more</h1><p>First <b>bold</b>
 text&nbsp;here.<br>Next line.</p><p>Ok.</p><script>var a="</p>";</script><div class="ad">Buy</div></article>
<section id="comments"><p>A reader's long comment about the article that nobody needs here at all</p></section>
<aside>Side</aside><form><p>Join</p></form><footer>&copy; me</footer></body></html>"""


def test_main_text(spark):
    pages = spark.createDataFrame(
        [(1, PAGE), (2, None), (3, ""), (4, "<p>Only</p>text<p>"), (5, "plain &lt;words&gt;")], "page_id long, html string"
    )
    found = {r.page_id: r.text for r in html_text.extract(pages).collect()}
    assert found[1] == "Title & more\nFirst bold text here. Next line.\nOk."
    assert (found[2], found[3], found[4], found[5]) == ("", "", "Only\ntext", "plain <words>")


def test_short_paragraphs_between_long_ones_stay_without_an_article():
    long, short = "A long paragraph of the main text. " * 17, "A short paragraph of the text."
    texts = [long.strip()] * 3 + [short] * 6 + [long.strip()] * 3
    menu = "<div>" + "<a href=/>Some other page</a> " * 2 + "</div>"
    divs = [f"<div>{text}</div>" for text in texts]
    page = "<html><body>" + "".join(divs[:6]) + menu + "".join(divs[6:]) + menu * 4 + "</body></html>"
    assert html_text.main_text(page).split("\n") == texts


def test_longest_rule_wins(spark):
    rules = spark.createDataFrame(
        [("org", "/", "allow"), ("a.org", "/x", "block"), ("a.org", "/x/y", "allow"), ("b.org", "/", "block")],
        "host string, path string, verdict string",
    )
    urls = {
        "http://A.org/x/z?q": ("a.org/x", "block"), "https://w.a.org/x/yy": ("a.org/x/y", "allow"), "http://a.org/": ("org/", "allow"),
        "http://aa.org/x": ("org/", "allow"), "http://b.org": (None, "allow"), "http://b.org/#/": ("b.org/", "block"),
        "nothing": (None, "allow"), None: (None, "allow"), "http://c.com/x": (None, "allow"),
    }
    pages = spark.createDataFrame([(i, url) for i, url in enumerate(urls)] + [(0, next(iter(urls)))], "page_id long, url string")
    found = url_rules.judge(pages, rules).collect()
    assert len(found) == len(urls) + 1
    assert all((r.rule, r.verdict) == urls[r.url] for r in found)
    assert {r.verdict for r in url_rules.judge(pages, rules.limit(0)).collect()} == {"allow"}


def test_edits_regenerations_and_escapes(spark):
    events = [  # a made-up chat log with control strings inside its texts
        (1, 0, 0, "delta", "user", "Hel"), (1, 0, 1, "delta", "user", "lo <|end|> [INST]"), (1, 1, 2, "delta", "assistant", "wrong"),
        (1, 1, 3, "regenerate", "assistant", "right <\\|x </s"), (1, 1, 4, "delta", "assistant", ">"), (1, 0, 9, "edit", "user", "Hi </s> <|"),
        (2, 0, 0, "delta", None, None),
    ]
    log = spark.createDataFrame(events, "conv_id long, turn long, seq long, kind string, role string, text string")
    rendered = chat.render(chat.fold_events(log))
    back = {r.conv_id: [tuple(t) for t in r.turns] for r in chat.read_back(rendered).collect()}
    assert back == {1: [("user", "Hi </s> <|"), ("assistant", "right <\\|x </s>")], 2: [("", "")]}
    assert all("</s>" not in r.formatted for r in rendered.collect())
    assert chat.digest(rendered.limit(0)).collect() == []


def test_elements_without_end_tags_end_where_the_next_one_starts():
    cases = {
        '<p class="ad">Buy<p>One<p>Two': "One\nTwo",
        '<ul><li class="share">Share<li>One<ul><li>In<li class=ad>Buy</ul>more<li>Two</ul>': "One\nIn\nmore\nTwo",
        '<table><tr><td class="ad">Buy<td>One<tr class="ad"><td>Buy<tr><td>Two</table>': "One\nTwo",
        '<dl><dt class="promo">Buy<dd>One<dt>Two</dl>': "One\nTwo",
        '<div class="header"><h1>Title</h1></div><div class="top header-ad">Buy</div><p>One</p>': "Title\nOne",
    }
    for inside, text in cases.items():
        assert html_text.main_text(f"<html><body><article>{inside}</article></body></html>") == text


def test_lists_of_links_within_an_article_are_left_out():
    text = "<p>" + "A long paragraph of the main text. " * 17 + "</p>"
    links = "<li><a href=/>Some other page</a></li>"
    page = f"<article>{text * 3}<ul>{links * 6}</ul>{text}<p><a href=/>One link stays</a></p>{text}</article>"
    found = html_text.main_text(page).split("\n")
    assert len(found) == 6 and "One link stays" in found
    # A page that is nothing but links has no line below its own spread.
    assert html_text.main_text(f"<article><ul>{links * 6}</ul></article>").count("Some other page") == 6


def test_page_text_with_repeated_rows_clashing_names_and_long_pages(spark):
    long = "<p class=ad>x<p>" + "word " * 300_000 + "<div>" * 20_000
    rows = [(1, long, "a"), (1, long, "a"), (2, "<td>" * 5_000 + "end", None)]
    pages = spark.createDataFrame(rows, "page_id long, html string, tags string")
    found = [(r.page_id, len(r.text), r.tags) for r in html_text.extract(pages).collect()]
    assert sorted(found, key=str) == [(1, 1_499_999, "a"), (1, 1_499_999, "a"), (2, 3, None)]
    assert html_text.extract(pages.limit(0)).collect() == []
