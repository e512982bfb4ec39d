"""Main text of made-up pages in several layouts."""

from __future__ import annotations

from tidemark.llm.main_text import main_text

SIDE = '<nav><a href="/">Home</a></nav><div class="ad">Buy this now, a very long advert text that goes on.</div>'
STORY = "<h1>A &amp; B</h1><p>First   words\nof the <b>story</b>, long enough to count.<p>Second part&#8217;s text.<br>More of it."
WANT = "A & B\nFirst words of the story, long enough to count.\nSecond part’s text. More of it."
LONG = "A sentence of the article that goes on for a while. " * 9
SECTIONS = f"<section class='intro'><p>{LONG}</section><section class='more'><h2>More</h2><p>{LONG * 3}</section>"
PARTS = f"{LONG.strip()}\nMore\n{(LONG * 3).strip()}"
PAGES = {
    1: ("http://a.org/1", f"<html><head><title>T</title><script>x='</p>'</script></head><body>{SIDE}<article>{STORY}</article><footer>&copy; us</footer></body></html>", WANT),
    2: ("http://a.org/2", f"<body>{SIDE}<article>Short.</article><div class='widget'>{'Other words here. ' * 50}</div>", "Short."),
    3: ("http://b.org/1", f"<body><div class='wrap7'>{SIDE}<div class='post-12'>{STORY}<form>Name <input></form><section id='comments'><p>{'Nice story! ' * 40}</section></div></div>", WANT),
    4: ("http://b.org/2", f"<body><div class='wrap8'><div class='post-13'><p>Only this.</p></div><aside>{'Aside. ' * 30}</aside></div>", "Only this."),
    5: ("http://c.org", None, ""),
    6: ("http://c.org", "", ""),
    7: (None, "<p>No host", "No host"),
    8: ("http://d.org", "plain text &lt;3", "plain text <3"),
    9: ("http://e.org", "<article><!-- note --><p>" + "long " * 50_000, ("long " * 50_000).strip()),
    10: ("http://a.org/3", "<body><main><p>No article element here, but words.</p></main>", "No article element here, but words."),
    11: ("http://f.org", "<div class='box'>" * 20_000 + "Deep down." + "</span>" * 20_000, "Deep down."),
    12: ("http://g.org", f"<body>{SIDE}<article><h1>Title</h1><p>Lead</p><div class='body'><p>{LONG}</div></article><div>&copy; us</div>", f"Title\nLead\n{LONG.strip()}"),
    13: ("http://h.org", f"<body>{SIDE}<article>{SECTIONS}</article>", PARTS),
    14: ("http://i.org", f"<body><div class='page'><ul><li><a href='/'>Home</a><li><a href='/n'>News</a></ul><div class='post'>{SECTIONS}</div></div><div>&copy; us</div>", PARTS),
    15: ("http://j.org", f"<body><main><h1>Title</h1><div class='body'><p>{LONG}</div></main><div>{LONG}</div>", f"Title\n{LONG.strip()}"),
    16: ("http://k.org", "<article><pre><code>x = 1 <span class='hljs-comment'># one</span> <span class='token comment'># more</span></code></pre><div class='comment'>Nice!</div></article>",
         "x = 1 # one # more"),
    17: ("http://l.org", f"<body><form action='/'><input>{SIDE}<article>{STORY}</article><footer>&copy; us</footer></form></body>", WANT),
    18: ("http://m.org", f"<body><form id='page'><div class='top'><form>Search the site <input></form></div><div class='text'>{'<p>' + LONG} {'<p>' + LONG * 2}</div></form>",
         f"{LONG.strip()}\n{(LONG * 2).strip()}"),
    19: ("http://n.org", f"<body><article>{STORY}<form><p>Your address will not be shown to anybody else, ever.</p>Name <input></form></article>", WANT),
}


def test_layouts(spark):
    pages = spark.createDataFrame([(i, u, h, "clash") for i, (u, h, _) in PAGES.items()], "page_id long, url string, html string, path string")
    got = {r.page_id: r for r in main_text(pages).collect()}
    assert {i: r.text for i, r in got.items()} == {i: w for i, (_, _, w) in PAGES.items()}
    assert all(r.n_chars == len(r.text) and r.url == PAGES[i][0] for i, r in got.items())
    assert main_text(pages.limit(0)).collect() == []
