"""Main texts of made-up web pages."""

from __future__ import annotations

import random

import pytest

from yieldframe.llm import templates


@pytest.mark.parametrize("html, text", [
    ("", ""),
    ("plain &lt;text&gt; &am &amp a<b>b</b>c<br>d", "plain <text> &am & abc d"),
    ("<p>one\n\t two&nbsp;three<p>four<script>if (a < b) '</p>'</script>teen<!-- no --><p>5 < 6", "one two three fourteen 5 < 6"),
    ("<html><head><title>T</title><style>p{}</style></head><body class='has-sidebar nav'><p>x</body></html>", "x"),
    ("<nav>m</nav><article><header><h1>Head</h1></header><p><b>a<p>b<aside>z</aside><ul><li>c<li>d</ul>"
     "<div class='comments'><article>I say</article></div></article><p>after<footer>f</footer>", "Head a b c d"),
    ("<header>h</header><main><p>a</p><form><input>q<button>go</button></form></main><div id=ads>b</div>", "a q"),
    ("<div class='page with-menu'><div class='site-menu'>m</div><p>a</p><section id='comment-list'>" + "long " * 99 + "</section></div>", "a"),
    ("<form id=all><div class='cookie-notice'>c</div><article>a</article></form>", "a"),
    ("<a title='>'>x</a> <p a=\"1\"\">y</p> <!-- open <p>z", "x y"),
    ("<div hidden>x</div><p class='ad'>y<p>z<li class=menu>m<li>n", "z n"),
])
def test_text_of_one_page(html, text):
    assert templates.main_text(html, set())[0] == text


def test_templates_are_parts_that_recur_on_a_host(spark):
    rng = random.Random(6)
    words = lambda n: " ".join(f"w{rng.randrange(5000)}" for _ in range(n))
    menu, box = "<div><a>Home</a> <a>News</a></div>", "<div>Read our letter</div>"
    list_ = "<ul><li>same<li>list</ul>"
    article = words(80)
    rows, texts = [], {}

    def add(host: str, html: str, text: str) -> None:
        texts[len(rows)] = text
        rows.append((len(rows), f"https://{host}/{len(rows)}", html, 1))

    for _ in range(12):  # the parts have no names; only counting tells them
        body = words(60)
        add("Many.org", f"{menu}<p>{body}</p>{box}<p>Licence</p>", f"{body} Licence")
    for _ in range(3):
        body = words(60)
        add("few.org", f"{menu}<p>{body}</p>", f"Home News {body}")
    for i in range(40):  # copies of one article, slightly edited
        body = article.replace(article.split()[i], "edited")
        add("copies.org", f"<div><p>{body}</p>{list_}</div>", f"{body} same list")
    for _ in range(6):  # whole copies
        add("copies.org", f"<article><div>{article}</div>{list_}</article>", f"{article} same list")
    add("x", None, "")
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, host int").repartition(5)
    found = templates.extract_texts(pages, "page_id", "url", "html").collect()
    assert {r.id: r.text for r in found} == texts and len(found) == len(rows)
    assert {r.template_parts for r in found if "Many" in r.url} == {2}
    odd = spark.createDataFrame([(None, None, menu), (None, None, menu), (1, "", "a")], "page_id long, url string, html string")
    assert sorted(r.text for r in templates.extract_texts(odd, "page_id", "url", "html").collect()) == ["Home News", "Home News", "a"]
    assert templates.extract_texts(odd.limit(0), "page_id", "url", "html").collect() == []
