"""Main text of pages that the tests make up."""

import pytest

from depotflow.llm.page_text import extract_text, read_blocks

SCHEMA = "page_id long, url string, html string, text string"
SHELL = """<!DOCTYPE html><html><head><title>T &amp; x</title><style>p{margin:0}</style><script>var t="</p>";</script></head><body>
<header>Site</header><nav><ul><li><a href="/a">Menu</a></ul></nav><!-- ad --><div class="ad">Buy.</div>%s
<aside>Aside</aside><form><p>Name <input></p></form><footer>&copy; us</footer></body></html>"""
ARTICLE = """<article><h1>Caf&eacute; &lt;1&gt;</h1><p><b>One
 two.<br>three</p><p>Fo<i>ur</i> &#39;five&#39; a < b<ul><li>six<li>seven</ul><div class="comments"><p>Me too</p></div><table><tr><td>8<td>9</table></article>"""
TEXT = "Café <1> One two. three Four 'five' a < b six seven 8 9"


def texts(spark, pages):
    docs = spark.createDataFrame([(i, u, h, "clash") for i, (u, h) in enumerate(pages)], SCHEMA).repartition(3)
    rows = extract_text(docs).collect()
    assert all(r["n_chars"] == len(r["text"]) for r in rows)
    return [r["text"] for r in sorted(rows)]


def test_article_without_what_surrounds_it(spark):
    assert texts(spark, [("http://a.example/1", SHELL % ARTICLE)]) == [TEXT]


def test_host_settles_the_container(spark):
    page = lambda body, more: f'<div class="x{body[0]}"><div class="post p1"><p>{body}</p></div><div class="box"><p>{more}</p></div></div>'
    pages = [("http://b.example/", page("1 long enough text", "a")) for _ in range(3)]
    pages.append(("http://b.example/4", page("1 short", "a much longer box of other things")))
    pages.append(("http://c.example/4", page("1 short", "a much longer box of other things")))
    assert texts(spark, pages)[2:] == ["1 long enough text", "1 short", "a much longer box of other things"]


def test_heading_and_sibling_sections_stay(spark):
    page = """<html><body><div class="top"><h1><a href="/">Site</a></h1></div><div class="post"><h2>Title</h2><div class="intro"><p>Intro.</p></div>
        <div class="entry"><p>%s</p><h3>Part</h3><p>End.</p></div></div><div class="box"><p>Box</p></div></body></html>"""
    halves = "<div><div class='a'><p>One half of it.</p></div><div class='b'><p>The other half.</p></div></div>"
    pages = [(f"http://d.example/{n}", page % ("word " * n)) for n in (5, 50, 500)] + [("http://e.example/", halves)]
    found = texts(spark, pages)
    assert found == [f"Title Intro. {'word ' * n}Part End." for n in (5, 50, 500)] + ["One half of it. The other half."]


def test_names_do_not_hide_the_main_text(spark):
    text = "<p>The whole text of a page.</p><div class='comments'><p>%s</p></div><div class='left-sidebar'><p>Links</p></div>" % ("Me too. " * 9)
    around = [
        "<article class='post comments-open'>%s</article>", "<div class='layout has-sidebar'>%s</div>", "<form action='/'>%s</form>",
        "<form><div class='layout has-sidebar'><div class='post comments-open'>%s</div></div></form>", "<div class='widget'><p>The whole text of a page.</p></div>"]
    pages = [(f"http://f{i}.example/", f"<p>Top</p>{x.replace('%s', text)}" if "%s" in x else x) for i, x in enumerate(around)]
    assert texts(spark, pages) == ["The whole text of a page."] * len(pages)


def test_odd_pages(spark):
    pages = [(None, None), (None, ""), ("no url", "plain text"), ("x://", "<p>open"), (None, "<script>never closed"), ("a", "<p a='>" * 20_000), ("a", "<div>" * 3000 + "deep")]
    assert texts(spark, pages)[:5] == ["", "", "plain text", "open", ""]
    assert texts(spark, []) == []


@pytest.mark.parametrize("attributes, text", [
    ('data-title="The hidden cost of it"', "Body text."), ("title='display: none'", "Body text."), ("hidden", ""), ('HIDDEN=""', ""),
    ('style="color: red; display:none"', "")])
def test_an_article_is_hidden_by_its_attributes_only(attributes, text):
    page = f"<body><article {attributes}><p>Body text.</p></article></body>"
    assert " ".join(block.text for block in read_blocks(page)) == text


@pytest.mark.parametrize("block", [
    '<p class="advert">Buy now.</p>', '<p style="display:none">Buy now.</p>', '<p class="newsletter">Buy now.</p>',
    '<ul><li class="comment">Buy now.</li></ul>', "<p hidden>Buy now.</p>"])
def test_blocks_inside_an_article_are_judged_by_name_and_hiding(block):
    page = f'<body><article><h1 class="share-price">Title</h1><p class="lead">First part.</p>{block}<p>Second part.</p></article></body>'
    assert [found.text for found in read_blocks(page)] == ["Title", "First part.", "Second part."]
