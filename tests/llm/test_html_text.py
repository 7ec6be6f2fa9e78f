"""Main texts of pages: wrappers, roles, markup and the pages of the test tables."""

from __future__ import annotations

import re
import time

from kiln.llm import html_text


def made_up_page(i, body="<div class='story'><h1>Title {i}</h1><p>Text&nbsp;&amp; more <b>wo</b>rds {i}<br>here.<p>End {i}</div>"):
    return (
        f"<!DOCTYPE html><html><head><title>T {i}</title><script>var a = '<p>no</p>';</script></head><body><header>Logo</header>"
        f"<div class='top'>Welcome to our site</div><ul class='menu'><li><a href='/{i}'>Link {i}</a></ul><!-- <p>x</p> -->"
        f"{body.replace('{i}', str(i))}<div id='cookie-notice'>We use {i} cookies</div><section class='comments'><p>Nice {i}!</section>"
        f"<form><input name=q><p>Search {i}</form><aside>More {i}</aside><footer>&copy; {i}</footer></body></html>"
    )


def extract(spark, rows):
    pages = spark.createDataFrame([(*r, "x") for r in rows], "page_id BIGINT, url STRING, html STRING, text STRING")
    return {r.page_id: r.text for r in html_text.extract_text(pages.repartition(3)).collect()}


def test_constant_elements_are_template_and_varying_ones_content(spark):
    rows = [(i, f"http://a.net/{i}", made_up_page(i)) for i in range(9)]
    assert extract(spark, rows) == {i: f"Title {i} Text & more words {i} here. End {i}" for i in range(9)}


def test_copies_single_pages_and_odd_rows(spark):
    article = made_up_page(1, "<article><header><h1>Same</h1></header>All <i>of</i> it &lt;here&gt;.<div class='share'>Share</div></article>")
    rows = [(1, "http://b.net/1", article), (2, "http://b.net/2", article), (3, "http://c.net/", article), (4, None, article), (5, "http://b.net", None),
            (6, "http://b.net/6", ""), (7, "http://d.net/", "just text"), (8, "http://e.net", "<article><p>cut of"), (9, "http://f.net", "a < b <p"),
            (10, "http://g.net", "<div>" * 5000 + "deep"), (11, "http://g.net", "<div>" * 3000 + "deeper")]
    same = "Same All of it <here>."
    assert extract(spark, rows) == {1: same, 2: same, 3: same, 4: same, 5: "", 6: "", 7: "just text", 8: "cut of", 9: "a < b", 10: "deep", 11: "deeper"}
    assert extract(spark, rows[:0] or [(1, None, None)]) == {1: ""}


def test_text_shared_by_few_pages_is_content(spark):
    table = "<div class='story'><p>Story {i}</p><table><tr><td>Same table</table></div>"
    # Pages 0 to 2 are versions of one article; page 20 is there many times.
    rows = [(i, f"http://a.net/{i}", made_up_page(i, table) if i < 3 else made_up_page(i)) for i in range(20)]
    rows += [(i, "http://a.net/20", made_up_page(20, table.replace("Same", "Other"))) for i in range(20, 60)]
    got = extract(spark, rows)
    assert {got[i] for i in range(3)} == {f"Story {i} Same table" for i in range(3)}
    assert {got[i] for i in range(20, 60)} == {"Story 20 Other table"}
    assert got[9] == "Title 9 Text & more words 9 here. End 9"


def test_marks_around_or_on_an_article_leave_it_whole():
    """Pages made up for the test."""
    article = "<article class='{}'><h1>Title</h1><p>Text</p></article>"
    pages = [
        article.format("post category-social tag-newsletter"),
        f"<div class='page has-sidebar'>{article.format('')}<div class='sidebar'>Side</div></div>",
        f"<form action='/page.aspx'><nav>Menu</nav>{article.format('')}<form><p>Search</p></form></form>",
        "<form><div class='story'><h1>Title</h1><p>Text</p></div><div class='comments'>Nice</div></form>",
        "<div>" * 101 + "<nav>Menu</nav><h1>Title</h1><ul class='menu'><li>More<div>Inner</div></li></ul><p>Text</p>",
    ]
    assert [html_text.main_text(page, None) for page in pages] == ["Title Text"] * len(pages)


def test_what_two_pages_or_articles_share_is_no_template(spark):
    table = "<article><p>Story {i}</p><table><tr><td>Same table</table></article>"
    rows = [(i, f"http://two.net/{i}", made_up_page(i, table)) for i in range(2)]
    rows += [(i, f"http://many.net/{i}", made_up_page(i, table)) for i in range(10, 30)]
    assert extract(spark, rows) == {i: f"Story {i} Same table" for i, *_ in rows}


def test_the_wrapper_finds_the_template_that_no_mark_tells():
    """A constant box without a telling name is content on its own, and template once many pages have it."""
    pages = [f"<div class='top'>Welcome to us</div><div class='story'><p>Story {i}</p></div>" for i in range(6)]
    wrapper = html_text.wrapper_of(html_text.parse(pages[0]))
    for page in pages[1:]:
        wrapper = html_text.merge_wrappers(wrapper, html_text.wrapper_of(html_text.parse(page)))
    assert html_text.main_text(pages[3], None) == "Welcome to us Story 3"
    assert html_text.main_text(pages[3], wrapper) == "Story 3"


def test_time_grows_in_line_with_the_page():
    """Unclosed tags before a lone quote, and siblings that no other page has."""
    began = time.process_time()
    html_text.parse("<a href=x " * 50_000 + '"')
    names = lambda start: "".join(f"<div class='{''.join(chr(97 + int(d)) for d in str(i))}'>x</div>" for i in range(start, start + 3000))
    html_text.merge_wrappers(*(html_text.wrapper_of(html_text.parse(names(start))) for start in (0, 5000)))
    assert time.process_time() - began < 5


def test_merging_is_the_same_in_any_grouping():
    a, b, c = (html_text.wrapper_of(html_text.parse(made_up_page(i))) for i in range(3))
    merge = html_text.merge_wrappers
    assert merge(merge(a, b), c) == merge(a, merge(b, c))


def test_layouts_that_come_late_are_learned():
    late = "<section class='story'><p>Story {i}</p></section><table class='hours'><tr><td>Open all day</table>"
    pages = [made_up_page(i) for i in range(300)] + [made_up_page(i, late) for i in range(300, 600)]
    wrapper = html_text.wrapper_of(html_text.parse(pages[0]))
    for page in pages[1:]:
        wrapper = html_text.merge_wrappers(wrapper, html_text.wrapper_of(html_text.parse(page)))
    assert html_text.main_text(pages[599], wrapper) == "Story 599"
    assert html_text.main_text(pages[0], wrapper) == "Title 0 Text & more words 0 here. End 0"


def test_rare_elements_are_forgotten():
    wrapper = html_text.wrapper_of(html_text.parse("<p>x</p>"))
    for i in range(3000):
        name = "".join(chr(97 + int(d)) for d in str(i))
        wrapper = html_text.merge_wrappers(wrapper, html_text.wrapper_of(html_text.parse(f"<div class='{name}'>{i}</div>")))
    assert len(wrapper[4]) <= 200


def test_articles_of_the_tables_are_whole(spark, tables):
    pages = {r.page_id: r.html for r in spark.read.parquet(f"{tables}/pages.parquet").collect()}
    for r in html_text.page_texts(spark, tables).collect():
        inner = re.search(r"<article>(.*?)(?:</article>|$)", pages[r.page_id], re.DOTALL)[1]
        plain = re.sub(r"</?b>", "", inner).replace("&quot;", '"').replace("&lt;", "<")
        assert r.text == " ".join(re.sub(r"&amp;?", "&", re.sub(r"<[^>]*>", " ", plain)).split())
        assert r.n_chars == len(r.text)
