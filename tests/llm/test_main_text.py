import pytest
from pyspark.sql import functions as F

from trendweave.llm.main_text import extract_main_text, main_text, second_pass

# Made-up page: the sentences are invented for the test.
FIRST = "This is the first of the paragraphs that are in the page, and it is long enough to be decided by its words."
SECOND = "Another one of the paragraphs that are in the page, and it is long enough to be decided by its words."
PAGE = f"""<!DOCTYPE html><html><head><title>Not this</title><style>p{{margin:0}}</style><script>var t="</p>";</script></head>
<body><header><a href="/">Home</a> Our site</header><nav><ul><li><a href="/a">Menu</a></li></ul></nav>
<div id="cookie-notice">{FIRST.upper()}</div><div class="content"><h1>A   headline</h1><!-- <p>hidden</p> -->
<p><b>{FIRST}<br><p>Short &amp; odd.<div class="ad">{FIRST}</div><p>{SECOND}</p>
<p><a href="/more">Read more about all of this on the next page of the site</a></p></div>
<form><p>{SECOND}</p></form><aside><p>{SECOND}</p></aside><section class="comments"><p>{SECOND}</p></section>
<footer>&copy; somebody</footer></body></html>"""


def test_content_is_told_from_boilerplate_without_a_marked_article():
    assert main_text(PAGE) == f"A headline\n\n{FIRST}\n\nShort & odd.\n\n{SECOND}"


def test_a_marked_article_is_kept_whole_but_for_its_boilerplate():
    page = f"""<nav>x</nav><p>{FIRST}</p><article><header><h1>Title</h1></header><p>17 42 99 %%%</p><p>x<br>y</p>
    <div class="share">Share this</div><article class="comment"><p>{FIRST}</p></article></article><footer>z</footer>"""
    assert main_text(page) == "Title\n\n17 42 99 %%%\n\nx y"


@pytest.mark.parametrize(("html", "text"), [
    ("", ""), ("plain text", "plain text"), ("a < b &lt; c &#233; &nosuch;", "a < b < c é &nosuch;"), ("<p>cut off</p><foot", "cut off"),
    ("<p>one<p>two</p></b></div>three", "one\n\ntwo\n\nthree"), ("<script>never closed", ""), ("<ul><li>a<li>b</ul>", "a\n\nb"),
    ('<p title="a > b">c</p>', "c"), ('<p title="never closed>d</p>', "d"), ("<P>Upper</P><BR><BR/>case", "Upper\n\ncase"),
    ("<article>a<span class='ad'>buy</span>b</article>", "a\n\nb")])
def test_odd_markup(html, text):
    assert main_text(html) == text


def test_open_labels_follow_the_nearest_decided_one():
    def nearest(labels):
        decided = [i for i, x in enumerate(labels) if x is not None]
        return [None if not decided else labels[min(decided, key=lambda j: (abs(i - j), not labels[j]))] for i in range(len(labels))]

    for code in range(3 ** 6):
        labels = [(None, True, False)[code // 3 ** i % 3] for i in range(6)]
        assert second_pass(labels) == nearest(labels)


def test_every_row_of_the_table_gets_a_text(spark):
    rows = [(1, "u", PAGE), (1, "u", PAGE), (2, None, None), (None, "v", "<article>long " + "word " * 200_000 + "</article>")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("text", F.lit("clash"))
    found = {(r.page_id, r.url): r.text for r in extract_main_text(pages).collect()}
    assert found[1, "u"] == main_text(PAGE) and found[2, None] == ""
    assert len(found[None, "v"]) == len("long " + "word " * 200_000) - 1
    assert extract_main_text(pages.where("page_id = 7")).collect() == []
