"""Tests for main-text extraction on synthetic and sample pages."""

import html
import re

import pytest
from pyspark.sql import functions as F

from statustide.llm.html_text import extract_main_text, main_text
from statustide.llm.queries import page_texts
from tests.comparison import rows
from tests.llm.corpus import generate_text, read_table_rows

FIRST = generate_text(1, 80)
SECOND = generate_text(2, 60)
ASIDE = generate_text(3, 200)
NAV_LINKS_HTML = "<ul>" + "<li><a href='/'>A section of the site</a>" * 8 + "</ul>"


def test_removes_marked_boilerplate_regardless_of_length():
    page = f"""<!DOCTYPE html><html><head><title>Site</title><script>s = "</p><p>{ASIDE}"</script></head>
        <body class="has-sidebar"><header><h1>Site</h1></header><nav>{NAV_LINKS_HTML}</nav><div id=cookie-notice>{ASIDE}</div>
        <main><article><header><h1>Tides &amp; moons</h1></header><p>{FIRST}<div class="ad">{ASIDE}</div>
        <h2>Why</h2><ul><li>One<li>Two <a href="/x">links</a></ul><form><label>Your name</label></form>
        <p>{SECOND}<button>Like</button></p><section class="comments"><p>{ASIDE}</p></section></article></main>
        <aside><p>{ASIDE}</p></aside><footer>{ASIDE}</footer>"""
    assert main_text(page).split("\n\n") == [
        "Tides & moons",
        FIRST,
        "Why",
        "One",
        "Two links",
        SECOND,
    ]


def test_text_ratios_identify_article_without_semantic_markup():
    page = f"""<div class=w><div class=a>{NAV_LINKS_HTML}</div><div class=b>Best prices today</div>
        <div class=c><h1>Title</h1><p>{FIRST}</p><p>Brief.</p><table><tr><td>1<td>2</table><p>{SECOND}</p></div>
        <div class=d><p>Nice one.</p><p>Agreed!</p></div><div class=e>Made by us, 2020.</div></div>"""
    assert main_text(page).split("\n\n") == ["Title", FIRST, "Brief.", "1", "2", SECOND]


@pytest.mark.parametrize(
    "page, text",
    [
        (
            "<p>a<b>b</b>\n\t c&nbsp;<br>d &lt;p&gt; &amp;amp; &#x1F600; 1 < 2",
            "ab c d <p> &amp; 😀 1 < 2",
        ),
        ("<article><P title='a>b'><b>one<br><p>two</i></div></article>", "one\n\ntwo"),
        (
            "<div class=ad>Long advert, with marks. Many!</div><article><p>Hi</p></article>",
            "Hi",
        ),
        ("<p>kept<!-- <p>hidden --><span hidden>no</span></p><!-- open", "kept"),
        (f"<form><div><p>{FIRST}</p></div></form>", FIRST),
        ("<form><label>Name</label></form>", ""),
        (NAV_LINKS_HTML, ""),
        ("<p>a&#" + "9" * 5000 + ";", "a�"),
    ],
)
def test_handles_malformed_markup(page, text):
    assert main_text(page) == text


def test_long_and_deeply_nested_pages_are_not_truncated():
    assert main_text("<div>" * 20_000 + "<p>Deep, deep.</p>" * 20_000) == "\n\n".join(
        ["Deep, deep."] * 20_000
    )
    assert main_text("<p>Text." + "<a b='" * 50_001) == "Text."


def test_handles_nulls_duplicates_column_conflicts_and_empty_input(spark):
    pages_df = spark.createDataFrame(
        [(1, None), (2, ""), (None, "<p>a"), (None, "<p>a")],
        "page_id long, html string",
    )
    result_df = extract_main_text(pages_df.withColumn("text", F.lit(0)))
    assert rows(result_df, "page_id", "text") == [
        (None, "a"),
        (None, "a"),
        (1, ""),
        (2, ""),
    ]
    assert rows(extract_main_text(pages_df.limit(0))) == []


def test_extracts_articles_from_sample_pages(spark, large_data):
    def extract_article(page):
        blocks = re.split(
            r"</?(?:p|h1)>",
            re.sub("<b>|<br>", " ", re.search("(?s)<article>(.*)</article>", page)[1]),
        )
        return "\n\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )

    expected = sorted(
        (row["page_id"], extract_article(row["html"]))
        for row in read_table_rows(large_data, "pages")
    )
    actual = rows(page_texts(spark, large_data), "page_id", "text", "n_chars")
    assert actual == [(*row, len(row[1])) for row in expected]
