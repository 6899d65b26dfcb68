"""Tests for main-text extraction across page layouts, most without semantic markup. All pages are synthetic."""

import random

import pytest

from statustide.llm.html_text import main_text
from tests.llm.corpus import generate_text

LAYOUTS = {
    "body below the headline": """<nav>{menu}</nav><article><h1>{title}</h1><div class=entry-content>{body}</div>
        </article><aside>{sidebar}</aside><section id=comments>{comments}</section><footer>{footer}</footer>""",
    "sections": "<div class=a>{menu}</div><article><h1>{title}</h1>{sections}</article><div class=b>{sidebar}</div>",
    "meaningless classes": """<div class=k1>{notice}</div><div class=k2>{menu}</div><div class=k3><div class=k4>
        <h1>{title}</h1>{body}</div><div class=k5>{sidebar}</div></div><div class=k6><h3>Replies</h3>{comments}</div>
        <div class=k7>{footer}</div>""",
    "no classes": """<div>{notice}</div><div>{menu}</div><div><div>{sidebar}</div><div><h1>{title}</h1>{body}</div>
        </div><div>{comments}</div><div>{footer}</div>""",
    "table": """<table><tr><td>{bar}<tr><td>{menu}<td><h1>{title}</h1>{body}<td>{sidebar}<tr><td>{footer}</table>""",
    "comments in the article's box": """<div class=k1>{bar}</div><div class=k2><h1>{title}</h1>{body}
        <div class=k3><h3>Replies</h3>{comments}</div><form><p>Your name, please.</p></form></div>""",
    "wrapper named after the sidebar": """<div class=content-sidebar-wrap><div class=k1><h1>{title}</h1>{body}</div>
        <div class=sidebar>{sidebar}</div></div>""",
    "site name as main heading": """<div class=k1><h1>Tides</h1><p>News, daily.</p></div><div class=k2>{menu}</div>
        <div class=k3><h2>{title}</h2>{body}</div><div class=k4>{sidebar}</div>""",
    "page inside a form": """<form><div class=k1>{menu}</div><div class=k2><h1>{title}</h1>{body}</div>
        <div class=k3>{footer}</div></form>""",
    "boxes for paragraphs": """<div class=k1>{menu}</div><div class=k2><h1>{title}</h1>{boxes}</div>
        <div class=k3>{sidebar}</div>""",
    "bare page": "<div>{menu}</div><h1>{title}</h1>{body}<div>{comments}</div><div>{footer}</div>",
    "advert between paragraphs": "<div class=k1><h1>{title}</h1>{interrupted}</div><div class=k2>{footer}</div>",
}


def generate_page(layout: str, seed: int) -> tuple[str, list[str]]:
    """Return an HTML page with the given layout and its expected article text blocks."""
    rng = random.Random(seed)

    def make_texts(min_count: int, max_count: int) -> list[str]:
        return [
            generate_text(rng.getrandbits(30), rng.randint(20, 70))
            for _ in range(rng.randint(min_count, max_count))
        ]

    def render_all(template: str, values: list[str]) -> str:
        return "".join(template.format(value) for value in values)

    title = f"Why the tide turned on day {seed}"
    paragraphs = make_texts(2, 9)
    fragments = {
        "title": title,
        "body": render_all("<p>{}</p>", paragraphs),
        "boxes": render_all("<div class=t>{}</div>", paragraphs),
        "sections": render_all("<section><p>{}</p></section>", paragraphs),
        "interrupted": "<div class=q>Buy now, pay later!</div>".join(
            f"<p>{text}</p>" for text in paragraphs
        ),
        "menu": "<ul>" + "<li><a href='/'>A section</a>" * 6 + "</ul>",
        "bar": " | ".join(["<a href='/'>A section</a>"] * 6),
        "notice": render_all("<p>{}</p>", make_texts(1, 1)),
        "sidebar": "<h3>About</h3>" + render_all("<p>{}</p>", make_texts(1, 3)),
        "comments": render_all(
            "<div class=r><div class=u>reader, Monday</div><p>{}</p></div>",
            make_texts(2, 30),
        ),
        "footer": render_all("<p>{}</p>", make_texts(1, 1)),
    }
    return f"<title>{title} | Tides</title>" + LAYOUTS[layout].format(**fragments), [
        title,
        *paragraphs,
    ]


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_exact_article_text(layout):
    for seed in range(40):
        page, article = generate_page(layout, seed)
        assert main_text(page).split("\n\n") == article, seed


def test_extracts_longest_paragraph_sequence_when_headline_is_missing():
    article = [generate_text(seed, 60) for seed in range(4)]
    page = f"<div><p>{generate_text(8, 15)}</div><div><p>{'<p>'.join(article)}</div><div><p>{generate_text(9, 20)}</div>"
    assert main_text(page).split("\n\n") == article


def test_site_name_is_not_treated_as_headline():
    article = ["Spring tides", generate_text(1, 60), generate_text(2, 60)]
    page = f"""<title>Tides</title><div class=a><h1>Tides</h1><p>News, daily.</div>
        <ul>{"<li><a href=/>Page</a>" * 5}</ul><div class=b><h1>{article[0]}</h1><p>{article[1]}<p>{article[2]}</div>
        <div class=c><h3>Tides</h3><p>{generate_text(3, 90)}</div>"""
    assert main_text(page).split("\n\n") == article


def test_random_markup_produces_whitespace_normalized_blocks():
    rng = random.Random(1)
    tags = "p div h1 h2 li td a form article main nav header span svg title table section".split()
    fragments = [
        f"<{slash}{tag}{attrs}>"
        for tag in tags
        for slash in ("", "/")
        for attrs in ("", " class=ad", " id=x")
    ]
    fragments += [
        " ",
        "word",
        "One two three",
        generate_text(1, 30),
        "&amp;",
        "<",
        "<!--",
        "-->",
    ] * 8
    for _ in range(3000):
        text = main_text("".join(rng.choices(fragments, k=rng.randrange(60))))
        assert not text or all(
            block and block == " ".join(block.split()) for block in text.split("\n\n")
        )
