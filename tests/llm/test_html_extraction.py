"""Tests for main text extraction and site template removal. All pages are synthetic."""

import random

import pytest

from tallyproof.llm.html_extraction import extract_text, learn_templates
from tallyproof.llm.html_page import Page
from tallyproof.llm.main_text import extract_main_text
from tests.llm.corpus import pages, generate_text, results, with_conflicting_columns

ARTICLE_HTML = (
    "<h1>Title</h1><p>The first paragraph of the story.</p><p>And the second one.</p>"
)
ARTICLE_TEXT = "Title\nThe first paragraph of the story.\nAnd the second one."
COMMENT_HTML = "<p>" + "A reader goes on and on. " * 9 + "</p>"
NAVIGATION_HTML = '<ul><li><a href="/a">Home</a><li><a href="/b">About us</a></ul>'


def line(seed, n_words=30):
    return " ".join(generate_text(seed, n_words).split())


@pytest.mark.parametrize(
    "html",
    [
        f"<head><title>x</title><style>p{{}}</style><script>a='</p>'</script></head><!-- <p>no</p> -->{ARTICLE_HTML}",
        f"<header><h1>Site</h1></header><nav>{NAVIGATION_HTML}</nav><article>{ARTICLE_HTML}</article><aside>{COMMENT_HTML}</aside><footer>c",
        f'<main>{ARTICLE_HTML}<div class="adBox">Buy</div><form><label>Mail</label></form><p hidden>x</p></main><p>Rest</p>',
        f'<article>{ARTICLE_HTML}<section id="comments"><article>{COMMENT_HTML}</article></section>{NAVIGATION_HTML}</article>',
        f'<form><div class="layout has-sidebar"><div>{ARTICLE_HTML}</div><div class="sidebar">More</div></div></form>',
        f'<div class="a">{NAVIGATION_HTML}</div><div class="b">{ARTICLE_HTML}</div><div class="c"><div>{COMMENT_HTML}</div></div>',
        f"<table><tr><td>{NAVIGATION_HTML}<td>{ARTICLE_HTML}<td>Weather</table>",
        f"<article>{ARTICLE_HTML.replace('<h1>Title</h1>', '<header><h1>Title</h1><p>By us</p></header>')}</article>",
        f"<article><h2>Teaser</h2></article><article>{ARTICLE_HTML}</article>",
        f"<div>{ARTICLE_HTML.replace('<p>', '<section><p>').replace('</p>', '</p></section>')}</div><div>Legal</div>",
    ],
)
def test_extracts_article_text_across_layouts(html):
    assert extract_main_text(Page(html))[0] == ARTICLE_TEXT


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (
            "<p> a\n\t<b>b</b>c &amp;amp; &lt;p&gt; &#233;&#x1F600;&nbsp;d </p>",
            "a bc &amp; <p> é😀 d",
        ),
        (
            "<P>one<p><b>two<br>three<ul><li>four<li>five</ul>six",
            "one\ntwo\nthree\nfour\nfive\nsix",
        ),
        (
            '<p title="a>b">1 < 2, <a href="/x">a link</a> stays</span><p class="cut',
            "1 < 2, a link stays",
        ),
        ("bare &#" + "9" * 5000 + ";<script>never closed", "bare �"),
        ("<div>" * 20_000 + "deep", "deep"),
        (f"<nav>{NAVIGATION_HTML}</nav>", ""),
        (
            "<form><nav>Home</nav><p>A whole page in a form</p></form>",
            "A whole page in a form",
        ),
    ],
    ids=range(7),
)
def test_parses_malformed_html_like_a_browser(html, text):
    assert extract_main_text(Page(html))[0] == text


def test_extraction_handles_fuzzed_html():
    rng = random.Random(11)
    tags = [
        "div",
        "p",
        "a href=x",
        "article",
        "h1",
        "li",
        "td",
        "span",
        "header",
        "main",
        "form",
        "div class=ad",
    ]
    fragments = [
        *(f"<{tag}>" for tag in tags),
        *(f"</{tag.split()[0]}>" for tag in tags),
        *["word "] * 8,
        "<",
        "'",
        "&",
    ]
    for _ in range(3000):
        page = Page("".join(rng.choices(fragments, k=30)))
        fixed, rotating = (
            {element.digest for element in page.elements if rng.random() < 0.2}
            for _ in range(2)
        )
        text, _ = extract_main_text(page, fixed, rotating)
        assert text == text.strip() and "\n\n" not in text


def test_template_subtrees_are_removed_per_host(spark, large_scale_plans):
    def make_page(seed, host, quote=""):
        boilerplate = (
            f'<p>Follow us for more.</p><div class="x{seed}">Offer {seed % 3}</div>'
        )
        return (
            f"http://{host}/{seed}",
            f"<article><p>{line(seed)}</p>{boilerplate}{quote}</article>",
        )

    rows = [
        make_page(seed, "big.test", "<p>Much quoted.</p>" if seed < 4 else "")
        for seed in range(12)
    ]
    rows += [rows[11]] * 40 + [
        make_page(50, "small.test"),
        (None, make_page(51, "")[1]),
        ("http://big.test/", None),
        (None, ""),
    ]
    rows.append(("http://big.test/long", f"<p>{line(1)}</p>" * 12_000))
    crawl = with_conflicting_columns(
        pages(spark, rows), "text", "n_chars", "_host", "host", "fixed"
    )
    extracted = results(extract_text(crawl, learn_templates(crawl)), "page_id")

    expected = [
        line(seed) + ("\nMuch quoted." if seed < 4 else "") for seed in range(12)
    ] + [line(11)] * 40
    expected += [
        f"{line(seed)}\nFollow us for more.\nOffer {seed % 3}" for seed in (50, 51)
    ]
    expected += ["", "", "\n".join([line(1)] * 12_000)]
    assert [(row["text"], row["n_chars"]) for row in extracted] == [
        (text, len(text)) for text in expected
    ]
    assert [row["n_template_blocks"] for row in extracted] == [2] * 52 + [0] * 5
    assert {row["_host"] for row in extracted} == {"clash"}


def test_empty_crawl_returns_no_rows(spark):
    assert (
        extract_text(pages(spark, []), learn_templates(pages(spark, []))).count() == 0
    )
