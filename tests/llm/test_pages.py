"""Main text of made-up pages with layouts that are easy to get wrong."""

import time

import pytest

from quotawise.llm.pages import main_text

LONG = "A paragraph of the story, long enough to be taken for text by anyone who reads the page. " * 2
OTHER = "Another paragraph of the same story, which goes on for a while so that nobody can miss it. " * 2
TEXT = f"<p>{LONG}</p><p>{OTHER}</p>"
WANTED = f"{LONG.strip()}\n{OTHER.strip()}"


@pytest.mark.parametrize(
    "extra",
    [
        '<div class="reader-comments"><p>I disagree with all of this, and at length.</p></div>',
        '<section class="user-comments"><p>First!</p></section>',
        '<ins class="adsbygoogle">Buy shoes</ins>',
        '<span class="share">Share <span>on</span> Site</span>',
    ],
)
def test_parts_around_the_text_are_left_out(extra):
    assert main_text(f"<body><article>{TEXT}{extra}</article></body>") == WANTED


@pytest.mark.parametrize("around", ["{}{}", "<main>{}{}</main>", "<main><div>{}</div><div>{}</div></main>"])
def test_teasers_of_other_stories_are_left_out(around):
    story, teasers = f"<article>{TEXT}</article>", "<article><h3>More</h3><p>Read on about a tree.</p></article>" * 3
    assert main_text(f"<body>{around.format(story, teasers)}</body>") == WANTED


def test_title_beside_the_article_in_main_stays():
    assert main_text(f"<main><h1>Title</h1><article>{TEXT}</article></main>") == f"Title\n{WANTED}"


def test_a_paragraph_that_is_a_link_stays_but_menus_go():
    link = '<p><a href="/x">The full report can be read here</a></p>'
    menu = "".join(f'<div><a href="/{i}">Page {i}</a></div>' for i in range(6))
    page = f"<body><div>{menu}</div><div><p>{LONG}</p>{link}<p>{OTHER}</p></div><div>{menu}</div></body>"
    assert main_text(page) == f"{LONG.strip()}\nThe full report can be read here\n{OTHER.strip()}"


@pytest.mark.parametrize("junk", ["<a ", "</b>", "<p x", "<div></b></i>", "<!-- ", "&lt;<"])
def test_malformed_pages_take_linear_time(junk):
    began = time.perf_counter()
    main_text(f"<article>{TEXT}</article>" + junk * (300_000 // len(junk)))
    assert time.perf_counter() - began < 5


def test_a_less_than_sign_at_the_end_is_text():
    assert main_text(f"<article>{TEXT}<p>so a <b and c") == f"{WANTED}\nso a <b and c"
