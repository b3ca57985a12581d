"""Main text of web pages by text-to-tag ratios.

A page is read as a stream of parser events and cut into lines at block-level tags.  Each
line gets its ratio of text to tags; the ratios are smoothed with a Gaussian, and lines
above a threshold form the content regions.  The article element that holds most of them is
taken whole, so its short lines stay; teasers in articles of their own are left out.  On pages without one, the smallest block that holds
all regions and paragraphs is taken, but for its menus.  Parts marked as menus, adverts,
comments and the like never count, nor do forms, except for those around a page's text.
"""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Elements that begin a new line of text.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption "
    "figure footer form h1 h2 h3 h4 h5 h6 head header hgroup hr html li main menu nav ol p pre section summary "
    "table tbody td tfoot th thead tr ul".split()
)
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
# Elements that never hold the page's text.
NOT_TEXT = frozenset(
    "aside button dialog footer head iframe menu nav noscript object script select style svg template textarea".split()
)
ARTICLES = frozenset(("article", "main"))
# Elements that can hold a whole text; others, such as lists and quotes, are parts of one.
REGIONS = frozenset("article body center div fieldset form main section td".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
CONTROLS = frozenset("button input select textarea".split())
LABELS = frozenset(("label", "legend"))
NOT_TEXT_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu menubar navigation search toolbar".split()
)
# Words that begin or end the class or id of parts around the text; the whole name has to
# consist of these words and those of _PARTS, so that topics in names don't count.
MARKS = frozenset(
    "ad ads adsbygoogle advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "disclaimer disqus footer gdpr header masthead menu modal nav navbar navigation newsletter notice notification "
    "popup promo promoted promotion related replies share sharing sidebar signup social sponsor sponsored subscribe "
    "toolbar widget".split()
)
_PARTS = frozenset(
    "area articles bar block bottom box btn button buttons container content count div form google gpt group icons "
    "inner items layer links list main mobile outer overlay page pane panel placeholder post posts primary reader readers region "
    "respond row secondary section site slot stories thread title top unit user users wp wrap wrapper x".split()
)
# Inside an article, classes of these words mark boxes of its own text.
_OWN_BOXES = frozenset("disclaimer header masthead notice notification".split())
# Inside an article, ids are mostly made from its headings; these are not.
_PART_IDS = frozenset("ad ads advert adverts advertisement comments disqus sidebar".split())
# Names that only describe the layout, and headers that carry an article's own title.
_LAYOUT = frozenset("has with without no article content entry post story title".split())
# Closed by the next element of the same kind.
_SELF_CLOSING = frozenset("p li dt dd tr td th option".split())

SMOOTHING = np.exp(-np.arange(-2, 3) ** 2 / 2)
# Characters outside links from which a line is a paragraph, however long others are.
PARAGRAPH = 80


def _words(name: str) -> list[str]:
    return [w for w in re.split(r"[^a-z]+", name) if w]


def _names_part(name: str) -> bool:
    """Whether a class or id is the name of a part around the text."""
    words = _words(name)
    if not words or words[0] in _LAYOUT or words[0] not in MARKS and words[-1] not in MARKS:
        return False
    return all(w in MARKS or w in _PARTS for w in words)


def _marked(tag: str, attributes: dict[str, str | None], in_article: bool) -> bool:
    """Whether an element says of itself that it isn't part of the text."""
    if tag in NOT_TEXT or tag == "header" and not in_article:
        return True
    if "hidden" in attributes or (attributes.get("role") or "").lower() in NOT_TEXT_ROLES:
        return True
    if re.search(r"display\s*:\s*none", attributes.get("style") or "", re.I):
        return True
    if tag in ("html", "body", "main", "article"):
        return False
    for name in (attributes.get("class") or "").lower().split():
        # Inline comments are those of program code.
        if _names_part(name) and not (in_article and (name in _OWN_BOXES or name == "comment" and tag not in BLOCKS)):
            return True
    name = (attributes.get("id") or "").lower()
    if in_article and (tag in HEADINGS or _PART_IDS.isdisjoint(_words(name))):
        return False
    return _names_part(name)


class _Form:
    """What a form holds besides its controls and labels."""

    def __init__(self, whole_page: bool) -> None:
        self.whole_page = whole_page  # nothing but the body is around it
        self.article = self.heading = False
        self.paragraphs = self.long = 0

    def holds_text(self) -> bool:
        if self.article or self.heading and self.paragraphs > 1:
            return True
        return self.whole_page and (self.heading and self.paragraphs > 0 or self.long > 0)


class _Lines(HTMLParser):
    """Collects lines as (text, tags, characters in links, article number or 0, heading, block).

    Articles inside another one have numbers of their own; ``around`` has the outer one of each.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        # Element, left out, article, block, form.
        self.open: list[tuple[str, bool, int, int, _Form | None]] = []
        self.lines: list[tuple[str, int, int, int, bool, int]] = []
        self.forms: list[_Form | None] = []  # of each line
        self.named: Counter[str] = Counter()  # open elements of each name
        self.around = [0]  # of each article; 0 is none
        self.parents = [0]  # of each block; the page is block 0
        self.text: list[str] = []
        self.tags = self.linked = self.links = 0
        self.heading = self.control = False

    @property
    def _state(self) -> tuple[str, bool, int, int, _Form | None]:
        return self.open[-1] if self.open else ("", False, 0, 0, None)

    def end_line(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            tag, _, article, block, form = self._state
            self.lines.append((text, max(1, self.tags), self.linked, article, self.heading, block))
            self.forms.append(form)
            if form and tag in HEADINGS:
                form.heading = True
            elif form and not self.control:
                long = len(text) - self.linked >= PARAGRAPH
                form.long += long
                form.paragraphs += long or tag == "p"
        self.text, self.tags, self.linked, self.heading, self.control = [], 0, 0, False, False

    def lines_of_text(self) -> list[tuple[str, int, int, int, bool, int]]:
        """The lines without those of forms that are only there to be filled in."""
        return [line for line, form in zip(self.lines, self.forms) if not form or form.holds_text()]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self.end_line()
            self.heading = tag in ("h1", "h2", "h3")
        self.tags += 1
        if tag in CONTROLS and ("type", "hidden") not in attrs:
            self.control = True
        if tag in VOID:
            if tag == "br":
                self.text.append(" ")
            return
        if tag == "a":
            self.links += 1
        if tag in _SELF_CLOSING and self._state[0] == tag:
            self._close(len(self.open) - 1)
        _, out, article, block, form = self._state
        # Elements without a part in this aren't kept, unless their end could close another one.
        if tag in BLOCKS or tag in NOT_TEXT or attrs or form and tag in LABELS or self.named[tag]:
            out = out or form is not None and tag in LABELS or _marked(tag, dict(attrs), article > 0)
            if tag == "form" or ("role", "form") in attrs:
                form = _Form(all(x[0] in ("html", "body") for x in self.open))
            if tag in ARTICLES and not out:
                for around in self.open:
                    if around[4]:
                        around[4].article = True
            if tag in ARTICLES and not out and not self.around[article]:
                self.around.append(article)
                article = len(self.around) - 1
            if tag in REGIONS:
                self.parents.append(block)
                block = len(self.parents) - 1
            self.open.append((tag, out, article, block, form))
            self.named[tag] += 1

    def _close(self, first: int) -> None:
        self.named.subtract(x[0] for x in self.open[first:])
        del self.open[first:]

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        # Only void elements close themselves in HTML.
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self.end_line()
        if tag == "a":
            self.links = max(0, self.links - 1)
        if not self.named[tag]:
            return
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] == tag:
                self._close(i)
                break
            # An inline end tag doesn't close the blocks around it.
            if tag not in BLOCKS and self.open[i][0] in BLOCKS:
                break

    def handle_data(self, data: str) -> None:
        if not self._state[1]:
            self.text.append(data)
            if self.links:
                self.linked += len(data)


def _blocks_inside(parents: list[int], blocks: set[int]) -> list[bool]:
    """For each block, whether it lies in the smallest one that holds all of ``blocks``."""
    around, *others = blocks
    for block in others:
        # Blocks are numbered from the outside in.
        while around != block:
            if around > block:
                around = parents[around]
            else:
                block = parents[block]
    inside = [around == 0]
    for block in range(1, len(parents)):
        inside.append(block == around or inside[parents[block]])
    return inside


def _stories(sizes: Counter[int]) -> set[int]:
    """The articles that aren't mere teasers beside a much longer one."""
    most = max(sizes.values(), default=0)
    return {article for article, size in sizes.items() if 2 * size >= most}


def _article_lines(lines: list[tuple], chosen: np.ndarray, around: list[int]) -> list[str]:
    """The lines of the articles that the chosen lines point to; none without an article."""
    outer, inner = Counter(), {}
    for (text, _, linked, article, *_), own in zip(lines, chosen):
        top = around[article] or article
        if top and own:
            outer[top] += len(text) - linked
        if top != article:
            inner.setdefault(top, Counter())[article] += len(text) - linked
    kept = _stories(outer)
    for top in list(kept):
        kept |= _stories(inner.get(top, Counter()))
    return [line[0] for line in lines if line[3] in kept and (around[line[3]] or line[3]) in kept]


def main_text(html: str | None) -> str:
    """The text lines of a page's content, joined by line feeds; empty without any."""
    parser = _Lines()
    page = html or ""
    # A tag needs an end; the parser would look for one from every later "<" on.
    tags_end = page.rfind(">") + 1
    parser.feed(page[:tags_end] + page[tags_end:].replace("<", "&lt;"))
    parser.close()
    parser.end_line()
    lines = parser.lines_of_text()
    if not lines:
        return ""
    ratios = np.array([max(0, len(text) - linked) / tags for text, tags, linked, *_ in lines])
    padded = np.convolve(ratios, SMOOTHING)[2:-2] if len(ratios) > 1 else ratios
    weights = np.convolve(np.ones(len(ratios)), SMOOTHING)[2:-2] if len(ratios) > 1 else 1.0
    smooth = padded / weights
    chosen = smooth >= min(smooth.std(), smooth.max())
    if article := _article_lines(lines, chosen, parser.around):
        return "\n".join(article)
    # Without an article element: the smallest block around the text, and a title above it.
    own = np.array([len(text) - linked for text, _, linked, *_ in lines])
    menu = np.array([2 * linked > len(text) for text, _, linked, *_ in lines])
    places = np.flatnonzero((chosen | (own >= PARAGRAPH)) & ~menu)
    if not len(places):
        return ""
    inside = _blocks_inside(parser.parents, {lines[i][5] for i in places})
    within = np.array([inside[line[5]] for line in lines])
    kept = within & ~menu
    # A single line of links between lines of text is a paragraph, not a menu.
    kept[1:-1] |= within[1:-1] & kept[:-2] & kept[2:]
    first = int(kept.argmax())
    if first and lines[first - 1][4]:
        kept[first - 1] = True
    return "\n".join(line[0] for line, own in zip(lines, kept) if own)


def extract_pages(pages: DataFrame, html: str = "html") -> DataFrame:
    """``pages`` without the html column, with ``text`` and ``n_chars``, its code points.

    Null, empty and text-free pages give an empty text.  Repeated rows are read one by
    one; other columns stay, but for earlier ones named ``text`` or ``n_chars``.
    """

    def extract(batch: pd.Series) -> pd.Series:
        return pd.Series([main_text(page) for page in batch], dtype=object)

    others = [F.col(f"`{c}`") for c in pages.columns if c not in (html, "text", "n_chars")]
    text = F.pandas_udf(extract, "string")(F.col(f"`{html}`"))
    return pages.select(*others, text.alias("text")).withColumn("n_chars", F.length("text").cast("long"))
