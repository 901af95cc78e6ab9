"""The main text of web pages, by rules for blocks in two passes.

A page is cut into blocks of text at its block-level tags. The first pass
decides what it can: blocks in menus, forms, notices and the like, and blocks
made of links, are not main text; long blocks with enough stop words are. Short
blocks say too little by themselves, so the second pass gives them the label of
the nearest decided block around them.
"""

from __future__ import annotations

import functools
import html
import re
from collections import Counter
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# Blocks of fewer characters are left to the second pass.
SHORT = 70
# Long blocks are prose if at least this share of their words are stop words.
STOP_SHARE = 0.25
# Blocks with a larger share of characters in links are menus or lists of links.
LINK_SHARE = 0.5

# Frequent function words of languages written in Latin script.
STOP_WORDS = frozenset("""
the of and to in is that for it as was with be by on not he this are or his from at which but have an had they you were
der die das und den von zu mit sich des auf für ist im dem nicht ein eine als auch es an werden aus er hat dass sie nach bei
le la les et des en un du une que est pour qui dans par sur au plus pas ce il son se avec ne sont ou cette
el los las de y del por con una su para lo como más pero sus al o si ya entre cuando muy sin sobre
di che il è per non sono della dei nel alla os da do em um uma não com het een van dat te zijn voor niet
""".split())

BLOCKS = frozenset("""
address article aside blockquote body center dd details dialog dir div dl dt fieldset figcaption figure footer form h1 h2
h3 h4 h5 h6 head header hgroup hr html legend li main menu nav ol option p pre search section select summary table tbody td
tfoot th thead tr ul caption
""".split())
HEADINGS = frozenset(("h1", "h2", "h3", "h4", "h5", "h6"))
# Content of these is never shown as text of the page. Those in RAW hide the rest of the page if they never end.
RAW = ("script", "style", "title", "textarea", "noscript", "iframe", "noframes", "noembed", "xmp")
UNSEEN = (*RAW, "template", "svg", "math", "object", "audio", "video", "canvas")
VOID = frozenset(("hr",))
# A start tag ends an open element of these kinds right above it.
ENDED = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "td": ("td", "th"), "th": ("td", "th"),
         "tr": ("td", "th", "tr"), "option": ("option",)}

# Elements, roles and names of classes or ids that mark what is not main text.
ASIDE = frozenset("nav aside footer form menu dialog select search".split())
ASIDE_ROLES = frozenset("navigation complementary contentinfo banner search dialog alert alertdialog form menu menubar".split())
ASIDE_NAMES = frozenset("""
ad ads advert adverts advertisement advertising sponsor sponsored promo banner cookie cookies consent gdpr notice popup modal
newsletter subscribe nav navbar navigation menu breadcrumb breadcrumbs sidebar footer comment comments disqus replies respond
share sharing social related recommended pagination pager toolbar widget login
""".split())
# Names with these words describe the layout or the text itself: 'has-sidebar', 'article-banner'.
LAYOUT_NAMES = frozenset("has with no without is article content main entry body wrapper layout page".split())

TOKEN = re.compile(
    r"<!--(?:-?>|.*?(?:--!?>|\Z))"
    r"|<(?P<unseen>" + "|".join(UNSEEN) + r")(?=[\s/>])(?:[^>=]|=\s*(?:\"[^\"]*(?:\"|\Z)|'[^']*(?:'|\Z)|))*+(?:>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<about>(?:[^>=]|=\s*(?:\"[^\"]*(?:\"|\Z)|'[^']*(?:'|\Z)|))*+)(?:>|\Z)"
    r"|<[!?/][^>]*(?:>|\Z)", re.I | re.S)
CLOSING = {name: re.compile(rf"</{name}(?=[\s/>])[^>]*(?:>|\Z)", re.I) for name in UNSEEN}
WORD = re.compile(r"[^\W\d_]+")
# Letters from Greek to the scripts of Asia, but not the punctuation between them.
OTHER_SCRIPT = re.compile("[\u0370-\u1dff\u2e80-\u2fff\u3040-\ud7ff\uf900-\ufaff\U00010000-\U0003ffff]")
ATTRIBUTE = re.compile(r"([^\s=/>\"']+)(?:\s*=\s*(?:\"([^\"]*)\"?|'([^']*)'?|([^\s>\"']+)))?")


@dataclass
class Block:
    text: str
    linked: int = 0
    heading: bool = False
    # Inside a menu, form, notice or the like.
    aside: bool = False
    # The number of the article, and whether it lies in the main element.
    article: int = 0
    main: bool = False


def _is_aside(tag: str, about: str, in_text: bool) -> bool:
    if tag in ASIDE or (tag == "header" and not in_text):
        return True
    if not about.strip(" /\n") or tag in ("html", "body", "main"):
        return False
    values = {name.lower(): a or b or c for name, a, b, c in ATTRIBUTE.findall(about)}
    if "hidden" in values or "display:none" in values.get("style", "").replace(" ", "").lower():
        return True
    if values.get("role", "").lower() in ASIDE_ROLES:
        return True
    for name in f"{values.get('class', '')} {values.get('id', '')}".split():
        words = set(re.findall(r"[a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", name).lower()))
        if words & ASIDE_NAMES and (not words & LAYOUT_NAMES or words & {"comment", "comments"}):
            return True
    return False


def blocks_of(page: str) -> list[Block]:
    """The blocks with text, in page order; markup that is cut off or badly nested ends where browsers end it."""
    found: list[Block] = []
    parts: list[str] = []
    linked: list[str] = []
    # Open block elements: (tag, aside, article, main).
    open_, counts = [], Counter()
    aside, article, main, articles = False, 0, False, 0
    link = None
    # Unseen elements that are not closed any more on this page.
    unclosed = set()

    def finish() -> None:
        text = " ".join("".join(parts).split())
        if text:
            heading = any(tag in HEADINGS for tag, *_ in open_[-2:])
            found.append(Block(text, len(" ".join("".join(linked).split())), heading, aside, article, main))
        parts.clear()
        linked.clear()

    def leave() -> None:
        nonlocal aside, article, main, link
        tag, aside, article, main = open_.pop()
        counts[tag] -= 1
        if link is not None and len(open_) < link:
            link = None

    def add(text: str) -> None:
        if text:
            text = html.unescape(text) if "&" in text else text
            parts.append(text)
            if link is not None:
                linked.append(text)

    at = 0
    while token := TOKEN.search(page, at):
        add(page[at:token.start()])
        at = token.end()
        if token["unseen"]:
            name = token["unseen"].lower()
            if name not in unclosed and not (name in ("svg", "math") and token[0].endswith("/>")):
                if closing := CLOSING[name].search(page, at):
                    at = closing.end()
                elif name in RAW:
                    at = len(page)
                else:
                    unclosed.add(name)
            continue
        tag = (token["tag"] or "").lower()
        if tag == "a":
            link = len(open_) if not token["end"] and "href" in token["about"].lower() else None
        elif tag == "br":
            add(" ")
        elif tag in BLOCKS:
            finish()
            if token["end"]:
                if counts[tag]:
                    while open_[-1][0] != tag:
                        leave()
                    leave()
                continue
            while open_ and (open_[-1][0] == "p" or open_[-1][0] in ENDED.get(tag, ())):
                leave()
            if tag in VOID:
                continue
            open_.append((tag, aside, article, main))
            counts[tag] += 1
            if tag == "main":
                aside, main = False, True
            aside = aside or _is_aside(tag, token["about"], bool(article) or main)
            if tag == "article" and not article and not aside:
                articles += 1
                article = articles
    add(page[at:])
    finish()
    return found


def first_pass(block: Block, in_article: bool) -> bool | None:
    """Whether a block is main text, as far as it tells by itself."""
    if block.aside or block.linked > LINK_SHARE * len(block.text):
        return False
    if len(block.text) < SHORT:
        return False if "©" in block.text and not in_article else None
    # The stop words say nothing about other scripts.
    words = WORD.findall(block.text.lower())
    if (sum(map(STOP_WORDS.__contains__, words)) >= STOP_SHARE * len(words)
            or 2 * len(OTHER_SCRIPT.findall(block.text)) > len(block.text)):
        return True
    # Lists, tables and code in an article have few stop words, too.
    return None if in_article else False


def second_pass(labels: list[bool | None], headings: list[bool], edge: bool) -> list[bool]:
    """Give undecided blocks the label of the nearest decided one; ``edge`` stands around the list and breaks ties.

    A heading goes with what follows it.
    """
    after, at = [(0, edge)] * len(labels), (len(labels), edge)
    for i in range(len(labels) - 1, -1, -1):
        after[i] = at
        if labels[i] is not None:
            at = (i, labels[i])
    out, before = [], (-1, edge)
    for i, label in enumerate(labels):
        if label is None:
            back, ahead = i - before[0], after[i][0] - i
            if headings[i] or ahead < back:
                label = after[i][1]
            elif back < ahead:
                label = before[1]
            else:
                label = before[1] if before[1] == after[i][1] else edge
        else:
            before = (i, label)
        out.append(label)
    return out


def extract(page: str | None) -> str:
    """The main text of a page: its blocks with single spaces inside and an empty line between."""
    blocks = blocks_of(page or "")
    articles = {b.article for b in blocks if b.article}
    # A page's only article, or else its main element, holds the main text.
    if len(articles) == 1:
        blocks, in_article = [b for b in blocks if b.article], True
    elif any(b.main and not b.aside for b in blocks):
        blocks, in_article = [b for b in blocks if b.main], True
    else:
        in_article = False
    labels = second_pass([first_pass(b, in_article) for b in blocks], [b.heading for b in blocks], in_article)
    return "\n\n".join(b.text for b, keep in zip(blocks, labels) if keep)


@functools.cache
def _texts():
    @F.pandas_udf("string")
    def texts(pages: pd.Series) -> pd.Series:
        return pd.Series([extract(p) for p in pages], dtype=object)

    return texts


def main_text(page: Column) -> Column:
    """The main text of each page's html, empty if there is none or the page is null.

    The whole page is read, however long it is. Each row is judged alone, so
    repeated rows get equal results and no other column matters.
    """
    return _texts()(page)
