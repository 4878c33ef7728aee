"""Main text of web pages by tag-path ratios.

The text of a page is split into blocks (runs of text between block-level tags).
Blocks that share a path of tags from the root are alike in role: paragraphs of an
article hold long, punctuated text, while menu items hold a word or two. For every
path of a page two ratios are taken, characters per block and punctuation marks per
block. Along the page they are smoothed over neighbouring blocks and multiplied;
paths whose mean reaches half of the page's mean plus deviation are content. The article is
the article or main element around the content blocks. On a page without one it is the
innermost element that holds them, with what stands before and after it up to the next menu,
header, footer or other side part. All of its blocks are kept in page order, titles, short
headings and list items too.

Elements whose tag says that they are something else (menus, headers, footers, asides,
forms, scripts, styles) never give text. Those whose class, id or role says so (adverts,
notices, reader comments and the like) give none unless they hold most of the running text.
"""

from __future__ import annotations

import html
import re

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Elements that hold no text of the page itself.
RAW_TAGS = frozenset("script style noscript template iframe textarea title svg".split())
#: Elements around the article.
SIDE_TAGS = frozenset("head nav header footer aside menu dialog button select".split())
#: Words in a class, id or role that name a part around the article.
SIDE_NAMES = frozenset(
    "ad ads advert advertisement advertising sponsor sponsored promo banner nav navigation navbar menu "
    "breadcrumb breadcrumbs header masthead footer sidebar aside complementary contentinfo notice notices "
    "cookie cookies consent alert popup modal newsletter subscribe form search login share sharing social "
    "related recommended comment comments reply replies respond discussion".split()
)
#: Words that say where such a part is or that it is a box, as in ``site-header`` or ``comments-area``.
LAYOUT_WORDS = frozenset(
    "site page global left right top bottom primary secondary area bar box block container inner outer list section "
    "widget wrap wrapper".split()
)
#: Side elements and names that do not end an article, as they stand within its text too.
AMID_TAGS = frozenset("head dialog button select".split())
AMID_NAMES = frozenset(
    "ad ads advert advertisement advertising sponsor sponsored promo banner notice notices cookie cookies consent alert "
    "popup modal newsletter subscribe form search login share sharing social".split()
)
#: Of the side names, those of readers' own running text.
TALK_NAMES = frozenset("comment comments reply replies respond discussion".split())
#: Side names that are as well the topic of a section, when they are its id.
TOPICS = frozenset("discussion related search notice notices alert form menu login social share sharing reply replies promo".split())
ARTICLE_TAGS = frozenset(["article", "main"])
#: Elements whose class, id or role says nothing about their text: the page, the article, headings.
UNNAMED_TAGS = frozenset("html body main article h1 h2 h3 h4 h5 h6".split())
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that are part of the running text.
INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike "
    "strong sub sup time tt u var br wbr img".split()
)
#: A start tag of one of these ends an open element of the same group.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
          "th": {"td", "th"}, "option": {"option"}}
#: Elements that such a start tag does not look beyond.
SCOPES = frozenset("ul ol dl table article section div body html main".split())

#: A comment, a declaration, a tag (slash, name, attributes), or a tag that the page's end cuts off.
_TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>"""
    r"""|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+>|[^>]*>)"""
    r"""|<[a-zA-Z/!?][^>]*\Z""",
    re.S,
)
_NAMED = re.compile(r"""(?<![\w-])(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_PUNCTUATION = re.compile(r"[.,;:!?¿¡。，、；：！？…]")


def _side_names(tag: str, attributes: str, in_article: bool) -> set[str]:
    """The side names among the element's class, id and role.

    A name of several words counts if all of them are side names or layout words:
    ``cookie-notice`` does, ``search-results`` and ``has-sidebar`` do not.
    """
    names: set[str] = set()
    if tag in UNNAMED_TAGS or "=" not in attributes:
        return names
    for found in _NAMED.finditer(attributes):
        topics = TOPICS if found[1].lower() == "id" and (in_article or tag == "section") else frozenset()
        for name in next(g for g in found.groups()[1:] if g is not None).lower().split():
            words = set(re.findall(r"[^\W\d_]+", name))
            if words <= SIDE_NAMES | LAYOUT_WORDS and not words <= topics:
                names |= words & SIDE_NAMES
    return names


Block = tuple[tuple[int, ...], str, str]


def page_blocks(page: str) -> tuple[list[Block], dict[int, tuple[set[str], bool]]]:
    """The text blocks of a page in order, and its elements with side names.

    The latter are by number: the names, and whether the element is inside an article.
    Each block is (numbers of the enclosing elements from the root, their tag path, text).
    Elements that are side parts by their tag give no text, only an empty block where the
    article may end. Unclosed and wrongly nested tags are read as browsers do in the usual cases.
    """
    blocks: list[Block] = []
    named: dict[int, tuple[set[str], bool]] = {}
    stack: list[tuple[str, int, bool]] = []  # tag, number, inside a side element
    parts: list[str] = []
    number = 0

    def flush() -> None:
        text = " ".join("".join(parts).split())
        parts.clear()
        if text:
            outer = [x for x in stack if x[0] not in INLINE_TAGS]
            blocks.append((tuple(x[1] for x in outer), "/".join(x[0] for x in outer), text))

    def close(down_to: int) -> None:
        if any(tag not in INLINE_TAGS for tag, _, _ in stack[down_to:]):
            flush()
        del stack[down_to:]

    at = 0
    while at < len(page):
        token = _TOKEN.search(page, at)
        end = token.start() if token else len(page)
        if end > at and not (stack and stack[-1][2]):
            parts.append(html.unescape(page[at:end]))
        if not token:
            break
        at = token.end()
        if not token[2]:
            continue
        tag = token[2].lower()
        if token[1]:
            if (i := next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == tag), None)) is not None:
                close(i)
            continue
        if tag in RAW_TAGS:
            over = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(page, at)
            at = over.end() if over else len(page)
            continue
        if tag in INLINE_TAGS and tag in VOID_TAGS:
            parts.append(" ")
            continue
        if tag not in INLINE_TAGS:
            ends = CLOSES.get(tag, set()) | {"p"}
            for i in range(len(stack) - 1, -1, -1):
                if stack[i][0] in ends:
                    close(i)
                    if tag not in CLOSES:
                        break
                elif stack[i][0] in SCOPES:
                    break
            flush()
        if tag not in VOID_TAGS:
            number += 1
            side = bool(stack and stack[-1][2])
            within = any(x[0] in ARTICLE_TAGS for x in stack)
            # The header of an article holds its title.
            if not side and tag in SIDE_TAGS and not (tag == "header" and within):
                side = True
                if tag not in AMID_TAGS:
                    blocks.append(((), "", ""))
            names = set() if side else _side_names(tag, token[3], within)
            if tag == "form" and not side:  # some pages are one form, so it is judged by its text like a name
                names.add("form")
            if names:
                if tag in INLINE_TAGS:
                    side = True
                else:
                    named[number] = names, within
            stack.append((tag, number, side))
    flush()
    return blocks, named


def _smoothed(values: np.ndarray) -> np.ndarray:
    edged = np.pad(values, 1, mode="edge")
    return edged[:-2] / 4 + edged[1:-1] / 2 + edged[2:] / 4


def content_paths(paths: list[str], texts: list[str], share: float = 0.5) -> set[str]:
    """The tag paths whose blocks look like running text (see the module's text)."""
    names = list(dict.fromkeys(paths))
    at = np.array([names.index(path) for path in paths])
    count = np.bincount(at)
    chars = np.bincount(at, [len(text) for text in texts]) / count
    marks = np.bincount(at, [len(_PUNCTUATION.findall(text)) + 1 for text in texts]) / count
    fused = _smoothed(chars[at]) * _smoothed(marks[at])
    mean = np.bincount(at, fused) / count
    least = min(mean.max(), share * (fused.mean() + fused.std()))
    return {name for name, value in zip(names, mean, strict=True) if value >= least}


def _article_blocks(blocks: list[Block], named: dict[int, tuple[set[str], bool]]) -> list[Block]:
    """The blocks outside elements with side names; where one may end the article, an empty block.

    An element with most of the page's running text is no side part, whatever its name, except
    beside an article or main element. One with readers' comments is a side part unless there
    is no other running text.
    """
    texts = [block for block in blocks if block[2]]
    if not texts or not named:
        return blocks
    articles = [places for places, path, _ in texts if not ARTICLE_TAGS.isdisjoint(path.split("/"))]
    held = {n: 0 for n, (_, within) in named.items() if within or all(n in places for places in articles)}
    sides = named.keys() - held.keys()
    if held:
        running = content_paths([path for _, path, _ in texts], [text for _, _, text in texts])
        total = 0
        for places, path, text in texts:
            if path in running and sides.isdisjoint(places):
                total += len(text)
                for place in held.keys() & places:
                    held[place] += len(text)
        sides |= {n for n, size in held.items() if size * 2 <= total or (size < total and named[n][0] & TALK_NAMES)}
    ends = {n for n in sides if not named[n][0] <= AMID_NAMES}
    return [
        block if sides.isdisjoint(block[0]) else ((), "", "")
        for block in blocks
        if sides.isdisjoint(block[0]) or not ends.isdisjoint(block[0])
    ]


def main_text(page: str | None) -> str:
    """The article's blocks, one per line; empty for a null or empty page."""
    blocks = _article_blocks(*page_blocks(page or ""))
    texts = [block for block in blocks if block[2]]
    if not texts:
        return ""
    chosen = content_paths([path for _, path, _ in texts], [text for _, _, text in texts])
    inside = [(places, path) for places, path, _ in texts if path in chosen]
    common, path = inside[0]
    for places, _ in inside:
        while places[: len(common)] != common:
            common = common[:-1]
    tags = path.split("/")[: len(common)]
    article = next((i for i in range(len(tags), 0, -1) if tags[i - 1] in ARTICLE_TAGS), None)
    if article is not None:
        return "\n".join(text for places, _, text in texts if places[:article] == common[:article])
    if len(inside) == 1:  # one block: its siblings belong to the article as well
        common = common[:-1]
    held = [i for i, (places, _, text) in enumerate(blocks) if text and places[: len(common)] == common]
    first, last = held[0], held[-1]
    while first > 0 and blocks[first - 1][2]:
        first -= 1
    while last + 1 < len(blocks) and blocks[last + 1][2]:
        last += 1
    return "\n".join(text for _, _, text in blocks[first : last + 1] if text)


def extract_main_text(page: Column | str) -> Column:
    """The main text of every page."""

    @F.pandas_udf("string")
    def extract(pages: pd.Series) -> pd.Series:
        return pages.map(main_text)

    return extract(page)
