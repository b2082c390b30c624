"""Main text of web pages from flat text blocks.

A page is cut into blocks of running text. Each block is described by its own
size and link density, those of its neighbours, and what the elements around it
say they are. A decision tree, grown from the small labelled table below,
decides which blocks belong to the article. An element around the article never
speaks against it, whatever its name.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.types import StringType

from adlens.llm.batches import map_column

#: Elements that start and end a block of text.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer"
    " form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th"
    " thead tr ul".split()
)
#: Blocks that hold text themselves. They are left out only for a class or id that is nothing but an aside word.
TEXT_TAGS = frozenset("p h1 h2 h3 h4 h5 h6 li td th dt dd blockquote pre caption figcaption summary legend".split())
#: Elements without content.
VOID_TAGS = frozenset("area base col embed hr img input link meta param source track wbr".split())
#: Elements whose content is never text of the page.
HIDDEN_TAGS = "script|style|title|noscript|template|svg|annotation-xml|annotation|textarea|select|button|iframe|object|canvas|audio|video"
#: Elements that hold something other than the article, wherever they stand.
ASIDE_TAGS = frozenset("nav footer aside form dialog menu".split())
MAIN_TAGS = frozenset(("article", "main"))
#: Words in class, id and role attributes that name something other than the article.
ASIDE_WORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments contentinfo cookie cookies"
    " consent dialog disqus footer gdpr hidden menu modal nav navbar navigation newsletter notice notices popup promo"
    " promoted recommended related replies reply respond search share sharing sidebar signup social sponsor sponsored"
    " subscribe subscription toolbar widget widgets".split()
)

TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({HIDDEN_TAGS})\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][^\s/>]*)((?:[^'\">]|\"[^\"]*\"|'[^']*')*+)>|<[!?/][^>]*>|[^<]+|<",
    re.S | re.I,
)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
HIDDEN = re.compile(r"(?:^|\s)hidden(?:\s|=|$)|aria-hidden\s*=\s*[\"']?true|display\s*:\s*none", re.I)
WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

FEATURES = ("beside", "inside", "words", "links", "words_before", "links_before", "words_after", "links_after")

#: Labelled blocks: the features above, then 1 for article text and 0 for the rest. ``beside`` is 1 within an element
#: that names something other than the article, ``inside`` is 1 within an article element; links are shares of words.
LABELLED_BLOCKS = (
    # menus, headers and footers
    (1, 0, 2, 1.0, 0, 0.0, 2, 1.0, 0), (1, 0, 1, 1.0, 1, 1.0, 1, 1.0, 0), (1, 0, 12, 0.0, 80, 0.0, 0, 0.0, 0),
    (1, 0, 30, 0.1, 40, 0.0, 0, 0.0, 0), (0, 0, 3, 1.0, 0, 0.0, 2, 1.0, 0), (0, 0, 2, 1.0, 3, 1.0, 60, 0.0, 0),
    (0, 0, 8, 0.9, 70, 0.0, 4, 1.0, 0), (0, 0, 5, 0.0, 0, 0.0, 2, 1.0, 0), (0, 0, 6, 0.2, 4, 1.0, 0, 0.0, 0),
    (0, 0, 3, 0.0, 0, 0.0, 1, 1.0, 0), (0, 0, 10, 0.0, 2, 1.0, 3, 1.0, 0), (0, 0, 5, 0.0, 60, 0.0, 3, 1.0, 0),
    (0, 0, 7, 0.0, 80, 0.0, 0, 0.0, 0), (0, 0, 4, 0.0, 6, 0.0, 5, 0.0, 0), (0, 0, 12, 0.0, 4, 1.0, 0, 0.0, 0),
    # adverts, notices, forms and comments, some of them long or within the article
    (1, 0, 25, 0.0, 3, 1.0, 60, 0.0, 0), (1, 0, 90, 0.0, 60, 0.0, 70, 0.0, 0), (1, 1, 14, 0.0, 60, 0.0, 80, 0.0, 0),
    (1, 1, 4, 0.5, 45, 0.0, 50, 0.0, 0), (1, 1, 120, 0.0, 90, 0.0, 30, 0.0, 0), (1, 1, 2, 0.0, 6, 0.0, 3, 0.0, 0),
    (1, 0, 60, 0.0, 50, 0.0, 40, 0.0, 0), (1, 1, 9, 1.0, 8, 1.0, 7, 1.0, 0),
    # articles in their own element: every length counts, link lists included
    (0, 1, 9, 0.0, 20, 0.0, 70, 0.0, 1), (0, 1, 1, 0.0, 90, 0.0, 60, 0.0, 1), (0, 1, 2, 0.0, 1, 0.0, 12, 0.0, 1),
    (0, 1, 140, 0.0, 2, 0.0, 0, 0.0, 1), (0, 1, 60, 0.2, 60, 0.0, 80, 0.0, 1), (0, 1, 5, 1.0, 70, 0.0, 60, 0.0, 1),
    (0, 1, 3, 0.0, 0, 0.0, 0, 0.0, 1), (0, 1, 12, 0.0, 2, 1.0, 12, 0.0, 1), (0, 1, 4, 1.0, 4, 1.0, 4, 1.0, 1),
    (0, 1, 5, 0.0, 0, 0.0, 2, 1.0, 1), (0, 1, 6, 0.2, 4, 1.0, 0, 0.0, 1), (0, 1, 5, 0.0, 12, 0.0, 30, 0.0, 1),
    (0, 1, 6, 0.0, 1, 0.0, 1, 0.0, 1), (0, 1, 6, 1.0, 5, 0.0, 5, 0.0, 1), (0, 1, 8, 0.9, 70, 0.0, 4, 1.0, 1),
    # articles without one: long blocks, and short ones that a long one follows
    (0, 0, 1, 0.0, 70, 0.0, 50, 0.0, 1), (0, 0, 5, 0.0, 2, 1.0, 60, 0.0, 1), (0, 0, 6, 0.0, 55, 0.0, 30, 0.0, 1),
    (0, 0, 10, 0.0, 1, 1.0, 40, 0.0, 1), (0, 0, 3, 0.0, 3, 0.0, 45, 0.0, 1), (0, 0, 13, 0.0, 25, 0.0, 20, 0.0, 1),
    (0, 0, 80, 0.0, 2, 1.0, 70, 0.0, 1), (0, 0, 60, 0.1, 90, 0.0, 50, 0.0, 1), (0, 0, 25, 0.0, 60, 0.0, 3, 1.0, 1),
    (0, 0, 40, 0.0, 0, 0.0, 0, 0.0, 1), (0, 0, 18, 0.0, 16, 0.0, 0, 0.0, 1), (0, 0, 4, 0.0, 60, 0.0, 70, 0.0, 1),
    (0, 0, 7, 0.0, 30, 0.0, 45, 0.0, 1), (0, 0, 20, 0.3, 40, 0.0, 30, 0.0, 1), (0, 0, 30, 0.8, 5, 1.0, 6, 1.0, 0),
)


#: Share of a page's words that an element holds if it is a frame around everything.
FRAME = 0.8


@dataclass
class Block:
    """Text between two block tags, with the numbers of the aside and article elements around it."""

    asides: tuple[int, ...]
    articles: tuple[int, ...]
    parts: list[str] = field(default_factory=list)
    linked: list[str] = field(default_factory=list)
    beside: bool = False

    @property
    def inside(self) -> bool:
        return bool(self.articles)

    @property
    def text(self) -> str:
        return " ".join(unescape("".join(self.parts)).split())


def _is_aside(tag: str, attributes: str) -> bool:
    if tag in ASIDE_TAGS or HIDDEN.search(attributes):
        return True
    names = " ".join("".join(found) for found in NAMES.findall(attributes))
    return any(word.lower() in ASIDE_WORDS for word in (names.split() if tag in TEXT_TAGS else WORD.findall(names)))


def text_blocks(html: str) -> list[Block]:
    """The page's blocks that hold any text, in page order."""
    around: list[tuple[str, tuple, tuple]] = []  # open block elements: tag, aside and article elements up to it
    blocks, in_link, opened, holders = [Block((), ())], False, 0, {}
    unseen, depth = "", 0  # an open inline element that is hidden, and how deep its tag is nested
    for token in TOKEN.finditer(html):
        tag = token[3] and token[3].lower()
        if tag is None:
            if unseen:
                continue
            if not token[0].startswith("<") or token[0] == "<":
                blocks[-1].parts.append(token[0])
                if in_link:
                    blocks[-1].linked.append(token[0])
            elif token[1] and not token[1].lower().startswith("annotation"):
                blocks[-1].parts.append(" ")
        elif tag in BLOCK_TAGS:
            unseen = ""
            if token[2]:
                if any(tag == open_[0] for open_ in around):
                    while around.pop()[0] != tag:
                        pass
            elif tag != "hr":
                if around and tag == around[-1][0] and tag in ("p", "li", "td", "th", "tr", "dd", "dt"):
                    around.pop()
                asides, articles = around[-1][1:] if around else ((), ())
                opened += 1
                if tag not in ("html", "body") and (_is_aside(tag, token[4]) or tag == "header" and not articles):
                    asides += (opened,)
                if tag == "main" or tag == "article" and opened not in asides:
                    articles += (opened,)
                    holders[opened] = asides
                around.append((tag, asides, articles))
            blocks.append(Block(*(around[-1][1:] if around else ((), ()))))
        elif unseen:
            depth += (tag == unseen) * (-1 if token[2] else 1)
            unseen = unseen if depth else ""
        elif tag == "br":
            blocks[-1].parts.append(" ")
        elif not token[2] and tag not in VOID_TAGS and HIDDEN.search(token[4]):
            unseen, depth = tag, 1
        elif tag == "a":
            in_link = not token[2]
    return _judged([b for b in blocks if b.text], holders)


def _judged(blocks: list[Block], holders: dict[int, tuple]) -> list[Block]:
    """Mark blocks beside the article: those in an aside element that is no frame around the article.

    The article is the largest article element. On a page without one, an element
    that holds nearly all words is a frame.
    """
    words = Counter()
    for block in blocks:
        for element in {*block.asides, *block.articles}:
            words[element] += len(block.text.split())
    if main := max(holders, key=lambda element: words[element], default=0):
        frames = set(holders[main])
    else:
        total = sum(len(b.text.split()) for b in blocks)
        frames = {element for element, held in words.items() if held >= FRAME * total}
    for block in blocks:
        block.beside = not frames.issuperset(block.asides)
    return blocks


def features(blocks: list[Block]) -> np.ndarray:
    """A row of FEATURES for each block."""
    words = [len(b.text.split()) for b in blocks]
    links = [min(1.0, len(unescape(" ".join(b.linked)).split()) / w) for b, w in zip(blocks, words)]
    words, links = [0, *words, 0], [0.0, *links, 0.0]
    return np.array(
        [
            (b.beside, b.inside, words[i], links[i], words[i - 1], links[i - 1], words[i + 1], links[i + 1])
            for i, b in enumerate(blocks, 1)
        ],
        float,
    ).reshape(-1, len(FEATURES))


def grow_tree(x: np.ndarray, y: np.ndarray, depth: int = 6) -> tuple | float:
    """A classification tree by Gini impurity: ``(feature, threshold, low, high)`` or a leaf's share of ones."""
    if depth == 0 or y.min() == y.max():
        return float(y.mean())
    best = (np.inf, 0, 0.0)
    for f in range(x.shape[1]):
        values = np.unique(x[:, f])
        for cut in (values[1:] + values[:-1]) / 2:
            low = x[:, f] < cut
            impurity = sum(part.sum() * (1 - part.mean()) for part in (y[low], y[~low]))
            best = min(best, (impurity, f, cut))
    if best[0] == np.inf:
        return float(y.mean())
    low = x[:, best[1]] < best[2]
    return best[1], best[2], grow_tree(x[low], y[low], depth - 1), grow_tree(x[~low], y[~low], depth - 1)


def article_tree() -> tuple | float:
    table = np.array(LABELLED_BLOCKS, float)
    return grow_tree(table[:, :-1], table[:, -1])


def decide(tree: tuple | float, row: np.ndarray) -> bool:
    while isinstance(tree, tuple):
        tree = tree[2] if row[tree[0]] < tree[1] else tree[3]
    return tree >= 0.5


def main_text(html: str | None, tree: tuple | float) -> str:
    blocks = text_blocks(html or "")
    return "\n\n".join(b.text for b, row in zip(blocks, features(blocks)) if decide(tree, row))


def extract_main_text(pages: DataFrame, html_col: str = "html", text_col: str = "text") -> DataFrame:
    """``pages`` with the article's text in place of the markup.

    White space inside a block becomes one space and blocks are joined by an
    empty line. NULL, empty and textless pages give an empty text; broken markup
    is read as far as it goes. Pages are read one by one, so repeated rows don't
    matter, and a column named like the text is replaced.
    """

    def make():
        tree = article_tree()
        return lambda pages: ([main_text(html, tree) for html in pages],)

    return map_column(pages, html_col, {text_col: StringType()}, make)
