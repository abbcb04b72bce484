"""Main text of web pages by shallow text features.

A page is cut into flat text blocks at block-level tags. Each block has its
word count and link density, those of its neighbours, and whether it lies in
an element that marks an article or page furniture. A decision tree trained on
a small labelled table tells article blocks from the rest.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Comments, elements whose content is no text, tags, and what is left of one at the end of a cut page.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?P<hidden>script|style|noscript|template|title|svg|iframe|select|textarea|button)\b[^>]*>.*?(?:</(?P=hidden)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<name>[a-z][a-z0-9:-]*)(?P<attributes>(?:[^<>\"']++|\"[^\"<]*\"|'[^'<]*'|[\"'])*+)>|<[!?/][^>]*>|<[a-z!?/][^<>]*\Z", re.S | re.I)
BLOCK_TAGS = frozenset("address article aside blockquote body dd details div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6"
                       " header hr html li main nav ol p pre section summary table tbody td tfoot th thead tr ul".split())
NESTING_TAGS = frozenset("article aside div footer form header main nav section table ul ol dl figure details".split())
ARTICLE_TAGS = frozenset(("article", "main"))


#: Attributes that name an element, and names that tell the topic or the state of what is in it rather than its part in the page.
NAMING = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
TOPIC_OR_STATE = re.compile(r"(?:category|tag|topic|status|type|format|has|is|no|with|without)[-_].*|.*[-_](?:open|closed|enabled|disabled|on|off)", re.I)


def _names(words: str) -> re.Pattern:
    """Finds one of these words in a name."""
    return re.compile(rf"(?<![a-z])(?:{words})(?![a-z])", re.I)


#: Places of page furniture, with the tags and names that mark it. No article begins in an ASIDE. One may begin in a
#: NOTICE or a WRAPPER, and a WRAPPER may be laid round a whole page, as forms and elements named has-sidebar are.
ASIDE, NOTICE, WRAPPER = -3, -2, -1
FURNITURE = (
    (ASIDE, frozenset(("aside", "footer", "nav")), _names("comments?|complementary|related")),
    (NOTICE, frozenset(("header",)), _names(r"ads?|advert\w*|banner|breadcrumbs?|consent|contentinfo|cookies?|footer|masthead|modal|newsletter"
                                            r"|notice|popup|promo\w*|share|sharing|social|sponsored|subscribe")),
    (WRAPPER, frozenset(("form",)), _names("menu|navbar|navigation|nav|sidebar")),
)

FEATURES = ("place", "words", "links", "words_before", "links_before", "words_after", "links_after")
#: Labelled blocks of made-up pages of many kinds. Each block is given as its words, or as words/linked words, with a plus
#: if it belongs to the main text; a- marks blocks in an article and f- those in page furniture.
LABELLED_PAGES = (
    "f-2/2 f-1/1 f-40 f-9 a-8+ a-60+ a-3+ a-45/4+ a-4/4+ a-1+ a-70+ f-6 f-30/1 f-12/12 f-75 f-3",
    "f-3/3 f-25/20 a-5+ a-2+ a-12+ a-9/9+ a-31+ a-2/1+ f-80/2 f-55 f-7/7 f-1",
    "2/2 2/2 3/3 2/2 9+ 4+ 60+ 45+ 80/4+ 12+ 55+ 3/3 4/4 3/3 5",
    "4/4 1/1 1/1 1/1 6+ 25+ 25+ 31/2+ 18+ 2/2 2/2 7",
    "3+ 25+ 25+",
    "5+ 14+ 9+ 11+",
    "1+ 6+ 3+",
    "16/1 2/2 2/2 3/3 7+ 90+ 40/3+ 66+ 21+ 2/2 1/1 4",
    "1/1 2/2 3/3 2/2 2/2 4/4 3/3 5+ 30/2+ 3+ 22+ 7+ 9+ 40/5+ 2/2 3/3",
    "2/2 2/2 4+ 35+ 1+ 3+ 4+ 3+ 5+ 2+ 1+ 14+ 17+ 22+ 9+ 3/3 3/3 6",
    "2/2 2/2 6/6 8/8 7/7 9/9 5/5 6/6 12/12 10/10 3/3 4",
    "3/3 3/3 2+ 7+ 28+ 6+ 33/3+ 9+ 19+ 1/1 2/2 8",
    "20/1 1/1 1/1 4+ 12+ 110/6+ 3/3 3/3 2/2 11/3",
    "2/2 5+ 8+ 7+ 10+ 6+ 2/2",
    "6/5 9/7 4/4 11+ 48+ 52/20+ 37+ 5/5 9/8 6/6 3",
    "1/1 1/1 2/2 10+ 2+ 73+ 4+ 5+ 6+ 81+ 14/12 13/12 15/15 9",
    "8+ 120+ 95/10+ 130+ 60/25+ 3/3 2/2 2/2",
    "4/4 3/3 5/5 4/4 7/7 6/6",
    "13/1 3/3 3/3 6+ 19+ 27+ 16+ 1/1 5",
    "2/2 7+ 15+ 24/2+ 4+ 11+ 20+ 8/8 7/7 9/9 6/6 2",
    "40+ 33+ 25+ 52/4+",
    "15+ 20+ 18+ 2/2 2/2",
    "12/1+ 64+ 31+ 3/3",
    "26+ 5+ 38+ 1/1 1/1 6",
    "70+",
    "18/2 1/1 2/2 1/1 12+ 44+",
)


class Block(NamedTuple):
    text: str
    place: int
    words: int
    links: float


def _best_split(x: np.ndarray, y: np.ndarray) -> tuple[float, int, float] | None:
    """(impurity, feature, bound) of the split that leaves the least Gini impurity; the first of equals."""
    best = None
    for feature in range(x.shape[1]):
        values = np.unique(x[:, feature])
        for bound in (values[:-1] + values[1:]) / 2:
            low = x[:, feature] <= bound
            impurity = sum(len(side) * side.mean() * (1 - side.mean()) for side in (y[low], y[~low]))
            if best is None or impurity < best[0] - 1e-12:
                best = (impurity, feature, bound)
    return best


def grow_tree(x: np.ndarray, y: np.ndarray) -> tuple | bool:
    """Decision tree as nested (feature, bound, tree at most the bound, tree above it), leaves true or false."""
    split = None if y.all() or not y.any() else _best_split(x, y)
    if split is None:
        return bool(y.mean() >= 0.5)
    _, feature, bound = split
    low = x[:, feature] <= bound
    return feature, float(bound), grow_tree(x[low], y[low]), grow_tree(x[~low], y[~low])


def _with_neighbours(blocks: list[Block]) -> Iterator[tuple[float, ...]]:
    """The FEATURES of each block."""
    none = Block("", 0, 0, 0.0)
    for before, block, after in zip([none, *blocks], blocks, [*blocks[1:], none]):
        yield block.place, block.words, block.links, before.words, before.links, after.words, after.links


@cache
def article_tree() -> tuple | bool:
    rows, truth = [], []
    for page in LABELLED_PAGES:
        blocks = []
        for place, words, linked, main in re.findall(r"(?:([af])-)?([0-9]+)(?:/([0-9]+))?([+]?)", page):
            blocks.append(Block("", {"a": 1, "f": -1, "": 0}[place], int(words), int(linked or 0) / int(words)))
            truth.append(main == "+")
        rows += _with_neighbours(blocks)
    return grow_tree(np.array(rows, float), np.array(truth))


def _place_in(name: str, attributes: str, place: int) -> int:
    """The place inside an element that lies in `place`."""
    named = " ".join(word for values in NAMING.findall(attributes) for word in "".join(values).split() if not TOPIC_OR_STATE.fullmatch(word))
    furniture = next((kind for kind, tags, names in FURNITURE if name in tags or names.search(named)), 0)
    if name in ARTICLE_TAGS and place > ASIDE and furniture in (0, WRAPPER):
        return 1
    return min(place, furniture) if furniture else place


def blocks_of(page: str) -> list[Block]:
    """The page's text blocks in order, with references decoded and white space made single blanks."""
    blocks: list[Block] = []
    parts: list[str] = []
    linked: list[str] = []
    open_elements: list[tuple[str, int]] = []
    place, in_link, at = 0, False, 0

    def finish() -> None:
        words = html.unescape("".join(parts)).split()
        if words:
            count = len(html.unescape(" ".join(linked)).split())
            blocks.append(Block(" ".join(words), place, len(words), min(1.0, count / len(words))))
        parts.clear()
        linked.clear()

    def add(text: str) -> None:
        parts.append(text)
        if in_link:
            linked.append(text)

    for tag in MARKUP.finditer(page):
        if tag.start() > at:
            add(page[at:tag.start()])
        at = tag.end()
        name = (tag["name"] or "").lower()
        if name == "a":
            in_link = not tag["end"]
        elif name == "br":
            parts.append(" ")
        elif name in BLOCK_TAGS:
            finish()
            in_link = False
            if name not in NESTING_TAGS:
                continue
            if not tag["end"]:
                open_elements.append((name, place))
                place = _place_in(name, tag["attributes"], place)
            elif any(opened == name for opened, _ in open_elements):
                opened = None
                while opened != name:
                    opened, place = open_elements.pop()
    add(page[at:])
    finish()
    return blocks


def _article_blocks(blocks: list[Block]) -> list[str]:
    kept = []
    for block, features in zip(blocks, _with_neighbours(blocks)):
        branch = article_tree()
        while isinstance(branch, tuple):
            feature, bound, low, high = branch
            branch = low if features[feature] <= bound else high
        if branch:
            kept.append(block.text)
    return kept


def main_text(page: str | None) -> str:
    """The article's blocks, joined by an empty line; empty if the page has none.

    If there is none outside the wrappers, they are taken to be laid round the
    page, and what is in them is told by its text alone.
    """
    blocks = blocks_of(page or "")
    kept = _article_blocks(blocks) or _article_blocks([b._replace(place=0) if b.place == WRAPPER else b for b in blocks])
    return "\n\n".join(kept)


def extract_main_text(page: Column) -> Column:
    """Main text of an HTML column; null, empty and textless pages give an empty string."""
    @F.arrow_udf("string")
    def extract(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(p.as_py()) for p in pages], pa.string())

    return extract(page)
