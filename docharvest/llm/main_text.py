"""Main text of web pages from flat text blocks and a decision tree.

A page is read as a flat list of text blocks. Each has its number of words and its link density, those of
its neighbours, and what encloses it: an article, or a part that is named as a menu, advert, form or the
like. Such a name counts for nothing on an element around the article itself, and article elements count for
nothing if most of the text stands outside them, as beside teasers. A decision tree, trained on the small
labelled table below, keeps the blocks of the article.
"""

from __future__ import annotations

import html
import re
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docharvest.llm.common import map_texts, read_table

# Blocks as people label them. Columns: words and link density of the block, of the one before and of the one
# after; named 1 if the markup calls it a menu, advert, form etc.; article 1 inside an article, -1 outside
# the article of a page that has one, 0 on pages without; main 1 if the block belongs to the main text.
LABELLED_BLOCKS = """
words density before d_before after d_after named article main
1 1.0 0 0.0 1 1.0 1 -1 0
1 1.0 1 1.0 1 1.0 1 -1 0
12 0.0 1 1.0 9 0.0 1 -1 0
40 0.0 25 0.0 6 0.5 1 -1 0
8 0.2 2 0.0 0 0.0 1 -1 0
70 0.0 90 0.0 12 0.1 1 -1 0
2 0.0 60 0.0 50 0.0 1 1 0
30 0.0 60 0.0 50 0.0 1 1 0
25 0.0 40 0.0 25 0.0 1 1 0
90 0.0 25 0.0 70 0.0 1 1 0
6 0.5 25 0.0 12 0.0 1 1 0
12 0.0 6 0.5 0 0.0 1 1 0
1 1.0 1 1.0 1 1.0 1 0 0
90 0.0 30 0.0 70 0.0 1 0 0
45 0.0 90 0.0 30 0.0 1 0 0
4 0.0 90 0.0 2 1.0 1 0 0
15 0.0 1 1.0 9 0.0 0 -1 0
5 0.0 0 0.0 1 1.0 0 -1 0
60 0.0 2 1.0 8 0.0 0 -1 0
35 0.0 60 0.0 40 0.0 0 -1 0
2 1.0 5 0.0 2 1.0 0 -1 0
9 0.0 12 0.0 80 0.0 0 1 1
80 0.0 9 0.0 1 0.0 0 1 1
1 0.0 80 0.0 60 0.0 0 1 1
1 0.0 1 0.0 2 0.0 0 1 1
3 1.0 60 0.0 45 0.0 0 1 1
45 0.1 3 1.0 2 0.0 0 1 1
2 0.0 45 0.1 8 0.2 0 1 1
12 0.0 1 1.0 1 0.0 0 1 1
5 1.0 5 1.0 5 1.0 0 1 1
4 0.0 30 0.0 0 0.0 0 1 1
60 0.0 0 0.0 0 0.0 0 1 1
25 0.0 40 0.0 90 0.0 0 1 1
7 0.0 2 1.0 70 0.0 0 0 1
3 0.0 1 1.0 20 0.0 0 0 1
9 0.0 2 1.0 18 0.1 0 0 1
70 0.0 7 0.0 55 0.0 0 0 1
55 0.1 70 0.0 3 0.0 0 0 1
3 0.0 55 0.1 40 0.0 0 0 1
1 0.0 28 0.0 35 0.0 0 0 1
40 0.0 3 0.0 2 1.0 0 0 1
18 0.0 40 0.0 30 0.0 0 0 1
35 0.0 0 0.0 0 0.0 0 0 1
6 0.0 0 0.0 50 0.0 0 0 1
24 0.0 1 0.0 22 0.0 0 0 1
2 1.0 40 0.0 2 1.0 0 0 0
2 1.0 2 1.0 7 0.0 0 0 0
3 1.0 2 1.0 3 1.0 0 0 0
4 0.0 2 1.0 3 1.0 0 0 0
12 0.9 3 1.0 10 0.8 0 0 0
10 0.8 12 0.9 4 0.0 0 0 0
20 0.7 10 0.8 15 0.9 0 0 0
30 0.9 40 0.0 45 0.0 0 0 0
8 0.0 2 1.0 0 0.0 0 0 0
6 1.0 50 0.0 8 1.0 0 0 0
50 0.0 60 0.0 6 1.0 0 0 1
60 0.0 8 0.0 50 0.0 0 0 1
45 0.0 5 1.0 0 0.0 0 0 1
70 0.0 3 1.0 0 0.0 0 0 1
28 0.0 12 0.9 0 0.0 0 0 1
30 0.0 6 1.0 4 1.0 0 0 1
90 0.0 2 1.0 7 1.0 0 0 1
40 0.1 10 0.8 12 0.9 0 0 1
65 0.0 4 1.0 3 0.0 0 0 1
8 0.0 2 1.0 0 0.0 0 1 1
8 0.0 75 0.0 12 0.0 0 1 1
4 0.0 2 1.0 3 1.0 0 1 1
7 0.0 5 1.0 6 1.0 0 1 1
8 0.0 60 0.0 40 0.0 0 0 1
7 0.0 6 1.0 0 0.0 0 0 0
5 0.0 3 1.0 4 1.0 0 0 0
9 0.0 4 1.0 2 1.0 0 0 0
6 0.0 12 0.9 0 0.0 0 0 0
"""

# Names in class, id or role attributes of parts that are no main text.
NAMED_PARTS = frozenset(
    """ad ads adsense advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments consent cookie
    cookies copyright disqus dialog footer form gdpr login masthead menu modal nav navbar navigation newsletter notice
    pager pagination popup promo promoted related replies respond search share sharing sidebar social sponsor sponsored
    subscribe subscription toolbar widget""".split()
)
# Those of them that also begin or end other names, such as share-price or related-work: beside another word they
# count only if that says no more than what kind of element it is.
COMMON_WORDS = frozenset(
    "ad alert banner comment copyright dialog form menu navigation notice promo related respond search share social".split()
)
KINDS_OF_PART = NAMED_PARTS | frozenset(
    """area articles bar block body bottom box button buttons col column container content field group head header icons
    inner item items js left link links list main module outer panel posts results right row section site slot stories
    tools top unit wrap wrapper""".split()
)
PART_TAGS = frozenset("nav footer aside form header dialog menu".split())
SILENT_TAGS = frozenset("script style noscript template iframe title textarea select button svg object".split())
# Elements that may enclose blocks; only these are tracked, as others are often left open.
CONTAINERS = PART_TAGS | frozenset("div section article main ul ol dl table figure details body".split())
INLINE_TAGS = frozenset(
    """a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small
    span strike strong sub sup time tt u var wbr""".split()
)
TAG = re.compile(r"""<(?:!--.*?(?:-->|\Z)|[!?][^>]*>|(/?)([a-zA-Z][^\s/>]*)((?:[^'">]|"[^"]*"|'[^']*')*+|[^>]*)>)""", re.S)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
HIDDEN = re.compile(r"""\shidden(?=[\s=/]|$)|display\s*:\s*none""", re.I)
NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


@dataclass
class Part:
    """An element that may enclose blocks, and what its own tag says; ``parent`` is its place in the list of parts."""

    parent: int
    tag: str = ""
    named: bool = False
    article: bool = False
    in_article: bool = False


@dataclass
class Block:
    """One run of text without a block element inside; ``part`` is the place of the part around it."""

    part: int
    named: bool = False
    parts: list[str] = field(default_factory=list)
    linked: list[str] = field(default_factory=list)


def names_a_part(name: str) -> bool:
    """Whether a class, id or role names a part that is no main text."""
    words = {w.lower() for w in NAME_PART.findall(name)}
    found = words & NAMED_PARTS
    return bool(found - COMMON_WORDS) or bool(found) and words <= KINDS_OF_PART


def is_named_part(tag: str, attributes: str, in_article: bool) -> bool:
    if tag in PART_TAGS and not (tag == "header" and in_article):
        return True
    if not attributes:
        return False
    names = (name for value in NAMES.findall(attributes) for name in value.strip("\"'").split())
    return any(map(names_a_part, names)) or bool(HIDDEN.search(attributes))


def text_blocks(page: str) -> tuple[list[Block], list[Part]]:
    """The text blocks of a page and the parts around them, both in order; tags may be left open or closed twice."""
    blocks, parts, open_parts = [Block(0)], [Part(0)], [("", 0)]
    at, in_link, lower = 0, False, None
    # What follows the last ">" holds no tag, however many it begins.
    last = page.rfind(">") + 1

    def add(text: str) -> None:
        if text:
            blocks[-1].parts.append(text)
            if in_link:
                blocks[-1].linked.append(text)

    while match := TAG.search(page, at, last):
        add(page[at : match.start()])
        at = match.end()
        closing, tag, attributes = match[1], (match[2] or "").lower(), match[3]
        if not tag:
            continue
        if tag in SILENT_TAGS:
            if not closing and not attributes.endswith("/"):
                lower = lower or page.lower()
                end = lower.find(f"</{tag}", at)
                at = len(page) if end < 0 else end
            continue
        if tag == "a":
            in_link = not closing
        if tag in INLINE_TAGS:
            continue
        if tag == "br":
            add(" ")
            continue
        if tag in CONTAINERS:
            if not closing:
                parent = open_parts[-1][1]
                inside, article = parts[parent].in_article, tag in ("article", "main")
                named = is_named_part(tag, attributes, inside)
                open_parts.append((tag, len(parts)))
                parts.append(Part(parent, tag, named, article, inside or article))
            elif any(part[0] == tag for part in open_parts):
                while open_parts.pop()[0] != tag:
                    pass
        in_link = False
        part = open_parts[-1][1]
        named = not closing and tag not in CONTAINERS and is_named_part(tag, attributes, parts[part].in_article)
        blocks.append(Block(part, named))
    add(page[at:])
    return blocks, parts


def clean(parts: list[str]) -> str:
    return " ".join(html.unescape("".join(parts)).split())


def named_parts(parts: list[Part], enclosed: list[float], sure: frozenset[str] = frozenset()) -> list[bool]:
    """Whether each part, or one around it, is named.

    A name counts unless its element encloses most of the words; that of ``sure`` tags always counts.
    """
    named = []
    for part, words in zip(parts, enclosed):
        own = part.named and part.tag != "body" and (part.tag in sure or 2 * words <= enclosed[0])
        named.append(own or bool(named and named[part.parent]))
    return named


def places(blocks: list[Block], parts: list[Part], words: list[float]) -> list[tuple[bool, int]]:
    """The columns ``named`` and ``article`` of each block, from its number of words outside links."""
    in_all, in_articles = [0.0] * len(parts), [0.0] * len(parts)
    for block, n in zip(blocks, words):
        in_all[block.part] += n
    for i in range(len(parts) - 1, 0, -1):
        parent = parts[i].parent
        in_all[parent] += in_all[i]
        # An article's words count for the parts around it, not for those inside.
        in_articles[parent] += in_all[i] if parts[i].article and not parts[parent].in_article else in_articles[i]
    named = named_parts(parts, in_articles) if in_articles[0] else []
    ordinary = lambda b: not (b.named or named[b.part] or parts[b.part].in_article)
    some = bool(named) and sum(n for b, n in zip(blocks, words) if ordinary(b)) <= in_articles[0]
    if not some:
        named = named_parts(parts, in_all, PART_TAGS - {"form"})
    article = lambda b: (1 if parts[b.part].in_article else -1) if some else 0
    return [(b.named or named[b.part], article(b)) for b in blocks]


def block_features(blocks: list[Block], parts: list[Part]) -> tuple[list[str], np.ndarray]:
    """The non-empty texts of the blocks and, for each, the columns of the labelled table but the last."""
    found = [(text, b) for b in blocks if (text := clean(b.parts))]
    own = np.zeros((len(found) + 2, 2))
    for row, (text, block) in zip(own[1:], found):
        words = len(text.split())
        row[:] = words, len(clean(block.linked).split()) / words
    place = places([b for _, b in found], parts, (own[1:-1, 0] * (1 - own[1:-1, 1])).round().tolist())
    features = np.hstack([own[1:-1], own[:-2], own[2:], np.array(place, float).reshape(-1, 2)])
    return [text for text, _ in found], features


@dataclass
class Tree:
    """A decision tree: a leaf has a share of main text, a branch a question on one feature."""

    share: float
    column: int = 0
    limit: float = 0.0
    below: Tree | None = None
    above: Tree | None = None

    @classmethod
    def train(cls, x: np.ndarray, y: np.ndarray, depth: int = 8) -> Tree:
        """Split where the Gini impurity falls most, the first such column and limit on a tie."""
        best, tree = 1e-9, cls(float(y.mean()))
        impurity = lambda part: len(part) * part.mean() * (1 - part.mean())
        for column in range(x.shape[1] if depth and 0 < tree.share < 1 else 0):
            values = np.unique(x[:, column])
            for limit in (values[1:] + values[:-1]) / 2:
                low = x[:, column] < limit
                gain = impurity(y) - impurity(y[low]) - impurity(y[~low])
                if gain > best + 1e-9:
                    best, tree.column, tree.limit = gain, column, float(limit)
        if best > 1e-9:
            low = x[:, tree.column] < tree.limit
            tree.below, tree.above = cls.train(x[low], y[low], depth - 1), cls.train(x[~low], y[~low], depth - 1)
        return tree

    def predict(self, row: np.ndarray) -> bool:
        node = self
        while node.below and node.above:
            node = node.below if row[node.column] < node.limit else node.above
        return node.share >= 0.5


@lru_cache(maxsize=1)
def block_classifier() -> Tree:
    table = np.array([line.split() for line in LABELLED_BLOCKS.split("\n")[2:-1]], float)
    return Tree.train(table[:, :-1], table[:, -1])


def main_text(page: str) -> str:
    """The article's blocks in page order, joined by an empty line."""
    texts, features = block_features(*text_blocks(page))
    tree = block_classifier()
    return "\n\n".join(text for text, row in zip(texts, features) if tree.predict(row))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` of every page; the text is empty if html is null or holds no main text."""
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("html"))
    apply = lambda found: {"text": [main_text(page.decode()) for page in found]}
    return map_texts(rows, lambda: apply, "text string", carry=2).withColumn("n_chars", F.length("text").cast("long"))


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of all web pages, as input for training text."""
    return extract_main_text(read_table(spark, folder, "pages"))
