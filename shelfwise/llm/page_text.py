"""Extract the main text of web pages.

A page becomes a flat list of text blocks.  Each is described by its own and its
neighbours' word count and link density, by whether it stands in page furniture (menu,
footer, advert, form and the like) and by where it lies towards the page's article.  A
decision tree trained on the small labelled table below says which blocks are main text.
"""

from __future__ import annotations

import bisect
import functools
import html
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Elements whose content is never main text, besides script and style.
LEFT_OUT = "title|noscript|template|textarea|select|button|svg|iframe|object"
# The rest of a tag that closes itself, from its name on.
SELF_CLOSED = r"(?=[\s/>])(?:[^<>\"']|\"[^<\"]*\"|'[^<']*')*+(?<=/)>"
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    rf"|<(?:script|style|{LEFT_OUT}){SELF_CLOSED}"
    r"|<(script|style)(?=[\s/>]).*?(?:</\1\s*>|\Z)"
    rf"|<({LEFT_OUT})(?=[\s/>])[^>]*(?:>|\Z)"
    r"|<(/?)([a-z][a-z0-9:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>"
    r"|<[a-z/!?][^>]*(?:>|\Z)", re.S | re.I)
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q "
                   "s samp small span strike strong sub sup time tt u var wbr".split())
CONTAINERS = frozenset("address article aside body details dialog div fieldset figure footer form header main "
                       "menu nav ol section table td ul".split())
FURNITURE = frozenset("nav footer aside form menu dialog address".split())
# A class, id or role marks page furniture if it is made of these words alone ...
FURNITURE_WORDS = re.compile(
    r"ads?|advert\w*|banner|breadcrumbs?|comments?|complementary|contentinfo|consent|cookies?|disqus|footer|login|masthead|"
    r"menu|modal|nav|navbar|navigation|newsletter|notices?|popup|promo\w*|related|replies|search|share|sharing|sidebar|"
    r"signup|social|sponsor\w*|subscribe|toolbar|widget")
# ... and of these, so "site-footer" does and "has-sidebar" does not.
PLAIN_WORDS = frozenset("area articles bar block body bottom box buttons container form global header icons inner item "
                        "items left links list main media page policy posts primary right secondary section site stories "
                        "thread top wrap wrapper".split())
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)

# Labelled blocks: words, link density; the same of the block before and after; in furniture;
# place (2 in the page's article, 1 page has none, 0 outside it); main text or not.
LABELLED_BLOCKS = """
  9 0.0   1 1.0  45 0.0  0 2  1
 45 0.0   9 0.0  60 0.0  0 2  1
  3 0.0  45 0.0  30 0.0  0 2  1
  1 0.0   0 0.0   0 0.0  0 2  1
 80 0.1  60 0.0  12 1.0  0 2  1
  2 0.5  20 0.0  40 0.0  0 2  1
 12 0.0   4 1.0   9 0.0  0 2  1
  6 1.0  70 0.0  50 0.1  0 2  1
 25 0.3   8 0.0   0 0.0  0 2  1
400 0.0   9 0.0   7 0.2  0 2  1
  5 1.0   4 1.0   6 1.0  0 2  1
  2 1.0  30 0.0   3 1.0  0 2  1
  3 1.0   2 1.0  90 0.0  0 2  1
  1 1.0 120 0.0   0 0.0  0 2  1
 12 1.0  15 0.9  11 1.0  0 2  1
  4 0.8   9 0.0  70 0.0  0 2  1
  8 1.0   3 0.0   7 1.0  0 2  1
  3 0.0   2 1.0   4 1.0  0 2  1
 20 0.7  25 0.6  18 0.8  0 2  1
  2 0.0   6 1.0   0 0.0  0 2  1
  1 1.0   0 0.0   1 1.0  1 1  0
  1 1.0   1 1.0   9 0.0  1 0  0
  2 1.0   1 1.0  12 0.0  1 0  0
 12 0.0   2 1.0   9 0.0  1 0  0
 30 0.0  14 0.0  50 0.0  1 0  0
  9 0.1  60 0.0   0 0.0  1 0  0
 15 0.0 200 0.0   0 0.0  1 1  0
 60 0.0  20 0.0  20 0.0  1 1  0
 40 0.0  90 0.0  35 0.0  1 2  0
  5 1.0  50 0.0  60 0.0  1 2  0
  8 1.0 120 0.0   5 1.0  1 1  0
  6 1.0 200 0.0   7 1.0  1 0  0
  7 1.0 150 0.0   0 0.0  1 2  0
 90 0.0   4 0.0  60 0.0  1 1  0
  5 0.0 100 0.0   3 0.0  1 1  0
  4 0.0  80 0.0   0 0.0  1 1  0
  3 0.0   0 0.0  70 0.0  1 1  0
  6 0.0  12 0.0   9 0.0  1 1  0
 14 0.0  90 0.0  10 0.0  1 1  0
 25 0.0   6 0.0 120 0.0  1 1  0
  8 0.0   7 0.0   5 0.0  1 2  0
 30 0.1  60 0.0  80 0.0  1 2  0
  2 0.0 150 0.0  40 0.0  1 2  0
 12 0.0   3 0.0   4 0.0  1 0  0
150 0.0  80 0.0   5 0.0  1 2  0
  3 0.0   0 0.0   1 1.0  0 0  0
 20 0.0   3 0.0  10 0.0  0 0  0
  7 1.0  30 0.0   6 1.0  0 0  0
 70 0.0  90 0.0   2 0.0  0 0  0
 50 0.0   8 0.0  60 0.0  0 1  1
 90 0.1  50 0.0  30 0.0  0 1  1
 22 0.0  60 0.1  45 0.0  0 1  1
  8 0.0   2 1.0  70 0.0  0 1  1
  5 0.0  40 0.0  55 0.0  0 1  1
 18 0.0  30 0.0   0 0.0  0 1  1
200 0.0  60 0.0   4 0.0  0 1  1
120 0.0   5 0.0   7 0.0  0 1  1
 80 0.1  90 0.0   3 0.0  0 1  1
 60 0.0  12 0.0  15 0.0  0 1  1
 45 0.0   6 0.0   2 0.0  0 1  1
 35 0.2  40 0.0  18 0.1  0 1  1
 25 0.0  30 0.0  10 0.0  0 1  1
150 0.0   3 1.0   6 0.0  0 1  1
 90 0.0  70 0.0   2 1.0  0 1  1
 40 0.0   5 0.0   4 1.0  0 1  1
 28 0.1   1 1.0   1 1.0  0 1  1
300 0.0   0 0.0   0 0.0  0 1  1
 16 0.0   0 0.0   0 0.0  0 1  1
  4 0.0 200 0.0  90 0.0  0 1  1
  3 0.0  60 0.0  12 0.0  0 1  1
  2 0.0  45 0.0  80 0.1  0 1  1
  1 0.0 100 0.0  60 0.0  0 1  1
  6 0.0  25 0.0   5 0.0  0 1  1
  7 0.0   4 0.0   9 0.0  0 1  1
  5 0.0   7 0.0   6 0.0  0 1  1
  3 0.0   5 0.0   4 0.0  0 1  1
  2 0.0   3 0.0   2 0.0  0 1  1
 14 0.0  18 0.0  11 0.0  0 1  1
 10 0.0   3 0.0  16 0.0  0 1  1
 12 0.0  80 0.0   6 0.0  0 1  1
 11 0.0  60 0.0   0 0.0  0 1  1
  8 0.0 120 0.0   0 0.0  0 1  1
  5 0.0  30 0.0   0 0.0  0 1  1
  3 0.0  14 0.0   0 0.0  0 1  1
  2 0.0  70 0.1   0 0.0  0 1  1
  9 0.0  50 0.0   3 1.0  0 1  1
  6 0.0  90 0.0   2 1.0  0 1  1
  6 0.0   0 0.0 120 0.0  0 1  1
  8 0.0   2 1.0   3 0.0  0 1  1
  5 0.0   2 1.0   2 0.0  0 1  1
  3 0.0   4 1.0   1 0.0  0 1  1
 15 0.0   2 1.0   0 0.0  0 1  1
 12 0.0   3 1.0   1 1.0  0 1  1
 10 0.0   1 1.0   0 0.0  0 1  1
  3 0.0   0 0.0  15 0.0  0 1  1
  4 0.0   1 1.0  60 0.0  0 1  1
  7 0.0   3 1.0  14 0.0  0 1  1
 13 0.3  40 0.0   8 0.0  0 1  1
  5 0.4  60 0.0  70 0.0  0 1  1
  1 1.0   0 0.0   1 1.0  0 1  0
  2 1.0   1 1.0   2 1.0  0 1  0
  3 1.0  90 0.0   2 1.0  0 1  0
  6 1.0  60 0.0  80 0.0  0 1  0
  8 1.0 150 0.0   6 1.0  0 1  0
 12 1.0  90 0.0   0 0.0  0 1  0
  2 1.0   3 1.0 150 0.0  0 1  0
 15 1.0  12 1.0  14 1.0  0 1  0
 40 0.9   5 0.0   6 0.0  0 1  0
 25 0.8  30 0.0   4 0.0  0 1  0
  5 0.8   6 0.0   0 0.0  0 1  0
  1 0.0   1 1.0   1 1.0  0 1  0
  5 0.0   3 1.0   2 1.0  0 1  0
  2 0.0   4 1.0   0 0.0  0 1  0
  6 0.0   1 1.0   0 0.0  0 1  0
  4 1.0   3 1.0   5 1.0  0 1  0
 12 0.9   4 1.0  60 0.0  0 1  0
  9 0.7  50 0.0   3 1.0  0 1  0
 30 0.6   6 1.0   8 1.0  0 1  0
  3 0.0   2 1.0   2 1.0  0 1  0
  2 0.0   1 1.0   3 0.8  0 1  0
  4 0.0   5 1.0   0 0.0  0 1  0
"""


def grow_tree(rows: np.ndarray, labels: np.ndarray):
    """A decision tree by Gini impurity: (feature, limit, tree if at most, tree if above) or a label."""
    best = None
    for feature in range(rows.shape[1]):
        values = np.unique(rows[:, feature])
        for limit in (values[1:] + values[:-1]) / 2:
            below = rows[:, feature] <= limit
            impurity = sum(len(part) * part.mean() * (1 - part.mean()) for part in (labels[below], labels[~below]))
            if best is None or impurity < best[0] - 1e-12:
                best = impurity, feature, limit, below
    if best is None or labels.min() == labels.max():
        return bool(labels.mean() >= 0.5)
    _, feature, limit, below = best
    return (feature, float(limit), grow_tree(rows[below], labels[below]), grow_tree(rows[~below], labels[~below]))


@functools.lru_cache(maxsize=1)
def block_tree():
    table = np.array([line.split() for line in LABELLED_BLOCKS.strip().splitlines()], dtype=float)
    return grow_tree(table[:, :-1], table[:, -1])


def decide(tree, features: tuple) -> bool:
    while isinstance(tree, tuple):
        tree = tree[2] if features[tree[0]] <= tree[1] else tree[3]
    return tree


def element_ends(page: str, name: str) -> dict[int, int]:
    """Where each element of this name ends, by where it starts; those never closed are left out."""
    ends, opened = {}, []
    for found in re.finditer(rf"<(?:(/){name}\s*>|{name}(?=[\s/>])(?!{SELF_CLOSED}))", page, re.I):
        if not found[1]:
            opened.append(found.start())
        elif opened:
            ends[opened.pop()] = found.end()
    return ends


def names_furniture(attributes: str) -> bool:
    """Whether a class, id or role among a tag's attributes is a name for page furniture."""
    for value in NAMES.findall(attributes):
        for name in value.strip("\"'").lower().split():
            words = [word for word in re.split(r"[-_\d]+", name) if word and word not in PLAIN_WORDS]
            if words and all(map(FURNITURE_WORDS.fullmatch, words)):
                return True
    return False


class Articles:
    """Where a page's own articles are, to tell what stands around them."""

    def __init__(self, page: str):
        self.page, self.ends = page, {}
        self.starts, largest = [], (0, None)
        for name in ("main", "article"):
            for found in re.finditer(rf"<{name}(?=[\s/>])([^>]*)", page, re.I):
                if not names_furniture(found[1]):  # a reader's comment may be an article too
                    self.starts.append(found.start())
                    largest = max(largest, (self.end(name, found.start()) - found.start(), found.start()), key=lambda x: x[0])
            if self.starts and name == "main":
                largest = (len(page) + 1, self.starts[0])
        self.starts.sort()
        self.largest = largest[1]

    def end(self, name: str, start: int) -> int:
        if name not in self.ends:
            self.ends[name] = element_ends(self.page, name)
        return self.ends[name].get(start, len(self.page))

    def within(self, name: str, start: int) -> bool:
        """Whether this element holds an article."""
        at = bisect.bisect_right(self.starts, start)
        return at < len(self.starts) and self.starts[at] < self.end(name, start)

    def main_within(self, name: str, start: int) -> bool:
        """Whether this element is or holds the page's main element, or else its largest article."""
        return self.largest is not None and start <= self.largest < self.end(name, start)


def text_blocks(page: str) -> list[tuple[str, int, float, bool, bool]]:
    """(text, words, link density, in furniture, in an article) of each block, in page order."""
    blocks, pieces, linked = [], [], []
    open_tags: list[tuple[str, bool, bool]] = [("", False, False)]  # name, in furniture, in an article
    is_open: Counter[str] = Counter()
    in_link = False
    articles = Articles(page)

    def close() -> None:
        words = html.unescape("".join(pieces)).split()
        if words:
            links = len(html.unescape(" ".join(linked)).split())
            blocks.append((" ".join(words), len(words), min(1.0, links / len(words)), *open_tags[-1][1:]))
        pieces.clear()
        linked.clear()

    def add(text: str) -> None:
        if text:
            pieces.append(text)
            if in_link:
                linked.append(text)

    at, ends = 0, {}
    while found := MARKUP.search(page, at):
        add(page[at:found.start()])
        at = found.end()
        if found[2]:
            name = found[2].lower()
            if name not in ends:
                ends[name] = element_ends(page, name)
            at = ends[name].get(found.start(), at)
        if not found[4]:
            continue
        closing, name = found[3], found[4].lower()
        if name == "a":
            in_link = not closing
        elif name == "br":
            add(" ")
        elif name not in INLINE:
            close()
            in_link = False
            if name not in CONTAINERS:
                continue
            if not closing:
                _, furniture, article = open_tags[-1]
                start = found.start()
                named = name != "body" and names_furniture(found[5]) and not articles.main_within(name, start)
                own = name in FURNITURE and not (name == "form" and articles.within(name, start))
                open_tags.append((name, furniture or named or own or name == "header" and not article,
                                  article or name in ("article", "main")))
                is_open[name] += 1
            elif is_open[name]:
                while (last := open_tags.pop()[0]) != name:
                    is_open[last] -= 1
                is_open[name] -= 1
    add(page[at:])
    close()
    return blocks


def main_text(page: str | None) -> str:
    """Main text of one page, a line for each block; empty if there is none."""
    blocks = text_blocks(page or "")
    has_article = any(article and not furniture for *_, furniture, article in blocks)
    sizes = [(0, 0.0), *((words, links) for _, words, links, *_ in blocks), (0, 0.0)]
    kept = []
    for i, (text, words, links, furniture, article) in enumerate(blocks):
        place = 2 if article else 0 if has_article else 1
        if decide(block_tree(), (words, links, *sizes[i], *sizes[i + 2], furniture, place)):
            kept.append(text)
    return "\n".join(kept)


def extract_text(pages: DataFrame, key: str = "page_id", url: str = "url", page: str = "html") -> DataFrame:
    """Main text of every page: ``page_id`` (the key), ``url``, ``text`` and ``n_chars`` (its code points).

    Character references are decoded, white space within a block becomes one space, and blocks
    are joined in page order by a line feed.  A null or empty page, or one of furniture alone,
    has an empty text.  Broken or cut-off markup is dropped as markup.  Null keys and repeated
    rows pass through.  An empty table gives no rows, and other columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(0, len(batch), 256):
                part = batch.slice(row, 256)
                texts = [main_text(page.as_py()) for page in part.column(2)]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                    names=["page_id", "url", "text", "n_chars"])

    return (pages.select(F.col(key).cast("long").alias("page_id"), F.col(url).cast("string").alias("url"),
                         F.col(page).cast("string").alias("html"))
                 .mapInArrow(run, "page_id BIGINT, url STRING, text STRING, n_chars BIGINT"))
