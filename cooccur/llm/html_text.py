"""Main text of web pages by minimum-cut labelling.

A page is a row of text blocks.  A linear classifier gives each block a cost for
being called boilerplate and one for being called content: the capacities of its
edges to the two terminals.  Blocks that follow each other, or share a parent
element, are joined by smoothness edges, within and outside of named boilerplate.  The minimum cut is the cheapest
labelling; it settles short or unusual blocks by their surroundings.
"""

from __future__ import annotations

import re
from collections import Counter, deque
from html.parser import HTMLParser
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from cooccur.llm.common import read_table

# Elements whose text is never shown or never prose.
UNREAD = {"script", "style", "noscript", "template", "head", "title", "svg", "iframe", "object", "canvas", "textarea", "select"}
INLINE = {
    "a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd",
    "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr", "br",
}
# A head ends where any other element starts in it, or text: its end tag may be left out.
IN_HEAD = {"base", "basefont", "bgsound", "head", "html", "link", "meta", "noframes", "noscript", "script", "style", "template", "title"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
# An element that starts while one of these is open ends it, unless a container stands between.
ENDED_BY_NEXT = {"p": {"p"}, "li": {"li", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"}, "tr": {"tr", "td", "th", "p"}, "td": {"td", "th", "p"}, "th": {"td", "th", "p"}, "option": {"option"}}
CONTAINERS = {"table", "ul", "ol", "dl", "div", "section", "article", "main", "aside", "nav", "header", "footer", "form", "body", "blockquote"}

# Weights of the classifier, in log-odds for content.
ELEMENT_WEIGHT = {
    "article": 4.0, "main": 3.0, "nav": -9.0, "footer": -9.0, "aside": -9.0, "form": -9.0, "menu": -9.0, "button": -9.0,
    "dialog": -9.0, "header": -9.0, "h1": 1.5, "h2": 1.5, "h3": 1.5,
}
_NAMES = (
    r"(?:ads?|adverts?|advertisement|advertising|sponsor(?:ed)?|promo(?:tion)?|banner|cookies?|consent|gdpr|notice|"
    r"popup|modal|nav|navbar|navigation|menu|breadcrumbs?|sidebar|footer|masthead|comments?|replies|disqus|related|recommended|"
    r"share|sharing|social|newsletter|subscribe|signup|login|search|widget|toolbar|pagination|pager|copyright|disclaimer)"
)
NAMED_BOILERPLATE = re.compile(rf"(?:^|[\s_-]){_NAMES}(?:$|[\s_-]|\d)", re.IGNORECASE)
# Ids in a text are often made from its headings, as in `related-work`, so there the whole id must name boilerplate.
WHOLLY_BOILERPLATE = re.compile(
    rf"(?:{_NAMES}|area|bar|block|box|buttons?|container|form|links?|list|posts?|articles?|section|thread|wrapper|[\s_-]|\d)*", re.IGNORECASE
)
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6", "section"}
NAMED_CONTENT = re.compile(r"(?:^|[\s_-])(?:article|post|entry|story|content|body|text|main)(?:$|[\s_-])", re.IGNORECASE)
BOILERPLATE_ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "dialog", "alert", "form", "menu"}
NAME_WEIGHT = {"boilerplate": -9.0, "content": 2.0}
BASE, PER_WORD, MOST_WORDS, LINKED, SENTENCE = -1.5, 0.15, 40, -6.0, 1.0

SAME_PARENT, NEXT_BLOCK = 0.5, 0.3
# Surroundings below this weight are named as boilerplate.
APART = -4.0


class _Element(NamedTuple):
    """An open element; ``weight`` is summed over all that surround it, and ``block``
    is the depth of the innermost one that isn't inline."""

    tag: str
    number: int
    weight: float
    in_article: bool
    unread: bool
    block: int


class _Blocks(HTMLParser):
    """Collects blocks as [text pieces, characters in links, weight of the surroundings, parent element].

    Counts of the open elements tell whether a tag ends one of them, so the stack is
    only searched where something is then taken off it."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open = [_Element("", 0, 0.0, False, False, 0)]
        self.counts: Counter[str] = Counter()
        # Open elements inside each open container, up to the next one.
        self.inside: list[Counter[str]] = [Counter()]
        self.count = 0
        self.blocks: list[list] = []
        self.fresh = True

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if self.counts["head"] and (tag == "body" or tag not in IN_HEAD and self.open[-1].tag == "head"):
            self._close("head")
        if tag not in INLINE:
            self.fresh = True
        if tag in VOID:
            if tag == "br":
                self.handle_data(" ")
            return
        ended = ENDED_BY_NEXT.get(tag, {"p"} if tag not in INLINE else ())
        if any(self.inside[-1][name] for name in ended):
            self._close(*ended)
        around = self.open[-1]
        weight, unread = around.weight, around.unread or tag in UNREAD
        if not (tag == "header" and around.in_article):
            weight += ELEMENT_WEIGHT.get(tag, 0.0)
        values = {name: value or "" for name, value in attrs if name in ("class", "id", "role", "hidden", "aria-hidden")}
        if values and tag not in ("html", "body"):
            names, own_id = values.get("class", ""), values.get("id", "")
            by_id = WHOLLY_BOILERPLATE.fullmatch if around.in_article or tag in HEADINGS else NAMED_BOILERPLATE.search
            if NAMED_BOILERPLATE.search(names) or (own_id and NAMED_BOILERPLATE.search(own_id) and by_id(own_id)) or values.get("role") in BOILERPLATE_ROLES:
                weight += NAME_WEIGHT["boilerplate"]
            elif NAMED_CONTENT.search(f"{names} {own_id}"):
                weight += NAME_WEIGHT["content"]
            unread = unread or "hidden" in values or values.get("aria-hidden") == "true"
        self.count += 1
        block = around.block if tag in INLINE else len(self.open)
        self.open.append(_Element(tag, self.count, weight, around.in_article or tag in ("article", "main"), unread, block))
        self.counts[tag] += 1
        if tag in CONTAINERS:
            self.inside.append(Counter())
        else:
            self.inside[-1][tag] += 1

    def _close(self, *tags: str) -> None:
        """Take elements off the stack up to the innermost one with such a tag."""
        tag = ""
        while tag not in tags:
            tag = self.open.pop().tag
            self.counts[tag] -= 1
            if tag in CONTAINERS:
                self.inside.pop()
            else:
                self.inside[-1][tag] -= 1
            if tag not in INLINE:
                self.fresh = True

    def handle_endtag(self, tag: str) -> None:
        # A stray end tag of a smaller element doesn't end the container it stands in.
        if self.counts[tag] if tag in CONTAINERS else self.inside[-1][tag]:
            self._close(tag)

    def handle_data(self, data: str) -> None:
        if data.strip() and self.open[-1].tag == "head":
            self._close("head")
        here = self.open[-1]
        if here.unread:
            return
        block = self.open[here.block]
        if self.fresh:
            if not data.strip():
                return
            self.blocks.append([[], 0, here.weight, self.open[max(0, here.block - 1)].number])
            self.fresh = False
        self.blocks[-1][0].append(data)
        # A paragraph of an article may well consist of a link.
        if self.counts["a"] and not (block.tag == "p" and block.in_article):
            self.blocks[-1][1] += len(data.strip())


def minimum_cut(costs: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """Cheapest labelling of nodes: True (content) or False.

    A positive cost is paid if its node is labelled False, a negative one if True,
    and the weight of an edge if its ends differ.  Flow goes from each positive
    node along the shortest open path to a negative one; where none can be reached,
    all that was reached is final and lies on the positive side."""
    room: list[dict[int, float]] = [{} for _ in costs]
    for a, b, weight in edges:
        room[a][b] = room[a].get(b, 0.0) + weight
        room[b][a] = room[b].get(a, 0.0) + weight
    left = list(costs)
    content = [False] * len(costs)
    for start in range(len(costs)):
        while left[start] > 1e-9 and not content[start]:
            came_from, queue, end = {start: start}, deque([start]), None
            while queue and end is None:
                node = queue.popleft()
                for near, capacity in room[node].items():
                    if capacity > 1e-9 and near not in came_from and not content[near]:
                        came_from[near] = node
                        if left[near] < -1e-9:
                            end = near
                            break
                        queue.append(near)
            if end is None:
                for node in came_from:
                    content[node] = True
                break
            path = [end]
            while path[-1] != start:
                path.append(came_from[path[-1]])
            steps = [(b, a) for a, b in zip(path, path[1:])]
            flow = min(left[start], -left[end], *[room[a][b] for a, b in steps])
            for a, b in steps:
                room[a][b] -= flow
                room[b][a] += flow
            left[start] -= flow
            left[end] += flow
    return content


def main_text(html: str | None) -> str:
    """Content blocks of a page, one per line; empty for null or without content.

    White space inside a block becomes one space.  Broken markup is read as far as it goes."""
    if not html:
        return ""
    parser = _Blocks()
    parser.feed(html)
    parser.close()
    texts, costs, edges, last = [], [], [], {}
    for pieces, linked, weight, parent in parser.blocks:
        text = " ".join("".join(pieces).split())
        if not text:
            continue
        n, words = len(texts), text.count(" ") + 1
        cost = BASE + PER_WORD * min(words, MOST_WORDS) + LINKED * min(1.0, linked / len(text)) + weight
        costs.append(cost + SENTENCE * bool(re.search(r"[.!?…。]['\")»”]*$", text)))
        texts.append(text)
        # An advert amid an article says nothing about the blocks around it.
        apart = weight < APART
        for near, closeness in (((None, apart), NEXT_BLOCK), ((parent, apart), SAME_PARENT)):
            if near in last:
                edges.append((last[near], n, closeness))
            last[near] = n
    return "\n".join(text for text, kept in zip(texts, minimum_cut(costs, edges)) if kept)


def main_text_column(html: Column) -> Column:
    """Main text of a column of pages."""

    @F.pandas_udf(StringType())
    def extract(pages: pd.Series) -> pd.Series:
        return pages.map(main_text)

    return extract(html)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    found = pages.select("page_id", "url", main_text_column(F.col("html")).alias("text"))
    return found.withColumn("n_chars", F.length("text").cast("bigint"))
