"""The main text of web pages, by a minimum cut between content and boilerplate.

A page becomes a row of text blocks. A linear classifier rates each by where it stands and how it
reads; the rating is the cost of labelling the block against it. Blocks that follow each other or
share a parent cost extra if they get different labels. The cheapest labelling of all blocks
together is a minimum cut of this network, found by maximum flow.
"""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_TAGS = frozenset(
    "address article aside blockquote body center dd details dialog dir div dl dt fieldset figcaption figure footer form frameset "
    "h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre search section summary table tbody tfoot thead tr ul".split())
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose text is never shown as text of the page.
HIDDEN_TAGS = frozenset("button canvas datalist head iframe noscript object option script select style svg template textarea title".split())
#: Elements that a start tag of the same kind ends.
SELF_CLOSING = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}}
BOILERPLATE_TAGS = frozenset("aside dialog fieldset footer form menu nav search".split())
#: Words in class, id and role attributes that mark parts around an article.
BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent contentinfo cookie cookies disclaimer disqus "
    "footer form login masthead menu modal nav navbar navigation newsletter notice notices pagination popup promo promoted related "
    "replies respond search share sharing sidebar signup skyscraper social sponsor sponsored subscribe toolbar widget".split())
#: Marks that hold for articles inside too: comments, teasers and adverts are often articles of their own.
LASTING_TAGS = BOILERPLATE_TAGS - {"fieldset", "form"} | {"header"}
LASTING_WORDS = frozenset(
    "ad ads advert advertisement adverts comment comments disqus promo promoted related replies respond sponsor sponsored".split())
CONTENT_WORDS = frozenset("article content entry main post story text".split())

#: The classifier: evidence for content above 0, against it below.
WEIGHTS = {"bias": -0.5, "in_article": 2.5, "content_word": 1.0, "boilerplate": -9.0, "links": -4.0, "words": 1.5, "sentence": 0.5, "heading": 0.5}
#: Cost of different labels for neighbours in the page, and for neighbours with the same parent.
NEXT_COST, SIBLING_COST = 0.3, 0.6


class _Element:
    __slots__ = ("tag", "parent", "article", "boilerplate", "lasting", "content")

    def __init__(self, tag: str, words: set[str], parent: "_Element | None", names: frozenset[str] = frozenset()):
        self.tag, self.parent = tag, parent
        starts = tag in ("article", "main")
        self.article = starts or bool(parent and parent.article)
        by_tag = tag in BOILERPLATE_TAGS or tag == "header" and not self.article
        # "sidebar" names a sidebar, but "content-sidebar-wrap" what lies around it and the article.
        lasting = by_tag and tag in LASTING_TAGS or bool(words & LASTING_WORDS) or "sidebar" in names
        marked = lasting or not starts and (by_tag or bool(words & BOILERPLATE_WORDS))
        # Wrappers of a whole page are often named after all its parts, or are forms: an article in them is still one.
        inherited = parent and parent.boilerplate and (parent.lasting or not starts)
        page = tag in ("html", "body")
        self.boilerplate = not page and bool(marked or inherited)
        self.lasting = not page and bool(lasting or parent and parent.lasting)
        self.content = bool(words & CONTENT_WORDS) or bool(parent and parent.content)


class _Blocks(HTMLParser):
    """Collects (text, characters in links, element) for every block of a page."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[str, int, _Element]] = []
        self._open = [_Element("html", set(), None)]
        self._hidden: list[str] = []
        self._in_link = False
        self._text: list[str] = []
        self._linked = 0

    def _end_block(self) -> None:
        text = " ".join("".join(self._text).split())
        if text:
            self.blocks.append((text, self._linked, self._open[-1]))
        self._text, self._linked = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self._hidden:
            if tag == self._hidden[-1]:
                self._hidden.append(tag)
            elif self._hidden == ["head"] and tag == "body":
                self._hidden = []
            elif self._hidden == ["head"] and tag in HIDDEN_TAGS:
                self._hidden.append(tag)
            if self._hidden:
                return
        if tag in HIDDEN_TAGS:
            self._hidden = [tag]
        elif tag == "a":
            self._in_link = True
        elif tag in BLOCK_TAGS:
            self._end_block()
            self._in_link = False
            if self._open[-1].tag == "p" or self._open[-1].tag in SELF_CLOSING.get(tag, ()):
                self._open.pop()
            if tag not in VOID_TAGS:
                names = frozenset(x for k, v in attrs if v and k in ("class", "id", "role") for x in v.lower().split())
                self._open.append(_Element(tag, {w for x in names for w in re.findall("[a-z]+", x)}, self._open[-1], names))
        elif tag in ("br", "td", "th"):
            self._text.append(" ")

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if self._hidden:
            if tag == self._hidden[-1]:
                self._hidden.pop()
        elif tag == "a":
            self._in_link = False
        elif tag in BLOCK_TAGS:
            self._end_block()
            for k in range(len(self._open) - 1, 0, -1):
                if self._open[k].tag == tag:
                    del self._open[k:]
                    break

    def handle_data(self, data: str) -> None:
        if not self._hidden:
            self._text.append(data)
            self._linked += len(data.strip()) * self._in_link

    def of(self, html: str) -> list[tuple[str, int, _Element]]:
        self.feed(html)
        self.close()
        self._end_block()
        return self.blocks


def rating(text: str, linked: int, element: _Element) -> float:
    """The classifier's evidence that a block belongs to the main text."""
    seen = {"bias": 1, "in_article": element.article, "content_word": element.content, "boilerplate": element.boilerplate,
            # In an article, links are sources and references.
            "links": 0 if element.article else linked / len(text), "words": min(text.count(" ") + 1, 30) / 30, "sentence": text[-1] in ".!?…", "heading": element.tag[:1] == "h" and element.tag[1:].isdigit()}
    return sum(WEIGHTS[k] * v for k, v in seen.items())


def minimum_cut(ratings: list[float], ties: list[tuple[int, int, float]]) -> list[bool]:
    """Which nodes stay on the source's side when labels against ratings, and cut ties, cost least."""
    source, sink = len(ratings), len(ratings) + 1
    heads: list[int] = []
    room: list[float] = []
    edges: list[list[int]] = [[] for _ in range(len(ratings) + 2)]

    def connect(a: int, b: int, there: float, back: float) -> None:
        edges[a].append(len(heads))
        edges[b].append(len(heads) + 1)
        heads.extend((b, a))
        room.extend((there, back))

    for k, x in enumerate(ratings):
        connect(*((source, k, x, 0.0) if x > 0 else (k, sink, -x, 0.0)))
    for a, b, cost in ties:
        connect(a, b, cost, cost)
    while True:
        level, queue = {source: 0}, deque([source])
        while queue:
            a = queue.popleft()
            for e in edges[a]:
                if room[e] > 1e-9 and heads[e] not in level:
                    level[heads[e]] = level[a] + 1
                    queue.append(heads[e])
        if sink not in level:
            return [k in level for k in range(len(ratings))]
        tried, path = [0] * len(edges), []
        while True:
            a = heads[path[-1]] if path else source
            if a == sink:
                flow = min(room[e] for e in path)
                for e in path:
                    room[e] -= flow
                    room[e ^ 1] += flow
                path = path[:next(k for k, e in enumerate(path) if room[e] <= 1e-9)]
                continue
            while tried[a] < len(edges[a]):
                e = edges[a][tried[a]]
                if room[e] > 1e-9 and level.get(heads[e]) == level[a] + 1:
                    path.append(e)
                    break
                tried[a] += 1
            else:
                if not path:
                    break
                tried[heads[path.pop() ^ 1]] += 1


def main_text(html: str | None) -> str:
    """The blocks of the main text, in page order, with an empty line between them."""
    blocks = _Blocks().of(html or "")
    ratings = [rating(*block) for block in blocks]
    ties, last = [], {}
    for k, (_, _, element) in enumerate(blocks):
        if k and element.boilerplate == blocks[k - 1][2].boilerplate:
            ties.append((k - 1, k, NEXT_COST))
        siblings = element.parent, element.boilerplate
        if siblings in last:
            ties.append((last[siblings], k, SIBLING_COST))
        last[siblings] = k
    return "\n\n".join(text for (text, _, _), kept in zip(blocks, minimum_cut(ratings, ties)) if kept)


def _extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [main_text(html.as_py()) for html in batch.column("html")]
        yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(texts, pa.string()), pa.array([len(x) for x in texts], pa.int64())],
                                         ["page_id", "url", "text", "n_chars"])


def extract_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars) for every row of `pages` (page_id, url, html).

    A null or empty html, or one without main text, gives an empty text. Repeated rows give repeated
    results; null ids and urls are kept; other columns are ignored; an empty table gives an empty
    result. n_chars counts code points.
    """
    rows = pages.select("page_id", "url", F.col("html").cast("string").alias("html"))
    kinds = dict(rows.dtypes)
    return rows.mapInArrow(_extracted, f"page_id {kinds['page_id']}, url {kinds['url']}, text string, n_chars long")
