"""Main text of web pages, from the container that the pages of a host agree on.

Every page's containers are scored by the running text that they hold.  Pages of one host
are built alike, so the scores are added up per host and generalised path (tags with their
classes, digits left out; kept as a digest).  The winning path is then widened to the containers
around it that add more running text, such as a title, a lead or further sections, and each page is
read with its host's widened path.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from hashlib import md5
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.joins import counted
from tidemark.llm.urls import url_host
from tidemark.llm.words import slices
from tidemark.session import checkpoint_dir

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "label",
          "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
# Elements that never hold article text.
LEFT_OUT = {"aside", "button", "canvas", "dialog", "footer", "head", "header", "iframe", "math", "menu", "nav", "noscript", "object",
            "script", "select", "style", "svg", "template", "textarea", "title"}
# Words in a class, id or role that mark menus, notices, adverts, side matter and readers' comments.  They count only on
# blocks: inline tags use the same words for other things, such as comments in highlighted code.
SIDE_WORDS = {"ad", "ads", "advert", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "consent", "cookie",
              "cookies", "disqus", "footer", "header", "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice", "pagination",
              "popup", "promo", "related", "replies", "share", "sharing", "sidebar", "social", "sponsor", "sponsored", "subscribe", "widget"}
NO_SIDE = INLINE | {"html", "body", "article", "main"}
CONTAINERS = {"article", "body", "div", "form", "main", "section", "td"}
PAGE_PARTS = {"article", "main", "h1"}  # a form around one of these wraps the page, as some servers build it
WRAPPED_TEXT = 1000  # characters of sentences that also show a form to be such a wrapper
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
SENTENCE = 40  # characters; shorter blocks around the main container are labels and notices unless they are headings


class _Blocks(HTMLParser):
    """Text blocks of a page in order, each with the containers that it lies in."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, str, bool, int]] = []  # tag, path, left out, number of the innermost container
        self.open_tags: Counter[str] = Counter()
        self.containers: list[str] = ["html"]  # their paths by number
        self.tags: list[str] = ["html"]
        self.parent: list[int] = [-1]
        self.blocks: list[tuple[int, str, int]] = []  # innermost container, text, characters in links
        self.headings: set[int] = set()  # numbers of the blocks that are headings
        self.page_parts: list[int] = []  # containers that an article, main element or title is or lies in
        self.parts: list[str] = []
        self.linked = 0

    def end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            if next((o[0] for o in reversed(self.open) if o[0] not in INLINE), "") in HEADINGS:
                self.headings.add(len(self.blocks))
            self.blocks.append((self.open[-1][3] if self.open else 0, text, self.linked))
        self.parts, self.linked = [], 0

    def handle_starttag(self, tag, attrs):
        if tag == "br":
            self.parts.append(" ")
        if tag in VOID:
            return
        if tag not in INLINE:
            self.end_block()
            # a block ends an open paragraph, and a list entry or cell an open one of its kind
            around = next((o[0] for o in reversed(self.open) if o[0] not in INLINE), "")
            if around == "p" or around == tag and tag in ("li", "td", "dt", "dd", "option"):
                self.close(around)
        _, path, out, container = self.open[-1] if self.open else ("", "html", False, 0)
        names = " ".join(v or "" for k, v in attrs if k in ("class", "id", "role")).lower()
        out = out or tag in LEFT_OUT or (tag not in NO_SIDE and not SIDE_WORDS.isdisjoint(re.split(r"[^a-z]+", names)))
        if tag in CONTAINERS and not out:
            classes = " ".join(v or "" for k, v in attrs if k == "class").lower()
            path = f"{path}>{tag}" + "".join(sorted({"." + c for c in re.sub(r"\d+", "", classes).split()}))
            path = md5(path.encode("utf-8", "replace")).hexdigest()  # of one length, however deep the nesting
            self.containers.append(path)
            self.tags.append(tag)
            self.parent.append(container)
            container = len(self.containers) - 1
        if tag in PAGE_PARTS and not out:
            self.page_parts.append(container)
        self.open.append((tag, path, out, container))
        self.open_tags[tag] += 1

    def handle_endtag(self, tag):
        if tag not in INLINE:
            self.end_block()
        if self.open_tags[tag]:
            self.close(tag)

    def close(self, tag: str) -> None:
        closed = ""
        while closed != tag:
            closed = self.open.pop()[0]
            self.open_tags[closed] -= 1

    def handle_data(self, data):
        if not (self.open and self.open[-1][2]):
            self.parts.append(data)
            if any(o[0] == "a" for o in self.open[-3:]):
                self.linked += len(data)


    def leave_out_forms(self) -> None:
        """Drop the blocks of forms, but not of one that wraps the page."""
        form: list[int] = []  # innermost form around each container, 0 for none
        for k, (tag, parent) in enumerate(zip(self.tags, self.parent)):
            form.append(k if tag == "form" else form[parent] if parent >= 0 else 0)
        if not any(form):
            return
        wrapped = Counter({form[k]: WRAPPED_TEXT for k in self.page_parts})
        for container, text, linked in self.blocks:
            wrapped[form[container]] += len(text) - 2 * linked if len(text) >= SENTENCE else 0
        stays = [k for k, (container, _, _) in enumerate(self.blocks) if not form[container] or wrapped[form[container]] >= WRAPPED_TEXT]
        self.headings = {new for new, old in enumerate(stays) if old in self.headings}
        self.blocks = [self.blocks[k] for k in stays]


def _parsed(html: str) -> _Blocks:
    page = _Blocks()
    page.feed(html)
    HTMLParser.close(page)
    page.end_block()
    page.leave_out_forms()
    return page


def container_scores(html: str) -> dict[str, float]:
    """Score of each container path of a page: its own running text, and half of what its inner containers hold."""
    page = _parsed(html)
    own = [0.0] * len(page.containers)
    for container, text, linked in page.blocks:
        gain = len(text) - 2 * linked
        while container >= 0 and abs(gain) >= 1:
            own[container] += gain
            container, gain = page.parent[container], gain / 2
    out: dict[str, float] = {}
    for path, score in zip(page.containers, own):
        out[path] = max(score, out.get(path, 0.0))
    return {p: s for p, s in out.items() if s > 0}


def levels_around(page: _Blocks, path: str) -> list[tuple[int, str, bool, int]]:
    """The container path and those around it: depth, path, whether the text reaches at least so far, and running text added.

    That is an enclosing article or, without one, an enclosing main element; nothing outside a main element counts.
    """
    if path not in page.containers:
        return []
    chain = [page.containers.index(path)]
    while page.parent[chain[-1]] >= 0:
        chain.append(page.parent[chain[-1]])
    tags = [page.tags[k] for k in chain]
    if "main" in tags:
        chain = chain[:len(tags) - tags[::-1].index("main")]
    least = "article" if "article" in tags else "main"
    place = {page.containers[k]: i for i, k in enumerate(chain)}
    nearest: list[int | None] = []  # for each container, the innermost one of the chain that it lies in
    for own, parent in zip(page.containers, page.parent):
        around = nearest[parent] if parent >= 0 else None
        nearest.append(0 if around == 0 else place.get(own, around))
    added: Counter[int] = Counter()
    for k, (container, text, linked) in enumerate(page.blocks):
        if nearest[container]:
            added[nearest[container]] += len(text) - 2 * linked if k in page.headings or len(text) >= SENTENCE else -len(text)
    return [(len(tags) - i, page.containers[k], tags[i] == least, added[i]) for i, k in enumerate(chain)
            if i == 0 or i in added or tags[i] == least]


def widened(levels: list[tuple[int, str, bool, int]]) -> str:
    """The outermost container path up to which the levels add more running text than other text."""
    path, gain = "", 0
    for _, outer, least, added in sorted(levels, reverse=True):
        gain += added
        if not path or least or gain > 0:
            path, gain = outer, 0
    return path


def text_at(html: str, path: str | None) -> str:
    """Blocks within a container path, one a line; the page's own best container, widened, where it lacks the path."""
    page = _parsed(html)
    if path not in page.containers:
        scores = container_scores(html)
        path = widened(levels_around(page, max(scores, key=lambda p: (scores[p], p)))) if scores else "html"
    inside = [False] * len(page.containers)
    for k, own in enumerate(page.containers):
        inside[k] = own == path or (page.parent[k] >= 0 and inside[page.parent[k]])
    return "\n".join(text for container, text, _ in page.blocks if inside[container])


def main_text(pages: DataFrame) -> DataFrame:
    """Article text of every page: (page_id, url, text, n_chars).

    ``pages`` has page_id, url and html.  White space inside a block becomes one space and blocks
    are joined by a line feed in page order; nothing is cut.  Null or empty html gives an empty
    text.  Pages without a host are read by their own best container.
    """
    checkpoint_dir(pages.sparkSession)
    pages = pages.select("page_id", "url", "html", url_host(F.col("url")).alias("host"))
    scores = pages.where("html is not null and host <> ''").select("host", "html").mapInArrow(_scored, "host string, path string, score double")
    winners = (scores.groupBy("host", "path").agg(F.sum("score").alias("score"))
               .groupBy("host").agg(F.max_by("path", F.struct("score", "path")).alias("path")).checkpoint())
    levels = pages.where("html is not null").join(counted(winners, 100_000), "host").select("host", "html", "path").mapInArrow(
        _levels, "host string, depth int, path string, least boolean, added long")
    winners = (levels.groupBy("host", "depth", "path", "least").agg(F.sum("added").alias("added"))
               .groupBy("host").agg(F.collect_list(F.struct("depth", "path", "least", "added")).alias("levels"))
               .mapInArrow(_widened, "host string, path string").checkpoint())
    return pages.join(counted(winners, 100_000), "host", "left").select("page_id", "url", "html", "path").mapInArrow(
        _extracted, "page_id long, url string, text string").withColumn("n_chars", F.length("text").cast("long"))


def _scored(batches) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "html"):
        total: dict[tuple[str, str], float] = {}
        for host, html in zip(batch.column("host").to_pylist(), batch.column("html").to_pylist()):
            for path, score in container_scores(html).items():
                total[host, path] = total.get((host, path), 0.0) + score
        yield pa.RecordBatch.from_pylist([{"host": h, "path": p, "score": s} for (h, p), s in total.items()],
                                         pa.schema([("host", pa.string()), ("path", pa.string()), ("score", pa.float64())]))


def _levels(batches) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("host", pa.string()), ("depth", pa.int32()), ("path", pa.string()), ("least", pa.bool_()), ("added", pa.int64())])
    for batch in slices(batches, "html"):
        total: Counter[tuple[str, int, str, bool]] = Counter()
        for row in batch.to_pylist():
            for depth, path, least, added in levels_around(_parsed(row["html"]), row["path"]):
                total[row["host"], depth, path, least] += added
        yield pa.RecordBatch.from_pylist([dict(zip(schema.names, (*level, added))) for level, added in total.items()], schema)


def _widened(batches) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        paths = [widened([tuple(level.values()) for level in levels]) for levels in batch.column("levels").to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column("host"), pa.array(paths, pa.string())], ["host", "path"])


def _extracted(batches) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "html"):
        texts = [text_at(html or "", path) for html, path in zip(batch.column("html").to_pylist(), batch.column("path").to_pylist())]
        yield pa.RecordBatch.from_arrays([batch.column("page_id").cast(pa.int64()), batch.column("url"), pa.array(texts, pa.string())],
                                         ["page_id", "url", "text"])
