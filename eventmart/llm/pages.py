"""Main text of web pages, found where most pages of the same host keep theirs.

Each page's containers are scored by the running text in them, and the page
votes for the path of its best one: the tags and classes from the root down,
without numbers. Spark counts the votes of each host. Every page is then read
again at its host's winning path; a page that lacks the path is read at its
own best one.

A class such as "social" or a form mostly marks something beside the article,
but `social-science` may name the article itself, and some sites wrap whole
pages in a form. Such a mark is ignored where it would leave no article.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmart.llm.scratch import stored

#: Elements that hold other blocks.
CONTAINERS = set("""html body main article section div nav header footer aside form ul ol dl table tbody thead
    tr td th figure fieldset details dialog menu center blockquote""".split())
#: Elements that begin a new block of text.
BLOCKS = CONTAINERS | set("p h1 h2 h3 h4 h5 h6 li dt dd pre hr address figcaption caption summary legend".split())
#: Elements that are never part of an article.
ASIDE = set("nav footer aside menu dialog head".split())
#: Elements that are seldom part of an article, but may wrap a whole page.
WRAPPERS = {"form", "fieldset"}
#: Characters of running text from which a block can be a paragraph of an article.
PARAGRAPH = 80
#: Words in a class, id or role that mark something other than the article.
ASIDE_NAMES = re.compile(r"""(?<![a-z])(ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notice|popup|modal
    |newsletter|subscribe|signup|login|share|sharing|social|related|recommend\w*|comments?|disqus|replies|respond
    |sidebar|side|widget|menu|nav|navbar|navigation|breadcrumbs?|pagination|pager|footer|masthead|topbar|toolbar
    |search)(?![a-z])""", re.VERBOSE)

_ATTRIBUTES = r"""(?:[^>"']|"[^"]*"|'[^']*')*+"""
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    rf"|<(script|style|title|template|noscript|iframe|svg|textarea|select|button|object|video|audio|canvas)\b"
    rf"{_ATTRIBUTES}>.*?(?:</\1\s*>|\Z)"
    rf"|<(/?)([a-z][a-z0-9:-]*)({_ATTRIBUTES})>"
    r"|<[!?/][^>]*>", re.DOTALL | re.IGNORECASE)
_NAMES = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)


class Block(NamedTuple):
    """A block of text, the containers around it, and how many of its characters are links."""

    path: tuple[str, ...]
    aside: bool
    text: str
    linked: int


    @property
    def running(self) -> int:
        """Characters of running text; links count against it."""
        return max(len(self.text) - 2 * self.linked, 0)


def _container(tag: str, attributes: str, in_article: bool) -> tuple[str, bool, bool]:
    """A container's name in a path, and whether it surely or probably is something other than the article."""
    named = {kind.lower(): (a or b or c).lower() for kind, a, b, c in _NAMES.findall(attributes)}
    first = re.sub(r"[\d_-]+", "", (named.get("class", "").split() or [""])[0])
    aside = tag in ASIDE or tag == "header" and not in_article
    marked = tag not in ("html", "body", "main", "article") and any(ASIDE_NAMES.search(v) for v in named.values())
    return f"{tag}.{first}" if first else tag, aside, tag in WRAPPERS or marked


def blocks(html: str) -> list[Block]:
    """The page's blocks of text in order, with character references decoded and white space evened."""
    found: list[tuple[Block, list[int]]] = []
    path: list[tuple[str, str, bool, int]] = []
    texts: list[str] = []
    titles: list[list[int]] = []
    linked, in_link, at, marks = 0, False, 0, 0

    def around() -> list[int]:
        return [mark for *_, mark in path if mark]

    def close() -> None:
        nonlocal linked
        if texts and (text := " ".join("".join(texts).split())):
            block = Block(tuple(name for _, name, _, _ in path), any(a for _, _, a, _ in path), text, linked)
            found.append((block, around()))
        texts.clear()
        linked = 0

    def add(raw: str) -> None:
        nonlocal linked
        text = unescape(raw)
        texts.append(text)
        linked += len(text) * in_link

    for markup in _MARKUP.finditer(html):
        if markup.start() > at:
            add(html[at:markup.start()])
        at = markup.end()
        ends, tag = markup[2], (markup[3] or "").lower()
        if tag == "a":
            in_link = not ends
        elif tag == "br":
            texts.append(" ")
        elif tag in BLOCKS:
            close()
            if tag in ("h1", "main"):
                titles.append(around())
            if tag in CONTAINERS:
                if not ends:
                    article = any(t in ("article", "main") for t, *_ in path)
                    name, aside, doubtful = _container(tag, markup[4], article)
                    marks += doubtful
                    path.append((tag, name, aside, marks * doubtful))
                elif any(t == tag for t, *_ in path):
                    while path.pop()[0] != tag:
                        pass
    add(html[at:])
    close()
    return _settled(found, titles)


def _settled(found: list[tuple[Block, list[int]]], titles: list[list[int]]) -> list[Block]:
    """The blocks, set aside if a container that is probably no part of the article is around them.

    Blocks and titles come with the numbers of such containers. One with more
    than half of the page's running text is the article or holds it, if the
    page's title is in it. On a page without a title, it is if no paragraph is
    left outside. Long comments are neither.
    """
    inside: dict[int, int] = {}
    for block, marks in found:
        for mark in marks:
            inside[mark] = inside.get(mark, 0) + block.running * (not block.aside)
    half = sum(block.running for block, _ in found if not block.aside) / 2
    kept: set[int] = set()

    def paragraph_outside(mark: int) -> bool:
        return any(block.running >= PARAGRAPH and not block.aside and kept.issuperset(marks)
                   for block, marks in found if mark not in marks)

    for mark in sorted(mark for mark, running in inside.items() if running > half):
        if any(mark in marks for marks in titles) or not titles and not paragraph_outside(mark):
            kept.add(mark)
    return [block._replace(aside=block.aside or not kept.issuperset(marks)) for block, marks in found]


def best_path(found: list[Block]) -> str:
    """The container of the article: the innermost one with most of the page's running text, and what leads up to it.

    Empty if there is no running text.
    """
    inside: dict[tuple[str, ...], int] = {}
    for block in found:
        if not block.aside:
            weight = block.running
            for depth in range(1, len(block.path) + 1):
                inside[block.path[:depth]] = inside.get(block.path[:depth], 0) + weight
    enough = 0.7 * max(inside.values(), default=0)
    good = [path for path, weight in inside.items() if weight and weight >= enough]
    return " ".join(_with_lead(found, max(good, key=len, default=())))


def _with_lead(found: list[Block], path: tuple[str, ...]) -> tuple[str, ...]:
    """The outermost container that adds only parts of the article, such as its headline and lead, to those below a path.

    Links and blocks marked as something else show that a container holds more
    than the article; within an article element, marked blocks are expected.
    """
    best = path
    for depth in range(len(path) - 1, 0, -1):
        added = [b for b in found if b.path[:depth] == path[:depth] and b.path[:len(best)] != best]
        own = [b for b in added if not b.aside]
        in_article = any(name.split(".")[0] == "article" for name in path[:depth])
        if len(own) < len(added) and not in_article or sum(len(b.text) - 2 * b.linked for b in own) < 0:
            break
        if own:
            best = path[:depth]
    return best


def text_at(found: list[Block], path: str) -> str:
    """The blocks below a path, without what is no part of an article, one per line."""
    root = tuple(path.split(" "))
    return "\n".join(b.text for b in found if not b.aside and b.path[:len(root)] == root)


def extract(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """One row per page: id, url, text and n_chars.

    Null and empty pages, and pages without running text, have an empty text.
    Pages without a url form one host. Repeated rows are extracted and vote one
    by one. Of paths with equally many votes the last in alphabetical order wins.
    """
    host = F.lower(F.regexp_extract(F.coalesce(F.col(url_col), F.lit("")), "^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1))
    source = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"),
                          host.alias("host"))
    votes = source.select("host", "html").mapInArrow(_votes, "host string, path string, votes long") \
        .groupBy("host", "path").agg(F.sum("votes").alias("votes"))
    # Stored, the paths have a known size: Spark then sends them to the pages unless they are too many.
    winners = stored(votes.groupBy("host").agg(F.max_by("path", F.struct("votes", "path")).alias("path")), "host-paths")
    kind = source.schema["id"].dataType.simpleString()
    return source.join(winners, "host", "left").select("id", "url", "html", "path") \
        .mapInArrow(_texts, f"id {kind}, url string, text string, n_chars long") \
        .withColumnsRenamed({"id": id_col, "url": url_col})


def _votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts: dict[tuple[str, str], int] = {}
        for host, html in zip(batch.column("host").to_pylist(), batch.column("html")):
            if path := best_path(blocks(html.as_py() or "")):
                counts[host, path] = counts.get((host, path), 0) + 1
        yield pa.RecordBatch.from_arrays(
            [pa.array([k[i] for k in counts], pa.string()) for i in (0, 1)] + [pa.array(list(counts.values()), pa.int64())],
            names=["host", "path", "votes"])


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = []
        for path, html in zip(batch.column("path").to_pylist(), batch.column("html")):
            found = blocks(html.as_py() or "")
            text = text_at(found, path) if path else ""
            if not text and (own := best_path(found)):
                text = text_at(found, own)
            texts.append(text)
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), batch.column("url"), pa.array(texts, pa.string()),
             pa.array([len(t) for t in texts], pa.int64())], names=["id", "url", "text", "n_chars"])


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract(spark.read.parquet(f"{sf_dir}/pages.parquet"))
