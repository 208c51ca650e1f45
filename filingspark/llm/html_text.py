"""Main text of web pages with the help of site style trees.

Pages of one host are merged into a style tree: a node is a chain of structural
elements with their classes, and collects what the pages show at it; copies of a
page count once. Two signals
tell content from furniture. Presentation: elements and class names that mark
menus, footers, adverts and the like. Content: the entropy of a node's text over
the host's pages; a branch that shows nearly the same text on every page has no
importance and is removed from each page. Where all pages of a host are alike, the
entropies say nothing and are not used.
"""

from __future__ import annotations

import hashlib
import html
import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filingspark.llm.tables import stored
from filingspark.llm.words import text_blocks

# A node is judged by its entropy from so many pages on; it goes below this part of the host's highest.
MIN_PAGES = 10
MIN_IMPORTANCE = 0.1

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|textarea|svg|iframe|title|select)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:=\s*(?:\"[^\"]*\"|'[^']*')|[^>])*+)>"
    r"|<[!?/][^>]*>", re.S | re.I)
_NAMES = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)

INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span "
                   "strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# An opening tag ends an open element of the same group.
CLOSES = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
          "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
NOISE_TAGS = frozenset("head nav footer aside button dialog menu object audio video canvas".split())
NOISE_NAMES = frozenset(
    "ad ads adv advert adverts advertisement advertising sponsor sponsored promo promotion banner cookie cookies consent "
    "notice notices alert popup modal overlay newsletter subscribe subscription signup login menu nav navbar navigation "
    "breadcrumb breadcrumbs toolbar pagination pager sidebar aside widget related recommended share sharing social footer "
    "copyright contentinfo complementary search comment comments respond replies disqus discussion".split())
# Words that may stand beside a noise name inside main content, as in "comment-list"; "related-work" is content.
NOISE_COMPANIONS = frozenset(
    "area articles bar block body box button buttons container content count header icons inner item items links list news "
    "panel posts reply section slot stories text thread title unit wrap wrapper".split())
HEADER = frozenset({"header", "masthead", "topbar"})
MAIN = {"article": 3, "main": 2}
MAIN_NAMES = frozenset({"content", "article", "post", "entry", "story", "main"})
HEADINGS = frozenset({"h1", "h2", "h3", "h4", "h5", "h6"})


class Element(NamedTuple):
    """An open element: the node it makes, whether it is furniture or in a form, and how surely it is main content."""

    tag: str
    node: str
    noise: bool
    form: bool
    header: bool
    main: int


class Block(NamedTuple):
    node: str
    form: bool
    main: int
    text: str


def text_blocks_of(page: str) -> list[Block]:
    """Text blocks of a page in order, without furniture that its own markup reveals."""
    blocks: list[Block] = []
    stack = [Element("", "", False, False, False, 0)]
    pieces: list[str] = []

    def flush() -> None:
        if pieces:
            top = stack[-1]
            kept = not top.noise and not (top.header and top.tag not in HEADINGS)
            text = " ".join(html.unescape("".join(pieces)).split()) if kept else ""
            if text:
                blocks.append(Block(top.node, top.form, top.main, text))
            pieces.clear()

    at = 0
    for token in _TOKEN.finditer(page):
        if token.start() > at:
            pieces.append(page[at:token.start()])
        at = token.end()
        tag = (token["tag"] or "").lower()
        if not tag or tag in INLINE:
            continue
        flush()
        if tag in VOID:
            continue
        if token["end"]:
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth].tag == tag:
                    del stack[depth:]
                    break
            continue
        if stack[-1].tag in CLOSES.get(tag, ()):
            stack.pop()
        # A heading's names say what it is about.
        given = [] if tag in HEADINGS else [
            (m[1].lower(), name) for m in _NAMES.finditer(token["attributes"]) for name in (m[2] or m[3] or m[4] or "").lower().split()]
        parts = [(kind, [p for p in re.split("[_-]+", name) if p]) for kind, name in given]
        names = {part for _, own in parts for part in own}
        above = stack[-1]
        main = max(above.main, MAIN.get(tag, 0), 1 if names & MAIN_NAMES else 0)
        header = above.header or tag in HEADER or bool(names & HEADER)
        named = any(NOISE_NAMES.intersection(own) and (not above.main or NOISE_COMPANIONS.union(NOISE_NAMES).issuperset(own))
                    for _, own in parts)
        # Ids and numbers differ from page to page, so they are no part of a node.
        label = ".".join([tag, *sorted({p for kind, own in parts if kind != "id" for p in own if not re.search("[0-9]", p)})])
        stack.append(Element(
            tag, hashlib.blake2b(f"{above.node}>{label}".encode(), digest_size=8).hexdigest(),
            above.noise or tag in NOISE_TAGS or (tag not in ("html", "body", "article", "main") and named)
            or (header and not main), above.form or tag == "form", header, main))
    if at < len(page):
        pieces.append(page[at:])
    flush()
    return blocks


def main_text(page: str, furniture: frozenset[str] = frozenset()) -> str:
    """Text of the page's main part, without blocks at the nodes in ``furniture``.

    The main part is the surest one that holds at least half of the text of the
    next less sure one, so a small article card does not stand for the page. A form
    that holds most of the text encloses the page and counts as content.
    """
    blocks = [b for b in text_blocks_of(page) if b.node not in furniture]
    filled = sum(len(b.text) for b in blocks if b.form)
    if 2 * filled <= sum(len(b.text) for b in blocks):
        blocks = [b for b in blocks if not b.form]
    levels = sorted({b.main for b in blocks}, reverse=True)
    sizes = [sum(len(b.text) for b in blocks if b.main >= level) for level in levels]
    part = next((level for level, size, below in zip(levels, sizes, sizes[1:]) if 2 * size >= below), min(levels, default=0))
    return " ".join(b.text for b in blocks if b.main >= part)


def site_furniture(pages: DataFrame) -> DataFrame:
    """``(host, nodes)``: the nodes of each host's style tree without importance, from ``pages(host, html)``."""

    def nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, "html"):
            rows = []
            for host, page in zip(block.column("host").to_pylist(), block.column("html").to_pylist()):
                shown: dict[str, list[str]] = {}
                for b in text_blocks_of(page):
                    shown.setdefault(b.node, []).append(b.text)
                digests = {node: hashlib.blake2b("\n".join(texts).encode(), digest_size=8).digest()
                           for node, texts in shown.items()}
                whole = hashlib.blake2b(repr(digests).encode(), digest_size=16).digest()
                rows += [(host, node, content, whole) for node, content in digests.items()]
            host, node, content, whole = zip(*rows) if rows else ((), (), (), ())
            yield pa.RecordBatch.from_arrays(
                [pa.array(host, pa.string()), pa.array(node, pa.string()), pa.array(content, pa.binary()),
                 pa.array(whole, pa.binary())], names=["host", "node", "content", "page"])

    shown = pages.mapInArrow(nodes, "host string, node string, content binary, page binary")
    counts = shown.groupBy("host", "node", "content").agg(F.count_distinct("page").alias("n"))
    entropy = F.log(F.sum("n")) - F.sum(F.col("n") * F.log("n")) / F.sum("n")
    tree = counts.groupBy("host", "node").agg(F.sum("n").alias("pages"), entropy.alias("entropy"))
    tree = tree.filter(F.col("pages") >= MIN_PAGES).withColumn("importance", F.col("entropy") / F.log("pages"))
    highest = tree.groupBy("host").agg(F.max("importance").alias("highest"))
    return (tree.join(highest, "host").filter(F.col("importance") < MIN_IMPORTANCE * F.col("highest"))
            .groupBy("host").agg(F.collect_list("node").alias("nodes")))


def page_texts(pages: DataFrame, id_column: str = "page_id", url_column: str = "url",
               html_column: str = "html") -> DataFrame:
    """``(id_column, url_column, text)`` for each row of ``pages``.

    ``text`` is the page's main text: blocks in page order, joined by one space,
    with white space inside a block reduced to one space. It is empty for a null
    or empty page and for one without main text. Pages without a URL are judged
    by their own markup alone.
    """
    source = pages.select(
        F.col(id_column).alias("id"), F.col(url_column).alias("url"), F.coalesce(F.col(html_column), F.lit("")).alias("html"),
        F.lower(F.regexp_extract(F.col(url_column), r"(?s)^.*?://([^/?#]*)", 1)).alias("host"))
    # Written first, so that its size is known when the join is planned.
    furniture = stored(site_furniture(source.filter("host != ''").select("host", "html")), "site-furniture")
    id_type = source.schema["id"].dataType.simpleString()

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, "html"):
            texts = [main_text(page, frozenset(nodes or ())) for page, nodes in
                     zip(block.column("html").to_pylist(), block.column("nodes").to_pylist())]
            yield pa.RecordBatch.from_arrays([block.column("id"), block.column("url"), pa.array(texts, pa.string())],
                                             names=["id", "url", "text"])

    found = source.join(furniture, "host", "left").select("id", "url", "html", "nodes")
    return found.mapInArrow(extract, f"id {id_type}, url string, text string").select(
        F.col("id").alias(id_column), F.col("url").alias(url_column), "text")
