"""Main text of web pages, with the site's own template removed.

A page is parsed into a tree and reduced to its main region (``article``,
``main`` or the body) without navigation, forms, adverts and the like. What
remains can still hold pieces of the site's template. Those are found by
hashing the element subtrees of every page and counting them per host: a
subtree that recurs across many different pages of a host is deleted, unless
that would take most of the page's text, which is then the article itself.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from html.parser import HTMLParser

import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dugout.llm.url_language_model import host_and_path
from dugout.session import cut_lineage

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
# Elements that never hold main text.
DROPPED = frozenset("""head script style noscript template nav footer aside form button select textarea iframe dialog
    menu svg canvas object title""".split())
BLOCKS = frozenset("""p h1 h2 h3 h4 h5 h6 li ul ol dl dt dd div section article main header blockquote pre table tr
    figure figcaption address hr details summary body html""".split())
# Containers that can be a piece of the site's template.
CONTAINERS = frozenset("div section ul ol dl table figure header details blockquote".split())
# Words in class and id names that mark boilerplate.
BOILERPLATE = frozenset("""ad ads advert adverts advertisement banner promo sponsor sponsored cookie cookies consent
    notice notices sidebar menu nav navbar navigation breadcrumb breadcrumbs
    footer share sharing social related newsletter subscribe subscription popup modal widget toolbar pagination""".split())
COMMENTS = frozenset("comment comments reply replies disqus".split())
# Words that say how a piece is laid out, not what it is.
LAYOUT = frozenset("""area bar block body bottom box container content group header inner item items left link links list
    main outer panel right row section site text title top wrap wrapper""".split())
_CLOSES = {"p": BLOCKS - {"hr"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}}
_SCOPE = frozenset("article main section div body td th table ul ol dl aside nav footer header form".split())
_NAMES = re.compile(r"[^a-z0-9]+")

# A template recurs on at least this many different pages of a host.
MIN_PAGES = 5


class _Node:
    """An element; ``hash`` and ``size`` (characters of text) cover everything in it that is not dropped."""

    __slots__ = ("tag", "drop", "children", "hash", "size")

    def __init__(self, tag: str, drop: bool) -> None:
        self.tag, self.drop, self.children = tag, drop, []


def _names_boilerplate(value: str, tag: str) -> bool:
    """Whether a class or id names only boilerplate, as ``cookie-notice`` does and ``article-notice`` does not."""
    for name in value.lower().split():
        words = {w for w in _NAMES.split(name) if w and not w.isdigit()}
        said = words - LAYOUT or words
        if said and said <= COMMENTS | BOILERPLATE and (tag not in ("article", "main") or said & COMMENTS):
            return True
    return False


class _Tree(HTMLParser):
    """A forgiving tree builder: closes what authors leave open and ignores stray end tags."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = _Node("html", False)
        self.stack = [self.root]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("html", "body"):
            return
        if tag in BLOCKS:
            for i in range(len(self.stack) - 1, 0, -1):
                open_tag = self.stack[i].tag
                if tag in _CLOSES.get(open_tag, ()):
                    del self.stack[i:]
                    break
                if open_tag in _SCOPE:
                    break
        drop = tag in DROPPED
        for name, value in attrs:
            if name in ("class", "id") and value:
                drop = drop or _names_boilerplate(value, tag)
            elif name == "hidden" or name == "role" and value in ("navigation", "banner", "contentinfo", "complementary"):
                drop = True
        node = _Node(tag, drop)
        self.stack[-1].children.append(node)
        if tag not in VOID:
            self.stack.append(node)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID and self.stack[-1].tag == tag:
            self.stack.pop()

    def handle_endtag(self, tag: str) -> None:
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag == tag:
                del self.stack[i:]
                return
            if self.stack[i].tag in ("article", "main") and tag not in ("article", "main", "body", "html"):
                return

    def handle_data(self, data: str) -> None:
        self.stack[-1].children.append(data)


def _kept(node: _Node) -> list[_Node]:
    """The child elements that are not dropped, last one first, as a stack wants them."""
    return [c for c in reversed(node.children) if isinstance(c, _Node) and not c.drop]


def _outermost(node: _Node, wanted: Callable[[_Node], bool]) -> list[_Node]:
    """The outermost elements that are wanted and not inside dropped ones, in page order."""
    out, stack = [], _kept(node)
    while stack:
        child = stack.pop()
        if wanted(child):
            out.append(child)
        else:
            stack += _kept(child)
    return out


def main_region(html: str | None) -> _Node:
    """The elements that hold the page's main text, under one node."""
    tree = _Tree()
    tree.feed(html or "")
    tree.close()
    region = _Node("main", False)
    region.children = (_outermost(tree.root, lambda n: n.tag == "article") or _outermost(tree.root, lambda n: n.tag == "main")
                       or tree.root.children)
    if region.children is tree.root.children:
        region.children = [c for c in region.children if not (isinstance(c, _Node) and c.tag == "header")]
    _measure(region)
    return region


def _measure(region: _Node) -> None:
    """Set hash and size of all kept elements, children before their parents."""
    order, stack = [], [region]
    while stack:
        order.append(stack.pop())
        stack += _kept(order[-1])
    for node in reversed(order):
        digest, node.size = xxhash.xxh3_64(f"<{node.tag}>".encode()), 0
        for child in node.children:
            if isinstance(child, str):
                digest.update(child.encode("utf-8", "replace"))
                node.size += sum(map(len, child.split()))
            elif not child.drop:
                digest.update(child.hash.to_bytes(8, "big", signed=True))
                node.size += child.size
        node.hash = digest.intdigest() - (1 << 63)


def _template_parts(region: _Node, templates: frozenset[int]) -> set[int]:
    """The recurring subtrees to delete, smallest first, as long as half of the region's text stays."""
    found = _outermost(region, lambda n: n.tag in CONTAINERS and n.hash in templates) if templates else []
    gone, parts = 0, set()
    for node in sorted(found, key=lambda n: n.size):
        gone += node.size
        if 2 * gone <= region.size:
            parts.add(id(node))
    return parts


def region_text(region: _Node, templates: frozenset[int] = frozenset()) -> str:
    """The region's blocks, one per line, without the site's template."""
    parts = _template_parts(region, templates)
    lines: list[list[str]] = [[]]
    # ``None`` stands for the end of a block.
    stack: list[_Node | str | None] = region.children[::-1]
    while stack:
        item = stack.pop()
        if item is None:
            lines.append([])
        elif isinstance(item, str):
            lines[-1].append(item)
        elif item.drop or id(item) in parts:
            continue
        elif item.tag in BLOCKS:
            lines.append([])
            stack += [None, *reversed(item.children)]
        else:
            lines[-1].append(" " if item.tag in ("br", "td", "th") else "")
            stack += reversed(item.children)
    return "\n".join(line for words in lines if (line := " ".join("".join(words).split())))


def containers(region: _Node) -> set[int]:
    """Hashes of all containers in the region."""
    out, stack = set(), _kept(region)
    while stack:
        node = stack.pop()
        if node.tag in CONTAINERS:
            out.add(node.hash)
        stack += _kept(node)
    return out


def page_subtrees(pages: DataFrame) -> DataFrame:
    """The distinct containers of pages with ``host``, ``page`` and ``html``.

    ``place`` is the host with the container's hash, ``page`` the given key and
    ``content`` the hash of the page's main region.
    """

    def subtrees(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for host, page, html in zip(batch["host"], batch["page"], batch["html"]):
                region = main_region(html)
                hashes = containers(region)
                rows += [(host, h, page, region.hash) for h in hashes]
            yield pd.DataFrame(rows, columns=["host", "subtree", "page", "content"])

    found = pages.select("host", "page", "html").mapInPandas(subtrees, "host string, subtree long, page long, content long")
    return found.distinct().select(F.struct("host", "subtree").alias("place"), "page", "content")


def find_templates(subtrees: DataFrame, min_pages: int = MIN_PAGES) -> DataFrame:
    """``host`` and ``template``, the hash of each subtree that recurs on the host's pages.

    Copies of one page count once, so an article that a site serves at many
    addresses is no template. The size of the host does not matter.
    """
    different = subtrees.select("place", "content").distinct()
    recurring = different.groupBy("place").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_pages)
    return recurring.select("place.host", F.col("place.subtree").alias("template"))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """One row per page: ``page_id``, ``url``, ``text`` (empty if none) and ``n_chars``.

    NULL or empty ``html`` gives an empty text, a NULL ``url`` an empty host.
    Repeated rows are extracted each on their own; other columns are ignored.
    """
    keyed = pages.select(F.col("page_id").cast("long"), "url", "html", host_and_path(F.col("url"))[0].alias("host"),
                         F.xxhash64("html").alias("page"))
    subtrees = cut_lineage(page_subtrees(keyed))
    # Keys built after the grouping make Spark exchange both sides of a join, so that it can split a key with very many rows.
    templates = find_templates(subtrees).select(F.struct("host", F.col("template").alias("subtree")).alias("place"))
    held = (subtrees.join(templates, "place").select("place.host", "page", "place.subtree")
            .groupBy("host", "page").agg(F.collect_set("subtree").alias("templates"))
            .select(F.struct("host", "page").alias("key"), "templates"))
    known = keyed.withColumn("key", F.struct("host", "page")).join(held, "key", "left")

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [region_text(main_region(html), frozenset(() if t is None else t))
                     for html, t in zip(batch["html"], batch["templates"])]
            yield pd.DataFrame({"page_id": batch["page_id"], "url": batch["url"], "text": texts})

    return (known.select("page_id", "url", "html", "templates")
            .mapInPandas(extract, "page_id long, url string, text string")
            .withColumn("n_chars", F.length("text").cast("long")))
