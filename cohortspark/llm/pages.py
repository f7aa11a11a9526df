"""The main text of web pages, without the template of their site.

Every element's subtree has a hash of its tags and text. Subtrees that recur on several different pages of a host belong to
the site's template and are deleted. Copies of a page count once, so an article that was stored many times stays. What a
page has of its own but does not belong to an article, such as its menu or the comments of its readers, goes by the names of
elements and classes.
"""

from __future__ import annotations

import hashlib
import re
from dataclasses import dataclass
from html import unescape
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortspark.llm.session import prepare
from cohortspark.sources.outputs import output_root

SITE_PAGES = 5  # different pages of a host on which a subtree recurs if it belongs to the template

PROSE = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "li", "dt", "dd", "blockquote", "pre", "td", "th", "figcaption", "caption", "summary"}
CONTAINERS = {
    "html", "body", "main", "article", "section", "div", "header", "footer", "nav", "aside", "ul", "ol", "dl", "menu", "table", "thead",
    "tbody", "tfoot", "tr", "figure", "form", "fieldset", "address", "details", "dialog", "center", "hgroup", "search",
}
EMPTY = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
RAW = {"script", "style", "title", "textarea", "iframe", "noembed", "noframes", "xmp"}  # hold no elements
# What is no part of an article: elements, and words in the class, id or role of any element.
OUTSIDE = {"nav", "footer", "aside", "form", "menu", "dialog", "search", "button", "select", "noscript", "template", "svg", "canvas", "object", "audio", "video"}
OUTSIDE_WORDS = set(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner cookie cookies consent gdpr notice notices alert "
    "newsletter subscribe subscription signup popup modal overlay sidebar menu nav navbar navigation breadcrumb breadcrumbs pagination pager "
    "footer contentinfo complementary comment comments commentlist disqus replies share sharing social related recommended widget search".split()
)
HEADER_WORDS = {"header", "masthead", "topbar"}  # an article may have a header of its own
# An opening tag ends the open elements at the end of the path that cannot hold it.
ENDS = {"li": {"li", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"}, "td": {"td", "th", "p"}, "th": {"td", "th", "p"}, "tr": {"td", "th", "tr", "p"}}

_TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*+(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']|"[^"]*+(?:"|\Z)|'[^']*+(?:'|\Z))*+)(?:>|\Z)""", re.S
)
_NAMES = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_RAW_ENDS = {tag: re.compile(f"</{tag}(?=[\\s/>]|\\Z)", re.I) for tag in RAW}


@dataclass
class Element:
    tag: str
    outside: bool  # of every article
    main: bool  # in an article or main element
    first: int  # its blocks of text are first to last
    content: list[str]
    last: int = 0
    hash: int = 0


@dataclass
class Page:
    blocks: list[str]
    kept: list[bool]  # by element and class names
    elements: list[Element]

    def longest(self) -> int:
        """The longest kept block, by which copies of a page are known; -1 without any."""
        return max((k for k, kept in enumerate(self.kept) if kept), key=lambda k: len(self.blocks[k]), default=-1)

    def removable(self) -> list[Element]:
        """Elements that may belong to a template: not around the longest block, and no prose of an article."""
        middle = self.longest()
        return [e for e in self.elements if e.last > e.first and not e.first <= middle < e.last and not (e.main and e.tag in PROSE)]


def read_page(html: str) -> Page:
    """The blocks of text of a page and its elements. Any text is a page; tags may be open, crossed or cut off."""
    root = Element("", False, False, 0, [])
    path, open_tags, closed, buffer = [root], {}, [], []
    blocks, outside, main = [], [], []

    def end_block() -> None:
        text = " ".join(unescape("".join(buffer)).split())
        buffer.clear()
        if text:
            blocks.append(text)
            outside.append(path[-1].outside)
            main.append(path[-1].main)
            path[-1].content.append(text)

    def close() -> None:
        end_block()
        done = path.pop()
        open_tags[done.tag] -= 1
        done.last = len(blocks)
        if done.last > done.first:
            code = hashlib.blake2b("\0".join([done.tag, *done.content]).encode("utf-8", "replace"), digest_size=8).digest()
            done.hash = int.from_bytes(code, "big", signed=True)
            path[-1].content.append(f"\1{done.hash}")
        closed.append(done)

    at = 0
    while token := _TOKEN.search(html, at):
        buffer.append(html[at : token.start()])
        at = token.end()
        ending, tag, attributes = token.groups()
        if not tag:
            continue
        tag = tag.lower()
        if ending:
            if open_tags.get(tag):
                while path[-1].tag != tag:
                    close()
                close()
            elif tag in PROSE or tag in CONTAINERS:
                end_block()
            continue
        if tag in RAW:
            end = _RAW_ENDS[tag].search(html, at)
            at = end.start() if end else len(html)
            continue
        if tag in EMPTY:
            buffer.append(" ")
            if tag == "hr":
                end_block()
            continue
        names = {w.lower() for value in _NAMES.findall(attributes) for w in _WORD.findall(value)} if attributes else set()
        above = path[-1]
        unwanted = tag in OUTSIDE or not names.isdisjoint(OUTSIDE_WORDS) or (not above.main and (tag == "header" or not names.isdisjoint(HEADER_WORDS)))
        if tag in ("html", "body", "main", "article"):
            unwanted = False  # such names then describe the page's layout
        if tag in PROSE or tag in CONTAINERS or unwanted:
            end_block()
            while path[-1].tag in ENDS.get(tag, {"p"}):
                close()
            above = path[-1]
            path.append(Element(tag, above.outside or unwanted, above.main or tag in ("main", "article") or "main" in names, len(blocks), []))
            open_tags[tag] = open_tags.get(tag, 0) + 1
    buffer.append(html[at:])
    while len(path) > 1:
        close()
    end_block()
    wanted = [not out for out in outside]
    if any(w and m for w, m in zip(wanted, main)):
        wanted = [w and m for w, m in zip(wanted, main)]
    return Page(blocks, wanted, closed)


def main_text(html: str, template: set[int]) -> str:
    """The kept blocks of a page outside the subtrees of the template, joined by blank lines."""
    page = read_page(html)
    change = [0] * (len(page.blocks) + 1)
    if template:
        for element in page.removable():
            if element.hash in template:
                change[element.first] += 1
                change[element.last] -= 1
    return "\n\n".join(b for b, kept, inside in zip(page.blocks, page.kept, accumulate(change)) if kept and not inside)


@F.arrow_udf(T.StructType([T.StructField("page", T.LongType()), T.StructField("subtrees", T.ArrayType(T.LongType()))]))
def _subtrees(pages: pa.Array) -> pa.Array:
    known, subtrees = [], []
    for html in pages:
        page = read_page(html.as_py() or "")
        longest = page.longest()
        text = page.blocks[longest] if longest >= 0 else ""
        known.append(int.from_bytes(hashlib.blake2b(text.encode("utf-8", "replace"), digest_size=8).digest(), "big", signed=True))
        subtrees.append(list({e.hash for e in page.removable()}))
    return pa.StructArray.from_arrays([pa.array(known, pa.int64()), pa.array(subtrees, pa.list_(pa.int64()))], ["page", "subtrees"])


@F.arrow_udf(T.StringType())
def _main_text(pages: pa.Array, templates: pa.Array) -> pa.Array:
    return pa.array([main_text(html.as_py() or "", set(t.as_py() or ())) for html, t in zip(pages, templates)], pa.string())


def extract_main_text(pages: DataFrame, key: str = "page_id", url: str = "url", html: str = "html", site_pages: int = SITE_PAGES) -> DataFrame:
    """The key, url and main ``text`` of every page; the text is empty where the html is null or has none.

    Blocks of text are trimmed, hold single spaces for white space, and stand in page order with an empty line between.
    Pages without a key or host lose no template, only what element and class names tell; pages of one key share the
    templates found for it.
    """
    prepare(pages.sparkSession)
    output_root(pages.sparkSession)
    rows = pages.select(F.col(key).alias("key"), F.col(url).alias("url"), F.col(html).alias("html"))
    host = F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]+)", 1))
    found = rows.where(F.col("key").isNotNull() & (host != "")).select("key", host.alias("host"), _subtrees("html").alias("found"))
    subtrees = found.select("key", "host", "found.page", F.explode("found.subtrees").alias("subtree")).checkpoint()
    on_pages = subtrees.select("host", "subtree", "page").distinct().groupBy("host", "subtree").count()
    recurring = on_pages.where(F.col("count") >= site_pages).select("host", "subtree")
    templates = subtrees.join(recurring, ["host", "subtree"]).groupBy("key").agg(F.collect_set("subtree").alias("template"))
    return rows.join(templates, "key", "left").select(F.col("key").alias(key), F.col("url").alias(url), _main_text("html", "template").alias("text"))
