"""Main text of web pages.

A page is cut into blocks of text. Elements whose kind never holds the article
(menus, headers, footers, asides, forms, scripts and so on, by tag, role or class)
are left out, and so is everything outside the article where a page marks one.

What no name gives away is found by counting: a hash is taken of each block
element's content, and for each host, and each section of it (the first part of the
path), the number of pages with different articles that contain it. A subtree found on
more than half of these pages, and on MIN_PAGES at least, belongs to the template of the
site or section and is deleted from all its pages. Pages with the same article count once, so copies of an article never
turn it into a template.

Null or empty html, and html without text, gives an empty text.
"""

from __future__ import annotations

import re
from html import unescape

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordino.llm.common import save

MIN_PAGES = 10
TEMPLATE_SHARE = 0.5

#: Elements whose content is not text, up to their end tag.
RAW = {"script", "style", "textarea", "title", "noscript", "iframe", "template", "xmp", "noembed", "noframes"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
NOT_ARTICLE = {"nav", "footer", "aside", "form", "button", "select", "dialog", "menu", "svg", "canvas", "object", "head", "datalist", "label"}
INLINE = {
    "a", "abbr", "acronym", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd",
    "mark", "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr",
}
#: Start tags that end an open element of these kinds, which needs no end tag.
CLOSES = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
    "option": {"option"}, "tbody": {"thead", "tbody", "tr", "td", "th"},
}
NOT_ARTICLE_ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "form", "dialog", "alert", "menu", "menubar"}
#: Words of a class or id that mark what surrounds an article, and words that only place or size it.
NOT_ARTICLE_WORD = (
    r"(?:ads?|advert\w*|banner|promo\w*|sponsor\w*|nav\w*|menu|breadcrumbs?|sidebar|side|widget|footer|foot|masthead|cookies?|consent|notice|gdpr|"
    r"popup|modal|newsletter|subscribe|signup|login|share|sharing|social|related|recommended|comments?|replies|disqus|pagination|pager|skip|toolbar|hidden)")
PLACE_WORD = (r"(?:site|page|main|global|primary|secondary|top|bottom|left|right|inner|outer|box|bar|block|area|section|container|wrapper|wrap|"
              r"list|items?|links?|buttons?|posts?|form|\d+)")
#: A whole class or id made of such words alone: "cookie-notice" and "site-footer", not "has-sidebar" or "social-science".
NOT_ARTICLE_NAME = re.compile(rf"(?:^|\s)(?:{PLACE_WORD}[_-]+)*{NOT_ARTICLE_WORD}(?:[_-]+(?:{NOT_ARTICLE_WORD}|{PLACE_WORD}))*(?=\s|$)", re.I)

#: Comments, tags and declarations. The attributes are read once: no way back, however many quotation marks stay open.
PART = re.compile(r"<!--.*?(?:-->|$)|<(/?)([a-zA-Z][^\s/>]*)((?>\"[^\"]*\"|'[^']*'|[^>\"']|[\"'])*+)>|<[!?][^>]*>", re.S)
ATTRIBUTE = re.compile(r"([^\s=\"'/>]+)(?:\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+))?")
UNFINISHED = re.compile(r"<[a-zA-Z/!?][^>]*$")
SPACES = re.compile(r"\s+")


def beside_article(tag: str, attributes: str) -> bool:
    """Whether an element holds something other than article text."""
    if tag in NOT_ARTICLE:
        return True
    for name, value in ATTRIBUTE.findall(attributes):
        name, value = name.lower(), value.strip("\"'")
        if name == "role" and value.lower() in NOT_ARTICLE_ROLES or name in ("class", "id") and NOT_ARTICLE_NAME.search(value):
            return True
        if name == "hidden" or name == "aria-hidden" and value.lower() == "true":
            return True
    return False


class _Element:
    __slots__ = ("tag", "beside", "article", "inline", "skip", "hash", "chars")

    def __init__(self, tag: str, beside: bool, article: bool, skip: bool = False):
        self.tag, self.beside, self.article, self.skip, self.inline = tag, beside, article, skip, tag in INLINE
        self.hash, self.chars = None, 0


_Block = tuple[str, list[_Element]]


def _main_blocks(blocks: list[_Block]) -> list[_Block]:
    """The article's blocks. Names can mislead, so an element that they mark stays if it holds an
    article with more text than the rest of the page, or if nothing else has text and it holds most."""

    def kept(misnamed: set[_Element]) -> list[_Block]:
        allowed = [b for b in blocks if not any(e.beside and e not in misnamed for e in b[1])]
        return [b for b in allowed if any(e.article for e in b[1])] or allowed

    found = kept(set())
    if any(e.article for _, inside in found[:1] for e in inside):
        return found
    around = {e for _, inside in blocks for i, e in enumerate(inside) if e.beside and any(x.article for x in inside[i:])}
    if around:
        with_articles = kept(around)
        if sum(len(t) for t, _ in with_articles) > sum(len(t) for t, _ in found):
            return with_articles
    if not found:
        total = sum(len(t) for t, _ in blocks)
        found = kept({e for _, inside in blocks for e in inside if 2 * e.chars > total})
    return found


def read_blocks(html: str | None) -> list[tuple[str, list[int]]]:
    """The page's text blocks in order, each with the hashes of the elements that hold it,
    without what stands beside the article."""
    if not html:
        return []
    blocks: list[_Block] = []
    words: list[str] = []
    stack = [_Element("", False, False)]

    def end_block() -> None:
        text = SPACES.sub(" ", "".join(words)).strip()
        words.clear()
        if text:
            inside = [e for e in stack if not e.inline]
            for element in inside:
                element.chars += len(text)
            blocks.append((text, inside))

    at = 0
    while at < len(html):
        part = PART.search(html, at)
        text = html[at : part.start()] if part else UNFINISHED.sub("", html[at:])
        if text and not stack[-1].skip:
            words.append(unescape(text))
        if not part:
            break
        at = part.end()
        ending, tag, attributes = part[1], (part[2] or "").lower(), part[3] or ""
        if not tag:
            continue
        if tag in RAW and not ending:
            end = re.compile(rf"</{tag}\s*>", re.I).search(html, at)
            at = end.end() if end else len(html)
            continue
        if tag == "br":
            words.append(" ")
            continue
        if tag in VOID:
            continue
        if tag not in INLINE:
            end_block()
            while stack[-1].inline:  # an inline element left open ends with its block
                stack.pop()
        if ending:
            if any(e.tag == tag for e in stack[1:]):
                while stack.pop().tag != tag:
                    pass
            continue
        ends = CLOSES.get(tag, ())
        if tag not in INLINE and stack[-1].tag == "p":
            stack.pop()
        while stack[-1].tag in ends:
            stack.pop()
        is_article = tag in ("article", "main")
        header = tag == "header" and not any(e.article for e in stack)
        beside = header or not is_article and tag != "body" and tag != "html" and beside_article(tag, attributes)
        if attributes.rstrip().endswith("/") and tag not in INLINE and tag not in ("p", "div"):
            continue
        stack.append(_Element(tag, beside, is_article, skip=tag in INLINE and (beside or stack[-1].skip)))
    end_block()
    kept = _main_blocks(blocks)
    for text, inside in kept:
        for element in inside:
            element.hash = element.hash or xxhash.xxh64(element.tag)
            element.hash.update(b"\0" + text.encode("utf-8", "replace"))
    return [(text, [e.hash.intdigest() - (1 << 63) for e in inside if e.tag]) for text, inside in kept]


_PAGE = pa.struct([("article", pa.int64()), ("blocks", pa.list_(pa.struct([("text", pa.string()), ("subtrees", pa.list_(pa.int64()))])))])
PAGE = "struct<article:long,blocks:array<struct<text:string,subtrees:array<long>>>>"


def _pages(html: pa.Array) -> pa.Array:
    rows = []
    for page in html:
        blocks = read_blocks(page.as_py())
        article = xxhash.xxh64("\n".join(t for t, _ in blocks).encode("utf-8", "replace")).intdigest() - (1 << 63)
        rows.append({"article": article, "blocks": [{"text": t, "subtrees": h} for t, h in blocks]})
    return pa.array(rows, _PAGE)


def site_templates(pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Hashes of the template of each host (``site``, ``template``) and of each of its sections
    (``site``, ``section``, ``section_template``). As each is on more than half of the pages
    counted, a list holds at most twice as many as one page has elements."""
    subtrees = F.array_distinct(F.flatten(F.col("page.blocks.subtrees")))
    each = pages.select("site", "section", "page.article", F.explode(subtrees).alias("subtree")).distinct()
    found = save(each.groupBy("site", "section", "subtree").agg(F.count("*").alias("n")), "subtree-counts")
    articles = save(pages.select("site", "section", "page.article").distinct().groupBy("site", "section").agg(F.count("*").alias("articles")), "article-counts")

    def template(keys: list[str], name: str) -> DataFrame:
        common = found.groupBy(*keys, "subtree").agg(F.sum("n").alias("n")).where(F.col("n") >= MIN_PAGES)
        totals = articles.groupBy(*keys).agg(F.sum("articles").alias("articles"))
        return common.join(totals, keys).where(F.col("n") > TEMPLATE_SHARE * F.col("articles")).groupBy(*keys).agg(F.collect_list("subtree").alias(name))

    return template(["site"], "template"), template(["site", "section"], "section_template")


def extract_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text) for pages with ``page_id``, ``url`` and ``html``."""
    address = F.coalesce("url", F.lit(""))
    host = F.lower(F.regexp_extract(address, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1))
    section = F.regexp_extract(address, r"^[^/?#]*//[^/?#]*/([^/?#]+)/", 1)
    parse = F.arrow_udf(_pages, PAGE)
    read = save(pages.select("page_id", "url", host.alias("site"), section.alias("section"), parse(F.col("html").cast("string")).alias("page")), "page-blocks")
    of_site, of_section = (save(t, "site-templates") for t in site_templates(read))  # small and of known size before the join is planned
    template = F.concat(*(F.coalesce(c, F.array().cast("array<long>")) for c in ("template", "section_template")))
    kept = F.filter("page.blocks", lambda b: ~F.arrays_overlap(b["subtrees"], template))
    return read.join(of_site, "site", "left").join(of_section, ["site", "section"], "left").select(
        "page_id", "url", F.array_join(F.transform(kept, lambda b: b["text"]), "\n").alias("text"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page, and its length in characters."""
    pages = spark.read.parquet(f"{folder.rstrip('/')}/pages.parquet")
    return extract_text(pages).withColumn("n_chars", F.length("text").cast("long"))
