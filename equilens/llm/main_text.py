"""The main text of web pages, with each site's own template removed.

Element subtrees are hashed and counted per host. What recurs on a quarter of a
host's different pages is its template and is deleted; so are boxes within
articles that recur on half of them, but no single paragraph there.
Elements that say themselves what they are (navigation, scripts, adverts,
comments...) go as well, on hosts with few pages too.
"""

from __future__ import annotations

import html
import re
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import shared_dir, work_dir
from .batches import add_columns, pieces

# Different pages of a host on which a subtree must recur to count as template, and their share of all its different pages.
LEAST_PAGES = 5
LEAST_SHARE = 0.25
# Within articles genuine paragraphs recur as well, so there only boxes count, from a larger share on.
LEAST_SHARE_INSIDE = 0.5
BOXES = frozenset("div section ul ol dl table figure".split())

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|textarea|title|iframe|svg)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<close>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?>[^\"'>]+|\"[^\"]*\"|'[^']*')*+)(?:>|\Z)"
    r"|<[!?/a-z][^>]*(?:>|\Z)",
    re.I | re.S,
)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)
_HIDDEN = re.compile(r"\s(?:hidden(?=[\s=]|$)|aria-hidden\s*=\s*[\"']?true|style\s*=\s*[\"'][^\"']*display\s*:\s*none)", re.I)

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split()
)
BOILERPLATE = frozenset("head nav header footer aside form button select menu dialog".split())
# Whole class names, ids and roles that mark what is no part of an article, with - for _.
MARKS = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies disqus"
    " footer gdpr header menu nav navbar navigation newsletter notice outbrain pagination popup promo promoted promotion recommended related reply replies"
    " search share sharing sidebar signup skip social sponsor sponsored subscribe taboola toolbar widget"
    " ad-banner ad-container ad-slot ad-unit ad-wrapper comment-body comment-content comment-form comment-list comment-respond"
    " comments-area comments-list comments-section cookie-banner cookie-bar cookie-consent cookie-notice disqus-thread entry-footer footer-links"
    " footer-menu footer-nav footer-widgets gdpr-banner google-ad header-menu header-nav main-menu main-nav main-navigation menu-main nav-bar nav-links"
    " nav-menu newsletter-form newsletter-signup page-footer post-navigation primary-menu primary-nav promo-box related-articles"
    " related-content related-links related-posts related-stories search-box search-form share-bar share-buttons share-links sharing-buttons"
    " site-footer site-header site-nav site-navigation skip-link skip-to-content social-buttons social-icons social-links social-media social-media-links"
    " social-share sponsored-content top-nav widget-area".split()
)
# Of these, the ones that articles after the page's own can lie in.
FURTHER = frozenset(m for m in MARKS if m.split("-")[0] in ("comment", "comments", "recommended", "related", "replies", "reply"))
CONTENT = frozenset(("article", "main"))
# Elements that end an open paragraph, and those it can lie in.
_SCOPES = frozenset("article main section div td th li blockquote body".split())
_SAME = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th"), "option": ("option",)}


@dataclass(slots=True)
class Element:
    tag: str
    parent: int
    start: int
    end: int
    junk: bool
    content: bool
    hidden: bool


def parse(page: str) -> tuple[list[Element], list[tuple[int, int, int, int]]]:
    """The elements of a page, and its text as (element, start, end, block).

    Text in different blocks is apart on the page; a line break is an empty
    piece of text. Markup left open, or cut off by the end of the page, is
    closed there.
    """
    elements = [Element("", -1, 0, len(page), False, False, False)]
    texts: list[tuple[int, int, int, int]] = []
    stack, at, block = [0], 0, 0
    marked: dict[int, set[str]] = {}  # elements whose names mark them
    articles: set[int] = set()  # the page's own articles and all that is around them

    def close(depth: int, end: int) -> None:
        while len(stack) > depth:
            elements[stack.pop()].end = end

    for m in _MARKUP.finditer(page):
        if m.start() > at:
            texts.append((stack[-1], at, m.start(), block))
        at = m.end()
        tag = (m["tag"] or "").lower()
        if not tag:
            continue
        if tag not in INLINE:
            block += 1
        if m["close"]:
            depth = next((i for i in range(len(stack) - 1, 0, -1) if elements[stack[i]].tag == tag), 0)
            if depth:
                close(depth, m.end())
            continue
        if tag == "br":
            texts.append((stack[-1], m.start(), m.start(), block))
        if tag in VOID:
            continue
        ended = _SAME.get(tag, ()) if tag in _SAME else ("p",) if tag not in INLINE else ()
        for i in range(len(stack) - 1, 0, -1):
            open_tag = elements[stack[i]].tag
            if open_tag in ended:
                close(i, m.start())
                break
            if open_tag in _SCOPES or open_tag in ("ul", "ol", "table"):
                break
        attributes = m["attributes"]
        names = {w for n in _NAMES.findall(attributes) for w in n.lower().strip("\"'").replace("_", "-").split()} if attributes else set()
        within = elements[stack[-1]]
        content = tag in CONTENT or tag in _SCOPES and not names.isdisjoint(("main", "main-content"))
        # An article has a header and a title of its own.
        hidden = bool(attributes and _HIDDEN.search(attributes))
        junk = hidden or (tag in BOILERPLATE and not (tag == "header" and within.content))
        elements.append(Element(tag, stack[-1], m.start(), len(page), junk, content or within.content, hidden))
        stack.append(len(elements) - 1)
        if tag != "body" and (marks := names & MARKS):
            marked[stack[-1]] = marks
        # Comments and teasers can be articles too, but only after the page's own.
        if tag in CONTENT and not (articles and any(i in marked and marked[i] & FURTHER for i in stack if i not in articles)):
            articles.update(stack)
    if at < len(page):
        texts.append((stack[-1], at, len(page), block))
    # Some sites wrap whole pages in a form.
    forms = [i for i, e in enumerate(elements) if e.tag == "form"]
    if forms:
        written = [(a, len(page[a:b].strip())) for _, a, b, _ in texts]
        half = sum(n for _, n in written) / 2
        for i in forms:
            e = elements[i]
            around = i in articles if articles else sum(n for a, n in written if e.start <= a < e.end) > half
            e.junk = e.junk and (not around or e.hidden)
    # Names tell nothing against an article: they can be its topics, or the layout around it.
    for i, e in enumerate(elements):
        e.junk = e.junk or i in marked and i not in articles or i > 0 and elements[e.parent].junk
    return elements, texts


def digest(text: str) -> int:
    return int.from_bytes(blake2b(text.encode("utf-8", "surrogatepass"), digest_size=8).digest(), "little", signed=True)


def subtrees(page: str, elements: list[Element]) -> list[tuple[int, int]]:
    """Each countable subtree's place among ``elements`` and its hash, which is odd within an article.

    Articles, elements with one in them and inline elements are never template;
    within an article, only boxes can be.
    """
    around = {0}
    for i, e in enumerate(elements):
        if e.content and not elements[e.parent].content:
            at = i
            while at >= 0 and at not in around:
                around.add(at)
                at = elements[at].parent
    counted = (i for i, e in enumerate(elements) if i not in around and (e.tag in BOXES if e.content else e.tag not in INLINE and e.tag not in ("html", "body", "head")))
    return [(i, digest(page[elements[i].start : elements[i].end]) & ~1 | elements[i].content) for i in counted]


def _in_paragraph(elements: list[Element], i: int) -> bool:
    """Whether text lies in a paragraph outside all articles."""
    while i and elements[i].tag in INLINE:
        i = elements[i].parent
    return elements[i].tag == "p" and not elements[i].content


def extract(page: str | None, template: set[int]) -> str:
    """The page's main text: one line for each block, white space within it as one blank."""
    page = page or ""
    elements, texts = parse(page)
    gone = {i for i, h in subtrees(page, elements) if h in template} if template else set()
    for i, e in enumerate(elements):
        if e.junk or e.parent in gone:
            gone.add(i)
    left = [(i, len(page[a:b].strip())) for i, a, b, _ in texts if i not in gone]
    articles: dict[int, int] = {}
    for i, n in left:
        if elements[i].content and n:
            while elements[elements[i].parent].content:
                i = elements[i].parent
            articles[i] = articles.get(i, 0) + n
    # Short articles beside a longer text are teasers.
    teasers = len(articles) > 1 and sum(n for i, n in left if _in_paragraph(elements, i)) > max(articles.values())
    lines: dict[int, list[str]] = {}
    for i, a, b, block in texts:
        if i not in gone and (elements[i].content != teasers or not articles):
            lines.setdefault(block, []).append(page[a:b] or " ")
    found = (" ".join(html.unescape("".join(parts)).split()) for parts in lines.values())
    return "\n".join(line for line in found if line)


def host(url: str) -> Column:
    """The host in a url column, in lower case; empty if there is none."""
    return F.lower(F.coalesce(F.regexp_extract(url, r"^(?:[A-Za-z][\w+.-]*:)?//([^/?#]*)", 1), F.lit("")))


def site_templates(pages: DataFrame, least_pages: int = LEAST_PAGES) -> DataFrame:
    """Per host, the hashes of the subtrees that recur on ``least_pages`` pages with different articles, and on a share of all such pages.

    By that share, a host has at most four times as many of them as a page has
    subtrees, however many pages there are.
    Copies of one page count once, so that what they share is no template. The
    share keeps passages that a large site merely repeats now and then.
    """
    shared_dir(pages.sparkSession)

    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "html"):
            rows = set()
            for name, page in zip(piece.column("host").to_pylist(), piece.column("html").to_pylist(), strict=True):
                elements, texts = parse(page or "")
                found = {h for _, h in subtrees(page or "", elements)}
                own = [(elements[i].content, page[a:b]) for i, a, b, _ in texts if not elements[i].junk]
                # Without an article, the whole text tells one page from another.
                article = digest("".join([t for content, t in own if content] or [t for _, t in own]))
                # The row without a subtree counts the page itself.
                rows |= {(name, h, article) for h in (None, *found)}
            columns = list(zip(*rows, strict=True))
            yield pa.RecordBatch.from_arrays([pa.array(columns[0], pa.string()), pa.array(columns[1], pa.int64()), pa.array(columns[2], pa.int64())], names=["host", "subtree", "article"])

    seen = pages.select(host("url").alias("host"), "html").mapInArrow(hashes, "host string, subtree long, article long").distinct()
    counts = seen.groupBy("host", "subtree").count().where(F.col("count") >= least_pages).checkpoint()
    sites = counts.where("subtree is null").select("host", F.col("count").alias("pages"))
    share = F.when(F.col("subtree") % 2 == 0, LEAST_SHARE).otherwise(LEAST_SHARE_INSIDE)
    recurring = counts.where("subtree is not null").join(sites, "host").where(F.col("count") >= share * F.col("pages"))
    return recurring.groupBy("host").agg(F.collect_set("subtree").alias("template"))


def main_text(pages: DataFrame, least_pages: int = LEAST_PAGES) -> DataFrame:
    """Add ``text`` and ``n_chars`` to rows with url and html.

    A null or empty page, or one without main text, has an empty text. Pages
    without a host in their url are one site.
    """
    spark = pages.sparkSession
    # Stored, so that Spark knows the size and broadcasts the templates only if they are small.
    path = f"{work_dir(spark)}/site-templates-{uuid.uuid4().hex}"
    site_templates(pages, least_pages).write.parquet(path)
    templates = spark.read.schema("host string, template array<long>").parquet(path).withColumnsRenamed({"host": "_site", "template": "_template"})

    def read(piece: pa.RecordBatch) -> list[pa.Array]:
        known = [set(t or ()) for t in piece.column("_template").to_pylist()]
        texts = [extract(p, t) for p, t in zip(piece.column("html").to_pylist(), known, strict=True)]
        return [pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())]

    joined = pages.withColumn("_host", host("url")).join(templates, F.col("_host") == F.col("_site"), "left")
    return add_columns(joined, "text string, n_chars long", read, text="html").drop("_host", "_site", "_template")
