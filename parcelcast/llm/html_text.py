"""Main text of web pages: drop page furniture and what a site's template repeats, keep the article."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelcast.llm.distributed import broadcast_if_small, cut_lineage
from parcelcast.llm.url_filter import url_host, url_path
from parcelcast.sources.tables import read_parquet_table

MIN_PAGES = 5
MIN_SHARE = 0.2
# A structure that comes back with other text is furniture only if it holds at most this share of its pages' text.
MAX_TEXT_SHARE = 0.2
# Hashes of all templates together that are sent to every task, 8 bytes each.
BROADCAST_HASHES = 4_000_000

OPENING = re.compile(r"<!--|<[!?]|<(/?)([a-zA-Z][^\s/>]*)")
TAG_PART = re.compile(r"[>\"']")
NAMES = re.compile(r"""\b(?:class|id)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
WORDS = re.compile(r"[a-z]+")
NUMBERS = re.compile(r"\d+")
# Elements whose content is not markup, up to their own end tag.
RAW = {"script", "style", "textarea", "title", "iframe", "noembed", "noframes", "xmp"}
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
# Elements that by their meaning in HTML never hold article text.
FURNITURE = RAW | set("head nav footer aside form button select dialog menu noscript template svg object".split())
INLINE = set("""
    a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small
    span strike strong sub sup time tt u var wbr
""".split())
PLAIN = set("p h1 h2 h3 h4 h5 h6 li ul ol dl dt dd blockquote pre table tbody thead tr td th figure figcaption".split())
# Start tags that end an open paragraph, and elements that end an open one of their own kind.
ENDS_PARAGRAPH = set("""
    address article aside blockquote details div dl fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr
    main menu nav ol p pre section table ul
""".split())
SIBLINGS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
            "th": {"td", "th"}, "option": {"option"}}


def mix(key: int, more: bytes) -> int:
    return xxhash.xxh3_64_intdigest(more, seed=key)


def tags(html: str) -> Iterator[tuple[int, int, str, str, str]]:
    """Start, end, ``/`` or nothing, name and attributes of each tag; comments and declarations have no name.

    A ``>`` in quotes doesn't end a tag. Where a quote never closes, quotes count for nothing from there on. Each
    character is looked at a few times at most, however broken the page is.
    """
    place, last, quotes = 0, html.rfind(">"), True
    while (found := OPENING.search(html, place)) and found.start() < last:
        start = end = found.end()
        if found[0] == "<!--":
            place = html.find("-->", start) + 3
            yield found.start(), place if place > 2 else len(html), "", "", ""
            if place <= 2:
                return
            continue
        while quotes and (part := TAG_PART.search(html, end)) and part[0] != ">":
            end = html.find(part[0], part.end()) + 1
            quotes = end > 0
        if not quotes or part is None:
            quotes, end = False, start
        end = html.find(">", end) + 1
        if not end:
            return
        place = end
        yield found.start(), end, found[1] or "", (found[2] or "").lower(), html[start:end - 1]


class Element:
    """One open element: what it is, and running hashes of its subtree with its text and of the structure alone."""

    __slots__ = ("name", "furniture", "article", "plain", "content", "shape", "child", "first", "chars", "linked")

    def __init__(self, name: str, attributes: str, parent: Element | None, first: int, chars: int, linked: int):
        words = sorted({w for found in NAMES.findall(attributes) for w in WORDS.findall("".join(found).lower())}) if attributes else []
        inside = parent is not None and parent.article
        self.name = name
        self.article = inside or name in ("article", "main")
        self.furniture = name in FURNITURE or (name == "header" and not inside)
        self.plain = name in INLINE or (name in PLAIN and not words)
        self.content = self.shape = mix(0, f"{name} {' '.join(words)}".encode())
        self.child = None
        self.first, self.chars, self.linked = first, chars, linked


class Page:
    """The text blocks of a page in order, and its subtrees.

    A block is ``(text, in an article, in furniture)``. A subtree is ``(hash, first block, end block, text share)``.
    Two kinds of hashes are taken: of structure and text with digits masked, and of the structure alone. The second is
    left to menus, which are mostly links, and to parts outside the article; equal neighbours count once in it, so that
    menus of any length are alike. Plain blocks of an article (paragraphs, headings, lists without a class or id) are
    no subtrees, since articles may quote the same passage.
    """

    def __init__(self, html: str):
        self.blocks: list[tuple[str, bool, bool]] = []
        self.subtrees: list[tuple[int, int, int, float]] = []
        self.stack: list[Element] = []
        self.open: Counter[str] = Counter()
        self.text: list[str] = []
        self.hidden = self.chars = self.linked = 0
        self._read(html)
        self.subtrees = [(key, first, end, share / max(self.chars, 1)) for key, first, end, share in self.subtrees]

    def _end_block(self) -> None:
        joined = " ".join(unescape("".join(self.text)).split())
        self.text.clear()
        if joined:
            self.blocks.append((joined, bool(self.stack) and self.stack[-1].article, self.hidden > 0))
            if self.stack:
                self.stack[-1].content = mix(self.stack[-1].content, NUMBERS.sub("0", joined).encode("utf-8", "replace"))

    def _close(self, depth: int) -> None:
        while len(self.stack) > depth:
            if self.stack[-1].name not in INLINE:
                self._end_block()
            element = self.stack.pop()
            self.hidden -= element.furniture
            self.open[element.name] -= 1
            if self.stack:
                parent = self.stack[-1]
                parent.content = mix(parent.content, element.content.to_bytes(8, "little"))
                if element.shape != parent.child:
                    parent.child, parent.shape = element.shape, mix(parent.shape, element.shape.to_bytes(8, "little"))
            if len(self.blocks) == element.first or element.article and element.plain or element.name in ("html", "body", "article", "main"):
                continue
            chars, linked = self.chars - element.chars, self.linked - element.linked
            self.subtrees.append((element.content >> 1, element.first, len(self.blocks), 0))
            if element.name not in INLINE and 2 * linked >= chars:
                self.subtrees.append((~element.shape >> 1 & (1 << 63) - 1, element.first, len(self.blocks), 0))
            elif not element.article and element.name not in PLAIN and element.name not in INLINE:
                self.subtrees.append((~element.shape >> 1 & (1 << 63) - 1, element.first, len(self.blocks), chars))

    def _add(self, text: str) -> None:
        self.text.append(text)
        size = len(text.strip())
        self.chars += size
        self.linked += size if self.open["a"] else 0

    def _read(self, html: str) -> None:
        place = 0
        for start, end, closing, name, attributes in tags(html):
            if start < place:  # Inside a script or another element without markup.
                continue
            self._add(html[place:start])
            place = end
            if closing:
                if self.open[name]:
                    self._close(next(i for i in range(len(self.stack) - 1, -1, -1) if self.stack[i].name == name))
            elif name == "br":
                self.text.append(" ")
            elif name in VOID:
                if name not in INLINE:
                    self._end_block()
            elif name in RAW:
                found = re.compile(rf"</{name}\b[^>]*>", re.I).search(html, place)
                place = found.end() if found else len(html)
            elif name:
                self._open(name, attributes)
        self._add(html[place:])
        self._close(0)
        self._end_block()

    def _open(self, name: str, attributes: str) -> None:
        ended = SIBLINGS.get(name, {"p"} if name in ENDS_PARAGRAPH else set())
        if any(self.open[e] for e in ended):
            for i in range(len(self.stack) - 1, -1, -1):
                if self.stack[i].name in ended:
                    self._close(i)
                    break
                if self.stack[i].name not in INLINE and self.stack[i].name != "p":
                    break
        if name not in INLINE:
            self._end_block()
        element = Element(name, attributes, self.stack[-1] if self.stack else None, len(self.blocks), self.chars, self.linked)
        self.stack.append(element)
        self.open[name] += 1
        self.hidden += element.furniture


def main_text(html: str | None, template: set[int]) -> str:
    """Blocks of the article, or of the whole page if it has none, without furniture and subtrees of the template."""
    page = Page(html or "")
    repeated = {i for key, first, end, _ in page.subtrees if key in template for i in range(first, end)}
    in_article = any(inside for _, inside, hidden in page.blocks if not hidden)
    return "\n".join(text for i, (text, inside, hidden) in enumerate(page.blocks)
                     if inside >= in_article and not hidden and i not in repeated)


def url_section(url: Column) -> Column:
    """The host and the first folder of the path, such as ``example.com/en/``."""
    folder = F.regexp_extract(url_path(url), r"(?s)^/[^/]*/", 0)
    return F.concat(url_host(url), F.when(folder == "", "/").otherwise(folder))


def page_content(html: str | None) -> list[tuple[int, float]]:
    """A hash of the text of a page, then those of its different subtrees with their largest share of its text."""
    page = Page(html or "")
    text = "\n".join(block for block, _, _ in page.blocks).encode("utf-8", "replace")
    shares: dict[int, float] = {}
    for key, _, _, share in page.subtrees:
        shares[key] = max(share, shares.get(key, 0.0))
    return [(mix(0, text) >> 1, 0.0), *sorted(shares.items())]


def site_templates(pages: DataFrame, url: str, html: str, min_pages: int, min_share: float) -> DataFrame:
    """``_part``, ``_hash`` of the subtrees on at least ``min_pages`` and ``min_share`` of the pages of a host or section.

    ``_part`` is the host or the section. Pages of equal content count once in each.
    """

    @F.pandas_udf("array<struct<key: long, share: double>>")
    def content_of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for pages_html in batches:
            yield pages_html.map(page_content)

    contents = (
        pages.select(F.array(url_host(F.col(url)), url_section(F.col(url))).alias("_parts"), content_of(F.col(html)).alias("_content"))
        .select(F.explode("_parts").alias("_part"), "_content").dropDuplicates(["_part", "_content"])
    )
    # The page itself counts as subtree -1, which gives the number of pages of the host or section.
    page = F.array(F.struct(F.lit(-1).cast("long").alias("key"), F.lit(0.0).alias("share")))
    found = F.concat(page, F.slice("_content", F.lit(2), F.size("_content")))
    counts = cut_lineage(
        contents.select("_part", F.inline(found)).groupBy("_part", F.col("key").alias("_hash"))
        .agg(F.count("*").alias("count"), F.avg("share").alias("share"))
        .where((F.col("count") >= min_pages) & (F.col("share") <= MAX_TEXT_SHARE)))
    sizes = counts.where(F.col("_hash") == -1).select(F.col("_part").alias("_of"), F.col("count").alias("_pages"))
    return (
        counts.where(F.col("_hash") != -1).join(broadcast_if_small(sizes), F.col("_part") == F.col("_of"))
        .where(F.col("count") >= min_share * F.col("_pages")).select("_part", "_hash")
    )


def extract_text(pages: DataFrame, url: str = "url", html: str = "html", min_pages: int = MIN_PAGES,
                 min_share: float = MIN_SHARE) -> DataFrame:
    """All rows and columns plus ``text``, the main text of each page, one line for each block.

    A first pass hashes the element subtrees of every page and Spark counts them for each host and
    for each section, the first folder of the path. The second drops subtrees found on many pages of
    the host or section, and elements that HTML itself sets apart, such as ``nav`` and ``footer``. What a class or
    id is called decides nothing. White space inside a block becomes one space and character references are decoded.

    Null, empty or textless pages give an empty text. Pages without a host share one. Copies of a
    page count once, so that they do not make its article a template. Broken markup is read as far
    as it goes. An input column ``text`` is replaced.
    """
    found = cut_lineage(site_templates(pages, url, html, min_pages, min_share))
    templates = found.groupBy("_part").agg(F.sort_array(F.collect_list("_hash")).alias("_template"))
    if found.limit(BROADCAST_HASHES + 1).count() <= BROADCAST_HASHES:
        templates = F.broadcast(templates)
    of_host = templates.where(~F.col("_part").contains("/")).toDF("_host", "_host_template")
    of_section = templates.where(F.col("_part").contains("/")).toDF("_section", "_section_template")

    @F.pandas_udf("string")
    def text_of(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for columns in batches:
            yield pd.Series([main_text(page, {key for known in templates if known is not None for key in known})
                             for page, *templates in zip(*columns)], dtype=object)

    # The input columns travel as one, so that none of them can clash with a name used here.
    rows = pages.select(F.struct(*[F.col(f"`{c}`") for c in pages.columns if c != "text"]).alias("_row"), F.col(html).alias("_html"),
                        url_host(F.col(url)).alias("_at_host"), url_section(F.col(url)).alias("_at_section"))
    return (
        rows.join(of_host, F.col("_at_host") == F.col("_host"), "left")
        .join(of_section, F.col("_at_section") == F.col("_section"), "left")
        .select("_row.*", text_of("_html", "_host_template", "_section_template").alias("text"))
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    extracted = extract_text(read_parquet_table(spark, folder, "pages"))
    return extracted.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
