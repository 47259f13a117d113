"""Main text of web pages.

A small tree walk finds a page's text blocks and the elements around them.
Menus, footers, forms and the like go by their tag, class or id. What a site
repeats without saying so is found by counting: every container element is
hashed with all it holds, the hashes are counted for each host, and containers
that recur on several of the host's pages are deleted as site template. One that
holds most of what is left of a page is its article, of which the host has copies.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tryline.llm.urls import with_host_and_path

#: A container on at least this many pages of a host is template, however large the host.
TEMPLATE_PAGES = 5
#: A container with more than this share of a page's remaining text is its article.
ARTICLE_SHARE = 0.75

TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*)>|<[!?][^>]*>|</?[a-zA-Z][^<>]*\Z|[^<]+|<""", re.S)
NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
RAW = {"script", "style", "textarea", "title"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
#: Elements whose text is never part of the article.
DROPPED = {"aside", "button", "dialog", "footer", "form", "head", "iframe", "menu", "nav", "noscript", "object", "script", "select", "style", "svg", "template", "textarea", "title"}
#: Words in a class, id or role that mark such an element.
DROPPED_NAMES = {
    "ad", "ads", "advert", "advertisement", "adverts", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "consent", "cookie", "cookies", "disqus", "footer",
    "gdpr", "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice", "notices", "popup", "promo", "related", "replies", "share", "sidebar", "social", "sponsored", "subscribe", "widget",
}
#: Containers that can be site template; single paragraphs can be outside an article only.
CONTAINERS = {"center", "details", "div", "dl", "fieldset", "figure", "header", "ol", "section", "table", "ul"}
#: An open element that a start tag of the key ends.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}


def _marked(attributes: str) -> bool:
    """Whether a class, id or role says that an element is not the article. A
    name of several words (``cookie-notice``) has to consist of such words:
    ``has-sidebar`` and ``social-history`` can hold the article."""
    names = (name for m in NAMED.finditer(attributes) for name in (m[1] or m[2] or m[3] or "").lower().split())
    return any(DROPPED_NAMES.issuperset(filter(None, re.split("[_-]+", name))) and name.strip("_-") for name in names)


class _Element:
    __slots__ = ("tag", "start", "dropped", "article", "blocks")

    def __init__(self, tag: str, start: int, dropped: bool, article: bool, blocks: int) -> None:
        self.tag, self.start, self.dropped, self.article, self.blocks = tag, start, dropped, article, blocks


def text_blocks(page: str) -> list[tuple[str, list[int]]]:
    """Text blocks in page order, each with the hashes of the containers around it."""
    blocks: list[tuple[str, list[int], bool]] = []
    open_ = [_Element("", 0, False, False, 0)]
    text: list[str] = []
    skip_to = 0

    def flush() -> None:
        body = " ".join(html.unescape("".join(text)).split())
        text.clear()
        if body:
            blocks.append((body, [], open_[-1].article))

    def close(count: int, end: int) -> None:
        for _ in range(count):
            own = open_.pop()
            if own.tag not in INLINE and len(blocks) > own.blocks and (own.tag in CONTAINERS or not own.article and own.tag not in ("html", "body")):
                digest = xxhash.xxh64_intdigest(page[own.start : end].strip()) - 2**63
                for block in blocks[own.blocks :]:
                    block[1].append(digest)

    for token in TOKEN.finditer(page):
        if token.start() < skip_to:
            continue
        ending, tag, attributes = token.groups()
        if tag is None:
            if page[token.start()] != "<" or token.end() - token.start() == 1:
                if not open_[-1].dropped:
                    text.append(token.group())
            continue
        tag = tag.lower()
        if tag == "br":
            text.append(" ")
        if tag not in INLINE:
            flush()
        if ending:
            depth = next((k for k in range(len(open_) - 1, 0, -1) if open_[k].tag == tag), 0)
            if depth:
                if tag not in INLINE or depth == len(open_) - 1:
                    close(len(open_) - depth, token.end())
        elif tag not in VOID and not attributes.endswith("/"):
            if tag not in INLINE:  # a new block ends an open paragraph or item
                stop = ENDS.get(tag, set()) | {"p"}
                depth = len(open_) - 1
                while depth and (open_[depth].tag in INLINE or open_[depth].tag in stop):
                    depth -= 1
                close(len(open_) - 1 - depth, token.start())
            parent = open_[-1]
            dropped = parent.dropped or tag in DROPPED or _marked(attributes) and tag not in ("html", "body", "article", "main") or tag == "header" and not parent.article
            open_.append(_Element(tag, token.start(), dropped, parent.article or tag in ("article", "main"), len(blocks)))
            if tag in RAW:
                end = re.compile(f"</{tag}", re.I).search(page, token.end())
                skip_to = end.start() if end else len(page)
    flush()
    close(len(open_) - 1, len(page))
    # What stands outside an article is not main text, unless it is the longer
    # part: then the article elements are teasers beside it.
    inside = sum(len(body) if article else -len(body) for body, _, article in blocks) > 0
    return [(body, around) for body, around, article in blocks if article or not inside]


def without_templates(blocks: list[tuple[str, list[int]]], often: dict[int, int]) -> list[str]:
    """The text blocks outside site templates. ``often``: on how many pages of
    the host each recurring container is.

    The most frequent containers go first, then the smallest, and none that
    holds most of the text left by then. A container that recurs only as part
    of a larger one shares its fate.
    """
    held: dict[int, set[int]] = {}
    for k, (_, around) in enumerate(blocks):
        outermost = {often[c]: c for c in around if c in often}  # from the inside out
        for container in outermost.values():
            held.setdefault(container, set()).add(k)
    left = dict(enumerate(len(body) for body, _ in blocks))
    total = sum(left.values())
    for container in sorted(held, key=lambda c: (-often[c], sum(len(blocks[k][0]) for k in held[c]), c)):
        own = [k for k in held[container] if k in left]
        size = sum(left[k] for k in own)
        if size <= ARTICLE_SHARE * total:
            total -= size
            for k in own:
                del left[k]
    return [blocks[k][0] for k in left]


def extract_text(pages: DataFrame, page: str = "html", url: str = "url") -> DataFrame:
    """Add ``text``: the main text blocks, joined by newlines.

    Character references are decoded and white space inside a block becomes one
    space. A null or empty page has an empty text. Equal pages of a host count
    once towards its templates, and repeated rows get the same text. Columns
    ``host``, ``path``, ``blocks`` and ``page_hash`` of ``pages`` are left out,
    ``text`` is replaced.
    """
    pages = pages.drop("host", "path", "text", "blocks", "page_hash")

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("body", pa.string()), ("around", pa.list_(pa.int64()))]))
        for batch in batches:
            blocks = [[{"body": b, "around": a} for b, a in text_blocks(body or "")] for body in batch.column(page).to_pylist()]
            rest = [c for c in batch.schema.names if c != page]
            yield pa.RecordBatch.from_arrays([*map(batch.column, rest), pa.array(blocks, kind)], [*rest, "blocks"])

    keyed = with_host_and_path(pages, url).drop("path").withColumn("page_hash", F.xxhash64(page))
    result = keyed.drop(page).withColumn("blocks", F.lit(None).cast("array<struct<body:string,around:array<bigint>>>"))
    parsed = keyed.mapInArrow(parse, result.schema)

    seen = keyed.select("host", "page_hash", page).mapInArrow(parse, result.select("host", "page_hash", "blocks").schema)
    containers = seen.select("host", "page_hash", F.explode(F.array_distinct(F.flatten("blocks.around"))).alias("container")).distinct()
    templates = containers.groupBy("host", "container").agg(F.count("*").alias("n")).where(F.col("n") >= TEMPLATE_PAGES)
    found = containers.join(templates, ["host", "container"]).groupBy("host", "page_hash").agg(F.collect_list(F.struct("container", "n")).alias("templates"))

    def cleaned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for blocks, often in zip(batch.column("blocks").to_pylist(), batch.column("templates").to_pylist()):
                own = [(b["body"], b["around"]) for b in blocks]
                texts.append("\n".join(without_templates(own, {t["container"]: t["n"] for t in often or []})))
            yield pa.RecordBatch.from_arrays([*map(batch.column, columns), pa.array(texts, pa.string())], [*columns, "text"])

    columns = [c for c in result.columns if c not in ("host", "page_hash", "blocks")]
    joined = parsed.join(found.hint("shuffle_hash"), ["host", "page_hash"], "left").select(*columns, "blocks", "templates")
    return joined.mapInArrow(cleaned, result.select(*columns).withColumn("text", F.lit("").cast("string")).schema)
