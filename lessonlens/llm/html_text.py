"""Main text of web pages by wrapper induction.

Pages of one host and layout share a template. Each page's element tree is
aligned with that of a reference page of its layout by simple tree matching.
Nodes whose text is the same on nearly all pages of the layout are template;
nodes whose text varies are slots. Slots hold content unless their elements mark them as menus,
adverts, notices or the like, since these vary from page to page too.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from html import unescape

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from lessonlens.llm.common import read_corpus, stored

CONSTANT = 0.9  # share of a layout's pages on which template text is the same
PAGES = 5  # of a layout, below which it has no template of its own
UPPER = 3  # nested containers that tell layouts apart
CONTAINER = re.compile(r"<(/?)(article|aside|body|div|footer|form|header|main|nav|section|table)\b([^>]*)", re.I)
CLASS = re.compile(r"\bclass\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)
DEEPEST = 150  # nested elements that are aligned, unless they are the same on both pages
STRETCH = 64  # neighbouring elements that are aligned together
# Quotes count only at the start of an attribute's value.
TOKEN = re.compile(r"<!--.*?(?:-->|$)|<(/?)([a-zA-Z][^\s/>]*)((?:=\s*\"[^\"]*\"|=\s*'[^']*'|[^>])*+)>|<[!?][^>]*>", re.S)
NAMED = re.compile(r"(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)
RAW = {"script", "style", "noscript", "template", "svg", "iframe", "textarea", "title"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
BLOCK = set(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "header html li main nav ol p pre section table tbody td tfoot th thead tr ul".split()
)
# Elements, and words in class, id or role, that hold no part of an article.
CHROME = set("nav footer aside form head button select menu dialog".split()) | RAW
CHROME_WORDS = set(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments cookie cookies disqus footer masthead menu modal nav "
    "navbar navigation newsletter notice popup promo related search share sharing sidebar social sponsor sponsored subscribe widget".split()
)


class Node:
    """An element: its tag, its text and elements in order, and whether it is marked as no content.

    ``mark`` is a hash of all that it holds, the same for equal elements.
    """

    __slots__ = ("tag", "parts", "chrome", "number", "mark")

    def __init__(self, tag: str, chrome: bool, number: int):
        self.tag, self.parts, self.chrome, self.number, self.mark = tag, [], chrome, number, 0

    def children(self) -> list[Node]:
        return [p for p in self.parts if isinstance(p, Node)]

    def own_text(self) -> str:
        return " ".join(" ".join(p for p in self.parts if isinstance(p, str)).split())


def is_chrome(tag: str, attributes: str, inside_article: bool) -> bool:
    if tag in CHROME or (tag == "header" and not inside_article):
        return True
    words = {w for value in NAMED.findall(attributes) for w in re.split(r"[^a-z]+", value.lower())}
    return tag not in ("html", "body", "main") and bool(words & CHROME_WORDS)


def parse(page: str) -> Node:
    """The element tree of a page; missing and stray end tags are tolerated."""
    root = Node("#page", False, 0)
    stack, nodes, at = [root], [root], 0
    while True:
        m = TOKEN.search(page, at)
        text = page[at : m.start()] if m else page[at:]
        if text:
            stack[-1].parts.append(unescape(text))
        if not m:
            for node in reversed(nodes):  # what an element holds comes after it
                node.mark = hash((node.tag, *(p.mark if isinstance(p, Node) else " ".join(p.split()) for p in node.parts)))
            return root
        at = m.end()
        if not m[2]:
            continue
        tag = m[2].lower()
        if m[1]:
            for k in range(len(stack) - 1, 0, -1):
                if stack[k].tag == tag:
                    del stack[k:]
                    break
                if stack[k].tag in ("article", "main", "body") and tag not in BLOCK:
                    break
            continue
        if tag in BLOCK:  # a new block ends an open paragraph
            for k in range(len(stack) - 1, 0, -1):
                if stack[k].tag == "p":
                    del stack[k:]
                if k < len(stack) and stack[k].tag in BLOCK:
                    break
        node = Node(tag, is_chrome(tag, m[3], any(s.tag in ("article", "main") for s in stack)), len(nodes))
        nodes.append(node)
        stack[-1].parts.append(node)
        if tag in RAW:
            end = re.compile(rf"</{tag}\s*>", re.I).search(page, at)
            at = end.end() if end else len(page)
        elif tag not in VOID and not m[3].endswith("/"):
            stack.append(node)


def twins(a: Node, b: Node) -> list[tuple[Node, Node]]:
    """All node pairs of two equal elements."""
    found = [(a, b)]
    for x, y in found:  # grows while it is read
        found.extend(zip(x.children(), y.children(), strict=True))
    return found


def match(a: Node, b: Node, depth: int = 0) -> list[tuple[Node, Node]]:
    """Simple tree matching: the most node pairs of equal tags that keep order and nesting.

    Equal elements at both ends are paired at once. What is left between them is
    aligned in full, or in stretches if both pages have many elements there, so
    the work grows with the length of a page and not with its square.
    """
    if a.tag != b.tag or depth > DEEPEST:
        return []
    left, right, found = a.children(), b.children(), [(a, b)]
    first, most = 0, min(len(left), len(right))
    while first < most and left[first].mark == right[first].mark:
        found += twins(left[first], right[first])
        first += 1
    last = 0
    while last < most - first and left[-1 - last].mark == right[-1 - last].mark:
        last += 1
        found += twins(left[-last], right[-last])
    left, right = left[first : len(left) - last], right[first : len(right) - last]
    count = max(1, (most - first - last) // STRETCH)
    for k in range(count):
        x, y = (side[len(side) * k // count : len(side) * (k + 1) // count] for side in (left, right))
        found += align(x, y, depth)
    return found


def align(left: list[Node], right: list[Node], depth: int) -> list[tuple[Node, Node]]:
    """The most node pairs of two lists of neighbours, and of all that these hold."""
    nested: dict[tuple[int, int], list] = {}
    best = [[0] * (len(right) + 1) for _ in range(len(left) + 1)]
    inside = [bool(y.children()) for y in right]
    for i, x in enumerate(left):
        row, above, deep = best[i + 1], best[i], bool(x.children())
        for j, y in enumerate(right):
            size = 0
            if x.tag == y.tag:
                size = 1
                if deep and inside[j]:
                    nested[i, j] = match(x, y, depth + 1)
                    size = len(nested[i, j])
            row[j + 1] = max(above[j + 1], row[j], above[j] + size)
    found, i, j = [], len(left), len(right)
    while i and j:
        if best[i][j] == best[i - 1][j]:
            i -= 1
        elif best[i][j] == best[i][j - 1]:
            j -= 1
        else:
            i, j = i - 1, j - 1
            found += nested.get((i, j)) or [(left[i], right[j])]
    return found


@lru_cache(maxsize=64)
def reference_tree(page: str) -> Node:
    return parse(page)


def template_slots(page: Node, reference: str) -> list[tuple[int, Node]]:
    """Nodes of the page with the same text as their partners in the reference, by the partner's number."""
    return [(b.number, a) for a, b in match(page, reference_tree(reference)) if (text := a.own_text()) and text == b.own_text()]


def main_text(page: Node, template: set[int]) -> str:
    """Text of the content blocks in page order, one to a line; ``template`` has ids of nodes to leave out."""
    blocks: list[list[str]] = [[]]

    def articles(node: Node) -> list[Node]:
        if node.tag in ("article", "main") and not node.chrome:
            return [node]
        return [] if node.chrome else [x for child in node.children() for x in articles(child)]

    work: list = list(reversed(articles(page) or [page]))
    while work:
        part = work.pop()
        if part is None:
            blocks.append([])
        elif isinstance(part, str):
            blocks[-1].append(part)
        elif not part.chrome:
            edge = [None] if part.tag in BLOCK else [" "] if part.tag == "br" else []
            inside = part.children() if id(part) in template else part.parts
            work.extend([*edge, *reversed(inside), *edge])
    lines = (" ".join("".join(b).split()) for b in blocks)
    return "\n".join(line for line in lines if line)


def layout_of(page: str) -> int:
    """A hash of the different paths of upper containers; numbers in class names do not count."""
    paths, stack = set(), ["body"]
    for end, tag, attributes in CONTAINER.findall(page):
        tag = tag.lower()
        if tag == "body":
            continue
        if not end:
            if len(stack) <= UPPER:
                named = CLASS.search(attributes)
                name = re.sub(r"\d+", "", named[1].strip("\"'")) if named else ""
                paths.add("/".join([*stack, f"{tag}.{name}"]))
                stack.append(f"{tag}.{name}")
            else:
                stack.append(f"{tag}.")
            continue
        for k in range(len(stack) - 1, 0, -1):
            if stack[k].startswith(f"{tag}."):
                del stack[k:]
                break
    return zlib.crc32("\n".join(sorted(paths)).encode())


def with_templates(pages: DataFrame) -> DataFrame:
    """Add to pages (host, html) the layout whose template they use, and whether it is their ``own``.

    Layouts of few pages use the template of their host's most common layout.
    """

    @pandas_udf("long")
    def layout(html: pd.Series) -> pd.Series:
        return html.map(layout_of).astype("int64")

    pages = pages.withColumn("layout", layout("html"))
    sizes = stored(pages.where("filled").groupBy("host", "layout").agg(F.count("*").alias("n")), "page-layouts")
    main = sizes.groupBy("host").agg(F.max(F.struct("n", "layout"))["layout"].alias("main"))
    common = sizes.where(F.col("n") >= PAGES).select("host", "layout", F.col("layout").alias("common"))
    template = F.coalesce("common", "main", "layout")
    placed = pages.join(common, ["host", "layout"], "left").join(main, "host", "left")
    return placed.select("page_id", "url", "html", "host", "filled", template.alias("template"), (F.col("layout") == template).alias("own"))


def extract(pages: DataFrame) -> DataFrame:
    """Main text of pages (page_id, url, html).

    Returns page_id, url, text and n_chars. Null pages and pages without
    content have an empty text. Pages without a host count as one host's.
    """
    host = F.lower(F.coalesce(F.regexp_extract("url", r"^[a-zA-Z]+://([^/?#]+)", 1), F.lit("")))
    html = F.coalesce("html", F.lit(""))
    pages = with_templates(pages.select("page_id", "url", html.alias("html"), host.alias("host"), html.rlike(r"\S").alias("filled")))
    key = ["host", "template"]
    reference = pages.where("filled").groupBy(*key).agg(
        F.count("*").alias("all"),
        F.count_if("own").alias("alike"),
        F.min(F.when(F.col("own"), F.struct("page_id", "html")))["html"].alias("reference"),
    )
    # Pages that only borrow a template have no say in it, unless no layout of the host is common.
    borrowed = F.col("alike") < PAGES
    reference = reference.select(*key, "reference", borrowed.alias("mixed"), F.when(borrowed, F.col("all")).otherwise(F.col("alike")).alias("pages"))
    reference = stored(reference, "reference-pages")

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: Counter = Counter()
        for frame in frames:
            for name, template, page, other in frame.itertuples(index=False):
                seen.update((name, template, slot) for slot, _ in template_slots(parse(page), other))
        yield pd.DataFrame([(*k, n) for k, n in seen.items()], columns=["host", "template", "slot", "n"])

    both = pages.join(reference, key).where((F.col("pages") >= PAGES) & F.col("filled") & (F.col("own") | F.col("mixed")))
    same = both.select(*key, "html", "reference").mapInPandas(count, "host string, template long, slot int, n long")
    constant = (
        same.groupBy(*key, "slot").agg(F.sum("n").alias("n")).join(reference.select(*key, "pages"), key)
        .where(F.col("n") >= CONSTANT * F.col("pages")).groupBy(*key).agg(F.collect_list("slot").alias("slots"))
    )
    wrappers = stored(reference.join(constant, key, "left").select(*key, "reference", "slots"), "wrappers")

    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            texts = []
            for page, other, slots in zip(frame["html"], frame["reference"], frame["slots"], strict=True):
                tree, constant = parse(page), set(slots) if slots is not None else set()
                template = {id(node) for slot, node in template_slots(tree, other) if slot in constant} if constant else set()
                texts.append(main_text(tree, template))
            yield pd.DataFrame({"page_id": frame["page_id"], "url": frame["url"], "text": texts})

    return pages.join(wrappers, key, "left").select("page_id", "url", "html", "reference", "slots").mapInPandas(
        read, "page_id long, url string, text string"
    ).withColumn("n_chars", F.length("text").cast("long"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page of the pages table."""
    return extract(read_corpus(spark, data_dir, "pages"))
