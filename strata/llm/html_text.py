"""Extract the main text of web pages by inducing wrappers from pages of the same host.

A page's DOM tree is aligned with those of other pages of its host by simple tree
matching. Matched nodes with equal text in all of them are the host's template; text
that varies, or has no match, fills its slots and is the page's content. What stands
in an article or main element is content in any case. Elements whose names say that
they are something else, such as menus and adverts, are left out at any size, unless
the page has its main element, article or heading only in them.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from html import unescape
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TOKENS = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|title|iframe|svg)\b[^>]*>.*?(?:</\1\s*>|\Z)|<[!?][^>]*>|"""
    r"""<(/?)([a-z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^>"'])*)>|([^<]+|<)""",
    re.I | re.S,
)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
HIDDEN = re.compile(r"""(?:^|\s)(?:hidden(?=[\s=/]|$)|aria-hidden\s*=\s*["']?true|style\s*=\s*["'][^"']*display\s*:\s*none)""", re.I)

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements that stand in a line of text; all others begin a block of their own.
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd mark q s samp small span strike strong sub sup time tt u var wbr".split())
#: Open elements that a new one closes; other blocks close a paragraph.
CLOSES = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr",), "td": ("td", "th"), "th": ("td", "th"), "option": ("option",)}
#: Elements that never are part of the main text.
ASIDE = frozenset("head nav footer aside button select menu dialog object canvas audio video".split())
#: Names of elements that are not part of it either; "no-sidebar" and the like tell of the page, not of the element.
ASIDE_NAMES = re.compile(
    r"(?:^|\s|(?<!\bno)(?<!\bhas)(?<!\bwith)[_-])(?:ads?|adverts?|advertisement|banner|sponsor(?:ed)?|promo|nav|navigation|navbar|menu|breadcrumbs?|footer|sidebar|complementary|contentinfo|search"
    r"|comments?|respond|replies|disqus|cookies?|consent|notice|newsletter|subscribe|signup|login|popup|modal|share|sharing|social|related|widget)(?:$|[\s_-])",
    re.I,
)
#: Elements that are the main text or hold it, whatever their names.
MAIN = frozenset("html body main article".split())
#: What shows where a page's main text is, the surest first.
ANCHORS = ("main", "article", "h1", "h2", "")
HEADINGS = frozenset(f"h{i}" for i in range(1, 7))
#: Elements at a greater depth only begin and end blocks in the one at this depth.
DEEPEST = 256


class Element:
    """An element with its children: elements and texts, in page order."""

    __slots__ = ("aside", "children", "label", "tag")

    def __init__(self, tag: str, names: str = ""):
        self.tag = tag
        self.label = tag if tag in MAIN else f"{tag} {names}"
        #: Whether it is left out if it holds little of the page's text.
        self.aside = tag not in MAIN and (tag == "form" or bool(names and ASIDE_NAMES.search(names)))
        self.children: list[Element | str] = []


def parse(html: str) -> Element:
    """The tree of a page, without what never is main text.

    End tags close the nearest open element of their name. A new block closes an
    open paragraph, and a list item or table cell the one before it.
    """
    root = Element("html")
    open_elements, open_tags = [root], Counter()

    def close_from(i: int) -> None:
        for element in open_elements[i:]:
            open_tags[element.tag] -= 1
        if len(open_elements) > DEEPEST:
            open_elements[DEEPEST - 1].children.append(Element("div"))
        del open_elements[i:]

    def close(tags: tuple[str, ...], scope: tuple[str, ...] = (), most: int = DEEPEST) -> None:
        if any(open_tags[tag] > 0 for tag in tags):
            for i in range(len(open_elements) - 1, max(0, len(open_elements) - 1 - most), -1):
                if open_elements[i].tag in tags:
                    return close_from(i)
                if open_elements[i].tag in scope:
                    return None

    for match in TOKENS.finditer(html):
        _, end, tag, told, text = match.groups()
        if text is not None:
            if open_elements[-1].label:
                open_elements[-1].children.append(text)
            continue
        if tag is None:
            continue
        tag = tag.lower()
        if end:
            close((tag,), most=len(open_elements))
            continue
        if tag not in INLINE and tag not in VOID:
            close(CLOSES.get(tag, ("p",)), ("ul", "ol", "dl") if tag in ("li", "dt", "dd") else ("table",))
        names = " ".join(x.strip("\"'") for x in NAMES.findall(told)) if told else ""
        element, parent = Element(tag, names), open_elements[-1]
        if not parent.label or tag in ASIDE or (tag == "header" and not open_tags["article"] > 0) or (told and HIDDEN.search(told)):
            # its texts are left out, and so are the elements in it
            element.label = ""
        elif len(open_elements) < DEEPEST:
            parent.children.append(element)
        else:
            if tag not in INLINE or tag == "br":
                parent.children.append(Element(tag))
            element.children = parent.children
        if tag not in VOID and not told.endswith("/"):
            open_elements.append(element)
            open_tags[tag] += 1
    return root


def own_texts(element: Element) -> Iterator[str]:
    """The texts in an element, each with single spaces."""
    for child in element.children:
        if isinstance(child, str):
            yield " ".join(child.split())
        else:
            yield from own_texts(child)


def drop_asides(page: Element) -> Element:
    """Take named asides and forms out of a page.

    Those around the surest sign of its main text stay. Of several such signs, those
    with the fewest asides around them count.
    """
    signs: dict[str, list[tuple[Element, ...]]] = {name: [] for name in ANCHORS}

    def find(node: Element, around: tuple[Element, ...]) -> None:
        around = (*around, node) if node.aside else around
        if node.tag in signs:
            signs[node.tag].append(around)
        for child in node.children:
            if isinstance(child, Element):
                find(child, around)
            elif child.strip():
                signs[""].append(around)

    def prune(node: Element) -> None:
        node.children = [x for x in node.children if isinstance(x, str) or not x.aside or id(x) in stay]
        for child in node.children:
            if isinstance(child, Element):
                prune(child)

    find(page, ())
    surest = next((signs[name] for name in ANCHORS if signs[name]), [])
    fewest = min(map(len, surest), default=0)
    stay = {id(x) for around in surest if len(around) == fewest for x in around}
    prune(page)
    return page


def words_of(node: Element | str) -> str:
    return " ".join((node if isinstance(node, str) else " ".join(own_texts(node))).split())


class Region:
    """A node for alignment: neighbours of one kind without elements in them are one region."""

    __slots__ = ("children", "key", "label", "nodes", "text")

    def __init__(self, label: str, text: str, nodes: list[Element | str], children: list[Region]):
        self.label, self.text, self.nodes, self.children = label, text, nodes, children
        #: Equal for equal trees.
        self.key = hash((label, text, *(x.key for x in children)))


def regions(element: Element) -> Region:
    """An element's tree of regions. Only its leaves have texts."""
    children = []
    for label, alike in groupby(element.children, key=lambda x: "" if isinstance(x, str) or x.tag in INLINE else x.label):
        alike = list(alike)
        if not label or not any(isinstance(y, Element) and y.tag not in INLINE for x in alike for y in x.children):
            if text := " ".join(filter(None, map(words_of, alike))):
                children.append(Region(label, text, alike, []))
        else:
            children += map(regions, alike)
    return Region(element.label, "", [], children)


def only(region: Region, texts: set[str]) -> Region | None:
    """The tree without leaves whose text isn't among the given ones; null if none is left."""
    if region.text:
        return region if region.text in texts else None
    children = [x for child in region.children if (x := only(child, texts))]
    return Region(region.label, "", region.nodes, children) if children else None


def match_trees(a: Region, b: Region) -> tuple[int, list[tuple[Region, Region]]]:
    """Simple tree matching: the most nodes that two trees share in order and depth, and the matched leaves.

    Equal children at either end match each other, so only what lies between is searched.
    """
    if a.label != b.label or (a.text or b.text) and a.text != b.text:
        return 0, []
    if a.text:
        return 1, [(a, b)]
    left, right = a.children, b.children
    start = 0
    while start < min(len(left), len(right)) and left[start].key == right[start].key:
        start += 1
    end = 0
    while end < min(len(left), len(right)) - start and left[-1 - end].key == right[-1 - end].key:
        end += 1
    sides = [*zip(left[:start], right[:start], strict=True), *zip(left[len(left) - end :], right[len(right) - end :], strict=True)]
    found = [match_trees(x, y) for x, y in sides]
    size, pairs = sum(n for n, _ in found) + 1, [pair for _, matched in found for pair in matched]
    left, right = left[start : len(left) - end], right[start : len(right) - end]
    best = [[(0, None)] * (len(right) + 1) for _ in range(len(left) + 1)]
    for i, x in enumerate(left, 1):
        for j, y in enumerate(right, 1):
            inner, matched = match_trees(x, y)
            best[i][j] = max((best[i - 1][j - 1][0] + inner, matched), (best[i - 1][j][0], None), (best[i][j - 1][0], None), key=lambda x: x[0])
    i, j = len(left), len(right)
    while i and j:
        inner, matched = best[i][j]
        if matched is not None:
            pairs += matched
            i, j = i - 1, j - 1
        elif inner == best[i - 1][j][0]:
            i -= 1
        else:
            j -= 1
    return size + best[-1][-1][0], pairs


def leaves(region: Region, inside: bool = False) -> Iterator[tuple[Region, bool]]:
    """The regions with texts, in page order, and whether each is in a main or article element."""
    inside = inside or region.label in ("main", "article")
    if region.text:
        yield region, inside
    for child in region.children:
        yield from leaves(child, inside)


def template_leaves(page: Region, other: Region) -> set[int]:
    """Ids of the page's leaves that another page has in the same place."""
    shared = {x.text for x, inside in leaves(page) if not inside} & {x.text for x, _ in leaves(other)}
    a, b = only(page, shared), only(other, shared)
    return {id(x) for x, _ in match_trees(a, b)[1]} if a and b else set()


def content(page: Region, others: list[Region]) -> list[Region]:
    """The regions of a page that aren't template, which is what all other pages have too.

    No part of an article or main element is template. Elsewhere, headings between
    texts of the page's own stay, and so does all of a page without such texts.
    """
    found = list(leaves(page))
    constant = set.intersection(*(template_leaves(page, other) for other in others)) if others else set()
    own = [i for i, (x, inside) in enumerate(found) if inside or id(x) not in constant]
    if not own:
        return [x for x, _ in found]
    kept = set(own)
    return [x for i, (x, _) in enumerate(found) if i in kept or own[0] < i < own[-1] and x.label.split(" ")[0] in HEADINGS]


def blocks(nodes: list[Element | str]) -> list[str]:
    """The texts of the blocks in neighbouring nodes, each with single spaces."""
    out, line = [], []

    def walk(nodes: list[Element | str]) -> None:
        for child in nodes:
            if isinstance(child, str):
                line.append(child)
            elif child.tag in INLINE:
                if child.tag == "br":
                    line.append(" ")
                walk(child.children)
            else:
                cut()
                walk(child.children)
                cut()

    def cut() -> None:
        if text := " ".join(unescape("".join(line)).split()):
            out.append(text)
        line.clear()

    walk(nodes)
    cut()
    return out


@lru_cache(maxsize=64)
def _template(html: str) -> Region:
    return regions(drop_asides(parse(html)))


def main_text(html: str, *others: str | None) -> str:
    """A page's main text, given other pages of its host. Blocks are two line feeds apart."""
    found = content(regions(drop_asides(parse(html))), [_template(other) for other in others if other])
    return "\n\n".join(text for region in found for text in blocks(region.nodes))


def with_host_page(pages: DataFrame, pages_per_copy: int = 1000) -> DataFrame:
    """``row``, ``html``, ``first`` and ``last``: for each page the first and last page of its host, null for itself.

    A host's two pages are copied once for about ``pages_per_copy`` of its pages, so that
    the pages of a large host are spread over many tasks and a small host's stay together.
    """
    host = F.coalesce(F.lower(F.regexp_extract(F.col("url"), r"^(?:[^/?#]*:)?//([^/?#]*)", 1)), F.lit(""))
    others = [F.col(f"`{c}`") for c in pages.columns if c != "html"]
    # at most 10,000 hosts have more than a ten-thousandth of all pages
    portion = max(pages_per_copy, pages.count() // 10_000)
    large = pages.groupBy(host.alias("host")).count().where(F.col("count") > portion).select("host", F.ceil(F.col("count") / portion).cast("int").alias("copies"))
    copies = F.coalesce("copies", F.lit(1))
    rows = pages.select(F.struct(*others).alias("row"), "html", "page_id", host.alias("host")).join(F.broadcast(large), "host", "left")
    # each task first finds its own ends of each host, so few pages move; of repeated page ids the least or greatest text counts
    page = F.struct("page_id", "html")
    samples = rows.where("host <> '' and page_id is not null").groupBy("host").agg(F.min(page).alias("first"), F.max(page).alias("last"), F.first(copies).alias("copies"))
    samples = samples.where("first.page_id < last.page_id").select(
        "host", F.col("first.page_id").alias("first"), F.col("first.html").alias("first_html"), F.col("last.page_id").alias("last"), F.col("last.html").alias("last_html"),
        F.explode(F.sequence(F.lit(0), F.col("copies") - 1)).alias("copy"),
    )
    joined = rows.withColumn("copy", F.pmod(F.xxhash64("row"), copies).cast("int")).join(samples, ["host", "copy"], "left")
    ends = (F.when(~F.col("page_id").eqNullSafe(F.col(end)), F.col(f"{end}_html")).alias(end) for end in ("first", "last"))
    return joined.select("row", "html", *ends)


def extract_text(pages: DataFrame) -> DataFrame:
    """``row`` (the other columns as a struct) and ``text``, the main text, for each row of ``pages``.

    ``pages`` needs ``page_id``, ``url`` and ``html``; the whole ``html`` is read.
    Character references are decoded, white space inside a block becomes one space,
    and blocks are joined by two line feeds.

    A null or empty page has an empty text. A page whose address is null or names
    no host, or that is alone on its host, is read without a template. Repeated rows
    get equal texts. An empty table gives an empty result.
    """

    def extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html or "", *ends) for html, *ends in zip(*(batch.column(x).to_pylist() for x in ("html", "first", "last")), strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(texts, pa.string())], ["row", "text"])

    rows = with_host_page(pages)
    return rows.mapInArrow(extracted, rows.select("row", F.lit("").alias("text")).schema)
