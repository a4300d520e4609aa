"""Main text of web pages, from the template that the pages of one host share.

Pages of a host are filled from a template. Its pieces betray themselves: they occur in the
same pages, equally often. Every block of text and every container of blocks is a token with
an occurrence vector over the host's different pages, and tokens with equal vectors form a
class. A class is valid if its tokens come in one order on all its pages. Valid classes on
most pages are the template; nested by their containers they form a tree, and what they
leave open are slots. The article is what fills the slots below the innermost container that
holds nearly all text of slots, so it stays whole where it is spread over several boxes.

Where a page marks its article, all of it stays, also what recurs on other pages. The
template then tells the article from lists of other articles, whose boxes occur several
times a page. Menus, notices and the like declare themselves and never count.

An occurrence vector is kept as the sum of one random number per page, so vectors are
summed up like any other measure and no host's pages ever meet in one place.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopmart.llm.text import pieces
from shopmart.operators.joins import join_keyed
from shopmart.session import checkpoint_dir

#: A template token occurs in this share of a host's different pages, and on so many.
MIN_PAGE_SHARE = 0.5
MIN_PAGES = 4
#: A class is valid if its tokens come in one order on this share of its pages.
SAME_ORDER = 0.9
#: The article's container holds this share of what fills the slots of all pages.
ARTICLE_SHARE = 0.95
#: Boxes nested deeper than this share the path of the one around them.
DEEPEST_PATH = 100
#: Templates and template tokens are sent to all tasks up to this number of rows.
BROADCAST_ROWS = 50_000

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|title|textarea|select|svg|iframe|object|math)"
    r"\b.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][a-z0-9:-]*)(?P<attributes>(?:[^<>\"']|\"[^\"]*\"|'[^']*')*)>"
    r"|<[!?/a-z][^>]*(?:>|\Z)"
    r"|(?P<text>[^<]+|<)",
    re.DOTALL | re.IGNORECASE,
)
ATTRIBUTE = re.compile(
    r"(class|id|role|hidden|style|aria-hidden)(?:\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)|(?=[\s/]|$))",
    re.IGNORECASE,
)
NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

#: Elements that hold blocks; their nesting is a block's place in the page.
CONTAINERS = frozenset(
    "article aside blockquote body dd details dialog div dl fieldset figure footer form header"
    " main nav ol section table td ul".split()
)
#: Elements that begin a block of their own.
BLOCKS = CONTAINERS | frozenset(
    "address caption center dt figcaption h1 h2 h3 h4 h5 h6 hr html li p pre summary tbody tfoot"
    " th thead tr".split()
)
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements that end open ones of a kind, unless a list or table of their own lies between.
ENDS = (
    {"li": ({"li"}, {"ul", "ol", "menu"})}
    | dict.fromkeys(("dt", "dd"), ({"dt", "dd"}, {"dl"}))
    | dict.fromkeys(("td", "th"), ({"td", "th"}, {"tr", "table"}))
    | {"tr": ({"tr", "td", "th"}, {"table"})}
    | dict.fromkeys(("thead", "tbody", "tfoot"), ({"tr", "td", "th"}, {"table"}))
)
#: Elements that are never part of an article.
FOREIGN = frozenset("aside button dialog footer form head label menu nav".split())
#: Parts of class names, ids and roles that mark an element as foreign.
FOREIGN_NAMES = frozenset(
    "ad ads advert advertisement adverts advertising alert alertdialog banner breadcrumb"
    " breadcrumbs comment comments complementary consent contentinfo cookie cookies dialog"
    " disqus footer gdpr login masthead menu modal nav navbar navigation newsletter notice"
    " notices notification pager pagination popup promo promotion recommended related replies"
    " respond search share sharing sidebar signup social sponsor sponsored subscribe toolbar"
    " widget widgets".split()
)
#: Parts that may stand beside those; any other makes a name mean something else, as in
#: has-sidebar or related-work.
PLAIN_NAMES = frozenset(
    "a area article articles b bar block blog body bottom box button buttons col column"
    " container content entry footer form group header holder icons id inner item items left"
    " link links list main new outer page panel post posts reader right row section site slot"
    " stories story text thread top unit user wrap wrapper x".split()
)
MAIN = frozenset(("article", "main"))
#: Elements that no name makes foreign.
WHOLE_PAGE = frozenset(("html", "body", "main"))


@dataclass(eq=False)
class _Element:
    tag: str
    path: str
    above: _Element | None
    foreign: bool = False  # by what it is
    named: bool = False  # by its class, id or role only
    article: _Element | None = None  # the outermost article or main element around it
    chars: int = 0

    def around(self) -> Iterator[_Element]:
        element: _Element | None = self
        while element is not None:
            yield element
            element = element.above


class Block(NamedTuple):
    """A run of text: the path of its containers and that of its article element, if any."""

    path: str
    article: str | None
    text: str


class Page(NamedTuple):
    """The blocks of a page that are not foreign, and the paths of all elements they lie in."""

    blocks: list[Block]
    boxes: list[str]


def _names_foreign(value: str) -> bool:
    for name in value.split():
        parts = {part.lower() for part in NAME_PART.findall(name)}
        if parts & FOREIGN_NAMES and parts <= FOREIGN_NAMES | PLAIN_NAMES:
            return True
    return False


def _foreign(tag: str, attributes: str, inside_article: bool) -> tuple[bool, bool]:
    """Whether an element is foreign by what it is, and whether by name."""
    named = False
    if tag in FOREIGN or (tag == "header" and not inside_article):
        return True, named
    for name, value in ATTRIBUTE.findall(attributes):
        name, value = name.lower(), value.strip("\"'")
        if name == "hidden" or (name == "aria-hidden" and value.lower() == "true"):
            return True, named
        if name == "style" and re.search(r"display\s*:\s*none", value, re.IGNORECASE):
            return True, named
        named |= name in ("class", "id", "role") and _names_foreign(value)
    return False, named and tag not in WHOLE_PAGE


def _label(tag: str, attributes: str) -> str:
    names = [v.strip("\"'") for k, v in ATTRIBUTE.findall(attributes) if k.lower() == "class"]
    return ".".join([tag, *(" ".join(names).split())])


def _open(stack: list[_Element], tag: str, attributes: str) -> None:
    """Put a new element on the stack if blocks lie in it or it may be foreign."""
    above = stack[-1]
    foreign, named = _foreign(tag, attributes, above.article is not None)
    if named and tag not in BLOCKS:
        foreign = True  # words within a sentence; they hold no article
    if not (tag in CONTAINERS or foreign or named):
        return
    path = above.path
    if len(stack) <= DEEPEST_PATH:
        path = f"{path}/{_label(tag, attributes)}"
    element = _Element(tag, path, above, foreign, named)
    marked = tag in MAIN or 'role="main"' in attributes
    element.article = above.article or (element if marked else None)
    stack.append(element)


def _close(stack: list[_Element], tags: set[str], scope: set[str]) -> None:
    """End the innermost open element of these tags, unless one of scope lies within."""
    for depth in range(len(stack) - 1, 0, -1):
        if stack[depth].tag in tags:
            del stack[depth:]
            return
        if stack[depth].tag in scope:
            return


def read_page(page: str) -> Page:
    """The blocks of a page in order, without those of foreign elements.

    A name does not make an element foreign if the page's article lies in it. Broken pages
    are read as far as they go: an element left open ends with the one around it, and items
    of lists and tables end with the next one.
    """
    stack = [_Element("", "", None)]
    found: list[tuple[_Element, str]] = []
    pending: list[str] = []

    def finish() -> None:
        text = " ".join("".join(pending).split())
        pending.clear()
        if text:
            found.append((stack[-1], text))

    for token in TOKEN.finditer(page):
        if token["text"] is not None:
            if not stack[-1].foreign:
                pending.append(html.unescape(token["text"]))
            continue
        if token["tag"] is None:
            continue
        tag = token["tag"].lower()
        if tag == "br":
            pending.append(" ")
            continue
        if tag in BLOCKS:
            finish()
        if token["end"]:
            if tag in BLOCKS or stack[-1].tag == tag:
                _close(stack, {tag}, set())
            continue
        if tag in BLOCKS and stack[-1].tag == "p":
            stack.pop()
        if tag in ENDS:
            _close(stack, *ENDS[tag])
        if tag not in VOID:
            _open(stack, tag, token["attributes"])
            if stack[-1].foreign and pending:
                pending.append(" ")
    finish()
    return _without_foreign(found)


def _without_foreign(found: list[tuple[_Element, str]]) -> Page:
    for element, text in found:
        if element.article is not None:
            element.article.chars += len(text)
    articles = {e.article for e, _ in found if e.article is not None}
    largest = max(
        articles, key=lambda a: (not any(e.named for e in a.around()), a.chars), default=None
    )
    holders = set(largest.around()) if largest is not None else set()
    foreign: dict[_Element | None, bool] = {None: False}
    boxes: list[str] = []
    for element, _ in found:
        new = []  # elements met for the first time, the innermost first
        for outer in element.around():
            if outer in foreign:
                break
            new.append(outer)
        for inner in reversed(new):
            own = inner.foreign or (inner.named and inner not in holders)
            foreign[inner] = own or foreign[inner.above]
            if inner.path and not foreign[inner]:
                boxes.append(inner.path)
    kept = [(element, text) for element, text in found if not foreign[element]]
    return Page(
        [Block(e.path, e.article.path if e.article else None, text) for e, text in kept], boxes
    )


def _number(text: str) -> int:
    return xxhash.xxh64_intdigest(text) - (1 << 63)


def _main_number(found: list[Block]) -> int:
    """A hash of the text of the container that holds most, which tells pages apart.

    One article served under several addresses, among other menus, is one page.
    """
    texts: dict[str, list[str]] = {}
    for block in found:
        texts.setdefault(block.article or block.path, []).append(block.text)
    return _number(max(("\n".join(t) for t in texts.values()), key=lambda t: (len(t), t)))


_TOKEN = "struct<token:long,path:string,chars:long,times:long,place:long>"


def page_tokens(pages: DataFrame) -> DataFrame:
    """The tokens of every different page of a host: its texts and its containers.

    Each token comes once a page, with how often it occurs, where first, and how much text
    a container holds directly. Pages without text are left out.
    """

    def tokens(page: Page) -> list[dict]:
        found: dict[int, dict] = {}

        def add(text: str, path: str | None, chars: int, times: int) -> None:
            place = {"place": len(found), "chars": 0, "times": 0}
            token = found.setdefault(_number(text), {"token": _number(text), "path": path} | place)
            token["chars"] += chars
            token["times"] += times

        for path in page.boxes:
            add(f"<{path}>", path, 0, 1)
        for block in page.blocks:
            add(f"<{block.path}>", block.path, len(block.text), 0)
            add(block.text, None, 0, 1)
        return list(found.values())

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "html"):
            rows = []
            for host, text in zip(
                piece.column("host").to_pylist(), piece.column("html").to_pylist()
            ):
                page = read_page(text or "")
                if page.blocks:
                    rows.append(
                        {
                            "host": host,
                            "page": _main_number(page.blocks),
                            "version": _number(text),
                            "tokens": tokens(page),
                        }
                    )
            yield pa.RecordBatch.from_pylist(rows, schema=arrow)

    token = pa.struct(
        [("token", pa.int64()), ("path", pa.string()), ("chars", pa.int64()),
         ("times", pa.int64()), ("place", pa.int64())]
    )
    arrow = pa.schema(
        [("host", pa.string()), ("page", pa.int64()), ("version", pa.int64()),
         ("tokens", pa.list_(token))]
    )
    return (
        pages.select("host", "html")
        .mapInArrow(run, f"host string, page long, version long, tokens array<{_TOKEN}>")
        .groupBy("host", "page")
        .agg(F.min_by("tokens", "version").alias("tokens"))
    )


def templates(tokens: DataFrame, min_share: float, min_pages: int) -> DataFrame:
    """Per host, the tokens of its valid classes on most pages: texts and boxes.

    texts holds hashes of blocks; boxes the containers with their text over all pages,
    texts of the template left out, and how often they occur a page.
    """
    each = tokens.select("host", "page", F.explode("tokens").alias("t")).select(
        "host", "page", "t.*", F.xxhash64("host", "t.token").alias("key")
    )
    number_of_pages = tokens.groupBy("host").agg(F.count("*").alias("pages"))
    frequent = (
        each.groupBy("host", "token", "key")
        .agg(
            F.sum((F.xxhash64("page") % (1 << 40)) * F.col("times")).alias("vector"),
            F.count("*").alias("support"),
            F.first("path").alias("path"),
            F.sum("chars").alias("chars"),
            F.sum("times").alias("times"),
        )
        .join(number_of_pages, "host")
        .where((F.col("support") >= min_pages) & (F.col("support") >= F.col("pages") * min_share))
        .checkpoint()
    )
    members = join_keyed(
        each.select("page", "place", "key"),
        frequent.select("key", "host", "vector", "support", "token"),
        "key",
        broadcast_rows=BROADCAST_ROWS,
    )
    orders = members.groupBy("host", "vector", "support", "page").agg(
        F.sort_array(F.collect_list(F.struct("place", "token"))).alias("order")
    )
    valid = (
        orders.groupBy("host", "vector", "support", F.xxhash64("order.token").alias("order"))
        .count()
        .groupBy("host", "vector", "support")
        .agg(F.max("count").alias("agreeing"))
        .where(F.col("agreeing") >= F.col("support") * SAME_ORDER)
    )
    box = F.struct("path", "chars", (F.col("times") / F.col("support")).alias("per_page"))
    return (
        frequent.join(valid, ["host", "vector", "support"])
        .groupBy("host")
        .agg(
            F.collect_list(F.when(F.col("path").isNull(), F.col("token"))).alias("texts"),
            F.collect_list(F.when(F.col("path").isNotNull(), box)).alias("boxes"),
        )
    )


def article_box(boxes: list[dict]) -> str:
    """The innermost container below which lies nearly all text of a host's pages."""
    total = sum(box["chars"] for box in boxes)
    best = ""
    for path in sorted({box["path"] for box in boxes}, key=len):
        inside = sum(b["chars"] for b in boxes if f"{b['path']}/".startswith(f"{path}/"))
        if total and inside >= ARTICLE_SHARE * total and f"{path}/".startswith(f"{best}/"):
            best = path
    return best


def _article(page: Page, texts: set[int], boxes: list[dict], box: str) -> list[Block]:
    """The blocks of a page that belong to its article."""
    marked = [b for b in page.blocks if b.article is not None]
    if marked:
        sizes: dict[str, int] = {}
        for block in marked:
            sizes[block.article] = sizes.get(block.article, 0) + len(block.text)
        largest = max(sizes, key=sizes.__getitem__)
        lists = {b["path"] for b in boxes if b["per_page"] > 1} - {largest}
        return [b for b in marked if b.article not in lists]
    within = [b for b in page.blocks if f"{b.path}/".startswith(f"{box}/")] or page.blocks
    return [b for b in within if _number(b.text) not in texts]


def main_text(
    pages: DataFrame, min_share: float = MIN_PAGE_SHARE, min_pages: int = MIN_PAGES
) -> DataFrame:
    """One row per page: page_id, url and text, its blocks joined by an empty line.

    pages needs page_id, url and html; other columns are ignored. Character references
    are decoded and white space within a block becomes one space. Pages with an article
    or main element keep all of it, less lists of other articles; others what fills the
    host's article slots, and all that is not foreign where the host has no template. A NULL
    or empty page has an empty text; pages with a NULL url form a host of their own;
    repeated rows are read each and count once for the template; an empty table gives an
    empty result.
    """
    checkpoint_dir(pages.sparkSession)
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[^/]*//([^/?#]*)", 1))
    read = pages.select("page_id", "url", "html", host.alias("host"))
    known = templates(page_tokens(read).checkpoint(), min_share, min_pages).checkpoint()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[str, tuple[set[int], list[dict], str]] = {}
        for piece in pieces(batches, "html"):
            texts = []
            hosts = piece.column("host").to_pylist()
            for row, (host, page) in enumerate(zip(hosts, piece.column("html").to_pylist())):
                if host not in found:
                    boxes = piece.column("boxes")[row].as_py() or []
                    fixed = set(piece.column("texts")[row].as_py() or ())
                    found[host] = fixed, boxes, article_box(boxes)
                own = _article(read_page(page or ""), *found[host])
                texts.append("\n\n".join(b.text for b in own))
            yield pa.RecordBatch.from_arrays(
                [piece.column("page_id"), piece.column("url"), pa.array(texts, pa.string())],
                names=["page_id", "url", "text"],
            )

    kind = pages.schema["page_id"].dataType.simpleString()
    return (
        join_keyed(read, known, "host", "left", broadcast_rows=BROADCAST_ROWS)
        .select("page_id", "url", "html", "host", "texts", "boxes")
        .mapInArrow(run, f"page_id {kind}, url string, text string")
    )
