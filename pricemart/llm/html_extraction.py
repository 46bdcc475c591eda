"""Main text of web pages, by wrappers inferred from the pages of each host.

A page becomes a stream of tags and text slots, in which neighbouring equal
groups fold into one repeated group. The streams of a host are aligned one
after another: what only some pages have becomes an optional, repeated group
between the items that all have, and text that differs becomes an open slot.
The result is a regular expression without unions.

Where a page marks its article, the whole article is its text. Elsewhere the
text runs from the first to the last open slot: what always stands before or
after is the site's frame, and what always stands between, such as a
subheading, belongs to the text.
"""

from __future__ import annotations

import json
import re
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from html import unescape

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricemart.llm.texts import small_batches, texts_of

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|iframe|svg|textarea|select|title)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][\w:-]*)((?:[^<>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?/][^>]*>",
    re.DOTALL | re.IGNORECASE,
)
MAIN = {"article", "main"}
ASIDE = {"nav", "footer", "aside", "form", "button", "dialog", "menu", "header"}
NAMES = re.compile(r"(?<![\w-])(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.IGNORECASE)
# Whole names, also ones put together from these words, such as cookie-notice; has-sidebar tells of a sidebar elsewhere.
_SIDE = r"(?:ads?|advert\w*|banner|sponsor\w*|promo\w*|cookies?|consent|notice|popup|modal|menu|navbar|navigation|breadcrumbs?|sidebar|comments?|related|share|social|newsletter|subscribe)"
_COMMENTS = r"(?:(?!(?:has|no|with|without|show|hide)[-_])[a-z]+[-_]+)+comments?"  # such as reader-comments
NAMED = re.compile(rf"(?:{_SIDE}|{_COMMENTS})(?:[-_]+(?:{_SIDE}|area|bar|block|box|buttons?|form|links?|list|posts?|section|widget|\d+))*", re.IGNORECASE)
INLINE = {"a", "abbr", "b", "bdi", "bdo", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "mark", "q", "s", "samp", "small", "span", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
# Tags that HTML allows to stay open: a new tag of the first set ends an open one of the second, unless one of the third lies between.
BLOCKS = {"address", "article", "aside", "blockquote", "center", "details", "dialog", "dd", "div", "dl", "dt", "fieldset", "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hr", "li", "main", "menu", "nav", "ol", "p", "pre", "section", "table", "ul"}
CELLS = {"td", "th", "caption"}
LEFT_OPEN = [
    (BLOCKS, {"p"}, BLOCKS - {"p"} | CELLS | {"button"}),
    ({"li"}, {"li"}, BLOCKS - {"li", "address", "div", "p"} | CELLS),
    ({"dt", "dd"}, {"dt", "dd"}, BLOCKS - {"dt", "dd", "address", "div", "p"} | CELLS),
    (CELLS, CELLS, {"table"}),
    ({"tr", "tbody", "tfoot"}, {"tr"}, {"table"}),
]
ENDED_BY = {name: [(old, bounds) for new, old, bounds in LEFT_OPEN if name in new] for name in set().union(*(new for new, _, _ in LEFT_OPEN))}
TABLE = {"table", "thead", "tbody", "tfoot", "tr", *CELLS}
GROUP = 12  # longest repeated group, in items
STEADY = 3  # pages that must agree before a text counts as the site's frame
PARTS = 32  # groups in which the wrappers of a host's tasks are joined first


@dataclass
class Page:
    """Folded ``items`` of a page, and its blocks of text with the item and region of each."""

    items: list[str] = field(default_factory=list)
    blocks: list[list] = field(default_factory=list)  # [item, region, text]

    def add(self, item: str) -> None:
        items = self.items
        items.append(item)
        for size in range(1, min(GROUP, len(items) // 2) + 1):
            if items[-1 - size] == item and items[-size:] == items[-2 * size : -size]:
                del items[-size:]
                for block in reversed(self.blocks):
                    if block[0] < len(items):
                        break
                    block[0] -= size
                break


def beside(attributes: str) -> bool:
    """Whether a class, id or role names a menu, an advert or the like."""
    return any(NAMED.fullmatch(name) for found in NAMES.finditer(attributes) for name in "".join(filter(None, found.groups())).split())


class Regions:
    """Open tags of a page, and the region that the innermost one lies in.

    Regions are ``main``, ``body``, ``aside``, and ``named`` for what only its
    class sets apart: an article in there still opens the main region.
    """

    def __init__(self) -> None:
        self.open: list[tuple[str, str]] = []
        self.count: Counter[str] = Counter()

    @property
    def region(self) -> str:
        return self.open[-1][1] if self.open else "body"

    def end(self, names: set[str], bounds: set[str]) -> None:
        """Close the innermost tag of ``names`` and all within it, unless one of ``bounds`` is met first."""
        if not any(self.count[name] for name in names):
            return
        for at in range(len(self.open) - 1, -1, -1):
            name = self.open[at][0]
            if name in names:
                self.count.subtract(name for name, _ in self.open[at:])
                del self.open[at:]
                return
            if name in bounds:
                return

    def start(self, name: str, attributes: str) -> None:
        for old, bounds in ENDED_BY.get(name, ()):
            self.end(old, bounds)
        if name in VOID:
            return
        region = self.region
        if region != "aside":
            # A header inside the article holds its title.
            if name in ASIDE and not (name == "header" and region == "main"):
                region = "aside"
            elif name in MAIN:
                region = "main"
            elif region != "named" and name not in ("html", "body") and beside(attributes):
                region = "aside" if region == "main" else "named"
        self.open.append((name, region))
        self.count[name] += 1

    def stop(self, name: str) -> None:
        # A stray end tag inside an article or a table cell doesn't end what lies around it.
        self.end({name}, MAIN if name in TABLE else MAIN | CELLS)


def read(html: str) -> Page:
    """Parse a page, whole or broken; an unclosed region ends where HTML ends it, at the latest with the page."""
    page, regions, text, at = Page(), Regions(), [], 0

    def close() -> None:
        words = " ".join(unescape("".join(text)).split())
        text.clear()
        if words:
            region = regions.region
            page.blocks.append([len(page.items), region, words])
            page.add(f"#{region}")

    for token in TOKEN.finditer(html):
        text.append(html[at : token.start()])
        at = token.end()
        name = (token[3] or "").lower()
        if not name or name in INLINE:
            continue
        close()
        if token[2]:
            regions.stop(name)
        else:
            regions.start(name, token[4])
        page.add(token[2] + name)
    text.append(html[at:])
    close()
    return page


def digest(text: str) -> str:
    return xxhash.xxh3_128_hexdigest(text)


def align(left: list[str], right: list[str]) -> Iterator[tuple[int, int]]:
    """Places of the items that both streams have, in order.

    Where they differ, the stream with the shorter way to the other's item
    skips ahead to it, so the time grows with the length and not its square.
    """
    places: tuple[dict[str, list[int]], ...] = (defaultdict(list), defaultdict(list))
    for stream, found in zip((left, right), places, strict=True):
        for at, item in enumerate(stream):
            found[item].append(at)

    def ahead(side: int, item: str, at: int) -> int | None:
        found = places[side].get(item, [])
        k = bisect_left(found, at)
        return found[k] if k < len(found) else None

    i = j = 0
    while i < len(left) and j < len(right):
        if left[i] == right[j]:
            yield i, j
            i, j = i + 1, j + 1
            continue
        in_left, in_right = ahead(0, right[j], i), ahead(1, left[i], j)
        if in_right is None:
            i += 1
        elif in_left is None:
            j += 1
        elif in_right - j <= in_left - i:
            j = in_right
        else:
            i = in_left


@dataclass
class Wrapper:
    """Regular expression over the pages of a host.

    ``items`` are those that every page has, in order. ``groups`` holds, before
    each of them and after the last, the kinds of items that only some pages
    have there, any number of times. ``texts`` holds the digest of each slot's
    one text, or None for an open slot; ``pages`` those of up to ``STEADY``
    different pages.
    """

    items: list[str]
    groups: list[list[str]]
    texts: list[str | None]
    pages: list[str]

    @staticmethod
    def of(page: Page) -> Wrapper:
        texts: dict[int, str | None] = {}
        for item, _, text in page.blocks:
            texts[item] = digest(text) if item not in texts else None
        size = len(page.items)
        return Wrapper(page.items, [[] for _ in range(size + 1)], [texts.get(i) for i in range(size)], [digest("\n".join(text for _, _, text in page.blocks))])

    def merge(self, other: Wrapper) -> Wrapper:
        merged = Wrapper([], [], [], sorted({*self.pages, *other.pages})[:STEADY])
        a = b = 0
        for i, j in [*align(self.items, other.items), (len(self.items), len(other.items))]:
            some = {*self.items[a:i], *other.items[b:j]}.union(*self.groups[a : i + 1], *other.groups[b : j + 1])
            merged.groups.append(sorted(some))
            if i < len(self.items):
                merged.items.append(self.items[i])
                merged.texts.append(self.texts[i] if self.texts[i] == other.texts[j] else None)
            a, b = i + 1, j + 1
        return merged

    def fixed(self, page: Page) -> set[int]:
        """Items of the page whose text is the same on all pages."""
        if len(self.pages) < STEADY:
            return set()
        return {j for i, j in align(self.items, page.items) if self.texts[i] is not None}


@lru_cache(maxsize=1024)
def load(text: str | None) -> Wrapper | None:
    return Wrapper(**json.loads(text)) if text else None


def main_text(page: Page, wrapper: Wrapper | None) -> str:
    """The article; on a page that marks none, the free text from the first to the last open slot of its host's wrapper.

    Pages that are all the same have no open slot, and keep their whole free text.
    """
    article = [text for _, region, text in page.blocks if region == "main"]
    if article:
        return " ".join(article)
    free = [(item, text) for item, region, text in page.blocks if region == "body"]
    fixed = wrapper.fixed(page) if wrapper else set()
    open_slots = [k for k, (item, _) in enumerate(free) if item not in fixed] or [0, len(free)]
    return " ".join(text for _, text in free[open_slots[0] : open_slots[-1] + 1])


def wrappers(pages: DataFrame) -> DataFrame:
    """One wrapper for each ``host`` of ``pages`` (``host``, ``html``), as JSON.

    Every task aligns its own pages first, so a host of any size sends few
    short streams on, and equal ones count once. These are joined in two
    steps, so that no task gets all of a large host.
    """

    def dump(found: dict[str, Wrapper]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(list(found), pa.string()), pa.array([json.dumps(vars(w)) for w in found.values()], pa.string())], names=["host", "wrapper"])

    def infer(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[str, Wrapper] = {}
        for batch in batches:
            for host, html in zip(batch.column("host").to_pylist(), texts_of(batch.column("html")), strict=True):
                own = Wrapper.of(read(html))
                found[host] = found[host].merge(own) if host in found else own
            if len(found) > 20_000:
                yield dump(found)
                found.clear()
        yield dump(found)

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[str, Wrapper] = {}
        for batch in batches:
            for host, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                own = Wrapper(**json.loads(text))
                found[host] = found[host].merge(own) if host in found else own
        yield dump(found)

    schema = "host string, wrapper string"
    parts = pages.select("host", "html").mapInArrow(infer, schema).distinct()
    return parts.groupBy("host", F.pmod(F.hash("wrapper"), F.lit(PARTS))).applyInArrow(join, schema).groupBy("host").applyInArrow(join, schema)


def extract(pages: DataFrame) -> DataFrame:
    """Main text of every page of ``pages`` (``page_id``, ``url``, ``html``): with ``text`` and ``n_chars``.

    One row per input row. A NULL or empty page, or one without an article or
    other free text, has the empty text. Pages without a host share a wrapper.
    """
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[A-Za-z][\w+.-]*://([^/?#]*)", 1))
    known = small_batches(pages).select("page_id", "url", "html", host.alias("host"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(read(html), load(wrapper)) for html, wrapper in zip(texts_of(batch.column("html")), batch.column("wrapper").to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())], names=["page_id", "url", "text", "n_chars"])

    kind = pages.schema["page_id"].dataType.simpleString()
    return known.join(wrappers(known), "host", "left").select("page_id", "url", "html", "wrapper").mapInArrow(run, f"page_id {kind}, url string, text string, n_chars long")
