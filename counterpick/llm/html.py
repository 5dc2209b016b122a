"""Extract the main text of web pages by tag-path ratios.

A page is read into text blocks, each under the path of block tags that leads to it. Blocks with equal paths have the
same role in a page, so their text is measured together: characters and punctuation per block, as articles have long,
punctuated blocks and menus short, bare ones. A path's ratio is smoothed with those of the paths in the same container,
which keeps headings and short paragraphs with the text around them. Text counts for the elements around it if its
ratio is near that of the page, and against them if it is far below. The element with the best sum is the root of the
main text, and all that lies below it is kept, table cells and captions too. An article or main element has some
advantage, but the ratios decide: teasers are often articles, while the text itself lies in a div.

Elements that are named as something else (menus, headers, footers, sidebars, notices, adverts, forms, comments) do not
count, whatever their ratio. But if no sentence is left without them, a form around the whole page or a menu that is never
closed hides the text. The page is then read again, and what is around its articles and titles counts.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from html.parser import HTMLParser
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements inside a line of text: they neither end a block nor belong to a path.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small span "
    "strike strong sub sup time tt u var".split())
#: Elements whose content is never main text.
OTHER = frozenset(
    "head title script style noscript template nav footer aside form button select option textarea iframe object svg "
    "canvas audio video dialog menu".split())
#: Elements that hold text blocks; every other block tag is one.
CONTAINERS = frozenset("html body main article section div td th table tbody thead tfoot tr header center".split())
#: Words in class, id or role that name an element as something other than main text.
OTHER_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie "
    "cookies disqus footer header masthead menu modal nav navbar navigation newsletter notice notices pagination popup "
    "promo promoted promotion related reply replies respond share sharing sidebar signup skip social sponsor sponsored "
    "subscribe toolbar widget complementary contentinfo search".split())
#: Tags that end an open paragraph, list item or table cell of the given kinds.
CLOSES = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"),
          "th": ("td", "th"), "option": ("option",)}
PUNCTUATION = re.compile(r"[.,;:!?…。，、；：！？]")
#: Text counts against the elements around it if its ratio is below this share of the page's.
THRESHOLD = 0.3
#: Elements that say themselves that they hold the main text, and what their sum is multiplied by.
MARKED, ADVANTAGE = frozenset(("article", "main")), 1.2
#: Share of the best sum that may be given up for a title, table or caption beside the root.
SLACK = 0.05
#: Elements that begin a main text, and what is never around one, even if nothing else has any sentence.
BEGINS = frozenset("article main h1".split())
NEVER_AROUND = frozenset("head script style noscript template select option textarea iframe object svg canvas audio video".split())
NEVER_AROUND_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising comment comments disqus promo promoted promotion related replies "
    "reply respond sponsor sponsored".split())
SENTENCE = re.compile(r"\w[^.!?。！？]{20,}[.!?。！？]")
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())


class Block(NamedTuple):
    path: tuple[str, ...]
    text: str
    element: int
    linked: bool


class PageReader(HTMLParser):
    """Reads a page into text blocks outside of named boilerplate, and the tree of elements around them."""

    def __init__(self, around_text: frozenset[int] = frozenset()) -> None:
        super().__init__(convert_charrefs=True)
        self.around_text = around_text  # elements, by the order of their start tags, that count whatever their name
        self.hiding: set[int] = set()  # elements named as something else around the beginning of a text
        self.named: list[tuple[int, int, bool]] = []  # open ones: (place among the open elements, order, may be around a text)
        self.begun = 0
        self.blocks: list[Block] = []
        self.open: list[tuple[str, bool]] = []  # (tag, whether it or an element around it is boilerplate)
        self.text: list[str] = []
        self.linked = 0  # characters of the text that are in links
        self.elements: list[tuple[int, str]] = [(0, "")]  # (element around it, tag); the first is the page
        self.around: list[int] = [0]  # the page and the open elements; inline ones stand for what is around them

    def _end_block(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            path = tuple(tag for tag, _ in self.open if tag not in INLINE)
            self.blocks.append(Block(path, text, self.around[-1], 2 * self.linked > len(text)))
        self.text.clear()
        self.linked = 0

    def _pop_to(self, place: int) -> None:
        if any(tag not in INLINE for tag, _ in self.open[place:]):
            self._end_block()
        del self.open[place:], self.around[place + 1 :]
        while self.named and self.named[-1][0] >= place:
            self.named.pop()

    def _close_open(self, tags: tuple[str, ...]) -> None:
        """End an open element of the given kinds, unless a container has begun inside it."""
        for place in range(len(self.open) - 1, -1, -1):
            tag = self.open[place][0]
            if tag in tags:
                self._pop_to(place)
                return
            if tag in CONTAINERS or tag in ("ul", "ol", "dl"):
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in VOID:
            if tag == "hr":
                self._end_block()
            elif tag == "br" and self._counts():
                self.text.append(" ")
            return
        if tag not in INLINE:
            self._close_open(("p",))
            self._close_open(CLOSES.get(tag, ()))
            self._end_block()
        self.begun += 1
        if tag in BEGINS and self.named and all(may_be for _, _, may_be in self.named):
            self.hiding.update(order for _, order, _ in self.named)
        is_other = self.begun not in self.around_text and self._is_other(tag, attrs)
        if is_other:
            self.named.append((len(self.open), self.begun, tag not in NEVER_AROUND and not _names(attrs) & NEVER_AROUND_NAMES))
        self.open.append((tag, not self._counts() or is_other))
        if tag in INLINE:
            self.around.append(self.around[-1])
        else:
            self.elements.append((self.around[-1], tag))
            self.around.append(len(self.elements) - 1)

    def handle_endtag(self, tag: str) -> None:
        for place in range(len(self.open) - 1, -1, -1):
            if self.open[place][0] == tag:
                self._pop_to(place)
                return
            if tag in INLINE and self.open[place][0] not in INLINE:
                return

    def handle_data(self, data: str) -> None:
        if self._counts():
            self.text.append(data)
            if self._in_link():
                self.linked += len(data.strip())

    def _in_link(self) -> bool:
        for tag, _ in reversed(self.open):
            if tag not in INLINE:
                return False
            if tag == "a":
                return True
        return False

    def _counts(self) -> bool:
        return not self.open or not self.open[-1][1]

    def _is_other(self, tag: str, attrs: list[tuple[str, str | None]]) -> bool:
        if tag in OTHER:
            return True
        if tag == "header":  # the header of an article holds its title
            return not any(around in ("article", "main") for around, _ in self.open)
        if tag in ("html", "body", "main", "article"):
            return False
        names = " ".join(value or "" for name, value in attrs if name in ("class", "id", "role")).lower().split()
        return any(_names_other(set(re.split(r"[^a-z]+", name))) for name in names)


def _names(attrs: list[tuple[str, str | None]]) -> set[str]:
    """All words in class, id and role."""
    return set(re.split(r"[^a-z]+", " ".join(value or "" for name, value in attrs if name in ("class", "id", "role")).lower()))


def _names_other(words: set[str]) -> bool:
    """Whether the words of one name, such as site-footer, say that an element is not main text."""
    found = words & OTHER_NAMES
    if found == {"header"}:
        return not words & {"article", "entry", "post", "title"}
    if found == {"sidebar"}:  # names such as content-sidebar-wrap are of the element around both
        return not words & {"content", "has", "no", "with", "wrap", "wrapper"}
    return bool(found)


def main_text(page: str | None) -> str:
    """The main text, one line per block; empty for a page without any."""
    if not page:
        return ""
    reader = _read(page)
    if reader.hiding and not any(SENTENCE.search(block.text) for block in reader.blocks):
        reader = _read(page, frozenset(reader.hiding))
    return "\n".join(_selected(reader.blocks, reader.elements))


def _read(page: str, around_text: frozenset[int] = frozenset()) -> PageReader:
    reader = PageReader(around_text)
    reader.feed(page)
    reader.close()
    reader._end_block()
    return reader


def _container(path: tuple[str, ...]) -> tuple[str, ...]:
    """The path up to the innermost container, so that a list or heading belongs with the text around it."""
    end = next((i for i in range(len(path), 0, -1) if path[i - 1] in CONTAINERS), 0)
    return path[:end]


def _likeness(blocks: list[Block]) -> dict[tuple[str, ...], float]:
    """For each container path its smoothed ratio, as a share of the ratio of the page's average character."""
    sizes: dict[tuple[str, ...], list[int]] = defaultdict(lambda: [0, 0, 0])
    for block in blocks:
        size = sizes[block.path]
        size[0] += len(block.text)
        size[1] += len(PUNCTUATION.findall(block.text))
        size[2] += 1
    sums: dict[tuple[str, ...], list[float]] = defaultdict(lambda: [0.0, 0, 0])
    for path, (chars, marks, n) in sizes.items():
        of = sums[_container(path)]
        of[0] += chars * (1 + marks / n)  # the path's ratio, chars / n * (1 + marks / n), for each of its blocks
        of[1] += n
        of[2] += chars
    page = sum(ratios / n * chars for ratios, n, chars in sums.values()) / sum(chars for _, _, chars in sums.values())
    return {container: ratios / n / page for container, (ratios, n, _) in sums.items()}


def _root(blocks: list[Block], elements: list[tuple[int, str]]) -> int:
    """The element that holds the main text."""
    likeness = _likeness(blocks)
    total, chars, apart = ([0.0] * len(elements) for _ in range(3))  # apart: characters of teasers and menus
    for block in blocks:
        size = len(block.text)
        menu = block.linked and not HEADINGS.intersection(block.path)
        total[block.element] += size * ((0.0 if menu else min(likeness[_container(block.path)], 1.0)) - THRESHOLD)
        chars[block.element] += size
        apart[block.element] += size if menu else 0
    for i in range(len(elements) - 1, 0, -1):  # elements come after those around them
        around, tag = elements[i]
        # An article is a text of its own: one that reads like a teaser is no part of the text around it.
        teaser = tag == "article" and total[i] <= 0
        total[around] += -chars[i] if teaser else total[i]
        chars[around] += chars[i]
        apart[around] += chars[i] if teaser else apart[i]
    holders = [i for i, (_, tag) in enumerate(elements) if i == 0 or tag in CONTAINERS]
    root = max(holders, key=lambda i: total[i] * (ADVANTAGE if elements[i][1] in MARKED else 1.0))
    least, at = (1 - SLACK) * total[root], root
    while at and elements[root][1] not in MARKED:
        at = elements[at][0]
        if total[at] < least or 2 * (apart[at] - apart[root]) > chars[at] - chars[root]:
            break
        root = at
    return root


def _selected(blocks: list[Block], elements: list[tuple[int, str]]) -> Iterator[str]:
    if not blocks:
        return
    root = _root(blocks, elements)
    below = [False] * len(elements)
    for i, (around, _) in enumerate(elements):
        below[i] = i == root or below[around]
    yield from (block.text for block in blocks if below[block.element])


def extracted(pages: DataFrame, html: str = "html") -> DataFrame:
    """Every row of `pages` with its main text in a column `text`, which replaces one of that name."""
    others = [name for name in pages.columns if name != "text"]
    rows = pages.select(*others)
    at = others.index(html)
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema), "text string"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(page) for page in batch.column(at).to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, texts], names=[*others, "text"])

    return rows.mapInArrow(run, schema)
