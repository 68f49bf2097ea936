"""Main text of web pages, found by scoring the page's tree.

Paragraphs pass points for their length and commas to the elements around them,
and an element's points are discounted by the share of its text that is links.
The best element and its siblings that also read like text are kept. Menus,
headers, footers, sidebars, notices, adverts, forms and reader comments are
told by tag or by the words of class, id and role; headings and paragraphs are never told
by name. They don't count, unless such an element holds nearly all of the page's paragraph
text, or its title and most of the text, and so must be a wrapper. There is no wrapper when a title
and paragraphs stand outside all such elements.

Elements are listed in page order, so one pass from the end passes sums up the tree, and one from the
start hands decisions down. The work grows with the page's length, also for tags that are never closed.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from loanrisk.llm.token_store import text_slices
from loanrisk.sources.tables import read_table

#: Comments and elements whose content isn't markup or never text.
HIDDEN = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|title|iframe|svg|object)\b"
                    r".*?(?:</\1\s*>|\Z)", re.S | re.I)
TAG = re.compile(r"""<(?:(/?)([a-zA-Z][\w:-]*+)((?:"[^"]*"|'[^']*'|[^"'<>]++)*+)>|[!?][^<>]*+>)""")
NAMED = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|\S+)""", re.I)
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
INLINE = set("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span "
             "strike strong sub sup time tt u var wbr".split())
PARAGRAPHS = set("p h1 h2 h3 h4 h5 h6 li dt dd td th pre blockquote figcaption caption summary".split())
HEADINGS = set("h1 h2 h3 h4 h5 h6".split())
#: Opening one of these ends an open element of the listed kinds.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th"}, "th": {"td", "th"}}
DROPPED_TAGS = set("nav header footer aside form menu dialog".split())
CONTROLS = set("button select head".split())
COMMENTS = set("comment comments commentlist disqus respond replies reply".split())
DROPPED_NAMES = COMMENTS | set(
    "ad ads advert adverts advertisement sponsor sponsored promo banner cookie cookies consent notice notices alert "
    "menu nav navbar navigation breadcrumb breadcrumbs sidebar aside complementary contentinfo footer header masthead "
    "share sharing social related recommended newsletter subscribe signup popup modal widget toolbar pagination pager "
    "login search".split())
#: Names of parts that can be longer than the article, as comments are.
ADDED_NAMES = COMMENTS | set("cookie cookies consent notice notices popup modal newsletter".split())
#: "no-sidebar" or "has-menu" on an element says that it isn't one.
MODIFIED = re.compile(r"\b(?:no|has|with|without)[-_]+[a-z]+")
#: The share of the page's paragraph text above which a suspected element is a wrapper.
WRAPPER_SHARE, TITLED_WRAPPER_SHARE = 0.95, 0.5


class _Element:
    __slots__ = ("tag", "parent", "home", "dropped", "in_link", "suspicion", "suspected", "cut", "branch",
                 "points", "size", "linked", "prose", "headed", "titled")

    def __init__(self, tag: str, parent: _Element | None, attributes: str = "") -> None:
        self.tag, self.parent, self.suspicion = tag, parent, _suspicion(tag, attributes)
        self.home = parent.home if parent and tag in INLINE else self  # what text inside belongs to
        self.dropped = bool(parent and parent.dropped) or tag in CONTROLS or tag in INLINE and self.suspicion > 0
        self.in_link = tag == "a" or bool(parent and parent.in_link)
        self.suspected = self.suspicion > 0 or bool(parent and parent.suspected)
        self.cut, self.branch = False, None
        self.clear()

    def clear(self) -> None:
        self.points, self.size, self.linked, self.prose, self.headed, self.titled = 0.0, 0, 0, 0, False, False

    def score(self) -> float:
        return self.points * (1 - self.linked / self.size) if self.size else 0.0


_Block = tuple[_Element, str, int]


def _suspicion(tag: str, attributes: str) -> int:
    """How surely an element is boilerplate: 2 for tags and added parts, 1 for other names, 0 for none."""
    if tag in DROPPED_TAGS:
        return 2
    if not attributes or tag in ("html", "body", "main", "p") or tag in HEADINGS:
        return 0
    names = {word for value in NAMED.findall(attributes) for word in re.findall("[a-z]+", MODIFIED.sub("", value.lower()))}
    if names & (COMMENTS if tag == "article" else ADDED_NAMES):
        return 2
    return int(tag != "article" and bool(names & DROPPED_NAMES))


def _parse(page: str) -> tuple[list[_Element], list[_Block]]:
    """The page's elements, and its visible blocks of text, each with its element and the length of its links."""
    at = _Element("", None)
    elements, blocks, text, linked, last = [at], [], [], 0, 0
    open_tags: Counter = Counter()

    def close_block() -> None:
        nonlocal linked
        block = " ".join(html.unescape("".join(text)).split())
        text.clear()
        if block:
            blocks.append((at.home, block, min(linked, len(block))))
        linked = 0

    def close_element(tag: str) -> None:
        """Leave the innermost open ``tag`` with all that is open in it."""
        nonlocal at
        while True:
            left, at = at, at.parent
            open_tags[left.tag] -= 1
            if left.tag == tag:
                return

    page = HIDDEN.sub("", page)
    for match in TAG.finditer(page):
        if match.start() > last and not at.dropped:
            text.append(page[last:match.start()])
            linked += at.in_link * (match.start() - last)
        last = match.end()
        closing, tag = match[1], (match[2] or "").lower()
        if not tag:
            continue
        if tag in ("br", "wbr", "img"):
            text.append(" " if tag == "br" else "")
            continue
        if tag not in INLINE:
            close_block()
        if closing:
            if open_tags[tag]:
                close_element(tag)
            continue
        if tag in VOID:
            continue
        ended = ENDS.get(tag, set()) | ({"p"} if tag not in INLINE else set())
        if any(open_tags[other] for other in ended):
            around = at
            while around.tag in INLINE or around.tag in PARAGRAPHS - ended:
                around = around.parent
            if around.tag in ended:
                close_element(around.tag)
        at = _Element(tag, at, match[3])
        elements.append(at)
        open_tags[tag] += 1
    if not at.dropped:
        text.append(re.sub(r"<[^<]*\Z", "", page[last:]))  # a tag cut off at the end isn't text
    close_block()
    return elements, blocks


def _prose(home: _Element, block: str, linked: int) -> int:
    """The length of a block that reads like a paragraph, 0 for others."""
    return len(block) if linked < 0.25 * len(block) and (home.tag == "p" or len(block) > 80) else 0


def _add_up(elements: list[_Element], blocks: list[_Block]) -> None:
    """Sum up every element's blocks. Half of its points reach the element around it."""
    for element in elements:
        element.clear()
    for home, block, linked in blocks:
        home.size += len(block)
        home.linked += linked
        home.prose += _prose(home, block, linked)
        home.headed |= home.tag in HEADINGS
        home.titled |= home.tag == "h1"
        around = home.parent if home.tag in PARAGRAPHS and home.parent else home
        around.points += 1 + block.count(",") + min(len(block) / 100, 3)
    for element in reversed(elements):
        if above := element.parent:
            above.points += element.points / 2
            above.size += element.size
            above.linked += element.linked
            above.prose += element.prose
            above.headed |= element.headed
            above.titled |= element.titled


def _without_boilerplate(elements: list[_Element], blocks: list[_Block]) -> list[_Block]:
    plain = [block for block in blocks if not block[0].suspected]
    stands = any(home.tag == "h1" for home, _, _ in plain) and any(_prose(*block) for block in plain)
    for level in (2, 1):
        _add_up(elements, blocks)
        total = elements[0].prose
        for element in elements:
            share = TITLED_WRAPPER_SHARE if level == 1 and element.titled else WRAPPER_SHARE
            element.cut = bool(element.parent and element.parent.cut) or (
                element.suspicion == level and (stands or element.prose <= share * total))
        blocks = [block for block in blocks if not block[0].cut]
    return blocks


def main_text(page: str | None) -> str:
    """The article's blocks, one per line, with character references decoded."""
    elements, blocks = _parse(page or "")
    blocks = _without_boilerplate(elements, blocks)
    if not blocks:
        return ""
    _add_up(elements, blocks)
    best = max(elements, key=_Element.score)
    marked = best
    while marked and marked.tag not in ("article", "main"):
        marked = marked.parent
    best = marked or best
    while not marked and best.parent and best.parent.size == best.size:
        best = best.parent
    least = max(10, 0.2 * best.score())
    above, around = set(), best.parent
    while around:
        above.add(around)
        around = around.parent
    for element in elements[1:]:  # the outermost element around each that doesn't hold the best one
        if element not in above:
            element.branch = element.parent.branch or element

    def kept(home: _Element, block: str) -> bool:
        branch = home.branch
        if best in (branch, elements[0]):
            return True
        if branch is None:
            return False
        beside = branch.parent is best.parent
        if marked and not beside:
            return False
        if branch is home and home.tag in PARAGRAPHS:
            return beside and (home.tag in HEADINGS or len(block) > 80 and home.linked < 0.25 * home.size)
        if marked:  # a further article counts whatever its length
            return branch.score() >= least or branch.tag == marked.tag and branch.linked < 0.25 * branch.size
        # Without a marked article, its other sections are told by their paragraphs.
        own = branch.prose > 80 or branch.headed and branch.prose > 0
        return branch.linked < 0.25 * branch.size and (beside and own or branch.prose > 0.2 * best.prose) or (
            beside and branch.score() >= least)

    return "\n".join(block for home, block, _ in blocks if kept(home, block))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, the main ``text`` of ``html`` (empty for NULL or textless pages) and ``n_chars``."""

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (part for batch in batches for part in text_slices(batch, "html")):
            texts = [main_text(page) for page in part.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [part.column("page_id"), part.column("url"), pa.array(texts, pa.string()),
                 pa.array(map(len, texts), pa.int64())], ["page_id", "url", "text", "n_chars"])

    return pages.selectExpr("cast(page_id as long) page_id", "url", "html").mapInArrow(
        extract, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page of the data folder."""
    return extract_main_text(read_table(spark, data_dir, "pages"))
