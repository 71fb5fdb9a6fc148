"""Main text of web pages by tree scoring.

Every paragraph passes points for its length and commas to the elements around it, fewer the further away.
Points are discounted by the share of text inside links.  The whole article or main element around the best container
is kept.  Without one, the best container is kept with all around it in the same element that isn't mostly links, and
with what holds paragraphs, lists or tables further out: parts of an article often have wrappers of their own.

Every row has its own result, repeated rows included.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from valuelens.llm.tables import read

MARKUP = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>"
                    r"|<(/?)([a-zA-Z][^\s/>]*+)([^>]*)(?:>|\Z)", re.S)
LABELS = re.compile(r"(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
# elements without content
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
# elements whose content is not markup
RAW = frozenset("script style title textarea noscript iframe xmp template svg annotation annotation-xml".split())
# elements that start a block of text of their own
BLOCK = frozenset("address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer "
                  "form h1 h2 h3 h4 h5 h6 header hgroup html legend li main menu nav ol p pre section summary table tbody td "
                  "tfoot th thead tr ul caption search".split())
# elements that a new one of the same kind closes
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
          "option": {"option"}}
HOLDS = frozenset("ul ol menu dl table tbody thead tfoot".split())
# elements and labels (names in class, id and role) that don't belong to the article
ASIDE = frozenset("nav footer aside form button select dialog menu head object audio video canvas search".split())
ASIDE_LABELS = frozenset("ad ads advert advertisement adverts advertising banner breadcrumb breadcrumbs comment comments consent contentinfo cookie "
                         "cookies disqus footer gdpr menu modal nav navbar navigation newsletter notice notices popup promo promoted "
                         "related replies reply respond search share sharing sidebar social sponsor sponsored subscribe toolbar widget".split())
# words that such names are combined with ("site-nav", "related-posts"); any other word ("no-sidebar") makes it another name
BESIDE_LABELS = frozenset("area articles aside bar block body bottom box button buttons container content feed floating form global group header icons "
                          "inline inner item items left links list local main message mobile module outer page panel policy popular post posts primary reader "
                          "right secondary section signup site slot sticky stories thread top unit user wrap wrapper".split())
REPLIES = frozenset("comment comments disqus replies reply respond".split())
ROOTS = frozenset(("article", "main"))
# elements that running text stands in
PROSE = frozenset("p pre blockquote li dd td figcaption h1 h2 h3 h4 h5 h6".split())
MOSTLY_LINKS = 0.5


class Element:
    __slots__ = ("tag", "parent", "items", "aside", "article", "hidden", "wrapper", "letters", "score", "length", "linked", "prose")

    def __init__(self, tag: str, parent: Element | None, labels: frozenset[str] = frozenset()):
        self.tag, self.parent = tag, parent
        # an article's own header carries its title
        self.aside = bool(labels) or tag in ASIDE or tag == "header" and not (parent and parent.article)
        self.hidden = self.aside or parent is not None and parent.hidden
        #: Whether it may hold the article, whatever its labels say.
        self.wrapper = (parent is None or parent.wrapper) and REPLIES.isdisjoint(labels) and (tag == "form" or tag not in ASIDE and tag != "header")
        self.letters = 0
        self.article = tag in ROOTS or parent is not None and parent.article
        self.items: list[Element | str] = []
        self.score = 0.0
        self.length = self.linked = 0
        self.prose = tag in PROSE


def _aside_labels(tag: str, attributes: str) -> frozenset[str]:
    """The words in an element's labels that set it apart from the article."""
    if not attributes or tag in ("html", "body", *ROOTS) and "comment" not in attributes.lower():
        return frozenset()
    found: set[str] = set()
    for name in " ".join("".join(m) for m in LABELS.findall(attributes)).split():
        words = set(re.findall(r"[a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", name).lower()))
        if words <= ASIDE_LABELS | BESIDE_LABELS:
            found |= words & ASIDE_LABELS
    return frozenset(found)


def _keep_article(elements: list[Element]) -> None:
    """An element set aside stays if it wraps the only article or nearly all text of the page."""
    for element in reversed(elements[1:]):
        if not element.aside:
            element.parent.letters += element.letters
    articles = [e for e in elements if e.tag in ROOTS and e.wrapper and e.letters]
    if any(not e.hidden for e in articles):
        return
    for group, times in (articles, 1), ([e for e in elements if e.wrapper], 4):
        most = max(group, key=lambda e: e.letters, default=elements[0])
        if most.letters > times * elements[0].letters:
            while most:
                most.aside, most = False, most.parent
            return


def parse(html: str) -> Element:
    """A tree that is forgiving about tags left open or closed twice."""
    root = at = Element("html", None)
    elements = [root]
    place = 0
    while True:
        mark = MARKUP.search(html, place)
        text = html[place:mark.start() if mark else len(html)]
        if text:
            at.items.append(unescape(text))
            at.letters += len(text.strip()) * (at.tag != "a")
        if mark is None:
            _keep_article(elements)
            return root
        place = mark.end()
        closing, tag, attributes = mark.group(1, 2, 3) if mark.group(2) else mark.group(4, 5, 6)
        if tag is None:
            continue
        tag = tag.lower()
        if closing:
            open_ = at
            while open_ and open_.tag != tag:
                open_ = open_.parent
            if open_ and open_.parent:
                at = open_.parent
            continue
        if tag in VOID:
            at.items.append(" ")
            continue
        if tag in RAW:
            end = re.compile(rf"</{re.escape(tag)}\b[^>]*>?", re.I).search(html, place)
            place = end.end() if end else len(html)
            continue
        if tag in BLOCK:  # a block ends an open paragraph
            open_ = at
            while open_ and open_.tag != "p" and open_.tag not in BLOCK:
                open_ = open_.parent
            if open_ and open_.tag == "p":
                at = open_.parent
        if tag in CLOSES:
            open_ = at
            while open_ and open_.tag not in CLOSES[tag] and open_.tag not in HOLDS:
                open_ = open_.parent
            if open_ and open_.tag in CLOSES[tag]:
                at = open_.parent if tag != "tr" or open_.tag == "tr" else open_.parent.parent or open_.parent
        child = Element(tag, at, _aside_labels(tag, attributes))
        elements.append(child)
        at.items.append(child)
        at = child


def blocks(top: Element) -> Iterator[tuple[Element, str, int]]:
    """(element, text, letters in links) of each block of text under ``top``, in page order, without asides."""
    text: list[str] = []
    linked, owner = 0, top
    stack: list[tuple[Element, int, bool]] = [(top, 0, top.tag == "a")]

    def cut() -> tuple[Element, str, int] | None:
        words = " ".join("".join(text).split())
        text.clear()
        return (owner, words, linked) if words else None

    while stack:
        element, k, link = stack.pop()
        if k == 0 and element.tag in BLOCK:
            if block := cut():
                yield block
            owner, linked = element, 0
        for k in range(k, len(element.items)):
            item = element.items[k]
            if isinstance(item, str):
                text.append(item)
                linked += len(item) * link
            elif not item.aside:
                stack += [(element, k + 1, link), (item, 0, link or item.tag == "a")]
                break
        else:
            if element.tag in BLOCK:
                if block := cut():
                    yield block
                owner, linked = element.parent or element, 0
                while owner.tag not in BLOCK and owner.parent:
                    owner = owner.parent


def main_text(html: str) -> str:
    """The article's blocks, each with single spaces, joined by one space; empty if there is none."""
    scored: dict[int, Element] = {}
    for element, text, linked in blocks(parse(html)):
        points = 1 + text.count(",") + min(len(text) / 100, 3)
        above, share = (element.parent if element.tag in ("p", "pre", "blockquote") and element.parent else element), 1
        while above:
            above.score += points / share
            above.length += len(text)
            above.linked += linked
            above.prose |= element.prose
            scored[id(above)] = above
            above, share = above.parent, share + 1
    if not scored:
        return ""
    value = lambda e: e.score * (1 - min(e.linked / max(e.length, 1), 1))
    best = max(scored.values(), key=value)
    root = best
    while root and root.tag not in ROOTS:
        root = root.parent
    if root is None:
        root = best
        while root.parent:
            inner, root = root, root.parent
            for element in root.items:
                if isinstance(element, Element) and element is not inner and not re.fullmatch("h[1-6]", element.tag):
                    element.aside |= element.linked > MOSTLY_LINKS * element.length or inner is not best and not element.prose
    return " ".join(text for _, text, _ in blocks(root))


def extracted(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars) per row of ``pages`` (page_id, url, html, ...); null html counts as empty."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(h.as_py() or "") for h in batch.column(2)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string()),
                                              pa.array([len(t) for t in texts], pa.int64())], names=["page_id", "url", "text", "n_chars"])
    return pages.select("page_id", "url", "html").mapInArrow(run, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    return extracted(read(spark, data_dir, "pages"))
