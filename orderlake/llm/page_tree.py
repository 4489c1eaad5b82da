"""Parse an HTML page into an element tree, tolerating malformed markup as browsers do."""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass, field
from html.parser import HTMLParser


def _tag_set(text: str) -> frozenset[str]:
    return frozenset(text.split())


# HTML tags, grouped by how they are parsed and rendered.
VOID_TAGS = _tag_set(
    "area base br col embed hr img input link meta param source track wbr"
)
NON_TEXT_TAGS = _tag_set(
    "audio button canvas iframe noscript object script select style svg template textarea title"
    " video"
)
HEADING_TAGS = _tag_set("h1 h2 h3 h4 h5 h6")
CONTAINER_TAGS = _tag_set("article center div form main section td")
LIST_TAGS = _tag_set("dl menu ol table ul")
BLOCK_TAGS = (
    HEADING_TAGS
    | CONTAINER_TAGS
    | LIST_TAGS
    | _tag_set(
        "address aside blockquote caption dd details dialog dt fieldset figcaption figure footer"
        " header hgroup hr li nav p pre summary tbody tfoot th thead tr"
    )
)
# Maps a start tag to the open siblings it implicitly closes and the ancestors that scope the rule.
IMPLICIT_CLOSE_RULES = {
    "a": (["a"], ["td", "th"]),
    "li": (["li"], ["menu", "ol", "ul"]),
    "dd": (["dd", "dt"], ["dl"]),
    "dt": (["dd", "dt"], ["dl"]),
    "td": (["td", "th"], ["table"]),
    "th": (["td", "th"], ["table"]),
    "tr": (["tr"], ["table"]),
}
HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@dataclass(eq=False, repr=False)
class Element:
    """An HTML element, numbered in document order. Its subtree runs up to ``end`` (exclusive)."""

    number: int
    tag: str
    attributes: dict[str, str]
    parent: int
    end: int = 0
    children: list[int] = field(default_factory=list)


class PageTree(HTMLParser):
    """Parser that collects a page's ``elements``, rooted at the body, and its visible ``texts``.

    Each text node is paired with the index of its element. Block boundaries are recorded as a space
    attached to the body.
    """

    def __init__(self, html: str) -> None:
        super().__init__()
        self.elements = [Element(0, "body", {}, 0)]
        self.texts: list[tuple[int, str]] = []
        self._open = [0]
        self._open_by_tag: dict[str, list[int]] = defaultdict(list)
        self._unseen: int | None = None
        self.feed(html)
        self.close()
        for index in self._open:
            self.elements[index].end = len(self.elements)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("html", "head", "body"):
            return
        if tag in BLOCK_TAGS and self._innermost(["p"]) >= (self._unseen or 0):
            self._close(self._innermost(["p"]))
        if tag in IMPLICIT_CLOSE_RULES:
            sibling, parent = map(self._innermost, IMPLICIT_CLOSE_RULES[tag])
            if sibling > parent:
                self._close(sibling)
        if tag in BLOCK_TAGS or tag == "br":
            self._break()

        attributes = {name: value or "" for name, value in attrs}
        element = Element(len(self.elements), tag, attributes, self._open[-1])
        self.elements.append(element)
        self.elements[element.parent].children.append(element.number)
        self._open.append(element.number)
        self._open_by_tag[tag].append(element.number)
        if tag in VOID_TAGS:
            self._close(element.number)
        elif self._unseen is None and (tag in NON_TEXT_TAGS or _is_hidden(attributes)):
            self._unseen = element.number

    def handle_endtag(self, tag: str) -> None:
        self._close(self._innermost([tag]))
        if tag in BLOCK_TAGS or tag == "br":
            self._break()

    def handle_data(self, data: str) -> None:
        if self._unseen is None:
            self.texts.append((self._open[-1], data))

    def parse_marked_section(self, i: int, report: bool = True) -> int:
        """Parse ``<![`` as the start of a comment, as browsers do. The base class may raise."""
        return self.parse_bogus_comment(i, report)

    def _break(self) -> None:
        if self._unseen is None:
            self.texts.append((0, " "))

    def _innermost(self, tags: list[str]) -> int:
        """Return the index of the innermost open element with one of ``tags``, or 0 (the body)."""
        return max(
            (stack[-1] for tag in tags if (stack := self._open_by_tag[tag])), default=0
        )

    def _close(self, index: int) -> None:
        """Close an element and its open descendants. The body stays open."""
        while index and self._open[-1] >= index:
            element = self.elements[self._open.pop()]
            element.end = len(self.elements)
            self._open_by_tag[element.tag].pop()
            if element.number == self._unseen:
                self._unseen = None


def _is_hidden(attributes: dict[str, str]) -> bool:
    return "hidden" in attributes or bool(
        HIDDEN_STYLE.search(attributes.get("style", ""))
    )
