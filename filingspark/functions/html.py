"""Lenient HTML element extraction (a per-page helper for ``mapInArrow`` passes).

Builds the element list of one page with the standard library's ``html.parser``:
document order, lower-case tag, id, classes, href, the element's own text and its
full visible text, and its ancestors. Unclosed tags are closed the way browsers
close them in the common cases: a new ``a`` closes an open ``a``, a new ``li``
closes an open ``li``, block starts close an open ``p``, and an end tag closes
everything opened after its start tag. Script, style and head content is no text. An
element is visible unless the attributes of it or of one around it hide it.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from html.parser import HTMLParser

VOID = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
HIDDEN = frozenset("script style head title template noscript".split())
_NOT_SHOWN = re.compile(r"(?:^|;)\s*(?:display\s*:\s*none|visibility\s*:\s*hidden)\b", re.I)
CLOSES_P = frozenset("p div ul ol li table h1 h2 h3 h4 h5 h6 pre blockquote section article form".split())


@dataclass
class Element:
    ordinal: int
    tag: str
    attrs: dict[str, str]
    parent: int | None
    hidden: bool
    visible: bool
    own_text: list[str] = field(default_factory=list)
    text: list[str] = field(default_factory=list)

    @property
    def classes(self) -> list[str]:
        return (self.attrs.get("class") or "").split()


class _Builder(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.elements: list[Element] = []
        self.stack: list[int] = []
        self.base_href: str | None = None

    def _close_through(self, tag: str, stop: frozenset[str] = frozenset()) -> None:
        for pos in range(len(self.stack) - 1, -1, -1):
            t = self.elements[self.stack[pos]].tag
            if t == tag:
                del self.stack[pos:]
                return
            if t in stop:
                return

    def handle_starttag(self, tag, attrs):
        if tag == "a":
            self._close_through("a")
        elif tag == "li":
            self._close_through("li", frozenset({"ul", "ol"}))
        if tag in CLOSES_P:
            self._close_through("p", frozenset({"div", "li", "td", "th", "body"}))
        values: dict[str, str] = {}
        for k, v in attrs:
            values.setdefault(k, v or "")
        parent = self.stack[-1] if self.stack else None
        hidden = tag in HIDDEN or (parent is not None and self.elements[parent].hidden)
        visible = not (hidden or "hidden" in values or _NOT_SHOWN.search(values.get("style", ""))) and (
            parent is None or self.elements[parent].visible)
        el = Element(len(self.elements), tag, values, parent, hidden, visible)
        self.elements.append(el)
        if tag == "base" and self.base_href is None and "href" in values:
            self.base_href = values["href"]
        if tag not in VOID:
            self.stack.append(el.ordinal)

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID and self.stack and self.elements[self.stack[-1]].tag == tag:
            self.stack.pop()

    def handle_endtag(self, tag):
        self._close_through(tag)

    def parse_marked_section(self, i, report=1):
        # Browsers read ``<![...`` as a comment; the base class fails on unknown section names.
        return self.parse_bogus_comment(i, report)

    def handle_data(self, data):
        if not self.stack:
            return
        top = self.elements[self.stack[-1]]
        if top.hidden:
            return
        top.own_text.append(data)
        for idx in self.stack:
            self.elements[idx].text.append(data)


def parse_elements(html: str | None) -> tuple[list[Element], str | None]:
    """Elements of a page in document order, and the first ``<base href>`` if any."""
    b = _Builder()
    if html:
        b.feed(html)
        b.close()
    return b.elements, b.base_href


def ancestors(elements: list[Element], el: Element):
    p = el.parent
    while p is not None:
        yield elements[p]
        p = elements[p].parent


_SIMPLE = re.compile(r"^([A-Za-z][A-Za-z0-9-]*|\*)?((?:[.#][A-Za-z0-9_-]+)*)$")
_PART = re.compile(r"([.#])([A-Za-z0-9_-]+)")


def _simple_matches(el: Element, simple: str) -> bool:
    m = _SIMPLE.match(simple)
    if not m:
        return False
    tag = (m.group(1) or "").lower()
    if tag and tag != "*" and el.tag != tag:
        return False
    for kind, name in _PART.findall(m.group(2)):
        if kind == "#" and el.attrs.get("id") != name:
            return False
        if kind == "." and name not in el.classes:
            return False
    return True


def css_matches(elements: list[Element], el: Element, selector: str) -> bool:
    """Simple CSS: ``tag``, ``.class``, ``#id``, compounds of those, and descendant combinators."""
    parts = selector.split()
    if not parts or any(not p for p in parts):
        return False
    if not _simple_matches(el, parts[-1]):
        return False
    need = parts[:-1]
    for anc in ancestors(elements, el):
        if not need:
            break
        if _simple_matches(anc, need[-1]):
            need.pop()
    return not need


def element_text(el: Element) -> str:
    return "".join(el.text).strip()


def own_text(el: Element) -> str:
    return "".join(el.own_text)
