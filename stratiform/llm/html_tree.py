"""Block structure of HTML pages: a tree of block elements with the text that each holds."""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser

BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption"
    " figure footer form h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre section summary table"
    " tbody td tfoot th thead tr ul".split()
)
"""Elements that start a block of their own."""

HIDDEN = frozenset(
    "head script style noscript template svg iframe object canvas audio video select button textarea"
    " datalist title".split()
)
"""Elements whose text is never shown as page text."""

_HEAD_PARTS = frozenset("head base basefont bgsound link meta noframes noscript script style template title".split())
"""Elements that can stand in a head; any other ends it."""

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
"""Elements without an end tag."""

_CLOSED_BY = {
    "p": BLOCKS - {"html", "body", "tbody", "td", "tfoot", "th", "thead", "tr", "caption"},
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
}


@dataclass
class Node:
    """A block element; ``parent`` and the places in ``blocks`` are indices. ``outer``: directly in the page's body."""

    tag: str
    hints: str
    parent: int
    letters: int = 0
    linked: int = 0
    blocks: list[int] = field(default_factory=list)
    outer: bool = False


class PageTree(HTMLParser):
    """Nodes in page order (parents before children) and text blocks in page order.

    Inline elements don't part text; white space inside a block counts as one space. A hidden element without
    an end tag hides only what comes before the next block or the end of the block around it.
    """

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.nodes = [Node("html", "", -1)]
        self.blocks: list[str] = []
        self._open: list[tuple[str, int]] = [("html", 0)]
        self._hidden: list[str] = []
        self._loose = False
        self._events: list[tuple[str, str, list[tuple[str, str | None]]]] = []
        self._links = 0
        self._text: list[str] = []
        self._linked = 0
        self.feed(html)
        self.close()
        unclosed = self._unclosed()
        for place, (kind, value, attrs) in enumerate(self._events):
            if kind == "start":
                self._start(value, attrs, place in unclosed)
            elif kind == "end":
                self._end(value)
            else:
                self._data(value)
        self._events = []
        self._end_block()

    def _unclosed(self) -> set[int]:
        """Places of hidden elements whose end tag is missing within the block around them."""
        unclosed, opened, count = set(), [], Counter()
        for place, (kind, tag, _) in enumerate(self._events):
            if kind == "start" and tag in HIDDEN | BLOCKS and tag not in VOID:
                opened.append((tag, place))
                count[tag] += 1
            elif kind == "end" and count[tag]:
                while True:
                    name, at = opened.pop()
                    count[name] -= 1
                    if name == tag:
                        break
                    if name in HIDDEN:
                        unclosed.add(at)
        return unclosed | {at for name, at in opened if name in HIDDEN}

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self._events.append(("start", tag, attrs))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in HIDDEN:
            self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        self._events.append(("end", tag, []))

    def handle_data(self, data: str) -> None:
        self._events.append(("data", data, []))

    def _end_block(self) -> None:
        text = " ".join("".join(self._text).split())
        if text:
            node = self.nodes[self._open[-1][1]]
            node.blocks.append(len(self.blocks))
            node.letters += len(text)
            node.linked += min(self._linked, len(text))
            self.blocks.append(text)
        self._text, self._linked = [], 0

    def _start(self, tag: str, attrs: list[tuple[str, str | None]], unclosed: bool) -> None:
        if tag == "body" or self._hidden == ["head"] and tag not in _HEAD_PARTS:
            self._hidden.clear()
        if tag in HIDDEN and unclosed and tag != "head":
            self._loose = True
        elif tag in HIDDEN:
            self._hidden.append(tag)
        elif tag in BLOCKS and not self._hidden:
            self._loose = False
        if self._hidden or self._loose:
            return
        if tag == "br":
            self._text.append(" ")
        elif tag == "a":
            self._links += 1
        if tag not in BLOCKS:
            return
        self._end_block()
        if tag in VOID or tag == "html":
            return
        if tag in _CLOSED_BY.get(self._open[-1][0], ()):
            self._open.pop()
        hints = " ".join(v for k, v in attrs if v and k in ("class", "id", "role", "aria-label"))
        self.nodes.append(Node(tag, hints, self._open[-1][1], outer=self._open[-1][0] in ("html", "body")))
        self._open.append((tag, len(self.nodes) - 1))
        self._links = 0

    def _end(self, tag: str) -> None:
        if self._hidden:
            if tag in self._hidden:
                while self._hidden.pop() != tag:
                    pass
            return
        if tag == "a":
            self._links = max(0, self._links - 1)
        if tag in BLOCKS:
            self._loose = False
            self._end_block()
            if any(tag == name for name, _ in self._open[1:]):
                while self._open.pop()[0] != tag:
                    pass

    def _data(self, data: str) -> None:
        if self._hidden == ["head"] and data.strip():
            self._hidden.clear()
        if not self._hidden and not self._loose:
            self._text.append(data)
            if self._links:
                self._linked += len(data)
