"""Lenient linear-time HTML parser that turns even malformed markup into a flat list of elements."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from html import unescape

MARKUP_PATTERN = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*(?:"[^"]*"|'[^']*')?)*)>?"""
    r"""|!--(?:-?>|.*?(?:--!?>|\Z))|[!?/][^>]*>?)""",
    re.DOTALL,
)
ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#0*([0-9]{1,8})[0-9]*")

# End tag patterns for raw text elements, whose content is neither markup nor visible text.
RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE)
    for tag in "iframe noembed noframes noscript script style textarea title".split()
}
# Elements that have no end tag.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements that separate the text before them from the text after them.
BLOCK_TAGS = HEADING_TAGS | frozenset(
    """address article aside blockquote body br caption center dd details dialog div dl dt fieldset
    figcaption figure footer form header hgroup hr legend li main menu nav ol p pre section summary
    table tbody td tfoot th thead tr ul""".split()
)
# Inline elements whose end tag is ignored as misnested while a block is open inside them.
FORMATTING_TAGS = frozenset(
    "b big code em font i s small span strike strong sub sup tt u".split()
)
# Open blocks implicitly closed by each start tag. Every block also closes an open paragraph.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "p": HEADING_TAGS,
    **dict.fromkeys(HEADING_TAGS, HEADING_TAGS),
}


class Element:
    """A node spanning the page's ``texts[start:end]``. ``own_chars`` counts only direct text."""

    __slots__ = (
        "tag",
        "attributes",
        "index",
        "parent",
        "block",
        "start",
        "end",
        "own_chars",
    )

    def __init__(
        self,
        tag: str,
        attributes: dict[str, str],
        index: int,
        parent: Element | None,
        start: int,
    ) -> None:
        self.tag = tag
        self.attributes = attributes
        self.index = index
        self.parent = parent
        self.block: Element = self if tag in BLOCK_TAGS else parent.block
        self.start = self.end = start
        self.own_chars = 0

    def path(self) -> Iterator[Element]:
        """Yield this element and its ancestors, up to the body."""
        element = self
        while element:
            yield element
            element = element.parent


class Page:
    """A parsed page: its ``elements`` in document order, body first, and its decoded ``texts``.

    A space is inserted into ``texts`` at every block boundary.
    """

    def __init__(self, html: str) -> None:
        self.texts: list[str] = []
        self.elements = [body := Element("body", {}, 0, None, 0)]
        self._current = body
        self._open: dict[str, list[Element]] = defaultdict(list)
        pos = int(html.startswith("\ufeff"))
        while match := MARKUP_PATTERN.search(html, pos):
            if match.start() > pos:
                self._add_text(html[pos : match.start()])
            pos = match.end()
            is_end_tag, tag, raw_attrs = match.groups()
            if not tag or (tag := tag.lower()) in ("html", "head", "body"):
                continue
            is_self_closing = raw_attrs.endswith("/") and raw_attrs[-2:-1] in " \"'"
            if is_end_tag:
                self._end(tag)
            elif tag not in RAW_TEXT_END_PATTERNS:
                self._start(tag, raw_attrs, is_self_closing or tag in VOID_TAGS)
            elif not is_self_closing:
                pos = RAW_TEXT_END_PATTERNS[tag].search(html, pos).start()
        self._add_text(html[pos:])
        for element in self._current.path():
            element.end = len(self.texts)

    def _add_text(self, text: str) -> None:
        if "&" in text:
            # Truncate numeric references first: Python rejects integers with thousands of digits.
            text = unescape(OVERLONG_CHAR_REF_PATTERN.sub(r"&#\1", text))
        self.texts.append(text)
        self._current.own_chars += len(text.strip())

    def _start(self, tag: str, raw_attrs: str, is_empty: bool) -> None:
        if tag in BLOCK_TAGS:
            to_close = IMPLIED_END_TAGS.get(tag, ())
            while tag != "br" and (
                (block := self._current.block).tag == "p" or block.tag in to_close
            ):
                self._close(block)
            self.texts.append(" ")
        elif (
            tag == "a"
            and self._open["a"]
            and self._open["a"][-1].block is self._current.block
        ):
            self._end("a")
        attributes = {
            name.lower(): "".join(value)
            for name, *value in ATTRIBUTE.findall(raw_attrs)
        }
        element = Element(
            tag, attributes, len(self.elements), self._current, len(self.texts)
        )
        self.elements.append(element)
        if not is_empty:
            self._current = element
            self._open[tag].append(element)

    def _end(self, tag: str) -> None:
        if open_elements := self._open[tag]:
            if (
                tag not in FORMATTING_TAGS
                or open_elements[-1].block is self._current.block
            ):
                self._close(open_elements[-1])
        elif tag in BLOCK_TAGS:
            self.texts.append(" ")

    def _close(self, outermost: Element) -> None:
        while self._current is not outermost.parent:
            element, self._current = self._current, self._current.parent
            self._open[element.tag].pop()
            element.end = len(self.texts)
            if element.block is element:
                self.texts.append(" ")
