"""Main content extraction from web pages by composite text density (Sun, Song and Liao, 2011).

Articles have a high text-to-tag ratio and few links, while menus have the opposite. Each element
gets a density from those counts, and a *density sum* over its children. The article is the subtree
with the largest sum. The minimum density on the path from there to the body is the threshold for
other elements: similar subtrees that meet it are included, and link-heavy blocks below it are not.

Density alone cannot distinguish a long comment or legal notice from the article, so elements whose
tag, role or class marks them as *boilerplate* are excluded from both the sums and the output. So
are repeated blocks that each start with a byline or a link, such as comments and teasers.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from math import e, inf, log
from string import digits

import pyarrow as pa
from pyspark.sql import DataFrame

from tramlake.llm.batches import extend
from tramlake.llm.documents import sanitize_text
from tramlake.llm.html_tree import BLOCK_TAGS, HEADING_TAGS, Element, Page

# Tags, ARIA roles and class or id keywords that identify boilerplate.
BOILERPLATE_TAGS = frozenset(
    """aside audio button canvas datalist dialog footer form menu nav object select svg template
    video""".split()
)
BOILERPLATE_ROLES = frozenset(
    """alert alertdialog banner complementary contentinfo dialog form menu menubar navigation
    search""".split()
)
BOILERPLATE_KEYWORDS = frozenset(
    """ad ads adsbygoogle advert advertisement advertising adverts aside banner breadcrumb
    breadcrumbs comment commentlist comments consent cookie cookies copyright disqus foot footer
    gdpr masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo
    recommended related replies reply share sharing side sidebar signup social sponsor sponsored
    subscribe toolbar topbar""".split()
)
ARTICLE_KEYWORDS = frozenset("article entry post story".split())
# Modifier classes such as has-sidebar or tag-social do not indicate an element's purpose.
MODIFIER_CLASS_PATTERN = re.compile(
    r"(?<!\S)(?:category|has|no|tag|with|without)[-_]\S*"
)
NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z0-9]+|[A-Z]+")
HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

CONTAINER_TAGS = frozenset("article body center div form main td".split())
BOX_TAGS = frozenset("div dl ol section table td ul".split())
ENTRY_TAGS = frozenset("article div li".split())
BYLINE_TAGS = frozenset("b cite span strong time".split())

# Without this floor, short and long blocks would score alike on pages with almost no links.
MIN_LINK_RATIO = 0.1


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Add a ``text`` column with the article from each page's full ``html``, without a shuffle.

    Character references are decoded, and whitespace within and between blocks is collapsed to one
    space. The text is empty for null or empty HTML and for pages that contain only boilerplate.
    Malformed markup is parsed on a best-effort basis. Density ties go to the first subtree.
    """

    def extract_batch(batch: pa.RecordBatch) -> list[list[str]]:
        return [[extract_page_text(html) for html in batch["html"].to_pylist()]]

    return extend(pages, [sanitize_text("html")], extract_batch, "text string")


def composite_density(
    chars: int, tags: int, link_chars: int, links: int, page_link_ratio: float
) -> float:
    """Compute characters per tag, penalized by the proportion of link characters and link tags."""
    if not chars:
        return 0.0
    tags = tags or 1
    base = log(
        chars / (chars - link_chars or 1) * link_chars + page_link_ratio * chars + e
    )
    return chars / tags * log(chars / (link_chars or 1) * tags / (links or 1), base)


def extract_page_text(html: str) -> str:
    """Extract the article text from a single HTML page."""
    page = Page(html)
    densities = _Densities(page.elements)
    fragments = [" "] * len(page.texts)
    subtrees, threshold = densities.article()
    for subtree in _filter_outermost(subtrees):
        fragments[subtree.start : subtree.end] = page.texts[subtree.start : subtree.end]
    for subtree in _filter_outermost(densities.left_out(subtrees, threshold)):
        fragments[subtree.start : subtree.end] = [""] * (subtree.end - subtree.start)
    return " ".join("".join(fragments).split())


class _Densities:
    """Counts, densities and density sums of a page's subtrees, in lists indexed by element."""

    def __init__(self, elements: list[Element]) -> None:
        self.elements = elements
        self.chars = [element.own_chars for element in elements]
        self.link_chars, self.links, tag_counts = (
            [0] * len(elements) for _ in range(3)
        )
        self.holds_title = [element.tag == "h1" for element in elements]
        self.holds_main = [_is_main(element) for element in elements]
        for element in elements[:0:-1]:
            idx = element.index
            parent_idx = element.parent.index
            is_link = _is_link(element)
            if is_link:
                self.link_chars[idx] = self.chars[idx]
            self.chars[parent_idx] += self.chars[idx]
            self.link_chars[parent_idx] += self.link_chars[idx]
            tag_counts[parent_idx] += tag_counts[idx] + 1
            self.links[parent_idx] += self.links[idx] + is_link
            self.holds_title[parent_idx] |= self.holds_title[idx]
            self.holds_main[parent_idx] |= self.holds_main[idx]

        self.is_furniture = self._find_furniture()
        self.content = [
            element for element in elements if not self.is_furniture[element.index]
        ]
        self.with_paragraphs = {
            element.parent for element in self.content if element.tag == "p"
        }
        link_ratio = max(self.link_chars[0] / (self.chars[0] or 1), MIN_LINK_RATIO)
        subtree_counts = zip(
            self.chars, tag_counts, self.link_chars, self.links, strict=True
        )
        self.density = [
            composite_density(*counts, link_ratio) for counts in subtree_counts
        ]
        self.sums = [0.0] * len(elements)
        for element in self.content:
            # Treat an element's direct text as an additional child.
            if not _is_link(element):
                self.sums[element.index] += composite_density(
                    element.own_chars, 1, 0, 0, link_ratio
                )
            if element.parent:
                self.sums[element.parent.index] += self.density[element.index]

    def article(self) -> tuple[list[Element], float]:
        """Return the subtrees that make up the article, and the density threshold."""
        densest = max(self.content, key=lambda element: self.sums[element.index])
        candidates = self._inside(self._declared_article(densest))
        threshold = min(self.density[element.index] for element in densest.path())
        core = self._container(densest, candidates[0])
        if self.link_chars[core.index] == self.chars[core.index]:
            return [], threshold
        subtrees, visited = [core], set(core.path())
        for element in candidates:
            if element.parent in visited and self.density[element.index] >= threshold:
                if element not in visited and self._continues(element, core):
                    subtrees.append(element)
                visited.add(element)
        if not self.holds_title[core.index]:
            subtrees += self._title_and_lead(core)
        return sorted(subtrees, key=lambda subtree: subtree.index), threshold

    def left_out(self, subtrees: list[Element], threshold: float) -> list[Element]:
        """Return the elements to exclude: boilerplate and link-heavy blocks below the threshold."""
        ancestors = set()
        for element in subtrees:
            while element and element not in ancestors:
                ancestors.add(element)
                element = element.parent

        def is_link_block(element: Element) -> bool:
            if element.tag not in BOX_TAGS or element in ancestors:
                return False
            idx = element.index
            return (
                self.density[idx] < threshold
                and 2 * self.link_chars[idx] > self.chars[idx]
            )

        return [
            el
            for el in self.elements
            if self.is_furniture[el.index] or is_link_block(el)
        ]

    def _find_furniture(self) -> list[bool]:
        is_boilerplate = [False] * len(self.elements)
        in_article = [False] * len(self.elements)
        page_prose_chars = self.chars[0] - self.link_chars[0]
        repeated = self._entries_in_series()
        for element in self.elements[1:]:
            idx = element.index
            parent_idx = element.parent.index
            tokens = _tokenize_class_and_id(element)
            is_article = (
                element.tag == "article"
                or _is_main(element)
                or tokens & ARTICLE_KEYWORDS
            )
            in_article[idx] = in_article[parent_idx] or bool(is_article)
            if is_boilerplate[parent_idx]:
                is_boilerplate[idx] = True
            elif element in repeated or _has_boilerplate_markup(
                element, tokens, in_article[idx]
            ):
                # Keep elements that wrap the article, such as a page-wide form or an unclosed menu.
                has_most_prose = (
                    2 * (self.chars[idx] - self.link_chars[idx]) > page_prose_chars
                )
                is_header = element.tag == "header" or "header" in tokens
                wraps_article = (
                    self.holds_title[idx] and has_most_prose and not is_header
                )
                is_boilerplate[idx] = not (wraps_article or self.holds_main[idx])
        return is_boilerplate

    def _entries_in_series(self) -> set[Element]:
        """Find repeated sibling entries that start with a byline or link followed by a block.

        They must have their own wrapper after the start of the article; otherwise they are treated
        as the article itself.
        """
        title_idx = next(
            (element.index for element in self.elements if element.tag == "h1"), 0
        )
        article_start = next(
            (el.index for el in self.elements[title_idx:] if el.tag == "p"), inf
        )
        children: dict[Element, list[Element]] = defaultdict(list)
        for element in self.elements[1:]:
            if element.parent.tag in ENTRY_TAGS and self.chars[element.index]:
                children[element.parent].append(element)
        entries = [
            entry
            for entry, (first, *siblings) in children.items()
            if (
                first.tag in BYLINE_TAGS
                or self.link_chars[first.index] == self.chars[first.index]
            )
            and any(sibling.tag in ("div", "p") for sibling in siblings)
            and entry.parent.index > article_start
            and not self.holds_title[entry.parent.index]
        ]
        counts = Counter((entry.parent, _get_tag_and_class(entry)) for entry in entries)
        return {
            entry
            for entry in entries
            if counts[entry.parent, _get_tag_and_class(entry)] > 1
        }

    def _declared_article(self, densest: Element) -> Element:
        """Return the semantic article or main element if it contains ``densest``, else the body."""
        with_text = [element for element in self.content if self.chars[element.index]]
        articles = [element for element in with_text if element.tag == "article"]
        titled = [element for element in articles if self.holds_title[element.index]]
        untitled = [] if any(element.tag == "h1" for element in with_text) else articles
        for candidates in (titled, untitled, list(filter(_is_main, with_text))):
            if len(candidates) == 1 and candidates[0] in densest.path():
                return candidates[0]
        return self.elements[0]

    def _inside(self, root: Element) -> list[Element]:
        subtree = {root: None}
        for element in self.content:
            if element.parent in subtree:
                subtree[element] = None
        return list(subtree)

    def _container(self, densest: Element, root: Element) -> Element:
        """Resolve the densest paragraph, list or section to its enclosing article container."""
        for element in densest.path():
            if element.tag == "article":
                return element
        block_parents = {
            el.parent.block for el in self.content[1:] if el.tag in BLOCK_TAGS
        }
        element = densest
        while element is not root:
            ancestor_has_title = (
                element.parent.tag != "body" and self.holds_title[element.parent.index]
            )
            is_paragraph = element not in block_parents and ancestor_has_title
            is_titled_section = (
                element.tag == "section" and self.holds_title[element.index]
            )
            if is_titled_section or (
                element.tag in CONTAINER_TAGS and not is_paragraph
            ):
                break
            element = element.parent
        return element

    def _continues(self, element: Element, core: Element) -> bool:
        """Check whether a dense subtree is a continuation of the article container ``core``.

        If there is no class to match on, it also needs at least half the container's density sum.
        """
        if (
            _get_tag_and_class(element) != _get_tag_and_class(core)
            or element not in self.with_paragraphs
        ):
            return False
        if self.holds_title[core.index] and element.index < core.index:
            return False
        return (
            "class" in core.attributes
            or 2 * self.sums[element.index] >= self.sums[core.index]
        )

    def _title_and_lead(self, core: Element) -> list[Element]:
        """Return the last title before ``core``, with its ``article`` or its lead paragraphs."""
        preceding = [element for element in self.content if element.end <= core.start]
        titles = [element for element in preceding if element.tag == "h1"][-1:]
        titles = [
            el for el in titles if self.link_chars[el.index] < self.chars[el.index]
        ]
        ancestors = [
            el for title in titles for el in title.path() if el.end <= core.start
        ]
        return [element for element in ancestors if element.tag == "article"] or [
            element
            for title in titles
            for element in preceding
            if element.parent is title.parent
            and element.index >= title.index
            and (element.tag == "p" or element.tag in HEADING_TAGS)
        ]


def _has_boilerplate_markup(
    element: Element, tokens: set[str], in_article: bool
) -> bool:
    attributes = element.attributes
    if element.tag in BOILERPLATE_TAGS or tokens & BOILERPLATE_KEYWORDS:
        return True
    if (element.tag == "header" or "header" in tokens) and not in_article:
        return True
    return bool(attributes) and (
        attributes.get("role") in BOILERPLATE_ROLES
        or "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or HIDDEN_STYLE_PATTERN.search(attributes.get("style", "")) is not None
    )


def _tokenize_class_and_id(element: Element) -> set[str]:
    """Split an element's class and id into lowercase tokens.

    Links, headings and code are skipped because their class and id describe their text.
    """
    attributes = element.attributes
    if (
        not attributes
        or element.tag == "a"
        or element.block.tag in ("pre", *HEADING_TAGS)
    ):
        return set()
    names = MODIFIER_CLASS_PATTERN.sub(
        "", f"{attributes.get('class', '')} {attributes.get('id', '')}"
    )
    return {token.lower().rstrip(digits) for token in NAME_TOKEN_PATTERN.findall(names)}


def _get_tag_and_class(element: Element) -> tuple[str, str | None]:
    return element.tag, element.attributes.get("class")


def _is_link(element: Element) -> bool:
    return element.tag == "a" and "href" in element.attributes


def _is_main(element: Element) -> bool:
    return element.tag == "main" or element.attributes.get("role") == "main"


def _filter_outermost(elements: list[Element]) -> list[Element]:
    """Drop elements nested inside another in the list. The input must be in document order."""
    outermost: list[Element] = []
    for element in elements:
        if not outermost or element.start >= outermost[-1].end:
            outermost.append(element)
    return outermost
