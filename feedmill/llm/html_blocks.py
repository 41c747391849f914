"""Split a web page into text blocks, excluding elements that the markup identifies as boilerplate."""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

# HTML tags grouped by how they affect text flow.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i ins kbd mark nobr q ruby s samp small span strike "
    "strong sub sup time tt u var".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_TEXT_BLOCK_TAGS = _HEADING_TAGS | set(
    "blockquote caption dd dl dt figcaption figure li ol p pre ul".split()
)
_HEAD_CONTENT_TAGS = frozenset(
    "base link meta noscript script style template title".split()
)
_SIBLING_CLOSED_TAGS = frozenset("a dd dt li option p td th tr".split())

# Tags, ARIA roles and class/id keywords that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer head iframe label legend menu nav noscript object option script select "
    "style svg template textarea title video".split()
)
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search".split()
)
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts alert announcement banner breadcrumb breadcrumbs "
    "comment comments consent cookie cookies copyright disclaimer discussion foot footer form gdpr login masthead "
    "menu modal nav navbar navigation newsletter notice pager pagination popup promo promotion recommended related "
    "replies reply responses share sharing side sidebar signup social sponsor sponsored subscribe teaser toolbar "
    "topbar widget".split()
)
# Class names or ids that identify the article.
_ARTICLE_NAME_PATTERN = re.compile(
    r"(?:^|\s)(?:article|entry|post|story)(?:[-_]?(?:body|content|text))?(?:\s|$)"
)
_MAIN_NAME_PATTERN = re.compile(r"(?:^|\s)(?:main|content|main[-_]?content)(?:\s|$)")
# Modifier classes, such as `has-sidebar`, describe the page's state or topic rather than the element.
_MODIFIER_CLASS_PATTERN = re.compile(r"(?:^|\s)(?:category|has|no|tag|with)[-_]\S*")
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Longer than a site name and tagline, so a site header is not mistaken for a page wrapper.
_MIN_WRAPPED_CHARS = 200


class Element:
    """An open HTML element and the context inherited from its ancestors.

    `block` is the nearest block-level element, and `container` the nearest that is not a paragraph, list
    or similar. `article` and `suspect` are the nearest elements marked as the article and as suspected
    boilerplate. Elements share a `path` if their tags and names match up to the root. `in_main` is a
    weaker signal than `article`, since the main content area often includes comments.
    """

    def __init__(
        self, tag: str, parent: Element | None, attributes: dict[str, str | None]
    ) -> None:
        names = (
            " ".join(
                filter(None, map(attributes.get, ("class", "id", "itemprop", "role")))
            )
            if attributes
            else ""
        )
        self.tag, self.parent = tag, parent
        self.path = hash((parent and parent.path, tag, names))
        self.is_named = bool(names) or tag == "section"
        self.block = parent.block if parent and tag in _INLINE_TAGS else self
        self.container = (
            parent.container
            if parent and (tag in _INLINE_TAGS or tag in _TEXT_BLOCK_TAGS)
            else self
        )
        self.in_link = "href" in attributes or bool(parent and parent.in_link)
        self.is_furniture = bool(parent and parent.is_furniture) or _is_boilerplate(
            tag, attributes
        )
        self.in_main = tag == "main" or bool(
            parent
            and parent.in_main
            or names
            and _MAIN_NAME_PATTERN.search(names.lower())
        )
        self.article = parent and parent.article
        self.suspect = parent and parent.suspect
        if (names or tag in ("article", "form", "header")) and tag not in (
            "html",
            "body",
            "main",
        ):
            self._read_marks(names)

    def _read_marks(self, names: str) -> None:
        tokens = {
            self.tag,
            *(
                token.lower()
                for token in _NAME_TOKEN_PATTERN.findall(
                    _MODIFIER_CLASS_PATTERN.sub("", names)
                )
            ),
        }
        is_page_header = "header" in tokens and not self.article
        # Per the HTML standard, a nested article represents a comment on the outer article.
        is_comment = (
            self.tag == "article" and self.article and self.article.tag == "article"
        )
        if is_page_header or is_comment or tokens & _BOILERPLATE_KEYWORDS:
            self.suspect = self
        elif (
            self.tag == "article"
            or not self.article
            and _ARTICLE_NAME_PATTERN.search(names.lower())
        ):
            self.article = self


class Block(NamedTuple):
    """Text between two block-level tags, with whitespace collapsed."""

    text: str
    link_density: float
    ends_in_link: bool
    element: Element

    @property
    def is_title(self) -> bool:
        """Whether the block is an `h1` heading."""
        return self.element.tag == "h1"

    @property
    def is_heading(self) -> bool:
        """Whether the block is a heading of any level."""
        return self.element.tag in _HEADING_TAGS

    @property
    def container(self) -> Element:
        """The nearest enclosing element that is not a paragraph, list or similar."""
        return self.element.container


def split_blocks(html: str) -> list[Block]:
    """Return the text blocks not marked as boilerplate, in document order.

    Some sites wrap the whole page in a form, or in an element with a name like `sidebar-layout`. A
    suspected boilerplate element is therefore kept if it contains the title and most of the page's text.
    """
    parser = _BlockParser()
    parser.feed(html)
    parser.close()
    char_counts: Counter[Element | None] = Counter()
    for block in parser.blocks:
        char_counts[block.element.suspect] += len(block.text)
    suspects_with_title = {
        block.element.suspect for block in parser.blocks if block.is_title
    }
    wrappers = {
        suspect
        for suspect in suspects_with_title
        if char_counts[suspect] > max(4 * char_counts[None], _MIN_WRAPPED_CHARS)
    }
    return [
        block
        for block in parser.blocks
        if not block.element.suspect or block.element.suspect in wrappers
    ]


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.blocks: list[Block] = []
        self._current = Element("", None, {})
        self._open: Counter[str] = Counter()
        self._parts: list[str] = []
        self._link_chars, self._ends_in_link = 0, False

    def handle_starttag(
        self, tag: str, attributes: list[tuple[str, str | None]]
    ) -> None:
        if self._current.tag == "head" and tag not in _HEAD_CONTENT_TAGS:
            self.handle_endtag("head")
        if tag in _VOID_TAGS:
            if tag == "br":
                self._parts.append(" ")
            elif tag == "hr":
                self._end_block()
            return
        if tag in _SIBLING_CLOSED_TAGS and tag in (
            self._current.tag,
            self._current.block.tag,
        ):
            self.handle_endtag(tag)
        elif (
            self._current.block.tag == "p"
            and tag not in _INLINE_TAGS
            and tag not in _BOILERPLATE_TAGS
        ):
            self.handle_endtag("p")
        if tag not in _INLINE_TAGS:
            self._end_block()
        self._current = Element(tag, self._current, dict(attributes))
        self._open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        closed_tag = None
        while self._open[tag] and closed_tag != tag:
            closed_tag = self._current.tag
            if closed_tag not in _INLINE_TAGS:
                if tag in _INLINE_TAGS:
                    return
                self._end_block()
            self._open[closed_tag] -= 1
            self._current = self._current.parent

    def handle_data(self, data: str) -> None:
        element = self._current
        if element.is_furniture or element.suspect is not element.block.suspect:
            return
        self._parts.append(data)
        if not data.isspace():
            self._ends_in_link = element.in_link
            self._link_chars += len("".join(data.split())) if element.in_link else 0

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Parse `<![...` as a comment, as browsers do, instead of failing on an unknown keyword."""
        return self.parse_bogus_comment(start, report)

    def close(self) -> None:
        """Flush the last block, discarding any truncated tag or comment at the end of the input."""
        if re.match(r"<[a-zA-Z/!?]", self.rawdata):
            self.rawdata = ""
        super().close()
        self._end_block()

    def _end_block(self) -> None:
        if not self._parts:
            return
        if words := "".join(self._parts).split():
            text = " ".join(words)
            link_density = self._link_chars / (len(text) - len(words) + 1)
            self.blocks.append(
                Block(text, link_density, self._ends_in_link, self._current.block)
            )
        self._parts, self._link_chars = [], 0


def _is_boilerplate(tag: str, attributes: dict[str, str | None]) -> bool:
    return tag in _BOILERPLATE_TAGS or bool(
        attributes
        and tag not in ("html", "body")
        and (
            attributes.get("role") in _BOILERPLATE_ROLES
            or "hidden" in attributes
            or attributes.get("aria-hidden") == "true"
            or _HIDDEN_STYLE_PATTERN.search(attributes.get("style") or "")
        )
    )
