"""Parse an HTML page into a token stream of structural tags and the text blocks between them.

Elements that the markup identifies as boilerplate are removed here. Many of them, such as ads and
user comments, vary from page to page, so cross-page comparison would not detect them.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Collection
from enum import IntEnum
from html import unescape
from itertools import accumulate
from typing import NamedTuple

# Unterminated markup extends to the end of the page, as in a browser, so scanning is linear.
_MARKUP = re.compile(
    r"""<!-- (?: -?> | .*? (?: --!?> | \Z))
      | <(?P<raw> script|style|textarea|title) (?=[\s>]) (?![^>]*/>) .*? (?: </(?P=raw)[^>]*>? | \Z)
      | <(?P<end> /?) (?P<tag> [a-z][^\s/>]*) (?P<rest> (?: =\s*+(?:"[^"]*"|'[^']*') | [^>])*+) >?
      | <[!?/] [^>]* >?""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*+=\s*+("[^"]*"|'[^']*'|\S*))?""")
# Truncate to eight digits: that already exceeds the Unicode range, and Python rejects integer
# strings with thousands of digits.
_NUMERIC_CHAR_REF = re.compile(r"&#0*([0-9]{1,8})[0-9]*")

# HTML tags grouped by their effect on text extraction.
_ROOT_TAGS = frozenset("html body".split())
_CONTAINER_TAGS = frozenset("article div main section td".split())
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q "
    "rp rt ruby s samp small span strike strong sub sup svg time tt u var wbr".split()
)
_SIBLING_CLOSED_TAGS = frozenset("dd dt li option td th tr".split())
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form iframe menu nav noscript object select svg "
    "template video".split()
)

# Keywords in a class, id or role attribute that indicate boilerplate.
_BOILERPLATE_NAMES = frozenset(
    "ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs "
    "comment comments complementary consent contentinfo cookie cookies copyright dialog "
    "discussion foot footer gdpr login masthead menu modal nav navbar navigation newsletter "
    "notice pager pagination popup promo recommended related replies reply responses search "
    "share sharing sidebar signup social sponsor sponsored subscribe teaser toolbar topbar "
    "trending widget".split()
)
# Classes that describe a layout or a topic, like "has-sidebar" or "tag-social".
_MODIFIER_CLASS = re.compile(r"(?i)\b(?:has|no|with|without|tag|category)[-_]\S*")
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"(?i)display\s*:\s*none|visibility\s*:\s*hidden")

# Outside an article, blocks above this link density are treated as navigation.
MAX_LINK_DENSITY = 0.7
# Minimum fraction of the page text that a zone without the title needs to count as main content.
MIN_MAIN_CONTENT_RATIO = 0.25


class Zone(IntEnum):
    """Page region type inferred from the markup. ``FURNITURE`` denotes boilerplate."""

    FURNITURE = 0
    PAGE = 1
    MAIN = 2
    ARTICLE = 3


def page_stream(html: str) -> tuple[bool, str]:
    """Return whether the markup identifies an article, and the page's token stream.

    Each line of the stream contains space-separated tokens. Lines alternate between tags and text
    blocks, starting and ending with tags. Any input is accepted, including malformed HTML.
    """
    page = _Page(html)
    if page.wrappers and not page.declares_content():
        unwrapped = _Page(html, harmless=page.wrappers)
        if page.chars() < MIN_MAIN_CONTENT_RATIO * unwrapped.chars():
            page = unwrapped
    is_article, content_indices = page.content()
    lines, tags = [], ["<"]
    for index, (zone, part) in enumerate(page.parts):
        if zone is None:
            tags.append(part)
        elif index in content_indices:
            lines += [" ".join(tags) or "<", part]
            tags = []
    return is_article, "\n".join([*lines, " ".join([*tags, ">"])])


class _Element(NamedTuple):
    tag: str
    attributes: str
    zone: Zone
    innermost_block: str
    first_part: int


class _Page:
    """A parsed page. ``parts`` holds ``(zone, text)`` for text blocks and ``(None, tag)`` for tags.

    If the title is inside boilerplate, ``wrappers`` holds its ancestors. These may be false
    positives, such as a form wrapping the whole page; pass them as ``harmless`` to exempt them.
    """

    def __init__(self, html: str, harmless: Collection[tuple[str, str]] = ()) -> None:
        self.parts: list[tuple[Zone | None, str]] = []
        self.wrappers: set[tuple[str, str]] = set()
        self._harmless = harmless
        self._stack = [_Element("", "", Zone.PAGE, "", 0)]
        self._open: Counter[str] = Counter()
        self._text: list[str] = []
        self._text_zone, self._link_chars = Zone.PAGE, 0
        self._title: int | None = None
        # Closed ancestors of the title, innermost first, as (element, depth, end index).
        self._around_title: list[tuple[_Element, int, int]] = []
        pos = 0
        for match in _MARKUP.finditer(html):
            self._add_text(html[pos : match.start()])
            pos = match.end()
            if match["end"]:
                self._close(match["tag"].lower())
            elif match["tag"]:
                self._start(match["tag"].lower(), match["rest"])
        self._add_text(html[pos:])
        self._end_block("</>")

    def chars(self) -> int:
        """Return the total length of the non-boilerplate text."""
        return sum(len(part) for zone, part in self.parts if zone)

    def declares_content(self) -> bool:
        """Return whether any non-boilerplate text is marked as a title, main content or article."""
        return self._title is not None or any(
            zone and zone > Zone.PAGE for zone, _ in self.parts
        )

    def content(self) -> tuple[bool, set[int]]:
        """Return whether an article was detected, and the part indices of candidate main content.

        Candidates are the blocks in the highest zone that contains the title or a quarter of the
        text. If one element contains the title, several blocks and half of the candidate text,
        only its blocks are returned. An explicit article is never narrowed to a descendant.
        """
        min_chars = MIN_MAIN_CONTENT_RATIO * self.chars()
        for min_zone in (Zone.ARTICLE, Zone.MAIN, Zone.PAGE):
            sizes = [
                len(part) * (zone is not None and zone >= min_zone)
                for zone, part in self.parts
            ]
            if sum(sizes) >= min_chars or (
                self._title is not None and sizes[self._title]
            ):
                break
        chars, blocks = (
            list(accumulate(map(cast, sizes), initial=0)) for cast in (int, bool)
        )
        for element, _, end in self._around_title:
            start = element.first_part
            if element.zone == Zone.ARTICLE and element.tag != "article":
                continue
            if (
                2 * (chars[end] - chars[start]) >= chars[-1]
                and blocks[end] - blocks[start] > 2
            ):
                return True, {index for index in range(start, end) if sizes[index]}
        return min_zone == Zone.ARTICLE, {
            index for index, size in enumerate(sizes) if size
        }

    def _start(self, tag: str, attributes: str) -> None:
        is_inline = tag in _INLINE_TAGS
        is_void = tag in _VOID_TAGS or _is_self_closed(attributes)
        if not is_inline and not is_void:
            self._close("p")
            if tag in _SIBLING_CLOSED_TAGS and self._stack[-1].innermost_block == tag:
                self._close(tag)
        if not is_inline:
            self._end_block(f"<{tag}>")
        if is_void:
            return
        parent = self._stack[-1]
        # In a code block, a class such as "comment" is only used for syntax highlighting.
        is_exempt = (tag, attributes) in self._harmless or (
            tag == "span" and self._open["pre"]
        )
        zone = (
            parent.zone if is_exempt else _classify_zone(tag, attributes, parent.zone)
        )
        if (
            tag == "h1"
            and zone == Zone.FURNITURE
            and not (self.wrappers or self._open["header"])
        ):
            self.wrappers = {element[:2] for element in self._stack}
        if self._around_title:
            # A matching sibling means the title's container is only one section of the article.
            container, depth, _ = self._around_title[-1]
            if (*container[:2], depth) == (tag, attributes, len(self._stack)):
                self._around_title.clear()
        block_tag = parent.innermost_block if is_inline else tag
        self._stack.append(_Element(tag, attributes, zone, block_tag, len(self.parts)))
        self._open[tag] += 1

    def _close(self, tag: str) -> None:
        if not self._open[tag]:
            if self._text and tag in ("p", "br"):
                self._text.append(" ")
            return
        if tag not in _INLINE_TAGS:
            self._end_block(f"</{tag}>")
        while (element := self._stack.pop()).tag != tag:
            self._open[element.tag] -= 1
        self._open[tag] -= 1
        if (
            self._title is not None
            and element.first_part <= self._title
            and tag in _CONTAINER_TAGS
        ):
            self._around_title.append((element, len(self._stack), len(self.parts)))

    def _add_text(self, text: str) -> None:
        if text and (zone := self._stack[-1].zone) != Zone.FURNITURE:
            text = unescape(_NUMERIC_CHAR_REF.sub(r"&#\1", text))
            self._text.append(text)
            self._text_zone = zone
            if self._open["a"]:
                self._link_chars += sum(map(str.isalnum, text))

    def _end_block(self, token: str) -> None:
        if self._text:
            text = " ".join("".join(self._text).split())
            link_len = self._link_chars if self._text_zone < Zone.ARTICLE else 0
            if text and not (
                link_len and link_len > MAX_LINK_DENSITY * sum(map(str.isalnum, text))
            ):
                if self._title is None and self._open["h1"]:
                    self._title = len(self.parts)
                self.parts.append((self._text_zone, text))
            self._text, self._link_chars = [], 0
        if self._stack[-1].zone != Zone.FURNITURE:
            self.parts.append((None, token))


def _is_self_closed(attributes: str) -> bool:
    """Return whether a tag is self-closing, ignoring slashes in values such as ``href=/a/``."""
    return attributes.endswith("/") and _ATTRIBUTE.sub(" ", attributes).endswith("/")


def _classify_zone(tag: str, attributes: str, parent_zone: Zone) -> Zone:
    if tag in _ROOT_TAGS:
        return parent_zone
    attrs = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attributes)
    }
    if (
        tag in _BOILERPLATE_TAGS
        or "hidden" in attrs
        or _HIDDEN_STYLE.search(attrs.get("style", ""))
    ):
        return Zone.FURNITURE
    if tag == "main" or attrs.get("role") == "main":
        return max(parent_zone, Zone.MAIN)
    names = _names(attrs) if attrs and tag not in _HEADING_TAGS else frozenset()
    is_page_header = parent_zone < Zone.MAIN and (tag == "header" or "header" in names)
    if parent_zone == Zone.FURNITURE or is_page_header or names & _BOILERPLATE_NAMES:
        return Zone.FURNITURE
    return (
        Zone.ARTICLE
        if tag == "article" or attrs.get("role") == "article"
        else parent_zone
    )


def _names(attrs: dict[str, str]) -> set[str]:
    labels = " ".join(attrs.get(name, "") for name in ("class", "id", "role"))
    return {
        part.lower() for part in _NAME_PART.findall(_MODIFIER_CLASS.sub("", labels))
    }
