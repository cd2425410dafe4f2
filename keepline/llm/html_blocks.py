"""Split a web page into leaf text blocks, each with the path of its ancestor elements."""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

# Page zones inferred from the markup alone: main content, boilerplate or unmarked. Most of the web is unmarked.
CONTENT = "content"
CHROME = "chrome"
UNMARKED = "unmarked"

# Element categories, based on the HTML standard.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = frozenset(
    "script style template noscript title svg iframe object canvas audio video select textarea".split()
)
_INLINE_TAGS = (
    frozenset(
        "a abbr acronym b bdi bdo big button cite code data del dfn em font i ins kbd label mark nobr picture q rp rt"
        " ruby s samp small span strike strong sub sup time tt u var".split()
    )
    | _NON_TEXT_TAGS
)
_IMPLICITLY_CLOSED_BY = {
    "head": ("body",),
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "tr": ("tr",),
    "td": ("td", "th", "tr"),
    "th": ("td", "th", "tr"),
}
_BOILERPLATE_TAGS = frozenset(
    "nav header footer aside form menu dialog button label".split()
)

# Words in class, id and role attributes that commonly indicate boilerplate or main content.
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo banner nav navbar navigation menu"
    " breadcrumb breadcrumbs pagination pager header masthead footer contentinfo sidebar complementary widget related"
    " search cookie cookies consent notice alert popup modal dialog newsletter subscribe share social comment"
    " comments reply replies".split()
)
_CONTENT_WORDS = frozenset("article main content post entry story".split())
_NAME_WORD_RE = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_STATE_CLASS_RE = re.compile(r"\b(?:has|with|without|no)[-_]\S+")
_TOPIC_CLASS_RE = re.compile(r"\b(?:tag|category)[-_]\S+")
_HIDDEN_STYLE_RE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


class Block(NamedTuple):
    """Text between block boundaries. `path` holds its ancestor tags and their class, id and role words as `.word`."""

    text: str
    tag: str
    path: frozenset[str]
    zone: str
    link_share: float


class _Element(NamedTuple):
    tag: str
    block_tag: str
    path: frozenset[str]
    zone: str
    is_text: bool
    headline_zone: str
    is_embedded: bool


def _classify_zone(tag: str, words: set[str], parent: _Element) -> str:
    if tag in ("html", "body"):
        return UNMARKED
    if tag == "main":
        return CONTENT
    if tag in _BOILERPLATE_TAGS or words & _BOILERPLATE_WORDS:
        return CHROME
    inherited_zone = parent.headline_zone if tag == "h1" else parent.zone
    return (
        CONTENT
        if inherited_zone == UNMARKED and (tag == "article" or words & _CONTENT_WORDS)
        else inherited_zone
    )


def _make_child_element(
    parent: _Element, tag: str, attributes: dict[str, str | None]
) -> _Element:
    words, is_text = set(), parent.is_text and tag not in _NON_TEXT_TAGS
    if attributes:
        attribute_text = " ".join(
            attributes.get(name) or "" for name in ("class", "id", "role")
        )
        # Articles often have topic classes, such as "tag-social" or "category-search", that don't imply boilerplate.
        attribute_text = (
            _TOPIC_CLASS_RE.sub("", attribute_text)
            if tag == "article"
            else attribute_text
        )
        words = {
            word.lower()
            for word in _NAME_WORD_RE.findall(_STATE_CLASS_RE.sub("", attribute_text))
        }
        is_text = (
            is_text
            and "hidden" not in attributes
            and not _HIDDEN_STYLE_RE.search(attributes.get("style") or "")
        )
    zone = (
        CONTENT
        if attributes.get("role") == "main"
        else _classify_zone(tag, words, parent)
    )
    # An article's header is boilerplate, but the headline inside it is content.
    is_article_header = parent.zone == CONTENT and (
        tag == "header" or "header" in words
    )
    headline_zone = (
        parent.headline_zone if is_article_header or zone == parent.zone else zone
    )
    path = parent.path.union([tag], (f".{word}" for word in words))
    block_tag = parent.block_tag if tag in _INLINE_TAGS else tag
    return _Element(
        tag,
        block_tag,
        path,
        zone,
        is_text,
        headline_zone,
        parent.is_embedded or tag in _NON_TEXT_TAGS,
    )


class _BlockParser(HTMLParser):
    """Collects text blocks. Elements inside embedded content, such as SVG or video, don't affect surrounding text."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self._stack = [
            _Element("", "body", frozenset(), UNMARKED, True, UNMARKED, False)
        ]
        self._open: Counter[str] = Counter()
        self._runs: dict[str, list[tuple[str, _Element]]] = {}

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.handle_data(" ")
        elif tag == "hr" and self._is_border(tag):
            self._end_block()
        elif tag not in _VOID_TAGS:
            if self._is_border(tag):
                self.handle_endtag("p")
                while tag in _IMPLICITLY_CLOSED_BY.get(self._stack[-1].block_tag, ()):
                    self.handle_endtag(self._stack[-1].block_tag)
            self._stack.append(_make_child_element(self._stack[-1], tag, dict(attrs)))
            self._open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        closed_tag = None
        while self._open[tag] and closed_tag != tag:
            closed_tag = self._stack.pop().tag
            self._open[closed_tag] -= 1
        if self._is_border(tag) and tag not in _VOID_TAGS:
            self._end_block()

    def handle_data(self, data: str) -> None:
        if (element := self._stack[-1]).is_text:
            self._runs.setdefault(element.zone, []).append((data, element))

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse `<![...]>` as a comment, as browsers do. The base class fails on some of its forms."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        super().close()
        self._end_block()

    def _is_border(self, tag: str) -> bool:
        return tag not in _INLINE_TAGS and not self._stack[-1].is_embedded

    def _end_block(self) -> None:
        """Emit one block per zone, so that a button or an advert within a paragraph doesn't split it."""
        for zone, text_nodes in self._runs.items():
            raw_text = "".join(data for data, _ in text_nodes)
            if text := " ".join(raw_text.split()):
                element = max(text_nodes, key=lambda node: len(node[0].strip()))[1]
                link_chars = sum(
                    len(data) for data, parent in text_nodes if "a" in parent.path
                )
                self.blocks.append(
                    Block(
                        text,
                        element.block_tag,
                        element.path,
                        zone,
                        link_chars / len(raw_text),
                    )
                )
        self._runs.clear()


def parse_blocks(html: str) -> list[Block]:
    """Return a page's visible blocks in order, with character references decoded and whitespace collapsed."""
    parser = _BlockParser()
    parser.feed(html)
    parser.close()
    return parser.blocks
