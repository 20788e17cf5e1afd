"""Parse HTML, including malformed markup, into text blocks with structural metadata."""

import re
from collections import defaultdict
from collections.abc import Callable
from enum import IntEnum
from functools import lru_cache
from html import unescape
from typing import NamedTuple

# Elements that do not interrupt a line of text. Any other element, known or not, starts a block.
INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big button cite code data del dfn em font i img input ins kbd label mark nobr picture q "
    "rp rt ruby s samp select small source span strike strong sub sup svg time tt u var wbr".split()
)
# Elements without content.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements whose content is neither markup nor visible page text.
RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
# Elements whose content is parsed as markup but excluded from the extracted text.
SKIPPED_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
# Elements that are implicitly closed by the next start tag in the same group.
AUTO_CLOSED_SIBLINGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"tr"},
}

# Tags, ARIA roles and class/id keywords that identify boilerplate around an article.
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search".split()
)
BOILERPLATE_KEYWORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts aside banner breadcrumb breadcrumbs comment "
    "commentlist comments consent cookie cookies copyright disclaimer disqus foot footer gdpr masthead menu modal nav "
    "navbar navigation newsletter notice pager pagination popup promo recommended related replies reply respond share "
    "sharing sidebar signup social sponsor sponsored subscribe toolbar topbar widget".split()
)
# Class names with these prefixes describe a layout or a topic rather than the element itself.
MODIFIER_PREFIXES = ("has-", "with-", "no-", "tag-", "category-")

ATTRIBUTE_LIST = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
# Matches a raw text element from its tag name: either a self-closing tag, or everything through the end tag or end of
# input. Writing the first letter as a character class lets the regex engine reject other names in one step.
RAW_ELEMENT = "|".join(
    rf"[{name[0]}{name[0].upper()}](?ai:{name[1:]})(?![^\s/>]){ATTRIBUTE_LIST}"
    rf"(?:(?<=/)|(?:[^<]++|<(?!/(?i:{name})\b))*+[^>]*+)>?"
    for name in sorted(RAW_TEXT_TAGS)
)
# Only ordinary tags populate the capture groups: closing slash, tag name and attributes.
MARKUP = re.compile(
    rf"<(?:{RAW_ELEMENT}|(/?)([a-zA-Z][^\s/>]*+)({ATTRIBUTE_LIST})>?|!--.*?(?:-->|\Z)|[!?/][^>]*+>?)",
    re.DOTALL,
)
ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
INVISIBLE_STYLE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Python raises when parsing integers with thousands of digits, and numbers this large are not valid code points.
OVERLONG_CHAR_REFERENCE = re.compile(r"&#\d{100,};?")
# Maximum number of distinct start tags cached across pages.
TAG_CACHE_SIZE = 2_048


class Region(IntEnum):
    UNMARKED = 0
    MAIN = 1
    ARTICLE = 2


class Block(NamedTuple):
    text: str
    tag: str
    region: int
    # Number of enclosing elements marked as boilerplate.
    furniture: int
    mostly_links: bool
    # Number of ancestor elements shared with the previous block.
    shared_depth: int


class _Element(NamedTuple):
    name: str
    block_tag: str = "body"
    region: int = Region.UNMARKED
    furniture: int = 0
    in_link: bool = False
    unread: bool = False


# Creates an element from its parent, tag name and attributes.
ElementFactory = Callable[[_Element, str, str], _Element]


def make_cached_element_factory() -> ElementFactory:
    """Return a factory that caches elements by parent and start tag, since most start tags repeat across pages."""
    return lru_cache(TAG_CACHE_SIZE)(_nested)


def parse_blocks(
    html: str, element_factory: ElementFactory | None = None
) -> list[Block]:
    """Return the visible text blocks in document order, with character references decoded and whitespace collapsed."""
    parser = _BlockParser(element_factory or _nested)
    parts = iter(MARKUP.split(html))
    parser.text(next(parts))
    for closing_slash, name, attributes, text in zip(parts, parts, parts, parts):
        if closing_slash:
            parser.close(name.lower())
        elif name:
            parser.open(name.lower(), attributes)
        if text:
            parser.text(text)
    parser.end_block()
    return parser.blocks


class _BlockParser:
    """Tracks the stack of open elements and buffers the text of the current block."""

    def __init__(self, element_factory: ElementFactory) -> None:
        self.blocks: list[Block] = []
        self._nesting = element_factory
        self._open = [_Element("")]
        self._open_names: defaultdict[str, int] = defaultdict(int)
        self._pieces: list[str] = []
        self._link_chars = 0
        self._shared_depth = 0
        self._after_break = False

    def text(self, text: str) -> None:
        element = self._open[-1]
        if element.unread:
            return
        if self._after_break:
            self._after_break = text.isspace()
        if "&" in text:
            text = unescape(OVERLONG_CHAR_REFERENCE.sub("�", text))
        if element.in_link:
            self._link_chars += len(text.strip())
        self._pieces.append(text)

    def open(self, name: str, attributes: str) -> None:
        if name == "br":
            self._line_break()
            return
        if name not in INLINE_TAGS:
            if self._pieces and not self._open[-1].unread:
                self.end_block()
            if self._open[-1].block_tag == "p":
                self.close("p")
            if (
                name in AUTO_CLOSED_SIBLINGS
                and self._open[-1].block_tag in AUTO_CLOSED_SIBLINGS[name]
            ):
                self.close(self._open[-1].block_tag)
        elif name == "a":
            self.close("a")
        if name not in VOID_TAGS and not (
            name in SKIPPED_TAGS and attributes.endswith("/")
        ):
            self._open.append(self._nesting(self._open[-1], name, attributes))
            self._open_names[name] += 1

    def close(self, name: str) -> None:
        """Close the innermost open element with this name and its descendants. Inline end tags never close a block."""
        if not self._open_names[name]:
            return
        is_block = name not in INLINE_TAGS
        while is_block or self._open[-1].name in INLINE_TAGS:
            if is_block and self._pieces and not self._open[-1].unread:
                self.end_block()
            closed_tag = self._open.pop().name
            self._open_names[closed_tag] -= 1
            if len(self._open) < self._shared_depth:
                self._shared_depth = len(self._open)
            if closed_tag == name:
                return

    def end_block(self) -> None:
        if text := _collapse_whitespace("".join(self._pieces)):
            parent = self._open[-1]
            mostly_links = 2 * self._link_chars > len(text)
            self.blocks.append(
                Block(
                    text,
                    parent.block_tag,
                    parent.region,
                    parent.furniture,
                    mostly_links,
                    self._shared_depth,
                )
            )
            self._shared_depth = len(self._open)
        self._pieces, self._link_chars, self._after_break = [], 0, False

    def _line_break(self) -> None:
        """Treat a single `<br>` as whitespace and two in a row as a paragraph break."""
        if self._after_break:
            self.end_block()
        self.text(" ")
        self._after_break = not self._open[-1].unread


def _collapse_whitespace(text: str) -> str:
    """Trim the text and collapse each run of whitespace to a single space.

    Most texts need no collapsing. The fast path relies on space being the only printable whitespace character.
    """
    text = text.strip()
    return text if text.isprintable() and "  " not in text else " ".join(text.split())


def _nested(parent: _Element, name: str, attributes: str) -> _Element:
    """Create a child element that inherits its parent's context."""
    attrs = {
        key.lower(): value.strip("\"'") for key, value in ATTRIBUTE.findall(attributes)
    }
    role = attrs.get("role", "").lower()
    is_hidden = "hidden" in attrs or (
        "style" in attrs and INVISIBLE_STYLE.search(attrs["style"]) is not None
    )

    region = parent.region
    if name == "article" or attrs.get("itemprop") == "articleBody":
        region = Region.ARTICLE
    elif name == "main" or role == "main":
        region = max(region, Region.MAIN)

    # An article's own header holds its headline, so it is not boilerplate. A nested article is treated as a comment.
    is_boilerplate = (
        (
            name in BOILERPLATE_TAGS
            and not (name == "header" and region == Region.ARTICLE)
        )
        or role in BOILERPLATE_ROLES
        or (name == "article" and parent.region == Region.ARTICLE)
        or (
            name not in ("html", "body", "main")
            and _has_boilerplate_name(attrs, region)
        )
    )
    if name in INLINE_TAGS:
        in_link = parent.in_link or (name == "a" and "href" in attrs)
        skip_text = (
            parent.unread
            or is_hidden
            or name in SKIPPED_TAGS
            or (is_boilerplate and parent.block_tag != "pre")
        )
        return _Element(
            name, parent.block_tag, parent.region, parent.furniture, in_link, skip_text
        )
    skip_text = parent.unread or is_hidden or name in SKIPPED_TAGS
    return _Element(
        name, name, region, parent.furniture + is_boilerplate, parent.in_link, skip_text
    )


def _has_boilerplate_name(attrs: dict[str, str], region: int) -> bool:
    for name in f"{attrs.get('class', '')} {attrs.get('id', '')}".split():
        words = {word.lower() for word in NAME_WORD.findall(name)}
        if not name.startswith(MODIFIER_PREFIXES) and (
            words & BOILERPLATE_KEYWORDS or ("header" in words and not region)
        ):
            return True
    return False
