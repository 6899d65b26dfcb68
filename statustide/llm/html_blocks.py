"""Lenient HTML parser that builds a tree of block-level elements and extracts their text blocks."""

import re
from collections import Counter
from dataclasses import dataclass
from enum import Enum, auto
from html import unescape

# Matches a comment, a tag (capturing its closing slash, name and attributes), or a declaration.
_MARKUP_PATTERN = re.compile(
    r"<!--(?:-?>|.*?(?:-->|\Z))"
    r"""|<(/?)([A-Za-z][^\s/>]*+)((?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+)>?"""
    r"|<[!?/][^>]*+>?",
    re.DOTALL,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#0*+[0-9]{8,}+;?|(&#)0{8,}+")

# HTML tags grouped by parsing and rendering behaviour.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
_INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big button cite code data del dfn em font i img input ins kbd label mark nobr q rp rt ruby s "
    "samp select small span strike strong sub sup svg time tt u var wbr".split()
)
_DOCUMENT_TAGS = frozenset({"html", "head", "body"})
# Maps a start tag to the open elements it implicitly closes (those with optional end tags).
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
    "option": ("option",),
}

# Tags, and keywords in a class, id or role attribute, that mark an element as boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer menu nav select svg template".split()
)
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies footer masthead menu modal nav navbar navigation newsletter notice pagination popup "
    "promo related replies share sidebar social sponsor sponsored subscribe widget".split()
)
_ARTICLE_KEYWORDS = frozenset("article content entry main post story".split())
_STATE_PREFIXES = ("has-", "with-", "no-", "tag-", "category-")


class Role(Enum):
    """The semantic role of an element, inferred from its tag and attributes."""

    PLAIN = auto()
    ARTICLE = auto()
    HEADER = auto()
    FURNITURE = auto()
    HIDDEN = auto()


@dataclass(eq=False, slots=True)
class Element:
    """A block-level element. ``name`` holds its CSS classes and the alphabetic tokens of its class, id and role."""

    tag: str
    name: str = ""
    role: Role = Role.PLAIN
    parent: "Element | None" = None


@dataclass(eq=False, slots=True)
class Block:
    """The text between two block-level tags. ``unlinked`` is the number of characters outside links."""

    element: Element
    text: str
    unlinked: int


@dataclass
class Page:
    """A page's title, with its elements and non-blank blocks in document order. The first element is the root."""

    title: str
    elements: list[Element]
    blocks: list[Block]


def _parse_element(tag: str, raw_attrs: str, parent: Element | None = None) -> Element:
    attributes = {
        name.lower(): "".join(values).lower()
        for name, *values in _ATTRIBUTE_PATTERN.findall(raw_attrs)
    }
    names = " ".join(
        attributes.get(name, "") for name in ("class", "id", "role")
    ).split()
    words = set(
        re.findall(
            "[a-z]+",
            " ".join(name for name in names if not name.startswith(_STATE_PREFIXES)),
        )
    )
    if "hidden" in attributes or "display:none" in attributes.get("style", "").replace(
        " ", ""
    ):
        role = Role.HIDDEN
    elif tag in _BOILERPLATE_TAGS or (tag != "main" and words & _BOILERPLATE_KEYWORDS):
        role = Role.FURNITURE
    elif tag == "header" or "header" in words:
        role = Role.HEADER
    else:
        role = (
            Role.ARTICLE
            if tag in _ARTICLE_KEYWORDS or words & _ARTICLE_KEYWORDS
            else Role.PLAIN
        )
    return Element(
        tag,
        " ".join(sorted(words.union(attributes.get("class", "").split()))),
        role,
        parent,
    )


def _decode_entities(text: str) -> str:
    return unescape(
        _OVERLONG_CHARREF_PATTERN.sub(lambda match: "&#0" if match[1] else "�", text)
    )


class _Parser:
    """Incremental page builder that tracks open elements and buffers the text since the last block-level tag."""

    def __init__(self) -> None:
        self._current, self._open = Element(""), Counter()
        self.page = Page("", [self._current], [])
        self._pieces: list[str] = []
        self._outside_links: list[str] = []
        self._in_link = False
        self._muting: list[str] = []

    def add_text(self, text: str) -> None:
        if text and not self._muting:
            self._pieces.append(_decode_entities(text))
            if not self._in_link:
                self._outside_links.append(self._pieces[-1])

    def end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            unlinked_length = len(text)
            if len(self._outside_links) < len(self._pieces):
                # Don't count separators between menu links, such as pipes and dots, as unlinked text.
                text_fragments = (
                    fragment
                    for fragment in self._outside_links
                    if any(map(str.isalnum, fragment))
                )
                unlinked_length = len(" ".join("".join(text_fragments).split()))
            self.page.blocks.append(Block(self._current, text, unlinked_length))
        self._pieces, self._outside_links = [], []

    def _leave(self) -> str:
        tag, self._current = self._current.tag, self._current.parent
        self._open[tag] -= 1
        return tag

    def start(self, tag: str, raw_attrs: str) -> None:
        is_self_closing = tag in _VOID_TAGS or raw_attrs.endswith("/") and tag != "a"
        if tag == "br":
            self.add_text(" ")
        elif tag in _INLINE_TAGS:
            self._in_link |= tag == "a" and "href" in raw_attrs.lower()
            skip_text = self._muting[-1:] == [tag] or _parse_element(
                tag, raw_attrs
            ).role in (Role.FURNITURE, Role.HIDDEN)
            if skip_text and not is_self_closing:
                self._muting.append(tag)
        elif tag not in _DOCUMENT_TAGS and self._muting[:1] not in (
            ["svg"],
            ["select"],
            ["button"],
        ):
            self.end_block()
            self._muting.clear()
            while (
                self._current.tag == "p"
                or self._current.tag in _IMPLIED_END_TAGS.get(tag, ())
            ):
                self._leave()
            if not is_self_closing:
                self._current = _parse_element(tag, raw_attrs, self._current)
                self.page.elements.append(self._current)
                self._open[tag] += 1

    def end(self, tag: str) -> None:
        if tag in _INLINE_TAGS:
            self._in_link &= tag != "a"
            if self._muting[-1:] == [tag]:
                self._muting.pop()
        elif self._open[tag] or tag == "p":
            self.end_block()
            self._muting.clear()
            self._in_link = False
            while self._open[tag] and self._leave() != tag:
                pass


def parse_page(html: str) -> Page:
    """Parse HTML into a ``Page``, decoding character references and collapsing whitespace.

    Comments, scripts and styles are skipped, and ``<br>`` is treated as whitespace. Unmatched end tags are ignored,
    and unclosed elements are closed with their parent or at the end of the document.
    """
    parser, pos = _Parser(), 0
    while match := _MARKUP_PATTERN.search(html, pos):
        parser.add_text(html[pos : match.start()])
        closing_slash = match[1]
        tag = (match[2] or "").lower()
        pos = match.end()
        if closing_slash:
            parser.end(tag)
        elif tag in _RAW_TEXT_TAGS:
            end_match = re.compile(rf"</{tag}\b[^>]*+>?", re.IGNORECASE).search(
                html, pos
            )
            if tag == "title" and end_match and not parser.page.title:
                parser.page.title = " ".join(
                    _decode_entities(html[pos : end_match.start()]).split()
                )
            pos = end_match.end() if end_match else len(html)
        elif tag:
            parser.start(tag, match[3])
    parser.add_text(html[pos:])
    parser.end_block()
    return parser.page
